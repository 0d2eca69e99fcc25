"""Run a list of tasks over text files, saving task number i in the folder ``<output prefix>i``.

usage: python -m quadrat [--quoted] OUTPUT_PREFIX TASK [TASK ...]

--quoted: fields of point, rectangle and zone files may be enclosed in double quotes, as CSV exports write them

tasks, in any number, order and letter case:
  rangequery POINTS x1,y1,x2,y2
  rangejoinquery POINTS RECTANGLES
  distancequery POINTS x,y DISTANCE
  distancejoinquery POINTS POINTS DISTANCE
  hotzoneanalysis TRIPS ZONES
  hotcellanalysis TRIPS
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from quadrat.functions.geometry import Point, Rectangle
from quadrat.functions.text import number_argument
from quadrat.jobs import inputs
from quadrat.jobs.cube import hot_cell_analysis
from quadrat.jobs.zones import hot_zone_analysis
from quadrat.operators.counting import box_pair_count, distance_pair_count
from quadrat.operators.filters import points_in_rectangle, points_within, row_count
from quadrat.session import build_session
from quadrat.sources.delimited import QuotedPath
from quadrat.sources.sinks import write_count_report


class Task(NamedTuple):
    """A validated task from the command line. ``name`` preserves its original case."""

    name: str
    arguments: list[Any]
    output: str


def _read_points(spark: SparkSession, path: str) -> DataFrame:
    return inputs.points(spark, {"points": path})


def _run_range_query(spark: SparkSession, task: Task) -> None:
    path, rectangle = task.arguments
    write_count_report(
        row_count(points_in_rectangle(_read_points(spark, path), rectangle)),
        task.name,
        task.output,
    )


def _run_range_join(spark: SparkSession, task: Task) -> None:
    points_path, rectangles_path = task.arguments
    boxes = inputs.rectangles(spark, {"rectangles": rectangles_path})
    write_count_report(
        box_pair_count(boxes, _read_points(spark, points_path)), task.name, task.output
    )


def _run_distance_query(spark: SparkSession, task: Task) -> None:
    path, center, distance = task.arguments
    write_count_report(
        row_count(points_within(_read_points(spark, path), center, distance)),
        task.name,
        task.output,
    )


def _run_distance_join(spark: SparkSession, task: Task) -> None:
    left_path, right_path, distance = task.arguments
    points = {path: _read_points(spark, path) for path in {left_path, right_path}}
    write_count_report(
        distance_pair_count(points[left_path], points[right_path], distance),
        task.name,
        task.output,
    )


def _run_hot_zone_analysis(spark: SparkSession, task: Task) -> None:
    trips_path, zones_path = task.arguments
    hot_zone_analysis(spark, {"trips": trips_path, "zones": zones_path}, task.output)


def _run_hot_cell_analysis(spark: SparkSession, task: Task) -> None:
    (trips_path,) = task.arguments
    hot_cell_analysis(spark, {"trips": trips_path}, task.output)


class _TaskSpec(NamedTuple):
    run: Callable[[SparkSession, Task], None]
    parameters: Sequence[Callable[[str], Any]]


# ``QuotedPath`` marks the files to which --quoted applies.
_TASK_SPECS = {
    "rangequery": _TaskSpec(_run_range_query, (QuotedPath, Rectangle.parse)),
    "rangejoinquery": _TaskSpec(_run_range_join, (QuotedPath, QuotedPath)),
    "distancequery": _TaskSpec(
        _run_distance_query, (QuotedPath, Point.parse, number_argument)
    ),
    "distancejoinquery": _TaskSpec(
        _run_distance_join, (QuotedPath, QuotedPath, number_argument)
    ),
    "hotzoneanalysis": _TaskSpec(_run_hot_zone_analysis, (str, QuotedPath)),
    "hotcellanalysis": _TaskSpec(_run_hot_cell_analysis, (str,)),
}


def parse_tasks(argv: Sequence[str]) -> list[Task]:
    """Parse and validate all arguments up front, so that an invalid task fails before any task runs."""
    args = [arg for arg in argv if arg != "--quoted"]
    path_type = QuotedPath if "--quoted" in argv else str
    if not args:
        raise ValueError("the output prefix is missing")
    prefix, *args = args
    tasks: list[Task] = []
    while args:
        name, *args = args
        if name.lower() not in _TASK_SPECS:
            hint = f", or one parameter too many for {tasks[-1].name}" if tasks else ""
            raise ValueError(f"unknown task {name!r}{hint}")
        parsers = [
            path_type if parse is QuotedPath else parse
            for parse in _TASK_SPECS[name.lower()].parameters
        ]
        task_args, args = args[: len(parsers)], args[len(parsers) :]
        if len(task_args) < len(parsers) or any(
            arg.lower() in _TASK_SPECS for arg in task_args
        ):
            raise ValueError(f"{name} needs {len(parsers)} parameter(s)")
        tasks.append(
            Task(
                name,
                [parse(arg) for parse, arg in zip(parsers, task_args)],
                f"{prefix}{len(tasks)}",
            )
        )
    return tasks


def run(spark: SparkSession, argv: Sequence[str]) -> list[str]:
    """Run the tasks in ``argv`` in order and return their output directories."""
    tasks = parse_tasks(argv)
    for task in tasks:
        _TASK_SPECS[task.name.lower()].run(spark, task)
    return [task.output for task in tasks]


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI and return the exit code."""
    argv = sys.argv[1:] if argv is None else argv
    if {"-h", "--help"} & set(argv):
        print(__doc__)
        return 0
    try:
        parse_tasks(argv)
    except ValueError as error:
        print(f"error: {error}\n\n{__doc__}", file=sys.stderr)
        return 2
    with build_session() as spark:
        print(*run(spark, argv), sep="\n")
    return 0
