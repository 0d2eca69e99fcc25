"""Run any job on a directory of Parquet tables: ``python -m quadrat.jobs JOB SOURCE [options]``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Iterator, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quadrat.jobs import (
    areas,
    cube,
    estimates,
    learning,
    loading,
    maps,
    neighbors,
    patterns,
    searches,
    statements,
    upkeep,
    zones,
)
from quadrat.session import build_session

_JOB_MODULES = (
    searches,
    zones,
    cube,
    loading,
    statements,
    areas,
    neighbors,
    patterns,
    maps,
    upkeep,
    estimates,
    learning,
)
_OPTION_TYPES = {
    int: int,
    float: float,
    str: str,
    type(None): str,
    date: date.fromisoformat,
}


def discover_jobs() -> Iterator[Callable[..., DataFrame]]:
    """Yield the public functions defined in the job modules."""
    for module in _JOB_MODULES:
        for name, member in vars(module).items():
            if (
                inspect.isfunction(member)
                and member.__module__ == module.__name__
                and not name.startswith("_")
            ):
                yield member


def build_argument_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using its docstring as help and its scalar parameters as options."""
    parser = argparse.ArgumentParser(
        prog="python -m quadrat.jobs", description="Run a job on Parquet tables."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in discover_jobs():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            job.__name__,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("source", help="the folder that holds <table>.parquet")
        subparser.add_argument(
            "--result",
            help="a new folder for the rows, as Parquet; otherwise the first are shown",
        )
        for parameter in inspect.signature(job).parameters.values():
            option = f"--{parameter.name.replace('_', '-')}"
            default = parameter.default
            if default is False:
                subparser.add_argument(option, action="store_true")
            elif option_type := _OPTION_TYPES.get(type(default)):
                subparser.add_argument(
                    option,
                    type=option_type,
                    default=default,
                    help="default: %(default)s",
                )
    return parser


def run(
    spark: SparkSession,
    job: Callable[..., DataFrame],
    source: str,
    result: str | None,
    **options,
) -> None:
    """Run a job and write its rows to ``result`` as Parquet, or show them if no path is given."""
    df = job(spark, source, **options)
    if result:
        df.write.parquet(result)
    else:
        df.show(truncate=60)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected job."""
    args = build_argument_parser().parse_args(argv)
    with build_session(f"quadrat {args.job.__name__}") as spark:
        run(spark, **vars(args))


if __name__ == "__main__":
    main()
