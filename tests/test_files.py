"""Test text file ingestion, report output and the CLI."""

from __future__ import annotations

from pathlib import Path

import pytest

from quadrat import cli
from quadrat.jobs import __main__ as job_command
from quadrat.jobs import cube, loading, maps, searches, zones
from quadrat.sources.delimited import QuotedPath, read_points
from tests.support import (
    get_physical_plan,
    report_lines,
    collect_sorted_rows,
    make_trip,
    write_tables,
)


@pytest.fixture
def files(tmp_path) -> dict[str, str]:
    # The malformed lines are synthetic test data.
    lines_by_table = {
        "points": [
            '1,1\t"unclosed\tquote',
            "2,2",
            "2,2",
            "10,10\tfar",
            "",
            "no fix\tlabel",
        ],
        "rectangles": ["0,0,2,2\tname", "0,2,2,0", "0,0"],
        "zones": [
            "0,0,2,2",
            "0,0,2,2",
            "2,2,4,4",
            "10,10,11,11",
            "5,5,6,6",
            " 1,1,1,1 ",
        ],
        "trips": [
            "vendor;pickup_time;dropoff_time;passenger_count;trip_distance;pickup_point",
            *[f'"V;bad time;;;;({point})' for point in ("1,1", "2,2", "10,10")],
            "V;2012-01-01 13:00:00;;;;(-74.5,40.5);;;extra",
            "cut;2012-01-01",
        ],
    }
    for name, lines in lines_by_table.items():
        (tmp_path / f"{name}-for-query.csv").write_text("\n".join(lines) + "\n")
    return {name: str(tmp_path / f"{name}-for-query.csv") for name in lines_by_table}


def test_cli_writes_one_numbered_report_per_task(spark, files, tmp_path):
    (tmp_path / "out0").mkdir()
    (tmp_path / "out0" / "part-left-by-a-stopped-run.csv").write_text("stale\n")
    task_args = [
        *("DistanceQuery", files["points"], "2,2", "0"),
        *("rangequery", files["points"], "-5,-5,-4,-4"),
        *("RANGEJOINQUERY", files["points"], files["rectangles"]),
        *("distancejoinquery", files["points"], files["points"], "1.5"),
        *("hotzoneanalysis", files["trips"], files["zones"]),
        *("HotCellAnalysis", files["trips"]),
    ]
    folders = cli.run(spark, [str(tmp_path / "out"), *task_args])

    assert folders == [str(tmp_path / f"out{index}") for index in range(6)]
    *counts, hot_zones, hot_cells = map(report_lines, folders)
    assert counts == [
        ["DistanceQuery", "2"],
        ["rangequery", "0"],
        ["RANGEJOINQUERY", "3"],
        ["distancejoinquery", "10"],
    ]
    assert hot_zones == [
        '" 1,1,1,1 ",1',
        '"0,0,2,2",4',
        '"10,10,11,11",1',
        '"2,2,4,4",1',
    ]
    assert hot_cells[:3] == ["-7450,4050,1", "-7450,4050,2", "-7450,4051,1"]
    assert len(hot_cells) == 50


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        ("", "output prefix"),
        ("out rangquery p 0,0,1,1", "unknown task 'rangquery'"),
        ("out rangequery p", "needs 2"),
        ("out hotzoneanalysis t hotcellanalysis t", "needs 2"),
        ("out hotcellanalysis t z", "too many for hotcellanalysis"),
        ("out rangequery p 0,0,1", "4 comma-separated numbers"),
        ("out hotcellanalysis t distancequery p 0,0 1km", "not a number"),
    ],
)
def test_cli_rejects_invalid_arguments_before_starting_spark(
    capsys, arguments, complaint
):
    assert cli.main(arguments.split()) == 2
    assert complaint in capsys.readouterr().err


def test_job_cli_runs_named_job_with_options(spark, tmp_path):
    source = write_tables(tmp_path, points=[(1, "5,5"), (2, "-1,1"), (3, "0,0")])
    argv = [
        "nearest_points",
        source,
        "--center=-1,1",
        "--k",
        "2",
        "--result",
        str(tmp_path / "nearest"),
    ]
    job_command.run(spark, **vars(job_command.build_argument_parser().parse_args(argv)))
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "nearest")), "near_rank", "point_id"
    ) == [(1, 2), (2, 3)]
    assert "hot_cell_analysis" in job_command.build_argument_parser().format_help()


def test_range_query_reads_text_files_and_writes_count(spark, files, tmp_path):
    matches_df = searches.range_query(
        spark, files, "0,0,2,2", output=str(tmp_path / "report")
    )
    assert collect_sorted_rows(matches_df, "point", "label") == [
        ("1,1", '"unclosed\tquote'),
        ("2,2", None),
        ("2,2", None),
    ]
    assert len(set(collect_sorted_rows(matches_df, "point_id"))) == 3
    assert report_lines(tmp_path / "report") == ["rangequery", "3"]


@pytest.mark.parametrize(
    ("job", "arguments", "report"),
    [
        (searches.distance_query, ("2,2", 0), ["distancequery", "2"]),
        (searches.range_join, (), ["rangejoinquery", "3"]),
        (searches.distance_join, (0,), ["distancejoinquery", "6"]),
        (searches.distance_self_join, (1.5,), ["distancejoinquery", "10"]),
    ],
)
def test_search_jobs_write_count_without_recomputing_join(
    spark, files, tmp_path, job, arguments, report
):
    matches_df = job(
        spark,
        {**files, "sites": files["points"]},
        *arguments,
        output=str(tmp_path / "report"),
    )
    assert report_lines(tmp_path / "report") == report
    assert matches_df.count() == int(report[1]) and "Join" not in get_physical_plan(
        matches_df
    )


@pytest.mark.parametrize(
    "job",
    [searches.distance_join, searches.distance_self_join, searches.site_pair_report],
)
def test_rejects_nan_distance(spark, files, job):
    with pytest.raises(ValueError, match="not a number"):
        job(spark, {**files, "sites": files["points"]}, float("nan"))


def test_quoted_geometry_is_parsed_only_when_enabled(spark, files, tmp_path):
    points_path = tmp_path / "exported-points.csv"
    rectangles_path = tmp_path / "exported-rectangles.csv"
    points_path.write_text('"1,1"\t"say ""hi"""\n2,2\n" 2,2 "\n"1,1\n""\n')
    rectangles_path.write_text('"0,0,2,2"\n')
    for flags, expected_count in (([], "0"), (["--quoted"], "3")):
        (folder,) = cli.run(
            spark,
            [
                *flags,
                str(tmp_path / "out"),
                "rangejoinquery",
                str(points_path),
                str(rectangles_path),
            ],
        )
        assert report_lines(folder)[1] == expected_count
    assert collect_sorted_rows(
        read_points(spark, QuotedPath(points_path)), "point", "label"
    ) == [
        ("", None),
        (" 2,2 ", None),
        ('"1,1', None),
        ("1,1", 'say "hi"'),
        ("2,2", None),
    ]
    assert collect_sorted_rows(
        zones.hot_zones(spark, {**files, "zones": QuotedPath(rectangles_path)})
    ) == [("0,0,2,2", 2)]


def test_missing_input_error_names_the_table(spark, files):
    with pytest.raises(ValueError, match="needs a path for 'sites'"):
        searches.distance_join(spark, files)


@pytest.mark.parametrize(
    ("job", "text", "typed", "quarantined"),
    [
        (loading.load_points, "point", 4, [("", "missing"), ("no fix", "malformed")]),
        (
            loading.load_rectangles,
            "rectangle",
            1,
            [("0,0", "malformed"), ("0,2,2,0", "crossed")],
        ),
    ],
)
def test_geometry_loaders_quarantine_invalid_rows_or_fail_in_strict_mode(
    spark, files, tmp_path, job, text, typed, quarantined
):
    job(spark, files, str(tmp_path / "loaded"))
    with pytest.raises(ValueError, match=f"malformed {text}"):
        job(spark, files, str(tmp_path / "loaded"), strict=True)
    assert spark.read.parquet(str(tmp_path / "loaded/typed")).count() == typed
    assert (
        collect_sorted_rows(
            spark.read.parquet(str(tmp_path / "loaded/quarantine")), text, "status"
        )
        == quarantined
    )


def test_trip_loader_quarantines_lines_with_source_file_name(spark, files, tmp_path):
    source = {"trip_lines": files["trips"]}
    loading.load_trips(spark, source, str(tmp_path / "loaded"))
    quarantined = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "loaded/quarantine")),
        "status",
        "file_name",
        "line",
    )
    assert (
        quarantined[-1] == ("short", "trips-for-query.csv", "cut;2012-01-01")
        and len(quarantined) == 5
    )
    with pytest.raises(ValueError, match="bad_time line"):
        loading.load_trips(spark, source, strict=True)


def test_empty_zones_can_be_included_in_lexicographic_order(spark, files):
    report = zones.hot_zones_sorted(spark, files, include_empty=True).collect()
    assert list(map(tuple, report)) == [
        (" 1,1,1,1 ", 1),
        ("0,0,2,2", 4),
        ("10,10,11,11", 1),
        ("2,2,4,4", 1),
        ("5,5,6,6", 0),
    ]


def test_single_month_run_overwrites_one_partition_and_full_run_overwrites_all(
    spark, tmp_path
):
    def make_monthly_trips(point: str) -> list[dict]:
        return [
            make_trip(1, "2012-01-01 10:00:00", point),
            make_trip(2, "2012-02-01 10:00:00", point),
        ]

    output = tmp_path / "reports"
    ranked_df = cube.monthly_hot_cells(
        spark,
        write_tables(tmp_path / "old", trips=make_monthly_trips("(-74.5,40.5)")),
        str(output),
    )
    january_rows = collect_sorted_rows(ranked_df.filter("pickup_month = '2012-01'"))
    cube.monthly_hot_cells(
        spark,
        write_tables(tmp_path / "new", trips=make_monthly_trips("(-74.5,40.905)")),
        str(output),
        "2012-02",
    )

    assert report_lines(output / "pickup_month=2012-01") == [
        ",".join(map(str, row[2:5])) for row in january_rows
    ]
    assert report_lines(output / "pickup_month=2012-02")[0] == "-7450,4090,1"

    cube.monthly_hot_cells(
        spark,
        write_tables(tmp_path / "less", trips=make_monthly_trips("(-74.5,40.5)")[1:]),
        str(output),
    )
    assert [folder.name for folder in output.glob("pickup_month=*")] == [
        "pickup_month=2012-02"
    ]


def test_quadtree_zones_round_trip_through_zone_file(spark, awkward_tables, tmp_path):
    leaves_df = maps.quadtree_zones(spark, awkward_tables, str(tmp_path / "zones"))
    reloaded_df = loading.load_rectangles(
        spark, {"rectangles": str(tmp_path / "zones")}
    )
    box_cols = ("min_x", "min_y", "max_x", "max_y")
    assert collect_sorted_rows(reloaded_df, *box_cols) == collect_sorted_rows(
        leaves_df, *box_cols
    )


def test_cell_pyramid_is_partitioned_by_zoom_level(spark, files, tmp_path):
    maps.cell_pyramid(spark, files, str(tmp_path / "tiles"))
    assert sorted(path.name for path in Path(tmp_path / "tiles").glob("zoom*")) == [
        f"zoom_level={n}" for n in range(8)
    ]
