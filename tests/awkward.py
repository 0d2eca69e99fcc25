"""Edge-case test data: boundaries, ties, heavily duplicated rows, extreme values and malformed text.

All data here, including the malformed text, is synthetic.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import arrow_table, sample_data_path, make_trip

FIRST_ID = 5_000_000

INVALID_POINTS = [
    *(
        None,
        "",
        " ",
        "1",
        "1,",
        ",1",
        "1;2",
        "1 2,3",
        "1,2\n",
        "\t1,2",
        "1e,2",
        ".,1",
        "+-1,2",
    ),
    *(
        "NaN,1",
        "1,Infinity",
        "1d,2f",
        "0x1p3,1",
        "1_0,2",
        "−1,2",
        "١,٢",
        "4.5°,1",
        "1e7,0",
        "0,-1e999",
    ),
]
EDGE_CASE_POINTS = [
    " .5 , 5. ",
    "+4E1,-0",
    "-0.0,0e99",
    "1,2,words",
    "1,2,",
    "9999999.9,-9999999.9",
    f"0.{'3' * 300},1e-400",
]
INVALID_TIMES = [
    *(
        None,
        "",
        "2012-02-30 10:00:00",
        "2011-02-29 10:00:00",
        "2012-01-01 24:00:00",
        "2012-01-01 23:59:60",
    ),
    *(
        "2012-01-01",
        "2012-1-1 1:00:00",
        "2012-01-01T10:00:00",
        "2012-01-01 10:00:00.5",
        "2012-01-01 10:00:00Z",
    ),
    *("2012-01-01 10:00:00\n", "0000-01-01 00:00:00", "2012-13-01 00:00:00"),
]
# In New York, the first timestamp falls in the DST gap and the second in the DST overlap.
EDGE_CASE_TIMES = [
    *(
        "2012-03-11 02:30:00",
        "2012-11-04 01:30:00",
        " 2012-02-29 12:30:00 ",
        "2011-12-31 23:59:59",
    ),
    *(
        "2012-03-31 23:59:59",
        "2012-04-01 00:00:00",
        "1969-12-31 23:59:59",
        "1582-10-10 00:00:00",
        "9999-12-31 23:59:59",
    ),
]


def write_edge_case_tables(folder: Path) -> str:
    """Write the smallest sample tables with edge-case rows randomly mixed in, and return the output path."""
    rng = random.Random(7)
    trips = _trips(rng)
    tables = {
        "trips": trips,
        "trip_lines": _assign_ids(("awkward.csv", line) for line in _generate_lines()),
        "trip_fixes": _generate_corrections(),
        "points": _assign_ids((text, 'a "label"') for text in _generate_points(rng)),
        "sites": _assign_ids((text,) for text in _generate_points(rng)[::2]),
        "stands": _assign_ids(
            (text,)
            for text in ["-73.99,40.75", "-73.99,40.75", "-73.97,40.75", "0,0", "x"]
        ),
        "rectangles": _assign_ids((text,) for text in _generate_rectangles(rng)),
        "zones": _assign_ids((text,) for text in _zones()),
        "geofences": _assign_ids(_fences()),
        "query_requests": _assign_ids(_generate_requests(rng)),
    }
    for name, rows in tables.items():
        edge_cases = arrow_table(name, rows)
        table = pa.concat_tables(
            [
                pq.read_table(f"{sample_data_path('sf0.001')}/{name}.parquet").cast(
                    edge_cases.schema
                ),
                edge_cases,
            ]
        )
        pq.write_table(
            table.take(rng.sample(range(table.num_rows), table.num_rows)),
            folder / f"{name}.parquet",
        )
    return str(folder)


def _assign_ids(rows) -> list[tuple]:
    return [(FIRST_ID + index, *row) for index, row in enumerate(rows)]


def _generate_points(rng: random.Random) -> list[str | None]:
    duplicates = ["-88.3,32.3"] * 60
    cluster = [
        f"{rng.gauss(-88.3, 0.03):.6f},{rng.gauss(32.3, 0.03):.6f}" for _ in range(200)
    ]
    lattice = [f"{i / 10},{j / 50}" for i in range(-3, 6) for j in range(-3, 4)]
    collinear = [f"{10 + step * 0.007:.3f},5" for step in range(120)]
    lon_lat_extremes = [
        "180,0",
        "-180,0",
        "179.99,0.01",
        "-179.99,0",
        "0,90",
        "120,89.99",
        "-60,89.99",
        "180.01,0",
        "5,-90",
    ]
    query_boundaries = [
        "-93.63173,33.0183",
        "-93.359203,33.219456",
        "-93.3592029,33.1",
        "-87.331492,32.324142",
    ]
    return [
        *duplicates,
        *cluster,
        *lattice,
        *collinear,
        *lon_lat_extremes,
        *query_boundaries,
        *INVALID_POINTS,
        *EDGE_CASE_POINTS,
        "(1,2)",
    ]


def _generate_rectangles(rng: random.Random) -> list[str | None]:
    corners = [(rng.gauss(-88.33, 0.01), rng.gauss(32.27, 0.01)) for _ in range(60)]
    overlapping = [
        f"{x:.4f},{y:.4f},{x + 0.06:.4f},{y + 0.05:.4f}" for x, y in corners
    ] + ["-88.3,32.3,-88.2,32.4"] * 30
    corner_touching = [
        f"{20 + step},{step},{21 + step},{step + 1}" for step in range(25)
    ]
    edge_cases = [
        "0,0,0,0",
        "0.1,-1,0.1,1",
        "-1,0.02,1,0.02",
        "0.5,0.06,0.3,0",
        "-180,4.99,180,5",
        "-1e6,-9e6,9999999.9,-80",
    ]
    return [
        *overlapping,
        *corner_touching,
        *edge_cases,
        ' 0, 0 ,.2,2e-2,"extra"',
        "0,2,2,0",
        "0,0,NaN,2",
        "0,0,2",
        " ",
        "",
        None,
    ]


def _zones() -> list[str | None]:
    box = "-73.99,40.75,-73.98,40.76"
    return [
        box,
        box,
        f" {box} ",
        f'{box},"\U0001f695"',
        f"{box},！",
        "-73.99,40.75,-73.99,40.75",
        "-1,-1,1,1",
        None,
    ]


def _trips(rng: random.Random) -> list[dict]:
    points = [
        *INVALID_POINTS,
        *EDGE_CASE_POINTS,
        "(-73.93,40.76)",
        "(-74.5,40.5)",
        "(-73.695,40.905)",
        "(-73.69,40.7)",
    ]
    points += [
        "((-73.99),(40.75))",
        ")-73.98,40.76(",
        "(0,0)",
        "(-1e-20,45)",
        "(-180,-90)",
        "(180,0)",
    ]
    overrides = [{"pickup_point": point} for point in points] + [
        {"pickup_time": time} for time in INVALID_TIMES + EDGE_CASE_TIMES
    ]
    overrides += [
        {"passenger_count": count}
        for count in ("1.0", " 9 ", "1e0", "2.5", "10", "0", "1,2", "two")
    ]
    overrides += [
        {"received_at": datetime(2012, 1, 16, 12) + timedelta(microseconds=offset)}
        for offset in (0, 1)
    ]
    for _ in range(150):
        start = datetime(2012, 3, 11, 1, 50) + timedelta(seconds=20 * rng.randrange(90))
        near_stand = f"({-73.99 + rng.randrange(4) * 0.0005:.4f},{40.75 + rng.randrange(3) * 0.0005:.4f})"
        end = start + timedelta(minutes=rng.randrange(12))
        overrides.append(
            {
                "pickup_time": str(start),
                "pickup_point": near_stand,
                "dropoff_time": str(end),
                "received_at": end,
            }
        )
    defaults = {
        "dropoff_time": "2012-01-15 12:05:00",
        "dropoff_point": "(-73.99,40.75)",
        "passenger_count": "2",
    }
    trips = [
        {**make_trip(FIRST_ID + index, **defaults), **override}
        for index, override in enumerate(overrides)
    ]
    return trips + trips[-1:] * 300


def _generate_lines() -> list[str | None]:
    lines = [
        f"V;{time};;;;(-73.99,40.75)"
        for time in INVALID_TIMES + EDGE_CASE_TIMES
        if time and "\n" not in time
    ]
    return [
        *lines,
        None,
        "",
        " ",
        ";;;;",
        ";;;;;",
        '"V;2012-01-05 10:00:00;;;;(-73.99,40.75);;;;',
        "V;2012-01-05 10:00:00;;;;",
    ]


def _generate_corrections() -> list[tuple]:
    earlier_ts = datetime(2012, 5, 1)
    later_ts = datetime(2012, 5, 2)
    new_pickup = ("2012-01-02 03:04:05", "(0.5,0.5)")
    corrections = [
        *[
            (FIRST_ID + 60, "delete", None, None, earlier_ts),
            (FIRST_ID + 60, "upsert", *new_pickup, later_ts),
        ],
        *[
            (FIRST_ID + 61, "upsert", *new_pickup, later_ts),
            (FIRST_ID + 61, "delete", *new_pickup, later_ts),
        ],
        *[
            (FIRST_ID + 62, "upsert", None, "nowhere", earlier_ts),
            (FIRST_ID + 62, "DELETE", None, None, later_ts),
        ],
        *[
            (FIRST_ID + 63, None, *new_pickup, later_ts),
            (1, "upsert", *new_pickup, earlier_ts),
            (2, "delete", None, None, earlier_ts),
        ],
    ]
    return _assign_ids(corrections) * 2


def _fences() -> list[tuple]:
    box = "-73.99,40.75,-73.98,40.76"
    noon = datetime(2012, 1, 15, 12)
    epsilon = timedelta(microseconds=1)
    intervals = [
        (None, None),
        (noon, None),
        (None, noon),
        (noon, noon),
        (noon, noon + epsilon),
        (noon + epsilon, None),
    ]
    return [(box, *interval) for interval in intervals] + [
        (box, datetime(2012, 3, 11, 2), datetime(2012, 3, 11, 2, 10)),
        (None,),
    ]


def _generate_requests(rng: random.Random) -> list[tuple]:
    range_args = [
        "  0,0,1,1 ",
        "0,1,1,0",
        "1,1,0,0,x",
        "0, 0,1,1",
        "0,0,1",
        "",
        None,
        "-9e6,-9e6,9e6,9e6",
    ]
    distance_args = [
        "0,0 0",
        "0,0   .1",
        "0,0 -1",
        "0,0 -0",
        "0,0 1,2",
        "0,0",
        "0,0 1 2",
        "0 1",
        "0,0\t1",
        "0,0 9e6",
        "0,0 1e7",
    ]
    distance_args += [f"{rng.gauss(-88.3, 0.02):.4f},32.3 0.05" for _ in range(40)] + [
        "-88.3,32.3 0.05"
    ] * 10
    invalid_requests = [
        (name, "0,0 1")
        for name in (None, " distancequery", "dİstancequery", "distancequery\n")
    ]
    return [
        *[("RangeQuery", text) for text in range_args],
        *[("DISTANCEquery", text) for text in distance_args],
        *invalid_requests,
    ]
