"""A small, complete set of synthetic raw tables covering the edge cases each format allows.

All names, lines and corrupt records are synthetic test data. Every fact table is skewed: one key
or location accounts for about a third of the rows.
"""

from __future__ import annotations

import random
import re
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from reelgrid.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "decimal(3,2)": pa.decimal128(3, 2),
}
LARGE_ID = 2**62
USER_IDS = [-7, *range(1, 30), LARGE_ID]
MOVIE_IDS = [*range(0, 48, 2), LARGE_ID + 1]

EDGE_CASE_RATING_LINES = [
    None,
    "",
    "\r",
    "userid::movieid::rating::ts",
    "1::2::3",
    "1::2::3::4::5",
    "1:::2::3::4",
    "1::2::NaN::4",
    "1::2::1e999::4",
    "1::2::3d::4",
    "1::2.0::3::4",
    "١::2::3::4",
    "9223372036854775808::2::3::4",
    "9" * 5000,
    "\ufeff1::2::3::4",
    "-9223372036854775808::+002::.5e0::-4",
    " 1\t::\x002\r:: 5. ::4\n\r",
    "1::2::-0::4",
    "1::2::1.67::4",
    "1::2::3.33::4",
    "1::2::5.0000001::4",
]
EDGE_CASE_POINTS = [
    None,
    "",
    "1",
    "1\t2",
    "NaN,1",
    "1,Infinity",
    "1e999,0",
    "0x10,1",
    "1f,2",
    "0,0",
    "-0.0,-0",
    "0.06,0.08",
    "-0.03,0.04\tlabel, with a comma",
    " +1e-2 , .01 ,extra",
    "3.4e38,-3.4e38",
    "3.3e38,-3.4e38",
    "-93.63173,33.219456",
    "-93.5,33.1\r",
    "-88.331492,33.324142",
]
EDGE_CASE_BOXES = [
    None,
    "",
    "1,2,3",
    "1,,3,4",
    "1,2,3,NaN",
    "0,0,0,0",
    "-0.0,0,0.0,1",
    "180,90,-180,-90",
    "-3.4e38,-3.4e38,3.4e38,-3.3e38",
    " -74.1,40.6, -73.9,40.8 ,extra\tlabel",
    '-74.1,40.6,-73.9,40.8,"quoted" é 😀',
    "-74.1,40.6,-73.9,40.8,\uffee",
    "-74.1,40.6,-73.9,40.8\r",
    "\x00-74.1,40.6,-73.9,40.8,back\\slash",
    "-74,40.7,-74,40.7",
]
EDGE_CASE_TRIP_POINTS = [
    None,
    "",
    "(,)",
    "(NaN,NaN)",
    "(-74.0",
    "(0,0)",
    "(-0.0,0)",
    "((-74.5),(40.5),0)",
    "-73.69000001,40.90999999",
    "(-73.69,40.91)",
    "(3.4e38,40.7)",
    "(180,90)",
    "(-180,-90)",
]
EDGE_CASE_TIMES = [
    None,
    "",
    "2011-02-31 10:00:00",
    "2011-01-01 24:00:00",
    "2011-01-01 10:00:60",
    "2011-01-01",
    "2011-01-01T10:00:00",
    "2011-01-01\n10:00:00",
    "2011-01-01 10:00:00\n",
    " 2011-01-01 10:00:00",
    "0000-01-01 10:00:00",
    "0001-01-03 00:00:00",
    "1582-10-10 12:30:00",
    "2011-03-13 02:30:00",
    "2012-12-31 23:59:59",
]


def _maybe_edge_case(rng: random.Random, edge_cases: list, default):
    return rng.choice(edge_cases) if rng.random() < 0.06 else default


def _sample_skewed(rng: random.Random, values: list):
    return _maybe_edge_case(
        rng, [None, 999], values[1] if rng.random() < 0.33 else rng.choice(values)
    )


def _catalogue(rng: random.Random) -> dict[str, list[tuple]]:
    titles = [
        "Same",
        "Same",
        "",
        " padded ",
        'a,"b"\tc\r\nd\\n\\',
        "\\N",
        "[withdrawn] Gone",
        "Été",
    ]
    genres = ["Comedy", "Romance", "Comedy", "comedy", "Comedy ", "Horror", "Unused"]
    return {
        "users": [
            (user_id, rng.choice(["A", "", "B", "[closed]", "[Closed]"]))
            for user_id in USER_IDS
        ],
        "movies": [
            (movie_id, titles[i % len(titles)]) for i, movie_id in enumerate(MOVIE_IDS)
        ],
        "genres": list(enumerate(genres)),
        "taginfo": list(enumerate(["spam", "Spam", "", "fun", "fun", "unused"])),
    }


def _generate_fact_tables(rng: random.Random) -> dict[str, list[tuple]]:
    def sample_rating() -> Decimal | None:
        return _maybe_edge_case(
            rng,
            [None, Decimal(-1), Decimal("9.99"), Decimal("3.33")],
            sample_half_star_rating(),
        )

    def sample_half_star_rating() -> Decimal:
        return Decimal(rng.choice([*range(11), *[8, 9, 10] * 5])) / 2

    def sample_user_movie_ids() -> tuple:
        return _sample_skewed(rng, USER_IDS), _sample_skewed(rng, MOVIE_IDS[:-2])

    def sample_timestamp() -> int | None:
        return _maybe_edge_case(rng, [None], rng.randrange(5))

    lines = [
        "{}::{}::{}::{}\r".format(
            *sample_user_movie_ids(), sample_rating(), rng.randrange(5)
        )
        for _ in range(150)
    ]
    lines += EDGE_CASE_RATING_LINES + ["1::12345::2::1"]
    return {
        "ratings": [
            (*sample_user_movie_ids(), sample_rating(), sample_timestamp())
            for _ in range(900)
        ]
        + [(1, 2, Decimal(4), 1)] * 40,
        "tags": [
            (
                *sample_user_movie_ids(),
                _sample_skewed(rng, list(range(5))),
                sample_timestamp(),
            )
            for _ in range(150)
        ],
        "hasagenre": [
            (_sample_skewed(rng, MOVIE_IDS), _sample_skewed(rng, list(range(6))))
            for _ in range(90)
        ],
        "rating_log": [
            (seq, rng.choice([-1, 0, 0, 0, 4]), line)
            for seq, line in zip(rng.sample(range(-500, 10**6), len(lines)), lines)
        ],
    }


def _generate_spatial_tables(rng: random.Random) -> dict[str, list[tuple]]:
    def sample_point_near(x: float, y: float, stddev: float) -> str:
        return f"{rng.gauss(x, stddev):.2f},{rng.gauss(y, stddev):.2f}"

    def sample_clustered_point() -> str:
        return sample_point_near(
            *rng.choice([(0, 0), (-74, 40.7), (-93.5, 33.1), (-88, 33)]), 0.07
        )

    def sample_trip_point() -> str:
        valid_point = (
            "(-74,40.7)"
            if rng.random() < 0.33
            else f"({sample_point_near(-74, 40.7, 0.03)})"
        )
        return _maybe_edge_case(rng, EDGE_CASE_TRIP_POINTS, valid_point)

    def sample_pickup_time() -> str:
        month = rng.choice([1, 3])
        day = rng.choice([1, 2, 3, 5, 6, 30, 31])
        return f"2011-{month:02d}-{day:02d} {rng.choice([0, 12, 15]):02d}:30:00"

    def make_trip(pickup_time: str | None, pickup_point: str | None) -> tuple:
        vendor = rng.choice(
            [
                None,
                "",
                "V",
                '"open',
                'mid"dle',
                'semi;colon "and" quote\\',
                "two\nlines",
            ]
        )
        return (
            vendor,
            pickup_time,
            None,
            "1",
            "",
            pickup_point,
            sample_trip_point(),
            rng.choice([None, "", "cash"]),
            "5",
        )

    trips = [make_trip(sample_pickup_time(), sample_trip_point()) for _ in range(400)]
    trips += [make_trip(pickup_time, "(-74,40.7)") for pickup_time in EDGE_CASE_TIMES]
    trips += [
        make_trip(sample_pickup_time(), pickup_point)
        for pickup_point in EDGE_CASE_TRIP_POINTS
    ] + [(None,) * 9]
    trips += rng.sample(trips, 60)
    zones = [
        f"{sample_point_near(-74, 40.7, 0.03)},{sample_point_near(-74, 40.7, 0.03)}"
        for _ in range(20)
    ]
    geometry = {
        "points": [sample_clustered_point() for _ in range(150)]
        + ["-74,40.7"] * 70
        + EDGE_CASE_POINTS,
        "rectangles": [
            f"{sample_clustered_point()},{sample_clustered_point()}" for _ in range(40)
        ]
        + zones
        + EDGE_CASE_BOXES * 2,
        "zones": zones
        + zones[:3]
        + [box for box in EDGE_CASE_BOXES if box != "180,90,-180,-90"],
    }
    tables = {name: [(line,) for line in lines] for name, lines in geometry.items()}
    return {
        name: [
            (row_id, *row)
            for row_id, row in zip(rng.sample(range(-50, 5000), len(rows)), rows)
        ]
        for name, rows in (tables | {"trips": trips}).items()
    }


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    return _catalogue(rng) | _generate_fact_tables(rng) | _generate_spatial_tables(rng)


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each table to ``data_dir`` as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema_ddl in SCHEMAS.items():
        fields = [
            (column, _ARROW_TYPES[dtype])
            for column, dtype in re.findall(r"(\w+) (\S+[^, ])", schema_ddl)
        ]
        rows = [dict(zip(dict(fields), row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(fields)), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
