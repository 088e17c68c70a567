"""Test dataset builders. All rows, titles and malformed lines are synthetic."""

import math
import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

_ID = pa.int64()
_TEXT = pa.string()
_INSTANT = pa.timestamp("us", "UTC")
_PAIR_FIELDS = {"user_id": _ID, "movie_id": _ID}
_RATING_FIELDS = {**_PAIR_FIELDS, "rating": pa.float64(), "rated_at": _ID}
SCHEMAS = {
    "ratings": _RATING_FIELDS,
    "probe_ratings": _RATING_FIELDS,
    "holdout_ratings": _RATING_FIELDS,
    "movies": {"movie_id": _ID, "title": _TEXT, "genres": _TEXT},
    "rating_lines": {"line_no": _ID, "file_name": _TEXT, "line": _TEXT},
    "movie_lines": {"line_no": _ID, "line": _TEXT},
    "rating_feed": {**_RATING_FIELDS, "received_at": _INSTANT},
    "score_requests": {"request_id": _ID, **_PAIR_FIELDS, "requested_at": _INSTANT},
}

MAX_ID = 2**63 - 1

DIRTY_MOVIES = [
    (1, "Alpha (1995)", "Action|Comedy"),
    (2, "Beta, The (2017)", "Horror"),
    (3, '"Gamma" Days (Jours) (2017)', "Horror|IMAX"),
    (4, "Delta: Part 2 (2000)", "(no genres listed)"),
    (5, "Épsilon 🎬 [2016]", "Comedy"),
    (6, "Just Out (2018)", "Comedy|Action"),
    (7, "Not Out Yet (2021)", "Drama|Drama|"),
    (8, "Trailing Space (1999) ", " Drama|drama"),
    (9, "Up", ""),
    (10, None, None),
    (11, "1984", "War|Warrior"),
    (12, "2015🎬", "(no genres listed)|Sci-Fi"),
    (13, "Other Digits (١٩٩٥)", "|"),
    (14, "Signed (+199)", "Ｚ|🎬"),
    (15, "Range (2007-)", "Film-Noir|Western|Fantasy"),
    (16, "Old (0000)", "Drama"),
    (17, "Recent (2014)", "Drama"),
    (0, "Zero (2013)", "Drama|War"),
    (MAX_ID, "Far Away (2012)", "Sci-Fi"),
    (99, "Never Rated (2001)", "Musical"),
]

DIRTY_RATING_LINES = [
    "",
    "   ",
    "\t",
    "user::movie::rating::seconds",
    "1,2,3,4",
    "1::2::3",
    "1::2::3::4::",
    "1::2::3::4::5",
    "::::::",
    "::2::3::4",
    "1::m2::3::4",
    "1:::2::3::4",
    "1::2:::3::4",
    "+1::2::3::4",
    "-1::2::3::4",
    "١::2::3::4",
    "1\t::2::3::4",
    "1 1::2::3::4",
    "1234567890123456789::2::3::4",
    "123456789012345678::2::3::1234567890123456789",
    " 007 :: 0002 :: 03.50 :: 0 ",
    "1::2::::",
    "1::2::NaN::NA",
    "1::2::3,5::4.0",
    "1::2::.5::-4",
    "1::2::5.::4 ",
    "1::2::1e1::4 ",
    "1::2::4d::4",
    "1::2::-1::4",
    '"1::2::3::4',
]

DIRTY_MOVIE_LINES = [
    "1::Alpha (1995)::Action|Comedy",
    "2::Beta, The (2017)::horror",
    "6::A::B (2001)::Drama",
    "7::Short (1999)",
    '8::"Open \\ (1990)::War',
    "",
    "9:::Colon (2002):::Drama",
    "10",
    " 020 :: Padded (2003) :: Drama ",
    "m21::Lettered (2004)::Drama",
    "::No Id (2005)::Drama",
    "3::First Title (2006)::Comedy",
    "3::Ζεύς 🎬 (2006)::Comedy",
    "5::Copied (2007)::Drama",
    "5::Copied (2007)::Drama",
]


def write_tables(output_dir, **rows_by_table) -> str:
    """Write all eight tables to `output_dir` as Parquet. Omitted tables are written empty."""
    for name, columns in SCHEMAS.items():
        rows = [
            dict(zip(columns, row, strict=True)) for row in rows_by_table.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def generate_dirty_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate small tables with invalid values, hot movie and user keys, and a heavily duplicated row."""
    rng = random.Random(seed)
    user_ids = [*range(-2, 45), 2**40, MAX_ID, *[3] * 20]
    movie_ids = [*range(0, 22), MAX_ID, *[2] * 12]
    rating_values = [step / 2 for step in range(1, 11)] * 5
    rating_values += [None, math.nan, math.inf, -math.inf, -1.0, 0.0, 2.75, 10.0]
    edge_case_timestamps = [
        None,
        0,
        -5,
        1,
        1230767999,
        1230768000,
        253402300799,
        253402300800,
        MAX_ID,
    ]

    def generate_ratings(n, new_users=(), new_movies=()):
        rows = []
        for _ in range(n):
            typical_timestamp = rng.randrange(1_100_000_000, 1_300_000_000)
            rated_at = (
                rng.choice(edge_case_timestamps)
                if rng.random() < 0.1
                else typical_timestamp
            )
            pair = rng.choice([*user_ids, *new_users]), rng.choice(
                [*movie_ids, *new_movies]
            )
            rows.append((*pair, rng.choice(rating_values), rated_at))
        return rows + rng.sample(rows, n // 20)

    def generate_timestamp():
        return datetime(2019, 1, 1, tzinfo=UTC) + timedelta(hours=6 * rng.randrange(20))

    def format_line(row):
        return "::".join("" if field is None else str(field) for field in row)

    # In the history, user 50 and movie 50 appear only in rows without a valid rating.
    invalid_ratings = [(50, 1, None, 5), (1, 50, math.nan, 5)]
    cold_start_ids = {"new_users": range(50, 56), "new_movies": [50, 51, 99]}
    feed = generate_ratings(150, **cold_start_ids)
    history = (
        generate_ratings(500) + [(4, 3, 4.0, 1_200_000_000)] * 250 + invalid_ratings
    )
    feed += history[:20] + [
        (user_id, movie_id, 0.5, rated_at)
        for user_id, movie_id, _, rated_at in feed[:20]
    ]
    lines = [format_line(row) for row in generate_ratings(400)] + DIRTY_RATING_LINES * 2
    file_names = ["a.dat", "b c.dat", "_ü=%41.dat"]
    return {
        "ratings": history,
        "probe_ratings": generate_ratings(200, **cold_start_ids),
        "holdout_ratings": generate_ratings(120, **cold_start_ids),
        "movies": DIRTY_MOVIES,
        "rating_lines": [
            (3 * i, rng.choice(file_names), text) for i, text in enumerate(lines)
        ],
        "movie_lines": list(enumerate(DIRTY_MOVIE_LINES))[::-1],
        "rating_feed": [(*row, generate_timestamp()) for row in feed + feed[:30]],
        "score_requests": [
            (
                request_id,
                None if request_id % 9 == 0 else user_id,
                movie_id,
                generate_timestamp(),
            )
            for request_id, (user_id, movie_id, _, _) in enumerate(
                generate_ratings(100, **cold_start_ids)
            )
        ],
    }
