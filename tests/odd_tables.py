"""Small test tables of edge-case rows. All names and malformed lines are synthetic."""

import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from tests.brute_force import name_id

LINE_COLUMNS = [("line_no", pa.int64()), ("line", pa.string())]
CELL_COLUMNS = [
    ("user_name", pa.string()),
    ("artist", pa.string()),
    ("score", pa.float64()),
    ("generation", pa.int32()),
]
COLUMNS = {
    "play_counts": [
        ("user_name", pa.string()),
        ("artist", pa.string()),
        ("plays", pa.int32()),
        ("folder", pa.string()),
    ],
    "play_lines": LINE_COLUMNS,
    "delta_lines": LINE_COLUMNS,
    "rating_lines": LINE_COLUMNS,
    "request_lines": [
        ("request_no", pa.int64()),
        ("received_at", pa.timestamp("us")),
        ("line", pa.string()),
    ],
    "user_factors": [("user_id", pa.int64()), ("features", pa.list_(pa.float32()))],
    "artist_factors": [("artist_id", pa.int64()), ("features", pa.list_(pa.float32()))],
    "recommendation_cells": CELL_COLUMNS,
    "recommendation_puts": [("put_no", pa.int64()), *CELL_COLUMNS],
}

# "Aa" and "BB" hash to the same ID. The last two sort differently by code point and by UTF-16 unit.
EDGE_CASE_NAMES = [
    "",
    "Aa",
    "BB",
    "a\u00a0",
    '"q\\',
    "x::y",
    "p:##:q",
    "r:",
    "\ufeffbom",
    "\U0001f3b8",
]
USERS = [*EDGE_CASE_NAMES, *(f"user {i}" for i in range(20))]
ARTISTS = [
    *EDGE_CASE_NAMES,
    "long " * 400 + "name",
    *(f"Artist {i}" for i in range(35)),
]
FOLDERS = ["training"] * 3 + ["validation", "test"]
PLAY_COUNT_STRINGS = [
    "7",
    "007",
    "+3",
    "-001",
    " 12 ",
    "5.0",
    "",
    " ",
    "x",
    "2147483648",
    "-2147483648",
    "٣",
]
FLOAT_STRINGS = [
    "2.5",
    " 1e-3 ",
    "NaN",
    "-Infinity",
    "1,5",
    ".5",
    "5.",
    "1e999",
    "1d",
    "inf",
    "",
    "+4",
]


def build_tables():
    """Return deterministic test rows keyed by table name."""
    rng = random.Random(7)
    return {
        "play_counts": _play_counts(rng),
        "play_lines": _with_line_numbers(_play_lines(rng)),
        "delta_lines": _with_line_numbers(_delta_lines(rng)),
        "rating_lines": _with_line_numbers(_rating_lines(rng)),
        "request_lines": _requests(rng),
        "user_factors": _vectors(
            rng, [*USERS[:-4], "guest", "silent", "not in the base"]
        ),
        "artist_factors": _vectors(rng, [*ARTISTS[:-5], "not in the base"]),
        "recommendation_cells": list(
            {cell[:2]: cell for cell in _cells(rng, 150)}.values()
        ),
        "recommendation_puts": _puts(rng),
    }


def write(output_dir, tables):
    """Write every table to ``output_dir`` as Parquet. Tables with no rows are written empty."""
    for name, columns in COLUMNS.items():
        write_rows(output_dir / f"{name}.parquet", columns, tables.get(name, []))
    return str(output_dir)


def write_rows(path, columns, rows):
    schema = pa.schema(columns)
    records = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def _add_random_padding(rng, name):
    return (
        rng.choice(["", "", "", " ", "\x00\x1f"])
        + name
        + rng.choice(["", "", "", "  ", "\x01"])
    )


def _play_counts(rng):
    plays = [("guest", artist, 3) for artist in ARTISTS[2:]] + [
        ("guest", ARTISTS[12], 1)
    ] * 90
    for user in USERS:
        for artist in rng.choices(ARTISTS, k=rng.randint(1, 14)):
            plays.append(
                (
                    _add_random_padding(rng, user),
                    _add_random_padding(rng, artist),
                    rng.randint(0, 40),
                )
            )
    plays += [("silent", "Aa", 0), ("silent", "unrated", -3)]
    plays += [("gloomy", "BB", -1), ("gloomy", "", -2)]
    plays += [("loud", "Artist 1", 2**31 - 1)] * 3
    plays += [(None, "Aa", 1), ("Aa", None, 1), ("Aa", "BB", None), (None, None, None)]
    plays += [
        (f"link {i}", f"scene {i + offset}", 2) for i in range(12) for offset in (0, 1)
    ]
    plays += [("hermit", "hermit", 5)]
    return [(*row, rng.choice(FOLDERS)) for row in plays]


def _pairs(rng, count):
    users = [*USERS, "guest", "newcomer", "silent"]
    artists = [*ARTISTS, "new\trelease", "+ %2B"]
    return [
        (
            _add_random_padding(rng, rng.choice(users)),
            _add_random_padding(rng, rng.choice(artists)),
        )
        for _ in range(count)
    ]


def _play_lines(rng):
    lines = [
        f"{user}\tkey\t{artist}\t{rng.randint(1, 30)}"
        for user, artist in _pairs(rng, 200)
    ]
    lines += [f"user {count}\t\tArtist 1\t{count}" for count in PLAY_COUNT_STRINGS]
    incomplete_lines = [
        "",
        "\t\t\t",
        "a\tb\tc",
        "a\tb\tc\t\t\textra",
        "\t\t\t4",
        "z\t\tAa\t0",
    ]
    return [*lines, *lines[:5], *incomplete_lines]


def _delta_lines(rng):
    lines = [f"{user}:##:1:##:{artist}:##:2:##:9" for user, artist in _pairs(rng, 80)]
    truncated_lines = ["", "a:##:1", "a:##:1:##:", "a:##:1:##::##:"]
    truncated_lines += ["a:##:1:##::##:x", "a:##::##: ", "a:##:##:b"]
    return [*lines, *truncated_lines, *["user 3:##:0:##:Artist 2"] * 50]


def _rating_lines(rng):
    lines = [
        f"{user}:##:{name_id(user)}:##:{artist}:##:{name_id(artist)}:##:{rng.uniform(0, 10)}"
        for user, artist in _pairs(rng, 120)
    ]
    lines += [
        f" u :##:1:##:a:##:{artist_id}:##:{rating}:##:extra"
        for artist_id, rating in enumerate(FLOAT_STRINGS)
    ]
    lines += [f"u:##:{count}:##:a:##:2:##:1.0" for count in PLAY_COUNT_STRINGS]
    return [
        *lines,
        *lines[:3],
        "",
        "u:##:1:##:a:##:2",
        "u:##:1:##:a:##:2:##:",
        "u::1::a::2::1.0",
    ]


def _requests(rng):
    lines = [f"{user}::clock::key::{artist}" for user, artist in _pairs(rng, 150)]
    lines += ["guest::::::Artist 3"] * 70
    lines += [
        "",
        "::",
        ":::",
        "user 1",
        "ghost::1::2::",
        "a::1::2::::x",
        "b:::::::",
        "::::::Aa",
    ]
    rng.shuffle(lines)
    # The log spans three days, including the daylight saving gap in the test time zone.
    start = datetime(2025, 3, 8, 23, 59, 58)
    timestamps = [
        start
        + timedelta(
            hours=hour, seconds=rng.randint(0, 6), milliseconds=rng.choice([0, 999])
        )
        for hour in rng.choices([0, 2, 2.5, 13, 24], k=len(lines))
    ]
    return [(3 * i - 50, *row) for i, row in enumerate(zip(timestamps, lines))]


def _vectors(rng, names):
    ids = sorted({name_id(name) for name in names})
    vectors = [[rng.randint(-32, 32) / 16 for _ in range(10)] for _ in ids]
    vectors[3] = [0.0] * 10
    vectors[5] = vectors[9] = vectors[-2]
    return list(zip(ids, vectors))[::-1]


def _cells(rng, count):
    users = [*USERS[:14], USERS[-1], " user 1", *["guest"] * 6]
    scores = [-0.0, -1.5, 0.1, 7.0]
    return [
        (rng.choice(users), rng.choice(ARTISTS), rng.choice(scores), rng.randint(1, 4))
        for _ in range(count)
    ]


def _puts(rng):
    puts = [(put_no, *cell) for put_no, cell in enumerate(_cells(rng, 250))]
    return puts + puts[::7]


def _with_line_numbers(lines):
    return [(2 * i + 10, line) for i, line in enumerate(lines)]
