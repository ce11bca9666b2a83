"""Small test tables. All IDs, names and malformed lines in this module are synthetic."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

LONG = pa.int64()
INT = pa.int32()
TEXT = pa.string()
TIME = pa.timestamp("us")
VECTOR_TYPE = pa.list_(pa.float32())

HOT_USER, HOT_ARTIST = 7, 3
USER_IDS = [-(2**63), -5, *range(36), 2**40, 2**63 - 1]
ARTIST_IDS = [-(2**63), -9, *range(56), 2**33, 2**63 - 1]

ARTIST_NAMES = [
    None,
    "",
    " \t",
    "abba",
    "Unknown Artist",
    "unknown  artist ",
    "unknown\tartists",
    "Marble Arch",
    "Marble Arc",
    "arble Arch",
    "Marbel Arch",
    "Beyoncé",
    "Beyonce\u0301",
    "Beyonce",
    "Жуки \U0001f3b8",
    "жуки \U0001f3b9",
    "two\nlines",
    "two lines",
    "la" * 700,
    "la" * 350 + "x" + "la" * 350,
]
VALID_NUMBERS = [
    "1",
    "2",
    "3",
    "+4",
    "005",
    "-9",
    "0",
    "7",
    "2147483647",
    "-2147483648",
]
INVALID_NUMBERS = [
    "",
    " 1",
    "1.0",
    "x",
    "+",
    "2147483648",
    "9" * 30,
    "\u0661",
    "1\u2028",
    "1\x00",
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, pa.Table]:
    """Generate every stored table with hot keys, nulls, duplicates, ties and extreme values."""
    rng = random.Random(seed)

    def random_user_id(nullable: bool = True) -> int | None:
        return (
            HOT_USER
            if rng.random() < 0.33
            else rng.choice(USER_IDS + [None] * nullable)
        )

    def random_artist_id(nullable: bool = True) -> int | None:
        return (
            HOT_ARTIST
            if rng.random() < 0.2
            else rng.choice(ARTIST_IDS + [None] * nullable)
        )

    def random_play_count() -> int | None:
        return rng.choice([1, 1, 1, 1, 2, 2, 3, 9, 0, -2, None])

    def random_score() -> float | None:
        special_values = [None, math.nan, math.inf, -math.inf, 0.0, -0.0]
        return rng.choice([*special_values, 0.5, 0.5, 1.5, -2.0, rng.random()])

    def random_timestamp() -> datetime:
        # These dates span the start of daylight saving time in New York and a week boundary.
        minutes = 30 * rng.randrange(12)
        micros = rng.choice([0, 0, 1, -1])
        return datetime(2024, 3, rng.choice([10, 11])) + timedelta(
            0, 60 * minutes, micros
        )

    def generate_factors(ids: list[int]) -> list[tuple]:
        shared_vectors = [[0.0] * 10, [0.3] * 10, [0.6] * 10, [-0.3] * 10]
        random_vectors = ([rng.gauss(0, 0.5) for _ in range(10)] for _ in ids)
        vectors = (
            rng.choice(shared_vectors) if rng.random() < 0.3 else vector
            for vector in random_vectors
        )
        return [row for row in zip(ids, vectors) if row[0] % 5 != 4]

    def generate_raw_lines(
        separator: str, n_fields: int, last_field_values: list[str] = VALID_NUMBERS
    ) -> pa.Table:
        def random_line() -> str:
            fields = [
                *rng.choices(VALID_NUMBERS, k=n_fields - 1),
                rng.choice(last_field_values),
            ]
            if rng.random() < 0.3:
                fields[rng.randrange(n_fields)] = rng.choice(INVALID_NUMBERS)
            fields = (fields * 2)[: rng.choice([n_fields] * 8 + [0, 1, n_fields + 1])]
            return separator.join(fields) + rng.choice(
                ["", "", "", "  ", "\t", "\u00a0"]
            )

        return _build_shuffled_table(
            [(3 * i - 9, random_line()) for i in range(200)],
            rng,
            line_no=LONG,
            line=TEXT,
        )

    plays = [
        (random_user_id(), random_artist_id(), random_play_count()) for _ in range(900)
    ]
    events = [
        (
            i,
            random_user_id(),
            random_artist_id(),
            random_play_count(),
            rng.choice([random_timestamp()] * 9 + [None]),
            random_timestamp(),
        )
        for i in range(400)
    ]
    requests = [
        (
            i,
            random_user_id(),
            rng.choice([None, -1, 0, 1, 3, 20, 2**31 - 1]),
            random_timestamp(),
        )
        for i in range(60)
    ]
    trials = [
        (
            random_user_id(False),
            random_artist_id(False),
            scorer,
            rng.random() < 0.5,
            random_score(),
        )
        for scorer in rng.choices(["a", "A", "a ", "ä"], k=700)
    ]
    trials += [(1, 1, "only positives", True, 1.0)]
    trials += [(1, 1, "one", True, 1.0), (1, 2, "one", False, 0.0)]
    alias_pairs = [(i, i + 1) for i in range(20, 33)] + [
        (40, 41),
        (41, 40),
        (39, 40),
        (44, 44),
    ]
    alias_pairs += [
        (rng.choice([None, *ARTIST_IDS[:16], ARTIST_IDS[-1]]), random_artist_id())
        for _ in range(14)
    ]
    single_line_names = [name for name in ARTIST_NAMES if name and "\n" not in name]
    return {
        "plays": _build_shuffled_table(
            plays + plays[:60], rng, user_id=LONG, artist_id=LONG, play_count=INT
        ),
        "artists": _build_shuffled_table(
            [(rng.choice(ARTIST_IDS), name) for name in ARTIST_NAMES * 3],
            rng,
            artist_id=LONG,
            name=TEXT,
        ),
        "artist_aliases": _build_shuffled_table(
            [(2 * i - 7, *pair) for i, pair in enumerate(alias_pairs)],
            rng,
            seq=LONG,
            bad_id=LONG,
            good_id=LONG,
        ),
        "play_lines": generate_raw_lines(" ", 3),
        "artist_lines": generate_raw_lines("\t", 2, single_line_names),
        "alias_lines": generate_raw_lines("\t", 2),
        "play_events": _build_shuffled_table(
            events + events[:40],
            rng,
            event_id=LONG,
            user_id=LONG,
            artist_id=LONG,
            play_count=INT,
            played_at=TIME,
            received_at=TIME,
        ),
        "rec_requests": _build_shuffled_table(
            requests + requests[:9],
            rng,
            request_id=LONG,
            user_id=LONG,
            how_many=INT,
            requested_at=TIME,
        ),
        "user_factors": _build_shuffled_table(
            generate_factors(USER_IDS), rng, user_id=LONG, features=VECTOR_TYPE
        ),
        "artist_factors": _build_shuffled_table(
            generate_factors(ARTIST_IDS), rng, artist_id=LONG, features=VECTOR_TYPE
        ),
        "trial_scores": _build_shuffled_table(
            trials + trials[:50],
            rng,
            user_id=LONG,
            artist_id=LONG,
            scorer=TEXT,
            is_positive=pa.bool_(),
            score=pa.float64(),
        ),
    }


def generate_clustered_plays(
    n_users: int = 200, n_artists: int = 100
) -> list[tuple[int, int, int]]:
    """Generate plays for four user clusters, each limited to a disjoint quarter of the artists."""
    rng = random.Random(1)
    return [
        (user_id, artist_id, 1 + (user_id + artist_id) % 5)
        for user_id in range(n_users)
        for artist_id in range(n_artists)
        if user_id % 4 == artist_id % 4 and rng.random() < 0.6
    ]


def write_tables(folder: Path, tables: dict[str, pa.Table]) -> str:
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def write_dump(folder: Path, plays=(), artists=(), aliases=()) -> str:
    files = {
        "user_artist_data.txt": plays,
        "artist_data.txt": artists,
        "artist_alias.txt": aliases,
    }
    folder.mkdir()
    for name, lines in files.items():
        (folder / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(folder)


def _build_shuffled_table(
    rows: list[tuple], rng: random.Random, **column_types: pa.DataType
) -> pa.Table:
    shuffled_rows = rng.sample(rows, len(rows))
    return pa.table(
        list(map(list, zip(*shuffled_rows))), schema=pa.schema(column_types)
    )
