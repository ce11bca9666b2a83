"""Tests for alias resolution, transitive closure, connected components and fuzzy matching."""

import random

import pytest

from earshot.operators import alias_graph, aliases
from earshot.operators.spelling import suggest_aliases
from tests.comparing import collect_sorted_rows


def create_aliases_df(spark, links):
    rows = [(seq, *link) for seq, link in enumerate(links)]
    return spark.createDataFrame(rows[::-1], "seq LONG, bad_id LONG, good_id LONG")


@pytest.mark.parametrize(
    ("links", "expected"),
    [
        ([(1, 2), (2, 3), (3, 4)], [(1, 3), (2, 4), (3, 4)]),
        ([(5, 6), (6, 5)], [(5, 5), (6, 6)]),
        ([(7, 7), (None, 1), (1, None)], []),
        ([(8, 9), (8, 10), (8, 8)], [(8, 10)]),
        ([(11, 12), (12, 13), (13, 11)], [(11, 13), (12, 11), (13, 12)]),
    ],
    ids=["chain", "two-cycle", "unusable", "conflict", "three-cycle"],
)
def test_resolve_follows_latest_alias_one_extra_hop(spark, links, expected):
    assert (
        collect_sorted_rows(aliases.resolve(create_aliases_df(spark, links)))
        == expected
    )


def test_canonicalize_does_not_merge_rows_mapped_to_same_artist(spark):
    alias_map = aliases.resolve(create_aliases_df(spark, [(1, 2), (2, 3), (3, 4)]))
    plays = spark.createDataFrame(
        [(1, 1, 2), (1, 2, 5), (1, 3, 7), (1, 99, 1), (1, 2, None)],
        "user_id INT, artist_id INT, play_count INT",
    )
    expected = [(1, 3, 2), (1, 4, 5), (1, 4, 7), (1, 99, 1)]
    assert collect_sorted_rows(aliases.canonicalize(plays, alias_map)) == expected


@pytest.mark.parametrize(("tail", "cycle"), [(300, 0), (70, 2), (1, 64), (33, 37)])
@pytest.mark.parametrize("shuffled", [False, True])
def test_transitive_closure_resolves_to_root_or_min_cycle_id(
    spark, tail, cycle, shuffled
):
    ids = list(range(tail + cycle))
    if shuffled:
        random.Random(tail).shuffle(ids)
    links = list(zip(ids, ids[1:] + ids[tail : tail + 1]))
    if cycle:
        expected = [(id_, min(ids[tail:]), None, True) for id_ in ids]
    else:
        expected = [
            (id_, ids[-1], tail - 1 - i, False) for i, id_ in enumerate(ids[:-1])
        ]
    assert collect_sorted_rows(
        alias_graph.transitive_closure(create_aliases_df(spark, links))
    ) == sorted(expected)


def test_connected_components_handle_long_paths_and_hubs(spark):
    path = random.Random(0).sample(range(-200, 200), 400)
    links = list(zip(path, path[1:])) + [
        (spoke, 5_000) for spoke in range(1_000, 1_300)
    ]
    components = alias_graph.find_connected_components(create_aliases_df(spark, links))
    summary = components.groupBy("group_id", "group_size", "n_canonical").count()
    assert collect_sorted_rows(summary) == [(-200, 400, 398, 400), (1_000, 301, 1, 301)]


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, start=1):
        previous, row = row, [i]
        for j, b in enumerate(right, start=1):
            row.append(min(row[-1] + 1, previous[j] + 1, previous[j - 1] + (a != b)))
    return row[-1]


def test_suggest_aliases_matches_brute_force(spark):
    rng = random.Random(0)
    names = [
        (rng.randrange(150), "".join(rng.choices("ab\U0001f3b8", k=rng.randint(4, 7))))
        for _ in range(220)
    ]
    totals = {artist: rng.randint(-2, 6) for artist in range(140)}
    candidates = [
        ((-totals[a], a), name) for a, name in names if a in totals and len(name) >= 5
    ]
    best = {}
    for sort_key, name in candidates:
        for other_key, other_name in candidates:
            if (
                other_key < sort_key
                and (distance := edit_distance(name, other_name)) <= 1
            ):
                best[sort_key[1]] = min(
                    best.get(sort_key[1], (2,)), (distance, other_key)
                )
    actual = suggest_aliases(
        spark.createDataFrame(list(totals.items()), "artist_id LONG, total_plays LONG"),
        spark.createDataFrame(names, "artist_id LONG, name STRING"),
    )
    assert collect_sorted_rows(actual) == sorted(
        (bad_id, good_key[1], d) for bad_id, (d, good_key) in best.items()
    )


def test_suggest_aliases_does_not_truncate_long_names(spark):
    prefix = "na" * 20_000
    names = [(1, prefix + "xy"), (2, prefix.upper() + "xz"), (3, prefix + "qq")]
    actual = suggest_aliases(
        spark.createDataFrame(
            [(1, 9), (2, 8), (3, 7)], "artist_id LONG, total_plays LONG"
        ),
        spark.createDataFrame(names, "artist_id LONG, name STRING"),
    )
    assert collect_sorted_rows(actual) == [(2, 1, 1)]
