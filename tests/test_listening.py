"""Tests for approximate aggregates and overlaps, checked against error bounds or brute force."""

import random

import numpy as np
import pytest
from earshot.operators.catalog import count_quantiles
from earshot.operators.listening import rolling_listeners
from tests.comparing import collect_sorted_rows

PLAYS_SCHEMA = "user_id LONG, artist_id LONG, play_count INT"


def assert_quantiles_are_close(actual, plays):
    counts = {
        artist: np.sort(rows.play_count) for artist, rows in plays.groupby("artist_id")
    }
    assert sorted(row.artist_id for row in actual) == sorted(counts)
    for row in actual:
        values = counts[row.artist_id]
        assert (row.n_rows, row.max_count) == (len(values), values[-1])
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = np.flatnonzero(values == estimate) + 1
            assert (
                np.abs(ranks - quantile * len(values)).min() <= 0.001 * len(values) + 1
            )


def test_quantiles_merge_across_partitions_for_large_groups(spark):
    plays = spark.range(0, 200_000, 1, 16).selectExpr(
        "id % 2 artist_id", "hash(id) play_count"
    )
    assert_quantiles_are_close(count_quantiles(plays).collect(), plays.toPandas())


def test_rolling_listeners_is_within_tolerance_at_high_cardinality(spark):
    events = spark.range(400_000).selectExpr(
        "id AS user_id",
        "1L AS artist_id",
        "1 AS play_count",
        "TIMESTAMP_NTZ'2024-03-01' + make_dt_interval(int(id % 10)) AS played_at",
    )
    actual = [
        row[2] for row in collect_sorted_rows(rolling_listeners(events.union(events)))
    ]
    assert actual == pytest.approx(
        [40_000 * min(day, 7) for day in range(1, 11)], rel=0.04
    )
