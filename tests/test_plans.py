"""Tests for skew-resistant query primitives and intermediate data management."""

import random
import threading
from itertools import accumulate
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    expr,
    spark_partition_id,
    when,
)

from earshot import queries
from earshot.operators.aliases import resolve, resolve_for_lookup
from earshot.operators.grouped import group_flat_map, group_reduce
from earshot.operators.listening import get_user_history
from earshot.plans import scratch
from earshot.plans.joins import lookup, join_ranking
from earshot.plans.limits import BROADCAST_ROWS
from earshot.plans.ordering import number_rows, repeat_rows, running_sums, top_per_group
from earshot.plans.scratch import materialize, working_data
from earshot.schema import require_columns
from earshot.sources.stored import read_table
from tests.comparing import collect_sorted_rows


def get_final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_input_files(df) -> list[Path]:
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("key_type", ["bigint", "string"])
def test_lookup_matches_plain_join(spark, how, key_type):
    df = spark.createDataFrame(
        [(1, 1), (1, 2), (None, 3), (-1, 4), (5, 5)], "k INT, v INT"
    )
    lookup_df = spark.createDataFrame(
        [(1, 7), (1, 8), (None, 9), (0, 6)], "k INT, w INT"
    )
    df, lookup_df = (
        side.withColumn("k", col("k").cast(key_type)) for side in (df, lookup_df)
    )
    assert collect_sorted_rows(lookup(df, lookup_df, "k", how)) == collect_sorted_rows(
        df.join(lookup_df, "k", how)
    )


def test_lookup_triggers_skew_join_where_plain_join_does_not(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 40,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id % 997) k", "hash(id) v"
    )
    lookup_df = spark.range(3_000).groupBy((col("id") % 997).alias("k")).count()

    def uses_skew_join(joined) -> bool:
        return "skew=true" in get_final_plan(
            joined.groupBy("k").agg(F.max("v"), F.max("count"))
        )

    assert uses_skew_join(lookup(df, lookup_df, "k", "left"))
    assert not uses_skew_join(df.join(lookup_df, "k", "left"))


def test_lookup_splits_compressible_hot_key_in_new_session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    for size_setting in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{size_setting}", "10k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = session.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, hash(id)) k", "hash(-id) v"
    )
    joined = lookup(
        df, session.range(3_000).selectExpr("int(id) AS k", "id AS w"), "k", "left"
    )
    partition_ids = joined.withColumn("task", spark_partition_id()).toPandas().task
    assert partition_ids.value_counts().max() < 60_000 / 8


def test_alias_map_is_broadcast_only_within_row_limit(spark, small_dir, configure):
    aliases, plays = (
        read_table(spark, small_dir, t) for t in ("artist_aliases", "plays")
    )

    def is_broadcast(limit: int) -> bool:
        configure(
            {"spark.sql.autoBroadcastJoinThreshold": -1, BROADCAST_ROWS.setting: limit}
        )
        joined = plays.join(
            resolve_for_lookup(aliases), expr("artist_id = bad_id"), "left"
        )
        return "BroadcastHashJoin" in get_final_plan(joined)

    n_mapped = resolve(aliases).count()
    assert is_broadcast(n_mapped)
    assert not is_broadcast(n_mapped - 1)


def test_running_sums_are_exact_when_groups_span_partitions(spark, as_if_huge):
    rng = random.Random(0)
    rows = [
        (rng.choice(["hot"] * 6 + [None] * 3 + ["a", "z"]), i, i % 9 - 3)
        for i in range(900)
    ]
    df = spark.createDataFrame(rows, "k STRING, i INT, v INT")
    actual = running_sums(df, ["k"], [desc("i")], {"run": col("v")}, {"all": col("v")})

    expected = set()
    for key in {row[0] for row in rows}:
        group = [row for row in reversed(rows) if row[0] == key]
        sums = list(accumulate(row[2] for row in group))
        expected |= {
            (*row, running_sum, sums[-1]) for row, running_sum in zip(group, sums)
        }
    assert set(collect_sorted_rows(actual)) == expected and actual.count() == len(rows)
    assert (
        max(pq.read_metadata(file).num_rows for file in get_input_files(actual)) < 200
    )


def test_rows_are_numbered_without_gaps(spark, as_if_huge):
    numbered = number_rows(spark.range(-300, 300, 2), [desc("id")], "n", start=0)
    assert collect_sorted_rows(numbered.select("n", "id")) == list(
        enumerate(range(298, -301, -2))
    )


def test_top_per_group_applies_limit_before_shuffle(spark):
    df = spark.range(0, 1_000, 1, 4).withColumn("k", col("id") % 2)
    top = top_per_group(df, ["k"], [desc("id")], 2)
    assert collect_sorted_rows(top) == [
        (996, 0, 2),
        (997, 1, 2),
        (998, 0, 1),
        (999, 1, 1),
    ]
    assert "row_number(), 2, Partial" in get_final_plan(top)


def test_repeat_rows_distributes_large_counts_across_partitions(spark):
    df = spark.createDataFrame([(0,), (-1,), (1,), (200_001,)], "n INT")
    repeated = repeat_rows(df, col("n"), "i").withColumn("task", spark_partition_id())
    summary = repeated.groupBy("n").agg(count("*"), count_distinct("i"), F.max("i"))
    assert collect_sorted_rows(summary) == [
        (1, 1, 1, 0),
        (200_001, 200_001, 200_001, 200_000),
    ]
    assert repeated.select("task").distinct().count() > 4


def test_group_flat_map_exposes_group_totals_to_column_expression(spark, as_if_huge):
    df = spark.range(330).selectExpr(
        "CASE WHEN id < 250 THEN NULL ELSE id % 2 END AS k", "id"
    )
    summaries = expr("array(struct(k, group_size), struct(k, id_total AS group_size))")
    output_expr = when(col("position") == 1, summaries)
    actual = group_flat_map(df, ["k"], output_expr, "k INT, n LONG", ["id"], ["id"])
    assert collect_sorted_rows(actual) == [
        (0, 40),
        (0, sum(range(250, 330, 2))),
        (1, 40),
        (1, sum(range(251, 330, 2))),
        (None, 250),
        (None, sum(range(250))),
    ]
    assert "Arrow" not in get_final_plan(actual)


@pytest.mark.parametrize("piece_rows", [7, 1_000])
def test_group_reduce_is_independent_of_chunk_size(spark, piece_rows):
    df = spark.range(330).selectExpr("IF(id < 300, NULL, id % 2) AS k", "id % 97 AS v")

    def run(partial, merge):
        reduced = group_reduce(
            df, ["k"], partial, merge, "k LONG, v LONG", piece_rows=piece_rows
        )
        return collect_sorted_rows(reduced)

    def make_aggregator(agg_func: str):
        return (
            lambda table: table.group_by("k")
            .aggregate([("v", agg_func)])
            .rename_columns(["k", "v"])
        )

    def take_top_two(table: pa.Table) -> pa.Table:
        return table.sort_by([("v", "descending")])[:2]

    assert run(make_aggregator("count_distinct"), make_aggregator("sum")) == [
        (0, 15),
        (1, 15),
        (None, 97),
    ]
    assert run(take_top_two, take_top_two) == [
        (0, 35),
        (0, 37),
        (1, 36),
        (1, 38),
        *[(None, 96)] * 2,
    ]


def test_join_ranking_shuffles_only_ranks_beyond_broadcast_limit(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1, BROADCAST_ROWS.setting: 5})
    df = spark.range(1_000).selectExpr("id", "IF(id < 990, id % 5, id) AS place")
    actual = join_ranking(
        df, spark.range(995).selectExpr("id AS place", "-id AS v"), "place"
    )
    assert collect_sorted_rows(actual) == collect_sorted_rows(
        df.where("id < 995").selectExpr("id", "place", "-place")
    )
    assert "BroadcastHashJoin" in get_final_plan(actual)


def test_working_data_is_cleaned_up_on_error(spark):
    with pytest.raises(KeyError), working_data(spark):
        materialized = materialize(spark.range(3))
        raise KeyError
    assert not any(file.exists() for file in get_input_files(materialized))


def test_local_fallback_folder_is_rejected_on_cluster():
    with pytest.raises(RuntimeError, match=scratch.SHARED_FOLDER_SETTING):
        scratch.get_fallback_folder("yarn")


def test_require_columns_rejects_missing_or_mistyped_columns(spark):
    df = spark.createDataFrame([], "user_id STRING")
    with pytest.raises(ValueError, match="artist_id is missing"):
        require_columns(df, "artist_id")
    with pytest.raises(TypeError, match="user_id must be"):
        require_columns(df, "user_id")


def test_user_history_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    plan = get_final_plan(
        get_user_history(read_table(spark, small_dir, "plays"), 1500000)
    )
    assert "EqualTo(user_id,1500000)" in plan and "play_count" not in plan
