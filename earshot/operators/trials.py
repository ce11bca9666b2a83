"""Offline evaluation that compares recommenders by their scores.

Throughout this module, ``user_aucs`` is the output of ``user_auc`` grouped by ``scorer``.
"""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    percentile,
    row_number,
    sequence,
    sqrt,
    stddev_samp,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from earshot.functions.hashing import uniform_hash
from earshot.operators.auc import drop_missing, mean_auc, user_auc
from earshot.operators.sampling import DEFAULT_SEED
from earshot.plans.blocks import repartition_for_fanout
from earshot.plans.scratch import materialize


def rank_scorers(scores: DataFrame) -> DataFrame:
    """Rank scorers by mean AUC under two missing-score policies: ``as_given``, ``drop_missing``."""
    keys = ["policy", "scorer"]
    scores_by_policy = {"as_given": scores, "drop_missing": drop_missing(scores)}
    as_given, cleaned = (
        df.withColumn("policy", lit(policy)) for policy, df in scores_by_policy.items()
    )
    all_scorers = scores.select("scorer").distinct()
    all_scorers = all_scorers.withColumn("policy", explode(lit(list(scores_by_policy))))
    user_aucs = user_auc(as_given.union(cleaned), keys)
    mean_aucs = mean_auc(
        user_aucs.unionByName(all_scorers, allowMissingColumns=True), keys
    )
    rank_window = Window.partitionBy("policy").orderBy(
        F.round("auc", 9).desc(), "scorer"
    )
    return mean_aucs.drop("n_positives").withColumn(
        "position", row_number().over(rank_window)
    )


def compare_scorers(user_aucs: DataFrame) -> DataFrame:
    """Summarize paired AUC differences (``scorer_a`` minus ``scorer_b``) over users both scored.

    Each user has one row per scorer and scorers are few, so the self-join is linear in user count.
    """
    user_aucs = materialize(user_aucs.select("user_id", "scorer", "auc"))
    left, right = (
        user_aucs.toDF("user_id", f"scorer_{side}", f"auc_{side}") for side in "ab"
    )
    auc_diff = col("auc_a") - col("auc_b")
    return (
        left.join(right, "user_id")
        .filter(col("scorer_a") < col("scorer_b"))
        .groupBy("scorer_a", "scorer_b")
        .agg(
            F.count("*").alias("n_users"),
            count_if(auc_diff > 0).alias("n_a_better"),
            count_if(auc_diff < 0).alias("n_b_better"),
            count_if(auc_diff == 0).alias("n_equal"),
            avg(auc_diff).alias("mean_diff"),
            (stddev_samp(auc_diff) / sqrt(F.count("*"))).alias("std_error"),
        )
    )


def auc_by_activity(user_aucs: DataFrame, plays: DataFrame) -> DataFrame:
    """Aggregate AUC by distinct artists played, in buckets starting at 0, 1, 2, 4, 8, ..."""
    artist_counts = plays.groupBy("user_id").agg(
        count_distinct("artist_id").alias("n_artists")
    )
    highest_bit = expr("shiftleft(1L, length(bin(n_artists)) - 1)")
    return (
        user_aucs.join(artist_counts, "user_id", "left")
        .groupBy("scorer", zeroifnull(highest_bit).alias("band_start"))
        .agg(
            F.count("*").alias("n_users"),
            avg("auc").alias("mean_auc"),
            (F.sum("n_correct") / F.sum("n_pairs")).alias("pooled_auc"),
        )
    )


def bootstrap_interval(
    user_aucs: DataFrame,
    n_resamples: int = 500,
    level: float = 0.95,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute a percentile confidence interval for each scorer's mean AUC by resampling users.

    Uses the Poisson bootstrap (Hanley and MacGibbon, 2006). User weights are independent within a
    resample, so each task can pre-aggregate its users to one pair of sums per resample.
    """
    user_aucs = materialize(user_aucs.select("scorer", "user_id", "auc"))
    weight = _sample_poisson(col("draw"))
    resamples = (
        repartition_for_fanout(user_aucs, "scorer", "user_id")
        .withColumn("stream", xxhash64(lit(f"bootstrap:{seed}"), "scorer", "user_id"))
        .withColumn("resample", explode(sequence(lit(1), lit(n_resamples))))
        .withColumn("draw", uniform_hash("stream", "resample"))
        .groupBy("scorer", "resample")
        .agg(try_divide(F.sum(weight * col("auc")), F.sum(weight)).alias("mean"))
    )
    quantiles = [(1 - level) / 2, (1 + level) / 2]
    intervals = resamples.groupBy("scorer").agg(
        percentile("mean", quantiles).alias("ends")
    )
    sample_stats = user_aucs.groupBy("scorer").agg(
        F.count("*").alias("n_users"),
        avg("auc").alias("mean"),
        F.min("auc").alias("lowest"),
        F.max("auc").alias("highest"),
    )

    def clamp_to_range(estimate: Column) -> Column:
        return greatest("lowest", least("highest", coalesce(estimate, "mean")))

    return sample_stats.join(intervals, "scorer").select(
        "scorer",
        "n_users",
        clamp_to_range(col("mean")).alias("auc"),
        clamp_to_range(col("ends")[0]).alias("auc_low"),
        clamp_to_range(col("ends")[1]).alias("auc_high"),
    )


def _sample_poisson(uniform_draw: Column) -> Column:
    """Convert a uniform draw to a Poisson(1) count using the inverse CDF.

    Counts are capped at 16, as the probability of a larger one is below double precision.
    """
    first_threshold, *thresholds = accumulate(
        math.exp(-1) / math.factorial(k) for k in range(16)
    )
    count = when(uniform_draw < first_threshold, 0)
    for k, threshold in enumerate(thresholds, start=1):
        count = count.when(uniform_draw < threshold, k)
    return count.otherwise(16)
