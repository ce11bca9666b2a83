"""Train/validation splits and negative sampling."""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    greatest,
    least,
    lit,
    rand,
    sqrt,
    when,
)

from earshot.functions.hashing import hash_bucket, portable_hash
from earshot.plans.joins import lookup
from earshot.plans.ordering import repeat_rows, running_sums
from earshot.plans.scratch import materialize
from earshot.schema import PAIR_COLUMNS, require_columns

DEFAULT_SEED = 42
N_BUCKETS = 10_000
TRAIN, VALIDATION = "train", "validation"


def split_by_pair(
    plays: DataFrame, train_fraction: float = 0.9, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a hash ``bucket`` and a split label (``side``), both determined by the user-artist pair."""
    require_columns(plays, *PAIR_COLUMNS)
    bucket = (portable_hash("split", seed, *PAIR_COLUMNS) % N_BUCKETS).cast("int")
    split_label = when(
        col("bucket") < round(train_fraction * N_BUCKETS), TRAIN
    ).otherwise(VALIDATION)
    return plays.withColumn("bucket", bucket).withColumn("side", split_label)


def split_at_random(
    df: DataFrame, weights: Mapping[str, float] | None = None, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a split label (``side``), sampled independently per row using ``weights`` (default 90/10).

    The result is materialized, so the splits stay disjoint and complete across repeated reads and
    executor failures.
    """
    weights = {TRAIN: 0.9, VALIDATION: 0.1} if weights is None else weights
    if sum(weights.values()) <= 0 or min(weights.values()) < 0:
        raise ValueError(
            "weights must not be negative, and at least one must be positive"
        )
    *thresholds, total_weight = accumulate(weights.values())
    split_index = sum(
        ((col("_draw") >= threshold).cast("int") for threshold in thresholds), lit(0)
    )
    # Sort first so that the random values don't depend on the shuffle block fetch order.
    with_random = df.sortWithinPartitions(*df.columns).withColumn(
        "_draw", rand(seed) * total_weight
    )
    return materialize(
        with_random.withColumn("side", lit(list(weights))[split_index]).drop("_draw")
    )


def get_train_validation(split: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the train and validation rows of a split."""
    return split.filter(col("side") == TRAIN), split.filter(col("side") == VALIDATION)


def sample_negatives(
    positives: DataFrame,
    catalog: DataFrame,
    seed: int = DEFAULT_SEED,
    extra_keys: Sequence[str] = (),
    spare: float = 4.0,
) -> DataFrame:
    """Sample one negative artist per distinct positive, for each user (and ``extra_keys``).

    Artists are drawn from ``catalog`` (see ``index_artists``) uniformly and with replacement.
    Draws that match a positive are rejected, and draws per user are capped at the catalogue size.
    ``draw_no`` numbers the accepted draws from 1.

    A user's k-th draw is a hash of (seed, user, k), so draws run in parallel, oversampling by
    ``spare`` standard deviations. Users who still have too few negatives continue in another pass.
    The result is independent of both ``spare`` and partitioning.
    """
    require_columns(positives, *extra_keys, *PAIR_COLUMNS)
    require_columns(catalog, "artist_id", "artist_index")
    keys = [*extra_keys, "user_id"]
    n_artists = catalog.count()
    positives = materialize(positives.select(*keys, "artist_id").distinct())
    exclusions = positives.withColumn("is_rejected", lit(True))
    pending = positives.groupBy(*keys).agg(
        count("*").alias("n_wanted"),
        lit(0).alias("n_drawn"),
        lit(0).alias("n_accepted"),
    )

    accepted_dfs = []
    while True:
        draw_limits = pending.withColumn("stop", _estimate_draw_limit(n_artists, spare))
        attempts = repeat_rows(draw_limits, col("stop") - col("n_drawn"), "attempt")
        attempts = attempts.withColumn("attempt", col("attempt") + col("n_drawn") + 1)
        artist_index = hash_bucket(
            max(n_artists, 1), lit(f"negatives:{seed}"), *keys, "attempt"
        )
        draws = (
            lookup(
                attempts.withColumn("artist_index", artist_index),
                catalog,
                "artist_index",
            )
            .join(exclusions, [*keys, "artist_id"], "left")
            .drop("artist_index", "n_drawn")
        )
        is_accepted = col("is_rejected").isNull()
        draws = running_sums(
            draws, keys, ["attempt"], {"draw_no": is_accepted.cast("int")}
        )
        draws = draws.withColumn("draw_no", col("draw_no") + col("n_accepted"))

        accepted_dfs.append(
            draws.filter(is_accepted & (col("draw_no") <= col("n_wanted")))
        )
        pending = draws.filter(
            f"attempt = stop AND stop < {n_artists} AND draw_no < n_wanted"
        ).select(
            *keys,
            "n_wanted",
            col("stop").alias("n_drawn"),
            col("draw_no").alias("n_accepted"),
        )
        if pending.isEmpty():
            return reduce(DataFrame.union, accepted_dfs).select(
                *keys, "draw_no", "artist_id"
            )


def _estimate_draw_limit(n_artists: int, spare: float) -> Column:
    n_remaining = col("n_wanted") - col("n_accepted")
    acceptance_rate = greatest(n_artists - col("n_wanted"), lit(1)) / max(n_artists, 1)
    n_draws = (
        n_remaining + spare * (sqrt(n_remaining * (1 - acceptance_rate)) + 0.25)
    ) / acceptance_rate
    return least(ceil(col("n_drawn") + n_draws), lit(n_artists))


def cold_start_report(split: DataFrame) -> DataFrame:
    """Summarize validation rows by whether their user and artist appear in the training set.

    Always returns four rows, one per combination.
    """
    train, validation = get_train_validation(split)
    flag_columns = {"user_id": "user_seen", "artist_id": "artist_seen"}
    for key, flag in flag_columns.items():
        seen_ids = train.select(key, lit(True).alias(flag)).distinct()
        validation = lookup(validation, seen_ids, key, "left").fillna(
            False, subset=[flag]
        )
    placeholder_rows = split.sparkSession.range(0, 4, 1, 1).selectExpr(
        "id < 2 AS user_seen", "id % 2 = 0 AS artist_seen", "0 AS play_count"
    )
    return (
        validation.unionByName(placeholder_rows, allowMissingColumns=True)
        .groupBy(*flag_columns.values())
        .agg(
            count("user_id").alias("n_rows"),
            count_distinct("user_id").alias("n_users"),
            count_distinct("artist_id").alias("n_artists"),
            F.sum("play_count").alias("total_plays"),
        )
    )
