"""Listening activity: the play matrix, user histories, favourites and rolling listener counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    date_add,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    posexplode,
    sequence,
    struct,
    when,
    zeroifnull,
)

from earshot.functions.clock import day_of
from earshot.operators.aliases import filter_complete_plays, map_artists
from earshot.operators.catalog import attach_names
from earshot.operators.grouped import group_flat_map
from earshot.plans.joins import lookup
from earshot.schema import PAIR_COLUMNS, PLAY_COLUMNS, require_columns


def select_pairs(df: DataFrame) -> DataFrame:
    """Select the user and artist id columns, keeping duplicates."""
    require_columns(df, *PAIR_COLUMNS)
    return df.select(*PAIR_COLUMNS)


def get_user_history(plays: DataFrame, user_id: int) -> DataFrame:
    """Return the ``artist_id`` of every play row for the given user."""
    return select_pairs(plays).filter(col("user_id") == user_id).select("artist_id")


def filter_by_users(df: DataFrame, users: DataFrame) -> DataFrame:
    """Return the rows whose ``user_id`` is in ``users``."""
    return lookup(df, users.select("user_id").distinct(), "user_id", "left_semi")


def count_users(df: DataFrame) -> int:
    return df.select("user_id").distinct().count()


def get_histories_with_names(
    plays: DataFrame, users: DataFrame, artists: DataFrame
) -> DataFrame:
    """Return the distinct artists played by each of ``users``, joined to their names in ``artists``."""
    return attach_names(filter_by_users(select_pairs(plays), users).distinct(), artists)


def sum_plays_by_pair(plays: DataFrame) -> DataFrame:
    """Sum ``play_count`` per user-artist pair as a 64-bit integer."""
    require_columns(plays, *PLAY_COLUMNS)
    return plays.groupBy(*PAIR_COLUMNS).agg(F.sum("play_count").alias("play_count"))


def max_plays_by_pair(plays: DataFrame) -> DataFrame:
    """Return the maximum ``play_count`` per user-artist pair, enough to tell whether it was played."""
    require_columns(plays, *PLAY_COLUMNS)
    return plays.groupBy(*PAIR_COLUMNS).agg(F.max("play_count").alias("play_count"))


def build_play_matrix(plays: DataFrame, alias_map: DataFrame) -> DataFrame:
    """Compute total plays, row count and distinct original id count per user and canonical artist."""
    return (
        map_artists(filter_complete_plays(plays), alias_map)
        .groupBy(*PAIR_COLUMNS)
        .agg(
            F.sum("play_count").alias("play_count"),
            count("*").alias("n_rows"),
            count_distinct("tagged_id").alias("n_tags"),
        )
    )


def find_favourite_artists(plays: DataFrame) -> DataFrame:
    """Find the fewest artists that cover at least half of each user's plays, ranked by play count."""
    play_count = col("play_count")
    user_total = col("play_count_total")
    is_favourite = 2 * (col("play_count_so_far") - play_count) < user_total
    output_row = struct(
        "user_id", "position", "artist_id", play_count, play_count / user_total
    )
    return group_flat_map(
        sum_plays_by_pair(plays).filter(play_count > 0),
        ["user_id"],
        when(is_favourite, array(output_row)),
        "user_id BIGINT, position INT, artist_id BIGINT, play_count BIGINT, share DOUBLE",
        order=[desc("play_count"), "artist_id"],
        sums=["play_count"],
    )


def rolling_listeners(
    events: DataFrame, days: int = 7, precision: int = 14
) -> DataFrame:
    """Estimate each artist's distinct listeners over the trailing ``days``, for each day with plays.

    One HyperLogLog sketch of at most 2^``precision`` buckets is built per artist and day, then
    merged across the window. This avoids shuffling the raw events or duplicating them per window.
    """
    valid_events = events.filter(col("play_count") > 0).dropna(
        subset=[*PAIR_COLUMNS, "played_at"]
    )
    daily_sketches = valid_events.groupBy(
        "artist_id", day_of("played_at").alias("day")
    ).agg(hll_sketch_agg("user_id", precision).alias("sketch"))
    return (
        daily_sketches.withColumn("age", explode(sequence(lit(0), lit(days - 1))))
        .groupBy("artist_id", date_add("day", "age").alias("play_date"))
        .agg(hll_union_agg("sketch").alias("sketch"), F.min("age").alias("age"))
        .filter(col("age") == 0)
        .select(
            "artist_id", "play_date", hll_sketch_estimate("sketch").alias("n_listeners")
        )
    )


def profile_plays(plays: DataFrame) -> DataFrame:
    """Profile each column of the raw plays in one scan: null count, range, cardinality and mode.

    ``n_wide`` counts the values that overflow a signed 32-bit integer.
    """
    require_columns(plays, *PLAY_COLUMNS)
    value, frequency = col("value"), col("n")
    value_counts = (
        plays.select(posexplode(array(*[col(c).cast("long") for c in PLAY_COLUMNS])))
        .toDF("column", "value")
        .groupBy("column", "value")
        .agg(count("*").alias("n"))
    )
    placeholder_rows = plays.sparkSession.range(0, len(PLAY_COLUMNS), 1, 1).select(
        "id", lit(None), lit(0)
    )
    most_frequent = F.min(
        when(value.isNotNull(), struct((-frequency).alias("minus_n"), value))
    )
    return (
        value_counts.union(placeholder_rows)
        .groupBy(
            lit(list(PLAY_COLUMNS))[col("column").cast("int")].alias("column_name")
        )
        .agg(
            F.sum(frequency).alias("n_rows"),
            F.sum(when(value.isNull(), frequency).otherwise(0)).alias("n_null"),
            count(value).alias("n_distinct"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.sum(when(value <= 0, frequency).otherwise(0)).alias("n_not_positive"),
            F.sum(
                when(~value.between(-(2**31), 2**31 - 1), frequency).otherwise(0)
            ).alias("n_wide"),
            most_frequent["value"].alias("top_value"),
            zeroifnull(-most_frequent["minus_n"]).alias("n_top"),
        )
    )
