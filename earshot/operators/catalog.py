"""Indexing, popularity statistics and name lookups for played artists."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bool_and,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    lit,
    percentile_approx,
    when,
)

from earshot.functions.text import is_blank
from earshot.plans.joins import lookup
from earshot.plans.ordering import number_rows, running_sums, top_overall
from earshot.schema import require_columns


def index_artists(df: DataFrame) -> DataFrame:
    """Return the distinct artists in ``df`` with a contiguous, 0-based ``artist_index`` in id order."""
    require_columns(df, "artist_id")
    return number_rows(
        df.select("artist_id").distinct(), ["artist_id"], "artist_index", start=0
    )


def artist_totals(plays: DataFrame) -> DataFrame:
    """Compute ``total_plays`` per artist, the score used by the popularity baseline."""
    require_columns(plays, "artist_id", "play_count")
    return plays.groupBy("artist_id").agg(F.sum("play_count").alias("total_plays"))


def artist_audiences(plays: DataFrame) -> DataFrame:
    """Compute ``total_plays`` and the distinct user count (``n_listeners``) per artist."""
    return plays.groupBy("artist_id").agg(
        F.sum("play_count").alias("total_plays"),
        count_distinct("user_id").alias("n_listeners"),
    )


def popularity_order() -> list[Column]:
    return [desc("total_plays"), asc("artist_id")]


def get_top_artists(totals: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` artists by total plays, with their ``position``."""
    return top_overall(totals, popularity_order(), n)


def chart(totals: DataFrame) -> DataFrame:
    """Rank all artists by total plays, adding ``position`` and ``cumulative_plays``."""
    sum_exprs = {"position": lit(1), "cumulative_plays": col("total_plays")}
    return running_sums(totals, [], popularity_order(), sum_exprs)


def count_quantiles(plays: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Compute the median, 90th and 99th percentile and maximum ``play_count`` per artist.

    Percentiles come from mergeable sketches, with a relative rank error of at most 1/``accuracy``.
    """
    stats = plays.groupBy("artist_id").agg(
        count("*").alias("n_rows"),
        percentile_approx("play_count", [0.5, 0.9, 0.99], accuracy).alias("quantiles"),
        F.max("play_count").alias("max_count"),
    )
    quantiles = [
        col("quantiles")[i].alias(name) for i, name in enumerate(("p50", "p90", "p99"))
    ]
    return stats.select("artist_id", "n_rows", *quantiles, "max_count")


def filter_artists_by_id(artists: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of ``artists`` whose id is in ``ids``, which may contain duplicates."""
    return lookup(artists, ids.select("artist_id").distinct(), "artist_id", "left_semi")


def attach_names(
    df: DataFrame, artists: DataFrame, keep_unnamed: bool = False
) -> DataFrame:
    """Add the artist's ``name``, producing one output row per matching row in ``artists``."""
    require_columns(artists, "artist_id", "name")
    names = artists.select("artist_id", "name")
    return lookup(df, names, "artist_id", "left" if keep_unnamed else "inner")


def deduplicate_names(artists: DataFrame) -> DataFrame:
    """Return one row per artist, keeping the lexicographically smallest non-null name."""
    return artists.groupBy("artist_id").agg(F.min("name").alias("name"))


def find_name_issues(plays: DataFrame, artists: DataFrame) -> DataFrame:
    """Find played artists with a ``missing``, ``blank`` or ``repeated`` name.

    The result includes each artist's listener count and total plays.
    """
    name_stats = artists.groupBy("artist_id").agg(
        count("*").alias("n_name_rows"),
        bool_and(is_blank(col("name"))).alias("all_blank"),
    )
    problem = (
        when(col("n_name_rows").isNull(), "missing")
        .when(col("all_blank"), "blank")
        .when(col("n_name_rows") > 1, "repeated")
    )
    return (
        artist_audiences(plays)
        .join(name_stats, "artist_id", "left")
        .select(
            "artist_id",
            problem.alias("problem"),
            coalesce("n_name_rows", lit(0)).alias("n_name_rows"),
            "n_listeners",
            "total_plays",
        )
        .filter(col("problem").isNotNull())
    )
