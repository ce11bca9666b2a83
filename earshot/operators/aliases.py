"""Resolve misspelt artist ids to canonical ids and report on the impact."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    max_by,
    when,
)

from earshot.plans.joins import broadcast_if_small, lookup
from earshot.schema import PLAY_COLUMNS, require_columns


def get_latest_targets(alias_records: DataFrame) -> DataFrame:
    """Return the latest record by ``seq`` for each ``bad_id``, ignoring null ids and self-aliases."""
    require_columns(alias_records, "seq", "bad_id", "good_id")
    return (
        alias_records.filter(col("bad_id") != col("good_id"))
        .groupBy("bad_id")
        .agg(max_by("good_id", "seq").alias("good_id"), F.max("seq").alias("seq"))
    )


def resolve_one_hop(targets: DataFrame, all_targets: DataFrame) -> DataFrame:
    """Replace each direct target with its own direct target, if it has one."""
    next_hops = all_targets.select(
        col("bad_id").alias("good_id"), col("good_id").alias("next_id")
    )
    return lookup(targets, next_hops, "good_id", "left").select(
        "bad_id", coalesce("next_id", "good_id").alias("canonical_id")
    )


def resolve(alias_records: DataFrame) -> DataFrame:
    """Build the alias map (``bad_id``, ``canonical_id``) by following each latest target one more hop.

    This is not a transitive closure: 1→2, 2→3, 3→4 maps 1 to 3. Apply the map to an id only once.
    """
    targets = get_latest_targets(alias_records)
    return resolve_one_hop(targets, targets)


def resolve_for_lookup(alias_records: DataFrame) -> DataFrame:
    """Compute the alias map once and add a broadcast hint if it is small.

    Spark can't estimate the size of a self-join, so it would otherwise shuffle all plays first.
    """
    return broadcast_if_small(resolve(alias_records))


def map_artists(df: DataFrame, alias_map: DataFrame) -> DataFrame:
    """Apply the alias map to ``artist_id`` once, keeping the original id as ``tagged_id``."""
    require_columns(alias_map, "bad_id", "canonical_id")
    targets = alias_map.select(col("bad_id").alias("artist_id"), "canonical_id")
    id_columns = {
        "tagged_id": col("artist_id"),
        "artist_id": coalesce("canonical_id", "artist_id"),
    }
    return (
        lookup(df, targets, "artist_id", "left")
        .withColumns(id_columns)
        .drop("canonical_id")
    )


def filter_complete_plays(plays: DataFrame) -> DataFrame:
    """Return the plays with a non-null user, artist and play count."""
    require_columns(plays, *PLAY_COLUMNS)
    return plays.select(*PLAY_COLUMNS).filter(
        " AND ".join(f"{column} IS NOT NULL" for column in PLAY_COLUMNS)
    )


def canonicalize(plays: DataFrame, alias_map: DataFrame) -> DataFrame:
    """Return complete plays with canonical artist ids. Duplicate user-artist pairs are not merged."""
    return map_artists(filter_complete_plays(plays), alias_map).select(*PLAY_COLUMNS)


def totals_by_tagged_id(plays: DataFrame) -> DataFrame:
    """Count rows and sum plays per original artist id.

    Applying the alias map to these aggregates is much cheaper than applying it to the raw plays.
    """
    return (
        filter_complete_plays(plays)
        .groupBy("artist_id")
        .agg(count("*").alias("n_rows"), F.sum("play_count").alias("total_plays"))
    )


def canonical_totals(plays: DataFrame, alias_map: DataFrame) -> DataFrame:
    """Compute ``total_plays`` per canonical artist directly from the raw plays."""
    mapped_totals = map_artists(totals_by_tagged_id(plays), alias_map)
    return mapped_totals.groupBy("artist_id").agg(
        F.sum("total_plays").alias("total_plays")
    )


def diff_alias_maps(old_map: DataFrame, new_map: DataFrame) -> DataFrame:
    """Return the ids that two maps resolve differently. An id missing from a map resolves to itself."""
    old = old_map.select(
        col("bad_id").alias("artist_id"), col("canonical_id").alias("old_id")
    )
    new = new_map.select(
        col("bad_id").alias("artist_id"), col("canonical_id").alias("new_id")
    )
    return (
        old.join(new, "artist_id", "full")
        .withColumns(
            {name: coalesce(name, "artist_id") for name in ("old_id", "new_id")}
        )
        .filter(col("old_id") != col("new_id"))
    )


def audit_aliases(
    alias_records: DataFrame, artists: DataFrame, plays: DataFrame
) -> DataFrame:
    """Report each ``bad_id``'s mapping status and its record, distinct target and play row counts.

    ``status`` is ``ignored`` (no valid alias record), ``loop`` (it maps to itself), ``unfinished``
    (its target is still an alias), ``unknown_target`` (its target has no artist row) or ``ok``.
    """
    valid_target = when(col("good_id") != col("bad_id"), col("good_id"))
    record_counts = (
        alias_records.filter(col("bad_id").isNotNull())
        .groupBy("bad_id")
        .agg(
            count("*").alias("n_statements"),
            count_distinct(valid_target).alias("n_targets"),
        )
    )
    alias_map = resolve(alias_records)
    play_row_counts = totals_by_tagged_id(plays).select(
        col("artist_id").alias("bad_id"), "n_rows"
    )
    alias_flags = (
        alias_map.select(
            col("bad_id").alias("canonical_id"), lit(True).alias("is_alias")
        )
        .union(artists.select("artist_id", lit(False)))
        .groupBy("canonical_id")
        .agg(bool_or("is_alias").alias("is_alias"))
    )
    status = (
        when(col("n_targets") == 0, "ignored")
        .when(col("canonical_id") == col("bad_id"), "loop")
        .when(col("is_alias"), "unfinished")
        .when(col("is_alias").isNull(), "unknown_target")
        .otherwise("ok")
    )
    return (
        record_counts.join(
            lookup(alias_map, alias_flags, "canonical_id", "left"), "bad_id", "left"
        )
        .join(play_row_counts, "bad_id", "left")
        .select(
            "bad_id",
            "n_statements",
            "n_targets",
            "canonical_id",
            status.alias("status"),
            coalesce("n_rows", lit(0)).alias("n_play_rows"),
        )
    )


def compute_merge_impact(plays: DataFrame, alias_map: DataFrame) -> DataFrame:
    """Compute the plays and listeners gained by each artist that has plays under an alias.

    A new listener has rows only under alias ids; a split listener has rows under multiple ids.
    """
    is_remapped = col("tagged_id") != col("artist_id")
    variant_stats = (
        map_artists(totals_by_tagged_id(plays), alias_map)
        .groupBy("artist_id")
        .agg(
            count_if(is_remapped).alias("n_variants"),
            F.sum(when(is_remapped, 0).otherwise(col("total_plays"))).alias(
                "own_plays"
            ),
            F.sum(when(is_remapped, col("total_plays"))).alias("gained_plays"),
        )
        .filter(col("n_variants") > 0)
    )
    listener_stats = (
        map_artists(filter_complete_plays(plays), alias_map)
        .groupBy("artist_id", "user_id")
        .agg(
            bool_and(is_remapped).alias("is_new"),
            (F.min("tagged_id") != F.max("tagged_id")).alias("is_split"),
        )
        .groupBy("artist_id")
        .agg(
            count_if("is_new").alias("n_new_listeners"),
            count_if("is_split").alias("n_split_listeners"),
        )
    )
    return variant_stats.join(listener_stats, "artist_id")
