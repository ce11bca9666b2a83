"""Maintenance jobs that update the published play, name and alias tables.

All jobs are idempotent: they are safe to rerun after an interruption or with the same input.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by, when, zeroifnull

from earshot.jobs.ingest import assign_sequence_numbers
from earshot.operators.aliases import (
    filter_complete_plays,
    map_artists,
    resolve_for_lookup,
)
from earshot.operators.listening import sum_plays_by_pair
from earshot.plans.scratch import materialize, materialize_with_metrics
from earshot.schema import PAIR_COLUMNS
from earshot.sources.dump import ALIASES, ARTISTS, PLAYS
from earshot.sources.published import PublishedTable


def publish_canonical_plays(
    plays: DataFrame, aliases: DataFrame, canonical_table: PublishedTable
) -> DataFrame:
    """Fully rebuild the canonical plays table, which is the training input, from the raw plays.

    Each row keeps its ``tagged_id`` so that later alias changes can be applied in place.
    """
    canonical_table.replace(
        map_artists(filter_complete_plays(plays), resolve_for_lookup(aliases))
    )
    return canonical_table.read()


def apply_alias_update(
    lines: DataFrame,
    alias_table: PublishedTable,
    canonical_table: PublishedTable,
    quarantine_table: PublishedTable,
) -> DataFrame:
    """Append new alias records and rewrite only the plays whose canonical artist id changes.

    Returns one row per remapped artist id that has plays, with its old and new canonical id.
    Changes are detected by comparing the stored plays with the new mapping, so any run also
    completes an interrupted one. The append is skipped if the incoming records match the most
    recently stored ones.
    """
    quarantine_table.replace(ALIASES.malformed(lines))
    existing = alias_table.read()
    last_seq = existing.agg(zeroifnull(F.max("seq"))).first()[0]
    incoming, n_incoming = materialize_with_metrics(
        assign_sequence_numbers(ALIASES.load(lines), start=last_seq + 1), count("*")
    )
    existing_tail = existing.withColumn("seq", col("seq") + n_incoming).filter(
        col("seq") > last_seq
    )
    if not incoming.subtract(existing_tail.select(*incoming.columns)).isEmpty():
        alias_table.append(incoming)

    plays = canonical_table.read()
    raw_plays = plays.withColumns(
        {"old_id": col("artist_id"), "artist_id": col("tagged_id")}
    )
    remapped = map_artists(raw_plays, resolve_for_lookup(alias_table.read()))
    changed = materialize(remapped.filter("artist_id != old_id"))
    canonical_table.upsert(changed.select(*plays.columns), ["tagged_id"])
    changes_by_id = changed.groupBy("tagged_id", "old_id", "artist_id")
    report = changes_by_id.agg(count("*"), F.sum("play_count"))
    return report.toDF("artist_id", "old_id", "new_id", "n_rows", "total_plays")


def upsert_play_counts(
    lines: DataFrame, counts_table: PublishedTable, quarantine_table: PublishedTable
) -> DataFrame:
    """Upsert a dump of cumulative play counts into a table keyed by user and artist.

    The dump's total for a pair overwrites the stored value. Returns every pair with its
    ``outcome``: ``inserted``, ``updated``, ``same`` or ``kept``.
    """
    quarantine_table.replace(PLAYS.malformed(lines))
    merged = _merge(
        counts_table,
        sum_plays_by_pair(PLAYS.load(lines)),
        list(PAIR_COLUMNS),
        "play_count",
    )
    return merged.drop("old_play_count")


def upsert_artist_names(lines: DataFrame, names_table: PublishedTable) -> DataFrame:
    """Upsert a dump of artist names into a table keyed by artist, using the last line per id.

    Returns every artist with its ``old_name`` and ``outcome``.
    """
    latest_names = (
        ARTISTS.load(lines)
        .groupBy("artist_id")
        .agg(max_by("name", "line_no").alias("name"))
    )
    return _merge(names_table, latest_names, ["artist_id"], "name")


def _merge(
    table: PublishedTable, incoming: DataFrame, key_cols: list[str], value_col: str
) -> DataFrame:
    """Upsert ``incoming`` and return each key's ``outcome``. Incoming values must be non-null."""
    old_value_col = f"old_{value_col}"
    existing = table.read().select(
        *key_cols, col(value_col).alias(old_value_col), lit(True).alias("was_stored")
    )
    incoming = materialize(incoming)
    table.upsert(incoming, key_cols)
    outcome = (
        when(col("was_stored").isNull(), "inserted")
        .when(col(value_col).isNull(), "kept")
        .when(col(value_col) == col(old_value_col), "same")
        .otherwise("updated")
    )
    return existing.join(incoming, key_cols, "full").select(
        *key_cols,
        coalesce(value_col, old_value_col).alias(value_col),
        old_value_col,
        outcome.alias("outcome"),
    )
