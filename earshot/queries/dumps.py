"""Queries that validate a new dump, stored as tables of raw lines, and merge it into the tables."""

from pyspark.sql import DataFrame, SparkSession

from earshot.jobs import ingest, maintenance
from earshot.operators.aliases import filter_complete_plays
from earshot.operators.catalog import deduplicate_names
from earshot.operators.listening import sum_plays_by_pair
from earshot.queries.inputs import (
    ALIAS_MAP_CTE,
    COMPLETE_PLAYS_CTE,
    PARSED_DUMP_CTE,
    build_alias_map_cte,
    output_table,
)
from earshot.sources.stored import read_table

LINE_TABLES = {
    "plays": "play_lines",
    "artists": "artist_lines",
    "aliases": "alias_lines",
}


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every line that would be dropped or would fail a strict load, with the reason."""
    return ingest.find_rejected_lines(
        {
            source: read_table(spark, data_dir, name)
            for source, name in LINE_TABLES.items()
        }
    )


REJECTED_LINES_SQL = r"""
WITH cut AS (
    SELECT 'plays' AS source, line_no, line, string_split(rtrim(line, ' '), ' ') AS numbers,
           len(numbers) = 3 AS has_fields
    FROM play_lines
    UNION ALL
    SELECT 'artists', line_no, line, [split_part(line, chr(9), 1)], contains(line, chr(9))
    FROM artist_lines
    UNION ALL
    SELECT 'aliases', line_no, line,
           [split_part(line, chr(9), 1),
            regexp_extract(line, '(?s)\t[\x00-\x20]*(.*?)[\x00-\x20]*\z', 1)],
           contains(line, chr(9))
    FROM alias_lines),
checked AS (
    SELECT source, line_no, line,
           CASE WHEN line = '' THEN 'empty'
                WHEN NOT has_fields THEN 'field_count'
                WHEN source <> 'plays' AND starts_with(line, chr(9)) THEN 'blank_id'
                WHEN false IN [regexp_full_match(n, '[+-]?[0-9]+') FOR n IN numbers]
                    THEN 'not_integer'
                WHEN true IN [try_cast(n AS INT) IS NULL FOR n IN numbers] THEN 'out_of_range'
           END AS reason
    FROM cut)
SELECT *, source = 'plays' OR (source = 'aliases' AND reason NOT IN ('empty', 'blank_id'))
          AS is_fatal
FROM checked WHERE reason IS NOT NULL
"""


def upsert_play_counts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert the dump's cumulative play counts and return each user-artist pair's outcome."""
    counts_table, quarantine_table = (
        output_table(spark, folder, t) for t in ("counts", "quarantine/plays")
    )
    counts_table.create(
        sum_plays_by_pair(filter_complete_plays(read_table(spark, data_dir, "plays")))
    )
    lines = read_table(spark, data_dir, "play_lines")
    return maintenance.upsert_play_counts(lines, counts_table, quarantine_table)


UPSERT_PLAY_COUNTS_SQL = f"""
WITH {COMPLETE_PLAYS_CTE}, {PARSED_DUMP_CTE},
old AS (SELECT user_id, artist_id, sum(play_count)::BIGINT AS n FROM complete GROUP BY ALL),
new AS (SELECT user_id, artist_id, sum(play_count)::BIGINT AS n FROM loaded_plays GROUP BY ALL)
SELECT user_id, artist_id, coalesce(new.n, old.n) AS play_count,
       CASE WHEN old.n IS NULL THEN 'inserted' WHEN new.n IS NULL THEN 'kept'
            WHEN old.n = new.n THEN 'same' ELSE 'updated' END AS outcome
FROM old FULL JOIN new USING (user_id, artist_id)
"""


def upsert_artist_names(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert the dump's artist names and return each artist's outcome."""
    names_table = output_table(spark, folder, "names")
    names_table.create(deduplicate_names(read_table(spark, data_dir, "artists")))
    return maintenance.upsert_artist_names(
        read_table(spark, data_dir, "artist_lines"), names_table
    )


UPSERT_ARTIST_NAMES_SQL = f"""
WITH {PARSED_DUMP_CTE},
old AS (SELECT artist_id, min(name) AS name FROM artists GROUP BY artist_id),
new AS (SELECT artist_id, arg_max(name, line_no) AS name FROM loaded_artists GROUP BY artist_id)
SELECT artist_id, coalesce(new.name, old.name) AS name, old.name AS old_name,
       CASE WHEN old.artist_id IS NULL THEN 'inserted' WHEN new.artist_id IS NULL THEN 'kept'
            WHEN old.name = new.name THEN 'same' ELSE 'updated' END AS outcome
FROM old FULL JOIN new USING (artist_id)
"""


def apply_alias_update(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Append the dump's aliases, update the canonical plays and return the remapped artists."""
    aliases_table, canonical_table, quarantine_table = (
        output_table(spark, folder, name)
        for name in ("artist_aliases", "canonical_plays", "quarantine/aliases")
    )
    aliases_table.create(read_table(spark, data_dir, "artist_aliases"))
    if canonical_table.version() is None:
        plays = read_table(spark, data_dir, "plays")
        maintenance.publish_canonical_plays(
            plays, aliases_table.read(), canonical_table
        )
    lines = read_table(spark, data_dir, "alias_lines")
    return maintenance.apply_alias_update(
        lines, aliases_table, canonical_table, quarantine_table
    )


APPLY_ALIAS_UPDATE_SQL = f"""
WITH {ALIAS_MAP_CTE}, {COMPLETE_PLAYS_CTE}, {PARSED_DUMP_CTE},
extended AS (
    SELECT [0, seq] AS seq, bad_id, good_id FROM artist_aliases
    UNION ALL SELECT [1, seq], bad_id, good_id FROM loaded_aliases),
{build_alias_map_cte("new_map", "extended")}
SELECT artist_id, coalesce(o.canonical_id, artist_id) AS old_id,
       coalesce(n.canonical_id, artist_id) AS new_id, count(*) AS n_rows,
       sum(play_count)::BIGINT AS total_plays
FROM complete
LEFT JOIN alias_map o ON o.bad_id = artist_id LEFT JOIN new_map n ON n.bad_id = artist_id
WHERE old_id <> new_id GROUP BY ALL
"""
