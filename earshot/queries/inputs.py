"""Shared query inputs and their equivalent SQL CTEs."""

from pyspark.sql import DataFrame, SparkSession

from earshot.operators import aliases
from earshot.operators.model import FactorModel
from earshot.operators.sampling import split_by_pair
from earshot.plans.scratch import materialize, new_scratch_folder
from earshot.sources.published import PublishedTable
from earshot.sources.stored import STORED_MODEL_RANK, read_table


def alias_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return aliases.resolve_for_lookup(read_table(spark, data_dir, "artist_aliases"))


def load_canonical_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return aliases.canonicalize(
        read_table(spark, data_dir, "plays"), alias_map(spark, data_dir)
    )


def load_canonical_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    plays_df, aliases_df = (
        read_table(spark, data_dir, name) for name in ("plays", "artist_aliases")
    )
    return aliases.canonical_totals(plays_df, aliases.resolve(aliases_df))


def materialize_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical plays with a train/validation ``side`` column.

    The result is materialized because both sets are read repeatedly.
    """
    return materialize(
        split_by_pair(load_canonical_plays(spark, data_dir)).drop("bucket")
    )


def stored_model(spark: SparkSession, data_dir: str) -> FactorModel:
    user_factors_df, artist_factors_df = (
        read_table(spark, data_dir, f"{side}_factors") for side in ("user", "artist")
    )
    return FactorModel(user_factors_df, artist_factors_df, STORED_MODEL_RANK)


def output_path(spark: SparkSession, folder: str | None, name: str) -> str:
    """Return the path to ``name`` under ``folder``, defaulting to a new scratch directory."""
    return f"{folder or new_scratch_folder(spark)}/{name}"


def output_table(spark: SparkSession, folder: str | None, name: str) -> PublishedTable:
    return PublishedTable(spark, output_path(spark, folder, name))


def build_alias_map_cte(name: str, source_table: str) -> str:
    return f"""
{name}_direct AS (
    SELECT bad_id, arg_max(good_id, seq) AS good_id
    FROM {source_table} WHERE bad_id <> good_id GROUP BY bad_id),
{name} AS (
    SELECT a.bad_id, coalesce(b.good_id, a.good_id) AS canonical_id
    FROM {name}_direct a LEFT JOIN {name}_direct b ON b.bad_id = a.good_id)"""


def dot_product_sql(left: str, right: str) -> str:
    return f"list_dot_product({left}.features::DOUBLE[], {right}.features::DOUBLE[])"


ALIAS_MAP_CTE = build_alias_map_cte("alias_map", "artist_aliases")

COMPLETE_PLAYS_CTE = """
complete AS (
    SELECT * FROM plays
    WHERE user_id IS NOT NULL AND artist_id IS NOT NULL AND play_count IS NOT NULL)"""

CANONICAL_PLAYS_CTE = f"""{ALIAS_MAP_CTE}, {COMPLETE_PLAYS_CTE},
canonical AS (
    SELECT user_id, coalesce(canonical_id, p.artist_id) AS artist_id, play_count,
           p.artist_id AS tagged_id
    FROM complete p LEFT JOIN alias_map ON bad_id = p.artist_id)"""

SPLIT_CTE = f"""{CANONICAL_PLAYS_CTE},
bucketed AS (
    SELECT user_id, artist_id, play_count,
           (('0x' || md5('split:42:' || user_id || ':' || artist_id)[1:8])::BIGINT % 10000)::INT
               AS bucket
    FROM canonical),
train AS (SELECT * FROM bucketed WHERE bucket < 9000),
validation AS (SELECT * FROM bucketed WHERE bucket >= 9000)"""

MAPPED_EVENTS_CTE = """
mapped_events AS (
    SELECT DISTINCT e.* REPLACE (coalesce(canonical_id, e.artist_id) AS artist_id)
    FROM play_events e LEFT JOIN alias_map ON bad_id = e.artist_id)"""

RANKED_SCORES_CTE = f"""
scored AS (
    SELECT user_id, artist_id, {dot_product_sql("u", "a")} AS score FROM user_factors u, artist_factors a),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, artist_id)::INT
              AS position
    FROM scored)"""

PARSED_DUMP_CTE = r"""
play_fields AS (
    SELECT string_split(line, ' ') AS f FROM play_lines
    WHERE regexp_full_match(line, '[+-]?[0-9]+ [+-]?[0-9]+ [+-]?[0-9]+ *')),
loaded_plays AS (
    SELECT try_cast(f[1] AS INT)::BIGINT AS user_id, try_cast(f[2] AS INT)::BIGINT AS artist_id,
           try_cast(f[3] AS INT) AS play_count
    FROM play_fields WHERE user_id + artist_id + play_count IS NOT NULL),
loaded_artists AS (
    SELECT line_no, try_cast(split_part(line, chr(9), 1) AS INT)::BIGINT AS artist_id,
           regexp_extract(line, '(?s)\t[\x00-\x20]*(.*?)[\x00-\x20]*\z', 1) AS name
    FROM artist_lines WHERE regexp_matches(line, '^[+-]?[0-9]+\t') AND artist_id IS NOT NULL),
loaded_aliases AS (
    SELECT line_no AS seq, try_cast(split_part(line, chr(9), 1) AS INT)::BIGINT AS bad_id,
           try_cast(regexp_extract(line, '\t[\x00-\x20]*([+-]?[0-9]+)', 1) AS INT)::BIGINT
               AS good_id
    FROM alias_lines
    WHERE regexp_full_match(line, '[+-]?[0-9]+\t[\x00-\x20]*[+-]?[0-9]+[\x00-\x20]*')
      AND bad_id + good_id IS NOT NULL)"""
