"""Schemas and readers for the music service's Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

_LINES_SCHEMA = "line_no BIGINT, line STRING"

SCHEMAS = {
    "plays": "user_id BIGINT, artist_id BIGINT, play_count INT",
    "artists": "artist_id BIGINT, name STRING",
    "artist_aliases": "seq BIGINT, bad_id BIGINT, good_id BIGINT",
    "play_lines": _LINES_SCHEMA,
    "artist_lines": _LINES_SCHEMA,
    "alias_lines": _LINES_SCHEMA,
    "play_events": (
        "event_id BIGINT, user_id BIGINT, artist_id BIGINT, play_count INT, "
        "played_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ"
    ),
    "rec_requests": "request_id BIGINT, user_id BIGINT, how_many INT, requested_at TIMESTAMP_NTZ",
    "user_factors": "user_id BIGINT, features ARRAY<FLOAT>",
    "artist_factors": "artist_id BIGINT, features ARRAY<FLOAT>",
    "trial_scores": (
        "user_id BIGINT, artist_id BIGINT, scorer STRING, is_positive BOOLEAN, score DOUBLE"
    ),
}

# Length of every vector in user_factors and artist_factors.
STORED_MODEL_RANK = 10


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Read a table as a stream: existing files first, then new files as they arrive."""
    # The file source accepts a single file only when the path is a glob pattern.
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{data_dir}/{{{name}.parquet}}")
    )
