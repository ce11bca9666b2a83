"""Streaming queries that process all available input files and return the final table."""

from pyspark.sql import DataFrame, SparkSession

from earshot.operators.aliases import canonicalize
from earshot.queries import inputs
from earshot.queries.inputs import (
    ALIAS_MAP_CTE,
    CANONICAL_PLAYS_CTE,
    MAPPED_EVENTS_CTE,
    RANKED_SCORES_CTE,
    dot_product_sql,
    output_path,
)
from earshot.sources.stored import read_table, stream_table
from earshot.streaming.aliases import AliasPopularity
from earshot.streaming.model import ModelMonitor, OnlineTraining
from earshot.streaming.plays import DailyChart, PlayCounts
from earshot.streaming.serving import RecommendationHits, RecommendationServer


def stream_play_counts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Add streamed play events to the stored totals and return the user-artist play counts."""
    events_df = stream_table(spark, data_dir, "play_events")
    alias_map_df = inputs.alias_map(spark, data_dir)
    plays_df = canonicalize(read_table(spark, data_dir, "plays"), alias_map_df)
    path = output_path(spark, folder, "play_counts")
    return PlayCounts(events_df, plays_df, alias_map_df, path).catch_up()


STREAM_PLAY_COUNTS_SQL = f"""
WITH {CANONICAL_PLAYS_CTE}, {MAPPED_EVENTS_CTE}
SELECT user_id, artist_id, sum(play_count)::BIGINT AS play_count, count(event_id) AS n_events
FROM (SELECT * FROM canonical UNION ALL BY NAME SELECT * FROM mapped_events)
WHERE user_id IS NOT NULL AND artist_id IS NOT NULL AND play_count IS NOT NULL
GROUP BY user_id, artist_id
"""


def stream_daily_chart(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return each day's five most played artists in the event stream, excluding late events."""
    events_df = stream_table(spark, data_dir, "play_events")
    path = output_path(spark, folder, "daily_chart")
    return DailyChart(events_df, inputs.alias_map(spark, data_dir), path).catch_up()


STREAM_DAILY_CHART_SQL = f"""
WITH {ALIAS_MAP_CTE}, {MAPPED_EVENTS_CTE},
totals AS (
    SELECT played_at::DATE AS play_date, artist_id, sum(play_count)::BIGINT AS total_plays
    FROM mapped_events
    WHERE artist_id IS NOT NULL AND play_count IS NOT NULL
      AND received_at <= played_at + INTERVAL 24 HOUR
    GROUP BY ALL)
SELECT play_date,
       row_number() OVER (PARTITION BY play_date ORDER BY total_plays DESC, artist_id)::INT
           AS position,
       artist_id, total_plays
FROM totals QUALIFY position <= 5
"""


def stream_alias_popularity(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return total plays per artist after applying all streamed alias records."""
    aliases_df = stream_table(spark, data_dir, "artist_aliases")
    plays_df = read_table(spark, data_dir, "plays")
    path = output_path(spark, folder, "alias_popularity")
    return AliasPopularity(aliases_df, plays_df, path).catch_up()


STREAM_ALIAS_POPULARITY_SQL = f"""
WITH {CANONICAL_PLAYS_CTE}
SELECT artist_id, sum(play_count)::BIGINT AS total_plays, count(DISTINCT tagged_id) AS n_tags
FROM canonical GROUP BY artist_id
"""


def stream_serve_requests(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Serve streamed requests from the model, falling back to popularity for unknown users."""
    requests_df = stream_table(spark, data_dir, "rec_requests")
    model = inputs.stored_model(spark, data_dir)
    totals_df = inputs.load_canonical_totals(spark, data_dir)
    path = output_path(spark, folder, "request_answers")
    return RecommendationServer(requests_df, model, totals_df, path).catch_up()


STREAM_SERVE_REQUESTS_SQL = f"""
WITH {CANONICAL_PLAYS_CTE}, {RANKED_SCORES_CTE},
requests AS (SELECT DISTINCT request_id, user_id, coalesce(how_many, 5) AS n FROM rec_requests),
chart AS (
    SELECT artist_id, sum(play_count)::DOUBLE AS score,
           row_number() OVER (ORDER BY sum(play_count) DESC, artist_id)::INT AS position
    FROM canonical GROUP BY artist_id)
SELECT request_id, position, artist_id, score, 'model' AS source
FROM requests JOIN ranked USING (user_id) WHERE position <= n
UNION ALL
SELECT request_id, position, artist_id, score, 'popularity'
FROM requests ANTI JOIN user_factors USING (user_id) JOIN chart ON position <= n
"""


def stream_recommendation_hits(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Count how many of each request's five recommended artists the user played within an hour."""
    requests_df, events_df = (
        stream_table(spark, data_dir, name) for name in ("rec_requests", "play_events")
    )
    alias_map_df = inputs.alias_map(spark, data_dir)
    model = inputs.stored_model(spark, data_dir)
    path = output_path(spark, folder, "recommendation_hits")
    return RecommendationHits(
        requests_df, events_df, alias_map_df, model, path
    ).catch_up()


STREAM_RECOMMENDATION_HITS_SQL = f"""
WITH {ALIAS_MAP_CTE}, {MAPPED_EVENTS_CTE}, {RANKED_SCORES_CTE},
offers AS (SELECT * FROM rec_requests JOIN ranked USING (user_id) WHERE position <= 5)
SELECT request_id, o.user_id,
       (count(DISTINCT position) FILTER (event_id IS NOT NULL))::INT AS n_hits,
       min(position) FILTER (event_id IS NOT NULL) AS best_position
FROM offers o LEFT JOIN mapped_events e
  ON e.user_id = o.user_id AND e.artist_id = o.artist_id AND play_count > 0
 AND played_at >= requested_at AND played_at < requested_at + INTERVAL 1 HOUR
GROUP BY request_id, o.user_id
"""


def stream_model_monitor(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Report the stored model's daily coverage and mean score on incoming play events."""
    events_df = stream_table(spark, data_dir, "play_events")
    alias_map_df = inputs.alias_map(spark, data_dir)
    model = inputs.stored_model(spark, data_dir)
    path = output_path(spark, folder, "model_monitor")
    return ModelMonitor(events_df, alias_map_df, model, path).catch_up()


STREAM_MODEL_MONITOR_SQL = f"""
WITH {ALIAS_MAP_CTE}, {MAPPED_EVENTS_CTE}
SELECT received_at::DATE AS received_date, count(*) AS n_events,
       count(*) - count(u.features) AS n_cold_user, count(*) - count(a.features) AS n_cold_artist,
       count({dot_product_sql("u", "a")}) AS n_scored, avg({dot_product_sql("u", "a")}) AS mean_score
FROM mapped_events
LEFT JOIN user_factors u USING (user_id) LEFT JOIN artist_factors a USING (artist_id)
WHERE user_id IS NOT NULL AND artist_id IS NOT NULL GROUP BY received_date
"""


def stream_online_training(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return the stored model after refitting the users and artists in the event stream."""
    events_df = stream_table(spark, data_dir, "play_events")
    alias_map_df = inputs.alias_map(spark, data_dir)
    model = inputs.stored_model(spark, data_dir)
    plays_df = canonicalize(read_table(spark, data_dir, "plays"), alias_map_df)
    path = output_path(spark, folder, "online_training")
    return OnlineTraining(events_df, plays_df, alias_map_df, model, path).catch_up()
