"""Queries that serve, explain and evaluate the stored model."""

from pyspark.sql import DataFrame, SparkSession

from earshot.jobs.training import publish_unheard
from earshot.operators import least_squares, monitoring, recommendations, segments
from earshot.operators.aliases import canonicalize, map_artists
from earshot.operators.listening import filter_by_users, max_plays_by_pair, select_pairs
from earshot.operators.model import ARTIST, USER, Settings, explode_vectors
from earshot.plans.scratch import keeps_only_result, materialize
from earshot.queries import inputs
from earshot.queries.inputs import (
    ALIAS_MAP_CTE,
    CANONICAL_PLAYS_CTE,
    MAPPED_EVENTS_CTE,
    RANKED_SCORES_CTE,
    dot_product_sql,
)
from earshot.sources.stored import read_table

_UNHEARD = f"""{CANONICAL_PLAYS_CTE}, {RANKED_SCORES_CTE},
unheard AS (
    SELECT user_id,
           row_number() OVER (PARTITION BY user_id ORDER BY score DESC, artist_id)::INT AS position,
           artist_id, score
    FROM scored ANTI JOIN canonical USING (user_id, artist_id) QUALIFY position <= 5)"""

_COSINES = f"""
sized AS (SELECT *, sqrt({dot_product_sql("a", "a")}) AS size FROM artist_factors a WHERE size > 0),
cosines AS (
    SELECT a.artist_id, b.artist_id AS other_id, {dot_product_sql("a", "b")} / (a.size * b.size) AS cosine
    FROM sized a, sized b)"""


def factor_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each distinct trial pair with the stored model; NaN if a factor vector is missing."""
    pairs_df = select_pairs(read_table(spark, data_dir, "trial_scores")).distinct()
    return inputs.stored_model(spark, data_dir).score(pairs_df)


FACTOR_SCORES_SQL = f"""
SELECT user_id, artist_id, coalesce({dot_product_sql("u", "a")}, 'NaN'::DOUBLE) AS score
FROM (SELECT DISTINCT user_id, artist_id FROM trial_scores)
LEFT JOIN user_factors u USING (user_id) LEFT JOIN artist_factors a USING (artist_id)
"""


@keeps_only_result
def serve_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recommendations, with artist names, for a batch of requests."""
    requests_df, artists_df = (
        read_table(spark, data_dir, name) for name in ("rec_requests", "artists")
    )
    recs_df = recommendations.serve_named(
        requests_df, inputs.stored_model(spark, data_dir), artists_df
    )
    return recs_df.select(
        "request_id", "user_id", "position", "artist_id", "name", "score"
    )


SERVE_REQUESTS_SQL = f"""
WITH {RANKED_SCORES_CTE}
SELECT DISTINCT request_id, user_id, position, artist_id, name, score
FROM rec_requests JOIN ranked USING (user_id) JOIN artists USING (artist_id)
WHERE position <= coalesce(how_many, 5) AND name IS NOT NULL
"""


def recommend_unheard(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Publish and return each user's top five unplayed artists."""
    model = inputs.stored_model(spark, data_dir)
    plays_df = inputs.load_canonical_plays(spark, data_dir)
    return publish_unheard(
        model, plays_df, inputs.output_table(spark, folder, "unheard_lists")
    )


RECOMMEND_UNHEARD_SQL = f"WITH {_UNHEARD} SELECT * FROM unheard"


@keeps_only_result
def recommend_all_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's approximate top ten artists, at lower cost than an exact search."""
    return recommendations.recommend_all(
        inputs.stored_model(spark, data_dir), 10, recall=0.95
    )


@keeps_only_result
def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each artist is recommended, alongside its actual listener count."""
    model = inputs.stored_model(spark, data_dir)
    recs_df = recommendations.recommend_all(model)
    return recommendations.exposure(
        recs_df, model, inputs.load_canonical_plays(spark, data_dir)
    )


RECOMMENDATION_EXPOSURE_SQL = f"""
WITH {CANONICAL_PLAYS_CTE}, {RANKED_SCORES_CTE},
heard AS (SELECT DISTINCT user_id, artist_id, true AS was_heard FROM canonical),
lists AS (SELECT * FROM ranked LEFT JOIN heard USING (user_id, artist_id) WHERE position <= 5)
SELECT a.artist_id, count(position) AS n_lists, count(*) FILTER (position = 1) AS n_first,
       count(position) - count(was_heard) AS n_unheard,
       (SELECT count(*) FROM heard h WHERE h.artist_id = a.artist_id) AS n_listeners
FROM artist_factors a LEFT JOIN lists USING (artist_id) GROUP BY a.artist_id
"""


@keeps_only_result
def similar_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's five nearest neighbors by cosine similarity."""
    return recommendations.similar_artists(inputs.stored_model(spark, data_dir))


SIMILAR_ARTISTS_SQL = f"""
WITH {_COSINES}
SELECT artist_id,
       row_number() OVER (PARTITION BY artist_id ORDER BY round(cosine, 9) DESC, other_id)::INT
           AS position,
       other_id, cosine
FROM cosines WHERE artist_id <> other_id QUALIFY position <= 5
"""


@keeps_only_result
def explain_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain each recommendation with the most similar artist in the user's play history.

    Covers only users with a request, and recommends only artists they haven't played.
    """
    requests_df = read_table(spark, data_dir, "rec_requests")
    model = inputs.stored_model(spark, data_dir).for_users(requests_df)
    plays_df = materialize(
        max_plays_by_pair(
            filter_by_users(inputs.load_canonical_plays(spark, data_dir), requests_df)
        )
    )
    return recommendations.explain(
        recommendations.recommend_all(model, heard=plays_df), model, plays_df
    )


EXPLAIN_RECOMMENDATIONS_SQL = f"""
WITH {_UNHEARD}, {_COSINES},
lists AS (SELECT * FROM unheard WHERE user_id IN (SELECT user_id FROM rec_requests)),
reasons AS (
    SELECT l.user_id, position, other_id AS because_id, cosine
    FROM lists l JOIN canonical p ON p.user_id = l.user_id AND play_count > 0
    JOIN cosines c ON c.artist_id = l.artist_id AND c.other_id = p.artist_id
    QUALIFY row_number() OVER (
        PARTITION BY l.user_id, position ORDER BY round(cosine, 9) DESC, other_id) = 1)
SELECT user_id, position, artist_id, because_id, cosine
FROM lists LEFT JOIN reasons USING (user_id, position)
"""


def stored_model_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored model's training loss on the current plays."""
    return inputs.stored_model(spark, data_dir).loss(
        inputs.load_canonical_plays(spark, data_dir)
    )


STORED_MODEL_LOSS_SQL = f"""
WITH {CANONICAL_PLAYS_CTE}, {RANKED_SCORES_CTE},
played AS (
    SELECT play_count, 40.0::DOUBLE * abs(play_count::BIGINT) AS w, {dot_product_sql("u", "a")} AS s,
           {dot_product_sql("u", "u")} + {dot_product_sql("a", "a")} AS sizes
    FROM canonical JOIN user_factors u USING (user_id) JOIN artist_factors a USING (artist_id)),
terms AS (
    SELECT count(*) AS n_rows, (SELECT coalesce(sum(score ^ 2), 0) FROM scored) AS all_pairs_term,
           coalesce(sum(if(play_count > 0, (1 + w) * (1 - s) ^ 2 - s ^ 2, w * s ^ 2)), 0)
               AS plays_term,
           coalesce(sum(sizes) FILTER (play_count > 0), 0) AS penalty_term
    FROM played)
SELECT *, all_pairs_term + plays_term + penalty_term AS loss FROM terms
"""


@keeps_only_result
def stored_model_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored model's weekly AUC on new play events."""
    events_df = read_table(spark, data_dir, "play_events")
    events_df = map_artists(events_df, inputs.alias_map(spark, data_dir))
    return monitoring.weekly_auc(events_df, inputs.stored_model(spark, data_dir))


WEEKLY_AUC_AGAINST_ALL_ARTISTS_SQL = f"""
WITH {ALIAS_MAP_CTE}, {MAPPED_EVENTS_CTE}, {RANKED_SCORES_CTE},
positives AS (
    SELECT DISTINCT date_trunc('week', played_at)::DATE AS week_start, user_id, artist_id, score
    FROM mapped_events JOIN scored USING (user_id, artist_id)
    WHERE played_at IS NOT NULL AND play_count > 0),
negatives AS (
    SELECT * FROM (SELECT DISTINCT week_start, user_id FROM positives) JOIN scored USING (user_id)
    ANTI JOIN positives USING (week_start, user_id, artist_id)),
users AS (
    SELECT week_start, count(DISTINCT p.artist_id) AS n, avg((p.score > n.score)::INT) AS auc
    FROM positives p LEFT JOIN negatives n USING (week_start, user_id) GROUP BY week_start, user_id)
SELECT week_start, count(*) AS n_users, sum(n)::BIGINT AS n_positives, coalesce(avg(auc), 0) AS auc
FROM users GROUP BY week_start
"""


@keeps_only_result
def fold_in_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold in users missing from the stored model, returning one row per vector element."""
    model = inputs.stored_model(spark, data_dir)
    plays_df = inputs.load_canonical_plays(spark, data_dir)
    return explode_vectors(
        least_squares.fold_in(plays_df, model, USER, Settings(rank=model.rank))
    )


@keeps_only_result
def fold_in_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold in played artists the model can't recommend, returning one row per vector element."""
    model = inputs.stored_model(spark, data_dir)
    plays_df = inputs.load_canonical_plays(spark, data_dir)
    return explode_vectors(
        least_squares.fold_in(plays_df, model, ARTIST, Settings(rank=model.rank))
    )


def stored_model_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the stored model's coverage of the play data and its stale factor vectors."""
    alias_map_df = inputs.alias_map(spark, data_dir)
    plays_df = canonicalize(read_table(spark, data_dir, "plays"), alias_map_df)
    return monitoring.coverage(
        inputs.stored_model(spark, data_dir), plays_df, alias_map_df
    )


STORED_MODEL_COVERAGE_SQL = f"WITH {CANONICAL_PLAYS_CTE}" + " UNION ALL ".join(
    f"""
SELECT '{side}' AS side,
       CASE WHEN n IS NULL AND '{side}' = 'artist'
                 AND {side}_id IN (SELECT bad_id FROM alias_map WHERE bad_id <> canonical_id)
                THEN 'aliased'
            WHEN n IS NULL THEN 'idle' WHEN features IS NULL THEN 'missing'
            WHEN {dot_product_sql("f", "f")} = 0 THEN 'zero_vector' ELSE 'covered' END AS status,
       count(*) AS n_ids, coalesce(sum(n), 0)::BIGINT AS n_rows
FROM (SELECT {side}_id, count(*) AS n FROM canonical GROUP BY ALL)
FULL JOIN {side}_factors f USING ({side}_id) GROUP BY status"""
    for side in (USER, ARTIST)
)


def listener_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the stored model's users into ten segments and return each segment's top artist."""
    return segments.cluster_listeners(inputs.stored_model(spark, data_dir))
