"""Queries for train/validation splitting and evaluating the popularity baseline."""

from pyspark.sql import DataFrame, SparkSession

from earshot.operators import auc, baseline, sampling
from earshot.operators.catalog import index_artists
from earshot.operators.listening import select_pairs
from earshot.operators.ranking import ranking_metrics
from earshot.plans.scratch import keeps_only_result
from earshot.queries import inputs
from earshot.queries.inputs import CANONICAL_PLAYS_CTE, SPLIT_CTE

CUTOFFS = (5, 10, 20)

_TRAIN_TOTALS_CTE = """
totals AS (SELECT artist_id, sum(play_count)::DOUBLE AS score FROM train GROUP BY artist_id)"""


def split_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split plays 90/10 into train and validation sets by hashing the user-artist pair.

    The split is reproducible in any engine, and no pair appears in both sets.
    """
    return sampling.split_by_pair(inputs.load_canonical_plays(spark, data_dir))


SPLIT_PLAYS_SQL = f"""
WITH {SPLIT_CTE}
SELECT *, 'train' AS side FROM train UNION ALL SELECT *, 'validation' FROM validation
"""


def split_plays_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split plays 90/10 into train and validation sets, assigning each row at random."""
    return sampling.split_at_random(inputs.load_canonical_plays(spark, data_dir))


@keeps_only_result
def sample_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample as many random negative artists per user as the user has validation artists."""
    split_df = inputs.materialize_holdout(spark, data_dir)
    return sampling.sample_negatives(
        sampling.get_train_validation(split_df)[1], index_artists(split_df)
    )


@keeps_only_result
def cold_start_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize validation rows by whether their user and artist appear in the training set."""
    return sampling.cold_start_report(inputs.materialize_holdout(spark, data_dir))


COLD_START_REPORT_SQL = f"""
WITH {SPLIT_CTE},
flagged AS (
    SELECT *, user_id IN (SELECT user_id FROM train) AS user_seen,
           artist_id IN (SELECT artist_id FROM train) AS artist_seen
    FROM validation)
SELECT user_seen, artist_seen, count(user_id) AS n_rows, count(DISTINCT user_id) AS n_users,
       count(DISTINCT artist_id) AS n_artists, coalesce(sum(play_count), 0)::BIGINT AS total_plays
FROM (VALUES (true, true), (true, false), (false, true), (false, false)) c(user_seen, artist_seen)
LEFT JOIN flagged USING (user_seen, artist_seen) GROUP BY user_seen, artist_seen
"""


@keeps_only_result
def popularity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each validation pair by the artist's total play count in the training set."""
    train_df, validation_df = sampling.get_train_validation(
        inputs.materialize_holdout(spark, data_dir)
    )
    return select_pairs(validation_df).transform(baseline.popularity_scorer(train_df))


POPULARITY_SCORES_SQL = f"""
WITH {SPLIT_CTE}, {_TRAIN_TOTALS_CTE}
SELECT user_id, artist_id, score FROM validation LEFT JOIN totals USING (artist_id)
"""


@keeps_only_result
def popularity_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the popularity baseline's mean per-user AUC against sampled negatives."""
    split_df = inputs.materialize_holdout(spark, data_dir)
    train_df, validation_df = sampling.get_train_validation(split_df)
    labelled_df = auc.labelled_pairs(validation_df, index_artists(split_df))
    return auc.evaluate(labelled_df, baseline.popularity_scorer(train_df))


@keeps_only_result
def popularity_auc_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-user baseline AUC against the full catalog, avoiding sampling noise."""
    return baseline.full_catalog_auc(inputs.materialize_holdout(spark, data_dir))


POPULARITY_AUC_FULL_SQL = f"""
WITH {SPLIT_CTE}, {_TRAIN_TOTALS_CTE},
catalogue AS (
    SELECT * FROM (SELECT DISTINCT artist_id FROM canonical) LEFT JOIN totals USING (artist_id)),
positives AS (SELECT user_id, score FROM validation JOIN catalogue USING (artist_id)),
negatives AS (
    SELECT * FROM (SELECT * FROM (SELECT DISTINCT user_id FROM validation), catalogue)
    ANTI JOIN validation USING (user_id, artist_id))
SELECT user_id, count(*) AS n_pairs, count(*) FILTER (p.score > n.score) AS n_correct,
       n_correct / n_pairs AS auc
FROM positives p JOIN negatives n USING (user_id) GROUP BY user_id
"""


@keeps_only_result
def popularity_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline's precision, recall, NDCG and hit rate on the validation set."""
    train_df, validation_df = sampling.get_train_validation(
        inputs.materialize_holdout(spark, data_dir)
    )
    recs_df = baseline.recommend_popular(train_df, max(CUTOFFS), users=validation_df)
    return ranking_metrics(recs_df, validation_df, CUTOFFS)


POPULARITY_RANKING_METRICS_SQL = f"""
WITH {SPLIT_CTE}, {_TRAIN_TOTALS_CTE},
lists AS (
    SELECT user_id, artist_id,
           row_number() OVER (PARTITION BY user_id ORDER BY score DESC, artist_id) AS place
    FROM (SELECT * FROM (SELECT DISTINCT user_id FROM validation), totals)
    ANTI JOIN train USING (user_id, artist_id)),
cutoffs(k) AS (VALUES (5), (10), (20)),
users AS (
    SELECT k, user_id, count(*) AS r, count(*) FILTER (place <= k) AS hits,
           coalesce(sum(1 / log2(place + 1)) FILTER (place <= k), 0) AS gain
    FROM cutoffs, (SELECT DISTINCT user_id, artist_id FROM validation)
    LEFT JOIN lists USING (user_id, artist_id) GROUP BY k, user_id),
ideal AS (SELECT n, sum(1 / log2(n + 1)) OVER (ORDER BY n) AS best FROM range(1, 21) t(n))
SELECT k, count(user_id) AS n_users, coalesce(avg(hits / k), 0) AS mean_precision,
       coalesce(avg(hits / r), 0) AS mean_recall, coalesce(avg(gain / best), 0) AS mean_ndcg,
       coalesce(avg((hits > 0)::INT), 0) AS hit_rate
FROM cutoffs LEFT JOIN users USING (k) LEFT JOIN ideal ON n = least(k, r) GROUP BY k
"""


@keeps_only_result
def recommend_popular(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the five most popular artists that each user hasn't played."""
    return baseline.recommend_popular(inputs.load_canonical_plays(spark, data_dir))


RECOMMEND_POPULAR_SQL = f"""
WITH {CANONICAL_PLAYS_CTE},
totals AS (
    SELECT artist_id, sum(play_count)::BIGINT AS total_plays FROM canonical GROUP BY artist_id)
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY total_plays DESC, artist_id)::INT
           AS position,
       artist_id, total_plays
FROM (SELECT * FROM (SELECT DISTINCT user_id FROM canonical), totals)
ANTI JOIN canonical USING (user_id, artist_id) QUALIFY position <= 5
"""
