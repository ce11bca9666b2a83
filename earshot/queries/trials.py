"""Queries that compare external recommenders using their scores from an offline trial."""

from pyspark.sql import DataFrame, SparkSession

from earshot.operators import auc, trials
from earshot.plans.scratch import keeps_only_result
from earshot.queries import inputs
from earshot.queries.inputs import CANONICAL_PLAYS_CTE
from earshot.sources.stored import read_table


def _build_pairwise_auc_cte(name: str, scores_table: str) -> str:
    return f"""
{name} AS (
    SELECT scorer, user_id, count(*) AS n_pairs, count(*) FILTER (p.score > n.score) AS n_correct,
           n_correct / n_pairs AS auc
    FROM {scores_table} p JOIN {scores_table} n USING (scorer, user_id)
    WHERE p.is_positive AND NOT n.is_positive GROUP BY scorer, user_id)"""


_USER_AUC_CTE = _build_pairwise_auc_cte("users", "trial_scores")


@keeps_only_result
def user_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-user AUC for each scorer."""
    user_auc_df = auc.user_auc(
        read_table(spark, data_dir, "trial_scores"), by=["scorer"]
    )
    return user_auc_df.drop("n_positives")


USER_AUC_SQL = f"WITH {_USER_AUC_CTE} SELECT * FROM users"


@keeps_only_result
def positive_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each positive's wins, ties and losses against negatives of the same scorer and user."""
    return auc.positive_wins(read_table(spark, data_dir, "trial_scores"), by=["scorer"])


POSITIVE_WINS_SQL = """
SELECT scorer, user_id, p.artist_id, count(*) FILTER (p.score > n.score) AS n_won,
       count(*) FILTER (p.score = n.score) AS n_tied, count(*) FILTER (p.score < n.score) AS n_lost,
       count(*) FILTER (p.score IS NULL OR n.score IS NULL) AS n_missing
FROM (SELECT *, row_number() OVER () AS row_no FROM trial_scores WHERE is_positive) p
JOIN trial_scores n USING (scorer, user_id)
WHERE NOT n.is_positive GROUP BY scorer, user_id, p.artist_id, row_no
"""


@keeps_only_result
def rank_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank scorers by mean per-user AUC, both including and excluding missing scores."""
    return trials.rank_scorers(read_table(spark, data_dir, "trial_scores"))


RANK_SCORERS_SQL = f"""
WITH present AS (SELECT * FROM trial_scores WHERE NOT isnan(score)),
{_USER_AUC_CTE}, {_build_pairwise_auc_cte("present_users", "present")},
scorers AS (SELECT DISTINCT scorer FROM trial_scores),
means AS (
    SELECT policy, scorer, count(auc) AS n_users, coalesce(avg(auc), 0) AS auc
    FROM (SELECT 'as_given' AS policy, scorer, auc FROM scorers LEFT JOIN users USING (scorer)
          UNION ALL
          SELECT 'drop_missing', scorer, auc FROM scorers LEFT JOIN present_users USING (scorer))
    GROUP BY policy, scorer)
SELECT *, row_number() OVER (PARTITION BY policy ORDER BY round(auc, 9) DESC, scorer)::INT
          AS position
FROM means
"""


@keeps_only_result
def compare_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute paired AUC differences for each pair of scorers, over the users both scored."""
    return trials.compare_scorers(user_auc(spark, data_dir))


COMPARE_SCORERS_SQL = f"""
WITH {_USER_AUC_CTE}
SELECT a.scorer AS scorer_a, b.scorer AS scorer_b, count(*) AS n_users,
       count(*) FILTER (a.auc > b.auc) AS n_a_better, count(*) FILTER (a.auc < b.auc) AS n_b_better,
       count(*) FILTER (a.auc = b.auc) AS n_equal, avg(a.auc - b.auc) AS mean_diff,
       stddev_samp(a.auc - b.auc) / sqrt(count(*)) AS std_error
FROM users a JOIN users b ON a.user_id = b.user_id AND a.scorer < b.scorer
GROUP BY a.scorer, b.scorer
"""


@keeps_only_result
def auc_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorer's AUC, bucketing users by the number of distinct artists played."""
    return trials.auc_by_activity(
        user_auc(spark, data_dir), inputs.load_canonical_plays(spark, data_dir)
    )


AUC_BY_ACTIVITY_SQL = f"""
WITH {CANONICAL_PLAYS_CTE}, {_USER_AUC_CTE},
lengths AS (SELECT user_id, count(DISTINCT artist_id) AS n FROM canonical GROUP BY user_id)
SELECT scorer, coalesce(pow(2, floor(log2(n))), 0)::BIGINT AS band_start, count(*) AS n_users,
       avg(auc) AS mean_auc, sum(n_correct) / sum(n_pairs) AS pooled_auc
FROM users LEFT JOIN lengths USING (user_id) GROUP BY scorer, band_start
"""


@keeps_only_result
def auc_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for each scorer's mean AUC from 500 user resamples."""
    return trials.bootstrap_interval(user_auc(spark, data_dir))
