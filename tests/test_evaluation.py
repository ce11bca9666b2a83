"""Tests for train/validation splits, negative sampling and AUC."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from earshot.functions.hashing import hash_bucket, portable_hash
from earshot.operators import sampling
from earshot.operators.trials import bootstrap_interval
from earshot.queries import holdout, stored_model, trials
from earshot.queries.inputs import SPLIT_CTE
from earshot.schema import PLAY_COLUMNS
from tests import brute_force
from tests.comparing import collect_sorted_rows, run_sql_to_pandas

PAIRS_SCHEMA = "user_id LONG, artist_id LONG"


def create_catalog_df(spark, size):
    return spark.range(size).selectExpr("id AS artist_id", "id AS artist_index")


def create_scored_cases_df(spark, missing_score):
    cases = {
        1: ([0.9, 0.4], [0.5, 0.1]),
        2: ([0.5], [0.5]),
        3: ([missing_score], [0.2]),
        4: ([0.7], [missing_score]),
        5: ([0.8], []),
        6: ([0.6, 0.6, 0.1], [0.3]),
        7: ([missing_score], [missing_score]),
    }
    rows = [
        (user, is_positive, score)
        for user, scores_by_label in cases.items()
        for is_positive, scores in zip((True, False), scores_by_label)
        for score in scores
    ]
    return spark.createDataFrame(rows, "user_id INT, is_positive BOOLEAN, score DOUBLE")


def test_auc_is_zero_without_users(spark, empty_dir):
    assert collect_sorted_rows(holdout.popularity_auc(spark, empty_dir)) == [
        (0, 0, 0.0)
    ]
    assert collect_sorted_rows(stored_model.stored_model_auc(spark, empty_dir)) == []


def test_portable_hash_matches_known_value(spark):
    assert (
        spark.range(9, 10).select(portable_hash("42", 7, "id")).first()[0] == 4249204238
    )


def test_random_split_keeps_every_row_exactly_once(spark, awkward_dir):
    split = holdout.split_plays_random(spark, awkward_dir)
    train, validation = sampling.get_train_validation(split)
    expected = sorted(
        brute_force.canonical_plays(awkward_dir).itertuples(index=False, name=None)
    )
    assert (
        collect_sorted_rows(train.union(validation).select(*PLAY_COLUMNS)) == expected
    )


def test_random_split_assigns_duplicates_independently_by_weight_and_seed(spark):
    df = spark.range(0, 40_000, 1, 4).select((col("id") % 2).alias("user_id"))
    weights = {"a": 2, "none": 0, "b": 1, "c": 1}
    counts, same_seed_counts, other_seed_counts = (
        collect_sorted_rows(
            sampling.split_at_random(df, weights, seed)
            .groupBy("side", "user_id")
            .count()
        )
        for seed in (1, 1, 2)
    )
    assert counts == same_seed_counts != other_seed_counts
    assert [row[2] for row in counts] == pytest.approx(
        [10_000] * 2 + [5_000] * 4, abs=300
    )


@pytest.mark.parametrize("spare", [0.0, 4.0])
def test_negatives_are_first_accepted_draws_regardless_of_oversampling(
    spark, as_if_huge, spare
):
    catalog_size = 100
    n_positives = {1: 1, 2: 20, 3: 45, 4: 49, 5: 80, 6: 100, 7: 40, 8: 41}
    pairs = [
        (user, artist) for user, n in n_positives.items() for artist in range(n)
    ] * 2
    attempts = spark.createDataFrame(
        [(u, k + 1) for u in n_positives for k in range(catalog_size)], PAIRS_SCHEMA
    )
    sampled_artist = hash_bucket(
        catalog_size, lit("negatives:5"), "user_id", "artist_id"
    )

    accepted = defaultdict(list)
    for user, _, artist in collect_sorted_rows(
        attempts.withColumn("pick", sampled_artist)
    ):
        if artist >= n_positives[user] > len(accepted[user]):
            accepted[user].append((user, len(accepted[user]) + 1, artist))
    positives = spark.createDataFrame(pairs, PAIRS_SCHEMA)
    actual = sampling.sample_negatives(
        positives, create_catalog_df(spark, catalog_size), seed=5, spare=spare
    )
    assert collect_sorted_rows(actual) == [
        row for rows in accepted.values() for row in rows
    ]
    assert len(accepted[2]) == 20 and len(accepted[5]) < 80 and not accepted[6]


def test_negatives_are_complete_and_uniform_on_sample_data(spark, medium_dir):
    negatives = holdout.sample_negatives(spark, medium_dir).toPandas()
    held_out = run_sql_to_pandas(
        f"WITH {SPLIT_CTE} SELECT DISTINCT user_id, artist_id FROM validation",
        medium_dir,
    )
    catalog = np.unique(brute_force.canonical_plays(medium_dir).artist_id)
    expected_counts = held_out.groupby("user_id").size()
    assert negatives.merge(held_out).empty
    for agg_func in ("size", "nunique", "max"):
        assert (
            negatives.groupby("user_id").draw_no.agg(agg_func).equals(expected_counts)
        )
    decile_counts = np.bincount(
        np.searchsorted(catalog, negatives.artist_id) * 10 // len(catalog)
    )
    assert np.abs(decile_counts - len(negatives) / 10).max() < 5 * math.sqrt(
        len(negatives) * 0.09
    )


def test_sampled_baseline_auc_approximates_exact_auc(spark, medium_dir):
    exact = run_sql_to_pandas(holdout.POPULARITY_AUC_FULL_SQL, medium_dir)
    held_out = run_sql_to_pandas(
        f"WITH {SPLIT_CTE} SELECT * FROM validation", medium_dir
    )
    actual = holdout.popularity_auc(spark, medium_dir).first()
    assert (actual.n_users, actual.n_positives) == (len(exact), len(held_out))
    assert actual.auc == pytest.approx(exact.auc.mean(), abs=1 / math.sqrt(len(exact)))


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_sampled_weekly_auc_approximates_exact_auc(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    reference = run_sql_to_pandas(
        stored_model.WEEKLY_AUC_AGAINST_ALL_ARTISTS_SQL, data_dir
    )
    expected = sorted(reference.itertuples(index=False, name=None))
    actual = collect_sorted_rows(stored_model.stored_model_auc(spark, data_dir))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    for (_, n_users, _, sampled), (*_, exact) in zip(actual, expected):
        assert sampled == pytest.approx(exact, abs=1 / math.sqrt(n_users))


def test_bootstrap_interval_matches_normal_approximation(spark, medium_dir):
    auc_by_scorer = (
        run_sql_to_pandas(trials.USER_AUC_SQL, medium_dir).groupby("scorer").auc
    )
    actual = trials.auc_bootstrap(spark, medium_dir).collect()
    assert len(actual) == auc_by_scorer.ngroups
    for row in actual:
        values = auc_by_scorer.get_group(row.scorer)
        assert (row.n_users, row.auc) == pytest.approx((len(values), values.mean()))
        normal_interval = [row.auc - 1.96 * values.sem(), row.auc + 1.96 * values.sem()]
        assert [row.auc_low, row.auc_high] == pytest.approx(
            normal_interval, abs=0.5 * values.sem()
        )


def test_bootstrap_interval_has_zero_width_for_constant_auc(spark):
    rows = [("many", user, 0.1) for user in range(30)] + [("one", 1, 1.0)]
    user_auc = spark.createDataFrame(rows, "scorer STRING, user_id INT, auc DOUBLE")
    assert collect_sorted_rows(bootstrap_interval(user_auc)) == [
        ("many", 30, 0.1, 0.1, 0.1),
        ("one", 1, 1, 1, 1),
    ]
