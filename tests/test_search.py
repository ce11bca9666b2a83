"""Tests for top-k vector search and the recommendations and listener clustering built on it."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from earshot.kernels.arrays import to_lists
from earshot.kernels.cones import NO_SCORE_THRESHOLD
from earshot.kernels.tile_search import search_tile
from earshot.operators.model import FactorModel
from earshot.operators.segments import cluster_listeners
from earshot.plans.limits import TILE_VECTORS
from earshot.queries import stored_model
from tests import brute_force
from tests.comparing import collect_sorted_rows


def generate_edge_case_vectors(
    rng: np.random.Generator, count: int, rank: int, shift: float
) -> np.ndarray:
    """Generate vectors with widely varying norms; about a third are identical and some are zero."""
    vectors = (rng.normal(size=(count, rank)) + shift) * rng.lognormal(size=(count, 1))
    vectors[rng.random(count) < 0.33] = vectors[0] * 3
    vectors[rng.random(count) < 0.05] = 0
    return vectors.astype(np.float32).astype(np.float64)


def build_model(spark, users: dict, artists: dict) -> FactorModel:
    factor_dfs = (
        spark.createDataFrame(
            [(key, list(map(float, vector))) for key, vector in vectors.items()],
            f"{side}_id LONG, features ARRAY<FLOAT>",
        )
        for side, vectors in (("user", users), ("artist", artists))
    )
    return FactorModel(*factor_dfs, rank=len(next(iter(artists.values()))))


@settings(max_examples=40, deadline=None, derandomize=True, database=None)
@given(
    seed=st.integers(0, 2**32),
    n_artists=st.sampled_from([1, 2, 40, 700, 4_000]),
    rank=st.integers(1, 12),
    shift=st.sampled_from([0.0, 3.0]),
)
def test_search_tile_returns_exact_top_k(seed, n_artists, rank, shift):
    rng = np.random.default_rng(seed)
    ids = rng.permutation(n_artists) - 5
    vectors = generate_edge_case_vectors(rng, n_artists, rank, shift)
    queries = generate_edge_case_vectors(rng, 12, rank, -shift)
    k_values = rng.choice([1, 5, 300, 10**6], len(queries))
    excluded = [
        ids[rng.random(n_artists) < fraction]
        for fraction in rng.choice([0, 0.5, 1], len(queries))
    ]
    query_columns = {
        "key": np.arange(len(queries)),
        "features": to_lists(queries),
        "_length": k_values,
    }
    query_columns |= {
        "_floor": np.full(len(queries), NO_SCORE_THRESHOLD),
        "_banned": excluded,
    }
    tile = pa.table({"id": ids, "vector": to_lists(vectors)})
    actual = search_tile(
        pa.table(query_columns), tile, ["key"], rank, None, 1.0
    ).to_pandas()
    artists = dict(zip(ids, vectors))
    for key, vector in enumerate(queries):
        expected = brute_force.get_top_artists(
            vector, artists, k_values[key], set(excluded[key])
        )
        assert (
            list(actual[actual.key == key].sort_values("position").artist_id)
            == expected
        )


@pytest.mark.parametrize("shift", [0.0, 2.0], ids=["mixed scores", "negative scores"])
def test_clustered_index_returns_exact_top_k(spark, configure, shift):
    configure({TILE_VECTORS.setting: 100})
    rng = np.random.default_rng(0)
    users = dict(enumerate(generate_edge_case_vectors(rng, 150, 4, -shift)))
    artists = dict(enumerate(generate_edge_case_vectors(rng, 700, 4, shift), start=-50))
    played = {
        user: {a for a in artists if a < 600 * (user % 3 == 0) + user - 50}
        for user in users
    }
    excluded = [(user, artist) for user in users for artist in played[user]]
    model = build_model(spark, users, artists)
    actual = model.index().search(
        model.users,
        col("user_id") % 9,
        spark.createDataFrame(excluded, "user_id LONG, artist_id LONG"),
    )
    expected = [
        (user, i + 1, artist)
        for user, vector in users.items()
        for i, artist in enumerate(
            brute_force.get_top_artists(vector, artists, user % 9, played[user])
        )
    ]
    assert collect_sorted_rows(actual.drop("score")) == expected


@pytest.mark.parametrize("tile_size", [100_000, 300])
@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_approximate_search_returns_k_results_with_high_recall(
    spark, request, configure, folder, tile_size
):
    configure({TILE_VECTORS.setting: tile_size})
    data_dir = request.getfixturevalue(folder)
    users, artists = (
        brute_force.load_stored_vectors(data_dir, side) for side in ("user", "artist")
    )
    artist_matrix = np.array(list(artists.values()))
    recs = defaultdict(list)
    for user, _, artist, score in collect_sorted_rows(
        stored_model.recommend_all_approx(spark, data_dir)
    ):
        assert score == pytest.approx(users[user] @ artists[artist])
        recs[user].append((-score, artist))

    n_hits = 0
    for user, vector in users.items():
        assert recs[user] == sorted(set(recs[user])) and len(recs[user]) == 10
        cutoff_score = np.sort(artist_matrix @ vector)[-10]
        n_hits += sum(
            -negated_score >= cutoff_score - 1e-12 for negated_score, _ in recs[user]
        )
    assert n_hits >= 0.93 * 10 * len(users)


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_segments_have_low_inertia_and_correct_top_artist(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    users, artists = (
        brute_force.load_stored_vectors(data_dir, side) for side in ("user", "artist")
    )
    actual = stored_model.listener_segments(spark, data_dir).toPandas()
    assert sorted(actual.user_id) == sorted(
        user for user, vector in users.items() if vector.any()
    )
    assert set(actual.segment) == set(range(10))

    points = np.array(
        [users[user] / np.linalg.norm(users[user]) for user in actual.user_id]
    )

    def compute_centroid_distances(labels: np.ndarray) -> np.ndarray:
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
        return np.linalg.norm(points[:, None] - centroids, axis=2)

    distances = compute_centroid_distances(actual.segment)
    np.testing.assert_allclose(
        actual.distance, distances[actual.index, actual.segment], atol=1e-9
    )
    assert (actual.distance <= distances.min(axis=1) + 1e-9).mean() >= 0.95
    for _, members in actual.groupby("segment"):
        top_artists = brute_force.get_top_artists(
            points[members.index].mean(axis=0), artists, 1
        )
        assert list(members.top_artist_id.unique()) == top_artists

    inertias = []
    for seed in range(10):
        labels = (
            points @ np.random.default_rng(seed).permutation(points)[:10].T
        ).argmax(axis=1)
        for _ in range(30):
            labels = compute_centroid_distances(labels).argmin(axis=1)
        inertias.append((compute_centroid_distances(labels).min(axis=1) ** 2).sum())
    assert (actual.distance**2).sum() <= 1.15 * min(inertias)


def test_few_distinct_normalized_vectors_get_one_segment_each(spark):
    users = {user: [2.0**user, 0] for user in range(40)} | {
        40: [0, 1],
        41: [1, 1],
        42: [0, 0],
    }
    segments = cluster_listeners(build_model(spark, users, {1: [1, 0], 2: [0, 2]}))
    summary = (
        segments.groupBy("segment", "top_artist_id", "distance").count().drop("segment")
    )
    assert collect_sorted_rows(summary) == [(1, 0.0, 40), (2, 0.0, 1), (2, 0.0, 1)]


@pytest.mark.parametrize("n_tastes", [1, 4, 11])
def test_segment_count_equals_distinct_vectors_up_to_k(spark, n_tastes):
    distinct_vectors = np.random.default_rng(0).normal(size=(n_tastes, 10))
    users = {user: distinct_vectors[min(user, n_tastes - 1)] for user in range(300)}
    segments = cluster_listeners(
        build_model(spark, users, {1: distinct_vectors[0]}), n_starts=1
    )
    assert segments.select("segment").distinct().count() == min(n_tastes, 10)


def test_segments_are_empty_without_users(spark, empty_dir):
    assert collect_sorted_rows(stored_model.listener_segments(spark, empty_dir)) == []
