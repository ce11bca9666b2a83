"""Brute-force reference implementations of the numeric operators."""

import numpy as np
import pandas as pd

from earshot.queries.inputs import CANONICAL_PLAYS_CTE
from tests.comparing import run_sql_to_pandas

Vectors = dict[int, np.ndarray]


def canonical_plays(data_dir: str) -> pd.DataFrame:
    return run_sql_to_pandas(
        f"WITH {CANONICAL_PLAYS_CTE} SELECT * EXCLUDE tagged_id FROM canonical",
        data_dir,
    )


def rows_to_vectors(rows) -> Vectors:
    return {row[0]: np.array(row[1], dtype=np.float64) for row in rows}


def load_stored_vectors(data_dir: str, side: str) -> Vectors:
    factors = run_sql_to_pandas(f"SELECT * FROM {side}_factors", data_dir)
    return rows_to_vectors(factors.itertuples(index=False))


def solve_side(
    plays: pd.DataFrame,
    side: str,
    fixed_factors: Vectors,
    alpha: float = 40.0,
    reg_param: float = 1.0,
) -> Vectors:
    """Solve the ALS normal equations for ``side``, one id at a time."""
    other_id_col = "artist_id" if side == "user" else "user_id"
    factor_matrix = np.array(list(fixed_factors.values()))
    rank = factor_matrix.shape[1]
    gram = factor_matrix.T @ factor_matrix
    factors = {}
    for key, group in plays.groupby(f"{side}_id"):
        ys = np.array(
            [
                fixed_factors.get(other_id, np.zeros(rank))
                for other_id in group[other_id_col]
            ]
        )
        counts = group.play_count.to_numpy(dtype=np.float64)
        weights = alpha * np.abs(counts)
        is_positive = counts > 0
        lhs = gram + (ys.T * weights) @ ys
        lhs += reg_param * is_positive.sum() * np.eye(rank)
        rhs = ((1 + weights) * is_positive) @ ys
        factors[key] = (
            np.linalg.solve(lhs, rhs) if is_positive.any() else np.zeros(rank)
        )
    return factors


def loss(
    plays: pd.DataFrame, users: Vectors, artists: Vectors, alpha: float = 40.0
) -> float:
    xs = np.array([users[user] for user in plays.user_id])
    ys = np.array([artists[artist] for artist in plays.artist_id])
    scores = (xs * ys).sum(axis=1)
    counts = plays.play_count.to_numpy(dtype=np.float64)
    weights = alpha * np.abs(counts)
    all_scores = np.array(list(users.values())) @ np.array(list(artists.values())).T
    positive_loss = (
        (1 + weights) * (1 - scores) ** 2 - scores**2 + (xs * xs + ys * ys).sum(axis=1)
    )
    return (all_scores**2).sum() + np.where(
        counts > 0, positive_loss, weights * scores**2
    ).sum()


def get_top_artists(
    vector: np.ndarray, artists: Vectors, count: int, excluded_ids=()
) -> list[int]:
    """Return the top ids by dot product (summed left to right), breaking ties by smaller id."""
    scores = {
        key: np.cumsum(vector * y)[-1]
        for key, y in artists.items()
        if key not in excluded_ids
    }
    return sorted(scores, key=lambda key: (-scores[key], key))[:count]


def assert_vectors_close(
    actual: Vectors, expected: Vectors, tolerance: float = 1e-8
) -> None:
    assert actual.keys() == expected.keys()
    for key, vector in expected.items():
        error = np.linalg.norm(actual[key] - vector)
        assert error <= tolerance * (np.linalg.norm(vector) + 1e-3), key
