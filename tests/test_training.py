"""Tests for fitting, refreshing, saving and tuning models."""

import math
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from earshot.operators.model import FactorModel, Settings
from earshot.operators.sampling import get_train_validation, split_by_pair
from earshot.plans.limits import TRAINING_BLOCK_ROWS
from earshot.plans.scratch import SHARED_FOLDER_SETTING, materialize
from earshot.queries import inputs, stored_model
from tests import brute_force, made_up
from tests.brute_force import assert_vectors_close, solve_side, rows_to_vectors

PLAYS_SCHEMA = "user_id LONG, artist_id LONG, play_count INT"
FAST_SETTINGS = Settings(rank=4, iterations=6)


class SimulatedInterrupt(Exception):
    """Simulates a job being terminated externally."""


@pytest.fixture(scope="module")
def taste_groups(spark):
    return materialize(
        spark.createDataFrame(
            made_up.generate_clustered_plays(), PLAYS_SCHEMA
        ).coalesce(1)
    )


def collect_factors(model: FactorModel):
    return rows_to_vectors(model.users.collect()), rows_to_vectors(
        model.artists.collect()
    )


def entries_to_vectors(entries_df) -> dict:
    vectors = {}
    for key, dim, value in entries_df.collect():
        vectors.setdefault(key, np.full(10, math.nan))[dim] = value
    return vectors


def get_held_resources(spark) -> tuple[int, set[Path]]:
    files = set(Path(spark.conf.get(SHARED_FOLDER_SETTING)).rglob("*.parquet"))
    return len(spark.sparkContext._jsc.getPersistentRDDs()), files


def test_rejects_invalid_settings():
    with pytest.raises(ValueError):
        Settings(reg_param=0)


@pytest.mark.parametrize(("side", "other"), [("user", "artist"), ("artist", "user")])
def test_fold_in_solves_new_ids_from_stored_factors(
    spark, awkward_dir, as_if_huge, side, other
):
    plays = brute_force.canonical_plays(awkward_dir)
    known_factors, fixed_factors = (
        brute_force.load_stored_vectors(awkward_dir, name) for name in (side, other)
    )
    id_col = f"{side}_id"
    plays = plays[
        ~plays[id_col].isin(known_factors) & plays[f"{other}_id"].isin(fixed_factors)
    ]
    plays = plays[plays[id_col].isin(plays[id_col][plays.play_count > 0])]
    actual = entries_to_vectors(
        getattr(stored_model, f"fold_in_{side}s")(spark, awkward_dir)
    )
    assert len(actual) > 3
    assert_vectors_close(actual, solve_side(plays, side, fixed_factors))
