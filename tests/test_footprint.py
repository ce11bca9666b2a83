"""Tests for the disk and memory usage of running jobs. All data is synthetic."""

import pickle
import tracemalloc
import uuid
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from earshot.jobs import workflows
from earshot.kernels import normal_equations
from earshot.operators import least_squares
from earshot.operators.model import FactorModel, Settings
from earshot.operators.sampling import split_by_pair
from earshot.plans import limits
from earshot.plans.scratch import materialize
from earshot.sources.published import PublishedTable
from tests import brute_force, made_up
from tests.comparing import collect_sorted_rows

PLAYS_SCHEMA = "user_id LONG, artist_id LONG, play_count INT"
MINIMAL_SETTINGS = Settings(rank=2, iterations=1)


@pytest.fixture(scope="module")
def plays(spark):
    return materialize(
        spark.createDataFrame(
            made_up.generate_clustered_plays(), PLAYS_SCHEMA
        ).coalesce(1)
    )


@pytest.fixture(scope="module")
def stored(spark) -> FactorModel:
    users, artists = (
        materialize(
            spark.range(200).selectExpr(
                f"id {key}", "array(1F, float(id % 4)) features"
            )
        )
        for key in ("user_id", "artist_id")
    )
    return FactorModel(users, artists, 2)


@pytest.fixture
def shuffles_left(spark, plays, stored):
    """Return a function that lists the shuffle files written during the test and still on disk."""
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()

    def list_shuffle_files() -> set[Path]:
        return {
            f
            for local_dir in disk_manager.localDirsString()
            for f in Path(local_dir).rglob("shuffle_*.data")
        }

    initial_files = list_shuffle_files()
    return lambda: list_shuffle_files() - initial_files


@pytest.fixture
def bytes_moved(spark):
    """Yield a function that counts the bytes shuffled, spilled and written since its last call."""
    context = spark.sparkContext._jsc.sc()
    seen_jobs = []

    def count_bytes() -> int:
        context.listenerBus().waitUntilEmpty()
        tracker = spark.sparkContext.statusTracker()
        jobs = [
            job for job in tracker.getJobIdsForGroup(job_group) if job not in seen_jobs
        ]
        seen_jobs.extend(jobs)
        stages = {stage for job in jobs for stage in tracker.getJobInfo(job).stageIds}
        stages = map(context.statusStore().lastStageAttempt, stages)
        return sum(
            s.shuffleWriteBytes() + s.diskBytesSpilled() + s.outputBytes()
            for s in stages
        )

    spark.sparkContext.setLocalProperty(
        "spark.jobGroup.id", job_group := uuid.uuid4().hex
    )
    yield count_bytes
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_evaluate_models_cleans_up_shuffle_files(spark, plays, tmp_path, shuffles_left):
    lines = [" ".join(map(str, row)) for row in plays.collect()]
    (tmp_path / "user_artist_data.txt").write_text("\n".join(lines))
    (tmp_path / "artist_alias.txt").write_text("1\t5\n")
    workflows.evaluate_models(spark, str(tmp_path), grid=[MINIMAL_SETTINGS])
    assert not shuffles_left()


def test_solve_block_yields_results_before_consuming_all_batches(monkeypatch):
    monkeypatch.setattr(normal_equations, "SLICE_CELLS", 50)
    common_fields = {
        "n_positive": 1,
        "positive_plays": 1,
        "absolute_plays": 1,
        "is_split": False,
    }
    rows = [
        {"id": key, "other_id": None, "features": [2.0]} | common_fields
        for key in (0, 2)
    ]
    rows += [
        {"id": i // 3, "other_id": i % 3, "features": []} | common_fields
        for i in range(900)
    ]
    batches = pa.Table.from_pylist(rows).to_batches(20)
    batch_iter = (batches.pop(0) for _ in range(len(batches)))
    solved = filter(
        len, normal_equations.solve_block(batch_iter, np.array([[8.0]]), 1.0, 1.0)
    )
    first_batch = next(solved)
    assert len(batches) > 40
    actual = pa.Table.from_batches([first_batch, *solved]).to_pydict()
    assert actual["id"] == list(range(300))
    assert np.ravel(actual["values"]) == pytest.approx(8 / (8 + 8 + 3))


def test_solver_blocks_share_one_copy_of_fixed_factors(plays, stored, configure):
    cells = materialize(least_squares.confidence_cells(plays))
    configure({limits.TRAINING_BLOCK_ROWS.setting: 3})
    solver = least_squares.SideSolver(cells, "user", MINIMAL_SETTINGS)
    assert 64 < solver._n_blocks < cells.count() / 20
    artists = brute_force.rows_to_vectors(stored.artists.collect())
    actual = brute_force.rows_to_vectors(solver.solve(stored.artists).collect())
    expected = brute_force.solve_side(plays.toPandas(), "user", artists)
    brute_force.assert_vectors_close(actual, expected)


def test_reading_unaggregated_increments_avoids_shuffle(spark, plays, tmp_path):
    table = PublishedTable(spark, str(tmp_path))
    table.create(plays)
    table.add(plays, ["user_id", "artist_id"])
    df = table.read(summed=False)
    assert "Exchange" not in df._jdf.queryExecution().executedPlan().toString()
    assert collect_sorted_rows(
        df.groupBy("user_id", "artist_id").sum("play_count")
    ) == collect_sorted_rows(table.read())


def test_loss_uses_hash_join_to_avoid_sorting_rows_with_vectors(
    plays, stored, as_if_huge
):
    plan = (
        stored.loss(plays, MINIMAL_SETTINGS)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    joins = [line for line in plan.splitlines() if "Join" in line]
    assert "ShuffledHashJoin [~user_id" in joins[0] and "artist_id" in joins[1]
