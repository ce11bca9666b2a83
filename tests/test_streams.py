"""Tests that streams match batch results regardless of arrival order, batching and restarts."""

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from earshot.queries import inputs, streams
from earshot.queries.aliases import RESOLVE_ALIASES_SQL
from earshot.queries.inputs import ALIAS_MAP_CTE, MAPPED_EVENTS_CTE
from earshot.sources import published
from earshot.sources.lines import stream_lines
from earshot.sources.published import PublishedTable
from earshot.streaming.plays import PlayFileIngest
from tests import brute_force, made_up
from tests.comparing import (
    assert_tables_equal,
    collect_sorted_rows,
    run_sql,
    run_sql_to_pandas,
)

N_INPUT_BATCHES = 3
STREAMING_INPUTS = {
    "stream_play_counts": ["play_events"],
    "stream_daily_chart": ["play_events"],
    "stream_model_monitor": ["play_events"],
    "stream_alias_popularity": ["artist_aliases"],
    "stream_serve_requests": ["rec_requests"],
    "stream_recommendation_hits": ["rec_requests", "play_events"],
}
SIDE_OUTPUTS = {
    "stream_alias_popularity": ("alias_popularity/alias_map", RESOLVE_ALIASES_SQL),
    "stream_daily_chart": (
        "daily_chart/late",
        """SELECT DISTINCT * FROM play_events WHERE received_at > played_at + INTERVAL 24 HOUR
           AND artist_id IS NOT NULL AND play_count IS NOT NULL""",
    ),
}


class StreamInputSimulator:
    """Write the edge-case tables, delivering those in ``streamed_tables`` one file at a time."""

    def __init__(self, folder, streamed_tables: list[str]) -> None:
        tables = made_up.generate_edge_case_tables()
        self._waiting = {
            folder / f"{name}.parquet": tables.pop(name) for name in streamed_tables
        }
        self.data_dir = made_up.write_tables(folder, tables)

    def deliver(self, batch_index: int) -> None:
        for path, table in self._waiting.items():
            path.mkdir(exist_ok=True)
            rows = table.take(pa.array(range(batch_index, len(table), N_INPUT_BATCHES)))
            pq.write_table(rows, path / f"{batch_index}.parquet")


def fail_after_first_write(monkeypatch, run_stream) -> None:
    """Run a stream and make its micro-batch fail after the first table write."""

    def inject_failure(write):
        def write_then_fail(*args, **kwargs):
            write(*args, **kwargs)
            raise RuntimeError("stopped by the test")

        return write_then_fail

    with monkeypatch.context() as patch:
        for method in ("append", "upsert", "add"):
            patch.setattr(
                PublishedTable, method, inject_failure(getattr(PublishedTable, method))
            )
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            run_stream()


@pytest.mark.parametrize("name", STREAMING_INPUTS)
def test_stream_matches_batch_result_despite_mid_batch_failure(
    spark, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(published, "WRITES_PER_MERGE", 2)
    source = StreamInputSimulator(tmp_path, STREAMING_INPUTS[name])

    def run_stream():
        return getattr(streams, name)(spark, source.data_dir, f"{tmp_path}/state")

    for batch_index in range(N_INPUT_BATCHES):
        source.deliver(batch_index)
        if batch_index == 1:
            fail_after_first_write(monkeypatch, run_stream)
        expected = run_sql(getattr(streams, f"{name.upper()}_SQL"), source.data_dir)
        assert_tables_equal(run_stream().toArrow(), expected)
    assert_tables_equal(run_stream().toArrow(), expected)
    if name in SIDE_OUTPUTS:
        path, sql = SIDE_OUTPUTS[name]
        side_output = PublishedTable(spark, f"{tmp_path}/state/{path}").read()
        assert_tables_equal(side_output.toArrow(), run_sql(sql, source.data_dir))


def test_text_files_are_ingested_exactly_once(spark, tmp_path, monkeypatch):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    alias_map = spark.createDataFrame(
        [(2, 3), (3, 4)], "bad_id LONG, canonical_id LONG"
    )

    def create_job() -> PlayFileIngest:
        return PlayFileIngest(
            stream_lines(spark, str(input_dir), 1), alias_map, f"{tmp_path}/state"
        )

    # The malformed lines are synthetic test data.
    (input_dir / "a.txt").write_text("1 2 5\n1 2 5\n1 two 5\n")
    fail_after_first_write(monkeypatch, create_job().catch_up)
    (input_dir / "b.txt").write_text("\n1 2 5\n7 9 -1 \n")
    query = create_job().start(interval="100 milliseconds")
    query.processAllAvailable()
    query.stop()
    assert collect_sorted_rows(create_job().catch_up()) == [(1, 3, 5)] * 3 + [
        (7, 9, -1)
    ]
    assert collect_sorted_rows(create_job().quarantine.read()) == [
        ("", "empty"),
        ("1 two 5", "not_integer"),
    ]


def test_online_training_updates_only_affected_ids(spark, tmp_path, monkeypatch):
    source = StreamInputSimulator(tmp_path, ["play_events"])
    source.deliver(0)
    stored_plays = brute_force.canonical_plays(source.data_dir)
    model = {
        side: brute_force.load_stored_vectors(source.data_dir, side)
        for side in ("user", "artist")
    }
    valid_events_sql = f"""WITH {ALIAS_MAP_CTE}, {MAPPED_EVENTS_CTE} SELECT * FROM mapped_events
                  WHERE user_id IS NOT NULL AND artist_id IS NOT NULL AND play_count IS NOT NULL"""

    def run_stream():
        return streams.stream_online_training(
            spark, source.data_dir, f"{tmp_path}/state"
        )

    seen_ids = []
    for batch_index in range(2):
        source.deliver(batch_index)
        if batch_index == 1:
            fail_after_first_write(monkeypatch, run_stream)
        result = run_stream()
        events = run_sql_to_pandas(valid_events_sql, source.data_dir)
        new_events = events[~events.event_id.isin(seen_ids)]
        seen_ids = events.event_id
        plays = pd.concat([stored_plays, events[stored_plays.columns]])
        for side, fixed_side in (("user", "artist"), ("artist", "user")):
            affected_plays = plays[plays[f"{side}_id"].isin(new_events[f"{side}_id"])]
            solved = brute_force.solve_side(affected_plays, side, model[fixed_side])
            model[side] |= {
                key: vector for key, vector in solved.items() if vector.any()
            }
            actual = result.where(f"side = '{side}'").select("id", "features").collect()
            brute_force.assert_vectors_close(
                brute_force.rows_to_vectors(actual), model[side], 1e-4
            )


def test_online_training_reduces_loss(spark, small_dir):
    initial_model = inputs.stored_model(spark, small_dir)
    plays = inputs.load_canonical_plays(spark, small_dir)
    vectors = streams.stream_online_training(spark, small_dir)
    matched_vectors = vectors.join(initial_model.vectors(), ["side", "id"], "left_semi")
    before, after = (
        m.loss(plays).first()
        for m in (initial_model, initial_model.from_vectors(matched_vectors, 10))
    )
    assert after.n_rows == before.n_rows and after.loss < before.loss
