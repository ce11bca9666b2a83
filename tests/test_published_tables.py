"""Tests for atomic writes and the maintenance jobs that update published tables."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, lit, raise_error, when

from earshot.jobs import maintenance
from earshot.operators.aliases import canonicalize, resolve
from earshot.queries import dumps
from earshot.queries.aliases import canonical_plays
from earshot.schema import PLAY_COLUMNS
from earshot.sources import published
from earshot.sources.files import Folder
from earshot.sources.published import PublishedTable
from earshot.sources.stored import read_table
from tests.comparing import collect_sorted_rows


@pytest.fixture
def table(spark, tmp_path) -> PublishedTable:
    return PublishedTable(spark, str(tmp_path / "table"))


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(list(rows), "k INT, v STRING").coalesce(
        1
    )


def test_reading_unwritten_table_raises(table):
    assert table.version() is None
    with pytest.raises(FileNotFoundError):
        table.read()


def test_failed_write_preserves_previous_version(spark, table, frame):
    table.replace(frame((1, "old")))
    failing_df = spark.range(0, 8, 1, 4).select(
        when(col("id") == 7, raise_error("stop"))
    )
    with pytest.raises(Exception, match="stop"):
        table.replace(failing_df.toDF("v").selectExpr("1 AS k", "string(v) AS v"))
    old_snapshot = table.read()
    table.replace(frame((2, "new")))
    assert (collect_sorted_rows(old_snapshot), collect_sorted_rows(table.read())) == (
        [(1, "old")],
        [(2, "new")],
    )
    (uncommitted_dir,) = table.superseded()
    assert not Path(uncommitted_dir, "_SUCCESS").exists()


def test_upsert_replaces_and_deletes_by_key_across_compaction(
    table, frame, monkeypatch
):
    monkeypatch.setattr(published, "WRITES_PER_MERGE", 3)
    table.create(frame((1, "a"), (1, "b"), (2, "c"), (3, "d")))
    steps = [
        ([(1, "e"), (4, "f")], [], [(1, "e"), (2, "c"), (3, "d"), (4, "f")]),
        ([(1, "g"), (1, "g")], [(2, None), (4, None)], [(1, "g"), (1, "g"), (3, "d")]),
        ([(2, "h")], [(1, None)], [(2, "h"), (3, "d")]),
        ([], [], [(2, "h"), (3, "d")]),
    ]
    for rows, deleted, expected in steps:
        table.upsert(frame(*rows), ["k"], deleted=frame(*deleted))
        assert collect_sorted_rows(table.read()) == expected
    assert collect_sorted_rows(table.read(before=2)) == steps[0][2]
    assert len(table.superseded()) == 2


@pytest.mark.parametrize("kind", ["append", "upsert", "add"])
def test_incremental_writes_avoid_full_rewrites_and_extra_marker_checks(
    spark, table, monkeypatch, kind
):
    monkeypatch.setattr(published, "WRITES_PER_MERGE", 2)
    marker_checks, original_has = [], Folder.has
    monkeypatch.setattr(
        Folder, "has", lambda *args: marker_checks.append(args) or original_has(*args)
    )
    table.create(spark.range(1_000).selectExpr("id AS k", "1L AS n"))
    for step in range(11):
        delta = spark.range(1, numPartitions=1).selectExpr(
            f"{step % 3}L AS k", "10L AS n"
        )
        getattr(table, kind)(delta, *[] if kind == "append" else [["k"]])
    assert len(marker_checks) == 11

    expected = {
        "append": (1_011, 1_110),
        "upsert": (1_000, 1_027),
        "add": (1_000, 1_110),
    }
    assert tuple(table.read().agg(count("*"), F.sum("n")).first()) == expected[kind]
    assert len({Path(uri).parent for uri in table.read().inputFiles()}) == 4
    assert (
        spark.read.option("recursiveFileLookup", True).parquet(table.path).count()
        <= 1_024
    )


def test_read_by_keys_pushes_range_filter_to_every_scan(spark, table, capsys):
    def create_days_df(first: int, last: int, value: str):
        day = date_add(lit(date(2023, 12, 31)), col("id").cast("int"))
        return spark.range(first, last + 1).select(
            day.alias("day"), lit(value).alias("v")
        )

    table.create(create_days_df(1, 31, "old"))
    table.upsert(create_days_df(5, 10, "new"), ["day"])
    filtered = table.read(keys=create_days_df(10, 11, "").select("day"))
    assert collect_sorted_rows(filtered) == [
        (date(2024, 1, 10), "new"),
        (date(2024, 1, 11), "old"),
    ]
    filtered.explain("formatted")
    scans = capsys.readouterr().out.split("Location:")[1:]
    filters = [
        scan.split("ReadSchema")[0]
        for scan in scans
        if table.path in scan.splitlines()[0]
    ]
    assert filters and all(
        "GreaterThanOrEqual(day,2024-01-10)" in text for text in filters
    )


def test_writing_existing_version_is_noop(table, frame):
    table.create("k INT, v STRING")
    for value in ("first", "replayed"):
        table.append(frame((1, value)), version=1)
    table.create(frame((9, "too late")))
    assert collect_sorted_rows(table.read()) == [(1, "first")]


def test_canonical_plays_rebuild_does_not_reapply_aliases(spark, awkward_dir, tmp_path):
    first, second = (
        collect_sorted_rows(canonical_plays(spark, awkward_dir, str(tmp_path)))
        for _ in range(2)
    )
    assert first == second


@pytest.mark.parametrize(
    ("query", "name"),
    [(dumps.upsert_play_counts, "counts"), (dumps.upsert_artist_names, "names")],
)
def test_dump_upsert_is_idempotent(spark, awkward_dir, tmp_path, query, name):
    table = PublishedTable(spark, f"{tmp_path}/{name}")
    report = query(spark, awkward_dir, str(tmp_path))
    first_run_rows = collect_sorted_rows(table.read())
    assert first_run_rows == collect_sorted_rows(report.select(*table.read().columns))
    rerun_report = query(spark, awkward_dir, str(tmp_path))
    assert collect_sorted_rows(table.read()) == first_run_rows
    assert collect_sorted_rows(rerun_report.select("outcome").distinct()) == [
        ("kept",),
        ("same",),
    ]


def test_alias_update_matches_full_rebuild_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    aliases = PublishedTable(spark, f"{tmp_path}/artist_aliases")
    canonical = PublishedTable(spark, f"{tmp_path}/canonical_plays")
    raw_plays = read_table(spark, awkward_dir, "plays")
    assert dumps.apply_alias_update(spark, awkward_dir, str(tmp_path)).count() > 0
    rebuilt = collect_sorted_rows(canonicalize(raw_plays, resolve(aliases.read())))
    assert collect_sorted_rows(canonical.read().select(*PLAY_COLUMNS)) == rebuilt
    assert dumps.apply_alias_update(spark, awkward_dir, str(tmp_path)).count() == 0
    assert collect_sorted_rows(canonical.read().select(*PLAY_COLUMNS)) == rebuilt
    assert aliases.version() == 1


def test_alias_update_completes_previously_interrupted_update(
    spark, tmp_path, monkeypatch
):
    aliases, canonical, quarantine = (
        PublishedTable(spark, f"{tmp_path}/{n}") for n in "acq"
    )
    aliases.create("seq BIGINT, bad_id BIGINT, good_id BIGINT")
    raw_plays = spark.createDataFrame([(7, 1, 5), (7, 3, 5)], PLAY_COLUMNS)
    maintenance.publish_canonical_plays(raw_plays, aliases.read(), canonical)

    def apply_update(line: str):
        lines = spark.createDataFrame([(1, line)], "line_no LONG, line STRING")
        return maintenance.apply_alias_update(lines, aliases, canonical, quarantine)

    with monkeypatch.context() as patch, pytest.raises(AttributeError, match="upsert"):
        patch.delattr(PublishedTable, "upsert")
        apply_update("1\t2")
    assert collect_sorted_rows(apply_update("3\t4")) == [
        (1, 1, 2, 1, 5),
        (3, 3, 4, 1, 5),
    ]
    assert collect_sorted_rows(canonical.read().select(*PLAY_COLUMNS)) == [
        (7, 2, 5),
        (7, 4, 5),
    ]
