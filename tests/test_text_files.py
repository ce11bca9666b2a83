"""Tests for reading dump files. The malformed lines are synthetic."""

import gzip

import pytest
from pyspark.sql.functions import array_remove, col, split, struct, transform, when

from earshot.jobs.ingest import Dump, ingest_file, load_dataset
from earshot.jobs.repair import load_with_repair
from earshot.sources.dump import ALIASES, ARTISTS, PLAYS
from earshot.sources.lines import explode_records, read_lines, explode_records_strict
from earshot.sources.published import PublishedTable
from tests.comparing import collect_sorted_rows
from tests.made_up import write_dump

VALID_LINES = {
    "plays": {
        "1 10 3": (1, 10, 3),
        "1 10 3  ": (1, 10, 3),
        "+1 010 -3": (1, 10, -3),
        f"-2147483648 {'0' * 40}7 2147483647": (-(2**31), 7, 2**31 - 1),
    },
    "artists": {
        "10\tAlpha": (10, "Alpha"),
        "10\t\t\x00 Alpha \x1f\t": (10, "Alpha"),
        '11\t"A"\tB\u00a0': (11, '"A"\tB\u00a0'),
        "12\t": (12, ""),
    },
    "aliases": {"1\t2": (1, 2), "+1\t 2 \t": (1, 2), "7\t7": (7, 7)},
}
REJECTED_LINES = {
    "plays": {
        "": ("empty", True),
        "  ": ("field_count", True),
        " 1 10 3": ("field_count", True),
        "1 10": ("field_count", True),
        "1 10 3 4": ("field_count", True),
        "1\t10\t3": ("field_count", True),
        "1  10": ("not_integer", True),
        "1 10 3.0": ("not_integer", True),
        "1 10 3\u2028": ("not_integer", True),
        "2147483648 x 1": ("not_integer", True),
        "1 10 2147483648": ("out_of_range", True),
    },
    "artists": {
        "": ("empty", False),
        "13": ("field_count", False),
        "\tName": ("blank_id", False),
        " 14\tName": ("not_integer", False),
        "\u0661\tName": ("not_integer", False),
        "2147483648\tName": ("out_of_range", False),
    },
    "aliases": {
        "": ("empty", False),
        "\t2": ("blank_id", False),
        "1": ("field_count", True),
        "1\t": ("not_integer", True),
        " 1\t2": ("not_integer", True),
        "1\t2\t3": ("not_integer", True),
        "1\t-2147483649": ("out_of_range", True),
    },
}

parametrize_dump_files = pytest.mark.parametrize(
    "file", [PLAYS, ARTISTS, ALIASES], ids=lambda f: f.source
)


@pytest.fixture
def dirty_dump(tmp_path) -> str:
    lines = {
        source: [*VALID_LINES[source], *REJECTED_LINES[source]]
        for source in VALID_LINES
    }
    return write_dump(tmp_path / "dump", **lines)


@parametrize_dump_files
def test_classify_assigns_rejection_reasons(spark, dirty_dump, file):
    rejected_df = file.classify(file.read(spark, dirty_dump)).filter(
        "reason IS NOT NULL"
    )
    assert {
        r.line: (r.reason, r.is_fatal) for r in rejected_df.collect()
    } == REJECTED_LINES[file.source]


def test_lenient_load_reconciles_line_counts_and_is_idempotent(
    spark, dirty_dump, tmp_path
):
    for _ in range(2):
        report_df = load_dataset(spark, dirty_dump, str(tmp_path), strict=False)
    assert collect_sorted_rows(report_df) == [
        ("aliases", 10, 3, 2, 5, 2, 1, 7),
        ("artists", 10, 4, 6, 0, 3, 10, 12),
        ("plays", 15, 4, 0, 11, 2, -(2**31), 1),
    ]
    for source, expected_by_line in VALID_LINES.items():
        loaded_df = PublishedTable(spark, f"{tmp_path}/{source}").read()
        assert collect_sorted_rows(loaded_df.drop("seq")) == sorted(
            expected_by_line.values()
        )
    for source in ("plays", "aliases"):
        quarantine_df = PublishedTable(spark, f"{tmp_path}/quarantine/{source}").read()
        fatal_lines = [
            (line,)
            for line, (_, is_fatal) in REJECTED_LINES[source].items()
            if is_fatal
        ]
        assert collect_sorted_rows(quarantine_df.select("line")) == sorted(fatal_lines)


@pytest.mark.parametrize("file", [PLAYS, ALIASES], ids=lambda f: f.source)
def test_strict_load_fails_even_if_rows_are_only_counted_or_filtered(
    spark, dirty_dump, file
):
    loaded_df = Dump(spark, dirty_dump).load(file)
    for df in (loaded_df, loaded_df.filter(col(file.id_field) == 1)):
        with pytest.raises(Exception, match=f"malformed line in {file.file_name}"):
            df.count()


def test_dropped_lines_do_not_fail_strict_load(spark, tmp_path):
    dump_dir = write_dump(
        tmp_path / "dump", ["1 2 3"], REJECTED_LINES["artists"], ["", "\t2", "1\t2"]
    )
    report_df = load_dataset(spark, dump_dir, str(tmp_path)).select(
        "source", "n_loaded", "n_dropped"
    )
    assert collect_sorted_rows(report_df) == [
        ("aliases", 1, 2),
        ("artists", 0, 6),
        ("plays", 1, 0),
    ]


@pytest.mark.parametrize(
    ("plays", "aliases"), [(["1 2"], ["1\t2"]), (["1 2 3"], ["1"])]
)
def test_failed_strict_load_publishes_nothing(spark, tmp_path, plays, aliases):
    dump_dir = write_dump(tmp_path / "dump", plays, ["1\tAlpha"], aliases)
    with pytest.raises(Exception, match="malformed line"):
        load_dataset(spark, dump_dir, str(tmp_path))
    assert {
        PublishedTable(spark, f"{tmp_path}/{source}").version()
        for source in VALID_LINES
    } == {None}


def test_repaired_dump_passes_strict_load_and_reconciles_line_counts(spark, tmp_path):
    plays = ["1 2 3", "1 2 3", "one bad line", "4 5 -6"]
    aliases = ["9\t8", "", "7\t6"]
    dump_dir = write_dump(tmp_path / "dump", plays, ["5\tAlpha", "no tab"], aliases)
    assert collect_sorted_rows(load_with_repair(spark, dump_dir, str(tmp_path))) == [
        ("raw", "aliases", False, 3, 0, None, 0, 0),
        ("raw", "artists", False, 2, 0, None, 0, 0),
        ("raw", "plays", False, 4, 1, 3, 0, 0),
        ("repaired", "aliases", True, 3, 0, None, 2, 30),
        ("repaired", "artists", True, 2, 0, None, 1, 5),
        ("repaired", "plays", True, 3, 0, None, 3, 15),
    ]
    tables = [
        PublishedTable(spark, f"{tmp_path}/{name}")
        for name in ("aliases", "quarantine/plays")
    ]
    assert (
        collect_sorted_rows(tables[0].read()) == [(1, 9, 8), (2, 7, 6)]
        and tables[0].version() == 0
    )
    assert collect_sorted_rows(tables[1].read()) == [("one bad line", "not_integer")]
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        load_with_repair(spark, f"{tmp_path}/missing", str(tmp_path))


def test_line_order_is_preserved_across_files_splits_and_compression(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 256,
            "spark.sql.files.openCostInBytes": 1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    parts_dir = tmp_path / "dump" / ALIASES.file_name
    parts_dir.mkdir(parents=True)
    lines = [f"{i % 7}\t{i}\n" for i in range(1, 601)]
    (parts_dir / "a").write_text("".join(lines[:20]))
    (parts_dir / "b").write_text("".join(lines[20:500]))
    (parts_dir / "c.gz").write_bytes(gzip.compress("".join(lines[500:]).encode()))
    aliases_df = ingest_file(spark, ALIASES, str(parts_dir.parent), str(tmp_path))
    assert collect_sorted_rows(aliases_df) == [(i, i % 7, i) for i in range(1, 601)]


def test_custom_parser_can_emit_any_number_of_records_per_line(spark, tmp_path):
    (tmp_path / "tags.txt").write_text("rock,pop\n\njazz\n")
    lines_df = read_lines(spark, str(tmp_path / "tags.txt"))

    def parse_tags(line):
        words = array_remove(split(line, ","), "")
        return transform(words, lambda word: struct(word.alias("tag")))

    assert collect_sorted_rows(explode_records(lines_df, parse_tags)) == [
        ("jazz",),
        ("pop",),
        ("rock",),
    ]
    with pytest.raises(Exception, match="no tags"):
        explode_records_strict(
            lines_df, parse_tags, lambda line: when(line == "", "no tags")
        ).count()
