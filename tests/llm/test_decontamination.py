import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from earshot.llm import decontamination, queries
from earshot.llm.kernels import automaton, screening
from tests.llm.corpus import EDGE_CASE_TEXTS, by_id, documents, with_extra_columns

ITEMS_SCHEMA = "item_id BIGINT, text STRING"


def tokenize_words(text: str | None) -> tuple:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def reference_overlap(text: str | None, items: list[tuple], window: int) -> tuple:
    item_ids_by_ngram = {}
    for item_id, item in items:
        item = tokenize_words(item)
        for start in range(max(len(item) - window + 1, bool(item))):
            item_ids_by_ngram.setdefault(item[start : start + window], set()).add(
                item_id
            )
    words = tokenize_words(text)
    matched_positions = set()
    matched_ids = set()
    for length in set(map(len, item_ids_by_ngram)):
        for start in range(len(words) - length + 1):
            if words[start : start + length] in item_ids_by_ngram:
                matched_positions.update(range(start, start + length))
                matched_ids |= item_ids_by_ngram[words[start : start + length]]
    return len(words), len(matched_positions), sorted(map(str, matched_ids - {None}))


TEXT_STRATEGY = st.lists(st.sampled_from("aabc"), max_size=14).map(" ".join)
TEXT_LIST_STRATEGY = st.lists(TEXT_STRATEGY, min_size=1, max_size=5)


@settings(max_examples=600, deadline=None)
@given(TEXT_LIST_STRATEGY, TEXT_LIST_STRATEGY, st.integers(1, 6))
def test_automaton_finds_all_matching_ngrams(texts, items, window):
    ids = list(map(str, range(len(items))))
    index = automaton.build_automaton(ids, list(map(str.encode, items)), window)
    matches = automaton.search(index, list(map(str.encode, texts)))
    n_hit = [sum(span[1] - span[0] for span in spans) for spans in matches["spans"]]
    expected = [
        reference_overlap(text, list(zip(ids, items)), window) for text in texts
    ]
    assert list(zip(matches["n_words"], n_hit, matches["item_ids"])) == expected


def flag_suspects(texts: list[str], items: list[str], window: int) -> np.ndarray:
    windows = screening.hash_item_windows(list(map(str.encode, items)), window)
    slots = np.zeros(max(len(windows["slot"]), 1), np.int64)
    np.bitwise_or.at(slots, windows["slot"] % len(slots), windows["bits"])
    lengths = np.unique(windows["length"]).tolist()
    return screening.prefilter_texts(slots, lengths, list(map(str.encode, texts)))[
        "is_suspect"
    ]


@settings(max_examples=300, deadline=None)
@given(TEXT_LIST_STRATEGY, TEXT_LIST_STRATEGY, st.integers(1, 6))
def test_prefilter_has_no_false_negatives(texts, items, window):
    for text, is_suspect in zip(texts, flag_suspects(texts, items, window)):
        assert (
            is_suspect or not reference_overlap(text, list(enumerate(items)), window)[1]
        )


def test_prefilter_has_low_false_positive_rate():
    words = np.random.default_rng(1).integers(1_000, size=(1_200, 400))
    texts = [" ".join(map(str, row)) for row in words]
    assert flag_suspects(texts[200:], texts[:200], 10).mean() < 0.04


@pytest.mark.parametrize("shard_bytes", [45, 10**6])
def test_overlaps_are_independent_of_shard_count(spark, configure, shard_bytes):
    configure({decontamination.SHARD_BYTES.setting: shard_bytes})
    items = [
        (10, "a b c d e f"),
        (9, "D, e; f g h"),
        (9, "école"),
        (None, "two words"),
        (3, None),
    ]
    items += [(4, "?!"), (10, "a b c d e f")]
    texts = [
        "x a b c d e f g h x",
        "a b c",
        "x " * 200_000 + "b c d e",
        *EDGE_CASE_TEXTS,
    ]
    docs_df = with_extra_columns(documents(spark, texts), "spans", "n_hit", "item_id")
    rows = by_id(
        decontamination.find_overlaps(
            docs_df, spark.createDataFrame(items, ITEMS_SCHEMA), window=4
        )
    )
    expected = [reference_overlap(text, items, 4) for text in texts]
    assert [(row.n_words, row.n_hit, row.item_ids) for row in rows] == expected
    assert (rows[0].longest_match, rows[0].item_ids) == (6, ["10", "9"])


@pytest.mark.parametrize("shard_bytes", [20, 10**6])
def test_removes_matched_spans_and_drops_heavily_contaminated_documents(
    spark, configure, shard_bytes
):
    configure({decontamination.SHARD_BYTES.setting: shard_bytes})
    items_df = spark.createDataFrame(
        [(1, "a b c d e"), (2, "found nowhere")], ITEMS_SCHEMA
    )
    texts = ["🙂 é ü ñ: B, c d. End", "so a b c d e", "a b x", None, "a b x"]
    docs_df = with_extra_columns(documents(spark, texts, [0, 1, 2, None, 2]), "spans")
    cleaned_df = decontamination.decontaminate(docs_df, items_df, window=3)
    assert cleaned_df.columns == docs_df.columns
    assert [row.text for row in by_id(cleaned_df)] == [
        "🙂 é ü ñ: \n. End",
        "a b x",
        "a b x",
        None,
    ]
    assert by_id(decontamination.decontaminate(docs_df, items_df.limit(0))) == by_id(
        docs_df
    )
    assert decontamination.decontaminate(documents(spark, []), items_df).collect() == []


@pytest.mark.parametrize("shard_bytes", [20, 10**6])
def test_items_and_automata_are_not_collected_to_driver(
    spark, configure, monkeypatch, shard_bytes
):
    configure({decontamination.SHARD_BYTES.setting: shard_bytes})
    items_df = spark.createDataFrame(
        [(1, "quokka b c"), (2, "quokka e f")], ITEMS_SCHEMA
    )
    original_collect = type(items_df).collect

    def checked_collect(df):
        rows = original_collect(df)
        assert "quokka" not in str(rows)
        return rows

    monkeypatch.setattr(type(items_df), "collect", checked_collect)
    overlaps_df = decontamination.find_overlaps(
        documents(spark, ["quokka b c, quokka e f"]), items_df
    )
    assert overlaps_df.select("item_ids").first().item_ids == ["1", "2"]


def test_supports_scratch_dir_on_hadoop_only_filesystem(spark, monkeypatch, tmp_path):
    mount_key = "fs.viewfs.mounttable.automata.link./shared"
    spark._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    monkeypatch.setattr(
        "earshot.plans.scratch._run_folder", lambda _: "viewfs://automata/shared"
    )
    items_df = spark.createDataFrame([(1, "a b c")], ITEMS_SCHEMA)
    assert (
        decontamination.find_overlaps(documents(spark, ["x a b c"]), items_df)
        .first()
        .n_hit
        == 3
    )


def test_report_matches_reference_on_sample_data(spark, medium_dir):
    items = spark.read.parquet(f"{medium_dir}/benchmark.parquet").collect()
    docs_df = spark.read.parquet(f"{medium_dir}/documents.parquet")
    for row in (
        queries.benchmark_overlaps(spark, medium_dir).join(docs_df, "doc_id").collect()
    ):
        n_words, n_hit, ids = reference_overlap(row.text, items, 10)
        digest = hashlib.sha256(",".join(ids).encode()).hexdigest()
        assert row[1:6] == (n_words, n_hit, len(ids), digest, n_hit > 0)
