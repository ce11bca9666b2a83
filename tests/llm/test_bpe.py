import hashlib
import random
import unicodedata

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from earshot.llm import bpe, queries
from earshot.llm.kernels import byte_pairs, pretokens
from earshot.llm.kernels.byte_pairs import BpeCodec, build_merge_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    generate_text,
    with_extra_columns,
)

ALPHABET = "''strevmld  \n\t\x1c\u00a0\u30001²é東🙂."
CLASSES = pretokens.character_classes()
BYTES = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.load(queries.VOCABULARY_FILE)


def build_reference_encoder(ranks: dict):
    pattern = pretokens.SPLIT_PATTERN
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@settings(max_examples=1_500, deadline=None)
@given(st.lists(st.text(ALPHABET, max_size=14), min_size=1, max_size=4))
def test_batch_pretokenization_matches_regex(texts):
    words, offsets = pretokens.split([text.encode() for text in texts], CLASSES)
    words = [word.decode() for word in words.to_pylist()]
    for text, start, end in zip(texts, offsets, offsets[1:]):
        assert words[start:end] == regex.findall(pretokens.SPLIT_PATTERN, text)


@pytest.mark.parametrize("remembered_bytes", [0, 10**9])
def test_cache_size_does_not_affect_token_ids(
    vocabulary, monkeypatch, remembered_bytes
):
    monkeypatch.setattr(byte_pairs, "_REMEMBERED_BYTES", remembered_bytes)
    codec = BpeCodec(vocabulary.ranks, build_merge_table(vocabulary.ranks), CLASSES)
    reference_encode = build_reference_encoder(vocabulary.ranks)
    for text in [
        "qxzarn the " + "ab" * 200,
        "",
        "the vlorp",
        "qxzarn vlorp " + "ab" * 200,
    ] * 2:
        (actual,) = codec.encode(pa.array([text]).cast("binary"))
        assert actual.to_pylist() == [reference_encode(text)]


def test_unicode_encoding_matches_tiktoken(vocabulary):
    assigned_chars = [
        c for c in map(chr, range(0x3400)) if unicodedata.category(c) != "Cn"
    ]
    texts = [f"a{c}'s 1{c}{c}  {c}." for c in assigned_chars]
    codec = BpeCodec(vocabulary.ranks, build_merge_table(vocabulary.ranks), CLASSES)
    (actual,) = codec.encode(pa.array(texts).cast("binary"))
    assert actual.to_pylist() == list(
        map(build_reference_encoder(vocabulary.ranks), texts)
    )


@pytest.mark.parametrize("seed", range(3))
def test_merges_leftmost_lowest_rank_pair_first(seed):
    rng = random.Random(seed)
    tokens = dict.fromkeys(
        bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(40)
    )
    ranks = BYTES | {token: 256 + i for i, token in enumerate(tokens)}
    texts = [
        "".join(rng.choices("ab", k=length)) for length in (*range(40), 256, 257, 900)
    ]
    (actual,) = BpeCodec(ranks, build_merge_table(ranks), CLASSES).encode(
        pa.array(texts).cast("binary")
    )
    assert actual.to_pylist() == list(map(build_reference_encoder(ranks), texts))


@pytest.mark.parametrize("compiled", [False, True])
def test_edge_case_and_long_texts_round_trip(spark, vocabulary, compiled):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(random.Random(1), 400_000),
        " " + "a" * 30_001,
        "one",
    ]
    ids = [*range(len(texts) - 1), None]
    docs = with_extra_columns(documents(spark, texts, ids), "token_ids", "decoded")
    rows = by_id(
        bpe.decode(bpe.encode(docs, vocabulary, compiled=compiled), vocabulary)
    )
    reference_encode = build_reference_encoder(vocabulary.ranks)
    for row, text in zip(rows, texts, strict=True):
        assert row.token_ids == reference_encode(text or "") and row.n_tokens == len(
            row.token_ids
        )
        assert row.decoded == (text or "").encode()


def test_handles_invalid_token_ids_and_empty_input(spark, vocabulary):
    rows = [(0, None), (1, [64, 10**6]), (2, [64, None]), (3, [64, 65]), (3, [64, 65])]
    encoded = spark.createDataFrame(rows, "doc_id INT, token_ids ARRAY<INT>").coalesce(
        1
    )
    decoded = [row.decoded for row in by_id(bpe.decode(encoded, vocabulary))]
    assert decoded == [b"", None, None, b"ab", b"ab"]
    assert bpe.encode(documents(spark, []), vocabulary).collect() == []
    with pytest.raises(ValueError, match="packed"):
        bpe.encode(
            documents(spark, []), bpe.Vocabulary(BYTES | {b"ab": 70_000}), id_bytes=2
        )


def test_round_trip_report_matches_tiktoken_on_sample_data(
    spark, vocabulary, medium_dir
):
    reference_encode = build_reference_encoder(vocabulary.ranks)
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    for row in (
        queries.token_round_trip(spark, medium_dir).join(docs, "doc_id").collect()
    ):
        expected_ids = np.array(reference_encode(row.text), "<u4")
        assert (row.n_tokens, row.ids_sha256) == (
            len(expected_ids),
            hashlib.sha256(expected_ids).hexdigest(),
        )
        assert row.decoded_sha256 == hashlib.sha256(row.text.encode()).hexdigest()
