import math
import random
import re
from collections import Counter

import pytest

from earshot.llm import language_model, queries
from earshot.llm.language_model import BackoffConfig
from tests.llm.corpus import EDGE_CASE_TEXTS, by_id, documents, with_extra_columns


def words_of(text: str | None) -> tuple:
    return tuple(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))


def reference_score(text: str | None, corpus: list, order: int) -> float:
    counts = Counter(
        words[end - length : end]
        for words in map(words_of, corpus)
        for length in range(1, order + 1)
        for end in range(length, len(words) + 1)
    )
    counts[()] = sum(len(words_of(corpus_text)) for corpus_text in corpus) + 1

    def backoff_score(ngram: tuple) -> float:
        if not ngram:
            return 1 / counts[()]
        return (
            counts[ngram] / counts[ngram[:-1]]
            if counts[ngram]
            else 0.4 * backoff_score(ngram[1:])
        )

    words = words_of(text)
    ngrams = [words[max(0, end - order) : end] for end in range(1, len(words) + 1)]
    return sum(math.log(backoff_score(ngram)) for ngram in ngrams)


def generate_skewed_texts(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    lengths = [rng.randint(1, 80) for _ in range(count)]
    return [
        " ".join(f"W{int(rng.paretovariate(0.6))}" for _ in range(n)) for n in lengths
    ]


@pytest.mark.parametrize(
    ("order", "segment_words"), [(3, 150), (3, 10**6), (1, 900), (5, 900)]
)
def test_scores_use_leave_one_out_counts(spark, configure, order, segment_words):
    configure({language_model.SEGMENT_WORDS.setting: segment_words})
    texts = [
        *generate_skewed_texts(1, 40),
        *EDGE_CASE_TEXTS,
        "w1 w2 " * 3_000,
        "w9 twice",
        "w9 twice",
        "w1 w1",
    ]
    ids = [*range(len(texts) - 3), 99, 99, None]
    docs_df = with_extra_columns(
        documents(spark, texts, ids), "segment", "is_counted", "n_words"
    )
    actual = [
        row.log_score
        for row in by_id(language_model.score(docs_df, model=BackoffConfig(order)))
    ]
    other_texts = [texts[:i] + texts[i + 1 :] for i in range(len(texts))]
    assert actual == pytest.approx(
        [reference_score(*pair, order) for pair in zip(texts, other_texts)]
    )


@pytest.mark.parametrize("fan_out", [3, 7])
def test_scores_are_independent_of_fan_out(spark, configure, fan_out):
    configure(
        {
            language_model.SEGMENT_WORDS.setting: 100,
            language_model.FAN_OUT.setting: fan_out,
        }
    )
    texts = [*generate_skewed_texts(4, 40), *EDGE_CASE_TEXTS]
    actual = [
        row.log_score for row in by_id(language_model.score(documents(spark, texts)))
    ]
    other_texts = [texts[:i] + texts[i + 1 :] for i in range(len(texts))]
    assert actual == pytest.approx(
        [reference_score(*pair, 3) for pair in zip(texts, other_texts)]
    )


def test_duplicates_in_training_corpus_do_not_skew_segments(
    spark, configure, monkeypatch
):
    configure({language_model.SEGMENT_WORDS.setting: 500})
    calls = []
    original_by_block = language_model.by_block
    monkeypatch.setattr(
        language_model,
        "by_block",
        lambda *args: calls.append(args) or original_by_block(*args),
    )
    language_model.score(
        documents(spark, ["one"]), documents(spark, ["the same text"] * 1_000)
    )
    segment_sizes = [
        row["count"] for row in calls[0][0].groupBy("segment").count().collect()
    ]
    assert max(segment_sizes) < 200


def test_scores_against_separate_training_corpus(spark):
    texts = [*generate_skewed_texts(2, 10), "never seen", None]
    training_texts = generate_skewed_texts(3, 30)
    rows = by_id(
        language_model.score(documents(spark, texts), documents(spark, training_texts))
    )
    expected = [reference_score(text, training_texts, 3) for text in texts]
    assert [row.log_score for row in rows] == pytest.approx(expected)
    assert (rows[-2].n_unseen, rows[-2].n_full_order, rows[-1].perplexity) == (
        2,
        0,
        None,
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_corpus_without_words(spark, texts):
    rows = language_model.score(documents(spark, texts)).collect()
    assert [(row.n_words, row.log_score) for row in rows] == [(0, 0)] * len(texts)


def test_report_matches_reference_on_sample_data(spark, small_dir):
    texts = [
        row.text for row in by_id(spark.read.parquet(f"{small_dir}/documents.parquet"))
    ]
    first_row, *other_rows = by_id(queries.perplexities(spark, small_dir))
    expected = math.exp(
        -reference_score(texts[0], texts[1:], 3) / len(words_of(texts[0]))
    )
    assert (
        first_row.perplexity == pytest.approx(expected)
        and len(other_rows) == len(texts) - 1
    )
