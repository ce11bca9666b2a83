import random
from itertools import combinations

import pytest

from earshot.llm import near_duplicates, queries
from earshot.llm.near_duplicates import (
    SimilarityConfig,
    deduplicate,
    find_duplicate_clusters,
)
from tests.comparing import assert_tables_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    generate_text,
    run_sql,
    with_extra_columns,
)


def reference_clusters(texts: list, width: int, threshold_percent: int) -> list[tuple]:
    word_lists = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }
        for words in word_lists
    ]
    labels = list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= threshold_percent * len(left | right):
            merged_labels = (labels[i], labels[j])
            labels = [
                min(merged_labels) if label in merged_labels else label
                for label in labels
            ]
    return [
        (doc_id, len(shingle_sets[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(labels)
    ]


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.random()}"
    return " ".join(words)


def generate_borderline_corpus() -> list:
    rng = random.Random(1)
    template = generate_text(rng, 120)
    boilerplate = generate_text(rng, 100)
    chain = [generate_text(rng, 100)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts = [
        *chain,
        *(apply_random_edits(rng, template, rng.randint(0, 5)) for _ in range(90)),
    ]
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randint(5, 60))}" for _ in range(60)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "TWO\nwords",
        *(generate_text(rng, 50) for _ in range(20)),
    ]
    texts += [
        long_text := generate_text(rng, 30_000),
        apply_random_edits(rng, long_text, 100),
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    ("width", "percent", "block"), [(3, 85, 2_000), (5, 80, 200_000)]
)
def test_clusters_match_brute_force_comparison(
    spark, configure, as_if_huge, width, percent, block
):
    configure({near_duplicates.BLOCK_SHINGLES.setting: block})
    texts = generate_borderline_corpus()
    docs_df = with_extra_columns(
        documents(spark, texts), "signature", "component", "found"
    )
    rows = by_id(find_duplicate_clusters(docs_df, SimilarityConfig(width, percent)))
    assert list(map(tuple, rows)) == reference_clusters(texts, width, percent)


def test_comparison_cost_is_linear_in_cluster_size(spark, configure, monkeypatch):
    configure({near_duplicates.BLOCK_SHINGLES.setting: 10_000})
    rng = random.Random(2)
    original_compare = near_duplicates._compare
    candidate_counts = []
    template = generate_text(rng, 200)
    texts = [apply_random_edits(rng, template, 1) for _ in range(1_500)] + [
        apply_random_edits(rng, template, 6)
    ]

    def spy_compare(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_compare(candidates_df, *args)

    monkeypatch.setattr(near_duplicates, "_compare", spy_compare)
    assert find_duplicate_clusters(documents(spark, texts)).filter("kept").count() == 2
    assert sum(candidate_counts) < 5 * len(texts)


def test_deduplicate_keeps_one_row_per_cluster(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A  b"),
        (3, "c"),
        (3, "d"),
        (4, "c"),
        (None, "a b"),
    ]
    rows += [(5, None), (6, None)]
    ids, texts = zip(*rows)
    docs_df = with_extra_columns(documents(spark, texts, ids), "kept", "count")
    deduplicated_df = deduplicate(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(1, "a b"), (3, "d"), (5, None), (6, None), (None, "a b")]
    assert [row[:2] for row in by_id(deduplicated_df)] == expected
    assert deduplicate(documents(spark, [])).isEmpty()


def test_report_matches_reference_sql(spark, medium_dir):
    expected = run_sql(queries.NEAR_DUPLICATE_CLASSES_SQL, medium_dir)
    assert_tables_equal(
        queries.near_duplicate_clusters(spark, medium_dir).toArrow(), expected
    )
