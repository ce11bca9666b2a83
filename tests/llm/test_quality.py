import random

import pyarrow as pa

from earshot.llm import quality, queries
from earshot.plans.scratch import materialize
from tests.comparing import assert_tables_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    generate_text,
    run_sql,
    uses_python_udf,
    with_extra_columns,
)
from tests.made_up import write_tables

CLEAN_TEXT = generate_text(random.Random(1), 80)

# Deliberately degraded variants of the synthetic text, mapped to the rules they fail.
EXPECTED_REASON_BY_TEXT = {
    CLEAN_TEXT: "",
    CLEAN_TEXT.upper(): "shouting",
    CLEAN_TEXT.replace(" ", "## "): "many_symbols",
    f"{CLEAN_TEXT}\n{CLEAN_TEXT}": "repeated_phrases,repeated_lines",
    "- " + CLEAN_TEXT: "mostly_bullets",
    f"- {CLEAN_TEXT}...": "mostly_bullets,cut_off_lines",
    CLEAN_TEXT.replace(" ", "123 "): "many_digits",
    CLEAN_TEXT + "\ufffd": "broken_characters",
    CLEAN_TEXT[:100]: "too_short",
}


def test_metrics_match_hand_computed_values(spark):
    texts = [
        "a b c a b c d",
        "x x x x",
        "é# <\n \né# <\né# <\r",
        None,
        "w w w " * 100_000,
    ]
    docs_df = with_extra_columns(
        documents(spark, texts, [0, 1, 2, 3, None]), "words", "lines", "n_words"
    )
    metrics_df = quality.compute_quality_metrics(docs_df)
    assert [row[1:6] for row in by_id(metrics_df)] == [
        (7, 7, 0, 0, 6),
        (4, 4, 0, 0, 4),
        (6, 9, 6, 1, 6),
        (0, 0, 0, 0, 0),
        (300_000, 300_000, 0, 0, 300_000),
    ]
    assert not uses_python_udf(metrics_df)


def test_policies_and_ablations_require_only_precomputed_metrics(spark):
    docs_df = documents(
        spark,
        [*EXPECTED_REASON_BY_TEXT, CLEAN_TEXT],
        [*range(len(EXPECTED_REASON_BY_TEXT)), 0],
    )
    metrics_df = materialize(quality.compute_quality_metrics(docs_df))
    rows = by_id(quality.apply_policy(metrics_df))[1:]
    assert [row.failed_rules for row in rows] == list(EXPECTED_REASON_BY_TEXT.values())
    assert [row.doc_id for row in rows if row.kept] == [0, 4, 6, 7]

    ablations = {
        row[:2]: row[2:] for row in quality.compute_rule_ablations(metrics_df).collect()
    }
    assert ablations[1, "shouting"] == (8, 1, 0, 0, "")
    assert ablations[2, "shouting"] == (5, 1, 1, 80, "")
    assert ablations[2, "cut_off_lines"] == (5, 1, 1, 81, "mostly_bullets")
    assert ablations[3, "cut_off_lines"] == (2, 1, 0, 0, "mostly_bullets")
    assert quality.compute_rule_ablations(
        quality.compute_quality_metrics(documents(spark, []))
    ).isEmpty()


def test_report_matches_reference_sql(spark, medium_dir, tmp_path):
    texts = [*EDGE_CASE_TEXTS, *EXPECTED_REASON_BY_TEXT]
    edge_case_tables = {
        "documents": pa.table({"doc_id": range(len(texts)), "text": texts})
    }
    for data_dir in (medium_dir, write_tables(tmp_path, edge_case_tables)):
        expected = run_sql(queries.QUALITY_VERDICTS_SQL, data_dir)
        assert_tables_equal(
            queries.quality_verdicts(spark, data_dir).toArrow(), expected
        )


def test_default_policy_agrees_with_sample_labels(spark, medium_dir):
    labels_df = spark.read.parquet(f"{medium_dir}/labels.parquet")
    verdicts_df = queries.quality_verdicts(spark, medium_dir)
    joined_df = verdicts_df.filter("NOT base_failed").join(labels_df, "doc_id")
    assert joined_df.selectExpr("avg(int(kept = (quality = 1)))").first()[0] > 0.98
