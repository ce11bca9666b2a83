import random
import string

import pytest

from earshot.llm import credentials
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    uses_python_udf,
    with_extra_columns,
)

FINDING_SCHEMA = (
    "value STRING, before STRING, after STRING, path STRING, is_secret BOOLEAN"
)

# All credentials in this file are fake test data.
FAKE_SECRET_KEY = "k3Jx9QpL2vB8nW4rT7yZ1mC6"


def generate_findings(seed: int, count: int) -> list[tuple]:
    rng, rows = random.Random(seed), []
    for _ in range(count):
        key = "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 40))
        )
        phrase = "_".join(rng.choices(credentials.DICTIONARY, k=4)) + "_v2"
        value, prefix, path, is_secret = rng.choice(
            [
                (key, ' token = "', "src/app.py", True),
                (key, " password: ", None, True),
                (key, ' token = "', "tests/app.py", False),
                (key, ' checksum = "', "src/app.py", False),
                (phrase, ' token = "', "src/app.py", False),
                ("abcdefghij0123456789", " password: ", None, False),
            ]
        )
        rows.append(
            (
                value,
                generate_text(rng, 3) + prefix,
                generate_text(rng, 3),
                path,
                is_secret,
            )
        )
    return rows


@pytest.fixture(scope="module")
def forest(spark):
    invalid_rows = [
        (None, None, None, None, True),
        (FAKE_SECRET_KEY, None, None, None, None),
    ]
    return credentials.fit(
        spark.createDataFrame(generate_findings(1, 600) + invalid_rows, FINDING_SCHEMA)
    )


def test_classifier_filters_false_positives_on_held_out_data(spark, forest):
    held_out = spark.createDataFrame(generate_findings(2, 300), FINDING_SCHEMA)
    predictions = credentials.classify(
        held_out.withColumnRenamed("is_secret", "label"), forest
    )
    assert predictions.filter("is_secret = label").count() >= 0.98 * 300


def test_candidate_offsets_are_code_points_in_full_text(spark):
    texts = [
        f"é🙂 {FAKE_SECRET_KEY} and pwd='hunter22', {FAKE_SECRET_KEY}==",
        "x" * 300_000 + f"\nkey: {FAKE_SECRET_KEY}",
        *EDGE_CASE_TEXTS,
    ]
    docs = with_extra_columns(documents(spark, texts), "value", "row", "path", "gaps")
    rows = credentials.find_candidates(docs).orderBy("doc_id", "start").collect()
    assert [row.value for row in rows] == [
        FAKE_SECRET_KEY,
        "hunter22",
        f"{FAKE_SECRET_KEY}==",
        FAKE_SECRET_KEY,
    ]
    assert all(texts[row.doc_id][row.start : row.end] == row.value for row in rows)
    assert (rows[1].before, rows[1].after) == (" and pwd='", "', ")


def test_scan_classifies_by_context_and_path_without_exposing_secret(spark, forest):
    secret_text = f'token = "{FAKE_SECRET_KEY}"'
    rows = [(1, secret_text, "src/a.py")] * 2 + [
        (2, secret_text, "tests/a.py"),
        (None, secret_text, None),
    ]
    rows.append((3, f'checksum = "{FAKE_SECRET_KEY}"', "src/a.py"))
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, file STRING")
    report = credentials.scan_credentials(docs, forest, path="file")
    findings = report.orderBy("doc_id").collect()
    expected = [(None, True), (1, True), (2, False), (3, False)]
    assert [(row.doc_id, row.is_secret) for row in findings] == expected
    assert FAKE_SECRET_KEY not in str(findings) and not uses_python_udf(report)


def test_untrained_classifier_flags_all_candidates(spark):
    untrained = credentials.fit(spark.createDataFrame([], FINDING_SCHEMA))
    assert (
        credentials.scan_credentials(documents(spark, [FAKE_SECRET_KEY]), untrained)
        .first()
        .is_secret
    )
    assert credentials.scan_credentials(documents(spark, []), untrained).isEmpty()
