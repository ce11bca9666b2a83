import random

import numpy as np
import pytest

from earshot.llm import queries, toxicity
from earshot.llm.kernels import recurrent
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    generate_text,
    with_extra_columns,
)

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"


def generate_texts(seed: int, count: int) -> list[str]:
    """Generate texts; every fourth has synthetic toxic words that share a stem but rarely repeat."""
    rng = random.Random(seed)
    return [
        " ".join(
            f"{generate_text(rng, 30)} {'' if i % 4 else 'grk'}{generate_text(rng, 1)}"
            for _ in range(3)
        )
        for i in range(count)
    ]


@pytest.fixture(scope="module")
def model(spark):
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(200)]
    labels += [(0, 0), (1, None), (None, 1), (999, 1)]
    docs_df = with_extra_columns(
        documents(spark, [*generate_texts(1, 199), None]), "toxic", "turn"
    )
    return toxicity.fit(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = {
        name: w.astype(float) for name, w in recurrent.init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    logit_grads = rng.normal(size=4)
    mask = np.float64(np.arange(5)[:, None] < [5, 3, 1, 4])
    tape = {}
    recurrent.forward(weights, inputs, mask, tape)
    weight_grads, input_grads = recurrent.compute_gradients(
        weights, inputs, tape, logit_grads
    )
    for values, grads in [
        (inputs, input_grads),
        *((weights[name], weight_grads[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            before = recurrent.forward(weights, inputs, mask) @ logit_grads
            values[index] += 1e-7
            after = recurrent.forward(weights, inputs, mask) @ logit_grads
            assert (after - before) / 1e-7 == pytest.approx(grads[index], abs=1e-4)
    assert not input_grads[3:, :, 1].any()


def test_generalises_to_unseen_texts_and_spellings(spark, model):
    rows = toxicity.score(documents(spark, generate_texts(2, 200)), model).collect()
    assert sum((row.score >= 0.5) == (row.doc_id % 4 == 0) for row in rows) >= 196


def test_scores_every_window_of_long_text(spark, model):
    clean_text = generate_text(random.Random(3), 50_000)
    texts = [
        clean_text,
        f"{clean_text} grkba",
        f"GRKBA {clean_text}",
        "grkba",
        *EDGE_CASE_TEXTS[:4],
        "one",
        "one",
    ]
    docs_df = with_extra_columns(documents(spark, texts, [*range(8), 7, None]), "score")
    rows = by_id(toxicity.score(docs_df, model))
    assert [row.score >= 0.5 for row in rows] == [False, True, True, True] + [False] * 6
    assert (rows[0].n_windows, rows[4].n_windows, rows[4].score) == (2_083, 0, 0)
    non_toxic_rows = [row for row in by_id(docs_df) if row.doc_id not in (1, 2, 3)]
    assert by_id(toxicity.remove_toxic(docs_df, model)) == non_toxic_rows


def test_training_sample_is_bounded_and_independent_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(toxicity.window_classifier, "train", lambda texts, *_: texts)
    docs_df = documents(spark, generate_texts(1, 100))
    labels_df = spark.createDataFrame(
        [(doc_id, doc_id % 2) for doc_id in range(100)], LABELS_SCHEMA
    )
    max_texts_config = toxicity.TrainingConfig(max_texts=10)
    max_bytes_config = toxicity.TrainingConfig(max_bytes=2_000)
    sample = toxicity.fit(docs_df, labels_df, max_texts_config)
    assert len(sample) == 20 and sample == toxicity.fit(
        docs_df.repartition(7), labels_df, max_texts_config
    )
    assert (
        0 < sum(map(len, toxicity.fit(docs_df, labels_df, max_bytes_config))) <= 4_000
    )


def test_model_fitted_without_labels_predicts_non_toxic(spark):
    untrained_model = toxicity.fit(
        documents(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert toxicity.remove_toxic(
        documents(spark, EDGE_CASE_TEXTS), untrained_model
    ).count() == len(EDGE_CASE_TEXTS)
    assert toxicity.score(documents(spark, [None]), untrained_model).first().score == 0
    assert toxicity.score(documents(spark, []), untrained_model).collect() == []


def test_held_out_accuracy_on_sample_data(spark, medium_dir):
    labels_df = spark.read.parquet(f"{medium_dir}/labels.parquet")
    scores_df = queries.toxicity_scores(spark, medium_dir)
    rows = scores_df.filter("held_out").join(labels_df, "doc_id").collect()
    for label in (0, 1):
        assert (
            np.mean([row.predicted == label for row in rows if row.toxic == label])
            >= 0.8
        )
