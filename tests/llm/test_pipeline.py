import random

import pyarrow as pa

import corpus_pipeline
from earshot.llm import bpe, queries
from tests.llm.corpus import generate_text
from tests.made_up import write_tables


def generate_pipeline_fixtures() -> tuple[dict, dict]:
    """Return synthetic input tables and the expected output text by document ID.

    The documents include invented toxic words, duplicates, benchmark contamination
    and an email address.
    """
    rng = random.Random(1)
    benchmark_text = generate_text(rng, 20)
    clean_texts = [generate_text(rng, 120) for _ in range(120)]
    toxic_texts = [
        f"{generate_text(rng, 50)} grkba {generate_text(rng, 50)} grkde"
        for _ in range(40)
    ]
    duplicate_texts = [clean_texts[0], clean_texts[1] + " more", toxic_texts[0]]
    base_text = generate_text(rng, 100)
    email_body = generate_text(rng, 60)
    texts = [
        *clean_texts,
        *toxic_texts,
        *duplicate_texts,
        benchmark_text,
        f"{base_text} {benchmark_text}",
        f"{email_body} eve@mail.example",
        None,
    ]
    labelled_ids = [*range(90), *range(120, 150)]
    ids = [*range(len(texts)), 5, None]
    texts = [*texts, clean_texts[5], base_text]
    extra_columns = dict.fromkeys(
        ("n_chars", "score", "kept", "spans", "token_ids"), [0] * len(ids)
    )
    tables = {
        "documents": {"doc_id": ids, "text": texts} | extra_columns,
        "labels": {
            "doc_id": labelled_ids,
            "toxic": [int(doc_id >= 120) for doc_id in labelled_ids],
        },
        "benchmark": {"item_id": [1], "text": [benchmark_text]},
    }
    expected = dict(enumerate(clean_texts)) | {
        164: f"{base_text} \n",
        165: f"{email_body} <EMAIL>",
        166: "",
    }
    expected[None] = base_text
    return {name: pa.table(columns) for name, columns in tables.items()}, expected


def test_applies_all_stages_and_preserves_clean_documents(spark, tmp_path):
    tables, expected = generate_pipeline_fixtures()
    result_df = corpus_pipeline.run(spark, write_tables(tmp_path, tables))
    rows = bpe.decode(result_df, bpe.Vocabulary.load(queries.VOCABULARY_FILE)).collect()
    assert {row.doc_id: row.decoded.decode() for row in rows} == expected
    assert len(rows) == len(expected) and all(row.round_trips for row in rows)


def test_empty_input_returns_no_rows(spark, tmp_path):
    tables = {
        name: table.slice(0, 0)
        for name, table in generate_pipeline_fixtures()[0].items()
    }
    assert corpus_pipeline.run(spark, write_tables(tmp_path, tables)).isEmpty()
