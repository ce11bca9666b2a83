"""Preprocessing pipeline that turns raw documents into token ids for training.

Each stage is a function of ``(spark, docs, sf_dir)`` that takes the previous stage's full output.
All stages except the last preserve the columns of ``docs``. ``sf_dir`` is the directory containing
the ``documents``, ``labels`` and ``benchmark`` tables. Null and empty texts pass through every
stage and produce no tokens. Rows are deduplicated by id.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit

from earshot.llm import bpe, decontamination, near_duplicates, pii, toxicity
from earshot.llm.documents import read_table
from earshot.llm.queries import VOCABULARY_FILE
from earshot.plans.scratch import materialize, working_data


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop the documents it flags."""
    return toxicity.remove_toxic(
        docs, toxicity.fit(docs, read_table(spark, sf_dir, "labels"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% similarity of five-word shingles, keeping each group's smallest id."""
    return near_duplicates.deduplicate(docs)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages and drop documents that consist mostly of them."""
    return _recompute_n_chars(
        decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact PII and any terms that could reveal it."""
    return _recompute_n_chars(pii.sanitise(docs))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids and whether they decode back to the original text."""
    encoded = bpe.encode(docs, bpe.Vocabulary.load(VOCABULARY_FILE), round_trip=True)
    original_bytes = coalesce(col("text").cast("binary"), lit(b""))
    round_trips = (col("decoded") == original_bytes).alias("round_trips")
    return encoded.select("doc_id", "n_tokens", "token_ids", round_trips)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("pii", redact_personal_data),
    ("byte_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with working_data(spark) as persist_result:
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return persist_result(final_stage(spark, docs, sf_dir))


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )
