"""Score toxicity by running a small recurrent network over every window of each text.

The model is a bidirectional GRU with attention pooling over word and character inputs. It is
trained in NumPy on a bounded sample of labelled texts, has a fixed size of 5 MB, and is broadcast,
so inference is a single pass with no shuffle. A text's score is the maximum over its windows, so a
short toxic passage in a long text is not averaged out.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, xxhash64

from earshot.llm.documents import (
    map_text_batches,
    temp_column_name,
    clean_utf8_text,
    with_struct_fields,
)
from earshot.llm.kernels import window_classifier
from earshot.llm.kernels.memory import release_unused_memory
from earshot.llm.kernels.recurrent import Weights

THRESHOLD = 0.5


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. The sample size limits apply per class (toxic and non-toxic)."""

    max_texts: int = 2_500
    max_bytes: int = 7_000_000
    n_steps: int = 300
    seed: int = 42


def fit(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> Weights:
    """Train a classifier on the documents that have a label in ``labels`` (``doc_id``, ``toxic``).

    Text is the only feature. Sampling is hash-based, so it doesn't depend on partitioning. Null
    labels are ignored, and a text with conflicting labels counts as toxic. With no toxic examples
    (e.g. empty tables), the model classifies every text as non-toxic.
    """
    is_toxic = F.max(col("toxic").cast("boolean")).alias("toxic")
    doc_labels = (
        labels.groupBy("doc_id")
        .agg(is_toxic)
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    sample_key = xxhash64(lit(config.seed), "doc_id")
    positives, negatives = (
        doc_labels.filter(col("toxic") == label)
        .orderBy(sample_key)
        .limit(config.max_texts)
        for label in (True, False)
    )
    text_bytes = octet_length("text")
    cumulative_bytes = F.sum(text_bytes).over(
        Window.partitionBy("toxic").orderBy("turn", xxhash64("text"))
    )
    sample = (
        docs.select("doc_id", clean_utf8_text().cast("binary").alias("text"))
        .join(broadcast(positives.union(negatives)), "doc_id")
        .groupBy("text")
        .agg(is_toxic, F.min(sample_key).alias("turn"))
        .filter(text_bytes <= config.max_bytes)
        .withColumn("bytes_so_far", cumulative_bytes)
        .filter(col("bytes_so_far") <= config.max_bytes)
        .toArrow()
        .sort_by([("turn", "ascending"), ("text", "ascending")])
    )
    texts = sample["text"].to_pylist()
    targets = sample["toxic"].to_pylist()
    model = window_classifier.train(texts, targets, config.n_steps, config.seed)
    release_unused_memory()
    return model


def score(docs: DataFrame, model: Weights) -> DataFrame:
    """Add ``score`` (0 to 1) and ``n_windows``. Null text and text with no words score 0."""
    return with_struct_fields(docs, _score_texts(docs, model))


def remove_toxic(
    docs: DataFrame, model: Weights, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    prediction_col = temp_column_name()
    scored = docs.withColumn(prediction_col, _score_texts(docs, model))
    return scored.filter(col(prediction_col)["score"] < threshold).drop(prediction_col)


def _score_texts(docs: DataFrame, model: Weights) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return map_text_batches(
        lambda texts: window_classifier.score(broadcast_model.value, texts),
        "score DOUBLE, n_windows BIGINT",
    )
