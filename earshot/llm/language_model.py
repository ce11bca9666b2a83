"""Text scoring with a stupid-backoff n-gram model built from the counts of a whole corpus.

As in Brants et al., "Large Language Models in Machine Translation" (EMNLP 2007), a word's score is
the relative frequency of the longest observed n-gram ending in it, multiplied by a fixed backoff
factor for each context word dropped. The model stays distributed throughout:

1. Texts are hash-partitioned into segments, each exploded into its distinct n-grams with counts.
2. The counts are shuffled by n-gram hash, summed into count table partitions and joined there.
3. The totals are shuffled back to their segments, which sum the scores per document.

A segment emits each n-gram once regardless of frequency, so no word or passage becomes a hot key.
Its fan-out is also bounded: if the count table has more partitions than the limit, intermediate
relays combine the blocks of many segments and re-split them into narrower hash ranges, so shuffle
blocks stay large at any corpus size.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    col,
    exp,
    expr,
    lit,
    log,
    octet_length,
    try_divide,
    xxhash64,
)

from earshot.functions.hashing import hash_bucket
from earshot.llm.documents import map_text_batches, clean_utf8_text
from earshot.llm.kernels import ngrams
from earshot.llm.kernels.words import NOT_ALPHANUMERIC, count_words
from earshot.plans.blocks import block_count, by_block
from earshot.plans.limits import ConfigurableLimit

# Words per segment. A task needs about 200 bytes per word; larger segments shuffle less data.
SEGMENT_WORDS = ConfigurableLimit("spark.earshot.ngramSegmentWords", 1_000_000)

# Maximum blocks emitted per segment or relay. One relay level supports FAN_OUT**2 partitions.
FAN_OUT = ConfigurableLimit("spark.earshot.ngramFanOut", 8_192)

_BLOCKS = "segment INT, partition INT, gaps BINARY, counts BINARY"
_ANSWERS = "segment INT, partition INT, totals BINARY"
_SUMS = (
    "doc_id BIGINT, is_counted BOOLEAN, n_words BIGINT, n_unseen BIGINT, n_single BIGINT, "
    "n_full_order BIGINT, partial_score DOUBLE"
)


@dataclass(frozen=True)
class BackoffConfig:
    """Hyperparameters of the stupid-backoff model."""

    order: int = 3
    factor: float = 0.4
    # Width of the n-gram hash key, from 32 to 64 bits. With D distinct n-grams, one lookup in
    # 2**key_bits / D has a hash collision and includes another n-gram's count.
    key_bits: int = 56

    def __post_init__(self) -> None:
        if not (
            1 <= self.order <= 100
            and 0 < self.factor <= 1
            and 32 <= self.key_bits <= 64
        ):
            raise ValueError(f"{self} is not a usable model")


def score(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    model: BackoffConfig = BackoffConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``log_score`` (natural log) and ``perplexity`` for each row.

    Counts come from ``corpus`` or, if it is omitted, from all other rows of ``docs``
    (leave-one-out): a text's own n-grams are excluded, but those of its duplicates are not. Words
    are runs of letters and digits with ASCII letters lowercased, and n-grams never span texts.
    With N words counted, a unigram scores count / (N + 1), and each of the ``n_unseen`` words backs
    off once more to 1 / (N + 1). ``n_full_order`` is the number of words that needed no backoff.
    A text with no words scores 0 and has null perplexity.
    """
    spark = docs.sparkSession
    texts = _prepare_texts(docs, col("doc_id"), is_counted=corpus is None)
    if corpus is not None:
        # Salt with the id to spread duplicate texts across segments.
        salt = xxhash64("doc_id") if "doc_id" in corpus.columns else lit(None)
        texts = texts.union(_prepare_texts(corpus, salt, is_counted=True))
    word_count = map_text_batches(
        lambda batch: {"n": count_words(batch, NOT_ALPHANUMERIC)}, "n BIGINT"
    )["n"]
    total_cost, n_corpus_words = (
        texts.select(
            "is_counted", word_count.alias("n"), octet_length("text").alias("n_bytes")
        )
        .selectExpr("sum(1 + greatest(n, n_bytes DIV 16))", "sum(IF(is_counted, n, 0))")
        .fillna(0)
        .first()
    )

    order = model.order
    factor = model.factor
    key_bits = model.key_bits
    n_segments = block_count(spark, total_cost, SEGMENT_WORDS.of(spark), least=20_000)
    n_partitions = n_segments * max(1, order // 2)
    n_ranges = min(n_partitions, max(FAN_OUT.of(spark), 2))
    segments = texts.withColumn("segment", hash_bucket(n_segments, "doc_id", "text"))
    segments = by_block(segments, n_segments, "segment").groupBy("segment")
    blocks = segments.applyInArrow(
        lambda segment: ngrams.explode_ngrams(segment, order, key_bits, n_ranges),
        _BLOCKS,
    )
    ngram_totals = _CountTable(n_partitions, n_ranges, key_bits).join(
        blocks, n_segments, n_ranges
    )
    ngram_totals = by_block(ngram_totals, n_segments, "segment")
    doc_scores = segments.cogroup(ngram_totals.groupBy("segment")).applyInArrow(
        lambda segment, totals: ngrams.score(segment, totals, order, key_bits, factor),
        _SUMS,
    )

    n_other_words = lit(n_corpus_words) - (col("n_words") if corpus is None else 0)
    log_score = col("partial_score") - col("n_single") * log(n_other_words + 1)
    return doc_scores.filter(col("is_counted") == (corpus is None)).select(
        "doc_id",
        "n_words",
        "n_unseen",
        "n_full_order",
        log_score.alias("log_score"),
        exp(-try_divide(log_score, "n_words")).alias("perplexity"),
    )


@dataclass(frozen=True)
class _CountTable:
    """N-gram counts summed over all blocks and split into at least ``n_partitions`` hash ranges."""

    n_partitions: int
    fan_out: int
    key_bits: int

    def join(self, blocks: DataFrame, n_segments: int, n_ranges: int) -> DataFrame:
        """Return the total counts of each block's n-grams, given ``n_ranges`` ranges a segment."""
        if n_ranges >= self.n_partitions:
            partitions = by_block(blocks, n_ranges, "partition").groupBy("partition")
            return partitions.applyInArrow(ngrams.join_totals, _ANSWERS)

        fan_out, key_bits = self.fan_out, self.key_bits
        n_groups = -(-n_segments // fan_out)
        n_splits = min(fan_out, -(-self.n_partitions // n_ranges))

        def group_by_relay(
            df: DataFrame, group_expr: str, range_expr: str
        ) -> GroupedData:
            df = df.withColumn(
                "relay", expr(f"({group_expr}) * {n_ranges} + ({range_expr})")
            )
            return by_block(df, n_groups * n_ranges, "relay").groupBy("relay")

        relays = group_by_relay(blocks, f"segment DIV {fan_out}", "partition")
        combined = relays.applyInArrow(
            lambda table: ngrams.combine_blocks(
                table, fan_out, key_bits, n_ranges * n_splits
            ),
            _BLOCKS,
        )
        totals = self.join(combined, n_groups, n_ranges * n_splits)
        totals = group_by_relay(totals, "segment", f"partition DIV {n_splits}")
        return relays.cogroup(totals).applyInArrow(ngrams.pass_back, _ANSWERS)


def _prepare_texts(docs: DataFrame, doc_id: Column, is_counted: bool) -> DataFrame:
    return docs.select(
        doc_id.cast("long").alias("doc_id"),
        clean_utf8_text().cast("binary").alias("text"),
        lit(is_counted).alias("is_counted"),
    )
