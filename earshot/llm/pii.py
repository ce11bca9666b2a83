"""Detect and redact PII, along with correlated terms that could disclose it.

Regexes detect the protected entities: email and IP addresses, card and phone numbers, and any
caller-supplied terms. Redacting them is not enough if a nickname or street name always co-occurs
with one. Following Sánchez and Batet, "C-sanitized: a privacy model for document redaction and
sanitization" (JASIST 2016), a term t discloses an entity c if their pointwise mutual information
approaches the entity's information content: IC(c) - PMI(c; t) = -log2 P(c | t) is small.

P(c | t) is the fraction of texts containing t that also contain c, at any distance. In both the
numerator and the denominator, exact duplicates count once and words inside an entity are not terms.
Near duplicates count as distinct texts: deduplicate them first, or their rare words will be flagged
as disclosing their entities.

Texts are scanned several times and are not shuffled for counting. Scans are prefiltered with
bounded-size Bloom filters and followed by exact joins, so false positives never affect results.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    expr,
    inline,
    lit,
    log2,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    upper,
    when,
    zeroifnull,
)

from earshot.llm.bit_filters import broadcast_bloom_filter
from earshot.llm.documents import (
    map_text_batches,
    row_key,
    temp_column_name,
    clean_utf8_text,
)
from earshot.llm.kernels.personal_data import (
    ENTITY_PATTERNS,
    count_terms,
    find_entities,
    list_terms,
    locate_terms,
)
from earshot.llm.kernels.words import iter_bounded_slices
from earshot.llm.spans import apply_text_edits
from earshot.plans.joins import hint_broadcast_if_small, lookup
from earshot.plans.scratch import materialize, working_data

BASE_KINDS = tuple(ENTITY_PATTERNS)
ALL_KINDS = (*BASE_KINDS, "protected", "generalised", "removed")

_ENTITIES_SCHEMA = (
    "entities ARRAY<STRUCT<kind: STRING, start: INT, end: INT, entity: BIGINT>>"
)
_OCCURRENCES_SCHEMA = "occurrences ARRAY<STRUCT<term: BIGINT, stem_term: BIGINT, stem: STRING, start: INT, end: INT>>"
_TERMS_SCHEMA = "text_hash BIGINT, term BIGINT"
_COUNTS_SCHEMA = f"{_TERMS_SCHEMA}, n_texts BIGINT"
_MAX_FILTER_SLOTS = 2**22

# Approximate memory footprint of one span, in rows of IDs.
_SPAN_WEIGHT = 10


@dataclass(frozen=True)
class DisclosureConfig:
    """Criteria for deciding whether a term discloses an entity."""

    # Maximum remaining uncertainty about the entity given the term, in bits: -log2 P(c | t).
    max_doubt_bits: float = 0.25
    # Minimum number of distinct texts in which the term and the entity must co-occur.
    min_contexts: int = 3
    # Additional entities to protect, such as names or diagnoses (whole-word, case-insensitive).
    protected: Sequence[str] = ()


def find_spans(
    docs: DataFrame, config: DisclosureConfig = DisclosureConfig()
) -> DataFrame:
    """Add a ``spans`` array of structs with ``start``, ``end``, ``kind`` and ``replacement``.

    Offsets are in code points and end-exclusive. Spans are sorted by start, then in ``ALL_KINDS``
    order. Spans of the same kind never overlap, but those of different kinds may. Every occurrence
    of a disclosing term is marked: it is ``generalised`` to its prefix, or ``removed`` if the
    prefix also discloses an entity. Null or empty text yields an empty array.
    """
    annotated, spans_col = _with_spans(docs, config)
    return annotated.drop("spans").withColumnRenamed(spans_col, "spans")


def sanitise(
    docs: DataFrame, config: DisclosureConfig = DisclosureConfig()
) -> DataFrame:
    """Redact the detected spans in every row. Null text and text without spans are unchanged."""
    annotated, spans_col = _with_spans(docs, config)
    return annotated.withColumn("text", apply_text_edits(col(spans_col))).drop(
        spans_col
    )


def _with_spans(docs: DataFrame, config: DisclosureConfig) -> tuple[DataFrame, str]:
    """Return ``docs`` with a temporary span array column, and the name of that column."""
    join_key = temp_column_name()
    spans_col = temp_column_name()
    placeholder = concat(lit("<"), upper("kind"), lit(">"))
    kind_order = array_position(lit(list(ALL_KINDS)), col("kind")).alias("kind_order")
    unique_spans = collect_set(
        struct("start", kind_order, "end", "kind", "replacement")
    )
    sorted_spans = transform(
        sort_array(unique_spans), lambda span: span.dropFields("kind_order")
    )
    with working_data(docs.sparkSession) as persist_result:
        entities = materialize(_extract_entities(docs, config))
        term_spans = _find_term_spans(
            docs, _find_disclosing_terms(docs, entities, config)
        )
        all_spans = term_spans.union(
            entities.select("row", "start", "end", "kind", placeholder)
        )
        spans_by_row = persist_result(
            all_spans.groupBy(col("row").alias(join_key)).agg(
                sorted_spans.alias(spans_col)
            )
        )

    n_spans = spans_by_row.agg(zeroifnull(F.sum(size(spans_col)))).first()[0]
    spans_by_row = hint_broadcast_if_small(spans_by_row, n_spans * _SPAN_WEIGHT)
    annotated = lookup(
        docs.withColumn(join_key, row_key()), spans_by_row, join_key, "left"
    ).drop(join_key)
    return annotated.withColumn(spans_col, coalesce(spans_col, array())), spans_col


def _build_protected_pattern(config: DisclosureConfig) -> str | None:
    alternation = "|".join(
        map(regex.escape, sorted(config.protected, key=len, reverse=True))
    )
    return rf"(?i)(?<!\w)(?:{alternation})(?!\w)" if alternation else None


def _extract_entities(docs: DataFrame, config: DisclosureConfig) -> DataFrame:
    protected_pattern = _build_protected_pattern(config)
    matches = map_text_batches(
        lambda texts: find_entities(texts, protected_pattern), _ENTITIES_SCHEMA
    )
    return _explode_findings(docs, matches["entities"])


def _find_disclosing_terms(
    docs: DataFrame, entities: DataFrame, config: DisclosureConfig
) -> DataFrame:
    def is_disclosing(n_cooccurrences: Column) -> Column:
        uncertainty_bits = log2(col("n_with_term") / n_cooccurrences)
        return (n_cooccurrences >= config.min_contexts) & (
            uncertainty_bits <= config.max_doubt_bits
        )

    protected_pattern = _build_protected_pattern(config)
    recurring_entities = materialize(
        _find_recurring_entities(entities, config.min_contexts)
    )
    text_filter = _broadcast_hash_filter(recurring_entities, "text_hash")
    terms = _flat_map_text_batches(
        docs,
        lambda *batch: list_terms(*batch, protected_pattern, text_filter.value),
        _TERMS_SCHEMA,
    )
    terms = materialize(terms.distinct())

    # Both document frequencies bound the co-occurrence count, which prunes most pairs early.
    doc_frequencies = _count_document_frequencies(
        docs, terms, protected_pattern
    ).filter(is_disclosing(col("n_with_term")))
    pairs = lookup(
        lookup(terms, doc_frequencies, "term"), recurring_entities, "text_hash"
    )
    cooccurrences = (
        pairs.filter(is_disclosing(col("n_with_entity")))
        .groupBy("entity", "term", "n_with_term")
        .agg(count("*").alias("n_together"))
    )
    return materialize(
        cooccurrences.filter(is_disclosing(col("n_together"))).select("term").distinct()
    )


def _find_recurring_entities(entities: DataFrame, min_texts: int) -> DataFrame:
    """Return the distinct text hashes and text count of each entity in at least ``min_texts`` texts.

    Entities that occur in exactly the same texts, as in an address list, are disclosed by the same
    terms, so only one representative is kept.
    """
    entity_texts = entities.select("entity", "row.text_hash").distinct()
    recurring_entities = (
        entity_texts.groupBy("entity")
        .agg(
            count("*").alias("n_with_entity"), bit_xor("text_hash").alias("texts_hash")
        )
        .filter(col("n_with_entity") >= min_texts)
        .groupBy("n_with_entity", "texts_hash")
        .agg(F.min("entity").alias("entity"))
    )
    return lookup(entity_texts, recurring_entities.drop("texts_hash"), "entity")


def _count_document_frequencies(
    docs: DataFrame, terms: DataFrame, protected_pattern: str | None
) -> DataFrame:
    """Count the distinct texts containing each ``term``. The result may cover more than ``terms``."""
    duplicates = (
        docs.groupBy(row_key()["text_hash"].alias("text_hash"))
        .count()
        .filter("count > 1")
    )
    term_filter = _broadcast_hash_filter(terms, "term")
    duplicate_filter = _broadcast_hash_filter(duplicates, "text_hash")
    partial_counts = _flat_map_text_batches(
        docs,
        lambda *batch: count_terms(
            *batch, protected_pattern, term_filter.value, duplicate_filter.value
        ),
        _COUNTS_SCHEMA,
    )
    n_distinct = when(col("text_hash").isNull(), F.sum("n_texts")).otherwise(1)
    return (
        partial_counts.groupBy("term", "text_hash")
        .agg(n_distinct.alias("n_texts"))
        .groupBy("term")
        .agg(F.sum("n_texts").alias("n_with_term"))
    )


def _flat_map_text_batches(
    docs: DataFrame, batch_fn: Callable[..., dict], schema: str
) -> DataFrame:
    """Apply ``batch_fn`` to size-bounded batches of texts and their hashes, and return its rows."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = batch["text_hash"].to_numpy()
            for texts in iter_bounded_slices([batch["text"]]):
                yield pa.record_batch(batch_fn(texts, hashes[: len(texts)]))
                hashes = hashes[len(texts) :]

    text = clean_utf8_text().cast("binary")
    text_hash = row_key()["text_hash"]
    return docs.select(text.alias("text"), text_hash.alias("text_hash")).mapInArrow(
        process_batches, schema
    )


def _find_term_spans(docs: DataFrame, disclosing_terms: DataFrame) -> DataFrame:
    term_filter = _broadcast_hash_filter(disclosing_terms, "term")
    candidates = map_text_batches(
        lambda texts: locate_terms(texts, term_filter.value), _OCCURRENCES_SCHEMA
    )
    matches = lookup(
        _explode_findings(docs, candidates["occurrences"]),
        disclosing_terms,
        "term",
        "left_semi",
    )
    disclosing_stems = disclosing_terms.select(
        col("term").alias("stem_term"), lit(True).alias("stem_discloses")
    )
    return lookup(matches, disclosing_stems, "stem_term", "left").select(
        "row",
        "start",
        "end",
        when(col("stem_discloses"), "removed").otherwise("generalised").alias("kind"),
        when(col("stem_discloses"), "<REMOVED>")
        .otherwise(col("stem"))
        .alias("replacement"),
    )


def _explode_findings(docs: DataFrame, findings: Column) -> DataFrame:
    keyed = docs.select(row_key().alias("row"), findings.alias("findings"))
    return keyed.select("row", inline("findings"))


def _broadcast_hash_filter(df: DataFrame, column: str) -> Broadcast:
    """Broadcast a Bloom filter of at most 32 MB, with one bit set for each hash in ``column``."""
    bitmask = expr(f"shiftleft(1L, int({column} & 63))")
    return broadcast_bloom_filter(df, shiftright(column, 6), bitmask, _MAX_FILTER_SLOTS)
