"""Find and remove passages of a training corpus that overlap a benchmark's test items.

The items' words are indexed in a generalised suffix automaton, and every text streams through it
once, tracking the longest match that ends at each word. Texts are never shuffled, so a passage
shared by many documents causes no skew. A benchmark too large for one automaton is sharded, with
the same result. A Bloom filter of all the items' n-grams then rules out most texts up front, so the
corpus is read twice regardless of the shard count; only candidate texts are searched in each shard.
Each automaton is built by a task and written to shared storage, where the search tasks read it.
"""

from collections.abc import Callable, Iterator
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_union,
    col,
    collect_set,
    floor,
    greatest,
    input_file_name,
    lit,
    octet_length,
    sort_array,
    struct,
    transform,
    zeroifnull,
)

from earshot.llm.bit_filters import broadcast_bloom_filter
from earshot.llm.documents import (
    map_partition_column,
    map_text_batches,
    temp_column_name,
    clean_utf8_text,
    with_struct_fields,
)
from earshot.llm.kernels.automaton import (
    build_serialized_automaton,
    search,
    deserialize_automaton,
)
from earshot.llm.kernels.screening import hash_item_windows, prefilter_texts
from earshot.llm.kernels.words import iter_bounded_slices
from earshot.llm.spans import apply_text_edits
from earshot.plans.blocks import by_block
from earshot.plans.limits import ConfigurableLimit
from earshot.plans.ordering import running_sums
from earshot.plans.scratch import materialize, materialize_with_metrics, working_data

# Bytes of test items per shard. Its automaton takes about 150 times as much memory in each worker.
SHARD_BYTES = ConfigurableLimit("spark.earshot.benchmarkShardBytes", 2_000_000)
_ITEM_OVERHEAD = 8

# Caps the Bloom filter at 128 MB, or one slot per n-gram for about 100 MB of test items.
_MAX_FILTER_SLOTS = 2**24

_SPANS_TYPE = "ARRAY<STRUCT<first_word: INT, end_word: INT, start: INT, end: INT>>"
_FINDINGS_SCHEMA = (
    f"n_words BIGINT, longest_match BIGINT, spans {_SPANS_TYPE}, item_ids ARRAY<STRING>"
)


def find_overlaps(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Add each text's overlap with the items (``item_id``, ``text``) of ``benchmark``.

    Words are runs of ASCII letters and digits and of other scripts, with A-Z lowercased. A match
    qualifies if it is at least ``window`` words long or covers a whole item. The new columns are
    ``n_words``, ``n_hit`` (the number of matched words), the qualifying ``longest_match``, the
    sorted distinct ``item_ids`` as strings, and the matched ``spans`` as word and code point
    offsets. Spans may overlap.

    An item without words matches nothing. An item with a null id can match but is omitted from
    ``item_ids``.
    """
    annotated_df, findings_col = _search_shards(docs, benchmark, window)
    return with_struct_fields(annotated_df, col(findings_col)).drop(findings_col)


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, max_coverage: float = 0.5
) -> DataFrame:
    """Replace each matched span with a newline and drop heavily contaminated documents.

    A document is dropped if the fraction of its words that match exceeds ``max_coverage``. The rest
    keep their columns, and those without a match, including null texts, are returned unchanged.
    """
    annotated_df, findings_col = _search_shards(docs, benchmark, window)
    findings = col(findings_col)
    edits = transform(
        findings["spans"], lambda span: span.withField("replacement", lit("\n"))
    )
    retained_df = annotated_df.filter(
        findings["n_hit"] <= max_coverage * findings["n_words"]
    )
    return retained_df.withColumn("text", apply_text_edits(edits)).drop(findings_col)


def _search_shards(
    docs: DataFrame, benchmark: DataFrame, window: int
) -> tuple[DataFrame, str]:
    """Return ``docs`` with a struct column of findings from all shards, and that column's name."""
    if window < 1:
        raise ValueError(f"a window needs at least one word, not {window}")
    findings_col = temp_column_name()
    shard_uris = _build_shards(benchmark, window)
    if len(shard_uris) == 1:
        annotated_df = docs.withColumn(
            findings_col, _search(docs.sparkSession, shard_uris[0])
        )
    else:
        prefiltered_df = docs.withColumn(
            findings_col, _prefilter_texts(benchmark, window)
        )
        annotated_df = _search_candidates(prefiltered_df, findings_col, shard_uris)
    n_hit = _count_matched_words(col(findings_col)["spans"])
    return (
        annotated_df.withColumn(
            findings_col, col(findings_col).withField("n_hit", n_hit)
        ),
        findings_col,
    )


def _prefilter_texts(benchmark: DataFrame, window: int) -> Column:
    """Return a struct of ``n_words`` and ``is_suspect``, a match flag with no false negatives."""

    def hash_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for items in iter_bounded_slices(batch.column(0) for batch in batches):
            yield pa.record_batch(hash_item_windows(items.to_pylist(), window))

    items_df = benchmark.select(clean_utf8_text().cast("binary").alias("text"))
    ngrams_df = items_df.mapInArrow(
        hash_ngrams, "length BIGINT, slot BIGINT, bits BIGINT"
    )
    with working_data(benchmark.sparkSession):
        ngrams_df, lengths = materialize_with_metrics(
            ngrams_df, array_join(collect_set("length"), " ")
        )
        bloom_filter = broadcast_bloom_filter(
            ngrams_df, col("slot"), col("bits"), _MAX_FILTER_SLOTS
        )
    lengths = list(map(int, lengths.split()))
    return map_text_batches(
        lambda texts: prefilter_texts(bloom_filter.value, lengths, texts),
        "n_words BIGINT, is_suspect BOOLEAN",
    )


def _search_candidates(
    prefiltered_df: DataFrame, findings_col: str, shard_uris: list[str]
) -> DataFrame:
    """Replace the prefilter result in ``findings_col`` with the merged findings of all shards."""
    spark = prefiltered_df.sparkSession
    findings = col(findings_col)
    shard_findings_col = temp_column_name()
    empty_findings = struct(findings["n_words"], lit(0), array(), array())
    clean_df, candidates_df = (
        prefiltered_df.filter(condition).withColumn(
            findings_col, empty_findings.cast(f"STRUCT<{_FINDINGS_SCHEMA}>")
        )
        for condition in (~findings["is_suspect"], findings["is_suspect"])
    )
    with working_data(spark) as keep_result:
        for shard_uri in shard_uris:
            candidates_df = materialize(candidates_df).withColumn(
                shard_findings_col, _search(spark, shard_uri)
            )
            candidates_df = candidates_df.withColumn(
                findings_col, _merge_findings(findings, col(shard_findings_col))
            ).drop(shard_findings_col)
        return clean_df.union(keep_result(candidates_df))


def _build_shards(benchmark: DataFrame, window: int) -> list[str]:
    """Write one automaton per shard and return the file URIs.

    No shard exceeds the size limit by more than one item.
    """
    spark = benchmark.sparkSession
    items_df = benchmark.select(
        col("item_id").cast("string"), clean_utf8_text().alias("text")
    )
    item_bytes = octet_length("text") + _ITEM_OVERHEAD
    shard_bytes = SHARD_BYTES.of(spark)
    total_bytes = items_df.agg(zeroifnull(F.sum(item_bytes))).first()[0]
    if total_bytes == 0:
        # The search also counts words, so it needs an automaton even if nothing can match.
        items_df = spark.createDataFrame([("", "")], items_df.schema)
    if total_bytes <= shard_bytes:
        sharded_df = items_df.withColumn("shard", lit(0))
    else:
        sharded_df = running_sums(
            items_df.distinct(), [], ["item_id", "text"], {"end": item_bytes}
        )
        sharded_df = sharded_df.withColumn("shard", floor(col("end") / shard_bytes))
    sharded_df = sharded_df.select("shard", "item_id", col("text").cast("binary"))
    shards = by_block(sharded_df, total_bytes // shard_bytes + 1, "shard").groupBy(
        "shard"
    )
    automata_df = shards.applyInArrow(
        lambda shard: build_serialized_automaton(shard, window), "automaton BINARY"
    )
    files_df = materialize(automata_df, rows_per_file=1).select(
        input_file_name().alias("uri")
    )
    return sorted(row.uri for row in files_df.collect())


def _search(spark: SparkSession, shard_uri: str) -> Column:
    read_shard = _make_parquet_reader(spark, shard_uri)

    def search_partition(batches: Iterator[pa.Array]) -> Iterator[dict]:
        automaton = deserialize_automaton(read_shard())
        return (
            search(automaton, texts.to_pylist())
            for texts in iter_bounded_slices(batches)
        )

    return map_partition_column(
        search_partition, _FINDINGS_SCHEMA, clean_utf8_text().cast("binary")
    )


def _make_parquet_reader(spark: SparkSession, uri: str) -> Callable[[], pa.Table]:
    """Return a Parquet reader for tasks, using a broadcast if only Spark can open the file."""

    def open_file() -> pq.ParquetFile:
        filesystem, path = FileSystem.from_uri(uri)
        return pq.ParquetFile(filesystem.open_input_file(path))

    try:
        open_file().close(force=True)
    except (OSError, pa.ArrowException):
        broadcast_table = spark.sparkContext.broadcast(
            spark.read.parquet(unquote(uri)).toArrow()
        )
        return lambda: broadcast_table.value
    return lambda: open_file().read(use_threads=False)


def _merge_findings(left: Column, right: Column) -> Column:
    return struct(
        left["n_words"].alias("n_words"),
        greatest(left["longest_match"], right["longest_match"]).alias("longest_match"),
        *[
            sort_array(array_union(left[name], right[name])).alias(name)
            for name in ("spans", "item_ids")
        ],
    )


def _count_matched_words(sorted_spans: Column) -> Column:
    def add_span(acc: Column, span: Column) -> Column:
        end = greatest(acc["end"], span["end_word"])
        n_new = end - greatest(acc["end"], span["first_word"])
        return struct((acc["n_hit"] + n_new).alias("n_hit"), end.alias("end"))

    initial = struct(lit(0).cast("long").alias("n_hit"), lit(0).alias("end"))
    return aggregate(sorted_spans, initial, add_span)["n_hit"]
