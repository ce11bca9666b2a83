"""Predefined corpus reports, each a function of ``(spark, data_dir)``.

``data_dir`` contains the ``documents`` table; some reports also need ``labels`` or ``benchmark``.
Each ``*_SQL`` constant is a DuckDB reference query for a report's main columns, which the tests
compare the report against.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, crc32, sha2, size, transform

from earshot.llm import (
    bpe,
    decontamination,
    language_model,
    licenses,
    near_duplicates,
    pii,
    quality,
    toxicity,
    training_order,
)
from earshot.llm.documents import read_table
from earshot.plans.scratch import materialize, new_scratch_folder

# BPE ranks file used by the reports, located in $TOKENIZER_DIR.
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's matched license sentences, detected licenses and strictest category."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        concat_ws(",", "sentence_ids").alias("sentence_ids"),
        concat_ws(",", "licenses").alias("licenses"),
        "license_category",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts by kind and all spans that would be redacted."""

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return concat_ws(",", parts)

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return pii.find_spans(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.BASE_KINDS
        ],
        sha2(format_spans(filter_by_kind(*pii.BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token IDs and decoded bytes."""
    docs = read_table(spark, data_dir, "documents")
    vocabulary = bpe.Vocabulary.load(VOCABULARY_FILE)
    return bpe.encode(docs, vocabulary, id_bytes=4, round_trip=True).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def perplexities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's score under a trigram model of all other documents."""
    return language_model.score(read_table(spark, data_dir, "documents"))


def training_shards(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all documents to shards in training order, then read back and return every record."""
    docs = read_table(spark, data_dir, "documents")
    vocabulary = bpe.Vocabulary.load(VOCABULARY_FILE)
    layout = training_order.ShardLayout(vocabulary.first_free_id)
    folder = folder or new_scratch_folder(spark)
    encoded = bpe.encode(docs, vocabulary, layout.id_bytes, compiled=True)
    training_order.write_shards(encoded, folder, layout)
    records = training_order.read_sequences(spark, folder)
    return records.withColumn("ids_sha256", sha2("token_ids", 256)).drop("token_ids")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main metrics, failed rules and result under the standard policy."""
    metrics = materialize(
        quality.compute_quality_metrics(read_table(spark, data_dir, "documents"))
    )
    return quality.apply_policy(metrics).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        quality.fails_any(quality.BASE.hard).alias("base_failed"),
        "kept",
        "failed_bits",
        "failed_rules",
        "policy_version",
    )


def quality_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents and words that each rule alone removes under each released policy."""
    return quality.compute_rule_ablations(
        quality.compute_quality_metrics(read_table(spark, data_dir, "documents"))
    )


def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 85%."""
    similarity_config = near_duplicates.SimilarityConfig(shingle_words=3, percent=85)
    return near_duplicates.find_duplicate_clusters(
        read_table(spark, data_dir, "documents"), similarity_config
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the 20% holdout set's labels."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = toxicity.fit(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return toxicity.score(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        "n_windows",
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each document's words overlap benchmark items, and which items match."""
    tables = [read_table(spark, data_dir, name) for name in ("documents", "benchmark")]
    return decontamination.find_overlaps(*tables).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        "longest_match",
    )


QUALITY_VERDICTS_SQL = rf"""
WITH cut AS (
    SELECT doc_id, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
           [l FOR l IN string_split(whole, chr(10)) IF l ~ '(?s).*[^\x20\x09-\x0D].*'] AS lines
    FROM documents),
windows AS (
    SELECT doc_id, unnest(range(len(words) - 2)) AS start,
           unnest([words[i + 1:i + 3] FOR i IN range(len(words) - 2)]) AS phrase
    FROM cut),
repeats AS (
    SELECT doc_id, count(DISTINCT start + step) AS n_covered
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1), range(3) s(step)
    GROUP BY doc_id),
measured AS (
    SELECT doc_id, len(words) AS n_words, length(array_to_string(words, '')) AS word_chars,
           length(regexp_replace(whole, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n_covered, 0) AS n_repeat_words, len(lines) AS n_lines,
           len(regexp_extract_all(whole, '\p{{Lu}}')) AS n_capitals,
           len(regexp_extract_all(whole, '[0-9]')) AS n_digits,
           len([1 FOR line IN lines IF regexp_matches(line, '^[\s\v]*[-*•◦][\s\v]+[^\s\v]')])
               AS n_bullet_lines,
           len([1 FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)[\s\v]*$')])
               AS n_cut_off_lines,
           len(regexp_extract_all(whole, '[\x00-\x08\x0E-\x1F\x{{FFFD}}]')) AS n_broken
    FROM cut LEFT JOIN repeats USING (doc_id)),
judged AS (
    SELECT *, [{", ".join(quality.RULES.values())}] AS fails,
           list_where({list(quality.RULES)}, fails) AS failed
    FROM measured)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT list_has_any(failed, {list(quality.STANDARD.hard)})
           AND len(list_intersect(failed, {list(quality.STANDARD.soft)})) <= 1 AS kept,
       list_sum([fail::INT << (i - 1) FOR fail, i IN fails])::BIGINT AS failed_bits,
       array_to_string(failed, ',') AS failed_rules, 2 AS policy_version
FROM judged
"""

NEAR_DUPLICATE_CLASSES_SQL = r"""
WITH RECURSIVE cut AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents WHERE len(words) > 0),
shingles AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM (
        SELECT DISTINCT doc_id,
               unnest([words[i + 1:i + 3] FOR i IN range(greatest(len(words) - 2, 1))]) AS shingle
        FROM cut)),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY one, other, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
reach(doc_id, one) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other FROM reach JOIN links USING (one))
SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = reach.doc_id) AS n_shingles,
       min(one) AS component_id, doc_id = min(one) AS kept
FROM reach GROUP BY doc_id
"""
