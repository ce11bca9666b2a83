"""Rule-based quality filtering: compute text metrics once, then apply policies as bitmasks.

The metrics table stores every metric and one failure bit per rule. A policy is a pair of bitmasks,
so changing it or running a rule ablation never rescans the text. Only built-in expressions are
used, and only the reports shuffle: one row per distinct bit pattern per task.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    bit_and,
    bit_count,
    bitwise_not,
    btrim,
    col,
    concat_ws,
    count,
    create_map,
    explode,
    flatten,
    get,
    inline,
    length,
    lit,
    regexp_replace,
    replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from earshot.llm.documents import let, clean_utf8_text

# Failure condition per rule. Order sets the bit index, so append new rules to keep stored bits valid.
RULES = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "shouting": "2 * n_capitals > word_chars",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "odd_word_length": "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
    "many_digits": "4 * n_digits > word_chars",
    "mostly_bullets": "10 * n_bullet_lines > 9 * n_lines",
    "cut_off_lines": "100 * n_cut_off_lines > 30 * n_lines",
    "broken_characters": "1000 * n_broken > word_chars",
    "too_long": "n_words > 100000",
}

_SPACES = "\t\n\x0b\x0c\r"
_WINDOW_WORDS = 3


def rule_bitmask(rules: Iterable[str]) -> int:
    """Return the combined bitmask of the named rules."""
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


def fails_any(rules: Iterable[str]) -> Column:
    """Return whether a metrics row fails at least one of the named rules."""
    return col("failed_bits").bitwiseAND(rule_bitmask(rules)) != 0


@dataclass(frozen=True)
class QualityPolicy:
    """Keeps a document that fails no ``hard`` rules and at most ``tolerated`` ``soft`` rules."""

    version: int
    hard: tuple[str, ...]
    soft: tuple[str, ...] = ()
    tolerated: int = 0

    def keeps(self, failed_bits: Column) -> Column:
        n_soft_failures = bit_count(failed_bits.bitwiseAND(rule_bitmask(self.soft)))
        return (failed_bits.bitwiseAND(rule_bitmask(self.hard)) == 0) & (
            n_soft_failures <= self.tolerated
        )


# Released policies. Add a new version instead of modifying an existing one.
BASE = QualityPolicy(1, hard=("too_short", "repeated_phrases"))
STANDARD = QualityPolicy(
    2,
    hard=(*BASE.hard, "many_symbols", "shouting"),
    soft=(
        "repeated_lines",
        "odd_word_length",
        "many_digits",
        "mostly_bullets",
        "cut_off_lines",
        "broken_characters",
    ),
    tolerated=1,
)
STRICT = QualityPolicy(3, hard=(*STANDARD.hard, *STANDARD.soft, "too_long"))


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, the metrics and ``failed_bits`` per input row. Persist the result for reuse.

    Words are split on ASCII whitespace and lines on line feeds; blank lines are not counted.
    ``n_dup_lines`` counts lines that duplicate an earlier line. ``n_repeat_words`` counts words
    covered by a trigram that occurs more than once in the text. Null or empty text has all metrics
    set to 0 and fails ``too_short``.
    """
    normalized_text = reduce(
        lambda text, space: replace(text, lit(space), lit(" ")), _SPACES, "text"
    )
    tokenized = docs.select("doc_id", clean_utf8_text().alias("text")).select(
        "doc_id",
        array_remove(split(normalized_text, " "), "").alias("words"),
        F.filter(split("text", "\n"), lambda line: line.rlike(f"[^ {_SPACES}]")).alias(
            "lines"
        ),
        # Strip these characters up front: they make up most of the text and no rule counts them.
        regexp_replace("text", "[a-z .,]++", "").alias("unusual"),
    )
    metric_exprs = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": _count_characters("[#*$%&|<>]"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": let(col("words"), _count_repeated_words),
        "n_lines": size("lines"),
        "n_capitals": _count_characters(r"\p{Lu}"),
        "n_digits": _count_characters("[0-9]"),
        "n_bullet_lines": _count_lines(
            lambda line: line.substr(1, 2).rlike(r"[-*•◦]\s")
        ),
        "n_cut_off_lines": _count_lines(
            lambda line: line.endswith("...") | line.endswith("…")
        ),
        "n_broken": _count_characters(r"[\x00-\x08\x0E-\x1F\uFFFD]"),
    }
    metrics = tokenized.select(
        "doc_id",
        *[expr.cast("long").alias(name) for name, expr in metric_exprs.items()],
    )
    bit_exprs = [
        f"IF({condition}, {rule_bitmask([rule])}L, 0L)"
        for rule, condition in RULES.items()
    ]
    return metrics.withColumn("failed_bits", F.expr(" | ".join(bit_exprs)))


def apply_policy(metrics: DataFrame, policy: QualityPolicy = STANDARD) -> DataFrame:
    """Add the ``kept`` flag, the ``policy_version`` and the comma-separated ``failed_rules``."""
    return metrics.withColumns(
        {
            "kept": policy.keeps(col("failed_bits")),
            "policy_version": lit(policy.version),
            "failed_rules": _rule_names(col("failed_bits")),
        }
    )


def compute_rule_ablations(
    metrics: DataFrame, policies: Sequence[QualityPolicy] = (BASE, STANDARD, STRICT)
) -> DataFrame:
    """Report the impact of each rule under each policy. Empty input yields no rows.

    ``n_rescued`` and ``words_rescued`` count the additional documents and words that would be kept
    without the rule. ``implies`` lists the other rules that always fail when this one does, which
    helps identify redundant rules.
    """
    pattern_counts = metrics.groupBy("failed_bits").agg(
        count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    )
    failed_bits = col("failed_bits")
    rule_masks = create_map(
        *[lit(item) for rule in RULES for item in (rule, rule_bitmask([rule]))]
    )
    ablated_bits = failed_bits.bitwiseAND(bitwise_not("bit"))
    policy_results = [
        struct(
            lit(policy.version).alias("policy_version"),
            policy.keeps(failed_bits).alias("kept"),
            (policy.keeps(ablated_bits) & ~policy.keeps(failed_bits)).alias("rescued"),
        )
        for policy in policies
    ]

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(when(condition, col(column)).otherwise(0))

    return (
        pattern_counts.select("*", explode(rule_masks).alias("rule", "bit"))
        .select("*", inline(array(*policy_results)))
        .groupBy("policy_version", "rule")
        .agg(
            sum_if("n_docs", col("kept")).alias("n_kept"),
            sum_if("n_docs", ablated_bits != failed_bits).alias("n_failed"),
            sum_if("n_docs", col("rescued")).alias("n_rescued"),
            sum_if("n_words", col("rescued")).alias("words_rescued"),
            _rule_names(bit_and(when(ablated_bits != failed_bits, ablated_bits))).alias(
                "implies"
            ),
        )
    )


def _rule_names(bitmask: Column) -> Column:
    names = [
        when(bitmask.bitwiseAND(rule_bitmask([rule])) != 0, rule) for rule in RULES
    ]
    return concat_ws(",", *names)


def _count_characters(character_class: str) -> Column:
    return length("unusual") - length(
        regexp_replace("unusual", f"{character_class}+", "")
    )


def _count_lines(predicate: Callable[[Column], Column]) -> Column:
    return size(
        F.filter("lines", lambda line: predicate(btrim(line, lit(f" {_SPACES}"))))
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams, found by sorting on hash (fast) and then verified by text."""

    def ngram_at(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_WINDOW_WORDS)]

    def pack_hash_and_start(start: Column) -> Column:
        return shiftleft(xxhash64(*ngram_at(start)), 32) + start

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**32 - 1).cast("int")
        return struct(
            concat_ws(" ", *ngram_at(start)).alias("phrase"), start.alias("start")
        )

    def word_positions(ngram: Column) -> Column:
        return array(*[ngram["start"] + offset for offset in range(_WINDOW_WORDS)])

    hashed_ngrams = transform(
        sequence(lit(0), size(words) - _WINDOW_WORDS), pack_hash_and_start
    )
    candidates = _filter_duplicates(
        hashed_ngrams, lambda packed: shiftright(packed, 32)
    )
    repeated_ngrams = _filter_duplicates(
        transform(candidates, unpack_ngram), lambda ngram: ngram["phrase"]
    )
    n_covered = size(
        array_distinct(flatten(transform(repeated_ngrams, word_positions)))
    )
    return when(size(words) > _WINDOW_WORDS, n_covered).otherwise(0)


def _filter_duplicates(values: Column, key: Callable[[Column], Column]) -> Column:
    """Keep the values whose ``key`` occurs more than once. ``key`` must be their leading sort key."""

    def keep_adjacent_duplicates(sorted_values: Column) -> Column:
        def has_adjacent_duplicate(value: Column, index: Column) -> Column:
            return key(value).isin(
                key(get(sorted_values, index - 1)), key(get(sorted_values, index + 1))
            )

        return F.filter(sorted_values, has_adjacent_duplicate)

    return let(sort_array(values), keep_adjacent_duplicates)
