"""Licence recognition by sentences and rules, in built-in expressions and without a shuffle.

The method is that of German, Manabe and Inoue, "A sentence-matching method for automatic license
identification of source code files" (ASE 2010): cut a text into sentences, map each to the
identifiers of known sentences, and match the sequence of identifiers against ordered rules. Wording
about licensing that is not known is reported as such and never guessed at.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_max,
    coalesce,
    concat,
    concat_ws,
    flatten,
    get,
    lit,
    lower,
    regexp_like,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    transform,
    trim,
    when,
)

from earshot.llm.documents import let, clean_utf8_text, with_struct_fields
from earshot.llm.license_rules import (
    CATEGORIES,
    NEGATION_PATTERN,
    KEYWORD_PATTERN,
    KEYWORDS,
    RULES,
    SENTENCE_PATTERNS,
    LicenseRule,
)

_COMMENT_MARK = r"(?m)^[ \t]*+(?:<!--|[/*#;%>-]++)?[ \t]*+"
_SENTENCE_BREAK = "|".join(
    [
        r"""[.!?;](?<!\bv\.|\bInc\.|\bLtd\.)["')]?\s++""",
        r":(?<![Ii]dentifier:|[Ll]icen[sc]e:)\s++",
        r"\n(?=\r?\n|SPDX-|Copyright |Licen[sc]ed?[ :]|Released )",
    ]
)


def scan_licenses(
    docs: DataFrame,
    sentences: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = RULES,
) -> DataFrame:
    """Add the ``sentence_ids`` of each text, the ``licenses`` they make and a ``license_category``.

    Licences are listed once, in the order of the rules, and the category is that of the strictest.
    It is ``unknown`` if sentences speak of licensing but match no rule, and ``none`` if there are
    no such sentences, as in a null or empty text. If a text has a keyword anywhere, all of its
    sentences are matched; one that is not known counts only if it has a keyword itself.
    """
    text = clean_utf8_text()
    parts = split(regexp_replace(text, _COMMENT_MARK, ""), _SENTENCE_BREAK)
    normalised = transform(parts, _normalise_sentence)
    identifiers = flatten(
        transform(normalised, lambda part: _classify_sentence(part, sentences))
    )

    # Most texts have no keyword at all, and need not be cut into sentences.
    anywhere = "|".join(keyword.replace(" ", "[^a-z0-9]++") for keyword in KEYWORDS)
    found = when(text.rlike(f"(?i)(?<![a-z])(?:{anywhere})"), identifiers).otherwise(
        array()
    )
    return with_struct_fields(docs, let(found, lambda ids: _apply_rules(ids, rules)))


def _normalise_sentence(sentence: Column) -> Column:
    words = trim(regexp_replace(lower(sentence), r"[^\p{L}\p{N}]+", " "))
    return replace(words, lit("licenc"), lit("licens"))


def _classify_sentence(sentence: Column, sentences: Mapping[str, str]) -> Column:
    matches = [
        when(sentence.rlike(pattern), name) for name, pattern in sentences.items()
    ]

    def judge(names: Column) -> Column:
        is_known = size(names) > 0
        return (
            when(~is_known & ~sentence.rlike(KEYWORD_PATTERN), array())
            .when(sentence.rlike(NEGATION_PATTERN), lit(["denial"]))
            .when(is_known, names)
            .otherwise(lit(["unknown"]))
        )

    return let(array_compact(array(*matches)), judge)


def _apply_rules(identifiers: Column, rules: Sequence[LicenseRule]) -> Column:
    patterns = lit([rule.sequence for rule in rules])
    names = lit([rule.license for rule in rules])
    strictness = lit([CATEGORIES.index(rule.category) for rule in rules])

    def try_rule(state: Column, number: Column) -> Column:
        rest = regexp_replace(state["rest"], patterns[number], lit("<used>"))
        numbers = array_append(state["rules"], number)
        matched = struct(rest.alias("rest"), numbers.alias("rules"))
        return when(regexp_like(state["rest"], patterns[number]), matched).otherwise(
            state
        )

    def report(numbers: Column) -> Column:
        strictest = array_max(transform(numbers, lambda number: strictness[number]))
        category = get(lit(list(CATEGORIES)), strictest)
        unmatched = when(size(identifiers) > 0, "unknown").otherwise("none")
        return struct(
            identifiers.alias("sentence_ids"),
            array_distinct(transform(numbers, lambda number: names[number])).alias(
                "licenses"
            ),
            coalesce(category, unmatched).alias("license_category"),
        )

    no_rules = array().cast("array<int>")
    sequence = concat(lit("<"), concat_ws("><", identifiers), lit(">"))
    return aggregate(
        when(size(identifiers) > 0, lit(list(range(len(rules))))).otherwise(no_rules),
        struct(sequence.alias("rest"), no_rules.alias("rules")),
        try_rule,
        lambda state: report(state["rules"]),
    )
