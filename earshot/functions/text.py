"""Column expressions for splitting, validating and normalising strings."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, instr, lit, lower, regexp_replace, substr, trim

_CONTROLS_AND_SPACE = "".join(map(chr, range(0x21)))


def is_integer(text: Column) -> Column:
    """Check that ``text`` is an optional sign followed by ASCII digits.

    A cast alone would accept surrounding whitespace.
    """
    return text.rlike(r"\A[+-]?[0-9]++\z")


def trim_controls(text: Column) -> Column:
    """Strip leading and trailing control characters and spaces (U+0000 to U+0020)."""
    return btrim(text, lit(_CONTROLS_AND_SPACE))


def substring_after(text: Column, separator: str) -> Column:
    """Return the substring after the first ``separator``, which must be a single character."""
    return substr(text, instr(text, separator) + 1)


def is_blank(text: Column) -> Column:
    """Check whether ``text`` is null or has no character above U+0020."""
    return text.isNull() | (trim_controls(text) == "")


def spelling(name: Column) -> Column:
    """Normalise ``name``: lowercase it, collapse runs of spaces and tabs to one space, and trim."""
    return trim(regexp_replace(lower(name), "[ \t]+", " "))
