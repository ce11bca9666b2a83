"""Parsers for the three text files of a dump: play counts, artist names and artist aliases.

A line is *loaded*, *dropped* (invalid but expected) or *malformed* (indicates a corrupt export).
Strict mode fails on a malformed line; lenient mode skips it.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    format_string,
    lit,
    rtrim,
    struct,
    substring_index,
    when,
)

from earshot.functions.text import substring_after, is_integer, trim_controls
from earshot.sources.lines import (
    explode_records,
    read_lines,
    read_ordered_lines,
    explode_records_strict,
)

LineParser = Callable[[Column], Mapping[str, Column]]

REJECTION_REASONS = ("empty", "field_count", "blank_id", "not_integer", "out_of_range")

# Prefix of the error message raised in strict mode.
MALFORMED_MESSAGE = "malformed line in"


@dataclass(frozen=True)
class DumpFileFormat:
    """Parsing and validation rules for one dump file, including which errors are fatal.

    ``plain_line`` is a fast-path regex: matching lines are known to be valid and skip full
    validation.
    """

    source: str
    file_name: str
    plain_line: str
    fields: LineParser
    integers: Mapping[str, str]
    shape_faults: LineParser
    fatal_reasons: tuple[str, ...]
    is_ordered: bool = False

    @property
    def id_field(self) -> str:
        """The name of a line's first field."""
        return next(iter(self.integers))

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the file's lines, adding ``line_no`` if line order matters."""
        reader = read_ordered_lines if self.is_ordered else read_lines
        return reader(spark, f"{folder}/{self.file_name}")

    def load(self, lines_df: DataFrame, strict: bool = False) -> DataFrame:
        """Return one typed row per valid line, preserving columns other than ``line``."""
        if strict:
            return explode_records_strict(lines_df, self._records, self._fault)
        return explode_records(lines_df, self._records)

    def parse(self, lines_df: DataFrame, strict: bool = False) -> DataFrame:
        """Parse each line into a typed ``record``; rejects get a ``reason`` and the raw ``line``."""

        def parse_line(line: Column) -> Column:
            reason = self._reason(line)
            rejected_line = when(reason.isNotNull(), line)
            fields = {
                "record": self._record(line),
                "rejected": rejected_line,
                "reason": reason,
            }
            return array(struct(*[value.alias(name) for name, value in fields.items()]))

        if strict:
            parsed_df = explode_records_strict(lines_df, parse_line, self._fault)
        else:
            parsed_df = explode_records(lines_df, parse_line)
        return parsed_df.withColumnRenamed("rejected", "line")

    def classify(self, lines_df: DataFrame) -> DataFrame:
        """Add the rejection ``reason`` (null for valid lines) and an ``is_fatal`` flag."""
        classified_df = lines_df.withColumn("reason", self._reason(col("line")))
        return classified_df.withColumn("is_fatal", self._is_fatal(col("reason")))

    def malformed(self, lines_df: DataFrame) -> DataFrame:
        """Return the raw lines that would fail a strict load, with their ``reason``."""
        return self.classify(lines_df).filter("is_fatal").drop("is_fatal")

    def _reason(self, line: Column) -> Column:
        fields = self.fields(line)
        integer_fields = [fields[name] for name in self.integers]
        reason = when(line.rlike(self.plain_line), None).when(line == "", "empty")
        for name, condition in self.shape_faults(line).items():
            reason = reason.when(condition, name)
        all_integers = reduce(and_, [is_integer(field) for field in integer_fields])
        all_in_range = reduce(
            and_, [field.try_cast("int").isNotNull() for field in integer_fields]
        )
        return reason.when(~all_integers, "not_integer").when(
            ~all_in_range, "out_of_range"
        )

    def _is_fatal(self, reason: Column) -> Column:
        return coalesce(reason.isin(*self.fatal_reasons), lit(False))

    def _fault(self, line: Column) -> Column:
        reason = self._reason(line)
        message = format_string(f"{MALFORMED_MESSAGE} {self.file_name} (%s)", reason)
        return when(self._is_fatal(reason), message)

    def _records(self, line: Column) -> Column:
        return when(self._reason(line).isNull(), array(self._record(line)))

    def _record(self, line: Column) -> Column:
        typed_fields = [
            raw_value.try_cast(self.integers.get(name, "string")).alias(name)
            for name, raw_value in self.fields(line).items()
        ]
        return struct(*typed_fields)


def _parse_play_fields(line: Column) -> dict[str, Column]:
    trimmed = rtrim(line)
    return {
        "user_id": substring_index(trimmed, " ", 1),
        "artist_id": substring_index(substring_index(trimmed, " ", 2), " ", -1),
        "play_count": substring_index(trimmed, " ", -1),
    }


def _parse_artist_fields(line: Column) -> dict[str, Column]:
    return {
        "artist_id": substring_index(line, "\t", 1),
        "name": trim_controls(substring_after(line, "\t")),
    }


def _parse_alias_fields(line: Column) -> dict[str, Column]:
    return {
        "bad_id": substring_index(line, "\t", 1),
        "good_id": trim_controls(substring_after(line, "\t")),
    }


def _check_space_delimited(line: Column) -> dict[str, Column]:
    return {"field_count": ~rtrim(line).rlike(r"\A[^ ]*+ [^ ]*+ [^ ]*+\z")}


def _check_tab_delimited(line: Column) -> dict[str, Column]:
    return {"field_count": ~line.contains("\t"), "blank_id": line.startswith("\t")}


PLAYS = DumpFileFormat(
    source="plays",
    file_name="user_artist_data.txt",
    plain_line=r"\A[0-9]{1,9}+ [0-9]{1,9}+ [0-9]{1,9}+\z",
    fields=_parse_play_fields,
    integers={"user_id": "bigint", "artist_id": "bigint", "play_count": "int"},
    shape_faults=_check_space_delimited,
    fatal_reasons=REJECTION_REASONS,
)
ARTISTS = DumpFileFormat(
    source="artists",
    file_name="artist_data.txt",
    plain_line=r"\A[0-9]{1,9}+\t",
    fields=_parse_artist_fields,
    integers={"artist_id": "bigint"},
    shape_faults=_check_tab_delimited,
    fatal_reasons=(),
)
ALIASES = DumpFileFormat(
    source="aliases",
    file_name="artist_alias.txt",
    plain_line=r"\A[0-9]{1,9}+\t[0-9]{1,9}+\z",
    fields=_parse_alias_fields,
    integers={"bad_id": "bigint", "good_id": "bigint"},
    shape_faults=_check_tab_delimited,
    fatal_reasons=("field_count", "not_integer", "out_of_range"),
    is_ordered=True,
)
DUMP_FILES = (PLAYS, ARTISTS, ALIASES)
