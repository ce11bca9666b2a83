"""Ingest the text files of a dump directory into typed tables."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, when

from earshot.operators.aliases import canonicalize, resolve_for_lookup
from earshot.plans.concurrency import map_concurrently
from earshot.plans.ordering import number_rows
from earshot.plans.scratch import materialize, working_data
from earshot.sources.dump import ALIASES, DUMP_FILES, PLAYS, DumpFileFormat
from earshot.sources.published import PublishedTable


@dataclass(frozen=True)
class Dump:
    """Reader for a directory containing the play, artist and alias text files.

    In ``strict`` mode, a malformed line fails the load. In lenient mode, malformed lines are
    skipped and, if ``quarantine`` is set, published unchanged under that path, one table per file.
    """

    spark: SparkSession
    folder: str
    strict: bool = True
    quarantine: str | None = None

    def load(self, file_format: DumpFileFormat) -> DataFrame:
        lines = file_format.read(self.spark, self.folder)
        if self.quarantine and file_format.fatal_reasons and not self.strict:
            quarantine_table = PublishedTable(
                self.spark, f"{self.quarantine}/{file_format.source}"
            )
            quarantine_table.replace(file_format.malformed(lines))
        return file_format.load(lines, self.strict)

    def alias_map(self) -> DataFrame:
        """Build the alias lookup table from this dump. Later lines override earlier ones."""
        return resolve_for_lookup(
            self.load(ALIASES).withColumnRenamed("line_no", "seq")
        )

    def canonical_plays(self) -> DataFrame:
        return canonicalize(self.load(PLAYS), self.alias_map())


def ingest_file(
    spark: SparkSession,
    file_format: DumpFileFormat,
    input_dir: str,
    output_dir: str,
    strict: bool = True,
) -> DataFrame:
    """Overwrite the table ``<output_dir>/<source>`` with one file's records and return it.

    Alias order is preserved in a consecutive ``seq`` column. In lenient mode, malformed lines are
    published under ``<output_dir>/quarantine``.
    """
    records = Dump(spark, input_dir, strict, f"{output_dir}/quarantine").load(
        file_format
    )
    table = PublishedTable(spark, f"{output_dir}/{file_format.source}")
    table.replace(
        assign_sequence_numbers(records) if file_format.is_ordered else records
    )
    return table.read()


def assign_sequence_numbers(df: DataFrame, start: int = 1) -> DataFrame:
    """Replace ``line_no`` with a consecutive ``seq`` column in the same order."""
    data_columns = [name for name in df.columns if name != "line_no"]
    return number_rows(df, ["line_no"], "seq", start).select("seq", *data_columns)


def load_dataset(
    spark: SparkSession, input_dir: str, output_dir: str, strict: bool = True
) -> DataFrame:
    """Ingest all three files and return a reconciliation report with one row per file.

    Each file is read once, and all are parsed before any table is overwritten, so a strict run
    that fails leaves the tables unchanged.
    """

    def parse(file_format: DumpFileFormat) -> tuple[DumpFileFormat, DataFrame]:
        return file_format, materialize(
            file_format.parse(file_format.read(spark, input_dir), strict)
        )

    def publish(parsed: tuple[DumpFileFormat, DataFrame]) -> DataFrame:
        file_format, lines = parsed
        is_loaded = col("reason").isNull()
        is_malformed = col("reason").isin(*file_format.fatal_reasons)
        if file_format.fatal_reasons and not strict:
            quarantine_table = PublishedTable(
                spark, f"{output_dir}/quarantine/{file_format.source}"
            )
            quarantine_table.replace(lines.filter(is_malformed).drop("record"))
        records = (
            lines.filter(is_loaded)
            .select("*", "record.*")
            .drop("record", "line", "reason")
        )
        table = PublishedTable(spark, f"{output_dir}/{file_format.source}")
        table.replace(
            assign_sequence_numbers(records) if file_format.is_ordered else records
        )

        loaded_ids = when(is_loaded, col("record")[file_format.id_field])
        return lines.agg(
            lit(file_format.source).alias("source"),
            count("*").alias("n_lines"),
            count_if(is_loaded).alias("n_loaded"),
            (count("reason") - count_if(is_malformed)).alias("n_dropped"),
            count_if(is_malformed).alias("n_malformed"),
            count_distinct(loaded_ids).alias("n_ids"),
            F.min(loaded_ids).alias("min_id"),
            F.max(loaded_ids).alias("max_id"),
        )

    with working_data(spark) as persist_result:
        reports = map_concurrently(
            spark, publish, map_concurrently(spark, parse, DUMP_FILES)
        )
        return persist_result(reduce(DataFrame.union, reports))


def find_rejected_lines(lines_by_source: Mapping[str, DataFrame]) -> DataFrame:
    """Return each rejected line with its ``reason`` and whether it would fail a strict load."""
    reports = [
        file_format.classify(lines_by_source[file_format.source])
        .filter(col("reason").isNotNull())
        .select(
            lit(file_format.source).alias("source"),
            "line_no",
            "line",
            "reason",
            "is_fatal",
        )
        for file_format in DUMP_FILES
    ]
    return reduce(DataFrame.union, reports)
