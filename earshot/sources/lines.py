"""Line-oriented text I/O and record parsing with caller-supplied column expressions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    format_string,
    inline,
    monotonically_increasing_id,
    raise_error,
    struct,
    when,
)

LineTransform = Callable[[Column], Column]

_BYTE_ORDER_MARK = "\ufeff"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a UTF-8 file or directory as one ``line`` per row, including empty lines."""
    return spark.read.schema("line STRING").text(path)


def read_ordered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines with a ``line_no`` sort key that orders them by file path, then by position.

    ``line_no`` is a struct computed independently in each file split, so it needs no shuffle.
    """
    sort_key = struct(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("row"),
    )
    return read_lines(spark, path).select(sort_key.alias("line_no"), "line")


def write_lines(lines_df: DataFrame, path: str) -> None:
    """Write the ``line`` column to a new directory of text files that round-trip unchanged."""
    # The text reader strips one leading BOM per file, so add another if the first line has one.
    is_first_in_partition = monotonically_increasing_id() % 2**33 == 0
    bom_prefix = when(
        is_first_in_partition & col("line").startswith(_BYTE_ORDER_MARK),
        _BYTE_ORDER_MARK,
    )
    lines_df.select(concat_ws("", bom_prefix, "line")).write.text(path)


def stream_lines(
    spark: SparkSession, folder: str, max_files_per_trigger: int = 1_000
) -> DataFrame:
    """Read the text files that land in ``folder`` as a stream of ``line`` rows."""
    stream_df = spark.readStream.option(
        "maxFilesPerTrigger", max_files_per_trigger
    ).text(folder)
    return stream_df.toDF("line")


def explode_records(lines_df: DataFrame, parse_records: LineTransform) -> DataFrame:
    """Explode each ``line`` into zero or more rows, preserving the other columns.

    ``parse_records`` maps a line to an array of structs. An empty or null array yields no rows.
    """
    return lines_df.select("*", inline(parse_records(col("line")))).drop("line")


def explode_records_strict(
    lines_df: DataFrame, parse_records: LineTransform, get_error: LineTransform
) -> DataFrame:
    """Like ``explode_records``, but fail the job if ``get_error`` returns a message for any line.

    The check is part of the expression that produces the rows, so it also runs when the rows are
    only counted or a downstream filter would discard them.
    """

    def parse_or_raise(line: Column) -> Column:
        error = raise_error(format_string("%s: '%s'", get_error(line), line))
        return when(get_error(line).isNotNull(), error).otherwise(parse_records(line))

    return explode_records(lines_df, parse_or_raise)
