"""Load a dump in strict mode, then reload it with the malformed lines removed."""

from functools import reduce

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when, zeroifnull

from earshot.jobs.ingest import load_dataset
from earshot.plans.concurrency import map_concurrently
from earshot.plans.scratch import new_scratch_folder, working_data
from earshot.sources.dump import DUMP_FILES, MALFORMED_MESSAGE, DumpFileFormat
from earshot.sources.lines import read_ordered_lines, write_lines
from earshot.sources.published import PublishedTable


def load_with_repair(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Load the ``raw`` dump into ``output_dir`` in strict mode, then load a ``repaired`` copy.

    Fatal lines are removed from the copy and written unchanged to ``<output_dir>/quarantine``.
    The report has one row per attempt and file, with ``succeeded``, ``n_lines``, ``n_fatal``,
    ``first_fatal`` (a 1-based line number), ``n_loaded`` and ``checksum`` (the sum of the integer
    columns of the loaded rows). The job fails on any error other than a malformed line, or if the
    loaded, dropped and quarantined counts don't reconcile with the raw line count.
    """
    with working_data(spark) as persist_result:
        raw_report, _ = _attempt_load(spark, "raw", input_dir, output_dir)
        repaired_dir = new_scratch_folder(spark)
        quarantined_counts = map_concurrently(
            spark,
            lambda file_format: _repair_file(
                spark, file_format, input_dir, repaired_dir, output_dir
            ),
            DUMP_FILES,
        )
        repaired_report, processed_counts = _attempt_load(
            spark, "repaired", repaired_dir, output_dir
        )
        report = persist_result(raw_report.union(repaired_report))

    raw_counts = dict(
        report.filter("attempt = 'raw'").select("source", "n_lines").collect()
    )
    for file_format, n_quarantined in zip(DUMP_FILES, quarantined_counts):
        if (
            processed_counts.get(file_format.source)
            != raw_counts[file_format.source] - n_quarantined
        ):
            raise RuntimeError(
                f"not every line of {file_format.file_name} is accounted for"
            )
    return report


def _attempt_load(
    spark: SparkSession, attempt_name: str, input_dir: str, output_dir: str
) -> tuple[DataFrame, dict]:
    """Try a strict load. Return its report and, on success, loaded plus dropped counts per file."""
    try:
        load_stats = load_dataset(spark, input_dir, output_dir, strict=True).collect()
    except SparkRuntimeException as error:
        if MALFORMED_MESSAGE not in str(error):
            raise
        load_stats = []

    def build_file_report(file_format: DumpFileFormat) -> DataFrame:
        n_loaded = checksum = 0
        if load_stats:
            loaded_df = PublishedTable(
                spark, f"{output_dir}/{file_format.source}"
            ).read()
            checksum_expr = zeroifnull(F.sum(sum(map(col, file_format.integers))))
            n_loaded, checksum = loaded_df.agg(count("*"), checksum_expr).first()
        return _summarize_fatal_lines(
            file_format,
            read_ordered_lines(spark, f"{input_dir}/{file_format.file_name}"),
        ).select(
            lit(attempt_name).alias("attempt"),
            lit(file_format.source).alias("source"),
            lit(bool(load_stats)).alias("succeeded"),
            "*",
            lit(n_loaded).cast("long").alias("n_loaded"),
            lit(checksum).cast("long").alias("checksum"),
        )

    report = reduce(
        DataFrame.union, map_concurrently(spark, build_file_report, DUMP_FILES)
    )
    return report, {row.source: row.n_loaded + row.n_dropped for row in load_stats}


def _summarize_fatal_lines(file_format: DumpFileFormat, lines: DataFrame) -> DataFrame:
    """Count total and fatal lines, and locate the first fatal line using cumulative split sizes."""
    row_index = col("line_no.row")
    splits = file_format.classify(lines).groupBy("line_no.file", "line_no.split")
    splits = splits.agg(
        count("*").alias("n_lines"),
        count_if("is_fatal").alias("n_fatal"),
        (F.max(row_index) - F.min(when(col("is_fatal"), row_index))).alias(
            "n_after_first"
        ),
    )
    cumulative_lines = F.sum("n_lines").over(Window.orderBy("file", "split"))
    return splits.withColumn(
        "first_fatal", cumulative_lines - col("n_after_first")
    ).agg(
        *[zeroifnull(F.sum(name)).alias(name) for name in ("n_lines", "n_fatal")],
        F.min("first_fatal").alias("first_fatal"),
    )


def _repair_file(
    spark: SparkSession,
    file_format: DumpFileFormat,
    input_dir: str,
    repaired_dir: str,
    output_dir: str,
) -> int:
    lines = file_format.read(spark, input_dir)
    quarantine_table = PublishedTable(
        spark, f"{output_dir}/quarantine/{file_format.source}"
    )
    quarantine_table.replace(file_format.malformed(lines))
    classified = file_format.classify(
        read_ordered_lines(spark, f"{input_dir}/{file_format.file_name}")
    )
    write_lines(
        classified.filter("NOT is_fatal").orderBy("line_no"),
        f"{repaired_dir}/{file_format.file_name}",
    )
    return quarantine_table.read().count()
