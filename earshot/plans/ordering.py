"""Skew-tolerant ranking and running sums that avoid sorting a whole group in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lead,
    least,
    lit,
    row_number,
    sequence,
    spark_partition_id,
    zeroifnull,
)

from earshot.plans.blocks import get_shuffle_partitions, repartition_for_fanout
from earshot.plans.scratch import materialize_with_metrics

SortOrder = Sequence[Column | str]

_SLICE_COLUMN = "_slice"
_REPEAT_CHUNK_SIZE = 10_000


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: SortOrder, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based ``position`` column.

    Spark applies a limit of up to 1,000 within each input partition before the shuffle, so a hot
    key shuffles only ``limit`` rows per partition.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("position", position).filter(col("position") <= limit)


def top_overall(df: DataFrame, order: SortOrder, limit: int) -> DataFrame:
    """Return the first ``limit`` rows overall, with a 1-based ``position`` column."""
    top_rows = df.orderBy(*order).limit(limit)
    return top_rows.withColumn("position", row_number().over(Window.orderBy(*order)))


def number_rows(
    df: DataFrame, order: SortOrder, output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive 64-bit row numbers as ``output_col``, sorted by ``order``."""
    numbered = running_sums(df, [], order, {output_col: lit(1)})
    return numbered.withColumn(output_col, col(output_col) + (start - 1))


def running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    running: Mapping[str, Column],
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add per-group cumulative sums (``running``) and group totals (``totals``).

    The data is range-partitioned by (keys, order) into equal slices, so a hot key spans many of
    them. Sums are computed within each slice, then offset by the group's sums from other slices.
    The summed values must not be null, and ``order`` should be unique within a group: aggregate
    ties first.
    """
    totals = totals or {}
    slice_window = Window.partitionBy(_SLICE_COLUMN, *keys).orderBy(*order)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Range boundaries are sampled, so materialize the slices to keep them stable across both reads.
    sliced, last_slice = materialize_with_metrics(
        df.repartitionByRange(*keys, *order)
        .withColumn(_SLICE_COLUMN, spark_partition_id())
        .repartitionById(get_shuffle_partitions(df.sparkSession), _SLICE_COLUMN)
        .select(
            "*",
            *[
                F.sum(value).over(running_window).alias(name)
                for name, value in running.items()
            ],
            *[
                F.sum(value).over(total_window).alias(name)
                for name, value in totals.items()
            ],
            lead(_SLICE_COLUMN).over(slice_window).isNull().alias("_ends_piece"),
        ),
        zeroifnull(F.max(_SLICE_COLUMN)),
    )
    output_cols = [*df.columns, *running, *totals]
    if last_slice == 0:
        return sliced.select(*output_cols)

    group_window = Window.partitionBy(*keys).orderBy(_SLICE_COLUMN)
    preceding_slices = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_slices = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offset_exprs = {name: F.sum(name).over(preceding_slices) for name in running}
    offset_exprs |= {name: F.sum(name).over(all_slices) - col(name) for name in totals}
    offsets = (
        sliced.filter("_ends_piece")
        .select(
            *[col(key).alias(f"_of_{key}") for key in (_SLICE_COLUMN, *keys)],
            *[value.alias(f"_add_{name}") for name, value in offset_exprs.items()],
            F.count("*").over(all_slices).alias("_n_pieces"),
        )
        .filter(col("_n_pieces") > 1)
    )

    # Only a slice's first and last groups can span slices, so broadcast at most two rows per slice.
    conditions = [
        col(key).eqNullSafe(col(f"_of_{key}")) for key in (_SLICE_COLUMN, *keys)
    ]
    adjusted = sliced.join(broadcast(offsets), conditions, "left").withColumns(
        {name: col(name) + coalesce(f"_add_{name}", lit(0)) for name in offset_exprs}
    )
    return adjusted.select(*output_cols)


def repeat_rows(df: DataFrame, count: Column, index_col: str) -> DataFrame:
    """Repeat each row ``count`` times with a 0-based index, splitting large counts across tasks."""
    last_index = col("_count") - 1
    chunks = (
        df.withColumn("_count", count.cast("long"))
        .filter(col("_count") > 0)
        .withColumn(
            "_start", explode(sequence(lit(0), last_index, lit(_REPEAT_CHUNK_SIZE)))
        )
    )
    indexes = sequence(
        "_start", least(col("_start") + (_REPEAT_CHUNK_SIZE - 1), last_index)
    )
    repartitioned = repartition_for_fanout(chunks, *df.columns, "_start")
    return repartitioned.select(*df.columns, explode(indexes).alias(index_col))
