"""Apply user-defined logic to each group of a DataFrame, with the same result at any group size.

No task has to hold an entire group, so the logic must take one of two forms that stay exact across
partitions: a column expression over the group's sums, or a partial aggregation followed by a merge.
"""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, col, count, inline, lit, struct, zeroifnull
from pyspark.sql.types import ArrayType, StructType

from earshot.functions.hashing import hash_bucket
from earshot.plans.joins import lookup
from earshot.plans.ordering import SortOrder, running_sums

TableTransform = Callable[[pa.Table], pa.Table]


def group_flat_map(
    df: DataFrame,
    keys: Sequence[str],
    array_expr: Column,
    schema: str,
    order: SortOrder,
    sums: Sequence[str] = (),
) -> DataFrame:
    """Evaluate ``array_expr`` on each row and explode the resulting structs into zero or more rows.

    Struct fields map to the columns of ``schema`` by position. Each group is sorted by ``order``,
    and the expression can reference these additional group-level columns:

    * ``position`` (1-based) and ``group_size``;
    * for each column ``c`` in ``sums``, ``c_so_far`` (inclusive running sum) and ``c_total``.
    """
    running_exprs = {"position": lit(1)} | {
        f"{name}_so_far": zeroifnull(name) for name in sums
    }
    total_exprs = {"group_size": lit(1)} | {
        f"{name}_total": zeroifnull(name) for name in sums
    }
    with_sums = running_sums(df, keys, order, running_exprs, total_exprs)
    return with_sums.select(
        inline(array_expr.cast(ArrayType(StructType.fromDDL(schema))))
    )


def group_reduce(
    df: DataFrame,
    keys: Sequence[str],
    partial_fn: TableTransform,
    merge_fn: TableTransform,
    schema: str,
    colocate_by: Sequence[str] | None = None,
    piece_rows: int = 1_000_000,
) -> DataFrame:
    """Aggregate each group in two stages: ``partial_fn`` per chunk, then ``merge_fn`` on the results.

    Both functions always run and return any number of rows of ``schema``, which includes ``keys``.
    Large groups are salted into chunks of about ``piece_rows`` rows. Rows with equal ``colocate_by``
    values (all columns by default) go to the same chunk, so partial distinct counts can be summed.
    """
    keyed = df.withColumn("_group", struct(*keys))
    chunk_counts = keyed.groupBy("_group").agg(
        ceil(count("*") / piece_rows).alias("_n_pieces")
    )
    salt = hash_bucket(col("_n_pieces"), *(colocate_by or df.columns))
    return (
        lookup(keyed, chunk_counts.filter("_n_pieces > 1"), "_group", "left")
        .select(*df.columns, salt.alias("_piece"))
        .groupBy(*keys, "_piece")
        .applyInArrow(lambda table: partial_fn(table.drop_columns("_piece")), schema)
        .groupBy(*keys)
        .applyInArrow(lambda table: merge_fn(table), schema)
    )
