"""Column expressions and DataFrame helpers shared by all document operators."""

import uuid
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from earshot.llm.kernels.memory import release_unused_memory
from earshot.llm.kernels.words import iter_bounded_slices

# Result columns by name, each with one value per text in the batch.
Columns = dict[str, Any]

# Each batch is copied off-heap several times on its way to Python. Spark's default limit is 64 MB.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 3_900_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def clean_utf8_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def row_key() -> Column:
    """Return a non-null join key that distinguishes different texts with the same ``doc_id``."""
    return F.struct("doc_id", xxhash64(clean_utf8_text()).alias("text_hash"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it inside a loop."""
    return transform(array(value), lambda x: body(x))[0]


def temp_column_name() -> str:
    """Generate a temporary column name that won't collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as top-level columns, replacing any with the same name."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct)
    field_names = df.schema[temp_col].dataType.names
    return df.drop(*field_names).select("*", f"{temp_col}.*").drop(temp_col)


def map_text_batches(func: Callable[[list[bytes]], Columns], schema: str) -> Column:
    """Apply ``func`` to size-bounded batches of whole UTF-8 texts and return a struct column."""

    def process_partition(texts: Iterator[pa.Array]) -> Iterator[Columns]:
        return (func(batch.to_pylist()) for batch in iter_bounded_slices(texts))

    return map_partition_column(
        process_partition, schema, clean_utf8_text().cast("binary")
    )


def map_partition_column(
    func: Callable[[Iterator[pa.Array]], Iterator[Columns]], schema: str, column: Column
) -> Column:
    """Apply ``func`` to each partition's ``column`` batches in row order, returning a struct.

    Also sets the session's Arrow batch byte limit if it is not already configured.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, _BATCH_BYTES)
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(result_type))

    def process_partition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for result in func(batches):
            arrays = [pa.array(result[field.name], field.type) for field in fields]
            yield pa.StructArray.from_arrays(arrays, fields=fields)
        release_unused_memory()

    # Mark the UDF nondeterministic so that a filter on its result doesn't evaluate it twice.
    return arrow_udf(process_partition, result_type).asNondeterministic()(column)
