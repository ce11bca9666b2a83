"""Helpers for splitting numeric work into bounded blocks and assigning them to partitions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, shiftleft

# Number of blocks that share a task's copy of the vectors they need.
_BLOCKS_PER_TASK = 6


def block_count(spark: SparkSession, work_units: int, most: int, least: int) -> int:
    """Return the number of blocks to split ``work_units`` into, with at most ``most`` units each.

    Smaller workloads get up to one block per core, provided each has at least ``least`` units.
    """
    required_blocks = -(-work_units // most)
    parallelism = min(spark.sparkContext.defaultParallelism, work_units // least)
    return max(1, required_blocks, parallelism)


def task_count(spark: SparkSession, work_units: int, most: int, least: int) -> int:
    """Return the number of tasks needed for each to process a few blocks of ``most`` units.

    The result is a multiple of the number of cores that can each get at least ``least`` units.
    """
    active_cores = max(
        1, min(spark.sparkContext.defaultParallelism, work_units // least)
    )
    return active_cores * max(
        1, -(-work_units // (most * _BLOCKS_PER_TASK * active_cores))
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalesces them."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_fanout(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` before a fan-out, without letting AQE coalesce small partitions."""
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)


def by_block(rows: DataFrame, n_blocks: int, block: str = "block") -> DataFrame:
    """Assign blocks to partitions round-robin, using the 0-based id in the ``block`` column.

    Hash partitioning would distribute blocks unevenly, and AQE would coalesce partitions that are
    small in bytes but expensive to compute.
    """
    n_partitions = block_partition_count(rows.sparkSession, n_blocks)
    return rows.withColumn(block, col(block).cast("int")).repartitionById(
        n_partitions, block
    )


def block_partition_count(spark: SparkSession, n_blocks: int) -> int:
    """Return the number of partitions that ``n_blocks`` blocks are distributed across."""
    return min(
        n_blocks,
        max(get_shuffle_partitions(spark), 4 * spark.sparkContext.defaultParallelism),
    )


def group_sort_keys(group: Column, key: str) -> list[Column]:
    """Return sort columns that order by a small ``group`` number, then by ``key``.

    Both are packed into the first column, which Spark compares much faster than later ones.
    """
    clamped_key = F.least(greatest(key, lit(0)), lit(2**36 - 1))
    return [shiftleft(group.cast("long"), 36) + clamped_key, col(key)]
