"""Solve one side's ALS factors with the other side held fixed, in double precision.

The model follows Hu, Koren and Volinsky, "Collaborative Filtering for Implicit Feedback
Datasets" (ICDM 2008). With y the fixed side's vectors and w = alpha × |play_count|, a vector x
solves (G + Σw·yyᵀ + λnI)x = Σ⁺(1+w)y. G is the Gram matrix of the entire fixed side, Σ runs over
the id's rows and Σ⁺ over the n rows with a positive count. If there are no such rows, x is zero.

Both sides of the equation are sums, so a skewed id's rows can be split across blocks.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    isnull,
    lit,
    when,
    zeroifnull,
)

from earshot.functions.hashing import hash_bucket
from earshot.kernels.normal_equations import solve_block, solve_partial_sums
from earshot.operators.model import USER, FactorModel, Settings, compute_gram_matrix
from earshot.plans.blocks import group_sort_keys, task_count
from earshot.plans.joins import hint_broadcast_if_small, lookup
from earshot.plans.limits import TRAINING_BLOCK_ROWS
from earshot.plans.scratch import (
    materialize,
    materialize_with_metrics,
    shuffles_removed_after_use,
)
from earshot.schema import PAIR_COLUMNS, PLAY_COLUMNS, require_columns

_SOLUTION_SCHEMA = "id BIGINT, is_split BOOLEAN, values ARRAY<DOUBLE>"


def confidence_terms() -> dict[str, Column]:
    """Return the three terms that a play row contributes to the normal equations."""
    play_count = col("play_count").cast("long")
    return {
        "n_positive": when(play_count > 0, 1).otherwise(0).cast("long"),
        "positive_plays": greatest(play_count, lit(0)),
        "absolute_plays": F.abs(play_count),
    }


def confidence_cells(plays: DataFrame) -> DataFrame:
    """Sum the three confidence terms per user-artist pair. The results are additive."""
    require_columns(plays, *PLAY_COLUMNS)
    sum_exprs = [F.sum(term).alias(name) for name, term in confidence_terms().items()]
    return plays.groupBy(*PAIR_COLUMNS).agg(*sum_exprs)


class SideSolver:
    """Solver for all ids of one ``side``, using materialized confidence cells split into blocks."""

    def __init__(self, cells: DataFrame, side: str, settings: Settings) -> None:
        spark = cells.sparkSession
        self._id, self._other_id = PAIR_COLUMNS if side == USER else PAIR_COLUMNS[::-1]
        self._settings = settings
        # A block may need one vector per cell, so reduce the block size as the rank grows.
        block_rows = TRAINING_BLOCK_ROWS.of(spark) // (1 + settings.rank // 5) + 1
        self._n_blocks = task_count(spark, cells.count(), most=block_rows, least=50_000)

        n_chunks = ceil(count("*") / (block_rows / 8)).alias("n_pieces")
        skewed_ids = cells.groupBy(self._id).agg(n_chunks).filter(col("n_pieces") > 1)
        skewed_ids, self._n_heavy = materialize_with_metrics(skewed_ids, count("*"))
        salt = zeroifnull(hash_bucket(col("n_pieces"), self._other_id))
        blocked_cells = lookup(
            cells, hint_broadcast_if_small(skewed_ids, self._n_heavy), self._id, "left"
        ).select(
            ((hash_bucket(self._n_blocks, self._id) + salt) % self._n_blocks).alias(
                "block"
            ),
            col(self._id).cast("long").alias("id"),
            col(self._other_id).cast("long").alias("other_id"),
            "absolute_plays",
            "positive_plays",
            "n_positive",
            col("n_pieces").isNotNull().alias("is_split"),
        )
        self._cells = blocked_cells

    def solve(self, fixed_factors: DataFrame) -> DataFrame:
        """Solve and materialize this side's vectors, treating missing fixed factors as zero vectors."""
        rank = self._settings.rank
        reg_param = float(self._settings.reg_param)
        gram_matrix = compute_gram_matrix(fixed_factors, rank)
        alpha = float(self._settings.alpha)

        def solve_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return solve_block(batches, gram_matrix, alpha, reg_param)

        def solve_skewed_id(partial_sums: pa.Table) -> pa.Table:
            return solve_partial_sums(partial_sums, gram_matrix, reg_param)

        # Shuffle each vector once per block that needs it, rather than once per cell.
        vectors = fixed_factors.select(
            col(self._other_id).cast("long").alias("id"), "features"
        )
        bitmask = expr("bit_or(shiftleft(1L, int(block)))").alias("bits")
        word_index = expr("block DIV 64").alias("word")
        block_masks = self._cells.groupBy(col("other_id").alias("id"), word_index).agg(
            bitmask
        )
        replicated_vectors = (
            lookup(block_masks, vectors, "id")
            .withColumn("bit", explode(lit(list(range(min(64, self._n_blocks))))))
            .filter("getbit(bits, bit) = 1 AND features IS NOT NULL")
            .selectExpr("64 * word + bit AS block", "id", "features")
        )
        solutions = (
            self._cells.unionByName(replicated_vectors, allowMissingColumns=True)
            .repartitionById(self._n_blocks, col("block").cast("int"))
            .sortWithinPartitions(group_sort_keys(isnull("features"), "id"))
            # Spark's Arrow conversion is much slower for long runs of null arrays than empty ones.
            .withColumn("features", coalesce("features", array()))
            .mapInArrow(solve_partition, _SOLUTION_SCHEMA)
        )
        with shuffles_removed_after_use(fixed_factors.sparkSession):
            solutions = materialize(solutions)
            if self._n_heavy:
                skewed_solutions = (
                    solutions.filter("is_split")
                    .groupBy("id")
                    .applyInArrow(solve_skewed_id, _SOLUTION_SCHEMA)
                )
                solutions = solutions.filter("NOT is_split").union(
                    materialize(skewed_solutions)
                )
        return solutions.select("id", "values").toDF(self._id, "features")


def fold_in(
    plays: DataFrame, model: FactorModel, side: str, settings: Settings
) -> DataFrame:
    """Compute vectors for the ids of one ``side`` that are missing from ``model``, without retraining.

    Only rows whose other id has a vector are used. An id needs at least one such row with a
    positive play count to get a vector.
    """
    key, other_key = PAIR_COLUMNS if side == USER else PAIR_COLUMNS[::-1]
    existing_factors, fixed_factors = (
        (model.users, model.artists) if side == USER else (model.artists, model.users)
    )
    new_plays = lookup(plays, existing_factors.select(key), key, "left_anti")
    new_plays = lookup(
        new_plays, fixed_factors.select(other_key), other_key, "left_semi"
    )
    cells = materialize(confidence_cells(new_plays))
    eligible_ids = cells.filter(col("n_positive") > 0).select(key).distinct()
    return (
        SideSolver(cells, side, settings)
        .solve(fixed_factors)
        .join(eligible_ids, key, "left_semi")
    )
