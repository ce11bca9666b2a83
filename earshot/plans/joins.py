"""Skew-tolerant joins for a left side that may have hot keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bitwise_not, broadcast, col, count, lit, when
from pyspark.sql.types import IntegralType

from earshot.plans.limits import BROADCAST_ROWS
from earshot.plans.scratch import materialize, materialize_with_metrics

# Skew is measured in compressed bytes, and a hot key's rows compress so well that Spark's default
# factor of 5 fails to detect them.
_SKEW_FACTOR_SETTING = "spark.sql.adaptive.skewJoin.skewedPartitionFactor"
_SKEW_FACTOR = 2


def lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to ``table`` so that the rows of a hot key are split across many tasks.

    Spark broadcasts ``table`` if it is small enough. Otherwise AQE splits skewed partitions, but
    only when both sides are shuffled specifically for this join and no downstream operator reuses
    that partitioning; an adjacent ``groupBy`` on the join key silently disables the optimization.
    Joining on a one-to-one transform of the first key, which nothing else partitions by, guarantees
    both conditions. If neither side can be skewed, prefer a plain join, which may reuse a shuffle.
    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.

    As a side effect, sets the session's skewed partition factor if it is not already configured.
    """
    if rows.sparkSession.conf.get(_SKEW_FACTOR_SETTING, None) is None:
        rows.sparkSession.conf.set(_SKEW_FACTOR_SETTING, _SKEW_FACTOR)
    first_key, *other_keys = keys = [on] if isinstance(on, str) else list(on)
    right_keys = {key: f"_lookup_{key}" for key in keys}
    encode_key = (
        bitwise_not
        if isinstance(rows.schema[first_key].dataType, IntegralType)
        else _wrap_key_in_array
    )
    conditions = [encode_key(first_key) == encode_key(right_keys[first_key])]
    conditions += [col(key) == col(right_keys[key]) for key in other_keys]
    return rows.join(table.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def join_ranking(rows: DataFrame, ranking: DataFrame, on: str) -> DataFrame:
    """Join ``rows``, which are skewed toward the top ranks, to a ``ranking`` with one row per rank.

    The head of the ranking is broadcast, so only rows that match its tail are shuffled.
    """
    rows, in_head = materialize(rows), col(on) < BROADCAST_ROWS.of(rows.sparkSession)
    tail_matches = lookup(rows.filter(~in_head), ranking.filter(~in_head), on)
    return tail_matches.unionByName(rows.join(broadcast(ranking.filter(in_head)), on))


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Materialize a narrow ``table`` and add a broadcast hint if it is within the row limit."""
    return hint_broadcast_if_small(*materialize_with_metrics(table, count("*")))


def make_key_filter(keys_df: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that semi-joins its input to ``keys_df`` on all of the latter's columns.

    Each column's min/max range is pushed down to the scan, so most data written in key order is
    skipped. A small key set is broadcast, so the remaining rows are filtered without a shuffle.
    """
    key_cols = keys_df.columns
    # Collect the bounds as strings, since Python's date range is narrower than Spark's.
    bound_exprs = [
        agg(name).cast("string") for name in key_cols for agg in (F.min, F.max)
    ]
    keys_df, n_keys, *bounds = materialize_with_metrics(
        keys_df.distinct(), count("*"), *bound_exprs
    )
    in_range = lit(True)
    for field, *min_max in zip(keys_df.schema, bounds[::2], bounds[1::2]):
        in_range &= col(field.name).between(
            *[lit(bound).cast(field.dataType) for bound in min_max]
        )
    keys_df = hint_broadcast_if_small(keys_df, n_keys)
    return lambda rows: lookup(rows.filter(in_range), keys_df, key_cols, "left_semi")


def hint_broadcast_if_small(table: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow ``table`` if ``n_rows`` is within the row limit.

    ``n_rows`` is the table's row count or an upper bound on it.
    """
    return (
        broadcast(table) if n_rows <= BROADCAST_ROWS.of(table.sparkSession) else table
    )


def _wrap_key_in_array(key: str) -> Column:
    return when(col(key).isNotNull(), array(key))
