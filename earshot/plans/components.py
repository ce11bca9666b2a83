"""Connected components of an edge list, computed in a logarithmic number of iterations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, least, when

from earshot.plans.joins import lookup
from earshot.plans.scratch import materialize_with_metrics


def contract_to_stars(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each vertex id (``high``) to the smallest id in its connected component (``low``).

    The smallest id itself has no row. Self-loops and edges with a null endpoint are ignored.

    Implements the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (SoCC 2014), with each neighbourhood reduced to its minimum before the
    shuffle. Every change lowers the sum of edge endpoints, so an unchanged sum means convergence.
    """
    edges = edges.filter(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    endpoint_sum = expr(f"sum(cast(high AS DECIMAL(20)) + low + {2**64}BD)")
    edges, current_sum = materialize_with_metrics(edges.distinct(), endpoint_sum)
    previous_sum = None
    while current_sum != previous_sum:
        previous_sum = current_sum
        edges, current_sum = materialize_with_metrics(
            _small_star(_large_star(edges)), endpoint_sum
        )
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    min_neighbours = (
        edges.groupBy("high").agg(F.min("low").alias("lowest")).toDF("low", "lowest")
    )
    return lookup(edges, min_neighbours, "low", "left").select(
        "high", coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    joined = lookup(edges, min_neighbours, "high")
    return joined.select(new_high.alias("high"), col("lowest").alias("low")).distinct()
