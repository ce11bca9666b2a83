"""Graph algorithms over alias records: chain resolution and connected components.

Both operators take O(log n) iterations, where n is the length of the longest chain.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    least,
    lit,
    struct,
    when,
)

from earshot.operators.aliases import get_latest_targets, map_artists, resolve
from earshot.plans.components import contract_to_stars
from earshot.plans.joins import lookup
from earshot.plans.scratch import materialize, materialize_with_metrics, working_data


def transitive_closure(alias_edges: DataFrame) -> DataFrame:
    """Resolve each alias to the end of its chain, returning ``root_id`` and the number of ``hops``.

    A chain that enters a cycle is flagged ``is_cyclic``; its root is the smallest ID on the cycle.
    """
    with working_data(alias_edges.sparkSession) as persist_result:
        walks = materialize(
            get_latest_targets(alias_edges).select(
                "bad_id",
                col("good_id").alias("at"),
                lit(1).cast("long").alias("hops"),
                col("good_id").alias("lowest"),
                lit(None).cast("long").alias("lowest_of_last_leg"),
                lit(False).alias("has_ended"),
                lit(False).alias("repeats"),
            )
        )
        n_active = 1
        while n_active:
            is_active = ~col("has_ended") & ~col("repeats")
            walks, n_active = materialize_with_metrics(
                _double_walks(walks), count_if(is_active)
            )
        has_ended = col("has_ended")
        return persist_result(
            walks.select(
                "bad_id",
                when(has_ended, col("at"))
                .otherwise(col("lowest_of_last_leg"))
                .alias("root_id"),
                when(has_ended, col("hops").cast("int")).alias("hops"),
                (~has_ended).alias("is_cyclic"),
            )
        )


def _double_walks(walks: DataFrame) -> DataFrame:
    """Run one pointer-jumping step: extend each walk with the walk starting at its current node.

    ``repeats`` is set when two consecutive segments have the same minimum ID. Once that holds for
    all non-terminating walks, each walk's last segment lies on its cycle and covers all of it.
    """
    segments = walks.select(
        col("bad_id").alias("at"),
        struct("at", "hops", "lowest", "has_ended").alias("leg"),
    )
    extended = lookup(walks.filter(~col("has_ended")), segments, "at", "left").select(
        "bad_id",
        coalesce("leg.at", "at").alias("at"),
        (col("hops") + coalesce("leg.hops", lit(0))).alias("hops"),
        least("lowest", "leg.lowest").alias("lowest"),
        col("leg.lowest").alias("lowest_of_last_leg"),
        coalesce("leg.has_ended", lit(True)).alias("has_ended"),
        col("leg.lowest").eqNullSafe(col("lowest_of_last_leg")).alias("repeats"),
    )
    return extended.unionByName(walks.filter("has_ended")).hint("rebalance")


def find_connected_components(alias_edges: DataFrame) -> DataFrame:
    """Group IDs into connected components, using every alias edge regardless of direction or age.

    ``n_canonical`` is the number of distinct IDs left in a component after applying the alias map;
    1 means it is fully merged.
    """
    with working_data(alias_edges.sparkSession) as persist_result:
        star_edges = contract_to_stars(alias_edges, "bad_id", "good_id")
        members = star_edges.select(
            col("high").alias("artist_id"), col("low").alias("group_id")
        )
        members = members.union(star_edges.select("low", "low").distinct())
        component_sizes = (
            map_artists(members, resolve(alias_edges))
            .groupBy("group_id")
            .agg(
                count("*").alias("group_size"),
                count_distinct("artist_id").alias("n_canonical"),
            )
        )
        return persist_result(lookup(members, component_sizes, "group_id"))
