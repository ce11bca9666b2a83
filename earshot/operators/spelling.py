"""Fuzzy matching of artist names within edit distance 1, without pairwise comparison."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    desc,
    expr,
    inline,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    sha1,
    struct,
    unhex,
    when,
    xxhash64,
)

from earshot.functions.text import spelling
from earshot.plans.blocks import repartition_for_fanout
from earshot.plans.joins import lookup
from earshot.plans.scratch import materialize
from earshot.schema import require_columns


def suggest_aliases(
    totals: DataFrame, artists: DataFrame, min_length: int = 5
) -> DataFrame:
    """Match each artist to a more played artist whose name is at edit ``distance`` 0 or 1.

    ``totals`` must have ``artist_id`` and ``total_plays``. Exact matches take priority, and ties
    are broken by most plays, then by smallest id. Matching ignores case and spacing, and skips
    names shorter than ``min_length``. Only the top-ranked artist in each group of similar names is
    needed, so a placeholder name shared by millions of ids costs one aggregation, not a self-join.
    """
    require_columns(artists, "artist_id", "name")
    names = artists.select("artist_id", spelling(col("name")).alias("spelling"))
    rank_key = struct((-col("total_plays")).alias("minus_plays"), "artist_id")
    ranked_names = materialize(
        names.filter(length("spelling") >= min_length)
        .distinct()
        .transform(lookup, totals, "artist_id")
        .select(rank_key.alias("standing"), "spelling")
        .withColumn("digest", unhex(sha1("spelling")))
    )
    top_per_name = ranked_names.groupBy("digest", "spelling").agg(
        F.min("standing").alias("leader")
    )
    # Window partitions are bounded: at most (alphabet size + 1) names share a pattern.
    top_per_pattern = F.min("leader").over(Window.partitionBy("pattern_a", "pattern_b"))
    fuzzy_matches = (
        _wildcard_patterns(top_per_name)
        .withColumn("near_leader", top_per_pattern)
        .filter(col("near_leader") < col("leader"))
        .groupBy("digest")
        .agg(F.min("near_leader").alias("near_leader"))
    )
    candidates = top_per_name.drop("spelling").join(fuzzy_matches, "digest", "left")

    has_exact_match = col("leader") < col("standing")
    best_match = when(has_exact_match, col("leader")).otherwise(col("near_leader"))
    return (
        lookup(ranked_names, candidates, "digest")
        .groupBy("standing")
        .agg(F.min("leader").alias("leader"), F.min("near_leader").alias("near_leader"))
        .filter(best_match < col("standing"))
        .select(
            col("standing.artist_id").alias("bad_id"),
            best_match["artist_id"].alias("good_id"),
            when(has_exact_match, 0).otherwise(1).alias("distance"),
        )
    )


def _wildcard_patterns(names: DataFrame) -> DataFrame:
    """Return 128-bit hashes of each name with a wildcard at, before or after each character.

    Two distinct names are at edit distance 1 if and only if they share such a pattern. Characters
    before the wildcard are hashed with their offset from the start and the rest with their offset
    from the end, so cumulative XORs produce all patterns in time linear in the name's length.
    """
    chars = repartition_for_fanout(
        names.withColumn("length", length("spelling")), "digest"
    ).select(
        "digest",
        "leader",
        "length",
        posexplode(regexp_extract_all("spelling", lit("(?s)."), 0)).alias(
            "place", "letter"
        ),
    )
    running_window = Window.partitionBy("digest").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    hash_cols = ("pattern_a", "pattern_b")
    partial_hashes = {}
    for hash_col in hash_cols:
        forward_hash = xxhash64(lit(hash_col), "place", "letter")
        backward_hash = xxhash64(lit(hash_col), col("place") - col("length"), "letter")
        partial_hashes[f"{hash_col}_through"] = bit_xor(forward_hash).over(
            running_window.orderBy("place")
        )
        partial_hashes[f"{hash_col}_onward"] = bit_xor(backward_hash).over(
            running_window.orderBy(desc("place"))
        )
        partial_hashes[f"{hash_col}_before"] = partial_hashes[
            f"{hash_col}_through"
        ].bitwiseXOR(forward_hash)
        partial_hashes[f"{hash_col}_after"] = partial_hashes[
            f"{hash_col}_onward"
        ].bitwiseXOR(backward_hash)

    def build_pattern(prefix: str, suffix: str) -> Column:
        return struct(
            *[expr(f"{h}_{prefix} ^ {h}_{suffix}").alias(h) for h in hash_cols]
        )

    base_patterns = [
        build_pattern("before", "after"),
        build_pattern("through", "after"),
    ]
    first_char_patterns = array(build_pattern("before", "onward"), *base_patterns)
    patterns = when(col("place") == 0, first_char_patterns).otherwise(
        array(*base_patterns)
    )
    return chars.withColumns(partial_hashes).select(
        "digest", "leader", inline(patterns)
    )
