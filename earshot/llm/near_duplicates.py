"""Near-duplicate clustering using an inverted-index join on MinHash signature coordinates.

1. Texts with identical shingle sets are deduplicated, and each remaining text is indexed under its
   signature's (coordinate, value) pairs. Similar texts share at least T of their 128 posting lists.
2. Prefix filter (Chaudhuri et al., ICDE 2006): with lists ordered by length, two similar texts
   share a list that is not among the T - 1 longest of either. Only those prefix lists are merged;
   the long ones, dominated by boilerplate, are skipped and only probed for candidate pairs (Li, Lu
   and Lu, ICDE 2008). Most texts have an empty prefix and need no further work.
3. Lists are merged in tiles of bounded size, which verify candidate pairs on their full shingle
   sets and emit a spanning forest instead of all pairs.
4. First-pass tiles are overlapping blocks of neighbouring texts, which connect a very large cluster
   in linear work. Second-pass tiles cover every pair in a list that still spans two components.

Nothing is capped. False negatives come only from MinHash sampling error; see ``SimilarityConfig``.
"""

from dataclasses import dataclass
from itertools import accumulate
from math import comb

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    desc_nulls_last,
    explode,
    expr,
    greatest,
    least,
    row_number,
    size,
    sort_array,
    struct,
)

from earshot.llm.documents import map_text_batches, temp_column_name
from earshot.llm.kernels.minhash import N_COORDINATES, find_tile_edges, sketch
from earshot.plans.blocks import repartition_for_fanout
from earshot.plans.components import contract_to_stars
from earshot.plans.joins import broadcast_if_small, lookup
from earshot.plans.limits import ConfigurableLimit
from earshot.plans.ordering import running_sums
from earshot.plans.scratch import materialize, materialize_with_metrics, working_data

# Number of shingles and signature entries per block of texts. A tile consists of two blocks.
BLOCK_SHINGLES = ConfigurableLimit("spark.earshot.duplicateBlockShingles", 200_000)

_SKETCH = "n_shingles BIGINT, digest BINARY, signature ARRAY<BIGINT>"
_FULL_SET = "n_shingles BIGINT, shingles ARRAY<BIGINT>, signature ARRAY<BIGINT>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Match texts whose ``shingle_words``-word shingle sets reach ``percent`` Jaccard overlap."""

    shingle_words: int = 5
    percent: int = 80
    # False-negative rate for a pair exactly at the threshold; it is far lower for closer pairs.
    miss_probability: float = 1e-6

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or self.min_matches < 1
        ):
            raise ValueError(f"{N_COORDINATES} coordinates can't search for {self}")

    @property
    def min_matches(self) -> int:
        """The highest signature collision threshold that stays within ``miss_probability``."""
        p, n = self.percent / 100, N_COORDINATES
        binomial_cdf = accumulate(
            comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)
        )
        return sum(probability <= self.miss_probability for probability in binomial_cdf)


def find_duplicate_clusters(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Words are split on ASCII whitespace, with ASCII letters lowercased. A text shorter than a
    shingle forms a single shingle; a null text or one without words matches nothing.
    ``component_id`` is the smallest id in the connected component, and that document is ``kept``.
    Rows that share an id count as one document with the edges of all its texts. A row with a null
    id has no edges or component, and is kept.
    """
    with working_data(docs.sparkSession) as persist_result:
        sketches = materialize(
            _compute_sketches(docs.select("doc_id", "text"), similarity, _SKETCH)
        )
        valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
        canonical_ids = valid_sketches.groupBy("digest").agg(
            F.min("doc_id").alias("low")
        )
        exact_edges = lookup(
            valid_sketches.selectExpr("doc_id AS high", "digest"),
            canonical_ids,
            "digest",
        )
        exact_edges = materialize(exact_edges.filter("high != low").drop("digest"))
        star_edges = _link_similar_docs(
            docs,
            _compute_prefixes(_drop_exact_duplicates(valid_sketches), similarity),
            exact_edges,
            similarity,
        )
        clusters = _with_component(sketches.select("doc_id", "n_shingles"), star_edges)
        return persist_result(
            clusters.selectExpr(
                "doc_id",
                "n_shingles",
                "component AS component_id",
                "doc_id <=> component AS kept",
            )
        )


def deduplicate(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows kept by ``find_duplicate_clusters``, unchanged, one per non-null id."""
    duplicate_ids = (
        find_duplicate_clusters(docs, similarity)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id", "kept")
        .count()
        .filter("NOT kept OR count > 1")
    )
    duplicate_ids, n_repeated_ids = materialize_with_metrics(
        duplicate_ids, count_if("kept")
    )
    unique_docs = lookup(
        docs, broadcast_if_small(duplicate_ids.select("doc_id")), "doc_id", "left_anti"
    )
    if not n_repeated_ids:
        return unique_docs
    rank_col = temp_column_name()
    repeated_docs = lookup(
        docs, duplicate_ids.filter("kept").select("doc_id"), "doc_id", "left_semi"
    )
    window = Window.partitionBy("doc_id").orderBy(desc_nulls_last("text"))
    first_per_id = repeated_docs.withColumn(rank_col, row_number().over(window)).filter(
        col(rank_col) == 1
    )
    return unique_docs.union(first_per_id.drop(rank_col))


def _compute_sketches(
    docs: DataFrame, similarity: SimilarityConfig, schema: str
) -> DataFrame:
    shingle_words = similarity.shingle_words
    sketch_col = map_text_batches(lambda texts: sketch(texts, shingle_words), schema)
    sketched = docs.withColumns(
        {"doc_id": col("doc_id").cast("long"), "found": sketch_col}
    )
    return sketched.select("*", "found.*").drop("text", "found")


def _drop_exact_duplicates(sketches: DataFrame) -> DataFrame:
    return sketches.groupBy("digest", "signature").agg(F.min("doc_id").alias("doc_id"))


def _compute_prefixes(sketches: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each candidate text's ``prefix`` posting lists and their smallest id (``hub``)."""
    postings = sketches.select("doc_id", explode("signature").alias("posting"))
    list_stats = postings.groupBy("posting").agg(
        count("*").alias("length"), F.min("doc_id").alias("leader")
    )
    candidates = (
        lookup(postings, list_stats.filter("length > 1"), "posting")
        .groupBy("doc_id")
        .agg(
            sort_array(collect_list(struct("length", "posting", "leader"))).alias(
                "lists"
            )
        )
        .filter(size("lists") >= similarity.min_matches)
    )
    prefix = F.slice("lists", 1, size("lists") - similarity.min_matches + 1)
    return materialize(
        candidates.select(
            "doc_id",
            prefix["posting"].alias("prefix"),
            array_min(prefix["leader"]).alias("hub"),
        )
    )


def _link_similar_docs(
    docs: DataFrame,
    prefixes: DataFrame,
    exact_edges: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return star-graph edges connecting exact duplicates and all similar texts with a prefix."""
    candidate_ids = broadcast_if_small(prefixes.select("doc_id"))
    texts = lookup(
        docs.select("doc_id", "text"), candidate_ids, "doc_id", "left_semi"
    ).distinct()
    members = materialize(
        _compute_sketches(texts, similarity, _FULL_SET).join(prefixes, "doc_id")
    )

    blocks = _assign_blocks(members, ["hub"])
    tile_assignments = blocks.selectExpr(
        "doc_id", "explode(array_distinct(array(block, border))) AS one"
    )
    singletons = members.withColumn("component", col("doc_id"))
    edges = _compare(
        tile_assignments.withColumn("other", col("one")), singletons, similarity
    )
    star_edges = contract_to_stars(exact_edges.union(edges), "high", "low")

    members = _with_component(members, star_edges)
    tile_assignments = _assign_candidate_tiles(
        members.join(blocks.selectExpr("doc_id", "block AS met_in"), "doc_id")
    )
    edges, n_edges = materialize_with_metrics(
        _compare(tile_assignments, members, similarity), count("*")
    )
    return (
        contract_to_stars(star_edges.union(edges), "high", "low")
        if n_edges
        else star_edges
    )


def _assign_blocks(members: DataFrame, sort_cols: list[str]) -> DataFrame:
    """Partition the texts into numbered blocks of bounded size, ordered by ``sort_cols``.

    ``border`` is the previous block for the first texts of a block, and their own for the rest.
    """
    limit = BLOCK_SHINGLES.of(members.sparkSession)
    weights = members.groupBy(*sort_cols, "doc_id").agg(
        F.sum(col("n_shingles") + N_COORDINATES).alias("weight")
    )
    offsets = running_sums(weights, [], [*sort_cols, "doc_id"], {"end": col("weight")})
    border_expr = f"(end - greatest(weight, {limit // 16})) DIV {limit} AS border"
    return materialize(
        offsets.selectExpr("doc_id", "hub", f"end DIV {limit} AS block", border_expr)
    )


def _assign_candidate_tiles(members: DataFrame) -> DataFrame:
    """Assign tiles so that any two texts in one posting list but different components share one.

    Texts with the same block and hub share most of their lists, so they are assigned as a group
    (``party``) rather than once per list.
    """
    postings = members.select(
        "doc_id", "component", "met_in", explode("prefix").alias("posting")
    )
    unresolved_lists = (
        postings.groupBy("posting")
        .agg(
            expr(
                "min(component) < max(component) AND min(met_in) < max(met_in) AS is_open"
            )
        )
        .filter("is_open")
    )
    postings = materialize(lookup(postings, unresolved_lists, "posting", "left_semi"))
    candidates = members.join(postings.select("doc_id"), "doc_id", "left_semi")
    blocks = _assign_blocks(candidates, ["hub", "component"]).withColumn(
        "party", struct("block", "hub")
    )
    list_segments = materialize(
        postings.join(blocks, "doc_id")
        .groupBy("posting", "block")
        .agg(
            collect_set("party").alias("parties"),
            expr("IF(min(component) = max(component), min(component), NULL)").alias(
                "only"
            ),
        )
    )

    # Segments that contain only their list's largest component need no comparison with each other.
    segment_counts = (
        list_segments.dropna(subset="only").groupBy("posting", "only").count()
    )
    largest_components = segment_counts.groupBy("posting").agg(
        F.max(struct("count", "only"))["only"].alias("only")
    )
    probe_segments = list_segments.join(
        largest_components, ["posting", "only"], "left_anti"
    )
    probe_segments = probe_segments.selectExpr(
        "posting", "block AS visitor", "parties AS guests", "only AS theirs"
    )
    segment_pairs = lookup(list_segments, probe_segments, "posting").filter(
        "coalesce(only != theirs, true)"
    )
    tile_groups = segment_pairs.select(
        least("block", "visitor").alias("one"),
        greatest("block", "visitor").alias("other"),
        explode(concat("parties", "guests")).alias("party"),
    )
    return lookup(tile_groups.distinct(), blocks, "party").select(
        "one", "other", "doc_id"
    )


def _compare(
    seats: DataFrame, members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    min_matches = similarity.min_matches
    percent = similarity.percent
    tile_members = lookup(seats, members.drop("hub", "n_shingles"), "doc_id")
    tiles = repartition_for_fanout(tile_members, "one", "other").groupBy("one", "other")
    return tiles.applyInArrow(
        lambda tile: find_tile_edges(tile, min_matches, percent),
        "high BIGINT, low BIGINT",
    )


def _with_component(df: DataFrame, star_edges: DataFrame) -> DataFrame:
    joined = lookup(
        df, star_edges.selectExpr("high AS doc_id", "low"), "doc_id", "left"
    )
    return joined.withColumn("component", coalesce("low", "doc_id")).drop("low")
