"""Batch top-k maximum inner product search over artist vectors, without scoring every pair.

Queries and artists are partitioned into tiles of bounded size and cogrouped by key; neither side
is broadcast or collected. A catalogue that fits in one tile is searched in a single pass. A larger
one is clustered into cells of similar vectors. Each query first searches its most promising (home)
cell, and is then routed only to cells whose upper bound is at least its current k-th best score.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    least,
    lit,
    row_number,
    sequence,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from earshot.functions.hashing import hash_bucket
from earshot.functions.vectors import norm
from earshot.kernels.arrays import to_matrix
from earshot.kernels.cones import (
    NO_SCORE_THRESHOLD,
    SAMPLE_PER_CELL,
    ConeBounds,
    fit_centroids,
    to_polar,
)
from earshot.kernels.routing import (
    assign_artists,
    cell_axes,
    to_further_cells,
    to_home_cell,
)
from earshot.kernels.tile_search import search_tile
from earshot.plans.blocks import by_block
from earshot.plans.joins import lookup
from earshot.plans.limits import TILE_VECTORS
from earshot.plans.scratch import materialize, materialize_with_metrics
from earshot.schema import require_columns

_MAX_CELLS = 4096
_MAX_LOW_IDS = 1_000
_MIN_TILE_QUERIES = 1_000
_ORDINARY_LENGTH = 20


@dataclass(frozen=True)
class _SearchParams:
    keys: list[str]
    excluded: DataFrame | None
    decimals: int | None
    recall: float


class ArtistIndex:
    """Reusable search index over artist vectors (``artist_id``, ``features``)."""

    def __init__(self, artists: DataFrame, rank: int) -> None:
        require_columns(artists, "artist_id", "features")
        self._rank = rank
        self._tile_size = TILE_VECTORS.of(artists.sparkSession)
        self._cones: ConeBounds | None = None
        self._last_low_id: int | None = None
        artists = artists.select(col("artist_id").cast("long"), "features")
        n_artists = artists.count()
        if n_artists <= self._tile_size:
            self._artists = artists.withColumn("cell", lit(0))
            self._artist_parts = np.array([1])
        else:
            self._cluster(artists, n_artists)

    def search(
        self,
        queries: DataFrame,
        k: Column | int,
        excluded: DataFrame | None = None,
        decimals: int | None = None,
        recall: float = 1.0,
    ) -> DataFrame:
        """Return the top ``k`` artists per query as its keys, ``position``, ``artist_id``, ``score``.

        All columns of ``queries`` except ``features`` form its unique key. ``excluded`` lists the
        (key, ``artist_id``) pairs to omit from the results. Scores are compared exactly, or rounded
        to ``decimals``, and ties are broken by the smaller id. With ``recall`` below 1, each tile
        runs an exact search on a sample of its queries, then prunes as far as that recall allows.
        """
        require_columns(queries, "features")
        keys = [name for name in queries.columns if name != "features"]
        params = _SearchParams(keys, excluded, decimals, recall)
        queries = queries.withColumn("_length", lit(k).cast("int"))
        queries = queries.filter(col("_length") > 0).withColumn(
            "_floor", lit(NO_SCORE_THRESHOLD)
        )
        if self._cones is None:
            queries, load = materialize_with_metrics(
                queries.withColumn("cell", lit(0)), self._load()
            )
            results = self._search_cells(queries, np.array([load]), params)
        else:
            results = self._search_home_then_further(queries, params)
        return results.select(*keys, "position", "artist_id", "score")

    def _cluster(self, artists: DataFrame, n_artists: int) -> None:
        """Assign every artist to a cell, using centroids fitted on a sample of bounded size."""
        n_cells = min(_MAX_CELLS, 2 * n_artists // self._tile_size)
        sample_size = n_cells * SAMPLE_PER_CELL
        sample = artists.filter(hash_bucket(n_artists, "artist_id") < sample_size)
        sample = sample.limit(2 * sample_size).toArrow().sort_by("artist_id")
        sample = to_matrix(sample["features"], self._rank)
        centroids = fit_centroids(sample, n_cells)
        # The head cell gets about half a tile of high-norm vectors, or none if all norms are equal.
        head_norm = 1.001 * np.quantile(
            to_polar(sample)[1], 1 - self._tile_size / n_artists / 2
        )
        low_ids = artists.orderBy("artist_id").limit(min(_MAX_LOW_IDS, self._tile_size))
        self._last_low_id = last_low_id = low_ids.agg(F.max("artist_id")).first()[0]

        assigned = materialize(
            artists.mapInArrow(
                lambda batches: assign_artists(
                    batches, centroids, last_low_id, head_norm
                ),
                _extend_schema(artists, "cell INT, cosine DOUBLE, norm DOUBLE"),
            )
        )
        cell_sizes, *cell_bounds = _aggregate_per_cell(
            assigned,
            len(centroids) + 1,
            F.count("*"),
            F.min("cosine"),
            F.min("norm"),
            F.max("norm"),
        )
        self._artists = assigned.select("artist_id", "features", "cell")
        self._artist_parts = (
            np.ceil(cell_sizes / self._tile_size).astype(int).clip(min=1)
        )
        self._cones = ConeBounds(cell_axes(centroids), *cell_bounds)

    def _search_home_then_further(
        self, queries: DataFrame, params: _SearchParams
    ) -> DataFrame:
        home_queries, loads = self._route(queries, to_home_cell)
        home_results = materialize(
            _merge(self._search_cells(home_queries, loads, params), params)
        )
        rounding_margin = 0.0 if params.decimals is None else 2 * 10.0**-params.decimals
        score_thresholds = home_results.filter(
            col("position") == col("_length")
        ).select(
            *params.keys, (col("score") - rounding_margin).alias("_floor"), "artist_id"
        )
        # A zero vector ties with every artist, so the lowest ids win, and those are in the head cell.
        is_complete = (norm("features", self._rank) == 0) & (
            col("artist_id") <= self._last_low_id
        )
        pending_queries = (
            home_queries.drop("_floor")
            .join(score_thresholds, params.keys, "left")
            .filter(~coalesce(is_complete, lit(False)))
            .drop("artist_id")
            .fillna(NO_SCORE_THRESHOLD, ["_floor"])
        )
        rerouted_queries, loads = self._route(pending_queries, to_further_cells)
        if not loads.any():
            return home_results
        return _merge(
            home_results.unionByName(
                self._search_cells(rerouted_queries, loads, params)
            ),
            params,
        )

    def _route(
        self, queries: DataFrame, route_fn: Callable
    ) -> tuple[DataFrame, np.ndarray]:
        """Return one row per query and target ``cell``, along with the load on each cell."""
        cones = self._cones
        schema = _extend_schema(queries.drop("cell"), "cell INT")
        routed = materialize(
            queries.mapInArrow(lambda batches: route_fn(batches, cones), schema)
        )
        return routed, _aggregate_per_cell(routed, len(cones.axis), self._load())[0]

    def _load(self) -> Column:
        """Return a weighted query count, in which a query with a large k counts as several."""
        n_results = least("_length", lit(self._tile_size))
        return zeroifnull(F.sum(ceil(n_results / _ORDINARY_LENGTH)))

    def _search_cells(
        self, queries: DataFrame, loads: np.ndarray, params: _SearchParams
    ) -> DataFrame:
        """Search each query's ``cell``, using one tile per (artist partition, query partition) pair."""
        load_per_core = (
            loads.sum() // queries.sparkSession.sparkContext.defaultParallelism + 1
        )
        query_parts = np.ceil(
            loads / min(self._tile_size, max(load_per_core, _MIN_TILE_QUERIES))
        )
        n_tiles = query_parts * self._artist_parts
        n_artist_parts, n_query_parts, tile_offset = (
            lit(per_cell.astype(np.int32))[col("cell")]
            for per_cell in (
                self._artist_parts,
                query_parts,
                np.cumsum(n_tiles) - n_tiles,
            )
        )
        tile_id = tile_offset + col("artist_part") * n_query_parts + col("query_part")

        artists = self._artists.withColumn(
            "artist_part", hash_bucket(n_artist_parts, "artist_id")
        )
        queries = queries.withColumn(
            "query_part", hash_bucket(n_query_parts, *params.keys)
        )
        queries = queries.withColumn("artist_part", _explode_range(n_artist_parts))
        queries = _with_exclusions(queries, artists, params)
        artists = artists.withColumn("query_part", _explode_range(n_query_parts))

        passthrough_columns = [*params.keys, "_length"]
        rank = self._rank
        decimals = params.decimals
        recall = params.recall

        def process_tile(tile_queries: pa.Table, tile_artists: pa.Table) -> pa.Table:
            return search_tile(
                tile_queries, tile_artists, passthrough_columns, rank, decimals, recall
            )

        grouped_queries, grouped_artists = (
            by_block(df, max(1, int(n_tiles.sum()))).groupBy("block")
            for df in (
                queries.select(
                    *passthrough_columns,
                    "features",
                    "_floor",
                    "_banned",
                    tile_id.alias("block"),
                ),
                artists.select("artist_id", "features", tile_id).toDF(
                    "id", "vector", "block"
                ),
            )
        )
        schema = _extend_schema(
            queries.select(*passthrough_columns),
            "position INT, artist_id BIGINT, score DOUBLE",
        )
        return grouped_queries.cogroup(grouped_artists).applyInArrow(
            process_tile, schema
        )


def _with_exclusions(
    queries: DataFrame, artists: DataFrame, params: _SearchParams
) -> DataFrame:
    """Add each query's excluded ids, collected per artist partition to bound the array size."""
    if params.excluded is None:
        return queries.withColumn("_banned", lit(None).cast("array<bigint>"))
    join_keys = [*params.keys, "cell", "artist_part"]
    exclusions = (
        lookup(params.excluded.select(*params.keys, "artist_id"), artists, "artist_id")
        .groupBy(*join_keys)
        .agg(collect_set(col("artist_id").cast("long")).alias("_banned"))
    )
    return lookup(queries, exclusions, join_keys, "left")


def _merge(candidates: DataFrame, params: _SearchParams) -> DataFrame:
    score = (
        col("score") if params.decimals is None else F.round("score", params.decimals)
    )
    position = row_number().over(
        Window.partitionBy(*params.keys).orderBy(-score, "artist_id")
    )
    return candidates.withColumn("position", position).filter(
        col("position") <= col("_length")
    )


def _aggregate_per_cell(df: DataFrame, n_cells: int, *aggregates: Column) -> np.ndarray:
    cell_stats = np.zeros((len(aggregates), n_cells))
    for cell, *values in df.groupBy("cell").agg(*aggregates).collect():
        cell_stats[:, cell] = values
    return cell_stats


def _explode_range(count: Column) -> Column:
    return explode(when(count > 0, sequence(lit(0), count - 1)))


def _extend_schema(df: DataFrame, extra_fields_ddl: str) -> StructType:
    return StructType([*df.schema, *StructType.fromDDL(extra_fields_ddl)]).toNullable()
