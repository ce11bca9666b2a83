"""Streaming jobs for model monitoring and online training."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, try_divide

from earshot.functions.clock import day_of
from earshot.functions.vectors import dot, norm
from earshot.operators.aliases import canonicalize, map_artists
from earshot.operators.least_squares import SideSolver, confidence_cells
from earshot.operators.model import ARTIST, USER, FactorModel, Settings
from earshot.plans.scratch import materialize
from earshot.schema import PAIR_COLUMNS
from earshot.streaming.job import StreamingJob


class ModelMonitor(StreamingJob):
    """Tracks the model's scoring coverage and mean score per day in the ``daily`` table.

    A rising share of cold-start users or artists, or a falling mean score, calls for retraining.
    """

    def __init__(
        self, events: DataFrame, alias_map: DataFrame, model: FactorModel, folder: str
    ) -> None:
        super().__init__(
            events.dropna(subset=list(PAIR_COLUMNS)).dropDuplicates(["event_id"]),
            folder,
        )
        self._alias_map, self._model = alias_map, model
        self.daily = self.table("daily")
        self.daily.create(
            "received_date DATE, n_events BIGINT, n_cold_user BIGINT, n_cold_artist BIGINT, "
            "n_scored BIGINT, score_sum DOUBLE"
        )

    def process(self, batch: DataFrame, version: int) -> None:
        score = dot("user_vector", "artist_vector", self._model.rank)
        increments = self._model.attach_vectors(
            map_artists(batch, self._alias_map)
        ).select(
            day_of("received_at").alias("received_date"),
            lit(1).alias("n_events"),
            col("user_vector").isNull().cast("int").alias("n_cold_user"),
            col("artist_vector").isNull().cast("int").alias("n_cold_artist"),
            score.isNotNull().cast("int").alias("n_scored"),
            score.alias("score_sum"),
        )
        self.daily.add(increments, ["received_date"], version)

    def result(self) -> DataFrame:
        mean_score = try_divide("score_sum", "n_scored")
        return self.daily.read().withColumn("mean_score", mean_score).drop("score_sum")


class OnlineTraining(StreamingJob):
    """Incrementally updates a copy of a model, stored in the ``users`` and ``artists`` tables.

    Each batch is added to the confidence matrix built from the canonical ``plays``. Factors are
    then recomputed from all their matrix cells, first for the batch's users and then its artists.
    This is one alternating least squares (ALS) step restricted to those vectors, and it also folds
    in new ids. Zero solutions are discarded, so an id whose plays carry no signal keeps its
    existing vector, if it has one.
    """

    def __init__(
        self,
        events: DataFrame,
        plays: DataFrame,
        alias_map: DataFrame,
        model: FactorModel,
        folder: str,
        settings: Settings | None = None,
    ) -> None:
        super().__init__(events.dropDuplicates(["event_id"]), folder)
        self._alias_map = alias_map
        self._settings = settings or Settings(rank=model.rank)
        self._cells = self.table("cells")
        self._vectors = {USER: self.table("users"), ARTIST: self.table("artists")}
        self._cells.create(confidence_cells(plays))
        for side, factors in ((USER, model.users), (ARTIST, model.artists)):
            self._vectors[side].create(_with_batch_no(factors, side, 0))

    def process(self, batch: DataFrame, version: int) -> None:
        increments = materialize(confidence_cells(canonicalize(batch, self._alias_map)))
        self._cells.add(increments, PAIR_COLUMNS, version)
        self._refresh(
            USER, increments, self._vectors[ARTIST].read(before=version), version
        )
        self._refresh(ARTIST, increments, self._vectors[USER].read(), version)

    def model(self) -> FactorModel:
        """Return the current model."""
        return FactorModel.from_vectors(self.result(), self._settings.rank)

    def result(self) -> DataFrame:
        """Return all vectors, each with the batch number of its last update (0 if none)."""
        users, artists = (
            table.read().selectExpr(
                f"'{side}' AS side", f"{side}_id AS id", "features", "batch_no"
            )
            for side, table in self._vectors.items()
        )
        return users.union(artists)

    def _refresh(
        self, side: str, increments: DataFrame, fixed_factors: DataFrame, version: int
    ) -> None:
        key = f"{side}_id"
        # The normal equations sum over cells, so a pair's increments need no pre-aggregation.
        cells = materialize(self._cells.read(keys=increments.select(key), summed=False))
        factors = SideSolver(cells, side, self._settings).solve(fixed_factors)
        nonzero_factors = factors.filter(norm("features", self._settings.rank) > 0)
        self._vectors[side].upsert(
            _with_batch_no(nonzero_factors, side, version), [key], version
        )


def _with_batch_no(vectors: DataFrame, side: str, version: int) -> DataFrame:
    features = col("features").cast("array<float>")
    return vectors.select(
        f"{side}_id", features, lit(version).cast("long").alias("batch_no")
    )
