"""Matrix factorization model that scores a user-artist pair by the dot product of their vectors."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    posexplode,
    when,
    zeroifnull,
)

from earshot.functions.vectors import dot
from earshot.kernels.arrays import to_matrix
from earshot.operators.listening import filter_by_users
from earshot.operators.search import ArtistIndex
from earshot.plans.joins import lookup
from earshot.schema import PAIR_COLUMNS, PLAY_COLUMNS, require_columns

USER, ARTIST = "user", "artist"


@dataclass(frozen=True)
class Settings:
    """Training hyperparameters. A play row has confidence 1 + ``alpha`` × its play count."""

    rank: int = 10
    reg_param: float = 1.0
    alpha: float = 40.0
    iterations: int = 20
    seed: int = 42

    def __post_init__(self) -> None:
        if min(self.rank, self.iterations) < 1 or self.reg_param <= 0 or self.alpha < 0:
            raise ValueError(
                f"rank, iterations and reg_param must be positive, alpha ≥ 0: {self}"
            )


@dataclass(frozen=True)
class FactorModel:
    """Factors for ``users`` (user_id, features) and ``artists`` (artist_id, features), unique by id."""

    users: DataFrame
    artists: DataFrame
    rank: int

    @classmethod
    def from_vectors(cls, vectors: DataFrame, rank: int) -> "FactorModel":
        """Build a model from a DataFrame with columns ``side``, ``id`` and ``features``."""
        users, artists = (
            vectors.filter(col("side") == side).select(
                col("id").alias(f"{side}_id"), "features"
            )
            for side in (USER, ARTIST)
        )
        return cls(users, artists, rank)

    def vectors(self) -> DataFrame:
        """Return all factors as one DataFrame with columns ``side``, ``id`` and ``features``."""
        users, artists = (
            factors.select(
                lit(side).alias("side"), col(f"{side}_id").alias("id"), "features"
            )
            for side, factors in ((USER, self.users), (ARTIST, self.artists))
        )
        return users.union(artists)

    def for_users(self, users: DataFrame) -> "FactorModel":
        """Return a copy of the model restricted to the given ``users``."""
        return FactorModel(filter_by_users(self.users, users), self.artists, self.rank)

    def index(self) -> ArtistIndex:
        return ArtistIndex(self.artists, self.rank)

    def attach_vectors(self, pairs: DataFrame, how: str = "left") -> DataFrame:
        """Add ``user_vector`` and ``artist_vector``."""
        require_columns(pairs, *PAIR_COLUMNS)
        for side, factors in ((USER, self.users), (ARTIST, self.artists)):
            vectors = factors.select(
                f"{side}_id", col("features").alias(f"{side}_vector")
            )
            pairs = lookup(pairs, vectors, f"{side}_id", how)
        return pairs

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add ``score``, which is NaN where the user or the artist has no vector."""
        score = coalesce(dot("user_vector", "artist_vector", self.rank), lit(math.nan))
        scored = self.attach_vectors(pairs).withColumn("score", score)
        return scored.drop("user_vector", "artist_vector")

    def loss(self, plays: DataFrame, settings: Settings = Settings()) -> DataFrame:
        """Compute the training loss on ``plays`` and its three terms, returned as a single row.

        The sum of squared scores over all users × artists equals the inner product of the two Gram
        matrices, so only observed pairs are scored. Rows with no user or artist vector are excluded.
        """
        require_columns(plays, *PLAY_COLUMNS)
        all_pairs_term = float(
            (
                compute_gram_matrix(self.users, self.rank)
                * compute_gram_matrix(self.artists, self.rank)
            ).sum()
        )
        score = col("score")
        is_played = col("play_count") > 0
        weight = settings.alpha * F.abs(col("play_count").cast("double"))
        error = when(is_played, (1 + weight) * (1 - score) ** 2 - score**2)
        squared_norms = sum(
            dot(name, name, self.rank) for name in ("user_vector", "artist_vector")
        )
        # Only artist vectors are shuffled with the plays: they repeat far more, so compress better.
        # Use a shuffle hash join for the user vectors, since sorting these wide rows would spill.
        users = self.users.selectExpr("user_id", "features AS user_vector").hint(
            "shuffle_hash"
        )
        artists = self.artists.selectExpr("artist_id", "features AS artist_vector")
        loss_terms = (
            lookup(lookup(plays, artists, "artist_id"), users, "user_id")
            .withColumn("score", dot("user_vector", "artist_vector", self.rank))
            .agg(
                count("*").alias("n_rows"),
                lit(all_pairs_term).alias("all_pairs_term"),
                zeroifnull(F.sum(error.otherwise(weight * score**2))).alias(
                    "plays_term"
                ),
                zeroifnull(
                    F.sum(when(is_played, settings.reg_param * squared_norms))
                ).alias("penalty_term"),
            )
        )
        return loss_terms.withColumn(
            "loss", expr("all_pairs_term + plays_term + penalty_term")
        )


def count_rows_per_id(plays: DataFrame) -> DataFrame:
    """Count the rows for each user and each artist, returning ``side``, ``id`` and ``n_rows``."""
    unpivot_expr = expr(
        f"stack(2, '{USER}', bigint(user_id), '{ARTIST}', bigint(artist_id))"
    )
    ids = plays.select(unpivot_expr.alias("side", "id"))
    return ids.groupBy("side", "id").agg(count("*").alias("n_rows"))


def compute_gram_matrix(vectors: DataFrame, rank: int) -> np.ndarray:
    """Compute Σ y·yᵀ over all ``features``. Only the rank² entries are collected to the driver."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((rank, rank))
        for batch in batches:
            matrix = to_matrix(batch["features"], rank)
            total += matrix.T @ matrix
        yield pa.record_batch({"entry": np.arange(total.size), "value": total.ravel()})

    partial_sums = vectors.select("features").mapInArrow(
        compute_partial_sums, "entry BIGINT, value DOUBLE"
    )
    entries = np.zeros(rank * rank)
    for flat_index, value in partial_sums.groupBy("entry").sum("value").collect():
        entries[flat_index] = value
    return entries.reshape(rank, rank)


def explode_vectors(vectors: DataFrame) -> DataFrame:
    """Explode ``features`` into one row per element, with a 0-based ``dim`` and its ``value``."""
    entries = posexplode(col("features").cast("array<double>")).alias("dim", "value")
    return vectors.select("*", entries).drop("features")
