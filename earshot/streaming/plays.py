"""Streaming jobs that ingest plays and maintain play counts and daily charts."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from earshot.functions.clock import day_of
from earshot.operators.aliases import canonicalize, map_artists
from earshot.operators.catalog import popularity_order
from earshot.operators.listening import sum_plays_by_pair
from earshot.plans.ordering import top_per_group
from earshot.schema import PAIR_COLUMNS
from earshot.sources.dump import PLAYS
from earshot.streaming.job import StreamingJob


class PlayFileIngest(StreamingJob):
    """Parses a stream of raw ``line`` rows, resolves aliases and appends to the ``plays`` table.

    Malformed lines are written unchanged to ``quarantine`` and don't fail the stream.
    """

    def __init__(self, lines: DataFrame, alias_map: DataFrame, folder: str) -> None:
        super().__init__(lines, folder)
        self._alias_map = alias_map
        self.plays, self.quarantine = self.table("plays"), self.table("quarantine")
        self.plays.create("user_id BIGINT, artist_id BIGINT, play_count INT")

    def process(self, batch: DataFrame, version: int) -> None:
        self.quarantine.append(PLAYS.malformed(batch), version)
        self.plays.append(canonicalize(PLAYS.load(batch), self._alias_map), version)

    def result(self) -> DataFrame:
        return self.plays.read()


class PlayCounts(StreamingJob):
    """Aggregates deduplicated play events into ``counts``, seeded from the canonical plays."""

    def __init__(
        self, events: DataFrame, plays: DataFrame, alias_map: DataFrame, folder: str
    ) -> None:
        super().__init__(events.dropDuplicates(["event_id"]), folder)
        self._alias_map = alias_map
        self.counts = self.table("counts")
        self.counts.create(
            sum_plays_by_pair(plays).withColumn("n_events", lit(0).cast("long"))
        )

    def process(self, batch: DataFrame, version: int) -> None:
        increments = canonicalize(batch, self._alias_map).withColumn("n_events", lit(1))
        self.counts.add(increments, PAIR_COLUMNS, version)

    def result(self) -> DataFrame:
        return self.counts.read()


class DailyChart(StreamingJob):
    """Maintains the ``chart`` table with each day's top ``count`` artists by play count.

    Events received more than ``allowed_lateness`` after they were played go to the ``late`` table
    instead. Counts can be negative, so ``totals`` tracks every artist, not just the top ones.
    """

    def __init__(
        self,
        events: DataFrame,
        alias_map: DataFrame,
        folder: str,
        count: int = 5,
        allowed_lateness: timedelta = timedelta(hours=24),
    ) -> None:
        valid_events = events.dropna(subset=["artist_id", "play_count", "played_at"])
        super().__init__(valid_events.dropDuplicates(["event_id"]), folder)
        self._alias_map = alias_map
        self._count = count
        self._lateness = allowed_lateness
        self.totals, self.chart, self.late = map(
            self.table, ("totals", "chart", "late")
        )
        self.totals.create("artist_id BIGINT, play_date DATE, total_plays BIGINT")
        self.chart.create(
            "play_date DATE, position INT, artist_id BIGINT, total_plays BIGINT"
        )

    def process(self, batch: DataFrame, version: int) -> None:
        is_late = col("received_at") > col("played_at") + lit(self._lateness)
        self.late.append(batch.filter(is_late), version)

        key = ["artist_id", "play_date"]
        on_time = batch.filter(~is_late).select(
            "artist_id", day_of("played_at").alias("play_date"), "play_count"
        )
        increments = map_artists(on_time.toDF(*key, "total_plays"), self._alias_map)
        self.totals.add(increments.drop("tagged_id"), key, version)

        totals = self.totals.read(keys=on_time.select("play_date"))
        top_artists = top_per_group(
            totals, ["play_date"], popularity_order(), self._count
        )
        self.chart.upsert(top_artists, ["play_date"], version)

    def result(self) -> DataFrame:
        return self.chart.read()
