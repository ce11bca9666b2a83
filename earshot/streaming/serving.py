"""Streaming jobs that serve recommendations and track which ones are played."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_distinct, explode, lit, when

from earshot.functions.clock import hour_number
from earshot.operators.aliases import map_artists
from earshot.operators.catalog import chart
from earshot.operators.listening import filter_by_users
from earshot.operators.model import FactorModel
from earshot.operators.recommendations import (
    DEFAULT_LENGTH,
    answer_from_chart,
    answer_requests,
)
from earshot.plans.joins import lookup
from earshot.plans.scratch import materialize, materialize_with_metrics
from earshot.schema import PAIR_COLUMNS
from earshot.streaming.job import StreamingJob

_SPAN_JOIN_KEY = [*PAIR_COLUMNS, "hour"]


class RecommendationServer(StreamingJob):
    """Appends recommendations for each deduplicated request to the ``answers`` table.

    Users in the model get their top-scoring artists. Cold-start users fall back to the artists
    with the highest ``totals``. The ``source`` column records which method was used.
    """

    def __init__(
        self, requests: DataFrame, model: FactorModel, totals: DataFrame, folder: str
    ) -> None:
        super().__init__(requests.dropDuplicates(["request_id"]), folder)
        self._model, self._index = model, model.index()
        self._chart, self._chart_size = materialize_with_metrics(
            chart(totals), count("*")
        )
        self.answers = self.table("answers")
        self.answers.create(
            "request_id BIGINT, position INT, artist_id BIGINT, score DOUBLE, source STRING"
        )

    def process(self, batch: DataFrame, version: int) -> None:
        cold_start_requests = lookup(
            batch, self._model.users.select("user_id"), "user_id", "left_anti"
        )
        personalized, fallback = (
            df.select(
                "request_id",
                "position",
                "artist_id",
                "score",
                lit(source).alias("source"),
            )
            for source, df in (
                ("model", answer_requests(batch, self._model, self._index)),
                (
                    "popularity",
                    answer_from_chart(
                        cold_start_requests, self._chart, self._chart_size
                    ),
                ),
            )
        )
        self.answers.append(personalized.union(fallback), version)

    def result(self) -> DataFrame:
        return self.answers.read()


class RecommendationHits(StreamingJob):
    """Maintains ``hits``: the number of recommended artists played within an hour of each request.

    A range join would match a heavy user's requests with all of that user's nearby events. Events
    are instead aggregated to a min and max timestamp per user, recommended artist and hourly
    bucket. A request's window covers the end of one bucket and the start of the next, so two key
    lookups are enough. Min and max are also idempotent, so redelivered events have no effect.
    """

    def __init__(
        self,
        requests: DataFrame,
        events: DataFrame,
        alias_map: DataFrame,
        model: FactorModel,
        folder: str,
    ) -> None:
        request_stream = requests.select("request_id", "user_id", "requested_at")
        play_stream = (
            events.filter(col("play_count") > 0)
            .select(*PAIR_COLUMNS, "played_at")
            .dropna()
        )
        super().__init__(
            request_stream.unionByName(play_stream, allowMissingColumns=True), folder
        )
        self._alias_map = alias_map
        self._model = model
        self._index = model.index()
        self._offers, self._spans, self.hits = map(
            self.table, ("offers", "spans", "hits")
        )
        self._offers.create(
            "request_id BIGINT, user_id BIGINT, requested_at TIMESTAMP_NTZ, "
            "position INT, artist_id BIGINT, hour BIGINT"
        )
        self._spans.create(
            "user_id BIGINT, artist_id BIGINT, hour BIGINT, "
            "first_at TIMESTAMP_NTZ, last_at TIMESTAMP_NTZ"
        )
        self.hits.create(
            "request_id BIGINT, user_id BIGINT, n_hits INT, best_position INT"
        )

    def process(self, batch: DataFrame, version: int) -> None:
        recs = self._index.search(
            filter_by_users(self._model.users, batch), DEFAULT_LENGTH
        )
        recs = materialize(recs.drop("score"))
        requests = (
            batch.select("request_id", "user_id", "requested_at").dropna().distinct()
        )
        self._record_offers(requests, recs, version)
        updated_keys = self._widen_spans(
            batch.select(*PAIR_COLUMNS, "played_at").dropna(), recs, version
        )

        affected_offers = self._offers.read(before=version, keys=updated_keys)
        ids_to_recompute = affected_offers.select("request_id").union(
            requests.select("request_id")
        )
        offers = self._offers.read(keys=ids_to_recompute)
        spans = self._spans.read(keys=offers.select(*_SPAN_JOIN_KEY))
        self.hits.upsert(_count_hits(offers, spans), ["request_id"], version)

    def result(self) -> DataFrame:
        return self.hits.read()

    def _record_offers(
        self, requests: DataFrame, recs: DataFrame, version: int
    ) -> None:
        """Append each new request's recommendations to both hourly buckets its window overlaps."""
        existing_offers = self._offers.read(
            before=version, keys=requests.select("request_id")
        )
        offers = lookup(
            requests.join(existing_offers, "request_id", "left_anti"), recs, "user_id"
        )
        hour = hour_number("requested_at")
        self._offers.append(
            offers.withColumn("hour", explode(array(hour, hour + 1))), version
        )

    def _widen_spans(
        self, events: DataFrame, recs: DataFrame, version: int
    ) -> DataFrame:
        """Merge plays of recommended artists into ``spans`` and return the upserted keys."""
        matched_plays = lookup(
            map_artists(events, self._alias_map), recs, PAIR_COLUMNS, "left_semi"
        )
        play_times = matched_plays.select(
            *PAIR_COLUMNS, hour_number("played_at"), "played_at", "played_at"
        )
        span_aggs = [
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
        ]
        batch_spans = materialize(
            play_times.toDF(*_SPAN_JOIN_KEY, "first_at", "last_at")
            .groupBy(*_SPAN_JOIN_KEY)
            .agg(*span_aggs)
        )
        updated_keys = batch_spans.select(*_SPAN_JOIN_KEY)
        combined = self._spans.read(before=version, keys=updated_keys).unionByName(
            batch_spans
        )
        self._spans.upsert(
            combined.groupBy(*_SPAN_JOIN_KEY).agg(*span_aggs), _SPAN_JOIN_KEY, version
        )
        return updated_keys


def _count_hits(offers: DataFrame, spans: DataFrame) -> DataFrame:
    window_start = col("requested_at")
    is_hit = (col("last_at") >= window_start) & (
        col("first_at") < window_start + timedelta(hours=1)
    )
    hit_position = when(is_hit, col("position"))
    return (
        lookup(offers, spans, _SPAN_JOIN_KEY, "left")
        .groupBy("request_id", "user_id")
        .agg(
            count_distinct(hit_position).cast("int").alias("n_hits"),
            F.min(hit_position).alias("best_position"),
        )
    )
