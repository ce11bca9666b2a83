"""Incrementally maintain the alias map and artist totals from a stream of alias updates."""

from pyspark.sql import DataFrame

from earshot.operators.aliases import (
    diff_alias_maps,
    get_latest_targets,
    resolve_one_hop,
    totals_by_tagged_id,
)
from earshot.plans.joins import lookup
from earshot.plans.scratch import materialize
from earshot.streaming.job import StreamingJob


class AliasPopularity(StreamingJob):
    """Maintains the ``alias_map`` and ``totals`` tables for a static set of raw ``plays``.

    Conflicting updates are resolved by ``seq``, not arrival order. Plays are aggregated once into
    totals per tagged id. Each batch then recomputes only the mappings it can affect, subtracting
    those ids' totals from the old canonical artist and adding them to the new one.
    """

    def __init__(self, alias_updates: DataFrame, plays: DataFrame, folder: str) -> None:
        super().__init__(alias_updates, folder)
        self._tags, self._targets = self.table("tags"), self.table("targets")
        self.alias_map, self.totals = self.table("alias_map"), self.table("totals")
        self._tags.create(
            totals_by_tagged_id(plays).selectExpr(
                "artist_id", "total_plays", "1L AS n_tags"
            )
        )
        self._targets.create("bad_id BIGINT, good_id BIGINT, seq BIGINT")
        self.alias_map.create("bad_id BIGINT, canonical_id BIGINT")
        self.totals.create(self._tags.read())

    def process(self, batch: DataFrame, version: int) -> None:
        new_mappings = materialize(self._remap(batch, version))
        old_mappings = self.alias_map.read(
            before=version, keys=new_mappings.select("bad_id")
        )
        self.alias_map.upsert(new_mappings, ["bad_id"], version)

        mapping_changes = diff_alias_maps(old_mappings, new_mappings).join(
            self._tags.read(), "artist_id"
        )
        deltas = mapping_changes.selectExpr(
            "stack(2, old_id, -total_plays, -n_tags, new_id, total_plays, n_tags)"
        ).toDF("artist_id", "total_plays", "n_tags")
        deltas = materialize(deltas)
        old_totals = self.totals.read(before=version, keys=deltas.select("artist_id"))
        totals = (
            old_totals.unionByName(deltas)
            .groupBy("artist_id")
            .sum("total_plays", "n_tags")
        )
        totals = materialize(totals.toDF(*deltas.columns))
        self.totals.upsert(
            totals.filter("n_tags > 0"),
            ["artist_id"],
            version,
            deleted=totals.filter("n_tags = 0"),
        )

    def result(self) -> DataFrame:
        return self.totals.read()

    def _remap(self, batch: DataFrame, version: int) -> DataFrame:
        """Upsert the batch's alias targets and return new mappings for the affected ids.

        These are the ids in the batch and any ids that point to them.
        """
        existing = self._targets.read(before=version, keys=batch.select("bad_id"))
        latest = materialize(
            get_latest_targets(existing.unionByName(batch.select(*existing.columns)))
        )
        self._targets.upsert(latest, ["bad_id"], version)
        targets = self._targets.read()
        dependents = lookup(
            targets, latest.selectExpr("bad_id AS good_id"), "good_id", "left_semi"
        )
        return resolve_one_hop(latest.unionByName(dependents).distinct(), targets)
