"""Versioned Parquet tables with atomic commits, so readers never see a partial write.

Plain Parquet can't be replaced or updated atomically, so every write goes to a new versioned
subfolder and is committed only once Spark has written its ``_SUCCESS`` marker. Nothing is renamed
or deleted, which makes the layout safe on object stores and keeps earlier reads valid.

Each subfolder name includes the id of its parent write, so only the latest commit marker needs to
be found. Deltas are compacted with others of the same generation, never with the base snapshot:
after n writes, both the rewrites per row and the folders opened per read are O(log n).
"""

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from earshot.plans.joins import make_key_filter, lookup
from earshot.sources.files import Folder

# Number of same-generation deltas that are compacted into one delta of the next generation.
WRITES_PER_MERGE = 8

_WRITE_NAME = re.compile(
    r"(\d{12})-(full|append|upsert|add)(\d+)-([0-9a-f]{32})-on-(\w+)"
)


@dataclass(frozen=True)
class _Write:
    version: int
    kind: str
    generation: int
    id: str
    parent_id: str
    path: str


class PublishedTable:
    """A versioned table stored at ``path``. Supports only one writer at a time.

    Between calls to ``replace``, all writes must use the same mode: ``append``, ``upsert`` or
    ``add``. The key columns must stay the same and must not contain nulls.

    A write with an explicit ``version`` is skipped if the table has already reached that version,
    which makes replaying a micro-batch or a completed step idempotent.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def version(self) -> int | None:
        """Return the latest committed version, or None if nothing has been committed."""
        writes = self._live_writes()
        return writes[0].version if writes else None

    def read(
        self,
        before: int | None = None,
        keys: DataFrame | None = None,
        summed: bool = True,
    ) -> DataFrame:
        """Read the latest snapshot, or the last one preceding version ``before``.

        If ``keys``, a DataFrame of some or all key columns, is given, only matching rows are read.
        The filter runs before deltas are merged, which avoids shuffling the rest of the table.
        If ``summed`` is False, increments from ``add`` are left for the caller to aggregate.
        """
        writes = self._live_writes(before)
        if not writes:
            raise FileNotFoundError(f"no table has been published in {self.path}")
        key_filter = (lambda df: df) if keys is None else make_key_filter(keys)
        if writes[0].kind in ("full", "append"):
            return key_filter(self._rows_of(writes))
        base = key_filter(self._rows_of(writes[-1:]))
        deltas = key_filter(self._rows_of(writes[:-1]))
        key = deltas.schema["_version"].metadata["key"]
        if writes[0].kind == "add":
            combined = base.unionByName(deltas.drop("_version"))
            return (
                _sum_by_key(combined, key).select(*base.columns) if summed else combined
            )
        upserted = (
            _get_latest_records(deltas, key) if len(writes) > 2 else deltas
        ).filter("NOT _is_deleted")
        unchanged = lookup(base, deltas.select(*key).distinct(), key, "left_anti")
        return unchanged.unionByName(upserted.select(*base.columns))

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with ``df``."""
        self._write(df, "full", version)

    def create(self, df_or_schema: DataFrame | str) -> None:
        """Create the table if it doesn't exist, from a DataFrame or empty from a DDL schema."""
        if isinstance(df_or_schema, str):
            df_or_schema = self.spark.createDataFrame([], df_or_schema).limit(0)
        self.replace(df_or_schema, version=0)

    def append(self, df: DataFrame, version: int | None = None) -> None:
        """Append ``df`` to the table."""
        self._write(df, "append", version)

    def add(
        self, increments: DataFrame, key: Sequence[str], version: int | None = None
    ) -> None:
        """Increment the non-key columns for each ``key``, inserting keys that are new.

        The table must already exist, with one row per key. It is not read here: increments are
        summed at read time.
        """
        self._write(increments, "add", version, key)

    def upsert(
        self,
        df: DataFrame,
        key: Sequence[str],
        version: int | None = None,
        deleted: DataFrame | None = None,
    ) -> None:
        """Upsert ``df`` into an existing table and delete the keys in ``deleted``.

        All existing rows for each ``key`` in ``df`` are replaced.
        """
        delta = df.withColumn("_is_deleted", lit(False))
        if deleted is not None:
            tombstones = deleted.select(*key, lit(True).alias("_is_deleted"))
            delta = delta.unionByName(tombstones, allowMissingColumns=True)
        self._write(delta, "upsert", version, key)

    def superseded(self) -> list[str]:
        """List the subfolders used only by older snapshots, for a retention job to delete.

        The previous version is retained because a replayed batch reads from it.
        """
        latest_version = self.version()
        if latest_version is None:
            return []
        retained = {*self._live_writes(), *self._live_writes(before=latest_version)}
        return [
            w.path
            for w in self._all_writes()
            if w.version <= latest_version and w not in retained
        ]

    def _write(
        self, df: DataFrame, kind: str, version: int | None, key: Sequence[str] = ()
    ) -> None:
        writes = self._live_writes()
        next_version = writes[0].version + 1 if writes else 0
        version = next_version if version is None else version
        if version < next_version:
            return
        if key and not writes:
            raise FileNotFoundError(f"no table has been published in {self.path}")
        ancestors = [] if kind == "full" else writes
        if ancestors and ancestors[0].kind not in ("full", kind):
            raise ValueError(
                f"{self.path} is changed by {ancestors[0].kind}, not by {kind}"
            )

        version_col = (
            lit(version).cast("long").alias("_version", metadata={"key": list(key)})
        )
        df = df.select("*", version_col) if key else df
        generation, n_to_compact = 0, WRITES_PER_MERGE - 1
        while (
            sum((w.kind, w.generation) == (kind, generation) for w in ancestors)
            >= n_to_compact
        ):
            df = df.unionByName(self._rows_of(ancestors[:n_to_compact]))
            ancestors, generation = ancestors[n_to_compact:], generation + 1
        if kind == "add":
            df = _sum_by_key(df.drop("_version"), key).select("*", version_col)
        elif generation:
            df = (_get_latest_records(df, key) if key else df).hint("rebalance")

        parent_id = ancestors[0].id if ancestors else "nothing"
        name = f"{version:012d}-{kind}{generation}-{uuid.uuid4().hex}-on-{parent_id}"
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(f"{self.path}/{name}")

    def _rows_of(self, writes: list[_Write]) -> DataFrame:
        return self.spark.read.parquet(*[write.path for write in writes])

    def _all_writes(self) -> list[_Write]:
        matches = filter(
            None, map(_WRITE_NAME.fullmatch, Folder(self.spark, self.path).names())
        )
        return [
            _Write(int(m[1]), m[2], int(m[3]), m[4], m[5], f"{self.path}/{m[0]}")
            for m in matches
        ]

    def _live_writes(self, before: int | None = None) -> list[_Write]:
        """Return the latest committed write and its ancestors, newest first."""
        writes_by_id = {
            w.id: w for w in self._all_writes() if before is None or w.version < before
        }
        for write in reversed(writes_by_id.values()):
            if Folder(self.spark, write.path).has("_SUCCESS"):
                lineage = [write]
                while lineage[-1].parent_id != "nothing":
                    lineage.append(writes_by_id[lineage[-1].parent_id])
                return lineage
        return []


def _get_latest_records(deltas: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return all rows of the latest version of each key."""
    latest_versions = deltas.groupBy(*key).agg(F.max("_version").alias("_version"))
    return lookup(deltas, latest_versions, [*key, "_version"], "left_semi")


def _sum_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in df.columns if name not in key]
    return df.groupBy(*key).agg(*sums)
