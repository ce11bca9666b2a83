"""Helpers for temporarily overriding Spark session configuration in tests."""

from collections.abc import Iterator
from contextlib import contextmanager

from earshot.plans import limits

# Force large-scale query plans on small tables, in a time zone with daylight saving time.
LARGE_SCALE_CONF = {
    limits.BROADCAST_ROWS.setting: 1,
    limits.TRAINING_BLOCK_ROWS.setting: 200,
    limits.TILE_VECTORS.setting: 16,
    limits.OVERLAP_BLOCK_WORK.setting: 600,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 37,
    "spark.sql.session.timeZone": "America/New_York",
}


@contextmanager
def configured(spark, settings: dict) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
