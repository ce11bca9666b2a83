"""Deterministic hash functions. Values depend only on row content, so task retries are safe."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    conv,
    lit,
    md5,
    pmod,
    shiftrightunsigned,
    substring,
    xxhash64,
)


def portable_hash(tag: str, seed: int, *columns: Column | str) -> Column:
    """Return the first 32 bits of the MD5 of ``tag:seed:value:...``, portable across SQL engines."""
    digest = md5(concat_ws(":", lit(f"{tag}:{seed}"), *columns))
    return conv(substring(digest, 1, 8), 16, 10).cast("long")


def hash_bucket(n_buckets: Column | int, *columns: Column | str) -> Column:
    """Hash ``columns`` to a uniformly distributed integer in [0, ``n_buckets``)."""
    return pmod(xxhash64(*columns), lit(n_buckets))


def uniform_hash(*columns: Column | str) -> Column:
    """Hash ``columns`` to a uniformly distributed double in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(2**53)
