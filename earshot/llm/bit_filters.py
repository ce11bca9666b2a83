"""Broadcast a DataFrame of any size as a Bloom filter of bounded size."""

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, lit, pmod


def broadcast_bloom_filter(
    df: DataFrame, slot: Column, bits: Column, max_slots: int
) -> Broadcast:
    """Broadcast an int64 array with each row's ``bits`` set at ``slot`` modulo the array size.

    The filter has one slot per row, up to ``max_slots``. Additional rows raise the false positive
    rate, but there are never false negatives.
    """
    n_slots = min(max(df.count(), 1), max_slots)
    by_slot = df.groupBy(pmod(slot, lit(n_slots)).alias("slot"))
    slot_bits = by_slot.agg(bit_or(bits).alias("bits")).toArrow()
    bloom_filter = np.zeros(n_slots, np.int64)
    bloom_filter[slot_bits["slot"].to_numpy()] = slot_bits["bits"].to_numpy()
    return df.sparkSession.sparkContext.broadcast(bloom_filter)
