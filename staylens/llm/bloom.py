"""A Bloom filter that lets a scan skip most keys that a later join would discard anyway."""

from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, col, expr, shiftrightunsigned

MAX_SLOT_BITS = 22

_BIT_SHIFTS = (0, 6, 12)


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter.

    A key's high bits select one 64-bit slot, and its low bits select three bits in that slot.
    """

    slots: np.ndarray
    shift: int

    def candidates(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of the keys that may be members. There are no false negatives."""
        slots = self.slots[(keys >> np.uint64(self.shift)).view(np.int64)]
        indices = np.flatnonzero(slots)
        for bit_shift in _BIT_SHIFTS:
            bit = (keys[indices] >> np.uint64(bit_shift)) & np.uint64(63)
            indices = indices[(slots[indices] >> bit) & np.uint64(1) == 1]
        return indices


def broadcast_bloom_filter(df: DataFrame, column: str) -> Broadcast:
    """Build and broadcast a Bloom filter over a column of 64-bit hashes.

    The filter is capped at 32 MB. With very many keys the false positive rate rises, which
    costs time but does not affect results.
    """
    slot_bits = min(max((4 * df.count()).bit_length(), 10), MAX_SLOT_BITS)
    shift = 64 - slot_bits
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright(key, {n}) & 63))" for n in _BIT_SHIFTS
    )
    populated_slots = (
        df.select(col(column).alias("key"))
        .groupBy(shiftrightunsigned("key", shift).alias("slot"))
        .agg(bit_or(expr(mask)).alias("bits"))
        .toArrow()
    )
    slots = np.zeros(1 << slot_bits, np.int64)
    slots[populated_slots["slot"].to_numpy()] = populated_slots["bits"].to_numpy()
    return df.sparkSession.sparkContext.broadcast(
        BloomFilter(slots.view(np.uint64), shift)
    )
