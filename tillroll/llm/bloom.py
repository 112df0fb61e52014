"""A size-bounded Bloom filter, built with Spark and probed with NumPy."""

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr, shiftright, shiftrightunsigned

_SHIFTS = (0, 18, 36)
_BITS_PER_KEY = 256
_MAX_BITS = 1 << 28


def broadcast_bloom_filter(hashes: DataFrame) -> Broadcast:
    """Build and broadcast a Bloom filter from a column of well-distributed 64-bit hashes.

    The filter is capped at 32 MB, so the false positive rate rises beyond a million keys. There
    are no false negatives.
    """
    n_bits = min(_MAX_BITS, _BITS_PER_KEY << hashes.count().bit_length())
    slots = [
        shiftrightunsigned(hashes.columns[0], n).bitwiseAND(n_bits - 1) for n in _SHIFTS
    ]
    nonzero_words = (
        hashes.select(explode(array(*slots)).alias("slot"))
        .groupBy(shiftright("slot", 6))
        .agg(expr("bit_or(shiftleft(1L, int(slot & 63)))"))
        .toArrow()
    )
    bitset = np.zeros(n_bits // 64, "<i8")
    bitset[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
    return hashes.sparkSession.sparkContext.broadcast(bitset.view(np.uint8))


def might_contain(bitset: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return a mask of the unsigned hashes that may be in the filter."""
    candidates = np.arange(len(hashes))
    for shift in _SHIFTS:
        slots = ((hashes[candidates] >> shift) & (8 * len(bitset) - 1)).view(np.int64)
        candidates = candidates[(bitset[slots >> 3] >> (slots & 7)) & 1 == 1]
    mask = np.zeros(len(hashes), bool)
    mask[candidates] = True
    return mask
