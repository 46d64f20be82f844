"""A Bloom filter built by Spark from a column of hashes and probed inside tasks with vectorized operations."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    col,
    explode,
    lit,
    shiftright,
)

_NUM_PROBES = 4
_BITS_PER_KEY = 32
# Every task gets a copy, so the filter is capped at 32 MB. Past the cap, more keys only raise the false positive rate.
_MIN_BITS, _MAX_BITS = 1 << 20, 1 << 28


@dataclass(frozen=True)
class BloomFilter:
    words: np.ndarray

    @classmethod
    def of(cls, hashes_df: DataFrame) -> BloomFilter:
        """Build a filter from a single column of 64-bit hashes, with a false positive rate of about 1 in 5000."""
        key = col(hashes_df.columns[0])
        num_bits = min(
            max(1 << (_BITS_PER_KEY * hashes_df.count()).bit_length(), _MIN_BITS),
            _MAX_BITS,
        )
        low = key.bitwiseAND(0xFFFFFFFF)
        high = shiftright(key, 32)
        bit_indices_df = hashes_df.select(
            explode(
                array(
                    *[
                        (low + probe * high).bitwiseAND(num_bits - 1)
                        for probe in range(_NUM_PROBES)
                    ]
                )
            )
        )
        bit_mask = call_function(
            "shiftleft", lit(1).cast("long"), (col("col") % 64).cast("int")
        )
        table = (
            bit_indices_df.groupBy(shiftright("col", 6).alias("word"))
            .agg(bit_or(bit_mask).alias("bits"))
            .toArrow()
        )
        words = np.zeros(num_bits // 64, np.int64)
        words[table["word"].to_numpy()] = table["bits"].to_numpy()
        return cls(words)

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the ``hashes`` that may be in the filter."""
        hashes, indices = hashes.view(np.int64), np.arange(len(hashes))
        for probe in range(_NUM_PROBES):
            bit_indices = (hashes & 0xFFFFFFFF) + probe * (hashes >> 32) & 64 * len(
                self.words
            ) - 1
            hits = np.flatnonzero(
                self.words[bit_indices >> 6] >> (bit_indices & 63) & 1
            )
            hashes, indices = hashes[hits], indices[hits]
        return indices
