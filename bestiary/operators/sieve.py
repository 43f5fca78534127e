"""Prefilter wide rows with a Bloom filter to reduce shuffle size.

A nested document is many times larger in a shuffle than in its source file. The required rows can usually be
identified from a few columns. Their keys go into a Bloom filter of bounded size, which is applied during the scan.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bestiary.sources.workspace import materialize

# Maximum number of 64-bit words in the filter table. The false positive rate grows with the number of keys.
WORDS = 1 << 20
_BITS_PER_KEY = 3


class KeyPrefilter:
    """Null-safe Bloom filter on the keys in `keys_df`. False positives are possible, so follow with an exact match."""

    def __init__(self, keys_df: DataFrame, keys: Sequence[str]):
        self._hash = F.xxhash64(
            *(F.col(key).cast(keys_df.schema[key].dataType) for key in keys)
        )
        words = keys_df.groupBy(self._word().alias("_word")).agg(
            F.bit_or(self._bits()).alias("_bits")
        )
        self._words = F.broadcast(materialize(words, "sieve"))

    def passed(self, rows: DataFrame) -> DataFrame:
        return rows.join(self._words, self._is_marked(), "left_semi")

    def stopped(self, rows: DataFrame) -> DataFrame:
        """Return the rows rejected by the filter, whose keys are definitely not in the key set."""
        return rows.join(self._words, self._is_marked(), "left_anti")

    def _is_marked(self) -> Column:
        return (self._word() == F.col("_word")) & (
            self._bits().bitwiseAND(F.col("_bits")) == self._bits()
        )

    def _word(self) -> Column:
        return F.pmod(F.shiftright(self._hash, 6 * _BITS_PER_KEY), F.lit(WORDS))

    def _bits(self) -> Column:
        mask = F.lit(0).cast("long")
        one = F.lit(1).cast("long")
        for i in range(_BITS_PER_KEY):
            bit_position = F.shiftright(self._hash, 6 * i).bitwiseAND(63).cast("int")
            mask = mask.bitwiseOR(F.call_function("shiftleft", one, bit_position))
        return mask


def join_and_deduplicate(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate wide rows by `key` and join them to a small `keys_df`, prefiltering to reduce the shuffle."""
    return (
        KeyPrefilter(keys_df, [key])
        .passed(rows)
        .dropDuplicates([key])
        .join(keys_df, key)
    )
