"""A blocked Bloom filter, built and probed with DataFrame operations.

Each key sets one bit in each of the eight words of a single 512-bit block, so a probe touches one
cache line (Putze, Sanders and Singler, 2007). The filter is a DataFrame with one row per block.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.operators.lineage import materialize

BITS_PER_KEY = 12
# Cap the bit array at 64 MB. Exceeding its capacity only increases the false positive rate.
MAX_BLOCKS = 1 << 20
_WORD_COLUMNS = [f"word_{index}" for index in range(8)]


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A Bloom filter of ``size`` blocks that stores only those with at least one bit set."""

    blocks: DataFrame
    size: int

    @classmethod
    def of(cls, keys: DataFrame, max_blocks: int = MAX_BLOCKS) -> "BlockedBloomFilter":
        """Build a filter from single-column ``keys``, combining bits map-side before the shuffle."""
        num_blocks = min(
            math.ceil(keys.count() * BITS_PER_KEY / (64 * len(_WORD_COLUMNS))) or 1,
            max_blocks,
        )
        key = F.col(keys.columns[0])
        words = (F.bit_or(mask).alias(word) for word, mask in _bit_masks(key).items())
        return cls(
            materialize(
                keys.groupBy(_block(key, num_blocks).alias("block")).agg(*words)
            ),
            num_blocks,
        )

    def probe(self, df: DataFrame, key_col: str, output_col: str) -> DataFrame:
        """Add ``output_col``, which is false only if the key is definitely not in the filter."""
        blocks = self.blocks
        joined = df.join(
            F.broadcast(blocks), _block(df[key_col], self.size) == blocks.block, "left"
        )
        bit_checks = (
            blocks[word].bitwiseAND(mask) != 0
            for word, mask in _bit_masks(df[key_col]).items()
        )
        might_contain = F.coalesce(reduce(lambda a, b: a & b, bit_checks), F.lit(False))
        return joined.select(df["*"], might_contain.alias(output_col))


def _block(key: Column, num_blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), num_blocks)


def _bit_masks(key: Column) -> dict[str, Column]:
    """Return the key's bit mask for each word, each derived from six bits of a second hash."""
    second_hash = F.xxhash64(key, F.lit("bits"))
    positions = (
        F.shiftright(second_hash, 6 * index).bitwiseAND(63).cast("int")
        for index in range(len(_WORD_COLUMNS))
    )
    one = F.lit(1).cast("long")
    return {
        word: F.call_function("shiftleft", one, position)
        for word, position in zip(_WORD_COLUMNS, positions)
    }
