"""Blocked Bloom filters built and probed using only DataFrame operations."""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescast.llm.staging import stage

# A key sets one bit in each lane of one 64-bit block.
LANES, LANE_BITS = 3, 21
# 128 MB as a table. The false positive rate is about 1% at 32 million keys.
MAX_BLOCKS = 2**23


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter of ``size`` blocks for 64-bit hash keys, stored as its non-empty ``(block, bits)`` rows.

    ``size`` is capped at ``max_blocks`` to bound the broadcast size. More keys only increase the false positive rate.
    """

    blocks: DataFrame
    size: int

    @classmethod
    def of_keys(
        cls, df: DataFrame, key: Column, max_blocks: int = MAX_BLOCKS
    ) -> "BloomFilter":
        """Build a filter containing the ``key`` of every row."""
        size = min(max(df.count(), 1), max_blocks)
        return cls._folded(
            df.select(key.alias("block"), _key_mask(key).alias("bits")), size
        )

    @classmethod
    def of_repeated_keys(
        cls, df: DataFrame, key: Column, max_blocks: int = MAX_BLOCKS
    ) -> "BloomFilter":
        """Build a filter containing every ``key`` that occurs in two or more rows.

        Keys are inserted into a distributed counting Bloom filter with at least one block per row. Only bits with a
        count above one are retained, and only in blocks with enough such bits to match a key.
        """
        num_rows = max(df.count(), 1)
        size = min(num_rows, max_blocks)
        counting_size = size * math.ceil(num_rows / size)
        key_bits = df.select(key.alias("key")).select(
            F.pmod("key", F.lit(counting_size)).alias("block"),
            F.explode(F.array(*_bit_masks(F.col("key")))).alias("bit"),
        )
        repeated_bits = (
            key_bits.groupBy("block", "bit").count().filter(F.col("count") > 1)
        )
        blocks = repeated_bits.groupBy("block").agg(F.bit_or("bit").alias("bits"))
        return cls._folded(blocks.filter(F.bit_count("bits") >= LANES), size)

    @classmethod
    def _folded(cls, blocks: DataFrame, size: int) -> "BloomFilter":
        folded = blocks.groupBy(F.pmod("block", F.lit(size)).alias("block")).agg(
            F.bit_or("bits").alias("bits")
        )
        return cls(stage(folded), size)

    def split(self, df: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches on ``key``, without a shuffle."""
        keyed = df.select(F.struct("*").alias("row"), key.alias("key"))
        probed = keyed.join(
            F.broadcast(self.blocks),
            F.pmod("key", F.lit(self.size)) == F.col("block"),
            "left",
        )
        mask = _key_mask(F.col("key"))
        might_contain = F.col("bits").bitwiseAND(mask).eqNullSafe(mask)
        return probed.filter(might_contain).select("row.*"), probed.filter(
            ~might_contain
        ).select("row.*")


def _bit_masks(key: Column) -> list[Column]:
    positions = (
        F.pmod(F.hash(key, F.lit(lane)), F.lit(LANE_BITS)) + lane * LANE_BITS
        for lane in range(LANES)
    )
    return [
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in positions
    ]


def _key_mask(key: Column) -> Column:
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), _bit_masks(key))
