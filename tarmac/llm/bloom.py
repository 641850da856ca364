"""A blocked Bloom filter as a small table, probed by a broadcast join.

A key's bits lie in one block, so one row of the filter answers for it. The filter has a
fixed greatest size. Beyond it, false positives rise, which an exact join afterwards removes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BITS = 512
PROBES = 4
BITS_PER_KEY = 12
# Blocks that are broadcast at most: 65,536 blocks hold 4 MB of bits.
MOST_BLOCKS = 1 << 16


@dataclass
class KeyFilter:
    """Filter over keys; ``columns`` are the names that a key consists of."""

    rows: DataFrame
    blocks: int
    columns: tuple[str, ...]

    def possible(self, df: DataFrame) -> DataFrame:
        """The rows of ``df`` whose key may be among those of the filter."""
        block, *bits = _places(self.columns, self.blocks)
        hits = " AND ".join(f"getbit(_bits[{b} div 64], {b} % 64) = 1" for b in bits)
        return df.withColumn("_block", F.expr(block)).join(F.broadcast(self.rows), "_block").filter(hits).select(*df.columns)


def _places(columns: tuple[str, ...], blocks: int) -> list[str]:
    """SQL for a key's block, then for its bits inside the block."""
    key = ", ".join(columns)
    return [f"pmod(xxhash64({key}), {blocks})", *(f"CAST(pmod(xxhash64({key}, {i}), {BLOCK_BITS}) AS INT)" for i in range(PROBES))]


def key_filter(keys: DataFrame, *columns: str) -> KeyFilter:
    """Builds the filter from the given columns of ``keys``."""
    blocks = min(MOST_BLOCKS, keys.count() * BITS_PER_KEY // BLOCK_BITS + 1)
    block, *bits = _places(columns, blocks)
    placed = keys.selectExpr(f"{block} AS _block", f"explode(array({', '.join(bits)})) AS bit")
    words = [f"coalesce(bit_or(IF(bit div 64 = {w}, shiftleft(1L, bit % 64), 0L)), 0L)" for w in range(BLOCK_BITS // 64)]
    return KeyFilter(placed.groupBy("_block").agg(F.expr(f"array({', '.join(words)})").alias("_bits")), blocks, columns)
