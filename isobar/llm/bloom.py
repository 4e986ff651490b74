"""Blocked Bloom filters: all bits of a key lie in one 64-bit block, so a test reads one number."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A filter has at most 2**20 blocks (8 MB). Beyond about five million keys more hits are
# false; whoever joins the hits to the keys still gets the same result.
MOST_BLOCKS = 1 << 20
BITS = 4


def build(keys: DataFrame, most_blocks: int = MOST_BLOCKS) -> np.ndarray:
    """Filter of ``keys``, a frame of one column of 64-bit hashes; 12 bits or more a key below the bound.

    Blocks are filled by a Spark aggregate; at most ``most_blocks`` numbers are collected.
    """
    code = F.col(keys.columns[0])
    keys = keys.where(code.isNotNull())
    blocks = min(most_blocks, 1 << max(6, int(keys.count() / 5).bit_length()))
    mask = F.lit(0).cast("long")
    for k in range(BITS):
        spot = F.shiftrightunsigned(code, 40 + 6 * k).bitwiseAND(F.lit(63)).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), spot))
    at = code.bitwiseAND(F.lit(blocks - 1))
    filled = keys.groupBy(at.alias("at")).agg(F.bit_or(mask).alias("bits")).toPandas()
    out = np.zeros(blocks, np.uint64)
    out[filled["at"].to_numpy(np.int64)] = filled["bits"].to_numpy(np.int64).view(np.uint64)
    return out


def hits(blocks: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Whether each 64-bit hash may be a key: never false for one that is."""
    codes = codes.view(np.uint64)
    mask = np.zeros(len(codes), np.uint64)
    for k in range(BITS):
        mask |= np.uint64(1) << ((codes >> np.uint64(40 + 6 * k)) & np.uint64(63))
    return blocks[(codes & np.uint64(len(blocks) - 1)).astype(np.int64)] & mask == mask
