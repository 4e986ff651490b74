"""Join helpers for dimension lookups and small per-key tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isobar.session import materialize

# Largest dimension (in rows) that is shipped to every task. Station
# dimensions hold one row per station or spelling, far below this.
BROADCAST_ROW_LIMIT = 2_000_000


def bounded_broadcast(small: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``small`` for broadcast only after checking its size.

    The row count is measured on the actual data (a cheap job on a dimension
    table). Above the limit the frame is returned unmarked, and the join
    falls back to a shuffle join that adaptive execution can still convert.
    """
    n = small.limit(limit + 1).count()
    return F.broadcast(small) if n <= limit else small


def small_table(df: DataFrame) -> DataFrame:
    """Write a small derived table (one row per station, file, ...) once.

    The table is computed into the shared checkpoint folder, so its size
    check and every later join read the stored rows instead of re-running
    the aggregate over the full data.
    """
    return materialize(df)


def join_small(big: DataFrame, small: DataFrame, on: Sequence[str] | str, how: str = "inner") -> DataFrame:
    """Join full rows to a small per-key table without shuffling the rows by that key.

    A shuffle join on a station or file key sends each key's rows to one
    task, and one key can hold a large share of all rows. The small side is
    stored once and broadcast after the row check; above the limit the join
    stays a shuffle join, where adaptive execution splits skewed partitions.
    """
    return big.join(bounded_broadcast(small_table(small)), on, how)
