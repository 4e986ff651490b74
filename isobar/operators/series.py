"""Ordered-series building blocks that never put a whole station in one task.

A station's readings form a series ordered by ``epoch``. A window
partitioned by station alone would send one station's entire record to a
single task, and a station can hold a large share of all rows. These
helpers instead partition by (station, block):

* time blocks of one day: after deduplication on (station, epoch) a
  station-day holds at most 86,400 rows whatever the data volume;
* position blocks of ``POSITION_BLOCK`` rows, for row-based lags.

Work that crosses a block edge goes through a small per-block summary
table (one row per station-block, bounded by the length of the record)
or through halo rows copied into the neighbouring block.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isobar.operators.joins import small_table

DAY = 86_400
POSITION_BLOCK = 8_192
KEYS = ("station_id",)
# Rows that a task sorts at once; with the columns of a fill they take a few hundred megabytes.
ROWS_PER_TASK = 500_000


def tasks_for(stored: DataFrame) -> int | None:
    """How many tasks the rows of a stored table should be dealt over, or None where Spark's own choice is fine.

    Adaptive execution joins partitions by their compressed size. Readings compress so well that
    a task would get millions of them. The rows are counted, which is cheap for stored files only.
    """
    spark = stored.sparkSession
    tasks = math.ceil(stored.count() / ROWS_PER_TASK)
    if tasks <= spark.sparkContext.defaultParallelism:
        return None
    # A join would replace a partitioning that has fewer parts than this setting.
    return max(tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))


def dealt(df: DataFrame, tasks: int | None, *cols: str) -> DataFrame:
    """``df`` dealt by ``cols`` over ``tasks`` tasks; unchanged for None."""
    return df if tasks is None else df.repartition(tasks, *cols)


def time_block(epoch="epoch", seconds: int = DAY) -> Column:
    return F.floor(F.col(epoch) / F.lit(seconds)).cast("long")


def with_positions(
    df: DataFrame, keys: Sequence[str] = KEYS, order: str = "epoch", block_seconds: int = DAY, tasks: int | None = None,
    keep_block: bool = False,
) -> DataFrame:
    """Add ``position`` (1-based, by ``order``) and ``n`` (series length).

    ``order`` must be unique within ``keys``. Counts per (keys, day block)
    are summed over earlier blocks in the small block table; each row then
    adds its rank inside its block. ``tasks`` comes from ``tasks_for``.
    With ``keep_block`` the block stays as ``_blk``, so that ``fill_linear`` can go on
    with the rows where they lie.
    """
    keys = list(keys)
    b = dealt(df.withColumn("_blk", time_block(order, block_seconds)), tasks, *keys, "_blk")
    counts = b.groupBy(*keys, "_blk").agg(F.count("*").alias("_cnt"))
    before = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *keys,
        "_blk",
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"),
        F.sum("_cnt").over(Window.partitionBy(*keys)).alias("n"),
    )
    inside = Window.partitionBy(*keys, "_blk").orderBy(order)
    # Ranked before the join, which can use the order of the rows.
    placed = (
        b.withColumn("_rank", F.row_number().over(inside))
        .join(offsets, [*keys, "_blk"])
        .withColumn("position", (F.col("_off") + F.col("_rank")).cast("long"))
        .drop("_off", "_rank")
    )
    return placed if keep_block else placed.drop("_blk")


def halo_blocks(
    df: DataFrame, pos: str = "position", before: int = 0, after: int = 0, block: int = POSITION_BLOCK
) -> DataFrame:
    """Copy rows near a position-block edge into the neighbouring block.

    Adds ``_pb`` (the block a copy belongs to) and ``_own`` (true for the
    original row). A window partitioned by (keys, ``_pb``) and ordered by
    position then sees ``before`` rows ahead of and ``after`` rows behind
    every own row. Only ``(before + after) / block`` of the rows are copied. A block
    grows to the widest halo, so any distance works.
    """
    block = max(block, before, after)
    p0 = F.col(pos) - 1
    pb = F.floor(p0 / F.lit(block)).cast("long")
    off = p0 - pb * F.lit(block)
    targets = F.array(pb)
    if before:
        targets = F.when(off >= F.lit(block - before), F.array_append(targets, pb + 1)).otherwise(targets)
    if after:
        targets = F.when(off < F.lit(after), F.array_append(targets, pb - 1)).otherwise(targets)
    return df.withColumn("_pbs", targets).withColumn("_pb", F.explode("_pbs")).withColumn(
        "_own", F.col("_pb") == pb
    ).drop("_pbs")


def with_row_offsets(
    df: DataFrame,
    columns: dict[str, tuple[str, int]],
    keys: Sequence[str] = KEYS,
    pos: str = "position",
    block: int = POSITION_BLOCK,
) -> DataFrame:
    """Add columns holding another column ``k`` rows earlier (k > 0) or later (k < 0).

    ``columns`` maps a new name to (source column, k). Rows without such a
    neighbour get null.
    """
    ks = [k for _, k in columns.values()]
    before = max([k for k in ks if k > 0], default=0)
    after = max([-k for k in ks if k < 0], default=0)
    h = halo_blocks(df, pos, before, after, block)
    w = Window.partitionBy(*keys, "_pb").orderBy(pos)
    exprs = {
        name: (F.lag(src, k).over(w) if k > 0 else F.lead(src, -k).over(w)) for name, (src, k) in columns.items()
    }
    return h.withColumns(exprs).where("_own").drop("_pb", "_own")


def prefix_sums(
    df: DataFrame,
    cols: Sequence[str],
    keys: Sequence[str] = KEYS,
    pos: str = "position",
    block: int = POSITION_BLOCK,
    totals: bool = False,
) -> DataFrame:
    """Running sums of ``cols`` by position, computed per position block plus carried block totals.

    With ``totals``, each row also gets ``tot_<col>``, the whole series' sum,
    taken from the same small block table.
    """
    keys = list(keys)
    b = df.withColumn("_pb", F.floor((F.col(pos) - 1) / F.lit(block)).cast("long"))
    blocks = b.groupBy(*keys, "_pb").agg(*[F.sum(c).alias(f"_t_{c}") for c in cols])
    before = Window.partitionBy(*keys).orderBy("_pb").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    extra = [F.sum(f"_t_{c}").over(whole).alias(f"tot_{c}") for c in cols] if totals else []
    carry = blocks.select(
        *keys, "_pb", *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0.0)).alias(f"_c_{c}") for c in cols], *extra
    )
    run = Window.partitionBy(*keys, "_pb").orderBy(pos).rowsBetween(Window.unboundedPreceding, 0)
    j = b.join(carry, [*keys, "_pb"])
    return j.withColumns({f"cum_{c}": F.col(f"_c_{c}") + F.sum(c).over(run) for c in cols}).drop(
        "_pb", *[f"_c_{c}" for c in cols]
    )


def fill_linear(
    df: DataFrame,
    cols: Sequence[str],
    keys: Sequence[str] = KEYS,
    axis: str = "position",
    order: str = "epoch",
    block_seconds: int = DAY,
    tasks: int | None = None,
) -> DataFrame:
    """Fill nulls of ``cols`` linearly between the nearest known rows.

    With known values vL at aL and vR at aR (``axis`` is the row position
    for interpolation by row, or the epoch for interpolation in time), a
    row at a gets vL + (vR - vL)(a - aL)/(aR - aL). After the last known
    value it repeats; before the first it stays null. NaN counts as null.

    Nearest known rows are found inside each (keys, day) block with running
    ``last(ignorenulls)`` windows (both directions scan forward, which is
    linear), and across blocks through the per-block first/last known
    values carried along the small block table. ``tasks`` comes from ``tasks_for``.
    Rows that ``with_positions`` left with their block are not dealt again.
    """
    keys = list(keys)
    b = df if "_blk" in df.columns else dealt(df.withColumn("_blk", time_block(order, block_seconds)), tasks, *keys, "_blk")
    b = b.withColumns({c: F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(F.col(c)) for c in cols})

    def known(c):
        return F.when(F.col(c).isNotNull(), F.struct(F.col(axis).alias("a"), F.col(c).alias("v")))

    def edge(pick, c):
        # Picked one by one, since Spark sorts all rows for an aggregate that holds structs.
        at = F.when(F.col(c).isNotNull(), F.col(order))
        a, v = pick(axis, at), pick(c, at)
        return F.when(v.isNotNull(), F.struct(a.alias("a"), v.alias("v")))

    summary = b.groupBy(*keys, "_blk").agg(
        *[edge(F.max_by, c).alias(f"_last_{c}") for c in cols],
        *[edge(F.min_by, c).alias(f"_first_{c}") for c in cols],
    )
    up = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    down = Window.partitionBy(*keys).orderBy(F.desc("_blk")).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        *keys,
        "_blk",
        *[F.last(f"_last_{c}", ignorenulls=True).over(up).alias(f"_in_{c}") for c in cols],
        *[F.last(f"_first_{c}", ignorenulls=True).over(down).alias(f"_out_{c}") for c in cols],
    )
    fwd = Window.partitionBy(*keys, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    bwd = Window.partitionBy(*keys, "_blk").orderBy(F.desc(order)).rowsBetween(Window.unboundedPreceding, 0)
    inside = {f"_L_{c}": F.last(known(c), ignorenulls=True).over(fwd) for c in cols}
    inside |= {f"_R_{c}": F.last(known(c), ignorenulls=True).over(bwd) for c in cols}
    j = b.withColumns(inside).join(carry, [*keys, "_blk"], "left")
    j = j.withColumns(
        {f"_L_{c}": F.coalesce(f"_L_{c}", f"_in_{c}") for c in cols} | {f"_R_{c}": F.coalesce(f"_R_{c}", f"_out_{c}") for c in cols}
    )
    out = {}
    for c in cols:
        L, R = F.col(f"_L_{c}"), F.col(f"_R_{c}")
        span = (R["a"] - L["a"]).cast("double")
        interp = L["v"] + (R["v"] - L["v"]) * (F.col(axis) - L["a"]).cast("double") / span
        out[c] = (
            F.when(F.col(c).isNotNull(), F.col(c))
            .when(L.isNull(), F.lit(None).cast("double"))
            .when(R.isNull(), L["v"])
            .otherwise(interp)
        )
    drop = ["_blk", *[f"_in_{c}" for c in cols], *[f"_out_{c}" for c in cols]]
    drop += [f"_L_{c}" for c in cols] + [f"_R_{c}" for c in cols]
    return j.withColumns(out).drop(*drop)


def block_extents(df: DataFrame, keys: Sequence[str] = KEYS, order: str = "epoch", block_seconds: int = DAY) -> DataFrame:
    """First and last ``order`` value of every non-empty (keys, day) block."""
    return df.groupBy(*keys, time_block(order, block_seconds).alias("_blk")).agg(
        F.min(order).alias("_lo"), F.max(order).alias("_hi")
    )


def find_gaps(
    df: DataFrame, min_gap: int = DAY, keys: Sequence[str] = KEYS, order: str = "epoch", extents: DataFrame | None = None
) -> DataFrame:
    """Consecutive readings more than ``min_gap`` seconds apart.

    Gaps that cross a day edge are found on the block table alone (the
    previous block's last reading against this block's first). Gaps inside
    a block need a window only when ``min_gap`` is shorter than a day.
    ``extents`` is the block table, where the caller has it already.
    """
    keys = list(keys)
    ext = block_extents(df, keys, order) if extents is None else extents
    prev = F.lag("_hi").over(Window.partitionBy(*keys).orderBy("_blk"))
    across = ext.select(*keys, prev.alias("gap_start"), F.col("_lo").alias("gap_end"))
    gaps = across.where(F.col("gap_start").isNotNull())
    if min_gap < DAY:
        w = Window.partitionBy(*keys, time_block(order)).orderBy(order)
        inside = df.select(*keys, F.lag(order).over(w).alias("gap_start"), F.col(order).alias("gap_end"))
        gaps = gaps.unionByName(inside.where(F.col("gap_start").isNotNull()))
    gaps = gaps.withColumn("length_s", F.col("gap_end") - F.col("gap_start"))
    return gaps.where(F.col("length_s") > F.lit(min_gap))


def series_starts(df: DataFrame, keys: Sequence[str] = KEYS, order: str = "epoch") -> DataFrame:
    return df.groupBy(*keys).agg(F.min(order).alias("first_epoch"), F.max(order).alias("last_epoch"))


def missing_slots(
    df: DataFrame, step: int = 1_800, min_gap: int = DAY, keys: Sequence[str] = KEYS, order: str = "epoch"
) -> DataFrame:
    """Grid slots strictly inside each gap longer than ``min_gap``.

    The grid is anchored at the station's first reading ``a``: slots are
    a + k*step with gap_start < slot < gap_end. Slots are generated from the
    gap rows directly, one ``sequence`` per gap; no range join is needed.
    Gaps and first readings both come from the block table, which is stored once.
    """
    keys = list(keys)
    extents = small_table(block_extents(df, keys, order))
    starts = series_starts(extents, keys, "_lo").select(*keys, "first_epoch")
    gaps = find_gaps(df, min_gap, keys, order, extents).join(starts, keys)
    a, p, t = F.col("first_epoch"), F.col("gap_start"), F.col("gap_end")
    first = a + (F.floor((p - a) / F.lit(step)) + 1) * F.lit(step)
    last = a + (F.ceil((t - a) / F.lit(step)) - 1) * F.lit(step)
    slots = gaps.where(first <= last).select(
        *keys,
        F.explode(F.sequence(first.cast("long"), last.cast("long"), F.lit(step).cast("long"))).alias("epoch"),
        "gap_start",
        "gap_end",
    )
    return slots


def time_grid(
    df: DataFrame, step: int = 1_800, keys: Sequence[str] = KEYS, order: str = "epoch", tasks: int | None = None
) -> DataFrame:
    """Regular grid from each station's first reading to its last, flagged where observed.

    Generated in two levels, days then slots within a day, so no single
    array spans a whole record. ``tasks`` comes from ``tasks_for``.
    """
    keys = list(keys)
    ext = series_starts(df, keys, order)
    a, z = F.col("first_epoch"), F.col("last_epoch")
    days = ext.select(
        *keys, "first_epoch", "last_epoch",
        F.explode(F.sequence(F.floor(a / DAY).cast("long"), F.floor(z / DAY).cast("long"))).alias("_d"),
    )
    lo = F.greatest(a, F.col("_d") * DAY)
    hi = F.least(z, F.col("_d") * DAY + (DAY - 1))
    k0 = F.ceil((lo - a) / F.lit(step))
    k1 = F.floor((hi - a) / F.lit(step))
    grid = days.where(k0 <= k1).select(
        *keys,
        F.explode(F.sequence((a + k0 * step).cast("long"), (a + k1 * step).cast("long"), F.lit(step).cast("long"))).alias(order),
    )
    seen = dealt(df.select(*keys, order), tasks, *keys, order).withColumn("observed", F.lit(True))
    return grid.join(seen, [*keys, order], "left").select(
        *keys, order, F.coalesce("observed", F.lit(False)).alias("observed")
    )


def chronological_split(df: DataFrame, train: float = 0.98) -> DataFrame:
    """Label the first floor(train * n) positions 'train' and the rest 'test'."""
    cut = F.floor(F.lit(train) * F.col("n"))
    return df.withColumn("part", F.when(F.col("position") <= cut, "train").otherwise("test"))


def smooth_daily(days: DataFrame, k: int = 5, keys: Sequence[str] = KEYS, value: str = "temp_mean") -> DataFrame:
    """Recursive smoothing of a daily series, lagged so a day never sees itself.

    With daily values x[0..n-1] in date order: m[0] = mean(x[0..k-1]),
    m[i] = ((k-1) m[i-1] + x[i+k-1]) / k, and day j gets m[j-k] (null for
    j < k). The recursion runs per station over its day table, one row per
    day, so the group is bounded by the length of the record.
    """
    import pandas as pd

    keys = list(keys)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date")
        x = pdf[value].to_numpy(dtype=float)
        out = [None] * len(x)
        if len(x) >= k:
            m = float(x[:k].mean())
            for j in range(k, len(x)):
                out[j] = m
                m = ((k - 1) * m + x[j]) / k
        res = pdf[keys + ["date"]].copy()
        res[value] = x
        res["smoothed"] = pd.array(out, dtype="Float64")
        return res

    schema = ", ".join([f"{c} long" for c in keys] + ["date date", f"{value} double", "smoothed double"])
    return days.select(*keys, "date", value).groupBy(*keys).applyInPandas(run, schema)


def moving_average(days: DataFrame, k: int = 5, keys: Sequence[str] = KEYS, value: str = "temp_mean") -> DataFrame:
    """Plain mean of the previous k values of a daily series; null until k exist."""
    w = Window.partitionBy(*keys).orderBy("date").rowsBetween(-k, -1)
    return days.select(
        *keys, "date", value, F.when(F.count(value).over(w) == k, F.avg(value).over(w)).alias("moving_avg")
    )
