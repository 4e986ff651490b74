"""Conversation prefix trie: every distinct beginning of a conversation, with who shares it.

Each turn gets an id from its place, role and text. A conversation's ids are laid out in
blocks of ``WIDTH`` columns. One SQL ROLLUP over these columns yields all prefixes of a block
at once, and ``grouping_id`` tells their depth. A longer conversation goes on in further
blocks, which are keyed by the node where the block before ended, so any length fits.

A node is named by its depth and its smallest member. A conversation is that member from some
depth on, so what it shares with smaller ones is a single stretch at its start. A second
ROLLUP therefore adds up whole subtrees from one number for each conversation, without a walk
through the tree.

Defined cases: a null role or text counts as empty. Turns go by turn number, null first, then
role and text; repeated rows are turns of their own. Conversations without turns are members
of the root only. Rows without a conversation id are left out. Without any conversation the
trie has no node. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isobar.session import materialize

WIDTH = 8
# Order numbers that are added up as one section before sections are, so a long conversation spreads over tasks.
SECTION = 1024
# Ids that are joined to one text before they are hashed.
IDS = 1 << 16

SLOTS = [f"t{k}" for k in range(1, WIDTH + 1)]


def with_totals_before(df: DataFrame, key: str, order: Sequence[Column], totals: dict[str, tuple[Callable, Column]]) -> DataFrame:
    """``df`` with a total over all earlier rows of its ``key`` under each of the names in ``totals``.

    A total is ``F.sum`` or ``F.bit_xor`` and the column that it runs over. Rows carry a number
    ``section`` that rises with their order. A window adds up inside a section, another one
    over the sections' totals.
    """
    inside = Window.partitionBy(key, "section").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(key).orderBy("section").rowsBetween(Window.unboundedPreceding, -1)
    sections = df.groupBy(key, "section").agg(*(fold(c).alias(f"_{n}") for n, (fold, c) in totals.items()))
    sections = sections.select(key, "section", *(F.coalesce(fold(f"_{n}").over(earlier), F.lit(0)).alias(f"_{n}") for n, (fold, _) in totals.items()))
    here = df.withColumns({n: F.coalesce(fold(c).over(inside), F.lit(0)) for n, (fold, c) in totals.items()}).join(sections, [key, "section"])
    both = {n: F.col(n) + F.col(f"_{n}") if fold is F.sum else F.col(n).bitwiseXOR(F.col(f"_{n}")) for n, (fold, _) in totals.items()}
    return here.withColumns(both).drop(*(f"_{n}" for n in totals))


def turn_blocks(turns: DataFrame, members: DataFrame) -> DataFrame:
    """One row for every ``WIDTH`` turns of a conversation, and a first one for those without turns.

    ``block`` counts from 0. ``left`` and ``right`` name the node where the block before
    ended, and ``told`` counts the words up to there. Each slot holds a turn's id and words.
    """
    text, role = (F.coalesce(c, F.lit("")) for c in ("text", "role"))
    turns = turns.where("conv_id is not null").select("conv_id", "turn", role.alias("role"), text.alias("text"))
    turns = turns.withColumn("section", F.coalesce(F.floor(F.col("turn") / SECTION), F.lit(-(1 << 60))))
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    placed = with_totals_before(turns, "conv_id", order, {"place": (F.sum, F.lit(1))})
    words = F.size(F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != "")).cast("long")
    # Two hashes that start from different values make one id of 128 bits.
    ids = [F.xxhash64("place", "role", "text"), F.xxhash64(F.lit(7), "text", "role", "place")]
    placed = placed.select("conv_id", "place", ids[0].alias("left"), ids[1].alias("right"), words.alias("words"))
    slot = F.struct("left", "right", "words")
    blocks = materialize(placed).groupBy("conv_id", F.expr(f"place div {WIDTH}").alias("block")).agg(
        *(F.max(F.when(F.col("place") % WIDTH == k, slot)).alias(c) for k, c in enumerate(SLOTS)),
        F.bit_xor("left").alias("l"), F.bit_xor("right").alias("r"), F.sum("words").alias("w"), F.count("*").alias("n"),
    ).withColumn("section", F.expr(f"block div {SECTION}"))
    totals = {"left": (F.bit_xor, F.col("l")), "right": (F.bit_xor, F.col("r")), "told": (F.sum, F.col("w"))}
    blocks = with_totals_before(materialize(blocks), "conv_id", [F.col("block")], totals).drop("section")
    silent = members.join(blocks.select("conv_id").distinct(), "conv_id", "left_anti")
    zero = {c: F.lit(0).cast("long") for c in ("block", "l", "r", "w", "n", "left", "right", "told")}
    return materialize(blocks.unionByName(silent.withColumns(zero), allowMissingColumns=True))


def _prefixes(blocks: DataFrame, extra: str = "") -> DataFrame:
    """All nodes of the trie: depth, the ids of the node and its parent, smallest member, and number of members."""
    grouped = blocks.sparkSession.sql(f"""
        SELECT block, left, right, told, {", ".join(SLOTS)}, {WIDTH} - bit_count(grouping_id()) AS step,
               min(conv_id) AS conv_id, count(*) AS n_convs {extra}
        FROM {{blocks}} GROUP BY block, left, right, told, ROLLUP({", ".join(SLOTS)})""", blocks=blocks)
    filled = F.array(*SLOTS)
    # A conversation that ended has no turn at this step. The node before the first slot belongs to the block before.
    grouped = grouped.withColumn("turns", F.filter(filled, lambda t: t.isNotNull()))
    grouped = grouped.where((F.size("turns") == F.col("step")) & ((F.col("step") > 0) | (F.col("block") == 0)))
    chain = lambda side, upto: F.aggregate(F.slice("turns", 1, F.greatest(upto, F.lit(0))), F.col(side), lambda x, t: x.bitwiseXOR(t[side]))
    last = F.col("step") - 1
    told = F.aggregate(F.slice("turns", 1, F.greatest(last, F.lit(0))), F.col("told"), lambda x, t: x + t["words"])
    return grouped.select(
        (F.col("block") * WIDTH + F.col("step")).alias("depth"), "conv_id", "n_convs", told.alias("told"),
        F.struct(chain("left", F.col("step")).alias("left"), chain("right", F.col("step")).alias("right")).alias("node"),
        F.struct(chain("left", last).alias("left"), chain("right", last).alias("right")).alias("above"),
        *(["shared", "n_leaves"] if extra else []),
    )


def build_trie(turns: DataFrame, members: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and for every conversation the node where it ends.

    ``turns`` has the columns conv_id, turn, role and text. ``members`` may list conversations
    (conv_id) that have no turns. Nodes: conv_id (the smallest member), depth, parent_conv_id,
    n_convs, n_children, n_leaves (childless nodes of the subtree), and saved_tokens (words that
    the subtree's conversations repeat from smaller ones). Ends: conv_id, depth, node_conv_id.
    """
    members = (turns if members is None else members).select("conv_id").where("conv_id is not null").distinct()
    blocks = turn_blocks(turns, members)
    nodes = materialize(_prefixes(blocks))
    own = materialize(nodes.groupBy("conv_id").agg(F.min("depth").alias("from")))
    ended = blocks.groupBy("conv_id").agg(F.sum("n").alias("depth"), F.struct(F.bit_xor("l").alias("left"), F.bit_xor("r").alias("right")).alias("node"))
    ended = materialize(ended)
    # Copies are counted before the join, so that a conversation held by many doesn't gather in one task.
    stops = ended.groupBy("depth", "node").agg(F.count("*").alias("stops"))
    leaves = nodes.join(stops, ["depth", "node"]).where("stops = n_convs").select("conv_id", F.lit(1).alias("leaf"))
    # Words of each conversation's turns before the first that no smaller one shares.
    slots = F.filter(F.array(*SLOTS), lambda t: t.isNotNull())
    common = F.slice(slots, 1, F.greatest(F.coalesce("from", F.col("block") * WIDTH + WIDTH + 1) - 1 - F.col("block") * WIDTH, F.lit(0)).cast("int"))
    repeated = F.aggregate(common, F.lit(0).cast("long"), lambda x, t: x + t["words"])
    shares = blocks.join(own, "conv_id", "left").groupBy("conv_id").agg(F.sum(repeated).alias("shared"))
    shares = materialize(shares.join(leaves, "conv_id", "left").fillna(0, ["leaf"]))
    nodes = materialize(_prefixes(blocks.join(shares, "conv_id"), ", sum(shared) AS shared, sum(leaf) AS n_leaves"))
    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("node").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    # Only a conversation's first own node can hang under another one's.
    tops = nodes.join(own.withColumnRenamed("from", "depth"), ["conv_id", "depth"]).where("depth > 0")
    tops = tops.join(above, ["depth", "above"]).select("conv_id", "depth", "parent_conv_id")
    placed = nodes.join(tops, ["conv_id", "depth"], "left").withColumn("parent_conv_id", F.when(F.col("depth") > 0, F.coalesce("parent_conv_id", "conv_id")))
    placed = materialize(placed)
    children = placed.where("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    self_shared = shares.select("conv_id", F.col("shared").alias("own_shared"))
    placed = placed.join(children, ["conv_id", "depth"], "left").join(self_shared, "conv_id")
    saved = F.col("shared") - F.col("own_shared") - (F.col("n_convs") - 1) * F.col("told")
    trie = placed.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        "n_leaves", saved.alias("saved_tokens"),
    )
    ends = ended.join(nodes.select("depth", "node", F.col("conv_id").alias("node_conv_id")), ["depth", "node"])
    return trie, ends.select("conv_id", "depth", "node_conv_id")


def end_digests(ends: DataFrame) -> DataFrame:
    """Per node where conversations end, the SHA-256 of their ids, in rising order and joined by commas.

    Ids are joined to texts by ranges first; one task then only runs through these texts.
    """
    ids = F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string"))
    parts = ends.groupBy("node_conv_id", "depth", F.floor(F.col("conv_id") / IDS).alias("part")).agg(F.array_join(ids, ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, state = None, None
        for batch in batches:
            done = []
            for conv, depth, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (conv, depth) == at:
                    state.update(b",")
                else:
                    if at:
                        done.append((*at, state.hexdigest()))
                    at, state = (conv, depth), hashlib.sha256()
                state.update(ids.encode())
            yield _rows(done)
        if at:
            yield _rows([(*at, state.hexdigest())])

    sorted_parts = parts.repartition("node_conv_id", "depth").sortWithinPartitions("node_conv_id", "depth", "part")
    return sorted_parts.select("node_conv_id", "depth", "ids").mapInArrow(digest, "conv_id long, depth long, ends_sha256 string")


def _rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    schema = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("ends_sha256", pa.string())])
    return pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in rows], schema)
