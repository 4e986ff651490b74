"""Near-duplicate detection with MinHash bands and odd sketches.

Each text becomes the set of its distinct word shingles. Texts with equal sets are one
class at once. For every other class, MinHash samples form bands; classes that share a
band are candidates, chained through the smallest member of the band. Each chain's texts
are then compared in blocks: the samples, folded into 512-bit parity maps, estimate a
pair's similarity by the population count of their XOR, and pairs that may be similar
enough are confirmed on their full shingle sets. Links found give the components.

A chain larger than a block is cut into blocks twice, at random and differently, which
joins a tight group in linear work. Only texts still outside their chain's largest
component are then compared with all its blocks, so no pair within a chain is left out.

Defined cases: a text without words has an empty set and no links. A text with fewer words
than a shingle has one shingle. Rows without an id take no part and have no component.
Rows that share an id are judged as the first of their sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.llm.components import components
from isobar.llm.frames import table
from isobar.llm.words import mix, shingle_sets
from isobar.session import materialize

# 28 bands of 5 samples miss a pair at similarity 0.8 once in 70,000, at 0.85 once in ten million.
BANDS, ROWS = 28, 5
SAMPLES = BANDS * ROWS
SKETCH_BITS = 512
# A block of texts compared in one task.
BLOCK_TEXTS, BLOCK_CHARS = 1000, 16_000_000

_draw = np.random.default_rng(7).integers(0, 1 << 32, (2, SAMPLES), np.uint32)
FACTORS, SHIFTS = _draw[0][:, None] | np.uint32(1), _draw[1][:, None]


def min_samples(codes: np.ndarray) -> np.ndarray:
    """The least value of a set of hashes under each of the random permutations."""
    codes = (codes >> np.uint64(32)).astype(np.uint32)
    least = np.full(SAMPLES, 0xFFFFFFFF, np.uint32)
    for lo in range(0, len(codes), 4096):
        np.minimum(least, ((codes[lo : lo + 4096] ^ SHIFTS) * FACTORS).min(axis=1), out=least)
    return least


def sketches(samples: np.ndarray) -> np.ndarray:
    """Parity maps of rows of samples: each sample flips one bit."""
    spot = mix(samples.astype(np.uint64) + (np.arange(SAMPLES, dtype=np.uint64) << np.uint64(32))) % np.uint64(SKETCH_BITS)
    spot = spot.astype(np.int64) + np.arange(len(samples))[:, None] * SKETCH_BITS
    odd = np.bincount(spot.ravel(), minlength=len(samples) * SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8).reshape(-1, SKETCH_BITS), axis=1)


def band_codes(samples: np.ndarray) -> np.ndarray:
    """One hash for the samples of each band."""
    code = np.zeros((len(samples), BANDS), np.uint64) + np.arange(1, BANDS + 1, dtype=np.uint64)
    for k in range(ROWS):
        code = mix(code + samples[:, k::ROWS].astype(np.uint64))
    return code


def most_flips(percent: int) -> int:
    """XOR bits that a pair at the least similarity exceeds less than once in a million times."""
    share = 1 - percent / 100
    differ = SAMPLES * share + 5.5 * (SAMPLES * share * (1 - share)) ** 0.5
    return int(SKETCH_BITS / 2 * (1 - np.exp(-4 * differ / SKETCH_BITS)) + 3 * (differ / 2) ** 0.5)


def _features(docs: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    """Set size, set digest, bands and parity map of every text."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, low, high, samples = [], [], [], []
            for codes in shingle_sets(batch.column(1), width):
                size.append(len(codes))
                low.append(codes.sum())
                high.append(mix(codes ^ np.uint64(0x5851F42D4C957F2D)).sum())
                samples.append(min_samples(codes))
            if not size:
                continue
            samples = np.stack(samples)
            bands = pa.ListArray.from_arrays(
                np.arange(0, (len(size) + 1) * BANDS, BANDS, dtype=np.int32), band_codes(samples).view(np.int64).ravel()
            )
            maps = pa.array([row.tobytes() for row in sketches(samples)], pa.binary())
            whole = [np.array(x, np.uint64).view(np.int64) for x in (low, high)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(size, pa.int64()), *map(pa.array, whole), bands, maps],
                ["id", "n_shingles", "low", "high", "bands", "sketch"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), text_col).mapInArrow(
        build, f"id {kind}, n_shingles long, low long, high long, bands array<long>, sketch binary"
    )


def _joined(ids: np.ndarray, label: np.ndarray, sketch: np.ndarray, sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Group numbers of texts after linking all pairs of a block that are similar enough."""
    group = np.unique(label, return_inverse=True)[1]
    size = np.array([len(x) for x in sets])
    flips = most_flips(percent)
    for i in range(len(sets)):
        near = np.flatnonzero(group[i + 1 :] != group[i]) + i + 1
        near = near[(100 * np.minimum(size[near], size[i]) >= percent * np.maximum(size[near], size[i]))]
        apart = np.bitwise_count(sketch[near] ^ sketch[i]).sum(axis=1)
        for j in near[np.argsort(apart, kind="stable")[: int((apart <= flips).sum())]]:
            if group[j] == group[i]:
                continue
            at = np.minimum(np.searchsorted(sets[i], sets[j]), size[i] - 1)
            both = int((sets[i][at] == sets[j]).sum())
            if 100 * both >= percent * (size[i] + size[j] - both):
                group[group == group[j]] = group[i]
    return group


def _links(members: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) within each block of ``members`` (chain, block, id, label, sketch, text)."""

    def compare(rows: pa.Table) -> pa.RecordBatch:
        ids, label = (rows[c].to_numpy() for c in ("id", "label"))
        sketch = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint64).reshape(len(rows), -1)
        sets = list(shingle_sets(rows["text"].combine_chunks(), width))
        group = _joined(ids, label, sketch, sets, percent)
        order = np.lexsort((ids, group))
        first = np.concatenate([[True], group[order][1:] != group[order][:-1]])
        root = ids[order][np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))]
        return pa.RecordBatch.from_arrays([pa.array(ids[order][~first]), pa.array(root[~first])], ["a", "b"])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Blocks follow each other in the sorted rows; one is held at a time."""
        held: list[pa.RecordBatch] = []
        key = None
        for batch in batches:
            if not len(batch):
                continue
            keys = np.stack([batch.column(c).to_numpy() for c in range(2)], axis=1)
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1), len(keys)]
            for lo, hi in zip(cuts, cuts[1:]):
                if held and tuple(keys[lo]) != key:
                    yield compare(pa.Table.from_batches(held))
                    held = []
                key = tuple(keys[lo])
                held.append(batch.slice(lo, hi - lo))
        if held:
            yield compare(pa.Table.from_batches(held))

    kind = members.schema["id"].dataType.simpleString()
    rows = members.select("chain", "block", "id", "label", "sketch", "text")
    return rows.repartition("chain", "block").sortWithinPartitions("chain", "block").mapInArrow(build, f"a {kind}, b {kind}")


def _relabel(members: DataFrame, links: DataFrame) -> DataFrame:
    found = components(links).select(F.col("node").alias("id"), "component")
    return members.drop("label").join(found, "id", "left").withColumn("label", F.coalesce("component", "id")).drop("component")


def _linked(members: DataFrame, width: int, percent: int) -> DataFrame:
    """All links needed to connect similar texts of every chain (chain, id, sketch, text)."""
    sizes = members.groupBy("chain").agg(F.count("*").alias("texts"), F.sum(F.length("text")).alias("chars"))
    parts = F.ceil(F.greatest(F.col("texts") / BLOCK_TEXTS, F.col("chars") / BLOCK_CHARS)).cast("int")
    sizes = materialize(sizes.select("chain", parts.alias("parts")))
    members = members.join(sizes, "chain").withColumn("label", F.col("id"))
    in_block = lambda rows, seed: rows.withColumn("block", F.pmod(F.xxhash64("id", F.lit(seed)), "parts").cast("long"))
    links = materialize(_links(in_block(members, 1), width, percent))
    large = members.where("parts > 1")
    if not large.take(1):
        return links
    links = materialize(links.unionByName(_links(in_block(_relabel(large, links), 2), width, percent)))
    large = materialize(_relabel(large, links))
    counts = large.groupBy("chain", "label").agg(F.count("*").alias("n"))
    main = materialize(counts.groupBy("chain").agg(F.max(F.struct("n", "label"))["label"].alias("main"), F.sum("n").alias("all"), F.max("n").alias("most")))
    # Texts outside their chain's largest component meet every block of the chain.
    chunks = F.ceil((F.col("all") - F.col("most")) / BLOCK_TEXTS).cast("int")
    left = large.join(main.where("most < all").withColumn("chunks", chunks), "chain")
    loose = in_block(left.where("label <> main"), 3).withColumn("chunk", F.pmod(F.xxhash64("id", F.lit(4)), "chunks").cast("int"))
    loose = loose.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    others = in_block(left, 3).withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    pairs = loose.unionByName(others).withColumn("block", F.col("block") * F.col("chunks") + F.col("chunk"))
    return links.unionByName(_links(pairs, width, percent))


def find_near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """One row per row of ``docs``: size of its shingle set, the smallest id of its component, and whether it stays.

    Texts are linked when their sets of ``width``-word shingles have a Jaccard similarity
    of ``percent`` hundredths or more.
    """
    features = materialize(_features(docs, id_col, text_col, width))
    classes = features.where("n_shingles > 0 and id is not null").groupBy("low", "high")
    # Members of a class have equal sets, so any member's bands and parity map will do.
    classes = materialize(classes.agg(F.min("id").alias("first"), F.any_value("bands").alias("bands"), F.any_value("sketch").alias("sketch")))
    bands = classes.select("first", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("first").alias("least"), F.count("*").alias("n")).where("n > 1").drop("n")
    chains = components(bands.join(materialize(shared), "band").select(F.col("first").alias("a"), F.col("least").alias("b")))
    chains = materialize(chains.select(F.col("node").alias("id"), F.col("component").alias("chain")))
    sketch = classes.select(F.col("first").alias("id"), "sketch")
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    members = materialize(chains.join(sketch, "id").join(texts, "id").dropDuplicates(["id"]))
    found = components(_linked(members, width, percent)).select(F.col("node").alias("first"), "component")
    named = materialize(classes.select("low", "high", "first").join(found, "first", "left").select(
        "low", "high", F.coalesce("component", "first").alias("component_id")
    ))
    worded = features.where("n_shingles > 0 and id is not null").select("id", "n_shingles", "low", "high")
    alone = features.where("not (n_shingles > 0 and id is not null)")
    result = worded.join(named, ["low", "high"]).select("id", "n_shingles", "component_id")
    result = result.unionByName(alone.select("id", "n_shingles", F.col("id").alias("component_id")))
    return result.select(F.col("id").alias(id_col), "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each component: the one with the smallest id."""
    gone = find_near_copies(docs, id_col, text_col, width, percent).where("not kept").select(id_col).distinct()
    return docs.join(gone, id_col, "left_anti").select(*docs.columns)


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its component under three-word shingles and a similarity of 0.85."""
    return find_near_copies(table(spark, root, "documents"), width=3, percent=85)
