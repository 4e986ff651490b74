"""Benchmark decontamination by templates: finds test items in a corpus, re-parameterised ones too.

Words lose the marks around them and their case. Numbers, units and capitalised words become
typed slots. Every eight words in a row form a template window, whose hash is looked up among
the benchmark's windows: a Bloom filter lets possible hits through, a hash join removes the
false ones. Hits of one item at one alignment must mostly agree on what stands in its slots:
the same value here wherever the item repeats a value. Then the text holds the item, as it is
or with other values. Windows are also looked up by their plain words, whatever their case, so
a literal copy is found without slots and needs no such check.

Defined cases: a null or empty text holds nothing. Items of fewer than eight words are one
window; those of fewer than five can't be told from ordinary text and are left out. A window
that several items have counts for each of them. Where one of them stands unchanged, those
that begin at the same word and only fit with other values are not named, unless more of their
windows are found. Windows with more slots than plain words are only looked up by their plain
words. Items without an id are left out; a document without an id is reported with a null id.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isobar.llm import bloom
from isobar.llm.frames import table
from isobar.llm.words import LOWER, Run, mix, runs, span_codes, words
from isobar.session import materialize

WIDTH, SHORTEST = 8, 5
# Windows at one alignment from which an item counts as found, or all that it has.
LEAST_WINDOWS = 5
# Part of an item's slots that must agree, so an edit of one of several equal values doesn't hide a copy.
LEAST_AGREEING = 0.5
NUMBER, NAME, UNIT = 1, 2, 3
UNITS = (
    "mm cm m km mg g kg ml l ms s min h hz mb gb w kw v percent degrees cent cents dollar dollars euro euros "
    "second seconds minute minutes hour hours day days week weeks month months year years "
    "inch inches foot feet yard yards mile miles ounce ounces pound pounds liter liters meter meters"
).split()
# Letters, digits and bytes of non-ASCII characters.
INNER = np.isin(np.arange(256), [*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)])
_units = np.frombuffer(" ".join(UNITS).encode(), np.uint8)
UNIT_CODES = np.sort(words(Run(0, _units, np.array([0, len(_units)]))).code)

# The small letter of every character up to U+FFFF, where UTF-8 writes both in as many bytes.
_small = [chr(i).lower() for i in range(1 << 16)]
_bytes = lambda i: 1 + (i >= 0x80) + (i >= 0x800)
SMALL = np.array([ord(c) if len(c) == 1 and _bytes(ord(c)) == _bytes(i) else i for i, c in enumerate(_small)])


def folded(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with every capital letter turned into its small one."""
    out = LOWER[data]
    for lead, top, size in ((0xC0, 0xE0, 2), (0xE0, 0xF0, 3)):
        at = np.flatnonzero((data[: len(data) - size + 1] >= lead) & (data[: len(data) - size + 1] < top))
        code = data[at].astype(np.int64) - lead
        for k in range(1, size):
            code = code << 6 | data[at + k] & 63
        small = SMALL[code]
        at, small = at[small != code], small[small != code]
        for k in range(size - 1, 0, -1):
            out[at + k] = 0x80 | small & 63
            small = small >> 6
        out[at] = lead | small
    return out


def tokens(run: Run) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, slot type (0 for a plain word) and text of every word of a run that has a letter or digit."""
    found = words(run)
    inner = np.append(np.flatnonzero(INNER[run.data]), len(run.data))
    lo, hi = np.searchsorted(inner, found.start), np.searchsorted(inner, found.end)
    full = hi > lo
    start, end, text = inner[lo[full]], inner[hi[full] - 1] + 1, found.text[full]
    code = span_codes(folded(run.data), start, end)
    head, second = run.data[start], run.data[np.minimum(start + 1, len(run.data) - 1)] if len(start) else run.data[:0]
    kind = np.zeros(len(code), np.int8)
    # UTF-8 writes the capitals from À to Þ as C3 80 to C3 9E.
    kind[((head >= 65) & (head <= 90)) | ((head == 0xC3) & (second >= 0x80) & (second <= 0x9E))] = NAME
    kind[(head >= 48) & (head <= 57)] = NUMBER
    after = np.append(False, (kind[:-1] == NUMBER) & (text[1:] == text[:-1]))[: len(kind)]
    kind[after & np.isin(code, UNIT_CODES)] = UNIT
    return code, kind, text


def windows(code: np.ndarray, kind: np.ndarray, text: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word and hash of each window of ``width`` words within a text, and whether its slots count as such.

    A window with slots has a row for its template, unless most of its words are slots, and one for its plain words.
    """
    n = max(0, len(code) - width + 1)
    slots = np.zeros(n, np.int64)
    for k in range(width):
        slots += kind[k : n + k] > 0
    whole = text[:n] == text[width - 1 : n + width - 1]
    at, template = [], []
    for words_, keep in ((np.where(kind > 0, kind.astype(np.uint64), code), whole & (2 * slots <= width)), (code, whole & (slots > 0))):
        total = np.full(n, width, np.uint64)
        for k in range(width):
            total = total * np.uint64(0x9E3779B97F4A7C15) + words_[k : n + k]
            total = mix(total) if k % 4 == 3 else total
        at.append(np.flatnonzero(keep))
        template.append(mix(total[at[-1]]))
    return np.concatenate(at), np.concatenate(template), np.repeat([True, False], [len(a) for a in at])


def _rows(ids: pa.Array, texts: pa.Array, widths: list[int] | None, seen: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Windows of a batch of texts with their position and slot values; of benchmark items where ``widths`` is None."""
    for run in runs(texts):
        code, kind, text = tokens(run)
        first = np.searchsorted(text, np.arange(len(run.offsets)))
        size = np.diff(first)
        for width in widths or range(SHORTEST, WIDTH + 1):
            at, template, typed = windows(code, kind, text, width)
            keep = bloom.hits(seen, template) if widths else (size[text[at]] == width) | (width == WIDTH)
            at, template, typed = at[keep], template[keep], typed[keep]
            around = at[:, None] + np.arange(width)
            # A plain word's slot value is 0 on both sides, so it never disagrees.
            value = np.where((kind[around] > 0) & typed[:, None], code[around], np.uint64(0)).view(np.int64)
            yield pa.RecordBatch.from_arrays([
                ids.take(pa.array(text[at] + run.first)), pa.array(at - first[text[at]]), pa.array(template.view(np.int64)),
                pa.ListArray.from_arrays(np.arange(0, len(at) * width + 1, width, dtype=np.int32), value.ravel()), pa.array(typed),
            ], ["id", "at", "template", "slots", "typed"])


def benchmark_windows(items: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Distinct template windows and slot values of every item, each with its first position."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _rows(batch.column(0), batch.column(1), None, None)

    kind = items.schema[id_col].dataType.simpleString()
    items = items.where(F.col(id_col).isNotNull()).select(id_col, text_col)
    found = items.mapInArrow(build, f"id {kind}, at long, template long, slots array<long>, typed boolean")
    return found.groupBy("template", F.col("id").alias("item"), F.col("slots").alias("item_slots")).agg(
        F.min("at").alias("item_at"), F.max("typed").alias("typed")
    )


def agreeing(there: pa.Array, here: pa.Array) -> pa.Array:
    """Part of the slots that hold the most frequent of the values that stand for their item's value."""
    out = []
    for item, doc in zip(there.to_pylist(), here.to_pylist()):
        most: dict[int, int] = {}
        for (value, _), n in Counter(zip(item, doc)).items():
            most[value] = max(most.get(value, 0), n)
        out.append(sum(most.values()) / len(item) if item else 1.0)
    return pa.array(out, pa.float64())


def find_benchmark_items(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """One row per document and benchmark item that it holds.

    ``windows`` counts the item's windows found, ``share`` is their part of all it has, and
    ``changed`` tells whether a slot holds another value than in the item.
    """
    known = materialize(benchmark_windows(items, item_col, item_text_col))
    seen = docs.sparkSession.sparkContext.broadcast(bloom.build(known.select("template")))
    short = known.select(F.size("item_slots").alias("n")).distinct().toPandas()["n"]  # at most four widths

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _rows(batch.column(0), batch.column(1), [int(n) for n in short], seen.value)

    kind = docs.schema[id_col].dataType.simpleString()
    possible = docs.select(id_col, text_col).mapInArrow(build, f"id {kind}, at long, template long, slots array<long>, typed boolean")
    # Windows without slot values stand for their plain words.
    known = known.withColumn("literal", F.forall("item_slots", lambda v: v == 0))
    sizes = known.groupBy("item").agg(
        F.countDistinct("item_at").alias("all"), F.count_if("literal").alias("all_literal"), F.count_if("typed").alias("all_typed")
    )
    slots = F.transform("item_slots", lambda v, k: F.struct((F.col("item_at") + k).alias("place"), v.alias("there"), F.get("slots", k).alias("here")))
    found = possible.drop("typed").join(known, "template").select(
        "id", "item", (F.col("at") - F.col("item_at")).alias("shift"), "item_at",
        F.filter(slots, lambda p: p["there"] != 0).alias("pairs"), "literal", "typed",
    )
    places = lambda which: F.size(F.collect_set(F.when(F.col(which), F.col("item_at"))))
    aligned = found.groupBy("id", "item", "shift").agg(
        F.size(F.collect_set("item_at")).alias("windows"), places("literal").alias("literal"), places("typed").alias("typed"),
        F.array_distinct(F.flatten(F.collect_set("pairs"))).alias("pairs"),
    )
    reached = lambda n: (F.col(n) > 0) & (F.col(n) >= F.least(F.lit(LEAST_WINDOWS), F.col(f"all_{n}")))
    enough = aligned.join(sizes, "item").where(reached("literal") | reached("typed"))
    agreed = F.arrow_udf(agreeing, "double")(F.col("pairs.there"), F.col("pairs.here")) >= LEAST_AGREEING
    enough = enough.where(reached("literal") | agreed)
    enough = enough.withColumn("changed", F.exists("pairs", lambda p: p["there"] != p["here"]))
    unchanged = F.max(F.when(~F.col("changed"), F.col("windows"))).over(Window.partitionBy("id", "shift"))
    named = enough.withColumn("unchanged", unchanged).where(~F.col("changed") | F.col("unchanged").isNull() | (F.col("windows") > F.col("unchanged")))
    best = named.groupBy("id", "item").agg(F.max("windows").alias("windows"), F.max("all").alias("all"), F.min("changed").alias("changed"))
    return best.select(F.col("id").alias(id_col), F.col("item").alias(item_col), "windows", (F.col("windows") / F.col("all")).alias("share"), "changed")


def drop_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` that hold no benchmark item; documents without an id are told apart by their text."""
    key = F.coalesce(F.col(id_col).cast("string"), F.concat(F.lit("text "), F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)))
    keyed = docs.select(key.alias("key"), F.col(text_col).alias("text"))
    gone = find_benchmark_items(keyed, items, "key", "text").select("key").distinct()
    rows = docs.select(F.struct(*docs.columns).alias("row"), key.alias("key"))
    return rows.join(gone, "key", "left_anti").select("row.*")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return find_benchmark_items(table(spark, root, "documents"), table(spark, root, "benchmark"))
