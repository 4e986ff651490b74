"""Language-model scoring with Brown classes: words fall into classes, and classes follow each other.

A text's probability is the product, over its words and one end mark, of the chance that the
word's class follows the class before it and the chance of the word within its class. Exchange
clustering finds the classes: one word at a time moves to the class that raises the likelihood
of the training text most, until a fixed number of rounds is over.

Words are counted exactly, whatever their number. A word that makes up at least one part in
``OWN`` of the text is moved on its own. Rarer words, and words never seen, move together with
all that end in the same letters. So the model has a bounded size on any corpus, and every word
has a class. Only words below one part in ``SHARED`` are looked up by a join; the counts of the
others are sent to every task.

Defined cases: a null text counts as empty and has one token, its end. Words are known by a
64-bit hash of their letters. Columns named like the results are replaced. Every row is scored
on its own, so repeated rows and ids do no harm. Without any training text all scores follow
from the uniform chances of an empty model.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.llm.frames import remainder, table
from isobar.llm.words import LOWER, Run, runs, words
from isobar.session import materialize

CLASSES, ROUNDS = 64, 5
# At most this many words can each hold one part in that many of the text.
OWN, SHARED = 1 << 16, 1 << 18
ENDINGS = 1 << 12
END = np.uint64(1)


class Tokens(NamedTuple):
    """Words and end marks of a run in order: hash, group of equal endings, and the text each belongs to."""

    code: np.ndarray
    ending: np.ndarray
    text: np.ndarray


class Lexicon(NamedTuple):
    """The frequent words' hashes in rising order, their counts and units, and how many words have their own unit."""

    code: np.ndarray
    count: np.ndarray
    unit: np.ndarray
    own: int


class Model(NamedTuple):
    """All word counts, the lexicon, each unit's class, and the log10 chances of the classes."""

    counts: DataFrame
    tokens: int
    distinct: int
    lexicon: Lexicon
    classes: np.ndarray
    step: np.ndarray  # [class before, class]: log10 chance of the class, less that of a word seen once in it


def tokens(run: Run) -> Tokens:
    """The words of each text of a run, followed by one end mark."""
    found, texts = words(run), len(run.offsets) - 1
    length = np.bincount(found.text, minlength=texts) + 1
    text = np.repeat(np.arange(texts), length)
    ending = np.zeros(len(found.code), np.int64)
    for k in range(1, 4):
        at = found.end - k
        ending = ending * 257 + np.where(at >= found.start, LOWER[run.data[at]].astype(np.int64) + 1, 0)
    spot = np.arange(len(found.code)) + found.text
    code, group = np.full(len(text), END), np.zeros(len(text), np.int64)
    code[spot], group[spot] = found.code, ending * 2654435761 % (1 << 32) * ENDINGS >> 32
    return Tokens(code, group, text)


def _spots(lexicon: Lexicon, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word stands in the lexicon, and whether it does."""
    if not len(lexicon.code):
        return np.zeros(len(code), np.int64), np.zeros(len(code), bool)
    spot = np.minimum(np.searchsorted(lexicon.code, code), len(lexicon.code) - 1)
    return spot, lexicon.code[spot] == code


def _units(lexicon: Lexicon, found: Tokens, spot: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The unit of each token, and of the token before it; a text starts after an end mark."""
    unit = np.where(known, lexicon.unit[spot], lexicon.own + found.ending) if len(lexicon.code) else found.ending
    end = int(unit[-1])  # every run ends with an end mark
    return unit, np.concatenate([[end], unit[:-1]])


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """How often each word occurs: its hash ``code``, its ``ending`` group, and ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in runs(batch.column(0)):
                found = tokens(run)
                code, at, n = np.unique(found.code, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_pydict({"code": code.view(np.int64), "ending": found.ending[at], "n": n})

    found = docs.select(text_col).mapInArrow(count, "code long, ending long, n long")
    return found.groupBy("code", "ending").agg(F.sum("n").alias("n"))


def build_lexicon(counts: DataFrame, total: int) -> Lexicon:
    """Words that hold at least one part in ``SHARED`` of the text; there can't be more than that."""
    rows = counts.where(F.col("n") * SHARED >= total).toPandas()
    rows["code"] = rows["code"].to_numpy(np.int64).view(np.uint64)
    rows = rows.sort_values("code")
    code, count, own = rows["code"].to_numpy(), rows["n"].to_numpy(np.int64), rows["n"].to_numpy(np.int64) * OWN >= total
    unit = np.where(own, np.cumsum(own) - 1, int(own.sum()) + rows["ending"].to_numpy(np.int64))
    return Lexicon(code, count, unit, int(own.sum()))


def count_neighbours(docs: DataFrame, lexicon: Lexicon, text_col: str = "text") -> DataFrame:
    """How often two units stand side by side, once under each of them: unit, side (0 before, 1 after), other, n."""
    shared, size = docs.sparkSession.sparkContext.broadcast(lexicon), lexicon.own + ENDINGS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in runs(batch.column(0)):
                found = tokens(run)
                unit, before = _units(shared.value, found, *_spots(shared.value, found.code))
                pair, n = np.unique(before * size + unit, return_counts=True)
                yield pa.RecordBatch.from_pydict({"pair": pair, "n": n})

    pairs = docs.select(text_col).mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    first, second = F.expr(f"pair div {size}").cast("int"), (F.col("pair") % size).cast("int")
    sides = F.array(*(F.struct(u.alias("unit"), F.lit(s).alias("side"), o.alias("other")) for u, s, o in ((second, 0, first), (first, 1, second))))
    # Sorted by unit, so that each batch sums up to few rows in every round.
    return materialize(pairs.select(F.explode(sides).alias("p"), "n").select("p.*", "n").repartition("unit").sortWithinPartitions("unit"))


def neighbour_classes(pairs: DataFrame, classes: np.ndarray) -> np.ndarray:
    """For every unit, how often each class stands before it and after it: an array [unit, side, class]."""
    shared, kinds = pairs.sparkSession.sparkContext.broadcast(classes), CLASSES

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit, side, other, n = (c.to_numpy() for c in batch.columns)
            cell, at = np.unique((unit.astype(np.int64) * 2 + side) * kinds + shared.value[other], return_inverse=True)
            yield pa.RecordBatch.from_pydict({"cell": cell, "n": np.bincount(at, n, len(cell)).astype(np.int64)})

    cells = pairs.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(len(classes) * 2 * kinds)
    out[cells["cell"].to_numpy()] = cells["n"].to_numpy()
    return out.reshape(-1, 2, kinds)


def _entropy(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange(near: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Move every unit, the most frequent first, to the class that raises the likelihood most."""
    classes, size = classes.copy(), near[:, 1].sum(axis=1)
    follow = np.zeros((CLASSES, CLASSES))
    np.add.at(follow, classes, near[:, 1])
    for u in np.argsort(-size, kind="stable"):
        if not size[u]:
            continue
        before, after = near[u]
        old = classes[u]
        follow[old] -= after
        follow[:, old] -= before
        np.maximum(follow, 0, out=follow)
        was = _entropy(follow)
        b, a = np.flatnonzero(before), np.flatnonzero(after)
        gain = (_entropy(follow[:, a] + after[a]) - was[:, a]).sum(axis=1) + (_entropy(follow[b].T + before[b]) - was[b].T).sum(axis=1)
        # The cell of a class after itself changes by both.
        same = follow.diagonal()
        gain += _entropy(same + before + after) - _entropy(same + before) - _entropy(same + after) + was.diagonal()
        for total in (follow.sum(axis=1), follow.sum(axis=0)):
            gain -= _entropy(total + size[u]) - _entropy(total)
        new = int(gain.argmax())
        follow[new] += after
        follow[:, new] += before
        classes[u] = new
    return classes


def start_classes(lexicon: Lexicon) -> np.ndarray:
    """The most frequent words in a class each, everything else in the last one."""
    classes = np.full(lexicon.own + ENDINGS, CLASSES - 1)
    own = lexicon.unit < lexicon.own
    classes[lexicon.unit[own][np.argsort(-lexicon.count[own], kind="stable")[: CLASSES - 1]]] = np.arange(min(lexicon.own, CLASSES - 1))
    return classes


def fit(docs: DataFrame, text_col: str = "text", rounds: int = ROUNDS) -> Model:
    """Count all words of ``docs`` and cluster them."""
    counts = materialize(count_words(docs, text_col))
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    lexicon = build_lexicon(counts, total)
    pairs = count_neighbours(docs, lexicon, text_col)
    classes = start_classes(lexicon)
    for _ in range(rounds):
        classes = exchange(neighbour_classes(pairs, classes), classes)
    near = neighbour_classes(pairs, classes)
    follow = np.zeros((CLASSES, CLASSES))
    np.add.at(follow, classes, near[:, 1])
    # Chances never seen are filled from the class's overall share, by how many classes follow the one before.
    share = (follow.sum(axis=0) + 1) / (follow.sum() + CLASSES)
    kinds = np.maximum((follow > 0).sum(axis=1, keepdims=True), 1)
    chance = (follow + kinds * share) / (follow.sum(axis=1, keepdims=True) + kinds)
    own = np.bincount(classes[: lexicon.own], minlength=CLASSES)
    rare = counts.where(F.col("n") * OWN < total).groupBy("ending").agg(F.count("*").alias("n")).toPandas()
    kept = own + np.bincount(classes[lexicon.own + rare["ending"].to_numpy(np.int64)], rare["n"].to_numpy(np.float64), CLASSES)
    step = np.log10(chance) - np.log10(follow.sum(axis=0) + kept + 1)
    return Model(counts, total, distinct, lexicon, classes, step)


def score(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    ``base_score`` is the text's log10 probability by word counts alone, ``score`` that by the classes.
    """
    results = ["n_tokens", "n_known", "base_score", "score"]
    docs = docs.drop(*results)
    shared = docs.sparkSession.sparkContext.broadcast((model.lexicon, model.classes, model.step))

    @F.arrow_udf("struct<n_tokens: long, known: long, seen: double, path: double, codes: array<long>, times: array<long>>")
    def walk(texts: pa.Array) -> pa.Array:
        lexicon, classes, step = shared.value
        parts = []
        for run in runs(texts):
            size, found = len(run.offsets) - 1, tokens(run)
            spot, known = _spots(lexicon, found.code)
            unit, before = _units(lexicon, found, spot, known)
            path = np.bincount(found.text, step[classes[before], classes[unit]], size)
            seen = np.bincount(found.text[known], np.log10(lexicon.count[spot[known]] + 1.0), size)
            # The other words: once per text, with how often it has them.
            text, code = found.text[~known], found.code[~known].view(np.int64)
            order = np.lexsort((code, text))
            text, code = text[order], code[order]
            first = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (code[1:] != code[:-1])])[: len(text)])
            cut = np.concatenate([[0], np.cumsum(np.bincount(text[first], minlength=size))]).astype(np.int32)
            lists = [pa.ListArray.from_arrays(cut, x) for x in (code[first], np.diff(np.append(first, len(text))))]
            n = [np.bincount(t, minlength=size) for t in (found.text, found.text[known])]
            parts.append(pa.StructArray.from_arrays([*map(pa.array, (*n, seen, path)), *lists], ["n_tokens", "known", "seen", "path", "codes", "times"]))
        return pa.concat_arrays(parts)

    # The row number is stored with the rows, so it stays the same if a task is run again.
    walked = materialize(docs.withColumns({"_walk": walk(F.col(text_col)), "_row": F.monotonically_increasing_id()}).drop(text_col))
    rare = walked.select("_row", F.explode(F.arrays_zip("_walk.codes", "_walk.times")).alias("w")).select("_row", F.col("w.codes").alias("code"), F.col("w.times").alias("times"))
    rare = rare.join(model.counts.where(F.col("n") * SHARED < model.tokens), "code")
    rare = rare.groupBy("_row").agg(F.sum("times").alias("_known"), F.sum(F.col("times") * F.log10(F.col("n") + 1.0)).alias("_seen"))
    seen = F.col("_walk.seen") + F.coalesce("_seen", F.lit(0.0))
    return walked.join(rare, "_row", "left").withColumns({
        "n_tokens": F.col("_walk.n_tokens"),
        "n_known": F.col("_walk.known") + F.coalesce("_known", F.lit(0)),
        "base_score": seen - F.col("_walk.n_tokens") * float(np.log10(model.tokens + model.distinct + 1)),
        "score": seen + F.col("_walk.path"),
    }).drop("_walk", "_row", "_known", "_seen")


def text_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document; a seventh of all ids is held out of training."""
    docs = table(spark, root, "documents")
    part = remainder("doc_id", 7)
    model = fit(docs.where(part != 2))
    scored = score(docs.select("doc_id", (part == 2).alias("held_out"), "text"), model)
    return scored.withColumn("train_tokens", F.lit(model.tokens).cast("long"))
