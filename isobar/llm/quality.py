"""Text quality scores: hashed word n-gram logistic regression, trained by follow-the-regularised-leader.

A text's features are its words and word pairs, both as written and as shapes (letters,
digits and marks with runs collapsed), hashed into a fixed number of buckets and weighted by
their share of the words. A word that repeats the one before it is one feature for all words.
The score is a sparse dot product with the trained weights, over the whole text.

Defined cases: a null text counts as empty; a text without words gets the score of the bias
alone. Labels other than 0 and 1, and labels without a document, are left out of training.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.llm.frames import remainder, sample_rows, table
from isobar.llm.words import Run, mix, runs, span_codes, words

BUCKETS = 1 << 18
# Most labelled texts that a model is fitted on, and the passes over them.
TRAIN_ROWS, EPOCHS = 4000, 4
SCALE = 20.0
# Byte classes of word shapes: letters, capitals and digits; other ASCII bytes stand for themselves.
SHAPE = np.array([97 if b >= 128 or 97 <= b <= 122 else 65 if 65 <= b <= 90 else 48 if 48 <= b <= 57 else b for b in range(256)], np.uint8)


class Model(NamedTuple):
    """Weight of each bucket, and the bias."""

    weights: np.ndarray
    bias: float


def _shapes(run: Run, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each word's shape."""
    kind = SHAPE[run.data]
    new = np.ones(len(kind), bool)
    new[1:] = kind[1:] != kind[:-1]
    new[start] = True
    at = np.concatenate([[0], np.cumsum(new)])
    return span_codes(kind[new], at[start], at[end])


def buckets(run: Run) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature buckets of a run, the text of each, and every text's number of words."""
    found = words(run, lower=False)
    shape = _shapes(run, found.start, found.end)
    pair = np.flatnonzero(found.text[1:] == found.text[:-1])
    again = found.code[pair + 1] == found.code[pair]
    grams = [found.code, shape + np.uint64(1)]
    grams += [np.where(again, np.uint64(3), c[pair] * np.uint64(5) + c[pair + 1]) for c in (found.code, shape + np.uint64(2))]
    spot = (mix(np.concatenate(grams)) % np.uint64(BUCKETS)).astype(np.int64)
    text = np.concatenate([found.text, found.text, found.text[pair], found.text[pair]])
    return spot, text, np.bincount(found.text, minlength=len(run.offsets) - 1)


def train(spots: list[np.ndarray], values: list[np.ndarray], labels: np.ndarray, epochs: int = EPOCHS,
          rate: float = 0.5, smooth: float = 1.0, l1: float = 0.02, l2: float = 0.5) -> Model:
    """FTRL-proximal updates, one text at a time; each text's buckets are distinct."""
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)

    def weights(at):
        w = -(z[at] - np.sign(z[at]) * l1) / ((smooth + np.sqrt(n[at])) / rate + l2)
        return np.where(np.abs(z[at]) <= l1, 0.0, w)

    order = np.random.default_rng(11)
    for _ in range(epochs):
        for i in order.permutation(len(labels)):
            at, x = np.append(spots[i], BUCKETS), np.append(values[i], 1.0)
            w = weights(at)
            slope = (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - labels[i]) * x
            z[at] += slope - (np.sqrt(n[at] + slope**2) - np.sqrt(n[at])) * rate**-1 * w
            n[at] += slope**2
    w = weights(np.arange(BUCKETS + 1))
    return Model(w[:-1], float(w[-1]))


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "quality", train_rows: int = TRAIN_ROWS) -> Model:
    """Fit on at most ``train_rows`` labelled texts, drawn by a hash of their id.

    Tasks turn the drawn texts into sparse features, at most one number a bucket; those
    are collected and trained on in one place.
    """
    labels = labels.where(F.col(label_col).isin(0, 1)).select(id_col, F.col(label_col).cast("int").alias("_label"))
    drawn = sample_rows(labels.dropDuplicates([id_col]), id_col, train_rows)
    texts = docs.select(id_col, text_col).join(F.broadcast(drawn), id_col).select("_label", text_col)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in runs(batch.column(1)):
                spot, text, size = buckets(run)
                key, n = np.unique(text * BUCKETS + spot, return_counts=True)
                first = np.searchsorted(key, np.arange(len(size) + 1) * BUCKETS)
                value = (n * SCALE / size[key // BUCKETS]).astype(np.float32)
                rows = [(key[a:b] % BUCKETS).astype(np.int32).tobytes() for a, b in zip(first, first[1:])]
                yield pa.RecordBatch.from_pydict({
                    "label": batch.column(0).slice(run.first, len(size)),
                    "spots": rows, "x": [value[a:b].tobytes() for a, b in zip(first, first[1:])],
                })

    rows = texts.mapInArrow(build, "label int, spots binary, x binary").collect()
    rows.sort(key=lambda r: (r.spots, r.x, r.label))
    return train([np.frombuffer(r.spots, np.int32) for r in rows], [np.frombuffer(r.x, np.float32) for r in rows],
                 np.array([r.label for r in rows], float))


def score(docs: DataFrame, model: Model, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with the probability of label 1 for every whole text."""
    shared = docs.sparkSession.sparkContext.broadcast((model.weights * SCALE, model.bias))

    @F.arrow_udf("double")
    def rate(texts: pa.Array) -> pa.Array:
        weights, bias = shared.value
        out = np.zeros(len(texts))
        for run in runs(texts):
            spot, text, size = buckets(run)
            total = np.bincount(text, weights[spot], len(size)) / np.maximum(size, 1)
            out[run.first : run.first + len(size)] = 1 / (1 + np.exp(-np.clip(total + bias, -35, 35)))
        return pa.array(out)

    return docs.withColumn(score_col, rate(F.col(text_col)))


def _fitted(spark: SparkSession, docs: DataFrame, root: str) -> Model:
    return fit(docs, table(spark, root, "labels").where(remainder("doc_id", 5) != 0))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document; a fifth of all ids is held out of training."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    scored = score(docs, _fitted(spark, docs, root))
    held_out = (remainder("doc_id", 5) == 0).alias("held_out")
    return scored.select("doc_id", held_out, "score", F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted"))


def drop_low_quality(spark: SparkSession, docs: DataFrame, root: str, least: float = 0.3) -> DataFrame:
    """``docs`` that score at least ``least``, by a model of the labels under ``root``."""
    return score(docs, _fitted(spark, docs, root), score_col="_score").where(F.col("_score") >= least).select(*docs.columns)
