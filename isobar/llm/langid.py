"""Language identification with averaged subword embeddings and a linear softmax.

A text's subwords are its runs of two to four bytes, letters lower-cased and each white
space alike, hashed into buckets. Every bucket has a small embedding; the mean over the
whole text goes through a linear softmax. Embeddings and softmax are trained together by
stochastic gradient descent. On texts kept aside, a temperature makes the probabilities
honest, and a threshold is set below which a prediction counts as unsure.

Defined cases: a null text, or one without a letter, is ``und`` with score 0 and rejected.
Training rows without text or language are left out. Without any training rows every text
is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.llm.frames import remainder, sample_rows, table
from isobar.llm.words import LOWER, SPACE, Run, runs

BUCKETS = 1 << 16
SIZES = (2, 3, 4)
DIMENSIONS = 12
# Most labelled texts that a model is fitted on, and the passes over them.
TRAIN_ROWS, EPOCHS = 3000, 3
# Neutral subwords added to every text, so that a short one gives weaker evidence.
NEUTRAL = 20
# Share of accepted predictions that may be wrong.
ERROR_SHARE = 0.005
UNKNOWN = "und"
FOLDED = np.where(SPACE, 32, LOWER).astype(np.uint32)
LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])


class Model(NamedTuple):
    """Languages, each bucket's share in their logits, the bias, and the calibration."""

    langs: list[str]
    logits: np.ndarray
    bias: np.ndarray
    temperature: float
    threshold: float


def subwords(run: Run) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per subword size, the bucket of every position and how many subwords each text has.

    Positions too close to the end of their text point to the extra bucket ``BUCKETS``.
    """
    byte = FOLDED[run.data]
    left = np.repeat(run.offsets[1:], np.diff(run.offsets)) - np.arange(len(byte))
    code = byte * np.uint32(0x9E3779B1)
    for size in range(2, max(SIZES) + 1):
        code[: 1 - size or None] = (code[: 1 - size or None] ^ (code[: 1 - size or None] >> np.uint32(15))) * np.uint32(0x85EBCA77) + byte[size - 1 :]
        if size in SIZES:
            spot = ((code * np.uint32(0xC2B2AE3D)) >> np.uint32(16)).astype(np.int64)
            spot[left < size] = BUCKETS
            yield spot, np.maximum(np.diff(run.offsets) - size + 1, 0)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def calibrate(logits: np.ndarray, right: np.ndarray, error_share: float) -> tuple[float, float]:
    """Temperature of least log loss, and the score from which at most ``error_share`` are wrong."""
    if not len(logits):
        return 1.0, 0.0
    # One more text of each other language is imagined, so a flawless sample doesn't give certainty.
    doubt = 1 / (len(right) + 2)

    def loss(t):
        log_p = np.log(_softmax(logits / t) + 1e-12)
        return -((1 - doubt) * log_p[np.arange(len(right)), right] + doubt * log_p.mean(axis=1)).mean()

    temperature = float(min(np.geomspace(0.25, 8, 26), key=loss))
    p = _softmax(logits / temperature)
    score, wrong = p.max(axis=1), p.argmax(axis=1) != right
    order = np.argsort(-score)
    fine = np.flatnonzero(np.cumsum(wrong[order]) <= error_share * np.arange(1, len(order) + 1))
    return temperature, float(score[order[fine[-1]]]) if len(fine) else 1.0


def train(spots: list[np.ndarray], counts: list[np.ndarray], langs: list[str], epochs: int = EPOCHS,
          rate: float = 2.0, error_share: float = ERROR_SHARE) -> Model:
    """Gradient descent over one text at a time; every fifth text serves calibration only."""
    names = sorted(set(langs))
    if not names:
        return Model([], np.zeros((BUCKETS + 1, 1), np.float32), np.zeros(1), 1.0, 1.0)
    right = np.array([names.index(x) for x in langs])
    draw = np.random.default_rng(5)
    embed = draw.normal(0, 0.1, (BUCKETS + 1, DIMENSIONS))
    embed[BUCKETS] = 0
    out, bias = np.zeros((DIMENSIONS, len(names))), np.zeros(len(names))
    share = [c / (c.sum() + NEUTRAL) for c in counts]
    fitted = np.flatnonzero(np.arange(len(right)) % 5 != 4)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in draw.permutation(fitted):
            mean = share[i] @ embed[spots[i]]
            slope = _softmax(mean @ out + bias)
            slope[right[i]] -= 1
            back = out @ slope
            out -= step * np.outer(mean, slope)
            bias -= 0.05 * step * slope
            # Shares are small, so embeddings take longer steps than the softmax.
            embed[spots[i]] -= step * 50 * share[i][:, None] * back
    logits = embed @ out
    aside = [i for i in range(4, len(right), 5)]
    tested = np.array([share[i] @ logits[spots[i]] + bias for i in aside]).reshape(-1, len(names))
    return Model(names, logits.astype(np.float32), bias, *calibrate(tested, right[aside], error_share))


def fit(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", train_rows: int = TRAIN_ROWS) -> Model:
    """Fit on at most ``train_rows`` labelled texts, drawn by a hash of their id.

    Tasks count the subwords of the drawn texts; at most one number a bucket is collected.
    """
    docs = docs.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in runs(batch.column(1), 1):  # one text at a time
                found = np.concatenate([spot for spot, _ in subwords(run)])
                spot, n = np.unique(found[found < BUCKETS], return_counts=True)
                lang = batch.column(0).slice(run.first, 1)
                yield pa.RecordBatch.from_pydict({"lang": lang, "spots": [spot.astype(np.int32).tobytes()], "n": [n.astype(np.int32).tobytes()]})

    drawn = sample_rows(docs, id_col, train_rows).select(lang_col, text_col)
    rows = drawn.mapInArrow(build, "lang string, spots binary, n binary").collect()
    rows = sorted((r for r in rows if r.spots), key=lambda r: (r.spots, r.n, r.lang))
    return train([np.frombuffer(r.spots, np.int32) for r in rows], [np.frombuffer(r.n, np.int32) for r in rows], [r.lang for r in rows])


def identify(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, its calibrated ``score``, and whether the prediction is ``accepted``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double, accepted: boolean>")
    def predict(texts: pa.Array) -> pa.Array:
        langs, logits, bias, temperature, threshold = shared.value
        names = np.array([*langs, UNKNOWN], object)
        best, score = np.full(len(texts), len(langs)), np.zeros(len(texts))
        for run in runs(texts) if langs else ():
            here = slice(run.first, run.first + len(run.offsets) - 1)
            filled = np.flatnonzero(np.diff(run.offsets))
            total, size = np.zeros((len(run.offsets) - 1, len(langs))), 0
            for spot, n in subwords(run):
                size = size + n
                if len(filled):
                    for k in range(len(langs)):
                        total[filled, k] += np.add.reduceat(logits[:, k][spot], run.offsets[filled], dtype=np.float64)
            p = _softmax((total / (size + NEUTRAL)[:, None] + bias) / temperature)
            spelled = np.zeros(len(run.offsets) - 1, bool)
            if len(filled):
                spelled[filled] = np.logical_or.reduceat(LETTER[run.data], run.offsets[filled])
            for i in np.flatnonzero(~spelled):
                spelled[i] = any(c.isalpha() for c in run.data[run.offsets[i] : run.offsets[i + 1]].tobytes().decode())
            best[here] = np.where(spelled, p.argmax(axis=1), len(langs))
            score[here] = np.where(spelled, p.max(axis=1), 0)
        accepted = (best < len(langs)) & (score >= threshold)
        return pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(score), pa.array(accepted)], ["lang", "score", "accepted"])

    found = docs.withColumn("_found", predict(F.col(text_col)))
    named = {"lang_pred": F.col("_found.lang"), "score": F.col("_found.score"), "accepted": F.col("_found.accepted")}
    return found.withColumns(named).drop("_found")


def language_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document; a quarter of all ids is held out of training."""
    docs = table(spark, root, "documents")
    part = remainder("doc_id", 4)
    model = fit(docs.where(part != 2))
    return identify(docs.select("doc_id", (part == 2).alias("held_out"), "text"), model).drop("text")
