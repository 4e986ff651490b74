"""Secret scanning: fixed patterns, and a linear-chain conditional random field for what they miss.

Patterns find assigned passwords and tokens, access keys and long hexadecimal strings. The
random field tags the tokens of a text as begin, inside or outside of a secret by their
shape, the words beside them and the kind of text, and is decoded by Viterbi. It learns from
what the patterns find in a sample, and then also finds secrets that no pattern describes.
Every token of a text is scored. Where a token's score for outside exceeds all that its
neighbours could make up for, it is outside on every best path; such tokens cut a text into
stretches that are decoded side by side, without changing the result.

Defined cases: a null text counts as empty; positions count code points, the end is exclusive.
A learned secret goes on across marks such as ``!`` or ``$``, but not across white space, quotes,
commas or brackets unless its tokens are tagged as one. Learned spans that touch a pattern's span
are left out. A column named ``secrets`` is replaced.
"""

from __future__ import annotations

import bisect
import functools
import itertools
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.llm.frames import table
from isobar.llm.words import LOWER, Run, runs, span_codes, spans, text_of
from isobar.session import materialize

KINDS = ("assign", "access", "hex", "learned")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
LEAST_ASSIGN, LEAST_ACCESS, LEAST_HEX = 6, 20, 24
# Where a text may hold an assigned secret, for drawing examples.
ASSIGN_LIKE = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]"""
LESSONS = pa.schema({"features": pa.binary(), "state": pa.binary()})
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "api")
HEX = np.isin(np.arange(256), [*range(48, 58), *range(97, 103)])
# Letters, digits and the bytes of non-ASCII characters.
WORD = np.isin(np.arange(256), [*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)])
# White space, quotes, commas, semicolons and brackets end what is written in one piece.
BREAK = np.isin(np.arange(256), [*range(33), *b"\"'`,;()[]{}<>"])
DIGIT, CAPITAL, SMALL = (np.isin(np.arange(256), range(lo, hi)) for lo, hi in ((48, 58), (65, 91), (97, 123)))
# Longer words are several tokens, so that long secrets show how a secret goes on.
TOKEN_BYTES = 16
OUTSIDE, BEGIN, INSIDE = 0, 1, 2
# Buckets of neighbouring words; each feature below has its own range of numbers.
WORDS = 1 << 10
SHAPES = 128
FEATURES = SHAPES + 2 * WORDS
COLUMNS = 10
# Columns of the features for the byte before a token and the words around it, and their values where there is nothing.
BESIDE, NOTHING_BESIDE = [6, 7, 8], [94, SHAPES, SHAPES + WORDS]
# Texts that the field is fitted on, a quarter of them for each pattern, and gradient steps.
TRAIN_ROWS, STEPS = 2000, 100
# Tokens in a row that make a lesson, and the most lessons with a secret from one text; two more have none.
LESSON, SECRET_LESSONS = 24, 2


class Model(NamedTuple):
    """Score of each feature and state, and of each step from state to state."""

    emit: np.ndarray
    step: np.ndarray


class Tokens(NamedTuple):
    """Tokens of a run: bounds of the word each belongs to, its text, what parts it from the token before, and features.

    ``gap`` is 0 within a word, 1 after marks only, and 2 after a break or at the start of a text.
    """

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    gap: np.ndarray
    features: list[np.ndarray]


def tokens_of(run: Run) -> Tokens:
    """All tokens of a run, with the numbers of their features."""
    start, end = spans(run, WORD)
    count = lambda mask: np.concatenate([[0], np.cumsum(mask[run.data], dtype=np.int32)])
    digits, breaks = count(DIGIT), count(BREAK)
    within = lambda c: c[end] - c[start]
    size, d, capitals, small = end - start, within(digits), within(count(CAPITAL)), within(count(SMALL))
    text = text_of(run, start)
    code = (span_codes(LOWER[run.data], start, end) % np.uint64(WORDS)).astype(np.int16)
    same = np.concatenate([[False], text[1:] == text[:-1], [False]])[: len(text) + 1]
    gap = np.full(len(start), 2, np.int8)
    gap[1:][same[1:-1] & (breaks[start[1:]] == breaks[end[:-1]])] = 1
    kind = DIGIT[run.data] + 2 * CAPITAL[run.data] + 4 * SMALL[run.data]
    turns = np.concatenate([[0], np.cumsum(kind[1:] != kind[:-1], dtype=np.int32)])
    dense = np.minimum(20 * np.diff(digits[run.offsets]) // np.maximum(np.diff(run.offsets), 1), 3)
    before = run.data[np.maximum(start - 1, 0)]
    length = np.minimum(np.log2(np.maximum(size, 1)).astype(np.int16), 7)
    mixed = (d > 0) + 2 * (capitals > 0) + 4 * (small > 0)
    columns = [
        length,
        8 + 8 * length + mixed,
        72 + np.minimum(8 * d // size, 7),
        80 + np.minimum(8 * (turns[end - 1] - turns[start]) // size, 7),
        88 + (within(count(HEX)) == size),
        90 + dense[text],
        94 + np.searchsorted([33, 34, 35, 39, 40, 58, 59, 61, 62], before, "right"),
        SHAPES + np.where(same[:-1], np.roll(code, 1), 0),
        SHAPES + WORDS + np.where(same[1:], np.roll(code, -1), 0),
    ]
    pieces = -(-size // TOKEN_BYTES)
    first = np.cumsum(pieces) - pieces
    spread = lambda x: np.repeat(x, pieces)
    parted = np.zeros(int(pieces.sum()), np.int8)
    parted[first] = gap
    features = [spread(c.astype(np.int16)) for c in columns] + [(104 + parted).astype(np.int16)]
    return Tokens(spread(start), spread(end), spread(text), parted, features)


def score(features: list[np.ndarray], emit: np.ndarray) -> np.ndarray:
    """Score of every state for every token."""
    total = np.zeros((len(features[0]), 3))
    for column in features:
        total += emit[column]
    return total


def _stretches(joined: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First token of every stretch and its length, longest first."""
    first = np.flatnonzero(~joined)
    size = np.diff(np.append(first, len(joined)))
    order = np.argsort(-size, kind="stable")
    return first[order], size[order]


def viterbi(scores: np.ndarray, step: np.ndarray, joined: np.ndarray) -> np.ndarray:
    """The best state of every token; all stretches advance together, outside before and after."""
    state, back = np.zeros(len(scores), np.int8), np.zeros((len(scores), 3), np.int8)
    if not len(scores):
        return state
    first, size = _stretches(joined)
    best = np.empty_like(scores)
    best[first] = scores[first] + step[OUTSIDE]
    for k in range(1, size[0]):
        at = first[: np.searchsorted(-size, -k, "left")] + k
        ways = best[at - 1][:, :, None] + step
        back[at] = ways.argmax(axis=1)
        best[at] = ways.max(axis=1) + scores[at]
    last = first + size - 1
    state[last] = (best[last] + step[:, OUTSIDE]).argmax(axis=1)
    for k in range(1, size[0]):
        at = last[: np.searchsorted(-size, -k, "left")] - k
        state[at] = back[at + 1, state[at + 1]]
    return state


def surely_outside(scores: np.ndarray, step: np.ndarray) -> np.ndarray:
    """Tokens that are outside on every best path, whatever their neighbours are.

    Turning such a token to outside, and a next one from inside to begin, always gains more by
    the tokens' own scores than the steps between up to four states can lose.
    """
    lost = 0.0
    for s, p, n, q in itertools.product((BEGIN, INSIDE), range(3), range(3), range(3)):
        if (p, s) == (OUTSIDE, INSIDE) or (n, q) == (OUTSIDE, INSIDE):
            continue  # no best path has this step
        m = BEGIN if n == INSIDE else n
        lost = max(lost, step[p, s] + step[s, n] + step[n, q] - step[p, OUTSIDE] - step[OUTSIDE, m] - step[m, q])
    after = np.append(np.maximum(scores[1:, INSIDE] - scores[1:, BEGIN], 0), 0)[: len(scores)]
    return scores[:, OUTSIDE] - scores[:, 1:].max(axis=1) > lost + after


def decode(tokens: Tokens, model: Model) -> np.ndarray:
    """The state of every token on the best path."""
    scores = score(tokens.features, model.emit)
    open_ = np.flatnonzero(~surely_outside(scores, model.step))
    joined = np.append(False, (np.diff(open_) == 1) & (tokens.text[open_[1:]] == tokens.text[open_[:-1]]))[: len(open_)]
    state = np.zeros(len(scores), np.int8)
    state[open_] = viterbi(scores[open_], model.step, joined)
    return state


def _sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def train(features: np.ndarray, joined: np.ndarray, state: np.ndarray, steps: int = STEPS, rate: float = 0.5, l2: float = 1e-4) -> Model:
    """Raise the likelihood of the given states by adaptive gradient steps over all stretches at once."""
    forbidden = np.zeros((3, 3))
    forbidden[OUTSIDE, INSIDE] = -50
    emit, step = np.zeros((FEATURES, 3)), np.zeros((3, 3))
    if not len(features):
        emit[0:8, OUTSIDE] = 1
        return Model(emit, step + forbidden)
    first, size = _stretches(joined)
    last = first + size - 1
    held = [np.zeros_like(emit) + 1e-6, np.zeros_like(step) + 1e-6]
    columns = [c.astype(np.int64) for c in features.T]
    per_feature = lambda x: np.stack([sum(np.bincount(c, x[:, k], FEATURES) for c in columns) for k in range(3)], axis=1)
    seen_emit = per_feature(np.eye(3)[state])
    pairs = np.flatnonzero(joined)
    seen_step = np.zeros((3, 3))
    np.add.at(seen_step, (state[pairs - 1], state[pairs]), 1)
    np.add.at(seen_step, (np.zeros(len(first), int), state[first]), 1)
    np.add.at(seen_step, (state[last], np.zeros(len(last), int)), 1)
    for _ in range(steps):
        scores, moves = score(columns, emit), step + forbidden
        ahead, behind = np.zeros_like(scores), np.zeros_like(scores)
        ahead[first] = scores[first] + moves[OUTSIDE]
        behind[last] = moves[:, OUTSIDE]
        for k in range(1, size[0]):
            n = np.searchsorted(-size, -k, "left")
            at, to = first[:n] + k, last[:n] - k
            ahead[at] = _sum(ahead[at - 1][:, :, None] + moves, 1) + scores[at]
            behind[to] = _sum(moves + (scores[to + 1] + behind[to + 1])[:, None, :], 2)
        whole = np.zeros(len(scores))
        whole[first] = _sum(ahead[last] + moves[:, OUTSIDE], 1)
        whole = whole[first][np.argsort(first)].repeat(size[np.argsort(first)])
        likely = np.exp(ahead + behind - whole[:, None])
        want_emit = per_feature(likely)
        both = np.exp(ahead[pairs - 1][:, :, None] + moves + (scores[pairs] + behind[pairs])[:, None, :] - whole[pairs][:, None, None]).sum(axis=0)
        both[OUTSIDE] += likely[first].sum(axis=0)
        both[:, OUTSIDE] += likely[last].sum(axis=0)
        for weights, slope, h in ((emit, seen_emit - want_emit, held[0]), (step, seen_step - both, held[1])):
            slope = slope - l2 * len(features) * weights
            h += slope**2
            weights += rate * slope / np.sqrt(h)
    return Model(emit, step + forbidden)


class Span(NamedTuple):
    """A found secret in code points; ``value`` is where it begins itself, after the name that it is assigned to."""

    start: int
    kind: int
    end: int
    value: int


def pattern_spans(text: str) -> list[Span]:
    """Assigned secrets and access keys."""
    found = []
    folded = text.lower()
    if any(w in folded for w in ASSIGN_WORDS):
        found += [Span(m.start(), 0, m.end(), m.start(2)) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_ASSIGN]
    if "AKIA" in text:
        found += [Span(m.start(), 1, m.end(), m.start()) for m in ACCESS.finditer(text) if len(m[0]) >= LEAST_ACCESS]
    return found


def _patterns(run: Run, texts: list[str | None]) -> tuple[list[list[Span]], np.ndarray]:
    """Spans of all patterns in every text of a run, and the code points before each byte."""
    points = np.concatenate([[0], np.cumsum((run.data & 0xC0) != 0x80)])
    found = [pattern_spans(t or "") for t in texts]
    start, end = spans(run, HEX)
    for a, b in zip(start[end - start >= LEAST_HEX], end[end - start >= LEAST_HEX]):
        k = int(np.searchsorted(run.offsets, a, "right")) - 1
        a, b = (int(points[x] - points[run.offsets[k]]) for x in (a, b))
        found[k].append(Span(a, 2, b, a))
    return found, points


def taught_states(tokens: Tokens, points: np.ndarray, found: list[Span]) -> np.ndarray:
    """States of one text's tokens by its pattern spans: a secret's first token begins it, the others are inside."""
    state = np.zeros(len(tokens.start), np.int8)
    starts, ends = points[tokens.start], points[tokens.end]
    for span in sorted(found, key=lambda s: (s.value, -s.end)):
        lo, hi = np.searchsorted(ends, span.value, "right"), np.searchsorted(starts, span.end, "left")
        if lo < hi and state[lo] == OUTSIDE:
            state[lo] = BEGIN
        state[lo:hi][state[lo:hi] == OUTSIDE] = INSIDE
    return state


def _lessons(tokens: Tokens, state: np.ndarray) -> list[int]:
    """Where the lessons of a text begin: some with a secret, the one with most digits of the others, and a middle one."""
    at = np.arange(0, len(state), LESSON)
    if not len(at):
        return []
    secret = np.add.reduceat(state > 0, at) > 0
    some, none = at[secret], at[~secret]
    picked = {int(some[i]) for i in np.linspace(0, len(some) - 1, SECRET_LESSONS).astype(int)} if len(some) else set()
    if len(none):
        digits = np.add.reduceat(tokens.features[2].astype(np.int64) - 72, at)[~secret]
        picked |= {int(none[digits.argmax()]), int(none[len(none) // 2])}
    return sorted(picked)


def fit(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", train_rows: int = TRAIN_ROWS) -> Model:
    """Fit on at most ``train_rows`` ids' texts, drawn by a hash of the id: a quarter for each pattern, and a quarter of all.

    Tasks turn the drawn texts into a few lessons each, features and states of ``LESSON`` tokens in a row, which are
    collected. Lessons have a fixed size, however long a text is.
    """
    text = F.col(text_col)
    marks = [text.rlike(ASSIGN_LIKE), text.contains("AKIA"), text.rlike("[0-9a-f]{24}"), F.lit(True)]
    marked = materialize(docs.where(text.isNotNull()).select(F.col(id_col).alias("id"), *(m.alias(f"m{k}") for k, m in enumerate(marks))))
    order = F.xxhash64(F.col("id").cast("string"))
    drawn = [marked.where(f"m{k} and id is not null").select("id").distinct().orderBy(order, "id").limit(train_rows // 4) for k in range(4)]
    chosen = functools.reduce(DataFrame.union, drawn).distinct()

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in runs(batch.column(0), 1):  # one text at a time
                found, points = _patterns(run, batch.column(0).slice(run.first, 1).to_pylist())
                tokens = tokens_of(run)
                state = taught_states(tokens, points, found[0])
                rows = []
                for at in _lessons(tokens, state):
                    told = state[at : at + LESSON].copy()
                    told[0] = BEGIN if told[0] else OUTSIDE  # a lesson may start within a secret
                    rows.append((np.stack([c[at : at + LESSON] for c in tokens.features], axis=1).tobytes(), told.tobytes()))
                yield pa.RecordBatch.from_pydict({"features": [r[0] for r in rows], "state": [r[1] for r in rows]}, LESSONS)

    texts = docs.select(F.col(id_col).alias("id"), text.alias("text")).join(F.broadcast(chosen), "id", "left_semi").select("text")
    rows = sorted(texts.mapInArrow(build, "features binary, state binary").distinct().collect())
    state = np.frombuffer(b"".join(r["state"] for r in rows), np.int8)
    joined = np.ones(len(state), bool)
    joined[np.cumsum([0, *(len(r["state"]) for r in rows)])[:-1]] = False
    features = np.frombuffer(b"".join(r["features"] for r in rows), np.int16).reshape(-1, COLUMNS)
    # Every lesson is taught again without what stands beside its tokens, so that their shape alone can tell a secret.
    alone = features.copy()
    alone[:, BESIDE] = NOTHING_BESIDE
    return train(np.concatenate([features, alone]), np.tile(joined, 2), np.tile(state, 2))


def learned_spans(tokens: Tokens, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last token of every secret that the states tell."""
    inside = state > 0
    before = np.append(False, inside[:-1])[: len(state)]
    # Marks don't part a secret, whichever way its next token is tagged.
    goes_on = inside & before & ((tokens.gap < 2) | (state == INSIDE))
    first = np.flatnonzero(inside & ~goes_on)
    last = np.flatnonzero(inside & ~np.append(goes_on[1:], False)[: len(state)])
    return first, last


def find_secrets(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """``docs`` with ``secrets``: kind, start and end of every span in the whole text, in order."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def scan(texts: pa.Array) -> pa.Array:
        out = []
        for run in runs(texts):
            found, points = _patterns(run, texts.slice(run.first, len(run.offsets) - 1).to_pylist())
            tokens = tokens_of(run)
            known = [sorted(f) for f in found]
            reach = [list(itertools.accumulate((s.end for s in f), max)) for f in known]
            for i, j in zip(*learned_spans(tokens, decode(tokens, shared.value))):
                k = int(tokens.text[i])
                a, b = (int(points[x] - points[run.offsets[k]]) for x in (tokens.start[i], tokens.end[j]))
                earlier = bisect.bisect_left(known[k], (b,))  # pattern spans that start before this one ends
                if not earlier or reach[k][earlier - 1] <= a:
                    found[k].append(Span(a, 3, b, a))
            out += [[{"kind": KINDS[s.kind], "start": s.start, "end": s.end} for s in sorted(f)] for f in found]
        return pa.array(out, pa.list_(pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})))

    return docs.withColumn("secrets", scan(F.col(text_col)))


def secret_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its number of secrets per pattern, and all spans."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    found = find_secrets(docs, fit(docs)).drop("text")
    line = lambda spans_: F.array_join(F.transform(spans_, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("secrets", lambda s: s["kind"] != KINDS[3])
    return found.select(
        "doc_id", *(number(k).alias(f"n_{k}") for k in KINDS[:3]), F.sha2(line(base), 256).alias("base_sha256"), line(F.col("secrets")).alias("spans")
    )
