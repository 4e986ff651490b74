"""Words, shingles and character windows of whole texts, hashed with NumPy.

Texts arrive in Arrow batches. Each batch is cut into runs of texts of about two million
bytes, whose words are found and hashed together on their UTF-8 bytes. A text is never
cut, so a longer one makes a run of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

RUN_BYTES = 1 << 21
# Space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
# Bytes with A-Z turned into a-z.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)


class Run(NamedTuple):
    """Texts ``first`` to ``first + len(offsets) - 2`` of a batch: their bytes, and where each begins and ends."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words of a run in order: byte positions, hash, and the text each belongs to."""

    start: np.ndarray
    end: np.ndarray
    code: np.ndarray
    text: np.ndarray


def runs(column: pa.Array, run_bytes: int = RUN_BYTES) -> Iterator[Run]:
    """The texts of an Arrow column in runs; a null text counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, where, data = column.buffers()
    at = np.frombuffer(where, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    lo = 0
    while lo < len(column):
        hi = max(lo + 1, int(np.searchsorted(at, at[lo] + run_bytes, "right")) - 1)
        yield Run(lo, data[at[lo] : at[hi]], at[lo : hi + 1] - at[lo])
        lo = hi


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i modulo 2**64 for i up to ``n``."""
    if len(_powers["up"]) < n + 1:
        size = max(n + 1, RUN_BYTES + 1)
        for key, base in (("up", BASE), ("down", INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[key] = np.cumprod(steps)
    return _powers["up"], _powers["down"]


def span_codes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte span; equal bytes have equal hashes."""
    up, down = powers(len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=total[1:])
    return mix((total[end] - total[start]) * down[start])


def spans(run: Run, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the longest stretches of the bytes marked in ``inside`` begin and end; none crosses into the next text."""
    inside = inside[run.data]
    edge = np.zeros(len(run.data) + 1, bool)
    edge[run.offsets] = True
    start = inside.copy()
    start[1:] &= ~inside[:-1] | edge[1:-1]
    end = inside.copy()
    end[:-1] &= ~inside[1:] | edge[1:-1]
    return np.flatnonzero(start), np.flatnonzero(end) + 1


def text_of(run: Run, at: np.ndarray) -> np.ndarray:
    """The text that each byte position belongs to."""
    return np.searchsorted(run.offsets, at, "right") - 1


def words(run: Run, lower: bool = True) -> Words:
    """Words between white space, hashed after turning A-Z into a-z where ``lower`` is set."""
    start, end = spans(run, ~SPACE)
    return Words(start, end, span_codes(LOWER[run.data] if lower else run.data, start, end), text_of(run, start))


def shingles(found: Words, width: int, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every ``width`` words in a row, and where each text's shingles begin.

    A text with fewer words, but at least one, has one shingle: all its words.
    """
    n = np.bincount(found.text, minlength=texts)
    first = np.concatenate([[0], np.cumsum(n)])
    weight = [np.uint64(pow(BASE, 3 * k + 5, 1 << 64)) for k in range(width)]
    padded = np.concatenate([found.code, np.zeros(width, np.uint64)])
    left = first[found.text + 1] - np.arange(len(found.text))  # words from here to the text's end
    code = np.zeros(len(found.text), np.uint64)
    for k in range(width):
        code += np.where(left > k, padded[k : k + len(code)] * weight[k], np.uint64(0))
    short = n[found.text] < width
    keep = (left >= width) | (short & (left == n[found.text]))
    code = mix(code + short * n[found.text].astype(np.uint64))
    return code[keep], np.concatenate([[0], np.cumsum(np.bincount(found.text[keep], minlength=texts))])


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text in turn, its distinct shingle hashes in rising order."""
    for run in runs(column):
        texts = len(run.offsets) - 1
        code, first = shingles(words(run), width, texts)
        for k in range(texts):
            yield np.unique(code[first[k] : first[k + 1]])
