"""Cross-tokenizer alignment: which tokens of one tokenizer cover the same bytes as those of another.

Two tokenizers cut the same text at different places. Where both cut, a group of tokens ends.
Most groups are one token against one, and then the index shift between the two lists of token
ends stays as it is. So the lists are compared at the current shift in stretches of doubling
length, which jumps over such runs. Where they differ, single steps find the next common end,
and the shift is updated. Each tokenizer encodes many texts before the other one does, as it
is faster while its tables stay in the processor's cache.

The texts are those that both tokenizers give back unchanged, with the one space that the piece
tokenizer puts in front. Special tokens have no meaning inside a text.

Defined cases: a null or empty text, or one that either tokenizer would change, has no tokens.
Columns named like the results are replaced. Every row is aligned on its own.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from isobar.llm.frames import table
from isobar.llm.words import runs
from isobar.session import materialize

# How the byte tokenizer cuts a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_SPACE = re.compile(r"\s{1000}")
SPACE_MARK = "▁"


class Tokenizers(NamedTuple):
    """Both tokenizers, and the bytes of each of their tokens."""

    a: tiktoken.Encoding
    b: sentencepiece.SentencePieceProcessor
    a_bytes: list[bytes]
    b_bytes: list[bytes]
    a_size: np.ndarray
    b_size: np.ndarray
    a_file: bytes


class Alignment(NamedTuple):
    """Token ids of both tokenizers, and how many of each come before the end of each group."""

    a_ids: np.ndarray
    b_ids: np.ndarray
    a_ends: np.ndarray
    b_ends: np.ndarray


@lru_cache(maxsize=2)
def load(byte_bpe: bytes, pieces: bytes) -> Tokenizers:
    """Tokenizers from the contents of a byte-level BPE file (JSON) and a piece model; kept for the worker's next tasks."""
    # In the file each byte is written as a character; those that don't print are moved to 256 and up.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = sorted(set(range(256)) - set(shown))
    byte_of = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}
    model = json.loads(byte_bpe)
    special = {t["content"] for t in model["added_tokens"]}
    ranks = {bytes(map(byte_of.__getitem__, t)): i for t, i in model["model"]["vocab"].items() if t not in special}
    a_bytes = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        a_bytes[i] = token
    b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
    b_bytes = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace(SPACE_MARK, " ").encode() for i, p in enumerate(map(b.id_to_piece, range(len(b))))]
    return Tokenizers(tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), b, a_bytes, b_bytes, *(np.array(list(map(len, x))) for x in (a_bytes, b_bytes)), byte_bpe)


@lru_cache(maxsize=2)
def _patient(byte_bpe: bytes) -> Tokenizer:
    found = Tokenizer.from_str(byte_bpe.decode())
    found.encode_special_tokens = True
    return found


def byte_tokens(text: str, both: Tokenizers) -> list[int]:
    """Ids of the byte tokenizer. Its fast form can't cut very long white space; such texts take the slower one."""
    if LONG_SPACE.search(text):
        return _patient(both.a_file).encode(text, add_special_tokens=False).ids
    return both.a.encode_ordinary(text)


def equal_runs(a: np.ndarray, b: np.ndarray) -> tuple[list[int], list[int], list[int]]:
    """Stretches in which two rising arrays with the same last value are equal: where each begins in ``a`` and in ``b``, and its length."""
    end = len(a)
    # The arrays differ behind their ends, which stops every run there.
    a_data, b_data = np.append(a, -1).astype("<i4").tobytes(), np.append(b, -2).astype("<i4").tobytes()
    a, b = memoryview(a_data).cast("i"), memoryview(b_data).cast("i")
    number = int.from_bytes
    a_starts, b_starts, sizes = [], [], []
    i = j = 0
    while i < end:
        if a[i] == b[j]:
            at, to, step = 4 * i, 4 * j, 64
            while not (differ := number(a_data[at : at + step], "little") ^ number(b_data[to : to + step], "little")):
                at, to, step = at + step, to + step, 2 * step
            # The lowest bit that differs lies in the first value that does.
            size = at // 4 - i + ((differ & -differ).bit_length() - 1) // 32
            a_starts.append(i)
            b_starts.append(j)
            sizes.append(size)
            i, j = i + size, j + size
        elif a[i] < b[j]:
            i += 1
        else:
            j += 1
    return a_starts, b_starts, sizes


def shared_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where two rising arrays with the same last value hold equal values: the positions after them in each array."""
    a_starts, b_starts, sizes = (np.array(x, np.int64) for x in equal_runs(a, b))
    before = np.cumsum(sizes) - sizes
    count = np.arange(1, sizes.sum() + 1)
    return count + np.repeat(a_starts - before, sizes), count + np.repeat(b_starts - before, sizes)


def common_ends(a: list[int], b: list[int]) -> tuple[list[int], list[int]]:
    """``shared_ends`` of lists."""
    a_ends, b_ends = shared_ends(np.array(a), np.array(b))
    return a_ends.tolist(), b_ends.tolist()


def piece_tokens(text: str, both: Tokenizers) -> list[int]:
    """Ids of the piece tokenizer; none if it changes the text."""
    ids = both.b.encode(text)
    return ids if b"".join(map(both.b_bytes.__getitem__, ids)) == (" " + text).encode() else []


def align_texts(texts: list[str], both: Tokenizers) -> Iterator[Alignment]:
    """For each text the tokens of both tokenizers, and how many tokens of each come before the end of each group."""
    # The byte tokenizer gives back any text; the piece tokenizer may change it.
    b_ids = [np.array(piece_tokens(t, both) if t else [], np.int32) for t in texts]
    a_ids = [np.array(byte_tokens(" " + t, both) if len(b) else [], np.int32) for t, b in zip(texts, b_ids)]
    for a, b in zip(a_ids, b_ids):
        ends = shared_ends(np.cumsum(both.a_size[a]), np.cumsum(both.b_size[b]))
        yield Alignment(a, b, *(x.astype(np.int32) for x in ends))


def align(text: str, both: Tokenizers) -> Alignment:
    """The alignment of one text."""
    return next(align_texts([text], both))


def describe_alignments(docs: DataFrame, byte_bpe: str, pieces: str, describe: Callable[[Alignment], tuple], schema: str, text_col: str = "text") -> DataFrame:
    """``docs`` with the columns of ``schema``, which ``describe`` derives from the alignment of each text.

    ``byte_bpe`` and ``pieces`` name the tokenizers' files, which are sent to the tasks.
    """
    files = []
    for path in (byte_bpe, pieces):
        with open(path, "rb") as file:
            files.append(file.read())
    shared = docs.sparkSession.sparkContext.broadcast(files)
    added = StructType.fromDDL(schema)
    docs = docs.select(F.col(text_col).alias("_text"), *(c for c in docs.columns if c not in added.names))
    kept, types = docs.columns[1:], to_arrow_schema(added)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = load(*shared.value)
        for batch in batches:
            for run in runs(batch.column(0)):  # pieces of about two million bytes, which keeps their tokens few
                texts = [run.data[i:j].tobytes().decode() for i, j in zip(run.offsets, run.offsets[1:])]
                found = zip(*map(describe, align_texts(texts, both)), strict=True)
                columns = [pa.array(c, t.type) for c, t in zip(found, types, strict=True)]
                yield pa.RecordBatch.from_arrays(batch.slice(run.first, len(texts)).columns[1:] + columns, [*kept, *types.names])

    return docs.mapInArrow(build, StructType([*docs.schema.fields[1:], *added.fields]))


def align_tokens(docs: DataFrame, byte_bpe: str, pieces: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``a_ids``, ``b_ids``, ``a_ends`` and ``b_ends``: the tokens of both, and where groups end."""
    return describe_alignments(docs, byte_bpe, pieces, tuple, "a_ids array<int>, b_ids array<int>, a_ends array<int>, b_ends array<int>", text_col)


@lru_cache(maxsize=1)
def _digits(ids: int) -> np.ndarray:
    """All numbers below ``ids`` as eight characters: their decimal digits with zero bytes behind."""
    return np.arange(ids).astype("S8").view(np.uint64)


def groups_text(found: Alignment) -> bytes:
    """Groups as text: ids joined by commas, both sides by ``|``, and groups by ``;``. Ids have up to seven digits."""
    a_size, b_size = (np.diff(ends, prepend=0) for ends in (found.a_ends, found.b_ends))
    a_at = np.arange(len(found.a_ids)) + np.repeat(found.b_ends - b_size, a_size)
    b_at = np.arange(len(found.b_ids)) + np.repeat(found.a_ends, b_size)
    text = np.empty(len(a_at) + len(b_at), np.uint64)
    for at, ids in ((a_at, found.a_ids), (b_at, found.b_ids)):
        text[at] = _digits(1 << 16)[ids] if ids.max(initial=0) < 1 << 16 else ids.astype("S8").view(np.uint64)
    mark = text.view(np.uint8)[7::8]  # the last character of each id
    mark[:] = ord(",")
    mark[a_at[found.a_ends - 1]], mark[b_at[found.b_ends - 1]] = ord("|"), ord(";")
    return text.tobytes().translate(None, b"\0")[:-1]


def links(found: Alignment) -> np.ndarray:
    """The pairs of tokens that end together, one for each group, as numbers: a's id * 2**32 + b's id."""
    return (found.a_ids[found.a_ends - 1].astype(np.int64) << 32) + found.b_ids[found.b_ends - 1]


def count_links(aligned: DataFrame) -> DataFrame:
    """How often each pair of tokens ends together in all documents: pair, n, and whether no other ``a`` does so more often with its ``b``.

    One token's bytes then end with the other's, so there are no more pairs than the two
    vocabularies have bytes.
    """
    counts = materialize(aligned.select(F.explode("links").alias("pair")).groupBy("pair").agg(F.count("*").alias("n")))
    b = (F.col("pair") % (1 << 32)).alias("b")
    most = counts.groupBy(b).agg(F.max("n").alias("most"))
    return counts.select("*", b).join(most, "b").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def link_sums(links: pa.ListArray, pair: np.ndarray, n: np.ndarray, best: np.ndarray, rows: int = 256) -> np.ndarray:
    """For each text, how many of its links are ``best``, and the sum of their ``n``; ``pair`` is sorted.

    The texts are taken ``rows`` at a time, as a batch can hold millions of links.
    """
    sums = np.zeros((2, len(links)), np.int64)
    for first in range(0, len(links), rows):
        part = links.slice(first, rows)
        at = np.searchsorted(pair, part.flatten().to_numpy())
        cut = part.offsets.to_numpy() - part.offsets[0].as_py()
        for total, x in zip(sums, (best, n)):
            total[first : first + rows] = np.diff(np.concatenate([[0], np.cumsum(x[at], dtype=np.int64)])[cut])
    return sums


def score_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """``aligned`` with ``n_best`` and ``count_sum``: its links whose pair is the most frequent for their ``b``, and the sum of their counts."""
    found = counts.orderBy("pair").toArrow()
    shared = aligned.sparkSession.sparkContext.broadcast([found[c].to_numpy() for c in ("pair", "n", "best")])

    @F.arrow_udf("struct<n_best: long, count_sum: long>")
    def add(links: pa.Array) -> pa.Array:
        n_best, count_sum = link_sums(links, *shared.value)
        return pa.StructArray.from_arrays([pa.array(n_best), pa.array(count_sum)], ["n_best", "count_sum"])

    return aligned.withColumn("_sums", add("links")).select("*", "_sums.*").drop("_sums")


def _row(found: Alignment) -> tuple:
    sizes = len(found.a_ids), len(found.b_ids), len(found.a_ends), len(found.a_ends)
    return *sizes, hashlib.sha256(groups_text(found)).hexdigest() if len(found.a_ids) else "", links(found)


def aligned_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token groups and links of every document, with the tokenizers that ``TOKENIZER_DIR`` holds."""
    folder = os.environ["TOKENIZER_DIR"]
    docs = table(spark, root, "documents").select("doc_id", "text")
    schema = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links array<long>"
    aligned = materialize(describe_alignments(docs, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model", _row, schema))
    return score_links(aligned, count_links(aligned)).drop("links")
