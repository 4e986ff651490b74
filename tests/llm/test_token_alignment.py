"""Token groups of two tokenizers against a plain comparison of all token ends."""

import os
import tracemalloc

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from isobar.llm.token_alignment import (
    Alignment, _patient, align, align_tokens, byte_tokens, common_ends, count_links, describe_alignments, groups_text, link_sums, links, load, score_links,
)

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@given(st.sets(st.integers(1, 300)), st.sets(st.integers(1, 300)), st.integers(0, 2))
def test_common_ends(a, b, alike):
    if alike:  # long runs of equal ends with few exceptions
        a, b = set(range(1, 300)) - set(list(a)[:alike]), set(range(1, 300)) - set(list(b)[:alike])
    a, b = sorted(a | {301}), sorted(b | {301})
    both = sorted(set(a) & set(b))
    assert common_ends(a, b) == ([a.index(x) + 1 for x in both], [b.index(x) + 1 for x in both])


def test_groups_cover_the_same_bytes(spark):
    # Made-up texts: accents, emoji, marks that look like special tokens, and one that the piece tokenizer changes.
    texts = ["Hello wonderful world", "Überraschung  für\n\nalle 👩‍🚀!", "<|endoftext|> and <s> </s>", "aé" * 30_000, "a ▁ b", "", None, "Hello wonderful world"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "id long, text string, a_ids int")
    both = load(*(open(f, "rb").read() for f in FILES))
    aligned = align_tokens(docs, *FILES)
    rows = {r.id: r for r in aligned.collect()}
    for i in (4, 5, 6):
        assert rows[i].a_ids == rows[i].b_ids == rows[i].a_ends == rows[i].b_ends == []
    for i in (0, 1, 2, 3, 7):
        r, data = rows[i], (" " + texts[i]).encode()
        assert b"".join(both.a_bytes[k] for k in r.a_ids) == b"".join(both.b_bytes[k] for k in r.b_ids) == data
        ends = [np.cumsum([len(part[k]) for k in ids]) for part, ids in ((both.a_bytes, r.a_ids), (both.b_bytes, r.b_ids))]
        common = np.intersect1d(*ends)
        assert [ends[0][k - 1] for k in r.a_ends] == [ends[1][k - 1] for k in r.b_ends] == common.tolist()
    linked = describe_alignments(docs, *FILES, lambda found: (links(found),), "links array<long>")
    scored = {r.id: r for r in score_links(linked, count_links(linked)).collect()}
    pairs = {i: [(r.a_ids[k - 1] << 32) + r.b_ids[m - 1] for k, m in zip(r.a_ends, r.b_ends, strict=True)] for i, r in rows.items()}
    every = [p for found in pairs.values() for p in found]
    n = {p: every.count(p) for p in pairs[0]}
    assert scored[0].links == pairs[0] and scored[0].count_sum == sum(n.values()) and scored[4].count_sum == 0
    assert scored[0].n_best == sum(n[p] == max(every.count(q) for q in set(every) if q % (1 << 32) == p % (1 << 32)) for p in pairs[0])
    assert score_links(linked.limit(0), count_links(linked)).count() == 0


def test_very_long_runs_of_one_character():
    both = load(*(open(f, "rb").read() for f in FILES))
    for text in (" " * 300_000 + "x", "\n" * 300_000, "word" + " \t" * 2_000 + "word", "a" * 300_000, "." * 300_000):
        found = align(text, both)
        assert b"".join(both.a_bytes[i] for i in found.a_ids) == (" " + text).encode() and len(found.a_ends)
    # Both forms of the byte tokenizer cut white space alike.
    for text in (" a" + " " * 900 + "b\n\n c", " " * 999, " x" + "\n" * 500 + " \t y"):
        assert byte_tokens(text, both) == _patient(both.a_file).encode(text, add_special_tokens=False).ids


def test_token_ends_are_kept_in_arrays():
    both = load(*(open(f, "rb").read() for f in FILES))
    text = "Some wonderful words, 1234 of them. " * 10_000  # made up for the test
    align(text[:100], both)
    tracemalloc.start()
    found = align(text, both)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    # Lists of ends, with an object for each number, took 274 bytes a token; arrays take 170.
    assert most < 220 * len(found.a_ids)


def test_text_of_groups():
    assert groups_text(Alignment(*map(np.array, ([1, 20, 0], [4, 5, 60_000], [2, 3], [1, 3])))) == b"1,20|4;0|5,60000"
    assert groups_text(Alignment(*map(np.array, ([70_000], [4], [1], [1])))) == b"70000|4"


def test_link_sums_copy_few_links_at_a_time():
    rng = np.random.default_rng(5)
    pair, n = np.arange(50) * 3, rng.integers(1, 9, 50)
    best = n > 5
    sizes = rng.integers(0, 900, 4_000)
    flat = rng.choice(pair, sizes.sum())
    links = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), flat)
    tracemalloc.start()
    found = link_sums(links[7:], pair, n, best)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < flat.nbytes
    parts = np.split(flat // 3, np.cumsum(sizes)[:-1])[7:]
    assert found.tolist() == [[int(x[p].sum()) for p in parts] for x in (best, n)]
    assert link_sums(links[:0], pair, n, best).shape == (2, 0)
