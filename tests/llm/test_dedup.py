"""Exact and near deduplication against brute force, with odd rows."""

import re

import numpy as np
import pytest

from isobar.llm import near_dedup
from isobar.llm.components import components
from isobar.llm.exact_dedup import drop_exact_copies, find_exact_copies
from isobar.llm.near_dedup import drop_near_copies, find_near_copies

SCHEMA = "doc_id long, text string, group_size string"  # the last name clashes with a result column


def _word_rows(seed, groups=12, copies=6, words=60):
    """Made-up texts: each group is one text with a few words replaced."""
    draw = np.random.default_rng(seed)
    rows = []
    for _ in range(groups):
        base = [f"w{n}" for n in draw.integers(0, 5000, words)]
        for _ in range(copies):
            text = list(base)
            for at in draw.integers(0, words, draw.integers(0, 4)):
                text[at] = f"x{draw.integers(0, 5000)}"
            rows.append(" ".join(text))
    rows += ["", None, "one", "One", "one two", "  ", "ONE\ttwo", rows[0], rows[0]]
    return [(i, t, "x") for i, t in enumerate(rows)]


def _expected(rows, width, percent):
    sets = {}
    for i, text, _ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(w[k : k + width]) for k in range(max(1, len(w) - width + 1))} if w else set()
    part = {i: i for i in sets}
    for i in sets:
        for j in sets:
            both = len(sets[i] & sets[j])
            if i < j and both and 100 * both >= percent * len(sets[i] | sets[j]):
                a, b = sorted((part[i], part[j]))
                part = {k: a if v == b else v for k, v in part.items()}
    return {i: (len(sets[i]), part[i], part[i] == i) for i in sets}


@pytest.mark.parametrize("width, percent, block", [(3, 85, 1000), (5, 80, 1000), (3, 85, 4)])
def test_near_copies_match_brute_force(spark, monkeypatch, width, percent, block):
    # Small blocks send every group through the steps for groups larger than a block.
    monkeypatch.setattr(near_dedup, "BLOCK_TEXTS", block)
    rows = _word_rows(width + percent)
    found = find_near_copies(spark.createDataFrame(rows, SCHEMA), width=width, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == _expected(rows, width, percent)


def test_near_dedup_keeps_columns_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f", "x"), (2, "a b c d e f", "y"), (None, "a", None)], SCHEMA)
    assert sorted(map(tuple, drop_near_copies(docs).collect()), key=str) == [(1, "a b c d e f", "x"), (None, "a", None)]
    assert drop_near_copies(docs.limit(0)).count() == 0


def test_exact_copies(spark):
    rows = [(1, "a", "x"), (2, "A", "x"), (3, "a", "x"), (4, None, "x"), (5, "", "x"), (6, "é" * 100_000, "x"), (None, "a", "x"), (3, "a", "x")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = sorted((r.doc_id or 0, r.keep_id, r.group_size, r.kept) for r in find_exact_copies(docs).collect())
    assert found == [(0, 3, 4, False), (1, 3, 4, False), (2, 2, 1, True), (3, 3, 4, False), (3, 3, 4, True), (4, 5, 2, False), (5, 5, 2, True), (6, 6, 1, True)]
    kept = drop_exact_copies(docs)
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 5, 6] and kept.columns == docs.columns
    assert find_exact_copies(docs.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 140)] + [(7, 7), (60, 55), (55, 60)]
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    expected = {i: 0 for i in range(51)} | {i: 100 for i in range(100, 140)} | {55: 55, 60: 55}
    assert {r.node: r.component for r in found} == expected


def test_exact_copies_go_whatever_other_columns_are_called(spark):
    rows = [(1, "a", "p", 1, "x"), (2, "a", "q", 2, "x"), (None, "a", "r", 3, "x"), (3, "b", "s", 4, "x"), (3, "b", "s", 4, "x"), (4, None, "t", 5, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _id string, row int, sha string")
    kept = drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r["_id"], r.row, r.sha) for r in kept.collect()) == [(2, "q", 2, "x"), (3, "s", 4, "x"), (4, "t", 5, "x")]
