"""The conversation trie against one built by hand from the same made-up turns."""

import hashlib
import random
from collections import defaultdict

from isobar.llm import prefix_trie
from isobar.llm.prefix_trie import build_trie, end_digests

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def _expected(talks):
    """Per node (smallest member, depth): parent, members, children, leaves, repeated words and ending members."""
    members = defaultdict(list)
    for conv, turns in sorted(talks.items()):
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv)
    below = defaultdict(set)
    for path in members:
        if path:
            below[path[:-1]].add(path)
    out = {}
    for path in sorted(members, key=len, reverse=True):
        words = len(path[-1][1].split()) if path else 0
        inner = [out[members[c][0], len(c)] for c in below[path]]
        out[members[path][0], len(path)] = (
            members[path[:-1]][0] if path else None, len(members[path]), len(inner), sum(c[3] for c in inner) or 1,
            (len(members[path]) - 1) * words + sum(c[4] for c in inner), [c for c in members[path] if len(talks[c]) == len(path)],
        )
    return out


def _found(turns, members=None):
    trie, ends = build_trie(turns, members)
    digests = {(r.conv_id, r.depth): r.ends_sha256 for r in end_digests(ends).collect()}
    return {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, digests.get((r.conv_id, r.depth))) for r in trie.collect()}


def _check(spark, talks):
    rows = [(c, t, role, text, "x") for c, turns in talks.items() for t, (role, text) in enumerate(turns)]
    random.Random(4).shuffle(rows)
    members = spark.createDataFrame([(c,) for c in [*talks, None]], "conv_id long")
    digest = lambda ids: hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest() if ids else None
    assert _found(spark.createDataFrame(rows, SCHEMA), members) == {k: (*v[:-1], digest(v[-1])) for k, v in _expected(talks).items()}


def test_random_talks(spark, monkeypatch):
    draw = random.Random(9)
    says = [("user", "hello there"), ("bot", "hello there"), ("user", ""), ("", " yes\tno \n"), ("bot", "a b c d")]
    talks = {c: tuple(draw.choice(says[:2]) for _ in range(draw.randrange(20))) for c in range(60)}
    talks |= {c: talks[c % 7] + tuple(draw.choices(says, k=draw.randrange(30))) for c in range(60, 120)}
    _check(spark, talks)
    monkeypatch.setattr(prefix_trie, "SECTION", 3)
    monkeypatch.setattr(prefix_trie, "IDS", 10)
    _check(spark, talks)


def test_odd_turns(spark):
    rows = [(1, None, None, None, "x"), (1, 5, "a", "one two", "x"), (1, 5, "a", "one two", "x"), (None, 1, "a", "b", "x"), (2, 9, "", "", "x"), (2, 10, "a", "one two", None)]
    turns = spark.createDataFrame(rows, SCHEMA)
    ends = {i: hashlib.sha256(str(i).encode()).hexdigest() for i in (1, 2)}
    assert _found(turns) == {(1, 0): (None, 2, 1, 1, 2, None), (1, 1): (1, 2, 1, 1, 2, None), (1, 2): (1, 2, 1, 1, 2, ends[2]), (1, 3): (1, 1, 0, 1, 0, ends[1])}
    assert _found(turns.limit(0)) == {}
