"""Class-based word chances: exact counts, odd rows, and gain over plain counts on texts kept aside."""

import math
from collections import Counter

import numpy as np

from isobar.llm import class_ngrams
from isobar.llm.class_ngrams import exchange, fit, score

SCHEMA = "id long, text string, score string"


def _sentences(rows):
    # Made-up texts in which animals, verbs and places follow each other in that order.
    draw = np.random.default_rng(3)
    pick = lambda kind: f"{kind}{draw.integers(40)}"
    return [(i, " ".join(f"{pick('cat')} {pick('see')} {pick('rom')}" for _ in range(draw.integers(1, 9))), "x") for i in range(rows)]


def test_counts_and_gain(spark):
    rows = _sentences(600) + [(600, None, "x"), (601, "", None), (602, "CAT1\tcat1 \n Cat1", "x"), (602, "CAT1\tcat1 \n Cat1", "x"), (None, "never seen", "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    model = fit(docs.where("id < 500"))
    found = score(docs, model).collect()
    counts = Counter(w for i, t, _ in rows if i is not None and i < 500 for w in [*t.lower().split(), ""])
    total, distinct = sum(counts.values()), len(counts)
    assert (model.tokens, model.distinct, len(found)) == (total, distinct, len(rows))
    for r, (_, text, _) in zip(sorted(found, key=lambda r: (r.id is None, r.id or 0)), rows, strict=True):
        words = [*(text or "").lower().split(), ""]
        assert (r.n_tokens, r.n_known) == (len(words), sum(w in counts for w in words))
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in words))
    aside = [r for r in found if r.id is not None and 500 <= r.id < 600]
    assert sum(r.score for r in aside) > sum(r.base_score for r in aside) + 0.3 * sum(r.n_tokens for r in aside)


def test_rare_words_are_counted_by_a_join(spark, monkeypatch):
    docs = spark.createDataFrame(_sentences(80), SCHEMA)
    plain = {r.id: (r.n_known, round(r.base_score, 9)) for r in score(docs, fit(docs.where("id < 40"))).collect()}
    for name in ("OWN", "SHARED"):
        monkeypatch.setattr(class_ngrams, name, 20)
    joined = {r.id: (r.n_known, round(r.base_score, 9)) for r in score(docs, fit(docs.where("id < 40"))).collect()}
    assert joined == plain


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words", "x")], SCHEMA)
    alone = score(docs, fit(docs.limit(0))).first()
    assert (alone.n_tokens, alone.n_known, alone.base_score) == (3, 0, 0.0) and alone.score <= 0
    assert score(docs.limit(0), fit(docs)).count() == 0


def test_exchange_raises_the_likelihood():
    draw = np.random.default_rng(1)
    kinds, units = class_ngrams.CLASSES, 30
    pairs = draw.poisson(3 * (1 + 20 * (np.add.outer(np.arange(units), -np.arange(units)) % 3 == 1)))
    classes = np.arange(units)

    def near(classes):
        side = lambda m: np.stack([np.bincount(classes, row, kinds) for row in m])
        return np.stack([side(pairs.T), side(pairs)], axis=1)

    def likelihood(classes):
        follow = np.zeros((kinds, kinds))
        np.add.at(follow, classes, near(classes)[:, 1])
        h = lambda x: (x * np.log(np.maximum(x, 1))).sum()
        return h(follow) - h(follow.sum(0)) - h(follow.sum(1))

    classes = np.arange(units) % 5
    assert likelihood(exchange(near(classes), classes)) > likelihood(classes)
