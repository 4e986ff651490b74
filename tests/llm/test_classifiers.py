"""Held-out accuracy of the trained models, and their defined cases."""

import numpy as np

from isobar.llm import langid, quality, secret_scan

SCHEMA = "doc_id long, text string, lang string, score string"


def _texts(seed, n):
    """Made-up texts: two languages by their syllables."""
    draw = np.random.default_rng(seed)
    parts = {"aa": ["the", "ing", "tion", "er", "ou"], "bb": ["ung", "sch", "keit", "ü", "ein"]}
    word = lambda lang: "".join(draw.choice(parts[lang], draw.integers(1, 4)))
    return [(i, " ".join(word(lang) for _ in range(draw.integers(5, 60))), lang, "x") for i in range(n) for lang in [["aa", "bb"][i % 2]]]


def test_language(spark):
    model = langid.fit(spark.createDataFrame(_texts(1, 300), SCHEMA))
    odd = [(1000, None, None, "x"), (1001, "", None, "x"), (1002, "12 . 3", None, "x"), (1003, "the ing " * 50_000, None, "x"), (1004, "é", None, "x")]
    found = {r.doc_id: r for r in langid.identify(spark.createDataFrame(_texts(2, 200) + odd, SCHEMA), model).collect()}
    assert np.mean([found[i].lang_pred == found[i].lang for i in range(200)]) > 0.98
    assert [found[i].lang_pred for i in (1000, 1001, 1002, 1003)] == ["und", "und", "und", "aa"]
    assert found[1004].lang_pred != "und" and found[1000].score == 0 and not found[1000].accepted
    nothing = langid.fit(spark.createDataFrame([], SCHEMA))
    assert langid.identify(spark.createDataFrame(odd, SCHEMA), nothing).first().lang_pred == "und"


def test_a_prediction_does_not_depend_on_its_neighbours(spark):
    rows = _texts(3, 60)
    model = langid.fit(spark.createDataFrame(rows, SCHEMA))
    score = lambda rows, n: {r.doc_id: r.score for r in langid.identify(spark.createDataFrame(rows, SCHEMA).repartition(n), model).collect()}
    one, many = score(rows, 1), score(rows[::-1], 17)
    assert all(abs(one[i] - many[i]) < 1e-6 for i in one)


def test_quality(spark):
    rows = [(i, t if i % 3 else t.upper().replace(" ", "!! "), lang, "x") for i, t, lang, _ in _texts(4, 600)]
    labels = [(i, int(i % 3 > 0)) for i in range(300)] + [(299, 0), (5, None), (99_999, 1)]
    docs = spark.createDataFrame(rows + [(None, None, None, None), (9000, "", None, "x")], SCHEMA)
    model = quality.fit(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
    scored = {r.doc_id: r.p for r in quality.score(docs, model, score_col="p").collect()}
    assert np.mean([(scored[i] > 0.5) == (i % 3 > 0) for i in range(300, 600)]) > 0.98
    assert scored[None] == scored[9000] and 0 <= scored[9000] <= 1


def test_secret_spans(spark):
    # All credentials here are made up.
    key = "AKIA" + "Q7" * 8
    rows = [
        (1, f"é Password: hunter22 and {key}", None, None), (2, 'token = "' + "0a1b" * 10 + '" end', None, None),
        (3, None, None, None), (4, "secret=abc password=abcdefg", None, None), (5, "plain words 2020-01-02 only", None, None),
    ]
    rows += [(i, f'some words token = "{i * 7919:040x}" and 4{i:015d} more', None, None) for i in range(10, 90)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in secret_scan.find_secrets(docs, secret_scan.fit(docs)).collect()}
    assert found[1] == [("assign", 2, 20), ("access", 25, 45)]
    assert found[2] == [("assign", 0, 49), ("hex", 9, 49)]
    assert found[3] == found[5] == [] and found[4] == [("assign", 11, 27)]


def test_learned_secrets_and_viterbi(spark):
    # Made-up keys without the sign that the pattern asks for.
    rows = [(i, f'words token = "{pow(7, i + 40, 1 << 160):040x}" more 4{i:015d} on', None, None) for i in range(200)]
    docs = spark.createDataFrame(rows, SCHEMA)
    model = secret_scan.fit(docs)
    new = spark.createDataFrame([(1, 'words token "' + "9F3c7B1e" * 5 + '" more 4123456789012345 on', None, None)], SCHEMA)
    assert [(s.kind, s.start, s.end) for s in secret_scan.find_secrets(new, model).first().secrets] == [("learned", 13, 53)]
    draw = np.random.default_rng(2)
    scores, step = draw.normal(size=(5, 3)), draw.normal(size=(3, 3))
    ways = [[int(c) for c in np.base_repr(n, 3).zfill(5)] for n in range(3**5)]
    total = lambda w: sum(scores[range(5), w]) + sum(step[a, b] for a, b in zip([0, *w], [*w, 0]))
    assert list(secret_scan.viterbi(scores, step, np.array([False] + [True] * 4))) == max(ways, key=total)


def test_secrets_of_an_untaught_kind_are_found_whole(spark):
    # Made-up secrets: only assigned ones are taught, of letters and digits with marks; no hexadecimal strings or access keys.
    draw = np.random.default_rng(5)
    letters = list("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789")
    keys = letters[:26] + letters[-10:]
    secret = lambda among, parts: "/".join("".join(draw.choice(among, draw.integers(12, 24))) for _ in range(parts))
    word = lambda: "".join(draw.choice(list("aeioulnrst"), draw.integers(2, 12)))
    text = lambda middle: " ".join([*(word() for _ in range(30)), middle, *(word() for _ in range(30))])
    rows = [(i, text(f'password: "{secret(letters if i % 2 else keys, 1 + i % 3)}"'), None, None) for i in range(200)] + [(i, text(f"call {i:04d}-555"), None, None) for i in range(200, 400)]
    model = secret_scan.fit(spark.createDataFrame(rows, SCHEMA))
    broken = secret(letters, 3).replace("/", "!")
    key = "AKIA" + "".join(draw.choice(keys, 12))  # too short for the pattern
    new = [(1, text(f"see {broken} there"), None, None), (2, text(f"see {key} there"), None, None), (3, text("plain"), None, None)]
    found = {
        r.doc_id: [(s.kind, r.text[s.start : s.end]) for s in r.secrets]
        for r in secret_scan.find_secrets(spark.createDataFrame(new, SCHEMA), model).collect()
    }
    assert found == {1: [("learned", broken)], 2: [("learned", key)], 3: []}


def test_secret_scan_without_examples(spark):
    # The password is made up.
    model = secret_scan.fit(spark.createDataFrame([], SCHEMA))
    docs = spark.createDataFrame([(1, "plain words, password=hunter22", None, None), (2, "", None, None), (3, None, None, None)], SCHEMA)
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in secret_scan.find_secrets(docs, model).collect()}
    assert found == {1: [("assign", 13, 30)], 2: [], 3: []}
    assert secret_scan.find_secrets(docs.limit(0), model).count() == 0


def test_tokens_that_cut_a_text_are_outside_on_the_best_path():
    draw = np.random.default_rng(8)
    cut = 0
    for _ in range(200):
        scores, step = draw.normal(size=(40, 3)) * 4 + [3, 0, 0], draw.normal(size=(3, 3))
        step[0, 2] = -50
        whole = secret_scan.viterbi(scores, step, np.array([False] + [True] * 39))
        sure = secret_scan.surely_outside(scores, step)
        cut += sure.sum()
        assert not whole[sure].any()
        rest = np.flatnonzero(~sure)
        parts = secret_scan.viterbi(scores[rest], step, np.append(False, np.diff(rest) == 1)[: len(rest)])
        assert list(parts) == list(whole[rest])
    assert cut > 200
