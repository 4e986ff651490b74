"""Archives, URL lists, mixing, decontamination and quotes on small made-up rows."""

import gzip

import numpy as np
from pyspark.sql import functions as F

from isobar.llm import mixing, warc
from isobar.llm.decontaminate import drop_contaminated, find_benchmark_items
from isobar.llm.mixing import draw_mixture, mix_sources, rake
from isobar.llm.quotes import build_conversations
from isobar.llm.url_filter import filter_urls

PAGES = "page_id long, url string, html string, row string"


def test_archives_round_trip(spark, tmp_path):
    long = "ü<p>" * 400
    rows = [(i, u, h, "x") for i, (u, h) in enumerate([
        ("http://a.example.org/x y", long), ("http://a.example.org/x y", long), (None, None), ("odd\r\nurl", "small"), ("http://b.org", "small"), ("http://b.org/q", "z" * 3_000_000),
    ])]
    pages = spark.createDataFrame(rows, PAGES).repartition(2)
    folder = str(tmp_path / "warc")
    warc.write_archives(pages, folder)
    for file in (tmp_path / "warc").glob("part-*"):
        assert gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1")  # a valid gzip file as a whole
    index = warc.build_index(spark, folder)
    found = {r.page_id: r for r in warc.read_captures(warc.find_captures(index, pages)).collect()}
    assert len(found) == 6 and (found[0].record_type, found[0].refers_to) == ("revisit", 1)
    assert all(found[i].payload.decode() == (h or "") and found[i].record_type == "response" for i, _, h, _ in rows[1:])
    assert found[0].payload_digest == found[1].payload_digest and found[0].payload_bytes == len(long.encode())
    one = warc.find_captures(index, spark.createDataFrame([("http://b.org/",), ("http://none.org",)], "url string"))
    assert [r.page_id for r in one.collect()] == [4]


def test_pages_with_long_urls_are_found(spark, tmp_path):
    urls = ["data:text/plain," + "ab" * 40_000, "http://a.org/" + "ü" * 100_000, "http://a.org/x" + "ü" * 100_000]
    pages = spark.createDataFrame([(i, u, "body", "x") for i, u in enumerate(urls)], PAGES)
    warc.write_archives(pages, str(tmp_path / "warc"))
    found = warc.find_captures(warc.build_index(spark, str(tmp_path / "warc")), pages).collect()
    assert {r.page_id: r.key for r in found} == {i: warc.url_key(u) for i, u in enumerate(urls)}


def test_rows_that_share_a_page_id_keep_their_own_bodies(spark, tmp_path):
    a, b = "a" * 1500, "b" * 1500
    pages = spark.createDataFrame([(1, "http://a.org/", a, ""), (1, "http://a.org/", b, ""), (2, "http://b.org/", a, ""), (3, None, "b", "")], PAGES)
    spark.conf.set("spark.sql.files.maxRecordsPerFile", 1)
    try:
        warc.write_archives(pages.coalesce(1), str(tmp_path / "warc"))
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    found = warc.read_captures(warc.find_captures(warc.build_index(spark, str(tmp_path / "warc")), pages)).collect()
    rows = sorted((r.page_id, r.record_type, r.refers_to or 0, bytes(r.payload or b"").decode()) for r in found)
    assert rows == [(1, "response", 0, b), (1, "revisit", 2, ""), (2, "response", 0, a), (3, "response", 0, "b")]


def test_url_rules(spark):
    rules = spark.createDataFrame([("net", "/", "block"), ("example.net", "/en/", "allow"), (None, "/", "block")], "host string, path string, verdict string")
    urls = ["http://A.Example.NET/en/1?q", "http://x.net/de", "http://net", "http://annet/", None, "no scheme", "http://x.net/" + "a." * 50_000]
    out = filter_urls(spark.createDataFrame([(i, u, None, None) for i, u in enumerate(urls)], PAGES), rules).collect()
    found = {r.page_id: (r.rule, r.verdict) for r in out}
    none = (None, "allow")
    assert found == {0: ("example.net/en/", "allow"), 1: ("net/", "block"), 2: none, 3: none, 4: none, 5: none, 6: ("net/", "block")}
    assert filter_urls(spark.createDataFrame([(1, "http://x.net/", None, None)], PAGES), rules.limit(0)).first().verdict == "allow"


def test_mixture_meets_its_targets(spark):
    weight = rake(np.array([50.0, 10, 30, 10]), [np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1])], [np.array([0.5, 0.5]), np.array([0.7, 0.3])])
    assert np.allclose([weight[:2].sum(), weight[[0, 2]].sum(), weight.sum()], [0.5, 0.7, 1])
    rows = [(i, "word " * 20, "en" if i % 4 else "fr", "s") for i in range(8000)] + [(8001, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    drawn = mix_sources(docs, keep=0.4, targets={"lang": {"en": 0.5, "fr": 0.5}}).where("drawn").groupBy("lang").agg(F.sum("tokens").alias("n"))
    n = {r.lang: r.n for r in drawn.collect()}
    assert abs(n["en"] / (n["en"] + n["fr"]) - 0.5) < 0.03 and abs((n["en"] + n["fr"]) / 160_000 - 0.4) < 0.03
    assert draw_mixture(docs).columns == docs.columns and draw_mixture(docs.limit(0)).count() == 0


def test_small_categories_meet_their_own_targets(spark, monkeypatch):
    # 1 in 100 documents is Welsh, and 1 in 1000 is from a small source.
    rows = [(i, "word " * (5 + i % 7), "cy" if i % 100 == 0 else "en" if i % 3 else "fr", "small" if i % 1000 == 1 else f"s{i % 4}") for i in range(20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = []
    for most in (mixing.MOST_CELLS, 0):
        monkeypatch.setattr(mixing, "MOST_CELLS", most)
        mixed = mix_sources(docs, keep=0.3, targets={"lang": {"cy": 0.02, "en": 0.49, "fr": 0.49}, "source": {"small": 0.002, **{f"s{k}": 0.2495 for k in range(4)}}})
        kept = mixed.groupBy("lang", "source").agg(F.sum(F.col("tokens") * F.col("probability")).alias("n")).toPandas()
        share = lambda of, name: kept.n[kept[of] == name].sum() / kept.n.sum()
        assert np.allclose([share("lang", "cy"), share("source", "small"), kept.n.sum() / mixed.agg(F.sum("tokens")).first()[0]], [0.02, 0.002, 0.3], rtol=1e-3)
        found.append(kept.sort_values(["lang", "source"]).n.to_numpy())
    assert np.allclose(*found, rtol=1e-4)


def test_benchmark_items(spark):
    item = "Anna buys 12 apples for 3 euros and then gives half of them to Peter before the market closes"
    changed = item.replace("Anna", "Maria").replace("12", "40").replace("Peter", "Tom")
    torn = "Maria buys 12 apples for 3 euros and then gives half of them to Maria before the market closes"
    docs = [(1, f"text before {item}. after"), (2, changed), (3, "something else that has nothing to do with it at all"), (4, None), (5, ""), (6, torn)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, windows string")
    items = spark.createDataFrame([(9, item), (10, None), (11, "too short"), (12, item)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.changed for r in find_benchmark_items(docs, items).collect()}
    assert {k: found[k] for k in ((1, 9), (2, 9))} == {(1, 9): False, (2, 9): True} and {k[0] for k in found} <= {1, 2, 6}
    assert {3, 4, 5} <= {r.doc_id for r in drop_contaminated(docs, items).collect()}
    assert find_benchmark_items(docs, items.limit(0)).count() == 0


def test_contaminated_documents_without_an_id_go(spark):
    item = "how many sheep does the old farmer sell before noon if all of them are white"
    rows = [(None, item, 1), (None, "nothing of the kind", 2), (4, "well: " + item, 3), (5, None, 4), (None, None, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key int")
    items = spark.createDataFrame([(7, item)], "item_id long, text string")
    kept = drop_contaminated(docs, items)
    assert kept.columns == docs.columns and sorted(r.key for r in kept.collect()) == [2, 4, 5]


def test_benchmark_items_with_an_edited_or_merged_value(spark):
    # Made-up questions: one of two equal names is edited, and two different numbers become equal.
    names = "The farmer sells all of his old sheep at noon and The baker buys some of them before the rain starts"
    numbers = "if there are 3 apples and 5 pears in the basket how many of them are left after lunch today"
    docs = [(1, names.replace("The baker", "Our baker")), (2, numbers.replace("3", "4").replace("5", "4"))]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    items = spark.createDataFrame([(7, names), (8, numbers)], "item_id long, text string")
    assert {(r.doc_id, r.item_id, r.changed) for r in find_benchmark_items(docs, items).collect()} == {(1, 7, True), (2, 8, True)}


def test_benchmark_items_of_one_template(spark):
    # Made-up questions that differ only in their numbers.
    ask = "if there are {} apples and {} pears in the basket how many of them are left after lunch today"
    items = spark.createDataFrame([(1, ask.format(3, 3)), (2, ask.format(3, 5)), (3, ask.format(8, 9))], "item_id long, text string")
    docs = spark.createDataFrame([(1, ask.format(3, 5)), (2, ask.format(3, 3)), (3, ask.format(6, 7))], "doc_id long, text string")
    found = {(r.doc_id, r.item_id, r.changed) for r in find_benchmark_items(docs, items).collect()}
    assert {f for f in found if f[0] < 3} == {(1, 2, False), (2, 1, False)} and {(3, 2, True), (3, 3, True)} <= found


def test_literal_copies_of_benchmark_items(spark):
    # Made-up items: names, a sum, and plain text, copied in other letters.
    texts = ["Ask Anna Berg and Émile Roux or Tom Lee about Old Mill Road near Ürzig before May", "12 + 7 + 30 + 4 + 5 + 6 = 64", "ONE MORE LINE IN CAPITALS THAT SAYS NOTHING AT ALL"]
    items = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    docs = [(3 * k + i, change(t)) for i, t in enumerate(texts) for k, change in enumerate((str, str.lower, str.upper))]
    found = find_benchmark_items(spark.createDataFrame(docs, "doc_id long, text string"), items).collect()
    assert {(r.doc_id, r.item_id, r.share, r.changed) for r in found} == {(d, d % 3, 1.0, False) for d in range(9)}


def test_conversations(spark):
    # Made-up mail.
    rows = [
        (1, 1, 1, "a", "Shall we meet?\nI have time on Monday."), (1, 2, 2, "b", "A wrote:\n> shall we   meet?\n> I have time on Monday.\nYes."),
        (1, 3, 3, "a", "> Yes.\n> > I have time on Monday.\nGood."), (1, 4, 4, "c", None), (2, 5, 5, "b", "> Yes.\nother list"), (None, None, None, None, "> x\nlost"),
    ]
    found = build_conversations(spark.createDataFrame(rows, "list_id long, message_id long, sent long, sender string, text string")).collect()
    found = {r.message_id: (r.conversation_id, r.depth, r.parent_id, r.body) for r in found}
    assert found == {
        1: (1, 0, None, "Shall we meet?\nI have time on Monday."), 2: (1, 1, 1, "Yes."), 3: (1, 2, 2, "Good."),
        4: (4, 0, None, ""), 5: (5, 0, None, "other list"), None: (None, 0, None, "lost"),
    }


def test_long_threads_and_mail_without_quotes(spark):
    # Made-up mail: one thread of 21 replies beside one of two.
    long = [(1, k, k, "a", f"> line {k - 1}\nline {k}") for k in range(22)]
    rows = [*long, (2, 0, 0, "b", "first"), (2, 1, 1, "b", "> first\nsecond")]
    mail = spark.createDataFrame(rows, "list_id long, message_id long, sent long, sender string, text string")
    found = {(r.list_id, r.message_id): (r.conversation_id, r.depth) for r in build_conversations(mail).collect()}
    assert found == {(r[0], r[1]): (0, r[1]) for r in rows}
    plain = build_conversations(mail.where("message_id = 0")).collect()
    assert sorted((r.list_id, r.conversation_id, r.depth) for r in plain) == [(1, 0, 0), (2, 0, 0)]
    assert build_conversations(mail.limit(0)).count() == 0


def test_replies_to_a_text_that_many_wrote(spark):
    # Made-up mail: two threads in one list, with the same thanks in both.
    rows = [
        (1, 1, 1, "a", "Here is the plan."), (1, 2, 2, "b", "> Here is the plan.\nThanks!"), (1, 3, 3, "c", "Lunch at noon?"), (1, 4, 4, "b", "C wrote:\n> Lunch at noon?\nThanks!"),
        (1, 5, 5, "d", "> thanks!\nFor what?"), (1, 6, 6, "a", "B wrote:\n> A wrote:\n> > Here is the plan.\n> Thanks!\nYou are welcome."), (2, 7, 7, "e", "> Thanks!\nNo such text here."),
        (1, 8, 8, "b", "Thanks!\n> Thanks!"), (1, 9, 9, "e", "> Lunch at\n> You are welcome.\nA part."), (1, 10, None, "f", "> Here is the plan.\nNo time."),
    ]
    mail = spark.createDataFrame(rows, "list_id long, message_id long, sent long, sender string, text string")
    found = {r.message_id: (r.conversation_id, r.parent_id) for r in build_conversations(mail).collect()}
    assert found == {1: (1, None), 2: (1, 1), 3: (3, None), 4: (3, 3), 5: (3, 4), 6: (1, 2), 7: (7, None), 8: (3, 4), 9: (1, 6), 10: (10, None)}


def test_replies_match_a_search_through_all_earlier_messages(spark):
    # Made-up mail from few different texts, so that most texts have several writers.
    draw = np.random.default_rng(8)
    rows, texts = [], {}
    for i in range(300):
        own, to = f"text {draw.integers(12)}\nand more", int(draw.integers(i)) if i and draw.random() < 0.8 else None
        quoted, deeper = texts[to][:2] if to is not None else ("", "")
        texts[i] = own, quoted, deeper
        mark = lambda text, with_: "".join(f"{with_} {line}\n" for line in text.split("\n") if text)
        rows.append((1, i, i * i, "a", mark(quoted, ">") + mark(deeper, "> >") + own))
    expected = {}
    for i, (_, quoted, deeper) in texts.items():
        same = [k for k in range(i) if texts[k][0] == quoted]
        expected[i] = max([k for k in same if texts[k][1] == deeper] or same, default=None)
    found = build_conversations(spark.createDataFrame(rows, "list_id long, message_id long, sent long, sender string, text string"))
    assert {r.message_id: r.parent_id for r in found.collect()} == expected
