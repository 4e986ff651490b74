"""Quotation linking: rebuild reply-ordered conversations from the quotes in their messages.

Lines that start with ``>`` are quotes; the number of marks is their level. The text of each
level is one passage, hashed after folding case and white space. A message replies to the
latest earlier message of its list whose own text is the passage that it quotes. Where several
wrote the same text, those count first that also quoted what stands on the next level. A
message that quotes only parts is linked line by line: it replies to the message that wrote
most of the lowest level's text. Replies are followed to the first message by doubling steps.

Defined cases: a null text counts as empty. Rows that share list and message id are one
message, the least by time, sender and text. Messages without a list or an id have no links
and start their own conversation. A message only replies to an earlier one, so links never
form a circle; a null time is the earliest. Times are numbers or timestamps.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isobar.session import materialize


KEY = ["list_id", "message_id"]
# Stretches of time that are searched on their own.
SECTIONS = 256


def _level(line: Column) -> Column:
    """Number of quote marks in front of a line."""
    return F.length(F.translate(F.regexp_extract(line, r"^[ \t>]*", 0), " \t", ""))


def _folded(line: Column) -> Column:
    """A line without quote marks, with white space runs as one space and in lower case."""
    return F.lower(F.trim(F.regexp_replace(F.regexp_replace(line, r"^[ \t>]*", ""), r"\s+", " ")))


def with_own_text(messages: DataFrame) -> DataFrame:
    """``messages`` with ``body``: the text without its quotes, the lines that announce them, and white space around it."""
    lines = F.transform(F.split("text", r"\r?\n"), lambda line: F.struct(_level(line).alias("level"), line.alias("line")))
    announces = lambda x, i: x["line"].rlike(r":\s*$") & (F.coalesce(F.get("body", i + 1)["level"], F.lit(0)) > 0)
    rows = messages.withColumn("body", lines)
    kept = F.transform(F.filter("body", lambda x, i: (x["level"] == 0) & ~announces(x, i)), lambda x: x["line"])
    return rows.withColumn("body", F.regexp_replace(F.array_join(kept, "\n"), r"^\s+|\s+$", "")).drop("text")


def passages(messages: DataFrame) -> DataFrame:
    """What each message says itself (``own``), quotes (``quoted``), and what that quoted (``deeper``).

    Lines that announce a quote are left out. Each step is a column of its own, so that lines
    are taken apart once.
    """
    split = F.transform(F.split("text", r"\r?\n"), lambda line: F.struct(_level(line).alias("level"), _folded(line).alias("words")))
    rows = messages.select(*KEY, "sent", F.filter(split, lambda line: line["words"] != "").alias("lines"))
    deeper_next = lambda line, i: F.coalesce(F.get("lines", i + 1)["level"], F.lit(0)) > line["level"]
    rows = rows.withColumn("lines", F.filter("lines", lambda line, i: ~(line["words"].endswith(":") & deeper_next(line, i))))

    def said(level: int) -> Column:
        here = F.filter("lines", lambda line: line["level"] == level)
        return F.array_join(F.transform(here, lambda line: line["words"]), "\n")

    return rows.select(*KEY, "sent", *(said(k).alias(name) for k, name in enumerate(("own", "quoted", "deeper"))))


def latest_before(rows: DataFrame) -> DataFrame:
    """The quoting rows (``origin`` is null) with the latest earlier ``origin`` of the same list and code.

    Times are cut into sections. A window finds the latest origin inside a section, another one
    over the sections' latest, so a text that very many messages share spreads over tasks.
    """
    first, last = rows.agg(F.min(F.col("sent").cast("double")), F.max(F.col("sent").cast("double"))).first()
    section = F.floor((F.col("sent").cast("double") - (first or 0)) / (((last or 0) - (first or 0)) / SECTIONS or 1))
    rows = rows.withColumn("section", F.coalesce(section, F.lit(-1)))
    group = ["list_id", "code"]
    earlier = Window.partitionBy(*group).orderBy("section").rowsBetween(Window.unboundedPreceding, -1)
    sections = rows.groupBy(*group, "section").agg(F.max("origin").alias("o"), F.count_if(F.col("origin").isNull()).alias("asked"))
    sections = sections.withColumn("before", F.max("o").over(earlier)).where("asked > 0 and before is not null").drop("o", "asked")
    # A message doesn't answer itself: at equal places the quoting row comes first.
    inside = Window.partitionBy(*group, "section").orderBy("sent", "message_id", F.col("origin").isNotNull()).rowsBetween(Window.unboundedPreceding, -1)
    found = rows.withColumn("here", F.max("origin").over(inside)).where("origin is null").join(sections, [*group, "section"], "left")
    return found.withColumn("origin", F.coalesce("here", "before")).where("origin is not null").drop("here", "before", "section", "code")


def reply_links(messages: DataFrame) -> DataFrame:
    """The message that each message replies to: list_id, message_id, sent, parent_id."""
    at, none = F.struct("sent", "message_id"), F.lit(None).cast(messages.select(F.struct("sent", "message_id")).schema[0].dataType)
    said = materialize(passages(messages))
    row = lambda code, origin, rank: F.struct(F.xxhash64(*code).alias("code"), origin.alias("origin"), F.lit(rank).alias("rank"))
    rows = F.array(
        F.when(F.col("own") != "", row(["own"], at, 1)), F.when(F.col("own") != "", row(["own", "quoted"], at, 2)),
        F.when(F.col("quoted") != "", row(["quoted"], none, 1)), F.when(F.col("quoted") != "", row(["quoted", "deeper"], none, 2)),
    )
    rows = said.select(*KEY, "sent", F.explode(F.filter(rows, lambda r: r.isNotNull())).alias("r")).select(*KEY, "sent", "r.*")
    whole = latest_before(rows).groupBy(*KEY, "sent").agg(F.max(F.struct("rank", "origin"))["origin"]["message_id"].alias("parent_id"))
    whole = materialize(whole)
    rest = materialize(said.where("quoted <> '' or deeper <> ''").select(KEY).join(whole, KEY, "left_anti"))
    if not rest.take(1):
        return whole
    line = messages.select(*KEY, "sent", F.explode(F.split("text", r"\r?\n")).alias("line"))
    line = line.select(*KEY, "sent", _level(F.col("line")).alias("level"), _folded(F.col("line")).alias("words")).where("words <> ''")
    line = line.select(*KEY, "sent", "level", F.length("words").alias("size"), F.xxhash64("words").alias("code"))
    asked = line.where("level > 0").join(rest, KEY, "left_semi").withColumn("origin", none)
    votes = latest_before(line.where("level = 0").withColumn("origin", at).unionByName(asked))
    votes = votes.groupBy(*KEY, "sent", "level", "origin").agg(F.sum("size").alias("size"))
    best = votes.groupBy(*KEY, "sent").agg(F.max(F.struct((-F.col("level")).alias("near"), "size", "origin"))["origin"]["message_id"].alias("parent_id"))
    return whole.unionByName(best)


def build_conversations(messages: DataFrame) -> DataFrame:
    """One row per message (columns list_id, message_id, sent, sender, text), without quotes.

    ``conversation_id`` is the id of the first message, ``depth`` the number of replies from
    there, and ``parent_id`` what the message replies to. Sorting by conversation, depth and
    message gives the conversation in reply order.
    """
    messages = messages.select(*KEY, "sent", "sender", F.coalesce("text", F.lit("")).alias("text"))
    named = messages.where("list_id is not null and message_id is not null")
    named = named.groupBy(KEY).agg(F.min(F.struct("sent", "sender", "text")).alias("m")).select(*KEY, "m.*")
    links = materialize(reply_links(named).drop("sent"))
    # Every step doubles how far up a row points. Rows that reach their first message leave the loop.
    ended, walk = [], links.select(*KEY, F.col("parent_id").alias("up"), F.lit(1).alias("depth"), F.lit(False).alias("ended"))
    while walk.take(1):
        further = reduce(DataFrame.unionByName, ended, walk).select(
            "list_id", F.col("message_id").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"), F.col("ended").alias("last")
        )
        depth = F.col("depth") + F.coalesce("more", F.lit(0))
        step = materialize(walk.join(further, ["list_id", "up"], "left").select(
            *KEY, F.coalesce("next", "up").alias("up"), depth.alias("depth"), F.coalesce("last", F.lit(True)).alias("ended")
        ))
        ended.append(step.where("ended"))
        walk = step.where("not ended")
    placed = links.join(reduce(DataFrame.unionByName, ended, walk).drop("ended"), KEY)
    bodies = with_own_text(named.select(*KEY, "sent", "sender", "text")).join(placed, KEY, "left")
    alone = with_own_text(messages.where("list_id is null or message_id is null"))
    rows = bodies.unionByName(alone, allowMissingColumns=True)
    return rows.select(
        "list_id", F.coalesce("up", "message_id").alias("conversation_id"), F.coalesce("depth", F.lit(0)).alias("depth"),
        "message_id", "parent_id", "sent", "sender", "body",
    )
