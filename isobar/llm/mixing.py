"""Mixing a corpus to target weights by iterative proportional fitting.

Tokens are counted per cell of source, language and topic. Raking scales the cells in turn
until their sums meet the target share of every source, language and topic. The ratio of a
cell's new share to its old one, scaled to the wanted size, is the probability with which
each of its documents is drawn. A cell that would need more than all its documents gives
all of them, and the others make up for it.

Defined cases: a null text has no tokens, and its document is drawn like its cell. Null
sources, languages and topics are categories of their own. Every category is raked to its own
share, however small. Up to ``MOST_CELLS`` cells are raked in memory, more of them by Spark.
A document is drawn by a hash of its id (of its text, if it has no id), so repeated rows
are drawn together and a second run draws the same ones.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.llm.frames import table
from isobar.session import materialize

MARGINS = ("source", "lang", "topic")
# Most cells that are raked in memory.
MOST_CELLS = 100_000
# Targets are the present shares to this power, which lifts rare categories.
FLATTEN = 0.7
# Part of all tokens to keep.
KEEP = 0.75
ROUNDS, TOLERANCE = 200, 1e-6


def topic_of(text: Column) -> Column:
    """A coarse topic by the marks in a text: tables, figures, code, or prose."""
    # A fixed number of characters says little of a long text, so marks are counted over all of it.
    size = F.greatest(F.length(text), F.lit(1))
    share = lambda marks: 1 - F.length(F.translate(text, marks, "")) / size
    return (
        F.when(share("|\t") > 0.02, "tables").when(share("0123456789") > 0.05, "figures")
        .when(share("{}();=<>") > 0.03, "code").otherwise("prose")
    )


def rake(tokens: np.ndarray, codes: list[np.ndarray], targets: list[np.ndarray]) -> np.ndarray:
    """Token weights whose shares meet the targets of each margin.

    ``codes`` gives every cell's category in each margin. A margin's targets are scaled to
    sum to one; where margins can't all be met, the last round's weights are returned.
    """
    weight = tokens / max(tokens.sum(), 1)
    for _ in range(ROUNDS):
        worst = 0.0
        for code, target in zip(codes, targets):
            now = np.bincount(code, weight, len(target)).astype(float)
            factor = np.divide(target / target.sum(), now, out=np.ones_like(now), where=now > 0)
            worst = max(worst, float(np.abs(factor - 1).max(initial=0)))
            weight = weight * factor[code]
        if worst < TOLERANCE:
            break
    return weight


def calibrate(tokens: np.ndarray, weight: np.ndarray, keep: float) -> np.ndarray:
    """Probabilities in proportion to weight per token, at most 1, that keep a part ``keep`` of all tokens on average."""
    ratio = np.divide(weight * tokens.sum(), tokens, out=np.zeros(len(tokens)), where=tokens > 0)
    chance = np.full(len(tokens), keep)
    full = tokens <= 0
    while not full.all():
        left = keep * tokens.sum() - tokens[full].sum()
        scale = left / max((tokens * ratio)[~full].sum(), 1e-300)
        chance = np.where(full, 1.0, scale * ratio)
        if not (chance > 1).any():
            break
        full |= chance > 1
    return np.where(tokens > 0, np.clip(chance, 0, 1), keep)


def _in_memory(cells: DataFrame, targets: Mapping[str, Mapping[str, float]], keep: float) -> DataFrame:
    """``cells`` with the probability of their documents."""
    few = cells.toPandas()
    tokens = few["tokens"].to_numpy(float)
    codes, wanted = [], []
    for m in MARGINS:
        names, code = np.unique(few[f"_{m}"].to_numpy(str), return_inverse=True)
        now = np.bincount(code, tokens, len(names)) / max(tokens.sum(), 1)
        given = targets.get(m, {})
        codes.append(code)
        wanted.append(np.array([given.get(n, s**FLATTEN) for n, s in zip(names, now)]))
    few["probability"] = calibrate(tokens, rake(tokens, codes, wanted), keep)
    names = [f"_{m}" for m in MARGINS]
    return cells.sparkSession.createDataFrame(few[[*names, "probability"]].values.tolist(), ", ".join(f"{n} string" for n in names) + ", probability double")


def _by_spark(cells: DataFrame, targets: Mapping[str, Mapping[str, float]], keep: float) -> DataFrame:
    """The same as ``_in_memory`` for any number of cells: only sums reach the driver.

    A cell's weight is its tokens times one factor per margin, so a step of raking stores the
    factors of one margin.
    """
    full = cells.where("tokens > 0")
    total = full.agg(F.sum("tokens")).first()[0] or 0
    factors = {}
    for m in MARGINS:
        given = cells.sparkSession.createDataFrame([(k, float(v)) for k, v in targets.get(m, {}).items()], f"_{m} string, given double")
        now = full.groupBy(f"_{m}").agg((F.sum("tokens") / F.lit(float(total))).alias("now")).join(given, f"_{m}", "left")
        goal = materialize(now.select(f"_{m}", F.coalesce("given", F.col("now") ** FLATTEN).alias("goal")))
        whole = goal.agg(F.sum("goal")).first()[0] or 1.0
        factors[m] = goal.select(f"_{m}", (F.col("goal") / F.lit(whole)).alias("goal"), F.lit(1.0).alias(f"by_{m}"))

    def scaled(margins: list[str]) -> DataFrame:
        """Cells with the product of their factors in some margins."""
        out, ratio = full, F.lit(1.0)
        for m in margins:
            out, ratio = out.join(factors[m].drop("goal"), f"_{m}"), ratio * F.col(f"by_{m}")
        return out.select(*full.columns, ratio.alias("ratio"))

    for _ in range(ROUNDS):
        worst = 0.0
        for m in MARGINS:
            sums = scaled([o for o in MARGINS if o != m]).groupBy(f"_{m}").agg((F.sum(F.col("tokens") * F.col("ratio")) / F.lit(float(total))).alias("now"))
            by = F.coalesce(F.try_divide("goal", "now"), F.lit(1.0))
            step = materialize(factors[m].join(sums, f"_{m}").select(f"_{m}", "goal", by.alias(f"by_{m}"), F.col(f"by_{m}").alias("before")))
            worst = max(worst, step.agg(F.max(F.abs(F.try_divide(F.col(f"by_{m}"), F.col("before")) - 1))).first()[0] or 0.0)
            factors[m] = step.drop("before")
        if worst < TOLERANCE:
            break
    rated = materialize(scaled(list(MARGINS)))
    # Cells that would need more than all their documents give all, and the scale of the others grows.
    scale, given_all = 0.0, -1
    while True:
        over = F.col("ratio") * F.lit(scale) > 1
        now_all, rest = rated.agg(
            F.coalesce(F.sum(F.when(over, F.col("tokens"))), F.lit(0)), F.coalesce(F.sum(F.when(~over, F.col("tokens") * F.col("ratio"))), F.lit(0.0))
        ).first()
        if now_all == given_all or not rest:
            break
        scale, given_all = (keep * total - now_all) / rest, now_all
    return rated.select(*(f"_{m}" for m in MARGINS), F.least(F.lit(1.0), F.col("ratio") * F.lit(scale)).alias("probability"))


def mix_sources(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", topic: Column | None = None,
    targets: Mapping[str, Mapping[str, float]] | None = None, keep: float = KEEP,
) -> DataFrame:
    """``docs`` (with columns ``source`` and ``lang``) plus ``tokens``, ``topic``, ``probability`` and ``drawn``.

    ``targets`` gives shares per category of ``source``, ``lang`` and ``topic``; categories and
    margins not named there get their present share to the power of ``FLATTEN``.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    counted = docs.withColumns({
        "_tokens": F.regexp_count(text, F.lit(r"\S+")).cast("long"), "_topic": topic_of(text) if topic is None else topic,
        "_luck": F.shiftrightunsigned(F.xxhash64(F.lit("draw"), F.coalesce(F.col(id_col).cast("string"), text)), 11) / 2.0**53,
    })
    counted = counted.withColumns({f"_{m}": F.coalesce(F.col("_topic" if m == "topic" else m), F.lit("(none)")) for m in MARGINS})
    # Small columns only; the texts are read again when the documents are drawn.
    cells = materialize(counted.groupBy([f"_{m}" for m in MARGINS]).agg(F.sum("_tokens").alias("tokens")))
    few = cells.count() <= MOST_CELLS
    drawn_by = F.broadcast(_in_memory(cells, targets or {}, keep)) if few else _by_spark(cells, targets or {}, keep)
    out = counted.join(drawn_by, [f"_{m}" for m in MARGINS], "left")
    chance = F.least(F.coalesce("probability", F.lit(keep)), F.lit(1.0))
    extra = {"tokens": F.col("_tokens"), "topic": F.col("_topic"), "probability": chance, "drawn": F.col("_luck") < chance}
    return out.select(*(F.col(c) for c in docs.columns if c not in extra), *(v.alias(k) for k, v in extra.items()))


def draw_mixture(docs: DataFrame) -> DataFrame:
    """The drawn ``docs``, with their columns unchanged."""
    marked = mix_sources(docs.select("*", F.struct("*").alias("_row")))
    return marked.where("drawn").select("_row.*")


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its probability and whether it is drawn."""
    mixed = mix_sources(table(spark, root, "documents"))
    return mixed.select("doc_id", "source", "lang", "topic", "tokens", "probability", "drawn")
