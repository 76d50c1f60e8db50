"""Mixing sources to target weights: a token budget handed down a tree, and seeded epochs to fill it.

The tree's levels are columns, by default domain, language and source. The budget
is shared among a node's children by their weights. A child that can't use its share
(all its texts, repeated up to a limit) takes what it can, and the rest goes to its
siblings; only what a whole branch can't use goes to the branch's siblings.

A leaf's budget is filled from its texts in a random order that the seed and the
epoch decide: as many whole epochs as fit, then the longest prefix of the next one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.tables import Scratch

_BIN_ROWS = 5_000


def text_domain(text: str | Column = "text") -> Column:
    """prose, or table for a text in which more than one character in a hundred is a column rule."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    rules = F.length(text) - F.length(F.replace(text, F.lit("|"), F.lit("")))
    return F.when(rules * 100 > F.length(text), "table").otherwise("prose")


def text_tokens(text: str | Column = "text") -> Column:
    """A text's tokens, estimated as one for every four bytes and one for its end."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    return F.floor(F.octet_length(text) / 4) + 1


def _weight(weights: Mapping[tuple, float], path: Column) -> Column:
    """The weight of a path among its siblings; 1 if none is given."""
    given = F.lit(None).cast("double")
    for named, weight in weights.items():
        given = F.when(path == F.array(*[F.lit(str(v)) for v in named]), F.lit(float(weight))).otherwise(given)
    return F.coalesce(given, F.lit(1.0))


def share_budget(leaves: DataFrame, weights: Mapping[tuple, float], budget: float, depth: int) -> DataFrame:
    """leaf and part: each leaf's part of the budget, shared out one level at a time.

    leaves holds leaf, an array of depth level values, and room, what it can use;
    weights are relative among siblings (default 1). A leaf below a weight of 0 can't
    use anything, so its branch counts without it. It gets no row.
    """
    paths = [F.slice("leaf", 1, d + 1) for d in range(depth)]
    usable = leaves.where(F.col("room") > 0)
    for path in paths:
        usable = usable.where(_weight(weights, path) > 0)
    parts = leaves.sparkSession.range(1).select(F.array().cast("array<string>").alias("above"), F.lit(float(budget)).alias("given"))
    for d, path in enumerate(paths):
        nodes = usable.groupBy(path.alias("node")).agg(F.sum("room").cast("double").alias("room"))
        nodes = nodes.withColumn("weight", _weight(weights, F.col("node"))).withColumn("above", F.slice("node", 1, d))
        # Siblings that need the least for their weight are filled first. One is full if an even share of what is left is enough.
        w = Window.partitionBy("above").orderBy(F.col("room") / F.col("weight"), "node")
        among, so_far = Window.partitionBy("above"), w.rowsBetween(Window.unboundedPreceding, 0)
        earlier = F.sum("room").over(so_far) - F.col("room")
        open_weight = F.sum("weight").over(among) - F.sum("weight").over(so_far) + F.col("weight")
        full = F.col("room") * open_weight <= (F.col("given") - earlier) * F.col("weight")
        nodes = nodes.join(parts, "above").withColumn("full", full)
        left = F.col("given") - F.coalesce(F.sum(F.when(F.col("full"), F.col("room"))).over(among), F.lit(0.0))
        even = left * F.col("weight") / F.sum(F.when(~F.col("full"), F.col("weight"))).over(among)
        parts = nodes.select(F.col("node").alias("above"), F.when(F.col("full"), F.col("room")).otherwise(F.least(even, "room")).alias("given"))
    return parts.select(F.col("above").alias("leaf"), F.col("given").alias("part"))


def mix_sources(
    docs: DataFrame,
    weights: Mapping[tuple, float],
    levels: Sequence[Column] | None = None,
    tokens: Column | None = None,
    budget: float | None = None,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """docs, each row as often as the mixture takes it, with epoch (from 0).

    weights maps a path of level values, such as ("prose", "en"), to its weight among
    its siblings; a path that isn't named weighs 1, and one of weight 0 is left out.
    levels are domain, lang and source by default, and a NULL level is a value of its
    own, written "". budget is in tokens (by default all that docs has), and no row
    is taken more than max_epochs times. A leaf stays below its part of the budget by
    less than its next text. A column of docs named epoch is replaced.
    """
    scratch = Scratch(docs.sparkSession, "mixture")
    levels = levels or [text_domain(), F.col("lang"), F.col("source")]
    size = text_tokens() if tokens is None else tokens
    leaf = F.array(*[F.coalesce(c.cast("string"), F.lit("")) for c in levels])
    # A row's place in the random order follows from what it holds, so each pass over docs finds the same.
    content = F.xxhash64(F.lit(seed), *[docs[f.name] for f in docs.schema if "map<" not in f.dataType.simpleString()])
    known = scratch.save(docs.select(leaf.alias("leaf"), size.alias("tokens"), content.alias("content")))
    leaves = known.groupBy("leaf").agg(F.sum("tokens").alias("tokens"), F.count(F.lit(1)).alias("rows"))
    leaves = scratch.save(leaves)
    if budget is None:
        budget = leaves.agg(F.sum("tokens")).first()[0] or 0
    room = leaves.select("leaf", (F.col("tokens") * max_epochs).alias("room"))
    whole = F.floor(F.col("part") / F.col("tokens"))
    plan = leaves.join(share_budget(room, weights, budget, len(levels)), "leaf").select(
        "leaf",
        whole.cast("int").alias("whole"),
        F.floor(F.col("part") - whole * F.col("tokens")).alias("rest"),
        F.floor(F.col("rows") / _BIN_ROWS + 1).alias("bins"),
    )
    # Saved, so that its size decides how it is joined.
    plan = scratch.save(plan)

    # The prefix of the last epoch: whole bins of the random order, then rows of the bin where it ends.
    order = F.xxhash64("content", "whole")
    rows = known.join(plan, "leaf").withColumn("order", order)
    # Bins are equal ranges of the order's upper 32 bits.
    upper = F.shiftright("order", 32) + F.lit(1 << 31)
    rows = rows.withColumn("bin", F.floor(upper * F.col("bins") / F.lit(float(1 << 32))))
    bins = rows.groupBy("leaf", "bin", "rest").agg(F.sum("tokens").alias("in_bin"), F.max("order").alias("order"))
    so_far = F.sum("in_bin").over(Window.partitionBy("leaf").orderBy("bin"))
    bins = scratch.save(bins.withColumn("after", so_far).withColumn("before", F.col("after") - F.col("in_bin")))
    ending = bins.where((F.col("before") < F.col("rest")) & (F.col("after") > F.col("rest")))
    # Equal rows share a place and are taken together.
    reached = F.col("before") + F.sum("tokens").over(Window.partitionBy("leaf").orderBy("order"))
    last = rows.join(ending.select("leaf", "bin", "before"), ["leaf", "bin"]).withColumn("reached", reached)
    taken = bins.where(F.col("after") <= F.col("rest")).select("leaf", "order")
    taken = taken.union(last.where(F.col("reached") <= F.col("rest")).select("leaf", "order"))
    plan = plan.join(taken.groupBy("leaf").agg(F.max("order").alias("until")), "leaf", "left")
    plan = scratch.save(plan.select("leaf", "whole", "until"))

    own = [docs[c] for c in docs.columns if c.lower() != "epoch"]
    out = docs.select(F.struct(*own).alias("doc"), leaf.alias("leaf"), content.alias("content"))
    times = F.col("whole") + F.when(order <= F.col("until"), 1).otherwise(0)
    out = out.join(plan, "leaf").withColumn("times", times).where("times > 0")
    return out.select("doc", F.explode(F.sequence(F.lit(0), F.col("times") - 1)).alias("epoch")).select("doc.*", "epoch")
