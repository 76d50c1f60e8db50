"""Shards of near-equal bytes that hold similar documents: a k-d tree over text metadata.

The tree splits the documents at a weighted median of the widest dimension, until
each leaf holds one shard's share of the bytes. Medians come from histograms that
Spark sums and the driver only reads (a thousand numbers per open node), narrowed
until the split is exact enough. Everything runs as built-in expressions.

The dimensions describe the text itself (length, line breaks, share of characters
beyond ASCII), so copies of a text share one point and one shard. A text whose
copies weigh a good part of a shard is laid at either end of every dimension, where
it doesn't stand in the way of a median; one that outweighs a shard is spread.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.tables import Scratch

_STEPS = float(1 << 20)
_BINS = 1024
_BLOCK_ROWS = 20_000
# A split may miss its share by this part of its node.
_TOLERANCE = 0.0005


def text_dimensions(text: Column) -> list[Column]:
    """Metadata of a text, each as a number: bytes (on a log scale), line breaks per byte, non-ASCII share."""
    size = F.octet_length(text) + F.lit(1.0)
    lines = F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit("")))
    return [F.log2(size), F.sqrt(lines / size), (F.octet_length(text) - F.length(text)) / size]


def _pick(node: Column, values: dict[int, float]) -> Column:
    """The value of a row's node; a tree of n shards has fewer than n of them."""
    out = F.lit(None).cast("double")
    for k, v in values.items():
        out = F.when(node == k, F.lit(float(v))).otherwise(out)
    return out


def kd_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot for every row of docs (doc_id and text; others are ignored).

    size is the text's UTF-8 bytes plus one, and shards hold near-equal sums of it.
    Slots number a shard's rows from 0 without gaps. A NULL text is an empty one;
    a NULL or repeated doc_id is kept as it is. An empty table gives no rows.
    """
    scratch = Scratch(docs.sparkSession, "kd-shards")
    text = F.coalesce("text", F.lit(""))
    read = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
        F.monotonically_increasing_id().alias("row"),
        *[d.alias(f"d{i}") for i, d in enumerate(text_dimensions(text))],
    )
    rows = scratch.save(read)
    dims = [c for c in rows.columns if c.startswith("d") and c != "doc_id"]
    ends = rows.agg(F.sum("size"), F.count(F.lit(1)), *[f(d) for d in dims for f in (F.min, F.max)]).first()
    total, count = ends[0] or 0, ends[1]
    share = total / shards
    # Texts that weigh over a twentieth of a shard: fewer than 20 for each shard.
    heavy = rows.groupBy("text_hash").agg(F.sum("size").alias("weight")).where(F.col("weight") > share / 20)

    def part(x: Column) -> Column:
        return F.pmod(x, F.lit(1 << 40)) / F.lit(float(1 << 40))

    low_end = F.pmod(F.col("text_hash"), F.lit(2)) == 0
    rows = rows.join(F.broadcast(heavy), "text_hash", "left")
    tie = part(F.xxhash64("text_hash"))
    end_tie = F.when(F.col("weight") > share, part(F.xxhash64("row"))).otherwise(tie)
    keys = []
    for i, d in enumerate(dims):
        low, high = ends[2 + 2 * i], ends[3 + 2 * i]
        scale = _STEPS / (high - low) if total and high > low else 0.0
        level = F.floor((F.col(d) - F.lit(low or 0.0)) * F.lit(scale))
        at_end = F.when(low_end, end_tie - 2).otherwise(end_tie + _STEPS + 2)
        keys.append(F.when(F.col("weight").isNull(), level + tie).otherwise(at_end).alias(d))
    # A node is named by its first shard and spans some shards.
    points = scratch.save(rows.select("doc_id", "size", "text_crc32", "row", *keys, F.lit(0).alias("node")))
    spans = {0: shards}
    while total and max(spans.values()) > 1:
        boxes = {
            r["node"]: r
            for r in points.groupBy("node")
            .agg(F.sum("size").alias("size"), *[f(d).alias(f"{f.__name__}_{d}") for d in dims for f in (F.min, F.max)])
            .collect()
        }
        split = {k: n for k, n in spans.items() if n > 1 and k in boxes}
        widest = {k: max(dims, key=lambda d, b=boxes[k]: b[f"max_{d}"] - b[f"min_{d}"]) for k in split}
        value = F.lit(None).cast("double")
        for k, d in widest.items():
            value = F.when(F.col("node") == k, F.col(d)).otherwise(value)
        low = {k: boxes[k][f"min_{d}"] for k, d in widest.items()}
        step = {k: (boxes[k][f"max_{d}"] - low[k]) / _BINS + 1e-9 for k, d in widest.items()}
        below = dict.fromkeys(split, 0)
        cut: dict[int, float] = {}
        for _ in range(6):
            left = [k for k in split if k not in cut]
            if not left:
                break
            bins = F.floor((F.col("value") - _pick(F.col("node"), low)) / _pick(F.col("node"), step))
            sums = (
                points.where(F.col("node").isin(left))
                .select("node", "size", value.alias("value"))
                .withColumn("bin", bins)
                .where(F.col("bin").between(0, _BINS - 1))
                .groupBy("node", "bin")
                .agg(F.sum("size").alias("size"))
                .collect()
            )
            for k in left:
                goal = boxes[k]["size"] * (split[k] // 2) / split[k]
                passed, at = below[k], 0
                for at, size in sorted((r["bin"], r["size"]) for r in sums if r["node"] == k):
                    if passed + size >= goal:
                        break
                    passed += size
                else:
                    size = 0
                slack = _TOLERANCE * boxes[k]["size"]
                if goal - passed <= slack:
                    cut[k] = low[k] + at * step[k]
                elif passed + size - goal <= slack:
                    cut[k] = low[k] + (at + 1) * step[k]
                else:
                    low[k], below[k] = low[k] + at * step[k], passed
                    step[k] /= _BINS
        # One text stands at the median: it goes whole to the side it is nearer to.
        cut |= {k: low[k] + _BINS * step[k] / 2 for k in split if k not in cut}
        moved = F.lit(0)
        for k, n in split.items():
            moved = F.when((F.col("node") == k) & (value >= F.lit(cut[k])), F.lit(n // 2)).otherwise(moved)
        old, points = points, scratch.save(points.withColumn("node", F.col("node") + moved))
        scratch.drop(old)
        halves = [((k, n // 2), (k + n // 2, n - n // 2)) for k, n in spans.items()]
        spans = {k: n for pair in halves for k, n in pair if n}

    # Rows are numbered in blocks, so that no task holds a whole shard.
    blocks = count // (_BLOCK_ROWS * shards) + 1
    placed = points.withColumnRenamed("node", "shard").withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks)))
    counts = placed.groupBy("shard", "block").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("shard", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    number = F.row_number().over(Window.partitionBy("shard", "block").orderBy("row")) - 1
    return (
        placed.withColumn("number", number)
        .join(counts, ["shard", "block"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("number")).cast("long").alias("slot"))
    )
