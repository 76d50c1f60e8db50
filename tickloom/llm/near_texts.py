"""Near-duplicate texts by set sketches: band the sketch, estimate from it, then compare whole sets.

A text's set is its distinct runs of a few words. Its sketch holds, per register,
the smallest of the set's exponentially distributed values, on a logarithmic
scale cut off at both ends. Equal sets have equal sketches, the sketch of a union
is the register-wise maximum, and two sets agree in a register about as often as
they share elements.

1. Every text is sketched, and texts with equal sets become one node.
2. Nodes that agree in all registers of a band meet in a bucket. Each meets the
   bucket's first node; the likelihood of the two sketches given both set sizes
   drops pairs that are clearly too far apart, and whole sets decide the rest.
3. Where a bucket still holds several components, every node outside its main
   component meets every node of the others, in blocks that carry the whole sets,
   and only links leave the task: one for each component a node is linked with. So
   a link between components is missed only if no band agrees, which at the
   threshold has a chance of less than one in a million, and groups of copies are
   never expanded into all pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickloom.llm.components import components
from tickloom.llm.tables import Scratch, text_key

BANDS = 36
BAND_REGISTERS = 5
SKETCH_BASE = 1.001
SKETCH_RATE = 20.0
# Nodes of a block, and elements of their sets together.
BLOCK = 1000
BLOCK_ELEMENTS = 2_000_000

_REGISTERS = BANDS * BAND_REGISTERS


def _sketch(elements, multipliers, offsets):
    """Registers of a set of 64-bit hashes: floor(1 - log_base(smallest value)), kept within 16 bits."""
    import numpy as np

    low = np.full(len(multipliers), 0xFFFFFFFF, np.uint32)
    high_bits = (elements >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(high_bits), 512):
        values = high_bits[i : i + 512, None] * multipliers
        values += offsets
        np.minimum(low, values.min(axis=0), out=low)
    smallest = -np.log1p(-(low + 0.5) / 2.0**32) / SKETCH_RATE
    return np.clip(np.floor(1 - np.log(smallest) / np.log(SKETCH_BASE)), 0, 65535).astype("<u2")


def _sketch_texts(shingle_words: int):
    def run(batches):
        import numpy as np
        import pyarrow as pa

        from tickloom.llm.hashing import mix, shingles, text_slices, word_hashes

        seeds = mix(np.arange(1, 2 * _REGISTERS + 1, dtype=np.uint64) * np.uint64(0x2545F4914F6CDD1D))
        multipliers = (seeds[:_REGISTERS] >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        offsets = (seeds[_REGISTERS:] >> np.uint64(32)).astype(np.uint32)
        for batch in batches:
            sizes, first, second, sketches = [], [], [], []
            for _, data, ends in text_slices(batch.column("text")):
                words, at = word_hashes(data, ends)
                for i in range(len(ends) - 1):
                    found = shingles(words[at[i] : at[i + 1]], shingle_words)
                    sizes.append(len(found))
                    first.append(int(found.sum(dtype=np.uint64).astype(np.int64)))
                    second.append(int(mix(found).sum(dtype=np.uint64).astype(np.int64)))
                    sketches.append(_sketch(found, multipliers, offsets).tobytes() if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("text_hash"),
                    pa.array(sizes, pa.int64()),
                    pa.array(first, pa.int64()),
                    pa.array(second, pa.int64()),
                    pa.array(sketches, pa.binary()),
                ],
                ["doc_id", "text_hash", "n_shingles", "set_a", "set_b", "sketch"],
            )

    return run


def _text_sets(shingle_words: int):
    def run(batches):
        import pyarrow as pa

        from tickloom.llm.hashing import shingles, text_slices, word_hashes

        for batch in batches:
            for start, data, ends in text_slices(batch.column("text")):
                words, at = word_hashes(data, ends)
                sets = [shingles(words[at[i] : at[i + 1]], shingle_words).tobytes() for i in range(len(ends) - 1)]
                node = batch.column("node").slice(start, len(sets))
                yield pa.RecordBatch.from_arrays([node, pa.array(sets, pa.binary())], ["node", "elements"])

    return run


def may_reach(sketch_u, sketch_v, n_u, n_v, similarity: float):
    """Whether the likeliest similarity of each pair, given its registers and set sizes, may be similarity or more.

    The counts of larger, smaller and equal registers have a likelihood with one
    peak over the similarity. The pair stays if the likelihood still rises at a
    point 4.5 standard errors below the threshold.
    """
    import numpy as np

    registers = sketch_u.shape[1]
    floor = similarity - 4.5 * np.sqrt(similarity * (1 - similarity) / registers)
    more, less = (sketch_u > sketch_v).sum(1), (sketch_u < sketch_v).sum(1)
    u = n_u / (n_u + n_v)
    v = 1 - u
    c = (SKETCH_BASE - 1) / SKETCH_BASE
    # No similarity is above the ratio of the set sizes.
    at = np.minimum(floor, np.minimum(u, v) / np.maximum(u, v) * 0.999)

    def chance(x):
        return -np.log1p(-x * c) / np.log(SKETCH_BASE)

    def slope(x):
        return c / (1 - x * c) / np.log(SKETCH_BASE)

    p, q = u - v * at, v - u * at
    rise = -more * v * slope(p) / chance(p) - less * u * slope(q) / chance(q)
    rise += (registers - more - less) * (v * slope(p) + u * slope(q)) / (1 - chance(p) - chance(q))
    return (rise >= 0) & (np.minimum(n_u, n_v) >= similarity * np.maximum(n_u, n_v) - 1e-9)


def _likely(similarity: float):
    def run(batches):
        import numpy as np

        for pdf in batches:
            if len(pdf):
                u, v = (np.frombuffer(b"".join(pdf[c]), "<u2").reshape(len(pdf), -1) for c in ("sketch_a", "sketch_b"))
                pdf = pdf[may_reach(u, v, pdf["n_a"].to_numpy(), pdf["n_b"].to_numpy(), similarity)]
            yield pdf[["a", "b"]]

    return run


def _across(similarity: float):
    """Links of one block's nodes with another's, one for each node and other component.

    A pair is judged in the first band that it shares.
    """
    percent = round(similarity * 100)

    def run(left, right):
        import numpy as np
        import pandas as pd

        found = []
        if len(left) and len(right):
            u, v = (np.frombuffer(b"".join(x["sketch"]), "<u2").reshape(len(x), -1) for x in (left, right))
            ids, parts, sizes = right["node"].to_numpy(), right["component"].to_numpy(), right["n_shingles"].to_numpy()
            main = right["main"].to_numpy()
            # Each element's place in a list of all, so that marks on the list count what a set shares with many.
            listed, places = np.unique(np.frombuffer(b"".join(right["elements"]), np.uint64), return_inverse=True)
            starts = np.cumsum(sizes) - sizes
            for i, row in enumerate(left.itertuples(index=False)):
                # Two nodes outside the main component meet once.
                at = np.flatnonzero((parts != row.component) & (main | (ids > row.node)))
                at = at[may_reach(u[i][None], v[at], row.n_shingles, sizes[at], similarity)]
                same = (v[at] == u[i]).reshape(len(at), BANDS, BAND_REGISTERS).all(2)
                at = at[same.argmax(1) == row.band]
                if len(at):
                    own = np.frombuffer(row.elements, np.uint64)
                    place = np.minimum(np.searchsorted(listed, own), len(listed) - 1)
                    marks = np.zeros(len(listed), bool)
                    marks[place[listed[place] == own]] = True
                    shared = np.add.reduceat(marks[places], starts, dtype=np.int64)[at]
                    at = at[100 * shared >= percent * (row.n_shingles + sizes[at] - shared)]
                    at = at[np.unique(parts[at], return_index=True)[1]]
                    found.append(np.stack([np.full(len(at), row.node), ids[at]], 1))
        return pd.DataFrame(np.concatenate(found) if found else np.zeros((0, 2), np.int64), columns=["a", "b"])

    return run


def _confirm(similarity: float):
    percent = round(similarity * 100)

    def run(batches):
        import numpy as np

        for pdf in batches:
            keep = np.zeros(len(pdf), bool)
            for i, (a, b) in enumerate(zip(pdf["set_a"], pdf["set_b"])):
                a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
                total = len(a) + len(b)
                shared = total - len(np.unique(np.concatenate([a, b])))
                keep[i] = 100 * shared >= percent * (total - shared)
            yield pdf.loc[keep, ["a", "b"]]

    return run


def near_duplicates(docs: DataFrame, shingle_words: int = 2, similarity: float = 0.8) -> DataFrame:
    """Groups of near-duplicate documents: doc_id, n_shingles, component_id and kept for every row of docs.

    docs needs doc_id (a 64-bit integer) and text; other columns are ignored.
    Words are runs of non-space bytes with A-Z read as a-z. Two texts are linked
    when their sets of shingle_words-word runs have a Jaccard similarity of at
    least similarity (in whole per cent). component_id is the smallest doc_id
    reachable over links, and kept marks the row that has it.

    A NULL, empty or blank text has an empty set and stands alone, as does a row
    whose doc_id is NULL and which is like no other; among copies a NULL doc_id is
    never the one kept. Rows that repeat a doc_id each get the result of their text.
    """
    scratch = Scratch(docs.sparkSession, "near-texts")
    texts = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash"))
    rows = scratch.save(
        texts.mapInArrow(
            _sketch_texts(shingle_words),
            "doc_id long, text_hash long, n_shingles long, set_a long, set_b long, sketch binary",
        )
    )
    # Nodes: one for each different set, named by a hash of it.
    node = F.xxhash64("set_a", "set_b", "n_shingles")
    rows = rows.withColumn("node", node)
    nodes = rows.where("n_shingles > 0").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"),
        F.min(F.struct("text_hash", "doc_id")).alias("row"),
        F.first("n_shingles").alias("n_shingles"),
        F.first("sketch").alias("sketch"),
    )
    nodes = scratch.save(nodes)
    width = 2 * BAND_REGISTERS
    keys = F.array(*[F.xxhash64(F.lit(i), F.substring("sketch", i * width + 1, width)) for i in range(BANDS)])
    banded = nodes.select("node", "n_shingles", F.posexplode(keys).alias("band", "bucket"))
    firsts = banded.groupBy("bucket").agg(F.min("node").alias("first"), F.count(F.lit(1)).alias("size"))
    # A table of its own, so that the join can split a crowded bucket.
    firsts = scratch.save(firsts.where("size > 1").select("bucket", "first"))
    shared = scratch.save(banded.join(firsts, "bucket"))

    described = nodes.select("node", "n_shingles", "sketch")

    def sided(side: str) -> DataFrame:
        return described.select(
            F.col("node").alias(side), F.col("n_shingles").alias(f"n_{side}"), F.col("sketch").alias(f"sketch_{side}")
        )

    pairs = shared.where("node != first").select(F.col("node").alias("a"), F.col("first").alias("b")).distinct()
    pairs = scratch.save(
        pairs.join(sided("a"), "a").join(sided("b"), "b").mapInPandas(_likely(similarity), "a long, b long")
    )

    # Whole sets of the nodes that share a bucket, each from the text of one of its rows.
    wanted = shared.select("node").distinct().join(nodes, "node").select("node", "row.*")
    same_row = (texts["text_hash"] == wanted["text_hash"]) & texts["doc_id"].eqNullSafe(wanted["doc_id"])
    whole = texts.join(wanted, same_row).select("node", "text")
    sets = scratch.save(
        whole.mapInArrow(_text_sets(shingle_words), "node long, elements binary").dropDuplicates(["node"])
    )

    def linked(pairs: DataFrame) -> DataFrame:
        left = sets.select(F.col("node").alias("a"), F.col("elements").alias("set_a"))
        right = sets.select(F.col("node").alias("b"), F.col("elements").alias("set_b"))
        return pairs.join(left, "a").join(right, "b").mapInPandas(_confirm(similarity), "a long, b long")

    links = scratch.save(linked(pairs))
    found = scratch.save(components(links, scratch))

    # Buckets that still hold several components, without their first nodes, which have met all others.
    placed = shared.where("node != first").join(found.withColumnRenamed("id", "node"), "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    held = [F.count(F.lit(1)).alias("nodes"), F.sum("n_shingles").alias("elements")]
    parts = placed.groupBy("bucket", "component").agg(*held)
    largest = F.max_by(F.struct("component", "nodes", "elements"), F.struct("nodes", "component"))
    open_ = parts.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("parts"), F.sum("nodes").alias("nodes"), F.sum("elements").alias("elements"), largest.alias("most")
    )

    def blocks(nodes: Column, elements: Column) -> Column:
        return F.ceil(F.greatest(nodes / BLOCK, elements / BLOCK_ELEMENTS)).cast("int")

    open_ = open_.where("parts > 1").select(
        "bucket",
        F.col("most.component").alias("main_part"),
        blocks(F.col("nodes") - F.col("most.nodes"), F.col("elements") - F.col("most.elements")).alias("asking"),
        blocks(F.col("nodes"), F.col("elements")).alias("asked"),
    )
    left_open = scratch.save(
        placed.join(open_, "bucket")
        .withColumn("main", F.col("component") == F.col("main_part"))
        .select("bucket", "band", "node", "component", "main", "asking", "asked", "n_shingles")
    )
    def side(of: DataFrame, own: str, other: str) -> DataFrame:
        """Rows with their block of one side, once for each block of the other side."""
        dealt = of.withColumn("own", F.pmod("node", own).cast("int"))
        met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col(other) - 1))).drop("asking", "asked")
        met = met.withColumnsRenamed({"own": f"{own}_block", "other": f"{other}_block"})
        return met.join(scratch.again(nodes).select("node", "sketch"), "node").join(scratch.again(sets), "node")

    key = ["bucket", "asking_block", "asked_block"]
    ask = side(left_open.where("not main"), "asking", "asked").groupBy(*key)
    meet = side(scratch.again(left_open), "asked", "asking").groupBy(*key)
    more = scratch.save(ask.cogroup(meet).applyInPandas(_across(similarity), "a long, b long"))
    found = components(links.union(more), scratch)

    # Name each component by its smallest doc_id.
    named = nodes.select("node", "doc_id").join(found.withColumnRenamed("id", "node"), "node", "left")
    named = named.withColumn("component", F.coalesce("component", "node"))
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = named.join(smallest, "component").select("node", "component_id")
    out = rows.select("doc_id", "n_shingles", "node").join(named, "node", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )

