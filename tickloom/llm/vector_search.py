"""Approximate nearest neighbours by a forest of random-projection trees.

The trees are fitted on a bounded sample; every vector is then filed under one
leaf of each. A query walks all trees through one shared priority queue, nearest
side first, until it has seen a set share of the vectors, and its leaves'
vectors are ranked by exact cosine. The share is not guessed: it is the smallest
one that finds nearly all true neighbours inside the sample.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.tables import Scratch
from tickloom.llm.vectors import to_matrix, unit, usable

SAMPLE = 10_000
TREES = 2
LEAF_SAMPLE = 100
SAMPLE_RECALL = 0.95
_CHUNK = 4000


class Forest:
    """Trees over unit vectors; node i of a tree has the children 2i+1 and 2i+2, and leaves come last."""

    def __init__(self, sample: np.ndarray, trees: int = TREES, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.inner = 2 ** max(0, int(np.log2(max(1, len(sample) / LEAF_SAMPLE)))) - 1
        self.planes = np.zeros((trees, self.inner, sample.shape[1]))
        self.cuts = np.zeros((trees, self.inner))
        self.shares = np.zeros((trees, self.inner + 1))
        for t in range(trees):
            held = {0: np.arange(len(sample))}
            for i in range(self.inner):
                at = held.pop(i)
                a, b = sample[rng.choice(at if len(at) else len(sample), 2)]
                plane = a - b if (a != b).any() else rng.normal(size=sample.shape[1])
                self.planes[t, i] = plane / np.linalg.norm(plane)
                side = sample[at] @ self.planes[t, i]
                self.cuts[t, i] = np.median(side) if len(at) else 0.0
                high = side >= self.cuts[t, i]
                held[2 * i + 1], held[2 * i + 2] = at[~high], at[high]
            self.shares[t] = [len(held[self.inner + i]) / max(1, len(sample)) for i in range(self.inner + 1)]

    def leaves(self, tree: int, vectors: np.ndarray) -> np.ndarray:
        """Each vector's leaf in a tree."""
        at = np.zeros(len(vectors), np.int64)
        while self.inner and at[0] < self.inner:
            high = (vectors * self.planes[tree, at]).sum(1) >= self.cuts[tree, at]
            at = 2 * at + 1 + high
        return at - self.inner

    def walk(self, query: np.ndarray):
        """(tree, leaf, share of vectors seen so far) in the order a query comes to the leaves."""
        margins = (self.planes @ query - self.cuts).tolist()
        queue = [(0.0, t, 0) for t in range(len(self.planes))]
        seen = 0.0
        while queue:
            away, tree, node = heapq.heappop(queue)
            while node < self.inner:
                margin = margins[tree][node]
                heapq.heappush(queue, (max(away, abs(margin)), tree, 2 * node + 1 + (margin < 0)))
                node = 2 * node + 1 + (margin >= 0)
            seen += self.shares[tree, node - self.inner]
            yield tree, node - self.inner, seen

    def share_for(self, sample: np.ndarray, neighbours: int, recall: float = SAMPLE_RECALL, queries: int = 200) -> float:
        """The share of vectors to see so that queries from the sample find this part of their true neighbours."""
        filed = [self.leaves(t, sample) for t in range(len(self.planes))]
        needed = []
        for q in range(0, len(sample), max(1, len(sample) // queries)):
            near = sample @ sample[q]
            near[q] = -2
            true = np.argsort(-near)[:neighbours]
            first = np.full(len(sample), np.inf)
            reached = {(t, leaf): seen for t, leaf, seen in self.walk(sample[q])}
            for t, leaves in enumerate(filed):
                first[true] = np.minimum(first[true], [reached[t, leaf] for leaf in leaves[true].tolist()])
            needed += first[true].tolist()
        return float(np.quantile(needed, recall, method="higher"))


def _file(forest, per_leaf):
    """Each vector's leaf in every tree, with the part of the leaf it is put into."""

    def run(batches):
        import pyarrow as pa

        for batch in batches:
            ids, raw = batch.column("vec_id"), to_matrix(batch.column("embedding"))
            if not len(ids):
                continue
            vectors, parts = unit(raw), np.random.default_rng(len(ids)).integers(0, 1 << 30, len(ids))
            packed = pa.array([v.tobytes() for v in raw], pa.binary())
            for t in range(len(forest.value.planes)):
                leaves = forest.value.leaves(t, vectors)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(ids), t)), pa.array(leaves), pa.array(parts % per_leaf), ids, packed],
                    ["tree", "leaf", "part", "vec_id", "vector"],
                )

    return run


def _ask(forest, per_leaf, share):
    """The leaves each query goes to, in all their parts."""

    def run(batches):
        import pyarrow as pa

        for batch in batches:
            raw = to_matrix(batch.column("embedding"))
            for i, query_id in enumerate(batch.column("vec_id").to_pylist()):
                way = []
                for tree, leaf, seen in forest.value.walk(unit(raw[i : i + 1])[0]):
                    way.append((tree, leaf))
                    if seen >= share:
                        break
                tree, leaf = np.repeat(np.array(way, np.int64), per_leaf, axis=0).T
                part = np.tile(np.arange(per_leaf), len(way))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(tree),
                        pa.array(leaf),
                        pa.array(part),
                        pa.array(np.full(len(part), query_id)),
                        pa.array([raw[i].tobytes()] * len(part), pa.binary()),
                    ],
                    ["tree", "leaf", "part", "query_id", "vector"],
                )

    return run


def _nearest(neighbours: int):
    """The nearest vectors of one leaf part for each query that came to it, by exact cosine."""

    def run(queries, filed):
        import pandas as pd

        found = []
        if len(queries) and len(filed):
            ids = filed["vec_id"].to_numpy()
            vectors = unit(np.frombuffer(b"".join(filed["vector"]), np.float64).reshape(len(ids), -1))
            for i in range(0, len(queries), 256):
                asked = queries["query_id"].to_numpy()[i : i + 256]
                own = unit(np.frombuffer(b"".join(queries["vector"][i : i + 256]), np.float64).reshape(len(asked), -1))
                for query_id, score in zip(asked, own @ vectors.T):
                    at = np.flatnonzero(ids != query_id)
                    at = at[np.lexsort((ids[at], -score[at]))[:neighbours]]
                    found.append(np.rec.fromarrays([np.full(len(at), query_id), ids[at], score[at]]))
        rows = np.concatenate(found) if found else np.rec.fromarrays([[0], [0], [0.0]])[:0]
        return pd.DataFrame({"query_id": rows["f0"], "vec_id": rows["f1"], "score": rows["f2"].astype(float)})

    return run


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, neighbours: int = 5) -> DataFrame:
    """Each query's nearest vectors: query_id, rank (from 1), vec_id and score (cosine in double precision).

    Both tables need vec_id (long) and embedding (an array of numbers, all of one
    length); other columns are ignored. Nearest first, ties to the smaller vec_id,
    and never the query's own vec_id. Vectors without a direction (NULL, empty, all
    zero, or with a NULL or non-finite component) take no part, nor do rows without
    a vec_id; rows that repeat a vec_id count once, by their nearest vector. With
    fewer vectors than neighbours, all are returned.
    """
    scratch = Scratch(vectors.sparkSession, "vector-search")
    context = vectors.sparkSession.sparkContext
    vectors = usable(vectors).where("vec_id is not null").select(F.col("vec_id").cast("long"), "embedding")
    queries = usable(queries).where("vec_id is not null").select(F.col("vec_id").cast("long"), "embedding")
    # The SAMPLE rows of smallest hashed id: the same sample on every run.
    drawn = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("embedding").toArrow()
    schema = "query_id long, rank int, vec_id long, score double"
    if not drawn.num_rows:
        return vectors.sparkSession.createDataFrame([], schema)
    sample = unit(to_matrix(drawn.column(0).combine_chunks()))
    forest = Forest(sample)
    share = forest.share_for(sample, neighbours)
    per_leaf = vectors.count() // (_CHUNK * (forest.inner + 1)) + 1
    shared = context.broadcast(forest)
    key = ["tree", "leaf", "part"]
    filed = vectors.mapInArrow(_file(shared, per_leaf), "tree long, leaf long, part long, vec_id long, vector binary")
    asked = queries.mapInArrow(
        _ask(shared, per_leaf, share), "tree long, leaf long, part long, query_id long, vector binary"
    )
    near = scratch.save(
        asked.groupBy(*key)
        .cogroup(filed.groupBy(*key))
        .applyInPandas(_nearest(neighbours), "query_id long, vec_id long, score double")
    )
    best = near.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")
