"""Near-duplicate vectors by descent through a neighbour graph, then all links of its components are counted.

1. Equal vectors become one node, so copies can't crowd out other neighbours.
2. Each node keeps a short list of its nearest found so far. In each round, random
   hyperplanes deal the nodes into small homes. A home brings along the neighbours
   of its nodes, and compares all of them: neighbours of neighbours meet, and so do
   a few that were strangers.
3. Entries at the threshold or above join nodes to components. A list is full when
   all its entries are that near; it is then enlarged by as many places for nodes of
   other components, so that a dense group still finds what lies around it.
4. When a round joins nothing more, an audit compares a sample of nodes with all
   others. If a link leads out of a component, the lists double and the rounds go on.
5. Every node is compared with all of its component, block by block, and only the
   number of links leaves the task.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.components import components
from tickloom.llm.tables import Scratch
from tickloom.llm.vectors import to_matrix, unit, usable

# Entries of a neighbour list at first.
PLACES = 5
# How often the first round deals the nodes, while they have no lists to bring along.
SEEDS = 6
# About how many vectors a home compares, its nodes' neighbours included.
ROOM = 1500
AUDIT = 500
_BLOCK = 2000


def _matrix(packed) -> np.ndarray:
    return np.frombuffer(b"".join(packed), np.float64).reshape(len(packed), -1 if len(packed) else 1)


def _pack(batches):
    import pyarrow as pa

    for batch in batches:
        if len(batch):
            packed = pa.array([v.tobytes() for v in unit(to_matrix(batch.column("embedding")))], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("vec_id"), packed], ["row", "vec_id", "vector"])


def _deal(bits: int, deals: range):
    """The cell of each node in each deal: its sides of that deal's random hyperplanes."""

    def run(batches):
        import pandas as pd

        for pdf in batches:
            if not len(pdf):
                continue
            vectors = _matrix(pdf["vector"])
            for deal in deals:
                planes = np.random.default_rng(deal).normal(size=(vectors.shape[1], bits))
                cell = (vectors @ planes > 0) @ (1 << np.arange(bits, dtype=np.int64))
                yield pd.DataFrame({"node": pdf["node"], "deal": deal, "cell": cell})

    return run


def _highest(scores: np.ndarray, places: int):
    """Row, column and score of the highest scores of each row; pairs ruled out have -inf."""
    places = min(places, scores.shape[1])
    column = np.argpartition(-scores, places - 1, axis=1)[:, :places]
    row = np.repeat(np.arange(len(scores)), places)
    score = scores[row, column.ravel()]
    real = score > -np.inf
    return row[real], column.ravel()[real], score[real]


def _compare(threshold: float, places: int):
    """The nearest of each node in a home, and the nearest of other components for those with a full list."""

    def run(pdf):
        import pandas as pd

        node, component, vectors = pdf["node"].to_numpy(), pdf["component"].to_numpy(), _matrix(pdf["vector"])
        scores = vectors @ vectors.T
        np.fill_diagonal(scores, -np.inf)
        row, column, score = _highest(scores, places)
        near = pd.DataFrame({"node": node[row], "other": node[column], "score": score, "away": False})
        full = np.flatnonzero(np.bincount(row[score >= threshold], minlength=len(node)) >= places)
        if not len(full):
            return near
        row, column, score = _highest(np.where(component[full][:, None] == component, -np.inf, scores[full]), places)
        return pd.concat([near, pd.DataFrame({"node": node[full[row]], "other": node[column], "score": score, "away": True})])

    return run


def _astray(drawn, threshold: float):
    """Links of the drawn nodes with nodes of other components."""
    node, component, vectors = drawn["node"].to_numpy(), drawn["component"].to_numpy(), _matrix(drawn["vector"])

    def run(batches):
        import pandas as pd

        for pdf in batches:
            if len(pdf) and len(node):
                # A cosine on the threshold itself may round to either side.
                near = vectors @ _matrix(pdf["vector"]).T >= threshold + 1e-9
                a, b = np.nonzero(near & (component[:, None] != pdf["component"].to_numpy()))
                yield pd.DataFrame({"a": node[a], "b": pdf["node"].to_numpy()[b]})

    return run


def _count_links(threshold: float):
    """How many vectors of another block each node is linked with."""

    def run(left, right):
        import pandas as pd

        if not len(left) or not len(right):
            return pd.DataFrame({"node": [], "n": []})
        linked = _matrix(left["vector"]) @ _matrix(right["vector"]).T >= threshold
        linked &= left["node"].to_numpy()[:, None] != right["node"].to_numpy()
        linked &= left["component"].to_numpy()[:, None] == right["component"].to_numpy()
        return pd.DataFrame({"node": left["node"], "n": (linked @ right["copies"].to_numpy(np.float64)).astype(np.int64)})

    return run


def near_vectors(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Groups of near-duplicate vectors: vec_id, n_links, component_id and kept for every row of vectors.

    vectors needs vec_id (long) and embedding (an array of numbers, all of one
    length); other columns are ignored. Two rows are linked when their cosine, in
    double precision, is at least threshold. component_id is the smallest vec_id
    reachable over links, and kept marks the rows that have it. A vector without a
    direction (NULL, empty, all zero, or with a NULL or non-finite component) has no
    links. Rows that repeat a vec_id count as vectors of their own.
    """
    scratch = Scratch(vectors.sparkSession, "near-vectors")
    rows = scratch.save(
        vectors.select(F.col("vec_id").cast("long"), "embedding", F.monotonically_increasing_id().alias("row"))
    )
    packed = usable(rows).select("row", "vec_id", "embedding").mapInArrow(_pack, "row long, vec_id long, vector binary")
    packed = scratch.save(packed.withColumn("node", F.xxhash64("vector")))
    nodes = packed.groupBy("node").agg(
        F.first("vector").alias("vector"), F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("smallest")
    )
    nodes = scratch.save(nodes)
    total = nodes.count()
    own = F.col("node")
    lists = nodes.select("node", own.alias("other"), F.lit(1.0).alias("score")).limit(0)
    found = nodes.select("node", own.alias("component")).limit(0)
    places, deals, joined = PLACES, range(SEEDS), 0
    home = ["deal", "cell", "part"]
    while True:
        placed = nodes.select("node", "vector").join(found, "node", "left")
        placed = placed.withColumn("component", F.coalesce("component", "node"))
        size = max(1, ROOM // (2 * places + 1))
        bits = max(0, int(np.ceil(np.log2(max(1, total / size)))))
        dealt = scratch.save(nodes.select("node", "vector").mapInPandas(_deal(bits, deals), "node long, deal long, cell long"))
        # A crowded cell makes several homes.
        crowds = dealt.groupBy("deal", "cell").agg(F.ceil(F.count(F.lit(1)) / size).alias("parts"))
        part = F.pmod(F.xxhash64("node", "deal"), "parts").alias("part")
        homes = dealt.join(crowds, ["deal", "cell"]).select("node", "deal", "cell", part)
        guests = lists.select("node", "other").join(homes, "node").select(F.col("other").alias("node"), *home)
        met = homes.union(guests).distinct().join(placed, "node").groupBy(*home)
        offers = met.applyInPandas(_compare(threshold, places), "node long, other long, score double, away boolean")
        offers = offers.groupBy("node", "away", "other").agg(F.max("score").alias("score"))
        place = F.row_number().over(Window.partitionBy("node", "away").orderBy(F.desc("score"), "other"))
        lists = scratch.save(offers.withColumn("place", place).where(F.col("place") <= places).select("node", "other", "score"))
        links = lists.where(F.col("score") >= threshold).select(own.alias("a"), F.col("other").alias("b"))
        links = links.union(found.select("node", "component"))
        found = scratch.save(components(links, scratch).withColumnRenamed("id", "node"))
        deals = range(deals.stop, deals.stop + 1)
        before, joined = joined, found.where("node != component").count()
        if joined > before:
            continue
        placed = nodes.select("node", "vector").join(found, "node", "left")
        placed = placed.withColumn("component", F.coalesce("component", "node"))
        # The AUDIT nodes of smallest hashed name.
        drawn = placed.orderBy(F.xxhash64("node"), "node").limit(AUDIT).toPandas()
        if placed.mapInPandas(_astray(drawn, threshold), "a long, b long").isEmpty():
            break
        places *= 2

    # Each node against its whole component, in blocks.
    sizes = found.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    members = found.join(sizes, "component").join(nodes.select("node", "vector", "copies"), "node")
    members = members.withColumn("blocks", F.ceil(F.col("size") / _BLOCK).cast("int"))
    # Components of one block share tasks; a bundle's name may equal a component's, which only adds to its task.
    shared = F.pmod(F.xxhash64("component"), F.lit(found.count() // _BLOCK + 1))
    members = members.withColumn("bundle", F.when(F.col("blocks") > 1, F.col("component")).otherwise(shared))
    members = scratch.save(members.withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    key = ["bundle", "block", "other"]
    asking = members.withColumn("other", every)
    asked = scratch.again(members).withColumnRenamed("block", "other").withColumn("block", every)
    counts = asking.groupBy(*key).cogroup(asked.groupBy(*key)).applyInPandas(_count_links(threshold), "node long, n long")
    counts = counts.groupBy("node").agg(F.sum("n").alias("n"))

    # A vector's own copies are links too.
    judged = nodes.select("node", "copies", "smallest").join(found, "node", "left").join(counts, "node", "left")
    judged = judged.select(
        "node",
        F.coalesce("component", "node").alias("component"),
        "smallest",
        (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    judged = scratch.save(judged)
    smallest = judged.groupBy("component").agg(F.min("smallest").alias("component_id"))
    judged = judged.select("node", "component", "n_links").join(smallest, "component").drop("component")
    named = rows.select("row", "vec_id").join(packed.select("row", "node"), "row", "left").join(judged, "node", "left")
    component = F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return named.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id")
    ).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
