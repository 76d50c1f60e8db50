"""Connected components of a link table, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.tables import Scratch


def local_stars(batches):
    """Replace a partition's links by stars around the smallest id of each of its own components."""
    import numpy as np
    import pandas as pd

    for pdf in batches:
        ids, at = np.unique(pdf[["a", "b"]].to_numpy().ravel(), return_inverse=True)
        a, b = at.reshape(-1, 2).T
        root = np.arange(len(ids))
        while True:
            low = np.minimum(root[a], root[b])
            new = root.copy()
            np.minimum.at(new, root[a], low)
            np.minimum.at(new, root[b], low)
            while not np.array_equal(new, new[new]):
                new = new[new]
            if np.array_equal(new, root):
                break
            root = new
        away = root != np.arange(len(ids))
        yield pd.DataFrame({"a": ids[away], "b": ids[root[away]]})


def components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """id and component (the smallest id reachable) of every id in links (a, b: 64-bit ids, any order).

    Each step points an id's larger neighbours, then its smaller ones, at the
    smallest id around it, until every id points at its component's smallest. No
    step gathers an id's neighbours in one place, so a link table with a hub works.
    An id linked to itself alone is left out.
    """
    near = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = scratch.save(near.mapInPandas(local_stars, "a long, b long").distinct())
    while True:
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        # Larger neighbours of a go to the smallest id around a.
        up = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = up.groupBy("a").agg(F.min("b").alias("low"))
        down = up.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        new = down.union(low.select("a", F.col("low").alias("b"))).where("a != b").distinct()
        new = scratch.save(new)
        # Done when every id has one neighbour and no neighbour points further.
        more = new.groupBy("a").count().where("count > 1").select("a").union(
            new.select("b").distinct().join(new.select(F.col("a").alias("b")).distinct(), "b", "left_semi")
        )
        done = more.isEmpty()
        scratch.drop(edges)
        edges = new
        if done:
            break
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    )
