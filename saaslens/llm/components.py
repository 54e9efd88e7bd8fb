"""Connected components of a distributed graph, and of the small graphs inside one task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saaslens.llm.common import settle


def local_roots(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest reachable node for each of n nodes of a graph that fits one task."""
    roots = np.arange(n)
    while len(left):
        low = np.minimum(roots[left], roots[right])
        before = roots.copy()
        np.minimum.at(roots, left, low)
        np.minimum.at(roots, right, low)
        roots = roots[roots]
        if (roots == before).all():
            break
    return roots


def _with_smallest(edges: DataFrame) -> DataFrame:
    """Add to every edge the smallest node among its first node's neighbours and itself."""
    smallest = edges.groupBy("a").agg(F.min(F.least("a", "b")).alias("low"))
    return edges.join(smallest, "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b); a component is named by its smallest node.

    Alternates two steps until nothing changes: every node links its larger neighbours to its smallest
    one, then its smaller neighbours. The edges never grow in number, a node of very many edges is
    reduced by partial aggregation, and every round starts from written files.
    """
    pairs = settle(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "component-edges")
    state = None
    while True:
        summary = pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("a", "b"))).first()
        if summary == state or not summary[0]:
            break
        state = summary
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _with_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        smaller = _with_smallest(larger)
        pairs = settle(smaller.select("a", F.col("low").alias("b"))
                       .unionByName(smaller.select(F.col("b").alias("a"), F.col("low").alias("b")))
                       .where("a != b").distinct(), "component-edges")
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
