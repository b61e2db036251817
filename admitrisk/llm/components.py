"""Connected components of links between numbers, by alternating star contraction.

Each round points every number at the smallest one near it, first from above,
then from below, until only stars are left.  It takes a number of rounds that grows
with the logarithm of the links, and never holds a component in one place.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _star(links: DataFrame, from_above: bool) -> DataFrame:
    """Link the neighbours of each number to the smallest of them, those above it or those below."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if from_above else links
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    pulled = both.join(smallest, "a")
    if from_above:
        return pulled.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    own = smallest.select("a", F.col("least").alias("b"))
    return pulled.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(own).where("a != b")


def components(links: DataFrame) -> DataFrame:
    """``node`` and the smallest node it can reach, ``component``, for every linked node but those smallest ones.

    ``links`` has two whole-number columns, ``a`` and ``b``, in any order and with
    repeats; links from a node to itself say nothing.
    """
    current = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct().checkpoint()
    state = None
    while True:
        seen = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state or not seen[0]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = seen
        current = _star(_star(current, True), False).distinct().checkpoint()


class Forest:
    """Disjoint sets of the numbers 0 to ``size`` - 1 within one task."""

    def __init__(self, size: int):
        self.parent = np.arange(size)

    def roots(self) -> np.ndarray:
        while not np.array_equal(up := self.parent[self.parent], self.parent):
            self.parent = up
        return self.parent

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        """Join the sets of each pair."""
        while len(a):
            roots = self.roots()
            a, b = roots[a], roots[b]
            low, high = np.minimum(a, b), np.maximum(a, b)
            apart = low != high
            a, b = low[apart], high[apart]
            np.minimum.at(self.parent, b, a)
