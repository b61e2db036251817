"""Exact top-k search by inner product with cover trees over queries and data.

Both sides are indexed.  A pair of nodes is skipped when even the best pair of
points that their covering radii allow scores below the worst kth score of the
queries in the node.  Data and queries are dealt out in blocks, and the k best of each
block are merged.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from admitrisk.llm.vectors import matrix, usable

BLOCK = 16_384
QUERY_BLOCK = 4_096
SAMPLE = 2_048
LEAF = 256
SHRINK = 0.7
MAX_SIZES = 1000


@dataclass
class Node:
    """Points within ``radius`` of ``centre``."""

    centre: np.ndarray
    radius: float
    points: np.ndarray
    children: list[Node] = field(default_factory=list)


def build(vectors: np.ndarray, points: np.ndarray) -> Node:
    """A cover tree: the children of a node lie further apart than the radius that each of them covers.

    A node stays whole once it is small, or so evenly spread that smaller balls would
    hold hardly more than their centres.
    """
    centre = vectors[points[0]]
    away = np.linalg.norm(vectors[points] - centre, axis=1)
    node = Node(centre, float(away.max()), points)
    if len(points) <= LEAF or not node.radius:
        return node
    reach, left, balls = SHRINK * node.radius, points, []
    while len(left):
        near = np.linalg.norm(vectors[left] - vectors[left[0]], axis=1) <= reach
        balls.append(left[near])
        left = left[~near]
        if len(balls) > len(points) // (LEAF // 8):
            return node
    node.children = [build(vectors, ball) for ball in balls]
    return node


class Search:
    """The best ``k`` of the data for each query, by score and then by smaller id."""

    def __init__(self, queries: np.ndarray, query_ids: np.ndarray, data: np.ndarray, ids: np.ndarray, k: int, floor: np.ndarray):
        self.queries, self.query_ids, self.data, self.ids, self.k = queries, query_ids, data, ids, k
        self.floor = floor.copy()
        self.scores = [np.zeros(0)] * len(queries)
        self.found = [np.zeros(0, np.int64)] * len(queries)

    def visit(self, query: Node, data: Node) -> None:
        best = (query.centre @ data.centre + query.radius * np.linalg.norm(data.centre)
                + data.radius * np.linalg.norm(query.centre) + query.radius * data.radius)
        if best * (1 + 1e-12) + 1e-6 < self.floor[query.points].min():
            return
        if data.children and (not query.children or data.radius >= query.radius):
            for child in sorted(data.children, key=lambda c: -(query.centre @ c.centre)):
                self.visit(query, child)
        elif query.children:
            for child in query.children:
                self.visit(child, data)
        else:
            self.compare(query.points, data.points)

    def compare(self, queries: np.ndarray, points: np.ndarray) -> None:
        scores = self.queries[queries] @ self.data[points].T
        scores[self.query_ids[queries, None] == self.ids[points]] = -np.inf
        for q, row in zip(queries, scores):
            good = np.flatnonzero((row >= self.floor[q]) & (row > -np.inf))
            if not len(good):
                continue
            s, i = np.concatenate([self.scores[q], row[good]]), np.concatenate([self.found[q], self.ids[points[good]]])
            order = np.lexsort((i, -s))[:self.k]
            self.scores[q], self.found[q] = s[order], i[order]
            if len(order) == self.k:
                self.floor[q] = max(self.floor[q], s[order[-1]])


def _floors(queries: np.ndarray, query_ids: np.ndarray, sample: np.ndarray, sample_ids: np.ndarray, k: int) -> np.ndarray:
    """A score that the kth best of each query reaches, from a sample of the data."""
    if len(sample) <= k:
        return np.full(len(queries), -np.inf)
    scores = queries @ sample.T
    scores[query_ids[:, None] == sample_ids] = -np.inf
    return np.partition(scores, -k, axis=1)[:, -k]


def _integers(vector: Column, scale: int) -> Column:
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))


def top_k(embeddings: DataFrame, is_query: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` best partners of each query.

    Components x count as floor(``scale`` * x), scores are inner products, and ties go to the smaller id.
    Every other row is a candidate.  Vectors that are null or empty, hold anything but finite numbers or have
    no id take no part.  A query finds only vectors of its own length, and queries may have up to ``MAX_SIZES`` lengths.
    """
    good = embeddings.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select(
        "vec_id", _integers(F.col("embedding"), scale).alias("vector"), is_query.alias("is_query")).withColumn("size", F.size("vector"))
    sizes = good.groupBy("size").agg(F.count("*").alias("n"), F.count_if("is_query").alias("queries")).where("queries > 0").limit(MAX_SIZES + 1).collect()
    if len(sizes) > MAX_SIZES:
        raise ValueError(f"queries of more than {MAX_SIZES} lengths; search them in parts")
    found = [_top_k_of_size(good.where(F.col("size") == r["size"]), r["n"], r["queries"], k) for r in sizes]
    if not found:
        return embeddings.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    partial = found[0]
    for more in found[1:]:
        partial = partial.unionByName(more)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (partial.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _top_k_of_size(good: DataFrame, n: int, n_queries: int, k: int) -> DataFrame:
    drawn = good.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vec_id", "vector").dropDuplicates(["vec_id"]).toArrow()
    sample, sample_ids = matrix(drawn["vector"]), drawn["vec_id"].to_numpy()
    blocks, query_blocks = -(-n // BLOCK), -(-n_queries // QUERY_BLOCK)

    def search(query_group: pa.Table, data_group: pa.Table) -> pa.Table:
        empty = pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})
        if not len(query_group) or not len(data_group):
            return empty
        queries, query_ids = matrix(query_group["vector"]), query_group["vec_id"].to_numpy()
        data, ids = matrix(data_group["vector"]), data_group["vec_id"].to_numpy()
        own = Search(queries, query_ids, data, ids, k, _floors(queries, query_ids, sample, sample_ids, k))
        own.visit(build(queries, np.arange(len(queries))), build(data, np.arange(len(data))))
        return pa.table({"query_id": np.repeat(query_ids, list(map(len, own.found))),
                         "vec_id": np.concatenate(own.found), "score": np.concatenate(own.scores).astype(np.int64)})

    def dealt(rows: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return rows.select("vec_id", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks)).cast("int").alias(own),
                           F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))).alias(other))

    queries = dealt(good.where("is_query"), "query_block", query_blocks, "block", blocks).groupBy("query_block", "block")
    data = dealt(good, "block", blocks, "query_block", query_blocks).groupBy("query_block", "block")
    return queries.cogroup(data).applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")
