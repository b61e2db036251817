"""Near-duplicate embeddings by lattice hashing.

A table projects unit vectors to eight random dimensions and rounds them to the
nearest point of the E8 lattice, the densest one there.  A vector lives in its own cell and
also visits the nearest of the 240 cells around it, so that close vectors meet in
one of a few tables.  Where two meet, their cosine decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admitrisk.llm.components import Forest, components
from admitrisk.llm.vectors import complete_groups, matrix, usable

TABLES = 6
PROBES = 8
SCALE = 0.2
CELL_LIMIT = 4096


@lru_cache(maxsize=1)
def neighbours() -> np.ndarray:
    """The 240 shortest vectors of E8."""
    whole = [np.bincount((i, j), (a, b), 8) for i, j in combinations(range(8), 2) for a, b in product((1, -1), repeat=2)]
    halves = [s for s in product((0.5, -0.5), repeat=8) if sum(s) % 2 == 0]
    return np.array([*whole, *halves])


def _nearest_even(x: np.ndarray) -> np.ndarray:
    """The nearest whole-number point with an even sum: where the sum is odd, the worst coordinate goes the other way."""
    near = np.rint(x)
    worst = np.abs(x - near).argmax(axis=1)
    odd = np.flatnonzero(near.sum(axis=1) % 2)
    worst = worst[odd]
    near[odd, worst] += np.where(x[odd, worst] >= near[odd, worst], 1, -1)
    return near


def nearest_point(x: np.ndarray) -> np.ndarray:
    """The E8 lattice point nearest to each row: whole numbers or halves throughout, with an even sum."""
    whole, half = _nearest_even(x), _nearest_even(x - 0.5) + 0.5
    closer = ((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1)
    return np.where(closer[:, None], whole, half)


@lru_cache(maxsize=64)
def _projection(table: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng((table, size))
    directions = np.linalg.qr(rng.normal(size=(max(size, 8), 8)))[0][:size]
    return directions / SCALE * np.sqrt(size / 64), rng.uniform(0, 1, 8)


def _cell_ids(points: np.ndarray, table: int, size: int) -> np.ndarray:
    """Numbers for lattice points, other ones for each length of vectors."""
    mixer = np.random.default_rng((table, size)).integers(1, 2**63, 9, dtype=np.uint64) | np.uint64(1)
    ids = (np.rint(2 * points).astype(np.int64).view(np.uint64) * mixer[:8]).sum(axis=-1, dtype=np.uint64) + mixer[8]
    return (ids ^ (ids >> np.uint64(31))).view(np.int64)


def cells(vectors: np.ndarray, table: int) -> np.ndarray:
    """The cells that each unit vector visits in a table, its own one first."""
    size = vectors.shape[1]
    directions, shift = _projection(table, size)
    x = vectors @ directions + shift
    own = nearest_point(x)
    around = neighbours()
    far = -2 * (x - own) @ around.T
    near = around[np.argpartition(far, PROBES, axis=1)[:, :PROBES]]
    return np.concatenate([_cell_ids(own, table, size)[:, None], _cell_ids(own[:, None] + near, table, size)], axis=1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each cell that a vector visits."""
    for batch in batches:
        sizes = np.diff(batch.column("vector").offsets.to_numpy())
        for size in np.unique(sizes):
            rows = batch.take(pa.array(np.flatnonzero(sizes == size)))
            unit = _unit(matrix(rows.column("vector")))
            for table in range(TABLES):
                visited = cells(unit, table)
                at = pa.array(np.repeat(np.arange(len(rows)), visited.shape[1]))
                yield pa.record_batch({
                    "cell": visited.ravel(), "table": np.full(visited.size, table, np.int32),
                    "home": np.tile(np.arange(visited.shape[1]) == 0, len(rows)),
                    **{name: rows.column(name).take(at) for name in ("rep", "copies", "vector")}})


def _met_before(home: np.ndarray, visitor: np.ndarray, home_first: np.ndarray, table: int) -> np.ndarray:
    """Whether pairs of unit vectors also meet in an earlier table, or in this one the other way round."""
    met = np.zeros(len(home), dtype=bool)
    for earlier in range(table + 1):
        a, b = cells(home, earlier), cells(visitor, earlier)
        there = (a == b[:, :1]).any(axis=1)
        met |= there & ~home_first if earlier == table else there | (b == a[:, :1]).any(axis=1)
    return met


def _link(cosine: float):
    """Links inside each cell: how many copies each vector meets here first, and a vector it is connected to."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in complete_groups(batches, "meeting", 20_000):
            sizes = pc.list_value_length(group["vector"]).to_numpy()
            if sizes.min() < sizes.max():
                order = np.lexsort((sizes, group["meeting"].to_numpy()))
                group, sizes = group.take(pa.array(order)), sizes[order]
            meeting, home = group["meeting"].to_numpy(), group["home"].to_numpy()
            ids, copies, tables = (group[name].to_numpy() for name in ("rep", "copies", "table"))
            vectors = group["vector"].combine_chunks()
            changes = (meeting[1:] != meeting[:-1]) | (sizes[1:] != sizes[:-1])
            edges = np.flatnonzero(np.concatenate([[True], changes, [True]]))
            for a, b in zip(edges[:-1], edges[1:]):
                own, others = a + np.flatnonzero(home[a:b]), a + np.flatnonzero(~home[a:b])
                if not len(own) or len(others) < 2:
                    continue
                unit = _unit(matrix(vectors.slice(a, b - a)))
                x, y = np.nonzero(unit[own - a] @ unit[others - a].T >= cosine)
                x, y = own[x], others[y]
                apart = ids[x] != ids[y]
                x, y = x[apart], y[apart]
                if not len(x):
                    continue
                new = np.concatenate([~_met_before(unit[x[i:i + 4096] - a], unit[y[i:i + 4096] - a],
                                                   ids[x[i:i + 4096]] < ids[y[i:i + 4096]], int(tables[a]))
                                      for i in range(0, len(x), 4096)])
                forest = Forest(b - a)
                forest.link(x - a, y - a)
                met = np.bincount(x[new] - a, copies[y[new]], b - a) + np.bincount(y[new] - a, copies[x[new]], b - a)
                linked = np.unique(np.concatenate([x, y])) - a
                yield pa.record_batch({"rep": ids[a + linked], "met": met[linked].astype(np.int64),
                                       "hub": ids[a + forest.roots()[linked]]})

    return search


def near_duplicate_vectors(embeddings: DataFrame, cosine: float = 0.9) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of each vector.

    Vectors are linked if a table brings them together and their cosine is
    ``cosine`` or more.  ``n_links`` counts the others linked directly, ``component_id`` is the
    smallest id that links lead to.  Equal vectors are compared once and counted in full.  A vector that is
    null, zero or holds something other than finite numbers, or has no id, links with nothing, nor do vectors of
    different lengths.  Repeated rows count as so many vectors.
    """
    vector = F.col("embedding")
    fit = usable(vector) & F.exists(vector, lambda x: x != 0) & F.col("vec_id").isNotNull()
    marked = embeddings.select("vec_id", F.when(fit, vector).alias("vector")).withColumns(
        {"code": F.xxhash64("vector"), "check": F.xxhash64(F.lit(1), "vector")})
    classes = marked.where("vector is not null").groupBy("code", "check").agg(
        F.min("vec_id").alias("rep"), F.count("*").alias("copies"), F.first("vector").alias("vector")).checkpoint()

    dealt = classes.select("rep", "copies", "vector").mapInArrow(
        _deal, f"cell bigint, table int, home boolean, rep bigint, copies bigint, vector {classes.schema['vector'].dataType.simpleString()}")
    crowded = dealt.groupBy("cell", "table").agg(F.ceil(F.count("*") / CELL_LIMIT).cast("int").alias("blocks")).where("blocks > 1")
    spread = dealt.join(crowded, ["cell", "table"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    block = F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int")
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    as_home = spread.where("home").withColumns({"own": block, "visiting": F.explode(every)})
    as_visitor = spread.withColumns({"own": F.explode(every), "visiting": block, "home": F.lit(False)})
    met = (as_home.unionByName(as_visitor).withColumn("meeting", F.xxhash64("cell", "table", "own", "visiting"))
           .select("meeting", "table", "home", "rep", "copies", "vector")
           .repartition("meeting").sortWithinPartitions("meeting")
           .mapInArrow(_link(cosine), "rep bigint, met bigint, hub bigint")).checkpoint()

    counts = met.groupBy("rep").agg(F.sum("met").alias("met"))
    groups = components(met.select(F.col("rep").alias("a"), F.col("hub").alias("b"))).withColumnRenamed("node", "rep")
    outcome = (classes.select("code", "check", "rep", "copies").join(counts, "rep", "left").join(groups, "rep", "left")
               .select("code", "check", (F.col("copies") - 1 + F.coalesce("met", F.lit(0))).alias("n_links"),
                       F.coalesce("component", "rep").alias("component_id")))
    with_vector = marked.where("vector is not null").join(outcome, ["code", "check"]).select("vec_id", "n_links", "component_id")
    alone = marked.where("vector is null").select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    return with_vector.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
