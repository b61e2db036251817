"""Near-duplicates by SimHash fingerprints, searched with vantage-point trees.

A vantage-point tree splits fingerprints by their Hamming distance to a chosen
one.  By the triangle inequality, two fingerprints within ``radius`` bits of each
other differ by at most ``radius`` in that distance, so only those near the boundary
have partners on the other side.  The top of the tree deals fingerprints to shards;
each shard goes on splitting until few enough are left to compare.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from admitrisk.llm.components import Forest, components

WORD = re.compile(rb"[^ \t-\r]+")
SEED = 42
SHARD_SIZE = 32_768
SAMPLED_PER_SHARD = 16
COMPARED_AT_ONCE = 1 << 21
HASHED_AT_ONCE = 1 << 16


def _fingerprint(text: str, words: int) -> int:
    parts = WORD.findall(text.encode().lower())
    if not parts:
        return 0
    joined, ends = b" ".join(parts), np.cumsum([len(p) + 1 for p in parts])
    starts = [0, *ends[:-1].tolist()]
    ends = (ends - 1).tolist()
    ends, starts = ends[min(words, len(parts)) - 1:], starts[:max(len(parts) - words + 1, 1)]
    hashed = xxhash.xxh64_intdigest
    ones, n = np.zeros(64, dtype=np.int64), len(ends)
    for at in range(0, n, HASHED_AT_ONCE):
        h = np.array([hashed(joined[s:e], SEED) for s, e in zip(starts[at:at + HASHED_AT_ONCE], ends[at:at + HASHED_AT_ONCE])],
                     dtype="<u8")
        ones += np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, words: int = 3) -> Column:
    """The 64-bit SimHash of a text as a whole number.

    A-Z are lower-cased, words are runs of anything but ASCII white space, and
    every run of ``words`` words counts, repeats included; a shorter text is one such run.
    A null text or one without words has fingerprint 0.
    """

    @F.arrow_udf("bigint")
    def compute(texts: pa.Array) -> pa.Array:
        return pa.array([_fingerprint(t.as_py() or "", words) for t in texts], pa.int64())

    return compute(text)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Bits in which fingerprints differ."""
    return np.bitwise_count(a ^ b)


def close_pairs(prints: np.ndarray, homes: int, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs within ``radius`` bits, at least one of them among the first ``homes`` prints."""
    rng = np.random.default_rng(0)
    every = np.arange(len(prints))
    waiting = [(every[:homes], every[:homes]), (every[:homes], every[homes:])]
    while waiting:
        a, b = waiting.pop()
        if not len(a) or not len(b):
            continue
        if len(a) * len(b) > COMPARED_AT_ONCE:
            same = a is b
            vantage = prints[rng.choice(a)]
            da = distances(prints[a], vantage)
            db = da if same else distances(prints[b], vantage)
            edge = int(np.median(da))
            inside, outside = a[da <= edge], a[da > edge]
            near, far = b[db <= edge], b[db > edge]
            crossing = [(a[(da <= edge) & (da > edge - radius)], b[(db > edge) & (db <= edge + radius)])]
            if not same:
                crossing.append((a[(da > edge) & (da <= edge + radius)], b[(db <= edge) & (db > edge - radius)]))
            parts = [(inside, inside if same else near), (outside, outside if same else far), *crossing]
            if max(len(x) * len(y) for x, y in parts) < 0.9 * len(a) * len(b):
                waiting += parts
                continue
        step = max(1, COMPARED_AT_ONCE // len(b))
        for at in range(0, len(a), step):
            i, j = np.nonzero(distances(prints[a[at:at + step], None], prints[b]) <= radius)
            yield a[at + i], b[j]


class TopTree:
    """The upper part of a vantage-point tree, from a sample: says which shards a fingerprint belongs to."""

    def __init__(self, sample: np.ndarray, shards: int):
        self.nodes: list[tuple[int, int, int, int]] = []
        self.leaves = 0
        self.root = self._grow(sample, shards, np.random.default_rng(0))

    def _grow(self, sample: np.ndarray, shards: int, rng: np.random.Generator) -> int:
        """Index of a node, or minus one minus the number of a shard."""
        if shards > 1 and len(sample) > 1:
            vantage = sample[rng.integers(len(sample))]
            d = distances(sample, vantage)
            edge = int(np.median(d))
            if (d > edge).any():
                left, right = (self._grow(part, shards // 2, rng) for part in (sample[d <= edge], sample[d > edge]))
                self.nodes.append((int(vantage), edge, left, right))
                return len(self.nodes) - 1
        self.leaves += 1
        return -self.leaves

    def shards_of(self, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Position of a print, shard, and whether the shard is its home; other shards hold prints that may be near.

        A print visits only shards numbered below its home, so that two shards do not both look for a pair.
        """
        found = []
        waiting = [(self.root, np.arange(len(prints)), np.ones(len(prints), dtype=bool))]
        while waiting:
            node, at, home = waiting.pop()
            if node < 0:
                found.append((at, np.full(len(at), -node - 1), home))
                continue
            vantage, edge, left, right = self.nodes[node]
            d = distances(prints[at], np.int64(vantage)).astype(np.int64)
            low, high = d <= edge, d > edge
            goes_left = low | (d <= edge + radius)
            goes_right = high | (~home & (d > edge - radius))
            waiting.append((left, at[goes_left], (home & low)[goes_left]))
            waiting.append((right, at[goes_right], (home & high)[goes_right]))
        return tuple(np.concatenate(column) for column in zip(*found))


def near_links(prints: DataFrame, radius: int = 3, shard_size: int = SHARD_SIZE) -> DataFrame:
    """Links ``a``, ``b`` that connect all of the distinct ``fingerprint`` values within ``radius`` bits of each other.

    Each shard returns a spanning forest of the links it finds, not every pair.
    """
    count = prints.count()
    shards = 1 << max(0, int(np.ceil(np.log2(max(count, 1) / shard_size))))
    fraction = min(1.0, 2 * SAMPLED_PER_SHARD * shards / max(count, 1))
    drawn = prints.where(F.pmod(F.xxhash64("fingerprint"), F.lit(1 << 40)) <= F.lit(int(fraction * (1 << 40))))
    sample = np.array([r["fingerprint"] for r in drawn.orderBy("fingerprint").collect()], dtype=np.int64)
    tree = TopTree(sample, shards)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy()
            at, shard, home = tree.shards_of(own, radius)
            yield pa.record_batch({"shard": shard.astype(np.int32), "fingerprint": own[at], "home": home})

    def search(group: pa.Table) -> pa.Table:
        home = group["home"].to_numpy()
        order = np.argsort(~home, kind="stable")
        own = group["fingerprint"].to_numpy()[order]
        forest = Forest(len(own))
        for a, b in close_pairs(own, int(home.sum()), radius):
            forest.link(a, b)
        roots = forest.roots()
        linked = np.flatnonzero(roots != np.arange(len(own)))
        return pa.table({"a": own[linked], "b": own[roots[linked]]})

    dealt = prints.select("fingerprint").mapInArrow(deal, "shard int, fingerprint bigint, home boolean")
    return dealt.groupBy("shard").applyInArrow(search, "a bigint, b bigint")


def near_duplicate_groups(docs: DataFrame, words: int = 3, radius: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (a whole number) and ``component_id`` of each document.

    Documents whose fingerprints differ in at most ``radius`` bits are linked, and
    ``component_id`` is the smallest id that links lead to.  Documents without words share
    fingerprint 0.  A null id stays null and never names a component, unless no
    member has an id.  Repeated rows are all returned.
    """
    marked = docs.select("doc_id", fingerprint(F.col("text"), words).alias("fingerprint")).checkpoint()
    prints = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).checkpoint()
    near = components(near_links(prints, radius)).withColumnsRenamed({"node": "fingerprint", "component": "hub"})
    placed = prints.join(near, "fingerprint", "left").withColumn("hub", F.coalesce("hub", "fingerprint"))
    smallest = placed.groupBy("hub").agg(F.min("first").alias("component_id"))
    named = placed.join(smallest, "hub").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def hexadecimal(fingerprint: Column) -> Column:
    """16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))
