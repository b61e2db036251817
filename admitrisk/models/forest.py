"""A random forest on token vectors given as vocabulary numbers, grown one level of all trees at a time.

A person holds few of many tokens.  People are kept as their token numbers, so the memory of a fit grows with the
tokens held, not with people times vocabulary.  Each level is one job: every shard counts, for each open node and each
token drawn for it, the people with that token, and the sums decide the splits.  Counts are whole numbers and the
draws are fixed by the seed, so a fit does not depend on how the rows are partitioned.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admitrisk.models.shards import Shard, into_shards, summed_weights

LEAF = -1
# Streams of random numbers: the sample of people for a tree, and the tokens drawn for a node.
PEOPLE, TOKENS = 0, 1


def token_keys(person: np.ndarray, tokens: np.ndarray, people: int, width: int) -> np.ndarray:
    """``person * width + token`` in order; everyone also has the last token, ``width - 1``."""
    # Two runs that are nearly in order already, which a stable sort merges.
    keys = np.sort(np.concatenate([person * width + tokens, np.arange(1, people + 1) * width - 1]), kind="stable")
    return keys[np.diff(keys, prepend=-1) > 0]


def reached(keys: np.ndarray, people: int, width: int, asked: np.ndarray) -> np.ndarray:
    """The node where each person ends up in a tree; node n leads to 2n + 2 with the token it asks for, else to 2n + 1."""
    node, first = np.zeros(people, np.int64), np.arange(people) * width
    while (asked[node] != LEAF).any():
        wanted = first + asked[node]
        has = keys[np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)] == wanted
        node = np.where(asked[node] == LEAF, node, 2 * node + 1 + has)
    return node


def split_counts(shard: Shard, width: int, seed: int, asked: np.ndarray, drawn: Sequence[np.ndarray]) -> np.ndarray:
    """Sampled people without and with a stay, for each tree's drawn ``node * width + token`` in order.

    A tree's people are counted in a table of its open nodes by the tokens that any of them drew.  Its size grows with
    the root of the vocabulary, as the draws do.
    """
    people = len(shard.y)
    keys = token_keys(shard.person, shard.tokens, people, width)
    person, token = np.divmod(keys, width)
    stay, counts = (shard.y > 0).astype(np.int64), []
    for tree, wanted in enumerate(drawn):
        if not len(wanted):
            continue
        times = np.random.default_rng((seed, PEOPLE, tree, shard.number)).poisson(1, people)
        (nodes, row), (tokens, column) = (np.unique(part, return_inverse=True) for part in np.divmod(wanted, width))
        # People in closed nodes and tokens that no node drew fall into a last row and column, which nobody reads.
        row_of, column_of = np.full(asked.shape[1], len(nodes)), np.full(width, len(tokens))
        row_of[nodes], column_of[tokens] = np.arange(len(nodes)), np.arange(len(tokens))
        first = (row_of[reached(keys, people, width, asked[tree])] * 2 + stay) * (len(tokens) + 1)
        table = np.bincount(first[person] + column_of[token], times.astype(float)[person], 2 * (len(nodes) + 1) * (len(tokens) + 1))
        counts.append(table.reshape(-1, 2, len(tokens) + 1)[row, :, column].ravel())
    return np.concatenate(counts).astype(np.int64)


def mixed(counts: np.ndarray) -> np.ndarray:
    """The Gini impurity of people counted by label, times their number."""
    return 2.0 * counts[..., 0] * counts[..., 1] / np.maximum(counts.sum(-1), 1)


class TokenForestModel(Model):
    """Trees as arrays by node: the token asked for (or ``LEAF``), the people by label, and the impurity that a split removes."""

    def __init__(self, n_features: int, asked: np.ndarray, people: np.ndarray, gains: np.ndarray, indices_col: str = "indices"):
        super().__init__()
        self.n_features, self.asked, self.people, self.gains, self.indices_col = n_features, asked, people, gains, indices_col

    def at_depth(self, depth: int) -> TokenForestModel:
        """The forest that a fit of this lower depth gives: the same trees, without what lies below."""
        size = 2 ** (depth + 1) - 1
        asked, gains = self.asked[:, :size].copy(), self.gains[:, :size].copy()
        asked[:, 2 ** depth - 1:], gains[:, 2 ** depth - 1:] = LEAF, 0
        return TokenForestModel(self.n_features, asked, self.people[:, :size], gains, self.indices_col)

    def split_tokens(self) -> list[int]:
        """The vocabulary numbers that any tree asks for."""
        return np.unique(self.asked[self.asked != LEAF]).tolist()

    def importances(self) -> dict[int, float]:
        """Each asked token's share of the impurity that splits remove; every tree counts the same."""
        total = np.zeros(self.n_features)
        for asked, gains in zip(self.asked, self.gains):
            if gains.any():
                np.add.at(total, asked[asked != LEAF], gains[asked != LEAF] / gains.sum())
        return {int(i): float(total[i] / total.sum()) for i in np.flatnonzero(total)}

    def _transform(self, df: DataFrame) -> DataFrame:
        width, trees = self.n_features + 1, self.asked
        shares = self.people[..., 1] / np.maximum(self.people.sum(-1), 1)

        @F.pandas_udf("double")
        def score(indices: pd.Series) -> pd.Series:
            held = [np.asarray(v if v is not None else [], np.int64) for v in indices]
            person = np.repeat(np.arange(len(held)), [len(v) for v in held])
            keys = token_keys(person, np.concatenate([*held, np.zeros(0, np.int64)]), len(held), width)
            total = np.zeros(len(held))
            for asked, share in zip(trees, shares):
                total += share[reached(keys, len(held), width, asked)]
            return pd.Series(total / len(trees))

        return df.withColumn("score", score(F.col(self.indices_col))).withColumn(
            "prediction", (F.col("score") > 0.5).cast("double"))

    def save(self, spark, path: str) -> None:
        """Write one row per node."""
        rows = [(tree, node, int(self.asked[tree, node]), *map(int, self.people[tree, node]), float(self.gains[tree, node]),
                 self.n_features, self.indices_col) for tree, node in np.ndindex(self.asked.shape)]
        spark.createDataFrame(rows, "tree int, node int, asked bigint, without bigint, with bigint, gain double, "
                                    "n_features int, indices_col string").coalesce(1).write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark, path: str) -> TokenForestModel:
        rows = sorted(spark.read.parquet(path).collect())
        trees = rows[-1]["tree"] + 1
        asked, gains = (np.array([r[name] for r in rows]).reshape(trees, -1) for name in ("asked", "gain"))
        people = np.array([(r["without"], r["with"]) for r in rows]).reshape(trees, -1, 2)
        return cls(rows[0]["n_features"], asked, people, gains, rows[0]["indices_col"])


class TokenForest(Estimator):
    """Bootstrapped trees that choose among the root of the number of tokens at each split.

    A tree has at most ``2 ** max_depth`` leaves.  Spark's driver gets the counts of one level at a time, whose
    number does not depend on how many people there are.
    """

    def __init__(self, n_features: int, seed: int = 0, trees: int = 10, max_depth: int = 6, indices_col: str = "indices",
                 label_col: str = "hospitalized", key_col: str = "mrn"):
        super().__init__()
        self.n_features, self.seed, self.trees, self.max_depth = n_features, seed, trees, max_depth
        self.indices_col, self.label_col, self.key_col = indices_col, label_col, key_col

    def _drawn(self, tree: int, node: int) -> np.ndarray:
        """The tokens that a node may ask for, and last the one that everyone has, which counts the node's people."""
        draw = np.random.default_rng((self.seed, TOKENS, tree, node))
        some = draw.choice(self.n_features, math.ceil(math.sqrt(self.n_features)), replace=False) if self.n_features else []
        return np.append(np.sort(some), self.n_features).astype(np.int64)

    def _fit(self, df: DataFrame) -> TokenForestModel:
        shape, width, seed = (self.trees, 2 ** (self.max_depth + 1) - 1), self.n_features + 1, self.seed
        asked, people, gains = np.full(shape, LEAF, np.int64), np.zeros((*shape, 2), np.int64), np.zeros(shape)
        packed = into_shards(df, self.indices_col, self.label_col, self.key_col)[0].persist()
        try:
            still = [(tree, 0) for tree in range(self.trees)]
            for level in range(self.max_depth):
                if not still:
                    break
                tokens = [self._drawn(tree, node) for tree, node in still]
                drawn = [np.concatenate([np.zeros(0, np.int64), *[node * width + some for (t, node), some in zip(still, tokens) if t == tree]])
                         for tree in range(self.trees)]
                sent = packed.sparkSession.sparkContext.broadcast((asked.copy(), drawn))
                sums = summed_weights(packed, lambda shard: split_counts(shard, width, seed, *sent.value))
                counts = np.zeros(2 * sum(map(len, tokens)), np.int64)
                counts[list(sums)] = list(sums.values())
                opened = []
                for (tree, node), some, found in zip(still, tokens, np.split(counts.reshape(-1, 2), np.cumsum([len(t) for t in tokens])[:-1])):
                    people[tree, node] = everyone = found[-1]
                    has, lacks = found[:-1], everyone - found[:-1]
                    gain = np.where(has.any(1) & lacks.any(1), mixed(everyone) - mixed(has) - mixed(lacks), 0)
                    if not len(gain) or gain.max() <= 1e-9:
                        continue
                    best = gain.argmax()
                    asked[tree, node], gains[tree, node] = some[best], gain[best]
                    for child, part in ((2 * node + 1, lacks[best]), (2 * node + 2, has[best])):
                        people[tree, child] = part
                        if part.all():
                            opened.append((tree, child))
                still = opened
        finally:
            packed.unpersist()
        return TokenForestModel(self.n_features, asked, people, gains, self.indices_col)


# The task-side functions above travel with the job by value, so executors need
# only numpy and pandas, not this package, on their Python path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
