"""Training people in fixed shards, so that a task can go over its people many times in one job.

A person's key decides the shard, and keys order the people in it: how the input is partitioned
changes nothing.  Weights are brought together as whole numbers, whose sum has no order.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PEOPLE_PER_SHARD = 20_000


@dataclass
class Shard:
    """The people of one shard: their labels (1 and -1) and token numbers, one person after the other."""

    number: int
    y: np.ndarray
    first: np.ndarray
    tokens: np.ndarray

    @property
    def person(self) -> np.ndarray:
        """Whose token each one is."""
        return np.repeat(np.arange(len(self.y)), np.diff(self.first))

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Each person's sum of token weights plus the bias, the last weight."""
        return np.bincount(self.person, weights[self.tokens], len(self.y)) + weights[-1]


def into_shards(people: DataFrame, indices_col: str, label_col: str, key_col: str) -> tuple[DataFrame, int]:
    """One row for each shard of about ``PEOPLE_PER_SHARD`` people, and the number of shards."""
    shards = max(1, -(-people.count() // PEOPLE_PER_SHARD))
    rows = people.select(F.pmod(F.xxhash64(key_col), F.lit(shards)).cast("int").alias("shard"), F.struct(
        F.col(key_col).alias("key"), F.when(F.col(label_col) == 1, 1).otherwise(-1).alias("y"),
        F.coalesce(F.col(indices_col), F.array().cast("array<int>")).alias("tokens")).alias("person"))
    packed = rows.groupBy("shard").agg(F.sort_array(F.collect_list("person")).alias("people"))
    return packed.select("shard", F.transform("people", lambda p: p["y"]).alias("y"),
                         F.transform("people", lambda p: F.size(p["tokens"])).alias("sizes"),
                         F.flatten(F.transform("people", lambda p: p["tokens"])).alias("tokens")), shards


def read_shards(batch: pd.DataFrame) -> Iterator[Shard]:
    """The shards in rows that :func:`into_shards` made."""
    for number, y, sizes, tokens in zip(batch["shard"], batch["y"], batch["sizes"], batch["tokens"]):
        first = np.concatenate([[0], np.cumsum(np.asarray(sizes, np.int64))])
        yield Shard(int(number), np.asarray(y, np.int64), first, np.asarray(tokens, np.int64))


def summed_weights(packed: DataFrame, work: Callable[[Shard], np.ndarray]) -> dict[int, int]:
    """The sums over all shards of the whole numbers that ``work`` returns, by their place, without zeros."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in read_shards(batch):
                numbers = work(shard)
                yield pd.DataFrame({"idx": (held := np.flatnonzero(numbers)), "v": numbers[held].astype(np.int64)})

    sums = packed.mapInPandas(run, "idx long, v long").groupBy("idx").agg(F.sum("v").alias("v"))
    return {r.idx: r.v for r in sums.collect()}


# The task-side functions above travel with the job by value, so executors need
# only numpy and pandas, not this package, on their Python path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
