"""Hashes of every run of equal length in a buffer, computed with whole-array operations.

A run's hash is a polynomial in an odd base modulo 2^64, read off one prefix
sum, so that the hash of any run costs two look-ups.  Equal runs have equal
hashes wherever they start.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from admitrisk.workspace import run_folder

BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)


# Powers for longer buffers are not kept.
MOST_KEPT = 1 << 21


def _powers(base: int, size: int) -> np.ndarray:
    return (_kept_powers if size <= MOST_KEPT else _new_powers)(base, size)


def _new_powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_kept_powers = lru_cache(maxsize=8)(_new_powers)


def _capacity(n: int) -> int:
    return 1 << max(16, int(n).bit_length())


@lru_cache(maxsize=4)
def byte_values(seed: int) -> np.ndarray:
    """A random odd 64-bit number for each byte value."""
    return np.random.default_rng(seed).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of ``h`` (in place), so that any part of it can serve as a key."""
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(32)
    return h


class RunHashes:
    """Prefix sums over 64-bit ``values``; ``runs`` gives the hash of any run of them."""

    def __init__(self, values: np.ndarray, base: int = BASES[0]):
        size = _capacity(len(values) + 1)
        self.inverse = _powers(pow(base, -1, 2**64), size)
        self.sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.multiply(values, _powers(base, size)[:len(values)], out=self.sums[1:])
        np.add.accumulate(self.sums[1:], out=self.sums[1:])

    def runs(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of ``values[start:end]`` for each pair of positions."""
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start])

    def every(self, length: int) -> np.ndarray:
        """Hash of the run of ``length`` values at every position where one fits."""
        h = self.sums[length:] - self.sums[:-length]
        h *= self.inverse[:len(h)]
        return mix(h)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column in one array, and where each text starts (with the end); null is empty."""
    column = column.cast(pa.large_string()).fill_null("") if column.null_count else column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and the index of each text's first word (with the end).

    A word is a longest run of bytes other than space, tab, line feed, vertical
    tab, form feed and carriage return; words never reach across texts.
    """
    ink = np.ones(len(data) + 2, dtype=bool)
    ink[0] = ink[-1] = False
    ink[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    before, after = ink[1:-1] & ~ink[:-2], ink[1:-1] & ~ink[2:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    before[edges] |= ink[1:-1][edges]
    after[edges - 1] |= ink[1:-1][edges - 1]
    starts, ends = np.flatnonzero(before), np.flatnonzero(after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def portions(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with about ``size`` bytes of text each, and never less than one row."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        part = (np.cumsum(lengths) - lengths) // size
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(batch)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of the ``width`` values from each place on."""
    low, reach = values, 1
    while 2 * reach <= width:
        low, reach = np.minimum(low[:-reach], low[reach:]), 2 * reach
    rest = width - reach
    return np.minimum(low[:len(values) - width + 1], low[rest:rest + len(values) - width + 1])


def covered(starts: np.ndarray, lengths: np.ndarray | int, size: int) -> np.ndarray:
    """Which of ``size`` places lie in a run that begins at one of ``starts``."""
    change = np.zeros(size + 1, dtype=np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + lengths, -1)
    return np.cumsum(change[:-1]) > 0


def with_blocks(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` with the ``found`` blocks of each id, or null.

    Documents without an id pass by the join, whose input then is the one that the
    search for blocks has shuffled already, and Spark shuffles the texts once.
    """
    named = docs.where("doc_id is not null").join(found.hint("shuffle_hash"), "doc_id", "left")
    return named.unionByName(docs.where("doc_id is null"), allowMissingColumns=True)


def stored(rows: DataFrame) -> DataFrame:
    """``rows`` written as a table to the shared folder and read back."""
    rows.write.parquet(path := run_folder(rows.sparkSession, "rows"))
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
