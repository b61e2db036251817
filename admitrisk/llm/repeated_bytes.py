"""Removal of every repeated byte string of some length, by bucket refinement of text positions.

Sorting all suffixes of a corpus is not needed to find its repeats.  Positions are
put in buckets by a ``q``-gram, and a bucket of one position is settled.  The others
are refined by the identifiers of strings at later offsets, which are read off the same
prefix sums at every step:

1.  Each window belongs to the smallest ``q``-gram inside it, so that equal windows
    have equal buckets.  Neighbouring windows with the same ``q``-gram make a block.
2.  A block whose whole text occurs twice is repeated.  One whose bucket holds
    nothing else is not.
3.  What is left is cut into shorter blocks, whose common part is longer, and at last
    into single windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admitrisk.llm.rolling import RunHashes, byte_values, covered, portions, sliding_min, stored, text_bytes, with_blocks

LENGTH = 200
GRAM = 64
STEP = 16
PLACE_BITS = 26
BLOCK = "bucket bigint, whole bigint, doc_id bigint, first int, pivot int, windows int"


def _blocks(batch: pa.RecordBatch, text: np.ndarray, offsets: np.ndarray, bucket: np.ndarray, whole: np.ndarray,
            first: np.ndarray, pivot: np.ndarray, windows: np.ndarray) -> pa.RecordBatch:
    start = offsets[text]
    return pa.record_batch({
        "bucket": bucket.view(np.int64), "whole": whole.view(np.int64), "doc_id": batch.column("doc_id").take(pa.array(text)),
        "first": (first - start).astype(np.int32), "pivot": (pivot - start).astype(np.int32), "windows": windows.astype(np.int32)})


def _smallest_grams(grams: np.ndarray, width: int) -> np.ndarray:
    """Where the smallest of the ``width`` q-grams from each place on is, the first of equal ones.

    Places share 64 bits with the hashes, so a long text is searched in overlapping pieces.
    """
    bits, piece = np.uint64(PLACE_BITS), 1 << PLACE_BITS
    found = []
    for at in range(0, len(grams) - width + 1, piece - width + 1):
        part = grams[at:at + piece]
        marked = (part >> bits << bits) | np.arange(len(part), dtype=np.uint64)
        found.append((sliding_min(marked, width) & np.uint64(piece - 1)).astype(np.int64) + at)
    return np.concatenate(found)


def _first_blocks(length: int, gram: int):
    """Every window of the texts, in blocks that share their smallest q-gram."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            data, offsets = text_bytes(batch.column("text"))
            if len(data) < length:
                continue
            hashes = RunHashes(byte_values(2)[data])
            grams = hashes.every(gram)
            pivot = _smallest_grams(grams, length - gram + 1)
            text = np.repeat(np.arange(len(batch)), np.diff(offsets))
            fits = text[:len(pivot)] == text[length - 1:]
            cut = np.ones(len(pivot) + 1, dtype=bool)
            cut[1:-1] = (pivot[1:] != pivot[:-1]) | (fits[1:] != fits[:-1]) | (text[1:len(pivot)] != text[:len(pivot) - 1])
            edges = np.flatnonzero(cut)
            first, end = edges[:-1], edges[1:]
            first, end = first[fits[first]], end[fits[first]]
            pivot = pivot[first]
            yield _blocks(batch, text[first], offsets, grams[pivot], hashes.runs(first, end - 1 + length), first, pivot, end - first)

    return find


def _shorter_blocks(length: int, step: int):
    """The given blocks of each text cut into blocks of ``step`` windows, counted from the block's q-gram."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            data, offsets = text_bytes(batch.column("text"))
            hashes = RunHashes(byte_values(2)[data])
            rows = batch.column("blocks")
            text = np.repeat(np.arange(len(batch)), np.diff(rows.offsets.to_numpy()))
            first, pivot, windows = (f.to_numpy() + s for f, s in zip(rows.flatten().flatten(), (offsets[text], offsets[text], 0)))
            low, high = (pivot - first - windows + 1) // step, (pivot - first) // step
            count = high - low + 1
            row = np.repeat(np.arange(len(first)), count)
            back = low[row] + np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            nearest = pivot[row] - back * step
            begin = np.maximum(first[row], nearest - step + 1)
            end = np.minimum(first[row] + windows[row], nearest + 1)
            yield _blocks(batch, text[row], offsets, hashes.runs(nearest, nearest - step + 1 + length),
                          hashes.runs(begin, end - 1 + length), begin, pivot[row], end - begin)

    return find


def _settle(blocks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Blocks that are repeated as a whole; and one of each kind in the buckets that are still open."""
    kinds = blocks.groupBy("bucket", "whole").agg(F.count("*").alias("copies"), F.min(
        F.struct("doc_id", "first", "pivot", "windows")).alias("block"))
    repeated = blocks.join(kinds.where("copies > 1").select("bucket", "whole"), ["bucket", "whole"], "left_semi")
    mixed = kinds.groupBy("bucket").agg(F.count("*").alias("kinds"), F.min("copies").alias("fewest"))
    still_open = kinds.join(mixed.where("kinds > 1 and fewest = 1").select("bucket"), "bucket", "left_semi").select("block.*")
    return repeated.select("doc_id", "first", "windows"), still_open


def _per_document(blocks: DataFrame, *columns: str) -> DataFrame:
    return blocks.groupBy("doc_id").agg(F.collect_list(F.struct(*columns)).alias("blocks")).hint("shuffle_hash")


def repeated_runs(docs: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """``doc_id`` and ``blocks``: runs of window starts (``first``, ``windows``) whose windows also start elsewhere."""
    texts = docs.select("doc_id", "text")
    every = texts.where("doc_id is not null").mapInArrow(_first_blocks(length, gram), BLOCK)
    shared = every.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1").select("bucket")
    repeated, still_open = _settle(stored(every.join(shared, "bucket", "left_semi")))
    for step in (STEP, 1):
        shorter = texts.join(_per_document(still_open, "first", "pivot", "windows"), "doc_id").mapInArrow(
            _shorter_blocks(length, step), BLOCK)
        more, still_open = _settle(shorter)
        repeated = repeated.unionByName(more)
    return _per_document(repeated, "first", "windows")


def remove_repeated_bytes(docs: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (binary) of each document.

    A byte of a text's UTF-8 form is removed if it lies in a string of ``length`` bytes
    that also starts anywhere else, in the same document or another; overlaps count.
    ``n_spans`` counts the longest removed runs.  Strings are judged on the texts as given.  A null text is an
    empty one.  Documents with a null id keep everything and are not compared; rows that repeat an id share
    what is removed.
    """

    @F.arrow_udf("struct<n_bytes: bigint, n_removed: bigint, n_spans: bigint, kept: binary>")
    def keep(texts: pa.Array, blocks: pa.Array) -> pa.Array:
        rows = []
        for text, runs in zip(texts, blocks):
            data = (text.as_py() or "").encode()
            if not runs.is_valid:
                rows.append((len(data), 0, 0, data))
                continue
            first, windows = (f.to_numpy() for f in runs.values.flatten())
            reach = first + windows + length - 1
            gone = covered(first[reach <= len(data)], (windows + length - 1)[reach <= len(data)], len(data))
            spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            rows.append((len(data), int(gone.sum()), spans, np.frombuffer(data, np.uint8)[~gone].tobytes()))
        columns = list(zip(*rows)) or [()] * 4
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                          ["n_bytes", "n_removed", "n_spans", "kept"])

    joined = with_blocks(docs.select("doc_id", "text"), repeated_runs(docs, length, gram))
    return joined.select("doc_id", keep("text", "blocks").alias("outcome")).select("doc_id", "outcome.*")
