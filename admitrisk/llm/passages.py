"""Removal of passages that an earlier document holds, by difference-cover anchors.

Runs of words are hashed only where their position modulo ``PERIOD`` is in a
difference cover.  For any two positions some offset below the period puts both of
them in the cover, so two equal windows always share an equal anchor.  Anchors found
in several documents lead to the windows around them, and those are compared whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admitrisk.llm.rolling import RunHashes, byte_values, covered, portions, sliding_min, text_bytes, with_blocks, word_spans

WINDOW = 50
# Every difference modulo 31 is one of two members of this set.
PERIOD = 31
COVER = (0, 1, 3, 8, 12, 18)
# An anchor only nominates windows, so that a shorter key costs no result.
ANCHOR_BITS = 48


def _words(batch: pa.RecordBatch) -> tuple[RunHashes, np.ndarray]:
    """Hashes of the runs of words in a batch, and where each text's words start."""
    data, offsets = text_bytes(batch.column("text"))
    starts, ends, first = word_spans(data, offsets)
    return RunHashes(RunHashes(byte_values(1)[data]).runs(starts, ends)), first


def _places(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every word of a batch: its text, its place there, and how many words follow, itself included."""
    counts = np.diff(first)
    text = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(first[-1]) - first[text]
    return text, place, counts[text] - place


def _anchors(window: int):
    length = window - PERIOD + 1
    in_cover = np.isin(np.arange(PERIOD), COVER)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            hashes, first = _words(batch)
            text, place, left = _places(first)
            at = np.flatnonzero(in_cover[place % PERIOD] & (left >= length) & (place + left >= window))
            key = hashes.runs(at, at + length) >> np.uint64(64 - ANCHOR_BITS)
            yield pa.record_batch({"anchor": key.astype(np.int64), "doc_id": batch.column("doc_id").take(pa.array(text[at])),
                                   "place": place[at].astype(np.int32)})

    return find


def _blocks(window: int):
    """The windows that hold a shared anchor, in blocks of neighbours with the same smallest run of words."""
    length = window - PERIOD + 1

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            hashes, first = _words(batch)
            text, place, left = _places(first)
            anchors = batch.column("places")
            at = anchors.flatten().to_numpy() + np.repeat(first[:-1], np.diff(anchors.offsets.to_numpy()))
            begin = np.maximum(at - PERIOD + 1, first[text[at]])
            near = covered(begin, at + 1 - begin, len(text)) & (left >= window)
            if not near.any():
                continue
            runs = hashes.every(length)
            bucket = sliding_min(runs, PERIOD)
            near = near[:len(bucket)]
            edge = np.ones(len(bucket) + 1, dtype=bool)
            edge[1:-1] = (bucket[1:] != bucket[:-1]) | (near[1:] != near[:-1]) | (text[1:len(bucket)] != text[:len(bucket) - 1])
            edges = np.flatnonzero(edge)
            start, end = edges[:-1][near[edges[:-1]]], edges[1:][near[edges[:-1]]]
            yield pa.record_batch({
                "bucket": bucket[start].view(np.int64), "whole": hashes.runs(start, end - 1 + window).view(np.int64),
                "doc_id": batch.column("doc_id").take(pa.array(text[start])), "place": place[start].astype(np.int32),
                "windows": (end - start).astype(np.int32)})

    return find


def _windows(window: int):
    """The single windows of the given blocks."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            hashes, first = _words(batch)
            blocks = batch.column("blocks")
            text = np.repeat(np.arange(len(batch)), np.diff(blocks.offsets.to_numpy()))
            place, windows = (f.to_numpy() for f in blocks.flatten().flatten())
            row = np.repeat(np.arange(len(place)), windows)
            place = place[row] + np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
            start = first[text[row]] + place
            yield pa.record_batch({"window": hashes.runs(start, start + window).view(np.int64),
                                   "doc_id": batch.column("doc_id").take(pa.array(text[row])), "place": place.astype(np.int32)})

    return find


def repeated_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id`` and ``blocks``: the windows (``place`` of the first, ``windows``) that also start in a document with a smaller id.

    Equal windows have equal smallest runs of words, and so meet in one bucket.  A
    block that an earlier document holds as a whole is settled.  Where a bucket has
    different blocks, the first document of each one stands for it, and they are compared window by window.
    """
    texts = docs.select("doc_id", "text")
    anchors = texts.where("doc_id is not null").mapInArrow(_anchors(window), "anchor bigint, doc_id bigint, place int")
    shared = anchors.groupBy("anchor").agg(F.count("*").alias("members")).where("members > 1").select("anchor")
    near = anchors.join(shared, "anchor", "left_semi").groupBy("doc_id").agg(F.collect_list("place").alias("places"))
    blocks = texts.join(near.hint("shuffle_hash"), "doc_id").mapInArrow(
        _blocks(window), "bucket bigint, whole bigint, doc_id bigint, place int, windows int")

    kinds = blocks.groupBy("bucket", "whole").agg(F.min("doc_id").alias("low"))
    mixed = kinds.groupBy("bucket").agg(F.count("*").alias("kinds")).where("kinds > 1").select("bucket")
    marked = blocks.join(kinds, ["bucket", "whole"])
    settled = marked.where("doc_id > low").select("doc_id", "place", "windows")
    still_open = (marked.where("doc_id = low").join(mixed, "bucket", "left_semi")
                  .groupBy("doc_id").agg(F.collect_list(F.struct("place", "windows")).alias("blocks")))

    windows = texts.join(still_open.hint("shuffle_hash"), "doc_id").mapInArrow(
        _windows(window), "window bigint, doc_id bigint, place int")
    first = windows.groupBy("window").agg(F.min("doc_id").alias("low"))
    single = windows.join(first, "window").where("doc_id > low").select("doc_id", "place", F.lit(1).alias("windows"))
    return settled.unionByName(single).groupBy("doc_id").agg(F.collect_list(F.struct("place", "windows")).alias("blocks"))


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """The columns of ``docs`` with ``n_words``, ``n_removed`` and ``kept``.

    A word is a run of anything but ASCII white space.  It is removed if it lies
    in ``window`` consecutive words that also start in a document with a smaller
    id; ``kept`` has the others with one space between them.  Windows are judged on the texts
    as given.  A null text has no words.  Documents with a null id keep everything and are not
    compared; rows that repeat an id are taken as copies of one document.  Columns of ``docs`` named
    like the new ones are replaced.
    """

    @F.arrow_udf("struct<n_words: bigint, n_removed: bigint, kept: string>")
    def keep(texts: pa.Array, blocks: pa.Array) -> pa.Array:
        rows = []
        for text, runs in zip(texts, blocks):
            words = (text.as_py() or "").encode().split()
            gone = 0
            if runs.is_valid:
                begin, windows = (f.to_numpy() for f in runs.values.flatten())
                fits = begin + windows + window - 1 <= len(words)
                removed = covered(begin[fits], (windows + window - 1)[fits], len(words))
                gone = int(removed.sum())
                words = [w for w, r in zip(words, removed.tolist()) if not r]
            rows.append((len(words) + gone, gone, b" ".join(words).decode()))
        counts, removed, kept = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                                          ["n_words", "n_removed", "kept"])

    columns = [c for c in docs.columns if c not in ("n_words", "n_removed", "kept")]
    others = F.struct(*[docs[c] for c in columns if c not in ("doc_id", "text")]).alias("others")
    rows = docs.select("doc_id", "text", *([others] if len(columns) > 2 else []))
    outcome = with_blocks(rows, repeated_windows(docs, window)).withColumn("outcome", keep("text", "blocks"))
    return outcome.select(*[c if c in ("doc_id", "text") else F.col("others")[c].alias(c) for c in columns], "outcome.*")
