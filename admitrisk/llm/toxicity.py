"""Toxicity by compression distance.

Two zstandard dictionaries are made from labelled documents, one from the words
that toxic documents hold far more often than ordinary ones, one the other way
round.  A window is one word of a text.  Where the toxic dictionary shortens it by
some bytes more than the ordinary one does, it counts as toxic; how many bytes that
takes, and how many such windows make a toxic document, is calibrated on the labels.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from admitrisk.llm.pieces import PieceIds, id_lists

SAMPLE = 20_000
# The number with the lowest loss when labelled documents are predicted from dictionaries made without them.
WORDS = 100
LEAST_DOCUMENTS = 3
LEAST_Z = 2.0
WORD = re.compile(r"[^\W\d_]+")
MARGINS = range(2, 9)
# Words that a Python worker remembers; it keeps them beside what later steps need.
MOST_WORDS = 300_000


@dataclass(frozen=True)
class ToxicityModel:
    """Dictionary contents, the bytes that make a window toxic, and the weights of a logistic score."""

    toxic: bytes
    ordinary: bytes
    margin: int
    weights: tuple[float, float, float]


def window(word: str) -> bytes:
    """A word as it is compressed and as dictionaries hold it.

    It is written twice.  Either dictionary then spends one back-reference on it,
    and the lengths differ by the letters that only one of them knows.
    """
    return f" {word} {word} ".encode()


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters(
        window_log=14, chain_log=12, hash_log=11, search_log=5, min_match=3, target_length=64,
        strategy=zstandard.STRATEGY_BTOPT, write_checksum=False, write_content_size=False, write_dict_id=False)
    dictionary = zstandard.ZstdCompressionDict(content.ljust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings)


@lru_cache(maxsize=4)
def _windows(toxic: bytes, ordinary: bytes) -> PieceIds:
    """For each word, the bytes that the toxic dictionary saves over the ordinary one."""
    ours, others = _compressor(toxic), _compressor(ordinary)
    return PieceIds(lambda text: WORD.findall(text.lower()), lambda words: [
        [len(others.compress(w)) - len(ours.compress(w))] for w in map(window, words)], MOST_WORDS)


def _toxic_windows(texts: pa.Array, toxic: bytes, ordinary: bytes, margins: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Per text, the windows that reach each margin, and all windows."""
    rows = id_lists(texts, _windows(toxic, ordinary))
    saved, ends = rows.flatten().to_numpy(), rows.offsets.to_numpy()
    reached = [np.concatenate([[0], np.cumsum(saved >= m)])[ends] for m in margins]
    return np.stack([np.diff(r) for r in reached], axis=1), np.diff(ends)


def _features(hits: np.ndarray, words: np.ndarray) -> np.ndarray:
    return np.stack([np.ones(len(hits)), np.log1p(hits), np.sqrt(100 * hits / np.maximum(words, 1))], axis=1)


def _typical_words(texts: DataFrame) -> tuple[list[str], list[str]]:
    """Words that toxic, and that ordinary documents hold more often than chance explains, least telling first."""
    sizes = {r["toxic"]: r["n"] for r in texts.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    n1, n0 = sizes.get(1, 0), sizes.get(0, 0)
    if not n1 or not n0:
        return [], []
    words = F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), 1)))
    held = texts.select("toxic", words.alias("word")).groupBy("word").agg(
        F.sum("toxic").alias("k1"), F.sum(1 - F.col("toxic")).alias("k0"))
    pooled = (F.col("k1") + F.col("k0")) / (n1 + n0)
    z = (F.col("k1") / n1 - F.col("k0") / n0) / F.sqrt(pooled * (1 - pooled) * (1 / n1 + 1 / n0) + 1e-12)
    scored = held.where(F.greatest("k1", "k0") >= LEAST_DOCUMENTS).select("word", z.alias("z")).checkpoint()
    return tuple([r["word"] for r in scored.where(sign * F.col("z") > LEAST_Z)
                  .orderBy(sign * F.col("z").cast("double") * -1, "word").limit(WORDS).collect()][::-1] for sign in (1, -1))


def _fit_logistic(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights by Newton's method with a small ridge, and the mean loss."""
    w, ridge = np.zeros(x.shape[1]), np.diag([1e-6, 1e-2, 1e-2])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ w)
        w = w + step
        if np.abs(step).max() < 1e-8:
            break
    p = np.clip(1 / (1 + np.exp(-np.clip(x @ w, -30, 30))), 1e-9, 1 - 1e-9)
    return w, float(-np.mean(y * np.log(p) + (1 - y) * np.log(1 - p)))


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Fit on at most ``sample`` labelled documents, drawn by a hash of their id.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; others are left out), only
    of documents that may be learned from.  Without both kinds of labels every text
    gets the share of toxic labels as its score, or 0 if there are none.
    """
    drawn = (labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
             .select("doc_id", F.col("toxic").cast("int").alias("toxic"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    texts = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("toxic", "text").checkpoint()
    toxic_words, ordinary_words = _typical_words(texts)
    toxic, ordinary = (b"".join(map(window, words)) for words in (toxic_words, ordinary_words))
    margins = list(MARGINS)

    @F.arrow_udf("array<int>")
    def count(column: pa.Array) -> pa.Array:
        hits, words = _toxic_windows(column, toxic, ordinary, margins)
        return pa.array(np.column_stack([hits, words]).tolist(), pa.list_(pa.int32()))

    rows = texts.select("toxic", count("text").alias("counts")).collect()
    y = np.array([r["toxic"] for r in rows], dtype=float)
    if len(set(y)) < 2:
        share = float(y.mean()) if len(y) else 0.0
        return ToxicityModel(b"", b"", 1 << 20, (30.0 if share == 1 else -30.0, 0.0, 0.0))
    counts = np.array([r["counts"] for r in rows])
    fits = [(*_fit_logistic(_features(counts[:, i], counts[:, -1]), y), m) for i, m in enumerate(margins)]
    weights, _, margin = min(fits, key=lambda fit: fit[1])
    return ToxicityModel(toxic, ordinary, margin, tuple(map(float, weights)))


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """How likely a text is toxic, from 0 to 1.  A null or empty text has the score of a text without toxic windows."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        hits, words = _toxic_windows(texts, model.toxic, model.ordinary, [model.margin])
        return pa.array(1 / (1 + np.exp(-np.clip(_features(hits[:, 0], words) @ np.array(model.weights), -30, 30))))

    return score(text)
