"""Mixing sources by temperature, realised as permutations under a token budget.

Token shares of the sources are raised to a common exponent and normalised.
One keeps the corpus as it is, zero gives every source the same weight.  The
exponent is found by bisection: the flattest mix in which no source is repeated
more often than allowed, or the one of a wanted entropy.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BLOCKS = 1024
MAX_SOURCES = 100_000


def word_count(text: Column) -> Column:
    """Words of a text, the measure of its tokens unless another is given; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit("[^ \\t-\\r]+")), F.lit(0)).cast("bigint")


def tempered(shares: dict, exponent: float) -> dict:
    powers = {source: share ** exponent for source, share in shares.items()}
    total = math.fsum(powers.values())
    return {source: power / total for source, power in powers.items()}


def entropy(weights: dict) -> float:
    return -math.fsum(w * math.log(w) for w in weights.values() if w > 0)


def repetitions(shares: dict, weights: dict) -> dict:
    """Passes over each source in the smallest mix that holds every source once or more."""
    ratios = {source: weights[source] / shares[source] for source in shares}
    least = min(ratios.values(), default=1.0)
    return {source: ratio / least for source, ratio in ratios.items()}


def bisect_exponent(fits: Callable[[float], bool]) -> float:
    """The smallest exponent from 0 to 1 that fits, where every larger one fits too."""
    if fits(0.0):
        return 0.0
    low, high = 0.0, 1.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (low, middle) if fits(middle) else (middle, high)
    return high


def mixing_weights(shares: dict, max_repetitions: float | None = None, target_entropy: float | None = None) -> dict:
    """Weights of the sources, from their token shares and one of the two targets."""
    if (max_repetitions is None) == (target_entropy is None):
        raise ValueError("give either max_repetitions or target_entropy")
    if not shares:
        return {}
    if target_entropy is None:
        exponent = bisect_exponent(lambda a: max(repetitions(shares, tempered(shares, a)).values()) <= max_repetitions)
    else:
        exponent = bisect_exponent(lambda a: entropy(tempered(shares, a)) <= target_entropy)
    return tempered(shares, exponent)


def _uniform(*keys: Column) -> Column:
    """A number from 0 to 1 drawn by hashing ``keys``."""
    return F.pmod(F.xxhash64(*keys), F.lit(2**53)) / F.lit(float(2**53))


def _last_places(sizes: DataFrame, plan: DataFrame) -> DataFrame:
    """Per source, the block and the place in it where the last, partial pass reaches the budget."""
    placed = sizes.join(F.broadcast(plan.where("rest > 0")), F.col("source").eqNullSafe(F.col("mix_source")))
    placed = placed.select("mix_source", "rest", "mix_tokens", *_places(F.col("whole")))
    in_turn = Window.partitionBy("mix_source").orderBy("block_place")
    blocks = (placed.groupBy("mix_source", "rest", "block_place").agg(F.sum("mix_tokens").alias("held"))
              .withColumn("left", F.col("rest") - F.sum("held").over(in_turn) + F.col("held"))
              .where("left > 0 and left <= held").select(F.col("mix_source").alias("cut_source"),
                                                         F.col("block_place").alias("last_block"), "left"))
    within = Window.partitionBy("cut_source").orderBy("doc_place")
    return (placed.join(F.broadcast(blocks), F.col("mix_source").eqNullSafe(F.col("cut_source"))
                        & (F.col("block_place") == F.col("last_block")))
            .groupBy("cut_source", "last_block", "left", "doc_place").agg(F.sum("mix_tokens").alias("held"))
            .withColumn("before", F.sum("held").over(within) - F.col("held"))
            .where("before < left").groupBy("cut_source").agg(F.max("last_block").alias("last_block"),
                                                              F.max("doc_place").alias("last_doc")))


def _places(epoch: Column) -> list[Column]:
    """Where a pass has a document's block, and where the block has the document."""
    return [_uniform(F.col("mix_block"), epoch).alias("block_place"),
            _uniform(F.col("mix_key"), epoch, F.lit("document")).alias("doc_place")]


def mix_sources(docs: DataFrame, max_repetitions: float | None = 2.0, target_entropy: float | None = None,
                budget: int | None = None, seed: int = 0, tokens: Callable[[Column], Column] = word_count) -> DataFrame:
    """Documents dealt out so that each source holds its weight of the mix's tokens.

    A source's budget is its weight times ``budget``, by default as many tokens
    as it takes for every document to occur once or more.  The source's documents lie
    in blocks by a hash of their id.  Each pass (``epoch``) goes through the blocks in
    a new order, and through the documents of a block in a new order, until the
    document that reaches the budget.

    Returns the columns of ``docs`` with ``epoch`` (from 0), ``mix_tokens`` (the
    document's tokens) and ``mix_order``: sorting by it gives the shuffled
    stream, sources interleaved by weight.  Columns of ``docs`` with these names
    are replaced.  A null source is a source of its own, a null id or text is
    allowed, repeated rows are taken together, and a source without tokens comes once.
    """
    columns = [c for c in docs.columns if c not in ("epoch", "mix_tokens", "mix_order")]
    key = F.xxhash64(docs["doc_id"], F.lit(seed))
    record = F.struct(*[docs[c] for c in columns]).alias("record")
    sizes = docs.select("source", tokens(docs["text"]).alias("mix_tokens"), key.alias("mix_key"),
                        F.pmod(key, F.lit(BLOCKS)).alias("mix_block")).checkpoint()
    totals = sizes.groupBy("source").agg(F.sum("mix_tokens").alias("n")).limit(MAX_SOURCES + 1).collect()
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources; group them first")

    present = {r["source"]: r["n"] for r in totals if r["n"]}
    everything = sum(present.values())
    shares = {source: n / everything for source, n in present.items()}
    weights = mixing_weights(shares, max_repetitions, target_entropy)
    passes = (repetitions(shares, weights) if budget is None
              else {source: weights[source] * budget / n for source, n in present.items()})
    passes = {r["source"]: round(passes.get(r["source"], 1.0), 9) for r in totals}
    plan = docs.sparkSession.createDataFrame(
        [(r["source"], int(passes[r["source"]]), passes[r["source"]], passes[r["source"]] % 1 * r["n"]) for r in totals],
        "mix_source string, whole int, passes double, rest double")
    last = _last_places(sizes, plan)
    plan = plan.join(last, F.col("mix_source").eqNullSafe(F.col("cut_source")), "left").drop("cut_source")

    dealt = (docs.select(record, docs["source"].alias("own_source"), tokens(docs["text"]).alias("mix_tokens"),
                         key.alias("mix_key"), F.pmod(key, F.lit(BLOCKS)).alias("mix_block"))
             .join(F.broadcast(plan), F.col("own_source").eqNullSafe(F.col("mix_source")))
             .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("whole"))))
             .select("record", "mix_tokens", "epoch", "whole", "passes", "last_block", "last_doc", *_places(F.col("epoch"))))
    reached = ((F.col("block_place") < F.col("last_block"))
               | ((F.col("block_place") == F.col("last_block")) & (F.col("doc_place") <= F.col("last_doc"))))
    order = (F.col("epoch") + F.col("block_place") + F.col("doc_place") / BLOCKS ** 2) / F.col("passes")
    return dealt.where((F.col("epoch") < F.col("whole")) | F.coalesce(reached, F.lit(False))).select(
        "record.*", "epoch", "mix_tokens", order.alias("mix_order"))
