"""Model-free evaluation: reshaping scores, confusion cells, gains curves, top-k precision, summaries."""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from admitrisk.functions.random import seeded_uniform
from admitrisk.operators.ranking import ordered_positions, top_k_per_group

SCORE_SKIP: tuple[str, ...] = ("mrn", "hospitalized", "portion", "cheating")


def score_order() -> list[Column]:
    """Ranking order of a scorer: highest score first, NULL scores last, ties by person."""
    return [F.col("prediction").desc_nulls_last(), F.col("mrn").asc()]


def scores_unpivot(wide: DataFrame, ids: Sequence[str] = ("mrn", "hospitalized"),
                   skip: Sequence[str] = SCORE_SKIP) -> DataFrame:
    """One row per person and scorer from a wide score table; NULL scores are kept as rows.

    Every column that is neither an id nor skipped is a scorer; its name, trimmed,
    becomes ``classifier``.
    """
    scorers = [c for c in wide.columns if c not in ids and c not in skip]
    renamed = wide.select(*ids, *[F.col(f"`{c}`").cast("double").alias(c.strip()) for c in scorers])
    return renamed.unpivot(list(ids), [c.strip() for c in scorers], "classifier", "prediction")


def threshold_predictions(long_scores: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Turn scores into 0/1 predictions: 1 when the score reaches ``threshold``; NULL predicts 0."""
    return long_scores.withColumn(
        "prediction", F.coalesce((F.col("prediction") >= F.lit(threshold)).cast("double"), F.lit(0.0)))


def confusion_matrix(preds: DataFrame, label: str = "hospitalized", pred: str = "prediction",
                     by: Sequence[str] = ("classifier",)) -> DataFrame:
    """Counts of test rows by (label, prediction) and accuracy; empty cells are 0."""
    y, p = F.col(label), F.col(pred)
    return preds.groupBy(*by).agg(
        F.count(F.lit(1)).alias("test_n"),
        F.count_if((y == 0) & (p == 0)).alias("true_neg"),
        F.count_if((y == 1) & (p == 0)).alias("false_neg"),
        F.count_if((y == 1) & (p == 1)).alias("true_pos"),
        F.count_if((y == 0) & (p == 1)).alias("false_pos"),
        F.avg((y == p).cast("int")).alias("accuracy"),
    )


def split_stats(df: DataFrame, label: str = "hospitalized") -> DataFrame:
    """People and positives per split; rows not exactly 'validation' count as development."""
    portion = F.when(F.col("portion").eqNullSafe(F.lit("validation")), F.lit("validation")).otherwise(
        F.lit("development"))
    return df.groupBy(portion.alias("portion")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(label).cast("bigint").alias("n_hosp"))


def gains_curve(long_scores: DataFrame, label: str = "hospitalized") -> DataFrame:
    """Per scorer: ``num_examined`` (rank) and ``num_detected`` (positives among ranks 1..n).

    Ranks follow :func:`score_order`.  The ranking is spread over all tasks
    (see :func:`admitrisk.operators.ranking.ordered_positions`), not done in one
    task per scorer.
    """
    ranked = ordered_positions(long_scores, ["classifier"], score_order(), value_col=label,
                               position_col="num_examined", running_col="num_detected")
    return ranked.select("classifier", "num_examined", F.col("num_detected").cast("bigint"), "mrn")


def gains_head(long_scores: DataFrame, k: int, label: str = "hospitalized") -> DataFrame:
    """The first ``k`` points of each scorer's gains curve."""
    top = top_k_per_group(long_scores, ["classifier"], score_order(), k, position_col="num_examined")
    w = Window.partitionBy("classifier").orderBy("num_examined").rowsBetween(Window.unboundedPreceding, 0)
    return top.select("classifier", "num_examined",
                      F.sum(F.col(label)).over(w).cast("bigint").alias("num_detected"))


def precision_at_k(long_scores: DataFrame, k: int, label: str = "hospitalized",
                   by: Sequence[str] = ("classifier",)) -> DataFrame:
    """Share of positives among each scorer's first ``k`` people (all people when fewer)."""
    top = top_k_per_group(long_scores, list(by), score_order(), k)
    return top.groupBy(*by).agg(
        F.count(F.lit(1)).alias("k_used"), F.sum(label).cast("bigint").alias("detected")
    ).withColumn("precision", F.col("detected") / F.col("k_used"))


def score_bins(long_scores: DataFrame, bins: int = 10, label: str = "hospitalized",
               bin_col: str = "decile") -> DataFrame:
    """Per scorer, people in ``bins`` equal-count groups by rank, group 1 holding the highest scores.

    Ranks follow :func:`score_order`; when the people do not divide evenly the
    first groups hold one person more, as SQL's ``NTILE`` does.  Each group gives
    its people, hospitalised people, hospitalisation rate, lift (its rate over
    the scorer's overall rate) and the mean, lowest and highest non-NULL score.
    Ranking uses the distributed positions, so no scorer is ranked in one task.
    """
    ranked = ordered_positions(long_scores, ["classifier"], score_order(), position_col="_pos", size_col="_n")
    q = F.floor(F.col("_n") / F.lit(bins))
    r = F.col("_n") - q * F.lit(bins)
    big = r * (q + 1)
    group = F.when(F.col("_pos") <= big, F.floor((F.col("_pos") - 1) / (q + 1)) + 1).otherwise(
        r + F.floor((F.col("_pos") - 1 - big) / F.greatest(q, F.lit(1))) + 1)
    per_bin = ranked.withColumn(bin_col, group.cast("int")).groupBy("classifier", bin_col).agg(
        F.count(F.lit(1)).alias("people"), F.sum(label).cast("bigint").alias("hospitalized"),
        F.avg(F.col(label).cast("double")).alias("rate"), F.avg("prediction").alias("mean_score"),
        F.min("prediction").alias("min_score"), F.max("prediction").alias("max_score"))
    # One row per scorer and group: the scorer's totals are a tiny window.
    scorer = Window.partitionBy("classifier")
    overall = F.sum("hospitalized").over(scorer) / F.sum("people").over(scorer)
    return per_bin.select("classifier", bin_col, "people", "hospitalized", "rate",
                          F.try_divide(F.col("rate"), overall).alias("lift"), "mean_score", "min_score", "max_score")


def token_rates(people_tokens: DataFrame, label: str = "hospitalized", token_col: str = "tokens") -> DataFrame:
    """Per token: people holding it, hospitalised among them, their rate and its lift over everyone's rate.

    ``people_tokens`` has one labelled row per person with the person's distinct
    tokens as an array.  Counting is a grouped sum with map-side combining, so a
    token held by most people is reduced in every task before the shuffle.  The
    overall rate is one number over the same people; a rate of 0 gives no lift.
    """
    overall = people_tokens.agg(F.avg(F.col(label).cast("double"))).first()[0]
    pairs = people_tokens.select(F.col(label), F.explode(F.array_distinct(F.col(token_col))).alias("feature"))
    per_token = pairs.groupBy("feature").agg(
        F.count(F.lit(1)).alias("people"), F.sum(label).cast("bigint").alias("hospitalized"))
    rate = F.col("hospitalized") / F.col("people")
    lift = F.try_divide(rate, F.lit(overall).cast("double")) if overall is not None else F.lit(None).cast("double")
    return per_token.select("feature", "people", "hospitalized", rate.alias("rate"), lift.alias("lift"))


def _per_scorer_stats(long_scores: DataFrame, *aggs: Column) -> DataFrame:
    return long_scores.where(F.col("prediction").isNotNull()).groupBy("classifier").agg(*aggs)


def score_standardize(long_scores: DataFrame) -> DataFrame:
    """Z-score per scorer with the population deviation; 0 when it is 0; NULL stays NULL."""
    stats = _per_scorer_stats(long_scores, F.avg("prediction").alias("_mean"),
                              F.stddev_pop("prediction").alias("_sd"))
    z = F.when(F.col("_sd") == 0, F.lit(0.0)).otherwise((F.col("prediction") - F.col("_mean")) / F.col("_sd"))
    return long_scores.join(stats, "classifier", "left").select(
        "mrn", "classifier", F.when(F.col("prediction").isNotNull(), z).alias("z"))


def score_minmax(long_scores: DataFrame) -> DataFrame:
    """Rescale per scorer to [0, 1]; 0 when all values are equal; NULL stays NULL."""
    stats = _per_scorer_stats(long_scores, F.min("prediction").alias("_lo"), F.max("prediction").alias("_hi"))
    span = F.col("_hi") - F.col("_lo")
    scaled = F.when(span == 0, F.lit(0.0)).otherwise((F.col("prediction") - F.col("_lo")) / span)
    return long_scores.join(stats, "classifier", "left").select(
        "mrn", "classifier", F.when(F.col("prediction").isNotNull(), scaled).alias("scaled"))


# Parts that a range of values is cut into at each step of the search for order statistics.
VALUE_BINS = 1024


def order_statistics(values: DataFrame, group: str, value: str, ranks: dict[str, Sequence[int]]) -> dict[tuple[str, int], float]:
    """The values at the given 0-based ranks of each group, found by counting instead of sorting.

    The range that holds a rank is cut into equal parts, their values are counted, and the part with the rank is
    the next range, until it holds one value only.  A step is one grouped count over the values still in
    question; each brings at most ``VALUE_BINS`` rows for each open range to Spark's driver, so groups and ranks must
    be few.  NULL values are left out; infinite ones and NaN count as the largest finite double.
    """
    largest = sys.float_info.max
    number = F.greatest(F.least(F.col(value), F.lit(largest)), F.lit(-largest))
    rows = values.where(F.col(value).isNotNull()).select(F.col(group).alias("_group"), number.alias("_value"))
    ends = {r["_group"]: (r["low"], r["high"]) for r in
            rows.groupBy("_group").agg(F.min("_value").alias("low"), F.max("_value").alias("high")).collect()}
    # What is known of each rank: the range it lies in, and how many values are below that range.
    state = {(g, rank): (*ends[g], 0) for g, some in ranks.items() if g in ends for rank in some}
    spark = values.sparkSession
    while still := {(g, low, high) for (g, _), (low, high, _) in state.items() if low < high}:
        ranges = F.broadcast(spark.createDataFrame(list(still), "_group string, _low double, _high double"))
        # Halved, so that the width stays finite; where even that is nothing, the lowest value is told from the rest.
        width = F.col("_high") / 2 - F.col("_low") / 2
        part = F.when(width > 0, F.floor((F.col("_value") / 2 - F.col("_low") / 2) / width * VALUE_BINS)).otherwise(
            (F.col("_value") > F.col("_low")).cast("bigint"))
        counted = rows.join(ranges, "_group").where(F.col("_value").between(F.col("_low"), F.col("_high")))
        parts = defaultdict(list)
        for r in (counted.groupBy("_group", "_low", "_high", part.alias("_part"))
                  .agg(F.count(F.lit(1)).alias("n"), F.min("_value").alias("least"), F.max("_value").alias("most")).collect()):
            parts[r["_group"], r["_low"], r["_high"]].append((r["least"], r["most"], r["n"]))
        for (g, rank), (low, high, below) in list(state.items()):
            for least, most, n in sorted(parts.get((g, low, high), [])):
                if rank < below + n:
                    state[g, rank] = (least, most, below)
                    break
                below += n
    return {key: low for key, (low, _, _) in state.items()}


def score_describe(long_scores: DataFrame, quantiles: Sequence[float] = (0.25, 0.5, 0.75)) -> DataFrame:
    """Count, mean, sample deviation, min, linearly interpolated quartiles and max per scorer.

    Quantiles are exact, each read from the two :func:`order_statistics` around it, and nothing is sorted.
    A scorer without any score keeps its row, with count 0.
    """
    scores = long_scores.select("classifier", "prediction")
    value = F.col("prediction")
    stats = scores.groupBy("classifier").agg(
        F.count(value).alias("count"), F.avg(value).alias("mean"), F.stddev_samp(value).alias("std"),
        F.min(value).alias("min"), F.max(value).alias("max")).collect()
    places = {(r["classifier"], q): (r["count"] - 1) * q for r in stats if r["count"] for q in quantiles}
    ranks = {r["classifier"]: sorted({min(int(places[r["classifier"], q]) + up, r["count"] - 1) for q in quantiles for up in (0, 1)})
             for r in stats if r["count"]}
    at = order_statistics(scores, "classifier", "prediction", ranks)

    def quantile(name: str, q: float, n: int) -> float | None:
        if not n:
            return None
        below, share = divmod(places[name, q], 1)
        a, b = at[name, int(below)], at[name, min(int(below) + 1, n - 1)]
        return a + share * (b - a) if share else a

    rows = [(r["classifier"], r["count"], r["mean"], r["std"], r["min"],
             *[quantile(r["classifier"], q, r["count"]) for q in quantiles], r["max"]) for r in stats]
    names = ", ".join(f"p{round(q * 100)} double" for q in quantiles)
    return long_scores.sparkSession.createDataFrame(
        rows, f"classifier string, count bigint, mean double, std double, min double, {names}, max double")


def random_scores(people: DataFrame, seed: int, iteration: int = 1, col: str = "random") -> DataFrame:
    """A seeded uniform score per person: the chance yardstick; a new iteration changes it."""
    return people.select("mrn", seeded_uniform("mrn", f"{seed}:{iteration}").alias(col))


def ranking_auc(long_scores: DataFrame, label: str = "hospitalized", by: str = "classifier") -> DataFrame:
    """Per scorer, the chance that a positive scores above a negative, ties counting half.

    People are first counted per distinct score; the negatives below each score come from the
    distributed running total.  NULL where a scorer has no positives or no negatives.
    """
    counts = long_scores.where(F.col("prediction").isNotNull()).groupBy(by, "prediction").agg(
        F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) == 0).alias("_neg"))
    ranked = ordered_positions(counts, [by], [F.col("prediction").asc()], value_col="_neg", running_col="_upto")
    won = F.sum(F.col("_pos") * (F.col("_upto") - F.col("_neg") / 2))
    return ranked.groupBy(by).agg(F.try_divide(won, F.sum("_pos") * F.sum("_neg")).cast("double").alias("auc"))


def preview(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows in ``order`` with their 1-based position."""
    head = df.orderBy(*order).limit(n)
    return head.withColumn("position", F.row_number().over(Window.orderBy(*order)))


def sort_rows(df: DataFrame, keys: Sequence[str], position_col: str = "position") -> DataFrame:
    """Rows in ascending ``keys`` order, missing values first, with their 1-based position.

    The position carries the order, so later steps (and checks that ignore row
    order) keep it; the sort is spread over all tasks.
    """
    order = [F.col(k).asc_nulls_first() for k in keys]
    return ordered_positions(df, [], order, position_col=position_col)


def baseline_merge(scores: DataFrame, baseline: DataFrame, key: str = "mrn") -> DataFrame:
    """Model scores side by side with the baseline score; only people in both are kept."""
    return scores.join(baseline, key, "inner")


def gains_compare(wide: DataFrame, scorers: Sequence[str], label: str = "hospitalized") -> DataFrame:
    """Gains curves of several scorers of a wide score table, stacked by ``classifier``."""
    long = wide.select("mrn", label, *[F.col(c).cast("double").alias(c) for c in scorers]).unpivot(
        ["mrn", label], list(scorers), "classifier", "prediction")
    return gains_curve(long, label).select("classifier", "num_examined", "num_detected")
