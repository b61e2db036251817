"""Exact stratified sampling."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admitrisk.functions.random import seeded_uniform
from admitrisk.operators.ranking import ordered_positions


def stratified_split(df: DataFrame, strata: Sequence[str], rate: str | Decimal = "0.8", seed: int = 890,
                     key: str = "mrn", selected_col: str = "_selected") -> DataFrame:
    """Flag exactly ``ceil(rate x n)`` rows of each stratum of ``n`` rows; all rows are returned.

    Rows are taken in the order of a seeded per-key uniform number (then the key),
    so the sample is fixed by the seed and does not depend on partitioning.  The
    quota is computed in decimal, so 0.8 x 100 is exactly 80.  Positions come
    from :func:`ordered_positions`, so a large stratum is still spread over all
    tasks.
    """
    rate_lit = F.lit(Decimal(str(rate)))
    ranked = ordered_positions(
        df.withColumn("_u", seeded_uniform(key, seed)),
        group_cols=list(strata), order=[F.col("_u").asc(), F.col(key).asc()],
        position_col="_pos", size_col="_n")
    quota = F.ceil(rate_lit * F.col("_n")).cast("bigint")
    return ranked.withColumn(selected_col, F.col("_pos") <= quota).drop("_u", "_pos", "_n")


def stratified_holdout(df: DataFrame, label: str, test_rate: str = "0.33", seed: int = 0,
                       key: str = "mrn") -> DataFrame:
    """Split rows into 'train' and 'test' with exactly ``ceil((1 - test_rate) x n)`` train rows per label."""
    train_rate = Decimal(1) - Decimal(str(test_rate))
    flagged = stratified_split(df, [label], rate=train_rate, seed=seed, key=key, selected_col="_train")
    return flagged.withColumn("split", F.when(F.col("_train"), F.lit("train")).otherwise(F.lit("test"))).drop("_train")
