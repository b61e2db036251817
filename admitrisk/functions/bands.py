"""Range lookups: a value falls in the last band whose lower bound it reaches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from admitrisk.settings import AGE_BANDS, BMI_CLASSES, DIASTOLIC_HIGH_ABOVE, SYSTOLIC_CLASSES


def range_bucket(x: Column, bands: Sequence[tuple[str, float]]) -> Column:
    """Label of the band holding ``x``; bands are (label, inclusive lower bound) in ascending order.

    Values below the first finite bound, and NULL, give NULL unless the first bound is -inf.
    """
    expr = None
    for label, low in reversed(bands):
        cond = x.isNotNull() if math.isinf(low) and low < 0 else x >= F.lit(low)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def age_band(age: Column, bands: Sequence[tuple[str, float]] = AGE_BANDS) -> Column:
    """Age band of an age in completed years; NULL when the age is missing or negative."""
    return range_bucket(age, bands)


def bmi_class(bmi: Column, bands: Sequence[tuple[str, float]] = BMI_CLASSES) -> Column:
    """Body-mass-index class of the unrounded value; NULL stays NULL."""
    return range_bucket(bmi, bands)


def bp_class(systolic: Column, diastolic: Column,
             bands: Sequence[tuple[str, float]] = SYSTOLIC_CLASSES,
             diastolic_high_above: int = DIASTOLIC_HIGH_ABOVE) -> Column:
    """'high' when diastolic is above the limit, else the systolic class."""
    return F.when(diastolic > F.lit(diastolic_high_above), F.lit("high")).otherwise(range_bucket(systolic, bands))
