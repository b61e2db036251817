"""Cohort operators: condition flags, outcome stays, exclusions and one row per person."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from admitrisk.functions.text import clean_text, join_nonblank
from admitrisk.settings import CONDITION_LETTERS, STAY_TEXT_WIDTH

CONDITION_COLUMNS: tuple[str, ...] = (
    "dialysis_service", "chronic_renal_failure_condition",
    "congestive_heart_failure_conditi", "diabetes_condition",
)


def _present(code: Column) -> Column:
    """1 unless the right-trimmed code is exactly 'NP'; a missing code counts as present."""
    return (~F.rtrim(code).eqNullSafe(F.lit("NP"))).cast("int")


def condition_combo(flags: Sequence[tuple[str, str]] = CONDITION_LETTERS) -> Column:
    """Positional code of the flags, a letter where set and '_' where not, e.g. 'E_C'."""
    return F.concat(*[F.when(F.col(f) == 1, F.lit(letter)).otherwise(F.lit("_")) for f, letter in flags])


def condition_flags(snapshot: DataFrame, person_col: str = "chsid") -> DataFrame:
    """Add ``esrd``, ``diabetes``, ``chf`` and ``combo`` to registry rows and name the key ``mrn``.

    ``esrd`` is kidney failure or dialysis: set when the renal code is not 'NP' or
    dialysis is '1'.  Codes compare after a right trim and case matters, so 'np',
    '' and NULL all set a flag.
    """
    dialysis = F.rtrim(F.col("dialysis_service")).eqNullSafe(F.lit("1")).cast("int")
    out = (snapshot
           .withColumn("esrd", F.greatest(_present(F.col("chronic_renal_failure_condition")), dialysis))
           .withColumn("diabetes", _present(F.col("diabetes_condition")))
           .withColumn("chf", _present(F.col("congestive_heart_failure_conditi")))
           .withColumn("combo", condition_combo()))
    return out.withColumnRenamed(person_col, "mrn")


def cohort_filter(df: DataFrame, flags: Sequence[str] = ("esrd", "diabetes", "chf")) -> DataFrame:
    """Keep rows with at least one condition flag."""
    return df.where(F.greatest(*[F.col(f) for f in flags]) == 1)


def clean_condition_text(df: DataFrame) -> DataFrame:
    """Right-trim the registry's condition codes and turn blanks into NULL."""
    return df.select(*[clean_text(c).alias(c) if c in CONDITION_COLUMNS else F.col(c) for c in df.columns])


def outcome_join(people: DataFrame, stays: DataFrame, start: dt.datetime | Column,
                 end_exclusive: dt.datetime | Column, person_col: str = "chsid") -> DataFrame:
    """Left-join people to their stays with ``start <= admitdt < end_exclusive``.

    The time test is part of the join condition, so a person without a stay in
    the window keeps one row with NULL stay columns.  Constant bounds are pushed
    into the stay scan.  ``start`` and ``end_exclusive`` may also be columns of
    ``people`` (one window per row, as in a monthly refresh).
    """
    s = stays.select(F.col(person_col).alias("_stay_person"), "drgkey", "admitdt", "msdrg", "ms_drg_desc")
    lo = F.lit(start) if isinstance(start, dt.datetime) else start
    hi = F.lit(end_exclusive) if isinstance(end_exclusive, dt.datetime) else end_exclusive
    if isinstance(start, dt.datetime) and isinstance(end_exclusive, dt.datetime):
        s = s.where((F.col("admitdt") >= lo) & (F.col("admitdt") < hi))
        cond = people["mrn"] == s["_stay_person"]
    else:
        cond = (people["mrn"] == s["_stay_person"]) & (s["admitdt"] >= lo) & (s["admitdt"] < hi)
    return people.join(s, cond, "left")


def outcome_join_excluding(people: DataFrame, stays: DataFrame, start: dt.datetime, end_exclusive: dt.datetime,
                           codes: Sequence[str], person_col: str = "chsid") -> DataFrame:
    """Like :func:`outcome_join`, but stays with an excluded code never match.

    A person whose only stays are excluded keeps one stay-less row (a negative)
    instead of leaving the cohort.
    """
    return outcome_join(people, stays.where(~excluded_code("msdrg", codes)), start, end_exclusive, person_col)


def outcome_label(joined: DataFrame, width: int = STAY_TEXT_WIDTH) -> DataFrame:
    """Label rows of :func:`outcome_join` and describe the stay.

    ``was_hospitalized`` is 1 when a stay matched; ``ms_drg`` is the stay code and
    its description joined by ': ' with blank parts skipped, cut to ``width``.
    """
    return (joined
            .withColumn("was_hospitalized", F.col("_stay_person").isNotNull().cast("int"))
            .withColumn("msdrg", clean_text("msdrg"))
            .withColumn("ms_drg", F.substring(join_nonblank(": ", "msdrg", "ms_drg_desc"), 1, width))
            .drop("_stay_person", "ms_drg_desc"))


def excluded_code(code_col: str, codes: Sequence[str]) -> Column:
    """True when the right-trimmed code is in ``codes``; a NULL code is never excluded."""
    return F.coalesce(F.rtrim(F.col(code_col)).isin(list(codes)), F.lit(False))


def exclusion_route(df: DataFrame, codes: Sequence[str], code_col: str = "msdrg") -> tuple[DataFrame, DataFrame]:
    """Split rows into (kept, excluded) by stay code; rows without a code are kept."""
    hit = excluded_code(code_col, codes)
    return df.where(~hit), df.where(hit)


def dedup_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str] = ()) -> DataFrame:
    """One row per key: the row with the highest ``order`` values (NULL lowest).

    Done as a max over a struct led by the ordering columns rather than a window,
    so each partition reduces a key's rows before the shuffle and a key with a
    huge number of rows never lands whole in one task.  Remaining columns break
    any further tie, so the survivor is deterministic.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    fields = (*order, *rest)
    if not fields:
        return df.select(*keys).distinct()
    best = F.max(F.struct(*[F.col(c) for c in fields])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in fields])


def last_per_person(df: DataFrame, keys: Sequence[str] = ("mrn",),
                    order: Sequence[str] = ("admitdt", "drgkey")) -> DataFrame:
    """One row per person: the latest stay, ties to the highest stay key; a stay-less row if none."""
    return dedup_by_key(df, keys, order)


def portion_label(df: DataFrame, selected_col: str = "_selected") -> DataFrame:
    """Name the sampled rows 'development' and the rest 'validation', dropping the flag."""
    return df.withColumn(
        "portion", F.when(F.col(selected_col), F.lit("development")).otherwise(F.lit("validation"))
    ).drop(selected_col)


def rows_per_person(flagged: DataFrame, keys: Sequence[str] = ("mrn",)) -> DataFrame:
    """How many registry rows each person has (exact repeats and conflicting rows both count)."""
    return flagged.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))
