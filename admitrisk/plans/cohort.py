"""Build the labelled, split study cohort for an index date."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admitrisk.functions.dates import StudyWindows, study_windows
from admitrisk.functions.random import seeded_uniform
from admitrisk.operators.cohort import (
    clean_condition_text,
    cohort_filter,
    condition_flags,
    exclusion_route,
    last_per_person,
    outcome_join,
    outcome_label,
    portion_label,
)
from admitrisk.operators.sampling import stratified_split
from admitrisk.settings import StudyConfig
from admitrisk.sources.tables import snapshot_scan

COHORT_COLUMNS: tuple[str, ...] = (
    "mrn", "dialysis_service", "chronic_renal_failure_condition", "congestive_heart_failure_conditi",
    "diabetes_condition", "probability_ip_hosp", "esrd", "diabetes", "chf", "combo", "was_hospitalized",
    "drgkey", "admitdt", "msdrg", "ms_drg", "randy", "portion",
)
EXCLUDED_COLUMNS: tuple[str, ...] = (
    "mrn", "esrd", "diabetes", "chf", "combo", "was_hospitalized", "drgkey", "admitdt", "msdrg", "ms_drg",
)


@dataclass
class Cohort:
    """The cohort (one row per person) and the stays routed away from it."""

    cohort: DataFrame
    excluded: DataFrame
    windows: StudyWindows


def flagged_people(snapshots: DataFrame, windows: StudyWindows) -> DataFrame:
    """Registry rows of the snapshot month with at least one condition flag; repeats kept."""
    return cohort_filter(condition_flags(clean_condition_text(snapshot_scan(snapshots, windows.snapshot_month))))


def labelled_candidates(snapshots: DataFrame, stays: DataFrame, windows: StudyWindows) -> DataFrame:
    """Flagged registry rows left-joined to their outcome-window stays and labelled."""
    people = flagged_people(snapshots, windows)
    return outcome_label(outcome_join(people, stays, windows.outcome_start_ts, windows.outcome_end_exclusive))


def cohort_labels(windows: StudyWindows) -> dict[str, str]:
    """Descriptions attached to cohort columns; the outcome label names its window."""
    return {
        "combo": "Combination of ACG-detected conditions: [E]SRD, [D]iabetes & [C]HF",
        "esrd": "CKD + Dialysis",
        "chf": "Congestive Heart Failure",
        "was_hospitalized": (f"Hospitalized between {windows.outcome_start.isoformat()} "
                             f"and {windows.outcome_end.isoformat()}"),
    }


def with_column_labels(df: DataFrame, labels: dict[str, str]) -> DataFrame:
    """Attach each label as the column's ``comment`` metadata; Parquet keeps it."""
    for name, text in labels.items():
        if name in df.columns:
            df = df.withMetadata(name, {"comment": text})
    return df


MONTH_NAMES = ("JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC")


def cohort_description(windows: StudyWindows) -> str:
    """What a cohort table holds: its registry month and its first and last outcome day."""
    first, last = (f"{d.day:02d}{MONTH_NAMES[d.month - 1]}{d.year}" for d in (windows.outcome_start, windows.outcome_end))
    return f"Comorbs/preds from acg_{windows.snapshot_month}; IP counts between {first} and {last}"


def with_description(cohort: DataFrame, text: str) -> DataFrame:
    """Attach a description of the whole table to its key column; Parquet keeps it, also without rows."""
    return cohort.withMetadata("mrn", {"table_label": text})


def description_of(table: DataFrame) -> str | None:
    """The description that :func:`with_description` attached."""
    return table.schema["mrn"].metadata.get("table_label")


def build_cohort(snapshots: DataFrame, stays: DataFrame, config: StudyConfig = StudyConfig()) -> Cohort:
    """The study cohort for ``config.index_date``.

    Registry rows of the month before the index month are flagged and kept when
    any condition is present; each is left-joined to the person's stays in the
    outcome window.  Stays with a pregnancy or accident code go to the side table,
    the latest remaining stay is kept per person (ties to the highest stay key),
    and an exact seeded share of each label x condition stratum becomes the
    development portion.
    """
    windows = study_windows(config.index_date, config.lookback_months, config.horizon_months)
    return split_candidates(labelled_candidates(snapshots, stays, windows), windows, config)


def split_candidates(candidates: DataFrame, windows: StudyWindows, config: StudyConfig = StudyConfig()) -> Cohort:
    """The cohort and the excluded stays from :func:`labelled_candidates`; store those first if both are needed."""
    kept, excluded = exclusion_route(candidates, config.excluded_codes)
    per_person = last_per_person(kept, keys=("mrn",))
    split = stratified_split(
        per_person.withColumn("randy", seeded_uniform("mrn", config.randy_seed)),
        strata=config.strata, rate=config.development_rate, seed=config.split_seed)
    cohort = portion_label(split).select(*COHORT_COLUMNS)
    cohort = with_column_labels(cohort, cohort_labels(windows))
    return Cohort(cohort=cohort, excluded=excluded.select(*EXCLUDED_COLUMNS), windows=windows)


def rolling_cohort_counts(snapshots: DataFrame, stays: DataFrame, index_dates: Sequence[dt.date],
                          config: StudyConfig = StudyConfig()) -> DataFrame:
    """Cohort size, hospitalised people and excluded stays per index month and combination.

    All months are built in one plan: each registry month serves the index month
    after it, the stay window is a per-row range in the join, and the last-stay
    choice is made per (index month, person).
    """
    by_month = {study_windows(d, config.lookback_months, config.horizon_months).snapshot_month:
                dt.date(d.year, d.month, 1) for d in index_dates}
    snap = snapshot_scan(snapshots, sorted(by_month),
                         cols=("snapshot_month", "chsid", "dialysis_service", "chronic_renal_failure_condition",
                               "congestive_heart_failure_conditi", "diabetes_condition", "probability_ip_hosp"))
    index_day = F.add_months(F.to_date(F.col("snapshot_month"), "yyyyMM"), 1)
    people = (cohort_filter(condition_flags(clean_condition_text(snap)))
              .withColumn("index_month", F.date_format(index_day, "yyyyMM"))
              .withColumn("_start", index_day.cast("timestamp_ntz"))
              .withColumn("_end", F.add_months(index_day, config.horizon_months).cast("timestamp_ntz"))
              .drop("snapshot_month"))
    # Every row's window lies inside the union of all windows; that constant range reaches the stay scan.
    first = min(by_month.values())
    last = max(by_month.values())
    lo = dt.datetime(first.year, first.month, 1)
    hi_month = last.month - 1 + config.horizon_months
    hi = dt.datetime(last.year + hi_month // 12, hi_month % 12 + 1, 1)
    in_range = stays.where((F.col("admitdt") >= F.lit(lo)) & (F.col("admitdt") < F.lit(hi)))
    candidates = outcome_label(outcome_join(people, in_range, F.col("_start"), F.col("_end")))
    candidates = candidates.drop("_start", "_end")
    kept, excluded = exclusion_route(candidates, config.excluded_codes)
    members = last_per_person(kept.select("index_month", "mrn", "admitdt", "drgkey", "combo", "was_hospitalized"),
                              keys=("index_month", "mrn"))
    counts = members.groupBy("index_month", "combo").agg(
        F.count(F.lit(1)).alias("people"), F.sum("was_hospitalized").cast("bigint").alias("hospitalized"))
    routed = excluded.groupBy("index_month", "combo").agg(F.count(F.lit(1)).alias("excluded_stays"))
    return (counts.join(routed, ["index_month", "combo"], "left")
            .select("index_month", "combo", "people", "hospitalized",
                    F.coalesce(F.col("excluded_stays"), F.lit(0)).cast("bigint").alias("excluded_stays")))
