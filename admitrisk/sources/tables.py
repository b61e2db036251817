"""Declared schemas of the nine study inputs and their scans.

Each input is read with its declared schema so that a drifting file fails loudly
rather than silently changing a type, and so that the scan reads only the columns
a plan asks for.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, D, I, L, DBL, TS = T.StringType(), T.DateType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


INPUT_SCHEMAS: dict[str, T.StructType] = {
    "risk_snapshot": _schema(
        ("snapshot_month", S), ("chsid", S), ("dialysis_service", S),
        ("chronic_renal_failure_condition", S), ("congestive_heart_failure_conditi", S),
        ("diabetes_condition", S), ("probability_ip_hosp", DBL)),
    "admissions": _schema(("chsid", S), ("drgkey", L), ("admitdt", TS), ("msdrg", S), ("ms_drg_desc", S)),
    "demographics": _schema(("mrn", S), ("gender", S), ("birth_date", D)),
    "drug_crosswalk": _schema(("ndc", S), ("rxn_rxcui", S)),
    "pharmacy": _schema(("mrn", S), ("rxdate", D), ("ndc", S)),
    "labs": _schema(("mrn", S), ("lab_dt", D), ("test_type", S), ("abn_ind", S), ("result_c", S)),
    "diagnoses": _schema(("mrn", S), ("diagdate", D), ("dx", S)),
    "procedures": _schema(("mrn", S), ("procdate", D), ("px", S), ("cptmod1", S)),
    "vitals": _schema(("mrn", S), ("measure_date", D), ("ht", DBL), ("wt", DBL), ("systolic", I), ("diastolic", I)),
}

SNAPSHOT_STUDY_COLUMNS: tuple[str, ...] = (
    "chsid", "dialysis_service", "chronic_renal_failure_condition",
    "congestive_heart_failure_conditi", "diabetes_condition", "probability_ip_hosp",
)


def _location(base: str, name: str) -> str:
    """A table is a Parquet file or folder named ``<name>.parquet`` or ``<name>`` under ``base``."""
    if "://" in base:
        return f"{base.rstrip('/')}/{name}.parquet"
    for candidate in (os.path.join(base, f"{name}.parquet"), os.path.join(base, name)):
        if os.path.exists(candidate):
            return candidate
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan one input table with its declared schema (Parquet)."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(_location(base, name))


def snapshot_scan(snapshots: DataFrame, month: str | Sequence[str],
                  cols: Sequence[str] = SNAPSHOT_STUDY_COLUMNS) -> DataFrame:
    """Registry rows of one month (or several), projected to ``cols``; rows are not changed.

    The month test reaches the Parquet scan as a pushed filter, or prunes
    partitions when the registry is partitioned by ``snapshot_month``.
    """
    months = [month] if isinstance(month, str) else list(month)
    cond = F.col("snapshot_month") == months[0] if len(months) == 1 else F.col("snapshot_month").isin(months)
    return snapshots.where(cond).select(*cols)


class StudyTables:
    """Lazy access to the nine inputs under one folder: ``tables.admissions`` etc."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in INPUT_SCHEMAS:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)
