"""Extract the seven feature types for a cohort and keep them in one feature table."""

from __future__ import annotations

import datetime as dt
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from admitrisk.functions.dates import StudyWindows
from admitrisk.operators.features import (
    FEATURE_COLUMNS,
    bmi_features,
    bp_features,
    demographic_features,
    diagnosis_features,
    feature_union,
    lab_features,
    pharmacy_features,
    procedure_features,
)
from admitrisk.settings import FEATURE_TYPES, PERSON_KEY_WIDTH
from admitrisk.sources.files import read_or_none, table_append
from admitrisk.sources.tables import StudyTables

FEATURE_SCHEMA = T.StructType([
    T.StructField("mrn", T.StringType()), T.StructField("feature_date", T.DateType()),
    T.StructField("feature_code", T.StringType()), T.StructField("feature_result", T.StringType()),
    T.StructField("feature_type", T.StringType()),
])
PROGRESS_SCHEMA = T.StructType([
    T.StructField("run_key", T.StringType()), T.StructField("feature_type", T.StringType()),
    T.StructField("written_at", T.TimestampType()),
])


def publish_members(cohort: DataFrame, path: str) -> DataFrame:
    """Write the cohort's person keys (cut to the key width) for the feeds to join against."""
    keys = cohort.select(F.substring("mrn", 1, PERSON_KEY_WIDTH).alias("mrn"))
    keys.write.mode("overwrite").parquet(path)
    return cohort.sparkSession.read.parquet(path)


def restartable_members(cohort: DataFrame, folder: str, run_key: str) -> DataFrame:
    """Publish the cohort keys once per ``run_key`` under ``folder``; a rerun reads the finished copy."""
    spark = cohort.sparkSession
    path, progress_path = f"{folder}/cohort_keys", f"{folder}/cohort_keys_progress"
    progress = read_or_none(spark, progress_path, PROGRESS_SCHEMA)
    if progress is None or progress.where(F.col("run_key") == run_key).limit(1).count() == 0:
        publish_members(cohort, path)
        table_append(spark.createDataFrame([(run_key, "cohort_keys", dt.datetime.now())], PROGRESS_SCHEMA),
                     progress_path, columns=PROGRESS_SCHEMA.names)
    return spark.read.parquet(path)


# Members whose events one task looks at.
PEOPLE_PER_TASK = 10_000


def dealt_members(members: DataFrame) -> DataFrame:
    """The members' keys, in more partitions than the session's shuffles have where there are many people.

    The feeds are then dealt out in the same way, so a task reads the events of about ``PEOPLE_PER_TASK`` members
    however large the study is.
    """
    parts = -(-members.count() // PEOPLE_PER_TASK)
    return members.repartition(parts, "mrn") if parts > int(members.sparkSession.conf.get("spark.sql.shuffle.partitions")) else members


def feature_extracts(members: DataFrame, tables: StudyTables, windows: StudyWindows) -> dict[str, DataFrame]:
    """The seven extracts, in table order, for the members' events in the feature window."""
    start, end = windows.feature_start, windows.feature_end
    members = dealt_members(members.select("mrn"))
    return {
        "agegender": demographic_features(members, tables.demographics, end),
        "rx": pharmacy_features(members, tables.pharmacy, tables.drug_crosswalk, start, end),
        "lab": lab_features(members, tables.labs, start, end),
        "dx": diagnosis_features(members, tables.diagnoses, start, end),
        "px": procedure_features(members, tables.procedures, start, end),
        "bmi": bmi_features(members, tables.vitals, start, end),
        "bp": bp_features(members, tables.vitals, start, end),
    }


def build_features(members: DataFrame, tables: StudyTables, windows: StudyWindows) -> DataFrame:
    """All extracts under one union plan (nothing written)."""
    extracts = feature_extracts(members, tables, windows)
    return feature_union(*[extracts[t] for t in FEATURE_TYPES])


def write_features(extracts: dict[str, DataFrame], target: str, run_key: str) -> DataFrame:
    """Write each extract into its own partition of ``run_key`` and type, and read that run back; restartable.

    A progress table records the types finished for ``run_key``.  A rerun after a
    stop skips finished types and rewrites an interrupted one, so the table never
    holds a type twice, and other runs in the same folder stay apart.
    """
    spark = next(iter(extracts.values())).sparkSession
    progress_path = target.rstrip("/") + "_progress"
    progress = read_or_none(spark, progress_path, PROGRESS_SCHEMA)
    done = set() if progress is None else {
        r[0] for r in progress.where(F.col("run_key") == run_key).select("feature_type").distinct().collect()}
    for ftype in FEATURE_TYPES:
        if ftype not in extracts or ftype in done:
            continue
        part = extracts[ftype].select(*[c for c in FEATURE_COLUMNS if c != "feature_type"])
        part.write.mode("overwrite").parquet(f"{_run_path(target, run_key)}/feature_type={ftype}")
        record = spark.createDataFrame([(run_key, ftype, dt.datetime.now())], PROGRESS_SCHEMA)
        table_append(record, progress_path, columns=PROGRESS_SCHEMA.names)
    return read_features(spark, target, run_key)


def _run_path(target: str, run_key: str) -> str:
    return f"{target.rstrip('/')}/run_key={quote(run_key, safe='')}"


def read_features(spark, target: str, run_key: str) -> DataFrame:
    """The features of one run in their five-column order."""
    return spark.read.schema(FEATURE_SCHEMA).parquet(_run_path(target, run_key)).select(*FEATURE_COLUMNS)
