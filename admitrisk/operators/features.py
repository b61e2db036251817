"""Feature extractors: cohort members' events in the feature window as typed, coded rows.

Every extract has the five columns of the feature table (person, date, type,
code, result).  Text is cut to the table's fixed widths after it is built.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from admitrisk.functions.bands import age_band, bmi_class, bp_class
from admitrisk.functions.dates import age_years
from admitrisk.functions.text import clean_text, fixed_decimals, join_nonblank, whole_number_text
from admitrisk.settings import FEATURE_CODE_WIDTH, FEATURE_RESULT_WIDTH, FEATURE_TYPE_WIDTH

FEATURE_COLUMNS: tuple[str, ...] = ("mrn", "feature_date", "feature_type", "feature_code", "feature_result")

# Largest lookup table that is shipped whole to every task.
BROADCAST_ROW_LIMIT = 2_000_000


def feature_project(df: DataFrame, date: Column, feature_type: str, code: Column,
                    result: Column | None = None) -> DataFrame:
    """Shape rows into the five feature columns, cutting type, code and result to their widths."""
    res = F.lit(None).cast("string") if result is None else F.substring(result, 1, FEATURE_RESULT_WIDTH)
    return df.select(
        F.col("mrn"),
        date.cast("date").alias("feature_date"),
        F.lit(feature_type[:FEATURE_TYPE_WIDTH]).alias("feature_type"),
        F.substring(code, 1, FEATURE_CODE_WIDTH).alias("feature_code"),
        F.nullif(res, F.lit("")).alias("feature_result"),
    )


def cohort_event_join(members: DataFrame, events: DataFrame, date_col: str,
                      start: dt.date | None, end: dt.date | None) -> DataFrame:
    """Events of cohort members dated ``start`` to ``end`` (both included).

    ``members`` holds one row per person (the ``mrn`` key), so a semi join keeps
    each event once.  The date test reaches the event scan.  The members of a partition are
    kept as a hash table and its events pass by unsorted, so memory grows with people, not with events;
    adaptive execution splits the join when one person has a very large share of the events.
    """
    ev = events
    if start is not None and end is not None:
        ev = ev.where(F.col(date_col).between(F.lit(start), F.lit(end)))
    return ev.join(members.select("mrn").hint("shuffle_hash"), "mrn", "left_semi")


def crosswalk_join(df: DataFrame, lookup: DataFrame, from_col: str, to_col: str, out_col: str) -> DataFrame:
    """Translate ``from_col`` through ``lookup``; every matching lookup row gives a row.

    The code is kept when it is unmapped or mapped to NULL.  Keys compare after a
    right trim.  The lookup is broadcast only when its row count is below a fixed
    limit; otherwise a shuffle join is planned.
    """
    lk = lookup.select(clean_text(from_col).alias("_lk_key"), clean_text(to_col).alias("_lk_to"))
    # The count stops one row past the limit, so a huge lookup is never counted in full.
    if lk.limit(BROADCAST_ROW_LIMIT + 1).count() <= BROADCAST_ROW_LIMIT:
        lk = F.broadcast(lk)
    key = clean_text(from_col)
    joined = df.join(lk, key == F.col("_lk_key"), "left")
    return joined.withColumn(out_col, F.coalesce(F.col("_lk_to"), key)).withColumn(
        "_mapped", F.col("_lk_to").isNotNull().cast("int")).drop("_lk_key", "_lk_to")


def complete_cases(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows that have every one of ``cols``."""
    return df.dropna(subset=list(cols))


def cohort_attribute_join(members: DataFrame, attributes: DataFrame) -> DataFrame:
    """Every attribute row of a cohort member, with no date test (a person listed twice gives two rows)."""
    return attributes.join(members.select("mrn").hint("shuffle_hash"), "mrn", "left_semi")


def demographic_features(members: DataFrame, demographics: DataFrame, age_on: dt.date) -> DataFrame:
    """Type 'agegender': age band at ``age_on`` and gender, dated at birth; no result.

    Each demographics row of a member gives a row; a missing birth date or a
    negative age gives none.
    """
    d = cohort_attribute_join(members, demographics)
    band = age_band(age_years(F.col("birth_date"), age_on))
    d = d.withColumn("_band", band).where(F.col("_band").isNotNull())
    return feature_project(d, F.col("birth_date"), "agegender", join_nonblank("_", "_band", "gender"))


def pharmacy_features(members: DataFrame, pharmacy: DataFrame, crosswalk: DataFrame,
                      start: dt.date, end: dt.date) -> DataFrame:
    """Type 'rx': each fill in the window, coded by drug concept where the crosswalk maps it."""
    fills = cohort_event_join(members, pharmacy, "rxdate", start, end)
    coded = crosswalk_join(fills, crosswalk, "ndc", "rxn_rxcui", "_drug")
    return feature_project(coded, F.col("rxdate"), "rx", F.col("_drug"))


def lab_features(members: DataFrame, labs: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Type 'lab': test name and abnormal flag, without blanks around them, joined by ':'; the result text as result."""
    rows = cohort_event_join(members, labs, "lab_dt", start, end)
    return feature_project(rows, F.col("lab_dt"), "lab", join_nonblank(":", F.trim("test_type"), F.trim("abn_ind")),
                           clean_text("result_c"))


def diagnosis_features(members: DataFrame, diagnoses: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Type 'dx': the diagnosis code as written (case and dots kept); no result."""
    rows = cohort_event_join(members, diagnoses, "diagdate", start, end)
    return feature_project(rows, F.col("diagdate"), "dx", clean_text("dx"))


def procedure_features(members: DataFrame, procedures: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Type 'px': the procedure code, with its first modifier as result."""
    rows = cohort_event_join(members, procedures, "procdate", start, end)
    return feature_project(rows, F.col("procdate"), "px", clean_text("px"), clean_text("cptmod1"))


def bmi_value(ht: Column, wt: Column) -> Column:
    """Body-mass index from inches and pounds, ``wt / ht^2 x 703``; NULL for a zero height."""
    return F.try_divide(wt, ht * ht) * F.lit(703.0)


def bmi_features(members: DataFrame, vitals: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Type 'bmi': the class of the unrounded index as code, the index to two decimals as result.

    Rows need both height and weight.  A zero height has no index and gives '.'
    as code and result.
    """
    rows = complete_cases(cohort_event_join(members, vitals, "measure_date", start, end), ["ht", "wt"])
    rows = rows.withColumn("_bmi", bmi_value(F.col("ht"), F.col("wt")))
    code = F.coalesce(bmi_class(F.col("_bmi")), F.lit("."))
    result = F.coalesce(fixed_decimals(F.col("_bmi"), 2), F.lit("."))
    return feature_project(rows, F.col("measure_date"), "bmi", code, result)


def bp_features(members: DataFrame, vitals: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Type 'bp': the pressure class as code and 'systolic/diastolic' as result."""
    rows = complete_cases(cohort_event_join(members, vitals, "measure_date", start, end),
                          ["systolic", "diastolic"])
    reading = F.concat_ws("/", whole_number_text("systolic"), whole_number_text("diastolic"))
    return feature_project(rows, F.col("measure_date"), "bp", bp_class(F.col("systolic"), F.col("diastolic")),
                           reading)


def feature_union(*extracts: DataFrame) -> DataFrame:
    """Stack extracts by column name, repeats kept."""
    return reduce(lambda a, b: a.unionByName(b), [e.select(*FEATURE_COLUMNS) for e in extracts])


def drug_code_translate(pharmacy: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Every fill with its drug code: the mapped concept, or the package code when unmapped."""
    coded = crosswalk_join(pharmacy, crosswalk, "ndc", "rxn_rxcui", "drug_code")
    return coded.select("mrn", "rxdate", "ndc", "drug_code", F.col("_mapped").alias("mapped"))

