"""The seven feature extractors on rows written by hand.  All people, codes and readings are made up."""

import datetime as dt

import pytest

from admitrisk.operators import features as f

START, END = dt.date(2016, 2, 1), dt.date(2016, 4, 30)
IN = dt.date(2016, 3, 1)
BEFORE, AFTER = dt.date(2016, 1, 31), dt.date(2016, 5, 1)


@pytest.fixture(scope="module")
def members(spark):
    return spark.createDataFrame([("p1",), ("p2",)], "mrn string")


def rows(df):
    """Person, date, code and result of each row, in order."""
    return sorted(((r.mrn, r.feature_date, r.feature_code, r.feature_result) for r in df.collect()), key=str)


def test_both_window_days_count_and_others_do_not(spark, members):
    days = [BEFORE, START, END, AFTER]
    table = spark.createDataFrame([("p1", d, "A1 ") for d in days] + [("p3", IN, "A1"), ("p2", IN, None)], "mrn string, diagdate date, dx string")
    assert rows(f.diagnosis_features(members, table, START, END)) == [
        ("p1", START, "A1", None), ("p1", END, "A1", None), ("p2", IN, None, None)]


def test_lab_names_are_trimmed_then_cut(spark, members):
    table = spark.createDataFrame([("p1", IN, " K ", " H", "5.1 "), ("p1", END, "TRIGLYCERIDES", "H", " "), ("p2", START, "NA", " ", None)],
                                  "mrn string, lab_dt date, test_type string, abn_ind string, result_c string")
    assert rows(f.lab_features(members, table, START, END)) == [
        ("p1", IN, "K:H", "5.1"), ("p1", END, "TRIGLYCERIDE", None), ("p2", START, "NA", None)]


def test_a_person_listed_twice_has_two_ages(spark, members):
    table = spark.createDataFrame([("p1", "F", dt.date(1950, 4, 30)), ("p1", "M", dt.date(1950, 5, 1)), ("p2", "F", None),
                                   ("p2", None, dt.date(2016, 5, 1))], "mrn string, gender string, birth_date date")
    assert rows(f.demographic_features(members, table, END)) == [
        ("p1", dt.date(1950, 4, 30), "65to69_F", None), ("p1", dt.date(1950, 5, 1), "65to69_M", None)]


def test_fills_follow_the_crosswalk(spark, members):
    fills = spark.createDataFrame([("p1", IN, "111"), ("p1", IN, "222"), ("p2", AFTER, "111")], "mrn string, rxdate date, ndc string")
    crosswalk = spark.createDataFrame([("111", "7"), ("111", "8")], "ndc string, rxn_rxcui string")
    assert rows(f.pharmacy_features(members, fills, crosswalk, START, END)) == [
        ("p1", IN, "222", None), ("p1", IN, "7", None), ("p1", IN, "8", None)]


def test_procedures_keep_their_first_modifier(spark, members):
    table = spark.createDataFrame([("p1", IN, "99213", "25"), ("p2", END, "71020", None), ("p2", BEFORE, "71020", "LT")],
                                  "mrn string, procdate date, px string, cptmod1 string")
    assert rows(f.procedure_features(members, table, START, END)) == [("p1", IN, "99213", "25"), ("p2", END, "71020", None)]


def test_vital_signs_at_the_edges_of_their_classes(spark, members):
    table = spark.createDataFrame([("p1", IN, 0.0, 150.0, 119, 80), ("p1", END, 70.0, 180.0, 119, 81), ("p2", IN, None, 150.0, None, 70)],
                                  "mrn string, measure_date date, ht double, wt double, systolic int, diastolic int")
    assert rows(f.bmi_features(members, table, START, END)) == [("p1", IN, ".", "."), ("p1", END, "ovw", "25.82")]
    assert rows(f.bp_features(members, table, START, END)) == [("p1", IN, "norm", "119/80"), ("p1", END, "high", "119/81")]
