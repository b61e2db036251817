"""Column functions on small hand-built rows, including the awkward ones."""

import datetime as dt

from pyspark.sql import functions as F

from admitrisk.functions import (
    age_band, age_years, bmi_class, bp_class, clean_text, fixed_decimals, join_nonblank, seeded_uniform,
    study_windows, token_ngrams,
)


def test_windows_for_any_day_of_the_index_month():
    for day in (1, 15, 31):
        w = study_windows(dt.date(2016, 5, day))
        assert w.snapshot_month == "201604"
        assert (w.feature_start, w.feature_end) == (dt.date(2016, 2, 1), dt.date(2016, 4, 30))
        assert (w.outcome_start, w.outcome_end) == (dt.date(2016, 5, 1), dt.date(2017, 4, 30))
    january = study_windows(dt.date(2016, 1, 1))
    assert january.snapshot_month == "201512" and january.feature_start == dt.date(2015, 10, 1)


def test_ages_and_bands(spark):
    births = [(dt.date(1951, 4, 30),), (dt.date(1951, 5, 1),), (dt.date(2016, 5, 1),), (None,),
              (dt.date(1900, 1, 1),), (dt.date(2016, 4, 30),)]
    df = spark.createDataFrame(births, "b date")
    out = df.select(age_band(age_years(F.col("b"), dt.date(2016, 4, 30))).alias("band")).collect()
    assert [r.band for r in out] == ["65to69", "60to64", None, None, "85+", "00to04"]


def test_bmi_classes_and_text(spark):
    df = spark.createDataFrame([(18.49,), (18.5,), (25.0,), (55.0,), (None,), (24.999,), (24.125,)], "x double")
    rows = df.select(bmi_class(F.col("x")).alias("c"), fixed_decimals("x").alias("t")).collect()
    assert [r.c for r in rows] == ["und", "nrm", "ovw", "ob6", None, "nrm", "nrm"]
    assert [r.t for r in rows] == ["18.49", "18.50", "25.00", "55.00", None, "25.00", "24.13"]
    bmi = spark.createDataFrame([(70.0, 180.0)], "ht double, wt double").select(
        (F.col("wt") / (F.col("ht") * F.col("ht")) * 703).alias("b"))
    assert bmi.select(fixed_decimals("b")).first()[0] == "25.82"


def test_blood_pressure_classes(spark):
    df = spark.createDataFrame([(119, 80), (120, 80), (130, 70), (110, 81)], "s int, d int")
    assert [r[0] for r in df.select(bp_class(F.col("s"), F.col("d"))).collect()] == ["norm", "elev", "high", "high"]


def test_text_rules(spark):
    df = spark.createDataFrame([("K", " "), ("TRIGLYCERIDES", "H"), ("NP ", None), (" ", "")], "a string, b string")
    rows = df.select(join_nonblank(":", "a", "b").alias("j"), clean_text("a").alias("c")).collect()
    assert [r.j for r in rows] == ["K", "TRIGLYCERIDES:H", "NP", None]
    assert [r.c for r in rows] == ["K", "TRIGLYCERIDES", "NP", None]


def test_ngrams_start_only_where_a_full_gram_fits(spark):
    df = spark.createDataFrame([(["a", "b", "c", "d"],), (["a", "b"],), ([],)], "t array<string>")
    got = [r[0] for r in df.select(token_ngrams("t", 3)).collect()]
    assert got == [["a", "b", "c", "d", "a_b", "a_b_c", "b_c", "b_c_d"], ["a", "b"], []]


def test_seeded_uniform_is_stable_and_in_range(spark):
    df = spark.range(2000).select(F.format_string("%010d", "id").alias("k"))
    a = df.select("k", seeded_uniform("k", 890).alias("u"))
    b = df.repartition(7).select("k", seeded_uniform("k", 890).alias("u"))
    assert sorted(a.collect()) == sorted(b.collect())
    stats = a.agg(F.min("u"), F.max("u"), F.avg("u")).first()
    assert 0 <= stats[0] and stats[1] < 1 and abs(stats[2] - 0.5) < 0.05
    other = df.select(seeded_uniform("k", 891).alias("u")).agg(F.avg("u")).first()[0]
    assert other != stats[2]
