"""Sinks and sources: replace, restartable append, CSV round trip and append-only logs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from admitrisk.plans import jobs
from admitrisk.plans.cohort import build_cohort
from admitrisk.plans.features import feature_extracts, publish_members, read_features, write_features
from admitrisk.sources.tables import StudyTables
from admitrisk.sources.versions import claim_number, publish, read_current, table_replace
from admitrisk.workspace import materialize, run_folder


def test_replace_leaves_one_copy(spark):
    path = f"{run_folder(spark, 'test_replace')}/t"
    df = spark.range(10)
    first = table_replace(df, path)
    second = table_replace(df.where("id > 3"), path)
    assert read_current(spark, path).count() == second.count() == 6
    assert first.count() == 10  # who has read the table before goes on with what was there


def test_a_stopped_write_leaves_the_old_table(spark):
    path = f"{run_folder(spark, 'test_stop')}/t"
    assert read_current(spark, path) is None
    table_replace(spark.range(10), path)

    def stop(folder):
        spark.range(3).write.parquet(folder)
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        publish(spark, path, stop)
    assert read_current(spark, path).count() == 10
    table_replace(spark.range(5), path)
    assert read_current(spark, path).count() == 5


def test_writers_that_start_together_get_different_numbers(spark):
    from concurrent.futures import ThreadPoolExecutor
    path = run_folder(spark, "test_claims")
    with ThreadPoolExecutor(16) as pool:
        numbers = list(pool.map(lambda _: claim_number(spark, path), range(40)))
    assert sorted(numbers) == list(range(1, 41))


def test_predictions_log_holds_one_score_per_person_and_scorer(spark, sf0001):
    rows = jobs.predictions_log(spark, sf0001).collect()
    people = jobs.person_labels(spark, sf0001).where("portion = 'validation'").count()
    assert len(rows) == len({(r.mrn, r.classifier) for r in rows}) == 2 * people
    assert {r.classifier for r in rows} == {"baseline_risk", "perfect"} and len({r.run_id for r in rows}) == 1


def test_feature_table_restarts_without_doubling(spark, sf0001):
    tables = StudyTables(spark, sf0001)
    built = build_cohort(tables.risk_snapshot, tables.admissions)
    cohort = materialize(built.cohort)
    folder = run_folder(spark, "test_features")
    members = publish_members(cohort, f"{folder}/keys")
    extracts = feature_extracts(members, tables, built.windows)
    target = f"{folder}/features"
    partial = {k: extracts[k] for k in ("agegender", "rx", "lab")}
    write_features(partial, target, run_key="2016-05-01")
    assert {r[0] for r in read_features(spark, target, "2016-05-01").select("feature_type").distinct().collect()} == \
        {"agegender", "rx", "lab"}
    full = write_features(extracts, target, run_key="2016-05-01")
    again = write_features(extracts, target, run_key="2016-05-01")
    expected = sum(df.count() for df in extracts.values())
    assert full.count() == expected and again.count() == expected
    progress = spark.read.parquet(target + "_progress")
    assert progress.count() == 7


def test_score_csv_job_round_trips(spark, sf001):
    back = jobs.score_csv_roundtrip(spark, sf001)
    wide = jobs._validation_wide(jobs._people(spark, sf001))
    assert sorted(back.collect(), key=str) == sorted(wide.collect(), key=str)


def test_results_log_only_appends(spark, sf001):
    first = jobs.results_log(spark, sf001).collect()
    second = jobs.results_log(spark, sf001).collect()
    assert {r.classifier for r in first} == {"baseline_risk", "perfect"}
    assert second[0].run_id > first[0].run_id
    log = spark.read.parquet(f"{jobs._log_folder(spark, sf001)}/ml_results")
    assert log.where(F.col("run_id") == first[0].run_id).count() == 2


def test_publish_and_labels(spark, sf001):
    published = jobs.cohort_publish(spark, sf001)
    assert published.where(F.length("mrn") > 10).count() == 0
    assert published.count() == published.select("mrn").distinct().count()
    labels = {r.column_name: r.label for r in jobs.column_labels(spark, sf001).collect()}
    assert labels["esrd"] == "CKD + Dialysis" and labels["chf"] == "Congestive Heart Failure"
    assert "2016-05-01" in labels["was_hospitalized"] and "2017-04-30" in labels["was_hospitalized"]


def test_rolling_cohort_month_matches_single_build(spark, sf001):
    rolled = jobs.rolling_cohorts(spark, sf001).where("index_month = '201605'")
    cohort = jobs.cohort_build(spark, sf001)
    by_combo = {r.combo: r.n for r in cohort.groupBy("combo").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert {r.combo: r.people for r in rolled.collect()} == by_combo
    assert dt.date(2016, 5, 1)


def test_cohort_build_replaces_its_tables(spark, sf0001):
    first = jobs.cohort_build(spark, sf0001)
    again = jobs.cohort_build(spark, sf0001)
    assert again.count() == first.count() == again.select("mrn").distinct().count()


def test_runs_in_one_feature_folder_stay_apart(spark):
    """Month B has no procedures; writing it between two writes of month A changes neither."""
    columns = "mrn string, feature_date date, feature_type string, feature_code string, feature_result string"
    target = f"{run_folder(spark, 'test_months')}/features"

    def month(**codes):
        return {t: spark.createDataFrame([("p", None, t, c, None) for c in values], columns) for t, values in codes.items()}

    a, b = month(dx=["A1"], px=["11111"]), month(dx=["B1"], px=[])
    for extracts, key, expected in ((a, "A", {"A1", "11111"}), (b, "B", {"B1"}), (a, "A", {"A1", "11111"})):
        assert {r["feature_code"] for r in write_features(extracts, target, run_key=key).collect()} == expected


def test_changed_inputs_are_noticed(spark):
    from admitrisk.workspace import input_fingerprint
    folder = run_folder(spark, "test_inputs")
    spark.range(3).write.parquet(f"{folder}/t.parquet")
    before = input_fingerprint(spark, folder)
    assert input_fingerprint(spark, folder) == before
    spark.range(3).write.mode("append").parquet(f"{folder}/t.parquet")
    assert input_fingerprint(spark, folder) != before


def test_a_second_extraction_leaves_one_feature_table(spark, sf0001):
    first = jobs.feature_extract(spark, sf0001).count()
    assert jobs.feature_extract(spark, sf0001).count() == first > 0
