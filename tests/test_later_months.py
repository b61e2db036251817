"""Jobs that look beyond the study's own month, on the sf0.01 tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from admitrisk.functions.dates import study_windows
from admitrisk.operators.evaluation import ranking_auc
from admitrisk.plans import jobs
from admitrisk.plans.cohort import flagged_people
from admitrisk.plans.features import build_features
from admitrisk.operators.encoding import person_tokens
from admitrisk.sources.tables import StudyTables


def test_new_month_is_scored_by_the_saved_study_alone(spark, sf001, monkeypatch):
    rows = jobs.new_month_scores(spark, sf001).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    assert rows == sorted(rows, key=lambda r: (-r.score, r.mrn)) and all(0 <= r.score <= 1 for r in rows)
    monkeypatch.setattr(jobs, "save_study", None)  # a second run finds the saved study
    assert jobs.new_month_scores(spark, sf001).orderBy("rank").collect() == rows


def test_a_person_with_only_unknown_tokens_is_scored(spark, sf001):
    day = dt.date(2016, 5, 2)
    # made-up people and codes
    features = spark.createDataFrame([("1", day, "dx", "no such code", None), ("2", day, "dx", "nor this", None),
                                      ("2", day, "dx", "nor this", None)],
                                     "mrn string, feature_date date, feature_type string, feature_code string, feature_result string")
    one, two = jobs._saved_study(spark, sf001).score(features).orderBy("mrn").collect()
    assert (one.known_tokens, one.unknown_tokens, two.known_tokens, two.unknown_tokens) == (0, 1, 0, 1)
    assert one.score == two.score


def test_study_month_agrees_with_the_model_comparison(spark, sf001):
    rows = jobs.later_month_precision(spark, sf001).collect()
    assert len(rows) == 6
    for month in ("201605", "201606", "201607"):
        assert len({(r.people, r.hospitalized) for r in rows if r.index_month == month}) == 1
    study = {r.classifier: (r.k_used, r.detected, r.precision) for r in rows if r.index_month == "201605"}
    assert study == {r.classifier: (r.k_used, r.detected, r.precision)
                     for r in jobs.model_precision_at_k(spark, sf001).where(F.col("classifier").isin(*study)).collect()}


def test_monthly_tokens_equal_those_extracted_for_one_month(spark, sf001):
    got = {r.feature: (r.people, r.share) for r in jobs.monthly_token_shares(spark, sf001).where("index_month = '201603'").collect()}
    tables, windows = StudyTables(spark, sf001), study_windows(dt.date(2016, 3, 1))
    people = flagged_people(tables.risk_snapshot, windows).select("mrn").distinct()
    pairs = person_tokens(build_features(people, tables, windows)).toPandas()
    n = pairs["mrn"].nunique()
    assert got == {token: (count, count / n) for token, count in pairs["token"].value_counts().items()}


def test_each_month_keeps_one_described_cohort_table(spark, sf001):
    first, second = (sorted(jobs.cohort_month_tables(spark, sf001).collect()) for _ in range(2))
    assert first == second and [r.index_month for r in first] == [f"2016{m:02d}" for m in range(1, 8)]
    assert first[4].table_label == "Comorbs/preds from acg_201604; IP counts between 01MAY2016 and 30APR2017"
    assert first[4].people == jobs.cohort_build(spark, sf001).count()


def test_iterations_share_a_split_and_keep_their_scores(spark, sf001):
    rows = jobs.iterated_experiment(spark, sf001).collect()
    assert len({(r.iteration, r.classifier) for r in rows}) == len(rows) == 25
    assert len({(r.run_id, r.training_n, r.training_hosp, r.test_n, r.test_hosp) for r in rows}) == 1
    for name in ("perceptron", "gaussian_nb"):
        assert len({(r.true_neg, r.false_neg, r.true_pos, r.false_pos) for r in rows if r.classifier == name}) == 1
    folder, run = jobs._log_folder(spark, sf001), rows[0].run_id
    logged = spark.read.parquet(f"{folder}/ml_predictions").where(F.col("run_id") == run)
    assert logged.groupBy("iteration", "classifier", "mrn").count().where("count > 1").isEmpty()
    files = spark.read.option("header", True).csv(f"{folder}/scores_csv/run={run}")
    assert {r[0] for r in files.select("iteration").distinct().collect()} == {1, 2, 3, 4, 5}


def test_sources_are_compared_on_the_same_people(spark, sf001):
    rows = {r.source: r for r in jobs.data_source_comparison(spark, sf001).collect()}
    assert set(rows) == {"claims", "clinical", "combined"} and len({(r.test_n, r.k_used) for r in rows.values()}) == 1
    assert all(0 <= r.auc <= 1 for r in rows.values())


def test_forests_of_all_sources_are_fitted_at_the_same_time(spark, sf0001, monkeypatch):
    from threading import Barrier
    from admitrisk.models import classifiers
    fit, met = classifiers.fit_forest, Barrier(3, timeout=60)
    monkeypatch.setattr(classifiers, "fit_forest", lambda *given, **more: met.wait() >= 0 and fit(*given, **more))
    assert jobs.data_source_comparison(spark, sf0001).count() == 3


def test_curve_summary_covers_every_scorer(spark, sf001):
    examined = jobs.gains_describe(spark, sf001).where("column_name = 'num_examined'").first()
    assert examined["min"] == 1 and examined["count"] == 6 * examined["max"]
    assert examined["mean"] == examined["p50"] == pytest.approx((1 + examined["max"]) / 2)


def test_auc_counts_ties_half_and_needs_both_groups(spark):
    # made-up scores
    rows = [("a", 1, 0.9), ("a", 0, 0.9), ("a", 0, 0.1), ("a", 1, 0.5), ("b", 1, 0.3), ("b", 1, 0.2)]
    got = dict(ranking_auc(spark.createDataFrame(rows, "classifier string, hospitalized int, prediction double")).collect())
    assert got == {"a": (0.5 + 1 + 0 + 1) / 4, "b": None}
