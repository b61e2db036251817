"""Questions about the forest, on the sf0.01 tables."""

import pytest
from pyspark.sql import functions as F

from admitrisk.plans import forest_studies, jobs


def test_longer_periods_hold_more_tokens_for_the_same_people(spark, sf001):
    rows = forest_studies.lookback_comparison(spark, sf001).orderBy("months").collect()
    assert [r.months for r in rows] == [1, 3, 6] and len({r.test_n for r in rows}) == 1
    assert rows[0].n_tokens <= rows[1].n_tokens <= rows[2].n_tokens
    assert rows[1].n_tokens == jobs.vocabulary_build(spark, sf001).count()
    study = jobs.model_precision_at_k(spark, sf001).where("classifier = 'random_forest'").first()
    assert (rows[1].k_used, rows[1].detected) == (study.k_used, study.detected)


def test_condition_groups_add_up_to_everyone(spark, sf001):
    rows = forest_studies.subgroup_performance(spark, sf001).collect()
    people = jobs.person_labels(spark, sf001).where("portion = 'validation'").count()
    for scorer in ("random_forest", "baseline_risk"):
        combos = [r for r in rows if (r.classifier, r.grouping) == (scorer, "combo")]
        assert sum(r.people for r in combos) == people and sum(r.listed for r in combos) == min(100, people)
    same = {}
    for r in rows:
        assert r.detected <= min(r.listed, r.hospitalized) and (r.auc is None) == (r.hospitalized in (0, r.people))
        assert same.setdefault((r.grouping, r.group_value), (r.people, r.hospitalized)) == (r.people, r.hospitalized)


def test_reasons_equal_a_score_without_the_code(spark, sf001):
    rows = forest_studies.score_reasons(spark, sf001).collect()
    scores = {r.mrn: r.score for r in jobs.new_month_scores(spark, sf001).collect()}
    by_person = {}
    for r in sorted(rows, key=lambda r: (r.mrn, r.reason_rank)):
        assert r.score == scores[r.mrn] and 0 <= r.score_without < r.score
        by_person.setdefault(r.mrn, []).append(r)
    for reasons in by_person.values():
        assert [r.reason_rank for r in reasons] == list(range(1, len(reasons) + 1)) and len(reasons) <= 5
        assert reasons == sorted(reasons, key=lambda r: (-r.score_drop, r.feature))
    # One person's records without the first reason, scored anew.
    from admitrisk.operators.encoding import person_tokens
    from admitrisk.functions.dates import study_windows
    import datetime as dt
    first = max(rows, key=lambda r: r.score_drop)
    tables, windows = jobs._tables(spark, sf001), study_windows(dt.date(2016, 6, 1))
    features = forest_studies.build_features(spark.createDataFrame([(first.mrn,)], "mrn string"), tables, windows)
    rest = features.where(F.concat_ws(":", "feature_type", F.coalesce("feature_code", F.lit(""))) != first.feature)
    assert person_tokens(rest).count() == person_tokens(features).count() - 1
    assert jobs._saved_study(spark, sf001).score(rest).first().score == pytest.approx(first.score_without)


def test_one_number_of_leaves_is_chosen_and_tested(spark, sf0001):
    first = forest_studies.forest_tuning(spark, sf0001, leaves=(4, 16), folds=3).collect()
    assert sum(r.chosen for r in first) == 1 and all((r.test_auc is None) or r.chosen for r in first)
    assert max(first, key=lambda r: (r.cv_auc or 0, -r.max_leaves)).chosen == 1
    assert forest_studies.forest_tuning(spark, sf0001, leaves=(4, 16), folds=3).collect() == first


def test_tuning_fits_one_forest_for_each_fold(spark, sf0001, monkeypatch):
    fit, depths = forest_studies.fit_forest, []
    monkeypatch.setattr(forest_studies, "fit_forest", lambda *rows, **k: depths.append(k["max_depth"]) or fit(*rows, **k))
    rows = forest_studies.forest_tuning(spark, sf0001, leaves=(4, 8, 16), folds=3).collect()
    assert len(rows) == 3 and depths[:-1] == [4, 4, 4]


def test_refreshed_forest_leaves_the_saved_one_alone(spark, sf001):
    before = jobs.new_month_scores(spark, sf001).orderBy("mrn").collect()
    rows = {r.model: r for r in forest_studies.model_refresh(spark, sf001).collect()}
    assert jobs.new_month_scores(spark, sf001).orderBy("mrn").collect() == before
    old, new = rows["saved"], rows["refitted"]
    assert (old.people, old.hospitalized, old.k_used) == (new.people, new.hospitalized, new.k_used) and old.people > 0
    assert old.chosen + new.chosen == 1 and bool(new.chosen) == (new.auc > old.auc)


def test_labelled_features_agree_with_labels_and_sequences(spark, sf001):
    rows = jobs.labelled_features(spark, sf001).collect()
    labels = {r.mrn: (r.portion, r.hospitalized, r.baseline_risk) for r in jobs.person_labels(spark, sf001).collect()}
    tokens = {}
    for r in rows:
        assert labels[r.mrn] == (r.portion, r.hospitalized, r.baseline_risk)
        tokens.setdefault(r.mrn, []).append(r.feature)
    assert tokens == {r.mrn: r.tokens for r in jobs.person_token_sequences(spark, sf001).collect()}
    assert list(tokens) == sorted(tokens)
