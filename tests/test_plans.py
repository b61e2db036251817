"""Physical plans: filters and column choices reach the Parquet scans, small sides are broadcast."""

import contextlib
import io
import re

from admitrisk.functions.dates import study_windows
from admitrisk.operators.encoding import multi_hot, person_tokens, vocabulary
from admitrisk.plans import features, jobs
from admitrisk.plans.cohort import labelled_candidates
from admitrisk.sources.tables import StudyTables


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def scans(text: str) -> list[str]:
    """The blocks of the formatted plan that describe Parquet scans."""
    return [b for b in re.split(r"\n\(\d+\) ", text) if b.startswith("Scan parquet")]


def scan_of(text: str, table: str) -> str:
    found = [s for s in scans(text) if f"{table}.parquet" in s]
    assert found, f"no scan of {table}"
    return found[0]


def test_snapshot_month_reaches_the_registry_scan(spark, sf0001):
    text = plan_text(jobs.snapshot_month_read(spark, sf0001))
    scan = scan_of(text, "risk_snapshot")
    assert "EqualTo(snapshot_month,201604)" in scan
    read = re.search(r"ReadSchema: struct<(.*)>", scan).group(1)
    assert "snapshot_month" in read and read.count(":") == 7


def test_outcome_window_reaches_the_stay_scan(spark, sf0001):
    t = StudyTables(spark, sf0001)
    text = plan_text(labelled_candidates(t.risk_snapshot, t.admissions, study_windows(jobs.DEFAULT.index_date)))
    scan = scan_of(text, "admissions")
    assert "GreaterThanOrEqual(admitdt,2016-05-01T00:00)" in scan
    assert "LessThan(admitdt,2017-05-01T00:00)" in scan


def test_feature_window_and_columns_reach_the_feed_scans(spark, sf0001):
    text = plan_text(jobs.diagnosis_features(spark, sf0001))
    scan = scan_of(text, "diagnoses")
    assert "GreaterThanOrEqual(diagdate,2016-02-01)" in scan and "LessThanOrEqual(diagdate,2016-04-30)" in scan
    assert "ReadSchema: struct<mrn:string,diagdate:date,dx:string>" in scan
    vitals = scan_of(plan_text(jobs.bp_features(spark, sf0001)), "vitals")
    assert "ht:" not in vitals and "wt:" not in vitals


def test_crosswalk_and_vocabulary_lookups_are_broadcast(spark, sf0001):
    text = plan_text(jobs.drug_code_translate(spark, sf0001))
    assert "BroadcastHashJoin" in text and "drug_crosswalk.parquet" in text
    built, extracted = jobs._features(spark, sf0001)
    pairs = person_tokens(extracted, built.cohort)
    vocab = vocabulary(pairs)
    joined = plan_text(multi_hot(pairs, vocab, vocab_size=10))
    assert re.search(r"BroadcastHashJoin LeftOuter BuildRight", joined)


def test_many_members_are_dealt_to_more_tasks(spark, sf0001, monkeypatch):
    # A small share stands for a large study; a task must not read more because there are more people.
    members, tables, windows = jobs._cohort(spark, sf0001).cohort.select("mrn"), StudyTables(spark, sf0001), study_windows(jobs.DEFAULT.index_date)
    whole = person_tokens(features.build_features(members, tables, windows))
    monkeypatch.setattr(features, "PEOPLE_PER_TASK", 3)
    parts = -(-members.count() // 3)
    dealt = person_tokens(features.build_features(members, tables, windows))
    assert parts > 8 and "hashpartitioning(mrn" in plan_text(dealt) and f", {parts})" in plan_text(dealt)
    assert sorted(map(tuple, dealt.collect())) == sorted(map(tuple, whole.collect()))


def test_rolling_windows_reach_the_stay_scan_as_one_range(spark, sf0001):
    scan = scan_of(plan_text(jobs.rolling_cohorts(spark, sf0001)), "admissions")
    assert "GreaterThanOrEqual(admitdt,2016-01-01T00:00)" in scan
    assert "LessThan(admitdt,2017-06-01T00:00)" in scan


def test_gains_curves_shuffle_scores_once(spark, sf0001):
    # The rows are dealt out before they are stored; behind that only the totals of ranges travel.
    text = plan_text(jobs.baseline_gains(spark, sf0001))
    assert "Scan ExistingRDD" in text and "BroadcastHashJoin" in text
    assert not re.search(r"\) (Exchange|Sort|Window)\b", text)
