"""Cohort, sampling, feature, ranking and metric operators on rows built here, odd ones included."""

import datetime as dt
import math

from pyspark.sql import functions as F

from admitrisk.operators.cohort import exclusion_route, last_per_person
from admitrisk.operators.encoding import person_sequence, person_tokens, vocabulary, multi_hot
from admitrisk.operators.evaluation import (
    confusion_matrix, gains_curve, gains_head, precision_at_k, score_bins, score_describe, scores_unpivot,
    token_rates,
)
from admitrisk.operators.features import crosswalk_join
from admitrisk.operators.ranking import ordered_positions
from admitrisk.operators.sampling import stratified_split
from admitrisk.plans.cohort import build_cohort
from admitrisk.settings import StudyConfig

SNAP = ("snapshot_month string, chsid string, dialysis_service string, chronic_renal_failure_condition string, "
        "congestive_heart_failure_conditi string, diabetes_condition string, probability_ip_hosp double")
STAYS = "chsid string, drgkey bigint, admitdt timestamp_ntz, msdrg string, ms_drg_desc string"


def _ts(*a):
    return dt.datetime(*a)


def test_cohort_edge_cases(spark):
    snap = spark.createDataFrame([
        ("201604", "p1", "0", None, "NP", "NP", 0.1),       # missing renal code sets the flag
        ("201604", "p2", None, "NP ", "NP ", "NP ", 0.2),   # all codes 'NP' with blanks: not in cohort
        ("201604", "p3", "1", "NP", "NP", "NP", 0.3),       # only excluded stay: leaves the cohort
        ("201604", "p4", "0", "NP", "Y", "NP", 0.4),        # June kept stay and July excluded stay
        ("201604", "p5", "0", "np", "NP", "NP", 0.5),       # lower case 'np' sets the flag; no stay
        ("201604", "p6", "0", "NP", "NP", "Y", 0.6),        # stay with a NULL code: positive
        ("201604", "p7", "0", "NP", "NP", "Y", 0.7),        # two stays at the same instant
        ("201604", "p8", "0", "NP", "NP", "Y", 0.8),        # window edges
        ("201603", "p9", "0", "Y", "Y", "Y", 0.9),          # other month: ignored
    ], SNAP)
    stays = spark.createDataFrame([
        ("p3", 1, _ts(2016, 6, 1), "765", "birth"),
        ("p4", 2, _ts(2016, 6, 1), "291", "heart"),
        ("p4", 3, _ts(2016, 7, 1), "765", "birth"),
        ("p6", 4, _ts(2016, 8, 1), None, "x"),
        ("p7", 5, _ts(2016, 9, 1), "100", " "),
        ("p7", 6, _ts(2016, 9, 1), "100", None),
        ("p8", 7, _ts(2016, 4, 30, 23, 59, 59), "100", "a"),
        ("p8", 8, _ts(2017, 5, 1), "100", "b"),
    ], STAYS)
    built = build_cohort(snap, stays, StudyConfig())
    rows = {r.mrn: r for r in built.cohort.collect()}
    assert set(rows) == {"p1", "p4", "p5", "p6", "p7", "p8"}
    assert rows["p1"].combo == "E__" and rows["p5"].esrd == 1
    assert (rows["p4"].was_hospitalized, rows["p4"].drgkey, rows["p4"].ms_drg) == (1, 2, "291: heart")
    assert (rows["p5"].was_hospitalized, rows["p5"].drgkey) == (0, None)
    assert rows["p6"].was_hospitalized == 1 and rows["p6"].ms_drg == "x"
    assert rows["p7"].drgkey == 6 and rows["p7"].ms_drg == "100"
    assert rows["p8"].was_hospitalized == 0
    excluded = built.excluded.collect()
    assert sorted(r.drgkey for r in excluded) == [1, 3]


def test_window_edges_of_outcome(spark):
    snap = spark.createDataFrame([("201604", f"q{i}", "1", "Y", "Y", "Y", 0.5) for i in range(4)], SNAP)
    times = [_ts(2016, 4, 30, 23, 59, 59), _ts(2016, 5, 1), _ts(2017, 4, 30, 23, 59, 59), _ts(2017, 5, 1)]
    stays = spark.createDataFrame([(f"q{i}", i, t, "100", "d") for i, t in enumerate(times)], STAYS)
    rows = {r.mrn: r.was_hospitalized for r in build_cohort(snap, stays).cohort.collect()}
    assert rows == {"q0": 0, "q1": 1, "q2": 1, "q3": 0}


def test_exclusion_keeps_null_codes(spark):
    df = spark.createDataFrame([("765",), (None,), ("765 ",), ("100",)], "msdrg string")
    kept, excluded = exclusion_route(df, ["765"])
    assert kept.count() == 2 and excluded.count() == 2


def test_last_per_person_survives_a_hot_person(spark):
    rows = [("hot", i, _ts(2016, 6, 1) + dt.timedelta(minutes=i % 997)) for i in range(20000)]
    rows += [("cold", 1, None)]
    df = spark.createDataFrame(rows, "mrn string, drgkey bigint, admitdt timestamp").repartition(8)
    out = {r.mrn: r for r in last_per_person(df).collect()}
    assert out["hot"].drgkey == 19939 and out["cold"].admitdt is None


def test_stratified_split_exact_counts(spark):
    sizes = {"a": 1, "b": 4, "c": 5, "d": 6, "e": 10, "f": 100, "g": 7}
    rows = [(f"{s}{i:04d}", s) for s, n in sizes.items() for i in range(n)]
    df = spark.createDataFrame(rows, "mrn string, s string")
    got = {r.s: r.dev for r in stratified_split(df, ["s"], "0.8", 890).groupBy("s").agg(
        F.count_if("_selected").alias("dev")).collect()}
    assert got == {"a": 1, "b": 4, "c": 4, "d": 5, "e": 8, "f": 80, "g": 6}
    again = stratified_split(df.repartition(5), ["s"], "0.8", 890).where("_selected").select("mrn")
    first = stratified_split(df, ["s"], "0.8", 890).where("_selected").select("mrn")
    assert sorted(again.collect()) == sorted(first.collect())


def test_ordered_positions_match_a_plain_window(spark):
    df = spark.range(5000).select(
        (F.col("id") % 3).alias("g"), (F.col("id") * 7919 % 101).alias("v"), F.col("id").alias("k"),
        (F.col("id") % 2).alias("x"))
    got = ordered_positions(df, ["g"], [F.col("v").desc(), F.col("k").asc()], value_col="x", size_col="n",
                            num_ranges=13)
    from pyspark.sql import Window
    w = Window.partitionBy("g").orderBy(F.col("v").desc(), F.col("k").asc())
    want = df.select("g", "k", F.row_number().over(w).alias("position"),
                     F.sum("x").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("running"),
                     F.count(F.lit(1)).over(Window.partitionBy("g")).alias("n"))
    assert sorted(got.select("g", "k", "position", "running", "n").collect()) == sorted(want.collect())


def test_crosswalk_keeps_unmapped_and_repeats_double_maps(spark):
    fills = spark.createDataFrame([("p", "111"), ("p", "222"), ("p", "333"), ("p", None)], "mrn string, ndc string")
    xwalk = spark.createDataFrame([("111", None), ("222", "A"), ("222", "B")], "ndc string, rxn_rxcui string")
    got = sorted((r.ndc or "", r.code or "") for r in crosswalk_join(fills, xwalk, "ndc", "rxn_rxcui", "code").collect())
    assert got == [("", ""), ("111", "111"), ("222", "A"), ("222", "B"), ("333", "333")]


def test_sequence_vocabulary_and_vectors(spark):
    feats = spark.createDataFrame([
        ("p1", dt.date(2016, 3, 1), "rx", "2"), ("p1", dt.date(2016, 2, 1), "dx", "1"),
        ("p1", dt.date(2016, 4, 1), "rx", "2"), ("p2", dt.date(2016, 2, 1), "dx", "1"),
        ("p2", dt.date(2016, 2, 1), "dx", None),
    ], "mrn string, feature_date date, feature_type string, feature_code string")
    cohort = spark.createDataFrame([("p1",), ("p2",)], "mrn string")
    seq = {r.mrn: r.tokens for r in person_sequence(feats, cohort).collect()}
    assert seq == {"p1": ["dx:1", "rx:2", "rx:2"], "p2": ["dx:", "dx:1"]}
    pairs = person_tokens(feats, cohort)
    vocab = vocabulary(pairs)
    assert sorted((r.feature, r.idx) for r in vocab.collect()) == [("dx:", 0), ("dx:1", 1), ("rx:2", 2)]
    vec = {r.mrn: r.indices for r in multi_hot(pairs, vocab).collect()}
    assert vec == {"p1": [1, 2], "p2": [0, 1]}


def test_metrics_and_curves(spark):
    preds = spark.createDataFrame([(0, 0.0), (0, 1.0), (1, 0.0), (1, 1.0), (1, 1.0)],
                                  "hospitalized int, prediction double").withColumn("classifier", F.lit("m"))
    r = confusion_matrix(preds).first()
    assert (r.true_neg, r.false_pos, r.false_neg, r.true_pos, r.accuracy) == (1, 1, 1, 2, 0.6)
    scores = spark.createDataFrame([("A", 0.9, 1), ("B", 0.5, 0), ("C", 0.5, 1), ("D", 0.1, 0), ("E", None, 1)],
                                   "mrn string, prediction double, hospitalized int").withColumn(
        "classifier", F.lit("s"))
    curve = sorted((r.num_examined, r.num_detected, r.mrn) for r in gains_curve(scores).collect())
    assert curve == [(1, 1, "A"), (2, 1, "B"), (3, 2, "C"), (4, 2, "D"), (5, 3, "E")]
    head = sorted((r.num_examined, r.num_detected) for r in gains_head(scores, 2).collect())
    assert head == [(1, 1), (2, 1)]
    p = precision_at_k(scores, 2).first()
    assert (p.k_used, p.detected, p.precision) == (2, 1, 0.5)
    p10 = precision_at_k(scores, 10).first()
    assert (p10.k_used, p10.detected) == (5, 3)


def test_describe_interpolates_like_linear_quantiles(spark):
    values = [1.0, 2.0, 4.0, 8.0, None]
    df = spark.createDataFrame([(f"m{i}", v) for i, v in enumerate(values)], "mrn string, prediction double") \
        .withColumn("classifier", F.lit("s"))
    r = score_describe(df).first()
    assert (r["count"], r["min"], r["max"]) == (4, 1.0, 8.0)
    assert (r.p25, r.p50, r.p75) == (1.75, 3.0, 5.0)
    assert math.isclose(r.std, 3.0956959, rel_tol=1e-6)
    one = spark.createDataFrame([("x", 2.0, "s")], "mrn string, prediction double, classifier string")
    assert score_describe(one).first()["std"] is None


def test_unpivot_keeps_null_scores_and_trims_names(spark):
    wide = spark.createDataFrame([("p1", 1, "validation", None, 0.3, 1.0)],
                                 "mrn string, hospitalized int, portion string, `SVM  ` double, r double, cheating double")
    rows = sorted((r.classifier, r.prediction) for r in scores_unpivot(wide).collect())
    assert rows == [("SVM", None), ("r", 0.3)]


def test_training_set_options(spark):
    from admitrisk.plans.training import build_training_set

    def words(training):
        return [r.feature for r in training.vocab.orderBy("idx").collect()]
    feats = spark.createDataFrame([
        ("p1", dt.date(2016, 2, 1), "dx", "a"), ("p1", dt.date(2016, 2, 2), "dx", "b"),
        ("p1", dt.date(2016, 2, 3), "dx", "c"), ("p2", dt.date(2016, 2, 1), "dx", "a"),
        ("p3", dt.date(2016, 2, 1), "dx", "z"),
    ], "mrn string, feature_date date, feature_type string, feature_code string")
    cohort = spark.createDataFrame([
        ("p1", 1, "development", 0.1), ("p2", 0, "validation", 0.2), ("p3", 0, "development", None)],
        "mrn string, was_hospitalized int, portion string, probability_ip_hosp double")
    grams = build_training_set(feats, cohort, ngrams=3)
    assert words(grams) == ["dx:a", "dx:a_dx:b", "dx:a_dx:b_dx:c", "dx:b", "dx:c", "dx:z"]
    frequent = build_training_set(feats, cohort, min_people=2)
    assert words(frequent) == ["dx:a"]
    rows = {r.mrn: r.indices for r in frequent.data.collect()}
    assert rows == {"p1": [0], "p2": [0], "p3": []}
    dev_only = build_training_set(feats, cohort, vocabulary_from="development")
    assert "dx:z" in words(dev_only) and dev_only.size == 4


def _brute_bins(rows, bins):
    """NTILE over (score descending, NULL last, person) written out by hand."""
    ranked = sorted(rows, key=lambda r: (r[2] is None, -(r[2] or 0.0), r[0]))
    n, out = len(ranked), {}
    q, rem = divmod(n, bins)
    sizes = [q + 1 if i < rem else q for i in range(bins)]
    pos = 0
    for b, size in enumerate(sizes, start=1):
        part = ranked[pos:pos + size]
        pos += size
        if part:
            scores = [r[2] for r in part if r[2] is not None]
            out[b] = (len(part), sum(r[1] for r in part), scores)
    return out


def test_score_bins_match_a_hand_written_ntile(spark):
    # Ties, NULL scores, a scorer with fewer people than bins and one with no positives.
    rows = [(f"p{i:02d}", i % 3 == 0, None if i % 7 == 0 else round((i * 37 % 11) / 10, 1)) for i in range(23)]
    few = [("q1", 1, 0.9), ("q2", 0, None), ("q3", 1, 0.2)]
    none_pos = [(f"r{i}", 0, i / 10) for i in range(12)]
    data = ([("a", m, int(h), s) for m, h, s in rows] + [("b", m, h, s) for m, h, s in few]
            + [("c", m, h, s) for m, h, s in none_pos])
    df = spark.createDataFrame(data, "classifier string, mrn string, hospitalized int, prediction double")
    got = {(r.classifier, r.decile): r for r in score_bins(df, bins=10).collect()}
    for name, part in (("a", [(m, int(h), s) for m, h, s in rows]), ("b", few), ("c", none_pos)):
        want = _brute_bins(part, 10)
        total_rate = sum(r[1] for r in part) / len(part)
        assert {d for c, d in got if c == name} == set(want)
        for b, (people, hosp, scores) in want.items():
            r = got[(name, b)]
            assert (r.people, r.hospitalized) == (people, hosp)
            assert math.isclose(r.rate, hosp / people)
            assert r.lift is None if total_rate == 0 else math.isclose(r.lift, (hosp / people) / total_rate)
            assert r.min_score == (min(scores) if scores else None)
            assert r.max_score == (max(scores) if scores else None)


def test_token_rates_count_each_person_once_and_include_people_without_tokens(spark):
    people = spark.createDataFrame([
        (1, ["dx:A", "dx:A", "rx:1"]),      # a token listed twice counts once
        (0, ["dx:A"]),
        (0, []),                           # no tokens: part of the overall rate only
        (1, ["rx:1", "px:"]),
    ], "hospitalized int, tokens array<string>")
    got = {r.feature: r for r in token_rates(people).collect()}
    assert set(got) == {"dx:A", "rx:1", "px:"}
    assert (got["dx:A"].people, got["dx:A"].hospitalized, got["dx:A"].rate) == (2, 1, 0.5)
    assert math.isclose(got["dx:A"].lift, 0.5 / 0.5) and math.isclose(got["rx:1"].lift, 1.0 / 0.5)
    none = spark.createDataFrame([(0, ["dx:A"]), (0, ["dx:B"])], "hospitalized int, tokens array<string>")
    assert all(r.lift is None and r.rate == 0.0 for r in token_rates(none).collect())


def test_null_groups_and_unscored_scorers_keep_their_rows(spark):
    rows = spark.createDataFrame([("a", None, 0.5), ("b", None, 0.1), ("c", "g", 0.2)], "mrn string, stratum string, prediction double")
    placed = ordered_positions(rows, ["stratum"], [F.col("prediction").asc()], position_col="place").collect()
    assert {(r["mrn"], r["place"]) for r in placed} == {("b", 1), ("a", 2), ("c", 1)}
    scores = spark.createDataFrame([("a", "x", None), ("a", "y", 0.3)], "mrn string, classifier string, prediction double")
    described = {r["classifier"]: r for r in score_describe(scores).collect()}
    assert described["x"]["count"] == 0 and described["x"]["mean"] is None and described["y"]["count"] == 1


def test_order_statistics_equal_a_sort(spark):
    import random
    from admitrisk.operators.evaluation import order_statistics
    draw = random.Random(1)
    groups = {"ties": [draw.choice([0.1, 0.2, 0.2, 0.9]) for _ in range(500)], "one": [3.5], "same": [2.0] * 50,
              "spread": [draw.choice([-1, 1]) * 10.0 ** draw.randint(-300, 300) for _ in range(300)],
              "close": [1.0, 1.0 + 2 ** -52, 5e-324, 0.0, 1e308, -1e308], "even": [draw.random() for _ in range(2000)]}
    rows = [(g, v) for g, values in groups.items() for v in [*values, None]]
    ranks = {g: sorted({0, len(v) // 4, len(v) // 2, len(v) - 1}) for g, v in groups.items()}
    got = order_statistics(spark.createDataFrame(rows, "g string, v double"), "g", "v", ranks | {"absent": [0]})
    assert got == {(g, r): sorted(groups[g])[r] for g in groups for r in ranks[g]}


def test_positions_of_few_ranges_and_missing_values(spark):
    rows = spark.createDataFrame([("a", 1, None), ("a", 2, 0.5), ("b", 1, 0.25), (None, 9, 1.0)], "g string, k int, x double")
    got = ordered_positions(rows, ["g"], [F.col("k").asc()], value_col="x", size_col="n", num_ranges=2).collect()
    assert {(r["g"], r["k"], r["position"], r["running"], r["n"]) for r in got} == {
        ("a", 1, 1, 0.0, 2), ("a", 2, 2, 0.5, 2), ("b", 1, 1, 0.25, 1), (None, 9, 1, 1.0, 1)}
    assert ordered_positions(rows.limit(0), ["g"], [F.col("k").asc()], value_col="x").count() == 0


def test_events_are_joined_to_people_without_sorting_them(spark):
    import datetime as dt
    from admitrisk.operators.features import cohort_event_join
    day = dt.date(2016, 4, 1)
    people = spark.createDataFrame([("1",), ("2",)], "mrn string")
    events = spark.createDataFrame([("1", day), ("1", day), ("3", day), ("2", dt.date(2015, 4, 1))], "mrn string, day date")
    joined = cohort_event_join(people, events, "day", day, day)
    assert [tuple(r) for r in joined.collect()] == [("1", day)] * 2
    assert "Sort" not in joined._jdf.queryExecution().executedPlan().toString()
