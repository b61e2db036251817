"""Study jobs over a folder of input tables: each takes (spark, data_dir) and returns a DataFrame.

These are the entry points a scheduler runs.  Each reads the nine inputs under
``data_dir`` with the default study design (index date 2016-05-01, three months
of features, twelve months of outcomes) and keeps its intermediate tables under
the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admitrisk.functions.dates import study_windows
from admitrisk.functions.tokens import token_ngrams
from admitrisk.operators.cohort import (
    excluded_code,
    exclusion_route,
    last_per_person,
    outcome_join_excluding,
    outcome_label,
    rows_per_person,
)
from admitrisk.operators.encoding import person_labels as labels_of
from admitrisk.operators.encoding import (
    development_rows,
    feature_label_join,
    person_sequence,
    renumbered,
    type_ranges,
    validation_rows,
)
from admitrisk.operators.evaluation import (
    baseline_merge,
    gains_compare,
    sort_rows,
    gains_curve,
    gains_head as gains_head_points,
    precision_at_k as top_k_precision,
    preview,
    random_scores,
    ranking_auc,
    score_describe as describe_scores,
    score_minmax as minmax_scores,
    score_standardize as standardize_scores,
    score_bins,
    scores_unpivot as unpivot_scores,
    split_stats as split_counts,
    threshold_predictions,
    token_rates,
    confusion_matrix,
)
from admitrisk.operators.features import FEATURE_COLUMNS
from admitrisk.operators.features import drug_code_translate as translate_drug_codes
from admitrisk.operators.ranking import ordered_positions
from admitrisk.operators.sampling import stratified_holdout as holdout_split
from admitrisk.plans.cohort import (
    EXCLUDED_COLUMNS,
    Cohort,
    build_cohort,
    cohort_description,
    description_of,
    flagged_people,
    labelled_candidates,
    rolling_cohort_counts,
    split_candidates,
    with_description,
)
from admitrisk.plans.features import build_features, feature_extracts, restartable_members, write_features
from admitrisk.plans.months import monthly_tokens, token_shares
from admitrisk.plans.saved_study import SavedStudy, load_study, save_study
from admitrisk.plans.training import TRAINING_COLUMNS, TrainingSet, build_training_set
from admitrisk.settings import StudyConfig
from admitrisk.sources.tables import StudyTables, snapshot_scan
from admitrisk.sources.versions import publish, table_replace
from admitrisk.workspace import code_fingerprint, input_fingerprint, keyed_folder, materialize, run_folder

DEFAULT = StudyConfig()


# ----------------------------------------------------------------- shared stages

def _tables(spark: SparkSession, data_dir: str) -> StudyTables:
    return StudyTables(spark, data_dir)


def _cohort(spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT) -> Cohort:
    t = _tables(spark, data_dir)
    built = build_cohort(t.risk_snapshot, t.admissions, config)
    built.cohort = materialize(built.cohort)
    return built


def _features(spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT) -> tuple[Cohort, DataFrame]:
    """The cohort and its features as one plan, of which nothing is written."""
    built = _cohort(spark, data_dir, config)
    return built, build_features(built.cohort.select("mrn"), _tables(spark, data_dir), built.windows)


def _training(spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT) -> tuple[Cohort, TrainingSet]:
    built, features = _features(spark, data_dir, config)
    return built, build_training_set(features, built.cohort)


def _people(spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT) -> DataFrame:
    """Label, portion and baseline score of cohort members with features; writes no features and fits no encoder."""
    built, features = _features(spark, data_dir, config)
    return materialize(labels_of(built.cohort, features.select("mrn").distinct()))


def _validation_wide(people: DataFrame) -> DataFrame:
    """Validation people with the model-free scores: the vendor baseline and the label itself."""
    return validation_rows(people).select(
        "mrn", "hospitalized", "portion", "baseline_risk", F.col("hospitalized").cast("double").alias("perfect"))


def _baseline_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return unpivot_scores(_validation_wide(_people(spark, data_dir)))


# ------------------------------------------------------------------ cohort jobs

def snapshot_month_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry rows of the month before the index date, six study columns, values as stored."""
    w = study_windows(DEFAULT.index_date)
    return snapshot_scan(_tables(spark, data_dir).risk_snapshot, w.snapshot_month)


def condition_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged registry rows of the snapshot month with their condition flags and combination code."""
    w = study_windows(DEFAULT.index_date)
    return flagged_people(_tables(spark, data_dir).risk_snapshot, w).select(
        "mrn", "esrd", "diabetes", "chf", "combo", "probability_ip_hosp")


def outcome_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged registry rows with each of the person's outcome-window stays, labelled."""
    t = _tables(spark, data_dir)
    return labelled_candidates(t.risk_snapshot, t.admissions, study_windows(DEFAULT.index_date)).select(
        "mrn", "combo", "was_hospitalized", "drgkey", "admitdt", "msdrg", "ms_drg")


def outcome_stays_excluding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variant outcome: excluded stays never match, so people with only such stays stay negative."""
    t = _tables(spark, data_dir)
    w = study_windows(DEFAULT.index_date)
    joined = outcome_label(outcome_join_excluding(flagged_people(t.risk_snapshot, w), t.admissions,
                                                  w.outcome_start_ts, w.outcome_end_exclusive,
                                                  DEFAULT.excluded_codes))
    return last_per_person(joined.select("mrn", "admitdt", "drgkey", "was_hospitalized", "msdrg")).select(
        "mrn", "was_hospitalized", "drgkey", "admitdt", "msdrg")


def last_stay_per_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each flagged person's latest kept stay (or none) after excluded stays are routed away."""
    t = _tables(spark, data_dir)
    joined = labelled_candidates(t.risk_snapshot, t.admissions, study_windows(DEFAULT.index_date))
    kept = joined.where(~excluded_code("msdrg", DEFAULT.excluded_codes))
    return last_per_person(kept.select("mrn", "admitdt", "drgkey", "was_hospitalized", "msdrg")).select(
        "mrn", "was_hospitalized", "drgkey", "admitdt", "msdrg")


def excluded_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates' outcome-window stays with a pregnancy or accident code (the side table)."""
    t = _tables(spark, data_dir)
    candidates = labelled_candidates(t.risk_snapshot, t.admissions, study_windows(DEFAULT.index_date))
    return exclusion_route(candidates, DEFAULT.excluded_codes)[1].select(*EXCLUDED_COLUMNS)


def cohort_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled, split cohort; the cohort and the excluded stays are written as tables.

    Both tables live in a folder fixed by the input folder and the index date. A new build replaces
    the earlier one, which whoever has read it can go on reading.
    """
    t, windows = _tables(spark, data_dir), study_windows(DEFAULT.index_date, DEFAULT.lookback_months, DEFAULT.horizon_months)
    built = split_candidates(materialize(labelled_candidates(t.risk_snapshot, t.admissions, windows)), windows, DEFAULT)
    folder = keyed_folder(spark, "cohort_tables", data_dir, DEFAULT.index_date.isoformat())
    table_replace(built.excluded, f"{folder}/excluded_stays")
    return table_replace(built.cohort, f"{folder}/cohort")


def cohort_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort rows in label, diabetes, esrd, chf and person order with their position."""
    cohort = _cohort(spark, data_dir).cohort.select("mrn", "was_hospitalized", "diabetes", "esrd", "chf")
    return sort_rows(cohort, ["was_hospitalized", "diabetes", "esrd", "chf", "mrn"]).select(
        "position", "mrn", "was_hospitalized", "diabetes", "esrd", "chf")


def cohort_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per flagged person with how many registry rows the person had that month."""
    w = study_windows(DEFAULT.index_date)
    return rows_per_person(flagged_people(_tables(spark, data_dir).risk_snapshot, w))


def stratified_split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """People, development and validation counts per sampling stratum."""
    cohort = _cohort(spark, data_dir).cohort
    return cohort.groupBy(*DEFAULT.strata).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("portion") == "development").alias("development"),
        F.count_if(~F.col("portion").eqNullSafe("development")).alias("validation"))


def cohort_condition_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort size and split counts per condition combination and label."""
    cohort = _cohort(spark, data_dir).cohort
    return cohort.groupBy("combo", "was_hospitalized").agg(
        F.count(F.lit(1)).alias("people"),
        F.count_if(F.col("portion") == "development").alias("development"),
        F.count_if(~F.col("portion").eqNullSafe("development")).alias("validation"))


def top100_baseline_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share hospitalised among the 100 cohort members with the highest baseline risk."""
    cohort = _cohort(spark, data_dir).cohort.select(
        "mrn", F.lit("baseline_risk").alias("classifier"),
        F.col("probability_ip_hosp").alias("prediction"), F.col("was_hospitalized").alias("hospitalized"))
    return top_k_precision(cohort, DEFAULT.top_k).select("k_used", "detected", "precision")


def rolling_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort, hospitalisation and excluded-stay counts per index month 2016-01 to 2016-06 and combination."""
    t = _tables(spark, data_dir)
    months = [dt.date(2016, m, 1) for m in range(1, 7)]
    return rolling_cohort_counts(t.risk_snapshot, t.admissions, months, DEFAULT)


def column_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptions stored with the published cohort's columns, read back from the table."""
    folder = run_folder(spark, "labels")
    _cohort(spark, data_dir).cohort.write.mode("overwrite").parquet(f"{folder}/cohort")
    stored = spark.read.parquet(f"{folder}/cohort")
    rows = [(f.name, f.metadata["comment"]) for f in stored.schema.fields if "comment" in f.metadata]
    return spark.createDataFrame(rows, "column_name string, label string")


def cohort_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the published cohort table (key cut to 10 characters) and read it back."""
    from admitrisk.settings import PERSON_KEY_WIDTH
    cohort = _cohort(spark, data_dir).cohort.withColumn("mrn", F.substring("mrn", 1, PERSON_KEY_WIDTH))
    target = f"{keyed_folder(spark, 'publish', data_dir, DEFAULT.index_date.isoformat())}/cohort"
    published = table_replace(cohort, target)
    expected, got = cohort.count(), published.count()
    if expected != got:
        raise RuntimeError(f"published cohort has {got} rows, expected {expected}")
    return published.select("mrn", "was_hospitalized", "portion")


# ----------------------------------------------------------------- feature jobs

def _one_extract(spark: SparkSession, data_dir: str, ftype: str) -> DataFrame:
    built = _cohort(spark, data_dir)
    members = built.cohort.select("mrn")
    return feature_extracts(members, _tables(spark, data_dir), built.windows)[ftype]


def demographic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age band and gender of each cohort member, dated at birth."""
    return _one_extract(spark, data_dir, "agegender")


def pharmacy_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fills of cohort members in the feature window, coded by drug concept where mapped."""
    return _one_extract(spark, data_dir, "rx")


def lab_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lab results of cohort members in the feature window."""
    return _one_extract(spark, data_dir, "lab")


def diagnosis_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnoses of cohort members in the feature window."""
    return _one_extract(spark, data_dir, "dx")


def procedure_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Procedures of cohort members in the feature window with the first modifier."""
    return _one_extract(spark, data_dir, "px")


def bmi_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Body-mass-index class and value per vitals row with height and weight."""
    return _one_extract(spark, data_dir, "bmi")


def bp_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blood-pressure class and reading per vitals row with both pressures."""
    return _one_extract(spark, data_dir, "bp")


def drug_code_translate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fill's package code translated to a drug concept where the crosswalk maps it."""
    t = _tables(spark, data_dir)
    return translate_drug_codes(t.pharmacy, t.drug_crosswalk)


def feature_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """All seven extracts of cohort members in one feature table by type, which replaces the one of an earlier run."""
    built = _cohort(spark, data_dir)
    path = f"{keyed_folder(spark, 'features', data_dir, DEFAULT.index_date.isoformat())}/features"
    features = build_features(built.cohort.select("mrn"), _tables(spark, data_dir), built.windows)
    return table_replace(features, path, ["feature_type"]).select(*FEATURE_COLUMNS)


def feature_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the extracts type by type to a feature table kept across runs for the same inputs.

    The table's folder is fixed by the input folder and its files, the index date
    and the library code, so a second run (or a restart after a stop) skips the
    types already written and never reuses output of other inputs or code.
    """
    built = _cohort(spark, data_dir)
    run_key = DEFAULT.index_date.isoformat()
    folder = keyed_folder(spark, "feature_table", data_dir, run_key, code_fingerprint(), input_fingerprint(spark, data_dir))
    members = restartable_members(built.cohort, folder, run_key)
    extracts = feature_extracts(members, _tables(spark, data_dir), built.windows)
    return write_features(extracts, f"{folder}/features", run_key=run_key)


# ---------------------------------------------------------------- encoding jobs

def person_token_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person's tokens in date, type and code order, repeats kept."""
    built, features = _features(spark, data_dir)
    return person_sequence(features, built.cohort)


def labelled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feature row with its person's label, portion and baseline score, in order of person, date, type and code."""
    built, features = _features(spark, data_dir)
    order = [F.asc_nulls_first(c) for c in ("mrn", "feature_date", "feature_type", "feature_code")]
    return feature_label_join(features, built.cohort).orderBy(*order).select(
        "portion", "mrn", "baseline_risk", "hospitalized", "feature")


def person_token_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person's tokens extended with the joined 2- and 3-grams."""
    return person_token_sequences(spark, data_dir).select("mrn", token_ngrams("tokens", 3).alias("grams"))


def vocabulary_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sorted, numbered token vocabulary over all cohort members with features."""
    return _training(spark, data_dir)[1].vocab


def person_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label, portion and baseline score of each cohort member with features."""
    return _people(spark, data_dir)


def training_set_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """One labelled binary token vector per person; the encoder is saved for later scoring."""
    _, training = _training(spark, data_dir)
    publish(spark, keyed_folder(spark, "encoder", data_dir, DEFAULT.index_date.isoformat()), training.save_encoder)
    return training.data.select(*TRAINING_COLUMNS)


def split_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """People and hospitalised people per portion of the training set."""
    return split_counts(_people(spark, data_dir))


def stratified_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train/test re-split of the training set, 33% test, stratified on the label."""
    data = _people(spark, data_dir).select("mrn", "hospitalized")
    return holdout_split(data, "hospitalized", DEFAULT.holdout_test_rate, DEFAULT.holdout_seed).select(
        "mrn", "hospitalized", "split")


# -------------------------------------------------------------- evaluation jobs

def baseline_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion cells and accuracy of the baseline and perfect scorers at threshold 0.5."""
    preds = threshold_predictions(_baseline_long(spark, data_dir))
    return confusion_matrix(preds).select(
        "classifier", "test_n", "true_neg", "false_neg", "true_pos", "false_pos", "accuracy")


def precision_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share hospitalised among each model-free scorer's top 100 validation people."""
    return top_k_precision(_baseline_long(spark, data_dir), DEFAULT.top_k)


def baseline_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gains curves of the model-free scorers over validation people."""
    return gains_curve(_baseline_long(spark, data_dir))


def gains_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 300 points of each model-free gains curve."""
    return gains_head_points(_baseline_long(spark, data_dir), DEFAULT.gains_head_k)


def gains_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 20 rows of the stacked model-free gains curves, by scorer then rank."""
    curves = gains_head_points(_baseline_long(spark, data_dir), 20)
    out = preview(curves, [F.col("classifier").asc(), F.col("num_examined").asc()], 20)
    return out.select(F.col("position").cast("int"), "classifier", "num_examined", "num_detected")


def scores_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The validation score table with one row per person and scorer."""
    return _baseline_long(spark, data_dir)


def score_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-scorer z-scores over validation people."""
    return standardize_scores(_baseline_long(spark, data_dir))


def score_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-scorer rescaling to [0, 1] over validation people."""
    return minmax_scores(_baseline_long(spark, data_dir))


def score_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of each score over validation people."""
    return describe_scores(_baseline_long(spark, data_dir))


def risk_decile_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hospitalisation rate and lift per tenth of validation people ranked by each model-free score.

    Case management works down a ranked list; the top tenth's lift says how many
    times more admissions it holds than a list drawn at random.
    """
    return score_bins(_baseline_long(spark, data_dir), bins=10)


def token_admission_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admission rate and lift of the development people holding each vocabulary token.

    A screening view of single features next to the forest's importances;
    validation people are left out so the view never looks at held-out labels.
    """
    _, training = _training(spark, data_dir)
    rates = token_rates(development_rows(training.data).select("hospitalized", "indices"), token_col="indices")
    return rates.withColumnRenamed("feature", "idx").join(training.vocab, "idx").select(
        "feature", "people", "hospitalized", "rate", "lift")


def random_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded random score per validation person (iteration 1)."""
    people = _people(spark, data_dir)
    return random_scores(validation_rows(people), seed=DEFAULT.split_seed, iteration=1)


# ------------------------------------------------------------------- model jobs

def _log_folder(spark: SparkSession, data_dir: str) -> str:
    """Run logs live in one folder per input folder, so run ids keep rising across runs."""
    return keyed_folder(spark, "experiment_logs", data_dir)


def _scores(spark: SparkSession, data_dir: str, names) -> tuple[TrainingSet, dict[str, DataFrame]]:
    from admitrisk.plans.experiment import validation_scores
    _, training = _training(spark, data_dir)
    return training, validation_scores(training, names, DEFAULT)


def experiment_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the five classifiers on development people, score validation people and log the run."""
    from admitrisk.plans.experiment import run_experiment
    _, training = _training(spark, data_dir)
    return run_experiment(training, _log_folder(spark, data_dir), DEFAULT).results


def random_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random-forest probabilities of hospitalisation for validation people."""
    return _scores(spark, data_dir, ["random_forest"])[1]["random_forest"]


def gaussian_nb_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian naive Bayes probabilities for validation people."""
    return _scores(spark, data_dir, ["gaussian_nb"])[1]["gaussian_nb"]


def linear_svm_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear SVM labels for validation people."""
    return _scores(spark, data_dir, ["linear_svm"])[1]["linear_svm"]


def perceptron_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perceptron labels for validation people."""
    return _scores(spark, data_dir, ["perceptron"])[1]["perceptron"]


def rbf_svm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrated radial-kernel SVM probabilities for validation people."""
    return _scores(spark, data_dir, ["rbf_svm"])[1]["rbf_svm"]


def lda_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-class linear discriminant probabilities for validation people."""
    return _scores(spark, data_dir, ["lda"])[1]["lda"]


def model_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gains curves of the scoring models, the random score, the baseline score and the label."""
    models = ["random_forest", "gaussian_nb", "rbf_svm"]
    training, scores = _scores(spark, data_dir, models)
    wide = _wide_scores(training, scores)
    return gains_compare(wide, [*models, "random", "baseline_risk", "perfect"])


def _wide_scores(training: TrainingSet, scores: dict[str, DataFrame]) -> DataFrame:
    """Validation people with each model's score, the random score, the baseline score and the label."""
    model_scores = None
    for name, s in scores.items():
        part = s.select("mrn", F.col("score").alias(name))
        model_scores = part if model_scores is None else model_scores.join(part, "mrn", "inner")
    people = validation_rows(training.data)
    model_scores = model_scores.join(random_scores(people, seed=DEFAULT.split_seed, iteration=1), "mrn", "inner")
    return baseline_merge(model_scores, _validation_wide(training.data))


def _forest(spark: SparkSession, data_dir: str):
    from admitrisk.models.classifiers import fit_forest
    _, training = _training(spark, data_dir)
    return training, fit_forest(development_rows(training.data), seed=1, size=training.size, trees=DEFAULT.forest_trees, max_depth=DEFAULT.forest_max_depth)


def importance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vocabulary token with its forest importance and rank; also written as a CSV file."""
    from admitrisk.plans.experiment import forest_importances
    from admitrisk.sources.files import csv_sink
    training, forest = _forest(spark, data_dir)
    imp = forest_importances(forest, training.vocab)
    ranked = ordered_positions(imp, [], [F.col("importance").desc(), F.col("feature").asc()], position_col="rank")
    ranked = materialize(ranked.select("feature", "importance", F.col("rank").cast("int")))
    folder = keyed_folder(spark, "importances", data_dir, DEFAULT.index_date.isoformat())
    publish(spark, f"{folder}/feature_importances_csv", lambda path: csv_sink(ranked, path))
    return ranked


def top_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five tokens most important to the forest."""
    from admitrisk.plans.experiment import forest_importances
    training, forest = _forest(spark, data_dir)
    imp = forest_importances(forest, training.vocab)
    top = imp.orderBy(F.col("importance").desc(), F.col("feature").asc()).limit(5)
    return preview(top, [F.col("importance").desc(), F.col("feature").asc()], 5).select(
        F.col("position").cast("int").alias("rank"), "feature", "importance")


def label_leak_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each person's features by their label; a forest must then score every validation person right."""
    from admitrisk.models.classifiers import fit_forest
    encoded = _people(spark, data_dir).withColumn("indices", F.array("hospitalized"))
    model = fit_forest(development_rows(encoded), seed=1, size=2, trees=DEFAULT.forest_trees, max_depth=DEFAULT.forest_max_depth)
    scored = model.transform(validation_rows(encoded))
    return scored.agg(
        F.count(F.lit(1)).alias("test_n"),
        F.count_if(F.col("prediction") == F.col("hospitalized")).alias("correct")).withColumn(
        "accuracy", F.col("correct") / F.col("test_n"))


def _study_folder(spark: SparkSession, data_dir: str) -> str:
    """Where the study of these inputs and this code keeps its encoder and forest."""
    return keyed_folder(spark, "saved_study", data_dir, DEFAULT.index_date.isoformat(), code_fingerprint(),
                        input_fingerprint(spark, data_dir))


def _saved_study(spark: SparkSession, data_dir: str) -> SavedStudy:
    """The saved encoder and forest; the study runs first where none are saved yet."""
    folder = _study_folder(spark, data_dir)
    study = load_study(spark, folder)
    if study is None:
        save_study(_training(spark, data_dir)[1], folder, DEFAULT)
        study = load_study(spark, folder)
    return study


def model_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the encoder and forest, reload them, and score validation people both ways."""
    _, training = _training(spark, data_dir)
    folder = _study_folder(spark, data_dir)
    fitted = save_study(training, folder, DEFAULT)
    val = validation_rows(training.data)
    before = fitted.transform(val).select("mrn", F.col("score").alias("score_before"))
    after = load_study(spark, folder).model.transform(val).select("mrn", F.col("score").alias("score_after"))
    return before.join(after, "mrn", "inner")


def new_month_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """People of the next registry month (index month 2016-06) ranked by the saved forest, for case management.

    Nothing is fitted on the new month and no stays are read: they lie in the future when the list is made.
    """
    study = _saved_study(spark, data_dir)
    t = _tables(spark, data_dir)
    windows = study_windows(dt.date(2016, 6, 1), DEFAULT.lookback_months, DEFAULT.horizon_months)
    people = materialize(flagged_people(t.risk_snapshot, windows).select("mrn").distinct())
    # Stored first: dealing people out by score reads them twice.
    scored = materialize(study.score(build_features(people, t, windows)))
    return ordered_positions(scored, [], [F.col("score").desc(), F.col("mrn").asc()], position_col="rank").select(
        "mrn", "known_tokens", "unknown_tokens", "score", "rank")


def later_month_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision of the saved forest and of the vendor's score in the study's month and the two after it.

    People that the forest was trained on are left out of every month.
    """
    study = _saved_study(spark, data_dir)
    t = _tables(spark, data_dir)
    trained = development_rows(_cohort(spark, data_dir).cohort).select("mrn")
    months = [dt.date(2016, m, 1) for m in (5, 6, 7)]
    scorers = ["random_forest", "baseline_risk"]
    scored = []
    for month in months:
        built = _cohort(spark, data_dir, replace(DEFAULT, index_date=month))
        people = materialize(built.cohort.join(trained, "mrn", "left_anti"))
        scores = study.score(build_features(people.select("mrn"), t, built.windows))
        scored.append(people.join(scores, "mrn").select(
            F.lit(month.strftime("%Y%m")).alias("index_month"), "mrn", F.col("was_hospitalized").alias("hospitalized"),
            F.col("score").alias("random_forest"), F.col("probability_ip_hosp").alias("baseline_risk")))
    long = materialize(reduce(DataFrame.unionByName, scored).unpivot(
        ["index_month", "mrn", "hospitalized"], scorers, "classifier", "prediction"))
    by = ["index_month", "classifier"]
    people = long.groupBy(*by).agg(F.count(F.lit(1)).alias("people"), F.sum("hospitalized").cast("bigint").alias("hospitalized"))
    # A month without anyone to score keeps its rows.
    every = spark.createDataFrame([(m.strftime("%Y%m"), s) for m in months for s in scorers], "index_month string, classifier string")
    return (every.join(people, by, "left").join(top_k_precision(long, DEFAULT.top_k, by=by), by, "left")
            .fillna(0, ["people", "hospitalized", "k_used", "detected"])
            .select(*by, "people", "hospitalized", "k_used", "detected", "precision"))


def monthly_token_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each index month's people holding each token, 2016-01 to 2016-07, and whether the saved encoder knows it."""
    tokens = materialize(monthly_tokens(_tables(spark, data_dir), [dt.date(2016, m, 1) for m in range(1, 8)], DEFAULT))
    return token_shares(tokens, _saved_study(spark, data_dir).vocab)


def cohort_month_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cohort table per index month, 2016-01 to 2016-07, each with a description; lists what is stored."""
    t = _tables(spark, data_dir)
    folder = keyed_folder(spark, "cohort_months", data_dir)
    listed = []
    for number in range(1, 8):
        month = dt.date(2016, number, 1)
        built = build_cohort(t.risk_snapshot, t.admissions, replace(DEFAULT, index_date=month))
        path = f"{folder}/{month:%Y%m}"
        stored = table_replace(with_description(built.cohort, cohort_description(built.windows)), path)
        listed.append(stored.agg(F.count(F.lit(1)).alias("people"), F.count_if(F.col("was_hospitalized") == 1).alias("hospitalized"))
                      .select(F.lit(f"{month:%Y%m}").alias("index_month"), F.lit(description_of(stored)).alias("table_label"),
                              "people", "hospitalized"))
    return reduce(DataFrame.unionByName, listed)


def iterated_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole experiment five times under one run, to see how far results depend on the seeds."""
    from admitrisk.plans.experiment import run_experiment
    _, training = _training(spark, data_dir)
    return run_experiment(training, _log_folder(spark, data_dir), DEFAULT, iterations=5).results


def data_source_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and ranking quality of forests that see claims only, clinical data only, or both.

    Everyone in the training set takes part each time, also people without a token of the source.
    """
    from admitrisk.models.classifiers import fit_forest
    from admitrisk.plans.experiment import side_by_side
    _, training = _training(spark, data_dir)
    data, ranges = training.data.drop("features"), type_ranges(training.vocab)
    claims, clinical = ("rx", "dx", "px"), ("lab", "bmi", "bp")
    held = {source: [ranges[t] for t in ("agegender", *types) if t in ranges]
            for source, types in (("claims", claims), ("clinical", clinical), ("combined", claims + clinical))}
    sizes = {source: sum(last - first + 1 for first, last in some) for source, some in held.items()}

    def scored(source: str) -> DataFrame:
        encoded = data.withColumn("indices", renumbered(F.col("indices"), held[source]))
        forest = fit_forest(development_rows(encoded), seed=1, size=sizes[source], trees=DEFAULT.forest_trees, max_depth=DEFAULT.forest_max_depth)
        return forest.transform(validation_rows(encoded)).select(
            "mrn", "hospitalized", F.lit(source).alias("source"), F.col("score").alias("prediction"))

    long = materialize(reduce(DataFrame.unionByName, side_by_side(spark, list(held), scored).values()))
    people = long.groupBy("source").agg(F.count(F.lit(1)).alias("test_n"))
    return (spark.createDataFrame(list(sizes.items()), "source string, n_tokens int").join(people, "source", "left")
            .join(top_k_precision(long, DEFAULT.top_k, by=["source"]), "source", "left")
            .join(ranking_auc(long, by="source"), "source", "left").fillna(0, ["test_n", "k_used", "detected"])
            .select("source", "n_tokens", "test_n", "k_used", "detected", "precision", "auc"))


def gains_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of both numbers of the stacked gains curves of all six scorers."""
    numbers = ["num_examined", "num_detected"]
    points = model_gains(spark, data_dir).select(
        F.concat_ws(":", "classifier", "num_examined").alias("mrn"), *[F.col(c).cast("double").alias(c) for c in numbers])
    return describe_scores(points.unpivot(["mrn"], numbers, "classifier", "prediction")).withColumnRenamed(
        "classifier", "column_name")


def results_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the model-free scorers' metrics for a new run to the results log; return that run's rows."""
    from admitrisk.plans.experiment import RESULT_COLUMNS, finish_run, read_log, register_run
    from admitrisk.sources.files import table_append
    people = _people(spark, data_dir)
    folder = _log_folder(spark, data_dir)
    run = register_run(spark, f"{folder}/ml_runs")
    preds = threshold_predictions(unpivot_scores(_validation_wide(people)))
    stats = {r.portion: r for r in split_counts(people).collect()}
    train, test = stats.get("development"), stats.get("validation")
    rows = (confusion_matrix(preds)
            .withColumn("training_n", F.lit(train.n if train else 0).cast("bigint"))
            .withColumn("training_hosp", F.lit(train.n_hosp if train else 0).cast("bigint"))
            .withColumn("test_hosp", F.lit(test.n_hosp if test else 0).cast("bigint"))
            .withColumn("run_id", F.lit(run).cast("bigint")).withColumn("iteration", F.lit(1))
            .select(*RESULT_COLUMNS))
    table_append(rows, f"{folder}/ml_results")
    finish_run(spark, folder, run)
    return read_log(spark, folder, "ml_results").where(F.col("run_id") == run).select(*RESULT_COLUMNS)


def predictions_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append one score per validation person and model-free scorer for a new run; return that run's rows."""
    from admitrisk.plans.experiment import finish_run, read_log, register_run
    from admitrisk.sources.files import table_append
    people = _people(spark, data_dir)
    folder = _log_folder(spark, data_dir)
    run = register_run(spark, f"{folder}/ml_runs")
    rows = unpivot_scores(_validation_wide(people)).select(
        "mrn", F.lit(run).cast("bigint").alias("run_id"), F.lit(1).alias("iteration"), "classifier", "prediction")
    table_append(rows, f"{folder}/ml_predictions", partition_by=("run_id",))
    finish_run(spark, folder, run)
    logged = read_log(spark, folder, "ml_predictions").where(F.col("run_id") == run)
    return logged.select("mrn", "run_id", "iteration", "classifier", "prediction")


def score_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the wide validation score table as CSV with a header and read it back with its schema."""
    from admitrisk.sources.files import csv_sink, csv_source
    people = _people(spark, data_dir)
    wide = _validation_wide(people)
    folder = keyed_folder(spark, "scores", data_dir, DEFAULT.index_date.isoformat())
    return csv_source(spark, publish(spark, f"{folder}/scores_csv", lambda path: csv_sink(wide, path)), wide.schema)


def model_precision_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share hospitalised among each scorer's top 100 validation people, models and baselines together."""
    training, scores = _scores(spark, data_dir, ["random_forest", "gaussian_nb", "rbf_svm", "lda"])
    return top_k_precision(unpivot_scores(_wide_scores(training, scores)), DEFAULT.top_k)


def feature_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, people and distinct codes per feature type of the extracted feature table."""
    _, features = _features(spark, data_dir)
    return features.groupBy("feature_type").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("mrn").alias("people"),
        F.countDistinct("feature_code").alias("codes"),
        F.count_if(F.col("feature_code").isNull()).alias("missing_codes"))
