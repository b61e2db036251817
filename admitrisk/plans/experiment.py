"""Fit every classifier on development people, score validation people and log the run.

Logs are append-only Parquet tables under one folder: ``ml_runs`` (run id and
time), ``ml_results`` (split sizes, confusion cells and accuracy per run,
iteration and classifier) and ``ml_predictions`` (one score per validation
person, scorer, run and iteration, partitioned by run).  A run's rows count once it
is finished, which ``read_log`` looks after.  The wide score table of each iteration is
also written as CSV with a header.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.util import inheritable_thread_target

from admitrisk.models.classifiers import fit_forest, gaussian_nb, label_column, score_model
from admitrisk.models.discriminant import LinearDiscriminant
from admitrisk.models.kernel_svm import KernelSVM
from admitrisk.models.linear_svm import LinearSVM
from admitrisk.models.perceptron import Perceptron
from admitrisk.operators.encoding import dev_val_split
from admitrisk.operators.evaluation import SCORE_SKIP, confusion_matrix, random_scores, scores_unpivot
from admitrisk.plans.training import TrainingSet
from admitrisk.settings import StudyConfig
from admitrisk.sources.files import csv_sink, read_or_none, table_append
from admitrisk.sources.versions import claim_number, create_once, numbers_in
from admitrisk.workspace import materialize

CLASSIFIERS: tuple[str, ...] = ("perceptron", "linear_svm", "random_forest", "gaussian_nb", "rbf_svm")
SCORING: frozenset[str] = frozenset({"random_forest", "gaussian_nb", "rbf_svm", "lda"})
# Classifiers that read people as vectors; the others take their token numbers.
ON_VECTORS: frozenset[str] = frozenset({"gaussian_nb", "lda"})

RUNS_SCHEMA = T.StructType([T.StructField("run_id", T.LongType()), T.StructField("runtime", T.TimestampType())])
RESULT_COLUMNS: tuple[str, ...] = (
    "run_id", "iteration", "classifier", "training_n", "training_hosp", "test_n", "test_hosp",
    "true_neg", "false_neg", "true_pos", "false_pos", "accuracy",
)


def register_run(spark: SparkSession, runs_path: str, run_id: int | None = None) -> int:
    """Add a timestamped run and return its id: one above the highest logged, unless given.

    An id is claimed before it is used, so runs that start together get different ones.
    """
    claims = f"{runs_path}_claimed"
    if run_id is None:
        runs = read_or_none(spark, runs_path, RUNS_SCHEMA)
        top = None if runs is None else runs.agg(F.max("run_id")).first()[0]
        run_id = claim_number(spark, claims, (top or 0) + 1)
    elif not create_once(spark, f"{claims}/{run_id}"):
        raise ValueError(f"there is a run {run_id} already")
    table_append(spark.createDataFrame([(run_id, dt.datetime.now())], RUNS_SCHEMA), runs_path, columns=RUNS_SCHEMA.names)
    return run_id


def finish_run(spark: SparkSession, folder: str, run_id: int) -> None:
    """Make the rows of a run visible in all logs of ``folder`` at once."""
    create_once(spark, f"{folder}/finished/{run_id}")


def read_log(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The rows that finished runs have left in a log; a run that stopped half way has none."""
    finished = spark.createDataFrame([(n,) for n in numbers_in(spark, f"{folder}/finished")], "run_id bigint")
    log = spark.read.parquet(f"{folder}/{name}").withColumn("run_id", F.col("run_id").cast("bigint"))
    return log.join(F.broadcast(finished), "run_id", "left_semi")


def save_fitted(spark: SparkSession, model, path: str) -> None:
    """Save an MLlib model or one of this package's models at ``path``."""
    if hasattr(model, "write"):
        model.write().overwrite().save(path)
    else:
        model.save(spark, path)


def fit_classifier(name: str, training: TrainingSet, train: DataFrame,
                   config: StudyConfig, iteration: int):
    """Fit one named classifier on labelled development rows; ``iteration`` seeds the forest and the linear SVM."""
    if name == "random_forest":
        return fit_forest(train, seed=iteration, size=training.size, trees=config.forest_trees, max_depth=config.forest_max_depth)
    if name == "gaussian_nb":
        return gaussian_nb().fit(train)
    if name == "linear_svm":
        return LinearSVM(training.size, c=config.svm_c, seed=iteration).fit(train)
    if name == "perceptron":
        return Perceptron(training.size, max_iter=config.perceptron_max_iter, tol=config.perceptron_tol).fit(train)
    if name == "rbf_svm":
        return KernelSVM(training.size, c=config.svm_c, dims=config.rff_dimensions).fit(train)
    if name == "lda":
        return LinearDiscriminant().fit(train)
    raise ValueError(f"unknown classifier {name}")


def predict(name: str, model, rows: DataFrame) -> DataFrame:
    """``mrn``, ``prediction`` and, for scoring classifiers, ``score``."""
    if name == "gaussian_nb":
        return score_model(model, rows)
    out = model.transform(rows)
    cols = [F.col("mrn"), F.col("prediction").cast("double")]
    if name in SCORING:
        cols.append(F.col("score").cast("double"))
    return out.select(*cols)


def side_by_side(spark: SparkSession, names: Sequence[str], work: Callable[[str], object]) -> dict[str, object]:
    """What ``work`` gives for each name, run at the same time: the short jobs of one fit leave cores to the others."""
    with ThreadPool(max(len(names), 1)) as pool:
        started = {name: pool.apply_async(inheritable_thread_target(spark)(work), (name,)) for name in names}
        return {name: result.get() for name, result in started.items()}


@dataclass
class Experiment:
    run_id: int
    results: DataFrame
    wide_scores: DataFrame
    predictions: dict[str, DataFrame] = field(default_factory=dict)
    models: dict[str, object] = field(default_factory=dict)


def split_frames(training: TrainingSet, classifiers: Sequence[str] = CLASSIFIERS) -> tuple[DataFrame, DataFrame]:
    """Labelled development and validation frames, kept in memory for the fits of ``classifiers``."""
    data = training.data if ON_VECTORS & set(classifiers) else training.data.drop("features")
    train, test = dev_val_split(label_column(data))
    return train.persist(), test.persist()


def run_experiment(training: TrainingSet, folder: str, config: StudyConfig = StudyConfig(),
                   classifiers: Sequence[str] = CLASSIFIERS, iterations: int = 1,
                   run_id: int | None = None, save_models: bool = True) -> Experiment:
    """Fit, save, score and log each classifier for each iteration on the same split."""
    spark = training.data.sparkSession
    run = register_run(spark, f"{folder}/ml_runs", run_id)
    train, test = split_frames(training, classifiers)
    try:
        sizes = {("train" if i == 0 else "test"): r for i, r in enumerate(
            [df.agg(F.count(F.lit(1)), F.sum("hospitalized")).first() for df in (train, test)])}
        n_train = int(sizes["train"][0])
        people = test.select("mrn", "hospitalized", "portion", "baseline_risk")
        result_frames, experiment = [], Experiment(run, None, None)
        for iteration in range(1, iterations + 1):
            scores = {}

            def fitted(name: str) -> tuple[object, DataFrame]:
                model = fit_classifier(name, training, train, config, iteration)
                if save_models:
                    save_fitted(spark, model, f"{folder}/models/run={run}/iteration={iteration}/{name}")
                return model, materialize(predict(name, model, test))

            for name, (model, preds) in side_by_side(spark, classifiers, fitted).items():
                experiment.models[name] = model
                experiment.predictions[name] = preds
                metrics = confusion_matrix(
                    preds.join(people.select("mrn", "hospitalized"), "mrn").withColumn("classifier", F.lit(name)))
                result_frames.append(metrics.select(
                    F.lit(run).cast("bigint").alias("run_id"), F.lit(iteration).alias("iteration"), "classifier",
                    F.lit(n_train).cast("bigint").alias("training_n"),
                    F.lit(int(sizes["train"][1] or 0)).cast("bigint").alias("training_hosp"),
                    "test_n", F.lit(int(sizes["test"][1] or 0)).cast("bigint").alias("test_hosp"),
                    "true_neg", "false_neg", "true_pos", "false_pos", "accuracy"))
                if "score" in preds.columns:
                    scores[name] = preds.select("mrn", F.col("score").alias(name))
            wide = people.withColumn("perfect", F.col("hospitalized").cast("double"))
            for name, s in scores.items():
                wide = wide.join(s, "mrn", "left")
            wide = wide.join(random_scores(people, seed=config.split_seed, iteration=iteration), "mrn", "left")
            csv_sink(wide, f"{folder}/scores_csv/run={run}/iteration={iteration}")
            long = scores_unpivot(wide, ids=("mrn",), skip=(*SCORE_SKIP, "perfect")).select(
                "mrn", F.lit(run).cast("bigint").alias("run_id"), F.lit(iteration).alias("iteration"),
                "classifier", "prediction")
            table_append(long, f"{folder}/ml_predictions", partition_by=("run_id",))
            experiment.wide_scores = wide
        results = reduce(DataFrame.unionByName, result_frames).select(*RESULT_COLUMNS)
        table_append(results, f"{folder}/ml_results")
        finish_run(spark, folder, run)
        experiment.results = read_log(spark, folder, "ml_results").where(F.col("run_id") == run).select(*RESULT_COLUMNS)
        return experiment
    finally:
        train.unpersist()
        test.unpersist()


def validation_scores(training: TrainingSet, names: Sequence[str], config: StudyConfig = StudyConfig(),
                      iteration: int = 1) -> dict[str, DataFrame]:
    """Fit the named classifiers on development people and score validation people (nothing logged)."""
    train, test = split_frames(training, names)
    try:
        return side_by_side(training.data.sparkSession, names, lambda name: materialize(
            predict(name, fit_classifier(name, training, train, config, iteration), test)))
    finally:
        train.unpersist()
        test.unpersist()


def forest_importances(model, vocab: DataFrame) -> DataFrame:
    """Each vocabulary token with its share of the forest's impurity gain, paired by token number."""
    table = vocab.sparkSession.createDataFrame(list(model.importances().items()), "idx int, importance double")
    return vocab.join(table, "idx", "left").select(
        "feature", F.coalesce(F.col("importance"), F.lit(0.0)).alias("importance"))

