"""Questions about the study's forest: does it need more months or leaves, whom does it serve, why does it
rank someone high, and is a newer one better?

Each function takes ``(spark, data_dir)`` like those of :mod:`admitrisk.plans.jobs`.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admitrisk.functions.dates import study_windows
from admitrisk.functions.random import seeded_uniform
from admitrisk.functions.tokens import feature_token
from admitrisk.models.classifiers import fit_forest
from admitrisk.operators.encoding import (
    development_rows,
    multi_hot,
    person_tokens,
    validation_rows,
    vocabulary,
)
from admitrisk.operators.evaluation import precision_at_k, ranking_auc, score_order
from admitrisk.operators.ranking import ordered_positions, top_k_per_group
from admitrisk.plans import jobs
from admitrisk.plans.cohort import flagged_people
from admitrisk.plans.features import build_features
from admitrisk.plans.saved_study import save_model_version
from admitrisk.plans.training import encode_people
from admitrisk.sources.tables import StudyTables
from admitrisk.sources.versions import table_replace
from admitrisk.workspace import keyed_folder, materialize

DEFAULT = jobs.DEFAULT
FOREST = {"trees": DEFAULT.forest_trees, "max_depth": DEFAULT.forest_max_depth}


def _ranking_report(scored: DataFrame, by: str) -> DataFrame:
    """People, hospitalised, those among the first 100, and the ranking quality, for each value of ``by``."""
    people = scored.groupBy(by).agg(F.count(F.lit(1)).alias("people"), F.sum("hospitalized").cast("bigint").alias("hospitalized"))
    return people.join(precision_at_k(scored, DEFAULT.top_k, by=[by]), by).join(ranking_auc(scored, by=by), by, "left")


# ------------------------------------------------------------ how many months

def lookback_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and ranking quality of forests that see the last 1, 3 or 6 months of records.

    Each feed is read once, over the longest period, and reduced to the last day on which a person has a token: all
    periods end on the same day, so that tells which ones hold it.  Everyone in the training set takes part each time,
    also people without a token in a period.
    """
    periods, tables = (1, 3, 6), StudyTables(spark, data_dir)
    people = jobs._people(spark, data_dir)
    longest = build_features(people.select("mrn"), tables, study_windows(DEFAULT.index_date, max(periods), DEFAULT.horizon_months))
    # Age and gender have no day: they belong to every period.
    day = F.when(F.col("feature_type") == "agegender", F.lit(DEFAULT.index_date)).otherwise(F.col("feature_date"))
    held_until = materialize(longest.groupBy("mrn", feature_token("feature_type", "feature_code").alias("token")).agg(F.max(day).alias("last")))
    tokens = materialize(held_until.groupBy("token").agg(F.max("last").alias("last")))
    scored, sizes = [], []
    for months in periods:
        within = F.col("last") >= F.lit(study_windows(DEFAULT.index_date, months, DEFAULT.horizon_months).feature_start)
        vocab = materialize(vocabulary(tokens.where(within)))
        sizes.append((months, size := vocab.count()))
        held = people.join(multi_hot(held_until.where(within).select("mrn", "token"), vocab, size), "mrn", "left")
        encoded = materialize(held.withColumn("indices", F.coalesce("indices", F.array().cast("array<int>"))))
        forest = fit_forest(development_rows(encoded), seed=1, size=size, **FOREST)
        scored.append(forest.transform(validation_rows(encoded)).select(
            "mrn", "hospitalized", F.lit(months).alias("months"), F.col("score").alias("prediction")))
    report = _ranking_report(materialize(reduce(DataFrame.unionByName, scored)), "months")
    return spark.createDataFrame(sizes, "months int, n_tokens int").join(report, "months", "left").fillna(
        0, ["people", "k_used", "detected"]).select("months", "n_tokens", F.col("people").alias("test_n"), "k_used", "detected", "precision", "auc")


# ------------------------------------------------------------- whom it serves

def subgroup_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the forest's and the vendor's lists treat condition groups and age and gender groups.

    Someone with two recorded ages or genders counts in both groups, someone with none in none.
    """
    training, scores = jobs._scores(spark, data_dir, ["random_forest"])
    people = validation_rows(training.data).select("mrn", "hospitalized", "baseline_risk")
    wide = people.join(scores["random_forest"].select("mrn", F.col("score").alias("random_forest")), "mrn")
    long = materialize(wide.unpivot(["mrn", "hospitalized"], ["random_forest", "baseline_risk"], "classifier", "prediction"))
    first = top_k_per_group(long, ["classifier"], score_order(), DEFAULT.top_k).select("classifier", "mrn", F.lit(1).alias("listed"))
    built, features = jobs._features(spark, data_dir)
    ages = features.where("feature_type = 'agegender'").select("mrn", F.lit("agegender").alias("grouping"), F.col("feature_code").alias("group_value"))
    groups = built.cohort.select("mrn", F.lit("combo").alias("grouping"), F.col("combo").alias("group_value")).unionByName(ages.distinct())
    members = materialize(long.join(F.broadcast(first), ["classifier", "mrn"], "left").join(groups, "mrn").withColumn(
        "group", F.struct("classifier", "grouping", "group_value")))
    counts = members.groupBy("group").agg(
        F.count(F.lit(1)).alias("people"), F.sum("hospitalized").cast("bigint").alias("hospitalized"),
        F.count("listed").alias("listed"), F.count_if((F.col("listed") == 1) & (F.col("hospitalized") == 1)).alias("detected"))
    # People without a score rank below all others.
    ranked = ranking_auc(members.withColumn("prediction", F.coalesce("prediction", F.lit(float("-inf")))), by="group")
    return counts.join(ranked, "group").select("group.*", "people", "hospitalized", "listed", "detected", "auc")


# -------------------------------------------------------- why someone ranks high

def score_reasons(spark: SparkSession, data_dir: str, most: int = 5) -> DataFrame:
    """The codes without which each person's score for the next month would fall most, up to ``most`` a person.

    A token that no tree asks for cannot change a score, so only the others are taken away, one at a time.
    """
    study = jobs._saved_study(spark, data_dir)
    tables = StudyTables(spark, data_dir)
    windows = study_windows(dt.date(2016, 6, 1), DEFAULT.lookback_months, DEFAULT.horizon_months)
    people = materialize(flagged_people(tables.risk_snapshot, windows).select("mrn").distinct())
    encoded = study.encoded(person_tokens(build_features(people, tables, windows))).select("mrn", "indices")
    whole = materialize(study.model.transform(encoded).select("mrn", "indices", "score"))
    asked = F.array_intersect("indices", F.array(*map(F.lit, study.model.split_tokens())).cast("array<int>"))
    without = whole.select("mrn", F.col("score").alias("whole"), "indices", F.explode(asked).alias("idx")).withColumn(
        "indices", F.array_remove("indices", F.col("idx")))
    falls = study.model.transform(without).select("mrn", "idx", F.col("whole").alias("score"), F.col("score").alias("score_without")).withColumn(
        "score_drop", F.round(F.col("score") - F.col("score_without"), 9)).where("score_drop > 0")
    named = falls.join(F.broadcast(study.vocab.where(F.col("idx").isin(study.model.split_tokens()))), "idx")
    return top_k_per_group(named, ["mrn"], [F.desc("score_drop"), F.asc("feature")], most, "reason_rank").select(
        "mrn", F.col("reason_rank").cast("int"), "feature", "score", "score_without", "score_drop")


# ------------------------------------------------------------- how many leaves

def _quality(scored: DataFrame) -> dict[int, float | None]:
    """For each number of ``leaves``, the mean ranking quality of the folds that hold both labels."""
    rated = ranking_auc(scored.withColumn("part", F.struct("leaves", "fold")), by="part")
    return dict(sorted(map(tuple, rated.groupBy("part.leaves").agg(F.avg("auc")).collect())))


def forest_tuning(spark: SparkSession, data_dir: str, leaves: Sequence[int] = (25, 50, 100, 200), folds: int = 5) -> DataFrame:
    """Choose how many leaves a tree may have by cross-validation on development people, then test the choice once.

    Trees are held to a number of leaves by their depth.  A lower tree is the upper part of a higher one, so each fold
    needs a single fit, whose trees are scored at every depth.  The chosen forest, fitted on all development people,
    becomes the current version in a folder of its own.
    """
    _, training = jobs._training(spark, data_dir)
    depth = {most: most.bit_length() - 1 for most in leaves}
    data = development_rows(training.data).select("mrn", "hospitalized", "indices")
    placed = ordered_positions(data.withColumn("_u", seeded_uniform("mrn", "folds")), ["hospitalized"],
                               [F.col("_u").asc(), F.col("mrn").asc()])
    dealt = materialize(placed.select("mrn", "hospitalized", "indices", (F.col("position") % folds).alias("fold")))
    scored = []
    for fold in range(folds):
        rest, held = dealt.where(F.col("fold") != fold), dealt.where(F.col("fold") == fold)
        if rest.isEmpty() or held.isEmpty():
            continue
        deepest = fit_forest(rest, seed=1, size=training.size, trees=DEFAULT.forest_trees, max_depth=max(depth.values()))
        scored += [deepest.at_depth(depth[most]).transform(held).select(
            F.lit(most).alias("leaves"), "fold", "hospitalized", F.col("score").alias("prediction")) for most in leaves]
    quality = _quality(reduce(DataFrame.unionByName, scored)) if scored else {}
    chosen = min(leaves, key=lambda most: (quality.get(most) is None, -(quality.get(most) or 0), most))
    forest = fit_forest(development_rows(training.data), seed=1, size=training.size, trees=DEFAULT.forest_trees, max_depth=depth[chosen])
    save_model_version(training, forest, keyed_folder(spark, "tuned_forest", data_dir, DEFAULT.index_date.isoformat()))
    tested = _quality(forest.transform(validation_rows(training.data)).select(
        F.lit(chosen).alias("leaves"), F.lit(0).alias("fold"), "hospitalized", F.col("score").alias("prediction")))
    rows = [(most, quality.get(most), int(most == chosen), tested.get(most)) for most in leaves]
    return spark.createDataFrame(rows, "max_leaves int, cv_auc double, chosen int, test_auc double")


# ------------------------------------------------------------ is a newer one better

def model_refresh(spark: SparkSession, data_dir: str, index_date: dt.date = dt.date(2016, 7, 1)) -> DataFrame:
    """Fit a forest on a later month's people and compare it with the saved one on people that neither has seen.

    The new forest and the choice between the two are kept beside the saved study, which stays as it is.
    """
    study = jobs._saved_study(spark, data_dir)
    trained = development_rows(jobs._cohort(spark, data_dir).cohort).select("mrn")
    built, features = jobs._features(spark, data_dir, replace(DEFAULT, index_date=index_date))
    tokens = materialize(person_tokens(features, built.cohort))
    training = encode_people(tokens, built.cohort)
    forest = fit_forest(development_rows(training.data), seed=1, size=training.size, **FOREST)
    folder = keyed_folder(spark, "refreshed_study", data_dir, index_date.isoformat())
    save_model_version(training, forest, f"{folder}/study")

    test = materialize(validation_rows(training.data).join(trained, "mrn", "left_anti").select("mrn", "hospitalized", "indices"))
    refitted = forest.transform(test).select("mrn", "score")
    saved = study.score_tokens(tokens.join(test.select("mrn"), "mrn", "left_semi")).select("mrn", "score")
    scored = materialize(reduce(DataFrame.unionByName, [
        test.select("mrn", "hospitalized").join(scores, "mrn").select("mrn", "hospitalized", F.lit(name).alias("model"), F.col("score").alias("prediction"))
        for name, scores in (("refitted", refitted), ("saved", saved))]))
    found = {r["model"]: r for r in _ranking_report(scored, "model").collect()}
    quality = {name: found[name]["auc"] if name in found else None for name in ("refitted", "saved")}
    better = None not in quality.values() and quality["refitted"] > quality["saved"]
    rows = [(name, size, *[found[name][c] if name in found else 0 for c in ("people", "hospitalized", "k_used", "detected")],
             quality[name], int(better == (name == "refitted")))
            for name, size in (("refitted", training.size), ("saved", study.vocab.count()))]
    report = spark.createDataFrame(rows, """model string, n_tokens int, people bigint, hospitalized bigint, k_used bigint,
        detected bigint, auc double, chosen int""")
    return table_replace(report.coalesce(1), f"{folder}/choice")
