"""The study's forest and naive Bayes with their settings, and a scoring step for MLlib models."""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admitrisk.models.forest import TokenForest, TokenForestModel


def label_column(df: DataFrame, label: str = "hospitalized") -> DataFrame:
    """Add the double ``label`` column MLlib expects."""
    return df.withColumn("label", F.col(label).cast("double"))


def fit_forest(train: DataFrame, seed: int, size: int, trees: int = 10, max_depth: int = 6) -> TokenForestModel:
    """Ten bootstrapped trees on the numbers of a vocabulary of ``size`` tokens.

    A depth of 6 keeps every tree within 64 leaves, inside the study's cap of 100 leaves.
    """
    return TokenForest(size, seed=seed, trees=trees, max_depth=max_depth).fit(train)


def gaussian_nb() -> NaiveBayes:
    """Gaussian naive Bayes: class priors, per-token means and variances (+1e-9 x the largest)."""
    return NaiveBayes(featuresCol="features", labelCol="label", modelType="gaussian")


def score_model(model, df: DataFrame, with_score: bool = True) -> DataFrame:
    """``mrn``, predicted label and, when the model gives one, the probability of class 1."""
    out = model.transform(df)
    cols = [F.col("mrn"), F.col("prediction").cast("double").alias("prediction")]
    if with_score:
        cols.append(vector_to_array(F.col("probability"))[1].alias("score"))
    return out.select(*cols)
