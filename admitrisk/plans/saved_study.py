"""Keep a study's encoder and forest, and score people of other months with them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admitrisk.models.classifiers import fit_forest
from admitrisk.models.forest import TokenForestModel
from admitrisk.operators.encoding import development_rows, multi_hot, person_tokens
from admitrisk.plans.training import TrainingSet
from admitrisk.settings import StudyConfig
from admitrisk.sources.versions import current_version, publish


@dataclass
class SavedStudy:
    """A fitted forest, and the numbered vocabulary that encodes people for it."""

    model: TokenForestModel
    vocab: DataFrame

    def score(self, features: DataFrame) -> DataFrame:
        """One row per person with features: known and unknown tokens, and the chance of a stay.

        Nothing is fitted.  Tokens outside the vocabulary are ignored; a person who has no others is
        scored as one without tokens.
        """
        return self.score_tokens(person_tokens(features))

    def score_tokens(self, pairs: DataFrame) -> DataFrame:
        """The same from distinct ``mrn`` and ``token``."""
        known = F.size("indices")
        return self.model.transform(self.encoded(pairs)).select(
            "mrn", known.alias("known_tokens"), (F.col("n_held") - known).cast("int").alias("unknown_tokens"), "score")

    def encoded(self, pairs: DataFrame) -> DataFrame:
        """The numbers of each person's known tokens, and how many tokens there are, from distinct ``mrn`` and ``token``."""
        return multi_hot(pairs, self.vocab, vocab_size=self.model.n_features)


def save_study(training: TrainingSet, folder: str, config: StudyConfig = StudyConfig()) -> TokenForestModel:
    """Fit the forest of the first iteration, and make it, the encoder and the vocabulary the current study in ``folder``."""
    forest = fit_forest(development_rows(training.data), seed=1, size=training.size, trees=config.forest_trees,
                        max_depth=config.forest_max_depth)
    return save_model_version(training, forest, folder)


def save_model_version(training: TrainingSet, forest: TokenForestModel, folder: str) -> TokenForestModel:
    """Save a fitted forest with the encoder and vocabulary that it needs, as the current version in ``folder``."""
    spark = training.data.sparkSession

    def write(path: str) -> None:
        training.save_encoder(path)
        forest.save(spark, f"{path}/forest")

    publish(spark, folder, write)
    return forest


def load_study(spark: SparkSession, folder: str) -> SavedStudy | None:
    """The current study in ``folder``, or None when none was saved to its end."""
    saved = current_version(spark, folder)
    return None if saved is None else SavedStudy(
        TokenForestModel.load(spark, f"{saved}/forest"), spark.read.parquet(f"{saved}/vocabulary"))
