"""Turn features and the cohort into one labelled binary token vector per person."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admitrisk.functions.tokens import token_ngrams
from admitrisk.operators.encoding import (
    development_rows,
    multi_hot,
    number_encoder,
    person_sequence,
    person_tokens,
    vocabulary,
    with_vectors,
)
from admitrisk.workspace import materialize

TRAINING_COLUMNS: tuple[str, ...] = ("mrn", "hospitalized", "portion", "baseline_risk", "indices", "n_tokens")


@dataclass
class TrainingSet:
    """One row per person, and the vocabulary that the numbers in ``indices`` stand for.

    ``data`` also has the numbers as a vector, ``features``, made when it is read.
    """

    data: DataFrame
    vocab: DataFrame
    size: int
    encoder: CountVectorizerModel

    def save_encoder(self, path: str) -> None:
        """Write what turns a person's tokens into a vector: the numbered vocabulary and the encoder."""
        self.vocab.write.parquet(f"{path}/vocabulary")
        self.encoder.write().save(f"{path}/encoder")


def build_training_set(features: DataFrame, cohort: DataFrame, vocabulary_from: str = "all",
                       ngrams: int | None = None, min_people: int = 1) -> TrainingSet:
    """One row per cohort member with features: label, portion, baseline risk, token numbers, vector.

    The vocabulary is every distinct token over all members (``vocabulary_from='all'``,
    the published design) or over development members only (``'development'``);
    tokens outside it are ignored.  ``ngrams=n`` adds the joined 2- to n-grams of
    each person's dated token sequence as extra tokens; ``min_people`` drops
    tokens held by fewer people from the vocabulary (both off by default).  Only
    the vocabulary's length reaches the driver, and people are stored with token numbers alone.
    """
    if ngrams:
        grams = person_sequence(features, cohort).select("mrn", F.explode(token_ngrams("tokens", ngrams)).alias("token"))
        pairs = materialize(grams.distinct())
    else:
        pairs = materialize(person_tokens(features, cohort))
    return encode_people(pairs, cohort, vocabulary_from, min_people)


def encode_people(pairs: DataFrame, cohort: DataFrame, vocabulary_from: str = "all", min_people: int = 1) -> TrainingSet:
    """The training set of :func:`build_training_set` from distinct ``mrn`` and ``token`` of cohort members, stored already."""
    fit_pairs = pairs
    if vocabulary_from == "development":
        fit_pairs = pairs.join(development_rows(cohort).select("mrn"), "mrn", "left_semi")
    elif vocabulary_from != "all":
        raise ValueError("vocabulary_from is 'all' or 'development'")
    if min_people > 1:
        fit_pairs = fit_pairs.groupBy("token").agg(F.count(F.lit(1)).alias("_people")).where(
            F.col("_people") >= min_people)
    vocab = materialize(vocabulary(fit_pairs))
    size = vocab.count()
    encoder = number_encoder(size)
    per_person = multi_hot(pairs, vocab, vocab_size=size).drop("n_held")
    labels = cohort.select("mrn", F.col("was_hospitalized").alias("hospitalized"), "portion",
                           F.col("probability_ip_hosp").alias("baseline_risk"))
    data = materialize(labels.join(per_person, "mrn", "inner").withColumn("n_tokens", F.lit(size)))
    return TrainingSet(data=with_vectors(data, encoder), vocab=vocab, size=size, encoder=encoder)
