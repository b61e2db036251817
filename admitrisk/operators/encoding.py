"""From feature rows to per-person token sequences, a vocabulary and binary token vectors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from admitrisk.functions.tokens import feature_token
from admitrisk.operators.ranking import ordered_positions


def feature_label_join(features: DataFrame, cohort: DataFrame) -> DataFrame:
    """Each feature row of a cohort member with the person's label, portion and baseline score, and its token.

    Repeated rows stay repeated; people outside the cohort drop out.
    """
    labels = cohort.select("mrn", "portion", F.col("was_hospitalized").alias("hospitalized"),
                           F.col("probability_ip_hosp").alias("baseline_risk"))
    return features.join(labels.hint("shuffle_hash"), "mrn").withColumn("feature", feature_token("feature_type", "feature_code"))


def person_sequence(features: DataFrame, cohort: DataFrame | None = None) -> DataFrame:
    """Each person's tokens ordered by date, type and code (NULL code first), repeats kept.

    Identical (person, date, type, code) rows give identical tokens, so they are
    counted first, with map-side combining; only the counted entries are joined
    to the cohort and gathered per person, and expanded afterwards.
    """
    counted = features.groupBy("mrn", "feature_date", "feature_type", "feature_code").agg(
        F.count(F.lit(1)).cast("int").alias("_c"))
    if cohort is not None:
        counted = counted.join(cohort.select("mrn"), "mrn", "left_semi")
    entries = F.sort_array(F.collect_list(F.struct("feature_date", "feature_type", "feature_code", "_c")))
    seq = F.flatten(F.transform(F.col("_e"), lambda e: F.array_repeat(
        feature_token(e["feature_type"], e["feature_code"]), e["_c"])))
    return (counted.groupBy("mrn").agg(entries.alias("_e"))
            .select("mrn", seq.alias("tokens"))
            .withColumn("n", F.size("tokens")))


def person_tokens(features: DataFrame, cohort: DataFrame | None = None) -> DataFrame:
    """Distinct (person, token) pairs of cohort members; order and repeats do not matter to a binary encoding.

    Pairs are made distinct before the cohort join, so the join moves one row
    per pair instead of one per feature row.  The cohort is kept as a hash table, so no pair is sorted.
    """
    pairs = features.select("mrn", feature_token("feature_type", "feature_code").alias("token")).distinct()
    return pairs if cohort is None else pairs.join(cohort.select("mrn").hint("shuffle_hash"), "mrn", "left_semi")


def vocabulary(pairs: DataFrame, token_col: str = "token") -> DataFrame:
    """Distinct tokens numbered from 0 in ascending code-point order, without gaps."""
    distinct = pairs.select(F.col(token_col).alias("feature")).distinct()
    numbered = ordered_positions(distinct, [], [F.col("feature").asc()], position_col="_p")
    return numbered.select("feature", (F.col("_p") - 1).cast("int").alias("idx"))


# Longest vocabulary that a model can have.
VOCABULARY_LIMIT = 5_000_000


def number_encoder(size: int) -> CountVectorizerModel:
    """Turns the vocabulary numbers of :func:`with_numbers` into binary vectors of length ``size``."""
    if size > VOCABULARY_LIMIT:
        raise ValueError(f"a vocabulary of {size} tokens is too long to encode; raise min_people to shorten it")
    return CountVectorizerModel.from_vocabulary([str(i) for i in range(size)], inputCol="numbers", outputCol="features", binary=True)


def with_numbers(people: DataFrame) -> DataFrame:
    """``people`` with their vocabulary numbers as the encoder reads them."""
    return people.withColumn("numbers", F.col("indices").cast("array<string>"))


def with_vectors(people: DataFrame, encoder: CountVectorizerModel) -> DataFrame:
    """``people`` with their vocabulary numbers as a sparse vector, ``features``."""
    return encoder.transform(with_numbers(people)).drop("numbers")


def type_ranges(vocab: DataFrame) -> dict[str, tuple[int, int]]:
    """The first and last vocabulary number of each feature type, whose tokens follow each other."""
    ranges = vocab.groupBy(F.substring_index("feature", ":", 1).alias("type")).agg(F.min("idx").alias("first"), F.max("idx").alias("last"))
    return {r["type"]: (r["first"], r["last"]) for r in ranges.collect()}


def renumbered(indices: Column, ranges: Sequence[tuple[int, int]]) -> Column:
    """The numbers inside ``ranges``, counted anew from 0 without the gaps between them."""
    def place(i: Column) -> Column:
        new, start = F.lit(None).cast("int"), 0
        for first, last in sorted(ranges):
            new = F.when(i.between(first, last), i - (first - start)).otherwise(new)
            start += last - first + 1
        return new
    return F.filter(F.transform(indices, place), lambda i: i.isNotNull())


# Largest vocabulary shipped whole to every task for the token lookup.
VOCABULARY_BROADCAST_LIMIT = 1_000_000


def multi_hot(pairs: DataFrame, vocab: DataFrame, vocab_size: int | None = None) -> DataFrame:
    """One row per person: the sorted vocabulary numbers of the person's tokens, and how many tokens there are.

    Tokens outside the vocabulary keep the person but add no number.  When the
    vocabulary's size is known and within the broadcast limit it is shipped to
    every task, so the (person, token) pairs are never shuffled by token (a
    common token would make a hot key); otherwise adaptive execution chooses the
    join and splits skewed token partitions.
    """
    lookup = vocab.withColumnRenamed("feature", "token")
    if vocab_size is not None and vocab_size <= VOCABULARY_BROADCAST_LIMIT:
        lookup = F.broadcast(lookup)
    indexed = pairs.join(lookup, "token", "left")
    return indexed.groupBy("mrn").agg(
        F.array_sort(F.collect_list("idx")).alias("indices"),
        F.count("token").alias("n_held"))


def person_labels(cohort: DataFrame, people: DataFrame) -> DataFrame:
    """Label, portion and baseline score of cohort members listed in ``people``."""
    return cohort.join(people.select("mrn"), "mrn", "left_semi").select(
        "mrn", F.col("was_hospitalized").alias("hospitalized"), "portion",
        F.col("probability_ip_hosp").alias("baseline_risk"))


def development_rows(df: DataFrame, portion_col: str = "portion") -> DataFrame:
    """Training rows: every row whose portion is not exactly 'validation' (NULL trains)."""
    return df.where(~F.col(portion_col).eqNullSafe(F.lit("validation")))


def validation_rows(df: DataFrame, portion_col: str = "portion") -> DataFrame:
    """Test rows: portion exactly 'validation'."""
    return df.where(F.col(portion_col).eqNullSafe(F.lit("validation")))


def dev_val_split(df: DataFrame, portion_col: str = "portion") -> tuple[DataFrame, DataFrame]:
    """(training rows, test rows): 'validation' rows test, everything else (NULL included) trains."""
    return development_rows(df, portion_col), validation_rows(df, portion_col)
