"""Feature tokens of several index months from one read of each feed."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from admitrisk.functions.dates import study_windows
from admitrisk.functions.tokens import feature_token
from admitrisk.operators.features import demographic_features, feature_union
from admitrisk.plans.cohort import flagged_people
from admitrisk.plans.features import feature_extracts
from admitrisk.settings import StudyConfig
from admitrisk.sources.tables import StudyTables
from admitrisk.workspace import materialize


# Index months that one whole number can mark.
MARKS = 62


def monthly_tokens(tables: StudyTables, index_dates: Sequence[dt.date], config: StudyConfig = StudyConfig()) -> DataFrame:
    """Distinct ``index_month``, ``mrn`` and ``token`` of each month's flagged registry people.

    The windows of neighbouring months overlap, so each feed is read once over all of them.  A bit for each index
    month marks which ones look back on a record, and which ones list a person; a person's token is one row until
    the months that have both are told apart at the end.  Age changes with the index month, so demographics are
    read per month.
    """
    if len(index_dates) > MARKS:
        return monthly_tokens(tables, index_dates[:MARKS], config).unionByName(monthly_tokens(tables, index_dates[MARKS:], config))
    windows = {d.strftime("%Y%m"): study_windows(d, config.lookback_months, config.horizon_months) for d in index_dates}
    bits = {month: F.lit(1 << place).cast("bigint") for place, month in enumerate(windows)}
    people = materialize(reduce(DataFrame.unionByName, [
        flagged_people(tables.risk_snapshot, w).select("mrn", bits[month].alias("listed")) for month, w in windows.items()])
        .groupBy("mrn").agg(F.bit_or("listed").alias("listed")))
    span = replace(next(iter(windows.values())), feature_start=min(w.feature_start for w in windows.values()),
                   feature_end=max(w.feature_end for w in windows.values()))
    token = feature_token("feature_type", "feature_code").alias("token")
    extracts = feature_extracts(people, tables, span)
    extracts.pop("agegender")
    seen = reduce(Column.__add__, [F.when(F.col("feature_date").between(F.lit(w.feature_start), F.lit(w.feature_end)), bits[month])
                                   .otherwise(F.lit(0)) for month, w in windows.items()])
    held = feature_union(*extracts.values()).select("mrn", token, seen.alias("seen")).groupBy("mrn", "token").agg(F.bit_or("seen").alias("seen"))
    both = F.col("seen").bitwiseAND(F.col("listed"))
    months = F.array_compact(F.array(*[F.when(both.bitwiseAND(bit) != 0, F.lit(month)) for month, bit in bits.items()]))
    events = held.join(people.hint("shuffle_hash"), "mrn").select(F.explode(months).alias("index_month"), "mrn", "token")
    ages = [demographic_features(people.where(F.col("listed").bitwiseAND(bits[month]) != 0), tables.demographics,
                                 w.feature_end).select(F.lit(month).alias("index_month"), "mrn", token).distinct()
            for month, w in windows.items()]
    return reduce(DataFrame.unionByName, [events, *ages])


def token_shares(tokens: DataFrame, vocab: DataFrame) -> DataFrame:
    """Holders of each token per index month, their share of the month's people, and whether ``vocab`` has it."""
    people = tokens.groupBy("index_month").agg(F.countDistinct("mrn").alias("_all"))
    known = vocab.select("feature", F.lit(1).alias("_known"))
    return (tokens.groupBy("index_month", F.col("token").alias("feature")).agg(F.count(F.lit(1)).alias("people"))
            .join(people, "index_month").join(known, "feature", "left")
            .select("index_month", "feature", "people", (F.col("people") / F.col("_all")).alias("share"),
                    F.coalesce("_known", F.lit(0)).alias("in_vocabulary")))
