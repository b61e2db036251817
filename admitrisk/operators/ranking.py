"""Positions and running totals in a global order without one task per group.

A window ``PARTITION BY g ORDER BY o`` sends every row of a group to one task;
with few groups (scorers, strata) or none (a vocabulary) that is one task for the
whole table.  ``ordered_positions`` instead deals the rows out in ranges of the full
sort key, sorts each range and numbers its rows as they come.  A row's position is its
place in its range plus what the ranges before hold, so rows are shuffled once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from admitrisk.workspace import materialize

# Ranges and groups whose totals are sent to every task.
BROADCAST_TOTALS = 200_000
# Spark's row numbers hold the partition above these bits, and the place in it below.
PLACE_BITS = 33


def _with_sums(rows: DataFrame, value_col: str) -> DataFrame:
    """``rows`` with the sum of a column (NULL counts 0) over the partition's rows up to each one, as ``_sum``."""
    value = rows.schema[value_col].dataType
    kind = T.DoubleType() if isinstance(value, (T.DoubleType, T.FloatType)) else T.LongType()
    arrow = pa.float64() if isinstance(kind, T.DoubleType) else pa.int64()

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            sums = pc.add(pc.cumulative_sum(pc.fill_null(batch.column(value_col).cast(arrow), 0)), pa.scalar(total, arrow))
            total = sums[-1].as_py() if len(sums) else total
            yield batch.append_column("_sum", sums)

    return rows.mapInArrow(add, T.StructType([*rows.schema.fields, T.StructField("_sum", kind)]))


def ordered_positions(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                      value_col: str | None = None, *, position_col: str = "position",
                      running_col: str = "running", size_col: str | None = None,
                      num_ranges: int | None = None) -> DataFrame:
    """Add the 1-based position of each row within its group in ``order``.

    ``order`` must be a total order (end it with a unique key) so positions are
    reproducible.  With ``value_col`` the running sum of that whole-number or double column up to and
    including the row is added as ``running_col``; with ``size_col`` the group's
    row count is added.  A group lies in neighbouring ranges, so their totals have at most one row
    for each range and group, and go to every task while they are few.
    The sorted ranges are checkpointed, so this function runs a job.
    """
    spark = df.sparkSession
    parts = num_ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*[F.col(g) for g in group_cols], *order]
    placed = df.repartitionByRange(parts, *keys).sortWithinPartitions(*keys).withColumn("_id", F.monotonically_increasing_id())
    # Written once: totals and positions must see the same ranges, and neither should recompute the input.
    placed = materialize(placed if value_col is None else _with_sums(placed, value_col))
    place = F.col("_id").bitwiseAND((1 << PLACE_BITS) - 1)
    placed = placed.withColumns({"_range": F.shiftright("_id", PLACE_BITS), "_place": place})

    aggs = [F.count(F.lit(1)).alias("_n"), F.min("_place").alias("_first")]
    if value_col is not None:
        aggs += [F.sum(value_col).alias("_s"), F.min_by(F.col("_sum") - F.coalesce(value_col, F.lit(0)), "_place").alias("_before")]
    totals = placed.groupBy("_range", *group_cols).agg(*aggs)
    earlier = Window.partitionBy(*group_cols).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = [(F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_n0")]
    if value_col is not None:
        starts.append((F.coalesce(F.sum("_s").over(earlier), F.lit(0)) - F.col("_before")).alias("_s0"))
    if size_col is not None:
        starts.append(F.sum("_n").over(Window.partitionBy(*group_cols)).alias(size_col))
    renamed = [F.col(c).alias(f"_g{i}") for i, c in enumerate(group_cols)]
    offsets = materialize(totals.select(F.col("_range").alias("_r"), *renamed, *starts))
    if offsets.count() <= BROADCAST_TOTALS:
        offsets = F.broadcast(offsets)
    # Null-safe, so that rows of a null group keep their place.
    same = F.col("_range") == F.col("_r")
    for i, c in enumerate(group_cols):
        same = same & F.col(c).eqNullSafe(F.col(f"_g{i}"))
    out = placed.join(offsets, same).withColumn(position_col, (F.col("_place") + F.col("_n0")).cast("bigint"))
    if value_col is not None:
        out = out.withColumn(running_col, F.col("_sum") + F.col("_s0"))
    return out.drop("_id", "_range", "_place", "_sum", "_r", *[f"_g{i}" for i in range(len(group_cols))], "_n0", "_s0")


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int,
                    position_col: str = "position") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, with their position.

    Planned as a group limit that keeps at most ``k`` rows per group in every
    partition before the shuffle, so a huge group never travels whole.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(position_col, F.row_number().over(w)).where(F.col(position_col) <= k) \
        .withColumn(position_col, F.col(position_col).cast("bigint"))
