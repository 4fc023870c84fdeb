"""Counts in long windows that slide by one slot."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def busiest_windows(counts: DataFrame, key: str, slot: str, width: int) -> DataFrame:
    """Per key the first of the windows of ``width`` slots with the largest
    count: key, ``first`` (its first slot), ``most`` (its count) and ``total``.

    ``counts`` has one row per key and slot with ``cnt``. A count can only rise
    where a window comes to end on a slot with rows, so one window for each
    such slot is enough. Its count is the difference of two running sums, at
    that slot and ``width`` slots before, so no row is copied into the windows
    that hold it, and a key has two rows at most for each of its slots."""
    ends = counts.select(key, F.col(slot).alias("_at"), F.lit(0).alias("_before"), "cnt", F.col(slot).alias("_end"))
    starts = counts.select(key, (F.col(slot) - width).alias("_at"), F.lit(1).alias("_before"), F.lit(0).cast("bigint").alias("cnt"), F.col(slot).alias("_end"))
    so_far = F.sum("cnt").over(Window.partitionBy(key).orderBy("_at", "_before").rowsBetween(Window.unboundedPreceding, 0))
    windows = (ends.unionByName(starts).withColumn("_sum", so_far).groupBy(key, "_end")
               .agg(F.sum(F.when(F.col("_before") == 0, F.col("_sum")).otherwise(-F.col("_sum"))).alias("most"), F.sum("cnt").alias("cnt")))
    best = F.max(F.struct("most", (-F.col("_end")).alias("_end")))
    return windows.groupBy(key).agg(best.alias("_best"), F.sum("cnt").alias("total")).select(
        key, (F.lit(1 - width) - F.col("_best._end")).alias("first"), "_best.most", "total")
