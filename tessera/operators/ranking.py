"""Ranking, top-k and gap-free numbering."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import materialize

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def dense_ids(df: DataFrame, order: str, id_col: str = "id", partitions: int | None = None) -> DataFrame:
    """Numbers rows 1..n without gaps in ascending ``order``, without a global
    single-partition window: rows are range-partitioned and sorted, each row's
    position inside its partition comes from ``monotonically_increasing_id``,
    and per-partition offsets (one row per partition, so bounded and broadcast)
    turn positions into global ids. The numbered partitions are materialized
    once, so positions and offsets come from the same split."""
    parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    mid = F.col("_mid")
    ranged = materialize(df.repartitionByRange(parts, F.col(order)).sortWithinPartitions(order)
                         .withColumn("_mid", F.monotonically_increasing_id())
                         .withColumn("_part", F.shiftright(mid, _LOCAL_BITS))
                         .withColumn("_pos", mid - F.shiftleft(F.col("_part"), _LOCAL_BITS) + 1))
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_off", F.coalesce(F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                           F.lit(0)))
    return (ranged.join(F.broadcast(offsets.select("_part", "_off")), "_part")
            .withColumn(id_col, (F.col("_off") + F.col("_pos")).cast("bigint"))
            .drop("_mid", "_part", "_pos", "_off"))


def with_group_count(df: DataFrame, keys: list[str], name: str = "cnt") -> DataFrame:
    """Adds the size of each row's group (aggregate and join back, so a large
    group is counted with partial aggregation)."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
    return df.join(counts, [df[k].eqNullSafe(counts[k]) for k in keys]).select(df["*"], counts[name])


def top_k_dense(groups: DataFrame, partition: list[str], order: str, k: int, name: str = "rnk") -> DataFrame:
    """Dense rank of ``order`` (highest first) within ``partition``; ranks up to
    ``k`` kept, ties share a rank. Apply to aggregated groups, not raw rows."""
    w = Window.partitionBy(*partition).orderBy(F.col(order).desc())
    return groups.withColumn(name, F.dense_rank().over(w)).where(F.col(name) <= k)
