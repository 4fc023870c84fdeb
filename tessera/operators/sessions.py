"""Gap-based sessions per key, from events or from sessions of parts of them.

A new session starts when an event comes more than ``gap`` after all earlier
events of its key. A session of some of the events is a piece: it has a first
and a last time and a number of events. Pieces of any split of the events join
to the sessions of all of them, in whatever order the events arrived, and an
event is a piece itself.

Instead of sorting each key in one task, pieces are range-partitioned by (key,
start), so a key with a large share of them spans many partitions. Tables with
one row per (key, partition) carry over how far earlier partitions reach and
where their last session started.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import materialize


def sessionize(events: DataFrame, key: str = "session_id", ts: str = "t", gap_seconds: float = 10,
               partitions: int | None = None) -> DataFrame:
    """One row per session: key, session_start, session_end, duration_ms, num_events."""
    pieces = events.select(key, F.col(ts).alias("session_start"), F.col(ts).alias("session_end"), F.lit(1).cast("bigint").alias("num_events"))
    return join_pieces(pieces, key, gap_seconds, partitions)


def join_pieces(pieces: DataFrame, key: str = "session_id", gap_seconds: float = 10, partitions: int | None = None) -> DataFrame:
    """The sessions that pieces (key, session_start, session_end, num_events) belong to, in the shape of ``sessionize``."""
    parts = partitions or int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    gap_us = int(gap_seconds * 1_000_000)
    rows = pieces.select(F.col(key).alias("_k"), F.unix_micros("session_start").alias("_s"), F.unix_micros("session_end").alias("_e"),
                         F.col("num_events").alias("_n"))
    # written once, so that all tables below see the same split
    ranged = materialize(rows.repartitionByRange(parts, "_k", "_s").withColumn("_p", F.spark_partition_id()))
    own = Window.partitionBy("_k", "_p").orderBy("_s", "_e")
    earlier = Window.partitionBy("_k").orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    reach = ranged.groupBy("_k", "_p").agg(F.max("_e").alias("_last")).select("_k", "_p", F.max("_last").over(earlier).alias("_reach"))
    reached = F.greatest("_reach", F.max("_e").over(own.rowsBetween(Window.unboundedPreceding, -1)))
    starts = ranged.join(reach, ["_k", "_p"]).withColumn("_before", reached).withColumn(
        "_new", F.when(F.col("_before").isNull() | (F.col("_s") - F.col("_before") > gap_us), F.col("_s")))
    local = (starts.withColumn("_start", F.max("_new").over(own.rowsBetween(Window.unboundedPreceding, 0)))
             .groupBy("_k", "_p", "_start").agg(F.min("_s").alias("_s"), F.max("_e").alias("_e"), F.sum("_n").alias("_n")))
    # what comes before the first start in a partition continues the last session of an earlier one
    carried = local.groupBy("_k", "_p").agg(F.max("_start").alias("_last")).select("_k", "_p", F.max("_last").over(earlier).alias("_carried"))
    sessions = (local.join(carried, ["_k", "_p"]).groupBy("_k", F.coalesce("_start", "_carried").alias("_start"))
                .agg(F.min("_s").alias("_s"), F.max("_e").alias("_e"), F.sum("_n").alias("num_events")))
    return sessions.select(
        F.col("_k").alias(key), F.timestamp_micros("_s").alias("session_start"),
        F.timestamp_micros("_e").alias("session_end"),
        ((F.col("_e") - F.col("_s")) / 1000).cast("bigint").alias("duration_ms"), "num_events")
