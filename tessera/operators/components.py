"""Groups of entities that links connect, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import materialize


def components(edges: DataFrame) -> DataFrame:
    """Rows (``id``, ``component``): the smallest id that the edges (``a``, ``b``) lead to, for every id with an edge.

    Alternates two steps until nothing changes: every node ties its larger
    neighbours to its smallest neighbour, then its smaller ones. No row ever
    holds a node's neighbours as a list, but the join puts the edges of one node into one task.
    """
    edges = materialize(edges.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        nearest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(nearest, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        nearest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(nearest, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(
            F.col("b").alias("a"), F.col("m").alias("b")))).alias("e")).select("e.a", "e.b").where(F.col("a") != F.col("b")).distinct()
        edges = materialize(small)
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            break
        state = now
    return edges.groupBy("a").agg(F.min("b").alias("component")).select(F.col("a").alias("id"), "component").union(
        edges.select("b", F.col("b").alias("component")).distinct())


def groups_by_shared_values(entities: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Rows (``key``, ``group_id``, ``group_size``): entities that share a value in one of ``columns`` are in one
    group, and so are all that such links connect. The group id is the smallest key; NULL and '' link nothing.

    Each value links its entities to the smallest of them only, so a value has as many links as entities. The
    smallest keys and the group sizes are written before they are joined, which lets Spark split a value or a
    group that holds many of the entities over several tasks."""
    values = entities.select(key, F.posexplode(F.array(*columns)).alias("column", "value")).where(F.col("value") != "")
    first = materialize(values.groupBy("column", "value").agg(F.min(key).alias("first"), F.count("*").alias("n")).where(F.col("n") > 1))
    edges = values.join(first, ["column", "value"]).select(F.col(key).alias("a"), F.col("first").alias("b"))
    found = components(edges).withColumnRenamed("id", key)
    grouped = materialize(entities.select(key).join(found, key, "left").select(key, F.coalesce("component", key).alias("group_id")))
    sizes = materialize(grouped.groupBy("group_id").agg(F.count("*").alias("group_size")))
    return grouped.join(sizes, "group_id").select(key, "group_id", "group_size")
