"""Adjacency-list hierarchies: areas (``pid -> id``) and categories (``pid -> code``)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import shared_dir


def _node(df: DataFrame, key: str, cols: list[str], prefix: str) -> DataFrame:
    return df.select(*[F.col(c).alias(f"{prefix}{c}") for c in cols])


def parent_and_grandparent(nodes: DataFrame, key: str = "id", parent: str = "pid",
                           attrs: tuple[str, ...] = ("id", "region_code", "name"),
                           pad: bool = True) -> DataFrame:
    """Adds the parent and grandparent of every node (two left self-joins).

    With ``pad`` a missing ancestor takes the nearest existing one, else the
    node itself: a root is its own parent and grandparent, and a child of a
    root has that root twice. Without ``pad`` missing ancestors stay NULL.
    An ancestor key with several rows gives one row each.
    """
    cols = list(dict.fromkeys([key, parent, *attrs]))
    p = _node(nodes, key, cols, "_p_")
    g = _node(nodes, key, cols, "_g_")
    joined = (nodes.join(p, nodes[parent] == p[f"_p_{key}"], "left")
              .join(g, F.col(f"_p_{parent}") == g[f"_g_{key}"], "left"))
    self_s = F.struct(*[F.col(a).alias(a) for a in attrs])
    p_s = F.when(F.col(f"_p_{key}").isNotNull(), F.struct(*[F.col(f"_p_{a}").alias(a) for a in attrs]))
    g_s = F.when(F.col(f"_g_{key}").isNotNull(), F.struct(*[F.col(f"_g_{a}").alias(a) for a in attrs]))
    if pad:
        parent_s = F.coalesce(p_s, self_s)
        grand_s = F.coalesce(g_s, p_s, self_s)
    else:
        parent_s, grand_s = p_s, g_s
    return joined.select(*nodes.columns, parent_s.alias("_parent"), grand_s.alias("_grand"))


def ancestor_paths(nodes: DataFrame, key: str, parent: str, labels: list[str],
                   lookup: DataFrame | None = None, node_id: str | None = None) -> DataFrame:
    """Walks parent links to any depth.

    ``nodes`` are the rows to resolve (``node_id``, ``key``, ``parent`` and the
    ``labels``); ``lookup`` holds one row per ``key`` to follow (default:
    ``nodes``). Each round joins the paths still open to their parents and
    checkpoints the result, so lineage stays flat; finished paths leave the
    walk. A link back into the path (a cycle) or to a missing key ends a
    path. Output per node:
    ``node_id``, ``depth``, ``root_key`` and, per label, the labels from the
    root down to the node joined by '/'.
    """
    node_id = node_id or key
    look = (lookup if lookup is not None else nodes).select(
        F.col(key).alias("_k"), F.col(parent).alias("_kp"), *[F.col(x).alias(f"_l_{x}") for x in labels])
    cur = nodes.select(
        F.col(node_id).alias("_node"), F.col(key).alias("_top"), F.col(parent).alias("_next"),
        F.array(F.col(key)).alias("_seen"), F.lit(1).alias("depth"),
        *[F.array(F.col(x)).alias(f"_path_{x}") for x in labels])
    shared_dir(nodes.sparkSession)
    done = None
    while True:
        step = cur.join(look, cur["_next"] == look["_k"], "left")
        go = F.col("_k").isNotNull() & ~F.array_contains(F.col("_seen"), F.col("_k"))
        walked = step.select(
            "_node",
            F.when(go, F.col("_k")).otherwise(F.col("_top")).alias("_top"),
            F.when(go, F.col("_kp")).alias("_next"),
            F.when(go, F.concat(F.col("_seen"), F.array(F.col("_k")))).otherwise(F.col("_seen")).alias("_seen"),
            (F.col("depth") + F.when(go, 1).otherwise(0)).alias("depth"),
            *[F.when(go, F.concat(F.array(F.col(f"_l_{x}")), F.col(f"_path_{x}")))
              .otherwise(F.col(f"_path_{x}")).alias(f"_path_{x}") for x in labels]).checkpoint()
        # Finished paths leave the walk; only open ends are joined again.
        finished = walked.where(F.col("_next").isNull())
        done = finished if done is None else done.unionByName(finished)
        cur = walked.where(F.col("_next").isNotNull())
        if cur.isEmpty():
            break
    cur = done
    return cur.select(F.col("_node").alias(node_id), F.col("depth").cast("int").alias("depth"),
                      F.col("_top").alias("root_key"),
                      *[F.array_join(F.col(f"_path_{x}"), "/").alias(f"path_{x}") for x in labels])
