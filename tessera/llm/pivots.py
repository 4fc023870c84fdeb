"""Near-duplicate vectors by a pivot-permutation index.

Every vector is described by the reference points (pivots) nearest to it. Two
similar vectors share at least one of them, so they meet in the inverted list
of that pivot. The lists hold short codes, one byte for each component, which
tell the vectors that may have a similar one in the list from all others. Only
those are then compared by their cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.keys import identified, with_keys
from tessera.llm.links import smallest_reachable
from tessera.operators.components import components
from tessera.session import materialize

#: The number of pivots is this times the square root of the number of vectors, so lists grow with that root, too.
PIVOTS_PER_ROOT = 4
#: Rows of a list compared with the others at a time.
STRIP = 256
#: Up to so many ids are sent to every task instead of dealing the vectors by id.
FEW_IDS = 1_000_000


def _matrix(rows: pa.Array) -> np.ndarray:
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)


def _directions(vectors: pa.Array) -> np.ndarray:
    """Rows of length 1 in double precision."""
    rows = _matrix(vectors).astype(np.float64)
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(1, keepdims=True))


def _with_ids(rows: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """``rows`` joined to the materialized ``ids``, which are broadcast if they are few."""
    return rows.join(F.broadcast(ids) if ids.count() <= FEW_IDS else ids, "id", how)


def _describe(vectors: DataFrame, pivots: np.ndarray, nearest: int) -> DataFrame:
    """Rows (``id``, ``near``, ``code``): the nearest pivots in ascending order, and the direction in one byte for each component.

    Pivots are compared after the part common to all of them is taken away, which would favour the same few for every vector.
    """
    common = pivots.mean(0) if len(pivots) > 1 else np.zeros(pivots.shape[1])
    centred = pivots - common
    centred /= np.maximum(np.sqrt((centred * centred).sum(1, keepdims=True)), 1e-12)
    index = vectors.sparkSession.sparkContext.broadcast((centred.T.astype(np.float32), common))
    nearest = min(nearest, len(pivots))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        points, middle = index.value
        for whole in batches:
            for start in range(0, whole.num_rows, STRIP):
                batch = whole.slice(start, STRIP)
                rows = _directions(batch.column(1))
                closeness = (rows - middle).astype(np.float32) @ points
                near = np.sort(np.argpartition(closeness, -nearest, axis=1)[:, -nearest:], axis=1).astype(np.int32)
                codes = np.rint(rows * (127 / np.abs(rows).max(1, keepdims=True))).astype(np.int8)
                ends = np.arange(len(rows) + 1, dtype=np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0), pa.ListArray.from_arrays(ends * nearest, near.ravel()),
                    pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends * codes.shape[1]), pa.py_buffer(codes.tobytes())]),
                ], ["id", "near", "code"])

    return vectors.select("id", "vector").mapInArrow(describe, "id long, near array<int>, code binary")


def _dealt(members: DataFrame, block: int) -> DataFrame:
    """Adds ``low`` and ``high``, which deal every pair of members (``group``, ``id``) of a list to one task, and ``own``, the block of the member.

    A list is split into blocks of about ``block`` members, and a task gets two of them, or one.
    """
    sizes = members.groupBy("group").count().where(F.col("count") > block)
    sizes = F.broadcast(sizes.select("group", F.ceil(F.col("count") / block).cast("int").alias("blocks")))
    blocks = F.coalesce("blocks", F.lit(1))
    dealt = members.join(sizes, "group", "left").withColumn("own", F.pmod(F.xxhash64("id"), blocks).cast("int"))
    dealt = dealt.withColumn("met", F.explode(F.sequence(F.lit(0), blocks - 1)))
    return dealt.withColumns({"low": F.least("own", "met"), "high": F.greatest("own", "met")}).drop("blocks", "met")


def _may_have_links(lists: DataFrame, threshold: float, block: int) -> DataFrame:
    """Rows (``group``, ``id``): the members with a code so close to another one in the list that the cosine may reach ``threshold``."""
    def likely(key: tuple, table: pa.Table) -> pa.Table:
        codes = table["code"].combine_chunks()
        rows = np.frombuffer(b"".join(codes.to_pylist()), np.int8).reshape(len(codes), -1).astype(np.float32)
        lengths = np.sqrt((rows * rows).sum(1, keepdims=True))
        # rounding moves a component by half a unit at most, which bounds the angle between a vector and its code
        turned = 2 * np.arcsin(min(1.0, 0.5 * rows.shape[1] ** 0.5 / float(lengths.min())))
        least = np.cos(min(np.pi, np.arccos(threshold) + turned)) - 1e-5
        rows /= lengths
        alone = key[1].as_py() == key[2].as_py()
        first = table["own"].to_numpy() == key[1].as_py()
        ones, others = np.flatnonzero(first), np.flatnonzero(first if alone else ~first)
        across, found = rows[others].T, np.zeros(len(rows), bool)
        for start in range(0, len(ones), STRIP):
            strip = ones[start: start + STRIP]
            close = rows[strip] @ across >= least
            if alone:
                close[np.arange(len(strip)), start + np.arange(len(strip))] = False
            found[strip] |= close.any(1)
            found[others] |= close.any(0)
        return table.select(["group", "id"]).filter(pa.array(found))

    dealt = _dealt(lists, block).select("group", "low", "high", "own", "id", "code")
    return dealt.groupBy("group", "low", "high").applyInArrow(likely, "group int, id long").distinct()


def _links(members: DataFrame, threshold: float, block: int) -> DataFrame:
    """Rows (``id``, ``reaches``, ``links``) for members with links: the smallest id that links in a task lead to, and the summed copies of the vectors linked directly.

    A pair that shares several pivots counts in the list of the first of them.
    """
    def linked(key: tuple, table: pa.Table) -> pa.Table:
        group, low, high = (value.as_py() for value in key)
        table = table.sort_by("id")
        ids, copies, first = table["id"].to_numpy(), table["copies"].to_numpy(), table["own"].to_numpy() == low
        rows, near = _directions(table["vector"].combine_chunks()), _matrix(table["near"].combine_chunks())
        ones, others = np.flatnonzero(first), np.flatnonzero(first if low == high else ~first)
        across, links, label = rows[others].T, np.zeros(len(rows)), np.arange(len(rows))
        earlier = [column for column in near.T if (column < group).any()]
        for start in range(0, len(ones), STRIP):
            one, other = np.nonzero(rows[ones[start: start + STRIP]] @ across >= threshold)
            one, other = ones[start + one], others[other]
            new = one < other if low == high else np.ones(len(one), bool)
            one, other = one[new], other[new]
            for a in earlier:
                for b in earlier:
                    new = (a[one] != b[other]) | (a[one] >= group)
                    one, other = one[new], other[new]
            if len(one):
                links += np.bincount(one, copies[other], len(rows)) + np.bincount(other, copies[one], len(rows))
                label = smallest_reachable(len(rows), np.r_[np.arange(len(rows)), one], np.r_[label, other])
        some = links > 0
        return pa.table({"id": ids[some], "reaches": ids[label[some]], "links": links[some].astype(np.int64)})

    dealt = _dealt(members, block).select("group", "low", "high", "own", "id", "copies", "near", "vector")
    return dealt.groupBy("group", "low", "high").applyInArrow(linked, "id long, reaches long, links long")


def linked_vectors(vectors: DataFrame, vector: str = "embedding", key: str = "vec_id", threshold: float = 0.9,
                   pivots: int | None = None, nearest: int = 8, block: int = 8192) -> DataFrame:
    """One row per vector: ``key``, ``n_links``, ``component_id`` and ``kept``.

    A link is a pair with a cosine of at least ``threshold``. ``n_links``
    counts the other vectors linked directly, ``component_id`` is the smallest
    key that links lead to, and ``kept`` marks one vector of each component.
    Vectors that are null or zero, hold null or non-finite components, or are
    not of the most frequent length, link with nothing. ``key`` is a long;
    where it is null or repeats, every row still counts as a vector of its own.

    Two vectors meet if they share one of their ``nearest`` reference points.
    By default the number of ``pivots`` grows with the square root of the
    number of different vectors.
    """
    own_rows, own = identified(vectors.select(key, vector), key)
    if own != key:
        found = linked_vectors(own_rows, vector, own, threshold, pivots, nearest, block)
        return with_keys(found, own_rows, own, key, ("component_id",)).withColumn("kept", F.col(key).eqNullSafe(F.col("component_id")))
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"))
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = rows.where(finite & F.exists("vector", lambda x: x != 0))
    length = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if length is None:
        return rows.select(F.col("id").alias(key), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    usable = usable.where(F.size("vector") == length.n)

    # equal vectors have equal digests of 128 bits; only the first of them is compared with others
    digests = usable.select("id", F.xxhash64("vector").alias("digest"), F.xxhash64(F.lit(1), "vector").alias("digest2"))
    originals = digests.groupBy("digest", "digest2").agg(F.min("id").alias("original"), F.count("*").alias("copies"))
    repeated = materialize(originals.where("copies > 1"))
    same = materialize(digests.join(repeated, ["digest", "digest2"]).select("id", "original", "copies"))
    different = _with_ids(usable, same.where("id != original").select("id"), "left_anti")

    if pivots is None:
        pivots = int(PIVOTS_PER_ROOT * different.count() ** 0.5) + 1
    sample = different.orderBy(F.xxhash64("id"), "id").limit(pivots).select("vector").toArrow()
    described = materialize(_describe(different, _directions(sample["vector"].combine_chunks()), nearest))
    lists = described.select(F.explode("near").alias("group"), "id", "code")
    likely = materialize(_may_have_links(lists, threshold, block))
    compared = materialize(likely.select("id").distinct())
    compared = _with_ids(different, compared, "left_semi").join(_with_ids(described.select("id", "near"), compared, "left_semi"), "id")
    compared = compared.join(same.where("id = original").select("id", "copies"), "id", "left").withColumn("copies", F.coalesce("copies", F.lit(1)))
    linked = materialize(_links(likely.join(compared, "id"), threshold, block))

    groups = components(linked.select(F.col("id").alias("a"), F.col("reaches").alias("b"))).withColumnRenamed("id", "original")
    counts = linked.groupBy(F.col("id").alias("original")).agg(F.sum("links").alias("links"))
    found = rows.select("id").join(same, "id", "left").withColumn("original", F.coalesce("original", "id"))
    found = found.join(counts.join(groups, "original", "left"), "original", "left")
    component = F.coalesce("component", "original")
    return found.select(
        F.col("id").alias(key), (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        component.alias("component_id"), (F.col("id") == component).alias("kept"))


def embedding_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and component of every embedding."""
    return linked_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
