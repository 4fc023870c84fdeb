"""Links between documents whose word n-grams have a high Jaccard similarity.

Candidates share a band of MinHash values. The values of two candidates are
then compared a few at a time; as soon as the matches seen so far make it
improbable (below a tolerance) that the similarity reaches the threshold, the
pair is dropped. What remains forms families of similar documents, inside
which the n-gram sets themselves decide every link.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import lgamma

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.keys import identified, with_keys
from tessera.llm.links import link_members, pairs_within
from tessera.llm.terms import BASE, chunks, mix
from tessera.operators.components import components
from tessera.session import materialize

BANDS, ROWS = 32, 4
HASHES = BANDS * ROWS
#: Values compared before each decision to drop a pair.
STEP = 16
_RANDOM = np.random.default_rng(20)
_FACTORS = _RANDOM.integers(0, 2**32, HASHES, dtype=np.uint64).astype(np.uint32) | np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 2**32, HASHES, dtype=np.uint64).astype(np.uint32)


def ngram_sets(texts: pa.Array, n: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yields (first row, hashes, bounds): the distinct n-grams of row first + i are hashes[bounds[i]:bounds[i + 1]], sorted.

    A text of fewer than ``n`` words has one n-gram, all its words; a text
    without words has none.
    """
    for row, end, words in chunks(texts):
        hashes, rows = words.hashes(), end - row
        full = max(len(hashes) - n + 1, 0)
        grams = hashes[:full].copy()
        for i in range(1, n):
            grams = grams * np.uint64(BASE) + hashes[i: i + full]
        same = words.text[:full] == words.text[n - 1: n - 1 + full]
        grams, owner = mix(grams[same]), words.text[:full][same]
        counts = np.diff(words.first)
        short = np.flatnonzero((counts > 0) & (counts < n))
        whole = np.zeros(len(short), np.uint64)
        for i in range(n - 1):
            has = counts[short] > i
            whole[has] = whole[has] * np.uint64(BASE) + hashes[words.first[short[has]] + i]
        grams, owner = np.concatenate([grams, mix(whole)]), np.concatenate([owner, short])
        order = np.lexsort((grams, owner))
        grams, owner = grams[order], owner[order]
        new = np.ones(len(grams), bool)
        new[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
        grams, owner = grams[new], owner[new]
        yield row, grams, np.searchsorted(owner, np.arange(rows + 1))


def _fingerprints(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, grams, bounds in ngram_sets(batch.column(1), n):
                some = np.flatnonzero(bounds[1:] > bounds[:-1])
                if not len(some):
                    continue
                starts = bounds[some]
                low = (grams >> np.uint64(32)).astype(np.uint32)
                values = np.stack([np.minimum.reduceat(low * a + b, starts) for a, b in zip(_FACTORS, _SHIFTS, strict=True)], 1)
                digest = np.stack([np.add.reduceat(grams, starts), np.add.reduceat(mix(grams ^ np.uint64(BASE)), starts)], 1)
                ids = batch.column(0).take(pa.array(some + row))
                yield pa.RecordBatch.from_arrays(
                    [ids, _binary(digest), _binary(values)], ["id", "digest", "values"])
    return run


def _binary(rows: np.ndarray) -> pa.Array:
    width = rows.dtype.itemsize * rows.shape[1]
    return pa.Array.from_buffers(pa.binary(width), len(rows), [None, pa.py_buffer(np.ascontiguousarray(rows))]).cast(pa.binary())


def least_matches(threshold: float, tolerance: float) -> np.ndarray:
    """Fewest matches after STEP, 2 STEP, ... compared values with which a pair goes on.

    With an even prior, the similarity after k matches of m has a Beta(k + 1,
    m - k + 1) distribution; its mass above the threshold is the probability
    that the pair reaches it.
    """
    grid = np.linspace(0, 1, 20_001)[1:-1]
    least = []
    for m in range(STEP, HASHES + 1, STEP):
        for k in range(m + 1):
            density = np.exp(lgamma(m + 2) - lgamma(k + 1) - lgamma(m - k + 1) + k * np.log(grid) + (m - k) * np.log(1 - grid))
            if density[grid >= threshold].sum() / len(grid) >= tolerance:
                least.append(k)
                break
    return np.array(least)


def _band_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint32).reshape(-1, BANDS, ROWS).astype(np.uint64)
        keys = np.zeros(values.shape[:2], np.uint64) + np.arange(BANDS, dtype=np.uint64)
        for i in range(ROWS):
            keys = mix(keys * np.uint64(BASE) + values[:, :, i])
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(batch.column(0).to_numpy(), BANDS)), pa.array(keys.ravel().view(np.int64))],
                                         ["id", "group"])


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", n: int = 5, threshold: float = 0.8,
                    tolerance: float = 1e-6, block: int = 256) -> DataFrame:
    """One row per document: ``key``, ``class_id``, ``n_links`` and ``copy_of``.

    ``copy_of`` is the smallest key with the same set of word n-grams.
    ``n_links`` counts the other documents with a similarity of at least
    ``threshold``. ``class_id`` is the smallest key that links lead to. A text
    without words links with nothing. ``key`` is a long; where it is null or
    repeats, every row still counts as a document of its own.

    A pair at the threshold of 0.8 shares no band with probability 5e-8.
    """
    own_rows, own = identified(docs.select(key, text), key)
    if own != key:
        return with_keys(near_duplicates(own_rows, text, own, n, threshold, tolerance, block), own_rows, own, key, ("class_id", "copy_of"))
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    prints = materialize(rows.mapInArrow(_fingerprints(n), "id long, digest binary, values binary"))
    copies = prints.groupBy("digest").agg(F.min("id").alias("copy_of"), F.count("*").alias("copies"))
    members = materialize(prints.select("id", "digest").join(copies, "digest").select("id", "copy_of", "copies"))
    originals = members.where(F.col("id") == F.col("copy_of")).select("id", "copies")

    values = prints.select("id", "values").join(originals.select("id"), "id")
    keys = values.mapInArrow(_band_keys, "id long, group long")
    shared = keys.groupBy("group").agg(F.count("*").alias("size")).where("size > 1").select("group")
    candidates = materialize(keys.join(shared, "group")).join(values, "id")
    least = least_matches(threshold, tolerance)

    def likely(ids: np.ndarray, first: np.ndarray, columns: list[pa.Array]) -> tuple[np.ndarray, np.ndarray]:
        hashes = np.frombuffer(b"".join(columns[0].to_pylist()), np.uint32).reshape(len(ids), HASHES)
        one, other = np.nonzero(pairs_within(first))
        matches = np.zeros(len(one), np.int64)
        for step, fewest in enumerate(least):
            part = hashes[:, step * STEP: (step + 1) * STEP]
            matches += (part[one] == part[other]).sum(1)
            going = matches >= fewest
            one, other, matches = one[going], other[going], matches[going]
        return one, other

    families = components(link_members(candidates, ["values"], likely, block).select(F.col("id").alias("a"), F.col("reaches").alias("b")))
    families = families.join(originals, "id").withColumnRenamed("component", "group")

    def exact(ids: np.ndarray, first: np.ndarray, columns: list[pa.Array]) -> tuple[np.ndarray, np.ndarray]:
        sets = [grams[bounds[i]: bounds[i + 1]] for _, grams, bounds in ngram_sets(columns[0], n) for i in range(len(bounds) - 1)]
        sizes = np.array(list(map(len, sets)))
        _, number, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        place = np.cumsum(times > 1) - 1  # only n-grams of several texts count towards an intersection
        width = -(-max(int((times > 1).sum()), 1) // 64)
        ends = np.cumsum(sizes)
        packed = np.zeros((len(ids), width * 8), np.uint8)
        line = np.zeros(width * 64, bool)
        for i, end in enumerate(ends):
            own = number[end - sizes[i]: end]
            own = place[own[times[own] > 1]]
            line[own] = True
            packed[i] = np.packbits(line)
            line[own] = False
        packed = packed.view(np.uint64)
        wanted = pairs_within(first)
        found_one, found_other = [], []
        for i in np.flatnonzero(wanted.any(1)):
            others = np.flatnonzero(wanted[i])
            both = np.bitwise_count(packed[others] & packed[i]).sum(1, dtype=np.int64)
            hit = others[both >= threshold * (sizes[others] + sizes[i] - both) - 1e-9]
            found_one.append(np.full(len(hit), i))
            found_other.append(hit)
        return np.concatenate(found_one or [np.zeros(0, int)]), np.concatenate(found_other or [np.zeros(0, int)])

    linked = materialize(link_members(rows.join(families, "id"), ["text"], exact, block // 2, "copies"))
    classes = components(linked.select(F.col("id").alias("a"), F.col("reaches").alias("b"))).withColumnRenamed("id", "copy_of")
    counts = linked.groupBy(F.col("id").alias("copy_of")).agg(F.sum("links").alias("links"))
    found = members.join(counts.join(classes, "copy_of", "left"), "copy_of", "left")
    return rows.select("id").join(found, "id", "left").select(
        F.col("id").alias(key), F.coalesce("component", "copy_of", "id").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"), F.coalesce("copy_of", "id").alias("copy_of"))


def document_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Class of near-duplicates and number of links of every document."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
