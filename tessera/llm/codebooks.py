"""Compresses vectors to a few bytes: one codebook entry for each part of a vector.

The codebooks are learned in rounds, like k-means, on whole numbers, so that
sums over any split of the rows are exact and every run gives the same codes.

To find the entry nearest to a part, space is divided into a grid. An entry
can be nearest somewhere in a cell only if its least distance to the cell's
box is not above another entry's greatest distance. The entries that remain
are remembered for each cell, and only those are compared exactly. Copies and
close neighbours share a cell.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import materialize

#: Components are cut off here, so that squared distances fit into 64 bits.
LARGEST = 2**24
#: Width of a grid cell in whole numbers.
CELL = 64
#: Cells remembered at a time, and cells or pairs of a part and an entry that are compared at once.
MOST_CELLS, CELLS_AT_ONCE, PAIRS_AT_ONCE = 50_000, 256, 200_000
#: Groups whose totals may be sent to every task.
FEW_GROUPS = 100_000


class Cells:
    """Finds nearest entries of one codebook (entry, component) and remembers the candidates of each grid cell."""

    def __init__(self, entries: np.ndarray, cell: int = CELL):
        self.entries, self.cell = entries, cell
        self.known: dict[bytes, np.ndarray] = {}

    def _candidates(self, cells: np.ndarray) -> list[np.ndarray]:
        """Entries that no other entry dominates across the box of each cell, in ascending order."""
        found = []
        for at in range(0, len(cells), CELLS_AT_ONCE):
            # distances are doubled, so that the middle of a box is a whole number
            sums = 2 * cells[at: at + CELLS_AT_ONCE, None] * self.cell + self.cell - 1
            away = np.abs(2 * self.entries - sums)
            most = ((away + (self.cell - 1)) ** 2).sum(2).min(1)
            least = (np.maximum(away - (self.cell - 1), 0) ** 2).sum(2)
            found += [np.flatnonzero(row) for row in least <= most[:, None]]
        return found

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Entry and squared distance for each row; the lower entry of equally near ones."""
        keys = np.ascontiguousarray(parts // self.cell)
        _, first, cell_of = np.unique(keys.view(f"V{keys.shape[1] * 8}").ravel(), return_index=True, return_inverse=True)
        names = [key.tobytes() for key in keys[first]]
        if len(self.known) + len(names) > MOST_CELLS:
            self.known.clear()
        new = [i for i, name in enumerate(names) if name not in self.known]
        self.known.update(zip((names[i] for i in new), self._candidates(keys[first[new]]), strict=True))
        candidates = [self.known[name] for name in names]
        sizes = np.array([len(one) for one in candidates], np.int64)[cell_of]
        entry, distance = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
        ends = np.cumsum(sizes)
        start = 0
        while start < len(parts):
            end = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + PAIRS_AT_ONCE, side="right")))
            tried = np.concatenate([candidates[i] for i in cell_of[start:end]])
            row = np.repeat(np.arange(end - start), sizes[start:end])
            away = ((parts[start:end][row] - self.entries[tried]) ** 2).sum(1)
            distance[start:end] = np.minimum.reduceat(away, np.cumsum(sizes[start:end]) - sizes[start:end])
            hits = np.flatnonzero(away == distance[start:end][row])
            entry[start:end] = tried[hits[np.r_[True, np.diff(row[hits]) > 0]]]
            start = end
        return entry, distance


@dataclass
class Codebooks:
    """``entries`` (part, entry, component) for vectors of ``length`` components, multiplied by ``scale`` and rounded down."""

    entries: np.ndarray
    length: int
    scale: int

    def parts(self, vectors: pa.Array) -> np.ndarray:
        """The whole numbers of some vectors as (part, vector, component); the last part is filled up with zeros."""
        count, _, width = self.entries.shape
        rows = np.zeros((len(vectors), count * width), np.int64)
        numbers = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * self.scale)
        rows[:, : self.length] = np.clip(numbers, -LARGEST, LARGEST).reshape(len(vectors), self.length)
        return rows.reshape(len(vectors), count, width).transpose(1, 0, 2)

    def digest(self) -> str:
        """SHA-256 of all components, joined by commas in the order of parts, entries and places."""
        return sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def finite_vectors(vectors: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector has components, all of them finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return vectors.where(finite & (F.size(vector) > 0))


def learn_codebooks(vectors: DataFrame, vector: str = "embedding", key: str = "vec_id", parts: int = 4, entries: int = 256,
                    rounds: int = 4, scale: int = 1024) -> Codebooks:
    """Codebooks for vectors, of ``entries`` (256 at most) for each of ``parts``.

    Rows count whose vector is finite and has the most frequent length.

    They start as the vectors with the smallest keys. In every round each
    part counts towards its nearest entry, which then moves to the rounded
    down mean of its parts; an entry without parts stays. Tasks return sums
    for the entries, so what reaches the driver doesn't grow with the rows.
    """
    usable = finite_vectors(vectors, vector)
    common = usable.groupBy(F.size(vector).alias("n")).count().orderBy(F.desc("count"), "n").first()
    length = common.n if common else 0
    usable = usable.where(F.size(vector) == length)
    width = -(-length // parts)
    books = Codebooks(np.zeros((parts, 0, width), np.int64), length, scale)
    if not length:
        return books
    first = usable.orderBy(key, vector).select(F.col(vector).alias("vector")).limit(entries).toArrow()
    books.entries = books.parts(first["vector"].combine_chunks())

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = [Cells(book) for book in books.entries]
        totals = np.zeros((*books.entries.shape[:2], width + 1), np.int64)
        for batch in batches:
            if batch.num_rows:
                for cell, total, rows in zip(cells, totals, books.parts(batch.column(0)), strict=True):
                    entry, _ = cell.nearest(rows)
                    np.add.at(total, entry, np.c_[rows, np.ones(len(rows), np.int64)])
        some = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(totals.ravel()[some])], ["slot", "total"])

    for _ in range(rounds):
        found = usable.select(vector).mapInArrow(sums, "slot long, total long").groupBy("slot").agg(F.sum("total").alias("total")).toArrow()
        totals = np.zeros((*books.entries.shape[:2], width + 1), np.int64)
        totals.ravel()[found["slot"].to_numpy()] = found["total"].to_numpy()
        used = totals[:, :, -1:]
        books.entries = np.where(used > 0, totals[:, :, :-1] // np.maximum(used, 1), books.entries)
    return books


def encode_vectors(vectors: DataFrame, books: Codebooks, vector: str = "embedding") -> DataFrame:
    """The rows that ``books`` fits, with the columns ``code``, two hex digits for each part, and ``error``, the squared distance to the entries."""
    @F.arrow_udf("code string, error long")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cells = [Cells(book) for book in books.entries]
        for batch in batches:
            found = [cell.nearest(rows) for cell, rows in zip(cells, books.parts(batch), strict=True)] if len(batch) else []
            codes = np.stack([entry for entry, _ in found], 1).astype(np.uint8).tobytes().hex() if found else ""
            digits = 2 * len(cells)
            errors = sum(distance for _, distance in found) if found else np.zeros(0, np.int64)
            yield pa.StructArray.from_arrays([pa.array([codes[i * digits: (i + 1) * digits] for i in range(len(batch))], pa.string()),
                                              pa.array(errors, pa.int64())], ["code", "error"])

    usable = finite_vectors(vectors, vector).where(F.size(vector) == books.length)
    own = "coded"
    while own in vectors.columns:
        own += "_"
    return usable.withColumn(own, encoded(vector)).withColumns({"code": F.col(f"{own}.code"), "error": F.col(f"{own}.error")}).drop(own)


def with_group_total(rows: DataFrame, group: str, value: str, total: str) -> DataFrame:
    """Adds the sum of ``value`` over all rows with an equal ``group``; nulls are equal."""
    totals = materialize(rows.groupBy(F.col(group).alias("total_group")).agg(F.sum(value).alias(total)))
    if totals.count() <= FEW_GROUPS:
        totals = F.broadcast(totals)
    return rows.join(totals, F.col(group).eqNullSafe(F.col("total_group"))).drop("total_group")


def embedding_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Code and error of every embedding, the error of its label, and a digest of the codebooks."""
    vectors = materialize(spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", "embedding", "label"))
    books = learn_codebooks(vectors)
    coded = materialize(encode_vectors(vectors, books).select("vec_id", "label", "code", "error"))
    return with_group_total(coded, "label", "error", "label_error").select(
        "vec_id", "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256"))
