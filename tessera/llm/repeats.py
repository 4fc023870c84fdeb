"""Removes passages that occur more than once in a corpus, word by word.

A window is a run of consecutive words of one text. A first pass over the
texts fills a count-min sketch, which never counts too few. It need not count
every window: equal windows hold the same rarest shorter run of words (the one
with the smallest hash), so the sketch counts only runs that are the rarest of
some window, and the count of its rarest run is an overestimate for a window.
A second pass groups exactly those windows that the sketch estimates to be
repeated, so no repeated window is lost.

A window that repeats within a few MB of text is known to be repeated at once.
One of its places then stands for it in the grouping, and the others are
spread over all tasks, so a passage in a third of all texts loads no task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.terms import BASE, INVERSE, Words, byte_runs, chunks, mix, NOT_SPACE

#: The counters of the sketch are merged in slices of so many.
SLICE = 2**16


def _sliding(values: np.ndarray, width: int, smaller: np.ufunc) -> np.ndarray:
    """The least (or greatest) of each ``width`` neighbours; ``width`` is a power of two."""
    step = 1
    while step < width:
        values = smaller(values[:-step], values[step:])
        step *= 2
    return values


def _runs(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` words, from the differences of one running polynomial sum."""
    def powers(base: int) -> np.ndarray:
        factors = np.full(len(hashes) + 1, base, np.uint64)
        factors[0] = 1
        return np.cumprod(factors)

    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers(BASE)[:-1], out=sums[1:])
    return mix((sums[n:] - sums[:-n]) * powers(INVERSE)[: len(sums) - n])


class TextWindows:
    """The windows of ``n`` words in some texts."""

    def __init__(self, words: Words, n: int):
        self.words, self.n = words, n
        self.hashes = words.hashes()
        count = max(len(self.hashes) - n + 1, 0)
        #: Word number at which each window begins.
        self.at = np.flatnonzero(words.text[:count] == words.text[n - 1: n - 1 + count])
        # half of the window, so that few runs are the rarest of one and the runs are still long
        self.span = 1 << (max(n // 2, 1).bit_length() - 1)
        self.short = _runs(self.hashes, n - self.span + 1) if len(self.at) else np.zeros(0, np.uint64)
        self.rarest = _sliding(self.short, self.span, np.minimum)[self.at] if len(self.at) else self.short

    def counted(self) -> np.ndarray:
        """Hashes of the runs that are the rarest of some window, once for each place."""
        if not len(self.at):
            return self.short
        least = np.zeros(len(self.short) + self.span - 1, np.uint64)  # 0 where no window begins
        least[self.at + self.span - 1] = self.rarest
        return self.short[_sliding(least, self.span, np.maximum) == self.short]

    def keys(self, some: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """96 bits of hash for some of the windows."""
        other = _runs(mix(self.hashes ^ np.uint64(BASE)), self.n)
        return _runs(self.hashes, self.n)[self.at[some]], other[self.at[some]] >> np.uint64(32)


def _cells(hashes: np.ndarray, counters: int) -> Iterator[np.ndarray]:
    """The counter of each hash in both rows of the sketch."""
    for row in range(2):
        hashes = mix(hashes)
        yield (hashes % np.uint64(counters)).astype(np.int64) + row * counters


class Sketch:
    """For each counter of two rows, whether it reached 2."""

    def __init__(self, bits: np.ndarray, counters: int):
        self.bits, self.counters = bits, counters

    def repeated(self, hashes: np.ndarray) -> np.ndarray:
        found = np.ones(len(hashes), bool)
        for cells in _cells(hashes, self.counters):
            found &= (self.bits[cells >> 3] >> (cells & 7).astype(np.uint8) & 1).astype(bool)
        return found


def sketch_windows(texts: DataFrame, n: int, counters: int) -> Sketch:
    """Counts the windows of the only column of ``texts``, in two rows of ``counters`` counters.

    Tasks return what they counted in slices, which are merged apart from
    each other. A counter stops at 2 and takes one bit in the result.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counted = [TextWindows(words, n).counted() for batch in batches for _, _, words in chunks(batch.column(0))]
        cells = np.sort(np.concatenate([cells for one in counted for cells in _cells(one, counters)] or [np.zeros(0, np.int64)]))
        bounds = np.flatnonzero(np.r_[True, np.diff(cells // SLICE) > 0, True]) if len(cells) else [0]
        places = (cells % SLICE).astype(np.uint16)
        for i in range(0, len(bounds) - 1, 1000):
            own = bounds[i: i + 1001]
            yield pa.RecordBatch.from_arrays([pa.array(cells[own[:-1]] // SLICE), pa.array(
                [places[a:b].tobytes() for a, b in zip(own[:-1], own[1:], strict=True)], pa.binary())], ["slice", "places"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, once, twice = None, np.zeros(SLICE, bool), np.zeros(SLICE, bool)

        def merged() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([current]), pa.array([np.packbits(twice, bitorder="little").tobytes()])], ["slice", "bits"])

        for batch in batches:
            for number, places in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if number != current:
                    if current is not None:
                        yield merged()
                    current, once[:], twice[:] = number, False, False
                cells = np.frombuffer(places, np.uint16)
                twice[cells[once[cells]]] = True
                twice[cells[1:][cells[1:] == cells[:-1]]] = True
                once[cells] = True
        if current is not None:
            yield merged()

    slices = texts.mapInArrow(count, "slice long, places binary").repartition("slice").sortWithinPartitions("slice")
    found = slices.mapInArrow(merge, "slice long, bits binary").toArrow()
    bits = np.zeros((2 * counters // SLICE, SLICE // 8), np.uint8)
    for number, own in zip(found["slice"].to_pylist(), found["bits"], strict=True):
        bits[number] = np.frombuffer(own.as_buffer(), np.uint8)
    return Sketch(bits.ravel(), counters)


def _places(batch: pa.RecordBatch, n: int, sketch: Sketch) -> Iterator[pa.RecordBatch]:
    """Windows estimated to be repeated, with their text's digest, their first word, and 2 if a repeat is already known, else 1."""
    digests = np.stack([batch.column(i).to_numpy().view(np.uint64) for i in (1, 2)], 1)
    digests, first, copies = np.unique(digests, axis=0, return_index=True, return_counts=True)
    for row, _, words in chunks(batch.column(0).take(pa.array(first))):
        windows = TextWindows(words, n)
        some = np.flatnonzero(sketch.repeated(windows.rarest))
        if not len(some):
            continue
        key, check = windows.keys(some)
        text = words.text[windows.at[some]]
        place = windows.at[some] - words.first[text]
        order = np.lexsort((check, key))
        key, check, text, place = key[order], check[order], text[order] + row, place[order]
        new = np.r_[True, (key[1:] != key[:-1]) | (check[1:] != check[:-1])]
        times = np.minimum(np.add.reduceat(copies[text], np.flatnonzero(new)), 2)[np.cumsum(new) - 1]
        # the other places of a window get keys of their own
        key = np.where(new, key, mix(key ^ mix(digests[text, 0] + place.astype(np.uint64))))
        yield pa.RecordBatch.from_arrays(
            [pa.array(key.view(np.int64)), pa.array(check.astype(np.int64)), pa.array(digests[text, 0].view(np.int64)),
             pa.array(digests[text, 1].view(np.int64)), pa.array(place.astype(np.int32)), pa.array(times.astype(np.int32))],
            ["window", "window_check", "digest", "digest_check", "place", "times"])


def _kept(texts: pa.Array, places: pa.Array, n: int) -> Iterator[pa.StructArray]:
    """Texts without the words that windows at ``places`` cover."""
    for row, end, data, offsets in byte_runs(texts):
        words = Words(data, offsets, NOT_SPACE)
        own = places.slice(row, end - row)
        starts = own.flatten().to_numpy() + np.repeat(words.first[:-1], own.value_lengths().fill_null(0).to_numpy())
        change = np.bincount(starts, minlength=len(words.start) + n + 1) - np.bincount(starts + n, minlength=len(words.start) + n + 1)
        keep = np.cumsum(change)[: len(words.start)] == 0
        start, stop, text = words.start[keep], words.end[keep], words.text[keep]
        follows = np.r_[text[1:] == text[:-1], False][: len(text)]
        edge = np.zeros(len(data) + 2, np.int8)
        np.add.at(edge, start, 1)
        np.add.at(edge, stop + follows, -1)  # with the white space after it if another word follows
        taken = np.cumsum(edge, dtype=np.int8)[: len(data)].astype(bool)
        data = data.copy()
        data[stop[follows]] = ord(" ")
        bounds = np.r_[0, np.cumsum(taken)][offsets]
        kept = pa.Array.from_buffers(pa.large_string(), end - row, [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data[taken])])
        number = np.diff(words.first)
        removed = number - np.bincount(text, minlength=end - row)
        yield pa.StructArray.from_arrays([pa.array(number), pa.array(removed), kept.cast(pa.string())], ["n_words", "n_removed", "kept_text"])


def without_repeats(docs: DataFrame, text: str = "text", key: str = "doc_id", n: int = 35, counters: int = 2**27) -> DataFrame:
    """One row per document: ``key``, ``n_words``, ``n_removed`` and ``kept_text``.

    Every word is removed that lies in a window of ``n`` words which also
    begins anywhere else, in the same text or in another; so nothing stays of
    repeated texts of ``n`` words or more. The other words are joined by one
    space. A null text is empty. Keys may be null or repeat.

    The sketch has two rows of ``counters`` counters (a multiple of 65,536),
    and every task gets ``counters`` / 4 bytes of it. Beyond about as many
    windows as 8 times ``counters`` it lets most windows pass; the result
    stays the same, but the second pass then groups nearly all windows.
    """
    rows = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    digest = [F.xxhash64("text").alias("digest"), F.crc32("text").alias("digest_check")]
    sketch = docs.sparkSession.sparkContext.broadcast(sketch_windows(rows.select("text"), n, counters))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield from _places(batch, n, sketch.value)

    @F.arrow_udf("n_words long, n_removed long, kept_text string")
    def kept(texts: pa.Array, places: pa.Array) -> pa.Array:
        kind = pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_text", pa.string())])
        return pa.concat_arrays([pa.array([], kind), *_kept(texts, places, n)])

    places = rows.select("text", *digest).mapInArrow(
        find, "window long, window_check long, digest long, digest_check long, place int, times int")
    times = F.sum("times").over(Window.partitionBy("window", "window_check"))
    repeated = places.withColumn("times", times).where("times > 1").groupBy("digest", "digest_check").agg(F.collect_set("place").alias("places"))
    joined = rows.select("*", *digest).join(repeated, ["digest", "digest_check"], "left")
    return joined.select(F.col("key").alias(key), kept("text", "places").alias("own")).select(key, "own.*")


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number of words of every document, how many of them lie in repeated passages, and a digest of the others."""
    found = without_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
