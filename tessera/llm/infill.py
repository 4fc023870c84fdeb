"""Fill-in-the-middle: a text's middle moves to its end, so that a model learns to fill gaps.

A text is cut into units, a word with the white space before it, or white
space at the end. Two cuts between units are drawn for each text. To find the
cuts, the characters of many texts are sorted into classes that a wavelet
matrix indexes: its ranks count the units and characters before any byte, and
a bisection on the ranks of all texts at once finds the bytes to cut at.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.terms import NOT_SPACE, byte_runs

#: Marks before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = MARKS = ("<P>", "<S>", "<M>")
#: Classes of bytes: later bytes of a character, characters of a word, white space, and the characters that begin a unit.
LATER, WORD, SPACE, BEGIN = range(4)
CLASS_BITS = 2
PARTS = "n long, form string, prefix_chars long, middle_chars long, output string"


class Bits:
    """Bits with the number of ones before any place."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, bool)
        padded[: len(bits)] = bits
        self.blocks = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.zeros(len(self.blocks) + 1, np.int64)
        np.cumsum(np.bitwise_count(self.blocks), out=self.before[1:])

    def rank(self, places: np.ndarray) -> np.ndarray:
        block = places >> 6
        own = self.blocks[block] & ((np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1))
        return self.before[block] + np.bitwise_count(own)


class WaveletMatrix:
    """Counts of each symbol before any place of a sequence of small numbers."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels: list[tuple[int, int, Bits]] = []
        for bit in reversed(range(bits)):
            ones = (symbols >> bit & 1).astype(bool)
            self.levels.append((bit, len(symbols) - int(ones.sum()), Bits(ones)))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: int, places: np.ndarray) -> np.ndarray:
        """How often ``symbol`` stands before each place."""
        start, end = np.zeros_like(places), places
        for bit, zeros, ones in self.levels:
            if symbol >> bit & 1:
                start, end = zeros + ones.rank(start), zeros + ones.rank(end)
            else:
                start, end = start - ones.rank(start), end - ones.rank(end)
        return end - start


class Units:
    """The units of some texts."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        space = ~NOT_SPACE[data]
        classes = np.where(space, SPACE, WORD).astype(np.uint8)
        classes[(data & 0xC0) == 0x80] = LATER
        classes[1:][space[1:] & ~space[:-1]] = BEGIN
        self.start, self.end = offsets[:-1], offsets[1:]
        classes[self.start[self.end > self.start]] = BEGIN
        self.index = WaveletMatrix(classes, CLASS_BITS)
        self.before = self.index.rank(BEGIN, self.start)
        self.number = self.index.rank(BEGIN, self.end) - self.before

    def cut(self, units: np.ndarray) -> np.ndarray:
        """The byte after the first so many units of each text."""
        low, high = self.start.copy(), self.end.copy()
        while (low < high).any():
            middle = (low + high) // 2
            beyond = self.index.rank(BEGIN, np.minimum(middle + 1, self.end)) - self.before > units
            high = np.where(beyond, middle, high)
            low = np.where(beyond | (low >= high), low, middle + 1)
        return low

    def characters(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return end - start - self.index.rank(LATER, end) + self.index.rank(LATER, start)


def _rearranged(draws: pa.StructArray, rate: int, suffix_first: int) -> Iterator[pa.StructArray]:
    texts, (one, other, chosen, order) = draws.field("text"), (draws.field(f"h{i}").to_numpy() for i in range(1, 5))
    for row, end, data, offsets in byte_runs(texts):
        units, own = Units(data, offsets), slice(row, end)
        places = np.sort(np.stack([one[own], other[own]]) % (units.number + 1), axis=0)
        first, second = units.cut(places[0]), units.cut(places[1])
        whole = data.tobytes()
        forms, outputs = [], []
        for i, (a, b, c, d) in enumerate(zip(units.start.tolist(), first.tolist(), second.tolist(), units.end.tolist(), strict=True)):
            text = whole[a:d]
            if a == d or chosen[row + i] % 100 >= rate or any(mark.encode() in text for mark in MARKS):
                forms.append("plain")
                outputs.append(text)
                continue
            prefix, suffix = PREFIX.encode() + whole[a:b], SUFFIX.encode() + whole[c:d]
            forms.append("spm" if order[row + i] % 100 < suffix_first else "psm")
            outputs.append((suffix + prefix if forms[-1] == "spm" else prefix + suffix) + MIDDLE.encode() + whole[b:c])
        plain = np.array(forms) == "plain"
        yield pa.StructArray.from_arrays(
            [pa.array(units.number), pa.array(forms), pa.array(units.characters(units.start, first), mask=plain),
             pa.array(units.characters(first, second), mask=plain), pa.array(outputs, pa.binary()).cast(pa.string())],
            ["n", "form", "prefix_chars", "middle_chars", "output"])


def fill_in_middle(docs: DataFrame, text: str = "text", key: str = "doc_id", seed: int = 42, rate: int = 50, suffix_first: int = 80) -> DataFrame:
    """One row per document: ``key``, ``n`` units, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    Of 100 texts about ``rate`` are rearranged, and ``suffix_first`` of 100 of
    those have the suffix first (form ``spm``, else ``psm``). The others are
    ``plain`` and unchanged, as are empty texts and texts that hold a mark; a
    null text is empty. All draws depend on ``seed`` and the key alone, so
    equal keys with equal texts give equal rows; a null key counts as ''.
    """
    @F.arrow_udf(PARTS)
    def rearranged(draws: pa.Array) -> pa.Array:
        return pa.concat_arrays([pa.array([], draws_type), *_rearranged(draws, rate, suffix_first)])

    draws_type = pa.struct([("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.string())])
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"h{i + 1}") for i in range(4)]
    return docs.select(F.col(key), rearranged(F.struct(F.col(text).alias("text"), *draws)).alias("parts")).select(key, "parts.*")


def restore(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` made ``output`` from."""
    parts = F.split(output, "|".join(map(re.escape, MARKS)))
    places = {"psm": (1, 3, 2), "spm": (2, 3, 1)}
    joined = {name: F.concat(*(F.get(parts, i) for i in order)) for name, order in places.items()}
    return F.when(form == "psm", joined["psm"]).when(form == "spm", joined["spm"]).otherwise(output)


def infilled_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Form, sizes and digests of every document's rearranged and restored text."""
    made = fill_in_middle(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
