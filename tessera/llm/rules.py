"""Quality rules for documents, in native Spark functions only.

The base rules measure length, symbols and repetition. The main rule compares
a document with two multinomial distributions of hashed word n-grams: that of
trusted documents and that of all documents. A document whose n-grams are, on
average, less likely under the trusted distribution than a threshold allows
is dropped. There is no random draw, so equal texts get equal verdicts.
"""

from __future__ import annotations

import json
import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACES = "\x20\t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: A sorted window key holds the upper bits of the window's hash and, below them, its position.
POSITION_BITS = 26


def _without(text: Column, characters: str) -> Column:
    return reduce(lambda left, char: F.replace(left, F.lit(char)), characters, text)


def words(text: Column) -> Column:
    """The runs of characters other than ASCII white space."""
    spaced = reduce(lambda left, char: F.replace(left, F.lit(char), F.lit(" ")), SPACES[1:], text)
    return F.filter(F.split(spaced, " "), lambda word: word != "")


def _joined(keys: Column, hashes: Column, skipped: int) -> Column:
    """Hashes of each key with the word ``skipped`` words after the key's first."""
    return F.slice(F.zip_with(keys, F.slice(hashes, skipped + 1, F.size(hashes)), lambda key, word: F.xxhash64(key, word)),
                   1, F.greatest(F.size(hashes) - skipped, F.lit(0)))


def _repeat_words(keys: Column, ordered: Column) -> Column:
    """Words covered by the windows of ``keys`` that occur more than once.

    ``ordered`` has the sorted window keys, so that equal windows are
    neighbours.
    """
    low = 2**POSITION_BITS - 1

    def same(one: Column, other: Column) -> Column:
        close = F.shiftright(one.bitwiseXOR(other), POSITION_BITS) == 0
        return F.when(close, F.get(keys, one.bitwiseAND(low).cast("int")) == F.get(keys, other.bitwiseAND(low).cast("int")))

    repeated = F.filter(ordered, lambda key, i: F.coalesce(same(key, F.get(ordered, i + 1)), F.lit(False))
                        | F.coalesce(F.when(i > 0, same(key, F.get(ordered, i - 1))), F.lit(False)))
    places = F.array_sort(F.transform(repeated, lambda key: key.bitwiseAND(low)))
    return F.get(F.transform(F.array(places), lambda at: F.aggregate(
        F.transform(at, lambda place, i: F.least(F.lit(3).cast("long"), F.coalesce(F.get(at, i + 1) - place, F.lit(3).cast("long")))),
        F.lit(0).cast("long"), lambda total, covered: total + covered)), 0)


def _line_counts(text: Column) -> tuple[Column, Column]:
    lines = F.filter(F.split(text, "\n"), lambda line: _without(line, SPACES) != "")
    return F.size(lines), F.size(F.array_distinct(lines))


def measure(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: ``key`` and the measures of its text; a null text is measured as an empty one.

    ``n_words``; ``word_chars``, the characters in words; ``n_symbols``;
    ``n_dup_lines``, lines with a word that equal an earlier one;
    ``n_repeat_words``, words in three-word windows that the text holds more
    than once; and ``grams``, the hashes of its words and pairs of words.
    """
    low = 2**POSITION_BITS - 1
    lines, distinct_lines = _line_counts(F.col("body"))
    # each step is a projection of its own, so that Spark computes every array once
    own = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("body")).withColumn("words", words(F.col("body")))
    own = own.select("key", "body", F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
                     F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"))
    own = own.withColumn("pairs", _joined(F.col("hashes"), F.col("hashes"), 1))
    own = own.withColumn("windows", _joined(F.col("pairs"), F.col("hashes"), 2))
    ordered = F.sort_array(F.transform("windows", lambda window, i: window.bitwiseAND(~low).bitwiseOR(i.cast("long"))))
    repeated = F.get(F.transform(F.array(ordered), lambda keys: _repeat_words(F.col("windows"), keys)), 0)
    return own.select(
        F.col("key").alias(key), F.size("hashes").cast("long").alias("n_words"), "word_chars",
        (F.length("body") - F.length(_without(F.col("body"), SYMBOLS))).cast("long").alias("n_symbols"),
        (lines - distinct_lines).cast("long").alias("n_dup_lines"),
        F.when(F.size(F.array_distinct("windows")) < F.size("windows"), repeated).otherwise(0).alias("n_repeat_words"),
        F.concat("hashes", "pairs").alias("grams"))


def _bucket(gram: Column, bits: int) -> Column:
    return gram.bitwiseAND(2**bits - 1).cast("int")


def looks_trusted(text: Column) -> Column:
    """Texts of some length without symbols or repeated lines that are not all in capitals."""
    lines, distinct_lines = _line_counts(text)
    return F.coalesce((F.length(text) >= 250) & (F.length(_without(text, SYMBOLS)) == F.length(text)) & (lines == distinct_lines)
                      & (text != F.upper(text)), F.lit(False))


def log_ratios(docs: DataFrame, trusted: Column, text: str = "text", bits: int = 14, prior: float = 1.0) -> list[float]:
    """Per bucket of hashed words and word pairs, the log of its share among trusted texts over its share among all texts."""
    own = docs.select(trusted.cast("long").alias("trusted"), F.transform(
        words(F.coalesce(F.col(text), F.lit(""))), lambda word: F.xxhash64(word)).alias("hashes"))
    grams = F.concat("hashes", _joined(F.col("hashes"), F.col("hashes"), 1))
    rows = (own.select("trusted", F.explode(grams).alias("gram")).groupBy(_bucket(F.col("gram"), bits).alias("bucket"))
            .agg(F.count("*").alias("every"), F.sum("trusted").alias("good")).collect())
    every, good = [prior] * 2**bits, [prior] * 2**bits
    for row in rows:
        every[row.bucket] += row.every
        good[row.bucket] += row.good
    if not any(row.good for row in rows):
        return [0.0] * 2**bits
    shift = math.log(sum(every) / sum(good))
    return [math.log(g / e) + shift for g, e in zip(good, every, strict=True)]


def judge(docs: DataFrame, ratios: list[float], text: str = "text", key: str = "doc_id", least: float = -0.07) -> DataFrame:
    """The measures of every document with ``log_ratio``, ``base_failed`` and ``kept``.

    ``log_ratio`` is the mean over the document's words and word pairs, 0
    without any. Rows with equal keys are judged one by one.
    """
    table, bits = F.from_json(F.lit(json.dumps(ratios)), "array<double>"), len(ratios).bit_length() - 1
    total = F.aggregate("grams", F.lit(0.0), lambda total, gram: total + F.get(table, _bucket(gram, bits)))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = measure(docs, text, key).withColumn("log_ratio", total / F.greatest(F.size("grams"), F.lit(1))).withColumn("base_failed", failed)
    return judged.drop("grams").withColumn("kept", ~F.col("base_failed") & (F.col("log_ratio") >= least))


def document_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return judge(docs, log_ratios(docs, looks_trusted(F.col("text")))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "log_ratio")
