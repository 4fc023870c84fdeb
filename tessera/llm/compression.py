"""Quality scores from how well a text compresses with good and with bad examples.

One zstandard dictionary is built from labelled good texts and one from bad
texts. A text like the good ones compresses better with the first. The
difference of the two compressed sizes per byte of the text is turned into a
probability by a logistic curve, fitted on labelled texts that the
dictionaries have not seen. A text is compressed in blocks, each with a fresh
dictionary, so that the end of a long text counts like its beginning.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.labelled import fold_of, labelled_sample

BLOCK_BYTES = 500
#: Added to a text's length, so that a few bytes decide little about a very short text.
SHORT_TEXT_BYTES = 50


def _blocks(text: bytes, size: int) -> list[bytes]:
    return [text[at: at + size] for at in range(0, len(text), size)]


def _dictionary(texts: list[bytes], size: int) -> bytes:
    """A trained dictionary; too few examples are used as they are."""
    examples = [block for text in texts for block in _blocks(text, 2 * BLOCK_BYTES)]
    try:
        return zstandard.train_dictionary(min(size, sum(map(len, examples)) // 10), examples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"\n".join(texts)[:size]


@dataclass
class CompressionClassifier:
    """``good`` and ``bad`` are dictionaries; ``slope`` and ``start`` are those of the logistic curve."""

    good: bytes
    bad: bytes
    slope: float = 0.0
    start: float = 0.0

    def gain(self, texts: pa.Array) -> np.ndarray:
        """Bytes that the good examples save over the bad ones, per byte of text."""
        good, bad = (zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(data), write_dict_id=False,
                                              write_content_size=False) for data in (self.good, self.bad))
        gains = np.zeros(len(texts))
        for row, text in enumerate(texts):
            data = (text.as_py() or "").encode()
            saved = sum(len(bad.compress(block)) - len(good.compress(block)) for block in _blocks(data, BLOCK_BYTES))
            gains[row] = saved / (len(data) + SHORT_TEXT_BYTES)
        return gains

    def score(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.start + self.slope * self.gain(texts), -35, 35)))


def _logistic_fit(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, steps: int = 50) -> tuple[float, float]:
    """Slope and start of the curve by Newton's method."""
    scale = x.std() or 1.0
    rows = np.stack([x / scale, np.ones(len(x))], 1)
    values = np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(rows @ values, -35, 35)))
        curve = (rows * (p * (1 - p))[:, None]).T @ rows + penalty * np.eye(2)
        values -= np.linalg.solve(curve, rows.T @ (p - y) + penalty * values)
    return values[0] / scale, values[1]


def train(texts: pa.Array, labels: np.ndarray, dictionary_bytes: int = 110_000) -> CompressionClassifier:
    """Builds the dictionaries from every other row and fits the curve on the rest.

    Without both labels among the rows, every text scores the share of good
    rows (0.5 without rows).
    """
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    examples = [[(texts[i].as_py() or "").encode() for i in range(0, len(labels), 2) if labels[i] == label] for label in (1, 0)]
    if not all(map(any, examples)) or len(set(labels[1::2])) < 2:
        return CompressionClassifier(b"-", b"-", 0.0, float(np.log(share / (1 - share))))
    model = CompressionClassifier(*(_dictionary(rows, dictionary_bytes) for rows in examples))
    unseen = np.arange(len(labels)) % 2 == 1
    model.slope, model.start = _logistic_fit(model.gain(texts.filter(pa.array(unseen))), labels[unseen])
    return model


def score_quality(docs: DataFrame, model: CompressionClassifier, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with the column ``score``; null and empty texts get the score of a text without evidence.

    ``score`` must not be the name of another column.
    """
    if score in docs.columns:
        raise ValueError(f"documents already have a column {score}")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index(text)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shared.value.score(batch.column(at)))],
                                             [*batch.schema.names, score])

    return docs.mapInArrow(add, T.StructType([*docs.schema, T.StructField(score, T.DoubleType())]))


def quality_model(spark: SparkSession, docs: DataFrame, sf_dir: str, limit: int = 10_000) -> CompressionClassifier:
    """The classifier learnt from at most ``limit`` labelled rows outside the held-out third."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return train(*labelled_sample(docs, labels, "quality", fold_of(F.col("doc_id"), 3) != 1, limit))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return score_quality(docs, quality_model(spark, docs, sf_dir)).select(
        "doc_id", (fold_of(F.col("doc_id"), 3) == 1).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
