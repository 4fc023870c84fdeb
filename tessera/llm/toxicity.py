"""Toxicity scores from a factorization machine over hashed terms.

The score of a document is the logistic of a bias, a weight for every term it
holds, and the inner products of the terms' factor vectors for every pair of
terms it holds. The pairs let the model learn that two terms are toxic only
together. Terms are hashes of whole lower-case words and of their beginnings,
which cover inflected forms that no training text holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.labelled import fold_of, labelled_sample
from tessera.llm.terms import WORD_BYTES, chunks

PREFIXES = (4, 5, 6, None)
TABLE_BITS = 20


def _terms(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yields (first row, last row, text of each term, term hash)."""
    for row, end, words in chunks(texts, WORD_BYTES, lower=True):
        yield row, end, words.text, np.stack([words.hashes(n) + np.uint64(n or 0) for n in PREFIXES])


@dataclass
class FactorizationMachine:
    """``terms`` are sorted hashes; ``weights`` and ``factors`` have a row for each."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def __post_init__(self) -> None:
        self._table = np.zeros(2**TABLE_BITS, bool)
        self._table[self.terms & np.uint64(2**TABLE_BITS - 1)] = True

    def held_terms(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(text, term number) of every distinct model term in each text."""
        found = [np.zeros(0, np.int64)]
        for row, _, text, hashes in _terms(texts):
            for level in hashes:
                maybe = np.flatnonzero(self._table[level & np.uint64(2**TABLE_BITS - 1)])
                at = np.minimum(np.searchsorted(self.terms, level[maybe]), len(self.terms) - 1)
                hit = self.terms[at] == level[maybe]
                found.append(np.unique((text[maybe[hit]] + row) * len(self.terms) + at[hit]))
        pairs = np.unique(np.concatenate(found))
        return pairs // len(self.terms), pairs % len(self.terms)

    def score(self, texts: pa.Array) -> np.ndarray:
        text, term = self.held_terms(texts)
        linear = np.bincount(text, self.weights[term], len(texts))
        pairs = np.zeros(len(texts))
        for factor in self.factors.T:
            pairs += np.bincount(text, factor[term], len(texts)) ** 2 - np.bincount(text, factor[term] ** 2, len(texts))
        return _logistic(self.bias + linear + pairs / 2)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def _choose_terms(texts: pa.Array, labels: np.ndarray, n_terms: int, min_texts: int, bits: int = 21) -> np.ndarray:
    """Half of the terms are those most tied to either label, half the most widespread.

    Terms are counted in 2 ** ``bits`` buckets, so the memory does not depend on the texts.
    """
    mask = np.uint64(2**bits - 1)
    texts_with, toxic_with = np.zeros(2**bits, np.float32), np.zeros(2**bits, np.float32)
    for row, end, text, hashes in _terms(texts):
        for level in hashes:
            held = np.unique((text.astype(np.uint64) << np.uint64(bits)) | (level & mask))
            owner, bucket = (held >> np.uint64(bits)).astype(np.int64), (held & mask).astype(np.int64)
            np.add.at(texts_with, bucket, np.float32(1))
            np.add.at(toxic_with, bucket, labels[row:end][owner].astype(np.float32))
    share = labels.mean()
    tie = np.abs(toxic_with - share * texts_with) / np.sqrt(share * (1 - share) * texts_with + 1e-9)
    tie[texts_with < min_texts] = texts_with[texts_with < min_texts] = 0
    chosen = np.zeros(2**bits, bool)
    for value in (tie, texts_with):
        chosen[np.argpartition(-value, n_terms // 2)[: n_terms // 2]] = True
    chosen &= texts_with > 0
    terms = [np.unique(level[chosen[(level & mask).astype(np.int64)]]) for *_, hashes in _terms(texts) for level in hashes]
    return np.unique(np.concatenate(terms))


def train(texts: pa.Array, labels: np.ndarray, n_terms: int = 2048, n_factors: int = 8, min_texts: int = 5,
          epochs: int = 30, batch: int = 512, rate: float = 0.02, decay: float = 1e-4, seed: int = 1) -> FactorizationMachine:
    """Fits the machine with Adam on dense 0/1 rows of the chosen terms.

    Without both labels among the rows, the model scores every text with the
    share of label 1 (0.5 without rows).
    """
    share = labels.mean() if len(labels) else 0.5
    if not len(labels) or not 0 < share < 1:
        return FactorizationMachine(np.zeros(1, np.uint64), 35.0 * np.sign(share - 0.5), np.zeros(1), np.zeros((1, n_factors)))
    terms = _choose_terms(texts, labels, n_terms, min_texts)
    if not len(terms):
        return FactorizationMachine(np.zeros(1, np.uint64), float(np.log(share / (1 - share))), np.zeros(1), np.zeros((1, n_factors)))
    random = np.random.default_rng(seed)
    start = float(np.log(share / (1 - share)))
    model = FactorizationMachine(terms, start, np.zeros(len(terms)), np.zeros((len(terms), n_factors)))
    text, term = model.held_terms(texts)
    support = np.bincount(term, minlength=len(terms)) >= min_texts  # drops rare terms that share a bucket with a chosen one
    column = np.cumsum(support) - 1
    terms, known = terms[support], support[term]
    held = np.zeros((len(texts), len(terms)), np.uint8)
    held[text[known], column[term[known]]] = 1
    values = np.concatenate([[start], np.zeros(len(terms)), random.normal(0, 0.01, len(terms) * n_factors)])
    mean, square, steps = np.zeros_like(values), np.zeros_like(values), 0
    for epoch in range(epochs):
        order = random.permutation(len(texts))
        for at in range(0, len(order), batch):
            rows = order[at: at + batch]
            x = held[rows].astype(np.float32)
            weights, factors = values[1: len(terms) + 1], values[len(terms) + 1:].reshape(-1, n_factors)
            sums = x @ factors.astype(np.float32)
            raw = values[0] + x @ weights + ((sums**2).sum(1) - x @ (factors**2).sum(1)) / 2
            error = ((_logistic(raw) - labels[rows]) / len(rows)).astype(np.float32)
            by_term = x.T @ error
            slope = np.concatenate([[error.sum()], by_term, (x.T @ (error[:, None] * sums) - by_term[:, None] * factors).ravel()])
            slope[1:] += decay * values[1:]
            steps += 1
            mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
            values -= rate * (1 - epoch / epochs) * (mean / (1 - 0.9**steps)) / (np.sqrt(square / (1 - 0.999**steps)) + 1e-8)
    return FactorizationMachine(terms, values[0], values[1: len(terms) + 1], values[len(terms) + 1:].reshape(-1, n_factors))


def score_toxicity(docs: DataFrame, model: FactorizationMachine, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row (``key``, ``score``) per document; null and empty texts get the score of a text without terms."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(shared.value.score(batch.column(1)))], ["key", "score"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(score, f"key {rows.schema['key'].dataType.simpleString()}, score double").withColumnRenamed("key", key)


def document_toxicity(spark: SparkSession, sf_dir: str, limit: int = 10_000) -> DataFrame:
    """Toxicity of every document, learnt from at most ``limit`` labelled rows outside the held-out fifth."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    held_out = fold_of(F.col("doc_id"), 5) == 0
    model = train(*labelled_sample(docs, labels, "toxic", ~held_out, limit))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
