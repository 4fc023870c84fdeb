"""Training rows for the text classifiers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold_of(doc_id: Column, folds: int) -> Column:
    """Fold of a document: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, learn: Column, limit: int) -> tuple[pa.Array, np.ndarray]:
    """Texts and 0/1 labels of at most ``limit`` labelled rows that satisfy ``learn``.

    The rows are those with the smallest hash of their id, so reruns agree.
    A null text counts as empty.
    """
    chosen = (labels.where(learn & F.col(label).isin(0, 1)).select("doc_id", F.col(label).alias("label"))
              .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").toArrow().sort_by("doc_id"))
    texts = rows["text"].combine_chunks().cast(pa.large_string()).fill_null("")
    return texts, rows["label"].to_numpy().astype(np.float64)
