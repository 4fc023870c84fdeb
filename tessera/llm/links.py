"""Comparing the members of groups pair by pair.

A group is split into blocks of bounded size, and each task gets the members
of two blocks, so no task holds a whole group, however large. What leaves a
task is a row for each member, never a row for each pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: (ids, True for members of the first of two blocks, payload columns) -> pairs of row numbers that are linked
Compare = Callable[[np.ndarray, np.ndarray, list[pa.Array]], tuple[np.ndarray, np.ndarray]]


def smallest_reachable(n: int, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """For each of ``n`` rows the smallest row that links lead to."""
    label = np.arange(n)
    while True:
        before = label.copy()
        np.minimum.at(label, one, label[other])
        np.minimum.at(label, other, label[one])
        label = label[label]
        if (label == before).all():
            return label


def pairs_within(first: np.ndarray) -> np.ndarray:
    """Mask of the pairs (i, j) that a task must compare.

    All pairs i < j of a block with itself (every row is in the first block),
    and otherwise the pairs of a row of the first block with one of the second.
    """
    if first.all():
        return np.triu(np.ones((len(first), len(first)), bool), 1)
    return first[:, None] & ~first[None, :]


def link_members(members: DataFrame, payload: list[str], compare: Compare, block: int, weight: str | None = None) -> DataFrame:
    """Compares all pairs inside each group.

    ``members`` has the columns ``group``, ``id`` (long, once per group) and
    the payload. Returns rows (``id``, ``reaches``, ``links``) for members with
    links: the smallest id reachable inside the task, and the summed
    ``weight`` (1 by default) of the members linked directly.
    """
    sized = members.withColumn("blocks", F.ceil(F.count("*").over(Window.partitionBy("group")) / block).cast("int"))
    sized = sized.withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    dealt = sized.withColumn("met", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    low, high = F.least("own", "met"), F.greatest("own", "met")
    weight_column: Column = F.col(weight) if weight else F.lit(1)
    rows = dealt.select(F.xxhash64("group", low, high).alias("task"), (F.col("own") == low).alias("first"), "id",
                        weight_column.cast("long").alias("weight"), *payload)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(table: pa.Table) -> Iterator[pa.RecordBatch]:
            tasks, first = table["task"].to_numpy(), table["first"].to_numpy()
            ids, weights = table["id"].to_numpy(), table["weight"].to_numpy()
            columns = [table[name].combine_chunks() for name in payload]
            found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
            bounds = np.flatnonzero(np.r_[True, tasks[1:] != tasks[:-1], True])
            for start, end in zip(bounds[:-1], bounds[1:], strict=True):
                if end - start < 2:
                    continue
                own = slice(start, end)
                one, other = compare(ids[own], first[own], [column.slice(start, end - start) for column in columns])
                if len(one):
                    n = end - start
                    links = np.bincount(one, weights[own][other], n) + np.bincount(other, weights[own][one], n)
                    order = np.argsort(ids[own])
                    rank = np.argsort(order)
                    reaches = ids[own][order][smallest_reachable(n, rank[one], rank[other])[rank]]
                    some = links > 0
                    found.append((ids[own][some], reaches[some], links[some].astype(np.int64)))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)],
                                                 ["id", "reaches", "links"])

        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(batch)
            tasks = batch.column(0).to_numpy()
            last = int(np.flatnonzero(tasks != tasks[-1])[-1]) + 1 if (tasks != tasks[-1]).any() else 0
            if last or held[0].column(0)[0].as_py() != tasks[-1]:
                yield from linked(pa.Table.from_batches([*held[:-1], batch.slice(0, last)]))
                held = [batch.slice(last)]
        if held:
            yield from linked(pa.Table.from_batches(held))

    return rows.repartition("task").sortWithinPartitions("task").mapInArrow(run, "id long, reaches long, links long")
