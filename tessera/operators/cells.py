"""Wide-column cells: ``(row_key, family, qualifier, value[, version])`` rows.

A wide-column store row is the set of cells sharing a row key. These
operators put tables into that shape, keep the newest versions of each cell,
read cells back by key and sample whole rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.keys import cell_text, md5_key

FAMILY = "info"


def table_to_cells(df: DataFrame, key: str, family: str = FAMILY, columns: list[str] | None = None,
                   extra: list[str] | None = None) -> DataFrame:
    """Every column of every row as a cell under ``md5(key)``; NULL and '' are
    the text 'null'. Repeated rows give their cells once. ``extra`` columns are
    carried along (e.g. a version)."""
    columns = columns or df.columns
    extra = extra or []
    texts = df.select(md5_key(key).alias("row_key"), *extra, *[cell_text(c).alias(c) for c in columns]).distinct()
    cells = texts.unpivot(["row_key", *extra], columns, "qualifier", "value")
    return cells.select("row_key", F.lit(family).alias("family"), "qualifier", "value", *extra)


def merge_cell_versions(cells: DataFrame, puts: DataFrame, max_versions: int = 3,
                        version: str = "version") -> DataFrame:
    """Puts new cell versions into a versioned store and keeps, per cell, the
    ``max_versions`` newest. A put of an existing version overwrites it, so a
    cell has at most one row per version and the ranking window holds a
    bounded number of rows per cell."""
    keys = ["row_key", "qualifier", version]
    kept = cells.join(puts.select(*keys).distinct(), keys, "left_anti").select(*cells.columns)
    both = kept.unionByName(puts)
    w = Window.partitionBy("row_key", "qualifier").orderBy(F.col(version).desc())
    return both.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= max_versions).drop("_n")


def lookup_cells(cells: DataFrame, keys: DataFrame, qualifiers: list[str]) -> DataFrame:
    """Batch get: one row per requested key with one column per qualifier;
    NULL where the store has no such row or cell."""
    wanted = cells.where(F.col("qualifier").isin(qualifiers))
    pivoted = wanted.groupBy("row_key").agg(
        *[F.max(F.when(F.col("qualifier") == q, F.col("value"))).alias(q) for q in qualifiers])
    return keys.select("row_key").distinct().join(pivoted, "row_key", "left")


def keep_row(row_key: Column, seed: int, fraction: float) -> Column:
    """A reproducible coin per row key: depends only on (key, seed)."""
    bucket = F.pmod(F.xxhash64(F.lit(int(seed)), row_key), F.lit(1_000_000))
    return bucket < F.lit(int(round(fraction * 1_000_000)))


def sample_rows(cells: DataFrame, fraction: float = 0.5, seed: int = 0) -> DataFrame:
    """Keeps whole rows (all their cells or none) with probability ``fraction``."""
    return cells.where(keep_row(F.col("row_key"), seed, fraction))
