"""Identifies rows whose ids are null or repeat."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import materialize


def identified(rows: DataFrame, key: str) -> tuple[DataFrame, str]:
    """``rows`` and the name of a column that identifies them.

    That is ``key`` if no value is null or repeats. Otherwise the rows are
    written with numbers of their own, which stay the same when read again.
    """
    ids = rows.groupBy(F.col(key).alias("id")).count()
    if ids.where("count > 1 or id is null").limit(1).count() == 0:
        return rows, key
    own = f"{key}_row"
    while own in rows.columns:
        own += "_"
    return materialize(rows.withColumn(own, F.monotonically_increasing_id())), own


def with_keys(found: DataFrame, rows: DataFrame, own: str, key: str, named: tuple[str, ...] = ()) -> DataFrame:
    """``found`` with ``key`` in place of the row number ``own``.

    The columns ``named`` hold the row number that stands for a group, and get
    the smallest key in that group (null if it has none).
    """
    columns = [key if name == own else name for name in found.columns]
    found = found.join(rows.select(own, key), own)
    for name in named:
        smallest = found.groupBy(name).agg(F.min(key).alias("smallest"))
        found = found.join(smallest, name).drop(name).withColumnRenamed("smallest", name)
    return found.select(*columns)
