"""Reshaping: packed lists, packed attributes, unions with lineage and unpivots."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def explode_list(df: DataFrame, column: str, sep: str, out: str | None = None) -> DataFrame:
    """One row per item of a ``sep``-separated list. NULL gives no row; '' gives
    one empty item; items are not trimmed."""
    return df.withColumn(out or column, F.explode(F.split(F.col(column), re.escape(sep))))


def explode_attributes(df: DataFrame, column: str = "features", item_sep: str = ";", kv_sep: str = ":",
                       keep: list[str] | None = None) -> DataFrame:
    """``k:v;k:v`` text as one (pos, attr_name, attr_value) row per item, in
    order. No separator gives a NULL value; text after a second separator is
    dropped; repeated names each give a row."""
    keep = keep or []
    items = df.select(*keep, F.posexplode(F.split(F.col(column), re.escape(item_sep))).alias("pos", "_item"))
    kv = F.split(F.col("_item"), re.escape(kv_sep))
    return items.select(*keep, F.col("pos").cast("int").alias("pos"),
                        F.get(kv, 0).alias("attr_name"), F.get(kv, 1).alias("attr_value"))


def union_with_lineage(parts: dict[str, DataFrame], tag: str = "source") -> DataFrame:
    """All rows of every part, by column name, each tagged with its part's name."""
    out = None
    for name, df in parts.items():
        tagged = df.withColumn(tag, F.lit(name))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out


def unpivot_channels(df: DataFrame, ids: list[str], channels: dict[str, str],
                     keep: dict[str, Column] | None = None, code: str = "channel_cd",
                     value: str = "contact_value") -> DataFrame:
    """One row per (record, channel) with ``channels`` mapping codes to columns;
    ``keep`` maps a channel code to the predicate a row must meet for it."""
    entries = []
    for cd, colname in channels.items():
        cond = keep.get(cd, F.lit(True)) if keep else F.lit(True)
        entries.append(F.when(cond, F.struct(F.lit(cd).alias(code), F.col(colname).alias(value))))
    return (df.select(*ids, F.explode(F.array_compact(F.array(*entries))).alias("_e"))
            .select(*ids, f"_e.{code}", f"_e.{value}"))


def conform(df: DataFrame, columns: dict[str, tuple[str, str]], constants: dict | None = None,
            audit_user: str | None = None, load_time: Column | None = None) -> DataFrame:
    """Projects ``df`` onto a target schema: ``columns`` maps each target column
    to (source column, type); a source of ``None`` gives a typed NULL, and an
    unparsable value becomes NULL (``try_cast``). ``constants`` add literal
    columns; ``audit_user`` and ``load_time`` add the creator and load-time
    audit columns."""
    out = []
    for name, (source, dtype) in columns.items():
        value = F.lit(None).cast(dtype) if source is None else F.col(source).try_cast(dtype)
        out.append(value.alias(name))
    out += [F.lit(v).alias(k) for k, v in (constants or {}).items()]
    if audit_user is not None:
        out.append(F.lit(audit_user).alias("create_user"))
    if load_time is not None:
        out.append(load_time.alias("load_time"))
    return df.select(*out)


def split_by_match(df: DataFrame, other: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """(rows of ``df`` whose key occurs in ``other``, rows whose key does not)."""
    k = other.select(*keys).distinct()
    return df.join(k, keys, "left_semi"), df.join(k, keys, "left_anti")
