"""Idempotent writers for warehouse tables in the Spark catalog.

Warehouse tables are external Parquet tables whose files live under a
location the caller names (on a cluster: shared storage). Dropping a
partition or switching a table to a new version only changes the catalog;
files of old partitions and versions are left for the storage's retention
policy, so no writer ever deletes data.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?$")


def _check_name(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"not a table name: {name!r}")
    return name


def _quote(value) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def _columns_ddl(df: DataFrame, exclude: list[str]) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields if f.name not in exclude)


def ensure_table(df: DataFrame, table: str, location: str, partition_by: list[str] | None = None) -> None:
    """Creates the external table ``table`` for rows shaped like ``df`` if it is absent.
    Partition columns come last, in ``partition_by`` order."""
    spark = df.sparkSession
    table = _check_name(table)
    parts = partition_by or []
    cols = _columns_ddl(df, parts)
    if parts:
        types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
        cols += ", " + ", ".join(f"`{p}` {types[p]}" for p in parts)
        part_sql = " PARTITIONED BY (" + ", ".join(f"`{p}`" for p in parts) + ")"
    else:
        part_sql = ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({cols}) USING parquet{part_sql} LOCATION {_quote(location)}")


def table_location(spark: SparkSession, table: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_check_name(table)}").collect()
    return next(r[1] for r in rows if r[0] == "Location").rstrip("/")


def _spec_sql(spec: dict) -> str:
    return ", ".join(f"`{k}` = {_quote(v)}" for k, v in spec.items())


def _point_partition(spark: SparkSession, table: str, spec: dict, location: str) -> None:
    s = _spec_sql(spec)
    spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION ({s}) LOCATION {_quote(location)}")
    spark.sql(f"ALTER TABLE {table} PARTITION ({s}) SET LOCATION {_quote(location)}")


def replace_partition(df: DataFrame, table: str, spec: dict) -> None:
    """Replaces exactly the partition ``spec`` (e.g. ``{"etl_dt": D}``, or a two-key
    slice such as ``{"etl_dt": D, "table_name": "supplier"}``); sibling partitions
    stay. The rows are written to a new folder and the partition is then
    pointed at it, so readers switch at once, a rerun leaves that day's rows
    only, an empty ``df`` leaves an empty partition, and no file is deleted."""
    spark = df.sparkSession
    table = _check_name(table)
    cols = [c for c in spark.table(table).columns if c not in spec]
    part_path = "/".join(f"{k}={v}" for k, v in spec.items())
    location = f"{table_location(spark, table)}/{part_path}/v_{uuid.uuid4().hex[:12]}"
    df.select(*cols).write.mode("errorifexists").parquet(location)
    _point_partition(spark, table, spec, location)
    spark.catalog.refreshTable(table)


def replace_slices(df: DataFrame, table: str, static: dict, dynamic: list[str]) -> list[dict]:
    """Replaces the sub-partitions (values of ``dynamic`` columns) present in
    ``df`` below the ``static`` spec, e.g. the (D, region) slices of one run,
    leaving the other regions of D untouched. Returns the slice values (a
    handful of partition names), which are read from the written files."""
    spark = df.sparkSession
    table = _check_name(table)
    cols = [c for c in spark.table(table).columns if c not in static]
    static_path = "/".join(f"{k}={v}" for k, v in static.items())
    base = f"{table_location(spark, table)}/{static_path}/v_{uuid.uuid4().hex[:12]}"
    df.select(*cols).write.mode("errorifexists").partitionBy(*dynamic).parquet(base)
    written = spark.read.schema(df.select(*cols).schema).parquet(base).select(*dynamic).distinct()
    slices = [row.asDict() for row in written.collect()]
    for values in slices:
        if any(v is None for v in values.values()):
            raise ValueError(f"{table}: a slice column is NULL in {values}; slices need a value to be replaced")
        sub = "/".join(f"{k}={v}" for k, v in values.items())
        _point_partition(spark, table, {**static, **values}, f"{base}/{sub}")
    spark.catalog.refreshTable(table)
    return slices


def reload_slices(df: DataFrame, table: str, column: str) -> None:
    """Empties every slice (value of ``column``) of ``table`` and reloads it from ``df``: a slice without rows in
    ``df`` ends up empty. Each slice is a partition of its own and only ever gets its own rows."""
    spark = df.sparkSession
    filled = {str(values[column]) for values in replace_slices(df, table, {}, [column])}
    for row in spark.sql(f"SHOW PARTITIONS {_check_name(table)}").collect():
        value = row.partition.split("=", 1)[1]
        if value not in filled:
            drop_partition(spark, table, {column: value})
    spark.catalog.refreshTable(table)


def drop_partition(spark: SparkSession, table: str, spec: dict) -> None:
    """Removes a partition from the catalog (its files stay in storage)."""
    spark.sql(f"ALTER TABLE {_check_name(table)} DROP IF EXISTS PARTITION ({_spec_sql(spec)})")


def rolling_snapshot(df: DataFrame, table: str, day: str, previous_day: str, column: str = "etl_dt") -> None:
    """Publishes ``df`` as snapshot partition ``day``; only after that write
    succeeded is the ``previous_day`` snapshot dropped. A rerun is idempotent."""
    replace_partition(df, table, {column: day})
    drop_partition(df.sparkSession, table, {column: previous_day})


def replace_table(df: DataFrame, table: str) -> None:
    """Full refresh of an unpartitioned table: rows that left the source
    disappear. Written as a new version of the table, then switched to."""
    write_version(df, table, table_location(df.sparkSession, table).rsplit("/v_", 1)[0])


def write_version(df: DataFrame, table: str, base_location: str, version: str | None = None) -> str:
    """Writes ``df`` as a new version of the unpartitioned ``table`` under
    ``base_location`` and then switches the table to it. Readers see the old
    version until the switch; the old files stay. Returns the new location."""
    spark = df.sparkSession
    version = version or uuid.uuid4().hex[:12]
    location = f"{base_location.rstrip('/')}/v_{version}"
    df.write.mode("errorifexists").parquet(location)
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {_check_name(table)} SET LOCATION {_quote(location)}")
        spark.catalog.refreshTable(table)
    else:
        ensure_table(df, table, location)
    return location
