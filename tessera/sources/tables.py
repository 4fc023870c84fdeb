"""Raw tables by name, daily partitions and the default business day.

Every raw table is a Parquet dataset ``<root>/<name>.parquet``; a production
layout partitioned by ``etl_dt`` reads the same way, and the day filters below
compare the bare partition column with a literal so that Spark prunes
partitions and pushes the predicate into the Parquet scan.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

OPEN_END = _dt.date(2999, 12, 31)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """The whole raw table, optionally pruned to ``columns``."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def read_day(spark: SparkSession, root: str, name: str, day: str, column: str = "etl_dt",
             columns: list[str] | None = None) -> DataFrame:
    """One load day of a daily table (partition pruning on ``column``)."""
    return load(spark, root, name, columns).where(F.col(column) == F.lit(day))


def read_until(spark: SparkSession, root: str, name: str, day: str, column: str = "etl_dt",
               columns: list[str] | None = None) -> DataFrame:
    """Every load day up to and including ``day``."""
    return load(spark, root, name, columns).where(F.col(column) <= F.lit(day))


def _partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of ``column`` from ``column=value`` folder names directly below
    ``path`` (a listing of folder names only; no data file is opened)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p) or not fs.getFileStatus(p).isDirectory():
        return []
    prefix = f"{column}="
    return [st.getPath().getName()[len(prefix):] for st in fs.listStatus(p)
            if st.isDirectory() and st.getPath().getName().startswith(prefix)]


def latest_load_day(spark: SparkSession, root: str, name: str, column: str = "etl_dt") -> str:
    """The newest load day of a table: the default business day of a job.
    A table partitioned by day answers from its folder names; otherwise the
    column is aggregated."""
    days = _partition_values(spark, table_path(root, name), column)
    if days:
        return max(days)
    value = load(spark, root, name, [column]).agg(F.max(column)).first()[0]
    if value is None:
        raise ValueError(f"{name} has no load day")
    return str(value)


def as_date(day: str) -> _dt.date:
    return _dt.date.fromisoformat(str(day)[:10])


def shift_day(day: str, days: int) -> str:
    return (as_date(day) + _dt.timedelta(days=days)).isoformat()


def day_start(day: str) -> _dt.datetime:
    d = as_date(day)
    return _dt.datetime(d.year, d.month, d.day, tzinfo=_dt.timezone.utc)


def on_day(ts: Column, day: str) -> Column:
    """``ts`` (an instant) falls on UTC day ``day``: a half-open range on the bare
    column, which Spark pushes into the scan."""
    start = day_start(day)
    end = start + _dt.timedelta(days=1)
    return (ts >= F.lit(start)) & (ts < F.lit(end))


def valid_on(day: str, start: str = "start_dt", end: str = "end_dt") -> Column:
    """Type-2 validity: ``start <= day < end``."""
    d = F.lit(as_date(day))
    return (F.col(start) <= d) & (F.col(end) > d)


def extract_increment(df: DataFrame, day: str, updated: str, created: str | None = None) -> DataFrame:
    """Rows changed on ``day``: update time on the day, or, when never updated,
    creation time on the day. The bare timestamp ranges reach the source."""
    cond = on_day(F.col(updated), day)
    if created is not None:
        cond = cond | (F.col(updated).isNull() & on_day(F.col(created), day))
    return df.where(cond)


def extract_jdbc(spark: SparkSession, url: str, query: str, props: dict | None = None,
                 partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
                 partitions: int = 1, fetch_size: int = 10_000) -> DataFrame:
    """A full extract of ``query`` from a relational source. With a numeric
    ``partition_column`` and bounds, ``partitions`` tasks read disjoint ranges
    in parallel instead of one connection reading everything."""
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", f"({query}) src")
              .option("fetchsize", fetch_size))
    for k, v in (props or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", partitions))
    return reader.load()
