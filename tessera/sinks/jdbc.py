"""Publishing marts to a relational serving database over JDBC.

Rows are written by the executors in parallel (one connection per task);
only the statement that clears a day runs on the Spark driver, bound with
parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _writer(df: DataFrame, url: str, table: str, props: dict | None, batch_size: int):
    w = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batch_size)
    for k, v in (props or {}).items():
        w = w.option(k, v)
    return w


def jdbc_overwrite(df: DataFrame, url: str, table: str, props: dict | None = None, batch_size: int = 1000) -> None:
    """Drops and recreates the target table from ``df``."""
    _writer(df, url, table, props, batch_size).mode("overwrite").save()


def jdbc_reload(df: DataFrame, url: str, table: str, props: dict | None = None, batch_size: int = 1000) -> None:
    """Empties the target but keeps its definition (TRUNCATE), then appends ``df``."""
    _writer(df, url, table, props, batch_size).mode("overwrite").option("truncate", "true").save()


def jdbc_append(df: DataFrame, url: str, table: str, props: dict | None = None, batch_size: int = 1000) -> None:
    _writer(df, url, table, props, batch_size).mode("append").save()


def _connect(spark: SparkSession, url: str, props: dict | None):
    jvm = spark.sparkContext._jvm
    info = jvm.java.util.Properties()
    for k, v in (props or {}).items():
        info.setProperty(k, str(v))
    return jvm.java.sql.DriverManager.getConnection(url, info)


def table_exists(spark: SparkSession, url: str, table: str, props: dict | None = None) -> bool:
    """Whether the target has ``table`` (as written or in upper case)."""
    conn = _connect(spark, url, props)
    try:
        meta = conn.getMetaData()
        return any(meta.getTables(None, None, name, None).next() for name in {table, table.upper()})
    finally:
        conn.close()


def execute(spark: SparkSession, url: str, sql: str, params: list, props: dict | None = None) -> int:
    """Runs one parameterised statement on the target from the Spark driver,
    through the JVM's JDBC driver manager. Returns the update count."""
    conn = _connect(spark, url, props)
    try:
        stmt = conn.prepareStatement(sql)
        for i, p in enumerate(params, start=1):
            stmt.setString(i, str(p))
        return stmt.executeUpdate()
    finally:
        conn.close()


def jdbc_replace_day(df: DataFrame, url: str, table: str, day_column: str, day: str, props: dict | None = None,
                     batch_size: int = 1000, quote: str = '"') -> None:
    """Deletes day ``day`` in the target, then appends the day's rows, so a
    rerun of a day leaves one copy. ``quote`` is the database's identifier
    quote (Spark's writer creates quoted column names)."""
    column = f"{quote}{day_column}{quote}"
    if table_exists(df.sparkSession, url, table, props):
        execute(df.sparkSession, url, f"DELETE FROM {table} WHERE {column} = ?", [day], props)
    jdbc_append(df, url, table, props, batch_size)


def jdbc_replace_partitions(df: DataFrame, url_of: dict[str, str], table: str, column: str,
                            props: dict | None = None) -> None:
    """One target per value of ``column`` (e.g. one test database per region),
    each emptied and reloaded with its own rows only."""
    for value, url in url_of.items():
        jdbc_reload(df.where(df[column] == value), url, table, props)


def jdbc_upsert(df: DataFrame, url: str, table: str, keys: list[str], props: dict | None = None,
                quote: str = '"', batch_size: int = 1000) -> None:
    """Upserts ``df`` into a keyed target: rows are staged in parallel into
    ``<table>_stage``, then one standard ``MERGE`` updates matching keys (NULL
    matches NULL) and inserts new ones; other target rows are not touched.
    The first call creates the target."""
    spark = df.sparkSession
    if not table_exists(spark, url, table, props):
        jdbc_overwrite(df, url, table, props, batch_size)
        return
    stage = f"{table}_stage"
    jdbc_overwrite(df, url, stage, props, batch_size)

    def q(c: str) -> str:
        return f"{quote}{c}{quote}"

    on = " AND ".join(f"(t.{q(k)} = s.{q(k)} OR (t.{q(k)} IS NULL AND s.{q(k)} IS NULL))" for k in keys)
    rest = [c for c in df.columns if c not in keys]
    update = ", ".join(f"{q(c)} = s.{q(c)}" for c in rest)
    cols = ", ".join(q(c) for c in df.columns)
    values = ", ".join(f"s.{q(c)}" for c in df.columns)
    statement = (f"MERGE INTO {table} t USING {stage} s ON {on} "
                 + (f"WHEN MATCHED THEN UPDATE SET {update} " if rest else "")
                 + f"WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({values})")
    execute(spark, url, statement, [], props)
