"""Idempotent writers: partitions, snapshots, slices, versions, JDBC, cells."""

import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from tessera.sinks import catalog as K
from tessera.sinks import jdbc
from tessera.sinks.stores import write_cells


@pytest.fixture()
def place():
    return tempfile.mkdtemp(prefix="sinks-", dir="/tmp")


def rows(spark, n, day, region="a"):
    return spark.range(n).select(F.col("id").cast("int").alias("v"), F.lit(region).alias("region"),
                                 F.lit(day).alias("etl_dt"))


def test_replace_partition_rerun_and_empty_day(spark, place):
    name = f"t_{uuid.uuid4().hex[:8]}"
    K.ensure_table(rows(spark, 1, "d1"), name, f"{place}/{name}", ["etl_dt"])
    K.replace_partition(rows(spark, 3, "d1"), name, {"etl_dt": "d1"})
    K.replace_partition(rows(spark, 2, "d1"), name, {"etl_dt": "d1"})
    K.replace_partition(rows(spark, 4, "d2"), name, {"etl_dt": "d2"})
    counts = {r.etl_dt: r["count"] for r in spark.table(name).groupBy("etl_dt").count().collect()}
    assert counts == {"d1": 2, "d2": 4}
    K.replace_partition(rows(spark, 0, "d1"), name, {"etl_dt": "d1"})
    assert spark.table(name).where("etl_dt = 'd1'").count() == 0
    assert spark.table(name).count() == 4


def test_rolling_snapshot_keeps_one_day(spark, place):
    name = f"s_{uuid.uuid4().hex[:8]}"
    K.ensure_table(rows(spark, 1, "2019-12-30"), name, f"{place}/{name}", ["etl_dt"])
    K.rolling_snapshot(rows(spark, 3, "2019-12-30"), name, "2019-12-30", "2019-12-29")
    K.rolling_snapshot(rows(spark, 5, "2019-12-31"), name, "2019-12-31", "2019-12-30")
    K.rolling_snapshot(rows(spark, 5, "2019-12-31"), name, "2019-12-31", "2019-12-30")
    assert [r.etl_dt for r in spark.table(name).select("etl_dt").distinct().collect()] == ["2019-12-31"]
    assert spark.table(name).count() == 5
    # the expired day is only dropped from the catalog; its files stay in storage
    assert os.path.isdir(f"{place}/{name}/etl_dt=2019-12-30")


def test_replace_slices_leaves_other_regions(spark, place):
    name = f"r_{uuid.uuid4().hex[:8]}"
    first = rows(spark, 2, "d", "a").unionByName(rows(spark, 3, "d", "b"))
    K.ensure_table(first, name, f"{place}/{name}", ["etl_dt", "region"])
    K.replace_slices(first, name, {"etl_dt": "d"}, ["region"])
    K.replace_slices(rows(spark, 7, "d", "a"), name, {"etl_dt": "d"}, ["region"])
    counts = {r.region: r["count"] for r in spark.table(name).groupBy("region").count().collect()}
    assert counts == {"a": 7, "b": 3}


def test_versions_and_whole_table_refresh(spark, place):
    name = f"v_{uuid.uuid4().hex[:8]}"
    K.write_version(spark.range(3).toDF("v"), name, f"{place}/{name}")
    K.replace_table(spark.range(5).toDF("v"), name)
    assert spark.table(name).count() == 5
    assert len([d for d in os.listdir(f"{place}/{name}") if d.startswith("v_")]) == 2


def test_jdbc_targets_on_embedded_database(spark):
    url = f"jdbc:derby:memory:t{uuid.uuid4().hex[:8]};create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver", "createTableColumnTypes": "d VARCHAR(10)"}

    def read():
        return (spark.read.format("jdbc").option("url", url).option("dbtable", "MART")
                .option("driver", props["driver"]).load())

    df = spark.createDataFrame([(1, "2019-12-30"), (2, "2019-12-31"), (3, "2019-12-31")], "a int, d string")
    jdbc.jdbc_overwrite(df, url, "MART", props)
    jdbc.jdbc_replace_day(df.where("d = '2019-12-31'"), url, "MART", "d", "2019-12-31", props)
    jdbc.jdbc_replace_day(df.where("d = '2019-12-31'"), url, "MART", "d", "2019-12-31", props)
    assert read().count() == 3
    jdbc.jdbc_reload(df.where("a = 1"), url, "MART", props)
    assert [r.a for r in read().collect()] == [1]
    jdbc.jdbc_append(df.where("a = 2"), url, "MART", props)
    assert sorted(r.a for r in read().collect()) == [1, 2]


def test_cells_written_in_key_order(spark, place):
    cells = spark.range(500).select(F.md5(F.col("id").cast("string")).alias("row_key"),
                                    F.lit("info").alias("family"), F.lit("q").alias("qualifier"),
                                    F.col("id").cast("string").alias("value"))
    write_cells(cells, f"{place}/cells", partitions=4)
    back = spark.read.parquet(f"{place}/cells").withColumn("_p", F.spark_partition_id())
    assert back.count() == 500
    ranges = back.groupBy(F.input_file_name().alias("f")).agg(F.min("row_key").alias("lo"), F.max("row_key").alias("hi"))
    spans = sorted((r.lo, r.hi) for r in ranges.collect())
    assert all(a[1] < b[0] for a, b in zip(spans, spans[1:]))


def test_regions_are_emptied_and_reloaded(spark, place):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS regions LOCATION '{place}/regions'")
    first = rows(spark, 2, "d", "01").unionByName(rows(spark, 3, "d", "b"))
    K.ensure_table(first, "regions.export", f"{place}/export", ["region"])
    for load, wanted in ((first, {"01": 2, "b": 3}), (rows(spark, 6, "d", "01"), {"01": 6}), (first, {"01": 2, "b": 3}), (first.limit(0), {})):
        K.reload_slices(load, "regions.export", "region")
        assert {r.region: r["count"] for r in spark.table("regions.export").groupBy("region").count().collect()} == wanted


def test_keyed_operators(spark):
    from tessera.operators.history import join_as_of, upsert_by_key
    from tessera.operators.reshape import conform, split_by_match

    t = spark.createDataFrame([("a", 1), (None, 2), ("c", 3)], "k string, v int")
    u = spark.createDataFrame([(None, 20), ("d", 40)], "k string, v int")
    assert sorted(map(tuple, upsert_by_key(t, u, ["k"]).collect()), key=str) == sorted(
        [("a", 1), (None, 20), ("c", 3), ("d", 40)], key=str)
    hit, miss = split_by_match(t, u.where("k = 'd'").union(spark.createDataFrame([("a", 0)], "k string, v int")), ["k"])
    assert [r.k for r in hit.collect()] == ["a"] and sorted(r.v for r in miss.collect()) == [2, 3]
    import datetime as dt
    hist = spark.createDataFrame([("a", "x", dt.date(2019, 1, 1), dt.date(2019, 6, 1)),
                                  ("a", "y", dt.date(2019, 6, 1), dt.date(2999, 12, 31))],
                                 "k string, attr string, start_dt date, end_dt date")
    facts = spark.createDataFrame([("a", dt.date(2019, 3, 1)), ("a", dt.date(2019, 7, 1)), ("b", dt.date(2019, 7, 1))],
                                  "k string, d date")
    got = sorted(((r.d.isoformat(), r.attr) for r in join_as_of(facts, hist, ["k"], facts["d"]).collect()), key=str)
    assert got == sorted([("2019-03-01", "x"), ("2019-07-01", None), ("2019-07-01", "y")], key=str)
    c = conform(spark.createDataFrame([("12.5", "x")], "p string, n string"),
                {"price": ("p", "decimal(14,4)"), "name": ("n", "string"), "rate": (None, "decimal(6,4)")},
                constants={"currency_cd": "CNY"}, audit_user="sys")
    assert c.columns == ["price", "name", "rate", "currency_cd", "create_user"]


def test_latest_day_from_partition_folders(spark, place):
    from tessera.sources.tables import latest_load_day

    df = spark.createDataFrame([(1, "2019-12-30"), (2, "2019-12-31")], "v int, etl_dt string")
    df.write.partitionBy("etl_dt").parquet(f"{place}/events.parquet")
    assert latest_load_day(spark, place, "events") == "2019-12-31"
    df.write.parquet(f"{place}/flat.parquet")
    assert latest_load_day(spark, place, "flat") == "2019-12-31"


def test_jdbc_upsert_touches_only_given_keys(spark):
    url = f"jdbc:derby:memory:u{uuid.uuid4().hex[:8]};create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    first = spark.createDataFrame([(1, 7, 1), (2, 7, 2), (None, 7, 3)], "k int, g int, v int")
    jdbc.jdbc_upsert(first, url, "RANGES", ["k", "g"], props)
    jdbc.jdbc_upsert(spark.createDataFrame([(2, 7, 20), (None, 7, 30), (3, 7, 40)], "k int, g int, v int"), url,
                     "RANGES", ["k", "g"], props)
    back = spark.read.format("jdbc").option("url", url).option("dbtable", "RANGES").option(
        "driver", props["driver"]).load()
    assert sorted(((r.k or 0), r.v) for r in back.collect()) == [(0, 30), (1, 1), (2, 20), (3, 40)]


def test_parallel_jdbc_extract(spark):
    from tessera.sources.tables import extract_jdbc

    url = f"jdbc:derby:memory:x{uuid.uuid4().hex[:8]};create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    jdbc.jdbc_overwrite(spark.range(1000).select(F.col("id").cast("int").alias("id"),
                                                 (F.col("id") % 7).cast("int").alias("g")), url, "SRC", props)
    df = extract_jdbc(spark, url, 'SELECT "id", "g" FROM SRC WHERE "g" <> 3', props, partition_column="id", lower=0,
                      upper=1000, partitions=4)
    assert df.rdd.getNumPartitions() == 4
    assert df.count() == sum(1 for i in range(1000) if i % 7 != 3)


def test_one_jdbc_target_per_region(spark):
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    urls = {r: f"jdbc:derby:memory:{r}{uuid.uuid4().hex[:6]};create=true" for r in ["ah", "bj"]}
    df = spark.createDataFrame([(1, "ah"), (2, "ah"), (3, "bj")], "id int, region string")
    empty = spark.createDataFrame([], df.schema)
    jdbc.jdbc_overwrite(empty, urls["ah"], "PRICES", props)
    jdbc.jdbc_overwrite(empty, urls["bj"], "PRICES", props)
    jdbc.jdbc_replace_partitions(df, urls, "PRICES", "region", props)
    jdbc.jdbc_replace_partitions(df.where("id <> 2"), urls, "PRICES", "region", props)

    def ids(url):
        back = spark.read.format("jdbc").option("url", url).option("dbtable", "PRICES").option(
            "driver", props["driver"]).load()
        return sorted(r.id for r in back.collect())

    assert ids(urls["ah"]) == [1] and ids(urls["bj"]) == [3]
