"""The nightly run: rerunning a day changes nothing, and after skipped load days
the kept tables equal those built from all days."""

import tempfile
import uuid

from pyspark.sql import functions as F

from tessera.plans import exports, masterdata, prices, search
from tessera.plans.daily_run import daily_warehouse_run


def test_skipped_days_then_rerun(spark, tables):
    root = tables("sf0.001")
    loaded = sorted(r[0] for r in spark.read.parquet(f"{root}/material_quotes.parquet").select("etl_dt").distinct().collect())
    days = [loaded[-6], loaded[-1]]
    where = tempfile.mkdtemp(prefix="wh-", dir="/tmp")
    db = f"t_{uuid.uuid4().hex[:8]}"
    first = {r.table: r.rows for r in daily_warehouse_run(spark, root, days[0], where, db).collect()}
    second = {r.table: r.rows for r in daily_warehouse_run(spark, root, days[1], where, db).collect()}
    again = {r.table: r.rows for r in daily_warehouse_run(spark, root, days[1], where, db).collect()}
    assert first and second == again
    for table, built in {
        "shop_history": masterdata.shop_history_merge(spark, root, days[1]),
        "registry_history": masterdata.registry_history_merge(spark, root, days[1]),
        "price_range": prices.price_range_upsert(spark, root, days[1]),
        "search_day_counts": search.search_day_counts(spark, root, days[1], True),
        "search_detail": search.search_details_until(spark, root, days[1]),
        "mean_partials": prices.daily_mean_partials(spark, root).where(F.col("etl_dt") <= days[1]),
        "quote_cell_versions": exports.merge_cell_versions(spark, root, last=days[1]),
    }.items():
        kept = spark.table(f"{db}.{table}").select(*[F.col(c).cast("string") for c in built.columns])
        wanted = built.select(*[F.col(c).cast("string") for c in built.columns])
        assert kept.exceptAll(wanted).count() == wanted.exceptAll(kept).count() == 0, table
    snapshot_days = [r[0] for r in spark.table(f"{db}.quote_snapshot").select("etl_dt").distinct().collect()]
    assert len(snapshot_days) == 1


def test_publish_to_serving_database(spark, tables):
    root = tables("sf0.001")
    url = f"jdbc:derby:memory:serve{uuid.uuid4().hex[:8]};create=true"
    serving = {"url": url, "props": {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}}
    where = tempfile.mkdtemp(prefix="wh-", dir="/tmp")
    db = f"p_{uuid.uuid4().hex[:8]}"
    counts = {r.table: r.rows for r in daily_warehouse_run(spark, root, None, where, db, serving=serving).collect()}
    daily_warehouse_run(spark, root, None, where, db, serving=serving).collect()

    def served(table):
        return (spark.read.format("jdbc").option("url", url).option("dbtable", table.upper())
                .option("driver", serving["props"]["driver"]).load().count())

    assert served("quote_outliers") == counts["quote_outliers"]
    assert served("top_official_searches") == counts["top_official_searches"]
    assert served("price_bands") == counts["price_bands"]
    assert served("unmatched_suppliers") == 2 * counts["unmatched_suppliers"]


def test_trailing_counts_from_partials_match_direct(spark, tables):
    from tessera.plans import search

    root = tables("sf0.001")
    where = tempfile.mkdtemp(prefix="wh-", dir="/tmp")
    db = f"s_{uuid.uuid4().hex[:8]}"
    daily_warehouse_run(spark, root, None, where, db).collect()
    written = spark.table(f"{db}.search_trailing_counts")
    day = written.select("etl_dt").first()[0]
    direct = search.search_trailing_counts(spark, root, day)
    written = written.drop("etl_dt")
    assert sorted(map(str, written.collect())) == sorted(map(str, direct.collect()))


def test_top_searches_from_kept_details_match_direct(spark, tables):
    from tessera.plans import search

    root = tables("odd")
    details = search.search_details_until(spark, root)
    direct = sorted(map(str, search.top_official_searches(spark, root).collect()))
    kept = sorted(map(str, search.top_official_searches(spark, root, details=details).collect()))
    assert direct == kept
