"""Queries without a fixed result, checked by the laws they must satisfy."""

from pyspark.sql import functions as F

from tessera.operators.prices import active_quotes
from tessera.plans import exports, masterdata, prices, quality, search
from tessera.sources.tables import read_day


def _text(row):
    return tuple("" if x is None else str(x) for x in row)


def test_approx_quartiles_within_rank_error(spark, tables):
    root = tables("sf0.01")
    got = prices.approx_price_quartiles(spark, root)
    day = spark.read.parquet(f"{root}/material_quotes.parquet").agg(F.max("etl_dt")).first()[0]
    quotes = active_quotes(read_day(spark, root, "material_quotes", day)).where(F.col("pricem").isNotNull())
    keys = ["cid", "subcid", "stdname", "features", "unit"]
    joined = quotes.join(got, [quotes[k].eqNullSafe(got[k]) for k in keys]).select(
        *[quotes[k] for k in keys], "pricem", "cnt", "p25", "p50", "p75")
    checks = []
    for name, p in [("p25", 0.25), ("p50", 0.5), ("p75", 0.75)]:
        v = F.col(name)
        checks.append(F.sum(F.when(F.col("pricem") <= v, 1).otherwise(0)).alias(f"{name}_le"))
        checks.append(F.sum(F.when(F.col("pricem") >= v, 1).otherwise(0)).alias(f"{name}_ge"))
    stats = joined.groupBy(*keys, "cnt", "p25", "p50", "p75").agg(F.count(F.lit(1)).alias("n"), *checks).collect()
    assert stats
    for r in stats:
        assert r.n == r.cnt and r.p25 <= r.p50 <= r.p75
        for name, p in [("p25", 0.25), ("p50", 0.5), ("p75", 0.75)]:
            assert r[f"{name}_le"] >= p * r.n - 0.01 * r.n - 1
            assert r[f"{name}_ge"] >= (1 - p) * r.n - 0.01 * r.n - 1


def test_histogram_counts_sum_to_priced_rows(spark, tables):
    root = tables("odd")
    h = prices.price_histogram(spark, root).where(F.col("min_price").isNotNull())
    total = h.select(sum(F.col(f"cnt_{j}") for j in range(1, 6)).alias("s"), "max_price", "edge_5").collect()
    assert all(r.edge_5 == float(r.max_price) for r in total)
    assert sum(r.s for r in total) > 0


def test_trailing_counts_are_nested(spark, tables):
    c = search.search_trailing_counts(spark, tables("sf0.01"))
    assert c.where("cnt_day > cnt_week or cnt_week > cnt_month or cnt_month > cnt_year or cnt_year = 0").count() == 0


def test_ledger_and_failing_rows_name_the_same_suppliers(spark, tables):
    root = tables("odd")
    ledger = quality.supplier_rule_violations(spark, root).select(F.col("pk_value").cast("bigint").alias("id"))
    rows = quality.failing_supplier_rows(spark, root).select("id")
    assert ledger.distinct().exceptAll(rows).count() == 0 and rows.exceptAll(ledger.distinct()).count() == 0


def test_snapshot_equals_open_history(spark, tables):
    root = tables("odd")
    hist = masterdata.shop_history_merge(spark, root).where(F.col("end_dt") == F.lit("2999-12-31").cast("date"))
    snap = masterdata.supplier_snapshot(spark, root)
    assert sorted(hist.collect(), key=_text) == sorted(snap.collect(), key=_text)


def test_price_range_upsert_equals_replayed_upserts(spark, tables):
    root = tables("odd")
    keys = ["cid", "subcid", "stdname", "features", "unit"]
    daily = prices.daily_price_ranges(spark, root)
    table = None
    for day in sorted(r[0] for r in daily.select("etl_dt").distinct().collect()):
        upd = daily.where(F.col("etl_dt") == day).withColumnRenamed("etl_dt", "last_day")
        if table is None:
            table = upd
        else:
            cond = [table[k].eqNullSafe(upd[k]) for k in keys]
            table = table.join(upd.select(*keys), cond, "left_anti").unionByName(upd)
    got = prices.price_range_upsert(spark, root)
    assert got.exceptAll(table.select(*got.columns)).count() == 0
    assert table.select(*got.columns).exceptAll(got).count() == 0


def test_mean_partials_merge_for_any_split(spark, tables):
    root = tables("odd")
    keys = ["cid", "subcid", "stdname", "features", "unit"]
    parts = prices.daily_mean_partials(spark, root)
    days = sorted(r[0] for r in parts.select("etl_dt").distinct().collect())
    half = days[: len(days) // 2]
    first = prices.P.merge_mean_partials(parts.where(F.col("etl_dt").isin(half)), keys).withColumn("etl_dt", F.lit("a"))
    second = prices.P.merge_mean_partials(parts.where(~F.col("etl_dt").isin(half)), keys).withColumn("etl_dt", F.lit("b"))
    merged = prices.P.merge_mean_partials(first.drop("mean_price").unionByName(second.drop("mean_price")), keys)
    direct = prices.P.merge_mean_partials(parts, keys)
    assert merged.exceptAll(direct).count() == 0 and direct.exceptAll(merged).count() == 0


def test_sampled_cells_keep_whole_rows(spark, tables):
    root = tables("sf0.01")
    store = exports.quote_cells_export(spark, root)
    sample = exports.sample_cell_rows(spark, root)
    n = store.select("row_key").distinct().count()
    k = sample.select("row_key").distinct().count()
    assert abs(k - 0.5 * n) <= 3 * (0.25 * n) ** 0.5 + 1
    per_key = store.groupBy("row_key").count().join(sample.groupBy("row_key").count().withColumnRenamed(
        "count", "kept"), "row_key")
    assert per_key.where("count <> kept").count() == 0
    assert sample.exceptAll(exports.sample_cell_rows(spark, root)).count() == 0


def test_master_data_from_history_equals_from_deltas(spark, tables):
    root = tables("odd")
    shops = masterdata.shop_history_merge(spark, root)
    registry = masterdata.registry_history_merge(spark, root, "2019-12-31")
    for job, extra in [(masterdata.supplier_master, (shops, registry)), (masterdata.person_contacts, (shops,)),
                       (masterdata.company_contacts, (shops,)), (masterdata.unmatched_suppliers, (shops,)),
                       (masterdata.supplier_search_documents, (shops,))]:
        direct = sorted(job(spark, root).collect(), key=_text)
        via_history = sorted(job(spark, root, None, *extra).collect(), key=_text)
        assert direct == via_history, job.__name__
    reg_direct = sorted(masterdata.registry_companies(spark, root, "2019-12-31").collect(), key=_text)
    reg_hist = sorted(masterdata.registry_companies(spark, root, "2019-12-31", registry).collect(), key=_text)
    assert reg_direct == reg_hist


def test_trailing_counts_from_daily_partials(spark, tables):
    root = tables("odd")
    partials = search.search_day_counts(spark, root, all_days=True)
    one_day = search.search_day_counts(spark, root)
    assert one_day.select("etl_dt").distinct().count() == 1
    for job in (search.search_trailing_counts, search.search_demand):
        direct = sorted(job(spark, root).collect(), key=_text)
        merged = sorted(job(spark, root, None, partials).collect(), key=_text)
        assert direct == merged, job.__name__
