"""Physical plans: no Cartesian products, nested-loop joins or Python
evaluation, and day filters pushed into the Parquet scan."""

import contextlib
import io

import pytest

from tessera.plans import cdc, clickstream, exports, loads, masterdata, prices, quality, search

BATCH_JOBS = [
    prices.quote_outliers, prices.price_bands, prices.price_histogram, prices.price_range_upsert,
    prices.category_unit_range, prices.approx_price_quartiles, prices.mergeable_mean_price,
    prices.steel_price_change, prices.publication_calendar, loads.load_web_events_day, loads.load_order_lines_day,
    loads.incremental_shop_extract, masterdata.shop_history_merge, masterdata.supplier_master,
    masterdata.market_price_fact, masterdata.official_price_fact, masterdata.area_snapshot, masterdata.person_contacts,
    quality.violation_summary, search.search_detail, search.search_trailing_counts, search.search_demand,
    clickstream.unified_events, clickstream.package_order_sales, exports.quote_cells_export, exports.lookup_cells,
    exports.masked_extension_export, cdc.cdc_column_audit, cdc.cdc_batch_summary,
]
DAY_JOBS = [
    (prices.price_bands, "EqualTo(etl_dt"), (loads.load_web_events_day, "EqualTo(etl_dt"),
    (loads.load_order_lines_day, "EqualTo(etl_dt"), (masterdata.official_price_fact, "EqualTo(etl_dt"),
    (search.search_detail, "EqualTo(etl_dt"), (loads.clean_steel_feed_day, "GreaterThanOrEqual(quote_time"),
    (search.search_trailing_counts, "GreaterThanOrEqual(action_time"),
    (loads.incremental_shop_extract, "updateon"),
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_no_cartesian_or_python(spark, tables, job):
    plan = plan_of(job(spark, tables("sf0.001")))
    for bad in ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]:
        assert bad not in plan


@pytest.mark.parametrize("job,pushed", DAY_JOBS, ids=[j.__name__ for j, _ in DAY_JOBS])
def test_day_filter_reaches_the_scan(spark, tables, job, pushed):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        job(spark, tables("sf0.001")).explain("formatted")
    scans = [line for line in out.getvalue().splitlines() if line.startswith("PushedFilters")]
    assert any(pushed in line for line in scans), scans
