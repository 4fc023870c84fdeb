"""Price marts against their DuckDB statements, on the regular and the odd tables."""

import pytest

from tessera.plans import prices, prices_sql
from tests.oracle import assert_same, duck

CASES = [
    ("quote_outliers", prices.quote_outliers, prices_sql.QUOTE_OUTLIERS),
    ("quotes_without_outliers", prices.quotes_without_outliers, prices_sql.QUOTES_WITHOUT_OUTLIERS),
    ("price_bands", prices.price_bands, prices_sql.PRICE_BANDS),
    ("price_histogram", prices.price_histogram, prices_sql.PRICE_HISTOGRAM),
    ("price_range_upsert", prices.price_range_upsert, prices_sql.PRICE_RANGE_UPSERT),
    ("daily_price_ranges", prices.daily_price_ranges, prices_sql.DAILY_PRICE_RANGES),
    ("category_unit_range", prices.category_unit_range, prices_sql.CATEGORY_UNIT_RANGE),
    ("mergeable_mean_price", prices.mergeable_mean_price, prices_sql.MERGEABLE_MEAN_PRICE),
    ("feature_dictionary", prices.feature_dictionary, prices_sql.FEATURE_DICTIONARY),
    ("official_price_change", prices.official_price_change, prices_sql.OFFICIAL_PRICE_CHANGE),
    ("steel_price_change", prices.steel_price_change, prices_sql.STEEL_PRICE_CHANGE),
    ("publication_calendar", prices.publication_calendar, prices_sql.PUBLICATION_CALENDAR),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_statement(spark, tables, folder, name, job, sql):
    root = tables(folder)
    assert_same(job(spark, root), duck(root), sql)
