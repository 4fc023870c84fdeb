"""Raw loads, histories, conformed master data and quality ledgers against
their DuckDB statements."""

import pytest

from tessera.plans import loads, loads_sql, masterdata, quality
from tessera.plans import masterdata_sql as S
from tests.oracle import assert_same, duck

CASES = [
    ("load_page_labels", loads.load_page_labels, loads_sql.LOAD_PAGE_LABELS),
    ("load_quote_snapshot", loads.load_quote_snapshot, loads_sql.LOAD_QUOTE_SNAPSHOT),
    ("load_search_day", loads.load_search_day, loads_sql.LOAD_SEARCH_DAY),
    ("load_official_prices_snapshot", loads.load_official_prices_snapshot, loads_sql.LOAD_OFFICIAL_PRICES_SNAPSHOT),
    ("load_order_lines_day", loads.load_order_lines_day, loads_sql.LOAD_ORDER_LINES_DAY),
    ("load_web_events_day", loads.load_web_events_day, loads_sql.LOAD_WEB_EVENTS_DAY),
    ("load_mobile_events_day", loads.load_mobile_events_day, loads_sql.LOAD_MOBILE_EVENTS_DAY),
    ("clean_steel_feed_day", loads.clean_steel_feed_day, loads_sql.CLEAN_STEEL_FEED),
    ("incremental_shop_extract", loads.incremental_shop_extract, loads_sql.INCREMENTAL_SHOP_EXTRACT),
    ("shop_history_merge", masterdata.shop_history_merge, S.SHOP_HISTORY_MERGE),
    ("supplier_snapshot", masterdata.supplier_snapshot, S.SUPPLIER_SNAPSHOT),
    ("registry_history_merge", masterdata.registry_history_merge, S.REGISTRY_HISTORY_MERGE),
    ("registry_companies", masterdata.registry_companies, S.REGISTRY_COMPANIES),
    ("area_snapshot", masterdata.area_snapshot, S.AREA_SNAPSHOT),
    ("area_ancestor_paths", masterdata.area_ancestor_paths, S.AREA_ANCESTOR_PATHS),
    ("category_paths", masterdata.category_paths, S.CATEGORY_PATHS),
    ("material_dimension", masterdata.material_dimension, S.MATERIAL_DIMENSION),
    ("supplier_master", masterdata.supplier_master, S.SUPPLIER_MASTER),
    ("unmatched_suppliers", masterdata.unmatched_suppliers, S.UNMATCHED_SUPPLIERS),
    ("supplier_search_documents", masterdata.supplier_search_documents, S.SUPPLIER_SEARCH_DOCUMENTS),
    ("person_contacts", masterdata.person_contacts, S.PERSON_CONTACTS),
    ("company_contacts", masterdata.company_contacts, S.COMPANY_CONTACTS),
    ("product_master", masterdata.product_master, S.PRODUCT_MASTER),
    ("product_attributes", masterdata.product_attributes, S.PRODUCT_ATTRIBUTES),
    ("market_price_fact", masterdata.market_price_fact, S.MARKET_PRICE_FACT),
    ("official_price_fact", masterdata.official_price_fact, S.OFFICIAL_PRICE_FACT),
    ("supplier_rule_violations", quality.supplier_rule_violations, S.SUPPLIER_RULE_VIOLATIONS),
    ("failing_supplier_rows", quality.failing_supplier_rows, S.FAILING_SUPPLIER_ROWS),
    ("product_rule_violations", quality.product_rule_violations, S.PRODUCT_RULE_VIOLATIONS),
    ("price_rule_violations", quality.price_rule_violations, S.PRICE_RULE_VIOLATIONS),
    ("contact_rule_violations", quality.contact_rule_violations, S.CONTACT_RULE_VIOLATIONS),
    ("violation_summary", quality.violation_summary, S.VIOLATION_SUMMARY),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_statement(spark, tables, folder, name, job, sql):
    root = tables(folder)
    assert_same(job(spark, root), duck(root), sql)
