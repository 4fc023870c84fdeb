"""DuckDB SQL stating the results of the raw loads (see ``prices_sql``)."""

from __future__ import annotations

from tessera.plans.prices_sql import CLEAN_STEEL_FEED_DAY, QUOTE_DAY
from tessera.sources.messages import MOBILE_FIELDS, MOBILE_TOPICS, WEB_FIELDS, WEB_TOPICS

MESSAGE_DAY = "(SELECT max(etl_dt) FROM raw_messages)"


def _no_breaks(c: str) -> str:
    return f"replace(replace({c}, chr(10), ''), chr(13), '') AS {c}"


LOAD_PAGE_LABELS = ("SELECT " + ", ".join(
    [_no_breaks(c) for c in ["package_id", "webid", "labelname", "labelname_url_name"]]
    + ["source_type_cd", _no_breaks("pay_flag"), "create_time"]) + " FROM page_labels")

LOAD_QUOTE_SNAPSHOT = f"SELECT * FROM material_quotes WHERE etl_dt = {QUOTE_DAY}"
LOAD_SEARCH_DAY = "SELECT * FROM search_log WHERE etl_dt = (SELECT max(etl_dt) FROM search_log)"
LOAD_OFFICIAL_PRICES_SNAPSHOT = "SELECT * FROM gov_prices WHERE etl_dt = (SELECT max(etl_dt) FROM gov_prices)"

LOAD_ORDER_LINES_DAY = """
SELECT order_id, member_id, order_status, order_source, pay_amount, pay_time,
  l.line_id, l.package_id, l.package_name, l.price, l.quantity, etl_dt
FROM (SELECT *, unnest(lines) AS l FROM pay_orders WHERE etl_dt = (SELECT max(etl_dt) FROM pay_orders))
"""

# A line is good when it is one JSON object.
GOOD_LINE = ("json_valid(line) AND json_type(line) = 'OBJECT' AND starts_with(trim(line), '{') "
             "AND ends_with(trim(line), '}')")


def _quoted(topics: list[str]) -> str:
    return "(" + ", ".join(f"'{t}'" for t in topics) + ")"


def _fields(fields: list[str]) -> str:
    return ", ".join(f"json_extract_string(line, '$.{f}') AS {f.lower()}" for f in fields)


def events_sql(topics: list[str], fields: list[str], day: str = MESSAGE_DAY) -> str:
    return f"""
SELECT msg_id, regexp_replace(topic, '^log_', '') AS channel, {_fields(fields)}, etl_dt
FROM raw_messages WHERE etl_dt = {day} AND topic IN {_quoted(topics)} AND {GOOD_LINE}
"""


LOAD_WEB_EVENTS_DAY = events_sql(WEB_TOPICS, WEB_FIELDS)
LOAD_MOBILE_EVENTS_DAY = events_sql(MOBILE_TOPICS, MOBILE_FIELDS)
CLEAN_STEEL_FEED = CLEAN_STEEL_FEED_DAY

SHOP_DAY = "(SELECT max(etl_dt) FROM shop_changes)"
_SHOP_TEXT = ["eid", "name", "corpn", "province", "city", "regcapitalunit", "contact", "sex", "mobile", "phone",
              "fax", "mail", "qq"]
_SHOP_COLUMNS = ["id", "eid", "name", "corpn", "province", "city", "regcapital", "regcapitalunit", "isaudit",
                 "isdeleted", "contact", "sex", "mobile", "phone", "fax", "mail", "qq", "createon", "updateon"]


def _on_day(c: str, day: str) -> str:
    return f"CAST({c} AT TIME ZONE 'UTC' AS DATE) = CAST({day} AS DATE)"


INCREMENTAL_SHOP_EXTRACT = ("SELECT " + ", ".join(
    _no_breaks(c) if c in _SHOP_TEXT else c for c in _SHOP_COLUMNS) + ", etl_dt FROM shop_changes WHERE "
    + f"{_on_day('updateon', SHOP_DAY)} OR (updateon IS NULL AND {_on_day('createon', SHOP_DAY)})")
