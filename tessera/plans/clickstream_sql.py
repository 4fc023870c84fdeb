"""DuckDB SQL stating the results of the clickstream marts (see ``prices_sql``)."""

from __future__ import annotations

from tessera.plans.loads_sql import GOOD_LINE, MESSAGE_DAY, events_sql
from tessera.sources.messages import WEB_FIELDS, WEB_TOPICS

LABELS = ("SELECT " + ", ".join(
    f"replace(replace({c}, chr(10), ''), chr(13), '') AS {c}" for c in ["package_id", "webid", "labelname"])
    + ", source_type_cd, replace(replace(pay_flag, chr(10), ''), chr(13), '') AS pay_flag FROM page_labels")
_BLOCKED = "('203.0.113.7', '203.0.113.8', '203.0.113.99')"
_WEB_PAGE = " OR ".join(f"ends_with(webid, '{s}')" for s in
                        ["-pc", "-buy-100", "-buy-down", "-buy-submit", "-buy-shoppingcart1", "-buy-up", "-buy-search"])


def unified(day: str = MESSAGE_DAY) -> str:
    web = events_sql(WEB_TOPICS, WEB_FIELDS, day)
    return f"""
SELECT msg_id, 1 AS source, webid, type, labelname, username AS member_id, sessionid AS session_id, ip,
  createtime AS create_time, stoptime AS stop_time, etl_dt
FROM ({web}) WHERE ip IS NOT NULL AND ip NOT IN {_BLOCKED} AND ({_WEB_PAGE})
UNION ALL
SELECT msg_id, 2 AS source, webid, type, labelname,
  CASE WHEN memberid IS NOT NULL AND memberid <> '' THEN memberid ELSE username END AS member_id,
  sessionid AS session_id, ip, createtime AS create_time, stoptime AS stop_time, etl_dt
FROM (SELECT msg_id, json_extract_string(line, '$.webId') AS webid, json_extract_string(line, '$.type') AS type,
        json_extract_string(line, '$.labelName') AS labelname, json_extract_string(line, '$.memberID') AS memberid,
        json_extract_string(line, '$.userName') AS username, json_extract_string(line, '$.sessionId') AS sessionid,
        json_extract_string(line, '$.ip') AS ip, json_extract_string(line, '$.createTime') AS createtime,
        json_extract_string(line, '$.stopTime') AS stoptime, etl_dt
      FROM raw_messages WHERE etl_dt = {day} AND topic = 'log_mobile' AND {GOOD_LINE})
WHERE ip IS NOT NULL AND ip NOT IN {_BLOCKED} AND (ends_with(webid, '-m') OR starts_with(webid, 'mobile-'))
"""


UNIFIED_EVENTS = unified()


def label_clicks(day: str = MESSAGE_DAY) -> str:
    return f"""
SELECT webid, labelname, count(*) AS clicks FROM ({unified(day)})
WHERE source = 1 AND type = '2' AND labelname IN (SELECT labelname FROM ({LABELS}))
GROUP BY webid, labelname"""


def page_dwell(day: str = MESSAGE_DAY) -> str:
    return f"""
SELECT e.webid, l.labelname,
  CAST(sum(CASE WHEN regexp_full_match(e.stop_time, '[0-9]+') THEN TRY_CAST(e.stop_time AS BIGINT) ELSE 0 END)
    AS BIGINT) AS dwell_ms,
  count(*) AS events
FROM ({unified(day)}) e JOIN ({LABELS}) l ON l.webid = e.webid
WHERE e.source = 1 AND e.type = '3' AND (e.labelname IS NULL OR e.labelname = '')
GROUP BY e.webid, l.labelname"""


def mobile_clicks(day: str = MESSAGE_DAY) -> str:
    return f"""
WITH e AS (SELECT * FROM ({unified(day)}) WHERE source = 2 AND type = '2'),
a AS (SELECT labelname FROM e WHERE ends_with(webid, '-m') AND labelname IN (SELECT labelname FROM ({LABELS}))),
b AS (SELECT p.labelname FROM e
      JOIN (SELECT DISTINCT package_id, labelname FROM ({LABELS}) WHERE package_id IS NOT NULL) p
        ON p.package_id = substr(e.webid, 21)
      WHERE e.labelname = 'goToBuy' AND starts_with(e.webid, 'mobile-'))
SELECT labelname, count(*) AS clicks FROM (SELECT * FROM a UNION ALL SELECT * FROM b) GROUP BY labelname"""


def package_order_sales(day: str) -> str:
    return f"""
WITH l AS (
  SELECT order_status, order_source, pay_time, ln.package_id, ln.package_name, ln.price
  FROM (SELECT *, unnest(lines) AS ln FROM pay_orders WHERE etl_dt = {day})),
p AS (SELECT DISTINCT package_id, source_type_cd, labelname FROM ({LABELS}) WHERE pay_flag = '1')
SELECT CAST(l.pay_time AT TIME ZONE 'UTC' AS DATE) AS pay_date, p.labelname, count(*) AS items,
  CAST(sum(l.price) AS BIGINT) AS revenue
FROM l JOIN p ON p.package_id = l.package_id AND p.source_type_cd = l.order_source
WHERE l.order_status = 1 AND contains(l.package_name, '数据包')
GROUP BY CAST(l.pay_time AT TIME ZONE 'UTC' AS DATE), p.labelname"""


LABEL_CLICKS = label_clicks()
PAGE_DWELL = page_dwell()
MOBILE_CLICKS = mobile_clicks()
PACKAGE_ORDER_SALES = package_order_sales("(SELECT max(etl_dt) FROM pay_orders)")

PACKAGE_CONVERSION_REPORT = f"""
WITH n AS (SELECT DISTINCT labelname FROM ({LABELS})),
w AS (SELECT labelname, sum(clicks) AS c FROM ({label_clicks()}) GROUP BY labelname),
m AS ({mobile_clicks()}),
d AS (SELECT labelname, sum(dwell_ms) AS c FROM ({page_dwell()}) GROUP BY labelname),
o AS (SELECT labelname, sum(items) AS orders, sum(revenue) AS revenue FROM ({package_order_sales(MESSAGE_DAY)})
      WHERE pay_date = CAST({MESSAGE_DAY} AS DATE) GROUP BY labelname)
SELECT n.labelname, CAST(coalesce(w.c, 0) AS BIGINT) AS web_clicks, CAST(coalesce(m.clicks, 0) AS BIGINT) AS mobile_clicks,
  CAST(coalesce(d.c, 0) AS BIGINT) AS dwell_ms, CAST(coalesce(o.orders, 0) AS BIGINT) AS orders,
  CAST(coalesce(o.revenue, 0) AS BIGINT) AS revenue, CAST({MESSAGE_DAY} AS DATE) AS report_day
FROM n LEFT JOIN w ON w.labelname = n.labelname LEFT JOIN m ON m.labelname = n.labelname
  LEFT JOIN d ON d.labelname = n.labelname LEFT JOIN o ON o.labelname = n.labelname
"""
