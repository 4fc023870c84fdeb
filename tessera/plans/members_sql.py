"""DuckDB SQL stating the results of the member jobs (see ``prices_sql``)."""

from __future__ import annotations

from tessera.plans.clickstream_sql import unified
from tessera.plans.loads_sql import MESSAGE_DAY

MEMBER_DAY = "(SELECT max(etl_dt) FROM members)"
_TEXTS = ["member_id", "true_name", "province", "city", "member_type", "corp_name", "company_type"]
_CLEAN = ", ".join(f"replace(replace({c}, chr(10), ''), chr(13), '') AS {c}" for c in _TEXTS)


def history(day: str = MEMBER_DAY) -> str:
    return f"""
SELECT id, {_CLEAN}, updateon, CAST(etl_dt AS DATE) AS start_dt,
  coalesce(lead(CAST(etl_dt AS DATE)) OVER (PARTITION BY id ORDER BY etl_dt), DATE '2999-12-31') AS end_dt
FROM (SELECT DISTINCT * FROM members WHERE etl_dt <= {day})"""


def profiles(day: str) -> str:
    return f"""
SELECT * FROM ({history(day)}) WHERE end_dt = DATE '2999-12-31' AND member_id <> ''
QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY id DESC) = 1"""


MEMBER_PROFILE_HISTORY = history()

EVENT_MEMBER_PROFILES = f"""
SELECT e.msg_id, e.source, e.webid, e.type, e.labelname, e.member_id, p.true_name, p.province, p.city, p.member_type,
  p.corp_name, p.company_type, e.etl_dt
FROM ({unified()}) e LEFT JOIN ({profiles(MESSAGE_DAY)}) p ON p.member_id = e.member_id
"""

MEMBER_ACTIVITY = f"""
WITH s AS (SELECT member_id, count(*) AS n, max(action_time) AS t FROM search_log WHERE etl_dt <= {MEMBER_DAY} GROUP BY 1),
e AS (SELECT member_id, count(*) AS n FROM ({unified("etl_dt")}) WHERE etl_dt <= {MEMBER_DAY} GROUP BY 1),
o AS (SELECT DISTINCT order_id, member_id, order_status, pay_amount FROM pay_orders x WHERE etl_dt = (
        SELECT max(etl_dt) FROM pay_orders y WHERE y.order_id = x.order_id AND y.etl_dt <= {MEMBER_DAY})),
p AS (SELECT member_id, count(*) AS n, sum(pay_amount) AS cents FROM o WHERE order_status = 1 GROUP BY 1)
SELECT m.member_id, m.province, m.member_type, m.company_type, coalesce(s.n, 0) AS searches, s.t AS last_search,
  coalesce(e.n, 0) AS page_events, coalesce(p.n, 0) AS paid_orders, CAST(coalesce(p.cents, 0) AS BIGINT) AS paid_cents
FROM ({profiles(MEMBER_DAY)}) m LEFT JOIN s ON s.member_id = m.member_id LEFT JOIN e ON e.member_id = m.member_id
LEFT JOIN p ON p.member_id = m.member_id
"""
