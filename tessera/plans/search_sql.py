"""DuckDB SQL stating the results of the search marts (see ``prices_sql``)."""

from __future__ import annotations


SEARCH_DAY = "(SELECT max(etl_dt) FROM search_log)"

LEAF_OF_NAME = """SELECT name AS stdname, code, pid AS subcid FROM (
  SELECT *, row_number() OVER (PARTITION BY name ORDER BY code, id) AS rn FROM categories WHERE is_leaf = '1')
  WHERE rn = 1"""


def search_details(where: str) -> str:
    """Searches matching ``where`` that found a standard name, with URL fields,
    the province (areas valid on each row's load day) and category codes."""
    return f"""
WITH s AS (
  SELECT *, string_split(replace(url, '//', '/'), '/') AS parts FROM search_log
  WHERE ({where}) AND stdname IS NOT NULL AND stdname <> ''),
u AS (
  SELECT id, member_id, keyword, action_time, stdname, etl_dt, split_part(parts[2], '.', 1) AS region_code,
    parts[3] AS price_type, parts[4] AS s3
  FROM s),
m AS (
  SELECT *, strpos(s3, 't_d') AS p, substr(s3, strpos(s3, 't_d') + 3) AS rest FROM u),
mm AS (
  SELECT *, CASE WHEN p > 0 AND strpos(rest, '_p1') > 0 AND length(substr(rest, 1, strpos(rest, '_p1') - 1)) = 6
                 THEN substr(rest, 1, strpos(rest, '_p1') - 1) END AS month
  FROM m),
pn AS (
  SELECT region_code, etl_dt, name AS province_name FROM (
    SELECT k.region_code, k.etl_dt, a.name,
      row_number() OVER (PARTITION BY k.region_code, k.etl_dt ORDER BY a.region_code, a.name) AS rn
    FROM (SELECT DISTINCT region_code, etl_dt FROM mm) k
    JOIN areas a ON a.web_code = k.region_code
      AND a.start_dt <= CAST(k.etl_dt AS DATE) AND a.end_dt > CAST(k.etl_dt AS DATE))
  WHERE rn = 1),
leaf AS ({LEAF_OF_NAME})
SELECT mm.id, mm.member_id, mm.keyword, mm.action_time, mm.stdname, mm.region_code,
  coalesce(pn.province_name, '') AS province_name, mm.price_type, mm.month, leaf.code, leaf.subcid,
  substr(leaf.subcid, 1, 2) AS cid, mm.etl_dt
FROM mm LEFT JOIN pn ON pn.region_code = mm.region_code AND pn.etl_dt = mm.etl_dt
  LEFT JOIN leaf ON leaf.stdname = mm.stdname
"""


SEARCH_DETAIL = search_details(f"etl_dt = {SEARCH_DAY}")


def trailing(keys: str, day: str = SEARCH_DAY) -> str:
    d = f"CAST({day} AS DATE)"
    return f"""
  SELECT {keys},
    count(*) FILTER (WHERE t = {d}) AS cnt_day,
    count(*) FILTER (WHERE t > CAST({d} - INTERVAL 7 DAY AS DATE)) AS cnt_week,
    count(*) FILTER (WHERE t > CAST({d} - INTERVAL 1 MONTH AS DATE)) AS cnt_month,
    count(*) AS cnt_year
  FROM (SELECT *, CAST(action_time AT TIME ZONE 'UTC' AS DATE) AS t FROM search_log)
  WHERE t > CAST({d} - INTERVAL 12 MONTH AS DATE) AND t <= {d}
  GROUP BY {keys}"""


SEARCH_TRAILING_COUNTS = trailing("keyword")

SEARCH_DAY_COUNTS = f"""
SELECT keyword, stdname, province, CAST(action_time AT TIME ZONE 'UTC' AS DATE) AS action_day, etl_dt,
  count(*) AS cnt
FROM search_log WHERE etl_dt = {SEARCH_DAY}
GROUP BY keyword, stdname, province, CAST(action_time AT TIME ZONE 'UTC' AS DATE), etl_dt
"""

SEARCH_DEMAND = f"""
WITH c AS ({trailing("keyword, stdname, province")}),
leaf AS (SELECT name AS stdname, code AS cat3_code, name AS cat3_name, pid AS p3 FROM (
  SELECT *, row_number() OVER (PARTITION BY name ORDER BY code, id) AS rn FROM categories WHERE is_leaf = '1')
  WHERE rn = 1),
by_code AS (SELECT code, name, pid FROM (
  SELECT *, row_number() OVER (PARTITION BY code ORDER BY id) AS rn FROM categories) WHERE rn = 1)
SELECT c.keyword, c.stdname, c.province, c.cnt_day, c.cnt_week, c.cnt_month, c.cnt_year,
  l1.code AS cat1_code, l1.name AS cat1_name, l2.code AS cat2_code, l2.name AS cat2_name,
  leaf.cat3_code, leaf.cat3_name
FROM c LEFT JOIN leaf ON leaf.stdname = c.stdname
  LEFT JOIN by_code l2 ON l2.code = leaf.p3
  LEFT JOIN by_code l1 ON l1.code = l2.pid
"""

TOP_OFFICIAL_SEARCHES = f"""
WITH d AS ({search_details(f"etl_dt <= {SEARCH_DAY} AND action_time >= TIMESTAMPTZ '2018-01-01 00:00:00+00'")}),
g AS (SELECT * FROM d WHERE price_type = 'gov'),
c AS (SELECT stdname, province_name, count(*) AS cnt FROM g GROUP BY stdname, province_name),
r AS (SELECT *, dense_rank() OVER (PARTITION BY province_name ORDER BY cnt DESC) AS rnk FROM c)
SELECT g.id, g.stdname, g.province_name, r.cnt, CAST(r.rnk AS INTEGER) AS rnk
FROM g JOIN r ON r.stdname = g.stdname AND r.province_name = g.province_name
WHERE r.rnk <= 100
"""

KEYWORD_PEAK_DAY = """
WITH c AS (SELECT keyword, date_trunc('minute', action_time AT TIME ZONE 'UTC') AS m, count(*) AS n FROM search_log GROUP BY ALL),
w AS (SELECT *, sum(n) OVER (PARTITION BY keyword ORDER BY m RANGE BETWEEN INTERVAL 1439 MINUTE PRECEDING AND CURRENT ROW) AS own FROM c)
SELECT keyword, (arg_min(m, (-own, m)) - INTERVAL 1439 MINUTE) AT TIME ZONE 'UTC' AS peak_start, CAST(max(own) AS BIGINT) AS peak_searches,
  CAST(sum(n) AS BIGINT) AS searches
FROM w GROUP BY keyword
"""

ORDER_LAST_SEARCH = """
WITH d AS (SELECT max(etl_dt) AS day FROM pay_orders),
o AS (SELECT DISTINCT order_id, member_id, order_status, pay_time, pay_amount FROM pay_orders x WHERE etl_dt = (
        SELECT max(etl_dt) FROM pay_orders y WHERE y.order_id = x.order_id)),
s AS (SELECT * FROM search_log WHERE etl_dt <= (SELECT day FROM d))
SELECT o.order_id, o.member_id, o.pay_time, o.pay_amount, s.id AS search_id, s.keyword, s.stdname, s.action_time AS search_time
FROM o LEFT JOIN s ON s.member_id = o.member_id AND o.member_id <> '' AND s.action_time <= o.pay_time
WHERE o.order_status = 1
QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY s.action_time DESC, s.id DESC) = 1
"""

_PLACE = "nullif(CASE WHEN suffix(province, '省') THEN left(province, length(province) - 1) ELSE province END, '')"

SEARCH_SUPPLY_GAP = f"""
WITH s AS (
  SELECT stdname, {_PLACE} AS place, count(*) AS n FROM search_log
  WHERE stdname <> '' AND CAST(action_time AT TIME ZONE 'UTC' AS DATE) <= CAST({SEARCH_DAY} AS DATE)
    AND CAST(action_time AT TIME ZONE 'UTC' AS DATE) > CAST(CAST({SEARCH_DAY} AS DATE) - INTERVAL 1 MONTH AS DATE)
  GROUP BY ALL),
q AS (SELECT DISTINCT id, stdname, province, fid, isdeleted, isaudit FROM material_quotes x WHERE etl_dt = (
        SELECT max(etl_dt) FROM material_quotes y WHERE y.id = x.id AND y.etl_dt <= {SEARCH_DAY})),
o AS (SELECT stdname, {_PLACE} AS place, count(DISTINCT id) AS quotes, count(DISTINCT fid) AS suppliers FROM q
      WHERE isdeleted = '0' AND isaudit = '1' AND stdname <> '' GROUP BY ALL)
SELECT coalesce(s.stdname, o.stdname) AS stdname, coalesce(s.place, o.place) AS province, coalesce(s.n, 0) AS searches,
  coalesce(o.quotes, 0) AS quotes, coalesce(o.suppliers, 0) AS suppliers
FROM s FULL JOIN o ON s.stdname = o.stdname AND coalesce(s.place, '') = coalesce(o.place, '')
"""
