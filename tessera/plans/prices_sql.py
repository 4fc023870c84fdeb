"""DuckDB SQL stating the results of the price marts, over views named as the
raw tables. Used by the tests to check the Spark plans. ``D`` is the newest
load day of the driving table, as in the jobs' default."""

from __future__ import annotations

# Newest load day of the quote extract.
QUOTE_DAY = "(SELECT max(etl_dt) FROM material_quotes)"
TRACKED = "('17','18','19','23','28','32','55')"
G = "cid, subcid, stdname, features, unit"
G_PRESENT = " AND ".join(f"{k} IS NOT NULL" for k in G.split(", "))
ACTIVE = f"isdeleted = '0' AND isaudit = '1' AND sourcetype <> 'S' AND cid IN {TRACKED}"


def half_up_div(num: str, den: str, scale: int, places: int, max_digits: int | None = None) -> str:
    """Exact ``num / den`` rounded half away from zero to ``places`` decimals,
    for decimal inputs with at most ``scale`` decimals (DuckDB divides decimals
    in floating point). NULL when the result needs more than ``max_digits``
    integer digits, or when ``den`` is 0."""
    f = 10 ** scale
    n = f"CAST(round(({num}) * {f}) AS HUGEINT)"
    d = f"CAST(round(({den}) * {f}) AS HUGEINT)"
    q = (f"(sign({n}) * sign({d}) * ((2 * abs({n}) * {10 ** places} + abs({d})) // (2 * abs({d}))))")
    value = f"(CAST({q} AS DECIMAL(38,0)) * {1 / 10 ** places:.{places}f})"
    if max_digits is None:
        return f"(CASE WHEN ({den}) <> 0 THEN {value} END)"
    limit = 10 ** (max_digits + places)
    return f"(CASE WHEN ({den}) <> 0 AND abs({q}) < {limit} THEN {value} END)"


QUOTE_OUTLIERS = f"""
WITH q AS (
  SELECT * FROM material_quotes WHERE etl_dt = {QUOTE_DAY} AND cid IN {TRACKED}),
x AS (
  SELECT {G}, greatest(coalesce(pricem, 0), 0) AS x,
         row_number() OVER (PARTITION BY {G} ORDER BY greatest(coalesce(pricem, 0), 0)) AS rn,
         count(*) OVER (PARTITION BY {G}) AS n
  FROM q WHERE {G_PRESENT}),
s AS (
  SELECT {G}, max(n) AS n,
    coalesce(max(CASE WHEN rn = n // 4 THEN x END), 0) AS a,
    coalesce(max(CASE WHEN rn = n // 4 + 1 THEN x END), 0) AS b,
    coalesce(max(CASE WHEN rn = (3 * n) // 4 THEN x END), 0) AS c,
    coalesce(max(CASE WHEN rn = (3 * n) // 4 + 1 THEN x END), 0) AS d
  FROM x GROUP BY {G}),
f AS (
  SELECT {G},
    (1 - CAST(n % 4 AS DECIMAL(4,0)) * 0.25) * a + CAST(n % 4 AS DECIMAL(4,0)) * 0.25 * b AS q1,
    (1 - CAST((3 * n) % 4 AS DECIMAL(4,0)) * 0.25) * c + CAST((3 * n) % 4 AS DECIMAL(4,0)) * 0.25 * d AS q3
  FROM s),
fe AS (SELECT *, 2.5 * q1 - 1.5 * q3 AS lo, 2.5 * q3 - 1.5 * q1 AS hi FROM f)
SELECT q.id, q.code, q.cid, q.subcid, q.stdname, q.features, q.unit, q.pricem AS price,
       CAST(fe.q1 AS DOUBLE) AS q1, CAST(fe.q3 AS DOUBLE) AS q3,
       CAST(fe.lo AS DOUBLE) AS lower_fence, CAST(fe.hi AS DOUBLE) AS upper_fence, q.etl_dt
FROM q LEFT JOIN fe ON q.cid = fe.cid AND q.subcid = fe.subcid AND q.stdname = fe.stdname
  AND q.features = fe.features AND q.unit = fe.unit
WHERE q.pricem IS NULL OR fe.lo IS NULL OR q.pricem < fe.lo OR q.pricem > fe.hi
"""

QUOTES_WITHOUT_OUTLIERS = f"""
WITH flagged AS ({QUOTE_OUTLIERS})
SELECT * FROM material_quotes
WHERE etl_dt = {QUOTE_DAY}
  AND (code IS NULL OR code NOT IN (SELECT code FROM flagged WHERE code IS NOT NULL))
"""

PRICE_BANDS = f"""
WITH a AS (SELECT * FROM material_quotes WHERE etl_dt = {QUOTE_DAY} AND {ACTIVE}),
s AS (
  SELECT {G}, min(pricem) AS min_price, max(pricem) AS max_price,
         CAST({half_up_div('sum(pricem)', 'count(pricem)', 4, 8)} AS DOUBLE) AS m,
         CAST({half_up_div('sum(pricem)', 'count(pricem)', 4, 4)} AS DOUBLE) AS mean4,
         stddev_samp(CAST(pricem AS DOUBLE)) AS sd, var_samp(CAST(pricem AS DOUBLE)) AS v, count(*) AS cnt
  FROM a GROUP BY {G})
SELECT {G}, min_price, max_price, mean4 AS mean, round(sd, 4) AS sd, round(v, 4) AS var, cnt,
  round(m - 1.5 * sd, 4) AS lo1, round(m + 1.5 * sd, 4) AS hi1,
  round(m - 1.28 * sd, 4) AS lo2, round(m + 1.28 * sd, 4) AS hi2,
  round(m - 1.04 * sd, 4) AS lo3, round(m + 1.04 * sd, 4) AS hi3,
  round((m - 1.28 * sd) - (m - 1.5 * sd), 4) AS gap1, round((m - 1.04 * sd) - (m - 1.28 * sd), 4) AS gap2,
  round((m + 1.28 * sd) - (m + 1.04 * sd), 4) AS gap3, round((m + 1.5 * sd) - (m + 1.28 * sd), 4) AS gap4
FROM s
"""

PRICE_HISTOGRAM = f"""
WITH a AS (SELECT * FROM material_quotes WHERE etl_dt = {QUOTE_DAY} AND {ACTIVE}),
r AS (SELECT {G}, min(pricem) AS mn, max(pricem) AS mx FROM a GROUP BY {G}),
b AS (
  SELECT a.cid, a.subcid, a.stdname, a.features, a.unit,
    CASE WHEN 5 * (a.pricem - r.mn) < 1 * (r.mx - r.mn) THEN 1
         WHEN 5 * (a.pricem - r.mn) < 2 * (r.mx - r.mn) THEN 2
         WHEN 5 * (a.pricem - r.mn) < 3 * (r.mx - r.mn) THEN 3
         WHEN 5 * (a.pricem - r.mn) < 4 * (r.mx - r.mn) THEN 4 ELSE 5 END AS bin
  FROM a JOIN r ON a.cid = r.cid AND a.subcid = r.subcid AND a.stdname = r.stdname
    AND a.features = r.features AND a.unit = r.unit
  WHERE a.pricem IS NOT NULL),
c AS (
  SELECT {G}, count(*) FILTER (WHERE bin = 1) AS c1, count(*) FILTER (WHERE bin = 2) AS c2,
    count(*) FILTER (WHERE bin = 3) AS c3, count(*) FILTER (WHERE bin = 4) AS c4,
    count(*) FILTER (WHERE bin = 5) AS c5
  FROM b GROUP BY {G}),
z AS (
  SELECT r.cid, r.subcid, r.stdname, r.features, r.unit,
    CASE WHEN r.cid IS NOT NULL AND r.subcid IS NOT NULL AND r.stdname IS NOT NULL AND r.features IS NOT NULL
              AND r.unit IS NOT NULL THEN r.mn END AS mn,
    CASE WHEN r.cid IS NOT NULL AND r.subcid IS NOT NULL AND r.stdname IS NOT NULL AND r.features IS NOT NULL
              AND r.unit IS NOT NULL THEN r.mx END AS mx,
    c.c1, c.c2, c.c3, c.c4, c.c5
  FROM r LEFT JOIN c ON r.cid = c.cid AND r.subcid = c.subcid AND r.stdname = c.stdname
    AND r.features = c.features AND r.unit = c.unit)
SELECT {G}, mn AS min_price, mx AS max_price, CAST(mx - mn AS DOUBLE) / 5 AS width,
  CAST(mn AS DOUBLE) + CAST(mx - mn AS DOUBLE) * 1 / 5 AS edge_1,
  CAST(mn AS DOUBLE) + CAST(mx - mn AS DOUBLE) * 2 / 5 AS edge_2,
  CAST(mn AS DOUBLE) + CAST(mx - mn AS DOUBLE) * 3 / 5 AS edge_3,
  CAST(mn AS DOUBLE) + CAST(mx - mn AS DOUBLE) * 4 / 5 AS edge_4,
  CAST(mx AS DOUBLE) AS edge_5,
  coalesce(c1, 0) AS cnt_1, coalesce(c2, 0) AS cnt_2, coalesce(c3, 0) AS cnt_3, coalesce(c4, 0) AS cnt_4,
  coalesce(c5, 0) AS cnt_5
FROM z
"""

PRICE_RANGE_UPSERT = f"""
WITH r AS (
  SELECT {G}, etl_dt, min(pricem) AS min_price, max(pricem) AS max_price
  FROM material_quotes WHERE etl_dt <= {QUOTE_DAY} AND {ACTIVE}
  GROUP BY {G}, etl_dt),
k AS (SELECT *, row_number() OVER (PARTITION BY {G} ORDER BY etl_dt DESC) AS rn FROM r)
SELECT {G}, min_price, max_price, etl_dt AS last_day FROM k WHERE rn = 1
"""

DAILY_PRICE_RANGES = f"""
SELECT {G}, etl_dt, min(pricem) AS min_price, max(pricem) AS max_price
FROM material_quotes WHERE etl_dt <= {QUOTE_DAY} AND {ACTIVE}
GROUP BY {G}, etl_dt
"""

CATEGORY_UNIT_RANGE = f"""
WITH q AS (
  SELECT CASE WHEN code IS NULL OR code = '' THEN NULL ELSE substr(code, 1, 6) END AS category_code, unit, pricem
  FROM material_quotes WHERE etl_dt = {QUOTE_DAY} AND isdeleted = '0' AND isaudit = '1'),
r AS (SELECT category_code, unit, min(pricem) AS min_price, max(pricem) AS max_price, count(*) AS cnt
      FROM q GROUP BY category_code, unit),
u AS (SELECT id, code, name, unnest(string_split(units, ';')) AS unit FROM categories WHERE is_leaf = '1'),
n AS (SELECT code, unit, arg_min(name, id) AS category_name FROM u GROUP BY code, unit)
SELECT r.category_code, r.unit, n.category_name, r.min_price, r.max_price, r.cnt
FROM r LEFT JOIN n ON r.category_code = n.code AND r.unit = n.unit
"""

MERGEABLE_MEAN_PRICE = f"""
SELECT {G}, CAST(sum(pricem) AS DECIMAL(24,4)) AS price_sum, count(pricem) AS price_cnt,
  CASE WHEN count(pricem) > 0 THEN CAST(sum(pricem) AS DOUBLE) / count(pricem) END AS mean_price
FROM material_quotes WHERE isdeleted = '0' AND isaudit = '1'
GROUP BY {G}
"""

FEATURE_DICTIONARY = """
SELECT CAST(row_number() OVER (ORDER BY features) AS BIGINT) AS feature_id, features
FROM (SELECT DISTINCT features FROM material_quotes WHERE features IS NOT NULL AND features <> '')
"""


def _ratio_current(cur: str, prev: str) -> str:
    """Change to the current value as decimal(5,4), NULL when it does not fit."""
    return (f"CASE WHEN {cur} = 0 AND {prev} = 0 THEN 0.0 WHEN {cur} = 0 THEN -1.0 WHEN {prev} = 0 THEN 1.0 "
            f"ELSE {half_up_div(f'({cur} - {prev})', cur, 4, 4, 1)} END")


_AVG = "CAST(sum(coalesce({c}, 0)) AS DECIMAL(38,4))"
OFFICIAL_PRICE_CHANGE = f"""
WITH j AS (
  SELECT p.name, p.spec, p.unit, p.areacode, CAST(p.issuedate AT TIME ZONE 'UTC' AS DATE) AS issue_date,
         e.tax_price, e.no_tax_price
  FROM gov_prices p JOIN gov_price_ext e ON e.pid = p.id),
a AS (
  SELECT name, spec, unit, areacode, issue_date,
    CAST({half_up_div(_AVG.format(c='tax_price'), 'count(*)', 4, 4)} AS DECIMAL(18,4)) AS avg_tax,
    CAST({half_up_div(_AVG.format(c='no_tax_price'), 'count(*)', 4, 4)} AS DECIMAL(18,4)) AS avg_notax
  FROM j GROUP BY name, spec, unit, areacode, issue_date),
m AS (
  SELECT c.*, p.avg_tax AS m_tax, p.avg_notax AS m_notax
  FROM a c JOIN a p ON p.name = c.name AND p.spec = c.spec AND p.unit = c.unit AND p.areacode = c.areacode
    AND p.issue_date = CAST(c.issue_date - INTERVAL 1 MONTH AS DATE)),
y AS (
  SELECT m.*, coalesce(p.avg_tax, 0) AS y_tax, coalesce(p.avg_notax, 0) AS y_notax
  FROM m LEFT JOIN a p ON p.name = m.name AND p.spec = m.spec AND p.unit = m.unit AND p.areacode = m.areacode
    AND p.issue_date = CAST(m.issue_date - INTERVAL 12 MONTH AS DATE))
SELECT name, spec, unit, areacode, issue_date, avg_tax, avg_notax,
  CAST({_ratio_current('avg_tax', 'm_tax')} AS DECIMAL(5,4)) AS mom_tax,
  CAST({_ratio_current('avg_tax', 'y_tax')} AS DECIMAL(5,4)) AS yoy_tax,
  CAST({_ratio_current('avg_notax', 'm_notax')} AS DECIMAL(5,4)) AS mom_notax,
  CAST({_ratio_current('avg_notax', 'y_notax')} AS DECIMAL(5,4)) AS yoy_notax
FROM y
"""

# Business day of the steel feed: the UTC day of the newest quote time.
STEEL_DAY = "(SELECT CAST(to_timestamp(max(quote_time)) AT TIME ZONE 'UTC' AS DATE) FROM steel_feed)"


def clean_steel_feed(day: str) -> str:
    return f"""
  SELECT name, texture, specification, city, quantity,
    CASE WHEN regexp_full_match(trim(price), '[0-9]+(\\.[0-9]+)?') THEN TRY_CAST(trim(price) AS DECIMAL(14,4)) END
      AS price,
    warehouse, plant, supplier, phone, to_timestamp(quote_time) AS quote_time, CAST({day} AS VARCHAR) AS etl_dt
  FROM steel_feed
  WHERE quote_time >= epoch(CAST({day} AS TIMESTAMP)) AND quote_time < epoch(CAST({day} AS TIMESTAMP)) + 86400
    AND regexp_matches(trim(price), '^[0-9]')"""


CLEAN_STEEL_FEED_DAY = clean_steel_feed(STEEL_DAY)

_STEEL_KEY = ["name", "texture", "specification", "city", "warehouse", "plant", "supplier"]
_STEEL_ON = " AND ".join(f"coalesce(c.{k}, ' ') = coalesce({{t}}.{k}, ' ')" for k in _STEEL_KEY)


def _ratio_previous(cur: str, prev: str) -> str:
    return (f"CASE WHEN {prev} = 0 AND {cur} = 0 THEN 0.0 WHEN {cur} = 0 THEN -1.0 WHEN {prev} = 0 THEN 1.0 "
            f"ELSE {half_up_div(f'({cur} - {prev})', prev, 4, 4, 10)} END")


STEEL_PRICE_CHANGE = f"""
WITH c AS ({clean_steel_feed(STEEL_DAY)}),
p AS ({clean_steel_feed(f"CAST({STEEL_DAY} - INTERVAL 1 DAY AS DATE)")}),
m AS ({clean_steel_feed(f"CAST({STEEL_DAY} - INTERVAL 1 MONTH AS DATE)")}),
j AS (
  SELECT c.name, c.texture, c.specification, c.city, c.warehouse, c.plant, c.supplier,
    c.price AS cur, coalesce(c.price, 0) AS cur0, coalesce(p.price, 0) AS pd, coalesce(m.price, 0) AS pm
  FROM c LEFT JOIN p ON {_STEEL_ON.format(t='p')} LEFT JOIN m ON {_STEEL_ON.format(t='m')})
SELECT name, texture, specification, city, warehouse, plant, supplier,
  CAST(cur0 AS DECIMAL(14,4)) AS price, CAST(pd AS DECIMAL(14,4)) AS prev_day_price,
  CAST(pm AS DECIMAL(14,4)) AS prev_month_price,
  CAST({_ratio_previous('cur0', 'pd')} AS DECIMAL(14,4)) AS day_ratio,
  CAST(CASE WHEN cur IS NOT NULL THEN {_ratio_previous('cur', 'pm')} END AS DECIMAL(14,4)) AS month_ratio
FROM j
"""

PUBLICATION_CALENDAR = """
WITH a AS (
  SELECT DISTINCT id AS area_id, region_code, name FROM areas
  WHERE start_dt <= CAST((SELECT max(etl_dt) FROM gov_prices) AS DATE)
    AND end_dt > CAST((SELECT max(etl_dt) FROM gov_prices) AS DATE)
    AND is_gov = 1 AND length(region_code) IN (2, 6)),
i AS (SELECT DISTINCT areacode, CAST(issuedate AT TIME ZONE 'UTC' AS DATE) AS d FROM gov_prices),
f AS (
  SELECT areacode, year(d) AS year,
""" + ",\n".join(
    f"    max(CASE WHEN month(d) = {m} AND day(d) = 5 THEN 1 ELSE 0 END) AS m{m}" for m in range(1, 13)) + ",\n" + ",\n".join(
    f"    max(CASE WHEN quarter(d) = {q} AND day(d) = 15 THEN 1 ELSE 0 END) AS q{q}" for q in range(1, 5)) + """
  FROM i GROUP BY areacode, year(d))
SELECT a.area_id, a.region_code, a.name, CAST(f.year AS INTEGER) AS year,
""" + ",\n".join(f"  CAST(coalesce(f.m{m}, 0) AS INTEGER) AS m{m}" for m in range(1, 13)) + ",\n" + ",\n".join(
    f"  CAST(coalesce(f.q{q}, 0) AS INTEGER) AS q{q}" for q in range(1, 5)) + """
FROM a LEFT JOIN f ON f.areacode = a.region_code
"""

OFFICIAL_PRICE_INDEX = """
WITH g AS (
  SELECT *, left(code10, 2) AS cid, CAST(issuedate AT TIME ZONE 'UTC' AS DATE) AS d FROM gov_prices
  WHERE pricem > 0 AND CAST(issuedate AT TIME ZONE 'UTC' AS DATE) <= (SELECT max(CAST(etl_dt AS DATE)) FROM gov_prices)),
p AS (SELECT cid, CAST(date_trunc('month', d) AS DATE) AS month, name, spec, unit, areacode, avg(CAST(pricem AS DOUBLE)) AS price FROM g GROUP BY ALL),
m AS (SELECT cid, month, lag(month) OVER (PARTITION BY cid ORDER BY month) AS before FROM (SELECT DISTINCT cid, month FROM p)),
r AS (SELECT m.cid, m.month, count(old.price) AS matched, coalesce(avg(ln(new.price / old.price)), 0) AS change
      FROM m JOIN p new ON new.cid = m.cid AND new.month = m.month
      LEFT JOIN p old ON old.cid = m.cid AND old.month = m.before AND old.name = new.name AND old.spec = new.spec
        AND old.unit = new.unit AND old.areacode = new.areacode
      GROUP BY ALL)
SELECT cid, month, matched, 100 * exp(sum(change) OVER (PARTITION BY cid ORDER BY month)) AS price_index FROM r
"""
