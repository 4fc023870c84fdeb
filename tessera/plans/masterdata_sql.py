"""DuckDB SQL stating the results of histories, conformed master data and the
quality ledgers (see ``prices_sql``)."""

from __future__ import annotations

from tessera.plans.prices_sql import QUOTE_DAY

SHOP_DAY = "(SELECT max(etl_dt) FROM shop_changes)"
REGISTRY_DAY = "(SELECT max(etl_dt) FROM registry_changes)"
GOV_DAY = "(SELECT max(etl_dt) FROM gov_prices)"
OPEN_END = "DATE '2999-12-31'"
SHOP_COLUMNS = ("id, eid, name, corpn, province, city, regcapital, regcapitalunit, isaudit, isdeleted, contact, "
                "sex, mobile, phone, fax, mail, qq, createon, updateon")
REGISTRY_COLUMNS = "id, search_name, company_name, registered_capital, status, tax_reg_num, organization_code, enterprise_type"

SHOP_HISTORY_MERGE = f"""
WITH s AS (SELECT DISTINCT * FROM shop_changes WHERE etl_dt <= {SHOP_DAY})
SELECT {SHOP_COLUMNS}, CAST(etl_dt AS DATE) AS start_dt,
  coalesce(lead(CAST(etl_dt AS DATE)) OVER (PARTITION BY id ORDER BY etl_dt), {OPEN_END}) AS end_dt
FROM s
"""


def latest_shops(day: str) -> str:
    return f"""SELECT DISTINCT * FROM shop_changes s
  WHERE etl_dt = (SELECT max(etl_dt) FROM shop_changes t WHERE t.id = s.id AND t.etl_dt <= {day})"""


SUPPLIER_SNAPSHOT = f"""
SELECT {SHOP_COLUMNS}, CAST(etl_dt AS DATE) AS start_dt, {OPEN_END} AS end_dt FROM ({latest_shops(SHOP_DAY)})
"""

REGISTRY_HISTORY_MERGE = f"""
WITH d AS (
  SELECT *, row_number() OVER (PARTITION BY search_name, etl_dt ORDER BY id DESC) AS rn
  FROM registry_changes WHERE etl_dt <= {REGISTRY_DAY})
SELECT {REGISTRY_COLUMNS}, CAST(etl_dt AS DATE) AS start_dt,
  coalesce(lead(CAST(etl_dt AS DATE)) OVER (PARTITION BY search_name ORDER BY etl_dt), {OPEN_END}) AS end_dt
FROM d WHERE rn = 1
"""

_STATUS = ("CASE status WHEN '开业' THEN '01' WHEN '核准设立' THEN '02' WHEN '撤销' THEN '03' WHEN '废止' THEN '06' "
           "WHEN '已告解散' THEN '08' WHEN '解散' THEN '08' ELSE status END")


def registry_companies(day: str) -> str:
    rc = "registered_capital"
    pos = f"strpos({rc}, '万')"
    after = f"substr({rc}, {pos} + 1)"
    return f"""
SELECT search_name, company_name,
  CASE WHEN {pos} > 0 THEN TRY_CAST(substr({rc}, 1, {pos} - 1) AS DECIMAL(18,2)) END AS reg_amount,
  CASE WHEN {pos} > 0 THEN (CASE WHEN {after} IN ('元', '元人民币') THEN '人民币' ELSE {after} END) ELSE {rc} END
    AS reg_currency,
  {_STATUS} AS status_cd, tax_reg_num, organization_code, enterprise_type, etl_dt
FROM (SELECT *, row_number() OVER (PARTITION BY search_name ORDER BY etl_dt DESC, id DESC) AS rn
      FROM registry_changes WHERE etl_dt <= {day})
WHERE rn = 1"""


REGISTRY_COMPANIES = registry_companies(REGISTRY_DAY)


def areas_on(day: str) -> str:
    return f"SELECT DISTINCT * FROM areas WHERE start_dt <= CAST({day} AS DATE) AND end_dt > CAST({day} AS DATE)"


AREA_SNAPSHOT = f"""
WITH n AS ({areas_on(SHOP_DAY)})
SELECT n.id, n.region_code, n.name, n.is_leaf, n.is_gov,
  CASE WHEN p.id IS NOT NULL THEN p.id ELSE n.id END AS parent_id,
  CASE WHEN p.id IS NOT NULL THEN p.region_code ELSE n.region_code END AS parent_code,
  CASE WHEN p.id IS NOT NULL THEN p.name ELSE n.name END AS parent_name,
  CASE WHEN g.id IS NOT NULL THEN g.id WHEN p.id IS NOT NULL THEN p.id ELSE n.id END AS grand_id,
  CASE WHEN g.id IS NOT NULL THEN g.region_code WHEN p.id IS NOT NULL THEN p.region_code ELSE n.region_code END
    AS grand_code,
  CASE WHEN g.id IS NOT NULL THEN g.name WHEN p.id IS NOT NULL THEN p.name ELSE n.name END AS grand_name
FROM n LEFT JOIN n p ON p.id = n.pid LEFT JOIN n g ON g.id = p.pid
"""

AREA_ANCESTOR_PATHS = f"""
WITH RECURSIVE n AS (
  SELECT id, pid, region_code, coalesce(name, '') AS name FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY start_dt DESC) AS rn FROM ({areas_on(SHOP_DAY)}))
  WHERE rn = 1),
walk AS (
  SELECT id AS node, id AS top, pid AS nxt, [id] AS seen, 1 AS depth, [region_code] AS codes, [name] AS names
  FROM n
  UNION ALL
  SELECT w.node, p.id, p.pid, list_append(w.seen, p.id), w.depth + 1, list_prepend(p.region_code, w.codes),
         list_prepend(p.name, w.names)
  FROM walk w JOIN n p ON p.id = w.nxt WHERE NOT list_contains(w.seen, p.id))
SELECT node AS id, CAST(depth AS INTEGER) AS depth, top AS root_id, array_to_string(codes, '/') AS path_codes,
  array_to_string(names, '/') AS path_names
FROM walk QUALIFY row_number() OVER (PARTITION BY node ORDER BY depth DESC) = 1
"""

CATEGORY_PATHS = """
WITH RECURSIVE by_code AS (
  SELECT code, pid, name FROM (
    SELECT *, row_number() OVER (PARTITION BY code ORDER BY id) AS rn FROM categories) WHERE rn = 1),
walk AS (
  SELECT id AS node, code AS top, pid AS nxt, [code] AS seen, 1 AS depth, [code] AS codes, [name] AS names
  FROM categories
  UNION ALL
  SELECT w.node, b.code, b.pid, list_append(w.seen, b.code), w.depth + 1, list_prepend(b.code, w.codes),
         list_prepend(b.name, w.names)
  FROM walk w JOIN by_code b ON b.code = w.nxt WHERE NOT list_contains(w.seen, b.code)),
best AS (SELECT * FROM walk QUALIFY row_number() OVER (PARTITION BY node ORDER BY depth DESC) = 1)
SELECT c.id, c.code, CAST(best.depth AS INTEGER) AS depth, best.top AS top_code,
  array_to_string(best.codes, '/') AS path_codes, array_to_string(best.names, '/') AS path_names
FROM best JOIN categories c ON c.id = best.node
"""

MATERIAL_DIMENSION = f"""
SELECT code, name, pid AS parent_code,
  CAST(CASE length(code) WHEN 2 THEN 1 WHEN 4 THEN 2 WHEN 6 THEN 3 END AS INTEGER) AS level,
  'categories' AS source
FROM categories
UNION ALL
SELECT code, stdname AS name, substr(code, 1, 6) AS parent_code, 4 AS level, 'material_quotes' AS source
FROM (SELECT DISTINCT code, stdname, subcid FROM material_quotes
      WHERE etl_dt = {QUOTE_DAY} AND code IS NOT NULL AND code <> '')
"""

ACTIVE_SHOPS = f"SELECT * FROM ({latest_shops(SHOP_DAY)}) WHERE isdeleted = 0 AND isaudit = 1"

SUPPLIER_MASTER = f"""
WITH s AS ({ACTIVE_SHOPS}),
a AS ({areas_on(SHOP_DAY)}),
pv AS (SELECT name, min(region_code) AS code FROM a WHERE length(region_code) = 2 GROUP BY name),
ct AS (SELECT name, min(region_code) AS code FROM a WHERE length(region_code) = 4 GROUP BY name),
rc AS (SELECT * FROM ({registry_companies(SHOP_DAY)}) WHERE search_name = company_name)
SELECT s.id, s.name, s.corpn, pv.code AS province_cd, coalesce(ct.code, s.city) AS city_cd,
  CASE WHEN s.regcapital IS NOT NULL THEN CAST(s.regcapital AS DECIMAL(18,2)) ELSE rc.reg_amount END AS reg_capital,
  CASE WHEN s.regcapital IS NOT NULL THEN s.regcapitalunit ELSE rc.reg_currency END AS currency,
  rc.status_cd
FROM s LEFT JOIN pv ON pv.name = s.province LEFT JOIN ct ON ct.name = s.city
  LEFT JOIN rc ON rc.search_name = s.name
"""

UNMATCHED_SUPPLIERS = f"""
WITH names AS (
  SELECT search_name AS name FROM registry_changes WHERE etl_dt <= {SHOP_DAY}
  UNION SELECT company_name FROM registry_changes WHERE etl_dt <= {SHOP_DAY})
SELECT id, name FROM ({ACTIVE_SHOPS}) s
WHERE s.name IS NULL OR s.name NOT IN (SELECT name FROM names WHERE name IS NOT NULL)
"""


def _text(c: str, kind: str) -> str:
    if kind == "ts":
        return f"strftime({c} AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S')"
    return f"CAST({c} AS VARCHAR)"


_DOC_FIELDS = [(c, "ts" if c in ("createon", "updateon") else "text") for c in SHOP_COLUMNS.split(", ")] + [
    ("etl_dt", "text")]
SUPPLIER_SEARCH_DOCUMENTS = (
    "SELECT id AS doc_id, CAST(json_merge_patch('{}', to_json(struct_pack("
    + ", ".join(f"{c} := {_text(c, k)}" for c, k in _DOC_FIELDS)
    + f"))) AS VARCHAR) AS doc FROM ({latest_shops(SHOP_DAY)})")

# Trimmed contact text without line breaks, tabs, hyphens and spaces; NULL as ''.
_CLEAN = "coalesce(regexp_replace(trim({c}), '[\\n\\r\\t\\- ]', '', 'g'), '')"
_CHANNELS = [("01", "mobile"), ("02", "phone"), ("05", "qq"), ("06", "mail")]

PERSON_CONTACTS = f"WITH s AS ({ACTIVE_SHOPS} AND {_CLEAN.format(c='contact')} <> '')\n" + "\nUNION ALL\n".join(
    f"SELECT id AS supplier_id, contact AS contact_name, '{cd}' AS channel_cd, {c} AS contact_value "
    f"FROM s WHERE trim({c}) <> ''" for cd, c in _CHANNELS)

COMPANY_CONTACTS = f"WITH s AS ({ACTIVE_SHOPS})\n" + "\nUNION ALL\n".join(
    [f"SELECT id AS supplier_id, '{cd}' AS channel_cd, {c} AS contact_value FROM s "
     f"WHERE {_CLEAN.format(c='contact')} = '' AND trim({c}) <> ''" for cd, c in _CHANNELS]
    + ["SELECT id AS supplier_id, '03' AS channel_cd, fax AS contact_value FROM s WHERE trim(fax) <> ''"])

ACTIVE_QUOTES_DAY = f"SELECT * FROM material_quotes WHERE etl_dt = {QUOTE_DAY} AND isdeleted = '0' AND isaudit = '1'"

PRODUCT_MASTER = f"""
SELECT DISTINCT id, code, name, stdname, cid, subcid, spec, unit, brand, features, fid,
  CAST(issuedate AT TIME ZONE 'UTC' AS DATE) AS issue_date, etl_dt
FROM ({ACTIVE_QUOTES_DAY})
"""

PRODUCT_ATTRIBUTES = f"""
WITH p AS (SELECT DISTINCT id, features FROM ({ACTIVE_QUOTES_DAY}) WHERE features IS NOT NULL),
e AS (SELECT id, string_split(features, ';') AS parts FROM p),
x AS (SELECT id, unnest(range(0, len(parts))) AS pos, unnest(parts) AS item FROM e)
SELECT id, CAST(pos AS INTEGER) AS pos, string_split(item, ':')[1] AS attr_name,
  string_split(item, ':')[2] AS attr_value
FROM x
"""

_NORMAL_CITY = ("CASE WHEN suffix(q.city, '市市') THEN substr(q.city, 1, length(q.city) - 1) "
                "WHEN strpos(q.city, '省') > 0 THEN substr(q.city, strpos(q.city, '省') + 1) "
                "ELSE q.city || '市' END")

MARKET_PRICE_FACT = f"""
WITH q AS (SELECT DISTINCT id, code, stdname, unit, pricem, city, issuedate, etl_dt FROM ({ACTIVE_QUOTES_DAY})),
c AS (SELECT name, min(region_code) AS code FROM ({areas_on(QUOTE_DAY)}) WHERE length(region_code) = 4
      GROUP BY name)
SELECT q.id, q.code, q.stdname, q.unit, q.pricem AS price, coalesce(c1.code, c2.code, q.city) AS area_cd,
  'CNY' AS currency_cd, '02' AS price_class, CAST(0 AS DECIMAL(6,4)) AS tax_rate,
  CAST(q.issuedate AT TIME ZONE 'UTC' AS DATE) AS issue_date, q.etl_dt
FROM q LEFT JOIN c c1 ON c1.name = q.city LEFT JOIN c c2 ON c2.name = ({_NORMAL_CITY})
"""

OFFICIAL_PRICE_FACT = f"""
WITH b AS (SELECT *, CAST(issuedate AT TIME ZONE 'UTC' AS DATE) AS d FROM gov_prices WHERE etl_dt = {GOV_DAY}),
e AS (SELECT * FROM gov_price_ext WHERE etl_dt = {GOV_DAY})
SELECT b.id, e.id AS ext_id, b.name, b.spec, b.unit, b.pricem AS price, e.tax_price, e.no_tax_price, e.vat_rate,
  b.d AS issue_date,
  CASE day(b.d) WHEN 5 THEN last_day(b.d)
                WHEN 15 THEN last_day(CAST(date_trunc('quarter', b.d) + INTERVAL 2 MONTH AS DATE))
                WHEN 25 THEN make_date(year(b.d), 12, 31) END AS valid_until,
  CASE WHEN length(b.areacode) IN (2, 6) THEN b.areacode END AS publisher_cd, b.region, b.etl_dt
FROM b JOIN e ON e.pid = b.id
"""

BRAND_DIMENSION_HISTORY = f"""
SELECT id, name, grade, isdeleted, updateon, CAST(etl_dt AS DATE) AS start_dt,
  coalesce(lead(CAST(etl_dt AS DATE)) OVER (PARTITION BY id ORDER BY etl_dt), {OPEN_END}) AS end_dt
FROM (SELECT DISTINCT * FROM brands)
"""

PRODUCT_BRAND_IDS = f"""
WITH b AS (SELECT * FROM ({BRAND_DIMENSION_HISTORY}) WHERE start_dt <= CAST({QUOTE_DAY} AS DATE)),
v AS (SELECT name, min(id) AS id FROM (
        SELECT * FROM b QUALIFY start_dt = max(start_dt) OVER (PARTITION BY id)) GROUP BY name)
SELECT p.id, p.brand, v.id AS brand_id, (SELECT any_value(grade) FROM b WHERE b.id = v.id AND b.start_dt = (
    SELECT max(start_dt) FROM b c WHERE c.id = v.id)) AS brand_grade, p.etl_dt
FROM ({PRODUCT_MASTER}) p LEFT JOIN v ON v.name = p.brand
"""

CURRENCY_AND_STATUS_CODES = f"""
SELECT code_table, code, name, CAST(etl_dt AS DATE) AS start_dt,
  coalesce(lead(CAST(etl_dt AS DATE)) OVER (PARTITION BY code_table, code ORDER BY etl_dt), {OPEN_END}) AS end_dt
FROM (SELECT DISTINCT * FROM code_names)
"""

# --- quality ledgers ---------------------------------------------------------------------

_CJK = "regexp_matches({c}, '[一-龥]')"


def _unresolved(c: str) -> str:
    return f"({c} IS NULL OR {c} = '' OR {_CJK.format(c=c)})"


_SUPPLIER_RULES = [("E0001", "(corpn IS NULL OR corpn = '')"), ("E0003", "(status_cd IS NULL OR status_cd = '')"),
                   ("E0004", _unresolved("city_cd"))]

SUPPLIER_RULE_VIOLATIONS = f"WITH m AS ({SUPPLIER_MASTER})\n" + "\nUNION ALL\n".join(
    f"SELECT 'supplier' AS table_name, 'id' AS pk_name, CAST(id AS VARCHAR) AS pk_value, '{code}' AS error_id, "
    f"{SHOP_DAY} AS etl_dt FROM m WHERE {pred}" for code, pred in _SUPPLIER_RULES)

FAILING_SUPPLIER_ROWS = f"WITH m AS ({SUPPLIER_MASTER})\nSELECT * FROM m WHERE " + " OR ".join(
    p for _, p in _SUPPLIER_RULES)

PRODUCT_RULE_VIOLATIONS = f"""
SELECT DISTINCT 'product' AS table_name, 'id' AS pk_name, CAST(id AS VARCHAR) AS pk_value, 'E0005' AS error_id,
  {QUOTE_DAY} AS etl_dt
FROM ({PRODUCT_MASTER}) WHERE code IS NULL OR code = ''
"""

PRICE_RULE_VIOLATIONS = f"""
SELECT DISTINCT 'price' AS table_name, 'id' AS pk_name, CAST(id AS VARCHAR) AS pk_value, 'E0004' AS error_id,
  {QUOTE_DAY} AS etl_dt
FROM ({MARKET_PRICE_FACT}) WHERE {_unresolved('area_cd')}
"""

_V = _CLEAN.format(c="contact_value")
_INT = f"({_V} <> '' AND regexp_full_match({_V}, '[-+]?[0-9]*'))"
_MAIL = f"regexp_full_match({_V}, '[a-zA-Z0-9_.-]+@[a-zA-Z0-9-]+(\\.[a-zA-Z0-9-]+)*\\.[a-zA-Z0-9]{{2,6}}')"
_CONTACT_RULES = [
    ("E0006", f"channel_cd = '01' AND (length({_V}) <> 11 OR NOT starts_with({_V}, '1') OR NOT {_INT})"),
    ("E0007", f"channel_cd = '02' AND (length({_V}) NOT IN (11, 12) OR starts_with({_V}, '0') OR NOT {_INT})"),
    ("E0008", f"channel_cd = '05' AND NOT {_INT}"),
    ("E0009", f"channel_cd = '06' AND NOT {_MAIL}"),
]

CONTACT_RULE_VIOLATIONS = f"WITH c AS ({PERSON_CONTACTS})\n" + "\nUNION ALL\n".join(
    f"SELECT supplier_id, channel_cd, contact_value, '{code}' AS error_id, {SHOP_DAY} AS etl_dt FROM c WHERE {pred}"
    for code, pred in _CONTACT_RULES)

VIOLATION_SUMMARY = f"""
WITH l AS (
  SELECT table_name, error_id FROM ({SUPPLIER_RULE_VIOLATIONS})
  UNION ALL SELECT table_name, error_id FROM ({PRODUCT_RULE_VIOLATIONS})
  UNION ALL SELECT table_name, error_id FROM ({PRICE_RULE_VIOLATIONS})
  UNION ALL SELECT 'contact', error_id FROM ({CONTACT_RULE_VIOLATIONS}))
SELECT table_name, error_id, count(*) AS violations, {SHOP_DAY} AS etl_dt FROM l GROUP BY table_name, error_id
"""

VIOLATION_WORKLIST = f"""
WITH l AS (
  SELECT table_name, pk_value, NULL AS channel_cd, error_id FROM ({SUPPLIER_RULE_VIOLATIONS})
  UNION ALL SELECT table_name, pk_value, NULL, error_id FROM ({PRODUCT_RULE_VIOLATIONS})
  UNION ALL SELECT table_name, pk_value, NULL, error_id FROM ({PRICE_RULE_VIOLATIONS})
  UNION ALL SELECT 'contact', CAST(supplier_id AS VARCHAR), channel_cd, error_id FROM ({CONTACT_RULE_VIOLATIONS}))
SELECT l.*, d.error_description, {SHOP_DAY} AS etl_dt FROM l LEFT JOIN error_definitions d ON d.error_id = l.error_id
"""

MARKET_OFFICIAL_GAP = f"""
WITH g AS (SELECT *, CAST(issuedate AT TIME ZONE 'UTC' AS DATE) AS d FROM gov_prices WHERE pricem > 0 AND etl_dt <= {GOV_DAY}),
o AS (SELECT region, name, unit, d AS issue_date, avg(CAST(pricem AS DOUBLE)) AS official_price FROM g WHERE d <= CAST({GOV_DAY} AS DATE)
      GROUP BY region, name, unit, d QUALIFY row_number() OVER (PARTITION BY region, name, unit ORDER BY d DESC) = 1),
a AS ({areas_on(GOV_DAY)}),
q AS (SELECT DISTINCT id, stdname, unit, pricem, city, isdeleted, isaudit FROM material_quotes x WHERE etl_dt = (
        SELECT max(etl_dt) FROM material_quotes y WHERE y.id = x.id AND y.etl_dt <= {GOV_DAY})),
c AS (SELECT name, min(region_code) AS code FROM a WHERE length(region_code) = 4 GROUP BY name),
m AS (SELECT q.*, substr(coalesce(c1.code, c2.code), 1, 2) AS province FROM q LEFT JOIN c c1 ON c1.name = q.city
      LEFT JOIN c c2 ON c2.name = ({_NORMAL_CITY}) WHERE isdeleted = '0' AND isaudit = '1' AND pricem > 0),
p AS (SELECT web_code, min(region_code) AS province FROM a WHERE web_code IS NOT NULL GROUP BY web_code)
SELECT o.region, o.name, o.unit, o.issue_date, o.official_price, count(m.id) AS quotes, avg(CAST(m.pricem AS DOUBLE)) AS market_price,
  (avg(CAST(m.pricem AS DOUBLE)) - o.official_price) / o.official_price AS gap
FROM o LEFT JOIN p ON p.web_code = o.region LEFT JOIN m ON m.stdname = o.name AND m.unit = o.unit AND m.province = p.province
GROUP BY o.region, o.name, o.unit, o.issue_date, o.official_price
"""

SUPPLIER_ACCOUNT_GROUPS = f"""
WITH RECURSIVE s AS ({ACTIVE_SHOPS}),
c AS (SELECT id, unnest(['mobile', 'phone', 'mail']) AS kind,
        unnest([translate(lower(x), chr(32) || chr(9) || chr(10) || chr(13) || '-', '') FOR x IN [mobile, phone, mail]]) AS value FROM s),
e AS (SELECT DISTINCT a.id AS one, b.id AS other FROM c a JOIN c b ON a.kind = b.kind AND a.value = b.value WHERE a.value <> ''),
r AS (SELECT id, id AS reached FROM s UNION SELECT r.id, e.other FROM r JOIN e ON e.one = r.reached),
g AS (SELECT id, min(reached) AS group_id FROM r GROUP BY id)
SELECT id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM g
"""
