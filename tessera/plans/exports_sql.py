"""DuckDB SQL stating the results of the cell and masked exports (see ``prices_sql``)."""

from __future__ import annotations

from tessera.plans.prices_sql import QUOTE_DAY

QUOTE_COLUMNS = ["id", "code", "code2012", "cid", "subcid", "province", "city", "name", "stdname", "spec", "unit",
                 "brand", "pricem", "pricej", "priceg", "features", "fid", "isaudit", "isdeleted", "issuedate",
                 "sourcetype", "etl_dt"]


def _cell_text(c: str) -> str:
    t = f"CAST({c} AT TIME ZONE 'UTC' AS VARCHAR)" if c == "issuedate" else f"CAST({c} AS VARCHAR)"
    return f"CASE WHEN {t} IS NULL OR {t} = '' THEN 'null' ELSE {t} END AS {c}"


def quote_cells(where: str, extra: str = "") -> str:
    cols = ", ".join(QUOTE_COLUMNS)
    texts = ", ".join(_cell_text(c) for c in QUOTE_COLUMNS)
    return f"""
SELECT row_key, 'info' AS family, qualifier, value{extra and ', ' + extra} FROM (
  UNPIVOT (SELECT DISTINCT md5(CAST(id AS VARCHAR)) AS row_key{extra and ', ' + extra}, {texts}
           FROM (SELECT *, CAST(etl_dt AS DATE) AS version FROM material_quotes WHERE {where}))
  ON {cols} INTO NAME qualifier VALUE value)"""


QUOTE_CELLS_EXPORT = quote_cells(f"etl_dt = {QUOTE_DAY}")

MERGE_CELL_VERSIONS = f"""
SELECT row_key, qualifier, version, value FROM ({quote_cells("TRUE", "version")})
QUALIFY row_number() OVER (PARTITION BY row_key, qualifier ORDER BY version DESC) <= 3
"""

LOOKUP_CELLS = f"""
WITH k AS (SELECT DISTINCT md5(CAST(id AS VARCHAR)) AS row_key FROM material_quotes
           WHERE etl_dt IN ({QUOTE_DAY}, CAST(CAST({QUOTE_DAY} AS DATE) - INTERVAL 1 DAY AS DATE)::VARCHAR)),
c AS ({QUOTE_CELLS_EXPORT}),
p AS (SELECT row_key, max(CASE WHEN qualifier = 'pricem' THEN value END) AS pricem,
        max(CASE WHEN qualifier = 'unit' THEN value END) AS unit FROM c GROUP BY row_key)
SELECT k.row_key, p.pricem, p.unit FROM k LEFT JOIN p ON p.row_key = k.row_key
"""

_GOV_DAY = "(SELECT max(etl_dt) FROM gov_prices)"
_GOV_COLUMNS = ["id", "addr", "name", "spec", "unit", "pricem", "brand", "issuedate", "areacode", "code10", "region",
                "etl_dt"]

# Default mask rate 0.5: (p * 0.5 + 100) / 100, written as a multiplication so it stays exact.
MASKED_OFFICIAL_EXPORT = "SELECT " + ", ".join(
    "CAST(CASE WHEN pricem IS NULL OR pricem = 0 THEN 0 ELSE (pricem * 0.5 + 100) * 0.01 END AS DECIMAL(14,4)) "
    "AS pricem" if c == "pricem" else c for c in _GOV_COLUMNS) + (
    f" FROM gov_prices WHERE etl_dt = {_GOV_DAY} AND issuedate >= TIMESTAMPTZ '2018-09-01 00:00:00+00'")

MASKED_EXTENSION_EXPORT = f"""
SELECT e.id, e.pid, e.title, CAST((e.tax_price * 0.5 + 100) * 0.01 AS DECIMAL(14,4)) AS tax_price,
  CAST((e.no_tax_price * 0.5 + 100) * 0.01 AS DECIMAL(14,4)) AS no_tax_price, e.vat_rate, p.region, e.etl_dt
FROM gov_price_ext e LEFT JOIN gov_prices p ON p.id = e.pid
WHERE e.etl_dt = {_GOV_DAY}
"""
