"""DuckDB SQL stating the results of the change-log audits (see ``prices_sql``)."""

from __future__ import annotations

from tessera.plans.loads_sql import GOOD_LINE

CREDIT = f"SELECT * FROM raw_messages WHERE topic = 'binlog_credit' AND {GOOD_LINE}"

CDC_COLUMN_AUDIT = f"""
WITH m AS (
  SELECT msg_id, json_extract_string(line, '$.type') AS type, json_extract_string(line, '$.database') AS database,
    json_extract_string(line, '$.table') AS table_name, json_extract_string(line, '$.isDdl') AS ddl,
    json_extract_string(line, '$.sql') AS sql, json_extract(line, '$.data') AS data, json_extract(line, '$.old') AS old
  FROM ({CREDIT})),
e AS (SELECT *, unnest(range(CAST(json_array_length(data) AS BIGINT))) AS pos FROM m
      WHERE coalesce(lower(ddl), '') <> 'true' AND json_type(data) = 'ARRAY'),
x AS (SELECT *, json_extract(data, '$[' || pos || ']') AS d,
        CASE WHEN json_type(old) = 'ARRAY' THEN json_extract(old, '$[' || pos || ']') END AS o FROM e),
y AS (SELECT *, unnest(json_keys(d)) AS column_name FROM x),
z AS (SELECT *, json_extract_string(d, '$."' || column_name || '"') AS v,
        coalesce(json_type(o) = 'OBJECT' AND list_contains(json_keys(o), column_name), FALSE) AS has_old FROM y)
SELECT msg_id, CAST(pos AS INTEGER) AS pos, type, database, table_name, column_name,
  CASE WHEN type = 'DELETE' THEN v
       WHEN type = 'UPDATE' THEN (CASE WHEN has_old THEN json_extract_string(o, '$."' || column_name || '"') ELSE v END)
  END AS before_value,
  CASE WHEN type <> 'DELETE' THEN v END AS after_value,
  CASE WHEN type = 'UPDATE' THEN has_old END AS changed, CAST(NULL AS VARCHAR) AS sql
FROM z
UNION ALL
SELECT msg_id, CAST(NULL AS INTEGER), type, database, table_name, CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR),
  CAST(NULL AS VARCHAR), CAST(NULL AS BOOLEAN), sql
FROM m WHERE lower(ddl) = 'true'
"""

CDC_BATCH_SUMMARY = f"""
SELECT date_trunc('minute', log_time) AS batch_minute, count(*) AS entries, CAST(sum(strlen(line)) AS BIGINT) AS bytes,
  min(msg_id) AS first_pos, max(msg_id) AS last_pos,
  max(CASE WHEN {GOOD_LINE} AND regexp_full_match(json_extract_string(line, '$.es'), '-?[0-9]+')
           THEN epoch_us(log_time) // 1000 - CAST(json_extract_string(line, '$.es') AS BIGINT) END) AS delay_ms
FROM raw_messages WHERE topic = 'binlog_credit'
GROUP BY date_trunc('minute', log_time)
"""
