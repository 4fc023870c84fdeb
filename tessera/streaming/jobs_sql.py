"""DuckDB SQL stating the final tables of the streaming jobs over the change,
search and message logs (see ``tessera.plans.prices_sql``)."""

from __future__ import annotations

from tessera.plans.cdc_sql import CREDIT
from tessera.plans.loads_sql import GOOD_LINE, events_sql
from tessera.sources.messages import MOBILE_FIELDS, MOBILE_TOPICS, WEB_TOPICS

CDC_CHANGES = f"""
WITH m AS (
  SELECT msg_id, json_extract_string(line, '$.type') AS type, json_extract(line, '$.data') AS data,
    json_extract(line, '$.old') AS old
  FROM ({CREDIT})
  WHERE json_extract_string(line, '$.database') = 'credit_db'
    AND json_extract_string(line, '$.type') IN ('INSERT', 'UPDATE')),
e AS (SELECT msg_id, type, old, data, unnest(range(CAST(json_array_length(data) AS BIGINT))) AS pos FROM m
      WHERE json_type(data) = 'ARRAY'),
x AS (SELECT msg_id, type, pos, json_extract(data, '$[' || pos || ']') AS d,
        CASE WHEN json_type(old) = 'ARRAY' THEN json_extract(old, '$[' || pos || ']') END AS o FROM e)
SELECT msg_id, CAST(pos AS INTEGER) AS pos, type, json_extract_string(d, '$.p_num') AS p_num,
  json_extract_string(d, '$.mor_rate') AS mor_rate, json_extract_string(d, '$.policy_status') AS policy_status,
  json_extract_string(o, '$.mor_rate') AS old_mor_rate, json_extract_string(o, '$.policy_status') AS old_policy_status
FROM x
"""

CDC_RISK_EVENTS = f"""
WITH c AS ({CDC_CHANGES}),
r AS (SELECT *, TRY_CAST(mor_rate AS DOUBLE) AS rate, TRY_CAST(old_mor_rate AS DOUBLE) AS old FROM c)
SELECT msg_id, pos, p_num,
  CASE WHEN rate >= 0.75 AND rate < 0.8 THEN 'R1' WHEN rate >= 0.8 AND rate <= 1.0 THEN 'R2' ELSE 'G1' END
    AS risk_rank,
  rate AS mor_rate, rate - CASE WHEN type = 'INSERT' THEN 0.0 ELSE coalesce(old, rate) END AS ch_mor_rate
FROM r WHERE rate IS NOT NULL
"""

CDC_POLICY_UPSERT = f"""
WITH m AS (
  SELECT msg_id, json_extract(line, '$.data') AS data FROM raw_messages
  WHERE topic = 'binlog_policy' AND {GOOD_LINE} AND json_extract_string(line, '$.type') IN ('insert', 'update')),
k AS (
  SELECT msg_id, data, reverse(json_extract_string(data, '$.p_num')) || '_' || json_extract_string(data, '$.policy_status')
    || '_' || json_extract_string(data, '$.mor_rate') AS row_key
  FROM m WHERE json_extract_string(data, '$.p_num') IS NOT NULL
    AND json_extract_string(data, '$.policy_status') IS NOT NULL AND json_extract_string(data, '$.mor_rate') IS NOT NULL),
c AS (SELECT msg_id, row_key, unnest(json_keys(data)) AS qualifier, data FROM k)
SELECT row_key, qualifier, coalesce(json_extract_string(data, '$."' || qualifier || '"'), 'null') AS value
FROM c QUALIFY row_number() OVER (PARTITION BY row_key, qualifier ORDER BY msg_id DESC) = 1
"""


def _tokens(c: str) -> str:
    """Tokens split on single spaces, trailing empty tokens dropped."""
    t = f"regexp_replace({c}, ' +$', '')"
    return f"CASE WHEN {t} = '' THEN CAST([] AS VARCHAR[]) ELSE string_split({t}, ' ') END"


KEYWORD_STREAM_COUNT = f"SELECT token, count(*) AS cnt FROM (SELECT unnest({_tokens('keyword')}) AS token FROM search_log) GROUP BY token"

WINDOWED_KEYWORD_COUNTS = f"""
WITH t AS (SELECT action_time, unnest({_tokens('keyword')}) AS token FROM search_log),
w AS (SELECT token, CAST(floor(epoch_us(action_time) / 300000000) AS BIGINT) * 300000000 AS s FROM t),
ws AS (SELECT token, s AS start FROM w UNION ALL SELECT token, s - 300000000 FROM w)
SELECT make_timestamptz(start) AS window_start, make_timestamptz(start + 600000000) AS window_end, token,
  count(*) AS cnt
FROM ws GROUP BY start, token
"""

_MOBILE_GOOD = f"SELECT * FROM raw_messages WHERE topic = 'log_mobile' AND {GOOD_LINE}"

EVENT_CELLS_STREAM = f"""
WITH e AS (
  SELECT msg_id, line,
    coalesce(CAST(epoch_ms(try_strptime(json_extract_string(line, '$.createTime'), '%Y-%m-%d %H:%M:%S')) AS VARCHAR), '')
      || '_' || coalesce(json_extract_string(line, '$.webId'), '') || '_' || coalesce(json_extract_string(line, '$.type'), '')
      || '_' || CAST(msg_id AS VARCHAR) AS row_key
  FROM ({_MOBILE_GOOD})),
k AS (SELECT row_key, line, unnest(json_keys(line)) AS qualifier FROM e)
SELECT row_key, qualifier, json_extract_string(line, '$."' || qualifier || '"') AS value FROM k
WHERE json_extract_string(line, '$."' || qualifier || '"') IS NOT NULL
"""

RUNNING_PAGE_VIEWS = f"""
SELECT json_extract_string(line, '$.webId') AS webid, count(*) AS views FROM ({_MOBILE_GOOD})
WHERE json_extract_string(line, '$.webId') IS NOT NULL GROUP BY 1
"""

APP_USAGE_CELLS = f"""
WITH m AS (
  SELECT msg_id, json_extract_string(line, '$.userId') AS user_id,
    coalesce(json_extract_string(line, '$.userId'), '') || '_' || coalesce(json_extract_string(line, '$.endtime'), '')
      AS row_key,
    json_extract(line, '$.data') AS data
  FROM raw_messages WHERE topic = 'app_usage' AND {GOOD_LINE}),
apps AS (SELECT msg_id, row_key, data, unnest(range(CAST(json_array_length(data) AS BIGINT))) AS pos FROM m
         WHERE json_type(data) = 'ARRAY'),
cells AS (
  SELECT row_key, 'userId' AS qualifier, user_id AS value, msg_id, -1 AS pos FROM m
  UNION ALL
  SELECT row_key, json_extract_string(data, '$[' || pos || '].package'), json_extract_string(data, '$[' || pos || '].activetime'),
    msg_id, pos FROM apps)
SELECT row_key, qualifier, value FROM cells WHERE qualifier IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY row_key, qualifier ORDER BY msg_id DESC, pos DESC) = 1
"""

_SESSION_TOPICS = "(" + ", ".join(f"'{t}'" for t in WEB_TOPICS + MOBILE_TOPICS) + ")"

EVENT_SESSIONS = f"""
WITH e AS (
  SELECT json_extract_string(line, '$.sessionId') AS session_id,
    try_strptime(json_extract_string(line, '$.createTime'), '%Y-%m-%d %H:%M:%S') AS t
  FROM raw_messages WHERE topic IN {_SESSION_TOPICS} AND {GOOD_LINE}),
f AS (SELECT * FROM e WHERE session_id IS NOT NULL AND session_id <> '' AND t IS NOT NULL),
g AS (SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY session_id ORDER BY t) <= INTERVAL 10 SECOND THEN 0 ELSE 1 END
        AS new_session FROM f),
n AS (SELECT *, sum(new_session) OVER (PARTITION BY session_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS sn FROM g)
SELECT session_id, min(t) AT TIME ZONE 'UTC' AS session_start, max(t) AT TIME ZONE 'UTC' AS session_end,
  CAST(epoch_ms(max(t)) - epoch_ms(min(t)) AS BIGINT) AS duration_ms, count(*) AS num_events
FROM n GROUP BY session_id, sn
"""

MOBILE_EVENTS_STREAM_INGEST = events_sql(MOBILE_TOPICS, MOBILE_FIELDS, "etl_dt").replace(
    "etl_dt = etl_dt AND ", "")

CREDIT_TABLE_REPLICA = f"""
WITH m AS (
  SELECT msg_id, json_extract_string(line, '$.type') AS type, TRY_CAST(json_extract_string(line, '$.es') AS BIGINT) AS es,
    json_extract(line, '$.data') AS data, json_extract(line, '$.old') AS old
  FROM ({CREDIT})
  WHERE json_extract_string(line, '$.database') = 'credit_db' AND json_extract_string(line, '$.table') = 't_policy_credit'
    AND json_extract_string(line, '$.type') IN ('INSERT', 'UPDATE', 'DELETE')
    AND regexp_full_match(json_extract_string(line, '$.es'), '-?[0-9]+')),
e AS (SELECT *, unnest(range(CAST(json_array_length(data) AS BIGINT))) AS pos FROM m WHERE json_type(data) = 'ARRAY'),
x AS (SELECT *, json_extract(data, '$[' || pos || ']') AS d,
        CASE WHEN json_type(old) = 'ARRAY' THEN json_extract_string(old, '$[' || pos || '].p_num') END AS old_num FROM e),
s AS (SELECT msg_id, es, pos, json_extract_string(d, '$.p_num') AS p_num, json_extract_string(d, '$.mor_rate') AS mor_rate,
        json_extract_string(d, '$.policy_status') AS policy_status, type, old_num FROM x WHERE p_num IS NOT NULL),
c AS (SELECT msg_id, es, pos, p_num, mor_rate, policy_status, type = 'DELETE' AS deleted FROM s
      UNION ALL SELECT msg_id, es, pos, old_num, NULL, NULL, TRUE FROM s WHERE type = 'UPDATE' AND old_num <> p_num)
SELECT p_num, mor_rate, policy_status, es FROM (
  SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY p_num ORDER BY es DESC, msg_id DESC, pos DESC) = 1) WHERE NOT deleted
"""
