"""Change data capture: row-change messages of the credit and policy databases.

All transforms here are stateless, so the same code serves a batch over the
message table and each micro-batch of a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.sources.messages import CDC_ARRAY_SCHEMA, CDC_OBJECT_SCHEMA, is_json_object, parse_json, with_parsed

CREDIT_TOPIC = "binlog_credit"
POLICY_TOPIC = "binlog_policy"
CREDIT_DATABASE = "credit_db"
CREDIT_TABLE = "t_policy_credit"
# Risk bands of the mortgage rate: [0.75, 0.8) is R1, [0.8, 1] is R2, anything else G1.
R1_FROM, R2_FROM, R2_TO = 0.75, 0.8, 1.0


def parse_credit(lines: DataFrame) -> DataFrame:
    """Credit-database messages that parse, with the envelope as ``_m``."""
    parsed = with_parsed(lines, parse_json(F.col("line"), CDC_ARRAY_SCHEMA), "_m")
    return parsed.where(is_json_object(F.col("line"), F.col("_m")))


def changes(lines: DataFrame, database: str = CREDIT_DATABASE, ops: tuple[str, ...] = ("INSERT", "UPDATE")) -> DataFrame:
    """One row per changed row image of the database's inserts and updates,
    paired with the before image at the same position (NULL when absent)."""
    msgs = parse_credit(lines).where((F.col("_m.database") == database) & F.col("_m.type").isin(list(ops)))
    rows = msgs.select("msg_id", F.col("_m.type").alias("type"), F.col("_m.old").alias("_old"),
                       F.posexplode("_m.data").alias("pos", "_d"))
    old = F.get(F.col("_old"), F.col("pos"))
    return rows.select(
        "msg_id", F.col("pos").cast("int").alias("pos"), "type",
        F.try_element_at("_d", F.lit("p_num")).alias("p_num"),
        F.try_element_at("_d", F.lit("mor_rate")).alias("mor_rate"),
        F.try_element_at("_d", F.lit("policy_status")).alias("policy_status"),
        F.try_element_at(old, F.lit("mor_rate")).alias("old_mor_rate"),
        F.try_element_at(old, F.lit("policy_status")).alias("old_policy_status"))


def risk_rank(rate: Column) -> Column:
    return (F.when((rate >= R1_FROM) & (rate < R2_FROM), F.lit("R1"))
            .when((rate >= R2_FROM) & (rate <= R2_TO), F.lit("R2"))
            .otherwise(F.lit("G1")))


def plain_number(text: Column) -> Column:
    """A decimal number as a double; NULL for any other text, such as NaN, Infinity or 0.8d."""
    return F.when(text.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"), text.try_cast("double"))


def risk_events(change_rows: DataFrame) -> DataFrame:
    """Rate, rate change (old rate 0 on insert; unchanged when an update lacks
    a numeric old rate) and risk band per changed row with a numeric rate."""
    rate = plain_number(F.col("mor_rate"))
    old = plain_number(F.col("old_mor_rate"))
    prior = F.when(F.col("type") == "INSERT", F.lit(0.0)).otherwise(F.coalesce(old, rate))
    return (change_rows.where(rate.isNotNull())
            .select("msg_id", "pos", "p_num", risk_rank(rate).alias("risk_rank"), rate.alias("mor_rate"),
                    (rate - prior).alias("ch_mor_rate")))


def column_audit(lines: DataFrame) -> DataFrame:
    """One row per message column: before and after values and whether an
    update changed it; a schema change is one row carrying its statement.
    One pass: a schema change explodes to a single empty element, so both
    kinds of rows come out of the same parse."""
    msgs = parse_credit(lines)
    ddl = F.coalesce(F.lower(F.col("_m.isDdl")) == "true", F.lit(False))
    rows = (msgs.select("msg_id", ddl.alias("_ddl"), F.col("_m.type").alias("type"),
                        F.col("_m.database").alias("database"), F.col("_m.table").alias("table_name"),
                        F.col("_m.sql").alias("_sql"), F.col("_m.old").alias("_old"),
                        F.posexplode_outer(F.when(~ddl, F.col("_m.data"))).alias("pos", "_d"))
            .select("*", F.get(F.col("_old"), F.col("pos")).alias("_o"),
                    F.explode_outer("_d").alias("column_name", "_v"))
            .where(F.col("_ddl") | F.col("column_name").isNotNull()))
    t = F.col("type")
    has_old = F.coalesce(F.map_contains_key(F.col("_o"), F.col("column_name")), F.lit(False))
    old_v = F.try_element_at(F.col("_o"), F.col("column_name"))
    before = (F.when(t == "DELETE", F.col("_v"))
              .when(t == "UPDATE", F.when(has_old, old_v).otherwise(F.col("_v"))))
    after = F.when(t != "DELETE", F.col("_v"))
    changed = F.when(t == "UPDATE", has_old)
    d = F.col("_ddl")
    return rows.select(
        "msg_id", F.when(~d, F.col("pos")).cast("int").alias("pos"), "type", "database", "table_name",
        "column_name", F.when(~d, before).alias("before_value"), F.when(~d, after).alias("after_value"),
        F.when(~d, changed).alias("changed"), F.when(d, F.col("_sql")).alias("sql"))


def statement_time(es: Column) -> Column:
    """The epoch milliseconds at which a change was made; NULL unless a whole number."""
    return F.when(es.rlike("^-?[0-9]+\\z"), es.try_cast("bigint"))


def row_states(lines: DataFrame, database: str = CREDIT_DATABASE, table: str = CREDIT_TABLE) -> DataFrame:
    """What each change leaves of a row of ``table``: its state, or that it is ``deleted``. Carries the order of the
    changes (``es``, ``msg_id``, ``pos``). An update that renames a row also deletes the row of the old name."""
    m = F.col("_m")
    msgs = parse_credit(lines).where((m["database"] == database) & (m["table"] == table) & m["type"].isin("INSERT", "UPDATE", "DELETE"))
    rows = (msgs.select("msg_id", m["type"].alias("type"), statement_time(m["es"]).alias("es"), m["old"].alias("old"),
                        F.posexplode(m["data"]).alias("pos", "row"))
            .withColumns({name: F.try_element_at("row", F.lit(name)) for name in ("p_num", "mor_rate", "policy_status")})
            .withColumn("old_num", F.try_element_at(F.get("old", F.col("pos")), F.lit("p_num")))
            .where(F.col("es").isNotNull() & F.col("p_num").isNotNull()))
    none = F.lit(None).cast("string")
    state = F.struct("p_num", "mor_rate", "policy_status", (F.col("type") == "DELETE").alias("deleted"))
    renamed = F.struct(F.col("old_num").alias("p_num"), none.alias("mor_rate"), none.alias("policy_status"), F.lit(True).alias("deleted"))
    both = F.when((F.col("type") == "UPDATE") & (F.col("old_num") != F.col("p_num")), F.array(state, renamed)).otherwise(F.array(state))
    return rows.select("es", "msg_id", "pos", F.inline(both))


def batch_summary(lines: DataFrame) -> DataFrame:
    """Per arrival minute: entries, bytes, first and last position, and the
    largest delay between the statement time and its arrival."""
    parsed = with_parsed(lines, parse_json(F.col("line"), CDC_ARRAY_SCHEMA), "_m")
    good = is_json_object(F.col("line"), F.col("_m"))
    delay = F.unix_millis(F.col("log_time")) - F.when(good, statement_time(F.col("_m.es")))
    return (parsed.groupBy(F.date_trunc("minute", F.col("log_time")).alias("batch_minute"))
            .agg(F.count(F.lit(1)).alias("entries"), F.sum(F.octet_length("line")).cast("bigint").alias("bytes"),
                 F.min("msg_id").alias("first_pos"), F.max("msg_id").alias("last_pos"),
                 F.max(delay).alias("delay_ms")))


def policy_cells(lines: DataFrame) -> DataFrame:
    """Policy inserts and updates as cells under ``reverse(p_num)_status_rate``;
    deletes and rows missing a key part are ignored. Carries ``msg_id``."""
    parsed = with_parsed(lines, parse_json(F.col("line"), CDC_OBJECT_SCHEMA), "_m")
    d = F.col("_m.data")
    p_num, status, rate = (F.try_element_at(d, F.lit(k)) for k in ("p_num", "policy_status", "mor_rate"))
    msgs = parsed.where(is_json_object(F.col("line"), F.col("_m")) & F.col("_m.type").isin("insert", "update")
                        & p_num.isNotNull() & status.isNotNull() & rate.isNotNull())
    keyed = msgs.select("msg_id", F.concat_ws("_", F.reverse(p_num), status, rate).alias("row_key"),
                        F.explode(d).alias("qualifier", "_v"))
    return keyed.select("msg_id", "row_key", "qualifier", F.coalesce(F.col("_v"), F.lit("null")).alias("value"))


def newest_cells(cells: DataFrame, order: str = "msg_id") -> DataFrame:
    """Per (row_key, qualifier) the value written last (highest ``order``)."""
    return (cells.groupBy("row_key", "qualifier")
            .agg(F.max_by("value", order).alias("value")))
