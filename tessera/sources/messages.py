"""The message log: one JSON text per row, tagged with its topic.

Lines are parsed with ``from_json`` against a fixed field list (no schema
inference pass); a line that is not one JSON object lands in quarantine
instead of being dropped. Field values are kept as the JSON text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.sources.tables import load

MESSAGES = "raw_messages"
CORRUPT = "_corrupt_record"

# Topics of the web tracking channels (main site, manufacturers, official
# prices, members, payment, inquiries).
WEB_TOPICS = ["log_main", "log_mainfac", "log_maingovinfo", "log_member", "log_pay", "log_xunjia"]
# Topics of the mobile site and the mall.
MOBILE_TOPICS = ["log_mobile", "log_small"]

# Fields of a web tracking event, in message order, plus the dwell time of leave events.
WEB_FIELDS = [
    "webId", "type", "labelName", "referer", "screenHeight", "screenWidth", "screenColorDepth",
    "screenAvailHeight", "screenAvailWidth", "title", "domain", "url", "browserLang", "browseAgent",
    "browser", "cookieEnabled", "system", "systemVersion", "userName", "sessionId", "ip", "createTime",
    "stopTime",
]
# Fields of a mobile or mall tracking event; goodsId, shopId and price only occur in the mall.
MOBILE_FIELDS = [
    "webId", "type", "keyword", "province", "city", "major", "companyType", "corpName", "trueName",
    "labelName", "memberID", "mobile", "referer", "title", "domain", "url", "browseAgent", "browser",
    "system", "systemVersion", "userName", "sessionId", "ip", "createTime", "stopTime", "goodsId",
    "shopId", "price",
]
# Every field any tracking event carries (web and mobile lists together).
EVENT_FIELDS = list(dict.fromkeys(WEB_FIELDS[:-1] + MOBILE_FIELDS))


def text_schema(fields: list[str]) -> T.StructType:
    """All ``fields`` as text, plus the corrupt-record column."""
    return T.StructType([T.StructField(f, T.StringType()) for f in fields] + [T.StructField(CORRUPT, T.StringType())])


def parse_json(line: Column, schema: T.StructType) -> Column:
    return F.from_json(line, schema, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "allowSingleQuotes": "false"})


def holds_one_object(line: Column) -> Column:
    """The line is one JSON object: as the content of an array it is a single element."""
    elements = F.json_array_length(F.concat(F.lit("["), line, F.lit("]")))
    return line.rlike(r'^\s*\{\s*["}]') & F.coalesce(elements == 1, F.lit(False))


def is_json_object(line: Column, parsed: Column) -> Column:
    """The line parsed as exactly one JSON object."""
    return parsed.isNotNull() & parsed[CORRUPT].isNull() & holds_one_object(line)


def topic_lines(spark: SparkSession, root: str, topics: list[str], day: str | None = None) -> DataFrame:
    """Message rows of ``topics`` (and of load day ``day`` when given)."""
    df = load(spark, root, MESSAGES).where(F.col("topic").isin(topics))
    if day is not None:
        df = df.where(F.col("etl_dt") == F.lit(day))
    return df


def with_parsed(lines: DataFrame, parsed: Column, name: str) -> DataFrame:
    """Adds ``parsed`` (a parse of the line) as column ``name``, evaluated once
    per row. Predicates on a plain projected parse would be pushed below the
    projection with the parser inlined, running it again for every
    predicate; a value produced by a generator (the explode of a one-element
    array) keeps those predicates above the single parse."""
    return lines.select("*", F.explode(F.array(parsed)).alias(name))


def parse_lines(lines: DataFrame, schema: T.StructType, line: str = "line") -> DataFrame:
    """Adds ``_msg`` (the parsed struct) and ``_good`` (one JSON object)."""
    parsed = with_parsed(lines, parse_json(F.col(line), schema), "_msg")
    return parsed.withColumn("_good", is_json_object(F.col(line), F.col("_msg")))


def split_good_bad(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good rows, quarantine rows with msg_id, topic and the raw line)."""
    good = parsed.where(F.col("_good"))
    bad = parsed.where(~F.col("_good")).select("msg_id", "topic", "line", "etl_dt")
    return good, bad


def channel_of(topic: Column) -> Column:
    return F.regexp_replace(topic, "^log_", "")


def event_columns(fields: list[str]) -> list[Column]:
    """The parsed fields as lower-case columns."""
    return [F.col(f"_msg.{f}").alias(f.lower()) for f in fields]


def events_of(parsed_good: DataFrame, fields: list[str]) -> DataFrame:
    return parsed_good.select("msg_id", channel_of(F.col("topic")).alias("channel"), *event_columns(fields),
                              "etl_dt")


# Row-change envelope of the credit database log: one message per statement,
# ``data`` and ``old`` hold the row images (``old`` only the changed columns).
CDC_ARRAY_SCHEMA = T.StructType([
    T.StructField("database", T.StringType()),
    T.StructField("table", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("isDdl", T.StringType()),
    T.StructField("sql", T.StringType()),
    T.StructField("es", T.StringType()),
    T.StructField("ts", T.StringType()),
    T.StructField("data", T.ArrayType(T.MapType(T.StringType(), T.StringType()))),
    T.StructField("old", T.ArrayType(T.MapType(T.StringType(), T.StringType()))),
    T.StructField(CORRUPT, T.StringType()),
])
# Row-change envelope of the policy log: one row image per message.
CDC_OBJECT_SCHEMA = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("data", T.MapType(T.StringType(), T.StringType())),
    T.StructField(CORRUPT, T.StringType()),
])
# App usage record: user, period and per-package active time.
APP_USAGE_SCHEMA = T.StructType([
    T.StructField("userId", T.StringType()),
    T.StructField("day", T.StringType()),
    T.StructField("begintime", T.StringType()),
    T.StructField("endtime", T.StringType()),
    T.StructField("data", T.ArrayType(T.StructType([
        T.StructField("activetime", T.StringType()), T.StructField("package", T.StringType())]))),
    T.StructField(CORRUPT, T.StringType()),
])
