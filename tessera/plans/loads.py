"""Raw loads: daily facts, rolling snapshots, event logs and staged extracts."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.text import strip_line_breaks
from tessera.plans.common import business_day
from tessera.session import use_utc
from tessera.sources import messages as M
from tessera.sources.tables import day_start, extract_increment, load, read_day

# A scraped price is typed only when its trimmed text is a plain decimal number.
PLAIN_DECIMAL = "^[0-9]+(\\.[0-9]+)?\\z"


def _text_columns(df: DataFrame) -> set[str]:
    return {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}


def without_line_breaks(df: DataFrame, except_: tuple[str, ...] = ()) -> DataFrame:
    """Every text column with line feeds and carriage returns removed."""
    text = _text_columns(df) - set(except_)
    return df.select(*[strip_line_breaks(c).alias(c) if c in text else F.col(c) for c in df.columns])


def load_page_labels(spark: SparkSession, root: str) -> DataFrame:
    """The page-to-label map, cleaned of line breaks (replaces the whole table)."""
    use_utc(spark)
    return without_line_breaks(load(spark, root, "page_labels"))


def load_quote_snapshot(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Day D's supplier-quote extract, unchanged (the rolling daily snapshot)."""
    day = business_day(spark, root, "material_quotes", day)
    return read_day(spark, root, "material_quotes", day)


def load_search_day(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """One load day of portal searches (late rows belong to their load day)."""
    day = business_day(spark, root, "search_log", day)
    return read_day(spark, root, "search_log", day)


def load_official_prices_snapshot(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Day D's official price lists (the base snapshot)."""
    day = business_day(spark, root, "gov_prices", day)
    return read_day(spark, root, "gov_prices", day)


def load_official_extension_snapshot(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Day D's tax extension of official prices (the extension snapshot)."""
    day = business_day(spark, root, "gov_prices", day)
    return read_day(spark, root, "gov_price_ext", day)


ORDER_COLUMNS = ["order_id", "member_id", "order_status", "order_source", "pay_amount", "pay_time"]
LINE_COLUMNS = ["line_id", "package_id", "package_name", "price", "quantity"]


def load_orders_day(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Order headers of load day D, one row per input row."""
    day = business_day(spark, root, "pay_orders", day)
    return read_day(spark, root, "pay_orders", day).select(*ORDER_COLUMNS, "etl_dt")


def load_order_lines_day(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Orders of load day D as one row per order line (header columns repeated)."""
    day = business_day(spark, root, "pay_orders", day)
    orders = read_day(spark, root, "pay_orders", day)
    return (orders.select(*ORDER_COLUMNS, "etl_dt", F.explode("lines").alias("_l"))
            .select(*ORDER_COLUMNS, *[F.col(f"_l.{c}").alias(c) for c in LINE_COLUMNS], "etl_dt"))


def message_day(spark: SparkSession, root: str, day: str | None) -> str:
    return business_day(spark, root, M.MESSAGES, day)


def _events_day(spark, root, topics, fields, day):
    parsed = M.parse_lines(M.topic_lines(spark, root, topics, day), M.text_schema(fields))
    return M.split_good_bad(parsed)


def web_events_day(spark: SparkSession, root: str, day: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(typed web events, quarantined lines) of load day D."""
    day = message_day(spark, root, day)
    good, bad = _events_day(spark, root, M.WEB_TOPICS, M.WEB_FIELDS, day)
    return M.events_of(good, M.WEB_FIELDS), bad


def mobile_events_day(spark: SparkSession, root: str, day: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(typed mobile and mall events, quarantined lines) of load day D."""
    day = message_day(spark, root, day)
    good, bad = _events_day(spark, root, M.MOBILE_TOPICS, M.MOBILE_FIELDS, day)
    return M.events_of(good, M.MOBILE_FIELDS), bad


def load_web_events_day(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Web tracking events of day D that parse, one row per message."""
    return web_events_day(spark, root, day)[0]


def load_mobile_events_day(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Mobile and mall tracking events of day D that parse, one row per message."""
    return mobile_events_day(spark, root, day)[0]


def steel_day(spark: SparkSession, root: str, day: str | None) -> str:
    """``day`` or the UTC day of the newest scraped quote time."""
    use_utc(spark)
    if day:
        return str(day)
    newest = load(spark, root, "steel_feed", ["quote_time"]).agg(F.max("quote_time")).first()[0]
    return _dt.datetime.fromtimestamp(newest, _dt.timezone.utc).date().isoformat()


def clean_steel_feed_day(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Scraped steel quotes whose quote time falls on D (whatever their load
    day) and whose trimmed price starts with a digit; the price typed as
    decimal(14,4), NULL unless it is a plain decimal number."""
    day = steel_day(spark, root, day)
    start = int(day_start(day).timestamp())
    feed = load(spark, root, "steel_feed").where(
        (F.col("quote_time") >= F.lit(start)) & (F.col("quote_time") < F.lit(start + 86_400)))
    price = F.trim(F.col("price"))
    return (feed.where(price.rlike("^[0-9]"))
            .select("name", "texture", "specification", "city", "quantity",
                    F.when(price.rlike(PLAIN_DECIMAL), price.try_cast("decimal(14,4)")).alias("price"),
                    "warehouse", "plant", "supplier", "phone",
                    F.timestamp_seconds("quote_time").alias("quote_time"), F.lit(day).alias("etl_dt")))


def incremental_shop_extract(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Supplier accounts changed on D: update time on D, or creation time on D
    when never updated. Text cleaned of line breaks; the load day is ignored."""
    day = business_day(spark, root, "shop_changes", day)
    shops = extract_increment(load(spark, root, "shop_changes"), day, "updateon", "createon")
    return without_line_breaks(shops, except_=("etl_dt",))
