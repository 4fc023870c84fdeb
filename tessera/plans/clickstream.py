"""Clickstream marts of day D: unified events, clicks, dwell, orders and the report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import clickstream as C
from tessera.plans.common import business_day
from tessera.plans.loads import load_order_lines_day, load_page_labels
from tessera.session import materialize
from tessera.sources import messages as M

UNIFIED_COLUMNS = ["msg_id", "source", "webid", "type", "labelname", "member_id", "session_id", "ip",
                   "create_time", "stop_time", "etl_dt"]


def unified_events(spark: SparkSession, root: str, day: str | None = None,
                   blocked_ips: list[str] | None = None) -> DataFrame:
    """Day D's tracked web (source 1) and mobile (source 2) events in one shape,
    without crawler traffic, each with a member id (else the user name)."""
    day = business_day(spark, root, M.MESSAGES, day)
    return tracked_events(M.topic_lines(spark, root, M.WEB_TOPICS, day), M.topic_lines(spark, root, ["log_mobile"], day), blocked_ips)


def tracked_events(web_lines: DataFrame, mobile_lines: DataFrame, blocked_ips: list[str] | None = None) -> DataFrame:
    """The tracked events of web and mobile message lines in one shape."""
    blocked = C.BLOCKED_IPS if blocked_ips is None else blocked_ips
    web = M.events_of(M.split_good_bad(M.parse_lines(web_lines, M.text_schema(M.WEB_FIELDS)))[0], M.WEB_FIELDS)
    web = C.filter_traffic(web, blocked, C.web_page(F.col("webid"))).select(
        "msg_id", F.lit(1).alias("source"), "webid", "type", "labelname", F.col("username").alias("member_id"),
        F.col("sessionid").alias("session_id"), "ip", F.col("createtime").alias("create_time"),
        F.col("stoptime").alias("stop_time"), "etl_dt")
    fields = ["webId", "type", "labelName", "memberID", "userName", "sessionId", "ip", "createTime", "stopTime"]
    parsed = M.parse_lines(mobile_lines, M.text_schema(fields))
    good, _ = M.split_good_bad(parsed)
    mob = good.select("msg_id", *M.event_columns(fields), "etl_dt")
    member = F.when(F.col("memberid").isNotNull() & (F.col("memberid") != ""), F.col("memberid")).otherwise(
        F.col("username"))
    mob = C.filter_traffic(mob, blocked, C.mobile_page(F.col("webid"))).select(
        "msg_id", F.lit(2).alias("source"), "webid", "type", "labelname", member.alias("member_id"),
        F.col("sessionid").alias("session_id"), "ip", F.col("createtime").alias("create_time"),
        F.col("stoptime").alias("stop_time"), "etl_dt")
    return web.unionByName(mob).select(*UNIFIED_COLUMNS)


def label_clicks(spark: SparkSession, root: str, day: str | None = None,
                 events: DataFrame | None = None) -> DataFrame:
    """Web clicks of D per page and mapped label (``events``: D's unified events, if already built)."""
    day = business_day(spark, root, M.MESSAGES, day)
    ev = events if events is not None else unified_events(spark, root, day)
    return C.label_clicks(ev, load_page_labels(spark, root))


def page_dwell(spark: SparkSession, root: str, day: str | None = None,
               events: DataFrame | None = None) -> DataFrame:
    """Dwell of D's unlabelled web leave events per mapped page, under the map's label."""
    day = business_day(spark, root, M.MESSAGES, day)
    ev = events if events is not None else unified_events(spark, root, day)
    return C.page_dwell(ev, load_page_labels(spark, root))


def mobile_clicks(spark: SparkSession, root: str, day: str | None = None,
                  events: DataFrame | None = None) -> DataFrame:
    """Mobile clicks of D per data-package label."""
    day = business_day(spark, root, M.MESSAGES, day)
    ev = events if events is not None else unified_events(spark, root, day)
    return C.mobile_clicks(ev, load_page_labels(spark, root))


def package_order_sales(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Paid data-package order lines of load day D per pay date and purchase label."""
    day = business_day(spark, root, "pay_orders", day)
    return C.package_order_sales(load_order_lines_day(spark, root, day), load_page_labels(spark, root))


def package_conversion_report(spark: SparkSession, root: str, day: str | None = None,
                              events: DataFrame | None = None) -> DataFrame:
    """Every data-package label with D's web and mobile clicks, dwell, paid
    orders and revenue (0 when absent). The day's unified events feed three
    metrics; unless given, they are built once and materialized, so the
    message log is parsed once."""
    day = business_day(spark, root, M.MESSAGES, day)
    labels = load_page_labels(spark, root)
    if events is None:
        events = materialize(unified_events(spark, root, day))
    names = labels.select("labelname").distinct()
    web = C.label_clicks(events, labels).groupBy("labelname").agg(F.sum("clicks").alias("web_clicks"))
    mob = C.mobile_clicks(events, labels).withColumnRenamed("clicks", "mobile_clicks")
    dwell = C.page_dwell(events, labels).groupBy("labelname").agg(F.sum("dwell_ms").alias("dwell_ms"))
    orders = (package_order_sales(spark, root, day).where(F.col("pay_date") == F.to_date(F.lit(day)))
              .groupBy("labelname").agg(F.sum("items").alias("orders"), F.sum("revenue").alias("revenue")))
    out = names
    for part in (web, mob, dwell, orders):
        out = out.join(part, "labelname", "left")
    counts = ["web_clicks", "mobile_clicks", "dwell_ms", "orders", "revenue"]
    return out.select("labelname", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
                      F.to_date(F.lit(day)).alias("report_day"))
