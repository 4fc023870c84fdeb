"""Clickstream: traffic filters and label-level click, dwell and order counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.dates import utc_date

# Tracked web pages: PC pages and the purchase-flow pages of data packages.
WEB_PAGE_SUFFIXES = ["-pc", "-buy-100", "-buy-down", "-buy-submit", "-buy-shoppingcart1", "-buy-up", "-buy-search"]
# Tracked mobile pages: pages ending in '-m' and pages starting with 'mobile-'.
MOBILE_PAGE_SUFFIX = "-m"
MOBILE_PAGE_PREFIX = "mobile-"
# Crawler addresses excluded from all traffic counts.
BLOCKED_IPS = ["203.0.113.7", "203.0.113.8", "203.0.113.99"]
# Mobile purchase pages are this prefix followed by the package id.
MOBILE_BUY_PREFIX = "mobile-buy-datapack-"
BUY_CLICK_LABEL = "goToBuy"
ORDER_PAID = 1
PACKAGE_NAME_MARK = "数据包"  # "data package"


def filter_traffic(events: DataFrame, blocked_ips: list[str], page: Column) -> DataFrame:
    """Drops events without an IP or from a blocked IP; keeps tracked pages."""
    ip = F.col("ip")
    return events.where(ip.isNotNull() & ~ip.isin(blocked_ips) & page)


def web_page(webid: Column) -> Column:
    cond = F.lit(False)
    for s in WEB_PAGE_SUFFIXES:
        cond = cond | webid.endswith(s)
    return cond


def mobile_page(webid: Column) -> Column:
    return webid.endswith(MOBILE_PAGE_SUFFIX) | webid.startswith(MOBILE_PAGE_PREFIX)


def stop_millis(stop_time: Column) -> Column:
    """Dwell in whole milliseconds: digits only, else 0."""
    return F.when(stop_time.rlike("^[0-9]+\\z"), stop_time.try_cast("bigint")).otherwise(F.lit(0)).cast("bigint")


def label_clicks(events: DataFrame, labels: DataFrame) -> DataFrame:
    """Web clicks per page and label, for labels in the map (each event once)."""
    names = labels.select("labelname").distinct()
    clicks = events.where((F.col("source") == 1) & (F.col("type") == "2"))
    return (clicks.join(names, "labelname", "left_semi")
            .groupBy("webid", "labelname").agg(F.count(F.lit(1)).alias("clicks")))


def page_dwell(events: DataFrame, labels: DataFrame) -> DataFrame:
    """Dwell of unlabelled web leave events per mapped page, under the map's label."""
    lab = F.col("labelname")
    leaves = (events.where((F.col("source") == 1) & (F.col("type") == "3") & (lab.isNull() | (lab == "")))
              .select("webid", stop_millis(F.col("stop_time")).alias("_ms")))
    pages = labels.select("webid", "labelname")
    return (leaves.join(pages, "webid")
            .groupBy("webid", "labelname").agg(F.sum("_ms").cast("bigint").alias("dwell_ms"),
                                               F.count(F.lit(1)).alias("events")))


def mobile_clicks(events: DataFrame, labels: DataFrame) -> DataFrame:
    """Mobile label clicks on package pages plus buy clicks matched by package id."""
    clicks = events.where((F.col("source") == 2) & (F.col("type") == "2"))
    names = labels.select("labelname").distinct()
    part_a = (clicks.where(F.col("webid").endswith(MOBILE_PAGE_SUFFIX)).join(names, "labelname", "left_semi")
              .select("labelname"))
    by_package = labels.where(F.col("package_id").isNotNull()).select("package_id", "labelname").distinct()
    part_b = (clicks.where((F.col("labelname") == BUY_CLICK_LABEL) & F.col("webid").startswith(MOBILE_PAGE_PREFIX))
              .select(F.substring("webid", F.lit(len(MOBILE_BUY_PREFIX) + 1), F.length("webid")).alias("package_id"))
              .join(by_package, "package_id").select("labelname"))
    return part_a.unionByName(part_b).groupBy("labelname").agg(F.count(F.lit(1)).alias("clicks"))


def package_order_sales(lines: DataFrame, labels: DataFrame) -> DataFrame:
    """Paid data-package order lines per pay date and purchase label; each line
    counts once per distinct label it matches (package and channel)."""
    paid = lines.where((F.col("order_status") == ORDER_PAID) & F.col("package_name").contains(PACKAGE_NAME_MARK))
    pay_labels = (labels.where(F.col("pay_flag") == "1")
                  .select("package_id", F.col("source_type_cd").alias("order_source"), "labelname").distinct())
    return (paid.join(pay_labels, [paid["package_id"] == pay_labels["package_id"],
                                   paid["order_source"].cast("int") == pay_labels["order_source"]])
            .groupBy(utc_date(paid["pay_time"]).alias("pay_date"), pay_labels["labelname"])
            .agg(F.count(F.lit(1)).alias("items"), F.sum(paid["price"]).cast("bigint").alias("revenue")))
