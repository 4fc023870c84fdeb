"""Search marts: detail rows, trailing counts, demand by category, top searches."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.dates import utc_date
from tessera.functions.text import is_blank, split_tokens
from tessera.functions.urls import url_fields
from tessera.operators.history import latest_per_key
from tessera.operators.prices import active_quotes
from tessera.operators.ranking import top_k_dense
from tessera.operators.sliding import busiest_windows
from tessera.plans.common import business_day
from tessera.session import materialize, use_utc
from tessera.sources.tables import as_date, day_start, load, read_day, read_until, shift_day

SEARCHES = "search_log"
SINCE = "2018-01-01"  # official-price search ranking starts here
TOP_RANKS = 100


def _leaf_of_name(spark, root):
    """Per leaf name: the leaf with the smallest code (its code and parent code)."""
    leaves = load(spark, root, "categories", ["id", "code", "name", "pid", "is_leaf"]).where(F.col("is_leaf") == "1")
    return (leaves.groupBy(F.col("name").alias("stdname"))
            .agg(F.min_by(F.struct("code", "pid"), F.struct("code", "id")).alias("_leaf"))
            .select("stdname", F.col("_leaf.code").alias("code"), F.col("_leaf.pid").alias("subcid")))


def _province_names(spark, root):
    """Area versions carrying a province sub-domain code, with their validity."""
    return (load(spark, root, "areas", ["web_code", "name", "region_code", "start_dt", "end_dt"])
            .where(F.col("web_code").isNotNull()))


def search_details(searches: DataFrame, spark: SparkSession, root: str) -> DataFrame:
    """Searches that matched a standard name, with region, province (areas valid
    on each row's load day), price type, month and the category codes."""
    s = searches.where(F.col("stdname").isNotNull() & (F.col("stdname") != ""))
    u = url_fields("url")
    s = s.select("id", "member_id", "keyword", "action_time", "stdname", "etl_dt",
                 u["region_code"].alias("region_code"), u["price_type"].alias("price_type"), u["month"].alias("month"))
    provs = _province_names(spark, root).withColumnRenamed("region_code", "_area_code")
    # As-of lookup on a small table: the distinct (sub-domain, load day) pairs
    # resolved against the area versions valid on that day.
    pairs = s.select("region_code", "etl_dt").distinct()
    day = F.to_date("etl_dt")
    names = (pairs.join(provs, pairs["region_code"] == provs["web_code"])
             .where((F.col("start_dt") <= day) & (F.col("end_dt") > day))
             .groupBy("region_code", "etl_dt")
             .agg(F.min(F.struct("_area_code", "name"))["name"].alias("province_name")))
    leaf = _leaf_of_name(spark, root)
    return (s.join(names, ["region_code", "etl_dt"], "left").join(leaf, "stdname", "left")
            .select("id", "member_id", "keyword", "action_time", "stdname", "region_code",
                    F.coalesce("province_name", F.lit("")).alias("province_name"), "price_type", "month",
                    "code", "subcid", F.substring("subcid", 1, 2).alias("cid"), "etl_dt"))


def search_detail(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Day D's searches that matched a standard name, with URL fields and codes."""
    day = business_day(spark, root, SEARCHES, day)
    return search_details(read_day(spark, root, SEARCHES, day), spark, root)


def _add_months(day: str, months: int) -> str:
    d = as_date(day)
    m = d.month - 1 + months
    y, m = d.year + m // 12, m % 12 + 1
    last = (_dt.date(y + (m // 12), m % 12 + 1, 1) - _dt.timedelta(days=1)).day
    return _dt.date(y, m, min(d.day, last)).isoformat()


def _trailing(df: DataFrame, keys: list[str], day: str) -> DataFrame:
    t = F.col("_t")
    week, month, year = shift_day(day, -7), _add_months(day, -1), _add_months(day, -12)
    d = F.lit(as_date(day))
    return (df.groupBy(*keys).agg(
        F.count_if(t == d).alias("cnt_day"),
        F.count_if(t > F.lit(as_date(week))).alias("cnt_week"),
        F.count_if(t > F.lit(as_date(month))).alias("cnt_month"),
        F.count(F.lit(1)).alias("cnt_year")))


def _past_months(spark, root, day, columns, months=12):
    """Searches whose action day lies in ``(D - months, D]``; the bare
    timestamp range reaches the Parquet scan."""
    lo = day_start(_add_months(day, -months)) + _dt.timedelta(days=1)
    hi = day_start(day) + _dt.timedelta(days=1)
    ts = F.col("action_time")
    return (load(spark, root, SEARCHES, [*columns, "action_time"])
            .where((ts >= F.lit(lo)) & (ts < F.lit(hi)))
            .withColumn("_t", utc_date("action_time")))


DEMAND_KEY = ["keyword", "stdname", "province"]


def search_day_counts(spark: SparkSession, root: str, day: str | None = None, all_days: bool = False) -> DataFrame:
    """Mergeable partials of the trailing counts: searches loaded on D per
    keyword, standard name, province and UTC action day. Kept partitioned by
    load day, they replace a year-long scan of raw searches. ``all_days``
    builds the partials of every load day up to D in one pass (a backfill)."""
    day = business_day(spark, root, SEARCHES, day)
    cols = [*DEMAND_KEY, "action_time", "etl_dt"]
    rows = read_until(spark, root, SEARCHES, day, columns=cols) if all_days else read_day(
        spark, root, SEARCHES, day, columns=cols)
    return (rows.groupBy(*DEMAND_KEY, utc_date("action_time").alias("action_day"), "etl_dt")
            .agg(F.count(F.lit(1)).alias("cnt")))


def trailing_from_partials(partials: DataFrame, keys: list[str], day: str) -> DataFrame:
    """Trailing counts on D summed from daily partials (any load days)."""
    d = F.lit(as_date(day))
    t, c = F.col("action_day"), F.col("cnt")
    year = partials.where((t > F.lit(as_date(_add_months(day, -12)))) & (t <= d))
    return year.groupBy(*keys).agg(
        F.sum(F.when(t == d, c).otherwise(0)).cast("bigint").alias("cnt_day"),
        F.sum(F.when(t > F.lit(as_date(shift_day(day, -7))), c).otherwise(0)).cast("bigint").alias("cnt_week"),
        F.sum(F.when(t > F.lit(as_date(_add_months(day, -1))), c).otherwise(0)).cast("bigint").alias("cnt_month"),
        F.sum(c).cast("bigint").alias("cnt_year"))


def search_trailing_counts(spark: SparkSession, root: str, day: str | None = None,
                           partials: DataFrame | None = None) -> DataFrame:
    """Searches per keyword on D and over the trailing week, month and year
    (from the daily ``partials`` when given)."""
    day = business_day(spark, root, SEARCHES, day)
    if partials is not None:
        return trailing_from_partials(partials, ["keyword"], day)
    return _trailing(_past_months(spark, root, day, ["keyword"]), ["keyword"], day)


def keyword_peak_day(spark: SparkSession, root: str, hours: int = 24) -> DataFrame:
    """The busiest ``hours`` of every search keyword, over windows that start
    at every minute."""
    use_utc(spark)
    minute = F.floor(F.unix_micros("action_time") / F.lit(60_000_000)).cast("bigint")
    counts = load(spark, root, SEARCHES, ["keyword", "action_time"]).groupBy("keyword", minute.alias("minute")).agg(F.count(F.lit(1)).alias("cnt"))
    busiest = busiest_windows(counts, "keyword", "minute", hours * 60)
    return busiest.select("keyword", F.timestamp_seconds(F.col("first") * 60).alias("peak_start"), F.col("most").alias("peak_searches"),
                          F.col("total").alias("searches"))


def search_demand(spark: SparkSession, root: str, day: str | None = None,
                  partials: DataFrame | None = None) -> DataFrame:
    """Trailing counts per keyword, standard name and province, with the three
    category levels of the standard name."""
    day = business_day(spark, root, SEARCHES, day)
    if partials is not None:
        counts = trailing_from_partials(partials, DEMAND_KEY, day)
    else:
        counts = _trailing(_past_months(spark, root, day, DEMAND_KEY), DEMAND_KEY, day)
    cats = load(spark, root, "categories", ["id", "code", "name", "pid"])
    leaf = (load(spark, root, "categories", ["id", "code", "name", "pid", "is_leaf"]).where(F.col("is_leaf") == "1")
            .groupBy(F.col("name").alias("stdname"))
            .agg(F.min_by(F.struct("code", "name", "pid"), F.struct("code", "id")).alias("_l"))
            .select("stdname", F.col("_l.code").alias("cat3_code"), F.col("_l.name").alias("cat3_name"),
                    F.col("_l.pid").alias("_p3")))
    by_code = cats.groupBy("code").agg(F.min_by(F.struct("name", "pid"), "id").alias("_c"))
    lvl2 = by_code.select(F.col("code").alias("_p3"), F.col("code").alias("cat2_code"),
                          F.col("_c.name").alias("cat2_name"), F.col("_c.pid").alias("_p2"))
    lvl1 = by_code.select(F.col("code").alias("_p2"), F.col("code").alias("cat1_code"),
                          F.col("_c.name").alias("cat1_name"))
    return (counts.join(leaf, "stdname", "left").join(lvl2, "_p3", "left").join(lvl1, "_p2", "left")
            .select("keyword", "stdname", "province", "cnt_day", "cnt_week", "cnt_month", "cnt_year",
                    "cat1_code", "cat1_name", "cat2_code", "cat2_name", "cat3_code", "cat3_name"))


def search_details_until(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """The search detail rows of every load day up to D (a backfill of the daily mart)."""
    day = business_day(spark, root, SEARCHES, day)
    return search_details(read_until(spark, root, SEARCHES, day), spark, root)


def top_official_searches(spark: SparkSession, root: str, day: str | None = None,
                          k: int = TOP_RANKS, details: DataFrame | None = None) -> DataFrame:
    """Official-price searches since 2018 with their (name, province) count and
    the dense rank of that count within the province; ranks up to ``k`` kept.
    ``details``: the search detail mart of every load day, if already kept."""
    day = business_day(spark, root, SEARCHES, day)
    ts = F.col("action_time")
    if details is None:
        details = search_details(read_until(spark, root, SEARCHES, day).where(ts >= F.lit(day_start(SINCE))),
                                 spark, root)
    else:
        details = details.where((F.col("etl_dt") <= F.lit(day)) & (ts >= F.lit(day_start(SINCE))))
    # The detail rows are counted per group and then joined to their group's
    # rank: build them once instead of reading them twice.
    detail = materialize(details.where(F.col("price_type") == "gov").select("id", "stdname", "province_name"))
    groups = detail.groupBy("stdname", "province_name").agg(F.count(F.lit(1)).alias("cnt"))
    ranked = top_k_dense(groups, ["province_name"], "cnt", k, "rnk")
    return (detail.select("id", "stdname", "province_name").join(ranked, ["stdname", "province_name"])
            .select("id", "stdname", "province_name", "cnt", F.col("rnk").cast("int").alias("rnk")))


def keyword_tokens(searches: DataFrame) -> DataFrame:
    """One row per space-separated token of each search keyword."""
    return searches.select(F.explode(split_tokens("keyword")).alias("token"))


def last_event_before(rows: DataFrame, events: DataFrame, row_id: str, by: str, at: str) -> DataFrame:
    """Rows (``row_id``, ``event``): the latest event with the same ``by`` value at or before each row's ``at``.

    ``events`` has the columns ``by``, ``at`` and ``event``, a struct that starts with the time and then decides ties.
    Both sides are cut into hours. Inside an hour a running maximum finds the event; where there is none, the latest
    event of the earlier hours counts, which one row for each hour carries on. So no task sorts all events of a very
    active member."""
    hour = F.floor(F.unix_seconds(at) / 3600)
    both = events.select(by, at, "event", F.lit(None).cast(rows.schema[row_id].dataType).alias(row_id)).unionByName(
        rows.select(by, at, F.lit(None).cast(events.schema["event"].dataType).alias("event"), row_id)).withColumn("hour", hour)
    hours = both.groupBy(by, "hour").agg(F.max("event").alias("newest"))
    earlier = hours.withColumn("earlier", F.max("newest").over(
        Window.partitionBy(by).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1))).drop("newest")
    within = both.withColumn("event", F.max("event").over(Window.partitionBy(by, "hour").orderBy(at)))
    return within.where(F.col(row_id).isNotNull()).join(earlier, [by, "hour"]).select(row_id, F.coalesce("event", "earlier").alias("event"))


def order_last_search(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Every paid order as of D with the last search that its buyer made before paying, if any."""
    day = business_day(spark, root, "pay_orders", day)
    orders = latest_per_key(read_until(spark, root, "pay_orders", day, columns=[
        "order_id", "member_id", "order_status", "pay_time", "pay_amount", "etl_dt"]), ["order_id"], "etl_dt").where(F.col("order_status") == 1)
    searches = read_until(spark, root, SEARCHES, day, columns=["id", "member_id", "keyword", "stdname", "action_time", "etl_dt"])
    events = searches.where(~is_blank("member_id")).select(
        "member_id", F.col("action_time").alias("pay_time"), F.struct("action_time", "id", "keyword", "stdname").alias("event"))
    buyers = orders.where(~is_blank("member_id") & F.col("pay_time").isNotNull())
    found = last_event_before(buyers, events, "order_id", "member_id", "pay_time")
    return orders.join(found, "order_id", "left").select(
        "order_id", "member_id", "pay_time", "pay_amount", F.col("event.id").alias("search_id"), "event.keyword", "event.stdname",
        F.col("event.action_time").alias("search_time"))


def search_supply_gap(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Searches of the past month next to the quotes and suppliers on offer as of D, per standard name and province.

    Searches and offers become partial rows of one shape, so that one aggregation brings them together. Quotes are
    first counted per supplier, which makes the number of suppliers a plain count."""
    day = business_day(spark, root, SEARCHES, day)
    named = ~is_blank("stdname")
    place = F.nullif(F.regexp_replace("province", "省\\z", ""), F.lit("")).alias("province")
    none = F.lit(0).cast("bigint")
    searches = (_past_months(spark, root, day, ["stdname", "province"], 1).where(named).groupBy("stdname", place)
                .agg(F.count("*").alias("searches")).withColumns({"quotes": none, "suppliers": none}))
    states = latest_per_key(read_until(spark, root, "material_quotes", day, columns=[
        "id", "stdname", "province", "fid", "isdeleted", "isaudit", "etl_dt"]), ["id"], "etl_dt")
    offers = (active_quotes(states, categories=None, exclude_source=None).where(named).groupBy("stdname", place, "fid")
              .agg(F.count("*").alias("quotes")).groupBy("stdname", "province")
              .agg(F.sum("quotes").alias("quotes"), F.count("fid").alias("suppliers")).withColumn("searches", none))
    return searches.unionByName(offers).groupBy("stdname", "province").agg(*[F.sum(c).alias(c) for c in ("searches", "quotes", "suppliers")])
