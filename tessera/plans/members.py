"""Portal members: profile history, profiles on tracking events, and activity."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import history as H
from tessera.plans.clickstream import tracked_events, unified_events
from tessera.plans.common import business_day
from tessera.plans.loads import without_line_breaks
from tessera.session import materialize
from tessera.sources import messages as M
from tessera.sources.tables import read_day, read_until

MEMBERS = "members"
MEMBER_COLUMNS = ["id", "member_id", "true_name", "province", "city", "member_type", "corp_name", "company_type", "updateon"]
PROFILE_COLUMNS = ["true_name", "province", "city", "member_type", "corp_name", "company_type"]


def member_profile_history(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Type-2 history of member profiles after merging every daily delta up to D."""
    day = business_day(spark, root, MEMBERS, day)
    deltas = without_line_breaks(read_until(spark, root, MEMBERS, day), except_=("etl_dt",))
    return H.history_from_deltas(deltas, ["id"], "etl_dt").select(*MEMBER_COLUMNS, "start_dt", "end_dt")


def member_delta(spark: SparkSession, root: str, day: str) -> DataFrame:
    """The member delta of load day D (one row per account; repeats are copies)."""
    return without_line_breaks(read_day(spark, root, MEMBERS, day)).dropDuplicates(["id"]).select(*MEMBER_COLUMNS)


def profiles_on(history: DataFrame, day: str) -> DataFrame:
    """One profile per member id valid on D, from the highest account id when several share it."""
    named = F.col("member_id").isNotNull() & (F.col("member_id") != "")
    return H.latest_per_key(H.snapshot_as_of(history, day).where(named), ["member_id"], "id")


def event_member_profiles(spark: SparkSession, root: str, day: str | None = None, events: DataFrame | None = None,
                          history: DataFrame | None = None) -> DataFrame:
    """Each tracking event of D with the profile that its member had on D.

    An event of an unknown or anonymous member stays, without a profile.
    ``events`` and ``history`` are D's unified events and the profile history,
    if already written. The profiles are written first: as a table that is not
    yet partitioned by member, they let Spark split the events of a member who
    has most of them over many tasks."""
    day = business_day(spark, root, M.MESSAGES, day)
    events = events if events is not None else unified_events(spark, root, day)
    history = history if history is not None else member_profile_history(spark, root, day)
    profiles = materialize(profiles_on(history, day).select("member_id", *PROFILE_COLUMNS))
    return events.join(profiles, "member_id", "left").select(
        "msg_id", "source", "webid", "type", "labelname", "member_id", *PROFILE_COLUMNS, "etl_dt")


def member_activity(spark: SparkSession, root: str, day: str | None = None, history: DataFrame | None = None) -> DataFrame:
    """Profile, searches, page events and paid orders of every member up to D.

    Every source gives partial rows of one shape, and so do the profiles. One
    aggregation by member adds them up, so there is a single shuffle by member
    instead of one for each source, and a very active member is combined
    before it."""
    day = business_day(spark, root, MEMBERS, day)
    history = history if history is not None else member_profile_history(spark, root, day)
    profile_columns = ["province", "member_type", "company_type"]
    profile_type = history.select(F.struct(*profile_columns).alias("profile")).schema["profile"].dataType
    empty = {"profile": F.lit(None).cast(profile_type), "searches": F.lit(0).cast("bigint"),
             "last_search": F.lit(None).cast("timestamp"), "page_events": F.lit(0).cast("bigint"),
             "paid_orders": F.lit(0).cast("bigint"), "paid_cents": F.lit(0).cast("bigint")}

    def partial(rows: DataFrame, **own) -> DataFrame:
        return rows.select("member_id", *[own.get(name, default).alias(name) for name, default in empty.items()])

    one = F.lit(1).cast("bigint")
    searches = read_until(spark, root, "search_log", day, columns=["member_id", "action_time", "etl_dt"])
    events = tracked_events(*(M.topic_lines(spark, root, topics).where(F.col("etl_dt") <= day) for topics in (M.WEB_TOPICS, ["log_mobile"])))
    orders = H.latest_per_key(read_until(spark, root, "pay_orders", day, columns=["order_id", "member_id", "order_status", "pay_amount", "etl_dt"]),
                              ["order_id"], "etl_dt").where(F.col("order_status") == 1)
    rows = reduce(DataFrame.unionByName, [
        partial(profiles_on(history, day), profile=F.struct(*profile_columns)),
        partial(searches, searches=one, last_search=F.col("action_time")),
        partial(events, page_events=one),
        partial(orders, paid_orders=one, paid_cents=F.col("pay_amount"))])
    counts = ["searches", "page_events", "paid_orders", "paid_cents"]
    totals = rows.groupBy("member_id").agg(F.max("profile").alias("profile"), F.max("last_search").alias("last_search"),
                                           *[F.sum(c).alias(c) for c in counts])
    return totals.where(F.col("profile").isNotNull()).select(
        "member_id", "profile.*", "searches", "last_search", "page_events", "paid_orders", "paid_cents")
