"""Member and brand jobs against their DuckDB statements, and names over time."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.operators.history import disjoint_versions
from tessera.plans import clickstream, masterdata, masterdata_sql, members, members_sql, quality
from tests.oracle import assert_same, duck

CASES = [
    ("member_profile_history", members.member_profile_history, members_sql.MEMBER_PROFILE_HISTORY),
    ("event_member_profiles", members.event_member_profiles, members_sql.EVENT_MEMBER_PROFILES),
    ("member_activity", members.member_activity, members_sql.MEMBER_ACTIVITY),
    ("brand_dimension_history", masterdata.brand_dimension_history, masterdata_sql.BRAND_DIMENSION_HISTORY),
    ("product_brand_ids", masterdata.product_brand_ids, masterdata_sql.PRODUCT_BRAND_IDS),
    ("currency_and_status_codes", masterdata.currency_and_status_codes, masterdata_sql.CURRENCY_AND_STATUS_CODES),
    ("violation_worklist", quality.violation_worklist, masterdata_sql.VIOLATION_WORKLIST),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_statement(spark, tables, folder, name, job, sql):
    root = tables(folder)
    assert_same(job(spark, root), duck(root), sql)


def test_every_event_keeps_its_row(spark, tables):
    root = tables("odd")
    found = members.event_member_profiles(spark, root)
    assert sorted(r.msg_id for r in found.collect()) == sorted(r.msg_id for r in clickstream.unified_events(spark, root).collect())


def day(number):
    return dt.date(2019, 1, 1) + dt.timedelta(days=number)


def test_a_member_with_most_events_is_split(spark):
    events = spark.range(60_000).select(
        F.col("id").alias("msg_id"), F.lit(1).alias("source"), F.lit("home-pc").alias("webid"), F.lit("1").alias("type"),
        F.lit("x" * 20).alias("labelname"), F.when(F.col("id") % 10 > 0, "busy").otherwise(F.concat(F.lit("m"), F.col("id") % 97)).alias("member_id"),
        F.lit("2019-01-05").alias("etl_dt")).repartition(8)
    names = ["busy", "busy", *(f"m{i}" for i in range(50))]
    history = spark.createDataFrame([(i, name, f"person {i}", "p", "c", "t", "corp", "k", None, day(0), day(9)) for i, name in enumerate(names)],
                                    "id long, member_id string, true_name string, province string, city string, member_type string, "
                                    "corp_name string, company_type string, updateon timestamp, start_dt date, end_dt date")
    settings = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = members.event_member_profiles(spark, "", "2019-01-05", events, history)
        rows = found.collect()
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    assert len(rows) == 60_000
    assert {r.true_name for r in rows if r.member_id == "busy"} == {"person 1"}  # the highest id of the two
    assert all((r.true_name is None) == (int(r.member_id[1:]) >= 50) for r in rows if r.member_id != "busy")


def test_names_belong_to_the_smallest_id_of_each_day(spark):
    # brand 1 is renamed from a to b on day 4, brand 2 is called a all the time, brand 3 only for three days, brand 4 has no name
    versions = [(1, "a", 0, 4), (1, "b", 4, 9), (2, "a", 2, 6), (2, "a", 6, 9), (3, "a", 8, 11), (3, "b", 1, 2), (4, None, 0, 9), (5, "b", 4, 9)]
    history = spark.createDataFrame([(i, name, day(a), day(b)) for i, name, a, b in versions], "id int, name string, start_dt date, end_dt date")
    found = disjoint_versions(history, "name", F.col("id")).collect()
    for name in ("a", "b"):
        for number in range(12):
            wanted = min((i for i, own, a, b in versions if own == name and a <= number < b), default=None)
            assert [r.id for r in found if r.name == name and r.start_dt <= day(number) < r.end_dt] == ([] if wanted is None else [wanted])
