"""Searches behind orders, supply gaps, price index and estimates, supplier groups and the credit replica."""

import datetime as dt
import json
from collections import defaultdict
from statistics import median

import pytest
from pyspark.sql import functions as F

from tessera.operators.components import groups_by_shared_values
from tessera.operators.prices import chained_price_index
from tessera.plans import  prices, search


def test_last_event_crosses_hours_and_breaks_ties(spark):
    hour = 3600
    seen = [("a", 10, 1), ("a", 10, 2), ("a", 5 * hour, 3), ("b", 7 * hour, 4)]
    asked = [(1, "a", 9), (2, "a", 10), (3, "a", 3 * hour), (4, "a", 5 * hour + 1), (5, "a", 90 * hour), (6, "b", 7 * hour - 1), (7, "c", hour)]
    events = spark.createDataFrame(seen, "who string, s long, id long").select(
        "who", F.timestamp_seconds("s").alias("at"), F.struct(F.timestamp_seconds("s").alias("at"), "id").alias("event"))
    rows = spark.createDataFrame(asked, "n int, who string, s long").select("n", "who", F.timestamp_seconds("s").alias("at"))
    found = {r.n: r.event and r.event.id for r in search.last_event_before(rows, events, "n", "who", "at").collect()}
    assert found == {1: None, 2: 2, 3: 2, 4: 3, 5: 3, 6: None, 7: None}


def test_index_is_chained_over_gaps_and_free_of_scale(spark):
    rows = [("x", "p", 1, 10.0), ("x", "p", 4, 20.0), ("x", "q", 4, 5.0), ("x", "q", 5, 5.0), ("x", None, 4, 1.0), ("x", None, 5, 9.0), ("x", "new", 6, 3.0)]
    frame = spark.createDataFrame([(g, p, dt.date(2019, m, 1), v) for g, p, m, v in rows], "g string, p string, month date, pricem double")
    for factor in (1, 7):
        found = chained_price_index(frame.withColumn("pricem", F.col("pricem") * factor), "g", ["p"]).orderBy("month").collect()
        assert [(r.month.month, r.matched, round(r.price_index, 6)) for r in found] == [(1, 0, 100), (4, 1, 200), (5, 1, 200), (6, 0, 200)]


def test_groups_follow_long_chains_and_a_common_value(spark):
    chain = [(i, f"v{i // 2}", f"w{(i + 1) // 2}") for i in range(100)]
    common = [(i, "same", None) for i in range(200, 900)]
    alone = [(1000, "", None), (1001, None, ""), (1002, "w3", "v3")]  # equal texts in different columns link nothing
    found = groups_by_shared_values(spark.createDataFrame(chain + common + alone, "id long, a string, b string"), "id", ["a", "b"]).collect()
    wanted = {i: (0, 100) for i in range(100)} | {i: (200, 700) for i in range(200, 900)} | {i: (i, 1) for i in (1000, 1001, 1002)}
    assert {r.id: (r.group_id, r.group_size) for r in found} == wanted and len(found) == len(wanted)


def change(kind, es, data, old=None):
    return json.dumps({"database": "credit_db", "table": "t_policy_credit", "type": kind, "es": es, "data": data, "old": old})


def test_estimates_are_close_and_ignore_the_own_price(spark, tables, tmp_path):
    root = tables("sf0.01")
    quotes = spark.read.parquet(f"{root}/material_quotes.parquet")
    estimates = {r.id: r for r in prices.quote_price_estimates(spark, root).collect()}
    peers = defaultdict(list)
    for r in quotes.where("isdeleted = '0' AND isaudit = '1' AND pricem > 0 AND stdname IS NOT NULL").select("id", "stdname", "pricem").distinct().collect():
        peers[r.stdname].append((r.id, float(r.pricem)))
    own, guess = [], []
    for name_peers in peers.values():
        for i, price in name_peers:
            others = [p for other, p in name_peers if other != i]
            if others and i in estimates and estimates[i].pricem and float(estimates[i].pricem) == price:
                own.append(abs(estimates[i].estimate - price) / price)
                guess.append(abs(median(others) - price) / price)
    assert len(own) >= 100 and median(own) <= 1.1 * median(guess) + 0.01
    assert all(r.estimate > 0 for r in estimates.values())

    changed = next(i for i, _ in max(peers.values(), key=lambda found: len({i for i, _ in found} & estimates.keys())) if i in estimates)
    other_price = F.when(F.col("id") == changed, F.lit(987654)).otherwise(F.col("pricem")).cast("decimal(14,4)")
    quotes.withColumn("pricem", other_price).write.parquet(str(tmp_path / "material_quotes.parquet"))
    again = {r.id: r.estimate for r in prices.quote_price_estimates(spark, str(tmp_path)).collect()}
    assert again[changed] == estimates[changed].estimate
    assert again.keys() == estimates.keys() and again != {i: r.estimate for i, r in estimates.items()}
