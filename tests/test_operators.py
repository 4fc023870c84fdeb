"""Operators on small hand-built rows, including odd rows, checked against
worked examples and brute-force computations."""

import datetime as dt
import random
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.dates import valid_until
from tessera.functions.money import change_ratio, mask_price
from tessera.functions.text import clean_contact, normalize_city, split_tokens
from tessera.functions.urls import province_of_subdomain, url_fields
from tessera.operators import cells, history, prices, ranking, reshape
from tessera.operators.cdc import risk_rank
from tessera.operators.masterdata import split_amount_currency, status_code
from tessera.operators.sessions import join_pieces, sessionize

G = ["g", "unit"]


def quotes(spark, values, unit="t"):
    rows = [("a", unit, None if v is None else Decimal(str(v))) for v in values]
    return spark.createDataFrame(rows, "g string, unit string, pricem decimal(14,4)")


def test_tukey_fences_worked_example(spark):
    out = prices.price_outliers(quotes(spark, [10, 11, 12, 13, 14, 100]), G).collect()
    assert [float(r.pricem) for r in out] == [100.0]
    r = out[0]
    assert (float(r.q1), float(r.q3), float(r.lower_fence), float(r.upper_fence)) == (10.5, 13.5, 6.0, 18.0)


def test_tukey_single_price_and_null_unit(spark):
    q = prices.tukey_quartiles(quotes(spark, [8]), G).collect()[0]
    assert (float(q.q1), float(q.q3)) == (2.0, 6.0)
    assert prices.price_outliers(quotes(spark, [8]), G).count() == 0
    flagged = prices.price_outliers(quotes(spark, [8, 9], unit=None), G).collect()
    assert len(flagged) == 2 and all(r.lower_fence is None for r in flagged)


def test_tukey_null_and_negative_prices_count_as_zero(spark):
    q = prices.tukey_quartiles(quotes(spark, [None, -5, 4, 8]), G).collect()[0]
    # x = 0, 0, 4, 8: q1 at h = 1 -> 0, q3 at h = 3 -> 4
    assert (float(q.q1), float(q.q3)) == (0.0, 4.0)


def brute_quartiles(xs):
    xs = sorted(max(x or 0, 0) for x in xs)
    n = len(xs)

    def at(i):
        return xs[i - 1] if 1 <= i <= n else 0

    def q(p4):
        h4 = n * p4
        i, f = h4 // 4, Decimal(h4 % 4) / 4
        return (1 - f) * at(i) + f * at(i + 1)

    return q(1), q(3)


def test_rank_ranges_split_hot_group_over_partitions(spark):
    rnd = random.Random(5)
    rows = [("hot", "t", Decimal(rnd.randint(0, 500))) for _ in range(3000)]
    rows += [(f"k{i % 7}", "t", Decimal(rnd.randint(0, 50))) for i in range(300)]
    df = spark.createDataFrame(rows, "g string, unit string, pricem decimal(14,4)")
    x = df.select(*G, F.col("pricem").alias("_x"))
    ranges = prices.value_rank_ranges(x, G, "_x", partitions=16)
    assert ranges.where(F.col("g") == "hot").select("rank_lo").distinct().count() > 1
    got = {(r.g, float(r.q1), float(r.q3)) for r in prices.tukey_quartiles(df, G).collect()}
    groups = {}
    for g, _, p in rows:
        groups.setdefault(g, []).append(p)
    want = {(g, float(a), float(b)) for g, v in groups.items() for a, b in [brute_quartiles(v)]}
    assert got == want


def test_price_bands_worked_example(spark):
    r = prices.price_bands(quotes(spark, [10, 11, 12, 13, 14, 100]), G).collect()[0]
    assert (r.mean, r.var, r.sd, r.cnt) == (26.6667, 1292.6667, 35.9537, 6)
    one = prices.price_bands(quotes(spark, [5, None]), G).collect()[0]
    assert one.sd is None and one.lo1 is None and one.cnt == 2


def test_histogram_worked_examples(spark):
    r = prices.price_histogram(quotes(spark, [10, 11, 12, 13, 14, 100]), G).collect()[0]
    assert r.width == 18 and [r.edge_1, r.edge_2, r.edge_3, r.edge_4, r.edge_5] == [28, 46, 64, 82, 100]
    assert [r.cnt_1, r.cnt_2, r.cnt_3, r.cnt_4, r.cnt_5] == [5, 0, 0, 0, 1]
    same = prices.price_histogram(quotes(spark, [7, 7, 7]), G).collect()[0]
    assert same.width == 0 and [same.cnt_1, same.cnt_5] == [0, 3]
    null_key = prices.price_histogram(quotes(spark, [7, 9], unit=None), G).collect()[0]
    assert null_key.min_price is None and null_key.cnt_5 == 0


def test_change_ratios(spark):
    df = spark.createDataFrame([(110, 100), (5, 0), (0, 5), (0, 0), (1, 20)], "c int, p int").select(
        F.col("c").cast("decimal(14,4)").alias("c"), F.col("p").cast("decimal(14,4)").alias("p"))
    prev = [r[0] for r in df.select(change_ratio(F.col("c"), F.col("p"), "previous", "decimal(14,4)")).collect()]
    assert [float(x) for x in prev[:4]] == [0.1, 1.0, -1.0, 0.0]
    cur = [r[0] for r in df.select(change_ratio(F.col("c"), F.col("p"), "current", "decimal(5,4)")).collect()]
    assert float(cur[0]) == 0.0909 and cur[4] is None


def test_history_merge_three_deliveries(spark):
    schema = "id int, v string, start_dt date, end_dt date"
    hist = spark.createDataFrame([], schema)
    for day in ["2019-01-01", "2019-01-02", "2019-01-03"]:
        delta = spark.createDataFrame([(1, day)], "id int, v string")
        hist = history.scd2_merge(hist, delta, ["id"], day)
    got = sorted((str(r.start_dt), str(r.end_dt)) for r in hist.collect())
    assert got == [("2019-01-01", "2019-01-02"), ("2019-01-02", "2019-01-03"), ("2019-01-03", "2999-12-31")]
    again = history.scd2_merge(hist, spark.createDataFrame([(1, "x")], "id int, v string"), ["id"], "2019-01-03")
    assert sorted(map(tuple, again.select("start_dt", "end_dt").collect())) == sorted(
        map(tuple, hist.select("start_dt", "end_dt").collect()))


def test_history_from_deltas_laws(spark):
    rows = [(k, f"2019-01-0{d}") for k in range(5) for d in range(1, 8) if (k + d) % 3]
    rows += rows[:4]  # repeated deliveries are copies
    deltas = spark.createDataFrame(rows, "id int, etl_dt string")
    hist = history.history_from_deltas(deltas, ["id"], "etl_dt")
    assert history.overlapping_versions(hist, ["id"]).count() == 0
    opened = history.open_versions(hist).groupBy("id").count()
    assert opened.where("count <> 1").count() == 0 and opened.count() == 5


def test_latest_per_key_breaks_ties(spark):
    df = spark.createDataFrame([("a", "d1", 1), ("a", "d2", 2), ("a", "d2", 3), ("b", "d1", 9)],
                               "k string, d string, id int")
    got = sorted(map(tuple, history.latest_per_key(df, ["k"], ["d", "id"]).collect()))
    assert got == [("a", "d2", 3), ("b", "d1", 9)]


def test_dense_ids_without_single_partition_window(spark):
    words = [f"w{random.Random(i).randint(0, 10**6):07d}" for i in range(2000)] + ["Z", "a", " a", "É"]
    df = spark.createDataFrame([(w,) for w in set(words)], "features string")
    got = ranking.dense_ids(df, "features", "fid", partitions=13).orderBy("fid").collect()
    assert [r.fid for r in got] == list(range(1, len(got) + 1))
    assert [r.features for r in got] == sorted(set(words), key=lambda s: s.encode("utf-8"))


def test_top_k_dense_keeps_ties(spark):
    g = spark.createDataFrame([("p", "a", 5), ("p", "b", 5), ("p", "c", 3), ("q", "d", 1)],
                              "prov string, name string, cnt int")
    got = sorted((r.name, r.rnk) for r in ranking.top_k_dense(g, ["prov"], "cnt", 1).collect())
    assert got == [("a", 1), ("b", 1), ("d", 1)]


def test_attributes_and_lists(spark):
    df = spark.createDataFrame([(1, "a:1;b;c:2:3"), (2, ""), (3, None)], "id int, features string")
    got = sorted(map(tuple, reshape.explode_attributes(df, keep=["id"]).collect()))
    assert got == [(1, 0, "a", "1"), (1, 1, "b", None), (1, 2, "c", "2"), (2, 0, "", None)]
    units = spark.createDataFrame([("t;m3;t",), ("",), (None,)], "units string")
    assert sorted(r.u for r in reshape.explode_list(units, "units", ";", "u").collect()) == ["", "m3", "t", "t"]


def test_capital_status_and_dates(spark):
    df = spark.createDataFrame([("500万元人民币", "开业"), ("20.5万美元", "解散"), ("未公开", "吊销"), (None, None)],
                               "cap string, status string")
    amount, currency = split_amount_currency(F.col("cap"))
    got = [(r[0], r[1], r[2]) for r in df.select(amount, currency, status_code(F.col("status"))).collect()]
    assert got == [(Decimal("500.00"), "人民币", "01"), (Decimal("20.50"), "美元", "08"), (None, "未公开", "吊销"),
                   (None, None, None)]
    days = spark.createDataFrame([(dt.date(2019, 2, d),) for d in (5, 15, 25, 10)], "d date")
    assert [r[0] for r in days.select(valid_until("d")).collect()] == [
        dt.date(2019, 2, 28), dt.date(2019, 3, 31), dt.date(2019, 12, 31), None]


def test_mask_prices(spark):
    df = spark.createDataFrame([(Decimal(200),), (Decimal(0),), (None,), (Decimal("12.01"),)], "p decimal(14,4)")
    base = [r[0] for r in df.select(mask_price(F.col("p"), "0.5", zero_to=0, null_to=0)).collect()]
    ext = [r[0] for r in df.select(mask_price(F.col("p"), "0.5")).collect()]
    assert base == [Decimal("2.0000"), Decimal("0.0000"), Decimal("0.0000"), Decimal("1.0601")]
    assert ext[:3] == [Decimal("2.0000"), Decimal("1.0000"), None]


def test_url_fields_and_places(spark):
    df = spark.createDataFrame([("http://gd.example.com/gov/t_d201903_p1.html",), ("http://x/y/t_d2019031_p1",),
                                (None,)], "url string")
    u = url_fields("url")
    got = [tuple(r) for r in df.select(u["region_code"], province_of_subdomain(u["region_code"]), u["price_type"],
                                        u["month"]).collect()]
    assert got == [("gd", "广东", "gov", "201903"), ("x", "", "y", None), (None, "", None, None)]
    cities = spark.createDataFrame([("广州市市",), ("广东省广州市",), ("广州",), (None,)], "c string")
    assert [r[0] for r in cities.select(normalize_city("c")).collect()] == ["广州市", "广州市", "广州市", None]


def test_tokens_and_contacts(spark):
    # made-up keywords and contact values for the test
    df = spark.createDataFrame([("a b ",), (" a",), ("",), ("   ",), ("a  b",)], "k string")
    assert [r[0] for r in df.select(split_tokens("k")).collect()] == [
        ["a", "b"], ["", "a"], [], [], ["a", "", "b"]]
    c = spark.createDataFrame([(" 138-0000 0000\t",), (None,)], "v string")
    assert [r[0] for r in c.select(clean_contact("v")).collect()] == ["13800000000", ""]


def test_risk_bands(spark):
    df = spark.createDataFrame([(0.74,), (0.75,), (0.8,), (1.0,), (1.01,)], "r double")
    assert [r[0] for r in df.select(risk_rank(F.col("r"))).collect()] == ["G1", "R1", "R2", "R2", "G1"]


def test_cells_lookup_versions_and_sampling(spark):
    # made-up wide-column rows for the test
    store = spark.createDataFrame([("r", "info", "c1", "v1"), ("r", "info", "c2", "v2"), ("r2", "info", "c1", "v1"),
                                   ("r2", "info", "c2", "v2"), ("r3", "info", "c3", "v1")],
                                  "row_key string, family string, qualifier string, value string")
    keys = spark.createDataFrame([("r2",), ("r3",), ("r9",)], "row_key string")
    got = sorted(map(tuple, cells.lookup_cells(store, keys, ["c2"]).collect()))
    assert got == [("r2", "v2"), ("r3", None), ("r9", None)]
    puts = spark.createDataFrame([("r", "c1", dt.date(2019, 1, d), f"v{d}") for d in range(1, 6)],
                                 "row_key string, qualifier string, version date, value string")
    kept = cells.merge_cell_versions(spark.createDataFrame([], puts.schema), puts, 3)
    assert sorted(r.value for r in kept.collect()) == ["v3", "v4", "v5"]
    many = spark.range(4000).select(F.md5(F.col("id").cast("string")).alias("row_key"),
                                    F.explode(F.array(F.lit("a"), F.lit("b"))).alias("qualifier"))
    s1 = cells.sample_rows(many, 0.5, 7)
    kept_keys = s1.select("row_key").distinct().count()
    assert abs(kept_keys - 2000) <= 3 * (0.25 * 4000) ** 0.5 + 1
    assert s1.groupBy("row_key").count().where("count <> 2").count() == 0
    assert s1.exceptAll(cells.sample_rows(many.repartition(7), 0.5, 7)).count() == 0


def brute_sessions(events, gap):
    out = []
    for key in sorted({k for k, _ in events}):
        ts = sorted(t for k, t in events if k == key)
        start = prev = ts[0]
        n = 1
        for t in ts[1:]:
            if t - prev > gap:
                out.append((key, start, prev, n))
                start, n = t, 0
            prev = t
            n += 1
        out.append((key, start, prev, n))
    return sorted(out)


def test_sessionize_hot_key_across_partitions(spark):
    rnd = random.Random(3)
    base = dt.datetime(2019, 12, 1)
    events = [("hot", base + dt.timedelta(seconds=rnd.randint(0, 20000))) for _ in range(3000)]
    events += [(f"k{i % 9}", base + dt.timedelta(seconds=rnd.randint(0, 3000))) for i in range(400)]
    events += [("hot", base + dt.timedelta(seconds=20010))] * 3  # repeated events
    df = spark.createDataFrame(events, "session_id string, t timestamp_ntz").select(
        "session_id", F.col("t").cast("timestamp").alias("t"))
    got = sorted((r.session_id, r.session_start.replace(tzinfo=None), r.session_end.replace(tzinfo=None),
                  r.num_events) for r in sessionize(df, "session_id", "t", 10, partitions=16).collect())
    assert got == brute_sessions(events, dt.timedelta(seconds=10))


def test_group_count_on_each_row(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), (None, 3), (None, 4), ("b", 5)], "k string, v int")
    got = sorted(((r.k or ""), r.v, r.cnt) for r in ranking.with_group_count(df, ["k"]).collect())
    assert got == [("", 3, 2), ("", 4, 2), ("a", 1, 2), ("a", 2, 2), ("b", 5, 1)]


def test_pieces_of_any_split_join_to_the_same_sessions(spark):
    draw = random.Random(3)
    start = dt.datetime(2019, 12, 1)
    events = [(f"s{draw.randrange(4) // 3}", start + dt.timedelta(seconds=draw.randrange(3000)), i % 5) for i in range(900)]
    df = spark.createDataFrame(events, "session_id string, t timestamp_ntz, part int").withColumn("t", F.col("t").cast("timestamp"))
    pieces = [sessionize(df.where(F.col("part") == part)) for part in range(5)]
    joined = join_pieces(reduce(DataFrame.unionByName, pieces), partitions=7)
    got = sorted((r.session_id, r.session_start.replace(tzinfo=None), r.session_end.replace(tzinfo=None), r.num_events) for r in joined.collect())
    assert got == brute_sessions([row[:2] for row in events], dt.timedelta(seconds=10))
