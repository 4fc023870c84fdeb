"""Corrected reruns, exact averages and repeated fields."""

from decimal import Decimal

from tessera.operators import history, prices


def versions(df):
    return sorted((r.id, r.v, str(r.start_dt), str(r.end_dt)) for r in df.collect())


def test_a_corrected_delta_leaves_no_trace_of_the_first_one(spark):
    days = {"2019-01-01": [(1, "a"), (2, "b")], "2019-01-02": [(1, "c"), (2, "d"), (3, "e")]}
    corrected = {**days, "2019-01-02": [(1, "c2")]}

    def delta(rows):
        return spark.createDataFrame(rows, "id int, v string")

    hist = spark.createDataFrame([], "id int, v string, start_dt date, end_dt date")
    for day, rows in days.items():
        hist = history.scd2_merge(hist, delta(rows), ["id"], day)
    hist = history.scd2_merge(hist, delta(corrected["2019-01-02"]), ["id"], "2019-01-02")
    rows = [(*row, day) for day, own in corrected.items() for row in own]
    assert versions(hist) == versions(history.history_from_deltas(spark.createDataFrame(rows, "id int, v string, etl_dt string"), ["id"]))


def test_a_mean_is_rounded_once(spark):
    # the mean is 0.000049995, which rounds to 0.0001 only if it is first rounded to eight places
    values = [Decimal("0.0001")] * 9999 + [Decimal("0.0000")] * 10001
    quotes = spark.createDataFrame([("k", value) for value in values], "k string, pricem decimal(14,4)")
    assert prices.price_bands(quotes, ["k"]).first()["mean"] == 0
