"""Month ends, lines with more than one object, and texts that only look like numbers."""

from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from tessera.operators.cdc import plain_number
from tessera.operators.prices import official_price_change
from tessera.sources.messages import holds_one_object


def test_month_ends_compare_with_one_earlier_issue(spark):
    days = [(1, "2019-01-28", 8), (2, "2019-01-31", 9), (3, "2019-02-28", 10), (4, "2019-03-31", 20)]
    prices = spark.createDataFrame([(i, "n", "s", "u", "a", day) for i, day, _ in days],
                                   "id long, name string, spec string, unit string, areacode string, day string")
    ext = spark.createDataFrame([(i, Decimal(price), Decimal(price)) for i, _, price in days],
                                "pid long, tax_price decimal(14,4), no_tax_price decimal(14,4)")
    found = official_price_change(prices.withColumn("issuedate", F.col("day").cast("timestamp")), ext)
    ratios = {row.issue_date: float(row.mom_tax) for row in found.collect()}
    assert ratios == {date(2019, 2, 28): 0.2, date(2019, 3, 31): 0.5}


def test_a_line_holds_exactly_one_object(spark):
    # lines made up for the test
    lines = {'{"a":"b"}': True, ' {"a":{"b":1}} ': True, '{"a":"b"}{"a":"b"}': False, '{"a":"b"},{"a":"b"}': False,
             "{'a':'b'}": False, '{"a":': False, '["a"]': False, "": False}
    rows = spark.createDataFrame([(line,) for line in lines], "line string")
    assert {r.line: r.one for r in rows.withColumn("one", holds_one_object(F.col("line"))).collect()} == lines


def test_only_plain_numbers_are_rates(spark):
    rows = spark.createDataFrame([(t,) for t in ("0.8", " 1 ", "NaN", "Infinity", "0.8d", "", None)], "t string")
    assert [r[0] for r in rows.select(plain_number(F.col("t"))).collect()] == [0.8, 1.0, None, None, None, None, None]
