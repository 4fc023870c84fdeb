"""Jobs over long ranges of days: busiest windows, merged quartiles and price gaps."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tessera.operators import prices as P
from tessera.operators.sliding import busiest_windows
from tessera.plans import masterdata_sql, prices, search, search_sql
from tests.oracle import assert_same, duck

CASES = [("keyword_peak_day", search.keyword_peak_day, search_sql.KEYWORD_PEAK_DAY),
         ("market_official_gap", prices.market_official_gap, masterdata_sql.MARKET_OFFICIAL_GAP)]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_statement(spark, tables, folder, name, job, sql):
    root = tables(folder)
    assert_same(job(spark, root), duck(root), sql)


def test_busiest_windows_equal_a_count_of_every_window(spark):
    draw = random.Random(8)
    times = Counter((f"k{draw.randrange(4)}", draw.randrange(-50, 200)) for _ in range(300))
    found = busiest_windows(spark.createDataFrame([(*key, n) for key, n in times.items()], "k string, slot long, cnt long"), "k", "slot", 24)
    wanted = []
    for key in {key for key, _ in times}:
        windows = {first: sum(times[key, slot] for slot in range(first, first + 24)) for first in range(-80, 210)}
        most = max(windows.values())
        wanted.append((key, min(first for first, own in windows.items() if own == most), most, sum(n for (own, _), n in times.items() if own == key)))
    assert sorted(map(tuple, found.collect())) == sorted(wanted)


def within_bound(values, found):
    n = len(values)
    return all(sum(v <= x for v in values) >= p * n - 0.01 * n - 1 and sum(v >= x for v in values) >= (1 - p) * n - 0.01 * n - 1
               for p, x in zip((0.25, 0.5, 0.75), found, strict=True))


def test_merged_quartiles_stay_within_the_rank_error(spark):
    one = F.expr("cast(pow(rand(5), 3) * 1000 as decimal(14,4))")
    quotes = spark.range(60_000).select(F.concat(F.lit("2019-01-"), F.col("id") % 13 + 10).alias("etl_dt"),
                                        F.when(F.col("id") % 1000 > 0, "hot").alias("k"), one.alias("pricem"))
    quotes = spark.createDataFrame(quotes.collect(), quotes.schema)
    sketches = P.quartile_sketches(quotes, "etl_dt", ["k"])
    values = {}
    for row in quotes.collect():
        values.setdefault(row.k, []).append(row.pricem)
    for row in P.merge_quartile_sketches(sketches, ["k"]).collect():
        assert row.cnt == len(values[row.k]) and row.days == 13
        assert {row.p25, row.p50, row.p75} <= set(values[row.k]) and within_bound(values[row.k], (row.p25, row.p50, row.p75))


def test_quartiles_to_date_count_days_and_prices(spark, tables):
    root = tables("odd")
    found = prices.price_quartiles_to_date(spark, root)
    keys = ", ".join(P.PRODUCT_KEY)
    assert_same(found.select(*P.PRODUCT_KEY, "days", "cnt"), duck(root), f"""
        SELECT {keys}, count(DISTINCT etl_dt) AS days, count(*) AS cnt FROM material_quotes
        WHERE isdeleted = '0' AND isaudit = '1' AND pricem IS NOT NULL GROUP BY {keys}""")
    assert found.where("p25 > p50 or p50 > p75 or p25 is null").count() == 0
