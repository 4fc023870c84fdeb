"""Price analytics over supplier quotes, official prices and scraped feeds.

Every statistic is a grouped aggregate whose partial aggregation runs before
the shuffle, so a product that holds a large share of all quotes does not
land in one task. The exact order statistics behind the Tukey fences avoid a
per-group sort: values are first collapsed to ``(group, value, count)``, then
range-partitioned, so a hot group is spread over many tasks and its rank
ranges are stitched together from per-partition offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.money import change_ratio
from tessera.session import materialize

# Product key of the price marts: category, sub-category, standard name,
# packed features and unit.
PRODUCT_KEY = ["cid", "subcid", "stdname", "features", "unit"]
# Level-1 categories followed by the price marts.
TRACKED_CATEGORIES = ["17", "18", "19", "23", "28", "32", "55"]
# z values of the three normal price bands.
BAND_Z = (1.5, 1.28, 1.04)
PRICE = "decimal(14,4)"
EXACT = "decimal(30,8)"
# Size of a quantile summary; its ranks are off by about 0.3 % of the group.
SKETCH_SIZE = 1000
# Logarithms of prices are summed as whole numbers of this fraction.
LOG_SCALE = 1_000_000


def active_quotes(df: DataFrame, categories: list[str] | None = TRACKED_CATEGORIES,
                  exclude_source: str | None = "S") -> DataFrame:
    """Quotes that are not deleted and audited; optionally only the tracked
    categories and without one source type. A NULL flag drops the row."""
    cond = (F.col("isdeleted") == "0") & (F.col("isaudit") == "1")
    if exclude_source is not None:
        cond = cond & (F.col("sourcetype") != exclude_source)
    if categories:
        cond = cond & F.col("cid").isin(categories)
    return df.where(cond)


def _all_present(keys: list[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def value_rank_ranges(df: DataFrame, keys: list[str], value: str, partitions: int | None = None) -> DataFrame:
    """Distinct ``value`` per group with the 1-based rank range it occupies in
    the group's ascending order, and the group size ``n``.

    Output: keys, value, ``rank_lo``, ``rank_hi``, ``n``. Skew-safe: the sort is a
    range partitioning of the collapsed ``(keys, value, count)`` rows, so one
    group may span many partitions; offsets come from a table with one row per
    (group, partition).
    """
    parts = partitions or _shuffle_partitions(df)
    counted = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_cnt"))
    ranged = materialize(counted.repartitionByRange(parts, *[F.col(k) for k in keys], F.col(value))
                         .withColumn("_part", F.spark_partition_id()))
    local_w = Window.partitionBy(*keys, "_part").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn("_local_hi", F.sum("_cnt").over(local_w))
    part_totals = ranged.groupBy(*keys, "_part").agg(F.sum("_cnt").alias("_ptot"))
    offsets = (part_totals
               .withColumn("_off", F.coalesce(F.sum("_ptot").over(
                   Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
               .withColumn("n", F.sum("_ptot").over(Window.partitionBy(*keys)))
               .drop("_ptot"))
    return (local.join(offsets, [*keys, "_part"])
            .select(*keys, value,
                    (F.col("_off") + F.col("_local_hi") - F.col("_cnt") + 1).alias("rank_lo"),
                    (F.col("_off") + F.col("_local_hi")).alias("rank_hi"),
                    "n"))


def _value_at(rank: Column, value: str) -> Column:
    return F.max(F.when((F.col("rank_lo") <= rank) & (rank <= F.col("rank_hi")), F.col(value)))


def tukey_quartiles(df: DataFrame, keys: list[str], price: str = "pricem") -> DataFrame:
    """Quartiles of each group at ranks ``n/4`` and ``3n/4``, interpolated
    between neighbours: ``q(p) = (1-f) x[i] + f x[i+1]`` with ``h = n p``,
    ``i = floor(h)``, ``f = h - i``; ``x[0] = 0`` and NULL or negative prices
    count as 0. Exact decimal arithmetic. Output: keys, n, q1, q3 (decimal)."""
    x = F.greatest(F.coalesce(F.col(price), F.lit(0).cast(PRICE)), F.lit(0).cast(PRICE))
    values = df.select(*keys, x.alias("_x"))
    ranges = value_rank_ranges(values, keys, "_x")
    i1 = F.floor(F.col("n") / 4)
    i3 = F.floor(F.col("n") * 3 / 4)
    stats = ranges.groupBy(*keys).agg(
        F.max("n").alias("n"),
        _value_at(i1, "_x").alias("_a"), _value_at(i1 + 1, "_x").alias("_b"),
        _value_at(i3, "_x").alias("_c"), _value_at(i3 + 1, "_x").alias("_d"))
    f1 = ((F.col("n") % 4).cast("decimal(4,2)") / F.lit(4)).cast("decimal(6,4)")
    f3 = ((F.col("n") * 3 % 4).cast("decimal(4,2)") / F.lit(4)).cast("decimal(6,4)")
    zero = F.lit(0).cast(PRICE)

    def interpolate(f, lo, hi):
        return ((F.lit(1) - f) * F.coalesce(F.col(lo), zero) + f * F.coalesce(F.col(hi), zero)).cast(EXACT)

    return stats.select(*keys, "n", interpolate(f1, "_a", "_b").alias("q1"), interpolate(f3, "_c", "_d").alias("q3"))


def price_outliers(quotes: DataFrame, keys: list[str] = PRODUCT_KEY, price: str = "pricem",
                   k: float = 1.5) -> DataFrame:
    """Quotes outside their group's Tukey fences ``q1 - k(q3-q1)`` and
    ``q3 + k(q3-q1)``; a price on a fence is normal. Quotes with a NULL price,
    and all quotes of a group with a NULL key part (which has no fences), are
    flagged too. Adds q1, q3, lower_fence and upper_fence (decimal)."""
    complete = _all_present(keys)
    quartiles = tukey_quartiles(quotes.where(complete), keys, price)
    kk = F.lit(str(k)).cast("decimal(6,3)")
    # as a table of its own, so that a join of a product with most quotes can be split
    fences = materialize(quartiles.select(
        *keys, "q1", "q3",
        ((F.lit(1) + kk) * F.col("q1") - kk * F.col("q3")).cast(EXACT).alias("lower_fence"),
        ((F.lit(1) + kk) * F.col("q3") - kk * F.col("q1")).cast(EXACT).alias("upper_fence")))
    p = F.col(price)
    return (quotes.join(fences, keys, "left")
            .where(p.isNull() | F.col("lower_fence").isNull()
                   | (p < F.col("lower_fence")) | (p > F.col("upper_fence"))))


def remove_flagged(df: DataFrame, flagged: DataFrame, key: str = "code") -> DataFrame:
    """Rows whose ``key`` value was never flagged; a NULL key is never removed."""
    bad = materialize(flagged.where(F.col(key).isNotNull()).select(key).distinct())
    return df.join(bad, key, "left_anti").select(*df.columns)


def price_bands(df: DataFrame, keys: list[str] = PRODUCT_KEY, price: str = "pricem",
                z: tuple[float, float, float] = BAND_Z, digits: int = 4) -> DataFrame:
    """Min, max, mean, sample deviation and variance, row count, the three
    ``mean -/+ z*sd`` bands and the gaps between neighbouring bands. The mean
    is the exact decimal average, so rounding it is exact too."""
    p = F.col(price)
    agg = df.groupBy(*keys).agg(
        F.min(p).alias("min_price"), F.max(p).alias("max_price"),
        (F.sum(p) / F.count(p)).alias("_mean_exact"), F.stddev_samp(p.cast("double")).alias("_sd"),
        F.var_samp(p.cast("double")).alias("_var"), F.count(F.lit(1)).alias("cnt"))
    mean, sd = F.col("_mean_exact").cast("double"), F.col("_sd")
    lo = [mean - F.lit(zk) * sd for zk in z]
    hi = [mean + F.lit(zk) * sd for zk in z]

    def r(c):
        return F.round(c, digits)

    return agg.select(
        *keys, "min_price", "max_price", F.round(F.col("_mean_exact"), digits).cast("double").alias("mean"),
        r(sd).alias("sd"), r(F.col("_var")).alias("var"),
        "cnt",
        r(lo[0]).alias("lo1"), r(hi[0]).alias("hi1"), r(lo[1]).alias("lo2"), r(hi[1]).alias("hi2"),
        r(lo[2]).alias("lo3"), r(hi[2]).alias("hi3"),
        r(lo[1] - lo[0]).alias("gap1"), r(lo[2] - lo[1]).alias("gap2"),
        r(hi[1] - hi[2]).alias("gap3"), r(hi[0] - hi[1]).alias("gap4"))


def price_range(df: DataFrame, keys: list[str] = PRODUCT_KEY, price: str = "pricem") -> DataFrame:
    """Minimum and maximum non-NULL price per group (NULL key parts group together)."""
    return df.groupBy(*keys).agg(F.min(price).alias("min_price"), F.max(price).alias("max_price"))


def price_histogram(df: DataFrame, keys: list[str] = PRODUCT_KEY, price: str = "pricem",
                    bins: int = 5) -> DataFrame:
    """Equal-width histogram per group over ``[min, max]``: bins are
    ``[lo, hi)`` and the last one is closed, so with min = max every priced
    row is in the last bin. Bin tests multiply instead of dividing, so they
    are exact. A group with a NULL key part gets NULL edges and zero counts."""
    complete = _all_present(keys)
    ranges = price_range(df, keys, price)
    p = F.col(price)
    # equal prices of a product travel as one row, so a product with most quotes loads no task
    priced = (df.where(complete & p.isNotNull()).groupBy(*keys, p.alias("_p"))
              .agg(F.count(F.lit(1)).alias("_cnt")))
    w = F.col("max_price") - F.col("min_price")
    offset = (F.col("_p") - F.col("min_price")) * F.lit(bins)
    bin_no = F.lit(bins)
    for j in range(bins - 1, 0, -1):
        bin_no = F.when(offset < w * F.lit(j), F.lit(j)).otherwise(bin_no)
    counts = (priced.join(ranges.where(complete), keys)
              .groupBy(*keys)
              .agg(*[F.sum(F.when(bin_no == j, F.col("_cnt"))).alias(f"cnt_{j}") for j in range(1, bins + 1)]))
    out = ranges.join(counts, keys, "left")
    lo = F.when(complete, F.col("min_price"))
    hi = F.when(complete, F.col("max_price"))
    span = (hi - lo).cast("double")
    return out.select(
        *keys, lo.alias("min_price"), hi.alias("max_price"), (span / bins).alias("width"),
        *[(lo.cast("double") + span * j / bins).alias(f"edge_{j}") for j in range(1, bins)],
        hi.cast("double").alias(f"edge_{bins}"),
        *[F.coalesce(F.col(f"cnt_{j}"), F.lit(0)).cast("bigint").alias(f"cnt_{j}") for j in range(1, bins + 1)])


def approx_quartiles(df: DataFrame, keys: list[str] = PRODUCT_KEY, price: str = "pricem",
                     accuracy: int = 10_000) -> DataFrame:
    """p25, p50 and p75 per group from a mergeable quantile sketch (relative
    rank error about ``1/accuracy``); each value is one of the group's prices.
    Groups without a priced row are absent."""
    p = F.col(price)
    q = F.percentile_approx(p, [0.25, 0.5, 0.75], accuracy)
    return (df.where(p.isNotNull()).groupBy(*keys)
            .agg(F.count(p).alias("cnt"), q.alias("_q"))
            .select(*keys, "cnt", *[F.col("_q")[i].cast(PRICE).alias(n) for i, n in enumerate(["p25", "p50", "p75"])]))


def quartile_sketches(df: DataFrame, part: str, keys: list[str] = PRODUCT_KEY, price: str = "pricem", size: int = SKETCH_SIZE) -> DataFrame:
    """Per group and ``part`` a mergeable summary of the priced rows and their number."""
    p = F.col(price)
    return (df.where(p.isNotNull()).groupBy(part, *keys)
            .agg(F.kll_sketch_agg_double(p.cast("double"), size).alias("prices"), F.count(F.lit(1)).alias("cnt")))


def merge_quartile_sketches(sketches: DataFrame, keys: list[str] = PRODUCT_KEY, size: int = SKETCH_SIZE) -> DataFrame:
    """p25, p50 and p75 of each group from the summaries of its parts, the
    number of parts (``days``) and of prices. Each value is one of the prices."""
    merged = sketches.groupBy(*keys).agg(F.kll_merge_agg_double("prices", size).alias("prices"), F.count(F.lit(1)).alias("days"),
                                         F.sum("cnt").alias("cnt"))
    return merged.select(*keys, "days", "cnt", *[F.kll_sketch_get_quantile_double("prices", F.lit(p)).cast(PRICE).alias(name)
                                                 for p, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"))])


def mean_partials(df: DataFrame, keys: list[str], value: str, part: str) -> DataFrame:
    """Per-``part`` (sum, count) partials of ``value``: the mergeable state of a mean."""
    v = F.col(value)
    return df.groupBy(part, *keys).agg(F.sum(v).alias("price_sum"), F.count(v).alias("price_cnt"))


def merge_mean_partials(partials: DataFrame, keys: list[str]) -> DataFrame:
    """Merges (sum, count) partials of any split into the mean per group."""
    merged = partials.groupBy(*keys).agg(F.sum("price_sum").alias("price_sum"),
                                          F.sum("price_cnt").alias("price_cnt"))
    return merged.withColumn(
        "mean_price", F.when(F.col("price_cnt") > 0, F.col("price_sum").cast("double") / F.col("price_cnt")))


def period_change(df: DataFrame, keys: list[str], date: str, values: list[str], months: int,
                  how: str) -> DataFrame:
    """Joins each row to the same key ``months`` months earlier. ``how`` is
    'inner' (rows without a comparison drop) or 'left' (previous value 0)."""
    prev = df.select(*keys, F.col(date).alias("_then"), *[F.col(v).alias(f"_prev_{v}") for v in values])
    joined = df.withColumn("_then", F.add_months(date, -months)).join(prev, [*keys, "_then"], how).drop("_then")
    for v in values:
        joined = joined.withColumn(f"_prev_{v}", F.coalesce(F.col(f"_prev_{v}"), F.lit(0)))
    return joined


def official_price_change(prices: DataFrame, ext: DataFrame, result_type: str = "decimal(5,4)") -> DataFrame:
    """Average taxed and untaxed price per product and issue date, with
    month-on-month (rows without last month drop) and year-on-year (missing
    year counts as 0) ratios to the current price."""
    from tessera.functions.dates import utc_date

    keys = ["name", "spec", "unit", "areacode"]
    joined = prices.select("id", *keys, utc_date("issuedate").alias("issue_date")).join(
        ext.select(F.col("pid").alias("id"), "tax_price", "no_tax_price"), "id")
    zero = F.lit(0).cast(PRICE)
    # The daily averages feed three branches (current, a month and a year
    # earlier); computing them once keeps the raw tables to a single scan.
    daily = materialize(joined.groupBy(*keys, "issue_date").agg(
        *[F.round(F.sum(F.coalesce(c, zero)) / F.count(F.lit(1)), 4).cast("decimal(18,4)").alias(name)
          for c, name in (("tax_price", "avg_tax"), ("no_tax_price", "avg_notax"))]))
    vals = ["avg_tax", "avg_notax"]
    month = period_change(daily, keys, "issue_date", vals, 1, "inner")
    month = month.select(*keys, "issue_date", *vals,
                         *[F.col(f"_prev_{v}").alias(f"_m_{v}") for v in vals])
    prev_year = daily.select(*keys, F.col("issue_date").alias("_then"), *[F.col(v).alias(f"_y_{v}") for v in vals])
    both = month.withColumn("_then", F.add_months("issue_date", -12)).join(prev_year, [*keys, "_then"], "left")

    def ratio(v, tag):
        prev = F.coalesce(F.col(f"_{tag}_{v}"), F.lit(0).cast("decimal(18,4)"))
        return change_ratio(F.col(v), prev, "current", result_type)

    return both.select(*keys, "issue_date", *vals,
                       ratio("avg_tax", "m").alias("mom_tax"), ratio("avg_tax", "y").alias("yoy_tax"),
                       ratio("avg_notax", "m").alias("mom_notax"), ratio("avg_notax", "y").alias("yoy_notax"))


# Key of a scraped steel product.
STEEL_KEY = ["name", "texture", "specification", "city", "warehouse", "plant", "supplier"]


def daily_price_change(current: DataFrame, previous_day: DataFrame, previous_month: DataFrame,
                       keys: list[str] = STEEL_KEY, price: str = "price") -> DataFrame:
    """Each current row against every matching row of the previous day and of
    the same day a month earlier. Keys match with NULL equal to NULL and to a
    single space. Ratios are to the earlier price; NULL prices count as 0, and
    the month ratio is NULL when the current price is NULL."""
    def keyed(df, tag):
        return df.select(*[F.coalesce(F.col(k), F.lit(" ")).alias(f"_k{i}") for i, k in enumerate(keys)],
                         F.col(price).alias(tag))

    jk = [f"_k{i}" for i in range(len(keys))]
    cur = current.select(*keys, F.col(price).alias("_cur"),
                         *[F.coalesce(F.col(k), F.lit(" ")).alias(f"_k{i}") for i, k in enumerate(keys)])
    joined = cur.join(keyed(previous_day, "_day"), jk, "left").join(keyed(previous_month, "_month"), jk, "left")
    zero = F.lit(0).cast(PRICE)
    cur0 = F.coalesce(F.col("_cur"), zero)
    day0 = F.coalesce(F.col("_day"), zero)
    month0 = F.coalesce(F.col("_month"), zero)
    month_ratio = F.when(F.col("_cur").isNotNull(), change_ratio(F.col("_cur"), month0, "previous", PRICE))
    return joined.select(*keys, cur0.alias("price"), day0.alias("prev_day_price"),
                         month0.alias("prev_month_price"),
                         change_ratio(cur0, day0, "previous", PRICE).alias("day_ratio"),
                         month_ratio.alias("month_ratio"))


def chained_price_index(prices: DataFrame, group: str, product: list[str]) -> DataFrame:
    """Rows (``group``, month, matched, price_index) for every month in which a group has prices.

    Each month is compared with the group's previous month with prices, over the ``matched`` products priced in both,
    by the geometric mean of their price ratios; without such products the index stays. A product with a NULL part
    never matches. ``prices`` has the columns month and pricem; a product's price in a month is their mean."""
    means = prices.groupBy(group, *product, "month").agg((F.sum("pricem").cast("double") / F.count("pricem")).alias("price"))
    by_product, by_group = Window.partitionBy(group, *product).orderBy("month"), Window.partitionBy(group).orderBy("month")
    before = F.lag(F.struct("month", "price")).over(by_product)
    changes = (means.withColumn("before", before).where(F.col("before").isNotNull() & _all_present(product))
               .groupBy(group, "month", F.col("before.month").alias("previous"))
               .agg(F.count("*").alias("matched"), F.avg(F.ln(F.col("price") / F.col("before.price"))).alias("change")))
    months = means.select(group, "month").distinct().withColumn("previous", F.lag("month").over(by_group))
    return (months.join(changes, [group, "month", "previous"], "left")
            .select(group, "month", F.coalesce("matched", F.lit(0)).alias("matched"),
                    (100 * F.exp(F.sum(F.coalesce("change", F.lit(0.0))).over(by_group))).alias("price_index")))


def price_estimates(wanted: DataFrame, priced: DataFrame) -> DataFrame:
    """Rows (id, pricem, estimate): the geometric mean price of the rows with another id in the first of a row's
    ``levels`` that has any.

    ``levels`` is an array of group names from narrow to wide, on both sides; NULL names no group. Logarithms are
    summed as whole millionths: a group's sum less the own part of an id is then exactly the sum of the others, so
    that no price has an influence on its own estimate, and no group needs to be gathered."""
    log = F.round(F.ln(F.col("pricem").cast("double")) * LOG_SCALE).cast("bigint")
    own = (priced.select("id", F.explode("levels").alias("level"), log.alias("log")).where(F.col("level").isNotNull())
           .groupBy("id", "level").agg(F.sum("log").alias("own_log"), F.count("*").alias("own_n")))
    own = materialize(own)
    totals = materialize(own.groupBy("level").agg(F.sum("own_log").alias("log"), F.sum("own_n").alias("n")))
    others = F.col("n") - F.coalesce("own_n", F.lit(0))
    mean = (F.col("log") - F.coalesce("own_log", F.lit(0))) / others / LOG_SCALE
    found = (wanted.select("id", F.posexplode("levels").alias("width", "level")).distinct().join(totals, "level")
             .join(own, ["id", "level"], "left").where(others > 0)
             .groupBy("id").agg(F.min_by(F.exp(mean), "width").alias("estimate")))
    return wanted.select("id", "pricem").join(found, "id", "left")
