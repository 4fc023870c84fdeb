"""Price marts: outliers, bands, histograms, ranges and change ratios."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.dates import utc_date
from tessera.operators import prices as P
from tessera.operators.history import latest_per_key
from tessera.operators.ranking import dense_ids
from tessera.operators.reshape import explode_list
from tessera.plans.common import business_day
from tessera.plans.loads import clean_steel_feed_day
from tessera.plans.masterdata import areas_on, with_city_code
from tessera.session import use_utc
from tessera.sources.tables import load, read_day, read_until, shift_day, as_date

QUOTES = "material_quotes"


def quote_outliers(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Day D's quotes in the tracked categories whose price lies outside its
    product's Tukey fences (flags ignored; repeated rows count), with both fences."""
    day = business_day(spark, root, QUOTES, day)
    quotes = read_day(spark, root, QUOTES, day).where(F.col("cid").isin(P.TRACKED_CATEGORIES))
    flagged = P.price_outliers(quotes, P.PRODUCT_KEY, "pricem")
    return flagged.select(
        "id", "code", *P.PRODUCT_KEY, F.col("pricem").alias("price"),
        *[F.col(c).cast("double").alias(c) for c in ("q1", "q3", "lower_fence", "upper_fence")],
        "etl_dt")


def quotes_without_outliers(spark: SparkSession, root: str, day: str | None = None,
                            flagged: DataFrame | None = None) -> DataFrame:
    """Day D's quote snapshot without any quote whose material code was
    flagged (``flagged``: D's outliers, if already written)."""
    day = business_day(spark, root, QUOTES, day)
    flagged = flagged if flagged is not None else quote_outliers(spark, root, day)
    return P.remove_flagged(read_day(spark, root, QUOTES, day), flagged, "code")


def _active_day(spark, root, day):
    return P.active_quotes(read_day(spark, root, QUOTES, day))


def price_bands(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Per product: price statistics of D's active quotes and three normal bands."""
    day = business_day(spark, root, QUOTES, day)
    return P.price_bands(_active_day(spark, root, day))


def price_histogram(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Per product: an equal-width five-bin histogram of D's active prices."""
    day = business_day(spark, root, QUOTES, day)
    return P.price_histogram(_active_day(spark, root, day))


def daily_price_ranges(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Per load day up to D and product: min and max active price (the daily
    updates of the price-range table)."""
    day = business_day(spark, root, QUOTES, day)
    active = P.active_quotes(read_until(spark, root, QUOTES, day))
    return P.price_range(active, [*P.PRODUCT_KEY, "etl_dt"])


def price_range_upsert(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """The keyed price-range table after upserting every day's ranges up to D
    in day order: per product, the range of its latest active day.

    Replaying the upserts is equivalent to keeping, per key, the update of
    the greatest day; ``max_by`` computes that with partial aggregation."""
    ranges = daily_price_ranges(spark, root, day)
    latest = F.max_by(F.struct("min_price", "max_price", "etl_dt"), "etl_dt")
    return (ranges.groupBy(*P.PRODUCT_KEY).agg(latest.alias("_l"))
            .select(*P.PRODUCT_KEY, "_l.min_price", "_l.max_price", F.col("_l.etl_dt").alias("last_day")))


def category_unit_range(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Price range per leaf category and unit; the category is named only when
    the unit is one of its allowed units."""
    day = business_day(spark, root, QUOTES, day)
    quotes = P.active_quotes(read_day(spark, root, QUOTES, day), categories=None, exclude_source=None)
    code = F.col("code")
    ranges = (quotes.withColumn("category_code", F.when(code.isNotNull() & (code != ""), F.substring(code, 1, 6)))
              .groupBy("category_code", "unit")
              .agg(F.min("pricem").alias("min_price"), F.max("pricem").alias("max_price"),
                   F.count(F.lit(1)).alias("cnt")))
    leaves = load(spark, root, "categories", ["id", "code", "name", "is_leaf", "units"]).where(F.col("is_leaf") == "1")
    allowed = (explode_list(leaves, "units", ";", "unit")
               .groupBy(F.col("code").alias("category_code"), "unit")
               .agg(F.min_by("name", "id").alias("category_name")))
    return (ranges.join(allowed, ["category_code", "unit"], "left")
            .select("category_code", "unit", "category_name", "min_price", "max_price", "cnt"))


def approx_price_quartiles(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Approximate p25, median and p75 per product of D's active quotes."""
    day = business_day(spark, root, QUOTES, day)
    return P.approx_quartiles(_active_day(spark, root, day))


def daily_quartile_sketches(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Per load day up to D and product: a mergeable summary of the active
    prices, to be kept partitioned by load day."""
    day = business_day(spark, root, QUOTES, day)
    active = P.active_quotes(read_until(spark, root, QUOTES, day), categories=None, exclude_source=None)
    return P.quartile_sketches(active, "etl_dt")


def price_quartiles_to_date(spark: SparkSession, root: str, day: str | None = None, sketches: DataFrame | None = None) -> DataFrame:
    """Approximate price quartiles per product over all load days up to D,
    merged from the daily summaries (``sketches``, if already written)."""
    return P.merge_quartile_sketches(sketches if sketches is not None else daily_quartile_sketches(spark, root, day))


def latest_official_prices(prices: DataFrame, day: str) -> DataFrame:
    """Mean price of the latest issue up to D per region, material and unit."""
    issued = prices.where(F.col("pricem") > 0).withColumn("issue_date", utc_date("issuedate")).where(F.col("issue_date") <= F.lit(as_date(day)))
    means = issued.groupBy("region", "name", "unit", "issue_date").agg((F.sum("pricem").cast("double") / F.count("pricem")).alias("official_price"))
    return latest_per_key(means, ["region", "name", "unit"], "issue_date")


def market_official_gap(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """What suppliers ask compared with the latest official price of the same
    material, unit and province as of D. Of every quote its newest state up to
    D counts, if it is active and its city is known."""
    day = business_day(spark, root, "gov_prices", day)
    official = latest_official_prices(read_until(spark, root, "gov_prices", day, columns=["region", "name", "unit", "pricem", "issuedate", "etl_dt"]), day)
    states = latest_per_key(read_until(spark, root, QUOTES, day, columns=["id", "stdname", "unit", "pricem", "city", "isdeleted", "isaudit", "etl_dt"]),
                            ["id"], "etl_dt")
    active = P.active_quotes(states, categories=None, exclude_source=None).where(F.col("pricem") > 0)
    areas = areas_on(spark, root, day)
    market = (with_city_code(active, areas, "area_cd").where(F.col("area_cd").isNotNull())
              .groupBy(F.col("stdname").alias("name"), "unit", F.substring("area_cd", 1, 2).alias("province"))
              .agg(F.count(F.lit(1)).alias("quotes"), (F.sum("pricem").cast("double") / F.count("pricem")).alias("market_price")))
    provinces = areas.where(F.col("web_code").isNotNull()).groupBy(F.col("web_code").alias("region")).agg(F.min("region_code").alias("province"))
    gap = (F.col("market_price") - F.col("official_price")) / F.col("official_price")
    return official.join(provinces, "region", "left").join(market, ["name", "unit", "province"], "left").select(
        "region", "name", "unit", "issue_date", "official_price", F.coalesce("quotes", F.lit(0)).alias("quotes"), "market_price", gap.alias("gap"))


def daily_mean_partials(spark: SparkSession, root: str) -> DataFrame:
    """Per load day and product: (sum, count) of active prices, the mergeable
    partials kept partitioned by load day."""
    use_utc(spark)
    active = P.active_quotes(load(spark, root, QUOTES), categories=None, exclude_source=None)
    return P.mean_partials(active, P.PRODUCT_KEY, "pricem", "etl_dt")


def mergeable_mean_price(spark: SparkSession, root: str) -> DataFrame:
    """Mean active price per product over all load days, merged from the daily partials."""
    merged = P.merge_mean_partials(daily_mean_partials(spark, root), P.PRODUCT_KEY)
    return merged.select(*P.PRODUCT_KEY, F.col("price_sum").cast("decimal(24,4)").alias("price_sum"),
                         "price_cnt", "mean_price")


def feature_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """Distinct non-blank feature texts numbered 1..n in byte order."""
    use_utc(spark)
    f = F.col("features")
    values = load(spark, root, QUOTES, ["features"]).where(f.isNotNull() & (f != "")).distinct()
    return dense_ids(values, "features", "feature_id").select("feature_id", "features")


def official_price_change(spark: SparkSession, root: str) -> DataFrame:
    """Average official prices per product and issue date with month-on-month
    and year-on-year change ratios."""
    use_utc(spark)
    prices = load(spark, root, "gov_prices", ["id", "name", "spec", "unit", "areacode", "issuedate"])
    ext = load(spark, root, "gov_price_ext", ["pid", "tax_price", "no_tax_price"])
    return P.official_price_change(prices, ext)


def steel_price_change(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Scraped steel prices of D against the previous day and a month earlier."""
    from tessera.plans.loads import steel_day
    day = steel_day(spark, root, day)
    month_ago = F.add_months(F.lit(as_date(day)), -1)
    prev_month = spark.range(1).select(month_ago.cast("string")).first()[0]
    return P.daily_price_change(clean_steel_feed_day(spark, root, day),
                                clean_steel_feed_day(spark, root, shift_day(day, -1)),
                                clean_steel_feed_day(spark, root, prev_month))


def publication_calendar(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Per publishing area and year: months with a day-5 issue and quarters with a day-15 issue."""
    from tessera.operators.history import snapshot_as_of
    day = business_day(spark, root, "gov_prices", day)
    areas = (snapshot_as_of(load(spark, root, "areas", ["id", "region_code", "name", "is_gov", "start_dt", "end_dt"]), day)
             .where((F.col("is_gov") == 1) & F.length("region_code").isin(2, 6))
             .select(F.col("id").alias("area_id"), "region_code", "name").distinct())
    issues = (load(spark, root, "gov_prices", ["areacode", "issuedate"])
              .select(F.col("areacode").alias("region_code"), utc_date("issuedate").alias("d")).distinct())
    d = F.col("d")
    flags = issues.groupBy("region_code", F.year(d).alias("year")).agg(
        *[F.max(F.when((F.month(d) == m) & (F.dayofmonth(d) == 5), 1).otherwise(0)).alias(f"m{m}") for m in range(1, 13)],
        *[F.max(F.when((F.quarter(d) == q) & (F.dayofmonth(d) == 15), 1).otherwise(0)).alias(f"q{q}") for q in range(1, 5)])
    cols = [f"m{m}" for m in range(1, 13)] + [f"q{q}" for q in range(1, 5)]
    return (areas.join(flags, "region_code", "left")
            .select("area_id", "region_code", "name", F.col("year").cast("int"),
                    *[F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c) for c in cols]))


def official_price_index(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Monthly price index per material category, chained over the products priced in neighbouring months; 100 at the start."""
    day = business_day(spark, root, "gov_prices", day)
    issued = read_until(spark, root, "gov_prices", day, columns=["name", "spec", "unit", "areacode", "code10", "pricem", "issuedate", "etl_dt"])
    issue_date = utc_date("issuedate")
    return P.chained_price_index(
        issued.where((F.col("pricem") > 0) & (issue_date <= F.lit(as_date(day))))
        .withColumns({"cid": F.substring("code10", 1, 2), "month": F.trunc(issue_date, "month")}), "cid", ["name", "spec", "unit", "areacode"])


def quote_price_estimates(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """A market price for every active quote of D, estimated from other quotes up to D: those of the same
    standard name, else of the same sub-category, else all."""
    day = business_day(spark, root, QUOTES, day)
    columns = ["id", "stdname", "subcid", "pricem", "isdeleted", "isaudit", "etl_dt"]
    active = F.coalesce((F.col("isdeleted") == "0") & (F.col("isaudit") == "1"), F.lit(False))
    levels = [F.concat(F.lit("name:"), "stdname"), F.concat(F.lit("category:"), "subcid"), F.lit("all")]
    priced = read_until(spark, root, QUOTES, day, columns=columns).where(F.col("pricem") > 0)
    wanted = P.active_quotes(read_day(spark, root, QUOTES, day), categories=None, exclude_source=None).distinct()
    return P.price_estimates(wanted.withColumn("levels", F.array(*levels)),
                             priced.withColumn("levels", F.array(F.when(active, levels[0]), *levels[1:])))
