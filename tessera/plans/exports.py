"""Exports: wide-column cells of the quote snapshot and masked official prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.keys import md5_key
from tessera.functions.money import mask_price
from tessera.operators import cells as K
from tessera.plans.common import business_day
from tessera.session import use_utc
from tessera.sources.tables import day_start, load, read_day, shift_day

QUOTES = "material_quotes"
MASKED_SINCE = "2018-09-01"  # masked official prices start with this issue date
DEFAULT_MASK_RATE = "0.5"
DEFAULT_SAMPLE_SEED = 7


def quote_cells_export(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Day D's quote snapshot as cells keyed by the MD5 of the quote id."""
    day = business_day(spark, root, QUOTES, day)
    return K.table_to_cells(read_day(spark, root, QUOTES, day), "id")


def merge_cell_versions(spark: SparkSession, root: str, max_versions: int = 3, first: str | None = None,
                        last: str | None = None) -> DataFrame:
    """The versioned cell store after putting every load day's quote cells
    (version = load day); each cell keeps its three newest versions.
    ``first`` and ``last`` bound the load days.

    Every put writes all cells of a quote row, so a cell's versions are its
    row's load days: the newest days are chosen per quote (a window over at
    most one row per load day) before the rows are turned into cells."""
    use_utc(spark)
    quotes = load(spark, root, QUOTES)
    if first:
        quotes = quotes.where(F.col("etl_dt") >= first)
    if last:
        quotes = quotes.where(F.col("etl_dt") <= last)
    quotes = quotes.dropDuplicates(["id", "etl_dt"])
    newest = (quotes.withColumn("_n", F.row_number().over(Window.partitionBy("id").orderBy(F.col("etl_dt").desc())))
              .where(F.col("_n") <= max_versions).drop("_n").withColumn("version", F.to_date("etl_dt")))
    columns = [c for c in quotes.columns]
    cells = K.table_to_cells(newest, "id", columns=columns, extra=["version"])
    return cells.select("row_key", "qualifier", "version", "value")


def lookup_cells(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Batch get of the price and unit cells for the quotes loaded on D-1 and D."""
    day = business_day(spark, root, QUOTES, day)
    store = quote_cells_export(spark, root, day)
    ids = (load(spark, root, QUOTES, ["id", "etl_dt"])
           .where(F.col("etl_dt").isin(shift_day(day, -1), day)).select(md5_key("id").alias("row_key")))
    return K.lookup_cells(store, ids, ["pricem", "unit"]).select("row_key", "pricem", "unit")


def sample_cell_rows(spark: SparkSession, root: str, day: str | None = None, seed: int = DEFAULT_SAMPLE_SEED,
                     fraction: float = 0.5) -> DataFrame:
    """Whole cell rows of D's quote store kept at random with probability
    ``fraction``, reproducible from ``seed``."""
    day = business_day(spark, root, QUOTES, day)
    return K.sample_rows(quote_cells_export(spark, root, day), fraction, seed)


def masked_official_export(spark: SparkSession, root: str, day: str | None = None,
                           rate: str = DEFAULT_MASK_RATE) -> DataFrame:
    """Official prices of D issued since September 2018 with masked prices
    (NULL and 0 become 0), for a per-region test database."""
    day = business_day(spark, root, "gov_prices", day)
    prices = read_day(spark, root, "gov_prices", day).where(F.col("issuedate") >= F.lit(day_start(MASKED_SINCE)))
    masked = mask_price(F.col("pricem"), rate, zero_to=0, null_to=0)
    return prices.select(*[masked.alias(c) if c == "pricem" else F.col(c) for c in prices.columns])


def masked_extension_export(spark: SparkSession, root: str, day: str | None = None,
                            rate: str = DEFAULT_MASK_RATE) -> DataFrame:
    """D's tax extension with masked prices (NULL stays NULL) and the region of
    its official price."""
    day = business_day(spark, root, "gov_prices", day)
    ext = read_day(spark, root, "gov_price_ext", day)
    regions = load(spark, root, "gov_prices", ["id", "region"]).withColumnRenamed("id", "pid")
    return (ext.join(regions, "pid", "left")
            .select("id", "pid", "title", mask_price(F.col("tax_price"), rate).alias("tax_price"),
                    mask_price(F.col("no_tax_price"), rate).alias("no_tax_price"), "vat_rate", "region", "etl_dt"))
