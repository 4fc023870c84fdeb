"""Data-quality ledgers over the conformed tables of day D."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import clean_contact, is_blank, is_integer_text, is_mail
from tessera.operators import quality as Q
from tessera.plans import masterdata as MD
from tessera.plans.common import business_day
from tessera.sources.tables import load

SHOPS = "shop_changes"


def supplier_rule_violations(spark: SparkSession, root: str, day: str | None = None,
                             master: DataFrame | None = None) -> DataFrame:
    """Ledger rows for suppliers without legal representative, status or
    resolved city (``master``: D's supplier master, if already built)."""
    day = business_day(spark, root, SHOPS, day)
    master = master if master is not None else MD.supplier_master(spark, root, day)
    return Q.violations(master, Q.supplier_rules(), "id", "supplier", day)


def failing_supplier_rows(spark: SparkSession, root: str, day: str | None = None,
                          master: DataFrame | None = None) -> DataFrame:
    """Whole supplier master rows that break at least one supplier rule."""
    day = business_day(spark, root, SHOPS, day)
    master = master if master is not None else MD.supplier_master(spark, root, day)
    return Q.failing_rows(master, Q.supplier_rules())


def product_rule_violations(spark: SparkSession, root: str, day: str | None = None,
                            products: DataFrame | None = None) -> DataFrame:
    """Ledger rows for active products without a material code (E0005)."""
    day = business_day(spark, root, "material_quotes", day)
    products = products if products is not None else MD.product_master(spark, root, day)
    products = products.select("id", "code").distinct()
    return Q.violations(products, {"E0005": is_blank("code")}, "id", "product", day).distinct()


def price_rule_violations(spark: SparkSession, root: str, day: str | None = None,
                          facts: DataFrame | None = None) -> DataFrame:
    """Ledger rows for market prices whose city was not resolved to an area code (E0004)."""
    day = business_day(spark, root, "material_quotes", day)
    facts = (facts if facts is not None else MD.market_price_fact(spark, root, day)).select("id", "area_cd")
    return Q.violations(facts, {"E0004": Q.unresolved_code("area_cd")}, "id", "price", day).distinct()


def _contact_rules():
    v = clean_contact("contact_value")
    ch = F.col("channel_cd")
    integer = is_integer_text(v)
    return {
        "E0006": (ch == "01") & ((F.length(v) != 11) | ~v.startswith("1") | ~integer),
        "E0007": (ch == "02") & (~F.length(v).isin(11, 12) | v.startswith("0") | ~integer),
        "E0008": (ch == "05") & ~integer,
        "E0009": (ch == "06") & ~is_mail(v),
    }


def contact_rule_violations(spark: SparkSession, root: str, day: str | None = None,
                            contacts: DataFrame | None = None) -> DataFrame:
    """Contact persons' mobile, phone, QQ and mail values that break their format rule."""
    day = business_day(spark, root, SHOPS, day)
    contacts = contacts if contacts is not None else MD.person_contacts(spark, root, day)
    return (contacts.select("supplier_id", "channel_cd", "contact_value",
                            F.explode(Q.broken_codes(_contact_rules())).alias("error_id"))
            .withColumn("etl_dt", F.lit(day)))


def contact_ledger(spark: SparkSession, root: str, day: str, contacts: DataFrame | None = None) -> DataFrame:
    """Contact violations in the shared ledger shape."""
    return contact_rule_violations(spark, root, day, contacts).select(
        F.lit("contact").alias("table_name"), F.lit("supplier_id").alias("pk_name"),
        F.col("supplier_id").cast("string").alias("pk_value"), "error_id", "etl_dt")


def violation_worklist(spark: SparkSession, root: str, day: str | None = None, suppliers: DataFrame | None = None,
                       products: DataFrame | None = None, facts: DataFrame | None = None,
                       contacts: DataFrame | None = None) -> DataFrame:
    """Every record that breaks a rule on D, over all checked tables, with the
    rule's description (NULL without one) and, for contacts, the channel. The
    other arguments are D's checked tables, if already written."""
    day = business_day(spark, root, SHOPS, day)
    no_channel = F.lit(None).cast("string")
    ledgers = [rows.select("table_name", "pk_value", no_channel.alias("channel_cd"), "error_id") for rows in (
        supplier_rule_violations(spark, root, day, suppliers), product_rule_violations(spark, root, day, products),
        price_rule_violations(spark, root, day, facts))]
    broken = contact_rule_violations(spark, root, day, contacts).select(
        F.lit("contact").alias("table_name"), F.col("supplier_id").cast("string").alias("pk_value"), "channel_cd", "error_id")
    rows = reduce(DataFrame.unionByName, [*ledgers, broken])
    return rows.join(load(spark, root, "error_definitions"), "error_id", "left").select(
        "table_name", "pk_value", "channel_cd", "error_id", "error_description", F.lit(day).alias("etl_dt"))


def violation_summary(spark: SparkSession, root: str, day: str | None = None,
                      ledger: DataFrame | None = None) -> DataFrame:
    """Violations per checked table and error code on D (``ledger``: D's
    shared ledger, if already written)."""
    day = business_day(spark, root, SHOPS, day)
    if ledger is not None:
        return Q.violation_summary(ledger, day).select("table_name", "error_id", "violations", "etl_dt")
    ledger = (supplier_rule_violations(spark, root, day)
              .unionByName(product_rule_violations(spark, root, day))
              .unionByName(price_rule_violations(spark, root, day))
              .unionByName(contact_ledger(spark, root, day)))
    return Q.violation_summary(ledger, day).select("table_name", "error_id", "violations", "etl_dt")
