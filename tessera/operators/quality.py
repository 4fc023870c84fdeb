"""Rule-based data quality: ledgers of broken rules, failing rows, summaries.

A rule set maps an error code to a predicate that is true when a row breaks
the rule. The ledger has one row per record and broken rule, built with one
``explode`` over the compacted array of codes, so each record is read once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import has_cjk, is_blank

LEDGER_COLUMNS = ["table_name", "pk_name", "pk_value", "error_id", "etl_dt"]


def broken_codes(rules: dict[str, Column]) -> Column:
    return F.array_compact(F.array(*[F.when(pred, F.lit(code)) for code, pred in rules.items()]))


def violations(df: DataFrame, rules: dict[str, Column], key: str, table: str, day: str) -> DataFrame:
    """One ledger row per record and broken rule."""
    return (df.select(F.col(key).cast("string").alias("pk_value"), F.explode(broken_codes(rules)).alias("error_id"))
            .select(F.lit(table).alias("table_name"), F.lit(key).alias("pk_name"), "pk_value", "error_id",
                    F.lit(day).alias("etl_dt")))


def failing_rows(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Whole rows that break at least one rule."""
    any_broken = F.lit(False)
    for pred in rules.values():
        any_broken = any_broken | F.coalesce(pred, F.lit(False))
    return df.where(any_broken)


def violation_summary(ledger: DataFrame, day: str) -> DataFrame:
    """Violations per checked table and error code."""
    return (ledger.groupBy("table_name", "error_id").agg(F.count(F.lit(1)).alias("violations"))
            .withColumn("etl_dt", F.lit(day)))


def unresolved_code(c: Column | str) -> Column:
    """A code that is blank or still holds place-name text (no lookup matched)."""
    return is_blank(c) | has_cjk(c)


def supplier_rules() -> dict[str, Column]:
    """Rules on the conformed supplier table: legal representative missing
    (E0001), registry status missing (E0003), city not resolved to an area
    code (E0004)."""
    return {
        "E0001": is_blank("corpn"),
        "E0003": is_blank("status_cd"),
        "E0004": unresolved_code("city_cd"),
    }
