"""Conformed master data: registry records, golden suppliers, area lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Registry status texts and their standard status codes.
STATUS_CODES = {"开业": "01", "核准设立": "02", "撤销": "03", "废止": "06", "已告解散": "08", "解散": "08"}
# Currency names that mean the national currency.
NATIONAL_CURRENCY_NAMES = ["元", "元人民币"]
NATIONAL_CURRENCY = "人民币"
TEN_THOUSAND = "万"


def split_amount_currency(text: Column) -> tuple[Column, Column]:
    """Registered capital text as (amount in units of ten thousand, currency):
    the text before the first '万' is the amount, the text after it the currency."""
    pos = F.instr(text, TEN_THOUSAND)
    has_unit = pos > 0
    amount = F.when(has_unit, F.substring(text, F.lit(1), pos - 1).try_cast("decimal(18,2)"))
    after = F.substring(text, pos + 1, F.length(text))
    currency = F.when(has_unit, F.when(after.isin(NATIONAL_CURRENCY_NAMES), F.lit(NATIONAL_CURRENCY))
                      .otherwise(after)).otherwise(text)
    return amount, currency


def status_code(status: Column) -> Column:
    """The standard code of a status text, else the text itself."""
    mapping = F.create_map(*[F.lit(x) for kv in STATUS_CODES.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, status), status)


def code_by_name(areas: DataFrame, code_length: int, name_col: str, out: str) -> DataFrame:
    """Area code per exact name among codes of one length; smallest code wins."""
    return (areas.where(F.length("region_code") == code_length)
            .groupBy(F.col("name").alias(name_col)).agg(F.min("region_code").alias(out)))
