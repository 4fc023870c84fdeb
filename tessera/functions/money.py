"""Decimal money expressions: masking and change ratios."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE = "decimal(14,4)"


def mask_price(price: Column, rate, zero_to: int | None = None, null_to: int | None = None) -> Column:
    """``(p * rate + 100) / 100`` as decimal(14,4), rounded half up.

    ``zero_to`` / ``null_to`` replace a zero / NULL input with a constant result.
    The mask is linear and reversible: it hides nothing from whoever knows the rate.
    """
    r = F.lit(Decimal(str(rate)))
    masked = ((price * r + F.lit(100)) / F.lit(100)).cast(PRICE)
    out = masked
    if zero_to is not None:
        out = F.when(price == 0, F.lit(Decimal(zero_to)).cast(PRICE)).otherwise(out)
    if null_to is not None:
        out = F.when(price.isNull(), F.lit(Decimal(null_to)).cast(PRICE)).otherwise(out)
    return out


def change_ratio(cur: Column, prev: Column, denominator: str, result_type: str) -> Column:
    """Change of ``cur`` against ``prev`` with the warehouse's zero rules:
    both 0 -> 0, only ``cur`` 0 -> -1, only ``prev`` 0 -> 1, otherwise
    ``(cur - prev) / cur`` or ``/ prev`` (``denominator``), rounded half up to
    ``result_type`` and NULL when it does not fit. NULL inputs give NULL."""
    base = cur if denominator == "current" else prev
    ratio = ((cur - prev) / base).try_cast(result_type)
    return (F.when((cur == 0) & (prev == 0), F.lit(0).cast(result_type))
            .when(cur == 0, F.lit(-1).cast(result_type))
            .when(prev == 0, F.lit(1).cast(result_type))
            .otherwise(ratio))
