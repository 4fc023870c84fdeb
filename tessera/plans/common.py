"""Helpers shared by the job modules."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tessera.session import use_utc
from tessera.sources.tables import latest_load_day


def business_day(spark: SparkSession, root: str, table: str, day: str | None) -> str:
    """``day`` or, when omitted, the newest load day of ``table``; also pins
    the session to UTC, the time zone all warehouse days are defined in."""
    use_utc(spark)
    return str(day) if day else latest_load_day(spark, root, table)
