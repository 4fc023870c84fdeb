"""Batch audits of the change log: per-column audit trail and per-minute summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import cdc as C
from tessera.session import use_utc
from tessera.sources.messages import topic_lines


def cdc_column_audit(spark: SparkSession, root: str) -> DataFrame:
    """Before and after values of every column of every change message, and
    the statement of each schema change."""
    use_utc(spark)
    return C.column_audit(topic_lines(spark, root, [C.CREDIT_TOPIC]))


def cdc_batch_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival minute of the change log: entries, bytes, positions and delay."""
    use_utc(spark)
    return C.batch_summary(topic_lines(spark, root, [C.CREDIT_TOPIC]))
