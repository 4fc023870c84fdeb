"""Cell stores, search documents and file targets."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_cells(cells: DataFrame, path: str, partitions: int | None = None, fmt: str = "parquet",
                options: dict | None = None) -> None:
    """Writes cells sorted by row key (range-partitioned, so each file holds
    one key range, as a wide-column store's regions do)."""
    n = partitions or int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    out = cells.repartitionByRange(n, "row_key").sortWithinPartitions("row_key", "qualifier")
    w = out.write.mode("overwrite").format(fmt)
    for k, v in (options or {}).items():
        w = w.option(k, v)
    w.save(path)


def write_documents(docs: DataFrame, target: str, fmt: str = "json", options: dict | None = None) -> None:
    """Overwrites a search index with ``(doc_id, doc)`` documents. ``fmt`` and
    ``options`` name a search connector; the default writes JSON files."""
    w = docs.write.mode("overwrite").format(fmt)
    for k, v in (options or {}).items():
        w = w.option(k, v)
    w.save(target)
