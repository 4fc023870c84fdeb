"""tessera: a PySpark library for a layered price-portal data warehouse.

Layers:

* ``sources``   - read raw tables, daily partitions and message logs.
* ``functions`` - column expressions (cleaning, dates, money, URLs, keys).
* ``operators`` - DataFrame -> DataFrame building blocks (history, prices,
  hierarchies, quality rules, wide-column cells, clickstream, CDC).
* ``sinks``     - idempotent writers (partition replace, snapshots, versioned
  tables, JDBC, search documents).
* ``plans``     - the daily jobs: one function per warehouse table, taking
  ``(spark, root, day=None)`` and returning a DataFrame.
* ``streaming`` - Structured Streaming jobs over the message log.
"""

__version__ = "0.1.0"
