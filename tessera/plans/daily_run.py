"""The nightly run: every daily job for business day D, in dependency order.

Raw loads and snapshots come first, then the histories, the conformed master
data, the marts, the quality ledgers and finally the exports. Each job's
result is written with an idempotent sink, so rerunning a day replaces that
day's rows and nothing else. Tables live in one catalog database whose files
are below ``location``.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans import clickstream, exports, loads, masterdata, members, prices, quality, search
from tessera.operators import history
from tessera.operators.cells import merge_cell_versions
from tessera.operators.history import upsert_by_key
from tessera.plans.common import business_day
from tessera.session import run_dir
from tessera.sinks import catalog as K
from tessera.sinks import jdbc
from tessera.sinks.stores import write_cells, write_documents
from tessera.sources.tables import load, shift_day

QUOTES = "material_quotes"


def _ranges_since(spark: SparkSession, root: str, first: str, day: str) -> DataFrame:
    """Per product, the price range of its latest load day from ``first`` to D, in the shape of the keyed range table."""
    ranges = prices.daily_price_ranges(spark, root, day).where(F.col("etl_dt") >= first)
    return history.latest_per_key(ranges, prices.P.PRODUCT_KEY, "etl_dt").withColumnRenamed("etl_dt", "last_day")


def _with_day(df: DataFrame, day: str) -> DataFrame:
    return df if "etl_dt" in df.columns else df.withColumn("etl_dt", F.lit(day))


class _Run:
    def __init__(self, spark: SparkSession, root: str, day: str, location: str, database: str):
        self.spark, self.root, self.day, self.location, self.db = spark, root, day, location, database
        self.tables: list[str] = []
        self.parts: dict[str, list[str]] = {}
        self._lock = threading.Lock()

    def name(self, table: str) -> str:
        return f"{self.db}.{table}"

    def _ensure(self, df: DataFrame, table: str, parts: list[str]) -> str:
        name = self.name(table)
        with self._lock:
            K.ensure_table(df, name, f"{self.location}/{table}", parts)
            self.tables.append(table)
            self.parts[table] = parts
        return name

    def partials(self, table: str, backfill: Callable[[], DataFrame], today: Callable[[], DataFrame]) -> None:
        """Day-partitioned partials: the first run writes every load day up to D
        in one pass; later runs add the load days since the last run and
        replace partition D."""
        name = self.name(table)
        if self.spark.catalog.tableExists(name):
            skipped = backfill().where((F.col("etl_dt") > self.newest(table, "etl_dt")) & (F.col("etl_dt") < self.day))
            K.replace_slices(skipped, name, {}, ["etl_dt"])
            self.partition(table, today())
            return
        df = backfill()
        location = f"{self.location}/{table}/v_{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").partitionBy("etl_dt").parquet(location)
        with self._lock:
            K.ensure_table(df, name, location, ["etl_dt"])
            self.tables.append(table)
            self.parts[table] = ["etl_dt"]
        self.spark.sql(f"MSCK REPAIR TABLE {name}")

    def current(self, table: str) -> DataFrame:
        """The current version of a history table written by this run."""
        return self.spark.table(self.name(table))

    def newest(self, table: str, column: str) -> str:
        """The newest day in ``column``, or a day before all others if the table is empty."""
        return str(self.current(table).agg(F.max(column)).first()[0] or "0001-01-01")

    def read(self, table: str, keep: tuple[str, ...] | list[str] = ()) -> DataFrame:
        """Day D's rows of a table written earlier in this run, without its
        partition columns (except ``keep``), so later steps consume earlier outputs."""
        df = self.spark.table(self.name(table)).where(F.col("etl_dt") == self.day)
        return df.drop(*[c for c in self.parts.get(table, []) if c not in keep and c != "etl_dt"])

    def partition(self, table: str, df: DataFrame, extra: dict | None = None) -> None:
        """Replace partition D (and the ``extra`` sub-partition) of ``table``."""
        df = _with_day(df, self.day)
        spec = {"etl_dt": self.day, **(extra or {})}
        for k, v in (extra or {}).items():
            if k not in df.columns:
                df = df.withColumn(k, F.lit(v))
        name = self._ensure(df, table, list(spec))
        K.replace_partition(df, name, spec)

    def snapshot(self, table: str, df: DataFrame) -> None:
        name = self._ensure(df, table, ["etl_dt"])
        held = [row.partition.removeprefix("etl_dt=") for row in self.spark.sql(f"SHOW PARTITIONS {name}").collect()]
        previous = max((day for day in held if day < self.day), default=shift_day(self.day, -1))
        K.rolling_snapshot(df, name, self.day, previous)

    def slices(self, table: str, df: DataFrame, dynamic: list[str]) -> None:
        df = _with_day(df, self.day)
        name = self._ensure(df, table, ["etl_dt", *dynamic])
        K.replace_slices(df, name, {"etl_dt": self.day}, dynamic)

    def regions(self, table: str, df: DataFrame) -> None:
        """Empties and reloads every region; rows without one go to the region 'unknown'."""
        df = df.withColumn("region", F.coalesce(F.nullif("region", F.lit("")), F.lit("unknown")))
        K.reload_slices(df, self._ensure(df, table, ["region"]), "region")

    def whole(self, table: str, df: DataFrame) -> None:
        name = self._ensure(df, table, [])
        K.replace_table(df, name)

    def version(self, table: str, df: DataFrame) -> None:
        K.write_version(df, self.name(table), f"{self.location}/{table}")
        with self._lock:
            self.tables.append(table)

    def keyed(self, table: str, full: Callable[[], DataFrame], updates: Callable[[str], DataFrame],
              keys: list[str]) -> None:
        """Upserts the rows of every load day since the last run into a keyed
        table (NULL keys match NULL): a new version is written and switched
        to; the first run builds it whole. ``updates`` takes the newest day
        already held."""
        if not self.spark.catalog.tableExists(self.name(table)):
            self.version(table, full())
            return
        self.version(table, upsert_by_key(self.current(table), updates(self.newest(table, "last_day")), keys))

    def cell_versions(self, table: str, puts: Callable[[str], DataFrame], max_versions: int = 3) -> None:
        """Puts the cells of every load day since the last run into the
        versioned cell store, keeping the newest versions. ``puts`` takes the
        first day wanted."""
        if not self.spark.catalog.tableExists(self.name(table)):
            self.version(table, puts("0001-01-01"))
            return
        self.version(table, merge_cell_versions(self.current(table), puts(self.newest(table, "version")), max_versions))

    def history(self, table: str, source: str, full: Callable[[], DataFrame], delta: Callable[[str], DataFrame],
                keys: list[str]) -> None:
        """Merges the delta of every load day of ``source`` since the last run,
        in day order, into the current history version and switches to the
        result; the first run builds the history from all deltas up to D. A
        day older than the newest merged day is rejected."""
        if not self.spark.catalog.tableExists(self.name(table)):
            self.version(table, full())
            return
        history.check_merge_day(self.current(table), self.day)
        late = (F.col("etl_dt") > self.newest(table, "start_dt")) & (F.col("etl_dt") < self.day)
        skipped = load(self.spark, self.root, source, ["etl_dt"]).where(late).distinct().collect()
        for day in [*sorted(row.etl_dt for row in skipped), self.day]:
            self.version(table, history.scd2_merge(self.current(table), delta(day), keys, day))


def _run_chain(chain: list[Callable[[], None]]) -> None:
    for step in chain:
        step()


def _run_concurrently(chains: list[list[Callable[[], None]]], workers: int = 6) -> None:
    """Runs independent chains of steps from several driver threads; the
    first failure is raised after all started chains finish."""
    with ThreadPoolExecutor(max_workers=workers) as pool:
        for future in [pool.submit(_run_chain, c) for c in chains]:
            future.result()


def publish(r: "_Run", url: str, props: dict | None = None, quote: str = '"',
            day_type: str = "VARCHAR(10)") -> None:
    """Publishes D's marts to the serving database: whole marts are replaced,
    the category ranges are emptied and reloaded keeping the table definition,
    day-keyed marts have day D deleted and appended (so a rerun leaves one
    copy), unmatched suppliers are appended for registry lookups, and the
    day's price ranges are upserted into the keyed range table."""
    props = dict(props or {})
    day_props = {**props, "createTableColumnTypes": f"etl_dt {day_type}"}
    jdbc.jdbc_overwrite(r.read("price_bands"), url, "price_bands", props)
    jdbc.jdbc_overwrite(r.read("price_histogram"), url, "price_histogram", props)
    jdbc.jdbc_overwrite(r.read("package_report"), url, "package_report", props)
    jdbc.jdbc_overwrite(r.spark.table(r.name("publication_calendar")), url, "publication_calendar", props)
    jdbc.jdbc_reload(r.read("category_unit_range").drop("etl_dt"), url, "category_unit_range", props)
    jdbc.jdbc_replace_day(r.read("quote_outliers"), url, "quote_outliers", "etl_dt", r.day, day_props, quote=quote)
    jdbc.jdbc_replace_day(r.read("top_official_searches"), url, "top_official_searches", "etl_dt", r.day,
                          day_props, quote=quote)
    jdbc.jdbc_append(r.read("unmatched_suppliers"), url, "unmatched_suppliers", props)
    key_props = {**props, "createTableColumnTypes": ", ".join(f"{k} VARCHAR(512)" for k in prices.P.PRODUCT_KEY)}
    jdbc.jdbc_upsert(_ranges_since(r.spark, r.root, r.day, r.day), url, "price_range", prices.P.PRODUCT_KEY, key_props,
                     quote=quote)


def daily_warehouse_run(spark: SparkSession, root: str, day: str | None = None, location: str | None = None,
                        database: str | None = None, mask_rate: str = exports.DEFAULT_MASK_RATE,
                        serving: dict | None = None) -> DataFrame:
    """Runs every daily job for D and returns (table, rows) for each written
    table, counted by Spark from the written tables (for partitioned tables:
    the rows of D). ``serving`` (``url``, optional ``props`` and identifier
    ``quote``) also publishes the marts to a relational serving database."""
    day = business_day(spark, root, QUOTES, day)
    location = location or run_dir(spark, "warehouse")
    database = database or f"tessera_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}/_db'")
    r = _Run(spark, root, day, location, database)
    # Layers run in dependency order; inside a layer, each inner list is a
    # chain of dependent steps, and the chains run concurrently as separate
    # Spark jobs, so small steps do not leave the cluster idle.
    layers: list[list[list[Callable[[], None]]]] = [
        [  # raw loads and snapshots
            [lambda: r.whole("page_labels", loads.load_page_labels(spark, root))],
            [lambda: r.snapshot("quote_snapshot", loads.load_quote_snapshot(spark, root, day))],
            [lambda: r.snapshot("official_prices", loads.load_official_prices_snapshot(spark, root, day)),
             lambda: r.snapshot("official_price_ext", loads.load_official_extension_snapshot(spark, root, day))],
            [lambda: r.partition("search_log", loads.load_search_day(spark, root, day))],
            [lambda: r.partition("orders", loads.load_orders_day(spark, root, day)),
             lambda: r.partition("order_lines", loads.load_order_lines_day(spark, root, day))],
            [lambda: r.partition("web_events", loads.load_web_events_day(spark, root, day)),
             lambda: r.partition("web_event_quarantine", loads.web_events_day(spark, root, day)[1])],
            [lambda: r.partition("mobile_events", loads.load_mobile_events_day(spark, root, day)),
             lambda: r.partition("mobile_event_quarantine", loads.mobile_events_day(spark, root, day)[1])],
            [lambda: r.partition("steel_feed", loads.clean_steel_feed_day(spark, root, day))],
            [lambda: r.partition("shop_delta", loads.incremental_shop_extract(spark, root, day))],
        ],
        [  # histories
            [lambda: r.history("shop_history", masterdata.SHOPS, lambda: masterdata.shop_history_merge(spark, root, day),
                               lambda d: masterdata.shop_delta(spark, root, d), ["id"])],
            [lambda: r.history("registry_history", masterdata.REGISTRY, lambda: masterdata.registry_history_merge(spark, root, day),
                               lambda d: masterdata.registry_delta(spark, root, d), ["search_name"])],
            [lambda: r.history("member_profile_history", members.MEMBERS, lambda: members.member_profile_history(spark, root, day),
                               lambda d: members.member_delta(spark, root, d), ["id"])],
            [lambda: r.history("brand_history", masterdata.BRANDS, lambda: masterdata.brand_dimension_history(spark, root, day),
                               lambda d: masterdata.brand_delta(spark, root, d), ["id"])],
            *[[lambda t=t: r.history(f"{t}_codes", masterdata.CODES, lambda: masterdata.currency_and_status_codes(spark, root, day).where(
                F.col("code_table") == t), lambda d: masterdata.code_delta(spark, root, d, t), ["code"])]
              for t in ("currency", "supplier_status")],
        ],
        [  # conformed master data
            [lambda: r.partition("registry_companies", masterdata.registry_companies(
                spark, root, day, r.current("registry_history")).drop("etl_dt"))],
            [lambda: r.partition("area_snapshot", masterdata.area_snapshot(spark, root, day))],
            [lambda: r.partition("supplier_master", masterdata.supplier_master(
                spark, root, day, r.current("shop_history"), r.current("registry_history")))],
            [lambda: r.partition("person_contacts", masterdata.person_contacts(
                spark, root, day, r.current("shop_history"))),
             lambda: r.partition("company_contacts", masterdata.company_contacts(
                 spark, root, day, r.current("shop_history")))],
            [lambda: r.partition("product_master", masterdata.product_master(spark, root, day)),
             lambda: r.partition("product_brand_ids", masterdata.product_brand_ids(
                 spark, root, day, r.read("product_master"), r.current("brand_history"))),
             lambda: r.partition("product_attributes", masterdata.product_attributes(spark, root, day))],
            [lambda: r.partition("market_price_fact", masterdata.market_price_fact(spark, root, day))],
            [lambda: r.slices("official_price_fact", masterdata.official_price_fact(spark, root, day), ["region"])],
            [lambda: r.partition("material_dimension", masterdata.material_dimension(spark, root, day))],
        ],
        [  # marts
            [lambda: r.partition("quote_outliers", prices.quote_outliers(spark, root, day)),
             lambda: r.partition("quotes_without_outliers",
                                 prices.quotes_without_outliers(spark, root, day, r.read("quote_outliers")))],
            [lambda: r.partition("price_bands", prices.price_bands(spark, root, day)),
             lambda: r.partition("price_histogram", prices.price_histogram(spark, root, day))],
            [lambda: r.partition("category_unit_range", prices.category_unit_range(spark, root, day))],
            [lambda: r.partition("steel_price_change", prices.steel_price_change(spark, root, day))],
            [lambda: r.partials("search_detail", lambda: search.search_details_until(spark, root, day),
                                lambda: search.search_detail(spark, root, day)),
             lambda: r.partition("top_official_searches", search.top_official_searches(
                 spark, root, day, details=r.current("search_detail")))],
            [lambda: r.partials("search_day_counts", lambda: search.search_day_counts(spark, root, day, True),
                                lambda: search.search_day_counts(spark, root, day)),
             lambda: r.partition("search_trailing_counts", search.search_trailing_counts(
                 spark, root, day, r.current("search_day_counts"))),
             lambda: r.partition("search_demand", search.search_demand(
                 spark, root, day, r.current("search_day_counts")))],
            [lambda: r.partition("unified_events", clickstream.unified_events(spark, root, day)),
             lambda: r.partition("event_member_profiles", members.event_member_profiles(
                 spark, root, day, r.read("unified_events"), r.current("member_profile_history"))),
             lambda: r.partition("label_clicks", clickstream.label_clicks(spark, root, day, r.read("unified_events"))),
             lambda: r.partition("page_dwell", clickstream.page_dwell(spark, root, day, r.read("unified_events"))),
             lambda: r.partition("mobile_clicks", clickstream.mobile_clicks(spark, root, day, r.read("unified_events"))),
             lambda: r.partition("package_report",
                                 clickstream.package_conversion_report(spark, root, day, r.read("unified_events")))],
            [lambda: r.partition("package_order_sales", clickstream.package_order_sales(spark, root, day))],
            [lambda: r.keyed("price_range", lambda: prices.price_range_upsert(spark, root, day),
                             lambda first: _ranges_since(spark, root, first, day), prices.P.PRODUCT_KEY)],
            [lambda: r.partials("mean_partials", lambda: prices.daily_mean_partials(spark, root).where(F.col("etl_dt") <= day),
                                lambda: prices.daily_mean_partials(spark, root).where(F.col("etl_dt") == day))],
            [lambda: r.partials("quartile_sketches", lambda: prices.daily_quartile_sketches(spark, root, day),
                                lambda: prices.daily_quartile_sketches(spark, root, day).where(F.col("etl_dt") == day)),
             lambda: r.partition("price_quartiles_to_date", prices.price_quartiles_to_date(
                 spark, root, day, r.current("quartile_sketches").where(F.col("etl_dt") <= day)))],
            [lambda: r.partition("approx_quartiles", prices.approx_price_quartiles(spark, root, day))],
            [lambda: r.whole("feature_dictionary", prices.feature_dictionary(spark, root))],
            [lambda: r.whole("official_price_change", prices.official_price_change(spark, root))],
            [lambda: r.whole("publication_calendar", prices.publication_calendar(spark, root, day))],
            [lambda: r.partition("unmatched_suppliers", masterdata.unmatched_suppliers(
                spark, root, day, r.current("shop_history")))],
            [lambda: r.cell_versions("quote_cell_versions", lambda first: exports.merge_cell_versions(
                spark, root, first=first, last=day))],
        ],
        [  # quality: the shared ledger is written slice by slice, then summarised
            [lambda: r.partition("ledger", quality.supplier_rule_violations(
                spark, root, day, r.read("supplier_master")).drop("table_name"), {"table_name": "supplier"}),
             lambda: r.partition("ledger", quality.product_rule_violations(
                 spark, root, day, r.read("product_master")).drop("table_name"), {"table_name": "product"}),
             lambda: r.partition("ledger", quality.price_rule_violations(
                 spark, root, day, r.read("market_price_fact")).drop("table_name"), {"table_name": "price"}),
             lambda: r.partition("ledger", quality.contact_ledger(
                 spark, root, day, r.read("person_contacts")).drop("table_name"), {"table_name": "contact"}),
             lambda: r.partition("violation_summary", quality.violation_summary(
                 spark, root, day, r.read("ledger", keep=["table_name"])))],
            [lambda: r.partition("violation_worklist", quality.violation_worklist(
                spark, root, day, r.read("supplier_master"), r.read("product_master"), r.read("market_price_fact"), r.read("person_contacts")))],
            [lambda: r.partition("failing_suppliers", quality.failing_supplier_rows(
                spark, root, day, r.read("supplier_master")))],
        ],
    ]
    for layer in layers:
        _run_concurrently(layer)
    if serving:
        publish(r, serving["url"], serving.get("props"), serving.get("quote", '"'))
    # exports to stores outside the catalog
    write_cells(exports.quote_cells_export(spark, root, day), f"{location}/exports/quote_cells")
    write_documents(masterdata.supplier_search_documents(spark, root, day, r.current("shop_history")),
                    f"{location}/exports/supplier_index")
    r.regions("masked_official_prices", exports.masked_official_export(spark, root, day, mask_rate))
    r.regions("masked_official_price_ext", exports.masked_extension_export(spark, root, day, mask_rate))
    counts = None
    for table in dict.fromkeys(r.tables):
        df = spark.table(r.name(table))
        if "etl_dt" in df.columns and table not in ("shop_history", "registry_history"):
            df = df.where(F.col("etl_dt") == day)
        c = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(table).alias("table"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    return counts
