"""Histories, snapshots and conformed master data (suppliers, products, prices, areas)."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.dates import utc_date, valid_until
from tessera.functions.text import clean_contact, normalize_city
from tessera.operators import history as H
from tessera.operators.components import groups_by_shared_values
from tessera.operators.hierarchy import ancestor_paths, parent_and_grandparent
from tessera.operators.masterdata import code_by_name, split_amount_currency, status_code
from tessera.operators.prices import active_quotes
from tessera.operators.reshape import explode_attributes, union_with_lineage, unpivot_channels
from tessera.plans.common import business_day
from tessera.session import materialize, use_utc
from tessera.sources.tables import OPEN_END, as_date, load, read_day, read_until

SHOPS = "shop_changes"
REGISTRY = "registry_changes"
SHOP_COLUMNS = ["id", "eid", "name", "corpn", "province", "city", "regcapital", "regcapitalunit", "isaudit",
                "isdeleted", "contact", "sex", "mobile", "phone", "fax", "mail", "qq", "createon", "updateon"]
REGISTRY_COLUMNS = ["id", "search_name", "company_name", "registered_capital", "status", "tax_reg_num",
                    "organization_code", "enterprise_type"]


# --- histories -----------------------------------------------------------------

def shop_history_merge(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Type-2 history of supplier accounts after merging every daily delta up to D."""
    day = business_day(spark, root, SHOPS, day)
    hist = H.history_from_deltas(read_until(spark, root, SHOPS, day), ["id"], "etl_dt")
    return hist.select(*SHOP_COLUMNS, "start_dt", "end_dt")


def shop_delta(spark: SparkSession, root: str, day: str) -> DataFrame:
    """The supplier delta of load day D (one row per supplier; repeats are copies)."""
    return read_day(spark, root, SHOPS, day).dropDuplicates(["id"]).select(*SHOP_COLUMNS)


def registry_delta(spark: SparkSession, root: str, day: str) -> DataFrame:
    """The registry delta of load day D: per searched name, the lookup with the highest id."""
    rows = read_day(spark, root, REGISTRY, day).select(*REGISTRY_COLUMNS)
    return H.latest_per_key(rows, ["search_name"], "id")


def latest_shops(spark: SparkSession, root: str, day: str, history: DataFrame | None = None) -> DataFrame:
    """Per supplier, the delta row of its newest load day up to D. With the
    supplier ``history`` (as of D) its open versions are read instead of
    every delta, so the cost follows the number of suppliers, not of days."""
    if history is not None:
        return H.open_versions(history).select(
            *SHOP_COLUMNS, F.date_format("start_dt", "yyyy-MM-dd").alias("etl_dt"))
    return H.latest_per_key(read_until(spark, root, SHOPS, day), ["id"], "etl_dt")


def supplier_snapshot(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Supplier accounts as they stood on D: the open version of each supplier.

    Equal to the history's versions valid on D, computed directly as each
    supplier's newest delta row (no window over a supplier's versions)."""
    day = business_day(spark, root, SHOPS, day)
    return (latest_shops(spark, root, day)
            .select(*SHOP_COLUMNS, F.to_date("etl_dt").alias("start_dt"), F.lit(OPEN_END).alias("end_dt")))


def active_suppliers(spark: SparkSession, root: str, day: str, history: DataFrame | None = None) -> DataFrame:
    return latest_shops(spark, root, day, history).where((F.col("isdeleted") == 0) & (F.col("isaudit") == 1))


def registry_history_merge(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Type-2 history of registry records per searched name; the highest lookup
    id of a day is that day's delta row."""
    day = business_day(spark, root, REGISTRY, day)
    daily = H.latest_per_key(read_until(spark, root, REGISTRY, day), ["search_name", "etl_dt"], "id")
    hist = H.history_from_deltas(daily, ["search_name"], "etl_dt")
    return hist.select(*REGISTRY_COLUMNS, "start_dt", "end_dt")


def current_registry(spark: SparkSession, root: str, day: str, history: DataFrame | None = None) -> DataFrame:
    """Per searched name, the newest lookup up to D (highest id within a day);
    from the open versions of the registry ``history`` when given."""
    if history is not None:
        return H.open_versions(history).select(
            *REGISTRY_COLUMNS, F.date_format("start_dt", "yyyy-MM-dd").alias("etl_dt"))
    return H.latest_per_key(read_until(spark, root, REGISTRY, day), ["search_name"], ["etl_dt", "id"])


def registry_companies(spark: SparkSession, root: str, day: str | None = None,
                       history: DataFrame | None = None) -> DataFrame:
    """Current registry records with capital split into amount and currency and
    the status as a standard code."""
    day = business_day(spark, root, REGISTRY, day)
    reg = current_registry(spark, root, day, history)
    amount, currency = split_amount_currency(F.col("registered_capital"))
    return reg.select("search_name", "company_name", amount.alias("reg_amount"), currency.alias("reg_currency"),
                      status_code(F.col("status")).alias("status_cd"), "tax_reg_num", "organization_code",
                      "enterprise_type", "etl_dt")


BRANDS = "brands"
BRAND_COLUMNS = ["id", "name", "grade", "isdeleted", "updateon"]
CODES = "code_names"


def brand_dimension_history(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Type-2 history of material brands after merging every daily delta up to D."""
    day = business_day(spark, root, BRANDS, day)
    hist = H.history_from_deltas(read_until(spark, root, BRANDS, day), ["id"], "etl_dt")
    return hist.select(*BRAND_COLUMNS, "start_dt", "end_dt")


def brand_delta(spark: SparkSession, root: str, day: str) -> DataFrame:
    """The brand delta of load day D (one row per brand; repeats are copies)."""
    return read_day(spark, root, BRANDS, day).dropDuplicates(["id"]).select(*BRAND_COLUMNS)


def brand_names(history: DataFrame) -> DataFrame:
    """Brand names over time: on every day a name belongs to the smallest id
    that carries it, so the intervals of a name don't overlap."""
    return H.disjoint_versions(history.select("name", "id", "grade", "start_dt", "end_dt"), "name", F.col("id"))


def currency_and_status_codes(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Type-2 history of the currency and supplier-status codes up to D."""
    day = business_day(spark, root, CODES, day)
    hist = H.history_from_deltas(read_until(spark, root, CODES, day), ["code_table", "code"], "etl_dt")
    return hist.select("code_table", "code", "name", "start_dt", "end_dt")


def code_delta(spark: SparkSession, root: str, day: str, code_table: str) -> DataFrame:
    """The delta of load day D of one code table."""
    rows = read_day(spark, root, CODES, day).where(F.col("code_table") == code_table)
    return rows.dropDuplicates(["code"]).select("code_table", "code", "name")


# --- areas and categories ----------------------------------------------------------

AREA_COLUMNS = ["id", "region_code", "pid", "name", "is_leaf", "is_gov", "web_code", "start_dt", "end_dt"]


def areas_on(spark: SparkSession, root: str, day: str) -> DataFrame:
    """Distinct area versions valid on D (exact repeated rows count once)."""
    return H.snapshot_as_of(load(spark, root, "areas", AREA_COLUMNS), day).distinct()


def area_snapshot(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """The region hierarchy on D, each area with its parent and grandparent."""
    day = business_day(spark, root, SHOPS, day)
    nodes = areas_on(spark, root, day)
    flat = parent_and_grandparent(nodes, "id", "pid", ("id", "region_code", "name"))
    return flat.select("id", "region_code", "name", "is_leaf", "is_gov",
                       F.col("_parent.id").alias("parent_id"), F.col("_parent.region_code").alias("parent_code"),
                       F.col("_parent.name").alias("parent_name"), F.col("_grand.id").alias("grand_id"),
                       F.col("_grand.region_code").alias("grand_code"), F.col("_grand.name").alias("grand_name"))


def area_ancestor_paths(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Full ancestor path of every area valid on D, to any depth."""
    day = business_day(spark, root, SHOPS, day)
    nodes = H.latest_per_key(areas_on(spark, root, day).select("id", "pid", "region_code", "name", "start_dt"),
                             ["id"], "start_dt")
    nodes = nodes.select("id", "pid", "region_code", F.coalesce("name", F.lit("")).alias("name"))
    paths = ancestor_paths(nodes, "id", "pid", ["region_code", "name"])
    return paths.select("id", "depth", F.col("root_key").alias("root_id"),
                        F.col("path_region_code").alias("path_codes"), F.col("path_name").alias("path_names"))


def category_paths(spark: SparkSession, root: str) -> DataFrame:
    """Path of every material category from its top level, to any depth."""
    use_utc(spark)
    cats = load(spark, root, "categories", ["id", "code", "name", "pid"])
    by_code = (cats.groupBy("code").agg(F.min_by(F.struct("pid", "name"), "id").alias("_c"))
               .select("code", "_c.pid", "_c.name"))
    paths = ancestor_paths(cats, "code", "pid", ["code", "name"], lookup=by_code, node_id="id")
    return (paths.join(cats.select("id", "code"), "id")
            .select("id", "code", "depth", F.col("root_key").alias("top_code"),
                    F.col("path_code").alias("path_codes"), F.col("path_name").alias("path_names")))


def material_dimension(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Category nodes and the day's quoted leaf materials in one dimension,
    each row tagged with its source table."""
    day = business_day(spark, root, "material_quotes", day)
    cats = load(spark, root, "categories", ["code", "name", "pid"])
    level = F.length("code")
    categories = cats.select("code", "name", F.col("pid").alias("parent_code"),
                             F.when(level == 2, 1).when(level == 4, 2).when(level == 6, 3).cast("int").alias("level"))
    code = F.col("code")
    quotes = (read_day(spark, root, "material_quotes", day, columns=["code", "stdname", "subcid", "etl_dt"])
              .where(code.isNotNull() & (code != "")).select("code", "stdname", "subcid").distinct()
              .select("code", F.col("stdname").alias("name"), F.substring("code", 1, 6).alias("parent_code"),
                      F.lit(4).alias("level")))
    return union_with_lineage({"categories": categories, "material_quotes": quotes}).select(
        "code", "name", "parent_code", "level", "source")


# --- conformed suppliers -----------------------------------------------------------

def supplier_master(spark: SparkSession, root: str, day: str | None = None, shop_history: DataFrame | None = None,
                    registry_history: DataFrame | None = None) -> DataFrame:
    """Golden supplier record on D: own account data, region codes and the
    registry record whose searched name is both the supplier's and its own
    company name. Own capital wins over the registry's; the currency follows."""
    day = business_day(spark, root, SHOPS, day)
    shops = active_suppliers(spark, root, day, shop_history).select(
        "id", "name", "corpn", "province", "city", "regcapital", "regcapitalunit")
    areas = areas_on(spark, root, day)
    provinces = code_by_name(areas, 2, "province", "province_cd")
    cities = code_by_name(areas, 4, "city", "_city_cd")
    reg = (registry_companies(spark, root, day, registry_history)
           .where(F.col("search_name") == F.col("company_name"))
           .select(F.col("search_name").alias("name"), "reg_amount", "reg_currency", "status_cd"))
    joined = (shops.join(provinces, "province", "left").join(cities, "city", "left").join(reg, "name", "left"))
    own = F.col("regcapital").isNotNull()
    return joined.select(
        "id", "name", "corpn", "province_cd", F.coalesce("_city_cd", "city").alias("city_cd"),
        F.when(own, F.col("regcapital").cast("decimal(18,2)")).otherwise(F.col("reg_amount")).alias("reg_capital"),
        F.when(own, F.col("regcapitalunit")).otherwise(F.col("reg_currency")).alias("currency"),
        "status_cd")


def unmatched_suppliers(spark: SparkSession, root: str, day: str | None = None,
                        shop_history: DataFrame | None = None) -> DataFrame:
    """Active suppliers whose name matches no searched or found registry name so far."""
    day = business_day(spark, root, SHOPS, day)
    reg = read_until(spark, root, REGISTRY, day, columns=["search_name", "company_name", "etl_dt"])
    names = reg.select(F.explode(F.array("search_name", "company_name")).alias("name")).distinct()
    return (active_suppliers(spark, root, day, shop_history).select("id", "name")
            .join(names, "name", "left_anti").select("id", "name"))


def supplier_search_documents(spark: SparkSession, root: str, day: str | None = None,
                              shop_history: DataFrame | None = None) -> DataFrame:
    """One search document per supplier from its newest known state on D:
    every non-NULL column as a JSON string value."""
    day = business_day(spark, root, SHOPS, day)
    latest = latest_shops(spark, root, day, shop_history)
    fields = []
    for f in latest.schema.fields:
        c = F.col(f.name)
        t = f.dataType.simpleString()
        if t.startswith("timestamp"):
            text = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
        elif t.startswith("decimal"):
            text = c.cast("decimal(38,2)").cast("string")
        else:
            text = c.cast("string")
        fields.append(text.alias(f.name))
    return latest.select(F.col("id").alias("doc_id"), F.to_json(F.struct(*fields)).alias("doc"))


# --- contacts ----------------------------------------------------------------------

# Contact channels of a supplier and the column that holds each.
PERSON_CHANNELS = {"01": "mobile", "02": "phone", "05": "qq", "06": "mail"}
FAX_CHANNEL = {"03": "fax"}


def _filled(c: str):
    return F.trim(F.col(c)) != ""


def person_contacts(spark: SparkSession, root: str, day: str | None = None,
                    shop_history: DataFrame | None = None) -> DataFrame:
    """Channels of named contact persons of active suppliers, one row per
    non-blank channel, values whole and unchanged."""
    day = business_day(spark, root, SHOPS, day)
    named = active_suppliers(spark, root, day, shop_history).where(clean_contact("contact") != "")
    keep = {cd: _filled(c) for cd, c in PERSON_CHANNELS.items()}
    rows = unpivot_channels(named.withColumnRenamed("id", "supplier_id").withColumnRenamed("contact", "contact_name"),
                            ["supplier_id", "contact_name"], PERSON_CHANNELS, keep)
    return rows.select("supplier_id", "contact_name", "channel_cd", "contact_value")


def company_contacts(spark: SparkSession, root: str, day: str | None = None,
                     shop_history: DataFrame | None = None) -> DataFrame:
    """Company-level channels: those of suppliers without a named contact, plus every fax."""
    day = business_day(spark, root, SHOPS, day)
    sup = active_suppliers(spark, root, day, shop_history).withColumnRenamed("id", "supplier_id")
    unnamed = clean_contact("contact") == ""
    channels = {**PERSON_CHANNELS, **FAX_CHANNEL}
    keep = {cd: unnamed & _filled(c) for cd, c in PERSON_CHANNELS.items()}
    keep["03"] = _filled("fax")
    return unpivot_channels(sup, ["supplier_id"], channels, keep).select("supplier_id", "channel_cd", "contact_value")


def supplier_account_groups(spark: SparkSession, root: str, day: str | None = None, shop_history: DataFrame | None = None) -> DataFrame:
    """Active suppliers as of D grouped by shared mobile, phone or mail: accounts that likely belong to one business."""
    day = business_day(spark, root, SHOPS, day)
    channels = ["mobile", "phone", "mail"]
    same_text = [F.translate(c, ascii_uppercase + " \t\n\r-", ascii_lowercase).alias(c) for c in channels]
    return groups_by_shared_values(active_suppliers(spark, root, day, shop_history).select("id", *same_text), "id", channels)


# --- products and prices -------------------------------------------------------------

def _active_distinct(spark, root, day):
    return active_quotes(read_day(spark, root, "material_quotes", day), categories=None, exclude_source=None)


def product_master(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Active products of D's quote snapshot, one row per distinct quote."""
    day = business_day(spark, root, "material_quotes", day)
    return (_active_distinct(spark, root, day)
            .select("id", "code", "name", "stdname", "cid", "subcid", "spec", "unit", "brand", "features", "fid",
                    utc_date("issuedate").alias("issue_date"), "etl_dt").distinct())


def product_brand_ids(spark: SparkSession, root: str, day: str | None = None, products: DataFrame | None = None,
                      history: DataFrame | None = None) -> DataFrame:
    """The brand id and grade valid on D for the brand text of every active
    product (``products`` and ``history``: D's product master and the brand
    history, if already written). A product without a known brand stays."""
    day = business_day(spark, root, "material_quotes", day)
    products = products if products is not None else product_master(spark, root, day)
    history = history if history is not None else brand_dimension_history(spark, root, day)
    names = brand_names(history).withColumnsRenamed({"name": "brand", "id": "brand_id", "grade": "brand_grade"})
    found = H.join_as_of(products.select("id", "brand", "etl_dt"), materialize(names), ["brand"], F.lit(as_date(day)))
    return found.select("id", "brand", "brand_id", "brand_grade", "etl_dt")


def product_attributes(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Packed ``name:value;...`` features of active products as one row per attribute."""
    day = business_day(spark, root, "material_quotes", day)
    products = _active_distinct(spark, root, day).select("id", "features").distinct()
    return explode_attributes(products, "features", keep=["id"])


def with_city_code(rows: DataFrame, areas: DataFrame, name: str) -> DataFrame:
    """Adds the area code of ``city``, found by its exact name, else by the
    normalised name, else NULL."""
    cities = code_by_name(areas, 4, "_name", "_cd")
    exact = cities.select(F.col("_name").alias("city"), F.col("_cd").alias("_exact"))
    normal = cities.select(F.col("_name").alias("_norm"), F.col("_cd").alias("_normcd"))
    joined = rows.join(exact, "city", "left").withColumn("_norm", normalize_city("city")).join(normal, "_norm", "left")
    return joined.withColumn(name, F.coalesce("_exact", "_normcd")).drop("_norm", "_exact", "_normcd")


def market_price_fact(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Active quotes of D with the city's area code: by exact name, else by the
    normalised name, else the city text; fixed currency, class and tax rate."""
    day = business_day(spark, root, "material_quotes", day)
    quotes = (_active_distinct(spark, root, day)
              .select("id", "code", "stdname", "unit", "pricem", "city", "issuedate", "etl_dt").distinct())
    return with_city_code(quotes, areas_on(spark, root, day), "_code").select(
        "id", "code", "stdname", "unit", F.col("pricem").alias("price"),
        F.coalesce("_code", "city").alias("area_cd"), F.lit("CNY").alias("currency_cd"),
        F.lit("02").alias("price_class"), F.lit(0).cast("decimal(6,4)").alias("tax_rate"),
        utc_date("issuedate").alias("issue_date"), "etl_dt")


def official_price_fact(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Official prices of D joined to their tax extension of D, with publisher
    code and the date until which each price is valid."""
    day = business_day(spark, root, "gov_prices", day)
    base = read_day(spark, root, "gov_prices", day)
    ext = read_day(spark, root, "gov_price_ext", day).select(
        F.col("pid").alias("id"), F.col("id").alias("ext_id"), "tax_price", "no_tax_price", "vat_rate")
    issue = utc_date("issuedate")
    return base.join(ext, "id").select(
        "id", "ext_id", "name", "spec", "unit", F.col("pricem").alias("price"), "tax_price", "no_tax_price",
        "vat_rate", issue.alias("issue_date"), valid_until(issue).alias("valid_until"),
        F.when(F.length("areacode").isin(2, 6), F.col("areacode")).alias("publisher_cd"), "region", "etl_dt")
