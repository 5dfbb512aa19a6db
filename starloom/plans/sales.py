"""Jobs of the sales warehouse, each reading a folder of source tables.

Every function takes the session and the folder holding ``store_transactions`` (and, where
needed, ``maker_sheet``) as Parquet, and returns a DataFrame. Loads also write their tables
to a warehouse root; when none is given a fresh folder under ``spark.checkpoint.dir`` is used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.lookup import broadcast_if_small, lookup_no_match, lookup_table
from starloom.operators.measures import MEASURE_NAMES, partial_measures, resum_measures
from starloom.operators.quality import (
    check_foreign_keys,
    check_hierarchy,
    check_keys,
    conform_strings,
    hierarchy_members,
)
from starloom.plans import cube
from starloom.plans.star import (
    MANUFACTURER_SHEET,
    CubeInputs,
    build_dim_channel,
    build_dim_customer,
    build_dim_date,
    build_dim_product,
    build_fact_sales,
    build_keyed_dimensions,
    build_star,
    check_sale_dates,
    enrich_manufacturer,
    known_skus,
    manufacturer_updates,
    product_versions,
)
from starloom.plans.star import lookup_rejects as find_lookup_rejects
from starloom.schemas import MAKER_SHEET, SALES_FEED, WAREHOUSE_TABLES
from starloom.session import new_work_dir
from starloom.sources.warehouse import Warehouse, sink_fact_clustered

FEED = "store_transactions"
SHEET = "maker_sheet"

#: Primary key and required columns of each warehouse table.
TABLE_KEYS = {
    "dim_product": ("product_key", ["product_key", "sku"]),
    "dim_customer": ("customer_key", ["customer_key", "customer_id"]),
    "dim_channel": ("channel_key", ["channel_key", "channel"]),
    "dim_date": ("date_key", ["date_key", "calendar_date"]),
    "fact_sales": ("sale_key", ["sale_key", "date_key", "product_key", "customer_key", "channel_key"]),
}

#: Warehouse column widths, in characters, for text taken from the feed and the worksheet.
FEED_TEXT_LIMITS = {
    "sku": 50,
    "customer_id": 50,
    "product_name": 255,
    "customer_name": 255,
    "brand": 100,
    "category": 100,
    "subcategory": 100,
    "segment": 100,
    "department": 100,
    "municipality": 100,
    "channel": 100,
}
SHEET_TEXT_LIMITS = {"sku": 50, "manufacturer": 100}


def read_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales feed with its declared schema."""
    return spark.read.schema(SALES_FEED).parquet(f"{source_dir.rstrip('/')}/{FEED}.parquet")


def read_sheet(spark: SparkSession, source_dir: str) -> DataFrame:
    """The manufacturer worksheet rows with their declared schema."""
    return spark.read.schema(MAKER_SHEET).parquet(f"{source_dir.rstrip('/')}/{SHEET}.parquet")


def _warehouse(spark: SparkSession, root: str | None) -> Warehouse:
    return Warehouse(spark, root or new_work_dir(spark, "warehouse"))


def cube_inputs(spark: SparkSession, source_dir: str) -> CubeInputs:
    """Cube inputs straight from the feed, by natural key (no numbering or lookup joins)."""
    return CubeInputs.from_feed(read_feed(spark, source_dir))


# Dimension and fact loads ---------------------------------------------------------------


def _load(spark: SparkSession, table: str, df: DataFrame, warehouse_root: str | None) -> DataFrame:
    wh = _warehouse(spark, warehouse_root)
    wh.overwrite(table, df)
    return wh.read(table)


def load_dim_channel(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Build the channel dimension from the feed and write it."""
    return _load(spark, "dim_channel", build_dim_channel(read_feed(spark, source_dir)), warehouse_root)


def load_dim_customer(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Build the customer dimension (one row per attribute version) and write it."""
    return _load(spark, "dim_customer", build_dim_customer(read_feed(spark, source_dir)), warehouse_root)


def load_dim_product(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Build the product dimension (manufacturer still empty) and write it."""
    return _load(spark, "dim_product", build_dim_product(read_feed(spark, source_dir)), warehouse_root)


def load_dim_date(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Build the sparse date dimension and write it."""
    return _load(spark, "dim_date", build_dim_date(read_feed(spark, source_dir)), warehouse_root)


def enrich_product_manufacturer(
    spark: SparkSession,
    source_dir: str,
    warehouse_root: str | None = None,
    worksheet: str = MANUFACTURER_SHEET,
) -> DataFrame:
    """Write the product dimension, then update its manufacturers from the worksheet.

    The table is published once, with its manufacturers.
    """
    wh = _warehouse(spark, warehouse_root)
    products = build_dim_product(read_feed(spark, source_dir))
    wh.overwrite("dim_product", enrich_manufacturer(products, read_sheet(spark, source_dir), worksheet))
    return wh.read("dim_product")


def load_fact_sales(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Build the dimensions and the fact from the feed; write the fact and the sales it rejects.

    A kept sale with no date fails the job before anything is built.
    """
    feed = read_feed(spark, source_dir)
    check_sale_dates(feed)
    fact = build_fact_sales(feed, *build_keyed_dimensions(feed))
    wh = _warehouse(spark, warehouse_root)
    wh.publish({"fact_sales": fact, "rejected_sales": find_lookup_rejects(feed)})
    return wh.read("fact_sales")


def lookup_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feed rows the fact load drops, with the first failing lookup as ``reason``."""
    return find_lookup_rejects(read_feed(spark, source_dir))


def rejected_sales_by_reason(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, units and revenue of the dropped sales per failed lookup."""
    rejects = lookup_rejects(spark, source_dir)
    revenue = (F.col("quantity") * F.col("unit_price")).cast("decimal(18,2)")
    return rejects.groupBy("reason").agg(
        F.count(F.lit(1)).cast("bigint").alias("rejected_rows"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum(revenue).cast("decimal(28,2)").alias("revenue"),
    )


def integrity_scorecard(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, duplicate primary keys, NULLs in required columns and orphan fact rows per table."""
    parts = []
    for name, (pk, required) in TABLE_KEYS.items():
        row = check_keys(tables[name], [pk], required)
        if name == "fact_sales":
            references = {
                "date_key": tables["dim_date"],
                "product_key": tables["dim_product"],
                "customer_key": tables["dim_customer"],
                "channel_key": tables["dim_channel"],
            }
            orphans = check_foreign_keys(tables[name], references).where("key IS NULL").select("orphan_rows").scalar()
        else:
            orphans = F.lit(None).cast("bigint")
        parts.append(
            row.select(
                F.lit(name).alias("table_name"),
                "row_count",
                "duplicate_keys",
                "null_required",
                orphans.alias("orphan_rows"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


class IntegrityError(RuntimeError):
    """A warehouse table failed a key, required-column or foreign-key check."""


def refresh_warehouse_from(feed: DataFrame, sheet: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Full reload: build and check all five tables, then replace them; returns the load audit.

    The dimensions and the fact are materialised to the checkpoint folder while they are
    built, so the checks and the writes read the same rows. The tables and the rejected sales are
    written as concurrent jobs and published together; a failed check or write leaves the
    previous load readable.
    """
    star = build_star(feed, sheet)
    tables = star.tables()
    tables["dim_product"] = tables["dim_product"].checkpoint(eager=True)
    report = integrity_scorecard(tables).collect()
    failures = [
        r
        for r in report
        if r["duplicate_keys"] or r["null_required"] or (r["orphan_rows"] is not None and r["orphan_rows"])
    ]
    if failures:
        raise IntegrityError(f"warehouse checks failed, nothing written: {[r.asDict() for r in failures]}")
    warehouse.publish({**tables, "rejected_sales": find_lookup_rejects(feed)})
    return warehouse.row_counts(list(WAREHOUSE_TABLES), "table_name")


def refresh_warehouse(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Reload the whole warehouse from the feed and the worksheet; returns (table_name, row_count)."""
    wh = _warehouse(spark, warehouse_root)
    return refresh_warehouse_from(read_feed(spark, source_dir), read_sheet(spark, source_dir), wh)


def reset_warehouse(spark: SparkSession, warehouse_root: str) -> DataFrame:
    """Empty the fact, then the four dimensions, keeping each table's schema; returns counts."""
    wh = Warehouse(spark, warehouse_root)
    wh.reset()
    return wh.row_counts(list(WAREHOUSE_TABLES), "table_name")


def audit_row_counts(spark: SparkSession, warehouse_root: str) -> DataFrame:
    """Load audit: (entity, row_count) for the five tables of a warehouse."""
    return Warehouse(spark, warehouse_root).row_counts(list(WAREHOUSE_TABLES), "entity")


def warehouse_integrity_scorecard(spark: SparkSession, warehouse_root: str) -> DataFrame:
    """One integrity line per stored table; a correct load has zeros but for row_count."""
    wh = Warehouse(spark, warehouse_root)
    return integrity_scorecard({name: wh.read(name) for name in WAREHOUSE_TABLES})


def write_fact_clustered(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """Write the fact in year folders, sorted by date, product and customer keys; read it back."""
    feed = read_feed(spark, source_dir)
    check_sale_dates(feed)
    fact = build_fact_sales(feed, *build_keyed_dimensions(feed))
    target = path or new_work_dir(spark, "fact_clustered")
    sink_fact_clustered(fact, target)
    return spark.read.parquet(target).select(*fact.columns, F.col("year").cast("int"))


# Analytic queries -----------------------------------------------------------------------


def top_categories_by_profit(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """The k most profitable product categories with their units and revenue."""
    return cube.top_categories_by_profit(cube_inputs(spark, source_dir), k)


def category_profitability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units, revenue and profit for every product category."""
    return cube.category_profitability(cube_inputs(spark, source_dir))


def cube_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cube's nine measures over all facts."""
    return cube.cube_totals(cube_inputs(spark, source_dir))


def cube_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nine measures per channel key, with the channel."""
    feed = read_feed(spark, source_dir)
    dim = build_dim_channel(feed)
    keys = lookup_table(dim, "channel", "channel_key")
    return cube.cube_by_key(CubeInputs.from_feed(feed).fact, "channel", keys, "channel_key", "channel", dim)


def cube_by_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nine measures per customer key (the lowest key of each customer id)."""
    feed = read_feed(spark, source_dir)
    dim = build_dim_customer(feed)
    keys = lookup_table(dim, "customer_id", "customer_key")
    return cube.cube_by_key(CubeInputs.from_feed(feed).fact, "customer_id", keys, "customer_key", "customer_id", dim)


def cube_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nine measures per product key (the lowest key of each SKU), with the SKU."""
    feed = read_feed(spark, source_dir)
    dim = build_dim_product(feed)
    keys = lookup_table(dim, "sku", "product_key")
    return cube.cube_by_key(CubeInputs.from_feed(feed).fact, "sku", keys, "product_key", "sku", dim)


def cube_by_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nine measures per sale date key, with the date; undated sales have a NULL one."""
    by_date = partial_measures(cube_inputs(spark, source_dir).fact, ["date_key"])
    date = F.to_date(F.col("date_key").cast("string"), "yyyyMMdd")
    return by_date.select("date_key", date.alias("calendar_date"), *MEASURE_NAMES)


def rollup_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar drill-down: all, year, month and day levels with subtotals."""
    return cube.rollup_calendar(cube_inputs(spark, source_dir))


def rollup_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product drill-down: all, category, subcategory and product levels with subtotals."""
    return cube.rollup_product(cube_inputs(spark, source_dir))


def cube_channel_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Channel by category cross-tab with totals."""
    return cube.cube_channel_by_category(cube_inputs(spark, source_dir))


def cube_calendar_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar levels crossed with category levels."""
    return cube.cube_calendar_by_category(cube_inputs(spark, source_dir))


def cube_slice(
    spark: SparkSession,
    source_dir: str,
    channels: Sequence[str] = ("Tienda", "En Línea"),
    year: int = 2024,
) -> DataFrame:
    """Measures by month and category for the chosen channels and year."""
    return cube.cube_slice(cube_inputs(spark, source_dir), channels, year)


def sales_by_department_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measures by customer department and sale month."""
    return cube.sales_by_department_month(cube_inputs(spark, source_dir))


def cube_aggregate(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cube's measures per (date, product, customer, channel) key, not yet stored."""
    feed = read_feed(spark, source_dir)
    products, customers, channels = build_keyed_dimensions(feed)
    key_maps = {
        "product_key": lookup_table(products, "sku", "product_key"),
        "customer_key": lookup_table(customers, "customer_id", "customer_key"),
        "channel_key": lookup_table(channels, "channel", "channel_key"),
    }
    return cube.cube_aggregate(CubeInputs.from_feed(feed), key_maps)


def materialize_cube(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """Store the cube at its finest grain and read the stored rows back."""
    return cube.store_cube(cube_aggregate(spark, source_dir), path or new_work_dir(spark, "cube"))


def sales_by_manufacturer(
    spark: SparkSession, source_dir: str, worksheet: str = MANUFACTURER_SHEET
) -> DataFrame:
    """The cube's nine measures per manufacturer, as the enriched product dimension gives it.

    Every dimension row of a SKU gets the same manufacturer, so facts are aggregated per SKU
    first and joined to the worksheet's greatest manufacturer per SKU; sales of SKUs the
    worksheet does not name form one NULL group.
    """
    feed = read_feed(spark, source_dir)
    by_sku = partial_measures(CubeInputs.from_feed(feed).fact, ["sku"])
    makers = (
        manufacturer_updates(read_sheet(spark, source_dir), worksheet)
        .groupBy("sku")
        .agg(F.max("manufacturer").alias("manufacturer"))
    )
    named = by_sku.join(makers, "sku", "left")
    return named.groupBy("manufacturer").agg(*resum_measures()).select("manufacturer", *MEASURE_NAMES)


def month_from_stored_cube(spark: SparkSession, aggregate_path: str) -> DataFrame:
    """Monthly measures re-summed from a stored cube aggregate."""
    return cube.month_from_aggregate(spark.read.parquet(aggregate_path))


def hierarchy_members_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Members of the year, month and day levels with their number of children."""
    dim_date = build_dim_date(read_feed(spark, source_dir))
    return hierarchy_members(dim_date, ["year", "month", "day"], ["year", "month", "day"])


def hierarchy_members_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Members of the category, subcategory and product levels with their number of children."""
    versions = product_versions(read_feed(spark, source_dir))
    return hierarchy_members(
        versions, ["category", "subcategory", "product_name"], ["category", "subcategory", "product"]
    )


# Data-quality reports -------------------------------------------------------------------


def check_product_hierarchy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subcategories and product names that sit under more than one parent."""
    versions = product_versions(read_feed(spark, source_dir))
    return check_hierarchy(versions, ["category", "subcategory", "product_name"])


def natural_key_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers and products with several dimension rows, and the key lookups use."""
    feed = read_feed(spark, source_dir)
    parts = []
    for dimension, dim, natural_key, key in [
        ("customer", build_dim_customer(feed), "customer_id", "customer_key"),
        ("product", build_dim_product(feed), "sku", "product_key"),
    ]:
        versions = dim.groupBy(natural_key).agg(
            F.count(F.lit(1)).cast("bigint").alias("versions"), F.min(key).cast("int").alias("lowest_key")
        )
        parts.append(
            versions.where(F.col("versions") > 1).select(
                F.lit(dimension).alias("dimension"), F.col(natural_key).alias("natural_key"), "versions", "lowest_key"
            )
        )
    return parts[0].unionByName(parts[1])


def _usable_sheet_rows(spark: SparkSession, source_dir: str, worksheet: str) -> DataFrame:
    sheet = read_sheet(spark, source_dir)
    return sheet.where(
        (F.col("sheet") == worksheet) & F.col("sku").isNotNull() & F.col("manufacturer").isNotNull()
    ).select("sku", "manufacturer")


def sheet_manufacturer_conflicts(
    spark: SparkSession, source_dir: str, worksheet: str = MANUFACTURER_SHEET
) -> DataFrame:
    """SKUs the worksheet gives several manufacturers, with the one the enrichment keeps."""
    rows = _usable_sheet_rows(spark, source_dir, worksheet)
    conflicts = (
        rows.groupBy("sku")
        .agg(F.count_distinct("manufacturer").cast("bigint").alias("manufacturers"), F.max("manufacturer").alias("kept"))
        .where(F.col("manufacturers") > 1)
    )
    skus = known_skus(read_feed(spark, source_dir)).withColumn("__known", F.lit(True))
    return conflicts.join(broadcast_if_small(skus), "sku", "left").select(
        "sku", "manufacturers", "kept", F.coalesce(F.col("__known"), F.lit(False)).alias("in_dimension")
    )


def unknown_sheet_skus(spark: SparkSession, source_dir: str, worksheet: str = MANUFACTURER_SHEET) -> DataFrame:
    """Worksheet (sku, manufacturer) pairs that update nothing: no product has that SKU."""
    pairs = _usable_sheet_rows(spark, source_dir, worksheet).groupBy("sku", "manufacturer").agg(
        F.count(F.lit(1)).cast("bigint").alias("sheet_rows")
    )
    skus = known_skus(read_feed(spark, source_dir))
    return lookup_no_match(pairs, skus, "sku")


def conform_strings_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every feed or worksheet value too long for its warehouse column or outside Windows-1252."""
    feed_rows = conform_strings(read_feed(spark, source_dir), FEED_TEXT_LIMITS, FEED)
    sheet_rows = conform_strings(read_sheet(spark, source_dir), SHEET_TEXT_LIMITS, SHEET)
    return feed_rows.unionByName(sheet_rows)


def late_arrivals_by_day(spark: SparkSession, source_dir: str, allowed_delay_days: int = 1) -> DataFrame:
    """Per sale day, rows extracted later than allowed and the worst delay in days."""
    feed = read_feed(spark, source_dir).where(F.col("transaction_date").isNotNull())
    delay = F.datediff(F.to_date("extracted_at"), F.col("transaction_date"))
    late = feed.select("transaction_date", delay.alias("delay")).where(F.col("delay") > allowed_delay_days)
    return late.groupBy("transaction_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("late_rows"), F.max("delay").cast("int").alias("max_delay_days")
    )


def stock_mismatches_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inventory consistency: per SKU and sale day, feed lines whose stock after the sale is
    not the stock before it minus the quantity sold, with the summed difference.

    The fact copies both stock levels as opening and closing stock, so such lines carry an
    inconsistency into every inventory measure. Lines missing a stock level or the quantity
    cannot be checked and are left out; only days with a mismatch appear.
    """
    feed = read_feed(spark, source_dir)
    expected = F.col("stock_before") - F.col("quantity")
    gap = (F.col("stock_after") - expected).cast("bigint")
    lines = feed.where(
        F.col("stock_before").isNotNull() & F.col("stock_after").isNotNull() & F.col("quantity").isNotNull()
    ).select("sku", "transaction_date", gap.alias("gap"))
    return (
        lines.where(F.col("gap") != 0)
        .groupBy("sku", "transaction_date")
        .agg(F.count(F.lit(1)).cast("bigint").alias("mismatched_lines"), F.sum("gap").cast("bigint").alias("stock_gap"))
    )


def approx_distinct_customers_by_channel(spark: SparkSession, source_dir: str, rsd: float = 0.013) -> DataFrame:
    """Estimated distinct customers per channel (HyperLogLog++, relative error ``rsd``).

    Each task builds a small sketch per channel and only the sketches are shuffled, so a
    channel holding most of the sales costs no more than any other.
    """
    feed = read_feed(spark, source_dir).where(F.col("channel").isNotNull())
    return feed.groupBy("channel").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers_estimate")
    )
