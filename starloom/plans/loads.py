"""Loading new extractions of the sales feed into a warehouse, and proving that nothing was lost."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.amounts import derive_net_amount
from starloom.operators.keys import assign_surrogate_keys
from starloom.operators.lookup import filter_not_null
from starloom.plans.sales import read_feed
from starloom.plans.star import (
    CUSTOMER_ATTRIBUTES,
    PRODUCT_ATTRIBUTES,
    build_dim_date,
    build_fact_sales,
    lookup_rejects,
)
from starloom.session import new_work_dir
from starloom.sources.warehouse import Warehouse, create_star_schema


def _next_key(table: DataFrame, key: str) -> int:
    return 1 + (table.agg(F.max(key)).first()[0] or 0)


def new_members(dim: DataFrame, extract: DataFrame, attributes: Sequence[str], key: str) -> DataFrame:
    """Attribute combinations of the extract that the dimension lacks, numbered on from its highest key."""
    versions = filter_not_null(extract, attributes[:1]).select(*attributes)
    missing = versions.distinct().subtract(dim.select(*attributes))
    return assign_surrogate_keys(missing, attributes, key, start=_next_key(dim, key))


def add_sales_extract(extract: DataFrame, warehouse: Warehouse, name: str) -> None:
    """Add an extraction's members and sales to a warehouse; keys already given out stay.

    Rows missing their product, customer, channel or date are stored as rejected sales with the
    reason. Only new rows are written. They are published together under the extraction's
    ``name``, and an extraction whose name the fact already holds is skipped, so a job that
    stopped can be run again.
    """
    if warehouse.holds_load("fact_sales", name):
        return
    members = {
        "dim_product": (PRODUCT_ATTRIBUTES, "product_key"),
        "dim_customer": (CUSTOMER_ATTRIBUTES, "customer_key"),
        "dim_channel": (["channel"], "channel_key"),
    }
    products, customers, channels = (warehouse.read(t) for t in members)
    # each numbering is a job of its own; side by side they share the cluster
    with ThreadPoolExecutor(max_workers=len(members)) as pool:
        new = pool.map(lambda dim, of: new_members(dim, extract, *of), (products, customers, channels), members.values())
        new_products, new_customers, new_channels = new
    added = {
        "dim_product": new_products.withColumn("manufacturer", F.lit(None).cast("string")),
        "dim_customer": new_customers,
        "dim_channel": new_channels,
        "dim_date": build_dim_date(extract).join(warehouse.read("dim_date"), "date_key", "left_anti"),
        "rejected_sales": lookup_rejects(extract, require_date=True),
    }
    added["fact_sales"] = build_fact_sales(
        filter_not_null(extract, ["transaction_date"]),
        products.unionByName(added["dim_product"]),
        customers.unionByName(added["dim_customer"]),
        channels.unionByName(added["dim_channel"]),
        first_key=_next_key(warehouse.read("fact_sales"), "sale_key"),
    )
    warehouse.publish(added, load=name, add=True)


def reconcile(feed: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Rows and revenue of the feed, the stored facts and the stored rejected sales per sale day.

    Each is summed per day on its own; only the daily sums meet. Days balance when facts and
    rejected sales add up to the feed.
    """
    revenue = derive_net_amount("quantity", "unit_price")
    fact_date = F.to_date(F.col("date_key").cast("string"), "yyyyMMdd")
    sources = {
        "feed": feed.select("transaction_date", revenue.alias("revenue")),
        "fact": warehouse.read("fact_sales").select(
            fact_date.alias("transaction_date"), F.col("net_amount").alias("revenue")
        ),
        "rejected": warehouse.read("rejected_sales").select("transaction_date", revenue.alias("revenue")),
    }
    daily = None
    for source, rows in sources.items():
        sums = rows.groupBy("transaction_date").agg(
            F.count(F.lit(1)).alias(f"{source}_rows"), F.sum("revenue").alias(f"{source}_revenue")
        )
        daily = sums if daily is None else daily.unionByName(sums, allowMissingColumns=True)
    totals = daily.groupBy("transaction_date").agg(
        *[F.coalesce(F.sum(f"{s}_rows"), F.lit(0)).cast("bigint").alias(f"{s}_rows") for s in sources],
        *[F.coalesce(F.sum(f"{s}_revenue"), F.lit(0)).cast("decimal(28,2)").alias(f"{s}_revenue") for s in sources],
    )
    balanced = (F.col("feed_rows") == F.col("fact_rows") + F.col("rejected_rows")) & (
        F.col("feed_revenue") == F.col("fact_revenue") + F.col("rejected_revenue")
    )
    return totals.withColumn("balanced", balanced)


def reconcile_sales_load(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Load the feed into an emptied warehouse and compare it with what was stored, per sale day."""
    warehouse = create_star_schema(spark, warehouse_root or new_work_dir(spark, "warehouse"))
    feed = read_feed(spark, source_dir)
    add_sales_extract(feed, warehouse, "whole feed")
    return reconcile(feed, warehouse)
