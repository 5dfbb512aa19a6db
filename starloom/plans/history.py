"""Sales attributes and stock levels over time, read from the flat sales feed.

Both jobs first reduce the feed to one row per key and day (or month) with an aggregate that is
combined map-side. The windows that follow see at most one row per calendar day or month of a
customer or SKU, however many sales it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.amounts import derive_margin, derive_net_amount
from starloom.operators.keys import assign_surrogate_keys
from starloom.operators.lookup import filter_not_null
from starloom.operators.periods import lookup_as_of
from starloom.plans.sales import read_feed
from starloom.plans.star import CUSTOMER_ATTRIBUTES
from starloom.session import new_work_dir


def customer_periods(feed: DataFrame) -> DataFrame:
    """The periods in which each customer's attributes stayed the same.

    A sale day has the attributes of its highest transaction id (the greatest attributes among
    equal ids). A period runs from its first sale day to the day before the next one starts; the
    last period of a customer is open. Rows without customer or date are left out.
    """
    attributes = CUSTOMER_ATTRIBUTES[1:]
    days = (
        filter_not_null(feed, ["customer_id", "transaction_date"])
        .groupBy("customer_id", F.col("transaction_date").alias("valid_from"))
        .agg(F.max(F.struct("transaction_id", *attributes)).alias("sale"))
        .select("customer_id", "valid_from", F.struct(*[F.col(f"sale.{a}") for a in attributes]).alias("version"))
    )
    in_time = Window.partitionBy("customer_id").orderBy("valid_from")
    starts = days.withColumn("previous", F.lag("version").over(in_time)).where(
        ~F.col("previous").eqNullSafe(F.col("version"))
    )
    valid_to = F.date_sub(F.lead("valid_from").over(in_time), 1)
    return starts.select("customer_id", "version.*", "valid_from", valid_to.alias("valid_to"))


def monthly_stock(feed: DataFrame) -> DataFrame:
    """Opening and closing stock of every SKU and month, from its first sale to the latest month.

    Sales are ordered by date, transaction id and stock levels. A month without sales keeps the
    closing stock of the month before. Rows missing SKU, date or a stock level are left out.
    """
    sales = filter_not_null(feed, ["sku", "transaction_date", "stock_before", "stock_after"])
    month = F.trunc("transaction_date", "month")
    sale = F.struct("transaction_date", "transaction_id", "stock_before", "stock_after")
    sold = sales.groupBy("sku", month.alias("sold_in")).agg(F.min(sale).alias("first"), F.max(sale).alias("last"))
    latest = sales.select(F.max(month)).scalar()
    next_sold = F.lead("sold_in").over(Window.partitionBy("sku").orderBy("sold_in"))
    held = sold.withColumn("until", F.coalesce(F.add_months(next_sold, -1), latest))
    each_month = F.sequence("sold_in", "until", F.expr("INTERVAL 1 MONTH"))
    months = held.withColumn("month_start", F.explode(each_month))
    opening = F.when(F.col("month_start") == F.col("sold_in"), F.col("first.stock_before"))
    return months.select(
        "sku",
        F.year("month_start").alias("year"),
        F.month("month_start").alias("month"),
        opening.otherwise(F.col("last.stock_after")).alias("opening_stock"),
        F.col("last.stock_after").alias("closing_stock"),
        F.col("last.transaction_date").alias("last_sale_date"),
    )


#: A sale without one of these is rejected by the load against the history.
REQUIRED_OF_SALES = ["transaction_date", "sku", "customer_id", "channel"]


def numbered_periods(feed: DataFrame) -> DataFrame:
    """Customer periods with ``version_key``, 1..n by customer and start, and each customer's
    latest one as ``current_version_key``."""
    numbered = assign_surrogate_keys(customer_periods(feed), ["customer_id", "valid_from"], "version_key")
    latest = F.max("version_key").over(Window.partitionBy("customer_id"))
    return numbered.withColumn("current_version_key", latest)


def sales_with_history(feed: DataFrame, periods: DataFrame) -> DataFrame:
    """Complete sales, repeats included, with the customer version of their day and its attributes."""
    sales = filter_not_null(feed, REQUIRED_OF_SALES).select(
        "transaction_id", "transaction_date", "customer_id", "sku", "channel", "quantity",
        derive_net_amount("quantity", "unit_price").alias("net_amount"),
        derive_margin("quantity", "unit_price", "unit_cost").alias("margin"),
    )
    versions = periods.select(
        "customer_id", "valid_from", "version_key", "current_version_key", "segment", "department", "municipality"
    )
    return lookup_as_of(sales, versions, "customer_id", "transaction_date", "valid_from").select(
        "transaction_id", "transaction_date", "customer_id", "version_key", "current_version_key",
        "segment", "department", "municipality", "sku", "channel", "quantity", "net_amount", "margin",
    )


def load_fact_with_history(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """Write the numbered customer history, the fact that points to it and the rejected sales.

    They go to folders of these names under ``path`` and replace earlier content; the fact is
    read back. A sale without date, SKU, customer or channel is rejected.
    """
    root = path or new_work_dir(spark, "sales_with_history")
    feed = read_feed(spark, source_dir)
    numbered_periods(feed).write.mode("overwrite").parquet(f"{root}/customer_history")
    fact = sales_with_history(feed, spark.read.parquet(f"{root}/customer_history"))
    fact.write.mode("overwrite").parquet(f"{root}/fact_sales")
    incomplete = ~F.forall(F.array(*[F.col(c).isNotNull() for c in REQUIRED_OF_SALES]), lambda held: held)
    feed.where(incomplete).write.mode("overwrite").parquet(f"{root}/rejected_sales")
    return spark.read.schema(fact.schema).parquet(f"{root}/fact_sales")


def customer_history(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """Write the customer dimension with history and read it back; replaces earlier content."""
    target = path or new_work_dir(spark, "customer_history")
    periods = customer_periods(read_feed(spark, source_dir))
    periods.write.mode("overwrite").parquet(target)
    return spark.read.schema(periods.schema).parquet(target)


def monthly_stock_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each product's opening and closing stock per calendar month."""
    return monthly_stock(read_feed(spark, source_dir))
