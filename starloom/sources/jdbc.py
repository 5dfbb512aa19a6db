"""Extracting the sales feed from the operational SQL database over JDBC.

The load runs five source queries: the transactions themselves and four small distinct
lists that seed the channel, customer, product and date dimensions. The distinct lists are
computed by the database, as the original extracts do. The transaction query is large, so
it is read in parallel ranges of a numeric column: Spark issues one query per range, the
first range also takes NULLs and the last is open-ended, so no row is lost or read twice.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TRANSACTION_COLUMNS = (
    "transaction_id, transaction_date, customer_id, channel, sku, quantity, stock_before, stock_after, "
    "unit_price, unit_cost"
)


def scan_jdbc(
    spark: SparkSession,
    url: str,
    query: str,
    properties: Mapping[str, str] | None = None,
    partition_column: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read the result of a SQL query.

    With ``partition_column`` the query is wrapped as a derived table and read in
    ``num_partitions`` ranges between the column's minimum and maximum, found first with a
    one-row query.
    """
    options = dict(properties or {})
    reader = spark.read.format("jdbc").option("url", url).options(**options)
    if partition_column is None:
        return reader.option("query", query).load()
    bounds = (
        spark.read.format("jdbc")
        .option("url", url)
        .options(**options)
        .option("query", f"SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM ({query}) b")
        .load()
        .collect()[0]
    )
    if bounds["lo"] is None:
        return reader.option("query", query).load()
    return (
        reader.option("dbtable", f"({query}) src")
        .option("partitionColumn", partition_column)
        .option("lowerBound", str(bounds["lo"]))
        .option("upperBound", str(int(bounds["hi"]) + 1))
        .option("numPartitions", str(num_partitions or spark.sparkContext.defaultParallelism))
        .load()
    )


@dataclass
class SalesExtract:
    """The five source extracts of a warehouse load."""

    transactions: DataFrame
    channels: DataFrame
    customers: DataFrame
    products: DataFrame
    dates: DataFrame


def extract_sales_source(
    spark: SparkSession,
    url: str,
    table: str = "store_transactions",
    properties: Mapping[str, str] | None = None,
    num_partitions: int | None = None,
) -> SalesExtract:
    """Run the load's five source queries against ``table``; transactions read in parallel."""
    return SalesExtract(
        transactions=scan_jdbc(
            spark,
            url,
            f"SELECT {TRANSACTION_COLUMNS} FROM {table}",
            properties,
            partition_column="transaction_id",
            num_partitions=num_partitions,
        ),
        channels=scan_jdbc(spark, url, f"SELECT DISTINCT channel FROM {table} WHERE channel IS NOT NULL", properties),
        customers=scan_jdbc(
            spark,
            url,
            f"SELECT DISTINCT customer_id, customer_name, segment, department, municipality FROM {table} "
            "WHERE customer_id IS NOT NULL",
            properties,
        ),
        products=scan_jdbc(
            spark,
            url,
            f"SELECT DISTINCT sku, product_name, brand, category, subcategory FROM {table} WHERE sku IS NOT NULL",
            properties,
        ),
        dates=scan_jdbc(
            spark,
            url,
            f"SELECT DISTINCT transaction_date FROM {table} WHERE transaction_date IS NOT NULL",
            properties,
        ),
    )
