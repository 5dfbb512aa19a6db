"""Manufacturer enrichment as worksheet rows stream in.

Each micro-batch reduces its worksheet rows to the greatest manufacturer per SKU and writes
that partial into the batch's own folder (replaced on replay). The product dimension reads
the greatest value over all partials. ``max`` does not depend on arrival order or on how
rows fall into batches, so the end state equals the batch enrichment after the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.lookup import update_from_lookup
from starloom.plans.star import MANUFACTURER_SHEET, build_dim_product, manufacturer_updates
from starloom.schemas import MAKER_SHEET, SALES_FEED
from starloom.session import new_work_dir
from starloom.sources.warehouse import Warehouse
from starloom.streaming.feed import as_stream_path, read_batches

UPDATE_SCHEMA = "sku string, manufacturer string"


class ManufacturerUpdateWriter:
    """``foreachBatch`` function: the batch's greatest manufacturer per SKU, checked to fit."""

    def __init__(self, root: str, worksheet: str = MANUFACTURER_SHEET):
        self.root = root
        self.worksheet = worksheet

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        updates = manufacturer_updates(batch, self.worksheet)
        reduced = updates.groupBy("sku").agg(F.max("manufacturer").alias("manufacturer"))
        reduced.write.mode("overwrite").parquet(f"{self.root}/updates/batch_id={batch_id}")


def run_enrichment_stream(
    spark: SparkSession,
    sheet_source: str,
    root: str | None = None,
    worksheet: str = MANUFACTURER_SHEET,
    max_files_per_trigger: int | None = None,
) -> str:
    """Process every worksheet file available now (resuming from the checkpoint), then stop."""
    root = (root or new_work_dir(spark, "enrichment_stream")).rstrip("/")
    reader = spark.readStream.schema(MAKER_SHEET)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (
        reader.parquet(as_stream_path(sheet_source))
        .writeStream.foreachBatch(ManufacturerUpdateWriter(root, worksheet))
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return root


def enriched_products(spark: SparkSession, dim_product: DataFrame, root: str) -> DataFrame:
    """The product dimension with each SKU's greatest streamed manufacturer applied."""
    updates = read_batches(spark, f"{root}/updates", spark.createDataFrame([], UPDATE_SCHEMA).schema)
    return update_from_lookup(dim_product, updates, "sku", "manufacturer")


def apply_streamed_updates(spark: SparkSession, warehouse: Warehouse, root: str) -> DataFrame:
    """Update the stored product dimension in place with the streamed manufacturers.

    Applying the same updates again changes nothing.
    """
    updated = enriched_products(spark, warehouse.read("dim_product"), root)
    warehouse.overwrite("dim_product", updated)
    return warehouse.read("dim_product")


def stream_product_enrichment(
    spark: SparkSession, source_dir: str, warehouse_root: str | None = None
) -> DataFrame:
    """Store the product dimension built from the feed, stream the worksheet rows into
    manufacturer updates, and apply them to the stored dimension."""
    source = source_dir.rstrip("/")
    warehouse = Warehouse(spark, warehouse_root or new_work_dir(spark, "warehouse"))
    feed = spark.read.schema(SALES_FEED).parquet(f"{source}/store_transactions.parquet")
    warehouse.overwrite("dim_product", build_dim_product(feed))
    root = run_enrichment_stream(spark, f"{source}/maker_sheet.parquet")
    return apply_streamed_updates(spark, warehouse, root)
