"""The warehouse as a folder of Parquet tables: create, append, replace, reset, cluster.

New rows of one or more tables are written to a new folder and then published together by
adding one small manifest file, which readers follow. A write that fails halfway publishes
nothing, so every table keeps its previous rows. One job at a time may publish. Folders that no
manifest entry in use names any more can be deleted once nobody reads them.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from starloom.functions.calendar import year_of_key
from starloom.schemas import STORED_TABLES, WAREHOUSE_TABLES

#: The tables that a reset empties.
RESET_ORDER = ["fact_sales", "rejected_sales", "dim_product", "dim_customer", "dim_channel", "dim_date"]

#: A table's rows at one version are those of its parts: a folder each, and the load that wrote it.
MANIFEST = "version long, table_name string, parts array<struct<load: string, folder: string>>"


class Warehouse:
    """The star's five tables and the rejected sales, stored under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _published(self) -> dict[str, Row]:
        """Version and parts of each table's latest content."""
        try:
            entries = self.spark.read.schema(MANIFEST).json(f"{self.root}/manifest")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}
        latest = entries.groupBy("table_name").agg(F.max(F.struct("version", "parts")).alias("latest"))
        return {r["table_name"]: r["latest"] for r in latest.collect()}

    def read(self, table: str, load: str | None = None) -> DataFrame:
        """A table's current rows, or those of them that the named load added."""
        published = self._published()
        parts = published[table]["parts"] if table in published else []
        folders = [f"{self.root}/{part['folder']}" for part in parts if load in (None, part["load"])]
        if not folders:
            raise LookupError(f"no load{f' {load}' if load else ''} has written {table} to {self.root}")
        return self.spark.read.schema(STORED_TABLES[table]).parquet(*folders)

    def holds_load(self, table: str, load: str) -> bool:
        """Whether rows of the named load are among the table's current ones."""
        published = self._published()
        return table in published and any(part["load"] == load for part in published[table]["parts"])

    def publish(self, tables: Mapping[str, DataFrame], load: str | None = None, add: bool = False) -> None:
        """Replace the content of all given tables, or ``add`` to it; if a write fails, change none.

        Rows are cast to the tables' schemas. ``load`` names the load for ``holds_load``.
        """
        folder = f"load-{uuid.uuid4().hex}"

        def write(table: str, df: DataFrame) -> None:
            fields = STORED_TABLES[table].fields
            df.select(*[F.col(f.name).cast(f.dataType) for f in fields]).write.parquet(f"{self.root}/{folder}/{table}")

        with ThreadPoolExecutor(max_workers=len(tables)) as pool:
            for written in [pool.submit(write, table, df) for table, df in tables.items()]:
                written.result()
        published = self._published()
        version = 1 + max((latest["version"] for latest in published.values()), default=0)
        entries = []
        for table in tables:
            kept = published[table]["parts"] if add and table in published else []
            entries.append((version, table, [*kept, (load or folder, f"{folder}/{table}")]))
        self.spark.createDataFrame(entries, MANIFEST).coalesce(1).write.mode("append").json(f"{self.root}/manifest")

    def overwrite(self, table: str, df: DataFrame) -> None:
        """Replace a table's content with ``df`` (cast to the table's schema)."""
        self.publish({table: df})

    def append(self, table: str, df: DataFrame) -> None:
        """Add rows to a table; the table's schema decides the columns and their types."""
        self.publish({table: df}, add=True)

    def create(self) -> None:
        """Create (or recreate, emptied) all tables; can be re-run."""
        self.reset()

    def empty(self, table: str) -> None:
        """Remove every row of a table while keeping its schema."""
        self.publish({table: self.spark.createDataFrame([], STORED_TABLES[table])})

    def reset(self) -> None:
        """Empty the fact, its rejected sales and the four dimensions together."""
        self.publish({t: self.spark.createDataFrame([], STORED_TABLES[t]) for t in RESET_ORDER})

    def row_counts(self, tables: list[str] | None = None, name_column: str = "table_name") -> DataFrame:
        """One (name, row_count) row per table."""
        parts = [
            self.read(t).agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
                F.lit(t).alias(name_column), "row_count"
            )
            for t in (tables or list(WAREHOUSE_TABLES))
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def create_star_schema(spark: SparkSession, root: str) -> Warehouse:
    """Create (or recreate, empty) the warehouse tables under ``root``; can be re-run."""
    warehouse = Warehouse(spark, root)
    warehouse.create()
    return warehouse


def sink_table(df: DataFrame, warehouse: Warehouse, table: str) -> None:
    """Append rows to one warehouse table."""
    warehouse.append(table, df)


def reset_warehouse(spark: SparkSession, root: str) -> None:
    """Empty the fact and the four dimensions, keeping every table and its schema."""
    Warehouse(spark, root).reset()


def sink_fact_clustered(fact: DataFrame, path: str, num_partitions: int | None = None) -> None:
    """Write the fact in folders by sale year, each file sorted by date, product and customer.

    Range partitioning on the same keys gives every task a contiguous slice of dates, so a
    task writes to few year folders, and row-group statistics on the sorted keys let reads by
    date, product or customer skip most of a file. Replaces earlier content.
    """
    spark = fact.sparkSession
    if num_partitions is None:
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = ["date_key", "product_key", "customer_key"]
    (
        fact.withColumn("year", year_of_key("date_key"))
        .repartitionByRange(num_partitions, *order)
        .sortWithinPartitions("year", *order)
        .write.mode("overwrite")
        .partitionBy("year")
        .parquet(path)
    )
