"""Incremental processing of the sales feed with Structured Streaming.

The feed arrives as Parquet files in extraction order. Each micro-batch is handled by
``foreachBatch`` with plain DataFrame operations, and every output is written to a folder
named after the batch id with ``overwrite``. A batch that is replayed after a failure
(Spark replays the last uncommitted batch on restart) therefore rewrites exactly the same
folder: nothing is lost and nothing is counted twice.

First arrivals are exact. Rows whose key occurs once in a batch stay where they are. Among the
others the earliest row of each key is chosen with an aggregate (the minimum of the row led by
``extracted_at``, so ties are settled by the whole row; it is combined map-side, so a hot key
never lands in one task whole). Keys already emitted by earlier batches are found by a semi-join
of the stored keys, pruned to the key column, against this batch's keys; those found are sent to
every executor if they are few, so that the batch is not shuffled for them.
``compact_sales_stream`` gathers the stored keys in one sorted table between runs.

Aggregates (units and revenue per category or per sale day and channel) are kept as one
partial row per group and batch, and read by summing the partials, so a late row changes
the totals of its own sale day however late it arrives.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.amounts import derive_margin, derive_net_amount
from starloom.operators.lookup import BROADCAST_ROW_LIMIT, broadcast_if_small
from starloom.plans.star import sales_lines
from starloom.schemas import SALES_FEED
from starloom.session import new_work_dir, shared_dir

BATCH_COLUMN = "batch_id"
#: Feed files in one micro-batch at most, so that a long backlog is worked off in steps.
MAX_FILES_PER_TRIGGER = 1_000
#: Compacted keys: those of all batches before ``until`` are in ``folder``.
COMPACTIONS = "until long, folder string"
CUSTOMER_VERSION = ["customer_id", "customer_name", "segment", "department", "municipality"]
CUSTOMER_VERSIONS = T.StructType(
    [T.StructField(c, T.StringType()) for c in CUSTOMER_VERSION]
    + [T.StructField("first_seen", SALES_FEED["extracted_at"].dataType)]
)
CATEGORY_PARTIALS = (
    T.StructType().add("category", "string").add("units", "long").add("revenue", "decimal(28,2)").add("profit", "decimal(28,2)")
)
DAILY_CHANNEL_PARTIALS = (
    T.StructType()
    .add("transaction_date", "date")
    .add("channel", "string")
    .add("sales", "long")
    .add("units", "long")
    .add("revenue", "decimal(28,2)")
)
FACT_STREAM_COLUMNS = [
    "transaction_id",
    "date_key",
    "sku",
    "customer_id",
    "channel",
    "quantity",
    "opening_stock",
    "closing_stock",
    "unit_price",
    "unit_cost",
    "discount",
    "net_amount",
    "margin",
]


def as_stream_path(source: str) -> str:
    """A path a file stream can read: a one-item glob for a single ``.parquet`` file or table.

    A plain file path would be taken as the stream's base folder, which must be a folder.
    """
    source = source.rstrip("/")
    parent, name = source.rsplit("/", 1) if "/" in source else (".", source)
    if name.endswith(".parquet") and not any(ch in name for ch in "*?[{"):
        return f"{parent}/{{{name}}}"
    return source


def feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """The sales feed as a stream of Parquet files (a folder, a glob or one file)."""
    reader = spark.readStream.schema(SALES_FEED).option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(as_stream_path(source))


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{BATCH_COLUMN}={batch_id}"


def read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All rows written by batches under ``root``; none before the first batch."""
    return _batches(spark, root, schema).select(*schema.fieldNames())


def _batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Rows of all batches with their ``batch_id``; the batch folders are partitions of one table."""
    try:
        return spark.read.schema(schema).option("basePath", root).parquet(f"{root.rstrip('/')}/{BATCH_COLUMN}=*")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], T.StructType([*schema.fields, T.StructField(BATCH_COLUMN, T.IntegerType())]))


def stored_keys(spark: SparkSession, root: str, schema: T.StructType, keys: Sequence[str], before: int) -> DataFrame:
    """The key columns of all rows that batches before ``before`` wrote under ``root``.

    Keys up to the latest compaction come from its table; only the folders of later batches
    are listed and read.
    """
    key_schema = T.StructType([schema[k] for k in keys])
    until, folder = _latest_compaction(spark, root) or (0, None)
    found = spark.read.schema(key_schema).parquet(folder) if folder else spark.createDataFrame([], key_schema)
    later = [_batch_path(root, i) for i in range(until, before)]
    return found.unionByName(spark.read.schema(key_schema).parquet(*later)) if later else found


def _latest_compaction(spark: SparkSession, root: str) -> tuple[int, str] | None:
    try:
        entries = spark.read.schema(COMPACTIONS).json(f"{root}_keys/manifest")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    latest = entries.orderBy(F.desc("until")).first()
    return (latest["until"], f"{root}_keys/{latest['folder']}") if latest else None


def compact_keys(spark: SparkSession, root: str, schema: T.StructType, keys: Sequence[str]) -> None:
    """Gather the keys that batches wrote under ``root`` in one narrow table, sorted by the first.

    Run it while the stream is stopped. The newest batch is left out: after a failure it is
    replayed, and its own keys must not count as seen. The table is published by a manifest entry
    written last, so an interrupted compaction changes nothing.
    """
    newest = _batches(spark, root, schema).agg(F.max(BATCH_COLUMN)).first()[0] or 0
    compacted = _latest_compaction(spark, root)
    if newest <= (compacted[0] if compacted else 0):
        return
    folder = f"until-{newest}-{uuid.uuid4().hex}"
    seen = stored_keys(spark, root, schema, keys, newest)
    seen.repartitionByRange(*keys).sortWithinPartitions(*keys).write.parquet(f"{root}_keys/{folder}")
    spark.createDataFrame([(newest, folder)], COMPACTIONS).coalesce(1).write.mode("append").json(f"{root}_keys/manifest")


def _null_safe_condition(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def earliest_per_key(batch: DataFrame, keys: Sequence[str], order_by: str = "extracted_at") -> DataFrame:
    """The earliest row of each key (NULL equal to NULL), chosen by ``order_by``.

    Rows of one key that tie on ``order_by`` yet differ are settled by the whole row
    (column by column in table order, NULL first), so the choice never depends on how the
    rows were partitioned and a rerun keeps the same row. The minimum is combined
    map-side, so a key holding many rows is reduced in every task before the shuffle.
    """
    columns = batch.columns
    ranked = F.struct(F.col(order_by).alias("__order"), *[F.col(c) for c in columns])
    return batch.groupBy(*keys).agg(F.min(ranked).alias("__row")).select(*[F.col(f"__row.{c}") for c in columns])


def drop_seen(rows: DataFrame, seen: DataFrame, keys: Sequence[str], batch_keys: DataFrame | None = None) -> DataFrame:
    """Rows whose key (NULL equal to NULL) is not among the keys of ``seen``.

    Only the stored key columns are read, and only within the range of this batch's first
    key column (a stored key equal to a batch key must lie in it), so Parquet statistics
    skip stored files and row groups outside the range; when keys grow with arrival time,
    as sale ids do, a batch reads only recent stored keys. Stored keys that occur in this
    batch (a semi-join against ``batch_keys``, by default the keys of ``rows``) come back
    to meet the batch rows. Adaptive execution broadcasts the batch keys when their
    measured size at run time is under the broadcast threshold, so the stored keys are
    then never shuffled.
    """
    shared_dir(rows.sparkSession)
    if seen.isEmpty():
        return rows
    if batch_keys is None:
        batch_keys = rows.select(*keys)
    lead = keys[0]
    low, high, has_null = batch_keys.agg(
        F.min(lead), F.max(lead), F.max(F.col(lead).isNull().cast("int"))
    ).first()
    stored = seen.select(*keys)
    in_range = F.col(lead).between(low, high) if low is not None else F.lit(False)
    if has_null:
        in_range = in_range | F.col(lead).isNull()
    stored = stored.where(in_range)
    already = stored.join(batch_keys, _null_safe_condition(stored, batch_keys, keys), "left_semi")
    already = broadcast_if_small(already.distinct().checkpoint())
    return rows.join(already, _null_safe_condition(rows, already, keys), "left_anti")


def new_first_arrivals(
    batch: DataFrame,
    seen: DataFrame,
    keys: Sequence[str],
    order_by: str = "extracted_at",
) -> DataFrame:
    """The earliest row of each key in ``batch`` whose key is not in ``seen``.

    Only the keys are shuffled to find those that several rows bear, and then these rows to choose
    among them. If too many keys repeat to be sent to every executor, all rows are shuffled once.
    """
    shared_dir(batch.sparkSession)
    repeated = batch.groupBy(*keys).agg(F.count(F.lit(1)).alias("__rows")).where("__rows > 1").select(*keys).checkpoint()
    if repeated.count() > BROADCAST_ROW_LIMIT:
        first = earliest_per_key(batch, keys, order_by)
    else:
        is_repeated = _null_safe_condition(batch, repeated, keys)
        single = batch.join(F.broadcast(repeated), is_repeated, "left_anti")
        several = batch.join(F.broadcast(repeated), is_repeated, "left_semi")
        first = single.unionByName(earliest_per_key(several, keys, order_by))
    return drop_seen(first, seen, keys, batch.select(*keys))


def fact_columns(rows: DataFrame) -> DataFrame:
    """Fact columns of kept feed rows, keyed by natural keys; NULLs propagate."""
    return sales_lines(rows).select(*FACT_STREAM_COLUMNS)


def _complete(row_keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in row_keys:
        cond = cond & F.col(k).isNotNull()
    return cond


@dataclass
class SalesStreamPaths:
    """Folders one run of the sales stream writes, all under one root."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    @property
    def first_arrivals(self) -> str:
        return f"{self.root}/first_arrivals"

    @property
    def unkeyed(self) -> str:
        return f"{self.root}/unkeyed"

    @property
    def fact(self) -> str:
        return f"{self.root}/fact_sales"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def category_partials(self) -> str:
        return f"{self.root}/category_partials"

    @property
    def daily_channel_partials(self) -> str:
        return f"{self.root}/daily_channel_partials"

    @property
    def customer_versions(self) -> str:
        return f"{self.root}/customer_versions"


class SalesStreamWriter:
    """The ``foreachBatch`` function of the sales stream.

    Per batch it writes: the first arrival of each new transaction id, rows without an id,
    the fact rows of first arrivals with every key present, the quarantined rest, partial
    sums per category and per (sale day, channel), and customer attribute versions not seen
    before. Each write replaces the batch's own folder, so a replayed batch is idempotent.
    """

    #: Outputs a writer can produce; the first arrivals are always written, as later
    #: batches read their ids to recognise repeats.
    OUTPUTS = frozenset({"unkeyed", "fact", "quarantine", "category", "daily_channel", "customers"})

    def __init__(self, paths: SalesStreamPaths, outputs: frozenset[str] | set[str] | None = None):
        self.paths = paths
        self.outputs = frozenset(self.OUTPUTS if outputs is None else outputs)
        unknown = self.outputs - self.OUTPUTS
        if unknown:
            raise ValueError(f"unknown stream outputs: {sorted(unknown)}")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        p = self.paths
        write = _writer(batch_id)

        keyed = batch.where(F.col("transaction_id").isNotNull())
        unkeyed = batch.where(F.col("transaction_id").isNull())
        seen_ids = stored_keys(spark, p.first_arrivals, SALES_FEED, ["transaction_id"], before=batch_id)
        write(new_first_arrivals(keyed, seen_ids, ["transaction_id"]), p.first_arrivals)
        first = spark.read.schema(SALES_FEED).parquet(_batch_path(p.first_arrivals, batch_id))
        wanted = self.outputs

        if "unkeyed" in wanted:
            write(unkeyed, p.unkeyed)
        complete = _complete(["transaction_date", "sku", "customer_id", "channel"])
        kept = first.where(complete)
        if "fact" in wanted:
            write(fact_columns(kept), p.fact)
        if "quarantine" in wanted:
            write(first.where(~complete).unionByName(unkeyed), p.quarantine)

        lines = kept.select(
            "category",
            "transaction_date",
            "channel",
            "quantity",
            derive_net_amount("quantity", "unit_price").alias("net_amount"),
            derive_margin("quantity", "unit_price", "unit_cost").alias("margin"),
        )
        if "category" in wanted:
            write(
                lines.groupBy("category").agg(
                    F.sum("quantity").alias("units"),
                    F.sum("net_amount").alias("revenue"),
                    F.sum("margin").alias("profit"),
                ),
                p.category_partials,
            )
        if "daily_channel" in wanted:
            write(
                lines.groupBy("transaction_date", "channel").agg(
                    F.count(F.lit(1)).alias("sales"),
                    F.sum("quantity").alias("units"),
                    F.sum("net_amount").alias("revenue"),
                ),
                p.daily_channel_partials,
            )

        if "customers" in wanted:
            versions = (
                batch.where(F.col("customer_id").isNotNull())
                .groupBy(*CUSTOMER_VERSION)
                .agg(F.min("extracted_at").alias("first_seen"))
            )
            seen_versions = stored_keys(spark, p.customer_versions, CUSTOMER_VERSIONS, CUSTOMER_VERSION, before=batch_id)
            write(drop_seen(versions, seen_versions, CUSTOMER_VERSION), p.customer_versions)


def _writer(batch_id: int) -> Callable[[DataFrame, str], None]:
    def write(df: DataFrame, root: str) -> None:
        df.write.mode("overwrite").parquet(_batch_path(root, batch_id))

    return write


def run_sales_stream(
    spark: SparkSession,
    source: str,
    root: str | None = None,
    max_files_per_trigger: int = MAX_FILES_PER_TRIGGER,
    outputs: set[str] | None = None,
) -> SalesStreamPaths:
    """Process every feed file available now (resuming from the checkpoint), then stop.

    ``outputs`` names what to maintain besides the first arrivals (all by default); a
    stream restarted on the same root must keep the same outputs.
    """
    paths = SalesStreamPaths((root or new_work_dir(spark, "sales_stream")).rstrip("/"))
    query = (
        feed_stream(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(SalesStreamWriter(paths, outputs))
        .option("checkpointLocation", paths.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return paths


def compact_sales_stream(spark: SparkSession, paths: SalesStreamPaths) -> None:
    """Compact the keys by which a stopped sales stream recognises repeats; restart it afterwards."""
    compact_keys(spark, paths.first_arrivals, SALES_FEED, ["transaction_id"])
    compact_keys(spark, paths.customer_versions, CUSTOMER_VERSIONS, CUSTOMER_VERSION)


# Views over what the stream has written -------------------------------------------------


def deduplicated_feed(spark: SparkSession, paths: SalesStreamPaths) -> DataFrame:
    """Every feed row except later arrivals of a transaction id already seen."""
    return read_batches(spark, paths.first_arrivals, SALES_FEED).unionByName(
        read_batches(spark, paths.unkeyed, SALES_FEED)
    )


def fact_table(spark: SparkSession, paths: SalesStreamPaths) -> DataFrame:
    """The fact appended so far: one row per kept transaction id."""
    schema = fact_columns(spark.createDataFrame([], SALES_FEED)).schema
    return read_batches(spark, paths.fact, schema).select(*FACT_STREAM_COLUMNS)


def quarantined_rows(spark: SparkSession, paths: SalesStreamPaths) -> DataFrame:
    """Rows the incremental fact load set aside: rows without a transaction id, and first
    arrivals missing their date, SKU, customer or channel."""
    return read_batches(spark, paths.quarantine, SALES_FEED)


def category_profit(spark: SparkSession, paths: SalesStreamPaths) -> DataFrame:
    """Units, revenue and profit per category, summed from the per-batch partials."""
    partials = read_batches(spark, paths.category_partials, CATEGORY_PARTIALS)
    return partials.groupBy("category").agg(
        F.sum("units").cast("bigint").alias("units"),
        F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
        F.sum("profit").cast("decimal(28,2)").alias("profit"),
    )


def daily_channel_sales(spark: SparkSession, paths: SalesStreamPaths) -> DataFrame:
    """Sales, units and revenue per (sale day, channel), summed from the per-batch partials."""
    partials = read_batches(spark, paths.daily_channel_partials, DAILY_CHANNEL_PARTIALS)
    return partials.groupBy("transaction_date", "channel").agg(
        F.sum("sales").cast("bigint").alias("sales"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
    )


def new_customer_versions(spark: SparkSession, paths: SalesStreamPaths) -> DataFrame:
    """Each customer attribute version once, with the time it was first seen."""
    return read_batches(spark, paths.customer_versions, CUSTOMER_VERSIONS)


# Jobs over a folder of source tables ----------------------------------------------------


def _feed_source(source_dir: str) -> str:
    return os.path.join(source_dir, "store_transactions.parquet")


def stream_dedupe_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The feed without re-sent or repeated rows: the first arrival of each transaction id."""
    return deduplicated_feed(spark, run_sales_stream(spark, _feed_source(source_dir), outputs={"unkeyed"}))


def stream_fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact loaded incrementally from the stream: each complete sale once."""
    return fact_table(spark, run_sales_stream(spark, _feed_source(source_dir), outputs={"fact", "quarantine"}))


def stream_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """The feed rows the incremental fact load quarantines, for follow-up at the source."""
    return quarantined_rows(spark, run_sales_stream(spark, _feed_source(source_dir), outputs={"fact", "quarantine"}))


def stream_category_profit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units, revenue and profit per category over the deduplicated stream."""
    return category_profit(spark, run_sales_stream(spark, _feed_source(source_dir), outputs={"category"}))


def stream_daily_channel_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily sales per channel maintained from the stream."""
    return daily_channel_sales(spark, run_sales_stream(spark, _feed_source(source_dir), outputs={"daily_channel"}))


def stream_new_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer attribute version when first seen in the stream."""
    return new_customer_versions(spark, run_sales_stream(spark, _feed_source(source_dir), outputs={"customers"}))
