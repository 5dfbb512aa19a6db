"""Building the star schema from the flat sales feed.

The feed is scanned once per dimension with only the columns that dimension needs (Parquet
column pruning and pushed-down null filters), distinct rows are found with a map-side
partial aggregate, and keys are numbered with ``assign_surrogate_keys``. The fact reads the
feed once more and resolves its three natural keys with size-checked broadcast lookups, so
at scale the fact is not shuffled for its joins.

Analytic queries do not need surrogate keys at all when the dimensions come from the same
feed: every non-null natural key of the feed is then in its dimension, so a lookup succeeds
exactly when the natural key is non-null, and the lowest key of a natural key belongs to
its smallest attribute version. ``CubeInputs.from_feed`` uses this to aggregate facts by
natural key with no numbering and no lookup joins.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.amounts import derive_margin, derive_net_amount, zero_discount
from starloom.functions.calendar import date_parts, date_smart_key
from starloom.functions.codepage import longer_than, outside_code_page
from starloom.operators.keys import assign_surrogate_keys
from starloom.operators.lookup import filter_not_null, lookup_surrogate_key, project_columns, update_from_lookup
from starloom.schemas import DIM_DATE

CUSTOMER_ATTRIBUTES = ["customer_id", "customer_name", "segment", "department", "municipality"]
PRODUCT_ATTRIBUTES = ["sku", "product_name", "brand", "category", "subcategory"]

#: The worksheet the manufacturer enrichment reads by default.
MANUFACTURER_SHEET = "Fabricantes"

#: Warehouse column widths (characters) the enrichment's sheet text must fit.
SKU_WIDTH = 50
MANUFACTURER_WIDTH = 100

#: The fact's lookups in the order a rejected sale reports them: (reason, natural key, key).
LOOKUP_ORDER = [
    ("product", "sku", "product_key"),
    ("customer", "customer_id", "customer_key"),
    ("channel", "channel", "channel_key"),
]

#: Measure columns of a fact row, in table order.
MEASURE_COLUMNS = [
    "quantity",
    "opening_stock",
    "closing_stock",
    "unit_price",
    "unit_cost",
    "discount",
    "net_amount",
    "margin",
]

FACT_COLUMNS = ["sale_key", "date_key", "product_key", "customer_key", "channel_key", *MEASURE_COLUMNS]


def build_dim_channel(feed: DataFrame) -> DataFrame:
    """Each distinct non-null channel, compared exactly, keyed 1..n in code-point order."""
    channels = feed.where(F.col("channel").isNotNull()).select("channel").distinct()
    keyed = assign_surrogate_keys(channels, ["channel"], "channel_key")
    return keyed.select("channel_key", "channel")


def build_dim_customer(feed: DataFrame) -> DataFrame:
    """Each distinct customer attribute combination with a non-null id, keyed 1..n.

    A customer seen with two versions of its attributes yields two rows sharing the id.
    """
    versions = feed.where(F.col("customer_id").isNotNull()).select(*CUSTOMER_ATTRIBUTES).distinct()
    keyed = assign_surrogate_keys(versions, CUSTOMER_ATTRIBUTES, "customer_key")
    return keyed.select("customer_key", *CUSTOMER_ATTRIBUTES)


def product_versions(feed: DataFrame) -> DataFrame:
    """Each distinct product attribute combination with a non-null SKU (the product
    dimension's rows before numbering)."""
    return feed.where(F.col("sku").isNotNull()).select(*PRODUCT_ATTRIBUTES).distinct()


def known_skus(feed: DataFrame) -> DataFrame:
    """The SKUs the product dimension holds: every distinct non-null SKU of the feed."""
    return feed.where(F.col("sku").isNotNull()).select("sku").distinct()


def build_dim_product(feed: DataFrame) -> DataFrame:
    """Each distinct product attribute combination with a non-null SKU, keyed 1..n.

    ``manufacturer`` starts NULL; ``enrich_manufacturer`` fills it from the worksheet.
    """
    versions = product_versions(feed)
    keyed = assign_surrogate_keys(versions, PRODUCT_ATTRIBUTES, "product_key")
    return keyed.select("product_key", *PRODUCT_ATTRIBUTES, F.lit(None).cast("string").alias("manufacturer"))


def build_dim_date(feed: DataFrame) -> DataFrame:
    """One row per date that has a sale (a sparse calendar), keyed by ``yyyymmdd``.

    Month and weekday names are part of the table but are not loaded, so they are NULL.
    """
    dates = (
        feed.where(F.col("transaction_date").isNotNull())
        .select(F.col("transaction_date").alias("calendar_date"))
        .distinct()
        .withColumn("date_key", date_smart_key("calendar_date"))
    )
    return project_columns(date_parts(dates, "calendar_date"), {"month_name": None, "weekday_name": None}, DIM_DATE)


def first_versions(feed: DataFrame, natural_key: str, attributes: Sequence[str]) -> DataFrame:
    """Per non-null natural key, the attributes of its smallest version.

    Versions compare column by column in code-point order with NULL first, the order in
    which dimension keys are numbered, so this is the version the lowest key belongs to.
    Distinct versions are found first with a hash aggregate (combined map-side), and only
    they are ranked within each key.
    """
    versions = feed.where(F.col(natural_key).isNotNull()).select(natural_key, *attributes).distinct()
    order = Window.partitionBy(natural_key).orderBy(*[F.col(a).asc_nulls_first() for a in attributes])
    return versions.withColumn("__rank", F.row_number().over(order)).where(F.col("__rank") == 1).drop("__rank")


class UnfitTextError(ValueError):
    """Worksheet text does not fit the product dimension's columns."""


def manufacturer_updates(sheet: DataFrame, worksheet: str = MANUFACTURER_SHEET) -> DataFrame:
    """The (sku, manufacturer) rows of one worksheet that can update products.

    Text the warehouse cannot hold (a SKU over 50 or a manufacturer over 100 characters, or a
    character outside Windows-1252) raises ``UnfitTextError`` here, before any update: a
    small job over the worksheet looks for one such row.
    """
    rows = sheet.where(
        (F.col("sheet") == worksheet) & F.col("sku").isNotNull() & F.col("manufacturer").isNotNull()
    ).select("sku", "manufacturer")
    unfit = (
        longer_than("sku", SKU_WIDTH)
        | longer_than("manufacturer", MANUFACTURER_WIDTH)
        | outside_code_page("sku")
        | outside_code_page("manufacturer")
    )
    example = rows.where(unfit).limit(1).collect()
    if example:
        raise UnfitTextError(f"manufacturer sheet text does not fit the product dimension: {example[0].asDict()}")
    return rows


def enrich_manufacturer(
    dim_product: DataFrame, sheet: DataFrame, worksheet: str = MANUFACTURER_SHEET
) -> DataFrame:
    """Set each product's manufacturer from the worksheet, matching the SKU exactly.

    With several manufacturers for one SKU the greatest (code-point order) wins; unknown
    SKUs insert nothing, and applying the update twice gives the same table.
    """
    return update_from_lookup(dim_product, manufacturer_updates(sheet, worksheet), "sku", "manufacturer")


def derive_stock_and_discount(df: DataFrame) -> DataFrame:
    """Opening and closing stock copied from the stock before and after the sale, and the
    constant discount 0.00 (no discount is ever applied)."""
    return df.withColumns(
        {
            "opening_stock": F.col("stock_before"),
            "closing_stock": F.col("stock_after"),
            "discount": zero_discount(),
        }
    )


def sales_lines(feed: DataFrame, *more: str) -> DataFrame:
    """Feed rows with their derived fact columns, still carrying the natural keys and, if wanted,
    ``more`` of the feed's columns.

    ``date_key`` is computed from the sale date rather than looked up (NULL for a sale
    without a date, which ``build_fact_sales`` rejects). Amounts let NULLs propagate.
    """
    date_key = date_smart_key("transaction_date")
    keys = [c for c in ("product_key", "customer_key", "channel_key") if c in feed.columns]
    return derive_stock_and_discount(feed).select(
        "transaction_id",
        "sku",
        "customer_id",
        "channel",
        *keys,
        date_key.cast("int").alias("date_key"),
        "quantity",
        "opening_stock",
        "closing_stock",
        "unit_price",
        "unit_cost",
        "discount",
        derive_net_amount("quantity", "unit_price").alias("net_amount"),
        derive_margin("quantity", "unit_price", "unit_cost").alias("margin"),
        *more,
    )


def matched_sales(feed: DataFrame, *more: str) -> DataFrame:
    """Fact lines of a feed whose dimensions were built from that same feed.

    Every non-null natural key is then in its dimension, so the three lookups reduce to
    NULL checks (pushed down to the Parquet scan) and no join is needed.
    """
    return sales_lines(filter_not_null(feed, [natural_key for _, natural_key, _ in LOOKUP_ORDER]), *more)


def with_dimension_keys(
    feed: DataFrame,
    dim_product: DataFrame,
    dim_customer: DataFrame,
    dim_channel: DataFrame,
) -> DataFrame:
    """Every feed row whose three lookups match, repeats included, with the keys they give.

    Lookups take the lowest key of a natural key, so rows never multiply.
    """
    dims = {"sku": dim_product, "customer_id": dim_customer, "channel": dim_channel}
    resolved = feed
    for _, natural_key, key in LOOKUP_ORDER:
        resolved = lookup_surrogate_key(resolved, dims[natural_key], natural_key, key)
    return resolved


def fact_rows(
    feed: DataFrame,
    dim_product: DataFrame,
    dim_customer: DataFrame,
    dim_channel: DataFrame,
) -> DataFrame:
    """Fact rows without ``sale_key``: every feed row whose three lookups match."""
    lines = sales_lines(with_dimension_keys(feed, dim_product, dim_customer, dim_channel))
    return lines.select("transaction_id", *[c for c in FACT_COLUMNS if c != "sale_key"])


class MissingSaleDateError(ValueError):
    """A sale kept by the fact load has no date, so its required date key cannot be set."""


def check_sale_dates(feed: DataFrame) -> None:
    """Raise ``MissingSaleDateError`` if a sale with product, customer and channel has no date.

    Meant to run before a load: the filter reaches the Parquet scan, which skips files whose
    statistics show no missing date.
    """
    complete = filter_not_null(feed, [natural_key for _, natural_key, _ in LOOKUP_ORDER])
    undated = complete.where(F.col("transaction_date").isNull()).limit(1).collect()
    if undated:
        raise MissingSaleDateError(f"a sale that passes every lookup has no transaction_date: {undated[0].asDict()}")


def build_fact_sales(
    feed: DataFrame,
    dim_product: DataFrame,
    dim_customer: DataFrame,
    dim_channel: DataFrame,
    num_partitions: int | None = None,
    first_key: int = 1,
) -> DataFrame:
    """The sales and inventory fact, ``sale_key`` numbering rows from ``first_key`` by transaction id.

    Rows sharing a transaction id (re-sent or repeated sales) are numbered in the order of
    their other fact columns (NULL first), so the keys never depend on partitioning; exact
    copies are interchangeable, and a row identity splits them across partitions so a hot
    id or a large group of copies cannot overload a task.
    Run ``check_sale_dates`` on the feed first: the date key is required.

    The fact is range-partitioned into ``num_partitions`` sorted slices for numbering
    (``spark.sql.shuffle.partitions`` by default); size it so one slice fits a task.
    """
    rows = fact_rows(feed, dim_product, dim_customer, dim_channel)
    order = ["transaction_id", *[c for c in FACT_COLUMNS if c != "sale_key"]]
    keyed = assign_surrogate_keys(
        rows,
        order,
        "sale_key",
        key_type="bigint",
        num_partitions=num_partitions,
        break_ties=True,
        start=first_key,
    )
    return keyed.select(*FACT_COLUMNS)


def lookup_rejects(feed: DataFrame, require_date: bool = False) -> DataFrame:
    """Feed rows the fact load drops, with ``reason``: the first failing lookup.

    The dimensions take every natural key of the feed, so a lookup fails exactly when its
    natural key is NULL. Lookups are tried in the order product, customer, channel; with
    ``require_date``, rows that pass them but have no date are rejected too. All feed columns
    are returned unchanged.
    """
    checks = [(name, natural_key) for name, natural_key, _ in LOOKUP_ORDER]
    if require_date:
        checks.append(("date", "transaction_date"))
    reason = F.coalesce(*[F.when(F.col(column).isNull(), F.lit(name)) for name, column in checks])
    return feed.withColumn("reason", reason).where(F.col("reason").isNotNull())


@dataclass
class Star:
    """The four dimensions and the fact of one load."""

    dim_product: DataFrame
    dim_customer: DataFrame
    dim_channel: DataFrame
    dim_date: DataFrame
    fact: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "dim_product": self.dim_product,
            "dim_customer": self.dim_customer,
            "dim_channel": self.dim_channel,
            "dim_date": self.dim_date,
            "fact_sales": self.fact,
        }


def build_keyed_dimensions(feed: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The product, customer and channel dimensions, numbered concurrently.

    Each numbering is its own eager job; submitting them from separate threads lets their
    stages share the cluster instead of running one after another.
    """
    with ThreadPoolExecutor(max_workers=3) as pool:
        jobs = [pool.submit(build, feed) for build in (build_dim_product, build_dim_customer, build_dim_channel)]
        product, customer, channel = (job.result() for job in jobs)
    return product, customer, channel


def build_star(feed: DataFrame, sheet: DataFrame | None = None, worksheet: str = MANUFACTURER_SHEET) -> Star:
    """All four dimensions and the numbered fact from one feed.

    The product dimension is enriched with manufacturers when a worksheet is given. The
    enrichment changes no key, so it runs alongside the fact's numbering. A sale without a date
    stops the load before anything is built.
    """
    check_sale_dates(feed)
    dim_product, dim_customer, dim_channel = build_keyed_dimensions(feed)
    with ThreadPoolExecutor(max_workers=2) as pool:
        fact_job = pool.submit(build_fact_sales, feed, dim_product, dim_customer, dim_channel)
        if sheet is not None:
            dim_product = pool.submit(enrich_manufacturer, dim_product, sheet, worksheet).result()
        fact = fact_job.result()
    return Star(dim_product, dim_customer, dim_channel, build_dim_date(feed), fact)


@dataclass
class CubeInputs:
    """What cube queries read: fact lines and the attributes of each dimension key.

    ``products``, ``customers`` and ``channels`` hold one row per value of the fact's
    ``product_key``, ``customer_key`` and ``channel_key`` columns (whatever those are named
    here); ``dates`` is the date dimension. ``lines`` holds the sales of all feed rows with the
    attributes written on them, if the inputs come straight from a feed.
    """

    fact: DataFrame
    products: DataFrame
    customers: DataFrame
    channels: DataFrame
    dates: DataFrame
    product_key: str = "product_key"
    customer_key: str = "customer_key"
    channel_key: str = "channel_key"
    lines: DataFrame | None = None

    @classmethod
    def from_star(cls, star: Star) -> CubeInputs:
        """Inputs over stored or built star tables, joined on surrogate keys."""
        return cls(star.fact, star.dim_product, star.dim_customer, star.dim_channel, star.dim_date)

    @classmethod
    def from_feed(cls, feed: DataFrame) -> CubeInputs:
        """Inputs straight from the feed, keyed by natural keys: no numbering, no lookup joins.

        Equivalent to the star built from the same feed, because every natural key's lowest
        surrogate key belongs to its smallest attribute version.
        """
        return cls(
            fact=matched_sales(feed, "transaction_date"),
            products=first_versions(feed, "sku", PRODUCT_ATTRIBUTES[1:]),
            customers=first_versions(feed, "customer_id", CUSTOMER_ATTRIBUTES[1:]),
            channels=feed.where(F.col("channel").isNotNull()).select("channel").distinct(),
            dates=build_dim_date(feed),
            product_key="sku",
            customer_key="customer_id",
            channel_key="channel",
            lines=sales_lines(feed, *PRODUCT_ATTRIBUTES[1:], *CUSTOMER_ATTRIBUTES[1:]),
        )
