"""What the sales feed tells beyond the cube: products bought together, and columns that determine
others, from which the cube's hierarchies are chosen."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.dependencies import determining_sets
from starloom.operators.keys import assign_surrogate_keys
from starloom.operators.lookup import filter_not_null
from starloom.operators.partners import best_partners
from starloom.plans.sales import read_feed
from starloom.plans.star import CUSTOMER_ATTRIBUTES, PRODUCT_ATTRIBUTES
from starloom.session import shared_dir

#: Stands for all anonymous buyers.
ANONYMOUS = "CF"


def bought_together(feed: DataFrame, partners: int = 5, anonymous: str = ANONYMOUS) -> DataFrame:
    """The ``partners`` SKUs that share the most baskets with each SKU.

    A basket is what a customer bought on one day; returns and anonymous buyers form none. ``lift``
    tells how much more often two SKUs meet than if they were bought independently. SKUs are numbered
    in their order, so that baskets are short lists of numbers and ties go to the smaller SKU.
    """
    shared_dir(feed.sparkSession)
    sold = filter_not_null(feed, ["sku", "customer_id", "transaction_date"])
    sold = sold.where((F.col("quantity") > 0) & (F.col("customer_id") != anonymous))
    baskets = sold.groupBy("customer_id", "transaction_date").agg(F.collect_set("sku").alias("skus"))
    baskets = baskets.select(F.monotonically_increasing_id().alias("basket"), "skus").checkpoint()
    counts = baskets.select(F.explode("skus").alias("sku")).groupBy("sku").agg(F.count(F.lit(1)).alias("baskets"))
    skus = assign_surrogate_keys(counts, ["sku"], "item")
    items = baskets.where(F.size("skus") > 1).select("basket", F.explode("skus").alias("sku"))
    numbered = items.join(skus, "sku").groupBy("basket").agg(F.collect_list("item").alias("items")).checkpoint()
    best = best_partners(numbered, "items", partners)
    others = skus.select(F.col("item").alias("partner"), F.col("sku").alias("partner_sku"), F.col("baskets").alias("__partner"))
    every = baskets.select(F.count(F.lit(1))).scalar()
    lift = F.col("shared").cast("double") * every / (F.col("baskets").cast("double") * F.col("__partner"))
    return best.join(skus, "item").join(others, "partner").select(
        "sku", "rank", "partner_sku", "baskets", F.col("shared").alias("shared_baskets"), lift.alias("lift")
    )


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """The products most often bought with each product."""
    return bought_together(read_feed(spark, source_dir))


def discover_attribute_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which product columns, and which customer columns, determine which others of theirs."""
    feed, found = read_feed(spark, source_dir), None
    for dimension, attributes in (("product", PRODUCT_ATTRIBUTES), ("customer", CUSTOMER_ATTRIBUTES)):
        versions = filter_not_null(feed, attributes[:1]).select(*attributes).distinct()
        sets = determining_sets(versions, attributes).select(F.lit(dimension).alias("dimension"), "*")
        found = sets if found is None else found.union(sets)
    return found
