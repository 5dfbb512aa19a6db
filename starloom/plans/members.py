"""One spelling for every member of the sales feed's channels, places, segments and product groups."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.text import strip_outer
from starloom.operators.lookup import broadcast_if_small
from starloom.plans.sales import read_feed
from starloom.session import new_work_dir

MEMBER_COLUMNS = ["channel", "segment", "department", "municipality", "brand", "category", "subcategory"]


def _plain(text: str) -> str:
    return "".join(c for c in unicodedata.normalize("NFD", text.lower()) if not unicodedata.combining(c))


@F.pandas_udf(T.StringType())
def without_case_and_accents(values: pd.Series) -> pd.Series:
    """Lower-cased text without combining marks; Spark has no function for Unicode decomposition."""
    return values.map(_plain, na_action="ignore")


def member_spellings(feed: DataFrame) -> DataFrame:
    """Every stored value of the member columns with its count and the member's usual spelling.

    Values that differ only in outer white space, case or accents name one member. Its usual
    spelling is the most frequent one without outer white space, the smallest if several are.
    The feed is reduced to its distinct values first; only they reach Python.
    """
    values = feed.select(*MEMBER_COLUMNS).unpivot([], MEMBER_COLUMNS, "column_name", "value")
    counted = values.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("occurrences")
    )
    named = counted.withColumn("spelling", strip_outer("value")).withColumn(
        "member", without_case_and_accents("spelling")
    )
    votes = F.sum("occurrences").over(Window.partitionBy("column_name", "member", "spelling"))
    best = F.min(F.struct(-F.col("votes"), "spelling")).over(Window.partitionBy("column_name", "member"))
    return (
        named.withColumn("votes", votes)
        .withColumn("best", best)
        .select("column_name", "value", F.col("best.spelling").alias("standard_value"), "occurrences")
    )


def with_standard_members(feed: DataFrame, spellings: DataFrame) -> DataFrame:
    """The feed with each member value replaced by its usual spelling; all else stays."""
    changes = spellings.where(F.col("value") != F.col("standard_value"))
    out = feed
    for column in MEMBER_COLUMNS:
        change = changes.where(F.col("column_name") == column).select(
            F.col("value").alias(column), F.col("standard_value").alias("__standard")
        )
        out = out.join(broadcast_if_small(change), column, "left")
        out = out.withColumn(column, F.coalesce("__standard", column)).drop("__standard")
    return out.select(*feed.columns)


def standardize_sales_members(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Write the spellings (``spellings``) and the feed in standard spelling (``feed``); return the spellings.

    Replaces earlier content of both.
    """
    root = (output_root or new_work_dir(spark, "standard_members")).rstrip("/")
    feed = read_feed(spark, source_dir)
    member_spellings(feed).write.mode("overwrite").parquet(f"{root}/spellings")
    spellings = spark.read.parquet(f"{root}/spellings")
    with_standard_members(feed, spellings).write.mode("overwrite").parquet(f"{root}/feed")
    return spellings
