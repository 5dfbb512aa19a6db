"""Demand forecast: each product's units for the coming months, from its monthly sales.

A product's level is the mean of its last twelve whole months, recent ones counting more, each
freed of the season. The season is one factor for each calendar month, learnt from the sales of all
products together, since a single product sells too seldom to show one. Level times season is
the forecast.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.lookup import filter_not_null
from starloom.plans.sales import read_feed
from starloom.session import shared_dir

_MONTHS = 12
#: Years that the season is learnt from.
_SEASON_YEARS = 2


def monthly_units(feed: DataFrame) -> DataFrame:
    """Units per SKU and month (its first day); returns count against them and nulls as zero."""
    sales = filter_not_null(feed, ["sku", "transaction_date"])
    month = F.trunc("transaction_date", "month").alias("month_start")
    return sales.groupBy("sku", month).agg(
        F.sum(F.coalesce("quantity", F.lit(0))).cast("double").alias("units"), F.max("transaction_date").alias("last_sale")
    )


def season_factors(monthly: DataFrame, until: date) -> DataFrame:
    """``month`` and ``factor``: its share of sales against an even year's, in whole years before ``until``.

    A month that the years lack, or in which returns outweigh sales, has no row.
    """
    years = monthly.where(F.col("month_start") < F.lit(until)).where(
        F.col("month_start") >= F.add_months(F.lit(until), -_MONTHS * _SEASON_YEARS)
    )
    by_month = years.groupBy("month_start").agg(F.sum("units").alias("units"))
    mean = by_month.select(F.avg("units")).scalar()
    factors = by_month.groupBy(F.month("month_start").alias("month")).agg((F.avg("units") / F.nullif(mean, F.lit(0.0))).alias("factor"))
    return factors.where("factor > 0")


def demand_forecast(feed: DataFrame, last_day: date, months: int = 3, fading: float = 0.95) -> DataFrame:
    """``forecast_units`` of every SKU sold in the year up to ``last_day``, for the ``months`` after it.

    Sales after ``last_day`` are not looked at, and a month that it cuts short adds nothing to the
    level. A month counts ``fading`` times as much as the one after it. Forecasts are never negative.
    """
    shared_dir(feed.sparkSession)
    known = monthly_units(feed.where(F.col("transaction_date") <= F.lit(last_day))).checkpoint()
    day_after = F.date_add(F.lit(last_day), 1)
    until = feed.sparkSession.range(1).select(F.trunc(day_after, "month")).first()[0]
    season = F.broadcast(season_factors(known, until).checkpoint())  # twelve rows at most
    seasonal = known.withColumn("month", F.month("month_start")).join(season, "month", "left")
    age = F.months_between(F.lit(until), "month_start").cast("int")
    counted = F.when(age.between(1, _MONTHS), F.col("units") / F.coalesce("factor", F.lit(1.0)) * F.pow(F.lit(fading), age - 1))
    weights = sum(fading**i for i in range(_MONTHS))
    levels = seasonal.groupBy("sku").agg(
        (F.coalesce(F.sum(counted), F.lit(0.0)) / weights).alias("level"), F.max("last_sale").alias("last_sale")
    )
    sold = levels.where(F.col("last_sale") > F.add_months(F.lit(last_day), -_MONTHS))
    first = F.add_months(F.trunc(F.lit(last_day), "month"), 1)
    ahead = F.explode(F.transform(F.sequence(F.lit(0), F.lit(months - 1)), lambda i: F.add_months(first, i)))
    wanted = sold.select("sku", "level", ahead.alias("start")).withColumn("month", F.month("start"))
    units = F.greatest(F.col("level"), F.lit(0.0)) * F.coalesce("factor", F.lit(1.0))
    return wanted.join(season, "month", "left").select("sku", F.year("start").alias("year"), "month", units.alias("forecast_units"))


def forecast_product_demand(spark: SparkSession, source_dir: str, last_day: date = date(2025, 9, 30)) -> DataFrame:
    """Units each product is expected to sell in the three months after the last known day."""
    return demand_forecast(read_feed(spark, source_dir), last_day)
