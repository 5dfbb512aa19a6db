"""Lookups of what was valid on a day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import shared_dir


def lookup_as_of(df: DataFrame, versions: DataFrame, key: str, day: str, valid_from: str) -> DataFrame:
    """``df`` with the columns of the version of its ``key`` that began last by its ``day``.

    Both sides are merged in date order once per key and distinct day, so a key with any number of
    rows has at most one per calendar day there, and no range is compared. The result of the
    merge is stored, and a plain join on key and day brings it to the rows. Rows without key or
    day, or before the first version, are left out. A key has one version a day at most.
    """
    shared_dir(df.sparkSession)
    columns = [c for c in versions.columns if c not in (key, valid_from)]
    begun = versions.select(key, F.col(valid_from).alias(day), F.struct(*columns).alias("__version"))
    days = df.select(key, day).where(F.col(key).isNotNull() & F.col(day).isNotNull()).distinct()
    merged = days.unionByName(begun, allowMissingColumns=True).groupBy(key, day).agg(
        F.max("__version").alias("__version"), F.count_if(F.col("__version").isNull()).alias("__asked")
    )
    so_far = Window.partitionBy(key).orderBy(day).rowsBetween(Window.unboundedPreceding, 0)
    valid = merged.withColumn("__version", F.last("__version", ignorenulls=True).over(so_far))
    valid = valid.where("__asked > 0 AND __version IS NOT NULL").select(key, day, "__version.*").checkpoint()
    return df.join(valid, [key, day])
