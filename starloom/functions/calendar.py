"""Calendar keys and parts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def date_smart_key(col: Column | str) -> Column:
    """The integer ``yyyymmdd`` of a date (year x 10000 + month x 100 + day); NULL stays NULL."""
    d = F.col(col) if isinstance(col, str) else col
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_parts(df: DataFrame, col: str, prefix: str = "") -> DataFrame:
    """Add ``year``, ``month`` and ``day`` columns taken from a date column."""
    d = F.to_date(F.col(col))
    return df.withColumns(
        {
            f"{prefix}year": F.year(d).cast("int"),
            f"{prefix}month": F.month(d).cast("int"),
            f"{prefix}day": F.dayofmonth(d).cast("int"),
        }
    )


def year_of_key(date_key: Column | str) -> Column:
    """The year held in a ``yyyymmdd`` key, by integer division."""
    k = F.col(date_key) if isinstance(date_key, str) else date_key
    return F.floor(k / 10000).cast("int")
