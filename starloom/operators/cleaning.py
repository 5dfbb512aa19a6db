"""Generic cleaning operators: missing-value tokens, deduplication, mean imputation, labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Field texts a CSV reader treats as missing by default (plus the empty field), as in the
#: pandas default ``na_values`` list.
MISSING_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]


def null_missing_tokens(
    df: DataFrame, cols: Sequence[str] | None = None, tokens: Sequence[str] = tuple(MISSING_TOKENS)
) -> DataFrame:
    """Turn fields that are exactly one of ``tokens`` (by default empty or a missing-value
    token such as ``NA``) into NULL."""
    targets = set(cols if cols is not None else df.columns)
    return df.select(
        *[
            F.when(~F.col(c).isin(list(tokens)), F.col(c)).alias(c) if c in targets else F.col(c)
            for c in df.columns
        ]
    )


def distinct_rows(df: DataFrame) -> DataFrame:
    """Remove rows equal to another in every column (NULL equals NULL), keeping one."""
    return df.dropDuplicates()


def impute_mean(df: DataFrame, col: str) -> DataFrame:
    """Replace NULLs in ``col`` with the mean of its non-null values.

    The mean is a scalar subquery, planned once by Catalyst: no cross join and no trip of
    the data through the driver. With no non-null value the column stays NULL.
    """
    mean = df.select(F.avg(col)).scalar()
    return df.withColumn(col, F.coalesce(F.col(col), mean))


def fill_unknown(df: DataFrame, label: str = "Desconocido", date_format: str = "yyyy-MM-dd") -> DataFrame:
    """Label every remaining missing date or text value; dates become ``date_format`` text.

    Numeric columns keep their type (and any NULL), so the output schema never depends on
    the data.
    """
    out = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.DateType):
            out.append(F.coalesce(F.date_format(c, date_format), F.lit(label)).alias(field.name))
        elif isinstance(field.dataType, T.StringType):
            out.append(F.coalesce(c, F.lit(label)).alias(field.name))
        else:
            out.append(c)
    return df.select(*out)
