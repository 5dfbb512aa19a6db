"""Reading source tables and CSV files, and writing CSV output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starloom.operators.cleaning import null_missing_tokens


def scan_csv(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read a CSV file with a header row, every field as text.

    Fields may be double-quoted, with a doubled quote inside; quoted commas stay in their
    field. Blanks, tabs and case are kept exactly. An empty field is NULL. When ``columns``
    is given the file must have exactly those columns, all read as strings. A missing path
    raises an error.
    """
    reader = spark.read.option("header", True).option("escape", '"').option("mode", "FAILFAST")
    if columns is not None:
        reader = reader.schema(T.StructType([T.StructField(c, T.StringType()) for c in columns]))
        reader = reader.option("enforceSchema", False)
    return reader.csv(path)


def scan_csv_with_tokens(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """``scan_csv`` followed by turning missing-value tokens such as ``NA`` into NULL."""
    return null_missing_tokens(scan_csv(spark, path, columns))


def sink_csv(df: DataFrame, path: str, quote_all: bool = False) -> None:
    """Write ``df`` as CSV with a header and no index column, replacing earlier output.

    Inner double quotes are doubled and leading or trailing blanks are kept (Spark's writer
    would otherwise strip them).
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("quoteAll", quote_all)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read back a CSV written by ``sink_csv`` with its known schema."""
    return spark.read.option("header", True).option("escape", '"').schema(schema).csv(path)
