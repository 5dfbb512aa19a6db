"""The customer cleaning job: repair a dirty customer file, deduplicate, impute, report.

Steps run in a fixed order, because it changes the answer: repair every field, then drop
exact duplicates (rows that differed only in case or blanks now merge), then impute missing
spend with the mean of what remains, then label missing dates. The mean is a scalar
subquery over the checkpointed unique rows, so there is no cross join and nothing passes
through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.parsing import parse_decimal_comma, parse_mixed_dates
from starloom.functions.text import normalize_text
from starloom.operators.cleaning import distinct_rows, fill_unknown, impute_mean, null_missing_tokens
from starloom.schemas import CUSTOMER_FILE_COLUMNS
from starloom.session import shared_dir
from starloom.sources.files import read_csv_typed, scan_csv_with_tokens, sink_csv

CUSTOMER_TABLE = "shopper_file"
TEXT_COLUMNS = ["name", "gender", "city", "category"]

#: Label of a missing signup date in the clean file.
UNKNOWN_DATE = "Desconocido"

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("signup_date", T.StringType()),
        T.StructField("spend", T.DoubleType()),
        T.StructField("city", T.StringType()),
        T.StructField("category", T.StringType()),
    ]
)


def read_customer_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the dirty customer CSV, every field as text, missing-value tokens as NULL."""
    return scan_csv_with_tokens(spark, path, CUSTOMER_FILE_COLUMNS)


def read_customer_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer file stored as a Parquet table of text, read like the CSV."""
    raw = spark.read.parquet(f"{source_dir.rstrip('/')}/{CUSTOMER_TABLE}.parquet")
    return null_missing_tokens(raw.select(*[F.col(c).cast("string") for c in CUSTOMER_FILE_COLUMNS]))


def repair_fields(raw: DataFrame) -> DataFrame:
    """Typed, repaired fields: amounts with decimal commas, two date formats, title-cased text."""
    return raw.select(
        F.col("customer_id").try_cast("bigint").alias("customer_id"),
        normalize_text("name").alias("name"),
        normalize_text("gender").alias("gender"),
        parse_mixed_dates("signup_date").alias("signup_date"),
        parse_decimal_comma("spend").alias("spend"),
        normalize_text("city").alias("city"),
        normalize_text("category").alias("category"),
    )


def deduplicated(raw: DataFrame) -> DataFrame:
    """Repaired rows with exact duplicates removed (before any imputation)."""
    return distinct_rows(repair_fields(raw))


def clean_customers(raw: DataFrame) -> DataFrame:
    """The whole cleaning: repair, deduplicate, impute mean spend, label missing dates.

    The deduplicated rows are read twice, for the mean and for the output, so they are
    checkpointed once rather than recomputed by the mean's subquery.
    """
    shared_dir(raw.sparkSession)
    unique = deduplicated(raw).checkpoint(eager=True)
    return fill_unknown(impute_mean(unique, "spend"), label=UNKNOWN_DATE)


def spend_by_city(clean: DataFrame, missing_city: str = "Nan") -> DataFrame:
    """Mean spend per city to two decimals (halves away from zero), in city order.

    The group of rows without a city is left out.
    """
    return (
        clean.where(F.col("city") != missing_city)
        .groupBy("city")
        .agg(F.round(F.avg("spend"), 2).alias("avg_spend"))
        .orderBy("city")
    )


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """One row: rows in and out, spend still missing after deduplication, unreadable dates,
    and the mean used to impute."""
    repaired = raw.select(F.col("signup_date").alias("__date_text"), "spend").withColumn(
        "__date", parse_mixed_dates("__date_text")
    )
    dedup = deduplicated(raw)
    after = dedup.select(
        F.struct(
            F.count(F.lit(1)).cast("bigint").alias("rows"),
            F.count_if(F.col("spend").isNull()).cast("bigint").alias("missing"),
            F.avg("spend").alias("mean"),
        )
    ).scalar()
    return repaired.agg(
        F.count(F.lit(1)).cast("bigint").alias("input_rows"),
        F.count_if(F.col("__date").isNull() & F.col("__date_text").isNotNull()).cast("bigint").alias("unparsed_dates"),
    ).select(
        "input_rows",
        after.getField("rows").alias("output_rows"),
        after.getField("missing").alias("missing_spend"),
        "unparsed_dates",
        after.getField("mean").alias("imputed_mean"),
    )


def duplicate_ids(clean: DataFrame) -> DataFrame:
    """Customer ids still held by more than one clean row, with their distinct spends."""
    return (
        clean.groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("row_count"),
            F.count_distinct("spend").cast("bigint").alias("spend_values"),
        )
        .where(F.col("row_count") > 1)
    )


# Jobs over a folder of source tables ----------------------------------------------------


def repair_customer_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer row with its fields parsed and normalised."""
    return repair_fields(read_customer_table(spark, source_dir))


def avg_spend_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean customer spend per city after cleaning."""
    return spend_by_city(clean_customers(read_customer_table(spark, source_dir)))


def customer_cleaning_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-line audit of the cleaning of the customer file."""
    return cleaning_audit(read_customer_table(spark, source_dir))


def duplicate_customer_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer ids that still hold several rows after cleaning."""
    return duplicate_ids(clean_customers(read_customer_table(spark, source_dir)))


def clean_customer_file(spark: SparkSession, input_csv: str, output_csv: str) -> DataFrame:
    """Read the dirty CSV (failing if it is missing), clean it, write the clean CSV over any
    earlier output, and return the rows read back from it."""
    clean = clean_customers(read_customer_csv(spark, input_csv))
    sink_csv(clean, output_csv)
    return read_csv_typed(spark, output_csv, CLEAN_SCHEMA)
