"""Declared schemas of the source tables and of the five warehouse tables."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

#: One row per sale line as extracted from the operational database. The extraction time is
#: a wall-clock timestamp without time zone, so its date never depends on the session zone.
SALES_FEED = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("transaction_date", T.DateType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("department", T.StringType()),
        T.StructField("municipality", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("sku", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("subcategory", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("stock_before", T.IntegerType()),
        T.StructField("stock_after", T.IntegerType()),
        T.StructField("unit_price", MONEY),
        T.StructField("unit_cost", MONEY),
        T.StructField("extracted_at", T.TimestampNTZType()),
    ]
)

#: One row per worksheet row of the manufacturer workbooks.
MAKER_SHEET = T.StructType(
    [
        T.StructField("workbook", T.StringType()),
        T.StructField("sheet", T.StringType()),
        T.StructField("row_no", T.IntegerType()),
        T.StructField("sku", T.StringType()),
        T.StructField("manufacturer", T.StringType()),
        T.StructField("note", T.StringType()),
    ]
)

CUSTOMER_FILE_COLUMNS = ["customer_id", "name", "gender", "signup_date", "spend", "city", "category"]
TITLE_FILE_COLUMNS = [
    "title_id",
    "title_type",
    "name",
    "director",
    "cast_members",
    "country",
    "date_added",
    "year",
    "rating",
    "duration",
]

DIM_DATE = T.StructType(
    [
        T.StructField("date_key", T.IntegerType()),
        T.StructField("calendar_date", T.DateType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("month_name", T.StringType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("weekday_name", T.StringType()),
    ]
)

DIM_PRODUCT = T.StructType(
    [
        T.StructField("product_key", T.IntegerType()),
        T.StructField("sku", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("subcategory", T.StringType()),
        T.StructField("manufacturer", T.StringType()),
    ]
)

DIM_CUSTOMER = T.StructType(
    [
        T.StructField("customer_key", T.IntegerType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("department", T.StringType()),
        T.StructField("municipality", T.StringType()),
    ]
)

DIM_CHANNEL = T.StructType(
    [
        T.StructField("channel_key", T.IntegerType()),
        T.StructField("channel", T.StringType()),
    ]
)

FACT_SALES = T.StructType(
    [
        T.StructField("sale_key", T.LongType()),
        T.StructField("date_key", T.IntegerType()),
        T.StructField("product_key", T.IntegerType()),
        T.StructField("customer_key", T.IntegerType()),
        T.StructField("channel_key", T.IntegerType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("opening_stock", T.IntegerType()),
        T.StructField("closing_stock", T.IntegerType()),
        T.StructField("unit_price", MONEY),
        T.StructField("unit_cost", MONEY),
        T.StructField("discount", MONEY),
        T.StructField("net_amount", MONEY),
        T.StructField("margin", MONEY),
    ]
)

#: The five warehouse tables, in the order a load audit lists them.
WAREHOUSE_TABLES = {
    "dim_product": DIM_PRODUCT,
    "dim_customer": DIM_CUSTOMER,
    "dim_channel": DIM_CHANNEL,
    "dim_date": DIM_DATE,
    "fact_sales": FACT_SALES,
}

#: Every table a warehouse stores: the star, and the feed rows its fact load set aside.
STORED_TABLES = {
    **WAREHOUSE_TABLES,
    "rejected_sales": T.StructType([*SALES_FEED.fields, T.StructField("reason", T.StringType())]),
}
