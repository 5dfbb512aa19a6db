"""Small made-up feeds for customer periods, monthly stock, member spellings and catalogue people."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from starloom.plans import catalog, history, members
from starloom.schemas import SALES_FEED


def _feed(spark, rows: list[dict]):
    names = SALES_FEED.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SALES_FEED)


def test_customer_attributes_that_return_start_a_new_period(spark):
    def sale(day, segment, number):
        return {"customer_id": "A", "transaction_date": date(2024, 1, day), "segment": segment, "transaction_id": number}

    rows = [sale(1, "x", 1), sale(3, "x", 2), sale(5, "y", 3), sale(5, "z", 2), sale(9, "x", None), sale(9, None, None)]
    periods = history.customer_periods(_feed(spark, [*rows, *rows, {"customer_id": "B"}]))
    got = [(r.segment, r.valid_from.day, r.valid_to and r.valid_to.day) for r in periods.orderBy("valid_from").collect()]
    assert got == [("x", 1, 4), ("y", 5, 8), ("x", 9, None)]


def test_months_without_sales_keep_the_closing_stock(spark):
    def sale(sku, day, before, after):
        return {"sku": sku, "transaction_date": day, "stock_before": before, "stock_after": after}

    rows = [
        sale("A", date(2023, 12, 5), 10, 8),
        sale("A", date(2023, 12, 9), 8, 7),
        sale("A", date(2024, 2, 1), 20, 15),
        sale("B", date(2024, 3, 1), 5, 5),
    ]
    got = history.monthly_stock(_feed(spark, rows)).where("sku = 'A'").orderBy("year", "month").collect()
    assert [(r.month, r.opening_stock, r.closing_stock) for r in got] == [(12, 10, 7), (1, 7, 7), (2, 20, 15), (3, 15, 15)]
    assert got[1].last_sale_date == date(2023, 12, 9)


def test_standard_spellings_are_their_own_standard(spark, odd_dir, scratch):
    spellings = members.standardize_sales_members(spark, odd_dir, scratch)
    before = spark.read.parquet(f"{odd_dir}/store_transactions.parquet")
    after = spark.read.parquet(f"{scratch}/feed")
    assert spellings.where("value <> standard_value").count() > 0
    assert members.member_spellings(after).where("value <> standard_value").count() == 0
    untouched = [c for c in before.columns if c not in members.MEMBER_COLUMNS]
    assert after.select(*untouched).exceptAll(before.select(*untouched)).count() == 0
    assert after.count() == before.count()


def test_people_are_counted_once_a_title(spark):
    columns = "title_id string, year string, director string, cast_members string"
    rows = [
        ("1", "2019", "ana o'neil , ", "ANA O'NEIL,Luz"),
        ("1", "2019", "ana o'neil , ", "ANA O'NEIL,Luz"),
        ("2", "tbd", None, "luz, Luz"),
        ("3", "2021", "Luz", None),
    ]
    people = catalog.people_of(catalog.title_credits(spark.createDataFrame(rows, columns)))
    got = {r["person"]: tuple(r)[1:] for r in people.collect()}
    assert got == {"Ana O'Neil": (1, 1, 1, 2019, 2019), "Luz": (1, 2, 3, 2019, 2021)}
    none = people.where(F.col("person") == "")
    assert none.count() == 0
