"""Column functions on hand-written edge cases, including awkward and missing input."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starloom.functions import (
    date_smart_key,
    derive_margin,
    derive_net_amount,
    movie_minutes,
    normalize_text,
    outside_code_page,
    parse_decimal_comma,
    parse_integer,
    parse_mixed_dates,
    show_seasons,
    standardize_code,
)


def _one_column(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {kind}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_parse_decimal_comma_accepts(spark):
    got = _one_column(spark, ['"373,33"', " 12.5 ", "1,234", "-4,5", "1e3", "\t7 "], parse_decimal_comma)
    assert got == [373.33, 12.5, 1.234, -4.5, 1000.0, 7.0]


def test_parse_decimal_comma_rejects(spark):
    got = _one_column(spark, ["1.234,56", "Q10", "nan", "1d", "", None, "inf", "pendiente", "Q120.50"], parse_decimal_comma)
    assert got == [None] * 9


def test_parse_mixed_dates(spark):
    good = _one_column(spark, ["2026-01-05", "05/01/2026", "5/1/2026", "2026-1-5"], parse_mixed_dates)
    assert good == [dt.date(2026, 1, 5)] * 4
    bad = _one_column(spark, ["31/02/2026", "01/13/2026", "soon", None, "", " 2026-01-05", "2026-01-05x", "26-01-05"], parse_mixed_dates)
    assert bad == [None] * 8


def test_normalize_text(spark):
    values = ["  villa NUEVA ", "o'neil", "ana-maría", "3er piso", "\tmixco", None, " Ñuñoa　", ""]
    got = _one_column(spark, values, normalize_text)
    assert got == ["Villa Nueva", "O'Neil", "Ana-María", "3Er Piso", "Mixco", "Nan", "Ñuñoa", ""]
    assert _one_column(spark, [None], lambda c: normalize_text(c, missing=None)) == [None]


def test_standardize_code(spark):
    assert _one_column(spark, [" pg-13", "TV-MA ", "74 min", None], standardize_code) == ["PG-13", "TV-MA", "74 MIN", None]


def test_parse_integer(spark):
    assert _one_column(spark, ["2019", " 2019 ", "2019.0", "tbd", None, "99999999999"], parse_integer) == [
        2019,
        2019,
        None,
        None,
        None,
        None,
    ]


def test_date_smart_key(spark):
    assert _one_column(spark, [dt.date(2024, 2, 29), None], date_smart_key, "date") == [20240229, None]


def test_amounts(spark):
    df = spark.createDataFrame(
        [(3, Decimal("10.50"), Decimal("11.00")), (None, Decimal("1.00"), Decimal("0.50"))],
        "q int, p decimal(18,2), c decimal(18,2)",
    )
    rows = df.select(derive_net_amount("q", "p"), derive_margin("q", "p", "c")).collect()
    assert [tuple(r) for r in rows] == [(Decimal("31.50"), Decimal("-1.50")), (None, None)]


def test_amount_overflow_fails(spark):
    df = spark.createDataFrame([(2_000_000_000, Decimal("9999999999999999.99"))], "q int, p decimal(18,2)")
    with pytest.raises(Exception):
        df.select(derive_net_amount("q", "p")).collect()


def test_movie_minutes_and_show_seasons(spark):
    rows = [
        ("Movie", "1h 23m"),
        ("Movie", "2h"),
        ("Movie", "45m"),
        ("Movie", "90 min"),
        ("Movie", "1 Season"),
        ("TV Show", "1 Season"),
        ("TV Show", "3 Seasons"),
        ("TV Show", "1h 23m"),
        ("TV Show", " 2 seasons "),
        (None, "90 min"),
        ("Movie", None),
    ]
    df = spark.createDataFrame(rows, "t string, d string")
    got = [tuple(r) for r in df.select(movie_minutes("t", "d"), show_seasons("t", "d")).collect()]
    assert got == [
        (83, None),
        (120, None),
        (45, None),
        (90, None),
        (None, None),
        (None, 1),
        (None, 3),
        (None, None),
        (None, 2),
        (None, None),
        (None, None),
    ]


def test_code_page(spark):
    sku50, sku51 = "S" * 50, "S" * 51
    got = _one_column(spark, [sku50, "Lácteos €", "工厂", "✓", "ő", "Œuvre", None], outside_code_page)
    assert got == [False, False, True, True, True, False, None]
    assert len(sku51) == 51
