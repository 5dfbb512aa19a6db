"""Lenient parsers for text fields: amounts, dates, integers and durations.

Each returns NULL where the text cannot be read instead of failing the job, which is what
the cleaning jobs need under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.text import strip_outer

#: A plain decimal number: optional sign, digits with an optional point and fraction (or a
#: point and digits), and an optional exponent. Words such as ``nan`` or ``inf`` and Java
#: suffixes such as ``1d`` do not match, so they can never reach the cast.
PLAIN_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

#: Date shapes accepted by ``parse_mixed_dates``: ISO year-month-day and day/month/year,
#: four-digit year, one- or two-digit month and day.
ISO_DATE_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
DAY_FIRST_DATE_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_decimal_comma(col: Column | str) -> Column:
    """Parse an amount written with a decimal comma or point, as a double.

    Double quotes are dropped and every comma becomes a point, so ``"373,33"`` is 373.33 and
    ``1,234`` is 1.234 (there are no thousands separators). Anything else is NULL.
    """
    text = strip_outer(F.translate(_c(col), ',"', "."))
    return F.when(text.rlike(PLAIN_NUMBER), text.try_cast("double"))


def parse_mixed_dates(col: Column | str) -> Column:
    """Read ``yyyy-M-d`` or ``d/M/yyyy`` text as a date; impossible dates become NULL."""
    c = _c(col)
    return (
        F.when(c.rlike(ISO_DATE_SHAPE), F.try_to_date(c, "yyyy-M-d"))
        .when(c.rlike(DAY_FIRST_DATE_SHAPE), F.try_to_date(c, "d/M/yyyy"))
    )


def parse_integer(col: Column | str) -> Column:
    """The stripped text as an integer when it is only digits (``2019.0`` and ``tbd`` are NULL)."""
    text = strip_outer(_c(col))
    return F.when(text.rlike(r"^[0-9]+$"), text.try_cast("int"))


def _number_before(text: Column, letter: str) -> Column:
    digits = F.regexp_extract(text, rf"([0-9]+)\s*{letter}", 1)
    return F.when(digits != "", digits.try_cast("int"))


def movie_minutes(title_type: Column | str, duration: Column | str) -> Column:
    """Whole minutes of a movie: 60 x hours + minutes from ``1h 35m``, ``95 min``, ``2h``.

    NULL when neither part appears or the title is not a ``Movie``.
    """
    d = _c(duration)
    hours = _number_before(d, "h")
    minutes = _number_before(d, "m")
    return F.when(
        (_c(title_type) == "Movie") & (hours.isNotNull() | minutes.isNotNull()),
        F.coalesce(hours, F.lit(0)) * 60 + F.coalesce(minutes, F.lit(0)),
    ).cast("int")


def show_seasons(title_type: Column | str, duration: Column | str) -> Column:
    """Season count of a ``TV Show`` written as ``1 Season`` or ``3 Seasons``, else NULL."""
    digits = F.regexp_extract(_c(duration), r"(?i)^\s*([0-9]+)\s*seasons?\s*$", 1)
    return F.when((_c(title_type) == "TV Show") & (digits != ""), digits.try_cast("int"))
