"""Column expressions: each takes and returns a ``Column`` and runs inside the JVM."""

from starloom.functions.amounts import derive_margin, derive_net_amount, zero_discount
from starloom.functions.calendar import date_parts, date_smart_key, year_of_key
from starloom.functions.codepage import longer_than, outside_code_page
from starloom.functions.parsing import (
    movie_minutes,
    parse_decimal_comma,
    parse_integer,
    parse_mixed_dates,
    show_seasons,
)
from starloom.functions.text import normalize_text, standardize_code, strip_outer, title_letter_runs

__all__ = [
    "date_parts",
    "date_smart_key",
    "derive_margin",
    "derive_net_amount",
    "longer_than",
    "movie_minutes",
    "normalize_text",
    "outside_code_page",
    "parse_decimal_comma",
    "parse_integer",
    "parse_mixed_dates",
    "show_seasons",
    "standardize_code",
    "strip_outer",
    "title_letter_runs",
    "year_of_key",
    "zero_discount",
]
