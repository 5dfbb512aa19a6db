"""Derived sale amounts, kept as DECIMAL(18,2) so money never passes through floating point.

ANSI mode is left on, so an amount that overflows the target type fails the job rather
than being silently nulled.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.schemas import MONEY


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def derive_net_amount(quantity: Column | str, unit_price: Column | str) -> Column:
    """quantity x unit price. No discount is subtracted; NULL inputs give NULL."""
    return (_c(quantity) * _c(unit_price)).cast(MONEY)


def derive_margin(quantity: Column | str, unit_price: Column | str, unit_cost: Column | str) -> Column:
    """(unit price - unit cost) x quantity; negative when cost exceeds price."""
    return ((_c(unit_price) - _c(unit_cost)) * _c(quantity)).cast(MONEY)


def zero_discount() -> Column:
    """The constant discount of every sale, 0.00."""
    return F.lit(0).cast(MONEY)
