"""Money arithmetic on exact decimals.

A line's amount is ``unit_price * quantity * (1 - discount)`` when the discount
is a rate, or ``unit_price * quantity - discount`` when it is a flat amount.
Both are exact in ``decimal(23,6)``; sums stay exact and are rounded once, half
away from zero, at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(23,6)"


def _gross(unit_price: Column, quantity: Column) -> Column:
    # decimal(10,2) * decimal(5,0) -> decimal(16,2), exact.
    return unit_price.cast("decimal(10,2)") * quantity.cast("decimal(5,0)")


def amount_rate(unit_price: Column | str = "unit_price", quantity: Column | str = "quantity",
                discount: Column | str = "discount") -> Column:
    """``unit_price * quantity * (1 - discount)`` as exact decimal(23,6)."""
    p, q, d = (F.col(c) if isinstance(c, str) else c for c in (unit_price, quantity, discount))
    one_minus = F.lit(1).cast("decimal(1,0)") - d.cast("decimal(5,4)")  # decimal(6,4)
    return (_gross(p, q) * one_minus).cast(AMOUNT_TYPE)


def amount_flat(unit_price: Column | str = "unit_price", quantity: Column | str = "quantity",
                discount: Column | str = "discount") -> Column:
    """``unit_price * quantity - discount`` as exact decimal(23,6)."""
    p, q, d = (F.col(c) if isinstance(c, str) else c for c in (unit_price, quantity, discount))
    return (_gross(p, q) - d.cast("decimal(5,4)")).cast(AMOUNT_TYPE)


def amount(discount_mode: str = "rate") -> Column:
    if discount_mode == "rate":
        return amount_rate()
    if discount_mode == "flat":
        return amount_flat()
    raise ValueError(f"discount_mode must be 'rate' or 'flat', not {discount_mode!r}")


def to_money(total: Column, dtype: str = "decimal(10,2)") -> Column:
    """Round once to cents, half away from zero, then fix the result type."""
    return F.round(total, 2).cast(dtype)
