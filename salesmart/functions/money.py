"""Money arithmetic in exact decimals.

Sums stay decimal; averages and commissions are rounded half up (away from
zero on a tie) to cents, which is what Spark's ``round`` does for decimals.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.schemas import MART_MONEY

# The flat sales commission rate.
DEFAULT_COMMISSION_RATE = Decimal("0.05")


def money(c: Column) -> Column:
    """Cast to the mart money type, decimal(18,2)."""
    return c.cast(MART_MONEY)


def cents(amount: Column) -> Column:
    """A two-place amount as exact integer cents (bigint)."""
    return (amount * F.lit(100)).cast("bigint")


def from_cents(total: Column) -> Column:
    """Integer cents back to money, decimal(18,2)."""
    return money(total.cast("decimal(20,0)") / F.lit(100))


def sum_money(amount: Column, weight: Column | None = None) -> Column:
    """Exact sum of a two-place amount (times ``weight``), as decimal(18,2).

    The sum runs over integer cents in a 64-bit long: Spark sums of
    decimal(10,2) would widen to decimal(20,2), past the 18 digits it keeps
    in a long, and fall back to arbitrary-precision arithmetic for every row.
    Null amounts are skipped; null when every amount is null.  Overflow
    (beyond about 9e16 currency units in one group) raises an error.
    """
    c = cents(amount)
    return from_cents(F.sum(c if weight is None else c * weight))


def half_up_ratio(total: Column, count: Column) -> Column:
    """``total / count`` rounded half up to 2 places; null when count is 0 or null."""
    return money(F.round(total / F.when(count != 0, count), 2))


def commission(total: Column, rate: Decimal | str = DEFAULT_COMMISSION_RATE) -> Column:
    """``total * rate`` rounded half up to cents; null when total is null."""
    return money(F.round(total * F.lit(Decimal(str(rate))), 2))


def line_total(price: Column, quantity: Column) -> Column:
    """Unit price times quantity, rounded half up to cents (exact in decimal)."""
    return money(F.round(price * quantity, 2))
