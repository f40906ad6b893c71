"""Exact money arithmetic and half-away-from-zero rounding.

Money is carried as DECIMAL so sums do not depend on the order rows are added
in. Ratios are divided in DECIMAL too and rounded half away from zero (Spark's
``round`` on decimals); only the final projection turns values into DOUBLE.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)
# Unit prices: up to ten decimals read from the shortest text of the double.
PRICE = DecimalType(22, 10)
QUANTITY = DecimalType(15, 0)
RATE = DecimalType(7, 2)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_price(c) -> Column:
    """Price as a decimal of its shortest text (1.115, not its binary neighbour)."""
    return _col(c).cast(PRICE)


def line_revenue(quantity, price) -> Column:
    """quantity x price, exact, rounded half away from zero to cents."""
    return F.round(_col(quantity).cast(QUANTITY) * exact_price(price), 2).cast(MONEY)


def ratio_dec(num, den, digits: int, factor: int = 1, num_scale: int = 3) -> Column:
    """round(factor * num / den, digits) as DECIMAL; NULL when den is 0 or NULL.

    The numerator is cast to at most 18 integer digits and the quotient keeps
    17 decimals, so rounding to a few digits is exact for realistic sizes.
    """
    n = _col(num)
    if factor != 1:
        n = n * F.lit(factor)
    q = F.try_divide(n.cast(DecimalType(18 + num_scale, num_scale)), _col(den).cast(DecimalType(25, 3)))
    return F.round(q, digits)


def ratio(num, den, digits: int, factor: int = 1, num_scale: int = 3) -> Column:
    """As ratio_dec, returned as DOUBLE."""
    return ratio_dec(num, den, digits, factor, num_scale).cast("double")


def pct(num, den, digits: int) -> Column:
    """100 x num / den rounded half away from zero, as DOUBLE."""
    return ratio(num, den, digits, factor=100)


def money(c) -> Column:
    """A decimal money value as DOUBLE for output."""
    return _col(c).cast("double")
