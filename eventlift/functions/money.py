"""Money expressions: the canonical amount and exact means and ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CANONICAL_MONEY = "decimal(10,2)"
# Scale used for exact means: 18 places leaves 20 integer digits.
MEAN_TYPE = "decimal(38,18)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def canonical_amount(amount: Column | str, limit: int = 10**8) -> Column:
    """Round half away from zero to 2 places; NULL when it does not fit decimal(10,2)."""
    r = F.round(_col(amount), 2)
    return F.when(F.abs(r) < F.lit(limit), r.cast(CANONICAL_MONEY))


def amount_overflows(amount: Column | str, limit: int = 10**8) -> Column:
    """True when the amount, rounded to 2 places, is at least ``limit`` in absolute value."""
    return F.abs(F.round(_col(amount), 2)) >= F.lit(limit)


def mean_double(total: Column | str, count: Column | str) -> Column:
    """Mean from an exact sum and a count, as a double; NULL when the count is 0."""
    return F.try_divide(_col(total).cast("double"), _col(count).cast("double"))


def mean_decimal(total: Column | str, count: Column | str) -> Column:
    """Mean from an exact decimal sum and a count, kept in decimal with 18 places."""
    c = _col(count)
    return F.when(c > 0, _col(total).cast(MEAN_TYPE) / c.cast("decimal(20,0)"))


def percent_of(part: Column | str, whole: Column | str) -> Column:
    """100 x part / whole for non-negative counts, rounded half away from zero, as decimal(5,2).

    Integer arithmetic keeps the rounding exact however large the counts are:
    hundredths of a percent are ``(20000 * part + whole) div (2 * whole)``.
    """
    w = _col(whole).cast("decimal(38,0)")
    num = _col(part).cast("decimal(38,0)") * F.lit(20000) + w
    den = w * F.lit(2)
    hundredths = ((num - F.pmod(num, den)) / den).cast("decimal(20,0)")
    return F.when(w > 0, (hundredths / F.lit(100)).cast("decimal(5,2)"))


def signed_percent(part: Column, whole: Column) -> Column:
    """100 x part / whole for whole numbers of either sign, rounded once, half away from zero, to 2 places."""
    num, den = F.abs(part).cast("decimal(38,0)") * F.lit(20000) + F.abs(whole), F.abs(whole) * F.lit(2)
    hundredths = (num - F.pmod(num, den)) / den * F.signum(part) * F.signum(whole)
    return F.when(whole != 0, F.round(hundredths, 0) / F.lit(100))


def round_money(c: Column | str) -> Column:
    """Round half away from zero to 2 places (decimal input stays exact)."""
    return F.round(_col(c), 2)


def to_double(c: Column | str) -> Column:
    return _col(c).cast("double")
