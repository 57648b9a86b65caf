"""Sums and products of decimal(38,18) amounts that stay exact and are rounded once, at the end.

Spark rounds where a result needs over 38 digits. Here an amount is two whole numbers, its integer part
rounded down and the rest in units of 10**-18; both are summed or multiplied apart.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNITS = 10**18


def _whole(value: int, digits: int) -> Column:
    return F.lit(value).cast(f"decimal({digits},0)")


def split_amount(amount: Column) -> tuple[Column, Column]:
    """The integer part, rounded down, and the rest in units of 10**-18, from 0."""
    below = F.floor(amount).cast("decimal(21,0)")
    # The digits are moved as text: the type of a product with 10**18 would have no room for them.
    part = F.abs(amount % F.lit(1).cast("decimal(1,0)")).cast("decimal(19,18)").cast("string")
    digits = F.substring(part, 3, 18).cast("decimal(18,0)")
    return below, F.when((amount < 0) & (digits > 0), _whole(UNITS, 19) - digits).otherwise(digits).cast("decimal(19,0)")


def rounded(whole: Column, rest: Column) -> Column:
    """``whole`` plus ``rest`` (of any size and sign) as decimal(38,6), halves away from zero; NULL if it has over 32 digits before the point."""
    rest = rest.cast("decimal(38,0)")
    left = F.pmod(rest, _whole(UNITS, 19)).cast("decimal(19,0)")
    carried = F.try_divide(rest - left, _whole(UNITS, 19)).cast("decimal(20,0)")
    total = F.try_add(whole.cast("decimal(38,0)"), carried)
    # ``left`` counts upwards, also for negative totals, whose halves must go down.
    half = _whole(5 * 10**11, 13) - F.when(total < 0, 1).otherwise(0)
    millionths = F.floor((left + half) / _whole(10**12, 13)).cast("decimal(7,0)")
    exact = F.try_add(F.try_multiply(total.try_cast("decimal(32,0)"), _whole(10**6, 7)).cast("decimal(38,0)"), millionths)
    text = F.regexp_replace(exact.cast("string"), "-", "")  # abs() would keep 34 digits only
    text = F.lpad(text, F.greatest(F.length(text), F.lit(7)), "0")
    return F.concat(F.when(exact < 0, "-").otherwise(""), F.substr(text, F.lit(1), F.length(text) - 6), F.lit("."), F.right(text, F.lit(6))).try_cast("decimal(38,6)")


def exact_sum(amount: Column) -> tuple[Column, Column]:
    """Aggregates for the parts of an exact sum, 0 if there is nothing to add; pass them to :func:`rounded`."""
    return tuple(F.coalesce(F.sum(part), _whole(0, 1)).cast("decimal(38,0)") for part in split_amount(amount))


def exact_product(count: Column, amount: Column) -> Column:
    """A bigint times an amount, as decimal(38,6)."""
    whole, rest = split_amount(amount)
    count = count.cast("decimal(19,0)")
    return rounded(F.try_multiply(count, whole), F.try_multiply(count, rest))
