"""Money arithmetic on exact decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cents_to_currency(c: Column, precision: int = 19) -> Column:
    """Integer cents to currency units, exact: 12345 -> 123.45."""
    return (c.cast(f"decimal({precision},0)") / F.lit(100)).cast(f"decimal({precision},2)")


def sum_cents(c: Column, precision: int = 22) -> Column:
    """Sum of integer cents as currency units without overflow at scale."""
    return (F.sum(c.cast("decimal(20,0)")) / F.lit(100)).cast(f"decimal({precision},2)")


def round_whole(c: Column, precision: int = 20) -> Column:
    """Round a decimal half away from zero to whole units."""
    return F.round(c, 0).cast(f"decimal({precision},0)")


def thousands_text(c: Column) -> Column:
    """Whole units with comma thousands separators: 1234567 -> '1,234,567'.

    Round first: ``format_number`` itself rounds half to even.
    """
    return F.format_number(c, 0)


def ratio_half_up(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` of whole counts, rounded half up to 2 places.

    Null when either side is null or the denominator is 0. Integer arithmetic
    (``(200a + b) div 2b``) keeps ties exact, so every engine agrees.
    """
    a = numerator.cast("decimal(38,0)")
    b = F.nullif(denominator.cast("decimal(38,0)"), F.lit(0).cast("decimal(38,0)"))
    hundredths = F.call_function("div", a * F.lit(200) + b, b * F.lit(2))
    return (hundredths.cast("decimal(38,0)") / F.lit(100)).cast("double")
