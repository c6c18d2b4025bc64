"""Exact ratios rounded half up."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_up_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """``numerator / denominator`` rounded half up to ``places`` decimals, as a double.

    Rounding a double quotient misplaces exact halves (201 / 200 is stored just below
    1.005), so the rounding is done in integers: ``(2 n m + d) div (2 d)`` with
    ``m = 10 ** places``, in 38-digit decimals so that no product overflows.  Both
    operands must be non-negative.  The result is null when the denominator is 0 or null.
    """
    scale = 10**places
    n = numerator.cast("decimal(38,0)")
    d = denominator.cast("decimal(38,0)")
    x = n * F.lit(2 * scale) + d
    y = d * F.lit(2)
    quotient = ((x - F.pmod(x, y)) / y).cast("long")
    return F.when(d != 0, quotient.cast("double") / F.lit(float(scale)))


def half_up_ratio_sql(numerator: str, denominator: str, places: int) -> str:
    """The same rounding as :func:`half_up_ratio`, as a DuckDB expression over SQL operands."""
    scale = 10**places
    return (
        f"((2 * CAST({numerator} AS HUGEINT) * {scale} + {denominator}) "
        f"// (2 * NULLIF({denominator}, 0)))::DOUBLE / {scale}"
    )
