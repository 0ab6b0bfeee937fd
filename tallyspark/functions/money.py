"""Exact money arithmetic.

Raw money is whole cents in ``decimal(18,0)``; dollars are ``decimal(18,2)``.
Multiplying by the exact literal 0.01 keeps the arithmetic in decimals, so no
value is ever rounded; sums widen to ``decimal(28,2)`` as Spark's rules say.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CENTS = "decimal(18,0)"
USD = "decimal(18,2)"


def cents_to_usd(cents: Column) -> Column:
    """Whole cents to dollars, exactly; NULL stays NULL."""
    return (cents.cast(CENTS) * F.lit(0.01).cast("decimal(2,2)")).cast(USD)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double; NULL when either is NULL or the denominator is 0."""
    den = denominator.cast("double")
    return F.when(den != 0, numerator.cast("double") / den)
