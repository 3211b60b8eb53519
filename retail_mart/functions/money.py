"""Exact money aggregation.

Summing doubles gives results that depend on partition order. Money is summed as a fixed-point
decimal and only converted back to double at the end, so totals are exact to the cent and identical
however the data is partitioned. Ratios are computed after that conversion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_DECIMAL = "decimal(18,6)"


def msum(c: Column) -> Column:
    """Exact sum of a money column; skips NULLs, NULL over no values."""
    return F.sum(c.cast(MONEY_DECIMAL)).cast("double")


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator``, NULL when the divisor is 0 or NULL (never an error)."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
