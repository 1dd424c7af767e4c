"""Null- and zero-safe numeric expressions.

Spark runs with ANSI mode on, so a plain division by zero raises.  These
helpers give NULL instead, keep NULL inputs NULL (``greatest``/``least``
skip nulls, which would silently turn a missing value into a bound), and sum
money exactly so totals do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_div(num, den) -> Column:
    """num / den, NULL when den is 0 or either side is NULL."""
    return F.try_divide(col(num), col(den))


def pct(num, den) -> Column:
    """100 * num / den as a double, NULL on a zero denominator."""
    return F.try_divide(col(num).cast("double") * F.lit(100.0), col(den).cast("double"))


def clip(x, lo=None, hi=None) -> Column:
    """Clamp x to [lo, hi]; with lo > hi the result is hi; NULL x stays NULL."""
    out = col(x)
    if lo is not None:
        out = F.greatest(out, lo if isinstance(lo, Column) else F.lit(lo))
    if hi is not None:
        out = F.least(out, hi if isinstance(hi, Column) else F.lit(hi))
    return F.when(col(x).isNotNull(), out)


def money(x) -> Column:
    """A money term as DECIMAL(18,4), so sums are exact and order-free."""
    return col(x).cast("decimal(18,4)")


def money_sum(x) -> Column:
    """Exact sum of money terms returned as DOUBLE (NULL when all are NULL)."""
    return F.sum(money(x)).cast("double")


def money_sum0(x) -> Column:
    """Exact sum of money terms, 0.0 when all are NULL."""
    return F.coalesce(money_sum(x), F.lit(0.0))
