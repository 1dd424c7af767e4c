"""Sums of measures that repeat below their own grain.

In the transaction fact, order-level measures (``total_payment``) repeat on
every line of the order; summing them over lines counts an order once per
line.  ``grain_safe_sum`` counts each grain key once: it first reduces to one
row per (group, grain key), then sums per group.  Both steps are grouped
aggregates, so each combines map-side before its shuffle and a hot group is
spread over its grain keys in the first step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class GrainConflictError(ValueError):
    """A measure takes more than one value within one grain key."""


def grain_safe_sum(
    df: DataFrame,
    measure: str,
    grain: list[str],
    by: list[str] | None = None,
    name: str | None = None,
) -> DataFrame:
    """Sum ``measure`` once per ``grain`` key, per ``by`` group.

    The measure is expected to be constant within a grain key (NULLs are
    skipped); the value taken is its maximum, so the result does not depend
    on row order.  Use ``grain_conflicts`` to check the expectation.
    """
    by = list(by or [])
    name = name or f"{measure}_sum"
    once = df.groupBy(*by, *[k for k in grain if k not in by]).agg(F.max(measure).alias("_m"))
    return once.groupBy(*by).agg(F.sum("_m").alias(name))


def grain_conflicts(df: DataFrame, measure: str, grain: list[str]) -> DataFrame:
    """Grain keys whose measure takes more than one non-null value."""
    return (
        df.groupBy(*grain)
        .agg(F.count_distinct(measure).alias("values"))
        .where(F.col("values") > 1)
    )


def assert_constant_within(df: DataFrame, measure: str, grain: list[str]) -> None:
    """Raise GrainConflictError when the measure varies within a grain key."""
    bad = grain_conflicts(df, measure, grain).limit(1).collect()
    if bad:
        raise GrainConflictError(f"{measure} varies within {grain}: {bad[0].asDict()}")
