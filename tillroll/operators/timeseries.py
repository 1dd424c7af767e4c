"""Keyed daily time-series operators.

Every operator takes the series key columns: windows are partitioned by the
key and ordered by date, so work spreads over series and one series holds
at most one row per calendar day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def date_sequence(start, end) -> Column:
    """Every date from start to end inclusive, as an array column."""
    return F.sequence(start, end, F.expr("interval 1 day"))


def dense_calendar(series: DataFrame, keys: list[str], date: str, end: str) -> DataFrame:
    """One row per key and every date from the key's first date to ``end``.

    The per-key first date is a grouped aggregate; the explode runs per key
    in parallel.
    """
    firsts = series.groupBy(*keys).agg(F.min(date).alias("_first"))
    return firsts.select(*keys, F.explode(date_sequence(F.col("_first"), F.lit(end).cast("date"))).alias(date))


def lag_columns(value: str, lags, keys: list[str], date: str, prefix: str) -> list[Column]:
    """value k rows back per key; on a dense daily calendar that is k days back."""
    w = Window.partitionBy(*keys).orderBy(date)
    return [F.lag(value, k).over(w).alias(f"{prefix}{k}") for k in lags]


def trailing_stats(value: str, widths, keys: list[str], date: str, prefix: str):
    """Mean and sample deviation of the w rows before each row (current excluded).

    Mean is NULL for an empty window; the deviation is 0 when fewer than two
    values are present.
    """
    base = Window.partitionBy(*keys).orderBy(date)
    means, stds = [], []
    for w in widths:
        frame = base.rowsBetween(-w, -1)
        means.append(F.avg(value).over(frame).alias(f"{prefix}_mean_{w}"))
        stds.append(F.coalesce(F.stddev_samp(value).over(frame), F.lit(0.0)).alias(f"{prefix}_std_{w}"))
    return means + stds


def fill_forward_backward(value: str, keys: list[str], date: str) -> Column:
    """Nearest earlier non-null value in date order, else the nearest later one.

    Both directions are running frames (the backward one over a descending
    order), so each costs one pass over the sorted series.
    """
    fwd = Window.partitionBy(*keys).orderBy(F.col(date).asc()).rowsBetween(Window.unboundedPreceding, 0)
    bwd = Window.partitionBy(*keys).orderBy(F.col(date).desc()).rowsBetween(Window.unboundedPreceding, 0)
    return F.coalesce(F.last(value, True).over(fwd), F.last(value, True).over(bwd))


def centred_mean(value: str, keys: list[str], order: str, half_width: int) -> Column:
    """Mean of the row and up to half_width rows on each side; shrinks at the ends."""
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(-half_width, half_width)
    return F.avg(value).over(w)
