"""As-of lookup: the latest dated row of a key at or before a day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_before(left: DataFrame, right: DataFrame, key: str, left_day: str, right_day: str, columns: list[str]) -> DataFrame:
    """Rows of ``left`` with ``columns`` of the same key's last ``right`` row on or before their day; null if there is none.

    Both sides are put in one order per key and each row takes what was seen
    last, so a key with many rows costs a sort, not a product of both sides.
    Several ``right`` rows of a key and day must not occur.
    """
    values = F.struct(*columns)
    looked_up = left.select(F.col(key), F.col(left_day).alias("_day"), F.lit(1).alias("_side"), F.struct("*").alias("_row"))
    dated = right.select(F.col(key), F.col(right_day).alias("_day"), F.lit(0).alias("_side"), values.alias("_found"))
    so_far = Window.partitionBy(key).orderBy("_day", "_side").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    both = looked_up.unionByName(dated, allowMissingColumns=True).withColumn("_found", F.last("_found", ignorenulls=True).over(so_far))
    return both.where("_side = 1").select("_row.*", *(F.col(f"_found.{c}").alias(c) for c in columns))
