"""Writing outputs: Parquet tables (optionally partitioned) and CSV reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Overwrite a Parquet table; partition columns become folders.

    Rows are clustered by the partition columns first so each task writes few
    files per partition; a partition with much more data than the others is
    split over several tasks at run time.
    """
    writer_df = df.hint("rebalance", *partition_by) if partition_by else df
    writer = writer_df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_sorted_csv(df: DataFrame, path: str, sort_by: list[str], date_cols: list[str] = ()) -> None:
    """Write a CSV report with a header, dates as YYYY-MM-DD, globally sorted.

    The range-partitioned sort keeps the order across part files, so the
    files read back in name order give the sorted report.
    """
    out = df
    for col in date_cols:
        out = out.withColumn(col, F.date_format(F.col(col), "yyyy-MM-dd"))
    out.orderBy(*sort_by).write.mode("overwrite").option("header", True).csv(path)
