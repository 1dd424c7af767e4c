"""Answer flags, positions and shares over grouped results.

The inputs are grouped results of few rows (one per segment, status, source),
so positions and flags number them in one window.  Totals are scalar subqueries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def flag_answer(df: DataFrame, metric: str, label: str, highest: bool = True, name: str = "is_answer") -> DataFrame:
    """Mark exactly one row: the best metric, ties to the smallest label.

    Rows with a NULL metric are never the answer.  With no non-null metric
    every row is False.  ``df`` holds few grouped rows, so numbering them in
    one window is cheap and computes them only once.
    """
    known = F.col(metric).isNotNull() & F.col(label).isNotNull()
    best = F.col(metric).desc() if highest else F.col(metric).asc()
    rank = F.row_number().over(Window.orderBy(known.desc(), best, F.col(label)))
    return df.withColumn(name, known & (rank == 1))


def with_total_share(df: DataFrame, value: str, name: str) -> DataFrame:
    """Add 100 * value / total over all rows; the total is a scalar subquery."""
    total = df.agg(F.sum(value).cast("double")).scalar()
    return df.withColumn(name, F.try_divide(F.col(value).cast("double") * 100.0, total))


def with_constant(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row, as one scalar subquery."""
    cols = one_row.columns
    packed = one_row.select(F.struct(*cols)).scalar()
    return df.withColumn("_const", packed).select(*df.columns, *[F.col(f"_const.{c}").alias(c) for c in cols])


def top_k(df: DataFrame, k: int, order: list, name: str = "position") -> DataFrame:
    """The k first rows by order with their 1-based position.

    ``limit`` after ``orderBy`` plans as a distributed top-k (each partition
    keeps its best k), so only k rows per partition reach the final merge.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def positions(df: DataFrame, order: list, name: str = "position") -> DataFrame:
    """Number every row of a small grouped result by order (1-based)."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
