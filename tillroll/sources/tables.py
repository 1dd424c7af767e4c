"""Raw input tables of the shop, one Parquet dataset per table.

Every reader takes the folder that holds the tables as an argument.  Reading
is lazy: Spark resolves the file listing and schema at analysis time, so a
missing table fails the job before any work is scheduled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.session import apply_job_conf

# The raw tables the star-schema build reads, in build order.
STAR_INPUTS = (
    "products",
    "promotions",
    "customers",
    "zip_areas",
    "order_lines",
    "shop_orders",
    "payments",
    "product_returns",
    "product_reviews",
    "daily_revenue",
    "web_traffic",
    "inventory_snapshots",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw table as a DataFrame (Parquet: pushdown and column pruning apply).

    Every job starts here, so this also gives the session the settings that
    the jobs rely on.
    """
    apply_job_conf(spark)
    return spark.read.parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, names) -> dict[str, DataFrame]:
    """Several tables at once; any missing one raises before work starts."""
    return {name: read_table(spark, root, name) for name in names}
