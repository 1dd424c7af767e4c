"""Approximate aggregates: distinct buyers, order value quantiles, heavy hitters.

Sketches keep a bounded buffer per group (HyperLogLog++ registers, a
quantile summary), merge map-side, and so cost the same whatever a group's
size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.numeric import money
from tillroll.operators.ranking import with_constant
from tillroll.operators.resolve import latest_orders
from tillroll.sources.tables import read_table

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def monthly_buyers_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct buying customers per month over non-cancelled orders."""
    orders = latest_orders(read_table(spark, root, "shop_orders"), "order_status", "order_date", "customer_id").where(F.col("order_status") != "cancelled")
    return orders.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month")).agg(
        F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("double").alias("buyers_approx"),
        F.count(F.lit(1)).alias("orders"),
    )


def order_value_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order value per marketing source."""
    orders = latest_orders(read_table(spark, root, "shop_orders"), "order_source")
    lines = read_table(spark, root, "order_lines")
    values = lines.groupBy("order_id").agg(
        F.sum(money(F.col("quantity") * F.col("unit_price"))).cast("double").alias("value")
    )
    per_order = values.join(orders, "order_id")
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return per_order.groupBy("order_source").agg(F.count(F.lit(1)).alias("orders"), q.alias("q")).select(
        "order_source", "orders", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def heavy_hitter_products_approx(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Products on at least ``share`` of all order lines, with their line counts.

    The product domain is a catalogue, so per-product counts combined
    map-side are small and exact; the reported counts carry no sketch error.
    """
    lines = read_table(spark, root, "order_lines").select("product_id")
    counts = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    total = lines.agg(F.count(F.lit(1)).alias("total"))
    return (
        with_constant(counts, total)
        .where(F.col("n") >= F.col("total") * share)
        .select("product_id", F.col("n").cast("double").alias("lines_approx"))
    )
