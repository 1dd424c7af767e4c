"""Products bought together: support, confidence and lift of every pair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.ranking import with_constant
from tillroll.operators.resolve import latest_orders
from tillroll.plans.sql_common import RESOLVED_ORDERS_CTE, with_ctes
from tillroll.sources.tables import read_table

#: Baskets are paired in parts of about this many products, so that a very large one is dealt out to several tasks.
PART_PRODUCTS = 1_000


def basket_products(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """(order_id, product_id) once for every product on an order that exists and is not cancelled."""
    kept = latest_orders(orders, "order_status").where("order_status <> 'cancelled'").select("order_id")
    return lines.select("order_id", "product_id").distinct().join(kept, "order_id", "left_semi")


def pair_counts(baskets: DataFrame, part_products: int = PART_PRODUCTS) -> DataFrame:
    """Number of baskets that hold both products, for each pair that shares one.

    A basket's first products are dealt out to parts and meet the whole basket
    there; a basket of usual size has one part.
    """
    parts = baskets.groupBy("order_id").agg(F.ceil(F.count(F.lit(1)) / part_products).cast("int").alias("parts")).where("parts > 0")
    sized = baskets.join(parts, "order_id")
    first = sized.select("order_id", F.pmod(F.hash("product_id"), "parts").alias("part"), F.col("product_id").alias("product_a"))
    second = sized.select("order_id", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("product_id").alias("product_b"))
    pairs = first.join(second, ["order_id", "part"]).where("product_a < product_b")
    return pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("baskets"))


def bought_together(lines: DataFrame, orders: DataFrame, part_products: int = PART_PRODUCTS) -> DataFrame:
    """Every pair of products that shares a basket, with how much more often than by chance."""
    baskets = basket_products(lines, orders)
    alone = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("own"))
    of = lambda end: alone.select(F.col("product_id").alias(f"product_{end}"), F.col("own").alias(f"with_{end}"))
    pairs = pair_counts(baskets, part_products).join(of("a"), "product_a").join(of("b"), "product_b")
    total = baskets.select("order_id").distinct().agg(F.count(F.lit(1)).alias("total"))
    return with_constant(pairs, total).select(
        "product_a",
        "product_b",
        "baskets",
        (F.col("baskets") / F.col("total")).alias("support"),
        (F.col("baskets") / F.col("with_a")).alias("confidence_ab"),
        (F.col("baskets") / F.col("with_b")).alias("confidence_ba"),
        (F.col("baskets") * F.col("total") / (F.col("with_a").cast("double") * F.col("with_b"))).alias("lift"),
    )


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """All pairs of products bought on the same order."""
    return bought_together(read_table(spark, root, "order_lines"), read_table(spark, root, "shop_orders"))


PRODUCTS_BOUGHT_TOGETHER_SQL = with_ctes(RESOLVED_ORDERS_CTE) + """
, baskets as (
  select distinct l.order_id, l.product_id
  from order_lines l join resolved_orders o on o.order_id = l.order_id and o.order_status <> 'cancelled')
, alone as (select product_id, count(*) as n from baskets group by product_id)
, total as (select count(distinct order_id) as n from baskets)
, pairs as (
  select a.product_id as product_a, b.product_id as product_b, count(*) as baskets
  from baskets a join baskets b on a.order_id = b.order_id and a.product_id < b.product_id
  group by all)
select product_a, product_b, baskets, baskets / t.n as support, baskets / a.n as confidence_ab,
       baskets / b.n as confidence_ba, (baskets / t.n) / ((a.n / t.n) * (b.n / t.n)) as lift
from pairs join alone a on a.product_id = product_a join alone b on b.product_id = product_b cross join total t
"""
