"""Discounts given against a promotion's own terms, and what they cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.numeric import money, money_sum0
from tillroll.operators.resolve import latest_orders, resolved_products, resolved_promotions
from tillroll.plans.sql_common import RESOLVED_ORDERS_CTE, RESOLVED_PRODUCTS_CTE, with_ctes
from tillroll.session import stored
from tillroll.sources.tables import read_table

TOLERANCE = 0.005


def broken_terms(lines: DataFrame, orders: DataFrame, products: DataFrame, promotions: DataFrame) -> DataFrame:
    """Order lines with a promotion code, once for every code and each of its terms that the line breaks.

    ``known``: no such promotion.  ``dates``, ``category``, ``minimum`` (order
    value before discounts) and ``stacking`` (a second code on the line) are
    the promotion's own terms.
    """
    kept = latest_orders(orders, "order_status", "order_date").where("order_status <> 'cancelled'").select("order_id", "order_date")
    codes = F.array_distinct(F.array_compact(F.array("promo_id", "promo_id_2")))
    coded = lines.withColumn("codes", codes).where(F.size("codes") > 0).drop("promo_id", "promo_id_2")
    values = lines.groupBy("order_id").agg(
        money_sum0(F.col("quantity") * F.col("unit_price")).alias("order_value"),
        F.max(F.coalesce("promo_id", "promo_id_2")).alias("code"),
    )
    used = (
        coded.join(kept, "order_id")
        .join(values.where("code is not null").drop("code"), "order_id")
        .join(resolved_products(products).select("product_id", "category"), "product_id", "left")
        .withColumn("promo_id", F.explode("codes"))
        .join(resolved_promotions(promotions).withColumn("listed", F.lit(True)), "promo_id", "left")
    )
    rules = {
        "dates": ~F.col("order_date").between(F.col("start_date"), F.col("end_date")),
        "category": F.col("applicable_category") != F.col("category"),
        "minimum": F.col("min_order_value") - F.col("order_value") > TOLERANCE,
        "stacking": (F.size("codes") == 2) & ~F.col("stackable"),
    }
    own = F.array_compact(F.array(*(F.when(broken, term) for term, broken in rules.items())))
    terms = F.when(F.col("listed"), own).otherwise(F.array(F.lit("known")))
    return used.select("promo_id", F.explode(terms).alias("term"), "order_id", "product_id", "order_date", "order_value", "discount_amount")


def promotion_terms_audit(spark: SparkSession, root: str) -> DataFrame:
    """Lines, orders and discounts per promotion code and broken term.

    The lines themselves are written as a table in the checkpoint folder.
    """
    lines, orders, products, promotions = (read_table(spark, root, t) for t in ("order_lines", "shop_orders", "products", "promotions"))
    lines = lines.select("order_id", "product_id", "quantity", "unit_price", "discount_amount", "promo_id", "promo_id_2")
    broken = stored(broken_terms(lines, orders, products, promotions))
    by_order = broken.groupBy("promo_id", "term", "order_id").agg(F.count("*").alias("lines"), F.sum(money("discount_amount")).alias("discount"))
    return by_order.groupBy("promo_id", "term").agg(
        F.sum("lines").alias("lines"), F.count("*").alias("orders"), F.coalesce(F.sum("discount").cast("double"), F.lit(0.0)).alias("discount")
    )


PROMOTION_TERMS_AUDIT_SQL = with_ctes(RESOLVED_ORDERS_CTE, RESOLVED_PRODUCTS_CTE) + """
, promo as (select * from promotions qualify row_number() over (partition by promo_id order by start_date, end_date, promo_name) = 1)
, numbered as (select row_number() over () as line, * from order_lines)
, v as (select order_id, coalesce(sum(quantity * unit_price), 0) as order_value from order_lines group by 1)
, codes as (select line, promo_id as code from numbered where promo_id is not null
            union select line, promo_id_2 from numbered where promo_id_2 is not null)
, used as (select c.code, n.order_id, n.discount_amount, o.order_date, r.category, v.order_value, p.*, count(*) over (partition by c.line) as together
           from codes c join numbered n using (line) join resolved_orders o on n.order_id = o.order_id and o.order_status <> 'cancelled'
           join v on n.order_id = v.order_id left join resolved_products r on n.product_id = r.product_id left join promo p on c.code = p.promo_id)
, broken as (
  select 'known' as term, * from used where promo_id is null
  union all select 'dates', * from used where order_date < start_date or order_date > end_date
  union all select 'category', * from used where applicable_category <> category
  union all select 'minimum', * from used where order_value < min_order_value - 0.005
  union all select 'stacking', * from used where together = 2 and not stackable)
select code as promo_id, term, count(*) as lines, count(distinct order_id) as orders, coalesce(sum(discount_amount), 0) as discount
from broken group by all
"""
