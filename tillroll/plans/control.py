"""Control reports of the shop: payments, promotion margins, channel conversion and stock-outs.

Where several tables meet on one key, their rows are stacked and summed in a
single grouped aggregate, so no side can multiply another and a key with many
rows is combined before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.functions.numeric import money
from tillroll.operators.resolve import latest_orders, resolved_products, resolved_promotions
from tillroll.plans.sql_common import RESOLVED_ORDERS_CTE, RESOLVED_PRODUCTS_CTE, with_ctes
from tillroll.sources.tables import read_table

TOLERANCE = 0.02


def _stack(*frames: DataFrame) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def _total(column: str):
    return F.coalesce(F.sum(column).cast("double"), F.lit(0.0)).alias(column)


def payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per order, what was paid against the value of its lines, to find unpaid and wrongly paid orders."""
    known = F.lit(True).alias("known")
    rows = _stack(
        latest_orders(read_table(spark, root, "shop_orders"), "order_status").select("order_id", "order_status", known),
        read_table(spark, root, "order_lines").select("order_id", money(F.col("quantity") * F.col("unit_price")).alias("line_value"), known),
        read_table(spark, root, "payments").select("order_id", money("payment_value").alias("paid"), known, F.lit(1).alias("payment")),
        read_table(spark, root, "product_returns").select("order_id", money("refund_amount").alias("refunded")),
    )
    orders = rows.groupBy("order_id").agg(
        F.max("order_status").alias("order_status"),
        *map(_total, ("line_value", "paid", "refunded")),
        F.max("known").alias("known"),
        F.max("payment").alias("payment"),
    )
    difference = F.round(F.col("paid") - F.col("line_value"), 2)
    result = (
        F.when(F.col("payment").isNull(), "unpaid")
        .when(difference < -TOLERANCE, "underpaid")
        .when(difference > TOLERANCE, "overpaid")
        .otherwise("matched")
    )
    return orders.where("known").select(
        "order_id", "order_status", "line_value", "paid", "refunded", difference.alias("difference"), result.alias("result")
    )


PAYMENT_RECONCILIATION_SQL = with_ctes(RESOLVED_ORDERS_CTE) + """
, l as (select order_id, coalesce(sum((quantity * unit_price)::decimal(18, 4)), 0)::double as line_value from order_lines group by 1)
, p as (select order_id, coalesce(sum(payment_value::decimal(18, 4)), 0)::double as paid from payments group by 1)
, r as (select order_id, coalesce(sum(refund_amount::decimal(18, 4)), 0)::double as refunded from product_returns group by 1)
, ids as (select order_id from shop_orders union select order_id from order_lines union select order_id from payments)
, j as (select i.order_id, o.order_status, coalesce(line_value, 0) as line_value, coalesce(paid, 0) as paid,
               coalesce(refunded, 0) as refunded, p.order_id is null as unpaid,
               round(coalesce(paid, 0) - coalesce(line_value, 0), 2) as difference
        from ids i left join resolved_orders o on i.order_id = o.order_id left join l on i.order_id = l.order_id
        left join p on i.order_id = p.order_id left join r on i.order_id = r.order_id)
select order_id, order_status, line_value, paid, refunded, difference,
       case when unpaid then 'unpaid' when difference < -0.02 then 'underpaid'
            when difference > 0.02 then 'overpaid' else 'matched' end as result
from j
"""


def promotion_margin(spark: SparkSession, root: str) -> DataFrame:
    """Per promotion, the gross margin of its lines before and after discounts, and lines sold at a loss."""
    orders = latest_orders(read_table(spark, root, "shop_orders"), "order_status").where(F.col("order_status") != "cancelled")
    costs = resolved_products(read_table(spark, root, "products")).select("product_id", "cogs")
    amounts = {
        "gross": F.col("quantity") * F.col("unit_price"),
        "discount": F.col("discount_amount"),
        "cost": F.col("quantity") * F.col("cogs"),
    }
    lines = (
        read_table(spark, root, "order_lines")
        .where(F.col("promo_id").isNotNull() & F.col("unit_price").isNotNull())
        .join(orders.select("order_id"), "order_id", "left_semi")
        .join(costs, "product_id")
        .select("promo_id", *(money(value).alias(name) for name, value in amounts.items()))
    )
    loss = F.count(F.when(F.col("cost") - (F.col("gross") - F.col("discount")) > 0.005, 1)).alias("loss_lines")
    used = lines.groupBy("promo_id").agg(F.count(F.lit(1)).alias("lines"), *map(_total, amounts), loss)
    every = resolved_promotions(read_table(spark, root, "promotions")).select("promo_id").join(used, "promo_id", "left").fillna(0)

    def margin(revenue):
        return F.when(revenue >= 0.005, 100 * (revenue - F.col("cost")) / revenue)

    return every.select(
        "promo_id",
        "lines",
        *amounts,
        margin(F.col("gross")).alias("base_margin_pct"),
        margin(F.col("gross") - F.col("discount")).alias("effective_margin_pct"),
        "loss_lines",
    )


PROMOTION_MARGIN_SQL = with_ctes(RESOLVED_ORDERS_CTE, RESOLVED_PRODUCTS_CTE) + """
, l as (select l.promo_id, quantity * unit_price as gross, discount_amount as discount, quantity * cogs as cost
        from order_lines l join resolved_orders o on l.order_id = o.order_id and o.order_status <> 'cancelled'
        join resolved_products p on l.product_id = p.product_id where unit_price is not null)
, s as (select d.promo_id, count(l.promo_id) as lines, coalesce(sum(gross), 0) as gross, coalesce(sum(discount), 0) as discount,
               coalesce(sum(cost), 0) as cost, count(*) filter (where cost - (gross - discount) > 0.005) as loss_lines
        from (select distinct promo_id from promotions) d left join l on d.promo_id = l.promo_id group by 1)
select promo_id, lines, gross, discount, cost,
       case when gross >= 0.005 then 100 * (gross - cost) / gross end as base_margin_pct,
       case when gross - discount >= 0.005 then 100 * (gross - discount - cost) / (gross - discount) end as effective_margin_pct,
       loss_lines
from s
"""


def channel_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Per month, marketing channel and device, how many site sessions became orders, and their revenue."""
    month = lambda day: (F.year(day).alias("year"), F.month(day).alias("month"))
    revenue = read_table(spark, root, "order_lines").groupBy("order_id").agg(F.sum(money(F.col("quantity") * F.col("unit_price"))).alias("revenue"))
    orders = latest_orders(read_table(spark, root, "shop_orders"), "order_status", "order_date", "order_source", "device_type")
    rows = _stack(
        read_table(spark, root, "web_traffic").select(*month("date"), F.col("traffic_source").alias("channel"), "device_type", "sessions"),
        orders.where(F.col("order_status") != "cancelled")
        .join(revenue, "order_id", "left")
        .select(*month("order_date"), F.col("order_source").alias("channel"), "device_type", F.lit(1).alias("orders"), "revenue"),
    )
    count = lambda name: F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(name)
    totals = rows.groupBy("year", "month", "channel", "device_type").agg(count("sessions"), count("orders"), _total("revenue"))
    return totals.select(
        "*",
        F.try_divide(F.col("orders") * 100.0, "sessions").alias("conversion_pct"),
        F.try_divide("revenue", "sessions").alias("revenue_per_session"),
    )


CHANNEL_CONVERSION_SQL = with_ctes(RESOLVED_ORDERS_CTE) + """
, t as (select year(date) as year, month(date) as month, traffic_source as channel, device_type, sum(sessions) as sessions
        from web_traffic group by all)
, v as (select order_id, sum(quantity * unit_price) as revenue from order_lines group by 1)
, o as (select year(order_date) as year, month(order_date) as month, order_source as channel, device_type,
               count(*) as orders, sum(revenue) as revenue
        from resolved_orders left join v using (order_id) where order_status <> 'cancelled' group by all)
select year::int as year, month::int as month, channel, device_type, coalesce(sessions, 0)::bigint as sessions,
       coalesce(orders, 0)::bigint as orders, coalesce(revenue, 0) as revenue,
       100.0 * coalesce(orders, 0) / nullif(coalesce(sessions, 0), 0) as conversion_pct,
       coalesce(revenue, 0) / nullif(coalesce(sessions, 0), 0) as revenue_per_session
from t full outer join o using (year, month, channel, device_type)
"""


def stockout_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Every unbroken run of stock-out months per warehouse and product, and whether a reorder was triggered in it."""
    months = (
        read_table(spark, root, "inventory_snapshots")
        .distinct()
        .groupBy("warehouse_id", "product_id", (F.col("year") * 12 + F.col("month") - 1).alias("at"))
        .agg(F.max("stockout_flag").alias("out"), F.sum("stockout_days").alias("stockout_days"), F.sum("units_received").alias("units_received"), F.max("reorder_flag").alias("reorder"))
        .where("out = 1")
    )
    by_month = Window.partitionBy("warehouse_id", "product_id").orderBy("at")
    runs = months.withColumn("run", F.col("at") - F.row_number().over(by_month)).groupBy("warehouse_id", "product_id", "run")
    episodes = runs.agg(
        F.min("at").alias("first"),
        F.count(F.lit(1)).cast("int").alias("months"),
        F.sum("stockout_days").cast("bigint").alias("stockout_days"),
        F.sum("units_received").cast("bigint").alias("units_received"),
        F.sum("reorder").cast("int").alias("reorder_months"),
    )
    margins = resolved_products(read_table(spark, root, "products")).select("product_id", (F.col("price") - F.col("cogs")).alias("unit_margin"))
    first = F.make_date(F.floor(F.col("first") / 12).cast("int"), (F.col("first") % 12 + 1).cast("int"), F.lit(1))
    return episodes.join(margins, "product_id", "left").select(
        "warehouse_id",
        "product_id",
        first.alias("first_month"),
        "months",
        "stockout_days",
        "units_received",
        "reorder_months",
        (F.col("reorder_months") > 0).alias("reordered"),
        "unit_margin",
    )


STOCKOUT_EPISODES_SQL = with_ctes(RESOLVED_PRODUCTS_CTE) + """
, m as (select warehouse_id, product_id, make_date(year, month, 1) as stock_month, sum(stockout_days) as days, sum(units_received) as received,
               max(reorder_flag) as reorder
        from (select distinct * from inventory_snapshots) i group by 1, 2, 3 having max(stockout_flag) = 1)
, s as (select *, coalesce(lag(stock_month) over w <> stock_month - interval 1 month, true) as starts from m window w as (partition by warehouse_id, product_id order by stock_month))
, e as (select *, sum(starts::int) over (partition by warehouse_id, product_id order by stock_month) as episode from s)
, g as (select warehouse_id, product_id, min(stock_month) as first_month, count(*)::int as months, sum(days)::bigint as stockout_days,
               sum(received)::bigint as units_received, sum(reorder)::int as reorder_months
        from e group by warehouse_id, product_id, episode)
select g.*, reorder_months > 0 as reordered, p.price - p.cogs as unit_margin
from g left join resolved_products p on g.product_id = p.product_id
"""
