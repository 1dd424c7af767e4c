"""Lookup roll-ups: raw child tables aggregated to one row per join key.

These are the right-hand sides of the transaction fact joins.  Aggregating
before joining keeps the fact at order-line grain (a join to raw payments
would repeat each line once per payment) and lets Spark combine rows
map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.numeric import money_sum, money_sum0
from tillroll.functions.text import distinct_join
from tillroll.sources.tables import read_table


def payments_by_order(payments: DataFrame) -> DataFrame:
    """Per order: total paid, payment rows, distinct methods and the largest plan.

    The literal text 'nan' is an export artefact, not a method.
    """
    return payments.groupBy("order_id").agg(
        money_sum0("payment_value").alias("total_payment"),
        F.count(F.lit(1)).alias("payments"),
        distinct_join("payment_method", exclude=("nan",)).alias("payment_method"),
        F.max("installments").cast("int").alias("max_installments"),
    )


def returns_by_line(returns: DataFrame) -> DataFrame:
    """Per (order_id, product_id): first date and reason, totals and the returned flag.

    ``return_date`` is the earliest date; ``first_return_date`` is the date of
    the first dated record by return_id, as the reason is of the first with one.
    """
    reason = F.when(F.col("return_reason").isNotNull(), F.struct("return_id", "return_reason"))
    dated = F.when(F.col("return_date").isNotNull(), F.struct("return_id", "return_date"))
    return returns.groupBy("order_id", "product_id").agg(
        F.min("return_date").alias("return_date"),
        F.min(dated).getField("return_date").alias("first_return_date"),
        F.min(reason).getField("return_reason").alias("return_reason"),
        F.sum("return_quantity").cast("double").alias("return_quantity"),
        money_sum("refund_amount").alias("refund_amount"),
        F.count(F.lit(1)).alias("return_records"),
        F.lit(1).alias("is_returned"),
    )


def reviews_by_line(reviews: DataFrame) -> DataFrame:
    """Per (order_id, product_id): first review date, mean rating, titles used."""
    first = F.when(F.col("review_date").isNotNull(), F.struct("review_id", "review_date"))
    return reviews.groupBy("order_id", "product_id").agg(
        F.min(first).getField("review_date").alias("review_date"),
        F.avg("rating").alias("rating"),
        F.count(F.lit(1)).alias("reviews"),
        distinct_join("review_title").alias("review_title"),
    )


def traffic_measures(traffic: DataFrame) -> list[str]:
    """Numeric traffic columns to total per day: every number not ending in _id."""
    numeric = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
    return [f.name for f in traffic.schema.fields if isinstance(f.dataType, numeric) and not f.name.endswith("_id")]


def traffic_sums(traffic: DataFrame) -> list:
    """Aggregate columns: each numeric measure summed (rates too), 0 when all NULL."""
    sums = []
    for c in traffic_measures(traffic):
        kind = traffic.schema[c].dataType
        sums.append(F.coalesce(F.sum(c).cast(kind), F.lit(0).cast(kind)).alias(c))
    return sums


def traffic_by_date(traffic: DataFrame) -> DataFrame:
    """Per date: every numeric measure summed."""
    return traffic.groupBy("date").agg(*traffic_sums(traffic))


INVENTORY_MONTH_MEASURES = (
    "total_stock_on_hand",
    "total_units_received",
    "total_units_sold",
    "avg_fill_rate",
    "avg_days_of_supply",
    "avg_sell_through_rate",
    "stockout_product_count",
    "overstock_product_count",
    "reorder_product_count",
)


def inventory_by_month(inventory: DataFrame) -> DataFrame:
    """Per (year, month) over all warehouses and products, repeats included."""
    return inventory.groupBy(F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month")).agg(
        F.sum("stock_on_hand").cast("bigint").alias("total_stock_on_hand"),
        F.sum("units_received").cast("bigint").alias("total_units_received"),
        F.sum("units_sold").cast("bigint").alias("total_units_sold"),
        F.avg("fill_rate").alias("avg_fill_rate"),
        F.avg("days_of_supply").alias("avg_days_of_supply"),
        F.avg("sell_through_rate").alias("avg_sell_through_rate"),
        F.sum("stockout_flag").cast("bigint").alias("stockout_product_count"),
        F.sum("overstock_flag").cast("bigint").alias("overstock_product_count"),
        F.sum("reorder_flag").cast("bigint").alias("reorder_product_count"),
    )


def payments_per_order(spark: SparkSession, root: str) -> DataFrame:
    """Payment records rolled up to one row per order."""
    return payments_by_order(read_table(spark, root, "payments"))


def returns_per_line(spark: SparkSession, root: str) -> DataFrame:
    """Return records rolled up to one row per order and product."""
    return returns_by_line(read_table(spark, root, "product_returns")).drop("first_return_date")


def reviews_per_line(spark: SparkSession, root: str) -> DataFrame:
    """Reviews rolled up to one row per order and product."""
    return reviews_by_line(read_table(spark, root, "product_reviews"))


def traffic_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily web traffic totals with the row count and the mean bounce rate."""
    traffic = read_table(spark, root, "web_traffic")
    return traffic.groupBy("date").agg(
        *traffic_sums(traffic), F.count(F.lit(1)).alias("rows"), F.avg("bounce_rate").alias("avg_bounce_rate")
    )


def inventory_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly inventory roll-up over all warehouses and products."""
    return inventory_by_month(read_table(spark, root, "inventory_snapshots"))


PAYMENTS_PER_ORDER_SQL = """
select order_id,
       coalesce(sum(payment_value), 0)::double as total_payment,
       count(*) as payments,
       coalesce(array_to_string(list_sort(list_distinct(
           list(payment_method) filter (where payment_method is not null and payment_method <> 'nan'))), ', '), '')
           as payment_method,
       max(installments)::int as max_installments
from payments group by order_id
"""

RETURNS_PER_LINE_SQL = """
select order_id, product_id,
       min(return_date) as return_date,
       arg_min(return_reason, return_id) filter (where return_reason is not null) as return_reason,
       sum(return_quantity)::double as return_quantity,
       sum(refund_amount)::double as refund_amount,
       count(*) as return_records,
       1 as is_returned
from product_returns group by order_id, product_id
"""

REVIEWS_PER_LINE_SQL = """
select order_id, product_id,
       arg_min(review_date, review_id) filter (where review_date is not null) as review_date,
       avg(rating) as rating,
       count(*) as reviews,
       coalesce(array_to_string(list_sort(list_distinct(
           list(review_title) filter (where review_title is not null))), ', '), '') as review_title
from product_reviews group by order_id, product_id
"""

TRAFFIC_DAILY_SQL = """
select date,
       coalesce(sum(sessions), 0)::bigint as sessions,
       coalesce(sum(unique_visitors), 0)::bigint as unique_visitors,
       coalesce(sum(page_views), 0)::bigint as page_views,
       coalesce(sum(bounce_rate), 0)::double as bounce_rate,
       coalesce(sum(avg_session_duration_sec), 0)::double as avg_session_duration_sec,
       count(*) as rows,
       avg(bounce_rate) as avg_bounce_rate
from web_traffic group by date
"""

INVENTORY_MONTHLY_SQL = """
select year::int as year, month::int as month,
       sum(stock_on_hand)::bigint as total_stock_on_hand,
       sum(units_received)::bigint as total_units_received,
       sum(units_sold)::bigint as total_units_sold,
       avg(fill_rate) as avg_fill_rate,
       avg(days_of_supply) as avg_days_of_supply,
       avg(sell_through_rate) as avg_sell_through_rate,
       sum(stockout_flag)::bigint as stockout_product_count,
       sum(overstock_flag)::bigint as overstock_product_count,
       sum(reorder_flag)::bigint as reorder_product_count
from inventory_snapshots group by year, month
"""
