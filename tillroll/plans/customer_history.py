"""Customer geography history as slowly changing dimension rows.

The customer table holds one zip per customer, the one given at sign-up;
orders carry the zip each order was delivered to.  This job keeps every
address a customer has used as a dated version: version 1 starts at the
first known zip, a new version starts on the first day the zip differs from
the one before, and each version is valid until the day before the next
one starts (the last one is current).  Versions carry the city, region and
district of their zip.

On a day with several addresses the latest order version that day wins
(then the greater order id, then the greater zip); an order outranks the
sign-up zip of the same day.  A NULL zip says nothing and is skipped.

Each customer first collapses to one state per calendar day with a grouped
aggregate (combined map-side), so the per-customer windows that follow hold
at most one row per day, however many orders a customer places (the
shared guest account included).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.operators.resolve import latest_orders, resolved_zip_areas
from tillroll.plans.sql_common import RESOLVED_ORDERS_CTE, RESOLVED_ZIPS_CTE, with_ctes
from tillroll.sources.tables import read_table


def daily_zip_states(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """(customer_id, day, zip): the address known for a customer on each day it was given; cancelled orders give none."""
    registered = customers.where(F.col("zip").isNotNull()).select(
        "customer_id",
        F.col("signup_date").alias("day"),
        F.lit(0).alias("source"),
        F.lit(None).cast("timestamp").alias("updated_at"),
        F.lit(None).cast("bigint").alias("order_id"),
        "zip",
    )
    latest = latest_orders(orders, "customer_id", "order_date", "order_status", "zip", "updated_at")
    delivered_to = F.col("zip").isNotNull() & F.col("order_date").isNotNull() & (F.col("order_status") != "cancelled")
    ordered = latest.where(delivered_to).select(
        "customer_id", F.col("order_date").alias("day"), F.lit(1).alias("source"), "updated_at", "order_id", "zip"
    )
    states = registered.unionByName(ordered)
    daily = states.groupBy("customer_id", "day").agg(F.max(F.struct("source", "updated_at", "order_id", "zip")).alias("v"))
    return daily.select("customer_id", "day", F.col("v.zip").alias("zip"))


def zip_versions(states: DataFrame) -> DataFrame:
    """Collapse daily states into versions: (customer_id, version, zip, valid_from, valid_to, is_current)."""
    by_day = Window.partitionBy("customer_id").orderBy("day")
    changed = F.coalesce(F.col("zip") != F.lag("zip").over(by_day), F.lit(True))
    starts = states.withColumn("changed", changed).where(F.col("changed"))
    nxt = F.lead("day").over(by_day)
    return starts.select(
        "customer_id",
        F.row_number().over(by_day).alias("version"),
        "zip",
        F.col("day").alias("valid_from"),
        F.date_sub(nxt, 1).alias("valid_to"),
        nxt.isNull().alias("is_current"),
    )


def customer_history(customers: DataFrame, orders: DataFrame, zip_areas: DataFrame) -> DataFrame:
    """Versions of every customer's address with the geography of each zip."""
    versions = zip_versions(daily_zip_states(customers, orders))
    geo = versions.join(resolved_zip_areas(zip_areas), "zip", "left")
    return geo.select(
        "customer_id", "version", "zip", "city", "region", "district", "valid_from", "valid_to", "is_current"
    )


def customer_dimension_history(spark: SparkSession, root: str) -> DataFrame:
    """Dated versions of each customer's address and its region, city and district."""
    return customer_history(
        read_table(spark, root, "customers"), read_table(spark, root, "shop_orders"), read_table(spark, root, "zip_areas")
    )


CUSTOMER_DIMENSION_HISTORY_SQL = with_ctes(RESOLVED_ORDERS_CTE, RESOLVED_ZIPS_CTE) + """
, states as (
  select customer_id, signup_date as day, 0 as source, null::timestamptz as updated_at, null::bigint as order_id, zip
  from customers where zip is not null
  union all
  select customer_id, order_date, 1, updated_at, order_id, zip
  from resolved_orders where zip is not null and order_date is not null and order_status <> 'cancelled')
, daily as (
  select customer_id, day, zip
  from (select *, row_number() over (partition by customer_id, day
          order by source desc, updated_at desc nulls last, order_id desc nulls last, zip desc) as rn from states) t
  where rn = 1)
, flagged as (
  select *, coalesce(zip <> lag(zip) over (partition by customer_id order by day), true) as changed from daily)
, starts as (select customer_id, day, zip from flagged where changed)
, versions as (
  select customer_id, row_number() over (partition by customer_id order by day)::int as version, zip,
         day as valid_from, lead(day) over (partition by customer_id order by day) - 1 as valid_to,
         lead(day) over (partition by customer_id order by day) is null as is_current
  from starts)
select v.customer_id, v.version, v.zip, z.city, z.region, z.district, v.valid_from, v.valid_to, v.is_current
from versions v left join resolved_zips z on v.zip = z.zip
"""
