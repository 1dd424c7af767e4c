"""Shared DuckDB SQL fragments for the reference queries kept beside each job.

They state the resolution rules once: latest order version per order_id,
one product row per product_id, one geography row per zip.  Tie orders
match the Spark resolvers (NULL is the smallest value).
"""

RESOLVED_ORDERS_CTE = """
resolved_orders as (
  select order_id, order_date, customer_id, zip, lower(trim(order_status)) as order_status,
         payment_method, device_type, order_source, updated_at
  from (select *, row_number() over (partition by order_id order by updated_at desc,
          order_date desc nulls last, customer_id desc nulls last, zip desc nulls last,
          order_status desc nulls last, payment_method desc nulls last,
          device_type desc nulls last, order_source desc nulls last) as rn
        from shop_orders) t
  where rn = 1)"""

RESOLVED_PRODUCTS_CTE = """
resolved_products as (
  select product_id, product_name, category, segment, size, price, cogs
  from (select *, row_number() over (partition by product_id order by price nulls first, cogs nulls first,
          product_name nulls first, category nulls first, segment nulls first, size nulls first) as rn
        from products) t
  where rn = 1)"""

RESOLVED_ZIPS_CTE = """
resolved_zips as (
  select zip, city, region, district
  from (select *, row_number() over (partition by zip order by district nulls first, city nulls first,
          region nulls first) as rn from zip_areas) t
  where rn = 1)"""


def with_ctes(*ctes: str) -> str:
    return "with " + ",".join(ctes) + "\n"
