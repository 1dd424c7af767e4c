"""Business questions over the raw shop tables.

Each question returns its whole grouped result with an ``is_answer`` flag
(or a position), so the answer can be checked against every group.  Orders
are always resolved to their latest version first; the status is compared
trimmed and lower-cased.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.functions.numeric import money, money_sum, pct, safe_div
from tillroll.functions.text import title_key
from tillroll.operators.ranking import flag_answer, top_k, with_total_share
from tillroll.operators.resolve import latest_orders, resolved_products, resolved_zip_areas
from tillroll.plans.sql_common import (
    RESOLVED_ORDERS_CTE,
    RESOLVED_PRODUCTS_CTE,
    RESOLVED_ZIPS_CTE,
    with_ctes,
)
from tillroll.sources.tables import read_table

# Reporting date for recency measures.
AS_OF_DATE = "2022-12-31"


def _orders(spark, root, *columns) -> DataFrame:
    return latest_orders(read_table(spark, root, "shop_orders"), *columns)


def _products(spark, root) -> DataFrame:
    return resolved_products(read_table(spark, root, "products"))


def line_revenue():
    """quantity * unit_price; NULL (and then skipped by sums) without a price."""
    return F.col("quantity") * F.col("unit_price")


# ----------------------------------------------------------------- orders


def order_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Resolved orders per normalised status with their share of all orders."""
    counts = _orders(spark, root, "order_status").groupBy("order_status").agg(F.count(F.lit(1)).alias("orders"))
    return with_total_share(counts, "orders", "share_pct")


ORDER_STATUS_COUNTS_SQL = with_ctes(RESOLVED_ORDERS_CTE) + """
select order_status, count(*) as orders, 100.0 * count(*) / sum(count(*)) over () as share_pct
from resolved_orders group by order_status
"""


def reorder_gap_median(spark: SparkSession, root: str, status: str = "delivered") -> DataFrame:
    """Median days between a customer's successive distinct order dates.

    Distinct (customer, date) pairs bound each customer's window partition
    by the number of calendar days, however many orders a customer (such as
    the shared guest account) places.
    """
    pairs = _orders(spark, root, "order_status", "customer_id", "order_date").where(F.col("order_status") == status).select("customer_id", "order_date").distinct()
    w = Window.partitionBy("customer_id").orderBy("order_date")
    gaps = pairs.select("customer_id", F.datediff("order_date", F.lag("order_date").over(w)).alias("gap")).where(
        F.col("gap").isNotNull()
    )
    return gaps.agg(
        F.median("gap").cast("double").alias("median_gap_days"),
        F.count(F.lit(1)).cast("bigint").alias("gap_count"),
        F.countDistinct("customer_id").cast("bigint").alias("customers"),
    )


REORDER_GAP_MEDIAN_SQL = with_ctes(RESOLVED_ORDERS_CTE) + """
, pairs as (select distinct customer_id, order_date from resolved_orders where order_status = 'delivered')
, gaps as (select customer_id, datediff('day', lag(order_date) over (partition by customer_id order by order_date), order_date) as gap from pairs)
select quantile_cont(gap, 0.5)::double as median_gap_days, count(gap)::bigint as gap_count,
       count(distinct customer_id) filter (where gap is not null)::bigint as customers
from gaps where gap is not null
"""


def cancelled_payment_method(spark: SparkSession, root: str) -> DataFrame:
    """Most common order payment method among cancelled orders."""
    counts = (
        _orders(spark, root, "order_status", "payment_method")
        .where((F.col("order_status") == "cancelled") & F.col("payment_method").isNotNull())
        .groupBy("payment_method")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    return flag_answer(counts, "orders", "payment_method")


CANCELLED_PAYMENT_METHOD_SQL = with_ctes(RESOLVED_ORDERS_CTE) + """
, c as (select payment_method, count(*) as orders from resolved_orders
        where order_status = 'cancelled' and payment_method is not null group by payment_method)
select payment_method, orders,
       payment_method = (select payment_method from c order by orders desc, payment_method limit 1) as is_answer
from c
"""


def order_lateness_audit(spark: SparkSession, root: str) -> DataFrame:
    """How many days after the order day each order row was written, per order month.

    The date part of updated_at is taken in UTC from the epoch seconds, so it
    does not depend on the session time zone.
    """
    orders = read_table(spark, root, "shop_orders")
    written = F.date_from_unix_date(F.floor(F.unix_seconds("updated_at") / 86400).cast("int"))
    lag = F.datediff(written, "order_date")
    return (
        orders.select(F.year("order_date").alias("year"), F.month("order_date").alias("month"), lag.alias("lag"))
        .groupBy("year", "month")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(F.when(F.col("lag") >= 2, 1).otherwise(0)).cast("bigint").alias("late_rows"),
            F.max("lag").cast("int").alias("max_lag_days"),
        )
        .withColumn("late_pct", pct("late_rows", "rows"))
    )


ORDER_LATENESS_AUDIT_SQL = """
select year(order_date)::int as year, month(order_date)::int as month, count(*) as rows,
       sum(case when datediff('day', order_date, cast(timezone('UTC', updated_at) as date)) >= 2 then 1 else 0 end)::bigint as late_rows,
       max(datediff('day', order_date, cast(timezone('UTC', updated_at) as date)))::int as max_lag_days,
       100.0 * sum(case when datediff('day', order_date, cast(timezone('UTC', updated_at) as date)) >= 2 then 1 else 0 end) / count(*) as late_pct
from shop_orders group by 1, 2
"""


# -------------------------------------------------------------- order lines


def top_products_by_revenue(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k products with the highest delivered revenue, with their position."""
    delivered = _orders(spark, root, "order_status").where(F.col("order_status") == "delivered").select("order_id")
    lines = read_table(spark, root, "order_lines")
    per_product = (
        lines.join(delivered, "order_id", "left_semi")
        .groupBy("product_id")
        .agg(money_sum(line_revenue()).alias("revenue"), F.count(F.lit(1)).alias("lines"))
    )
    top = top_k(per_product, k, [F.col("revenue").desc_nulls_last(), F.col("product_id").asc()])
    categories = _products(spark, root).select("product_id", "category")
    return top.join(categories, "product_id", "left").select("position", "product_id", "category", "revenue", "lines")


TOP_PRODUCTS_BY_REVENUE_SQL = with_ctes(RESOLVED_ORDERS_CTE, RESOLVED_PRODUCTS_CTE) + """
, p as (select l.product_id, sum(l.quantity * l.unit_price) as revenue, count(*) as lines
        from order_lines l where l.order_id in (select order_id from resolved_orders where order_status = 'delivered')
        group by l.product_id)
select (row_number() over (order by revenue desc nulls last, p.product_id))::int as position, p.product_id,
       rp.category, revenue, lines
from p left join resolved_products rp on p.product_id = rp.product_id
order by revenue desc nulls last, p.product_id limit 10
"""


def promo_line_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of order lines that carry a promotion code."""
    lines = read_table(spark, root, "order_lines")
    return lines.agg(
        F.count(F.lit(1)).alias("lines"), F.count("promo_id").alias("promo_lines")
    ).withColumn("promo_share_pct", pct("promo_lines", "lines"))


PROMO_LINE_SHARE_SQL = """
select count(*) as lines, count(promo_id) as promo_lines, 100.0 * count(promo_id) / count(*) as promo_share_pct
from order_lines
"""


def region_delivered_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue of delivered orders by delivery region; the top region flagged.

    Every geography row of a zip is joined, so a zip listed twice counts its
    lines twice.  Orders meet geography before lines do: the order side is
    the smaller one to fan out.
    """
    delivered = _orders(spark, root, "order_status", "zip").where((F.col("order_status") == "delivered") & F.col("zip").isNotNull())
    geo = read_table(spark, root, "zip_areas").select("zip", "region")
    order_regions = delivered.select("order_id", "zip").join(geo, "zip").select("order_id", "region")
    lines = read_table(spark, root, "order_lines").select("order_id", line_revenue().alias("rev"))
    per_region = lines.join(order_regions, "order_id").groupBy("region").agg(money_sum("rev").alias("revenue"))
    return flag_answer(per_region, "revenue", "region")


REGION_DELIVERED_REVENUE_SQL = with_ctes(RESOLVED_ORDERS_CTE) + """
, r as (select z.region, sum(l.quantity * l.unit_price) as revenue
        from order_lines l join resolved_orders o on l.order_id = o.order_id
        join zip_areas z on o.zip = z.zip
        where o.order_status = 'delivered' group by z.region)
select region, revenue,
       region = (select region from r where revenue is not null order by revenue desc, region limit 1) as is_answer
from r
"""


def monthly_category_sales(spark: SparkSession, root: str) -> DataFrame:
    """Monthly gross sales, discounts, units, orders and returned units per category.

    Lines are first reduced to one row per (order, product) with their month;
    returns join at that grain, so each return row counts once however often
    its product repeats on the order.  Categories join last: the final
    aggregate deals the rows out anew, so a best-selling product's partition
    of that join can be split.
    """
    orders = _orders(spark, root, "order_date").select("order_id", "order_date")
    products = _products(spark, root).select("product_id", "category")
    lines = read_table(spark, root, "order_lines")
    per_pair = (
        lines.join(orders, "order_id")
        .groupBy("order_id", "product_id", F.year("order_date").alias("year"), F.month("order_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("quantity").alias("units"),
            F.sum(money(line_revenue())).alias("gross"),
            F.sum(money("discount_amount")).alias("discount"),
        )
    )
    returned = (
        read_table(spark, root, "product_returns")
        .groupBy("order_id", "product_id")
        .agg(F.sum("return_quantity").alias("returned_units"))
    )
    joined = per_pair.join(returned, ["order_id", "product_id"], "left").join(products, "product_id", "left")
    return joined.groupBy("year", "month", "category").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("units").cast("double").alias("units"),
        F.sum("gross").cast("double").alias("gross"),
        F.sum("discount").cast("double").alias("discount"),
        F.countDistinct("order_id").cast("bigint").alias("orders"),
        F.sum("returned_units").cast("double").alias("returned_units"),
    ).select(F.col("year").cast("int"), F.col("month").cast("int"), "category", "lines", "units", "gross", "discount", "orders", "returned_units")


MONTHLY_CATEGORY_SALES_SQL = with_ctes(RESOLVED_ORDERS_CTE, RESOLVED_PRODUCTS_CTE) + """
, l as (select l.*, year(o.order_date)::int as year, month(o.order_date)::int as month, p.category
        from order_lines l join resolved_orders o on l.order_id = o.order_id
        left join resolved_products p on l.product_id = p.product_id)
, pairs as (select distinct order_id, product_id, year, month, category from l)
, ret as (select p.year, p.month, p.category, sum(r.return_quantity) as returned_units
          from pairs p join product_returns r on p.order_id = r.order_id and p.product_id = r.product_id
          group by 1, 2, 3)
, agg as (select year, month, category, count(*) as lines, sum(quantity) as units,
                 sum(quantity * unit_price) as gross, sum(discount_amount) as discount,
                 count(distinct order_id) as orders
          from l group by 1, 2, 3)
select a.year, a.month, a.category, a.lines, a.units::double as units, a.gross::double as gross,
       a.discount::double as discount, a.orders, r.returned_units::double as returned_units
from agg a left join ret r on a.year = r.year and a.month = r.month and a.category is not distinct from r.category
"""


def customer_order_summary(spark: SparkSession, root: str, as_of: str = AS_OF_DATE) -> DataFrame:
    """Recency, frequency and spend per customer over non-cancelled orders."""
    orders = _orders(spark, root, "order_status", "customer_id", "order_date").where(F.col("order_status") != "cancelled").select("order_id", "customer_id", "order_date")
    lines = read_table(spark, root, "order_lines").select("order_id", line_revenue().alias("rev"))
    spend_per_order = lines.groupBy("order_id").agg(F.sum(money("rev")).alias("spend"))
    per_customer = (
        orders.join(spend_per_order, "order_id", "left")
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.min("order_date").alias("first_order"),
            F.max("order_date").alias("last_order"),
            F.sum("spend").cast("double").alias("spend"),
        )
    )
    zips = resolved_zip_areas(read_table(spark, root, "zip_areas")).select("zip", "region")
    customers = read_table(spark, root, "customers").select("customer_id", "zip").join(zips, "zip", "left")
    out = customers.join(per_customer, "customer_id", "left")
    return out.select(
        "customer_id",
        "region",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        "first_order",
        "last_order",
        F.coalesce("spend", F.lit(0.0)).alias("spend"),
        F.datediff(F.lit(as_of).cast("date"), "last_order").cast("int").alias("days_since_last"),
    )


CUSTOMER_ORDER_SUMMARY_SQL = with_ctes(RESOLVED_ORDERS_CTE, RESOLVED_ZIPS_CTE) + """
, o as (select order_id, customer_id, order_date from resolved_orders where order_status <> 'cancelled')
, s as (select order_id, sum(quantity * unit_price) as spend from order_lines group by order_id)
, pc as (select o.customer_id, count(*) as orders, min(order_date) as first_order, max(order_date) as last_order,
                sum(s.spend) as spend
         from o left join s on o.order_id = s.order_id group by o.customer_id)
select c.customer_id, z.region, coalesce(pc.orders, 0)::bigint as orders, pc.first_order, pc.last_order,
       coalesce(pc.spend, 0)::double as spend, datediff('day', pc.last_order, date '2022-12-31')::int as days_since_last
from customers c left join resolved_zips z on c.zip = z.zip left join pc on c.customer_id = pc.customer_id
"""


def age_group_order_rate(spark: SparkSession, root: str) -> DataFrame:
    """Orders per customer for each age group, customers without orders included."""
    customers = read_table(spark, root, "customers").select("customer_id", "age_group")
    per_group = customers.where(F.col("age_group").isNotNull()).groupBy("age_group").agg(F.count(F.lit(1)).alias("customers"))
    orders = (
        _orders(spark, root, "customer_id")
        .select("customer_id")
        .join(customers, "customer_id")
        .where(F.col("age_group").isNotNull())
        .groupBy("age_group")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    rates = per_group.join(orders, "age_group", "full_outer").withColumn(
        "orders_per_customer", safe_div(F.col("orders").cast("double"), F.col("customers").cast("double"))
    )
    return flag_answer(rates, "orders_per_customer", "age_group").select(
        "age_group", F.col("customers").cast("bigint"), F.col("orders").cast("bigint"), "orders_per_customer", "is_answer"
    )


AGE_GROUP_ORDER_RATE_SQL = with_ctes(RESOLVED_ORDERS_CTE) + """
, c as (select age_group, count(*) as customers from customers where age_group is not null group by age_group)
, o as (select cu.age_group, count(*) as orders from resolved_orders ro join customers cu on ro.customer_id = cu.customer_id
        where cu.age_group is not null group by cu.age_group)
, r as (select coalesce(c.age_group, o.age_group) as age_group, c.customers, o.orders,
               o.orders::double / nullif(c.customers, 0) as orders_per_customer
        from c full outer join o on c.age_group = o.age_group)
select age_group, customers::bigint as customers, orders::bigint as orders, orders_per_customer,
       coalesce(age_group = (select age_group from r where orders_per_customer is not null
                             order by orders_per_customer desc, age_group limit 1), false) as is_answer
from r
"""


# ----------------------------------------------------------------- products


def _unit_margin():
    """(price - cogs) / price; NULL when the price is 0 or either value is missing."""
    return F.when(F.col("price") != 0, (F.col("price") - F.col("cogs")) / F.col("price"))


def segment_margin_rank(spark: SparkSession, root: str) -> DataFrame:
    """Segments by mean unit margin ratio (mean of ratios); the highest flagged."""
    products = _products(spark, root).where(F.col("segment").isNotNull()).withColumn("m", _unit_margin())
    per_segment = products.groupBy("segment").agg(F.avg("m").alias("avg_margin"), F.count("m").alias("products"))
    return flag_answer(per_segment, "avg_margin", "segment")


SEGMENT_MARGIN_RANK_SQL = with_ctes(RESOLVED_PRODUCTS_CTE) + """
, s as (select segment, avg(case when price <> 0 then (price - cogs) / price end) as avg_margin,
               count(case when price <> 0 then (price - cogs) / price end) as products
        from resolved_products where segment is not null group by segment)
select segment, avg_margin, products,
       coalesce(segment = (select segment from s where avg_margin is not null order by avg_margin desc, segment limit 1), false) as is_answer
from s
"""


def category_return_reason(spark: SparkSession, root: str, category: str = "Streetwear") -> DataFrame:
    """Most frequent return reason among returns of one product category."""
    products = _products(spark, root).where(F.col("category") == category).select("product_id")
    returns = read_table(spark, root, "product_returns").where(F.col("return_reason").isNotNull())
    counts = returns.join(products, "product_id", "left_semi").groupBy("return_reason").agg(
        F.count(F.lit(1)).alias("returns")
    )
    return flag_answer(counts, "returns", "return_reason")


CATEGORY_RETURN_REASON_SQL = with_ctes(RESOLVED_PRODUCTS_CTE) + """
, c as (select r.return_reason, count(*) as returns from product_returns r
        join resolved_products p on r.product_id = p.product_id
        where p.category = 'Streetwear' and r.return_reason is not null group by r.return_reason)
select return_reason, returns,
       return_reason = (select return_reason from c order by returns desc, return_reason limit 1) as is_answer
from c
"""


def size_return_rate(spark: SparkSession, root: str) -> DataFrame:
    """Return records per order line for each product size; the highest flagged."""
    sizes = _products(spark, root).select("product_id", "size")
    per_product = [
        read_table(spark, root, table).groupBy("product_id").agg(F.count(F.lit(1)).alias(name))
        for table, name in (("product_returns", "returns"), ("order_lines", "lines"))
    ]
    counts = per_product[0].join(per_product[1], "product_id", "full_outer")
    rates = counts.join(sizes, "product_id").groupBy("size").agg(F.sum("returns").alias("returns"), F.sum("lines").alias("lines")).withColumn(
        "return_rate", safe_div(F.col("returns").cast("double"), F.col("lines").cast("double"))
    )
    return flag_answer(rates, "return_rate", "size").select(
        "size", F.col("returns").cast("bigint"), F.col("lines").cast("bigint"), "return_rate", "is_answer"
    )


SIZE_RETURN_RATE_SQL = with_ctes(RESOLVED_PRODUCTS_CTE) + """
, r as (select p.size, count(*) as returns from product_returns x join resolved_products p on x.product_id = p.product_id group by p.size)
, l as (select p.size, count(*) as lines from order_lines x join resolved_products p on x.product_id = p.product_id group by p.size)
, j as (select coalesce(r.size, l.size) as size, r.returns, l.lines, r.returns::double / nullif(l.lines, 0) as return_rate
        from r full outer join l on r.size = l.size)
select size, returns::bigint as returns, lines::bigint as lines, return_rate,
       coalesce(size = (select size from j where return_rate is not null order by return_rate desc, size limit 1), false) as is_answer
from j
"""


# ----------------------------------------------------------- payments, traffic


def installment_payment_value(spark: SparkSession, root: str) -> DataFrame:
    """Mean payment value per instalment plan (per payment row); the highest flagged."""
    payments = read_table(spark, root, "payments").where(F.col("installments").isNotNull())
    per_plan = payments.groupBy(F.col("installments").cast("int").alias("installments")).agg(
        F.avg("payment_value").alias("avg_payment"), F.count(F.lit(1)).alias("payments")
    )
    return flag_answer(per_plan, "avg_payment", "installments")


INSTALLMENT_PAYMENT_VALUE_SQL = """
with p as (select installments::int as installments, avg(payment_value) as avg_payment, count(*) as payments
           from payments where installments is not null group by installments)
select installments, avg_payment, payments,
       coalesce(installments = (select installments from p where avg_payment is not null
                                order by avg_payment desc, installments limit 1), false) as is_answer
from p
"""


def traffic_source_bounce(spark: SparkSession, root: str) -> DataFrame:
    """Traffic source with the lowest mean bounce rate over all traffic rows."""
    traffic = read_table(spark, root, "web_traffic")
    per_source = traffic.groupBy("traffic_source").agg(
        F.avg("bounce_rate").alias("avg_bounce_rate"), F.count(F.lit(1)).alias("rows")
    )
    return flag_answer(per_source, "avg_bounce_rate", "traffic_source", highest=False)


TRAFFIC_SOURCE_BOUNCE_SQL = """
with s as (select traffic_source, avg(bounce_rate) as avg_bounce_rate, count(*) as rows from web_traffic group by traffic_source)
select traffic_source, avg_bounce_rate, rows,
       coalesce(traffic_source = (select traffic_source from s where avg_bounce_rate is not null
                                  order by avg_bounce_rate, traffic_source limit 1), false) as is_answer
from s
"""


# ------------------------------------------------------------------ reviews


def review_title_counts(spark: SparkSession, root: str) -> DataFrame:
    """Reviews per title key (Unicode NFC, trimmed, single-spaced, lower case).

    Reviews are first grouped by the stored title, so the Python key function
    runs once per distinct stored title rather than once per review.
    """
    reviews = read_table(spark, root, "product_reviews").where(F.col("review_title").isNotNull())
    per_title = reviews.groupBy("review_title").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("rating_sum"), F.count("rating").alias("rated")
    )
    keyed = per_title.withColumn("title_key", title_key("review_title")).where(F.col("title_key").isNotNull())
    return keyed.groupBy("title_key").agg(
        F.sum("n").cast("bigint").alias("reviews"),
        F.try_divide(F.sum("rating_sum"), F.sum("rated").cast("double")).alias("avg_rating"),
        F.count(F.lit(1)).cast("bigint").alias("variants"),
    )


__all__ = [name for name in dir() if not name.startswith("_")]


def customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Share of each sign-up month's customers who order in each later month.

    The cohort is the month of signup_date; a customer is active in a month
    with at least one non-cancelled order dated in it.  Distinct (customer,
    month) pairs come first, so a customer with many orders (such as the
    shared guest account) adds at most one row per month.  Every cohort lists
    all months from its own to the last month with an order, also those in
    which nobody ordered.
    """
    customers = read_table(spark, root, "customers").select(
        "customer_id", F.trunc("signup_date", "month").alias("cohort_month")
    )
    sizes = customers.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_customers"))
    active = (
        _orders(spark, root, "order_status", "customer_id", "order_date")
        .where((F.col("order_status") != "cancelled") & F.col("order_date").isNotNull())
        .select("customer_id", F.trunc("order_date", "month").alias("order_month"))
        .distinct()
    )

    def month_index(c):
        return F.year(c) * 12 + F.month(c)

    offset = (month_index("order_month") - month_index("cohort_month")).cast("int")
    cells = (
        active.join(customers, "customer_id")
        .select("cohort_month", offset.alias("months_since_signup"))
        .where(F.col("months_since_signup") >= 0)
        .groupBy("cohort_month", "months_since_signup")
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    last = active.agg(month_index(F.max("order_month"))).scalar()
    span = (last - month_index("cohort_month")).cast("int")
    months = F.explode(F.when(span >= 0, F.sequence(F.lit(0), span))).alias("months_since_signup")
    grid = sizes.select("cohort_month", "cohort_customers", months)
    return grid.join(cells, ["cohort_month", "months_since_signup"], "left").select(
        "cohort_month",
        "months_since_signup",
        F.col("cohort_customers").cast("bigint").alias("cohort_customers"),
        F.coalesce("active_customers", F.lit(0)).cast("bigint").alias("active_customers"),
        pct(F.coalesce("active_customers", F.lit(0)), "cohort_customers").alias("retention_pct"),
    )


CUSTOMER_COHORT_RETENTION_SQL = with_ctes(RESOLVED_ORDERS_CTE) + """
, c as (select customer_id, date_trunc('month', signup_date)::date as cohort_month from customers)
, sizes as (select cohort_month, count(*) as cohort_customers from c group by cohort_month)
, a as (select distinct customer_id, date_trunc('month', order_date)::date as order_month
        from resolved_orders where order_status <> 'cancelled' and order_date is not null)
, cells as (select c.cohort_month,
                   ((year(a.order_month) * 12 + month(a.order_month))
                    - (year(c.cohort_month) * 12 + month(c.cohort_month)))::int as months_since_signup,
                   count(*) as active_customers
            from a join c on a.customer_id = c.customer_id
            group by 1, 2),
grid as (select cohort_month, cohort_customers,
                unnest(range((select max(year(order_month) * 12 + month(order_month)) from a)
                             - (year(cohort_month) * 12 + month(cohort_month)) + 1))::int as months_since_signup
         from sizes)
select g.cohort_month, g.months_since_signup, g.cohort_customers::bigint as cohort_customers,
       coalesce(c.active_customers, 0)::bigint as active_customers,
       100.0 * coalesce(c.active_customers, 0) / g.cohort_customers as retention_pct
from grid g left join cells c on g.cohort_month = c.cohort_month and g.months_since_signup = c.months_since_signup
"""


def promoted_line_return_rate(spark: SparkSession, root: str) -> DataFrame:
    """Return rate of order lines with and without a promotion code, per product category.

    A line is returned when some return record carries its (order_id,
    product_id).  The returned keys are made distinct before the join, so a
    line counts once however many return records it has and the join never
    multiplies lines.  A product missing from the catalogue gives a NULL
    category, kept as its own group.
    """
    categories = _products(spark, root).select("product_id", "category")
    returned = (
        read_table(spark, root, "product_returns")
        .select("order_id", "product_id")
        .distinct()
        .withColumn("_returned", F.lit(1))
    )
    lines = read_table(spark, root, "order_lines").select(
        "order_id", "product_id", F.col("promo_id").isNotNull().alias("promoted")
    )
    flagged = lines.join(returned, ["order_id", "product_id"], "left").join(categories, "product_id", "left")
    counts = flagged.groupBy("category", "promoted").agg(
        F.count(F.lit(1)).alias("lines"), F.count("_returned").alias("returned_lines")
    )
    return counts.select(
        "category",
        "promoted",
        F.col("lines").cast("bigint").alias("lines"),
        F.col("returned_lines").cast("bigint").alias("returned_lines"),
        pct("returned_lines", "lines").alias("return_rate_pct"),
    )


PROMOTED_LINE_RETURN_RATE_SQL = with_ctes(RESOLVED_PRODUCTS_CTE) + """
, r as (select distinct order_id, product_id from product_returns)
select p.category, l.promo_id is not null as promoted, count(*)::bigint as lines,
       count(r.order_id)::bigint as returned_lines, 100.0 * count(r.order_id) / count(*) as return_rate_pct
from order_lines l
left join r on l.order_id = r.order_id and l.product_id = r.product_id
left join resolved_products p on l.product_id = p.product_id
group by 1, 2
"""
