"""Insight datasets: discount depth, margin risk, inventory value and stock-outs.

All are aggregates over the raw tables.  Shares are taken against a
one-row total that is broadcast back to the grouped rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.numeric import money, pct, safe_div
from tillroll.operators.ranking import positions, with_constant, with_total_share
from tillroll.operators.resolve import latest_orders, resolved_products, resolved_promotions, resolved_zip_areas
from tillroll.plans.sql_common import RESOLVED_ORDERS_CTE, RESOLVED_PRODUCTS_CTE, RESOLVED_ZIPS_CTE, with_ctes
from tillroll.sources.tables import read_table


def band(metric, high: float, medium: float, labels=("high", "medium", "low")):
    """Three bands: above high, above medium, else the last label."""
    m = F.col(metric) if isinstance(metric, str) else metric
    return F.when(m > high, labels[0]).when(m > medium, labels[1]).otherwise(labels[2])


def band_below(metric, low: float, watch: float, labels=("high_risk", "watch", "ok")):
    """Three bands for a metric where small is bad: below low, below watch, else ok."""
    m = F.col(metric) if isinstance(metric, str) else metric
    return F.when(m < low, labels[0]).when(m < watch, labels[1]).otherwise(labels[2])


def _products(spark, root) -> DataFrame:
    return resolved_products(read_table(spark, root, "products"))


def _segment_margins(spark, root) -> DataFrame:
    """Per non-null segment: mean price and mean unit margin ratio."""
    products = _products(spark, root).where(F.col("segment").isNotNull())
    margin = F.when(F.col("price") != 0, (F.col("price") - F.col("cogs")) / F.col("price"))
    return products.groupBy("segment").agg(F.avg("price").alias("avg_price"), F.avg(margin).alias("margin"))


def _sell_through(inventory: DataFrame) -> DataFrame:
    """One row: units sold over units sold plus stock on hand."""
    return inventory.agg(
        safe_div(F.sum("units_sold").cast("double"), (F.sum("units_sold") + F.sum("stock_on_hand")).cast("double")).alias("s")
    )


# ------------------------------------------------------------- promotions


def promo_channel_discount(spark: SparkSession, root: str) -> DataFrame:
    """Mean discount depth of promoted sales per promotion channel, banded.

    The campaign list is small next to the order lines; the join is left to
    AQE, which broadcasts it when its measured size is under the broadcast
    threshold and shuffles both sides otherwise.
    """
    promos = resolved_promotions(read_table(spark, root, "promotions")).select("promo_id", "promo_channel")
    lines = read_table(spark, root, "order_lines").where(F.col("promo_id").isNotNull() & F.col("unit_price").isNotNull())
    per_channel = (
        lines.join(promos, "promo_id")
        .groupBy("promo_channel")
        .agg(
            F.sum(money(F.col("quantity") * F.col("unit_price"))).cast("double").alias("gross"),
            F.sum(money("discount_amount")).cast("double").alias("discount"),
        )
        .withColumn("discount_pct", pct("discount", "gross"))
        .withColumn("band", band("discount_pct", 20, 15))
    )
    inv = read_table(spark, root, "inventory_snapshots")
    sell = inv.agg(pct(F.sum("units_sold"), F.sum("units_sold") + F.sum("stock_on_hand")).alias("sell_through_pct"))
    return with_constant(per_channel, sell)


PROMO_CHANNEL_DISCOUNT_SQL = """
with p as (select promo_id, promo_channel from (select *, row_number() over (partition by promo_id order by start_date, end_date,
             promo_name nulls first, promo_type nulls first, discount_value nulls first, applicable_category nulls first,
             promo_channel nulls first, stackable nulls first, min_order_value nulls first) rn from promotions) t where rn = 1)
, c as (select p.promo_channel, sum(l.quantity * l.unit_price) as gross, sum(l.discount_amount) as discount
        from order_lines l join p on l.promo_id = p.promo_id where l.unit_price is not null group by p.promo_channel)
select promo_channel, gross, discount, 100.0 * discount / nullif(gross, 0) as discount_pct,
       case when 100.0 * discount / nullif(gross, 0) > 20 then 'high' when 100.0 * discount / nullif(gross, 0) > 15 then 'medium' else 'low' end as band,
       (select 100.0 * sum(units_sold) / (sum(units_sold) + sum(stock_on_hand)) from inventory_snapshots) as sell_through_pct
from c
"""


# ---------------------------------------------------------------- segments


def segment_effective_margin(spark: SparkSession, root: str, discount_pct: float = 20.0) -> DataFrame:
    """Base margin per segment and what remains after a flat discount, banded."""
    d = float(discount_pct)
    seg = _segment_margins(spark, root).withColumn("base_margin_pct", F.col("margin") * 100.0)
    eff = F.round((F.col("base_margin_pct") - d) / (100.0 - d) * 100.0, 1)
    return seg.select(
        "segment",
        "base_margin_pct",
        eff.alias("effective_margin_pct"),
        band_below("base_margin_pct", 25, 27).alias("base_band"),
        band_below(eff, 5, 10).alias("effective_band"),
    )


SEGMENT_EFFECTIVE_MARGIN_SQL = with_ctes(RESOLVED_PRODUCTS_CTE) + """
, s as (select segment, 100 * avg(case when price <> 0 then (price - cogs) / price end) as base_margin_pct
        from resolved_products where segment is not null group by segment)
select segment, base_margin_pct, round(((base_margin_pct - 20) / 80 * 100)::decimal(38,10), 1)::double as effective_margin_pct,
       case when base_margin_pct < 25 then 'high_risk' when base_margin_pct < 27 then 'watch' else 'ok' end as base_band,
       case when round(((base_margin_pct - 20) / 80 * 100)::decimal(38,10), 1) < 5 then 'high_risk'
            when round(((base_margin_pct - 20) / 80 * 100)::decimal(38,10), 1) < 10 then 'watch' else 'ok' end as effective_band
from s
"""


def segment_margin_at_risk(spark: SparkSession, root: str) -> DataFrame:
    """Segments ranked by margin value per unit: mean price times margin percentage."""
    seg = _segment_margins(spark, root).withColumn("margin_pct", F.col("margin") * 100.0)
    seg = seg.withColumn("value_at_risk", F.round(F.col("avg_price") * F.col("margin_pct") / 100.0).cast("bigint"))
    ranked = positions(seg, [F.col("value_at_risk").desc_nulls_last(), F.col("segment").asc()])
    return ranked.select(
        "segment", "avg_price", "margin_pct", "value_at_risk", "position", band("value_at_risk", 1800, 1000).alias("band")
    )


SEGMENT_MARGIN_AT_RISK_SQL = with_ctes(RESOLVED_PRODUCTS_CTE) + """
, s as (select segment, avg(price) as avg_price, 100 * avg(case when price <> 0 then (price - cogs) / price end) as margin_pct
        from resolved_products where segment is not null group by segment)
, v as (select *, round((avg_price * margin_pct / 100)::decimal(38,10), 0)::bigint as value_at_risk from s)
select segment, avg_price, margin_pct, value_at_risk,
       (row_number() over (order by value_at_risk desc nulls last, segment))::int as position,
       case when value_at_risk > 1800 then 'high' when value_at_risk > 1000 then 'medium' else 'low' end as band
from v
"""


# ---------------------------------------------------------------- inventory


def _latest_month_rows(inventory: DataFrame) -> DataFrame:
    """Distinct snapshot rows of the greatest snapshot_date."""
    latest = inventory.agg(F.max("snapshot_date").alias("snapshot_date"))
    return inventory.join(F.broadcast(latest), "snapshot_date", "left_semi").distinct()


def _category_values(spark, root) -> tuple[DataFrame, DataFrame]:
    inv = _latest_month_rows(read_table(spark, root, "inventory_snapshots"))
    products = _products(spark, root).select("product_id", "category", "cogs")
    per_cat = (
        inv.join(products, "product_id")
        .groupBy("category")
        .agg(F.sum(F.col("stock_on_hand") * F.col("cogs")).alias("stock_value"))
    )
    return with_total_share(per_cat, "stock_value", "value_pct"), inv


def category_inventory_value(spark: SparkSession, root: str) -> DataFrame:
    """Share of inventory value (stock on hand at unit cost) per category, latest month."""
    values, _ = _category_values(spark, root)
    return values.select("category", "stock_value", "value_pct")


CATEGORY_INVENTORY_VALUE_SQL = with_ctes(RESOLVED_PRODUCTS_CTE) + """
, inv as (select distinct * from inventory_snapshots where snapshot_date = (select max(snapshot_date) from inventory_snapshots))
, c as (select p.category, sum(i.stock_on_hand * p.cogs) as stock_value from inv i join resolved_products p on i.product_id = p.product_id group by p.category)
select category, stock_value, 100.0 * stock_value / sum(stock_value) over () as value_pct from c
"""


def category_locked_capital(spark: SparkSession, root: str) -> DataFrame:
    """Each category's value share split into the part expected to sell and the part locked."""
    values, inv = _category_values(spark, root)
    out = with_constant(values, _sell_through(inv))
    return out.select(
        "category",
        "value_pct",
        F.round(F.col("value_pct") * F.col("s"), 1).alias("sold_pct"),
        F.round(F.col("value_pct") * (1 - F.col("s")), 1).alias("locked_pct"),
        F.col("s").alias("sell_through"),
    )


CATEGORY_LOCKED_CAPITAL_SQL = with_ctes(RESOLVED_PRODUCTS_CTE) + """
, inv as (select distinct * from inventory_snapshots where snapshot_date = (select max(snapshot_date) from inventory_snapshots))
, c as (select p.category, sum(i.stock_on_hand * p.cogs) as stock_value from inv i join resolved_products p on i.product_id = p.product_id group by p.category)
, s as (select sum(units_sold)::double / (sum(units_sold) + sum(stock_on_hand)) as s from inv)
, v as (select category, 100.0 * stock_value / sum(stock_value) over () as value_pct from c)
select category, value_pct, round((value_pct * s)::decimal(38,10), 1)::double as sold_pct,
       round((value_pct * (1 - s))::decimal(38,10), 1)::double as locked_pct, s as sell_through
from v, s
"""


def monthly_stockout_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Monthly stock-out rate of the inventory beside that month's site sessions."""
    inv = read_table(spark, root, "inventory_snapshots").distinct()
    stock = inv.groupBy(F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month")).agg(
        F.count(F.lit(1)).alias("snapshot_rows"),
        F.sum(F.when(F.col("stockout_flag") == 1, 1).otherwise(0)).cast("bigint").alias("stockout_rows"),
        F.sum("stockout_days").cast("bigint").alias("stockout_days"),
    ).withColumn("stockout_pct", pct("stockout_rows", "snapshot_rows"))
    traffic = read_table(spark, root, "web_traffic")
    sessions = traffic.groupBy(F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.sum("sessions").cast("bigint").alias("sessions")
    )
    return stock.join(sessions, ["year", "month"], "full_outer").select(
        "year", "month", "snapshot_rows", "stockout_rows", "stockout_pct", "stockout_days", "sessions"
    )


MONTHLY_STOCKOUT_TRAFFIC_SQL = """
with inv as (select distinct * from inventory_snapshots)
, s as (select year::int as year, month::int as month, count(*) as snapshot_rows,
               sum(case when stockout_flag = 1 then 1 else 0 end)::bigint as stockout_rows,
               sum(stockout_days)::bigint as stockout_days from inv group by 1, 2)
, t as (select year(date)::int as year, month(date)::int as month, sum(sessions)::bigint as sessions from web_traffic group by 1, 2)
select coalesce(s.year, t.year) as year, coalesce(s.month, t.month) as month, s.snapshot_rows, s.stockout_rows,
       100.0 * s.stockout_rows / s.snapshot_rows as stockout_pct, s.stockout_days, t.sessions
from s full outer join t on s.year = t.year and s.month = t.month
"""


def product_stockout_risk(spark: SparkSession, root: str) -> DataFrame:
    """Per product stock-out history and the cover at its latest snapshot.

    Rows are first reduced per (product, snapshot date) across warehouses,
    then per product; the latest date's stock and cover come from the
    greatest date of the product in the second step.
    """
    inv = read_table(spark, root, "inventory_snapshots").distinct()
    per_date = inv.groupBy("product_id", "snapshot_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(F.col("stockout_flag") == 1, 1).otherwise(0)).alias("stockouts"),
        F.sum("stockout_days").alias("days"),
        F.sum("stock_on_hand").alias("stock"),
        F.avg("days_of_supply").alias("dos"),
    )
    last = F.max(F.struct("snapshot_date", "stock", "dos"))
    return per_date.groupBy("product_id").agg(
        F.sum("rows").cast("bigint").alias("snapshot_rows"),
        F.sum("stockouts").cast("bigint").alias("stockout_rows"),
        F.sum("days").cast("bigint").alias("stockout_days"),
        last.alias("last"),
    ).select(
        "product_id",
        "snapshot_rows",
        "stockout_rows",
        safe_div(F.col("stockout_rows").cast("double"), F.col("snapshot_rows").cast("double")).alias("stockout_rate"),
        "stockout_days",
        F.col("last.snapshot_date").alias("last_snapshot"),
        F.col("last.stock").cast("bigint").alias("last_stock"),
        F.col("last.dos").alias("last_days_of_supply"),
    )


PRODUCT_STOCKOUT_RISK_SQL = """
with inv as (select distinct * from inventory_snapshots)
, p as (select product_id, count(*) as snapshot_rows, sum(case when stockout_flag = 1 then 1 else 0 end)::bigint as stockout_rows,
               sum(stockout_days)::bigint as stockout_days, max(snapshot_date) as last_snapshot from inv group by product_id)
, l as (select i.product_id, sum(stock_on_hand)::bigint as last_stock, avg(days_of_supply) as last_days_of_supply
        from inv i join p on i.product_id = p.product_id and i.snapshot_date = p.last_snapshot group by i.product_id)
select p.product_id, snapshot_rows, stockout_rows, stockout_rows::double / snapshot_rows as stockout_rate, stockout_days,
       last_snapshot, last_stock, last_days_of_supply
from p join l on p.product_id = l.product_id
"""


# ---------------------------------------------------------------- customers


def channel_customer_reorder(spark: SparkSession, root: str) -> DataFrame:
    """Share of customers per acquisition channel and how many ordered again.

    A re-ordering customer has resolved non-cancelled orders on two or more
    distinct dates; distinct dates are counted per customer with a grouped
    aggregate, which spreads a heavy customer over map-side partial counts.
    """
    customers = read_table(spark, root, "customers").select("customer_id", "acquisition_channel")
    orders = latest_orders(read_table(spark, root, "shop_orders"), "order_status", "customer_id", "order_date").where(F.col("order_status") != "cancelled")
    reorderers = (
        orders.select("customer_id", "order_date").distinct()
        .groupBy("customer_id").agg(F.count(F.lit(1)).alias("dates"))
        .where(F.col("dates") >= 2).select("customer_id", F.lit(1).alias("reordered"))
    )
    per_channel = (
        customers.join(reorderers, "customer_id", "left")
        .groupBy("acquisition_channel")
        .agg(F.count(F.lit(1)).alias("customers"), F.count("reordered").alias("reorder_customers"))
    )
    shared = with_total_share(per_channel, "customers", "customer_pct")
    return shared.select(
        "acquisition_channel",
        "customers",
        "customer_pct",
        band("customer_pct", 20, 15).alias("band"),
        "reorder_customers",
        pct("reorder_customers", "customers").alias("reorder_pct"),
    )


CHANNEL_CUSTOMER_REORDER_SQL = with_ctes(RESOLVED_ORDERS_CTE) + """
, re as (select customer_id from resolved_orders where order_status <> 'cancelled' group by customer_id having count(distinct order_date) >= 2)
, c as (select acquisition_channel, count(*) as customers, count(re.customer_id) as reorder_customers
        from customers cu left join re on cu.customer_id = re.customer_id group by acquisition_channel)
select acquisition_channel, customers, 100.0 * customers / sum(customers) over () as customer_pct,
       case when 100.0 * customers / sum(customers) over () > 20 then 'high'
            when 100.0 * customers / sum(customers) over () > 15 then 'medium' else 'low' end as band,
       reorder_customers, 100.0 * reorder_customers / customers as reorder_pct
from c
"""


def region_customer_inventory_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Each region's share of customers beside its share of the stock value.

    Stock lies where its warehouse keeps the product; of several depots the
    smallest postal code counts.  Customers and stock without a known region
    form a group of their own (null), so both shares sum to 100.  A positive
    gap_pct means more customers than stock.
    """
    zips = resolved_zip_areas(read_table(spark, root, "zip_areas")).select("zip", "region")
    customers = read_table(spark, root, "customers").select("zip").groupBy("zip").agg(F.count(F.lit(1)).alias("customers"))
    depots = read_table(spark, root, "stock_locations").groupBy("warehouse_id", "product_id").agg(F.min("zip").alias("zip"))
    stock = (
        _latest_month_rows(read_table(spark, root, "inventory_snapshots"))
        .join(_products(spark, root).select("product_id", "cogs"), "product_id")
        .join(depots, ["warehouse_id", "product_id"], "left")
        .groupBy("zip")
        .agg(F.sum(F.col("stock_on_hand") * F.col("cogs")).alias("stock_value"))
    )
    both = customers.select("zip", "customers", F.lit(0.0).alias("stock_value")).unionByName(stock.select("zip", F.lit(0).alias("customers"), "stock_value"))
    regions = both.join(zips, "zip", "left").groupBy("region").agg(
        F.sum("customers").cast("bigint").alias("customers"), F.coalesce(F.sum("stock_value"), F.lit(0.0)).alias("stock_value")
    )
    shares = with_total_share(with_total_share(regions, "customers", "customer_pct"), "stock_value", "inventory_pct")
    gap = (F.col("customer_pct") - F.col("inventory_pct")).alias("gap_pct")
    return shares.select("region", "customers", "customer_pct", "stock_value", "inventory_pct", gap)


REGION_CUSTOMER_INVENTORY_MISMATCH_SQL = with_ctes(RESOLVED_PRODUCTS_CTE, RESOLVED_ZIPS_CTE) + """
, depots as (select warehouse_id, product_id, min(zip) as zip from stock_locations group by 1, 2)
, latest as (select distinct * from inventory_snapshots where snapshot_date = (select max(snapshot_date) from inventory_snapshots))
, s as (select z.region, sum(i.stock_on_hand * p.cogs) as stock_value
        from latest i join resolved_products p on i.product_id = p.product_id
        left join depots d on i.warehouse_id = d.warehouse_id and i.product_id = d.product_id
        left join resolved_zips z on d.zip = z.zip group by z.region)
, c as (select z.region, count(*) as customers from customers u left join resolved_zips z on u.zip = z.zip group by z.region)
, j as (select coalesce(c.region, s.region) as region, coalesce(customers, 0)::bigint as customers,
               coalesce(stock_value, 0)::double as stock_value
        from c full outer join s on c.region is not distinct from s.region)
select region, customers, 100.0 * customers / sum(customers) over () as customer_pct, stock_value,
       100.0 * stock_value / nullif(sum(stock_value) over (), 0) as inventory_pct,
       100.0 * customers / sum(customers) over () - 100.0 * stock_value / nullif(sum(stock_value) over (), 0) as gap_pct
from j
"""


__all__ = [name for name in dir() if not name.startswith("_")]
