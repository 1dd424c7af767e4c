"""Star-schema build: three dimensions and two facts from the raw extracts.

Dimensions resolve each business key to one clean row.  The transaction
fact keeps every order line and attaches order, payment, return and review
attributes through lookup sides that are first aggregated to one row per
join key, so the joins can never multiply lines.  All four lookup joins key
on order_id (returns and reviews on order_id and product_id); with
``spark.sql.requireAllClusterKeysForCoPartition`` off the line side is
shuffled once by order_id and only the smaller lookup sides move.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.joins import DuplicateKeyError, assert_unique, checked_left_join, extra_key_rows
from tillroll.operators.ranking import with_constant
from tillroll.operators.resolve import (
    latest_orders,
    resolved_daily_revenue,
    resolved_products,
    resolved_promotions,
    resolved_zip_areas,
)
from tillroll.plans.rollups import (
    INVENTORY_MONTH_MEASURES,
    inventory_by_month,
    payments_by_order,
    returns_by_line,
    reviews_by_line,
    traffic_by_date,
    traffic_measures,
)
from tillroll.plans.sql_common import RESOLVED_ORDERS_CTE, RESOLVED_PRODUCTS_CTE, RESOLVED_ZIPS_CTE, with_ctes
from tillroll.session import checkpoint_root
from tillroll.sources.sinks import write_table
from tillroll.sources.tables import STAR_INPUTS, read_table

LINE_COLUMNS = ("order_id", "product_id", "quantity", "unit_price", "discount_amount", "promo_id", "promo_id_2")

FACT_TRANSACTION_COLUMNS = LINE_COLUMNS + (
    "customer_id",
    "order_date",
    "payment_method",
    "total_payment",
    "return_date",
    "return_reason",
    "return_quantity",
    "refund_amount",
    "is_returned",
    "review_date",
    "rating",
    "review_title",
)

# The lookup joins of the transaction fact, in build order: name, join keys
# and the columns each lookup side contributes.
FACT_JOINS = (
    ("orders", ("order_id",), ("customer_id", "order_date")),
    ("payments", ("order_id",), ("payment_method", "total_payment")),
    ("returns", ("order_id", "product_id"), ("return_date", "return_reason", "return_quantity", "refund_amount", "is_returned")),
    ("reviews", ("order_id", "product_id"), ("review_date", "rating", "review_title")),
)


# ----------------------------------------------------------------- dimensions


def dim_products(products: DataFrame) -> DataFrame:
    return resolved_products(products).select(
        "product_id", "product_name", "category", "segment", "size", "price", "cogs"
    )


def dim_promotions(promotions: DataFrame) -> DataFrame:
    return resolved_promotions(promotions)


def dim_customers(customers: DataFrame, zip_areas: DataFrame, validate: bool = True) -> DataFrame:
    """Customers with city, region and district of their zip (exact text match).

    A NULL or unknown zip keeps the customer with NULL geography; the zip
    lookup is checked to hold each zip once.
    """
    zips = resolved_zip_areas(zip_areas)
    joined = checked_left_join(customers, zips, ["zip"], name="zip_areas", validate=validate)
    return joined.select(
        "customer_id", "zip", "gender", "age_group", "acquisition_channel", "signup_date", "city", "region", "district"
    )


def unmatched_customers(dim: DataFrame) -> DataFrame:
    """Customers whose zip found no geography row."""
    return dim.where(F.col("region").isNull() & F.col("city").isNull() & F.col("district").isNull())


def dim_products_build(spark: SparkSession, root: str) -> DataFrame:
    """Product dimension: one row per product_id."""
    return dim_products(read_table(spark, root, "products"))


def dim_promotions_build(spark: SparkSession, root: str) -> DataFrame:
    """Promotion dimension: one row per promo_id."""
    return dim_promotions(read_table(spark, root, "promotions"))


def dim_customers_build(spark: SparkSession, root: str) -> DataFrame:
    """Customer dimension with geography of the postal code."""
    return dim_customers(read_table(spark, root, "customers"), read_table(spark, root, "zip_areas"))


# ------------------------------------------------------------ transaction fact


def fact_lookup_sides(orders: DataFrame, payments: DataFrame, returns: DataFrame, reviews: DataFrame) -> dict[str, DataFrame]:
    """The four lookup sides, each one row per join key."""
    return {
        "orders": latest_orders(orders, "customer_id", "order_date"),
        "payments": payments_by_order(payments).select("order_id", "payment_method", "total_payment"),
        "returns": returns_by_line(returns).select(
            "order_id",
            "product_id",
            F.col("first_return_date").alias("return_date"),
            "return_reason",
            "return_quantity",
            "refund_amount",
            "is_returned",
        ),
        "reviews": reviews_by_line(reviews).select("order_id", "product_id", "review_date", "rating", "review_title"),
    }


def _marked(side: DataFrame, name: str, columns) -> DataFrame:
    """Add the audit markers of a lookup side: matched, and all values present."""
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])
    return side.withColumn(f"_m_{name}", F.lit(True)).withColumn(f"_c_{name}", complete)


def fact_with_markers(lines: DataFrame, sides: dict[str, DataFrame], validate: bool = True) -> DataFrame:
    """Order lines left-joined to every lookup side, with per-join audit markers."""
    out = lines.select(*LINE_COLUMNS)
    for name, keys, columns in FACT_JOINS:
        side = _marked(sides[name], name, columns)
        out = checked_left_join(out, side, list(keys), name=name, validate=validate)
    return out.withColumn("is_returned", F.coalesce(F.col("is_returned"), F.lit(0)).cast("int"))


def fact_transactions(
    lines: DataFrame,
    orders: DataFrame,
    payments: DataFrame,
    returns: DataFrame,
    reviews: DataFrame,
    validate: bool = False,
) -> DataFrame:
    """Transaction fact at order-line grain.

    Every lookup side is grouped on exactly its join key, so none can repeat
    a key and no join can multiply the lines; checking that again would cost
    one more pass over each side.  ``validate=True`` runs the checks anyway,
    and ``fact_join_audit`` reports each side's repeated keys.
    """
    sides = fact_lookup_sides(orders, payments, returns, reviews)
    return fact_with_markers(lines, sides, validate).select(*FACT_TRANSACTION_COLUMNS)


def _fact_inputs(spark: SparkSession, root: str):
    return [read_table(spark, root, t) for t in ("order_lines", "shop_orders", "payments", "product_returns", "product_reviews")]


def fact_transactions_build(spark: SparkSession, root: str) -> DataFrame:
    """Transaction fact: every order line with its order, payment, return and review attributes."""
    return fact_transactions(*_fact_inputs(spark, root))


def write_fact_transactions(fact: DataFrame, path: str) -> None:
    """Write the transaction fact partitioned by order month (year, month)."""
    out = fact.withColumn("order_year", F.year("order_date")).withColumn("order_month", F.month("order_date"))
    write_table(out, path, ["order_year", "order_month"])


def audit_counts() -> list[Column]:
    """Aggregates over the fact with markers from which every join's audit follows."""
    counts = [F.count(F.lit(1)).alias("rows")]
    for name, _, _ in FACT_JOINS:
        counts.append(F.sum(F.when(F.col(f"_c_{name}"), 1).otherwise(0)).alias(f"complete_{name}"))
        counts.append(F.sum(F.when(F.col(f"_m_{name}").isNull(), 1).otherwise(0)).alias(f"anti_{name}"))
    return counts


def join_audit(lines: DataFrame, sides: dict[str, DataFrame], validate: bool = True, counts: DataFrame | None = None) -> DataFrame:
    """One row per fact join: key duplicates, row expansion and unmatched rows.

    ``counts`` is one row of ``audit_counts``; without it, the fact is built
    once with marker columns to count them.  Left rows are counted on the order
    lines themselves and result rows on the joined fact, so a join that
    multiplies lines shows.
    """
    if counts is None:
        counts = fact_with_markers(lines, sides, validate).agg(*audit_counts())
    counts = with_constant(counts, lines.agg(F.count(F.lit(1)).alias("line_rows")))
    rows = []
    for position, (name, keys, _) in enumerate(FACT_JOINS):
        left_extra = extra_key_rows(lines, list(keys)).withColumnRenamed("extra", "left_extra_keys")
        right_extra = extra_key_rows(sides[name], list(keys)).withColumnRenamed("extra", "right_extra_keys")
        row = (
            with_constant(with_constant(counts, left_extra), right_extra)
            .select(
                F.lit(position).alias("_pos"),
                F.lit(name).alias("join_name"),
                F.col("line_rows").cast("bigint").alias("left_rows"),
                F.col("left_extra_keys").cast("bigint").alias("left_extra_keys"),
                F.col("right_extra_keys").cast("bigint").alias("right_extra_keys"),
                F.col("rows").cast("bigint").alias("result_rows"),
                F.try_divide(F.col("rows") * 100.0, F.col("line_rows")).alias("expansion_pct"),
                (F.col("line_rows") - F.col(f"complete_{name}")).cast("bigint").alias("unmatched_rows"),
                F.col(f"anti_{name}").cast("bigint").alias("anti_rows"),
            )
        )
        rows.append(row)
    return reduce(DataFrame.unionByName, rows).orderBy("_pos").drop("_pos")


def fact_join_audit(spark: SparkSession, root: str) -> DataFrame:
    """Audit of every join of the transaction fact build."""
    lines, orders, payments, returns, reviews = _fact_inputs(spark, root)
    return join_audit(lines, fact_lookup_sides(orders, payments, returns, reviews), validate=False)


# ------------------------------------------------------------- operations fact


def fact_operations(daily: DataFrame, traffic: DataFrame, inventory: DataFrame) -> DataFrame:
    """Store-day revenue and cost with that day's traffic and that month's inventory.

    Both lookups are small (one row per date, one per month) next to the
    store-day grain; AQE broadcasts them when their runtime size allows.
    """
    days = resolved_daily_revenue(daily).withColumn("year", F.year("Date")).withColumn("month", F.month("Date"))
    per_day = traffic_by_date(traffic).withColumnRenamed("date", "Date")
    per_month = inventory_by_month(inventory)
    joined = checked_left_join(days, per_day, ["Date"], name="traffic", validate=False)
    joined = checked_left_join(joined, per_month, ["year", "month"], name="inventory", validate=False)
    return joined.select(
        "store_id", "Date", "Revenue", "COGS", *traffic_measures(traffic), *INVENTORY_MONTH_MEASURES
    )


def fact_operations_build(spark: SparkSession, root: str) -> DataFrame:
    """Daily operations fact per store."""
    return fact_operations(*[read_table(spark, root, t) for t in ("daily_revenue", "web_traffic", "inventory_snapshots")])


def write_fact_operations(fact: DataFrame, path: str) -> None:
    """Write the operations fact partitioned by year and month of Date."""
    out = fact.withColumn("year", F.year("Date")).withColumn("month", F.month("Date"))
    write_table(out, path, ["year", "month"])


# ------------------------------------------------------------ build and report

STAR_OUTPUTS = ("dim_products", "dim_promotions", "dim_customers", "fact_transactions", "fact_operations")


def star_outputs(spark: SparkSession, root: str, validate: bool = True) -> dict[str, DataFrame]:
    """The five star-schema outputs as lazy DataFrames.

    ``validate`` checks the zip lookup of the customer dimension; the fact's
    lookup sides are unique by construction (see ``fact_transactions``).
    """
    t = {name: read_table(spark, root, name) for name in STAR_INPUTS}
    return {
        "dim_products": dim_products(t["products"]),
        "dim_promotions": dim_promotions(t["promotions"]),
        "dim_customers": dim_customers(t["customers"], t["zip_areas"], validate),
        "fact_transactions": fact_transactions(
            t["order_lines"], t["shop_orders"], t["payments"], t["product_returns"], t["product_reviews"]
        ),
        "fact_operations": fact_operations(t["daily_revenue"], t["web_traffic"], t["inventory_snapshots"]),
    }


def manifest(outputs: dict[str, DataFrame], input_tables: int = len(STAR_INPUTS)) -> DataFrame:
    """One row per output with its row count and the number of raw inputs read."""
    missing = [name for name in STAR_OUTPUTS if name not in outputs]
    if missing:
        raise ValueError(f"star schema outputs missing: {missing}")
    rows = [
        outputs[name].agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.col("row_count").cast("bigint"), F.lit(input_tables).cast("int").alias("input_tables")
        )
        for name in STAR_OUTPUTS
    ]
    return reduce(DataFrame.unionByName, rows)


def star_schema_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Row count of each star-schema output."""
    return manifest(star_outputs(spark, root, validate=False))


# Per output, the raw table it is built from and a column that is null in rows without a partner.
OUTPUT_SOURCES = {
    "dim_products": ("products", None),
    "dim_promotions": ("promotions", None),
    "dim_customers": ("customers", "region"),
    "fact_transactions": ("order_lines", "customer_id"),
    "fact_operations": ("daily_revenue", "sessions"),
}


def written_bytes(spark: SparkSession, path: str) -> int:
    """Total size of a written table's data files, from their metadata."""
    files = spark.read.format("binaryFile").options(recursiveFileLookup=True, pathGlobFilter="*.parquet").load(path)
    return files.agg(F.sum("length")).first()[0] or 0


def build_star_schema(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Build and write all five outputs, the build's audits and a report read back from the outputs.

    ``audits`` holds the join audit of the transaction fact, the repeated keys
    of the raw tables and the customers without geography.  What the audits
    count in an output is observed while it is written.  ``report`` has a row
    per output: rows and repeated keys of its source, its rows, those without a
    partner, and its size.  It is written last, from the written tables, so a
    missing output fails the build, as does a lookup with a repeated key.
    """
    outputs, out = star_outputs(spark, root, validate=True), out.rstrip("/")
    lines, *lookups = _fact_inputs(spark, root)
    sides, joins = fact_lookup_sides(*lookups), Observation("joins")
    outputs["fact_transactions"] = fact_with_markers(lines, sides, validate=False).observe(joins, *audit_counts()).select(*FACT_TRANSACTION_COLUMNS)
    writers = {"fact_transactions": write_fact_transactions, "fact_operations": write_fact_operations}
    alone = {}
    for name, (_, partner) in OUTPUT_SOURCES.items():
        table = outputs[name]
        if partner:
            alone[name] = Observation(name)
            table = table.observe(alone[name], F.count_if(F.col(partner).isNull()).alias("rows"))
        writers.get(name, write_table)(table, f"{out}/{name}")
    written = {name: spark.read.parquet(f"{out}/{name}") for name in STAR_OUTPUTS}
    audit = join_audit(lines, sides, counts=spark.createDataFrame([joins.get]))
    write_table(audit, f"{out}/audits/joins")
    repeated = spark.read.parquet(f"{out}/audits/joins").where("right_extra_keys > 0").first()
    if repeated:
        raise DuplicateKeyError(f"{repeated['join_name']}: {repeated['right_extra_keys']} rows repeat a join key")
    write_table(raw_duplicate_audit(spark, root), f"{out}/audits/repeated_keys")
    write_table(unmatched_customers(written["dim_customers"]), f"{out}/audits/unmatched_customers")
    sources = {r["table_name"]: r for r in spark.read.parquet(f"{out}/audits/repeated_keys").collect()}
    counts = {r["table_name"]: r["row_count"] for r in manifest(written).collect()}
    rows = []
    for name, (source, _) in OUTPUT_SOURCES.items():
        without = alone[name].get["rows"] if name in alone else 0
        rows.append((name, sources[source]["row_count"], sources[source]["extra_key_rows"], counts[name], without, written_bytes(spark, f"{out}/{name}")))
    report = "table_name string, source_rows bigint, repeated_key_rows bigint, output_rows bigint, unmatched_rows bigint, size_bytes bigint"
    write_table(spark.createDataFrame(rows, report).coalesce(1), f"{out}/report")
    return spark.read.parquet(f"{out}/report")


def star_schema_build_report(spark: SparkSession, root: str) -> DataFrame:
    """Build the star schema in the checkpoint folder and report on each of its tables."""
    return build_star_schema(spark, root, f"{checkpoint_root(spark)}/star-{uuid.uuid4().hex}")


# -------------------------------------------------------------- raw audits

# Business key of each raw table whose repeats the build resolves.
RAW_KEYS = (
    ("products", ("product_id",)),
    ("promotions", ("promo_id",)),
    ("zip_areas", ("zip",)),
    ("customers", ("customer_id",)),
    ("shop_orders", ("order_id",)),
    ("order_lines", ("order_id", "product_id")),
    ("product_returns", ("order_id", "product_id")),
    ("product_reviews", ("order_id", "product_id")),
    ("daily_revenue", ("store_id", "Date")),
)


def duplicate_audit(df: DataFrame, table: str, keys) -> DataFrame:
    """Rows, distinct keys and exact repeats of one table.

    Both distinct counts share one exchange, and repeats collapse before it, so
    a key with many rows doesn't load one task.  Nulls in a key equal each other.
    """
    counts = df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(F.struct(*keys)).alias("distinct_keys"),
        F.count_distinct(F.struct(*df.columns)).alias("distinct_rows"),
    )
    return counts.select(
        F.lit(table).alias("table_name"),
        F.lit(",".join(keys)).alias("key_columns"),
        "row_count",
        "distinct_keys",
        (F.col("row_count") - F.col("distinct_keys")).alias("extra_key_rows"),
        (F.col("row_count") - F.col("distinct_rows")).alias("exact_repeat_rows"),
    )


def raw_duplicate_audit(spark: SparkSession, root: str) -> DataFrame:
    """Repeated keys and exact repeated rows of each raw table, before clean-up."""
    parts = [duplicate_audit(read_table(spark, root, t), t, keys) for t, keys in RAW_KEYS]
    return reduce(DataFrame.unionByName, parts)


__all__ = [
    "assert_unique",
    "build_star_schema",
    "dim_customers_build",
    "dim_products_build",
    "dim_promotions_build",
    "fact_join_audit",
    "fact_operations_build",
    "fact_transactions_build",
    "raw_duplicate_audit",
    "star_schema_build_report",
    "star_schema_manifest",
]


# ----------------------------------------------------- reference SQL (DuckDB)

#: Without the sizes of the written files.
STAR_SCHEMA_BUILD_REPORT_SQL = """
select 'dim_products' as table_name, count(*) as source_rows, count(*) - count(distinct product_id) as repeated_key_rows,
       count(distinct product_id) as output_rows, 0 as unmatched_rows from products
union all
select 'dim_promotions', count(*), count(*) - count(distinct promo_id), count(distinct promo_id), 0 from promotions
union all
select 'dim_customers', count(*), count(*) - count(distinct customer_id), count(*),
       count(*) filter (zip is null or zip not in (select zip from zip_areas)) from customers
union all
select 'fact_transactions', count(*), count(*) - count(distinct (order_id, product_id)), count(*),
       count(*) filter (order_id not in (select order_id from shop_orders)) from order_lines
union all
select 'fact_operations', count(*), count(*) - count(distinct (store_id, "Date")), count(distinct (store_id, "Date")),
       count(distinct (store_id, "Date")) filter ("Date" not in (select date from web_traffic)) from daily_revenue
"""

DIM_PRODUCTS_SQL = with_ctes(RESOLVED_PRODUCTS_CTE) + """
select product_id, product_name, category, segment, size, price, cogs from resolved_products
"""

DIM_PROMOTIONS_SQL = """
select promo_id, promo_name, promo_type, discount_value, start_date, end_date, applicable_category, promo_channel,
       stackable, min_order_value
from (select *, row_number() over (partition by promo_id order by start_date, end_date, promo_name nulls first,
        promo_type nulls first, discount_value nulls first, applicable_category nulls first, promo_channel nulls first,
        stackable nulls first, min_order_value nulls first) as rn from promotions) t
where rn = 1
"""

DIM_CUSTOMERS_SQL = with_ctes(RESOLVED_ZIPS_CTE) + """
select c.customer_id, c.zip, c.gender, c.age_group, c.acquisition_channel, c.signup_date, z.city, z.region, z.district
from customers c left join resolved_zips z on c.zip = z.zip
"""

LOOKUP_SIDES_SQL = """
, pay as (select order_id, sum(payment_value)::double as total_payment,
                 coalesce(array_to_string(list_sort(list_distinct(list(payment_method)
                     filter (where payment_method is not null and payment_method <> 'nan'))), ', '), '') as payment_method
          from payments group by order_id)
, ret as (select order_id, product_id, arg_min(return_date, return_id) filter (where return_date is not null) as return_date,
                 arg_min(return_reason, return_id) filter (where return_reason is not null) as return_reason,
                 sum(return_quantity)::double as return_quantity, sum(refund_amount)::double as refund_amount, 1 as is_returned
          from product_returns group by order_id, product_id)
, rev as (select order_id, product_id,
                 arg_min(review_date, review_id) filter (where review_date is not null) as review_date,
                 avg(rating) as rating,
                 coalesce(array_to_string(list_sort(list_distinct(list(review_title)
                     filter (where review_title is not null))), ', '), '') as review_title
          from product_reviews group by order_id, product_id)
"""

FACT_TRANSACTIONS_SQL = with_ctes(RESOLVED_ORDERS_CTE) + LOOKUP_SIDES_SQL + """
select l.order_id, l.product_id, l.quantity, l.unit_price, l.discount_amount, l.promo_id, l.promo_id_2,
       o.customer_id, o.order_date, p.payment_method, p.total_payment, r.return_date, r.return_reason,
       r.return_quantity, r.refund_amount, coalesce(r.is_returned, 0)::int as is_returned,
       v.review_date, v.rating, v.review_title
from order_lines l
left join resolved_orders o on l.order_id = o.order_id
left join pay p on l.order_id = p.order_id
left join ret r on l.order_id = r.order_id and l.product_id = r.product_id
left join rev v on l.order_id = v.order_id and l.product_id = v.product_id
"""

RESOLVED_DAILY_REVENUE_CTE = """
resolved_daily as (
  select store_id, "Date", Revenue, COGS
  from (select *, row_number() over (partition by store_id, "Date" order by Revenue desc nulls last, COGS desc nulls last) as rn
        from daily_revenue) t
  where rn = 1)"""

FACT_OPERATIONS_SQL = with_ctes(RESOLVED_DAILY_REVENUE_CTE) + """
, t as (select date, coalesce(sum(sessions), 0)::bigint as sessions, coalesce(sum(unique_visitors), 0)::bigint as unique_visitors,
               coalesce(sum(page_views), 0)::bigint as page_views, coalesce(sum(bounce_rate), 0)::double as bounce_rate,
               coalesce(sum(avg_session_duration_sec), 0)::double as avg_session_duration_sec
        from web_traffic group by date)
, i as (select year, month, sum(stock_on_hand)::bigint as total_stock_on_hand, sum(units_received)::bigint as total_units_received,
               sum(units_sold)::bigint as total_units_sold, avg(fill_rate) as avg_fill_rate, avg(days_of_supply) as avg_days_of_supply,
               avg(sell_through_rate) as avg_sell_through_rate, sum(stockout_flag)::bigint as stockout_product_count,
               sum(overstock_flag)::bigint as overstock_product_count, sum(reorder_flag)::bigint as reorder_product_count
        from inventory_snapshots group by year, month)
select d.store_id, d."Date", d.Revenue, d.COGS, t.sessions, t.unique_visitors, t.page_views, t.bounce_rate,
       t.avg_session_duration_sec, i.total_stock_on_hand, i.total_units_received, i.total_units_sold, i.avg_fill_rate,
       i.avg_days_of_supply, i.avg_sell_through_rate, i.stockout_product_count, i.overstock_product_count, i.reorder_product_count
from resolved_daily d left join t on d."Date" = t.date
left join i on year(d."Date") = i.year and month(d."Date") = i.month
"""

RAW_DUPLICATE_AUDIT_SQL = " union all ".join(
    f"""select '{table}' as table_name, '{",".join(keys)}' as key_columns, count(*)::bigint as row_count,
       (select count(*) from (select distinct {", ".join(keys)} from {table}))::bigint as distinct_keys,
       (count(*) - (select count(*) from (select distinct {", ".join(keys)} from {table})))::bigint as extra_key_rows,
       (count(*) - (select count(*) from (select distinct * from {table})))::bigint as exact_repeat_rows
from {table}"""
    for table, keys in RAW_KEYS
)
