"""Resolve dirty raw tables to one row per business key.

Each resolver is a grouped aggregate, not a window: Spark combines rows of a
key map-side before the shuffle, so a key that holds a large share of the
rows (re-sent orders, a re-listed product) never lands whole in one task as
it would under a window's sort.  Tie rules are explicit so results do not
depend on file order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER_COLUMNS = (
    "order_id",
    "order_date",
    "customer_id",
    "zip",
    "order_status",
    "payment_method",
    "device_type",
    "order_source",
    "updated_at",
)


def normalise_status(c="order_status"):
    """Order status compared trimmed and lower-cased."""
    return F.lower(F.trim(F.col(c)))


def latest_orders(orders: DataFrame, *columns: str) -> DataFrame:
    """order_id and ``columns`` (all by default) of the version with the latest updated_at.

    Only the named columns are read and shuffled.

    Versions tied on updated_at are taken as equal; the greatest row
    wins so the pick is deterministic.  order_status comes back normalised.
    """
    rest = [c for c in ORDER_COLUMNS if c in (columns or ORDER_COLUMNS) and c not in ("order_id", "updated_at")]
    latest = orders.groupBy("order_id").agg(
        F.max(F.struct("updated_at", *rest)).alias("v")
    )
    value = {c: normalise_status(f"v.{c}") if c == "order_status" else F.col(f"v.{c}") for c in (*rest, "updated_at")}
    wanted = columns or [c for c in ORDER_COLUMNS if c != "order_id"]
    return latest.select("order_id", *(value[c].alias(c) for c in wanted))


def resolved_products(products: DataFrame) -> DataFrame:
    """One row per product_id: lowest price, then lowest cogs, then smallest name."""
    best = products.groupBy("product_id").agg(
        F.min(F.struct("price", "cogs", "product_name", "category", "segment", "size")).alias("v")
    )
    return best.select(
        "product_id",
        "v.product_name",
        "v.category",
        "v.segment",
        "v.size",
        "v.price",
        "v.cogs",
    )


def resolved_zip_areas(zip_areas: DataFrame) -> DataFrame:
    """One row per zip: smallest district, then city, then region."""
    best = zip_areas.groupBy("zip").agg(F.min(F.struct("district", "city", "region")).alias("v"))
    return best.select("zip", "v.city", "v.region", "v.district")


PROMOTION_COLUMNS = (
    "promo_id",
    "promo_name",
    "promo_type",
    "discount_value",
    "start_date",
    "end_date",
    "applicable_category",
    "promo_channel",
    "stackable",
    "min_order_value",
)


def resolved_promotions(promotions: DataFrame) -> DataFrame:
    """One row per promo_id: earliest start_date, then earliest end_date.

    Exact repeats collapse by construction; the remaining columns only break
    ties so the result is deterministic.
    """
    rest = [c for c in PROMOTION_COLUMNS if c not in ("promo_id", "start_date", "end_date")]
    best = promotions.groupBy("promo_id").agg(F.min(F.struct("start_date", "end_date", *rest)).alias("v"))
    return best.select("promo_id", *[F.col(f"v.{c}").alias(c) for c in PROMOTION_COLUMNS[1:]])


def resolved_daily_revenue(daily: DataFrame) -> DataFrame:
    """One row per (store_id, Date); repeats collapse, conflicts keep the greatest values."""
    best = daily.groupBy("store_id", "Date").agg(F.max(F.struct("Revenue", "COGS")).alias("v"))
    return best.select("store_id", "Date", "v.Revenue", "v.COGS")
