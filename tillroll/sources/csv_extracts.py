"""Raw extracts that arrive as CSV files, read with declared column types.

Types are never guessed from the values: zips stay text with their leading
zeros.  Every field is read as text first, so that whatever an export writes
for a missing value becomes null in columns of any type, and then cast to its
column's type.  ``import_csv`` turns a folder of CSV extracts into the Parquet
datasets that every job reads, and ``profile`` describes what was loaded.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.session import apply_job_conf
from tillroll.sources.tables import STAR_INPUTS, read_table, table_path

SCHEMAS = {
    "products": "product_id bigint, product_name string, category string, segment string, size string, price double, cogs double",
    "promotions": "promo_id string, promo_name string, promo_type string, discount_value double, start_date date, end_date date, applicable_category string, promo_channel string, stackable boolean, min_order_value double",
    "customers": "customer_id bigint, zip string, gender string, age_group string, acquisition_channel string, signup_date date",
    "zip_areas": "zip string, city string, region string, district string",
    "order_lines": "order_id bigint, product_id bigint, quantity double, unit_price double, discount_amount double, promo_id string, promo_id_2 string",
    "shop_orders": "order_id bigint, order_date date, customer_id bigint, zip string, order_status string, payment_method string, device_type string, order_source string, updated_at timestamp",
    "payments": "order_id bigint, payment_method string, payment_value double, installments int",
    "product_returns": "return_id string, order_id bigint, product_id bigint, return_date date, return_reason string, return_quantity double, refund_amount double",
    "product_reviews": "review_id bigint, order_id bigint, product_id bigint, customer_id bigint, review_date date, rating double, review_title string, review_text string",
    "daily_revenue": "store_id bigint, Date date, Revenue double, COGS double",
    "web_traffic": "date date, traffic_source string, device_type string, sessions bigint, unique_visitors bigint, page_views bigint, bounce_rate double, avg_session_duration_sec double, campaign_id bigint",
    "inventory_snapshots": "warehouse_id bigint, product_id bigint, snapshot_date date, year int, month int, stock_on_hand bigint, units_received bigint, units_sold bigint, stockout_days int, days_of_supply double, fill_rate double, sell_through_rate double, stockout_flag int, overstock_flag int, reorder_flag int",
    "stock_locations": "warehouse_id bigint, product_id bigint, zip string",
    "customer_changes": "change_id bigint, customer_id bigint, changed_at timestamp, customer_segment string, newsletter boolean",
}

#: A field with exactly one of these texts is a missing value.
MISSING = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")

#: Texts longer than this are told apart by their digest when values are counted.
LONG_TEXT = 64


def read_csv(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The CSV extract ``name`` (a file or folder ``name.csv`` with header lines) in its declared types.

    Tables with text columns may have line breaks inside quoted fields, so each
    of their files is read by one task; others are split anywhere.  A header
    that differs from the declared columns, or a value that is not of its
    column's type, fails the job.
    """
    apply_job_conf(spark)
    columns = T.StructType.fromDDL(SCHEMAS[name])
    texts = T.StructType([T.StructField(c.name, T.StringType()) for c in columns])
    reader = spark.read.schema(texts).options(header=True, enforceSchema=False, mode="FAILFAST", escape='"')
    fields = reader.option("multiLine", "string" in SCHEMAS[name]).csv(f"{folder.rstrip('/')}/{name}.csv")
    value = lambda c: F.when(~F.col(c.name).isin(*MISSING), F.col(c.name)).cast(c.dataType).alias(c.name)
    return fields.select(*map(value, columns))


def _measures(column: T.StructField) -> Column:
    """A column's name and one value of it: as text to tell values apart, its length if it is text, and as a number if not."""
    value, kind = F.col(column.name), column.dataType
    is_text = isinstance(kind, T.StringType)
    if is_text:
        key, number = F.when(F.length(value) > LONG_TEXT, F.sha2(value, 256)).otherwise(value), F.lit(None)
    else:
        key = value.cast("string")
        number = F.unix_date(value) if isinstance(kind, T.DateType) else F.unix_micros(value) / 1e6 if isinstance(kind, T.TimestampType) else value
    length = F.length(value) if is_text else F.lit(None)
    return F.struct(F.lit(column.name).alias("column_name"), key.alias("key"), length.cast("bigint").alias("length"), number.cast("double").alias("number"))


def profile(table: DataFrame, name: str) -> DataFrame:
    """Per column of a table: rows, nulls, different values, characters of its texts, least and greatest number.

    All columns are counted in one pass over the table.  Equal values are
    combined before they are shuffled.  Dates count as days and timestamps as
    seconds since 1970.
    """
    cells = table.select(F.explode(F.array(*map(_measures, table.schema))).alias("cell")).select("cell.*")
    values = cells.groupBy("column_name", "key").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("length").alias("characters"), F.min("number").alias("least"), F.max("number").alias("greatest")
    )
    found = values.groupBy("column_name").agg(
        F.sum("rows").alias("row_count"),
        F.sum(F.when(F.col("key").isNull(), F.col("rows"))).alias("null_count"),
        F.count("key").alias("distinct_count"),
        F.sum("characters").alias("characters"),
        F.min("least").alias("least"),
        F.max("greatest").alias("greatest"),
    )
    texts = [(c.name, 0 if isinstance(c.dataType, T.StringType) else None) for c in table.schema]
    columns = table.sparkSession.createDataFrame(texts, "column_name string, no_characters long")
    counts = (F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("row_count", "null_count", "distinct_count"))
    return columns.join(found, "column_name", "left").select(
        F.lit(name).alias("table_name"), "column_name", *counts, F.coalesce("characters", "no_characters").alias("characters"), "least", "greatest"
    )


def import_csv(spark: SparkSession, folder: str, root: str, names: Iterable[str] = tuple(SCHEMAS)) -> None:
    """Write CSV extracts as new Parquet datasets below ``root``; one that exists already fails the import."""
    for name in names:
        read_csv(spark, folder, name).write.parquet(table_path(root, name))


def import_and_profile(spark: SparkSession, folder: str, root: str, names: Iterable[str] = STAR_INPUTS) -> DataFrame:
    """Import CSV extracts below ``root`` and profile every column of what was written."""
    names = tuple(names)
    import_csv(spark, folder, root, names)
    return reduce(DataFrame.unionByName, (profile(read_table(spark, root, name), name) for name in names))
