"""Validation of the raw inputs: rule counts, quarantine and null-token cleaning."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.sinks import write_table
from tillroll.sources.tables import read_tables

# Text exports write a missing value as one of these tokens.
NULL_TOKENS = ("", "nan", "NaN", "null", "NULL", "None", "NA", "N/A", "n/a", "<NA>")

VALIDATED_INPUTS = ("order_lines", "shop_orders", "products", "customers", "zip_areas", "payments")


def rule_violations(t: dict[str, DataFrame]) -> list[tuple[str, str, DataFrame]]:
    """(rule, table, failing rows) for every rule; anti-joins keep the failing rows whole."""
    lines, orders, products = t["order_lines"], t["shop_orders"], t["products"]
    customers, zips, payments = t["customers"], t["zip_areas"], t["payments"]
    return [
        ("orphan_line", "order_lines", lines.join(orders.select("order_id").distinct(), "order_id", "left_anti")),
        ("unknown_product", "order_lines", lines.join(products.select("product_id").distinct(), "product_id", "left_anti")),
        (
            "unknown_zip",
            "customers",
            customers.where(F.col("zip").isNotNull()).join(zips.select("zip").distinct(), "zip", "left_anti"),
        ),
        ("null_token_method", "payments", payments.where(F.col("payment_method").isin(*NULL_TOKENS))),
        ("null_unit_price", "order_lines", lines.where(F.col("unit_price").isNull())),
    ]


def load_validated_inputs(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Read every validated input; a missing table fails here, before any job runs."""
    return read_tables(spark, root, VALIDATED_INPUTS)


def raw_input_validation(spark: SparkSession, root: str) -> DataFrame:
    """Number of rows breaking each rule (0 included), one row per rule."""
    t = load_validated_inputs(spark, root)
    counts = [
        bad.agg(F.count(F.lit(1)).cast("bigint").alias("bad_rows")).select(
            F.lit(rule).alias("rule"), F.lit(table).alias("table_name"), "bad_rows"
        )
        for rule, table, bad in rule_violations(t)
    ]
    return reduce(DataFrame.unionByName, counts)


def clean_payments(payments: DataFrame) -> DataFrame:
    """Payments with null tokens in payment_method turned into NULL."""
    return payments.withColumn(
        "payment_method", F.when(~F.col("payment_method").isin(*NULL_TOKENS), F.col("payment_method"))
    )


def quarantine(spark: SparkSession, root: str, out: str) -> None:
    """Write each rule's failing rows under out/<table>/rule=<rule>, and the cleaned payments.

    Rows keep their own columns; the rule name becomes the partition folder.
    """
    t = load_validated_inputs(spark, root)
    out = out.rstrip("/")
    for rule, table, bad in rule_violations(t):
        write_table(bad, f"{out}/quarantine/{table}/rule={rule}")
    write_table(clean_payments(t["payments"]), f"{out}/clean/payments")
