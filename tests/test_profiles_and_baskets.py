"""Profile history, revenue by segment and product pairs: reference queries, late batches and large baskets."""

import os
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, duck
from tillroll.plans import baskets, profiles
from tillroll.sources.tables import read_table

CASES = [
    (profiles.customer_profile_history, profiles.CUSTOMER_PROFILE_HISTORY_SQL),
    (profiles.segment_revenue_at_order_date, profiles.SEGMENT_REVENUE_AT_ORDER_DATE_SQL),
    (baskets.products_bought_together, baskets.PRODUCTS_BOUGHT_TOGETHER_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job(spark, tables_root, folder, job, sql):
    root = os.path.join(tables_root, folder)
    assert_same_rows(job(spark, root), duck(root, sql))


def test_late_batches_give_the_full_history(spark, sf0001, tmp_path):
    changes = read_table(spark, sf0001, "customer_changes")
    history = profiles.ProfileHistory(spark, str(tmp_path / "profiles"), buckets=5)
    latest_first = changes.withColumn("part", F.pmod(-F.unix_timestamp("changed_at"), F.lit(3)))
    for part in (2, 0, 0, 1):
        history.merge(latest_first.where(F.col("part") == part).drop("part"))
    history.merge(changes.where("false"))
    assert_same_rows(history.current(), profiles.profile_versions(changes).toPandas())


def test_orders_keep_their_segment(spark):
    change = "change_id long, customer_id long, changed_at timestamp, customer_segment string, newsletter boolean"
    rows = [(1, 1, "2020-01-10 08:00:00", "new", True), (2, 1, "2020-01-20 23:59:59", "vip", True)]
    changes = spark.createDataFrame(rows, "change_id long, customer_id long, changed_at string, customer_segment string, newsletter boolean")
    changes = changes.select(*(F.col(c.split()[0]).cast(c.split()[1]) for c in change.split(", ")))
    orders = [(i, f"2020-01-{day}", 1, "Paid ") for i, day in enumerate(("09", "10", "19", "20", "21"))] + [(9, "2020-01-15", 1, " CANCELLED")]
    orders = spark.createDataFrame(orders, "order_id long, order_date string, customer_id long, order_status string").select(
        "order_id", F.col("order_date").cast("date").alias("order_date"), "customer_id", "order_status", F.current_timestamp().alias("updated_at")
    )
    lines = spark.createDataFrame([(1, 2.0, 5.0), (1, 2.0, 5.0), (3, 1.0, None)], "order_id long, quantity double, unit_price double")
    found = {r["customer_segment"]: (r["orders"], r["buyers"], r["revenue"]) for r in profiles.segment_revenue(changes, orders, lines).collect()}
    assert found == {None: (1, 1, 0.0), "new": (2, 1, 20.0), "vip": (2, 1, 0.0)}


def test_large_baskets_are_paired_in_parts(spark):
    rows = [(order, product) for order, size in enumerate((1, 2, 9, 40)) for product in range(size)]
    found = baskets.pair_counts(spark.createDataFrame(rows, "order_id long, product_id long"), part_products=7)
    expected = {pair: sum(max(pair) < size for size in (1, 2, 9, 40)) for pair in combinations(range(40), 2)}
    assert {(r["product_a"], r["product_b"]): r["baskets"] for r in found.collect()} == expected
