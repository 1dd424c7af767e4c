"""Incremental transaction fact: merge batches of the five source tables.

Every join of the transaction fact keys on order_id, so the fact lines of
an order depend only on source rows of that order.  Source rows are landed
per batch, sorted by order_id so Parquet row-group statistics let a range
filter skip the rest.  After a batch lands, the lines of the orders it
touched are built from all their landed rows and written to an update log;
the fact holds, of every order, the lines of its last update.  So a batch
joins and writes in proportion to the orders it touches, however their ids
are spread.

A batch is identified by its id: landing a batch overwrites the folder of
that id, so merging it again gives the same landed rows and the same
lines.  A merge interrupted after landing is finished by merging
the same batch again; ``pending_batches`` lists such batches.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans.star import FACT_TRANSACTION_COLUMNS, fact_transactions
from tillroll.session import checkpoint_root, materialize
from tillroll.sources.tables import read_table
from tillroll.streaming.runner import UpdateLog

SOURCES = ("order_lines", "shop_orders", "payments", "product_returns", "product_reviews")


def last_updated_lines(rows: DataFrame) -> DataFrame:
    """Of every order, the lines of the last batch that has it."""
    last = rows.groupBy("order_id").agg(F.max("batch_id").alias("batch_id"))
    return rows.join(last, ["order_id", "batch_id"], "left_semi").select(*FACT_TRANSACTION_COLUMNS)


class IncrementalFact:
    """A transaction fact kept current under ``base`` as source batches arrive."""

    def __init__(self, spark: SparkSession, base: str, fold_after: int = 20):
        self.spark = spark
        self.base = base.rstrip("/")
        self.lines = UpdateLog(spark, f"{self.base}/fact", last_updated_lines, fold_after)

    def _landing(self, table: str) -> str:
        return f"{self.base}/landing/{table}"

    def merge_batch(self, batch_id: int, tables: dict[str, DataFrame]) -> None:
        """Land one batch of the five sources and rebuild the orders it touched.

        ``tables`` maps every source name to its rows in this batch (empty
        DataFrames for sources without new rows).
        """
        missing = [t for t in SOURCES if t not in tables]
        if missing:
            raise ValueError(f"batch {batch_id} lacks sources {missing}")
        # Marks the folder of merged batches before anything lands, so a stop in
        # the first batch leaves it pending.
        self.spark.createDataFrame([], "batch long").write.mode("ignore").parquet(f"{self.base}/done/batch=-1")
        for name in SOURCES:
            tables[name].sortWithinPartitions("order_id").write.mode("overwrite").parquet(f"{self._landing(name)}/batch={batch_id}")
        ids = [tables[name].select("order_id") for name in SOURCES]
        self._rebuild(materialize(reduce(DataFrame.union, ids).distinct()), {name: tables[name].schema for name in SOURCES})
        self._mark_done(batch_id)

    def _rebuild(self, orders: DataFrame, schemas) -> None:
        """Write the lines of ``orders``, built from all their landed rows."""
        # The span of ids is pushed to the Parquet scan, which skips row groups
        # outside it; the join then keeps exactly the touched orders.
        low, high = orders.agg(F.min("order_id"), F.max("order_id")).first()
        sides = []
        for name in SOURCES:
            landed = self.spark.read.schema(schemas[name]).parquet(f"{self._landing(name)}/batch=*")
            sides.append(landed.where(F.col("order_id").between(low, high)).join(orders, "order_id", "left_semi"))
        fact = fact_transactions(*sides, validate=False)
        self.lines.create(fact.schema)
        self.lines.write(fact, self.lines.next_batch())

    def _mark_done(self, batch_id: int) -> None:
        marker = self.spark.createDataFrame([(int(batch_id),)], "batch long")
        marker.write.mode("overwrite").parquet(f"{self.base}/done/batch={batch_id}")

    def pending_batches(self) -> list[str]:
        """Batches landed but not marked merged (to merge again after a stop)."""
        landed = self.spark.read.parquet(self._landing("order_lines")).select(F.col("batch").cast("string")).distinct()
        done = self.spark.read.parquet(f"{self.base}/done").select(F.col("batch").cast("string"))
        return sorted(r["batch"] for r in landed.join(done, "batch", "left_anti").collect())

    def current(self) -> DataFrame:
        """The fact as of the last merged batch."""
        return self.lines.current()


def fact_transactions_incremental(spark: SparkSession, root: str) -> DataFrame:
    """The incremental fact after merging the five source tables of ``root`` as one batch."""
    fact = IncrementalFact(spark, f"{checkpoint_root(spark)}/incremental-fact-{uuid.uuid4().hex}")
    fact.merge_batch(0, {name: read_table(spark, root, name) for name in SOURCES})
    return fact.current()
