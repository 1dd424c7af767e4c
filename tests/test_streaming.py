"""Streaming and incremental jobs: arrival order, repeats and restarts.

Input batches are slices of the sf0.001 tables written as separate files,
delivered in shuffled order; the final state must equal the batch jobs.
"""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from tillroll.plans.star import fact_transactions
from tillroll.sources.tables import read_table
from tillroll.streaming.incremental import SOURCES, IncrementalFact
from tests.compare import assert_same_rows


def scratch():
    return tempfile.mkdtemp(prefix="tillroll-test-", dir="/tmp")


def slice_into_files(df, folder, parts, order):
    """Write df as `parts` files (by a hash of the whole row), named so they arrive in `order`."""
    sliced = df.withColumn("_part", F.abs(F.xxhash64(*df.columns)) % parts)
    for position, part in enumerate(order):
        sliced.where(F.col("_part") == part).drop("_part").coalesce(1).write.parquet(os.path.join(folder, f"f{position:03d}"))
    return os.path.join(folder, "f*")


@pytest.fixture(scope="module")
def small(sf0001):
    return sf0001


def test_incremental_fact_equals_full_build(spark, small):
    tables = {name: read_table(spark, small, name) for name in SOURCES}
    fact = IncrementalFact(spark, scratch(), fold_after=2)
    batches = 3
    sliced = {n: df.withColumn("_b", F.abs(F.xxhash64(*df.columns)) % batches) for n, df in tables.items()}
    for b in (2, 0, 1):
        fact.merge_batch(b, {n: df.where(F.col("_b") == b).drop("_b") for n, df in sliced.items()})
    full = fact_transactions(*[tables[n] for n in SOURCES], validate=False)
    assert_same_rows(fact.current(), full.toPandas())
    # Merging a batch again changes nothing.
    fact.merge_batch(0, {n: df.where(F.col("_b") == 0).drop("_b") for n, df in sliced.items()})
    assert_same_rows(fact.current(), full.toPandas())
    assert fact.pending_batches() == []


def test_incremental_fact_restarts_after_a_stop_in_the_first_batch(spark, sf0001, tmp_path, monkeypatch):
    from tillroll.plans.star import fact_transactions_build
    from tillroll.sources.tables import read_table
    from tillroll.streaming.incremental import SOURCES, IncrementalFact

    tables = {name: read_table(spark, sf0001, name) for name in SOURCES}
    fact = IncrementalFact(spark, str(tmp_path / "fact"))
    with monkeypatch.context() as stopped:
        stopped.setattr(fact, "_rebuild", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            fact.merge_batch(0, tables)
    assert fact.pending_batches() == ["0"]
    fact.merge_batch(0, tables)
    assert fact.pending_batches() == []
    full = fact_transactions_build(spark, sf0001)
    assert fact.current().exceptAll(full).isEmpty() and fact.current().count() == full.count()
