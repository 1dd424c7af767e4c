"""Larger tables are dealt to more tasks, so that no task's memory grows with them."""

import pytest
from pyspark.sql import functions as F

from tillroll.sources.tables import read_table


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """One file of 32 MB of random numbers."""
    path = str(tmp_path_factory.mktemp("tables"))
    spark.range(4_000_000, numPartitions=1).select(F.rand(1).alias("x")).write.parquet(f"{path}/numbers.parquet")
    return path


@pytest.fixture
def few_cores(spark):
    """As if the cores alone gave no reason to split the work."""
    names = ("spark.sql.files.minPartitionNum", "spark.sql.adaptive.coalescePartitions.minPartitionNum")
    for name in names:
        spark.conf.set(name, "1")
    yield
    for name in names:
        spark.conf.unset(name)


def test_shuffled_rows_are_dealt_to_several_tasks(spark, root, few_cores):
    assert read_table(spark, root, "numbers").groupBy("x").count().rdd.getNumPartitions() >= 3


def test_a_large_file_is_read_by_several_tasks(spark, root, few_cores):
    assert read_table(spark, root, "numbers").rdd.getNumPartitions() >= 2
