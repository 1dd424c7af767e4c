"""Training corpus from raw documents: filter, clean, deduplicate, decontaminate and pack.

``run`` applies the stages in order.  Each stage reads what the one before it
has written, so a lost executor costs no earlier work.  A run that is given a
folder goes on there after the last stage that an earlier run has finished.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import decontamination, line_spread, near_copies, packing, quality_rules
from tillroll.session import checkpoint_root
from tillroll.sources.tables import read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

FINISHED = "stage string, path string"


def filter_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the documents that no quality rule rejects."""
    return quality_rules.keep_good(docs, read_table(spark, root, "labels"))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove lines that many sites share; ``n_chars`` follows the text."""
    cleaned = line_spread.drop_shared_lines(docs)
    length = F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", length.cast("long")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_copies.keep_one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that repeat a benchmark item."""
    return decontamination.drop_contaminated(docs, read_table(spark, root, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return packing.pack_documents(docs)


STAGES: list[tuple[str, Stage]] = [
    ("quality rules", filter_quality),
    ("line dedup", drop_shared_lines),
    ("near-copy dedup", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def _finished(spark: SparkSession, folder: str) -> dict[str, str]:
    """Where the result of each finished stage lies."""
    try:
        return {row["stage"]: row["path"] for row in spark.read.schema(FINISHED).parquet(f"{folder}/finished").collect()}
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}


def run(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Packed training sequences of the documents in ``root``.

    The stages' results are Parquet folders below ``folder``, by default a new
    one in the shared checkpoint folder, and stay there after the run.  Finished
    stages found in ``folder`` are not run again, so give each corpus its own.
    """
    folder = folder or f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    finished = _finished(spark, folder)
    docs = read_table(spark, root, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        if name not in finished:
            finished[name] = f"{folder}/{number}-{uuid.uuid4().hex}"
            stage(spark, docs, root).write.parquet(finished[name])
            spark.createDataFrame([(name, finished[name])], FINISHED).coalesce(1).write.mode("append").parquet(f"{folder}/finished")
        docs = spark.read.parquet(finished[name])
    return docs
