"""Removal of boilerplate lines that many sites share.

Per distinct line, a HyperLogLog sketch of the sites (column ``source``) that
carry it grows by aggregation, so a line found in a third of all documents is
combined before the shuffle.  Lines whose estimate is near the threshold get
an exact count of distinct sites.  A line that reaches the threshold stays in
the document with the smallest id and is removed from the others, so no text
is lost altogether.

Lines are compared without surrounding blanks.  Defined results for odd rows:
a null text stays null; blank lines are never removed; a document without a
source adds no site to its lines; one without an id keeps all its lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import few_tasks, materialize
from tillroll.sources.tables import read_table

MIN_SITES = 10
SKETCH_BITS = 12
#: Estimates of a sketch with 4096 registers deviate by less than this share.
MARGIN = 0.1


def _key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def _lines(documents: DataFrame) -> DataFrame:
    """One row per line that is not blank: doc_id, source and the line's key."""
    line = F.explode(F.split("text", "\n")).alias("line")
    return documents.select("doc_id", "source", line).where(F.trim("line") != "").select("doc_id", "source", _key(F.col("line")).alias("key"))


def shared_lines(documents: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Keys of the lines on at least ``min_sites`` distinct sites, with the first document that has each."""
    lines = _lines(documents)
    spread = materialize(
        lines.groupBy("key")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("source", F.lit(SKETCH_BITS))).alias("sites"), F.min("doc_id").alias("first_doc"))
        .where(F.col("sites") >= (1 - MARGIN) * min_sites)
        .repartition(few_tasks(documents.sparkSession))
    )
    certain = F.col("sites") > (1 + MARGIN) * min_sites
    near = spread.where(~certain)
    exact = lines.join(near, "key", "left_semi").select("key", "source").distinct().groupBy("key").agg(F.count("source").alias("exact"))
    confirmed = near.join(exact.where(F.col("exact") >= min_sites), "key", "left_semi")
    return spread.where(certain).union(confirmed).select("key", "first_doc")


def drop_shared_lines(documents: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """The documents with their columns, less shared lines, and ``removed_lines``, the number taken out."""
    hits = (
        _lines(documents)
        .join(shared_lines(documents, min_sites), "key")
        .where(F.col("doc_id") != F.col("first_doc"))
        .groupBy("doc_id")
        .agg(F.collect_set("key").alias("keys"))
    )
    keys, lines = F.col("hits.keys"), F.split("docs.text", "\n")
    kept = F.filter(lines, lambda line: ~F.array_contains(keys, _key(line)))
    removed = F.when(keys.isNotNull(), F.size(lines) - F.size(kept)).otherwise(0)
    text = F.when(keys.isNotNull(), F.array_join(kept, "\n")).otherwise(F.col("docs.text"))
    joined = documents.alias("docs").join(hits.alias("hits"), F.col("docs.doc_id") == F.col("hits.doc_id"), "left")
    others = [F.col(f"docs.{c}") for c in documents.columns if c not in ("text", "removed_lines")]
    return joined.select(*others, text.alias("text"), removed.alias("removed_lines"))


def document_shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without the lines that many sites share, and how many were removed."""
    return drop_shared_lines(read_table(spark, root, "documents")).select("doc_id", "removed_lines", "text")
