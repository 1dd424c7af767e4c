"""Near copies of documents: SimHash fingerprints linked by covering hash tables.

A document's fingerprint has 64 bits, each the majority vote of the hashes of
its word shingles.  Two documents are linked if their fingerprints differ in
at most ``radius`` bits; linked documents form components.

Every table of the covering family ignores a few bits of the fingerprint, and
any ``radius`` bits are ignored together by some table.  So each linked pair
meets in a table, and no table needs a group of more than ``2 ** ignored``
different fingerprints, however many documents there are.  Copies share one
fingerprint and are grouped before the tables are filled.

Defined results for odd rows: a text without words (or null) has fingerprint
zero and is linked like any other; a row without an id keeps its fingerprint
and belongs to the component of its near copies, or to none (null) if no near
copy has an id.  Different texts under one id are rows of their own: each has
its fingerprint and its component.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_digest

from tillroll.llm.text_arrays import word_blocks
from tillroll.session import few_tasks, materialize, stored
from tillroll.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
BITS = 64
HASH_SEED = 42
LINKS_PER_TASK = 1 << 20


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a whole text as a signed 64-bit number."""
    votes, total, rest = np.zeros(BITS, np.int64), 0, []
    for block in word_blocks((text or "").encode().lower()):
        words = rest + block.split()
        shingles = zip(*(islice(words, k, None) for k in range(shingle_words)))
        hashes = np.frombuffer(b"".join([xxh64_digest(s, HASH_SEED) for s in map(b" ".join, shingles)]), np.uint8)
        votes += np.unpackbits(hashes).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
        total += len(hashes) // 8
        rest = words[max(0, len(words) - shingle_words + 1) :]
    if not total:
        return int.from_bytes(xxh64_digest(b" ".join(rest), HASH_SEED), "big", signed=True) if rest else 0
    return int.from_bytes(np.packbits(2 * votes > total).tobytes(), "big", signed=True)


def simhash(text: str | Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Column of fingerprints of a text column."""

    @F.arrow_udf(T.LongType())
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())

    return fingerprints(text)


def covering_masks(radius: int, prime: int = 5) -> list[int]:
    """Masks of 64 bits such that any ``radius`` bits are all zero in at least one of them.

    The bits are dealt out to the points of the projective space of dimension
    ``radius`` over the integers modulo ``prime``.  Each mask clears the bits
    on one hyperplane, and any ``radius`` points lie on a common hyperplane.
    """
    points = [v for v in product(range(prime), repeat=radius + 1) if next(filter(None, v), 0) == 1]
    masks = []
    for plane in points:
        kept = (i for i in range(BITS) if sum(map(int.__mul__, plane, points[i % len(points)])) % prime)
        mask = sum(1 << i for i in kept)
        masks.append(mask - (1 << BITS) if mask >> (BITS - 1) else mask)
    return masks


def _spanning_links(radius: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per bucket, links within the radius that join all that any such links join."""

    def of_bucket(prints: np.ndarray, nodes: list[int]) -> Iterator[tuple[int, int]]:
        root = list(range(len(nodes)))

        def find(k: int) -> int:
            while root[k] != k:
                root[k] = k = root[root[k]]
            return k

        for i in range(len(nodes) - 1):
            for j in np.flatnonzero(np.bitwise_count(prints[i + 1 :] ^ prints[i]) <= radius):
                a, b = find(i), find(i + 1 + int(j))
                if a != b:
                    root[b] = a
                    yield nodes[i], nodes[i + 1 + int(j)]

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column("members")
            bounds = members.offsets.to_numpy()
            prints = members.values.field("print").to_numpy().view(np.uint64)
            nodes = members.values.field("node").to_pylist()
            found = [x for a, b in zip(bounds[:-1], bounds[1:]) for x in of_bucket(prints[a:b], nodes[a:b])]
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], names=["a", "b"])

    return links


def link_fingerprints(prints: DataFrame, radius: int = MAX_BITS) -> DataFrame:
    """Links (a, b) between nodes of different fingerprints (columns node, print) within the radius."""
    tables = F.array(*(F.col("print").bitwiseAND(F.lit(mask)) for mask in covering_masks(radius)))
    return (
        prints.select("node", "print", F.posexplode(tables).alias("table", "shared"))
        .groupBy("table", "shared")
        .agg(F.collect_list(F.struct("print", "node")).alias("members"))
        .where(F.size("members") > 1)
        .select("members")
        .mapInArrow(_spanning_links(radius), "a long, b long")
    )


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches (columns node, component).

    In each pass a node and the head of its component take the smallest
    component among the node's neighbours, and every node jumps to the
    component of its component.  So whole components merge at once, and the
    number of passes follows the logarithm of the longest chain.  Labels only
    get smaller: an unchanged sum means that none has changed.

    Links are few beside the documents they come from.  So the labels are
    written by as many tasks as the links need, and small ones are broadcast:
    a pass then takes a few tasks, not several shuffles of mostly empty partitions.
    """
    edges = stored(links.union(links.select("b", "a")).distinct().coalesce(few_tasks(links.sparkSession)))
    tasks = 1 + edges.count() // LINKS_PER_TASK
    labels = edges.groupBy(F.col("a").alias("node")).agg(F.least(F.first("a"), F.min("b")).alias("component"))
    before = None
    while True:
        labels = stored(labels.coalesce(tasks))
        total = labels.agg(F.sum(F.col("component").cast("decimal(38,0)"))).first()[0]
        if total == before:
            return labels
        before = total
        own = labels.select(F.col("node").alias("a"), F.col("component").alias("head"))
        other = labels.select(F.col("node").alias("b"), F.col("component").alias("reached"))
        near = edges.join(own, "a").join(other, "b").select(F.explode(F.array("a", "head")).alias("node"), "reached")
        jumped = labels.join(other, labels["component"] == other["b"]).select("node", "reached")
        labels = near.union(jumped).groupBy("node").agg(F.min("reached").alias("component"))


def _row() -> Column:
    return F.xxhash64("doc_id", "text")


def near_copies(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = MAX_BITS) -> DataFrame:
    """Fingerprint (``print``) and ``component`` (smallest id reachable) of every document.

    ``row`` is a hash of id and text, ``head`` the component's smallest
    fingerprint, which also tells components without any id apart.
    """
    prints = materialize(documents.select("doc_id", _row().alias("row"), simhash("text", shingle_words).alias("print")))
    nodes = prints.groupBy(F.col("print").alias("node")).agg(F.min("doc_id").alias("smallest"))
    linked = components(link_fingerprints(nodes.select("node", F.col("node").alias("print")), radius)).withColumnRenamed("component", "head")
    members = nodes.join(linked, "node", "left").select(F.col("node").alias("print"), F.coalesce("head", "node").alias("head"), "smallest")
    groups = members.join(members.groupBy("head").agg(F.min("smallest").alias("component")), "head")
    return prints.join(groups, "print").select("doc_id", "row", "print", "head", "component")


def keep_one_of_each(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = MAX_BITS) -> DataFrame:
    """One document of each component, that of the smallest id, or any if none has an id."""
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    first = near_copies(documents, shingle_words, radius).groupBy("head").agg(F.min(order)["row"].alias("row"))
    rows = documents.select(_row().alias("row"), F.struct("*").alias("document"))
    return rows.join(first.select("row"), "row", "left_semi").dropDuplicates(["row"]).select("document.*")


def document_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint in hexadecimal digits and near-copy component of every document."""
    found = near_copies(read_table(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id"))
