"""Documents that share most of their word shingles, by a blocked product of the document-by-shingle matrix.

Two documents are linked if the Jaccard similarity of their shingle sets
reaches a percentage; linked documents form components.  Texts with the same
set are one row of the matrix.

The columns are ordered from rare to common shingles.  By their sizes, two
similar sets overlap so much that they meet among each one's first fifth of
the columns.  This block is multiplied first, and its overlap is counted for
each pair that meets early enough.  Pairs whose count, with all that could still
follow, stays below what their sizes demand are discarded; for the others the
whole sets are counted.

A shingle may be shared by very many similar texts.  So each text is first
compared with some that stand for its shingles, which joins most of a group.
The others of the group are not similar enough to its centre.  They share most
shingles with every member, yet can only be similar to one whose differences
from the centre they share.  So many texts around one centre are multiplied by these
differences, of which most occur once, and all other pairs by their shingles.
Pairs that are already connected are left out.

How common a shingle is comes from a table of counters of fixed size, over all
documents.  It only decides the order: shingles that share a counter are told
apart everywhere else.

Words are compared with A-Z in lower case.  Defined results for odd rows: a
text with fewer words than a shingle has one, of all its words; a text that is
null or has no words has none and is linked with nothing; a row without an id
belongs to the component of its like, or to none (null) if no row there has an
id; a repeated row is a row of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm import text_arrays as ta
from tillroll.llm.near_copies import components
from tillroll.session import stored
from tillroll.sources.tables import read_table

SHINGLE_WORDS = 5
MIN_PERCENT = 80
COUNTERS = 1 << 20
MERGED_TABLES = 8
HEADS = 4
LARGE_GROUP = 64
FILTER_WORDS = 1 << 18

ROWS = "doc_id long, row long, n long, node long, first array<long>"


def _shingles_of_piece(piece: ta.Texts, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every shingle of a piece."""
    piece = piece.lowered()
    owner, starts, ends = piece.words()
    hashes = piece.span_hashes(starts, ends)
    keys, at = ta.window_hashes(hashes, owner, words)
    owners, found, count = [owner[at]], [keys], np.bincount(owner, minlength=len(piece))
    for fewer in range(1, words):
        short = count[owner] == fewer
        keys, at = ta.window_hashes(hashes[short], owner[short], fewer)
        owners.append(owner[short][at])
        found.append(keys)
    return np.concatenate(owners), np.concatenate(found)


def shingle_sets(column: pa.Array, words: int = SHINGLE_WORDS) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """First row, number of rows, row number and hash of the different shingles of each, by row and hash."""
    for piece in ta.pieces(column):
        if len(piece.data) <= 4 * ta.PIECE_BYTES:
            owner, keys = _shingles_of_piece(piece, words)
        else:  # one very long text, read in blocks that overlap by a shingle less one word
            keys, rest = np.zeros(0, np.uint64), b""
            for block in ta.word_blocks(piece.data.tobytes()):
                text = rest + block
                part = ta.Texts(np.frombuffer(text, np.uint8), np.array([0, len(text)]), 0)
                _, starts, _ = part.words()
                if len(starts) >= words:
                    keys = np.union1d(keys, _shingles_of_piece(part, words)[1])
                    text = text[starts[len(starts) - words + 1] :] if words > 1 else b""
                rest = text
            if not len(keys):
                keys = _shingles_of_piece(ta.Texts(np.frombuffer(rest, np.uint8), np.array([0, len(rest)]), 0), words)[1]
            owner = np.zeros(len(keys), np.int64)
        order = np.lexsort((keys, owner))
        owner, keys = owner[order], keys[order]
        new = np.append(True, (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1]))[: len(keys)]
        yield piece.first_row, len(piece), owner[new], keys[new]


def _counter(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(44)).astype(np.int64)


def _count(words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One table of counters for the texts of a task."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for *_, keys in shingle_sets(batch.column("text"), words):
                table += np.bincount(_counter(keys), minlength=COUNTERS)
        yield pa.RecordBatch.from_arrays([pa.array([table.tobytes()])], names=["counters"])

    return count


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = np.zeros(COUNTERS, np.int64)
    for batch in batches:
        for counters in batch.column("counters"):
            table += np.frombuffer(counters.as_py(), np.int64)
    yield pa.RecordBatch.from_arrays([pa.array([table.tobytes()])], names=["counters"])


def commonness(documents: DataFrame, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Per counter, how often its shingles occur in the corpus, in eighths of a power of two.

    The tasks' tables are added up ``MERGED_TABLES`` at a time, so no task reads
    many and the driver gets one.
    """
    tables = documents.select("text").mapInArrow(_count(words), "counters binary")
    left = documents.rdd.getNumPartitions()
    while left > 1:
        left = -(-left // MERGED_TABLES)
        tables = tables.repartition(left).mapInArrow(_add, "counters binary")
    total = sum((np.frombuffer(r["counters"], np.int64) for r in tables.collect()), np.zeros(COUNTERS, np.int64))
    return (8 * np.log2(1 + total)).clip(max=511).astype(np.uint16)


def _first_columns(common: np.ndarray, words: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows of ``ROWS``: size and identity of each set, and the first of its shingles from rare to common."""

    def columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first_row, rows, owner, keys in shingle_sets(batch.column("text"), words):
                size = np.bincount(owner, minlength=rows)
                starts = np.cumsum(size) - size
                sums = np.append(np.uint64(0), np.cumsum(ta.mix(keys + np.uint64(1))))
                node = ta.mix(sums[starts + size] - sums[starts] + size.astype(np.uint64))
                order = np.lexsort((keys, common[_counter(keys)], owner))
                taken = np.where(size > 0, size - (percent * size + 99) // 100 + 1, 0)
                kept = np.arange(len(keys)) - starts[owner] < taken[owner]
                first = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(taken)), pa.int32()), pa.array(keys[order][kept].view(np.int64)))
                own = batch.slice(first_row, rows)
                values = [own.column("doc_id"), own.column("row"), pa.array(size), pa.array(node.view(np.int64)), first]
                yield pa.RecordBatch.from_arrays(values, names=[c.split()[0] for c in ROWS.split(", ")])

    return columns


def _sets(words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first_row, rows, owner, keys in shingle_sets(batch.column("text"), words):
                ends = np.append(0, np.cumsum(np.bincount(owner, minlength=rows)))
                whole = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column("node").slice(first_row, rows), whole], names=["node", "shingles"])

    return sets


def _row() -> Column:
    return F.xxhash64("doc_id", "text")


def _similar(overlap: Column, sizes: Column, percent: int) -> Column:
    """Whether an overlap reaches the percentage of the union of two sets, from the sum of their sizes."""
    return (100 + percent) * overlap >= percent * sizes


def _sizes_allow(size_a: str, size_b: str, percent: int) -> Column:
    """Whether sets of these sizes can reach the percentage at all."""
    return 100 * F.least(size_a, size_b) >= percent * F.greatest(size_a, size_b)


def _likely(table: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """The table's rows whose key (a hash) is wanted, and few others, found without a shuffle of the table.

    The wanted keys are marked in a bitmap of at most ``FILTER_WORDS`` words of
    64 bits, so it stays small enough for every task however many keys there are.
    """
    word = F.pmod(F.shiftright(key, 6), F.lit(FILTER_WORDS))
    bit = F.expr(f"shiftleft(1L, cast({key} & 63 as int))")
    bitmap = wanted.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits"))
    return table.join(F.broadcast(bitmap), word == F.col("word")).where(F.col("bits").bitwiseAND(bit) != 0).drop("word", "bits")


def _ends(pairs: DataFrame) -> DataFrame:
    """The nodes of the pairs, repeats included."""
    return pairs.select(F.explode(F.array("a", "b")).alias("node"))


def _at(end: str, table: DataFrame) -> DataFrame:
    """The table with its columns named for this end of a pair."""
    return table.select(F.col("node").alias(end), *(F.col(c).alias(f"{c}_{end}") for c in table.columns if c != "node"))


def _still_possible(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs whose overlap among the first columns, with all that could follow, is enough.

    Of two sets, the one whose first columns end earlier has all it shares with
    the other up to there counted.  So no more can follow than the longer rest.
    """
    counted = F.size(F.array_intersect("first_a", "first_b"))
    follows = F.greatest(*(F.col(f"n_{end}") - F.size(f"first_{end}") for end in "ab"))
    columns = _likely(nodes.select("node", "n", "first"), "node", _ends(pairs))
    both = pairs.join(_at("a", columns), "a").join(_at("b", columns), "b")
    return both.where(_similar(counted + follows, F.col("n_a") + F.col("n_b"), percent)).select("a", "b")


def _whole_sets(documents: DataFrame, nodes: DataFrame, words: int) -> DataFrame:
    """All shingles of these nodes, from one text each; hardly any other text is shuffled."""
    texts = _likely(documents.select(_row().alias("row"), "text"), "row", nodes)
    return texts.join(nodes.select("row", "node"), "row").mapInArrow(_sets(words), "node long, shingles array<long>")


def _sets_of(wanted: DataFrame, nodes: DataFrame, documents: DataFrame, words: int) -> DataFrame:
    """All shingles of the wanted nodes, which may be repeated."""
    return stored(_whole_sets(documents, stored(nodes.select("row", "node").join(wanted.distinct(), "node")), words))


def _similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar."""
    overlap = F.size(F.array_intersect("shingles_a", "shingles_b"))
    similar = _similar(overlap, F.size("shingles_a") + F.size("shingles_b"), percent)
    return stored(pairs.join(_at("a", sets), "a").join(_at("b", sets), "b").where(similar).select("a", "b"))


def _heads(entries: DataFrame, percent: int) -> DataFrame:
    """The texts that stand for each node's shingles (itself too), with the number of these shingles.

    A shingle's head is the text with the largest part of its first columns
    shared, and with most texts: of a group of near copies the one closest to
    what they were copied from.
    """
    part = F.count(F.lit(1)) / F.first("n")
    central = entries.groupBy("node").agg(F.struct(part.alias("part"), F.sum("holders").alias("holders")).alias("central"))
    heads = entries.join(central, "node").groupBy("shingle").agg(F.max(F.struct("central", "node", "n")).alias("head"))
    met = entries.join(heads, "shingle").where(_sizes_allow("n", "head.n", percent))
    return met.groupBy("node", F.col("head.node").alias("head"), F.col("head.central").alias("central")).count()


def _nearby_pairs(heads: DataFrame) -> DataFrame:
    """Pairs of each node with the heads, at most ``HEADS``, with which it shares most shingles."""
    first = Window.partitionBy("node").orderBy(F.desc("count"), "head")
    others = heads.where("node != head").withColumn("rank", F.row_number().over(first))
    return others.where(F.col("rank") <= HEADS).select(F.col("node").alias("a"), F.col("head").alias("b"))


def _centres(heads: DataFrame) -> DataFrame:
    """The centre of each node in a large group: the nearest head of its nearest head, so that a group has few.

    In smaller groups a node has few pairs anyway.
    """
    nearest = stored(heads.groupBy("node").agg(F.max(F.struct("count", "central", "head"))["head"].alias("head")))
    centres = nearest.join(nearest.select(F.col("node").alias("head"), F.col("head").alias("centre")), "head").select("node", "centre")
    large = centres.groupBy("centre").count().where(F.col("count") >= LARGE_GROUP).select("centre")
    return centres.join(large, "centre")


def _differences(centres: DataFrame, sets: DataFrame) -> DataFrame:
    """The shingles that only a node or only its centre has, of nodes with fewer of these than shingles."""
    around = sets.select(F.col("node").alias("centre"), F.col("shingles").alias("central"))
    apart = F.concat(F.array_except("shingles", "central"), F.array_except("central", "shingles"))
    sizes = F.size("shingles").alias("n"), F.size("central").alias("n_centre")
    return centres.join(sets, "node").join(around, "centre").select("node", "centre", *sizes, apart.alias("apart")).where(F.size("apart") < F.col("n"))


def _with_component(table: DataFrame, found: DataFrame, node: str = "node", name: str = "component") -> DataFrame:
    """The table with the component that was found for a column of nodes."""
    return table.join(found.select(F.col("node").alias(node), F.col("component").alias(name)), node, "left").withColumn(name, F.coalesce(name, node))


def _pairs_around_centres(differences: DataFrame, places: DataFrame, percent: int) -> DataFrame:
    """Pairs of nodes around one centre, in different components, that share early enough differences from it.

    Sets x and y differ in as many shingles as they differ from the centre in,
    less twice the differences they share.  If they need to share none, both are
    similar to the centre and thus connected.  So one of a pair is outside the
    centre's component, and the other shares about half its differences or more:
    it needs only the rarer half of its entries.  Rare are those that few nodes
    around the centre have.  ``places`` has the component of each node and its
    centre's (main).
    """
    whole, apart = 100 + percent, 100 - percent
    open_centres = places.where("component != main").select("centre").distinct()
    open_places = stored(places.join(open_centres, "centre").drop("centre"))
    entries = differences.join(open_places, "node").withColumn("d", F.size("apart")).withColumn("shingle", F.explode("apart")).drop("apart")
    held = entries.groupBy("centre", "shingle").agg(F.count(F.lit(1)).alias("held"))
    common_last = Window.partitionBy("node").orderBy(F.desc("held"), "shingle")
    entries = stored(entries.join(held, ["centre", "shingle"]).withColumn("rest", F.row_number().over(common_last)).where("held > 1"))
    side = lambda end: entries.select("centre", "shingle", *(F.col(c).alias(f"{c}_{end}") for c in ("node", "n", "n_centre", "d", "rest", "component", "main")))
    outside = side("a").where("component_a != main_a")
    rarer = side("b").where(2 * whole * F.col("rest_b") > whole * F.col("d_b") - apart * (F.col("n_b") - F.col("n_centre_b")))
    shared = 2 * whole * F.least("rest_a", "rest_b") >= whole * (F.col("d_a") + F.col("d_b")) - apart * (F.col("n_a") + F.col("n_b"))
    products = outside.join(rarer, ["centre", "shingle"]).where((F.col("component_a") != F.col("component_b")) & shared)
    return products.select(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b")).distinct()


def _product(entries: DataFrame, percent: int, group: str = "component") -> DataFrame:
    """Pairs of nodes in different components and groups that meet early enough to reach the percentage.

    Sets that meet first at some column share nothing before it, so an entry is
    multiplied only if it and what follows it in both sets could be enough.
    Pairs within a shingle's main group are never formed.
    """
    entries = entries.withColumn("group", F.col(group))
    main = entries.groupBy("shingle").agg(F.min("group").alias("main"), F.max("group").alias("other")).where("main < other").drop("other")
    entries = stored(entries.join(main, "shingle"))
    side = lambda end: entries.select("shingle", *(F.col(c).alias(f"{c}_{end}") for c in ("node", "n", "place", "component", "group", "main")))
    once = (F.col("group_b") == F.col("main_b")) | (F.col("node_a") < F.col("node_b"))
    rest = F.least(F.col("n_a") - F.col("place_a"), F.col("n_b") - F.col("place_b"))
    apart = (F.col("component_a") != F.col("component_b")) & (F.col("group_a") != F.col("group_b"))
    enough = _similar(rest, F.col("n_a") + F.col("n_b"), percent)
    products = side("a").where("group_a != main_a").join(side("b"), "shingle").where(once & apart & enough)
    # Which node is a depends on the shingle's main group.
    return products.select(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b")).distinct()


def _close(apart: Column, sizes: Column, percent: int) -> Column:
    """``_similar``, from the number of shingles that only one of two sets has."""
    return (100 + percent) * apart <= (100 - percent) * sizes


def _similar_around_centres(pairs: DataFrame, differences: DataFrame, percent: int) -> DataFrame:
    """The similar ones of pairs around one centre, told from their differences alone."""
    table = differences.select("node", "n", "apart")
    apart = F.size("apart_a") + F.size("apart_b") - 2 * F.size(F.array_intersect("apart_a", "apart_b"))
    both = pairs.join(_at("a", table), "a").join(_at("b", table), "b")
    return stored(both.where(_close(apart, F.col("n_a") + F.col("n_b"), percent)).select("a", "b"))


def similar_documents(documents: DataFrame, words: int = SHINGLE_WORDS, percent: int = MIN_PERCENT) -> DataFrame:
    """Size of the shingle set ``n`` and ``component`` (smallest id reachable) of every document."""
    common = commonness(documents, words)
    rows = documents.select("doc_id", _row().alias("row"), "text").mapInArrow(_first_columns(common, words, percent), ROWS)
    rows = stored(rows)
    nodes = stored(rows.where("n > 0").groupBy("node").agg(F.min("row").alias("row"), F.min("doc_id").alias("smallest"), F.first("n").alias("n"), F.first("first").alias("first")))
    entries = nodes.select("node", "n", F.posexplode("first").alias("place", "shingle"))
    shared = stored(entries.groupBy("shingle").count().where("count > 1").withColumnRenamed("count", "holders"))
    entries = stored(entries.join(shared, "shingle"))
    heads = stored(_heads(entries, percent))
    pairs = stored(_still_possible(stored(_nearby_pairs(heads)), nodes, percent))
    centres = stored(_centres(heads))
    sets = _sets_of(_ends(pairs).union(centres.select("node")).union(centres.select("centre")), nodes, documents, words)
    links = _similar_pairs(pairs, sets, percent)
    differences = stored(_differences(centres, sets))
    central = differences.where((F.col("node") != F.col("centre")) & _close(F.size("apart"), F.col("n") + F.col("n_centre"), percent))
    links = links.union(central.select("node", "centre"))
    found = components(links)
    places = stored(_with_component(_with_component(differences.select("node", "centre"), found), found, "centre", "main"))
    around = _pairs_around_centres(differences, places, percent)
    # A hashed component is not taken for a centre.
    group = F.coalesce("centre", F.xxhash64("component"))
    grouped = _with_component(entries, found).join(places.select("node", "centre"), "node", "left").withColumn("group", group)
    links = links.union(_similar_around_centres(around, differences, percent))
    pairs = stored(_still_possible(stored(_product(grouped, percent, "group")), nodes, percent))
    links = links.union(_similar_pairs(pairs, _sets_of(_ends(pairs), nodes, documents, words), percent))
    linked = nodes.select("node", "smallest").join(components(links).withColumnRenamed("component", "head"), "node", "left").withColumn("head", F.coalesce("head", "node"))
    groups = linked.join(linked.groupBy("head").agg(F.min("smallest").alias("component")), "head").select("node", "component")
    return rows.select("doc_id", "n", F.when(F.col("n") > 0, F.col("node")).alias("node")).join(groups, "node", "left").select(
        "doc_id", "n", F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component")
    )


def document_shingle_groups(spark: SparkSession, root: str) -> DataFrame:
    """Number of five-word shingles and component of similar documents of every document."""
    found = similar_documents(read_table(spark, root, "documents"))
    return found.select("doc_id", F.col("n").alias("n_shingles"), F.col("component").alias("component_id"))
