"""Ranked lexical search: the best documents for each query, by Block-Max MaxScore.

The documents are indexed in segments, each a row of one table.  A segment
orders its documents by length and keeps, for every term, compressed blocks
of postings with the highest count of the term in each block.  The shortest
document of a block is its first one, so both give an upper bound of what the
block can add to a score.

A query looks through a task's segments with the score that its best documents
so far have reached.  Terms that together cannot reach it are not essential:
only documents with another term are candidates.  Of the remaining terms, a
block is decompressed only if it could still lift a candidate to that score.
The best documents of all tasks are merged in the end, so the result is exact.

Terms are runs of ASCII letters and digits and all characters beyond ASCII,
with A-Z in lower case.  Defined results for odd rows: a text that is null or
has no term counts nowhere; a document without an id counts in the statistics
but is not listed; documents with the same id are ranked each; a query row
that occurs twice is one query; queries without a term have no results.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm import text_arrays as ta
from tillroll.session import stored
from tillroll.sources.tables import read_table

TOP = 10
SEGMENT_BYTES = 16 << 20
BLOCK_POSTINGS = 128
#: Queries are searched for in blocks of this number, which bounds what is sent to the tasks.
QUERY_BLOCK = 5_000

SEGMENTS = "n_docs long, n_terms long, doc_ids array<long>, lengths binary, terms binary, found_in binary, first_docs binary, most binary, ends binary, postings binary"
HITS = "query int, doc_id long, score long"

_TERM_BYTES = ta.byte_flags("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789")
_TERM_BYTES[128:] = True


def terms_of(texts: ta.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every term."""
    texts = texts.lowered()
    owner, starts, ends = texts.spans(_TERM_BYTES[texts.data])
    return owner, texts.span_hashes(starts, ends)


def pack_numbers(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers in as many bytes as each needs, seven bits in a byte, and where each ends."""
    size = 1 + sum((numbers >= 1 << k).astype(np.int64) for k in (7, 14, 21, 28))
    ends = size.cumsum()
    out = np.zeros(ends[-1] if len(ends) else 0, np.uint8)
    for k in range(5):
        longer = size > k
        out[(ends - size)[longer] + k] = (numbers[longer] >> 7 * k & 127) | (size[longer] > k + 1) << 7
    return out, ends


def unpack_numbers(data: np.ndarray) -> np.ndarray:
    ends = np.flatnonzero(data < 128) + 1
    starts = np.append(0, ends[:-1])
    place = np.arange(len(data)) - np.repeat(starts, ends - starts)
    return np.add.reduceat((data & 127).astype(np.int64) << 7 * place, starts)


def _segment(ids: list[int | None], owners: list[np.ndarray], hashes: list[np.ndarray], times: list[np.ndarray]) -> dict[str, object]:
    """A row of ``SEGMENTS`` from the terms of its documents (document number, hash and how often)."""
    owner, term, often = np.concatenate(owners), np.concatenate(hashes), np.concatenate(times)
    length = np.bincount(owner, often, len(ids)).astype(np.int64)
    order = np.argsort(length, kind="stable")
    place = np.empty(len(ids), np.int64)
    place[order] = np.arange(len(ids))
    doc = place[owner]
    by_term = np.lexsort((doc, term))
    doc, term, often = doc[by_term], term[by_term], often[by_term]
    first = np.flatnonzero(np.append(True, (term[1:] != term[:-1]) | (doc[1:] != doc[:-1])))
    doc, term, often = doc[first], term[first], np.add.reduceat(often, first)
    of_term = np.flatnonzero(np.append(True, term[1:] != term[:-1]))
    found_in = np.diff(of_term, append=len(term))
    starts = np.flatnonzero((np.arange(len(term)) - np.repeat(of_term, found_in)) % BLOCK_POSTINGS == 0)
    step = np.diff(doc, prepend=0)
    step[starts] = 0
    data, ends = pack_numbers(np.stack([step, often], axis=1).ravel())
    columns = {
        "lengths": length[order].astype(np.int32),
        "terms": term[of_term],
        "found_in": found_in.astype(np.int32),
        "first_docs": doc[starts].astype(np.int32),
        "most": np.maximum.reduceat(often, starts).astype(np.int32),
        "ends": ends[2 * np.append(starts[1:], len(term)) - 1].astype(np.int32),
        "postings": data,
    }
    counts = {"n_docs": int(np.count_nonzero(length)), "n_terms": int(length.sum()), "doc_ids": [ids[k] for k in order.tolist()]}
    return counts | {name: column.tobytes() for name, column in columns.items()}


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Segments of about ``SEGMENT_BYTES`` of text; no document is divided."""
    kinds = pa.schema([("n_docs", pa.int64()), ("n_terms", pa.int64()), ("doc_ids", pa.list_(pa.int64())), *((c.split()[0], pa.binary()) for c in SEGMENTS.split(", ")[3:])])
    row = lambda: pa.RecordBatch.from_pylist([_segment(ids, *zip(*parts))], kinds)
    ids: list[int | None] = []
    parts: list[tuple[np.ndarray, ...]] = []
    size = 0
    for batch in batches:
        last = -1
        for piece in ta.blocks(batch.column("text"), min(SEGMENT_BYTES, ta.PIECE_BYTES)):
            if piece.first_row != last:  # else the text goes on
                if size >= SEGMENT_BYTES:
                    if parts:
                        yield row()
                    ids, parts, size = [], [], 0
                ids += batch.column("doc_id").slice(piece.first_row, len(piece)).to_pylist()
                last = piece.first_row
            owner, hashes = terms_of(piece)
            times = np.ones(len(hashes), np.int64)
            if len(piece) == 1:
                hashes, times = np.unique(hashes, return_counts=True)
                owner = np.zeros(len(hashes), np.int64)
            size += len(piece.data)
            if len(hashes):
                parts.append((len(ids) - len(piece) + owner, hashes, times))
    if parts:
        yield row()


def index_documents(documents: DataFrame) -> DataFrame:
    """The index of all documents, one row per segment."""
    return documents.select("doc_id", "text").mapInArrow(_index, SEGMENTS)


class Query(NamedTuple):
    """Places of its terms in the vocabulary of all queries, and each term's weight times its repeats."""

    terms: np.ndarray
    weights: np.ndarray


class Corpus(NamedTuple):
    """Documents that have terms, and all their terms."""

    n_docs: int
    n_terms: int

    def length_factor(self, length: int) -> int:
        return 25 + 75 * length * self.n_docs // self.n_terms

    def weight(self, found_in: int) -> int:
        return math.floor(1000 * math.log((2 * self.n_docs + 2) / (2 * found_in + 1)))


def saturation(times: np.ndarray, length_factor: np.ndarray) -> np.ndarray:
    """What a term adds before it is weighted: more for each repeat, but less and less, and less in long documents."""
    return 1_000_000_000 * times // (1000 * times + 8 * length_factor)


@dataclass
class Segment:
    """One row of the index, read for the queries of a vocabulary."""

    row: dict[str, object]
    corpus: Corpus
    vocabulary: np.ndarray

    def _numbers(self, name: str, kind: type = np.int32) -> np.ndarray:
        return np.frombuffer(self.row[name], kind)

    def __post_init__(self) -> None:
        terms = self._numbers("terms", np.uint64)
        at = np.searchsorted(terms, self.vocabulary).clip(max=len(terms) - 1)
        self.place = np.where(terms[at] == self.vocabulary, at, -1)
        self.found_in, self.first_docs, self.data = self._numbers("found_in"), self._numbers("first_docs"), self._numbers("postings", np.uint8)
        self.starts = np.append(0, self._numbers("ends"))
        self.blocks = np.append(0, np.cumsum(-(-self.found_in // BLOCK_POSTINGS)))
        lengths, which = np.unique(self._numbers("lengths"), return_inverse=True)
        self.factors = np.array([self.corpus.length_factor(n) for n in lengths.tolist()], np.int64)[which]
        self.bounds = saturation(self._numbers("most").astype(np.int64), self.factors[self.first_docs])
        self.top = np.maximum.reduceat(self.bounds, self.blocks[:-1])

    @cached_property
    def has_id(self) -> np.ndarray:
        return np.array([i is not None for i in self.row["doc_ids"]])

    def postings(self, term: int, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents of some of a term's blocks, and how much the term adds to each before it is weighted."""
        last = self.blocks[term + 1] - 1
        sizes = np.where(blocks == last, self.found_in[term] - BLOCK_POSTINGS * (last - self.blocks[term]), BLOCK_POSTINGS)
        if blocks[-1] - blocks[0] == len(blocks) - 1:
            data = self.data[self.starts[blocks[0]] : self.starts[blocks[-1] + 1]]
        else:
            data = np.concatenate([self.data[self.starts[b] : self.starts[b + 1]] for b in blocks.tolist()])
        step, times = unpack_numbers(data).reshape(-1, 2).T
        docs = step.cumsum()
        docs += np.repeat(self.first_docs[blocks] - docs[sizes.cumsum() - sizes], sizes)
        return docs, saturation(times, self.factors[docs])

    def search(self, query: Query, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents with a score of at least ``least`` (and above 0), and their scores."""
        terms = self.place[query.terms]
        weights, terms = query.weights[terms >= 0], terms[terms >= 0]
        order = np.argsort(weights * self.top[terms])
        terms, weights = terms[order], weights[order]
        reach = np.append(0, np.cumsum(weights * self.top[terms]))
        optional = int(np.searchsorted(reach[1:], least))
        scores = np.zeros(len(self.factors), np.int64)
        for term, weight in zip(terms[optional:].tolist(), weights[optional:].tolist()):
            docs, adds = self.postings(term, np.arange(self.blocks[term], self.blocks[term + 1]))
            scores[docs] += weight * adds
        alive = np.flatnonzero((scores > 0) & (scores + reach[optional] >= least))
        for k in reversed(range(optional)):
            term, weight = int(terms[k]), int(weights[k])
            first, end = self.blocks[term], self.blocks[term + 1]
            block = first + np.searchsorted(self.first_docs[first:end], alive, "right") - 1
            bound = np.where(block >= first, weight * self.bounds[block], 0)
            kept = scores[alive] + bound + reach[k] >= least
            alive, block = alive[kept], block[kept]
            if len(block := np.unique(block[block >= first])):
                docs, adds = self.postings(term, block)
                wanted = np.isin(docs, alive, assume_unique=True)
                scores[docs[wanted]] += weight * adds[wanted]
        alive = alive[(scores[alive] >= least) & self.has_id[alive]]
        return np.array([self.row["doc_ids"][k] for k in alive.tolist()], np.int64), scores[alive]


def _search(queries: list[Query], vocabulary: np.ndarray, corpus: Corpus, top: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows of ``HITS`` for the best documents of a task."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
        for batch in batches:
            for at in range(len(batch)):
                segment = Segment(batch.slice(at, 1).to_pylist()[0], corpus, vocabulary)
                for number, query in enumerate(queries):
                    docs, scores = best[number]
                    found, own = segment.search(query, int(scores[-1]) if len(scores) == top else 0)
                    docs, scores = np.append(docs, found), np.append(scores, own)
                    first = np.lexsort((docs, -scores))[:top]
                    best[number] = docs[first], scores[first]
        number = np.repeat(np.arange(len(queries), dtype=np.int32), [len(docs) for docs, _ in best])
        docs, scores = (np.concatenate(x) for x in zip(*best))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (number, docs, scores)], names=["query", "doc_id", "score"])

    return search


def _found_in(index: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """In how many documents each term of the vocabulary occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for terms, found_in in zip(batch.column("terms"), batch.column("found_in")):
                terms, found_in = np.frombuffer(terms.as_py(), np.uint64), np.frombuffer(found_in.as_py(), np.int32)
                at = np.searchsorted(terms, vocabulary).clip(max=len(terms) - 1)
                total += np.where(terms[at] == vocabulary, found_in[at], 0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["term", "n"])

    counted = index.select("terms", "found_in").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    found_in = np.zeros(len(vocabulary), np.int64)
    for term, n in counted:
        found_in[term] = n
    return found_in


def search(index: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents for each query (columns item_id, text), best first, equal scores by id.

    The index is read once for every ``QUERY_BLOCK`` queries.
    """
    spark = index.sparkSession
    corpus = Corpus(*(n or 0 for n in index.agg(F.sum("n_docs"), F.sum("n_terms")).first()))
    results = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    rows = queries.select("item_id", "text").distinct().toLocalIterator()
    for block in batched(rows, QUERY_BLOCK) if corpus.n_docs else ():
        owner, terms = [], []
        for piece in ta.pieces(pa.array([r["text"] for r in block], pa.string())):
            text, hashes = terms_of(piece)
            owner.append(piece.first_row + text)
            terms.append(hashes)
        owner, (vocabulary, terms) = np.concatenate(owner), np.unique(np.concatenate(terms), return_inverse=True)
        if not len(vocabulary):
            continue
        weights = np.array([corpus.weight(n) for n in _found_in(index, vocabulary).tolist()], np.int64)
        numbers, wanted = np.unique(owner).tolist(), []
        for number in numbers:
            own, times = np.unique(terms[owner == number], return_counts=True)
            wanted.append(Query(own, weights[own] * times))
        items = spark.createDataFrame([(k, block[number]["item_id"]) for k, number in enumerate(numbers)], "query int, item_id long")
        rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")).alias("rank")
        hits = index.mapInArrow(_search(wanted, vocabulary, corpus, top), HITS).select("*", rank).where(F.col("rank") <= top)
        results = results.union(hits.join(F.broadcast(items), "query").select("item_id", "rank", "doc_id", "score"))
    return results


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten best documents for the text of each benchmark item."""
    return search(stored(index_documents(read_table(spark, root, "documents"))), read_table(spark, root, "benchmark"))
