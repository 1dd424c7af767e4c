"""Benchmark passages in training documents, exact or slightly changed.

Every document is searched with windows as long as each benchmark item.  A
window's SimHash over five-word shingles is looked up in a multi-index: the
fingerprint is cut into one block more than the bits that may differ, so a
window within that distance of an item agrees with it in some block.  Items
found this way count if the exact similarity of the two shingle collections,
each shingle weighted by how often it occurs, reaches the threshold.  A text
shorter than an item is one window as a whole, as it may be the item with a
part left out.

Windows that share too few shingles with the whole benchmark cannot reach the
threshold and get no fingerprint.  The benchmark is read in blocks of
``BLOCK_ITEMS`` items, and each block is held against all documents, so what
is sent to the executors has a fixed bound.

Words are compared with A-Z in lower case.  Defined results for odd rows:
items and documents that are null or have fewer than five words match
nothing; an item listed twice is reported under each of its ids; a document
listed twice is reported twice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm import text_arrays as ta
from tillroll.sources.tables import read_table

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
MAX_BITS = 16
BLOCK_ITEMS = 20_000

MATCHES = "doc_id long, item_id long, first_word long, n_words long, similarity double"


def _shingles(texts: ta.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text number and first word (within the text) of every shingle."""
    texts = texts.lowered()
    owner, starts, ends = texts.words()
    keys, at = ta.window_hashes(texts.span_hashes(starts, ends), owner, SHINGLE_WORDS)
    return keys, owner[at], at - np.searchsorted(owner, owner[at])


def simhashes(keys: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Fingerprints of the windows of ``size`` shingles that begin at ``starts``."""
    out = np.zeros(len(starts), np.uint64)
    step = max(1, (1 << 16) // size)
    for a in range(0, len(starts), step):
        windows = keys[starts[a : a + step, None] + np.arange(size)]
        votes = np.unpackbits(windows.view(np.uint8).reshape(*windows.shape, 8), axis=2).sum(axis=1, dtype=np.int32)
        out[a : a + step] = np.packbits(2 * votes > size, axis=1).reshape(-1).view(np.uint64)
    return out


def _same_rows(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of equal values."""
    order = np.argsort(right, kind="stable")
    low, high = (np.searchsorted(right[order], left, side) for side in ("left", "right"))
    count = high - low
    first = np.repeat(np.arange(len(left)), count)
    return first, order[np.arange(len(first)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)]


@dataclass
class Items:
    """Benchmark items of one size: ids, shingles (one row each) and fingerprints."""

    ids: np.ndarray
    shingles: np.ndarray
    prints: np.ndarray

    def near(self, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a window and an item whose fingerprints differ in at most ``max_bits`` bits."""
        edges = np.linspace(0, 64, max_bits + 2).astype(int)
        found = []
        for low, high in zip(edges[:-1].tolist(), edges[1:].tolist()):
            block = lambda x: (x >> np.uint64(low)) & np.uint64((1 << (high - low)) - 1)
            window, item = _same_rows(block(prints), block(self.prints))
            close = np.bitwise_count(prints[window] ^ self.prints[item]) <= max_bits
            found.append(window[close] * len(self.ids) + item[close])
        return np.divmod(np.unique(np.concatenate(found)), len(self.ids))


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two shingle collections, repeats counted."""
    keys, which = np.unique(np.concatenate([a, b]), return_inverse=True)
    of_a, of_b = np.bincount(which[: len(a)], minlength=len(keys)), np.bincount(which[len(a) :], minlength=len(keys))
    return float(np.minimum(of_a, of_b).sum() / np.maximum(of_a, of_b).sum())


def index_items(ids: list[int], texts: list[str]) -> dict[int, Items]:
    """Items by their number of shingles."""
    sizes: dict[int, list[tuple[int, np.ndarray]]] = {}
    for piece in ta.pieces(pa.array(texts, pa.string())):
        keys, owner, _ = _shingles(piece)
        for k, own in enumerate(np.split(keys, np.searchsorted(owner, np.arange(1, len(piece))))):
            if len(own):
                sizes.setdefault(len(own), []).append((ids[piece.first_row + k], own))
    index = {}
    for size, items in sizes.items():
        shingles = np.stack([own for _, own in items])
        index[size] = Items(np.array([i for i, _ in items]), shingles, simhashes(shingles.ravel(), np.arange(len(items)) * size, size))
    return index


Matches = dict[tuple[int, int], tuple[float, int, int]]


def _matcher(index: dict[int, Items], min_similarity: float, max_bits: int) -> Callable[[ta.Texts], Matches]:
    listed = np.unique(np.concatenate([items.shingles.ravel() for items in index.values()])) if index else np.zeros(0, np.uint64)
    flags = np.zeros(1 << 16, bool)
    flags[(listed >> np.uint64(48)).astype(int)] = True

    def in_benchmark(keys: np.ndarray) -> np.ndarray:
        hit = flags[(keys >> np.uint64(48)).astype(np.int64)]
        hit[hit] = np.isin(keys[hit], listed)
        return hit

    def of_piece(piece: ta.Texts) -> Matches:
        """Best match per text and item: similarity, first word and number of words."""
        keys, owner, word = _shingles(piece)
        hit = in_benchmark(keys)
        busy = np.isin(owner, np.unique(owner[hit]))
        keys, owner, word, hit = keys[busy], owner[busy], word[busy], hit[busy]
        known = np.concatenate([[0], np.cumsum(hit)])
        _, first, length = np.unique(owner, return_index=True, return_counts=True)
        known_in_text = known[first + length] - known[first]
        best: Matches = {}

        def compare(items: Items, starts: np.ndarray, size: int) -> None:
            for window, item in zip(*items.near(simhashes(keys, starts, size), max_bits)):
                at = starts[window]
                alike = similarity(keys[at : at + size], items.shingles[item])
                pair = int(owner[at]), int(items.ids[item])
                if alike >= min_similarity and alike > best.get(pair, (0.0,))[0]:
                    best[pair] = alike, int(word[at]), size + SHINGLE_WORDS - 1

        for size, items in index.items():
            share = min_similarity / (1 + min_similarity)
            starts = np.flatnonzero(known[size:] - known[:-size] >= 2 * share * size - 1e-9) if len(keys) >= size else np.zeros(0, int)
            compare(items, starts[owner[starts] == owner[starts + size - 1]], size)
            short = (length < size) & (known_in_text >= share * (size + length) - 1e-9)
            for own in np.unique(length[short]).tolist():
                compare(items, first[short & (length == own)], own)
        return best

    return of_piece


def _search(of_piece: Callable[[ta.Texts], Matches]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows of ``MATCHES`` for the documents of a task."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            rows = [
                (ids[piece.first_row + text].as_py(), item, first, words, alike)
                for piece in ta.pieces(batch.column("text"))
                for (text, item), (alike, first, words) in of_piece(piece).items()
            ]
            columns = list(zip(*rows)) or [()] * 5
            kinds = [pa.int64()] * 4 + [pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=[c.split()[0] for c in MATCHES.split(", ")])

    return search


def _repeats_item(of_piece: Callable[[ta.Texts], Matches]) -> Column:
    """Whether a document's text matches any item."""

    @F.arrow_udf(T.BooleanType())
    def repeats(text: pa.Array) -> pa.Array:
        found = np.zeros(len(text), bool)
        for piece in ta.pieces(text):
            found[[piece.first_row + row for row, _ in of_piece(piece)]] = True
        return pa.array(found)

    return repeats("text")


def _matchers(benchmark: DataFrame, min_similarity: float, max_bits: int) -> Iterator[Callable[[ta.Texts], Matches]]:
    """One matcher for each block of benchmark items."""
    items = benchmark.select("item_id", "text").dropna().toLocalIterator()
    for block in batched(items, BLOCK_ITEMS):
        yield _matcher(index_items([r["item_id"] for r in block], [r["text"] for r in block]), min_similarity, max_bits)


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, min_similarity: float = MIN_SIMILARITY, max_bits: int = MAX_BITS) -> DataFrame:
    """Where documents repeat benchmark items: one row per document and item, at the most similar place."""
    found = documents.sparkSession.createDataFrame([], MATCHES)
    for number, of_piece in enumerate(_matchers(benchmark, min_similarity, max_bits)):
        matches = documents.select("doc_id", "text").mapInArrow(_search(of_piece), MATCHES)
        found = found.union(matches) if number else matches
    return found


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, min_similarity: float = MIN_SIMILARITY, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents that repeat no benchmark item, with their columns.

    Each text is judged where it is read, so nothing is shuffled, and rows
    without an id or with a repeated one are judged by their own text.
    """
    for of_piece in _matchers(benchmark, min_similarity, max_bits):
        documents = documents.where(~_repeats_item(of_piece))
    return documents


def document_benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item that a document repeats, and where."""
    return benchmark_matches(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
