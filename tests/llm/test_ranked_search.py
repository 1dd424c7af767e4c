"""Ranked search against a plain ranking of every document."""

import math
import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from tillroll.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
#: Made-up rows that strain the search: nulls, blanks, repeats, odd characters and a long text.
ODD_TEXTS = [None, "", " \n", "...", "é É e", "A a a", "b", "b", "x\x85y z", "a " * 5000, "word-b " * 300]


def made_up(seed: int, n: int) -> str:
    """Words of which some are far more frequent than others."""
    rng = random.Random(seed)
    return " ".join(f"w{int(rng.paretovariate(0.6)) % 500}" for _ in range(n))


def plain_ranking(documents, items, top):
    counted = [(i, Counter(TERM.findall((t or "").translate(LOWER)))) for i, t in documents]
    counted = [(i, c) for i, c in counted if c]
    n_docs, n_terms = len(counted), sum(c.total() for _, c in counted)
    found_in = Counter(t for _, c in counted for t in c)
    rows = []
    for item, text in set(items):
        query, scores = Counter(TERM.findall((text or "").translate(LOWER))), []
        for doc, c in counted:
            factor = 25 + 75 * c.total() * n_docs // n_terms
            weight = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * found_in[t] + 1)))
            score = sum(k * weight(t) * (10**9 * c[t] // (1000 * c[t] + 8 * factor)) for t, k in query.items() if t in c)
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:top], 1)]
    return sorted(rows)


@pytest.fixture(scope="module")
def texts():
    documents = [(None if i == 3 else min(i, 9), t) for i, t in enumerate(ODD_TEXTS)]
    documents += [(100 + i, made_up(i, 3 + i * i % 400)) for i in range(400)] + [(1000 + i, made_up(i, 30)) for i in range(20)]
    items = [(i, made_up(i, 12)) for i in range(30)] + [(1, "É b b A"), (40, None), (41, "--"), (42, "unseen"), (43, "w1"), (43, "w1"), (None, "w2 w3")]
    return documents, items


def test_best_documents(spark, texts):
    documents, items = texts
    docs = spark.createDataFrame([(*row, "kept") for row in documents], "doc_id long, text string, score string").repartition(5)
    queries = spark.createDataFrame(items, "item_id long, text string")
    found = ranked_search.search(ranked_search.index_documents(docs), queries)
    assert sorted((tuple(r) for r in found.collect() if r["item_id"] is not None)) == [r for r in plain_ranking(documents, [i for i in items if i[0] is not None], 10)]
    assert found.where("item_id is null").count() == 10
    assert ranked_search.search(ranked_search.index_documents(docs.where("false")), queries).count() == 0


def test_small_segments_and_blocks_give_the_same(texts, monkeypatch):
    documents, items = texts
    monkeypatch.setattr(ranked_search, "SEGMENT_BYTES", 3000)
    monkeypatch.setattr(ranked_search, "BLOCK_POSTINGS", 4)
    batches = [pa.RecordBatch.from_pydict({"doc_id": [i for i, _ in part], "text": pa.array([t for _, t in part], pa.string())}) for part in (documents[:70], documents[70:75], documents[75:])]
    segments = list(ranked_search._index(iter(batches)))
    assert len(segments) > 20
    rows = [r for s in segments for r in s.to_pylist()]
    assert sorted((i is None, i or 0) for r in rows for i in r["doc_ids"]) == sorted((i is None, i or 0) for i, _ in documents)
    corpus = ranked_search.Corpus(sum(r["n_docs"] for r in rows), sum(r["n_terms"] for r in rows))
    import numpy as np

    found_in = Counter()
    for r in rows:
        found_in.update(dict(zip(np.frombuffer(r["terms"], np.uint64).tolist(), np.frombuffer(r["found_in"], np.int32).tolist())))
    for item, text in [(i, t) for i, t in items if i is not None and i < 40]:
        _, hashes = ranked_search.terms_of(next(ranked_search.ta.pieces(pa.array([text]))))
        vocabulary, times = np.unique(hashes, return_counts=True)
        query = ranked_search.Query(np.arange(len(vocabulary)), np.array([corpus.weight(found_in[h]) for h in vocabulary.tolist()]) * times)
        search = ranked_search._search([query], vocabulary, corpus, 5)
        hits = next(search(iter(segments))).to_pylist()
        assert [(item, rank, h["doc_id"], h["score"]) for rank, h in enumerate(hits, 1)] == plain_ranking(documents, [(item, text)], 5)


def test_packed_numbers_round_trip():
    import numpy as np

    numbers = np.array([0, 1, 127, 128, 16383, 16384, 2**21, 2**28 - 1, 2**28, 2**31 - 1, 5])
    data, ends = ranked_search.pack_numbers(numbers)
    assert ranked_search.unpack_numbers(data).tolist() == numbers.tolist()
    assert ends[-1] == len(data) and ranked_search.unpack_numbers(data[ends[2] : ends[5]]).tolist() == numbers[3:6].tolist()
