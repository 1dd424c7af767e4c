"""Token alignment against a plain walk along both token lists."""

import os
import random
from collections import Counter

import numpy as np
import pytest

from tillroll.llm import token_alignment

PARTS = ["a", "the", "  ", " ", " ", "\n", "\t", "é", "\U0001f600", "▁", "<|endoftext|>", "<s>", "12", "'s", "ing", "\x00", "\x85", "日本", "-", "…", "\r\n"]


@pytest.fixture(scope="module")
def aligner():
    folder = os.environ["TOKENIZER_DIR"]
    found = token_alignment.Aligner(*(os.path.join(folder, f) for f in (token_alignment.BYTE_VOCABULARY, token_alignment.PIECE_VOCABULARY)))
    found.names = found.a.tokens.to_pylist(), found.b.tokens.to_pylist()
    return found


def plain_alignment(aligner, text):
    """Tokens of A and B, groups as text, and links."""
    tokens = [(v.encode(text or ""), names) for v, names in zip((aligner.a, aligner.b), aligner.names)]
    if not text or any(b"".join(names[i] for i in ids) != f" {text}".encode() for ids, names in tokens):
        return 0, 0, "", []
    ends = [dict(zip(np.cumsum([len(names[i]) for i in ids]).tolist(), range(1, len(ids) + 1))) for ids, names in tokens]
    (a, _), (b, _), groups, links, i, j = *tokens, [], [], 0, 0
    for end in sorted(ends[0].keys() & ends[1].keys()):
        to_a, to_b = ends[0][end], ends[1][end]
        groups.append(",".join(map(str, a[i:to_a])) + "|" + ",".join(map(str, b[j:to_b])))
        links.append((a[to_a - 1], b[to_b - 1]))
        i, j = to_a, to_b
    return len(a), len(b), ";".join(groups), links


def odd_texts():
    """Made-up texts with every kind of character next to every other."""
    rng = random.Random(1)
    return ["", None, " ", "x", "▁", "a" * 3000, " " * 30_000 + "x"] + ["".join(rng.choices(PARTS, k=rng.randint(1, 30))) for _ in range(800)]


def test_groups_and_links(aligner):
    texts = odd_texts()
    for text, found in zip(texts, aligner(texts)):
        links = [(int(x) >> 32, int(x) % 2**32) for x in found.links]
        assert (found.n_a, found.n_b, found.groups, links) == plain_alignment(aligner, text), text


def test_long_texts_are_cut_where_tokens_start_anew(aligner):
    rng = random.Random(2)
    text = " ".join("".join(rng.choices([p for p in PARTS if p != "▁"], k=5)) for _ in range(2000))
    for size in (1, 50, 977):
        blocks = list(token_alignment.text_blocks(text, size))
        assert " ".join(blocks) == text and len(blocks) > 5
        for vocabulary in (aligner.a, aligner.b):
            assert [i for block in blocks for i in vocabulary.encode(block)] == vocabulary.encode(text)


def test_counts_of_linked_pairs(spark, aligner):
    folder, texts = os.environ["TOKENIZER_DIR"], odd_texts()
    rows = [(i if i % 9 else None, t, "kept") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, links string").repartition(3)
    aligned = token_alignment.align_tokens(docs, os.path.join(folder, token_alignment.BYTE_VOCABULARY), os.path.join(folder, token_alignment.PIECE_VOCABULARY))
    scored = aligned.withColumn("score", token_alignment.link_scores(token_alignment.linked_pairs(aligned))).select("doc_id", "groups", "score.*").collect()
    plain = [plain_alignment(aligner, t) for t in texts]
    count = Counter(link for *_, links in plain for link in links)
    best = {}
    for (_, b), n in count.items():
        best[b] = max(n, best.get(b, 0))
    expected = Counter((row[0], groups, sum(count[x] == best[x[1]] for x in links), sum(count[x] for x in links)) for row, (*_, groups, links) in zip(rows, plain))
    assert Counter(map(tuple, scored)) == expected
    assert token_alignment.linked_pairs(aligned.where("false")).count() == 0
