"""Alignment of two tokenizers' tokens over the same texts.

Each text is tokenised as a whole by a byte-level vocabulary (A) and a piece
vocabulary (B).  Where both have a token that ends just before one that begins
with a space, the text is split.  The windows between these anchors are mostly
single words, so the alignment of a window is looked up by its token ids and
worked out only once.  Inside a window, tokens fall into groups wherever a
token of A and one of B end at the same byte; the two tokens are linked.

How often each pair of ids is linked in the whole corpus tells which token of
A stands for a token of B.  Of two linked tokens one has to be the end of the
other, so there are fewer different pairs than bytes in both vocabularies:
the table of pairs has a fixed bound and goes to every task.

Defined results for odd rows: a text that is null or empty, or that a
vocabulary cannot give back byte for byte, has no tokens, groups or links.
Names of special tokens in a text are plain text.  Rows without an id or with
the same id are aligned like any other.  A long text is cut before single
spaces, where both vocabularies start anew, so only its tokens are kept whole.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillroll.session import stored
from tillroll.sources.tables import read_table

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
BLOCK_CHARS = 1 << 20
ROWS = 1024
#: Known windows are forgotten when they take more memory than this; each counts its text and an entry.
KNOWN_BYTES = 200 << 20
ENTRY_BYTES = 180
OF_B = 1 << 31

#: How the byte-level vocabulary splits text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_CUT = re.compile(r"(?<=\S) (?=\S)")
_LONG_SPACE = re.compile(r"\s{20000}")
_BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")

ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, groups string, links array<long>, times array<long>"


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves and the others, in order, from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class Vocabulary:
    """Bytes of every token id, their lengths, and which tokens begin with a space."""

    def __init__(self, tokens: list[bytes]) -> None:
        self.tokens = pa.array(tokens, pa.large_binary())
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.spaced = np.array([t.startswith(b" ") for t in tokens])

    def gives(self, ids: np.ndarray, text: bytes) -> bool:
        return self.lengths[ids].sum() == len(text) and joined(self.tokens, ids)[0] == text


class ByteTokens(Vocabulary):
    """A byte-level vocabulary whose ids follow the order of its merges."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        byte, special = _byte_of_character(), {t["id"] for t in content["added_tokens"]}
        ranks = {bytes(map(byte.__getitem__, token)): i for token, i in content["model"]["vocab"].items() if i not in special}
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            tokens[i] = token
        super().__init__(tokens)
        self._encoder = tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._path = path

    def encode(self, text: str) -> list[int]:
        """Ids of a space and the text."""
        text = f" {text}"
        if _LONG_SPACE.search(text):  # more than the encoder's pattern can hold
            tokenizer = Tokenizer.from_file(self._path)
            tokenizer.encode_special_tokens = True
            return tokenizer.encode(text, add_special_tokens=False).ids
        return self._encoder.encode_ordinary(text)


class PieceTokens(Vocabulary):
    """A vocabulary of pieces that puts a space before the text."""

    def __init__(self, path: str) -> None:
        self._encoder = SentencePieceProcessor(model_file=path)
        pieces = map(self._encoder.id_to_piece, range(self._encoder.get_piece_size()))
        super().__init__([bytes.fromhex(b[1]) if (b := _BYTE_PIECE.fullmatch(p)) else p.replace("▁", " ").encode() for p in pieces])

    def encode(self, text: str) -> list[int]:
        """Ids of a space and the text."""
        return self._encoder.encode(text)


def text_blocks(text: str, size: int = BLOCK_CHARS) -> Iterator[str]:
    """A text in blocks of about ``size`` characters, without the single spaces between them."""
    start = 0
    while start < len(text):
        cut = _CUT.search(text, start + size)
        yield text[start : cut.start() if cut else len(text)]
        start = cut.end() if cut else len(text)


def joined(texts: pa.Array, at: np.ndarray) -> tuple[memoryview, np.ndarray]:
    """The chosen texts one after another, and where each begins and the last one ends."""
    chosen = texts.take(pa.array(at))
    bounds = np.frombuffer(chosen.buffers()[1], np.int64)[: len(at) + 1]
    return memoryview(chosen.buffers()[2] or b"").cast("B")[: bounds[-1]], bounds


def interleaved(a: np.ndarray, b: np.ndarray, cuts_a: np.ndarray, cuts_b: np.ndarray) -> np.ndarray:
    """Both arrays in one: a up to its first cut, b up to its first cut, a up to its second cut, and so on."""
    out = np.empty(len(a) + len(b), np.uint32)
    out[np.arange(len(a)) + np.repeat(np.append(0, cuts_b[:-1]), np.diff(cuts_a, prepend=0))] = a
    out[np.arange(len(b)) + np.repeat(cuts_a, np.diff(cuts_b, prepend=0))] = b
    return out


class Alignment(NamedTuple):
    """Tokens of A and of B, the groups as text, and the links in order."""

    n_a: int
    n_b: int
    groups: str
    links: np.ndarray


NOTHING = Alignment(0, 0, "", np.zeros(0, np.int64))


def _joined_parts(parts: list[Alignment]) -> Alignment:
    n_a, n_b, groups, links = zip(*parts)
    return Alignment(sum(n_a), sum(n_b), ";".join(groups), np.concatenate(links))


class Aligner(dict[bytes, str]):
    """Aligns texts; keeps the groups of known windows by their token ids, those of B marked by the highest bit."""

    def __init__(self, path_a: str, path_b: str) -> None:
        self.a, self.b = ByteTokens(path_a), PieceTokens(path_b)
        within = [f"{i}," for i in range(max(len(self.a.lengths), len(self.b.lengths)))]
        last = [[f"{i}{mark}" for i in range(len(within))] for mark in "|;"]
        self._names = pa.array(within + last[0] + last[1], pa.large_string())
        self._held = 0

    def _shared(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which tokens of A and which of B end together."""
        ends_a, ends_b = self.a.lengths[a].cumsum(), self.b.lengths[b].cumsum()
        in_a, in_b = np.zeros((2, ends_a[-1] + 1), bool)
        in_a[ends_a] = in_b[ends_b] = True
        return np.flatnonzero(in_b[ends_a]), np.flatnonzero(in_a[ends_b])

    def _learn(self, windows: list[bytes]) -> None:
        """Work out the groups of unknown windows."""
        ids = np.frombuffer(b"".join(windows), np.uint32)
        a, b, size = ids[ids < OF_B], ids[ids >= OF_B] - OF_B, len(self._names) // 3
        last_a, last_b = self._shared(a, b)
        a[last_a] += size
        b[last_b] += 2 * size
        text, bounds = joined(self._names, interleaved(a, b, last_a + 1, last_b + 1))
        cuts = bounds[np.cumsum([0, *map(len, windows)]) // 4].tolist()
        self.update(zip(windows, (str(text[i : j - 1], "ascii") for i, j in pairwise(cuts))))
        self._held += 4 * len(ids) + len(text) + ENTRY_BYTES * len(windows)

    def align(self, blocks: list[str]) -> Iterator[Alignment | None]:
        """The alignment of each block of text, none if a vocabulary cannot give it back."""
        of_a, of_b = ([np.array(encode(x), np.uint32) for x in blocks] for encode in (self.a.encode, self.b.encode))
        a, b, text = np.concatenate(of_a), np.concatenate(of_b), "".join(f" {x}" for x in blocks).encode()
        if not (self.a.gives(a, text) and self.b.gives(b, text)):
            for block in blocks if len(blocks) > 1 else ():
                yield from self.align([block])
            if len(blocks) == 1:
                yield None
            return
        at_a, at_b = self._shared(a, b)
        links = (a[at_a].astype(np.int64) << 32) + b[at_b]
        anchor = np.append(self.a.spaced[a[at_a[:-1] + 1]] & self.b.spaced[b[at_b[:-1] + 1]], True)
        cuts_a, cuts_b = at_a[anchor] + 1, at_b[anchor] + 1
        ids = interleaved(a, b + OF_B, cuts_a, cuts_b).tobytes()
        windows = [ids[i:j] for i, j in pairwise([0, *(4 * (cuts_a + cuts_b)).tolist()])]
        if self._held > KNOWN_BYTES:
            self.clear()
            self._held = 0
        groups = list(map(self.get, windows))
        if None in groups:
            self._learn(list({w for w, known in zip(windows, groups) if known is None}))
            groups = [known or self[w] for w, known in zip(windows, groups)]
        firsts = np.cumsum([0, *map(len, of_a)])
        of_window = pairwise(np.searchsorted(cuts_a, firsts, "right").tolist())
        of_link = pairwise(np.searchsorted(at_a, firsts).tolist())
        for x, y, (i, j), (k, m) in zip(of_a, of_b, of_window, of_link):
            yield Alignment(len(x), len(y), ";".join(groups[i:j]), links[k:m])

    def __call__(self, texts: list[str | None]) -> list[Alignment]:
        """The alignment of each text; long texts are aligned in blocks."""
        parts: list[list[Alignment | None]] = [[] for _ in texts]
        waiting: list[tuple[int, str]] = []

        def finish() -> None:
            for (row, _), found in zip(waiting, self.align([block for _, block in waiting]) if waiting else ()):
                parts[row].append(found)
            waiting.clear()

        size = 0
        for row, text in enumerate(texts):
            for block in text_blocks(text or ""):
                waiting.append((row, block))
                size += len(block)
                if size >= BLOCK_CHARS:
                    finish()
                    size = 0
        finish()
        return [NOTHING if not own or None in own else own[0] if len(own) == 1 else _joined_parts(own) for own in parts]


@cache
def aligner(path_a: str, path_b: str) -> Aligner:
    """One aligner for all tasks of a process, so that known windows stay known."""
    return Aligner(path_a, path_b)


def _align_task(path_a: str, path_b: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    names = [c.split()[0] for c in ALIGNED.split(", ")]

    def lists(values: list[np.ndarray]) -> pa.Array:
        ends = np.cumsum([0, *map(len, values)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(values), pa.int64()))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_texts = aligner(path_a, path_b)
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                part = batch.slice(at, ROWS)
                n_a, n_b, groups, links = zip(*of_texts(part.column("text").to_pylist()))
                different, times = zip(*(np.unique(own, return_counts=True) for own in links))
                counts = (pa.array(c, pa.int64()) for c in (n_a, n_b, list(map(len, links))))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *counts, pa.array(groups), lists(different), lists(times)], names=names)

    return align


def align_tokens(documents: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Per document the aligned groups of token ids, as ``a1,a2|b1;a3|b2``, and its different links.

    A link is the id in A times 2**32 plus the id in B; ``times`` says how often
    each occurs.  The paths are files that every executor can open.
    """
    return documents.select("doc_id", "text").mapInArrow(_align_task(path_a, path_b), ALIGNED)


def linked_pairs(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids is linked in the corpus; ``best`` pairs have the highest count of their id in B."""
    places = aligned.select(F.explode(F.arrays_zip("links", "times")).alias("x")).select("x.*")
    pairs = places.groupBy(F.col("links").alias("link")).agg(F.sum("times").alias("count"))
    of_b = Window.partitionBy(F.col("link").bitwiseAND(F.lit((1 << 32) - 1)))
    return pairs.withColumn("best", F.col("count") == F.max("count").over(of_b))


def link_scores(pairs: DataFrame) -> Column:
    """Of a document's links, how many are best pairs, and the sum of all their pairs' counts."""
    known = pairs.orderBy("link").toPandas()
    link, count, best = (known[c].to_numpy() for c in ("link", "count", "best"))

    @F.arrow_udf(T.StructType([T.StructField("n_best", T.LongType()), T.StructField("count_sum", T.LongType())]))
    def score(links: pa.Array, times: pa.Array) -> pa.Array:
        ends = np.concatenate([[0], np.cumsum([len(x) for x in links])]) if len(links) else np.zeros(1, np.int64)
        at, often = np.searchsorted(link, links.flatten().to_numpy()), times.flatten().to_numpy()
        total = lambda values: np.diff(np.concatenate([[0], np.cumsum(values)])[ends])
        return pa.StructArray.from_arrays([pa.array(total(often * best[at])), pa.array(total(often * count[at]))], ["n_best", "count_sum"])

    return score("links", "times")


def document_token_alignment(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document, how its tokens in both vocabularies line up; the folder defaults to ``TOKENIZER_DIR``."""
    paths = (os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name) for name in (BYTE_VOCABULARY, PIECE_VOCABULARY))
    aligned = align_tokens(read_table(spark, root, "documents"), *paths)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = stored(aligned.withColumn("groups_sha256", digest).drop("groups"))
    scored = aligned.withColumn("score", link_scores(linked_pairs(aligned)))
    return scored.select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "score.n_best", "score.count_sum", "groups_sha256")
