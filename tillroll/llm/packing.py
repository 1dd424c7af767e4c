"""Packing of tokenised examples into training sequences under several limits at once.

A sequence may hold a number of tokens, of segments (pieces of examples) and
of tokens that bear a loss.  Each task packs the examples it reads, a pool at
a time, by the dot-product heuristic for vector bins: of the examples that
fit, the one whose demands agree best with the room left is placed next.  If
none fits, the best one is cut to fill the sequence.  The last tokens of a
task are dealt to sequences whose lengths are powers of two, which need no
padding.  No example leaves its task, so nothing is shuffled.

Defined results for odd rows: a null text is an empty one and yields only the
end token; a null prompt is empty; rows without an id or with the same id are
packed like any other; an empty table gives an empty result.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm.text_arrays import word_blocks
from tillroll.sources.tables import read_table

END_TOKEN = 1
POOL = 512
CACHED_WORDS = 1_000_000
TOKENIZER_FILE = "word_bpe_49k.json"
SPECIAL = b"<|"

_STOP = re.compile(rb"[.,](?<=[a-z].)(?=\s)")

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, loss_tokens long, sequence_id long, offset long"


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 2048
    segments: int = 512
    loss_tokens: int = 2048

    def array(self) -> np.ndarray:
        return np.array([self.tokens, self.segments, self.loss_tokens], float)


@dataclass
class Example:
    """The tokens of an example from ``start`` on; those before ``prompt`` bear no loss."""

    doc_id: int | None
    ids: bytes
    prompt: int
    start: int = 0

    @property
    def total(self) -> int:
        return len(self.ids) // 4

    def loss(self, length: int) -> int:
        return max(0, self.start + length - max(self.start, self.prompt))

    def demand(self) -> tuple[int, int, int]:
        left = self.total - self.start
        return left, 1, self.loss(left)

    def fitting(self, room: np.ndarray) -> int:
        """How many of the next tokens fit into the room (tokens, segments, loss tokens)."""
        silent = max(0, self.prompt - self.start)
        return int(min(self.total - self.start, room[0], silent + room[2])) if room[1] >= 1 else 0


class WordTokenizer(dict[bytes, bytes]):
    """Token ids of texts as little-endian 32-bit numbers.

    Tokens never span white space or the end of a run of letters, and case is
    ignored, so the ids of a word are the same wherever it stands.  Each word
    is encoded once and kept; when too many are kept, the older half goes.
    """

    def __init__(self, path: str) -> None:
        self._tokenizer = Tokenizer.from_file(path)

    def __missing__(self, word: bytes) -> bytes:
        ids = self[word] = np.array(self._tokenizer.encode(word.decode(), add_special_tokens=False).ids, "<u4").tobytes()
        return ids

    def __call__(self, text: str) -> bytes:
        raw, ids = text.encode(), []
        if SPECIAL not in raw:  # their names are matched with case
            raw = raw.lower()
        for block in word_blocks(raw):
            if len(self) > CACHED_WORDS:
                for word in list(islice(self, CACHED_WORDS // 2)):
                    del self[word]
            ids.append(b"".join(map(self.__getitem__, _STOP.sub(rb" \g<0>", block).split())))
        return b"".join(ids)


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for all tasks of a process, so that known words stay known."""
    return WordTokenizer(path)


class _Packer:
    """Fills sequences from a pool of examples and keeps the finished pieces as rows."""

    def __init__(self, limits: Limits, first_sequence: int) -> None:
        self.limits, self.sequence = limits.array(), first_sequence
        self.pool: list[Example] = []
        self.rows: list[tuple] = []

    def _place(self, example: Example, length: int, offset: int) -> None:
        a, b = example.start, example.start + length
        crc = zlib.crc32(memoryview(example.ids)[4 * a : 4 * b])
        self.rows.append((example.doc_id, a, length, crc, example.total, example.loss(length), self.sequence, offset))
        example.start = b

    def add(self, example: Example) -> None:
        """Cut full sequences off a long example; the rest waits in the pool."""
        while (length := example.fitting(self.limits)) < example.total - example.start:
            self._place(example, length, 0)
            self.sequence += 1
        self.pool.append(example)

    def pack(self, last: bool = False) -> None:
        """Fill sequences until the pool cannot fill another, or to the end if it is the last pool."""
        if not self.pool:
            return
        demand = np.array([e.demand() for e in self.pool], float) / self.limits
        weight, waiting = demand.mean(axis=0), np.ones(len(self.pool), bool)
        while (demand[waiting].sum(axis=0) >= 1).any():
            room, offset = self.limits.copy(), 0
            while waiting.any() and room[:2].min() >= 1:
                share = room / self.limits
                value = np.where(waiting, demand @ (weight * share), -1.0)
                fits = (demand <= share + 1e-12).all(axis=1) & waiting
                at = int(np.where(fits, value, -1.0).argmax() if fits.any() else value.argmax())
                length = self.pool[at].fitting(room)
                if not length:
                    break
                loss = self.pool[at].loss(length)
                self._place(self.pool[at], length, offset)
                room, offset = room - (length, 1, loss), offset + length
                demand[at] = np.array(self.pool[at].demand()) / self.limits
                waiting[at] = self.pool[at].start < self.pool[at].total
            self.sequence += 1
        self.pool = [e for e, left in zip(self.pool, waiting) if left]
        if last:
            self._finish()

    def _finish(self) -> None:
        """The rest fits into one sequence: deal it to lengths that are powers of two."""
        left = sum(e.total - e.start for e in self.pool)
        room = offset = 0
        for example in self.pool:
            while example.start < example.total:
                if not room:
                    room, offset = 1 << (left.bit_length() - 1), 0
                    left -= room
                length = min(room, example.total - example.start)
                self._place(example, length, offset)
                room, offset = room - length, offset + length
                self.sequence += not room
        self.pool = []

    def batch(self) -> pa.RecordBatch:
        names = [c.split()[0] for c in PIECES.split(", ")]
        columns = list(zip(*self.rows)) or [()] * len(names)
        self.rows = []
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)


def _pack_task(tokenizer_path: str, limits: Limits) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    end = np.array([END_TOKEN], "<u4").tobytes()

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, packer = word_tokenizer(tokenizer_path), _Packer(limits, TaskContext.get().partitionId() << 33)
        for batch in batches:
            for doc_id, prompt, text in zip(*(batch.column(k) for k in range(3))):
                before = tokens(prompt.as_py() or "")
                packer.add(Example(doc_id.as_py(), before + tokens(text.as_py() or "") + end, len(before) // 4))
                if len(packer.pool) >= POOL:
                    packer.pack()
                    yield packer.batch()
        packer.pack(last=True)
        yield packer.batch()

    return pack_batches


def pack_examples(examples: DataFrame, tokenizer_path: str, limits: Limits = Limits()) -> DataFrame:
    """One row per piece of an example: where it was cut from, and its place in a sequence.

    ``examples`` has columns doc_id and text, and may have a prompt, whose
    tokens come first and bear no loss.  ``tokenizer_path`` is a file that
    every executor can open.
    """
    prompt = F.col("prompt") if "prompt" in examples.columns else F.lit(None).cast("string")
    return examples.select("doc_id", prompt.alias("prompt"), "text").mapInArrow(_pack_task(tokenizer_path, limits), PIECES)


def pack_documents(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack whole documents, every token of which bears a loss; the folder defaults to ``TOKENIZER_DIR``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack_examples(documents.select("doc_id", "text"), path)


def document_packing(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces and their places in sequences of at most 2048 tokens."""
    return pack_documents(read_table(spark, root, "documents"))
