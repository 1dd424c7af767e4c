"""Licence notices in documents: a trained paragraph classifier, confirmed by comparison with templates.

A logistic regression over hashed single words and word pairs tells the
licence families from ordinary text.  It learns from variations of the notices
in ``NOTICES`` and from a bounded sample of the corpus's own paragraphs, which
make up the class of unknown text.  A paragraph is a notice only if its
probability exceeds what held-out ordinary paragraphs reach, and if it
contains most of the word pairs of one of the notices.  The closest of these
names the family.  Some families differ in a word or two, such as "Lesser", so
a notice also needs the ``TELLING`` words that it has.

Paragraphs are lines.  A notice may also be wrapped over several lines: a
passage across line ends that holds most of a notice's word pairs, and little
else, is judged like a line of its own, however it is wrapped.  It is reported
with its first line's number and the text of all its lines.

Defined results for odd rows: a null or empty text has
no notices; an empty table gives an empty result; repeated rows are reported
each; without any ordinary paragraph the probability must exceed one half.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import text_arrays as ta
from tillroll.sources.tables import read_table

#: Usual wordings by which texts state their licence, by family.
NOTICES = {
    "agpl": (
        "Licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
        "SPDX-License-Identifier: AGPL",
    ),
    "apache": (
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "bsd": (
        "Released under the BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "SPDX-License-Identifier: BSD",
    ),
    "cc-by": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "SPDX-License-Identifier: CC-BY-4.0",
    ),
    "cc-by-nc": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "SPDX-License-Identifier: CC-BY-NC-4.0",
    ),
    "cc-by-nc-nd": (
        "Licensed under CC BY-NC-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
        "SPDX-License-Identifier: CC-BY-NC-ND-4.0",
    ),
    "cc-by-nc-sa": (
        "Licensed under CC BY-NC-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
        "SPDX-License-Identifier: CC-BY-NC-SA-4.0",
    ),
    "cc-by-nd": (
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
        "SPDX-License-Identifier: CC-BY-ND-4.0",
    ),
    "cc-by-sa": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "SPDX-License-Identifier: CC-BY-SA-4.0",
    ),
    "gpl": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
        "SPDX-License-Identifier: GPL",
    ),
    "isc": (
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        "SPDX-License-Identifier: ISC",
    ),
    "lgpl": (
        "Licensed under the GNU Lesser General Public License, version 3.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
        "SPDX-License-Identifier: LGPL",
    ),
    "mit": (
        "Released under the MIT License.",
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction',
        "SPDX-License-Identifier: MIT",
        "The MIT License (MIT)",
    ),
    "mpl": (
        "Licensed under the Mozilla Public License, version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ),
}
#: Words that set a family apart from those with almost the same notices; a notice that has one is found only with it.
TELLING = "affero agpl apache bsd gpl isc lesser lgpl mit mozilla mpl nc nd noncommercial noderivatives sa sharealike"
UNKNOWN = "unknown"

FEATURES = 1 << 14
ORDINARY_PARAGRAPHS = 10_000
MAX_SAMPLE_CHARS = 2_000
LESSON_PARAGRAPHS = 500
MIN_SHARED_PAIRS = 0.6
MATCHES = "doc_id long, line long, licence string, probability double, shared double, text string"

_WORD_BYTES = ta.byte_flags("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789")
_WORD_BYTES[128:] = True


@dataclass
class Paragraphs:
    """Lines of a piece with the hashes of their words and word pairs.

    ``across`` has the pairs as they are if line ends are taken for spaces.
    """

    owner: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    words: np.ndarray
    first_word: np.ndarray
    pairs: np.ndarray
    across: np.ndarray

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum of the weights of each line's words and pairs (a pair stands where it begins)."""
        slot = lambda hashes: (hashes & np.uint64(FEATURES - 1)).astype(np.int64)
        total = np.zeros((len(self.words) + 1, weights.shape[1]))
        np.cumsum(weights[slot(self.words)] + weights[slot(self.pairs)], axis=0, out=total[1:])
        return total[self.first_word[1:]] - total[self.first_word[:-1]]

    def word_set(self, line: int) -> set[int]:
        return set(self.words[self.first_word[line] : self.first_word[line + 1]].tolist())

    def pair_set(self, line: int) -> set[int]:
        return set(self.pairs[self.first_word[line] : self.first_word[line + 1] - 1].tolist())


def paragraphs(piece: ta.Texts) -> Paragraphs:
    piece = piece.lowered()
    owner, starts, ends = piece.lines()
    _, word_starts, word_ends = piece.spans(_WORD_BYTES[piece.data])
    words = piece.span_hashes(word_starts, word_ends)
    first = np.concatenate([np.searchsorted(word_starts, starts), [len(words)]])
    following = np.zeros(len(words), np.uint64)
    following[:-1] = words[1:]
    across = ta.mix(words * np.uint64(3) + following)
    following[first[1:][first[1:] > 0] - 1] = 0  # the last word of a line has no pair
    return Paragraphs(owner, starts, ends, words, first, ta.mix(words * np.uint64(3) + following), across)


@dataclass(frozen=True)
class Model:
    families: list[str]
    weights: np.ndarray
    bias: np.ndarray
    least: float
    notices: dict[str, list[set[int]]]
    needed: dict[str, list[set[int]]]

    def closest(self, pairs: set[int], words: set[int]) -> tuple[str, float] | None:
        """Family of the notice that is most like a paragraph, and the share of the notice found in it."""
        found = []
        for family, notices in self.notices.items():
            for notice, needed in zip(notices, self.needed[family]):
                both = len(pairs & notice)
                if both >= MIN_SHARED_PAIRS * len(notice) and needed <= words:
                    found.append((both / len(pairs | notice), family, both / len(notice)))
        return max(found)[1:] if found else None

    def probabilities(self, lines: Paragraphs) -> np.ndarray:
        length = np.sqrt(np.maximum(1, np.diff(lines.first_word)))[:, None]
        scores = lines.sums(self.weights) / length + self.bias
        odds = np.exp(scores - scores.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)


def _variations(rng: np.random.Generator, copies: int = 60) -> tuple[list[str], list[str]]:
    """Notices with words dropped and ordinary beginnings, and their families."""
    texts, families = [], []
    for family, notices in NOTICES.items():
        for notice in notices:
            words = np.array(notice.split())
            for k in range(copies):
                kept = words[rng.random(len(words)) >= 0.1 * (k % 3)]
                texts.append(" ".join(kept if len(kept) > 2 else words))
                families.append(family)
    return texts, families


@dataclass
class Lesson:
    """Paragraphs that one step of the training learns from: all variations of the notices and some ordinary ones."""

    lines: Paragraphs
    share: np.ndarray
    scale: np.ndarray
    line_of: np.ndarray
    slots: list[np.ndarray]

    @classmethod
    def of(cls, texts: list[str], classes: list[int], number: int) -> Lesson:
        """Every class weighs the same, however many of the texts it has."""
        lines = paragraphs(next(ta.pieces(pa.array([" ".join(t.split()) or "-" for t in texts]), 1 << 40)))
        target = np.eye(number)[classes]
        counts = np.diff(lines.first_word)
        slots = [(h & np.uint64(FEATURES - 1)).astype(np.int64) for h in (lines.words, lines.pairs)]
        share = target / target.sum(axis=0).clip(1) / number
        return cls(lines, share, 1 / np.sqrt(np.maximum(1, counts))[:, None], np.repeat(np.arange(len(counts)), counts), slots)

    def improve(self, model: Model) -> None:
        error = self.share - self.share.sum(axis=1, keepdims=True) * model.probabilities(self.lines)
        pull = (error * self.scale)[self.line_of]
        for slot in self.slots:
            for k in range(pull.shape[1]):
                model.weights[:, k] += 20 * np.bincount(slot, pull[:, k], FEATURES)
        model.bias[:] += error.sum(axis=0)


def train(ordinary: list[str], steps: int = 200) -> Model:
    """Fit the classifier on variations of the notices and on ordinary paragraphs, a third of which calibrate it.

    The steps take turns with the ordinary paragraphs, about ``LESSON_PARAGRAPHS`` each.
    """
    texts, families = _variations(np.random.default_rng(7))
    learned, held_out = ordinary[: 2 * len(ordinary) // 3], ordinary[2 * len(ordinary) // 3 :]
    names = [*NOTICES, UNKNOWN]
    known = [names.index(f) for f in families]
    turns = max(1, len(learned) // LESSON_PARAGRAPHS)
    lessons = [Lesson.of(texts + part, known + [len(NOTICES)] * len(part), len(names)) for part in (learned[k::turns] for k in range(turns))]
    model = Model(names, np.zeros((FEATURES, len(names))), np.zeros(len(names)), 0.5, {}, {})
    for step in range(steps):
        lessons[step % turns].improve(model)
    least = 0.5
    if held_out:
        ordinary_lines = paragraphs(next(ta.pieces(pa.array([" ".join(t.split()) or "-" for t in held_out]), 1 << 40)))
        least = max(least, float(np.quantile(1 - model.probabilities(ordinary_lines)[:, -1], 0.999)))
    return Model(names, model.weights.astype(np.float32), model.bias, min(least, 0.9), *_known_notices())


def _known_notices() -> tuple[dict[str, list[set[int]]], dict[str, list[set[int]]]]:
    """Word pairs of every notice, and its telling words."""
    telling = paragraphs(next(ta.pieces(pa.array([TELLING])))).word_set(0)
    pairs, needed = {}, {}
    for family, notices in NOTICES.items():
        found = paragraphs(next(ta.pieces(pa.array(notices))))
        pairs[family] = [found.pair_set(k) for k in range(len(notices))]
        needed[family] = [found.word_set(k) & telling for k in range(len(notices))]
    return pairs, needed


def _wrapped(lines: Paragraphs, notices: dict[str, list[set[int]]], taken: set[int]) -> list[tuple[int, int, int, int]]:
    """Passages over several lines that hold most of a notice: first and last line, first word and end; the fullest first.

    A passage stays within lines that follow each other, have words and are not ``taken``.
    """
    listed = np.array(sorted(set().union(*(pairs for own in notices.values() for pairs in own))), np.uint64)
    flags = np.zeros(1 << 16, bool)
    flags[(listed >> np.uint64(48)).astype(int)] = True
    hits = np.flatnonzero(flags[(lines.across >> np.uint64(48)).astype(np.int64)])
    hits = hits[np.isin(lines.across[hits], listed)]
    line_of = lambda words: np.searchsorted(lines.first_word, words, "right") - 1
    broken = np.ones(len(lines.starts), bool)
    broken[1:] = (lines.starts[1:] != lines.ends[:-1] + 1) | (lines.owner[1:] != lines.owner[:-1])
    apart = np.diff(lines.first_word) == 0
    apart[list(taken)] = True
    run = np.cumsum(broken | apart | np.concatenate([[False], apart[:-1]]))
    hits = hits[hits + 1 < len(lines.words)]
    hits = hits[run[line_of(hits)] == run[line_of(hits + 1)]]
    found = []
    for notice in (pairs for own in notices.values() for pairs in own):
        at = hits[np.isin(lines.across[hits], np.array(list(notice), np.uint64))]
        least, most = int(np.ceil(MIN_SHARED_PAIRS * len(notice) - 1e-9)), int(len(notice) / MIN_SHARED_PAIRS)
        near = np.flatnonzero(at[least - 1 :] - at[: max(0, len(at) - least + 1)] < most)
        for k in near.tolist():
            own = at[k : np.searchsorted(at, at[k] + most)]
            own = own[run[line_of(own)] == run[line_of(own[0])]]
            shared = len(set(lines.across[own].tolist())) / len(notice)
            first, last = int(line_of(own[0])), int(line_of(own[-1] + 1))
            if shared >= MIN_SHARED_PAIRS and first < last:
                found.append((-shared * len(notice), last - first, first, last, int(own[0]), int(own[-1]) + 2))
    return [passage[2:] for passage in sorted(found)]


def _scan(model: Model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def judge(lines: Paragraphs) -> Iterator[tuple[int, str, float, float]]:
        """Number, family, probability and share of the notice of every line that is one."""
        chance = 1 - model.probabilities(lines)[:, -1]
        for line in np.flatnonzero(chance >= model.least).tolist():
            if closest := model.closest(lines.pair_set(line), lines.word_set(line)):
                yield line, closest[0], float(chance[line]), closest[1]

    def of_piece(piece: ta.Texts, ids: pa.Array) -> Iterator[tuple]:
        lines = paragraphs(piece)
        if not len(lines.starts):
            return
        found = [(line, line, *verdict) for line, *verdict in judge(lines)]
        taken = {line for line, *_ in found}
        for first, last, start, end in _wrapped(lines, model.notices, taken):
            if taken.isdisjoint(range(first, last + 1)):
                passage = Paragraphs(lines.owner[:1], lines.starts[:1], lines.ends[:1], lines.words[start:end], np.array([0, end - start]), lines.across[start:end], lines.across[start:end])
                for _, *verdict in judge(passage):
                    found.append((first, last, *verdict))
                    taken.update(range(first, last + 1))
        for first, last, *verdict in sorted(found):
            text, a, b = int(lines.owner[first]), int(lines.starts[first]), int(lines.ends[last])
            number = int(np.count_nonzero(piece.data[piece.bounds[text] : a] == 10))
            yield ids[piece.first_row + text].as_py(), number, *verdict, piece.data[a:b].tobytes().decode()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.float64(), pa.float64(), pa.string()]
        for batch in batches:
            rows = [row for piece in ta.pieces(batch.column("text")) for row in of_piece(piece, batch.column("doc_id"))]
            columns = list(zip(*rows)) or [()] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=[c.split()[0] for c in MATCHES.split(", ")])

    return scan


def ordinary_paragraphs(documents: DataFrame, most: int = ORDINARY_PARAGRAPHS) -> list[str]:
    """At most ``most`` of all paragraphs without the word licence, chosen by hash; of long ones the beginning.

    Paragraphs are first thinned out to about that number, so what the tasks
    send to the driver does not grow with the corpus.
    """
    lines = documents.select(F.explode(F.split("text", "\n")).alias("line")).where(F.length("line") > 0)
    plain = lines.where(~F.lower("line").rlike("licen[cs]e")).select(F.substring("line", 1, MAX_SAMPLE_CHARS).alias("line"))
    slot, slots = F.pmod(F.xxhash64("line"), F.lit(1 << 40)), 1 << 40
    share = min(1.0, 1.2 * most / max(1, plain.count()))
    return [row["line"] for row in plain.where(slot < int(share * slots)).orderBy(slot, "line").limit(most).collect()]


def licence_notices(documents: DataFrame) -> DataFrame:
    """One row per licence notice: document, line number from 0, family, probability and share of the notice found."""
    model = train(ordinary_paragraphs(documents))
    return documents.select("doc_id", "text").mapInArrow(_scan(model), MATCHES)


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Every licence notice in the documents."""
    return licence_notices(read_table(spark, root, "documents"))
