"""Licence notices of families that differ in a word or two."""

import random

import pyarrow as pa
import pytest

from tillroll.llm import licences

NOTICES = {
    "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation": "lgpl",
    "Licensed under the GNU Lesser General Public License, version 2.1.": "lgpl",
    "Licensed under the GNU Affero General Public License, version 3.": "agpl",
    "Licensed under the GNU General Public License, version 2.": "gpl",
    "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.": "cc-by-nd",
    "Licensed under CC BY-NC-SA 4.0.": "cc-by-nc-sa",
    "Licensed under CC BY-NC 4.0.": "cc-by-nc",
    "Licensed under CC BY 4.0.": "cc-by",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice appears": "isc",
    "// SPDX-License-Identifier: MIT": "mit",
    "# SPDX-License-Identifier: LGPL-2.1-or-later": "lgpl",
    "SPDX-License-Identifier: GPL-3.0-only": "gpl",
    "SPDX-License-Identifier: CC-BY-ND-4.0": "cc-by-nd",
    "The MIT License (MIT)": "mit",
    "SPDX-License-Identifier: Unheard-Of-1.0": None,
    "You need a license to fish in this lake, and the general public knows it.": None,
}


@pytest.fixture(scope="module")
def scan():
    """A scanner that has learnt from made-up ordinary paragraphs."""
    rng = random.Random(2)
    words = "the and of lake house under public general free water with this work may not for any person file river use".split()
    ordinary = [" ".join(rng.choices(words, k=8) + [f"w{rng.randrange(999)}" for _ in range(rng.randint(1, 30))]) for _ in range(600)]
    return licences._scan(licences.train(ordinary))


def test_every_notice_has_its_family(scan):
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(len(NOTICES))), "text": list(NOTICES)})
    found = {r["doc_id"]: r["licence"] for r in next(scan(iter([batch]))).to_pylist()}
    assert {text: found.get(i) for i, text in enumerate(NOTICES)} == NOTICES
