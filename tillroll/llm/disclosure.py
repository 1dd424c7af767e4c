"""Personal data in texts, and the terms that give it away.

Email and IP addresses, card and phone numbers are found by their form.  A
term that mostly occurs in texts with such an entity can still reveal it, so
the corpus is asked how much each term tells: the pointwise mutual information
of term and entity over whole texts, as a share of the entity's own
information.  A share of 1 means that the term occurs only with the entity.
Terms that exceed the threshold are marked for removal wherever they occur,
also in texts without the entity.

The evidence has to be more than chance.  Counts are smoothed as if
``PRIOR_TEXTS`` more texts had the term and held the entity no more often than
the corpus does.  And a term counts only if, by the lower
end of a confidence interval, more than ``MIN_SHARE`` of the texts with the term
have the entity.  So a word that one text alone has is kept, and two texts that
share a nickname and a number are enough, in a corpus of any size.  Copies of a
text count as one text.

All counts cover the whole corpus.  Texts are searched for terms with a table of
slots that has a fixed size; terms that share a slot are told apart afterwards.

Defined results for odd rows: a null or empty text has no spans; rows are told
apart by id and text, so a repeated id does no harm.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm import text_arrays as ta
from tillroll.session import materialize
from tillroll.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
TERM = "term"
PRIOR_TEXTS = 2
MIN_SHARE = 0.5
MAX_DISCLOSURE = 0.8
SLOTS = 1 << 24

LOCAL_PART = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(rb"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_AT = re.compile(rb"@")
_IP = re.compile(rb"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(rb"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(rb"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(rb"[^0-9]+")

#: Terms are runs of ASCII letters, digits and all characters beyond ASCII.
_TERM_BYTES = ta.byte_flags("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789")
_TERM_BYTES[128:] = True


def passes_luhn(digits: bytes) -> bool:
    """Checksum of card numbers: every second digit from the right counts double, less 9 if above 9."""
    values = [d - 48 for d in reversed(digits)]
    return (sum(values[::2]) + sum(2 * v - 9 * (v > 4) for v in values[1::2])) % 10 == 0


def _emails(text: bytes) -> Iterator[tuple[int, int]]:
    low = last = 0
    for at in _AT.finditer(text):
        local = text[max(low, last) : at.start()]
        start = at.start() - len(local) + len(local.rstrip(LOCAL_PART))
        domain = _DOMAIN.match(text, at.start()) if start < at.start() else None
        low = at.end()
        if domain:
            last = domain.end()
            yield start, last


def personal_spans(text: bytes) -> list[tuple[int, int, int]]:
    """Start, number of the kind and end of every item found, in bytes and in order."""
    found = [(a, 0, b) for a, b in _emails(text)]
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(int(p.lstrip(b"0")[:4] or 0) <= 255 for p in m[0].split(b"."))]
    for kind, pattern, least, most in ((2, _CARD, 12, 19), (3, _PHONE, 9, 15)):
        for m in pattern.finditer(text):
            digits = _NOT_DIGITS.sub(b"", m[0])
            if least <= len(digits) <= most and (kind == 3 or passes_luhn(digits)):
                found.append((m.start(), kind, m.end()))
    return sorted(found)


SPAN = T.StructType([T.StructField("start", T.LongType()), T.StructField("kind", T.IntegerType()), T.StructField("end", T.LongType())])
FOUND = T.StructType([T.StructField("spans", T.ArrayType(SPAN)), *(T.StructField(n, T.ArrayType(T.LongType())) for n in ("entities", "terms"))])
PLACES = "row long, term long, start long, end long"


def _characters(data: np.ndarray) -> np.ndarray:
    """Number of characters before each byte."""
    return np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])


def _inspect(text: bytes) -> dict[str, list]:
    """Spans of personal data in characters, and the different entities and terms of a text that has any."""
    spans = personal_spans(text)
    if not spans:
        return {"spans": [], "entities": [], "terms": []}
    data = np.frombuffer(text, np.uint8)
    chars = _characters(data)
    lowered = ta.Texts(data, np.array([0, len(data)]), 0).lowered()
    _, starts, ends = lowered.spans(_TERM_BYTES[lowered.data])
    entities = lowered.span_hashes(np.array([s[0] for s in spans]), np.array([s[2] for s in spans]))
    different = lambda hashes: np.unique(hashes).view(np.int64).tolist()
    return {
        "spans": [{"start": int(chars[a]), "kind": k, "end": int(chars[b])} for a, k, b in spans],
        "entities": different(entities),
        "terms": different(lowered.span_hashes(starts, ends)),
    }


@F.arrow_udf(FOUND)
def inspect(texts: pa.Array) -> pa.Array:
    span = pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())])
    kinds = pa.struct([("spans", pa.list_(span)), ("entities", pa.list_(pa.int64())), ("terms", pa.list_(pa.int64()))])
    return pa.array([_inspect((t.as_py() or "").encode()) for t in texts], kinds)


def _used_slots(terms: DataFrame) -> np.ndarray:
    """One bit per slot, set if a term falls into it, as bytes."""
    word = F.shiftright(F.col("term").bitwiseAND(F.lit(SLOTS - 1)), 6).alias("word")
    bits = terms.groupBy(word).agg(F.expr("bit_or(shiftleft(1L, cast(term & 63 AS int)))").alias("bits")).toPandas()
    words = np.zeros(SLOTS // 64, np.int64)
    words[bits["word"].to_numpy(np.int64)] = bits["bits"].to_numpy(np.int64)
    return words.view(np.uint8)


def _terms_in(batches: Iterator[pa.RecordBatch], slots: np.ndarray) -> Iterator[tuple[pa.RecordBatch, ta.Texts, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per piece of the texts, the terms whose slot is used: hash, text number, start and end."""
    used = np.unpackbits(slots, bitorder="little").view(bool)
    for batch in batches:
        for piece in ta.pieces(batch.column("text")):
            lowered = piece.lowered()
            owner, starts, ends = lowered.spans(_TERM_BYTES[lowered.data])
            terms = lowered.span_hashes(starts, ends)
            hit = used[(terms & np.uint64(SLOTS - 1)).astype(np.int64)]
            yield batch, piece, terms[hit], owner[hit], starts[hit], ends[hit]


def _count_terms(slots: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per piece, in how many texts each term occurs whose slot is used."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, terms, owner, _, _ in _terms_in(batches, slots):
            order = np.argsort(terms, kind="stable")
            terms, owner = terms[order], owner[order]
            first = np.ones(len(terms), bool)
            first[1:] = (terms[1:] != terms[:-1]) | (owner[1:] != owner[:-1])
            terms, texts = np.unique(terms[first], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(texts)], names=["term", "n"])

    return count


def _find_terms(slots: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows of ``PLACES``, in characters, for the terms outside personal data whose slot is used."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, piece, terms, owner, starts, ends in _terms_in(batches, slots):
            free = np.ones(len(terms), bool)
            for text in np.unique(owner).tolist():
                at = int(piece.bounds[text])
                for start, _, end in personal_spans(piece.data[at : piece.bounds[text + 1]].tobytes()):
                    free[np.searchsorted(ends, at + start, "right") : np.searchsorted(starts, at + end)] = False
            chars = _characters(piece.data)
            before = chars[piece.bounds[owner[free]]]
            rows = batch.column("row").to_numpy()[piece.first_row + owner[free]]
            columns = rows, terms[free].view(np.int64), chars[starts[free]] - before, chars[ends[free]] - before
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=[c.split()[0] for c in PLACES.split(", ")])

    return find


def least_share(hits: Column, texts: Column) -> Column:
    """What share of all such texts has the entity at least, if ``hits`` of these texts have it: the lower end of Wilson's interval, one deviation wide."""
    share, weight = hits / texts, 1 + 1 / texts
    return (share + 1 / (2 * texts) - F.sqrt(share * (1 - share) / texts + 1 / (4 * texts * texts))) / weight


def disclosing_terms(documents: DataFrame, found: DataFrame, max_disclosure: float = MAX_DISCLOSURE) -> DataFrame:
    """Terms that give some entity away.

    Entities that occur in the same texts are told by the same terms, so they
    are judged once.
    """
    texts = materialize(
        found.where(F.size("entities") > 0).groupBy("same").agg(F.count("*").alias("copies"), F.first("entities").alias("entities"), F.first("terms").alias("terms"))
    )
    places = texts.select("same", "copies", F.explode("entities").alias("entity"))
    entities = places.groupBy("entity").agg(F.sum("copies").alias("with_entity"), F.bit_xor("same").alias("places"))
    groups = places.join(entities, "entity").select("same", "places", "with_entity").distinct()
    pairs = (
        texts.join(groups, "same")
        .select("places", "with_entity", "copies", F.explode("terms").alias("term"))
        .groupBy("places", "with_entity", "term")
        .agg(F.count("*").alias("seen"), F.sum("copies").alias("together"))
    )
    slots = _used_slots(texts.select(F.explode("terms").alias("term")))
    counts = documents.select("text").mapInArrow(_count_terms(slots), "term long, n long").groupBy("term").agg(F.sum("n").alias("with_term"))
    total = F.lit(float(documents.count()))
    usual = F.col("with_entity") / total
    with_term = F.col("seen") * F.col("with_term") / F.col("together")
    given_term = (F.col("seen") + PRIOR_TEXTS * usual) / (with_term + PRIOR_TEXTS)
    informs = (F.col("with_entity") < total) & (F.log(given_term / usual) >= -max_disclosure * F.log(usual))
    return pairs.join(counts, "term").where((least_share(F.col("seen"), with_term) > MIN_SHARE) & informs).select("term").distinct()


def find_disclosures(documents: DataFrame, max_disclosure: float = MAX_DISCLOSURE) -> DataFrame:
    """``personal`` and ``revealing`` spans (start, kind, end in characters) of every document's text."""
    row = F.xxhash64("doc_id", "text").alias("row")
    found = materialize(documents.select("doc_id", row, F.xxhash64("text").alias("same"), inspect("text").alias("found")).select("doc_id", "row", "same", "found.*"))
    terms = materialize(disclosing_terms(documents, found, max_disclosure))
    revealing = (
        documents.select(row, "text")
        .mapInArrow(_find_terms(_used_slots(terms)), PLACES)
        .join(terms, "term", "left_semi")
        .groupBy("row")
        .agg(F.array_sort(F.collect_set(F.struct("start", F.lit(len(KINDS)).alias("kind"), "end"))).alias("revealing"))
    )
    nothing = F.array().cast(T.ArrayType(SPAN))
    return found.join(revealing, "row", "left").select("doc_id", "row", F.col("spans").alias("personal"), F.coalesce("revealing", nothing).alias("revealing"))


def sanitise(documents: DataFrame, max_disclosure: float = MAX_DISCLOSURE) -> DataFrame:
    """The documents with personal data generalised to its kind, as ``[email]``, and revealing terms removed."""
    spans = F.array_sort(F.concat("personal", "revealing"))
    found = find_disclosures(documents, max_disclosure).select("row", spans.alias("spans")).dropDuplicates(["row"])
    text, spans = F.col("docs.text"), F.col("found.spans")
    start = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("at"))

    def replace(done: Column, span: Column) -> Column:
        before = F.substring(text, (done["at"] + 1).cast("int"), F.greatest(span["start"] - done["at"], F.lit(0)).cast("int"))
        label = F.when((span["kind"] == len(KINDS)) | (span["end"] <= done["at"]), "").otherwise(F.concat(F.lit("["), _kind(span["kind"]), F.lit("]")))
        return F.struct(F.concat(done["text"], before, label).alias("text"), F.greatest(done["at"], span["end"]).alias("at"))

    end = lambda done: F.concat(done["text"], F.substring(text, (done["at"] + 1).cast("int"), F.length(text)))
    clean = F.when(F.size(spans) > 0, F.aggregate(spans, start, replace, end)).otherwise(text)
    columns = [clean.alias("text") if c == "text" else F.col(f"docs.{c}") for c in documents.columns]
    own = F.xxhash64("docs.doc_id", "docs.text")
    return documents.alias("docs").join(found.alias("found"), own == F.col("found.row")).select(*columns)


def _kind(number: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, (*KINDS, TERM))), number + 1)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", _kind(s["kind"]), s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how many items of each kind its text holds, a digest of them, and all spans to remove."""
    found = find_disclosures(read_table(spark, root, "documents").select("doc_id", "text"))
    count = lambda k: F.size(F.filter("personal", lambda s: s["kind"] == k)).cast("long").alias(f"n_{KINDS[k]}")
    digest = F.sha2(_listed(F.col("personal")), 256)
    every = _listed(F.array_sort(F.concat("personal", "revealing")))
    return found.select("doc_id", *map(count, range(len(KINDS))), digest.alias("base_sha256"), every.alias("spans"))
