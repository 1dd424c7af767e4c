"""Language of a text by error-correcting output codes.

Every language has a codeword, and any two codewords differ in about half of
their bits.  For each bit, a binary classifier weighs the letter trigrams of
a text: the log odds of a trigram between the languages with and without that
bit, learned from trigram counts over all training documents.  Decoding sums
a loss per bit, weighted by how well the bit's two groups can be told apart,
and picks the language whose codeword has the smallest loss.  A text whose
two best languages are nearly equal is flagged as ambiguous.

Defined results for odd rows: a text that is null or has no letter is ``und``
with score 0; so is every text if there is nothing to learn from.  Training
rows without a language or text are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm import text_arrays as ta
from tillroll.sources.tables import read_table

UNKNOWN = "und"
GRAMS = 1 << 15
SHARPNESS = 8.0
MIN_GAP = 0.1
FOLDS = 5

#: Letters a-z are 1 to 26, bytes of other letters share 27 to 31, all else is 0.
_SYMBOLS = np.zeros(256, np.int32)
_SYMBOLS[97:123] = _SYMBOLS[65:91] = np.arange(1, 27)
_SYMBOLS[128:] = 27 + np.arange(128) % 5


def _grams(piece: ta.Texts) -> np.ndarray:
    """Trigram number at every byte of the piece, texts set apart by a blank."""
    symbols = np.concatenate([_SYMBOLS[piece.data], np.zeros(2, np.int32)])
    symbols[piece.bounds[1:-1]] = 0
    return (symbols[:-2] << 10) | (symbols[1:-1] << 5) | symbols[2:]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigram counts per language over all rows of a task."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), object)
        for piece in ta.pieces(batch.column("text")):
            grams, of = _grams(piece), np.repeat(np.arange(len(piece)), np.diff(piece.bounds))
            own = langs[piece.first_row : piece.first_row + len(piece)]
            for lang in set(own):
                found = np.bincount(grams[(own == lang)[of]], minlength=GRAMS)
                counts[lang] = counts.get(lang, 0) + found
    for lang, found in counts.items():
        seen = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen)), pa.array(seen), pa.array(found[seen])], names=["lang", "gram", "n"])


@dataclass(frozen=True)
class Model:
    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    trust: np.ndarray


def codewords(n: int) -> np.ndarray:
    """One row of +1 and -1 per language: words of a simplex code, columns that are constant left out."""
    numbers = np.arange(1, n + 1)[:, None] & np.arange(1, 1 << n.bit_length())
    codes = 1 - 2 * (np.bitwise_count(numbers).astype(int) & 1)
    return codes[:, np.abs(codes.sum(axis=0)) < n]


def fit(labelled: DataFrame) -> Model:
    """Learn from columns text and lang; only sums per language and trigram reach the driver."""
    rows = labelled.select("text", "lang").dropna().mapInArrow(_count, "lang string, gram long, n long")
    table = rows.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(table["lang"].unique())
    counts = np.full((len(languages), GRAMS), 0.5)
    counts[np.searchsorted(languages, table["lang"]), table["gram"]] += table["n"]
    shares = counts / counts.sum(axis=1, keepdims=True)
    codes = codewords(len(languages))
    groups = [(shares[bit > 0].mean(axis=0), shares[bit < 0].mean(axis=0)) for bit in codes.T]
    weights = np.array([np.log(a / b) for a, b in groups]).reshape(-1, GRAMS)
    trust = np.array([((a - b) * w).sum() / 2 for (a, b), w in zip(groups, weights)])
    return Model(languages, codes, weights.T.astype(np.float32), trust)


RESULT = T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("ambiguous", T.BooleanType())])


def _decoder(model: Model) -> Callable[[pa.Array], pa.Array]:
    names = np.array(model.languages, object)

    def losses(piece: ta.Texts) -> np.ndarray:
        sums = np.zeros((len(piece), len(model.trust)))
        filled = np.flatnonzero(np.diff(piece.bounds))
        if len(filled):
            values = model.weights[_grams(piece)]
            sums[filled] = np.add.reduceat(values, piece.bounds[filled], axis=0, dtype=np.float64)
        margins = sums / np.maximum(1, np.diff(piece.bounds))[:, None] / model.trust
        per_bit = np.logaddexp(0, -margins[:, None, :] * model.codes)
        return per_bit @ (model.trust / model.trust.sum())

    def decode(texts: pa.Array) -> pa.Array:
        loss = np.concatenate([np.zeros((0, len(names))), *(losses(piece) for piece in ta.pieces(texts))])
        best = loss.argmin(axis=1)
        odds = np.exp(SHARPNESS * (loss.min(axis=1, keepdims=True) - loss))
        score, second = 1 / odds.sum(axis=1), np.sort(loss, axis=1)[:, :2]
        gap = second[:, -1] - second[:, 0] if len(names) > 1 else np.ones(len(loss))
        return pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(score), pa.array(gap < MIN_GAP)], names=RESULT.names)

    return decode


def identify(documents: DataFrame, model: Model) -> DataFrame:
    """The documents with columns lang_pred, score (0 to 1) and ambiguous; only the text is looked at."""
    nothing = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(True).alias("ambiguous"))
    found = nothing
    if model.languages:
        decode = F.arrow_udf(_decoder(model), RESULT)
        found = F.when(F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)), decode("text")).otherwise(nothing)
    rest = [c for c in documents.columns if c not in ("lang_pred", "score", "ambiguous")]
    guessed = documents.select(F.struct(*rest).alias("row"), found.alias("found"))
    answer = {"lang_pred": "lang", "score": "score", "ambiguous": "ambiguous"}
    return guessed.select("row.*", *(F.col("found")[field].alias(name) for name, field in answer.items()))


def document_language(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; one fold of five is held out from learning."""
    documents = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS
    held_out = F.coalesce(fold == 0, F.lit(False))
    model = fit(documents.where(~held_out))
    return identify(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")
