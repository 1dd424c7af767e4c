"""Quality rules: a decision list learned from labelled text statistics.

Sequential covering grows one rule at a time: a conjunction of thresholds on
text statistics that picks out low-quality documents.  Each rule is grown on
two thirds of the labelled rows, pruned on the rest, and the rows it covers
are set aside before the next one.  The finished list becomes one ordered
Spark conditional expression that people can read and edit.

Every statistic covers the whole text.  The list is fitted on at most
``max_labelled`` labelled documents, chosen by a hash of their id.

Defined results for odd rows: a null text counts as empty and so fails the
length rule; documents without a label only take part in filtering; labels
with a null id or quality are ignored, and of several labels for one document
the lowest counts; without usable labels only the fixed rules apply.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm import text_arrays as ta
from tillroll.sources.tables import read_table

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
#: Counting takes about 35 times the memory of a piece, so pieces are small.
PIECE_BYTES = 1 << 18

_SYMBOLS = ta.byte_flags("#*$%&|<>")
_MARKS = ta.byte_flags("!?")
_UPPER = ta.byte_flags("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_LOWER = ta.byte_flags("abcdefghijklmnopqrstuvwxyz")
_DIGITS = ta.byte_flags("0123456789")

STATISTICS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_marks", "n_upper", "n_lower", "n_digits",
)


def _statistics_of(texts: ta.Texts) -> list[np.ndarray]:
    n = len(texts)
    owner, starts, ends = texts.words()
    words = texts.span_hashes(starts, ends)
    count = np.zeros(len(texts.data), bool)
    count[:] = (texts.data & 0xC0) != 0x80
    count &= ~ta._SPACE[texts.data]

    line_owner, line_starts, line_ends = texts.lines()
    has_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_owner, line_starts, line_ends = line_owner[has_word], line_starts[has_word], line_ends[has_word]
    line_keys = ta.mix(texts.span_hashes(line_starts, line_ends) + line_owner.astype(np.uint64))
    n_lines = np.bincount(line_owner, minlength=n)
    first = np.unique(line_keys, return_index=True)[1]

    keys, at = ta.window_hashes(words, owner, REPEAT_WINDOW)
    again = at[ta.repeated(ta.mix(keys + owner[at].astype(np.uint64)))]
    edge = np.bincount(again, minlength=len(words) + 1) - np.bincount(again + REPEAT_WINDOW, minlength=len(words) + 1)
    covered = np.cumsum(edge[: len(words)]) > 0

    flag = lambda table: texts.count(table[texts.data])
    return [
        np.bincount(owner, minlength=n),
        texts.count(count),
        flag(_SYMBOLS),
        n_lines - np.bincount(line_owner[first], minlength=n),
        np.bincount(owner[covered], minlength=n),
        n_lines,
        flag(_MARKS),
        flag(_UPPER),
        flag(_LOWER),
        flag(_DIGITS),
    ]


@F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in STATISTICS]))
def text_statistics(text: pa.Array) -> pa.Array:
    """Counts over each whole text; see ``STATISTICS`` for their order."""
    found = [_statistics_of(piece) for piece in ta.pieces(text, PIECE_BYTES)]
    columns = [np.concatenate([f[k] for f in found]).astype(np.int64) if found else np.zeros(0, np.int64) for k in range(len(STATISTICS))]
    return pa.StructArray.from_arrays([pa.array(c) for c in columns], names=list(STATISTICS))


def features(stats: Column) -> dict[str, Column]:
    """The figures that rules may compare with a threshold, from the counts of one text."""
    per_word = lambda name: stats[name] / F.greatest(stats["n_words"], F.lit(1))
    per_letter = lambda name: stats[name] / F.greatest(stats["n_upper"] + stats["n_lower"], F.lit(1))
    return {
        "words": stats["n_words"].cast("double"),
        "word_length": per_word("word_chars"),
        "symbols_per_word": per_word("n_symbols"),
        "marks_per_word": per_word("n_marks"),
        "digits_per_word": per_word("n_digits"),
        "repeat_share": per_word("n_repeat_words"),
        "upper_share": per_letter("n_upper"),
        "dup_line_share": stats["n_dup_lines"] / F.greatest(stats["n_lines"], F.lit(1)),
    }


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self, of: dict[str, Column]) -> Column:
        return of[self.feature] > self.threshold if self.above else of[self.feature] <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.6g}"


Rule = tuple[Condition, ...]


def _covers(rule: Rule, names: list[str], x: np.ndarray) -> np.ndarray:
    hit = np.ones(len(x), bool)
    for c in rule:
        value = x[:, names.index(c.feature)]
        hit &= value > c.threshold if c.above else value <= c.threshold
    return hit


def _best_condition(names: list[str], x: np.ndarray, bad: np.ndarray) -> tuple[float, Condition | None]:
    """The threshold with the highest information gain over the rows covered so far."""
    before = np.log2(bad.mean())
    best: tuple[float, Condition | None] = (1e-9, None)
    for k, name in enumerate(names):
        order = np.argsort(x[:, k], kind="stable")
        value, hits = x[order, k], np.cumsum(bad[order])
        cut = np.flatnonzero(value[1:] > value[:-1])
        below_bad, below = hits[cut], cut + 1
        for above, p, n in ((False, below_bad, below), (True, hits[-1] - below_bad, len(x) - below)):
            with np.errstate(divide="ignore", invalid="ignore"):
                gain = np.where(p > 0, p * (np.log2(p / n) - before), -1.0)
            if len(gain) and gain.max() > best[0]:
                at = int(gain.argmax())
                best = (float(gain[at]), Condition(name, above, float((value[cut[at]] + value[cut[at] + 1]) / 2)))
    return best


def learn_rules(names: list[str], x: np.ndarray, bad: np.ndarray, max_rules: int = 12, max_conditions: int = 4, min_precision: float = 0.98, min_covered: int = 5) -> list[Rule]:
    """Ordered rules whose conjunctions each pick out rows flagged in ``bad``.

    Rows keep their order, so equal input gives equal rules.  Learning stops
    when the next rule is right on less than ``min_precision`` of the rows it
    covers, or covers fewer than ``min_covered``.
    """
    rules: list[Rule] = []
    while len(rules) < max_rules and bad.any():
        prune = np.arange(len(x)) % 3 == 2
        if not bad[~prune].any():
            break
        rule: Rule = ()
        gx, gb = x[~prune], bad[~prune]
        while len(rule) < max_conditions and not gb.all():
            _, condition = _best_condition(names, gx, gb)
            if condition is None:
                break
            rule += (condition,)
            keep = _covers((condition,), names, gx)
            gx, gb = gx[keep], gb[keep]

        def worth(candidate: Rule) -> float:
            hit = _covers(candidate, names, x[prune])
            return (2 * bad[prune][hit].sum() - hit.sum()) / max(1, hit.sum())

        while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
            rule = rule[:-1]
        hit = _covers(rule, names, x)
        if not rule or hit.sum() < min_covered or bad[hit].mean() < min_precision:
            break
        rules.append(rule)
        x, bad = x[~hit], bad[~hit]
    return rules


def fit_rules(documents: DataFrame, labels: DataFrame, max_labelled: int = 20_000) -> list[Rule]:
    """Learn the decision list from labelled documents (columns doc_id, text and doc_id, quality)."""
    graded = (
        labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_labelled)
    )
    # The labelled side has at most max_labelled short rows.
    rated = documents.select("doc_id", "text").join(F.broadcast(graded), "doc_id").select("doc_id", "quality", text_statistics("text").alias("stats"))
    named = features(F.col("stats"))
    row = F.struct("quality", base_failed(F.col("stats")).alias("failed"), *(c.alias(n) for n, c in named.items()))
    # A repeated id counts once, so the driver gets at most max_labelled rows.
    rows = rated.groupBy("doc_id").agg(F.min(row).alias("row")).select("doc_id", "row.*").toPandas().sort_values("doc_id")
    # What the fixed rules reject needs no learned one.  Filtered here, as Spark would
    # move a filter on the text ahead of the join and rate every document for it.
    rows = rows[~rows["failed"].astype(bool)]
    return learn_rules(list(named), rows[list(named)].to_numpy(float), rows["quality"].to_numpy() < 0.5)


def base_failed(stats: Column) -> Column:
    """Fixed rules: too short, or made mostly of repeated passages."""
    return (stats["n_words"] < MIN_WORDS) | (100 * stats["n_repeat_words"] > MAX_REPEAT_PERCENT * stats["n_words"])


def verdict(stats: Column, rules: list[Rule]) -> Column:
    """Number of the first rule that rejects the text, from 1; 0 by the fixed rules; null if it is kept."""
    of = features(stats)
    decision = F.when(base_failed(stats), F.lit(0))
    for number, rule in enumerate(rules, 1):
        hit = rule[0].column(of)
        for condition in rule[1:]:
            hit &= condition.column(of)
        decision = decision.when(hit, F.lit(number))
    return decision


def keep_good(documents: DataFrame, labels: DataFrame, max_labelled: int = 20_000) -> DataFrame:
    """The documents that no rule rejects, with their columns as they were."""
    rules = fit_rules(documents, labels, max_labelled)
    return documents.where(verdict(text_statistics("text"), rules).isNull())


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Statistics and verdict of every document; ``rule`` names the rule that rejected it."""
    documents = read_table(spark, root, "documents")
    rules = fit_rules(documents, read_table(spark, root, "labels"))
    rated = documents.select("doc_id", text_statistics("text").alias("stats"))
    rated = rated.select("doc_id", "stats", verdict(F.col("stats"), rules).alias("number"))
    names = F.array(F.lit("too short or repetitive"), *(F.lit(" and ".join(map(str, rule))) for rule in rules))
    return rated.select(
        "doc_id",
        *(F.col("stats")[name].alias(name) for name in STATISTICS[:5]),
        base_failed(F.col("stats")).alias("base_failed"),
        F.col("number").isNull().alias("kept"),
        F.get(names, F.col("number")).alias("rule"),
    )
