"""URL filter: explicit rules, then a list of blocked hosts held in a Bloom filter cascade.

The first filter of the cascade holds the listed hosts, the next the hosts
that the first takes for listed by mistake, the next the listed hosts that the
second catches by mistake, and so on until a level makes no mistake.  The
hosts tried are all hosts of the pages and their parent domains, so for these
the answer is exact.  The filters travel inside the query as constants whose
size follows the list (a few bits for each listed host), not the pages, and
judging a page needs no join.

Defined results for odd rows: a url that is null or has no ``://`` has an
empty host and path, fits no rule and is allowed; an empty list blocks nothing.
"""

from __future__ import annotations

import math
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import materialize
from tillroll.sources.tables import read_table


class Rule(NamedTuple):
    """Judges the urls of a host and its subdomains whose path starts with ``path``."""

    host: str
    path: str
    verdict: str


RULES = (
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
)

#: Words that give away an advertising host when they are part of its name.
BLOCKED_NAMES = ("ads", "adult", "bets", "casino", "pills", "spam")


class Level(NamedTuple):
    """One Bloom filter: its bits as bytes, and how many hash functions set them."""

    bits: bytes
    hashes: int


def host_and_path(url: Column) -> tuple[Column, Column]:
    part = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part(1), ascii_uppercase, ascii_lowercase), part(2)


def fitting_rule(host: Column, path: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """The longest rule that fits, as a struct of its name and verdict; null if none does."""
    choice = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        choice = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(choice)
    return choice


def domains(host: Column) -> Column:
    """The host and its parent domains: a.b.c, b.c, c."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))


def _positions(key: Column, level: int, hashes: int, size: int) -> list[Column]:
    return [F.pmod(F.xxhash64(F.lit(level), F.lit(k), key), F.lit(size)) for k in range(hashes)]


def _holds(key: Column, number: int, level: Level) -> Column:
    """Whether all of the key's bits are set in the filter."""
    found = F.lit(True)
    for at in _positions(key, number, level.hashes, 8 * len(level.bits)):
        byte = F.conv(F.hex(F.substring(F.lit(level.bits), (F.shiftright(at, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
        found &= F.getbit(byte, at.bitwiseAND(F.lit(7)).cast("int")) == 1
    return found


def listed(key: Column, cascade: list[Level]) -> Column:
    """Exact answer for every key of the universe that the cascade was built over."""
    answer = F.lit(len(cascade) % 2 == 1)
    for number in reversed(range(len(cascade))):
        answer = F.when(_holds(key, number, cascade[number]), answer).otherwise(F.lit(number % 2 == 1))
    return answer


def _filter(keys: DataFrame, number: int, count: int, error: float) -> Level:
    """A Bloom filter of the keys (column key), aggregated byte by byte."""
    hashes = max(1, round(-math.log2(error)))
    size = math.ceil(count * hashes / math.log(2) / 8)
    at = F.explode(F.array(*_positions(F.col("key"), number, hashes, 8 * size))).alias("at")
    one = F.expr("shiftleft(1, cast(at & 7 as int))")
    bits = keys.select(at).select(F.shiftright("at", 3).alias("byte"), one.alias("bits"))
    blank = keys.sparkSession.range(size).select(F.col("id").alias("byte"), F.lit(0).alias("bits"))
    packed = bits.union(blank).groupBy("byte").agg(F.bit_or("bits").alias("bits"))
    ordered = F.transform(F.array_sort(F.collect_list(F.struct("byte", "bits"))), lambda x: F.lpad(F.hex(x["bits"]), 2, "0"))
    return Level(bytes(packed.agg(F.unhex(F.array_join(ordered, ""))).first()[0]), hashes)


def build_cascade(universe: DataFrame) -> list[Level]:
    """Filters for the keys (column key) that are ``listed`` (boolean), exact over the whole universe."""
    universe = materialize(universe.groupBy("key").agg(F.max("listed").alias("listed")))
    sizes = dict(universe.groupBy("listed").count().collect())
    inside, outside = universe.where("listed"), universe.where("not listed")
    error = min(0.5, sizes.get(True, 0) / max(1, sizes.get(False, 0)))
    cascade: list[Level] = []
    while count := (sizes.get(True, 0) if not cascade else inside.count()):
        level = _filter(inside, len(cascade), count, error)
        inside, outside = materialize(outside.where(_holds(F.col("key"), len(cascade), level))), inside
        cascade.append(level)
        error = 0.5
    return cascade


def named_hosts(pages: DataFrame, names: tuple[str, ...] = BLOCKED_NAMES) -> DataFrame:
    """All domains of the pages; ``listed`` are those whose first label has one of the names between hyphens."""
    key = F.explode(domains(host_and_path(F.col("url"))[0])).alias("key")
    words = F.split(F.substring_index("key", ".", 1), "-")
    return pages.select(key).distinct().select("key", F.arrays_overlap(words, F.array(*map(F.lit, names))).alias("listed"))


def judge(pages: DataFrame, cascade: list[Level], rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The pages with columns host, path, rule and verdict (allow or block)."""
    host, path = host_and_path(F.col("url"))
    rest = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    split = pages.select(*rest, host.alias("host"), path.alias("path"))
    chosen = fitting_rule(F.col("host"), F.col("path"), rules)
    blocked = F.exists(domains(F.col("host")), lambda key: listed(key, cascade))
    verdict = F.coalesce(chosen["verdict"], F.when(blocked, F.lit("block")).otherwise(F.lit("allow")))
    return split.select(*rest, "host", "path", chosen["rule"].alias("rule"), verdict.alias("verdict"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on the url of every page."""
    pages = read_table(spark, root, "pages").select("page_id", "url")
    return judge(pages, build_cascade(named_hosts(pages))).drop("url")
