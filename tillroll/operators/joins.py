"""Audited joins.

A lookup join must not multiply the rows of its left side.  ``assert_unique``
checks the right side with one grouped count (an action, run before the
join is used), and ``join_audit_row`` describes a finished left join from
flag columns computed in the same pass as the join result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class DuplicateKeyError(ValueError):
    """The right side of a lookup join holds a key more than once."""


def null_safe_condition(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    """Equality on every key with NULL matching NULL (still an equi-join)."""
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def assert_unique(df: DataFrame, keys: list[str], name: str = "lookup") -> None:
    """Raise DuplicateKeyError if any key tuple occurs twice in df."""
    dup = df.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateKeyError(f"{name}: key {dup[0].asDict()} is not unique on {keys}")


def checked_left_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    name: str = "lookup",
    validate: bool = True,
    null_safe: bool = False,
) -> DataFrame:
    """Left join that fails when the right side repeats a key (many-to-one).

    With ``null_safe`` a NULL key on the left matches a NULL key on the right;
    the join stays an equi-join and is planned as a hash or sort-merge join.
    """
    if validate:
        assert_unique(right, keys, name)
    if not null_safe:
        return left.join(right, keys, "left")
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys])
    return left.join(renamed, cond, "left").drop(*[f"_r_{k}" for k in keys])


def extra_key_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row: rows minus distinct key tuples (NULLs equal), as ``extra``.

    Computed in two grouped steps (per key, then total) so each step reduces
    the data before the next shuffle.
    """
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg((F.sum("_n") - F.count(F.lit(1))).cast("bigint").alias("extra"))
