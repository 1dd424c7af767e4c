"""Text helpers: distinct value lists and normalised title keys."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def distinct_join(c, sep: str = ", ", exclude: tuple[str, ...] = ()) -> Column:
    """Aggregate: distinct non-null values sorted by byte order, joined by sep.

    '' when the group has no value.  ``collect_set`` keeps one copy of each
    value per partial aggregate, so the buffer is bounded by the distinct
    values of a group, not by its rows.
    """
    value = F.col(c) if isinstance(c, str) else c
    if exclude:
        value = F.when(~value.isin(*exclude), value)
    # Strings compare by their UTF-8 bytes under the default collation.
    return F.coalesce(F.array_join(F.array_sort(F.collect_set(value)), sep), F.lit(""))


def title_key_py(title: str | None) -> str | None:
    """NFC form, white space trimmed and collapsed to single spaces, lower case."""
    if title is None:
        return None
    key = " ".join(unicodedata.normalize("NFC", title).split()).lower()
    key = unicodedata.normalize("NFC", key)
    return key or None


@F.pandas_udf(T.StringType())
def title_key(titles: pd.Series) -> pd.Series:
    """Vectorised title key (Arrow batches); see ``title_key_py``."""
    return titles.map(title_key_py, na_action="ignore")


@F.pandas_udf(T.StringType())
def folded_text(texts: pd.Series) -> pd.Series:
    """Lower case in NFC form, so that neither case nor the way accents are stored tells two texts apart."""
    nfc = lambda text: unicodedata.normalize("NFC", text)
    return texts.map(lambda text: text.lower() if text.isascii() else nfc(nfc(text).lower()), na_action="ignore")
