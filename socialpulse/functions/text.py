"""Words of free text and accent-insensitive folding of labels."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# White space that separates words: space, tab, line feed, vertical tab, form feed
# and carriage return.
WHITESPACE_PATTERN = r"[ \t\n\x0B\f\r]+"


def words(text: Column) -> Column:
    """Array of the words of ``text``: lower-cased runs of characters that are not white space.

    Punctuation, emoji and accents stay part of their word.  Leading and trailing white
    space yields empty pieces, which are dropped.
    """
    pieces = F.split(F.lower(text), WHITESPACE_PATTERN)
    return F.filter(pieces, lambda w: F.length(w) > 0)


def trimmed_label(label: Column) -> Column:
    """A label in lower case without surrounding white space; null if nothing is left."""
    return F.nullif(F.lower(F.btrim(label, F.lit(" \t\n\r\x0B\f"))), F.lit(""))


def word_occurrences(comments: DataFrame, text_col: str = "comment_text", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per word occurrence in the non-null texts, with the ``keep`` columns."""
    return comments.where(F.col(text_col).isNotNull()).select(
        *keep, F.explode(words(F.col(text_col))).alias("word")
    )


def fold_string(value: str | None) -> str | None:
    """Case-fold ``value`` and strip accents: combining marks after canonical decomposition."""
    if value is None:
        return None
    decomposed = unicodedata.normalize("NFD", value.casefold())
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch))


@F.pandas_udf(T.StringType())
def fold_label(values: pd.Series) -> pd.Series:
    """:func:`fold_string` for a column, called once per distinct value of a batch."""
    # A batch of nulls alone would otherwise turn into numbers.
    return values.map({value: fold_string(value) for value in values.dropna().unique()}).astype(object)
