"""Name handling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_word(name) -> Column:
    """Text before the first single space (the whole text when it has none)."""
    return F.get(F.split(_col(name), " ", -1), 0)


def second_word(name) -> Column:
    """Text between the first and second single spaces; NULL when there is no space."""
    return F.get(F.split(_col(name), " ", -1), 1)


def split_names(df: DataFrame, name: str = "name", only_missing: bool = False) -> DataFrame:
    """Set ``first_name`` and ``last_name`` to words 0 and 1 of ``name``, split on single spaces.

    Later words are dropped and nothing is trimmed, so a leading space gives an
    empty first name and a double space an empty last name. By default both
    parts are overwritten; ``only_missing=True`` fills only NULL parts.
    """
    first, last = first_word(name), second_word(name)
    if only_missing:
        first = F.coalesce(F.col("first_name"), first)
        last = F.coalesce(F.col("last_name"), last)
    return df.withColumn("first_name", first).withColumn("last_name", last)


def full_name(first, last) -> Column:
    """First and last name joined by one space; a NULL part counts as empty text."""
    return F.concat_ws(" ", F.coalesce(_col(first), F.lit("")), F.coalesce(_col(last), F.lit("")))


def _latin_bytes(text: Column) -> Column:
    return F.encode(text, "ISO-8859-1").cast("string")


def is_misdecoded(text) -> Column:
    """Whether a text is UTF-8 that was read byte by byte, such as ``KÃ¶rt`` for ``Kört``; false for NULL."""
    text = _col(text)
    suspect = text.rlike("[\\x{80}-\\x{ff}]") & ~text.rlike("[^\\x{0}-\\x{ff}]")
    return F.when(suspect, F.is_valid_utf8(_latin_bytes(text))).otherwise(F.lit(False))


def redecoded(text) -> Column:
    """The text that a wrongly decoded one stands for, however often it was decoded; any other text as it is.

    Each step at least halves the characters beyond ASCII, so 31 steps are enough for every text.
    """
    text = _col(text)
    steps = F.sequence(F.lit(1), F.lit(31))
    repaired = F.aggregate(steps, text, lambda t, _: F.when(is_misdecoded(t), _latin_bytes(t)).otherwise(t))
    return F.when(is_misdecoded(text), repaired).otherwise(text)
