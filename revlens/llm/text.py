"""Column expressions for words and lines, shared by the text operators.

A word is a run of characters other than the six ASCII white-space characters,
so ``no-break`` spaces and punctuation belong to words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

SPACES = "\\x20\\x09-\\x0D"
ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words(text: Column) -> Column:
    """Array of the words of a text; an empty array for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"[{SPACES}]+"), "")


def lower_ascii(text: Column) -> Column:
    """The text with A-Z lower-cased and every other character as it is."""
    return F.translate(text, ASCII_UPPER, ASCII_UPPER.lower())


def has_word(line: Column) -> Column:
    return line.rlike(f"[^{SPACES}]")


def computed_once(df: DataFrame, keep: list[str], columns: list[Column]) -> DataFrame:
    """Select ``keep`` and costly new columns, each evaluated once per row.

    Filters on plain computed columns are pushed below them with a copy of their
    expressions, which inside array functions means one evaluation per element.
    They do not pass a generator, so the new columns come out of one.
    """
    return df.select(*keep, F.inline_outer(F.array(F.struct(*columns))))
