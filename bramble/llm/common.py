"""Pieces that several training-data operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from bramble.operators.iterate import materialize

__all__ = ["ASCII_SPACE", "WORD_GAP", "fold", "let", "materialize", "words_of"]

#: Words are runs of anything but ASCII white space.
WORD_GAP = r"[\x20\x09-\x0D]+"
ASCII_SPACE = " \t\n\x0b\f\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row.

    Binding it as a lambda variable stops the optimizer from copying the
    expression into every use inside higher-order functions.
    """
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The words of a text, in order; none for a null text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), WORD_GAP), lambda w: w != "")


def fold(key: Column, folds: int) -> Column:
    """A stable fold number of a row: CRC-32 of its key as text, modulo ``folds``; -1 for a null key."""
    return F.coalesce(F.crc32(F.encode(key.cast("string"), "utf-8")) % folds, F.lit(-1))
