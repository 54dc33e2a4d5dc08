"""Column helpers for text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of ASCII letters; anything else (accented letters
# included) separates words.
WORD_PATTERN = "[A-Za-z]+"


def tokenize(text: Column | str) -> Column:
    """Words of ``text``: runs of ASCII letters, lower-cased, in order.

    Letters are extracted before lower-casing, so an accented capital never
    becomes part of a word.
    """
    col = F.col(text) if isinstance(text, str) else text
    return F.transform(F.regexp_extract_all(col, F.lit(WORD_PATTERN), F.lit(0)), lambda w: F.lower(w))


def space_tokens(line: Column | str) -> Column:
    """Tokens split on the single space character, empty tokens kept."""
    col = F.col(line) if isinstance(line, str) else line
    return F.split(col, " ", -1)
