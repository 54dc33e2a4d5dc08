"""Column helpers for DNA reads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ACGT_ONLY = "^[ACGT]*$"


def is_acgt(seq: Column) -> Column:
    """True when the read holds only upper-case A, C, G and T."""
    return seq.rlike(ACGT_ONLY)


def hamming(a: Column, b: Column) -> Column:
    """Positions where two equal-length strings differ.

    NULL when the lengths differ or either string holds a symbol other than
    upper-case A, C, G, T (an incomparable pair).
    """
    diff = F.size(
        F.filter(F.zip_with(F.split(a, ""), F.split(b, ""), lambda x, y: x != y), lambda d: d)
    )
    return F.when((F.length(a) == F.length(b)) & is_acgt(a) & is_acgt(b), diff)
