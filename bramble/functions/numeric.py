"""Numeric Column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def significant(col: Column | str, digits: int) -> Column:
    """``col`` rounded to ``digits`` significant decimal digits.

    Used where a tie rule compares values "to n significant digits": the
    value is printed in scientific notation and parsed back.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.format_string(f"%.{digits - 1}e", c).cast("double")


def stable_softplus(z: Column) -> Column:
    """``ln(1 + e^z)`` without overflow for large ``|z|``."""
    return F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z)))


def sigmoid(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))
