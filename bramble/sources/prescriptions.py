"""Parser for raw monthly prescribing CSV lines.

The files are dirty: padded and non-ASCII product names, truncated lines,
stray commas, non-numeric costs, repeated headers and empty lines. Parsing is
a single projection of built-in string functions (no Python per row), so it
runs inside whole-stage code generation and works the same in batch and in
streaming.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Header line that starts every monthly file, and the parsed column names.
RX_HEADER = "SHA,PCT,PRACTICE,BNF CODE,BNF NAME,ITEMS,NIC,ACT COST,QUANTITY,PERIOD"
RX_COLUMNS = ["sha", "pct", "practice", "bnf_code", "bnf_name", "items", "nic", "act_cost", "quantity", "period"]
_TEXT_FIELDS = {"sha": 0, "pct": 1, "practice": 2, "bnf_code": 3, "bnf_name": 4, "period": 9}
_INT_FIELDS = {"items": 5, "quantity": 8}
_MONEY_FIELDS = {"nic": 6, "act_cost": 7}

_INT_RE = r"^[+-]?[0-9]+$"
_DECIMAL_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _field(parts: Column, i: int) -> Column:
    return F.trim(F.get(parts, i))


def check_rx_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Every input line with its parsed fields and a ``problem`` column.

    ``problem`` is NULL for a good line, ``"header"`` for a header line and a
    short description otherwise. Non-ASCII characters are deleted first;
    fields are trimmed of spaces. Extra columns of ``lines`` are kept.
    """
    ascii_line = F.regexp_replace(F.col(line_col), r"[^\x00-\x7F]", "")
    parts = F.split(ascii_line, ",", -1)
    fields = {name: _field(F.col("_parts"), i) for name, i in {**_TEXT_FIELDS, **_INT_FIELDS, **_MONEY_FIELDS}.items()}
    typed = {
        **{n: fields[n] for n in _TEXT_FIELDS},
        **{n: F.when(fields[n].rlike(_INT_RE), fields[n].try_cast("int")) for n in _INT_FIELDS},
        **{n: F.when(fields[n].rlike(_DECIMAL_RE), fields[n].try_cast("decimal(18,2)")) for n in _MONEY_FIELDS},
    }
    bad_field = F.concat_ws(
        ",",
        *[F.when(F.coalesce(fields[n], F.lit("")) == "", F.lit(n)) for n in _TEXT_FIELDS],
        *[F.when(typed[n].isNull(), F.lit(n)) for n in {**_INT_FIELDS, **_MONEY_FIELDS}],
    )
    problem = (
        F.when(F.col("_ascii") == RX_HEADER, F.lit("header"))
        .when(F.size("_parts") != 10, F.concat(F.lit("expected 10 fields, found "), F.size("_parts").cast("string")))
        .when(bad_field != "", F.concat(F.lit("bad field: "), bad_field))
    )
    staged = lines.select("*", ascii_line.alias("_ascii"), parts.alias("_parts"))
    return staged.select(
        *lines.columns,
        *[typed[n].alias(n) for n in RX_COLUMNS],
        problem.alias("problem"),
    )


def good_rx_rows(checked: DataFrame) -> DataFrame:
    """Typed prescription rows of the good lines; repeated lines all kept."""
    return checked.where(F.col("problem").isNull()).select(*RX_COLUMNS)


def quarantined_rx_lines(checked: DataFrame, line_col: str = "line") -> DataFrame:
    """Bad lines (not headers) with the reason they were rejected."""
    return checked.where(F.col("problem").isNotNull() & (F.col("problem") != "header")).select(line_col, "problem")
