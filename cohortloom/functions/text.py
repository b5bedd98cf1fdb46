"""String expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats its dots and backticks literally."""
    return "`" + name.replace("`", "``") + "`"


def contains_phrase(column: str, phrase: str) -> Column:
    """Check whether ``column`` contains ``phrase`` as a literal, case-insensitive substring."""
    return F.lower(column).contains(phrase.lower())


def number_text(column: str, decimals: int) -> Column:
    """Format a number for reports in fixed-point notation, with 1 to ``decimals`` places."""
    pattern = "0.0" + "#" * (decimals - 1)
    return F.call_function("format_number", F.round(column, decimals), F.lit(pattern))
