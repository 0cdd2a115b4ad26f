"""Display texts for headline figures, built from Spark's own number formatting.

``format_number`` with a pattern formats the exact binary value of a double and rounds half to
even, and the pattern forms carry no thousands separator unless asked for.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _fmt(col: Column, pattern: str) -> Column:
    return F.call_function("format_number", col.cast("double"), F.lit(pattern))


def compact_number(col: Column, currency: bool = False) -> Column:
    """One decimal and 'M' from a million, one decimal and 'K' from a thousand, else a whole number."""
    x = col.cast("double")
    small = _fmt(x, "#,##0") if currency else x.cast("bigint").cast("string")
    text = (F.when(x >= 1_000_000, F.concat(_fmt(x / 1_000_000, "0.0"), F.lit("M")))
             .when(x >= 1_000, F.concat(_fmt(x / 1_000, "0.0"), F.lit("K")))
             .otherwise(small))
    return F.concat(F.lit("$"), text) if currency else text


def occupancy_label(col: Column) -> Column:
    """Above 1, the ratio with two decimals; otherwise a percentage with one decimal."""
    x = col.cast("double")
    return F.when(x > 1, _fmt(x, "0.00")).otherwise(F.concat(_fmt(x * 100, "0.0"), F.lit("%")))


def one_decimal(col: Column) -> Column:
    return _fmt(col, "0.0")
