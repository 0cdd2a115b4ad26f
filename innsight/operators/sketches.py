"""Frequent values of very large tables, with a bounded error."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_values(long: DataFrame, support: float = 0.01, eps: float = 0.001) -> DataFrame:
    """Values of a (column_name, value) table that hold at least ``support`` of their column's rows: column_name, value, row_count.

    One pass with Spark's ``approx_top_k``, whose buffers keep a bounded number of values however many there are.
    A count is off by at most ``eps`` of the column's rows, nulls included. A value is shown if its count is at least
    ``support`` less half of ``eps``, so none below ``support - 2 * eps`` is.
    """
    tracked = min(math.ceil(4 / eps), 1_000_000)
    most = math.ceil(1 / max(support - eps, eps)) + 2
    found = long.groupBy("column_name").agg(F.count(F.lit(1)).alias("_rows"), F.expr(f"approx_top_k(value, {most}, {tracked})").alias("_top"))
    return found.select("column_name", "_rows", F.explode("_top").alias("_t")).filter(
        F.col("_t.item").isNotNull() & (F.col("_t.count") >= (support - eps / 2) * F.col("_rows"))).select(
        "column_name", F.col("_t.item").alias("value"), F.col("_t.count").alias("row_count"))
