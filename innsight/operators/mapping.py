"""Checks of a code-to-name mapping (for example channel id to channel name) in joined bookings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def key_mapping(df: DataFrame, key: str, label: str) -> DataFrame:
    """Distinct (key, label) pairs, nulls included, ordered by key (nulls last) then label."""
    return df.select(key, label).distinct().orderBy(F.col(key).asc_nulls_last(), F.col(label).asc_nulls_last())


def dependency_violations(df: DataFrame, key: str, label: str) -> DataFrame:
    """Keys carrying more than one distinct non-null label, with the row count of each label."""
    pairs = (df.filter(F.col(key).isNotNull() & F.col(label).isNotNull())
               .groupBy(key, label).agg(F.count(F.lit(1)).alias("row_count")))
    labels = F.count(F.lit(1)).over(Window.partitionBy(key))
    return pairs.withColumn("_labels", labels).filter(F.col("_labels") > 1).drop("_labels")


def top_key_pairs(df: DataFrame, key: str, label: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent (key, label) pairs, nulls as values, ranked 1..k."""
    pairs = df.groupBy(key, label).agg(F.count(F.lit(1)).alias("row_count"))
    order = [F.desc("row_count"), F.col(key).asc_nulls_last(), F.col(label).asc_nulls_last()]
    top = pairs.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", key, label, "row_count")
