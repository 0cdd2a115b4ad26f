"""Connected components of a table of links, by passing on the least label."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """The least id that each id is connected to: id, component. ``links`` has the columns a and b.

    Every turn takes the least label among neighbours and then that label's own label, so paths shorten
    by half. Each turn's labels are written to shared storage, which keeps plans short and survives
    lost executors.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy("a").agg(F.min("b").alias("near")).select(F.col("a").alias("id"), F.least("a", "near").alias("component")), "labels")
    while True:
        near = both.join(labels, F.col("b") == F.col("id")).groupBy("a").agg(F.min("component").alias("near"))
        least = labels.join(near, F.col("id") == F.col("a")).select("id", F.col("component").alias("was"), F.least("component", "near").alias("now"))
        own = labels.select(F.col("id").alias("_id"), F.col("component").alias("further"))
        turned = stored(least.join(own, F.col("now") == F.col("_id"), "left").select("id", "was", F.least("now", "further").alias("component")), "labels")
        labels = turned.select("id", "component")
        if turned.filter("component < was").isEmpty():
            return labels
