"""Mixing sources to target weights: capped shares per source, then whole and fractional repetitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innsight.llm.common import WORD_PATTERN, free_name, stored

# Hash ranges that a source's documents are dealt to, so that no window holds a whole source.
SLOTS = 4096


def word_count(text: str = "text"):
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("bigint")


def cycled_weights(sources: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """Add ``weight`` to a table of sources: the given weights in turn, in code-point order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.lit(list(weights)), (place % len(weights) + 1).cast("int")))


def water_fill(sources: DataFrame, total: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to a table of source, source_size and weight.

    Every source gets its share of ``total`` by weight. Those whose share exceeds ``max_epochs``
    times their size are clamped there, and what they leave is shared by the others, until no share
    is above its cap. Each turn reads two sums; a source once clamped stays so. If all are clamped,
    the targets add up to less than ``total``.
    """
    cap, rest, level = F.col("source_size") * max_epochs, None, 0.0
    while True:
        clamped = F.lit(False) if rest is None else cap <= F.col("weight") * level
        left, weight, n = sources.agg(F.sum(F.when(~clamped, 0.0).otherwise(cap)), F.sum(F.when(~clamped, F.col("weight"))),
                                      F.count(F.when(clamped, 1))).first()
        if weight is None or n == rest:
            return sources.withColumn("target", F.when(clamped, cap).otherwise(F.col("weight") * level).cast("double"))
        rest, level = n, (total - left) / weight


def mix_sources(docs: DataFrame, seed: int = 0, weights: tuple[float, ...] = (5.0, 2.0, 1.0), share: float = 1.5,
                max_epochs: float = 2.0) -> DataFrame:
    """How often the mix takes each document: doc_id, source, size, source_size, target, repeats, taken.

    A document's size is its number of words. Sources share ``share`` times all sizes by weight, at
    most ``max_epochs`` times their own size. All documents of a source are repeated the whole part of
    target / size times; for the remaining fraction, documents are taken once more in a seeded order
    until the source's target is met to within half a document. No document is repeated more than
    ``max_epochs`` rounded up; ``taken`` is size times repeats.

    Null sources form one source. Null and empty texts have size 0 and are repeated as their place in the
    order says. Rows that repeat a ``doc_id`` count as documents of their own. An empty table gives an
    empty result.
    """
    order = F.xxhash64("doc_id", F.lit(seed))
    sized = stored(docs.select("doc_id", "source", word_count().alias("size"), order.alias("place"),
                               F.pmod(order, F.lit(SLOTS)).alias("slot")), "mix-sizes")
    slots = stored(sized.groupBy("source", "slot").agg(F.sum("size").alias("slot_size")), "mix-slots")
    sources = slots.groupBy("source").agg(F.sum("slot_size").alias("source_size"))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    targets = stored(water_fill(cycled_weights(sources, weights), share * total, max_epochs), "mix-targets")

    earlier = Window.partitionBy("source").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = slots.withColumn("before", F.coalesce(F.sum("slot_size").over(earlier), F.lit(0)))
    plan = (starts.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
            .select(F.col("source").alias("_source"), F.col("slot").alias("_slot"), "before", "source_size", "target"))
    within = Window.partitionBy("source", "slot").orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn("inside", F.coalesce(F.sum("size").over(within), F.lit(0))).join(
        plan, F.col("source").eqNullSafe(F.col("_source")) & (F.col("slot") == F.col("_slot")))
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    whole = F.floor(epochs)
    more = F.col("target") - whole * F.col("source_size")
    extra = F.col("before") + F.col("inside") + F.col("size") / 2 < more
    repeats = (whole + extra.cast("bigint")).cast("bigint")
    return placed.select("doc_id", "source", "size", "source_size", "target", repeats.alias("repeats"),
                         (F.col("size") * repeats).alias("taken"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` as the mix takes them: each document as many times as it is repeated.

    ``copy`` numbers the copies of a document from 1; a column of ``docs`` with that name keeps it, and the
    number stands in ``_copy``. Rows that share a ``doc_id`` are all repeated as often as the most repeated
    of them.
    """
    own, times, copy = (free_name(docs, name) for name in ("_id", "_repeats", "copy"))
    repeats = (mix_sources(docs, **options).filter("repeats > 0").groupBy(F.col("doc_id").alias(own))
               .agg(F.max("repeats").cast("int").alias(times)))
    taken = docs.join(repeats, F.col("doc_id") == F.col(own))
    return taken.select(*docs.columns, F.explode(F.sequence(F.lit(1), F.col(times))).alias(copy))
