"""Profiling and data-quality statistics of a table.

Most statistics are one pass over a *long* form of the table: each row is exploded into one
(column_name, value) row per profiled column, then grouped by column name (and value where a
statistic needs value counts). Partial aggregation runs before the shuffle, so what crosses the
network is one aggregation buffer (or one distinct value count) per column and task, and the
final aggregates of different columns run in parallel tasks.

Statistics of single columns need no more than how often each value occurs. :func:`value_counts` gives this for
all columns in one scan, and the functions that take ``counts`` work from such a table.

Exact quantiles number the counted values range by range (:func:`exact_quantiles`);
:func:`approx_quantiles` gives answers of a bounded rank error in one pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ranges that the values of a column are dealt into to find exact quantiles.
QUANTILE_RANGES = 64


def long_numeric(df: DataFrame, cols: list[str], keep: list[str] | None = None) -> DataFrame:
    """(keep..., column_name, value double), one row per row and column, nulls kept."""
    keep = keep or []
    return df.select(*keep, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in cols
    ])).alias("_m")).select(*keep, "_m.column_name", "_m.value")


def long_text(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column_name, value string), one row per row and column, nulls kept."""
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols
    ])).alias("_m")).select("_m.column_name", "_m.value")


def _for_every(cols: list[str], figures: DataFrame, counts: list[str] = []) -> DataFrame:
    """One row per column even where a table has no rows: figures are then null and ``counts`` 0."""
    names = figures.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(figures, "column_name", "left").withColumns({c: F.coalesce(c, F.lit(0).cast("bigint")) for c in counts})


def value_counts(df: DataFrame, numbers: list[str], texts: list[str]) -> DataFrame:
    """How often each value occurs in each column, nulls included: kind ('number' or 'text'), column_name, number, text, n.

    One scan for all columns. Values are counted in each task before they are shuffled.
    """
    none = {"number": F.lit(None).cast("double"), "text": F.lit(None).cast("string")}
    value = lambda kind, c, **own: F.struct(F.lit(kind).alias("kind"), F.lit(c).alias("column_name"), *[v.alias(k) for k, v in (none | own).items()])
    cells = [*[value("number", c, number=F.col(c).cast("double")) for c in numbers], *[value("text", c, text=F.col(c).cast("string")) for c in texts]]
    return df.select(F.explode(F.array(*cells)).alias("_cell")).select("_cell.*").groupBy("kind", "column_name", "number", "text").agg(F.count(F.lit(1)).alias("n"))


def _numbers(df: DataFrame, cols: list[str], counts: DataFrame | None) -> DataFrame:
    """The counted values of some number columns, from a table of :func:`value_counts` if there is one: column_name, value, n."""
    counts = value_counts(df, cols, []) if counts is None else counts
    return counts.filter((F.col("kind") == "number") & F.col("column_name").isin(cols)).select("column_name", F.col("number").alias("value"), "n")


def _texts(df: DataFrame, cols: list[str], counts: DataFrame | None) -> DataFrame:
    """The same for text columns."""
    counts = value_counts(df, [], cols) if counts is None else counts
    return counts.filter((F.col("kind") == "text") & F.col("column_name").isin(cols)).select("column_name", F.col("text").alias("value"), "n")


def _centred(counts: DataFrame) -> DataFrame:
    """Per column: rows, filled values, mean, extremes, and the sums of the 2nd to 4th powers of values less their mean."""
    known = F.col("value").isNotNull()
    means = counts.groupBy("column_name").agg(
        F.sum("n").alias("rows"), F.coalesce(F.sum(F.when(known, F.col("n"))), F.lit(0)).alias("filled"),
        (F.sum(F.col("n") * F.col("value")) / F.sum(F.when(known, F.col("n")))).alias("mean"), F.min("value").alias("min"), F.max("value").alias("max"))
    # One row of figures per column.
    off = F.col("value") - F.col("mean")
    return counts.join(F.broadcast(means), "column_name").groupBy("column_name", "rows", "filled", "mean", "min", "max").agg(
        *[F.sum(F.col("n") * off ** k).alias(f"power{k}") for k in (2, 3, 4)])


def exact_quantiles(df: DataFrame, cols: list[str], names: dict[str, float], counts: DataFrame | None = None) -> DataFrame:
    """Exact interpolated quantiles: column_name and one column for each entry of ``names`` (name: share).

    Counted values are dealt into ranges that approximate quantiles bound. Running totals within a
    range, on top of the totals of the ranges below, number the values, so no task or buffer holds a
    whole column. Columns without values have no row.
    """
    known = _numbers(df, cols, counts).filter(F.col("value").isNotNull())
    shares = [i / QUANTILE_RANGES for i in range(1, QUANTILE_RANGES)]
    bounds = known.groupBy("column_name").agg(F.percentile_approx("value", shares, 1000).alias("_bounds"))
    # One row of bounds per column, and below one row per column and range: broadcasts that do not grow with the data.
    counts = known.join(F.broadcast(bounds), "column_name").select(
        "column_name", "value", "n", F.size(F.filter("_bounds", lambda b: b < F.col("value"))).alias("_range"))
    column = Window.partitionBy("column_name")
    totals = counts.groupBy("column_name", "_range").agg(F.sum("n").alias("_here")).select(
        "column_name", "_range", (F.sum("_here").over(column.orderBy("_range")) - F.col("_here")).alias("_below"), F.sum("_here").over(column).alias("_all"))
    end = F.col("_below") + F.sum("n").over(Window.partitionBy("column_name", "_range").orderBy("value"))
    numbered = counts.join(F.broadcast(totals), ["column_name", "_range"]).withColumn("_end", end)

    def value_at(place: Column) -> Column:
        return F.max(F.when((place >= F.col("_end") - F.col("n")) & (place < F.col("_end")), F.col("value")))

    found = numbered.groupBy("column_name", "_all").agg(*[
        value_at(side((F.col("_all") - 1) * F.lit(q))).alias(f"_{name}_{side.__name__}") for name, q in names.items() for side in (F.floor, F.ceil)])

    def between(name: str, q: float) -> Column:
        low, high, place = F.col(f"_{name}_floor"), F.col(f"_{name}_ceil"), (F.col("_all") - 1) * F.lit(q)
        part = place - F.floor(place)
        return F.when(low == high, low).otherwise(low * (1 - part) + high * part).alias(name)

    return found.select("column_name", *[between(name, q) for name, q in names.items()])


def describe_numeric(df: DataFrame, cols: list[str], counts: DataFrame | None = None) -> DataFrame:
    """Count, mean, sample deviation, min, exact interpolated quartiles and max of each column."""
    chosen = _numbers(df, cols, counts)
    quartiles = exact_quantiles(df, cols, {"p25": 0.25, "p50": 0.5, "p75": 0.75}, counts)
    return _for_every(cols, _centred(chosen).join(quartiles, "column_name", "left").select(
        "column_name", F.col("filled").alias("value_count"), "mean", _deviation().alias("std"), "min", "p25", "p50", "p75", "max"), ["value_count"])


def _deviation() -> Column:
    """Sample deviation, null below two values."""
    return F.when(F.col("filled") > 1, F.sqrt(F.col("power2") / (F.col("filled") - 1)))


def describe_categorical(df: DataFrame, cols: list[str], counts: DataFrame | None = None) -> DataFrame:
    """Values present, distinct values, and the most frequent value (ties to the smallest) per column."""
    known = _texts(df, cols, counts).filter(F.col("value").isNotNull())
    best = F.min_by(F.struct(F.col("value").alias("top"), F.col("n").alias("freq")),
                    F.struct((-F.col("n")).alias("neg"), F.col("value").cast("binary").alias("b")))
    agg = known.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("value_count"), F.count(F.lit(1)).alias("distinct_count"), best.alias("_t"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(agg, "column_name", "left").select(
        "column_name", F.coalesce("value_count", F.lit(0)).cast("bigint").alias("value_count"),
        F.coalesce("distinct_count", F.lit(0)).cast("bigint").alias("distinct_count"),
        F.col("_t.top").alias("top"), F.col("_t.freq").alias("freq"))


def column_overview(df: DataFrame) -> DataFrame:
    """Position, simple type, non-null and null counts of every column, in one pass."""
    fields = df.schema.fields
    row = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(f"`{f.name}`")).alias(f"_c{i}") for i, f in enumerate(fields)])
    structs = [F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                        F.lit(f.dataType.simpleString()).alias("data_type"),
                        F.col(f"_c{i}").alias("non_null"), (F.col("_rows") - F.col(f"_c{i}")).alias("nulls"))
               for i, f in enumerate(fields)]
    return row.select(F.explode(F.array(*structs)).alias("_o")).select("_o.*")


def completeness(df: DataFrame) -> DataFrame:
    """Row count, column count, and how many columns have no null."""
    ov = column_overview(df)
    return ov.agg(
        F.coalesce(F.max(F.col("non_null") + F.col("nulls")), F.lit(0)).cast("bigint").alias("row_count"),
        F.count(F.lit(1)).cast("int").alias("column_count"),
        F.count_if(F.col("nulls") == 0).cast("int").alias("complete_columns"),
    ).withColumn("incomplete_columns", (F.col("column_count") - F.col("complete_columns")).cast("int"))


def duplicate_count(df: DataFrame) -> DataFrame:
    """Rows, groups of identical rows (null equals null) and rows beyond the first of each group."""
    groups = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("row_count"),
                      F.count(F.lit(1)).alias("distinct_rows")).withColumn(
        "duplicates", F.col("row_count") - F.col("distinct_rows"))


def top_values(df: DataFrame, cols: list[str], k: int = 20, counts: DataFrame | None = None) -> DataFrame:
    """The ``k`` most common values of each column, null counted as a value, ranked 1..k.

    Ties go to the smaller value in binary order with null last. The rank filter lets Spark
    keep only the top ``k`` per column in each task before the final shuffle.
    """
    w = Window.partitionBy("column_name").orderBy(F.desc("n"), F.col("value").cast("binary").asc_nulls_last())
    return (_texts(df, cols, counts).withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
                  .select("column_name", "rank", "value", F.col("n").alias("row_count")))


def _with_fences(df: DataFrame, cols: list[str], k: float, counts: DataFrame | None) -> DataFrame:
    """(column_name, value, n) rows with their column's quartiles and fences."""
    chosen = _numbers(df, cols, counts)
    q = exact_quantiles(df, cols, {"q1": 0.25, "median": 0.5, "q3": 0.75}, counts)
    q = q.withColumn("lower", F.col("q1") - k * (F.col("q3") - F.col("q1"))).withColumn(
        "upper", F.col("q3") + k * (F.col("q3") - F.col("q1")))
    # One statistics row per profiled column: a broadcast bounded by the column list.
    return chosen.join(F.broadcast(q), "column_name", "left")


def _beyond_fences() -> Column:
    outside = (F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper"))
    return F.coalesce(F.sum(F.when(outside, F.col("n"))), F.lit(0)).cast("bigint").alias("outliers")


def box_stats(df: DataFrame, cols: list[str], k: float = 1.5, counts: DataFrame | None = None) -> DataFrame:
    """Quartiles, whiskers at the furthest values within ``k`` IQR, and values beyond the whiskers.

    Exact quartiles come first, then whiskers and outliers together. No value lies between a
    fence and its whisker, so a value is beyond a whisker exactly when it is beyond the fence.
    """
    v = F.col("value")
    inside = (v >= F.col("lower")) & (v <= F.col("upper"))
    return _for_every(cols, _with_fences(df, cols, k, counts).groupBy("column_name", "q1", "median", "q3").agg(
        F.min(F.when(inside, v)).alias("lower_whisker"), F.max(F.when(inside, v)).alias("upper_whisker"), _beyond_fences()), ["outliers"])


def iqr_outliers(df: DataFrame, cols: list[str], k: float = 1.5, counts: DataFrame | None = None) -> DataFrame:
    """Values strictly outside [q1 - k IQR, q3 + k IQR], as a count and a percentage of all rows."""
    return _for_every(cols, _with_fences(df, cols, k, counts).groupBy("column_name", "q1", "q3", "lower", "upper").agg(
        _beyond_fences(), F.sum("n").alias("_rows")).select(
        "column_name", "q1", "q3", "lower", "upper", "outliers",
        (F.col("outliers") * 100.0 / F.col("_rows")).alias("pct_outliers")), ["outliers"])


def moments(df: DataFrame, cols: list[str], counts: DataFrame | None = None) -> DataFrame:
    """Mean, median, deviation, range, bias-corrected skewness and excess kurtosis, percent null.

    The population figures g1 and g2 are corrected as
    G1 = g1 sqrt(n (n - 1)) / (n - 2) and G2 = ((n + 1) g2 + 6)(n - 1) / ((n - 2)(n - 3)).
    A constant column has skew and kurtosis 0.
    """
    chosen = _numbers(df, cols, counts)
    agg = _centred(chosen).join(exact_quantiles(df, cols, {"median": 0.5}, counts), "column_name", "left")
    n = F.col("filled").cast("double")
    spread = F.nullif(F.col("power2") / n, F.lit(0.0))
    g1, g2 = F.col("power3") / n / spread ** 1.5, F.col("power4") / n / spread ** 2 - 3
    const = F.col("min") == F.col("max")
    skew = F.when(n < 3, F.lit(None)).when(const, F.lit(0.0)).otherwise(g1 * F.sqrt(n * (n - 1)) / (n - 2))
    kurt = F.when(n < 4, F.lit(None)).when(const, F.lit(0.0)).otherwise(((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3)))
    return _for_every(cols, agg.select(
        "column_name", "mean", "median", _deviation().alias("std"), "min", "max",
        skew.cast("double").alias("skew"), kurt.cast("double").alias("kurtosis"),
        ((F.col("rows") - F.col("filled")) * 100.0 / F.col("rows")).alias("pct_null")))


class _PairSums:
    """Counts, means and centred sums of every pair of columns over the rows in which both have a value.

    Entry (i, j) of each square array is about column i in the rows where column j has a value too.
    """

    def __init__(self, width: int):
        square = (width, width)
        self.n, self.mean, self.squares, self.products = (np.zeros(square) for _ in range(4))
        self.low, self.high = np.full(square, np.inf), np.full(square, -np.inf)

    def add(self, values: np.ndarray, known: np.ndarray) -> None:
        """Take in a batch of rows; ``values`` is 0 where ``known`` is not set."""
        counts = known.astype(float)
        center = values.sum(0) / np.maximum(counts.sum(0), 1)
        off = (values - center) * counts
        n = counts.T @ counts
        some = np.maximum(n, 1)
        first = off.T @ counts
        self._merge(n, center[:, None] + first / some, (off ** 2).T @ counts - first ** 2 / some, off.T @ off - first * first.T / some)
        for i in range(values.shape[1]):
            both = known & known[:, i:i + 1]
            self.low[i] = np.minimum(self.low[i], np.where(both, values[:, i:i + 1], np.inf).min(0))
            self.high[i] = np.maximum(self.high[i], np.where(both, values[:, i:i + 1], -np.inf).max(0))

    def _merge(self, n: np.ndarray, mean: np.ndarray, squares: np.ndarray, products: np.ndarray) -> None:
        total = self.n + n
        share = n / np.maximum(total, 1)
        apart = np.where((self.n > 0) & (n > 0), mean - self.mean, 0)
        self.squares += squares + apart ** 2 * self.n * share
        self.products += products + apart * apart.T * self.n * share
        self.mean = np.where(self.n > 0, self.mean + (mean - self.mean) * share, mean)
        self.n = total


_PAIR = "x int, y int, n double, mean_x double, mean_y double, sxx double, syy double, sxy double, low_x double, high_x double, low_y double, high_y double"


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair over pairwise-complete rows.

    Each task keeps the sums of all pairs in a few small arrays, fed by batches of rows, and passes on one row
    per pair. Null (not an error, not NaN) when fewer than two complete rows or either side is constant.
    """
    from innsight.session import ship_package

    ship_package(df.sparkSession)
    width = len(cols)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = _PairSums(width)
        for batch in batches:
            if batch.num_rows:
                sums.add(np.column_stack([c.fill_null(0).to_numpy(zero_copy_only=False) for c in batch.columns]),
                         np.column_stack([c.is_valid().to_numpy(zero_copy_only=False) for c in batch.columns]))
        i, j = np.triu_indices(width)
        both = lambda a: (a[i, j], a[j, i])
        out = [i, j, sums.n[i, j], *both(sums.mean), *both(sums.squares), sums.products[i, j], sums.low[i, j], sums.high[i, j], sums.low[j, i], sums.high[j, i]]
        some = out[2] > 0
        yield pa.RecordBatch.from_arrays([pa.array(a[some], pa.int32() if k < 2 else pa.float64()) for k, a in enumerate(out)], names=[f.split()[0] for f in _PAIR.split(", ")])

    parts = df.select(*[F.col(c).cast("double").alias(f"c{k}") for k, c in enumerate(cols)]).mapInArrow(summed, _PAIR)
    between = lambda a, b: F.sum(F.col("n") * F.col(a) * F.col(b)) - F.sum(F.col("n") * F.col(a)) * F.sum(F.col("n") * F.col(b)) / F.sum("n")
    agg = parts.groupBy("x", "y").agg(
        F.sum("n").alias("n"), (F.sum("sxy") + between("mean_x", "mean_y")).alias("sxy"), (F.sum("sxx") + between("mean_x", "mean_x")).alias("sxx"),
        (F.sum("syy") + between("mean_y", "mean_y")).alias("syy"),
        ((F.min("low_x") < F.max("high_x")) & (F.min("low_y") < F.max("high_y"))).alias("vary"))
    r = F.when(F.col("x") == F.col("y"), F.lit(1.0)).otherwise(F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy")))
    pairs = [(i, j, cols[i], cols[j]) for i in range(width) for j in range(i, width)]
    named = df.sparkSession.createDataFrame(pairs, "x int, y int, name_x string, name_y string").join(agg, ["x", "y"], "left").select(
        F.col("name_x").alias("x"), F.col("name_y").alias("y"), F.when((F.col("n") >= 2) & F.col("vary"), r).alias("corr"))
    one, other = F.struct("x", "y", "corr"), F.struct(F.col("y").alias("x"), F.col("x").alias("y"), "corr")
    return named.select(F.explode(F.when(F.col("x") == F.col("y"), F.array(one)).otherwise(F.array(one, other))).alias("_r")).select("_r.*")


def negative_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """Columns holding negative values and how many; columns without negatives are absent."""
    row = df.agg(*[F.count_if(F.col(c) < 0).alias(c) for c in cols])
    long = row.unpivot([], cols, "column_name", "negatives")
    return long.filter(F.col("negatives") > 0)


def sample_values(df: DataFrame, cols: list[str], id_cols: list[str], n: int = 1000, seed: int = 0,
                  keys: list[str] = ["property_id"]) -> DataFrame:
    """Up to ``n`` non-null values per key and column, without replacement, reproducibly.

    Rows are ranked by a seeded hash of their identity and column; the ``rank <= n`` filter is
    applied per task before the shuffle, so a hot key ships at most ``n`` rows per task.
    """
    long = long_numeric(df, cols, keep=[*keys, *id_cols]).filter(F.col("value").isNotNull())
    h = F.xxhash64(F.lit(seed), "column_name", *id_cols)
    w = Window.partitionBy(*keys, "column_name").orderBy(h, *id_cols, "value")
    return (long.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= n)
                .select(*keys, "column_name", *id_cols, "value"))


def approx_quantiles(df: DataFrame, cols: list[str], qs: list[float], accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles (rank error about n / accuracy) of each column, with exact n."""
    agg = long_numeric(df, cols).groupBy("column_name").agg(
        F.count("value").alias("n"),
        F.percentile_approx("value", F.array(*[F.lit(q) for q in qs]), accuracy).alias("_v"))
    return _for_every(cols, agg, ["n"]).select("column_name", F.posexplode(F.array(*[F.lit(q) for q in qs])).alias("_i", "q"), "n", "_v").select(
        "column_name", "q", "n", F.col("_v")[F.col("_i")].alias("value"))


def approx_distinct(df: DataFrame, cols: list[str], rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct non-null values per column, in one pass."""
    row = df.agg(*[F.approx_count_distinct(F.col(c), rsd).cast("double").alias(c) for c in cols])
    return row.unpivot([], cols, "column_name", "estimate")


def _decimal_text(number: Column) -> Column:
    """A double in plain digits; only numbers beyond a decimal's range keep an exponent."""
    text = number.cast("string")
    plain = F.regexp_replace(text.try_cast("decimal(38,16)").cast("string"), r"(\.\d+?)0+$", "$1")
    return F.when(text.contains("E"), F.coalesce(plain, text)).otherwise(text)


def _profile_text(value: Column, kind: T.DataType) -> Column:
    if isinstance(kind, (T.DoubleType, T.FloatType)):
        return _decimal_text(value.cast("double"))
    return F.date_format(value, "yyyy-MM-dd HH:mm:ss") if isinstance(kind, (T.TimestampNTZType, T.TimestampType)) else value.cast("string")


def _column_profile(df: DataFrame, position: int, f: T.StructField) -> DataFrame:
    """One row about one column, from how often each of its values occurs."""
    counts = df.select(F.col(f"`{f.name}`").alias("v")).groupBy("v").agg(F.count(F.lit(1)).alias("n"))
    known = F.col("v").isNotNull()
    total = F.sum(F.col("n") * F.col("v").cast("double")) if isinstance(f.dataType, T.NumericType) else F.lit(None).cast("double")
    figures = counts.agg(
        F.coalesce(F.sum(F.when(known, F.col("n"))), F.lit(0)).alias("non_null"), F.coalesce(F.sum(F.when(~known, F.col("n"))), F.lit(0)).alias("nulls"),
        F.count("v").alias("distinct_count"), F.min("v").alias("_min"), F.max("v").alias("_max"), total.alias("_total"),
        F.min_by(F.struct("v", "n"), F.when(known, F.struct((-F.col("n")).alias("neg"), "v"))).alias("_top"))
    text = lambda value: _profile_text(value, f.dataType)
    return figures.select(
        F.lit(position).alias("_pos"), F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"), "non_null", "nulls", "distinct_count",
        text(F.col("_min")).alias("min_text"), text(F.col("_max")).alias("max_text"), (F.col("_total") / F.nullif("non_null", F.lit(0))).alias("mean"),
        text(F.col("_top.v")).alias("top"), F.col("_top.n").alias("top_count"))


def profile(df: DataFrame) -> DataFrame:
    """One row per column: type, nulls, distinct values, bounds and commonest value as text, mean.

    Each column is counted on its own, so that a task holds the values of one column, not of all. Together the scans
    read every column once.
    """
    parts = [_column_profile(df, i, f) for i, f in enumerate(df.schema.fields)]
    return reduce(DataFrame.unionByName, parts).orderBy("_pos").drop("_pos")


_NORMALITY_SCHEMA = "{keys}, measure string, n bigint, w double, p double"


def normality_test(series: DataFrame, measures: list[str], keys: list[str] = ["property_id"],
                   alpha: float = 0.05) -> DataFrame:
    """Shapiro-Wilk W and p per key and measure; ``normal`` is p > alpha.

    Sizes and constancy are decided in Spark, so only groups with 3..5000 values that are not all
    equal are shipped to Python, one bounded group per task call. Others get null statistics.
    """
    from innsight.functions.shapiro import MAX_N, MIN_N, shapiro_wilk
    from innsight.session import ship_package

    ship_package(series.sparkSession)
    long = series.select(*keys, F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures
    ])).alias("_m")).select(*keys, "_m.measure", "_m.value").filter(F.col("value").isNotNull())
    w_all = Window.partitionBy(*keys, "measure")
    sized = (long.withColumn("n", F.count(F.lit(1)).over(w_all))
                 .withColumn("_const", F.min("value").over(w_all) == F.max("value").over(w_all)))
    testable = sized.filter((F.col("n") >= MIN_N) & (F.col("n") <= MAX_N) & ~F.col("_const"))
    schema = ", ".join(f"{k} {series.schema[k].dataType.simpleString()}" for k in keys) + \
        ", measure string, n bigint, w double, p double"

    def test(pdf):
        import pandas as pd
        res = shapiro_wilk(pdf["value"].to_numpy())
        row = {k: pdf[k].iloc[0] for k in keys}
        row.update(measure=pdf["measure"].iloc[0], n=len(pdf), w=res[0], p=res[1])
        return pd.DataFrame([row])

    tested = testable.select(*keys, "measure", "value").groupBy(*keys, "measure").applyInPandas(test, schema)
    untested = (sized.filter((F.col("n") < MIN_N) | (F.col("n") > MAX_N) | F.col("_const"))
                     .groupBy(*keys, "measure").agg(F.first("n").alias("n"))
                     .select(*keys, "measure", "n", F.lit(None).cast("double").alias("w"),
                             F.lit(None).cast("double").alias("p")))
    out = tested.unionByName(untested)
    return out.withColumn("normal", F.when(F.col("p").isNotNull(), F.col("p") > alpha))
