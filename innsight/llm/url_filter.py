"""Allow or block web addresses: listed rules first, then boosted trees over how an address is written."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innsight.llm.common import stored

ALLOW, BLOCK = "allow", "block"
# What stands between :// and the next /, ? or #, and from there up to ? or #.
HOST_AND_PATH = r"(?s)^.*?://([^/?#]*)([^?#]*)"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# A suffix's own share of blocked addresses weighs as much as this many addresses with the overall share.
PRIOR = 20


@dataclass
class UrlModel:
    """Boosted trees, and the share of blocked addresses by host suffix and overall."""

    trees: GBTClassificationModel
    suffixes: dict[str, float]
    overall: float


def with_parts(urls: DataFrame) -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path``; both are empty for a null ``url`` and for one without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract("url", HOST_AND_PATH, i), F.lit(""))
    return urls.withColumns({"host": F.translate(part(1), CAPITALS, SMALL), "path": part(2)})


def _count(text: Column | str, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("double")


def _entropy(text: Column | str) -> Column:
    """Bits a character, where all but visible ASCII characters count as one."""
    plain = F.regexp_replace(text, r"[^\x21-\x7E]", "\x7f")
    n = F.char_length(plain)
    kinds = F.filter(F.array_distinct(F.split(plain, "")), lambda c: c != "")
    share = lambda c: (n - F.char_length(F.replace(plain, c, F.lit("")))) / n
    return F.aggregate(kinds, F.lit(0.0), lambda bits, c: bits - share(c) * F.log2(share(c)))


def _suffix() -> Column:
    """The last part of the host, without a port."""
    return F.regexp_extract("host", r"([^.:]*)(?::\d*)?$", 1)


def _features() -> dict[str, Column]:
    n, host_n = F.char_length("_url"), F.char_length("host")
    return {
        "length": n, "host_length": host_n,
        "host_parts": F.size(F.split("host", r"\.")),
        "longest_part": F.array_max(F.transform(F.split("host", r"\."), F.char_length)),
        "depth": _count("path", "/[^/]"),
        "digits": _count("_url", "[0-9]") / F.greatest(n, F.lit(1)),
        "host_digits": _count("host", "[0-9]") / F.greatest(host_n, F.lit(1)),
        "hyphens": _count("_url", "-"), "host_hyphens": _count("host", "-"),
        "entropy": _entropy("_url"), "host_entropy": _entropy("host"),
        "parameters": _count("_url", "[?&;][^&;#]"),
        "suffix_blocked": F.col("_share"),
    }


def _described(urls: DataFrame, suffixes: dict[str, float], overall: float) -> DataFrame:
    """Add the vector ``features``. The table of suffixes is broadcast: it is no longer than the fitting sample."""
    shares = urls.sparkSession.createDataFrame(list(suffixes.items()), "_suffix string, _known double")
    known = (with_parts(urls).withColumn("_url", F.coalesce("url", F.lit("")))
             .join(F.broadcast(shares), _suffix() == F.col("_suffix"), "left").withColumn("_share", F.coalesce("_known", F.lit(overall))))
    features = _features()
    wide = known.select(*urls.columns, "host", "path", *[c.cast("double").alias(f"_{name}_feature") for name, c in features.items()])
    return VectorAssembler(inputCols=[f"_{name}_feature" for name in features], outputCol="features").transform(wide)


def fit_url_model(labelled: DataFrame, most: int = 20_000, trees: int = 20, depth: int = 4, seed: int = 0) -> UrlModel:
    """Fit on labelled addresses: ``url`` and ``blocked`` (1 or 0). Rows with a null label teach nothing.

    At most ``most`` addresses are used, those that a hash of the address puts first.
    """
    given = labelled.filter("blocked is not null").select("url", F.col("blocked").cast("double").alias("blocked"))
    sample = stored(given.orderBy(F.xxhash64("url"), "url", "blocked").limit(most), "labelled-urls")
    overall = sample.agg(F.avg("blocked")).first()[0]
    if overall is None:
        raise ValueError("no labelled addresses to learn from")
    by_suffix = with_parts(sample).groupBy(_suffix().alias("suffix")).agg(F.sum("blocked").alias("blocked"), F.count("*").alias("n"))
    suffixes = {r["suffix"]: (r["blocked"] + PRIOR * overall) / (r["n"] + PRIOR) for r in by_suffix.collect()}
    learner = GBTClassifier(labelCol="blocked", maxIter=trees, maxDepth=depth, stepSize=0.3, minInstancesPerNode=5, seed=seed)
    return UrlModel(learner.fit(_described(sample, suffixes, overall).select("features", "blocked")), suffixes, overall)


def _rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """The rules for each distinct host or a domain above it: _host, rules."""
    most = rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 0
    parts = F.least(F.size(F.split("host", r"\.")), F.lit(most))
    domains = hosts.distinct().filter(parts > 0).withColumn("k", F.explode(F.sequence(F.lit(1), parts)))
    domains = domains.select(F.col("host").alias("_host"), F.call_function("substring_index", "host", F.lit("."), -F.col("k")).alias("domain"))
    text = F.concat("host", "path")
    listed = rules.select(F.col("host").alias("_domain"), F.struct(F.char_length(text).alias("length"), text.alias("rule"), "verdict", "path").alias("rule"))
    return domains.join(listed, F.col("domain") == F.col("_domain")).groupBy("_host").agg(F.collect_set("rule").alias("rules"))


def judge_urls(pages: DataFrame, rules: DataFrame, model: UrlModel) -> DataFrame:
    """Whether to allow or block every address: page_id, host, path, rule, verdict, blocked_chance.

    ``rules`` has the columns host, path and verdict (allow or block). A rule fits its host and all hosts below
    it if the address's path starts with the rule's. The longest fitting rule decides (ties: the greatest text,
    then block before allow), and ``rule`` shows its host and path. Where none fits, ``rule`` is null and
    the model decides; ``blocked_chance`` is its estimate for every address.

    A null address, or one without ``://``, has an empty host and path, fits no rule and is judged by the model.
    Repeated rows give repeated results; other columns of ``pages`` are ignored. Rules meet distinct hosts, so
    a host with many pages is looked up once.
    """
    judged = model.trees.transform(_described(pages.select("page_id", "url"), model.suffixes, model.overall))
    judged = judged.select("page_id", "host", "path", "prediction", vector_to_array("probability")[1].alias("blocked_chance"))
    by_host = _rules_by_host(with_parts(pages.select("url")).select("host"), rules)
    fitting = F.filter("rules", lambda r: F.startswith("path", r["path"]))
    found = judged.join(by_host, F.col("host") == F.col("_host"), "left").withColumn("found", F.array_max(fitting))
    own = F.when(F.col("prediction") == 1, BLOCK).otherwise(ALLOW)
    return found.select("page_id", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", own).alias("verdict"), "blocked_chance")
