"""URL filter: explicit rules first, then gradient-boosted trees on what a URL looks like.

The trees see lengths, depth, digits, hyphens, entropy, parameters and how often
labelled URLs with the same host suffix were blocked, but never the words of a
URL. Everything is built from Spark's own functions and Spark ML.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.expressions import count_characters, let, lower_ascii

RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))
BLOCKED_NAMES = ("adult", "ads-track", "casino", "cheap-pills", "free-bets", "spam")
LABELLED_ROWS = 50_000
FEATURES = ["url_length", "host_length", "host_labels", "host_hyphens", "host_entropy", "path_depth", "digit_ratio", "parameters", "suffix_blocked"]


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path of a URL; both empty for null and where there is no ``://``."""
    part = lambda n: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", n), F.lit(""))
    return lower_ascii(part(1)), part(2)


def longest_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule (host, path, verdict) that fits the host or a parent of it and begins the path; null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for name, start, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def label_by_name(urls: DataFrame, names=BLOCKED_NAMES) -> DataFrame:
    """Labelled URLs (url, blocked): blocked are those whose host bears one of the names."""
    host = split_url(F.col("url"))[0]
    return urls.where(host != "").select("url", F.greatest(F.lit(False), *[host.contains(n) for n in names]).alias("blocked"))


def _entropy(text: Column) -> Column:
    share = lambda letters, x: F.size(F.filter(letters, lambda y: y == x)) / F.size(letters)
    bits = lambda letters: F.aggregate(F.array_distinct(letters), F.lit(0.0), lambda total, x: total - share(letters, x) * F.log2(share(letters, x)))
    return let(F.split(text, ""), bits)


def _features(urls: DataFrame) -> DataFrame:
    """urls with the lexical features and the host suffix, its last two labels."""
    url = F.coalesce("url", F.lit(""))
    host, path = split_url(F.col("url"))
    parts = urls.withColumns({"_host": host, "_path": path})
    return parts.withColumns({
        "url_length": F.length(url), "host_length": F.length("_host"), "host_labels": F.size(F.split("_host", r"\.")),
        "host_hyphens": count_characters(F.col("_host"), "-"), "host_entropy": _entropy(F.col("_host")),
        "path_depth": count_characters(F.col("_path"), "/"), "digit_ratio": count_characters(url, "0123456789") / F.greatest(F.length(url), F.lit(1)),
        "parameters": F.when(url.contains("?"), count_characters(url, "&") + 1).otherwise(0), "_suffix": F.substring_index("_host", ".", -2),
    })


def _with_suffix(rows: DataFrame, suffixes: DataFrame, usual: float) -> DataFrame:
    """The suffix table has at most as many rows as the labelled sample, so it is safe to broadcast."""
    joined = rows.join(F.broadcast(suffixes), "_suffix", "left")
    return joined.withColumn("suffix_blocked", F.coalesce("_rate", F.lit(usual)))


def judge_urls(pages: DataFrame, labelled: DataFrame, rules=RULES, labelled_rows: int = LABELLED_ROWS) -> DataFrame:
    """Verdict on every page's URL: that of the longest fitting rule, else that of the trees.

    The trees learn from about ``labelled_rows`` of the labelled URLs, chosen by
    hash, or from all if there are fewer. If those don't hold both verdicts,
    pages without a rule get the only one there is, or ``allow``. Null URLs have
    an empty host and path and are judged like any other. Returns page_id, host,
    path, rule and verdict.
    """
    size = max(labelled.count(), 1)
    share = int(min(1.0, labelled_rows / size) * 1_000_000)
    sample = _features(labelled.where(F.pmod(F.xxhash64("url"), F.lit(1_000_000)) < share)).checkpoint()
    total, blocked = sample.agg(F.count("*"), F.coalesce(F.sum(F.col("blocked").cast("int")), F.lit(0))).first()
    host, path = split_url(F.col("url"))
    rows = pages.select("page_id", "url", host.alias("host"), path.alias("path"), longest_rule(host, path, rules).alias("found"))
    if 0 < blocked < total:
        usual = blocked / total
        suffixes = sample.groupBy("_suffix").agg(((F.sum(F.col("blocked").cast("int")) + 10 * usual) / (F.count("*") + 10)).alias("_rate")).checkpoint()
        gather = VectorAssembler(inputCols=FEATURES, outputCol="features")
        examples = gather.transform(_with_suffix(sample, suffixes, usual)).select("features", F.col("blocked").cast("double").alias("label"))
        model = GBTClassifier(maxIter=10, maxDepth=4, seed=1).fit(examples)
        rows = model.transform(gather.transform(_with_suffix(_features(rows), suffixes, usual)))
        guess = F.when(F.col("prediction") > 0.5, "block").otherwise("allow")
    else:
        guess = F.lit("block" if blocked else "allow")
    return rows.select("page_id", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", guess).alias("verdict"))
