"""URL filter: hand-written rules, and boosted trees on lexical features elsewhere.

URLs that a rule covers are the labelled examples.  Gradient-boosted trees
learn from them what blocked URLs look like: their length, depth, digits,
entropy, parameters, and how often URLs under the same suffix are blocked.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.common import bounded_sample, read, staged, without

#: Verdict and pattern (host, then start of the path) of each rule.
DEFAULT_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
FEATURES = ("length", "host_length", "labels", "depth", "digit_ratio", "hyphens", "entropy", "parameters", "suffix_rate")


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case."""
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.locate("://", F.coalesce(url, F.lit("")))
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Struct of ``rule`` and ``verdict`` of the longest rule that fits, else null.

    A rule fits its host and all subdomains, where the path starts with the
    rule's.  Of equally long rules the one listed first wins.
    """
    found = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        site, slash, start = rule.partition("/")
        fits = ((host == site) | host.endswith(f".{site}")) & path.startswith(slash + start)
        found.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*found) if found else F.lit(None).cast("struct<rule:string,verdict:string>")


def _lexical(urls: DataFrame) -> DataFrame:
    """The features that a URL has by itself, and ``suffix``, the last label of its host."""
    url = F.coalesce(F.col("url"), F.lit(""))
    length = F.greatest(F.length(url), F.lit(1))
    count = lambda char, text: F.length(text) - F.length(F.replace(text, char, F.lit("")))
    share = lambda char: count(char, url) / length
    entropy = F.aggregate(F.array_distinct(F.split(url, "")), F.lit(0.0), lambda sum_, char: sum_ - F.when(
        F.length(char) > 0, share(char) * F.log2(share(char))).otherwise(0.0))
    return urls.withColumns({
        "length": F.length(url).cast("double"),
        "host_length": F.length("host").cast("double"),
        "labels": count(F.lit("."), F.col("host")).cast("double"),
        "depth": count(F.lit("/"), F.col("path")).cast("double"),
        "digit_ratio": F.length(F.regexp_replace(url, "[^0-9]", "")) / length,
        "hyphens": count(F.lit("-"), url).cast("double"),
        "entropy": entropy,
        "parameters": F.length(F.regexp_replace(url, "[^=]", "")).cast("double"),
        "suffix": F.substring_index("host", ".", -1),
    })


def judge(
    pages: DataFrame, keep: list[str], url: str = "url", rules: Sequence[tuple[str, str]] = DEFAULT_RULES,
    max_training_rows: int = 50_000, trees: int = 15,
) -> DataFrame:
    """Columns ``keep`` of every row with ``host``, ``path``, ``rule``, ``verdict`` and ``block_score``.

    A covered URL gets its rule's verdict, any other ``block`` if the trees
    give blocking a probability of a half or more.  Null URLs and those
    without ``://`` have an empty host and path and are judged by the trees.
    The trees learn from about ``max_training_rows`` covered URLs at most; if
    all of those have one verdict, the others get it too (``allow`` if none
    is covered).  The new columns replace kept ones of the same name.
    """
    keep = without(keep, ["host", "path", "rule", "verdict", "block_score"])
    rows = pages.select(*(F.col(c).alias(f"_{c}") for c in keep), F.col(url).alias("url"))
    rows = rows.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    rows = staged(_lexical(rows.withColumn("found", longest_rule(F.col("host"), F.col("path"), rules))), "urls")
    covered = rows.where(F.col("found").isNotNull()).withColumn("label", (F.col("found.verdict") == "block").cast("double"))
    blocked = covered.agg(F.avg("label")).first()[0]
    if blocked in (None, 0.0, 1.0):
        judged = rows.withColumn("block_score", F.lit(blocked or 0.0))
    else:
        # Smoothed towards the overall rate, so that rare suffixes say little.
        rate = (F.sum("label") + 20 * blocked) / (F.count("label") + 20)
        suffixes = covered.groupBy("suffix").agg(rate.alias("suffix_rate"))
        assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
        described = assembler.transform(rows.join(staged(suffixes, "suffixes"), "suffix", "left").fillna(blocked, ["suffix_rate"]))
        examples = described.where(F.col("found").isNotNull()).select(
            "url", "features", (F.col("found.verdict") == "block").cast("double").alias("label")
        )
        model = GBTClassifier(maxIter=trees, maxDepth=4, stepSize=0.3, seed=1).fit(bounded_sample(examples, "url", max_training_rows))
        judged = model.transform(described).withColumn("block_score", vector_to_array("probability")[1])
    learned = F.when(F.col("block_score") >= 0.5, "block").otherwise("allow")
    return judged.select(
        *(F.col(f"_{c}").alias(c) for c in keep), "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", learned).alias("verdict"), "block_score",
    )


def page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return judge(read(spark, tables_dir, "pages"), ["page_id"])
