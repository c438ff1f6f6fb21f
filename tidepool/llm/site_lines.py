"""Removal of boilerplate lines by their frequency relative to the site.

A line that a site repeats on more than a given share of its pages is part of
the site's template, not of the page.  Lines are compared without surrounding
blanks, by a 64-bit hash.  Copies of a page repeat its content, not a template:
equal texts count as one page, and a line's frequency is that among pages with
mostly lines of their own, where copied content does not stand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.common import free_name, read, staged, without


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def _frequent(lines: DataFrame, totals: DataFrame, share: float, min_pages: int) -> DataFrame:
    """Host and key of the ``lines`` on more than a ``share`` of the host's pages and on ``min_pages`` at least."""
    counted = lines.groupBy("host", "line").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_pages)
    joined = counted.alias("c").join(totals.alias("t"), F.col("c.host").eqNullSafe(F.col("t.host")))
    return joined.where(F.col("n") > share * F.col("pages")).select("c.host", "line")


def _by_host(lines: DataFrame, name: str) -> DataFrame:
    return staged(lines.groupBy("host").agg(F.collect_set("line").alias("lines")), name)


def boilerplate(
    pages: DataFrame, text: str = "text", host: str = "source", max_ratio: float = 0.01, min_pages: int = 5,
    site_wide: float = 0.75,
) -> DataFrame:
    """One row per host with ``lines``, the keys of its boilerplate lines.

    A line is boilerplate if it stands on more than ``max_ratio`` of the
    host's pages and on ``min_pages`` pages at least, counting only pages of
    which such lines are less than half.  One on more than ``site_wide`` of all
    pages always is.  Pages with equal texts are one.  A host has at most its
    mean number of lines per page, divided by ``max_ratio``, of them.
    """
    line = lambda x: F.struct(_line_key(x).alias("line"), F.length(F.trim(x)).alias("chars"))
    lines = F.array_distinct(F.filter(F.transform(F.split(text, "\n"), line), lambda x: x["chars"] > 0))
    texts = pages.select(F.col(f"`{host}`").alias("host"), F.xxhash64(text).alias("text_key"), lines.alias("own"))
    texts = staged(texts.groupBy("host", "text_key").agg(F.first("own").alias("own")), "site_pages")
    totals = texts.groupBy("host").agg(F.count(F.lit(1)).alias("pages"))
    every = texts.select("host", F.explode("own.line").alias("line"))
    common = _by_host(_frequent(every, totals, max_ratio, min_pages), "site_common")
    joined = texts.join(common, texts["host"].eqNullSafe(common["host"])).select(texts["host"], "own", "lines")
    repeated = F.filter("own", lambda x: F.array_contains("lines", x["line"]))
    chars = lambda part: F.aggregate(part, F.lit(0), lambda total, x: total + x["chars"])
    varied = joined.where(2 * chars(repeated) < chars(F.col("own"))).select("host", F.explode(repeated["line"]).alias("line"))
    return _by_host(
        _frequent(varied, totals, max_ratio, min_pages).union(_frequent(every, totals, site_wide, min_pages)), "site_lines"
    )


def drop_boilerplate(
    pages: DataFrame, text: str = "text", host: str = "source", max_ratio: float = 0.01, min_pages: int = 5,
    site_wide: float = 0.75,
) -> DataFrame:
    """All rows of ``pages`` without boilerplate lines, and ``lines_dropped``, which replaces a column of that name.

    Other columns stay as they are.  Pages without a host form one site.  A
    null text stays null.
    """
    found = boilerplate(pages, text, host, max_ratio, min_pages, site_wide)
    joined = pages.alias("p").join(found.alias("b"), F.col(f"p.`{host}`").eqNullSafe(F.col("b.host")), "left")
    lines = F.split(F.col(f"p.`{text}`"), "\n")
    kept = F.when(
        F.col("b.lines").isNull(), lines
    ).otherwise(F.filter(lines, lambda line: ~F.array_contains(F.col("b.lines"), _line_key(line))))
    rest = free_name(pages.columns, "rest")
    columns = [F.array_join(rest, "\n").alias(c) if c == text else F.col(f"p.`{c}`") for c in without(pages.columns, ["lines_dropped"])]
    return joined.withColumn(rest, kept).select(*columns, (F.size(lines) - F.size(rest)).alias("lines_dropped"))


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without the lines that its source repeats."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return drop_boilerplate(docs).select("doc_id", "text", "lines_dropped")
