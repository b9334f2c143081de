"""Drop lines that a web site repeats on many of its pages.

A line's frequency is relative to its site: the pages of a host that contain the
line, divided by all pages of that host.  Menus, notices and footers stand on a
large share of a site's pages, article text doesn't.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folioflow.llm.staging import staged

#: Lines on more than this share of a host's pages are boilerplate.
BOILERPLATE_RATIO = 0.2
_HIDDEN = r"(?is)<script\b.*?</script\s*>|<style\b.*?</style\s*>|<!--.*?-->"
_BREAKS = (r"(?i)</?(?:address|article|aside|blockquote|body|br|dd|div|dl|dt|figcaption|figure|footer|form|h[1-6]|head|header"
           r"|hr|html|li|main|nav|ol|p|pre|section|table|tbody|td|th|thead|title|tr|ul)\b[^>]*>")
_ENTITIES = {"&nbsp;": " ", "&lt;": "<", "&gt;": ">", "&quot;": '"', "&#39;": "'", "&amp;": "&"}


def page_lines(html: Column) -> Column:
    """The visible lines of an HTML text, trimmed, without empty ones."""
    text = F.regexp_replace(F.regexp_replace(F.coalesce(html, F.lit("")), _HIDDEN, ""), _BREAKS, "\n")
    text = F.regexp_replace(text, r"<[^>\n]*>", "")
    for entity, sign in _ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(sign))
    return F.filter(F.transform(F.split(text, "\n"), lambda line: F.trim(line)), lambda line: line != "")


def _key(line: Column) -> Column:
    """128 bits that stand for a line."""
    return F.struct(F.xxhash64(line).alias("a"), F.xxhash64(F.lit("line"), line).alias("b"))


def drop_site_boilerplate(pages: DataFrame, ratio: float = BOILERPLATE_RATIO) -> DataFrame:
    """Return ``page_id, host, n_lines, n_dropped, text`` for every row of ``pages(page_id, url, html)``.

    A line that occurs several times on a page counts once, and one that stands on a
    single page of its host stays.  Pages without a host (a null or broken url) keep all
    lines.  A null html has no lines.  ``ratio`` also bounds the
    boilerplate of a host: at most an average page's lines divided by it.
    """
    host = F.nullif(F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))
    lines = pages.select(F.col("page_id").cast("long").alias("page_id"), host.alias("host"), page_lines(F.col("html")).alias("lines"))
    sited = lines.filter("host is not null")
    totals = sited.groupBy("host").agg(F.count("*").alias("pages"))
    repeated = (sited.select("host", F.explode(F.array_distinct(F.transform("lines", _key))).alias("line"))
                .groupBy("host", "line").agg(F.count("*").alias("n")).filter("n > 1"))
    boilerplate = staged(repeated.join(totals, "host").filter(F.col("n") > ratio * F.col("pages"))
                         .groupBy("host").agg(F.collect_list("line").alias("repeated")), "boilerplate")
    kept = F.when(F.col("repeated").isNull(), F.col("lines")).otherwise(
        F.filter("lines", lambda line: ~F.array_contains("repeated", _key(line))))
    return (lines.join(boilerplate, "host", "left").withColumn("kept", kept)
            .select("page_id", "host", F.size("lines").cast("long").alias("n_lines"),
                    (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"),
                    F.array_join("kept", "\n").alias("text")))


def pages_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text of every page without the lines that its site repeats."""
    return drop_site_boilerplate(spark.read.parquet(f"{tables_dir}/pages.parquet"))
