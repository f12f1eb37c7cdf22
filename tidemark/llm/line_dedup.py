"""Removal of boilerplate lines, judged by how common they are on their site.

A line that a large part of one host's pages carry is furniture of that
host (menus, notices), wherever else it occurs. Lines are compared by a
64-bit hash of their trimmed text, so no line text is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import SALTS, documents, look_up, written


# White space at the ends of a line, as Windows texts and indented ones have.
BLANK = " \t\r\f\v"


def _trimmed(line: Column) -> Column:
    return F.trim(line, F.lit(BLANK))


def _per_host(lines: DataFrame) -> DataFrame:
    return lines.groupBy("host").agg(F.collect_set("line").alias("common"))


def boilerplate_lines(pages: DataFrame, ratio: float, min_pages: int) -> DataFrame:
    """Per host, the hashes of the lines that at least ``min_pages`` pages
    and more than ``ratio`` of all its pages carry. Pages with the same lines
    count once, or the text of many copies would pass for boilerplate. A host
    has fewer than (mean lines of a page) / ratio of them.

    Near copies share most of their text too. So ``min_pages`` of the pages
    must be ones that such lines make up less than half of."""
    line = lambda x: F.struct(F.xxhash64(_trimmed(x)).alias("line"), F.length(_trimmed(x)).alias("size"))
    lines = F.array_distinct(F.transform(F.filter(F.split("text", "\n"), lambda x: _trimmed(x) != ""), line))
    texts = written(pages.select("host", lines.alias("lines")).distinct(), "distinct-pages")
    carried = texts.select("host", F.explode("lines.line").alias("line")).groupBy("host", "line").agg(F.count(F.lit(1)).alias("carrying"))
    totals = texts.groupBy("host").agg(F.count(F.lit(1)).alias("pages"))
    frequent = carried.where(F.col("carrying") >= min_pages).join(totals, "host").where(F.col("carrying") / F.col("pages") > ratio)
    marked = look_up(texts.withColumn("page", F.xxhash64("lines")), written(_per_host(frequent), "frequent-lines"), "host", "page")
    shared = F.filter("lines", lambda x: F.array_contains("common", x["line"]))
    size = lambda part: F.aggregate(part, F.lit(0), lambda total, x: total + x["size"])
    own = marked.where(2 * size(shared) < size(F.col("lines"))).select("host", F.explode(shared["line"]).alias("line"))
    proven = own.groupBy("host", "line").agg(F.count(F.lit(1)).alias("carrying")).where(F.col("carrying") >= min_pages)
    return _per_host(proven)


def drop_boilerplate(pages: DataFrame, ratio: float = 0.02, min_pages: int = 3) -> DataFrame:
    """Pages (``id``, ``host``, ``text``) without their host's boilerplate.

    Returns id, host, text, lines (before) and dropped_lines. Blank lines
    stay and are never boilerplate; a null text stays null with no lines;
    pages without a host count as one nameless host; copies of a page count
    as one. The other lines keep their order.
    """
    pages = pages.select("id", F.coalesce("host", F.lit("")).alias("host"), "text")
    common = written(boilerplate_lines(pages, ratio, min_pages), "boilerplate")
    # a host may own a third of all pages: its pages are dealt over SALTS tasks
    common = common.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salted = pages.withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(SALTS)).cast("int"))
    lines = F.split("text", "\n")
    kept = F.filter(lines, lambda line: ~F.array_contains("common", F.xxhash64(_trimmed(line))))
    return (
        salted.join(common, ["host", "salt"], "left")
        .withColumn("kept", F.when(F.col("common").isNull(), lines).otherwise(kept))
        .select(
            "id",
            "host",
            F.array_join("kept", "\n").alias("text"),
            F.coalesce(F.size(lines), F.lit(0)).alias("lines"),
            F.coalesce(F.size(lines) - F.size("kept"), F.lit(0)).alias("dropped_lines"),
        )
    )


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines common on its source."""
    pages = documents(spark, data_dir).select(F.col("doc_id").alias("id"), F.col("source").alias("host"), "text")
    return drop_boilerplate(pages).withColumnRenamed("id", "doc_id").withColumnRenamed("host", "source")
