"""Drop boilerplate lines: those found on too large a share of their site's pages.

A page holds few lines, so few lines can be on many of a site's pages: at most the mean number of
lines per page divided by the ratio. That short list per site is stored first, so that Spark knows
its size before it plans the join with the pages: a small list goes to where the pages are read, and
the pages are not shuffled. Lines are removed by column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomsense.session import new_work_dir


def _line_keys(text: Column) -> Column:
    """A 64-bit hash of every line without its outer white space, in order; null for a blank line."""
    trimmed = lambda line: F.btrim(line, F.lit(" \t\r"))
    return F.transform(F.split(text, "\n"), lambda line: F.when(trimmed(line) != "", F.xxhash64(trimmed(line))))


def boilerplate_lines(pages: DataFrame, site: str = "source", text: str = "text", ratio: float = 0.02, least_pages: int = 3) -> DataFrame:
    """``site, lines``: per site, the hashes of lines on more than ``ratio`` of its pages and on ``least_pages`` or more.

    Pages of a site with the same lines count as one, else the content of a page with many copies would be common.
    """
    rows = pages.select(F.col(site).alias("site"), F.array_distinct(_line_keys(F.col(text))).alias("lines")).distinct()
    totals = rows.groupBy("site").agg(F.count(F.lit(1)).alias("pages"))
    counts = rows.select("site", F.explode("lines").alias("line")).where("line is not null").groupBy("site", "line").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.where(F.col("n") >= least_pages).withColumnRenamed("site", "own")
    common = counts.join(totals, F.col("own").eqNullSafe(F.col("site"))).where(F.col("n") > F.col("pages") * ratio)
    return common.groupBy("site").agg(F.collect_set("line").alias("lines"))


def drop_boilerplate_lines(pages: DataFrame, site: str = "source", text: str = "text", key: str = "doc_id", ratio: float = 0.02, least_pages: int = 3) -> DataFrame:
    """``key, text, n_lines, n_dropped`` of every page, without the boilerplate lines of its site.

    Pages without a site form a site of their own. Lines are compared without their outer white
    space; blank lines are kept and never counted. A line that a page repeats counts once for it and
    is dropped everywhere. A null text stays null with zero lines; a text that is all boilerplate
    becomes empty. Copies of a page count once, and each of them is returned. Other columns are ignored.
    """
    spark, path = pages.sparkSession, new_work_dir(pages.sparkSession, "boilerplate")
    boilerplate_lines(pages, site, text, ratio, least_pages).toDF("listed_site", "listed").write.parquet(path)
    listed = spark.read.parquet(path)
    rows = pages.select(F.col(key).alias("page"), F.col(site).alias("site"), F.col(text).alias("body"))
    met = rows.join(listed, F.col("site").eqNullSafe(F.col("listed_site")), "left")
    lines = F.arrays_zip(F.split("body", "\n").alias("line"), _line_keys(F.col("body")).alias("hash"))
    kept = F.filter(lines, lambda x: ~F.coalesce(F.array_contains("listed", x["hash"]), F.lit(False)))
    out = met.select("page", "body", F.when(F.col("listed").isNull(), F.split("body", "\n")).otherwise(kept["line"]).alias("kept"))
    total = F.coalesce(F.size(F.split("body", "\n")), F.lit(0))
    return out.select(
        F.col("page").alias(key),
        F.array_join("kept", "\n").alias(text),
        F.when(F.col("body").isNull(), 0).otherwise(total).alias("n_lines"),
        F.when(F.col("body").isNull(), 0).otherwise(total - F.size("kept")).alias("n_dropped"),
    )
