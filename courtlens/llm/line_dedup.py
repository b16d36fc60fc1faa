"""Removal of boilerplate lines, judged by how many pages of the same site carry them. Spark expressions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtlens.llm.storage import stored

#: Share of a site's different pages above which a line is boilerplate, and the pages that must carry it at least.
BOILERPLATE_RATIO = 0.05
LEAST_PAGES = 5


def line_keys(text: Column) -> Column:
    """The lines of a text as 64-bit hashes, in order; lines without a word have none."""
    return F.transform(F.split(text, "\n"), lambda line: F.when(F.length(F.trim(F.translate(line, "\t\x0b\x0c\r", ""))) > 0, F.xxhash64(line)))


def boilerplate(pages: DataFrame, site: str, text: str, ratio: float, least_pages: int) -> DataFrame:
    """Boilerplate lines of every site, as one array of hashes per ``_site``.

    Pages with the same text count as one page. A site has at most 1 / ``ratio`` times as many boilerplate lines as an
    average page has lines, so the arrays stay short however large a site is.
    """
    named = pages.filter(F.col(text).isNotNull()).select(F.coalesce(F.col(site).cast("string"), F.lit("")).alias("_site"), F.col(text).alias("text"))
    keyed = named.select("_site", F.xxhash64("text").alias("page"), F.array_distinct(line_keys(F.col("text"))).alias("lines"))
    totals = keyed.select("_site", "page").distinct().groupBy("_site").agg(F.count("*").alias("pages"))
    lines = keyed.select("_site", "page", F.explode("lines").alias("line")).filter(F.col("line").isNotNull())
    carried = lines.distinct().groupBy("_site", "line").agg(F.count("*").alias("carried")).filter(F.col("carried") >= least_pages)
    common = carried.join(totals, "_site").filter(F.col("carried") > ratio * F.col("pages"))
    return common.groupBy("_site").agg(F.collect_list("line").alias("_boilerplate"))


def drop_boilerplate(
    pages: DataFrame, site: str = "source", text: str = "text", ratio: float = BOILERPLATE_RATIO, least_pages: int = LEAST_PAGES
) -> DataFrame:
    """Remove from each text the lines that more than ``ratio`` of the site's pages carry; add ``n_dropped_lines``.

    A line must also stand on ``least_pages`` different pages of the site, since on a small site every line is on a large
    share of them. Every page stays, if need be with an empty text; a null text stays null. Pages without a site form one
    site. An input column ``n_dropped_lines`` is replaced.
    """
    pages = pages.drop("n_dropped_lines")
    common = stored(boilerplate(pages, site, text, ratio, least_pages), "boilerplate")
    joined = pages.withColumn("_site", F.coalesce(F.col(site).cast("string"), F.lit(""))).join(common, "_site", "left")
    dropped = F.coalesce(F.size(F.filter(line_keys(F.col(text)), lambda key: F.array_contains("_boilerplate", key))), F.lit(0))
    lines = F.filter(F.split(text, "\n"), lambda line: ~F.coalesce(F.array_contains("_boilerplate", F.xxhash64(line)), F.lit(False)))
    counted = joined.withColumn("n_dropped_lines", F.when(F.col("_boilerplate").isNull(), 0).otherwise(dropped).cast("long"))
    rest = [F.when(F.col("n_dropped_lines") > 0, F.array_join(lines, "\n")).otherwise(F.col(text)).alias(c) if c == text else F.col(f"`{c}`") for c in pages.columns]
    return counted.select(*rest, "n_dropped_lines")
