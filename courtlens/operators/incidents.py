"""City-wide incident counts and category breakdowns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Incident feed -> (city slug, stats field it fills).
FEED_CITY = {
    "nyc_arrests": ("new-york", "annual_arrests"),
    "sea_bookings": ("seattle", "annual_arrests"),
    "la_arrests": ("los-angeles", "annual_arrests"),
    "sf_resolutions": ("san-francisco", "annual_dispositions"),
}
FELONY_FEED = "nyc_arrests"


def citywide_counts(incidents: DataFrame) -> DataFrame:
    """Per feed: incident rows and, for New York arrests only, rows with
    law_cat_cd exactly 'F'.  No date filter is applied."""
    return (incidents.groupBy("feed")
            .agg(F.count(F.lit(1)).alias("incidents"), F.count_if(F.col("law_cat_cd") == "F").alias("f"))
            .where(F.col("incidents") > 0)
            .select("feed", "incidents", F.when(F.col("feed") == FELONY_FEED, F.col("f")).alias("felony")))


def category_breakdown(incidents: DataFrame, feed: str, keys: list[str], top: int, name: str) -> DataFrame:
    """The ``top`` most frequent values of ``keys`` in one feed, ranked from 1.

    Ties are broken by the key values ascending, NULLs first.  The group
    count is a partial aggregate; only the small per-group result is sorted.
    """
    counted = (incidents.where(F.col("feed") == feed).groupBy(*keys).agg(F.count(F.lit(1)).alias("n")))
    order = [F.col("n").desc()] + [F.col(k).asc_nulls_first() for k in keys]
    ranked = counted.orderBy(*order).limit(top)
    w = Window.orderBy(*order)
    out = ranked.withColumn("rank", F.row_number().over(w))
    cols = ["respondent_type", "hearing_result", "disposition_description"]
    return out.select(F.lit(name).alias("breakdown"), "rank",
                      *[(F.col(c) if c in keys else F.lit(None).cast("string")).alias(c) for c in cols], "n")


def incident_breakdowns(incidents: DataFrame) -> DataFrame:
    """Respondent type by hearing result (top 50) and disposition descriptions (top 20)."""
    return (category_breakdown(incidents, "sf_resolutions", ["respondent_type", "hearing_result"], 50,
                               "respondent_result")
            .unionByName(category_breakdown(incidents, "la_arrests", ["disposition_description"], 20,
                                            "disposition")))


CITYWIDE_COUNTS_SQL = """
SELECT feed, count(*) AS incidents,
       CASE WHEN feed = 'nyc_arrests' THEN count(*) FILTER (WHERE law_cat_cd = 'F') END AS felony
FROM incidents GROUP BY feed
"""

CATEGORY_BREAKDOWN_SQL = """
WITH a AS (
  SELECT respondent_type, hearing_result, count(*) AS n FROM incidents WHERE feed = 'sf_resolutions' GROUP BY ALL
), b AS (
  SELECT disposition_description, count(*) AS n FROM incidents WHERE feed = 'la_arrests' GROUP BY ALL
), ra AS (
  SELECT 'respondent_result' AS breakdown,
         CAST(row_number() OVER (ORDER BY n DESC, respondent_type ASC NULLS FIRST, hearing_result ASC NULLS FIRST)
              AS INTEGER) AS rank,
         respondent_type, hearing_result, CAST(NULL AS VARCHAR) AS disposition_description, n
  FROM a
), rb AS (
  SELECT 'disposition' AS breakdown,
         CAST(row_number() OVER (ORDER BY n DESC, disposition_description ASC NULLS FIRST) AS INTEGER) AS rank,
         CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), disposition_description, n
  FROM b
)
SELECT * FROM ra WHERE rank <= 50
UNION ALL
SELECT * FROM rb WHERE rank <= 20
"""
