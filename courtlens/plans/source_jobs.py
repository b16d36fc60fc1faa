"""Sources of the cities' judges, each read by a job of its own, and the daily refresh from them.

A source that cannot be read costs its own cities a refresh and no other city anything.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtlens import rules
from courtlens.functions.names import judge_id
from courtlens.operators.linkage import opinion_roster_scorecard
from courtlens.operators.refresh import judges_total
from courtlens.operators.scorecards import outcome_feed_judges
from courtlens.plans.city_jobs import new_city_stats
from courtlens.plans.docket_jobs import docket_scorecard
from courtlens.plans.feed_jobs import (cook_disposition_scorecard, fulton_caseload_scorecard, harris_verdict_scorecard,
                                       pretrial_scorecard)
from courtlens.session import fresh_dir
from courtlens.sources.snapshots import JUDGE_FIELDS, explode_judges, registry, stored_snapshots
from courtlens.sources.tables import SNAPSHOT_JUDGE, read_table
from courtlens.sources.versions import publish, published

#: Cities whose judges are curated by hand: a refresh brings them new statistics only.
CURATED = ("san-francisco", "texas")


@dataclass(frozen=True)
class Source:
    """What feeds some cities: ``judges`` returns their judges with a ``slug``, from a folder of tables."""

    name: str
    slugs: tuple[str, ...]
    judges: Callable[[SparkSession, str], DataFrame]


def as_judges(rows: DataFrame) -> DataFrame:
    """Rows with the fields of stored judges; those that a source lacks are null."""
    fields = [F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in SNAPSHOT_JUDGE.fields]
    return rows.select("slug", *fields)


def scorecard_source(name: str, slug: str, scheme: str, job: Callable[[SparkSession, str], DataFrame]) -> Source:
    """A city whose judges are the rows of a scorecard."""

    def judges(spark: SparkSession, root: str) -> DataFrame:
        rows = job(spark, root).withColumnsRenamed({"judge": "name"})
        return as_judges(rows.withColumns({"slug": F.lit(slug), "id": judge_id(F.col("name"), scheme)}))

    return Source(name, (slug,), judges)


def opinion_source(*slugs: str) -> Source:
    """Cities whose judges come from the registry, with the opinions that mention them as cases."""

    def judges(spark: SparkSession, root: str) -> DataFrame:
        terms = {slug: rules.OPINION_CITY_TERMS[slug] for slug in slugs}
        rows = opinion_roster_scorecard(read_table(spark, root, "people_registry"), read_table(spark, root, "opinions"), terms)
        return as_judges(rows.withColumn("id", F.concat(F.lit("cl-"), F.col("id").cast("string"))))

    return Source("opinions", slugs, judges)


def outcome_feed_source(spark: SparkSession, root: str) -> DataFrame:
    return as_judges(outcome_feed_judges(read_table(spark, root, "judge_outcome_feed")).withColumn("slug", F.lit("miami")))


MIAMI = Source("outcome feed", ("miami",), outcome_feed_source)
CHICAGO = scorecard_source("dispositions", "chicago", "cc-", cook_disposition_scorecard)
ATLANTA = scorecard_source("dispositions", "atlanta", "fc-", fulton_caseload_scorecard)
#: The sources of the daily refresh; New York's arraignments are loaded when a new extract comes.
DAILY_SOURCES = [MIAMI, CHICAGO, ATLANTA, opinion_source("new-york", "seattle", "los-angeles")]
#: Every source there is, for a refresh of all cities from the case records themselves.
ALL_SOURCES = [
    scorecard_source("docket", "san-francisco", "sf-", docket_scorecard),
    scorecard_source("arraignments", "new-york", "nyoca-", pretrial_scorecard),
    CHICAGO, ATLANTA, scorecard_source("dispositions", "texas", "hc-", harris_verdict_scorecard),
    MIAMI, opinion_source("seattle", "los-angeles"),
]


def attempt(job: Callable[[], DataFrame], folder: str) -> str | None:
    """Run a job into a new folder; the reason if it failed."""
    try:
        job().write.parquet(folder)
    except (PySparkException, Py4JJavaError) as e:
        return str(e).partition("\n")[0]
    return None


def read_sources(spark: SparkSession, root: str, sources: list[Source], folder: str,
                 unavailable: Collection[str] = ()) -> tuple[DataFrame, dict[str, str]]:
    """Judges of all sources that could be read, and for each other city the reason.

    Cities in ``unavailable`` are known to be down and are not asked.
    """
    judges = spark.createDataFrame([], T.StructType([T.StructField("slug", T.StringType()), *SNAPSHOT_JUDGE.fields]))
    failed = {slug: "unavailable" for slug in unavailable}
    for i, source in enumerate(sources):
        if set(source.slugs) <= set(unavailable):
            continue
        reason = attempt(lambda source=source: source.judges(spark, root), f"{folder}/{i}")
        if reason is None:
            judges = judges.unionByName(spark.read.parquet(f"{folder}/{i}"))
        else:
            failed |= {slug: reason for slug in source.slugs if slug not in failed}
    return judges.where(~F.col("slug").isin(list(failed))), failed


def refreshed_cities(cities: DataFrame, floor: float = rules.SHRINK_FLOOR) -> DataFrame:
    """Add each city's ``outcome``.

    ``cities`` has ``slug``, ``failed``, ``old_total`` and ``new_total``. A city with stored cases is kept when its source
    failed, keeps its curated judges, and is kept when the new total is below ``floor`` of the stored one. Any other city
    gets the new judges, perhaps none.
    """
    stored = F.col("old_total") > 0
    outcome = (F.when(stored & F.col("failed"), "kept").when(stored & F.col("slug").isin(*CURATED), "curated")
               .when(F.col("new_total") < floor * F.col("old_total"), "kept").otherwise("replaced"))
    return cities.withColumn("outcome", outcome)


def daily_source_refresh(spark: SparkSession, root: str, store_dir: str | None = None,
                         unavailable: Collection[str] = ()) -> DataFrame:
    """Refresh all cities from their own sources, store judges, totals and statistics as one version, and return what
    happened to each city and how it stands afterwards.

    Kept and curated judges keep all stored fields. The reason why a source failed is stored with its cities.
    """
    store_dir = store_dir or fresh_dir(spark, "daily-refresh")
    work = fresh_dir(spark, "daily-sources")
    new, failed = read_sources(spark, root, DAILY_SOURCES, f"{work}/judges", unavailable)
    stats = None
    if attempt(lambda: new_city_stats(read_table(spark, root, "incidents")), f"{work}/stats") is None:
        stats = spark.read.parquet(f"{work}/stats").where(~F.col("slug").isin(list(failed)))
    stored = stored_snapshots(read_table(spark, root, "snapshot_uploads"))

    zero = F.lit(0).cast("long")
    old = stored.select("slug", judges_total(F.col("judges")).alias("old_total"), "city_stats")
    totals = new.groupBy("slug").agg(F.coalesce(F.sum("total_cases"), zero).alias("new_total"))
    reasons = spark.createDataFrame(list(failed.items()), "slug string, failure string")
    cities = registry(spark).select("slug").join(old, "slug", "left").join(totals, "slug", "left").join(reasons, "slug", "left")
    cities = cities.join(stats, "slug", "left") if stats is not None else cities.withColumn("new_stats", F.lit(None).cast(stored.schema["city_stats"].dataType))
    cities = refreshed_cities(cities.withColumns({
        "failed": F.col("failure").isNotNull(), "old_total": F.coalesce("old_total", zero), "new_total": F.coalesce("new_total", zero)}))
    city_stats = F.when(F.col("outcome") == "kept", F.col("city_stats")).otherwise(F.coalesce("new_stats", "city_stats"))
    # Eight rows, which both tables below depend on.
    cities.select("slug", "outcome", "failure", city_stats.alias("city_stats")).write.parquet(f"{work}/cities")
    cities = spark.read.parquet(f"{work}/cities")

    place = F.row_number().over(Window.partitionBy("slug").orderBy(F.desc("total_cases"), "id", "name")) - 1
    replaced = new.join(cities.where("outcome = 'replaced'").select("slug"), "slug", "left_semi").withColumn("pos", place)
    stays = explode_judges(stored, ["slug"]).join(cities.where("outcome <> 'replaced'").select("slug"), "slug", "left_semi")
    columns = ["slug", "pos", *JUDGE_FIELDS]
    stays.select(columns).unionByName(replaced.select(columns)).write.parquet(f"{work}/all_judges")
    judges = spark.read.parquet(f"{work}/all_judges")
    counts = judges.groupBy("slug").agg(F.count("*").alias("judge_count"), *(
        F.coalesce(F.sum(c), zero).alias(c) for c in ("total_cases", "fta_count", "rearrest_count", "revocation_count")))
    publish({"judges": judges, "cities": cities.join(counts, "slug", "left").na.fill(0, counts.columns[1:])}, store_dir)
    (after,) = published(spark, store_dir, "cities")
    return after.select("slug", "outcome", "judge_count", "total_cases", "city_stats.annual_arrests", "city_stats.annual_dispositions")
