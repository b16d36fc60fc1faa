"""Publishing scorecards and refresh results to stored tables.

A city's judges and its totals are one version (see ``sources/versions.py``): readers see both or neither, and a city is
published without touching any other. A scorecard without judges publishes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtlens import rules
from courtlens.functions.names import judge_id
from courtlens.operators import ranking as R
from courtlens.operators import refresh as M
from courtlens.operators.docket import city_totals
from courtlens.plans import docket_jobs, feed_jobs
from courtlens.session import fresh_dir
from courtlens.sources.tables import METRIC_LABELS, read_table
from courtlens.sources.versions import publish, published

JUDGE_COLUMNS = ["id", "name", "court", "total_cases", "fta_count", "rearrest_count", "revocation_count"]


def city_judges(scorecard: DataFrame, slug: str, scheme: str, labels: Column) -> DataFrame:
    """Scorecard rows as stored judges of ``slug``: id, labels, and pos in signed danger order."""
    j = scorecard.withColumnsRenamed({"judge": "name"})
    if "court" not in j.columns:
        j = j.withColumn("court", F.lit(None).cast("string"))
    j = (j.select(F.lit(slug).alias("slug"), judge_id(F.col("name"), scheme).alias("id"), "name", "court",
                  "total_cases", "fta_count", "rearrest_count", "revocation_count")
         .withColumn("metric_labels", labels)
         # a provisional position by name breaks value ties deterministically; a city's roster is one window
         .withColumn("pos", F.row_number().over(Window.partitionBy("slug").orderBy("name", "id")) - 1))
    order = R.signed_danger_order(j).select("slug", "pos", "new_pos")
    return j.join(order, ["slug", "pos"]).drop("pos").withColumnRenamed("new_pos", "pos")


def label_texts(labels: tuple | None) -> Column:
    """A city's metric labels as a value, null for none."""
    if labels is None:
        return F.lit(None).cast(METRIC_LABELS)
    return F.struct(*[F.lit(v).alias(f.name) for v, f in zip(labels, METRIC_LABELS.fields)])


def publish_city(scorecard: DataFrame, slug: str, scheme: str, labels: tuple | None, store_dir: str, **more: DataFrame) -> bool:
    """Publish the judges of a stored scorecard as those of a city, with its totals row and ``more`` tables.

    Returns False and publishes nothing if there are no judges.
    """
    if scorecard.isEmpty():
        return False
    judges = city_judges(scorecard, slug, scheme, label_texts(labels)).select("slug", "pos", *JUDGE_COLUMNS)
    publish({"judges": judges, "cities": city_totals(scorecard, slug).withColumn("metric_labels", label_texts(labels)), **more}, store_dir)
    return True


def published_scorecard(spark: SparkSession, root: str, job: Callable[[SparkSession, str], DataFrame], slug: str, scheme: str,
                        store_dir: str | None = None, with_labels: bool = True, **more: DataFrame) -> DataFrame:
    """Run a scorecard job, publish its judges as those of a city, and return them as stored."""
    store_dir = store_dir or fresh_dir(spark, slug)
    work = fresh_dir(spark, f"{slug}-scorecard")
    scorecard = job(spark, root)
    scorecard.write.parquet(work)
    rows = spark.read.schema(scorecard.schema).parquet(work)
    if not publish_city(rows, slug, scheme, rules.CITY_METRIC_LABELS[slug] if with_labels else None, store_dir, **more):
        return rows
    (judges,) = published(spark, store_dir, "judges")
    return judges.select(*(F.col("name" if c == "judge" else c).alias(c) for c in rows.columns))


def docket_scorecard(spark: SparkSession, root: str, store_dir: str | None = None) -> DataFrame:
    """The San Francisco scorecard, published."""
    return published_scorecard(spark, root, docket_jobs.docket_scorecard, "san-francisco", "sf-", store_dir)


def pretrial_scorecard(spark: SparkSession, root: str, store_dir: str | None = None) -> DataFrame:
    """The New York scorecard, published with the report of what its load read, dropped and kept."""
    return published_scorecard(spark, root, feed_jobs.pretrial_scorecard, "new-york", "nyoca-", store_dir, report=feed_jobs.ingest_report(spark, root))


def cook_disposition_scorecard(spark: SparkSession, root: str, store_dir: str | None = None) -> DataFrame:
    """The Chicago scorecard, published."""
    return published_scorecard(spark, root, feed_jobs.cook_disposition_scorecard, "chicago", "cc-", store_dir)


def fulton_caseload_scorecard(spark: SparkSession, root: str, store_dir: str | None = None) -> DataFrame:
    """The Atlanta scorecard, published."""
    return published_scorecard(spark, root, feed_jobs.fulton_caseload_scorecard, "atlanta", "fc-", store_dir)


def harris_verdict_scorecard(spark: SparkSession, root: str, store_dir: str | None = None) -> DataFrame:
    """The Houston scorecard, published without metric labels, which its feed does not have."""
    return published_scorecard(spark, root, feed_jobs.harris_verdict_scorecard, "texas", "hc-", store_dir, with_labels=False)


def protective_merge_refresh(spark: SparkSession, root: str, store_dir: str | None = None) -> DataFrame:
    """Fold every city's uploads through the protective merge, publish cities and judges, and return the cities as stored.

    Totals are sums of the accepted judges; a city left without judges has none in the new version.
    """
    store_dir = store_dir or fresh_dir(spark, "merged")
    uploads = read_table(spark, root, "snapshot_uploads")
    cities, judges = M.merged_snapshots(uploads, M.protective_merge(uploads))
    publish({"judges": judges, "cities": cities}, store_dir)
    (stored,) = published(spark, store_dir, "cities")
    return stored.select("slug", "accepted_upload_id", "total_cases", "judge_count", "last_updated", "last_fresh_data", "is_stale")


def drop_alerts(spark: SparkSession, root: str, runs_dir: str | None = None, run: int = 1) -> DataFrame:
    """Record every refresh run with its alert in the runs table, and return the recorded runs.

    Recording a run again replaces what it recorded before.
    """
    runs_dir = runs_dir or fresh_dir(spark, "runs")
    M.drop_alerts(read_table(spark, root, "snapshot_uploads")).write.mode("overwrite").parquet(f"{runs_dir}/run={run}")
    return spark.read.parquet(runs_dir).where(F.col("run") == run).drop("run")
