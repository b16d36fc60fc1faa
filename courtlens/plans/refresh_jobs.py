"""The refresh of all cities from their case records, and the snapshot document round trip.

Every source is read by a job of its own, so that one that fails leaves other cities as they are. The protective guard
decides per city whether the incoming judges replace the stored ones, biographies are filled, and cities and judges are
published as one version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtlens import rules
from courtlens.operators import ranking as R
from courtlens.operators.refresh import stale
from courtlens.plans.city_jobs import new_city_stats, normalize_labels
from courtlens.plans.linkage_jobs import enrich_biographies
from courtlens.plans.source_jobs import ALL_SOURCES, read_sources
from courtlens.session import fresh_dir, shared_dir
from courtlens.sources.snapshots import (explode_judges, read_snapshot_documents, registry, stored_snapshots,
                                         write_snapshot_documents)
from courtlens.sources.tables import METRIC_LABELS, read_table
from courtlens.sources.versions import publish, published

REFRESH_NOW = "2025-01-01T00:00:00Z"

def snapshot_export_roundtrip(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write every stored snapshot as one JSON document per city (twice, to show
    that rewriting changes nothing) and read the documents back as judge rows."""
    folder = folder or fresh_dir(spark, "snapshot-documents")
    stored = stored_snapshots(read_table(spark, root, "snapshot_uploads"))
    write_snapshot_documents(stored, folder)
    write_snapshot_documents(stored, folder)
    back = read_snapshot_documents(spark, folder)
    return explode_judges(back, ["slug"]).select("slug", "pos", "id", "name", "total_cases", "fta_count",
                                                 "rearrest_count", "revocation_count")


def city_labels(spark: SparkSession) -> DataFrame:
    """The metric labels each case source writes with its judges (a lookup of a few rows)."""
    rows = [(slug, tuple(v)) for slug, v in rules.CITY_METRIC_LABELS.items()]
    return spark.createDataFrame(rows, f"slug string, metric_labels {METRIC_LABELS.simpleString()}")


def guarded_cities(stored: DataFrame, incoming: DataFrame, labels: DataFrame, now: str,
                   floor: float = rules.SHRINK_FLOOR, stale_days: int = rules.STALE_DAYS) -> DataFrame:
    """Per city, keep the stored snapshot or take the incoming judges.

    Keep when the stored total is positive and the incoming total is below
    ``floor`` times it (a source that produced nothing counts as failed);
    replace when the incoming total is positive; otherwise take the incoming
    (possibly empty) judges and keep the old freshness.
    """
    nowc = F.to_timestamp(F.lit(now))
    old = stored.select("slug", F.col("upload_id").alias("stored_upload_id"), F.col("last_fresh_data").alias("old_lfd"),
                        F.aggregate("judges", F.lit(0).cast("long"),
                                    lambda a, j: a + F.coalesce(j.getField("total_cases"), F.lit(0).cast("long")))
                        .alias("old_total"), F.col("metric_labels").alias("old_labels"), F.col("source").alias("stored_source"))
    new = (incoming.groupBy("slug").agg(F.sum("total_cases").alias("new_total"),
                                        F.count(F.lit(1)).alias("new_judges"))
           .join(labels, "slug", "left"))
    reg = registry(incoming.sparkSession).select("slug", "city_order")
    j = reg.join(old, "slug", "left").join(new, "slug", "left")
    old_total = F.coalesce("old_total", F.lit(0))
    new_total = F.coalesce("new_total", F.lit(0))
    failed = F.col("new_judges").isNull()
    keep = (old_total > 0) & (failed | (new_total < F.lit(floor) * old_total))
    replace = ~keep & (new_total > 0)
    lfd = F.when(replace, nowc).otherwise(F.col("old_lfd"))
    return j.select(
        "slug", "city_order",
        F.when(keep, "kept").when(replace, "replaced").otherwise("emptied").alias("decision"),
        "stored_upload_id", "stored_source", F.when(keep, old_total).otherwise(new_total).alias("total_cases"),
        F.when(keep, F.col("old_labels")).otherwise(F.coalesce("metric_labels", "old_labels")).alias("metric_labels"),
        nowc.alias("last_updated"), lfd.alias("last_fresh_data"),
        F.when(replace, F.lit(False)).otherwise(stale(lfd, nowc, stale_days)).alias("is_stale"))


def refresh_all_cities(spark: SparkSession, root: str, store_dir: str | None = None, now: str = REFRESH_NOW) -> DataFrame:
    """Run the daily refresh for every city and publish it; returns the published cities table."""
    store_dir = store_dir or fresh_dir(spark, "published")
    stored = stored_snapshots(read_table(spark, root, "snapshot_uploads"))
    incoming, _ = read_sources(spark, root, ALL_SOURCES, fresh_dir(spark, "sources"))
    shared_dir(spark)
    cities = guarded_cities(stored, incoming, city_labels(spark), now).checkpoint()

    old_judges = (explode_judges(stored, ["slug"]).join(cities.where(F.col("decision") == "kept").select("slug"),
                                                        "slug", "left_semi")
                  .select("slug", "id", "name", "court", "total_cases", "fta_count", "rearrest_count",
                          "revocation_count", "position_type", "education", "pos"))
    fresh = (incoming.join(cities.where(F.col("decision") != "kept").select("slug", "metric_labels"), "slug")
             .withColumn("pos", F.row_number().over(Window.partitionBy("slug").orderBy("id")) - 1))
    ordered = R.signed_danger_order(fresh).select("slug", "pos", "new_pos")
    fresh = fresh.join(ordered, ["slug", "pos"]).drop("pos", "metric_labels").withColumnRenamed("new_pos", "pos")
    judges = old_judges.unionByName(fresh.select(*old_judges.columns))
    # The judge rows feed three enrichment joins; checkpointing them to shared
    # storage computes the scorecards once and cuts the lineage they hang on.
    judges = judges.checkpoint()
    enriched = enrich_biographies(judges, read_table(spark, root, "people_registry"),
                                  read_table(spark, root, "court_pages"), read_table(spark, root, "kb_bindings"),
                                  registry(spark))
    source = F.create_map(*[F.lit(x) for s in ALL_SOURCES for slug in s.slugs for x in (slug, s.name)])
    # Judges that were kept still come from the stored source.
    source = F.when(F.col("decision") == "kept", F.col("stored_source")).otherwise(F.try_element_at(source, F.col("slug")))
    # City-wide statistics come anew from the incident feeds where these have a city, and stay as stored elsewhere.
    stats = (registry(spark).select("slug").join(stored.select("slug", "city_stats"), "slug", "left")
             .join(new_city_stats(read_table(spark, root, "incidents")), "slug", "left")
             .select("slug", F.coalesce("new_stats", "city_stats").alias("city_stats")))
    cities = (cities.join(stats, "slug", "left")
                 .select("slug", source.alias("source"), "decision", "total_cases",
                         "metric_labels", "city_stats", "last_updated", "last_fresh_data", "is_stale"))
    publish({"judges": enriched, "cities": normalize_labels(cities)}, store_dir)
    out_judges, out_cities = published(spark, store_dir, "judges", "cities")
    counts = out_judges.groupBy("slug").agg(F.count(F.lit(1)).alias("judge_count"))
    return (out_cities.join(counts, "slug", "left")
            .select("slug", "source", "decision", F.coalesce("judge_count", F.lit(0)).cast("long").alias("judge_count"),
                    "total_cases", "city_stats", "last_updated", "last_fresh_data", "is_stale"))
