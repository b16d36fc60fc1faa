"""Jobs over the arraignment, disposition and incident feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtlens.functions import names as N
from courtlens.functions.strings import strip_ws, valid_iso_date
from courtlens.operators import comparisons
from courtlens.operators import incidents as INC
from courtlens.operators import scorecards as SC
from courtlens.operators.docket import valid_hearing
from courtlens.plans.docket_jobs import docket_scorecard
from courtlens.session import fresh_dir
from courtlens.sources.snapshots import stored_judges
from courtlens.sources.tables import read_table


def pretrial_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return SC.pretrial_scorecard(read_table(spark, root, "arraignments"))


def release_leniency(spark: SparkSession, root: str) -> DataFrame:
    """Which judges release more defendants than their colleagues do in like cases, and how often rearrests follow."""
    rows = SC.pretrial_rows(read_table(spark, root, "arraignments"), also=["top_charge_at_arraign", "arraign_date"])
    return comparisons.release_leniency(rows.select("name", "revocation", "rearrest", F.col("top_charge_at_arraign").alias("charge"),
                                                    F.year(valid_iso_date(F.col("arraign_date"))).alias("year")))


def ny_county_filter(spark: SparkSession, root: str) -> DataFrame:
    return SC.county_filter_report(read_table(spark, root, "arraignments"))


def pretrial_outcome_flags(spark: SparkSession, root: str) -> DataFrame:
    return SC.pretrial_flag_table(read_table(spark, root, "arraignments"))


def ingest_report(spark: SparkSession, root: str) -> DataFrame:
    return SC.ingest_report(read_table(spark, root, "arraignments"))


def cook_disposition_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return SC.cook_disposition_scorecard(read_table(spark, root, "disposition_records"))


def fulton_caseload_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return SC.fulton_caseload_scorecard(read_table(spark, root, "disposition_records"))


def harris_verdict_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return SC.harris_verdict_scorecard(read_table(spark, root, "disposition_records"))


def disposition_classification(spark: SparkSession, root: str) -> DataFrame:
    return SC.disposition_classification(read_table(spark, root, "disposition_records"))


def prosecutor_even_allocation(spark: SparkSession, root: str) -> DataFrame:
    """The prosecutor feed's disposed totals spread over the stored San Francisco roster."""
    roster = (stored_judges(read_table(spark, root, "snapshot_uploads"))
              .where(F.col("slug") == "san-francisco")
              .select("pos", "name", "total_cases", "fta_count", "rearrest_count", "revocation_count"))
    totals = SC.prosecutor_totals(read_table(spark, root, "disposition_records"))
    return SC.allocate_evenly(roster, totals).select("pos", "name", "total_cases", "fta_count", "rearrest_count",
                                                     "revocation_count", "is_estimate")


def miami_outcome_feed(spark: SparkSession, root: str, store_dir: str | None = None) -> DataFrame:
    """Store Miami's ready-made outcome counts as judges with the city's metric labels, and return the judges."""
    folder = f"{store_dir or fresh_dir(spark, 'miami')}/judges"
    SC.outcome_feed_judges(read_table(spark, root, "judge_outcome_feed")).write.parquet(folder)
    return spark.read.parquet(folder).drop("metric_labels")


def citywide_counts(spark: SparkSession, root: str) -> DataFrame:
    return INC.citywide_counts(read_table(spark, root, "incidents"))


def category_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return INC.incident_breakdowns(read_table(spark, root, "incidents"))


def normalize_names(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct judge text of the arraignment and disposition feeds in the three styles."""
    raw = (read_table(spark, root, "arraignments").select(F.col("judge_name").alias("raw"))
           .unionByName(read_table(spark, root, "disposition_records").select(F.col("judge").alias("raw")))
           .where(F.col("raw").isNotNull()).distinct())
    return raw.select("raw", N.title_name(F.col("raw")).alias("title"),
                      N.judge_prefix_name(F.col("raw")).alias("judge_prefix"),
                      N.first_last("raw").alias("first_last"))


def assign_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ids per source scheme for every distinct judge name, with collision counts."""
    arr = read_table(spark, root, "arraignments")
    disp = read_table(spark, root, "disposition_records")
    hear = read_table(spark, root, "hearing_calendar")
    ny = SC.pretrial_rows(arr, include_all_counties=True).select(F.lit("nyoca-").alias("scheme"), "name")
    sf = hear.where(valid_hearing(F.col("assigned_judge_canonical_name"), F.lit(0))).select(
        F.lit("sf-").alias("scheme"), F.col("assigned_judge_canonical_name").alias("name"))
    cc = disp.where((F.col("feed") == "cook") & F.col("judge").isNotNull()).select(
        F.lit("cc-").alias("scheme"), F.col("judge").alias("name"))
    hc = disp.where(F.col("feed") == "harris").select(F.lit("hc-").alias("scheme"),
                                                      strip_ws(F.col("judge")).alias("name")) \
        .where(F.col("name").isNotNull() & (F.col("name") != ""))
    fc = disp.where((F.col("feed") == "fulton") & ~SC.generic_judge(F.col("judge"))).select(
        F.lit("fc-").alias("scheme"), F.col("judge").alias("name"))
    names = ny.unionByName(sf).unionByName(cc).unionByName(hc).unionByName(fc).distinct()
    ided = names.withColumn("id", F.lit(None).cast("string"))
    for scheme in N.ID_SCHEMES:
        ided = ided.withColumn("id", F.when(F.col("scheme") == scheme, N.judge_id(F.col("name"), scheme))
                               .otherwise(F.col("id")))
    return N.id_collisions(ided).select("scheme", "name", "id", "collisions")


def case_scorecards(spark: SparkSession, root: str) -> DataFrame:
    """Judge rows of every case source, tagged with the city slug, never merged."""
    parts = [
        ("san-francisco", docket_scorecard(spark, root)),
        ("new-york", pretrial_scorecard(spark, root)),
        ("chicago", cook_disposition_scorecard(spark, root).withColumnRenamed("judge", "name")),
        ("atlanta", fulton_caseload_scorecard(spark, root).withColumnRenamed("judge", "name")),
        ("texas", harris_verdict_scorecard(spark, root).withColumnRenamed("judge", "name")),
    ]
    out = None
    for slug, df in parts:
        tagged = df.withColumn("slug", F.lit(slug))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out


def union_cities(spark: SparkSession, root: str) -> DataFrame:
    return (case_scorecards(spark, root).groupBy("slug")
            .agg(F.count(F.lit(1)).alias("judge_count"), F.sum("total_cases").alias("total_cases")))
