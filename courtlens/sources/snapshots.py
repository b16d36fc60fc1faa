"""City snapshots: the stored snapshot per city, its judges, and JSON documents.

A city snapshot is one upload row with a nested ``judges`` list.  The stored
snapshot of a city is its latest good upload; :func:`stored_judges` flattens
it into one row per (slug, pos), the grain every comparison job works on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtlens import rules
from courtlens.sources.tables import CITY_STATS, METRIC_LABELS, SNAPSHOT_JUDGE

REGISTRY_SCHEMA = T.StructType([
    T.StructField("slug", T.StringType()), T.StructField("city_name", T.StringType()),
    T.StructField("state_code", T.StringType()), T.StructField("state_name", T.StringType()),
    T.StructField("default_court", T.StringType()), T.StructField("source_type", T.StringType()),
    T.StructField("city_order", T.IntegerType()),
])


def registry(spark: SparkSession) -> DataFrame:
    """The eight registered cities with their fixed order (a lookup of 8 rows)."""
    rows = [(*r, i) for i, r in enumerate(rules.CITY_REGISTRY)]
    return spark.createDataFrame(rows, REGISTRY_SCHEMA)


CITY_COLUMNS = ["upload_id", "slug", "city", "state", "source", "snapshot_at", "landed_at", "last_fresh_data",
                "status", "total_cases", "total_fta", "total_rearrests", "total_revocations", "metric_labels",
                "city_stats", "judges"]


def stored_snapshots(uploads: DataFrame) -> DataFrame:
    """Per slug, the upload with the latest landed_at among status 'ok'
    uploads with a non-empty judge list (ties: the larger upload_id).

    The pick runs on narrow fixed-width columns (a hash aggregate with a
    map-side partial, one row per city), and the chosen uploads are then
    taken whole by a semi-join, so the nested judge lists never pass
    through an aggregation buffer.
    """
    good = uploads.where((F.col("status") == "ok") & F.coalesce(F.size("judges") > 0, F.lit(False)))
    chosen = (good.groupBy("slug")
              .agg(F.max_by("upload_id", F.struct("landed_at", "upload_id")).alias("upload_id")))
    return good.join(chosen, ["slug", "upload_id"], "left_semi").select(*CITY_COLUMNS)


JUDGE_FIELDS = [f.name for f in SNAPSHOT_JUDGE.fields]


def explode_judges(snapshots: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per (snapshot, pos) with the judge fields and the city columns in ``keep``."""
    keep = keep if keep is not None else ["upload_id", "slug", "city", "state", "source", "metric_labels",
                                          "city_stats", "last_fresh_data", "landed_at"]
    return (snapshots.select(*keep, F.posexplode("judges").alias("pos", "j"))
            .select(*keep, F.col("pos").cast("int").alias("pos"), *[F.col(f"j.{f}").alias(f) for f in JUDGE_FIELDS]))


def stored_judges(uploads: DataFrame) -> DataFrame:
    """Judges of every city's stored snapshot, one row per (slug, pos)."""
    return explode_judges(stored_snapshots(uploads))


def write_snapshot_documents(snapshots: DataFrame, folder: str) -> None:
    """Write one JSON document per city under ``folder/slug=<slug>/``.

    Dynamic partition overwrite replaces only the cities being written and
    leaves other cities' documents in place.  Judge order is the list order.
    """
    (snapshots.select(*[c for c in CITY_COLUMNS if c != "slug"], "slug")
     .repartition("slug")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("slug").json(folder))


DOCUMENT_SCHEMA = T.StructType(
    [T.StructField(c, t) for c, t in [
        ("upload_id", T.LongType()), ("city", T.StringType()), ("state", T.StringType()),
        ("source", T.StringType()), ("snapshot_at", T.TimestampType()), ("landed_at", T.TimestampType()),
        ("last_fresh_data", T.TimestampType()), ("status", T.StringType()), ("total_cases", T.LongType()),
        ("total_fta", T.LongType()), ("total_rearrests", T.LongType()), ("total_revocations", T.LongType()),
        ("metric_labels", METRIC_LABELS), ("city_stats", CITY_STATS),
        ("judges", T.ArrayType(SNAPSHOT_JUDGE))]]
    + [T.StructField("_corrupt_record", T.StringType())])


def read_snapshot_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read every city document back; the slug comes from the folder name.

    A corrupt document (unparseable JSON) is treated as absent.
    """
    schema = T.StructType(DOCUMENT_SCHEMA.fields + [T.StructField("slug", T.StringType())])
    df = (spark.read.schema(schema)
          .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "_corrupt_record")
          .json(folder))
    # Spark refuses filters that reference only the corrupt-record column of
    # an uncached scan, so the check runs on the parsed row as a whole.
    return df.where(F.col("_corrupt_record").isNull() & F.col("judges").isNotNull()).drop("_corrupt_record")
