"""The recurring refresh as a stream of landed snapshot uploads.

Each city's merged state is kept with the last upload that went into it, so a batch reads its own uploads and one row per
city. Every upload's step is kept as well. An upload that lands late sends its city back to the step before it, and only
the uploads since then are merged again. The result therefore does not depend on how uploads were split into batches or on
the order in which they landed. Drop alerts are a side output of the same steps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtlens import rules
from courtlens.operators.refresh import drop_alert_runs, judges_total, merge_steps, stale
from courtlens.sources.versions import publish, published
from courtlens.streaming.batches import latest_values, read_batches, write_batch
from courtlens.streaming.docket_stream import _run, landed_stream

SUMMARY = ("upload_id bigint, slug string, landed_at timestamp, new_total bigint, n_judges bigint, failed boolean, "
           "has_labels boolean, has_stats boolean, cases bigint")
STATE = ("acc_id: bigint, total: bigint, judge_count: bigint, lfd: timestamp, now: timestamp, replaced: boolean, "
         "labels_id: bigint, stats_id: bigint, steps: bigint")
STEP = f"{SUMMARY}, state struct<{STATE}>"
ALERT = "upload_id bigint, slug string, judges bigint, cases bigint, drop_pct bigint, alert boolean, reason string"


def order() -> Column:
    return F.struct("landed_at", "upload_id")


def upload_summary_rows(uploads: DataFrame) -> DataFrame:
    """What the merge and the drop alerts need from each upload."""
    return uploads.select(
        "upload_id", "slug", "landed_at",
        judges_total(F.col("judges")).alias("new_total"),
        F.coalesce(F.size("judges"), F.lit(0)).cast("long").alias("n_judges"),
        (F.col("status") == "failed").alias("failed"),
        F.col("metric_labels").isNotNull().alias("has_labels"),
        F.col("city_stats").isNotNull().alias("has_stats"),
        F.coalesce("total_cases", F.lit(0)).cast("long").alias("cases"))


def last_steps(steps: DataFrame) -> DataFrame:
    """The last step of each city."""
    names = [c for c in steps.columns if c != "slug"]
    return steps.groupBy("slug").agg(F.max_by(F.struct(*names), order()).alias("last")).select("slug", "last.*")


def rewound(new: DataFrame, cities: DataFrame, earlier: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Uploads to merge, and the steps to go on from, when some uploads are older than their city's last step.

    ``earlier`` has the steps of all earlier batches; only those of the cities concerned are read.
    """
    first = new.groupBy("slug").agg(F.min(order()).alias("first"))
    late = first.join(cities.select("slug", order().alias("last")), "slug").where("first <= last").select("slug", "first")
    if late.isEmpty():
        return new, cities
    known = latest_values(earlier.join(F.broadcast(late.select("slug")), "slug", "left_semi"), ["upload_id"]).join(late, "slug")
    again = known.where(order() >= F.col("first")).select(new.columns)
    start = cities.join(late, "slug", "left_anti").unionByName(last_steps(known.where(order() < F.col("first")).drop("first")))
    return new.unionByName(again).dropDuplicates(["upload_id"]), start


def run_refresh_stream(spark: SparkSession, landing_dir: str, store_dir: str, checkpoint_dir: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every snapshot file landed so far; return the current city state with alert counts."""
    uploads = landed_stream(spark, "snapshot_uploads", landing_dir, max_files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        write_batch(upload_summary_rows(batch), f"{store_dir}/uploads", batch_id)
        new = session.read.schema(SUMMARY).parquet(f"{store_dir}/uploads/batch={batch_id}")
        # A batch that is handed out again starts from what the batch before it left.
        before = published(session, store_dir, "cities", before=batch_id)
        cities = before[0] if before else session.createDataFrame([], STEP)
        new, start = rewound(new, cities, read_batches(session, f"{store_dir}/steps", STEP).where(F.col("batch") < batch_id))
        steps = merge_steps(new, start).join(new.select("upload_id", "cases"), "upload_id")
        write_batch(steps.select(*cities.columns), f"{store_dir}/steps", batch_id)
        steps = session.read.schema(STEP).parquet(f"{store_dir}/steps/batch={batch_id}")

        # The upload before the first one tells whether that one dropped.
        runs = steps.unionByName(start.join(steps.select("slug").distinct(), "slug", "left_semi"))
        alerts = drop_alert_runs(runs.select("upload_id", "slug", "landed_at", F.col("n_judges").alias("judges"), "cases"))
        write_batch(alerts.join(steps.select("upload_id"), "upload_id", "left_semi"), f"{store_dir}/alerts", batch_id)
        untouched = cities.join(steps, "slug", "left_anti")
        publish({"cities": untouched.unionByName(last_steps(steps))}, store_dir, batch_id)

    _run(uploads.writeStream.foreachBatch(merge), checkpoint_dir)
    return stored_refresh_state(spark, store_dir)


def stored_refresh_state(spark: SparkSession, store_dir: str, stale_days: int = rules.STALE_DAYS) -> DataFrame:
    """One row per city: its merged state and the number of its uploads that raised an alert."""
    stored = published(spark, store_dir, "cities")
    cities = stored[0] if stored else spark.createDataFrame([], STEP)
    alerts = latest_values(read_batches(spark, f"{store_dir}/alerts", ALERT), ["upload_id"])
    counts = alerts.groupBy("slug").agg(F.count_if("alert").alias("alert_count"))
    is_stale = ~F.col("state.replaced") & stale(F.col("state.lfd"), F.col("state.now"), stale_days)
    return cities.join(counts, "slug", "left").select(
        "slug", F.col("state.acc_id").alias("accepted_upload_id"), F.col("state.total").alias("total_cases"),
        F.col("state.judge_count").alias("judge_count"), F.col("state.lfd").alias("last_fresh_data"),
        is_stale.alias("is_stale"), F.coalesce("alert_count", F.lit(0)).cast("long").alias("alert_count"))
