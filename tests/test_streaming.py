"""Stream jobs equal their batch jobs, whatever the batch split, across a restart."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from courtlens.operators.docket import attribute_cases, case_outcome_flags
from courtlens.operators.refresh import drop_alerts, protective_merge
from courtlens.operators.scorecards import pretrial_scorecard
from courtlens.sources.tables import read_table
from courtlens.streaming.docket_stream import run_docket_flags, run_hearing_attribution
from courtlens.streaming.pretrial_stream import run_pretrial_scorecard
from courtlens.streaming.refresh_stream import run_refresh_stream
from courtlens.streaming.batches import latest_values, read_batches, write_batch


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def _slices(df, order_col, parts):
    """``df`` cut into ``parts`` consecutive slices of ``order_col`` (a small test table)."""
    ranked = df.withColumn("__slice", F.ntile(parts).over(Window.orderBy(order_col)))
    return [ranked.where(F.col("__slice") == i).drop("__slice") for i in range(1, parts + 1)]


def _run_twice(spark, table_df, order_col, scratch, runner, **kw):
    landing, store, ckpt = (os.path.join(scratch, x) for x in ("landing", "store", "ckpt"))
    slices = _slices(table_df, order_col, 4)
    for s in slices[:2]:
        s.repartition(2).write.mode("append").parquet(landing)
    runner(spark, landing, store, ckpt, max_files_per_trigger=1, **kw)
    for s in slices[2:]:
        s.repartition(3).write.mode("append").parquet(landing)
    first = runner(spark, landing, store, ckpt, max_files_per_trigger=2, **kw)
    again = runner(spark, landing, store, ckpt, **kw)         # restart with nothing new
    return first, again


def test_docket_flags_stream_equals_batch(spark, data_dir, scratch):
    entries = read_table(spark, f"{data_dir}/sf0.001", "docket_entries")
    entries = entries.unionByName(entries.limit(50))            # re-delivered entries
    first, again = _run_twice(spark, entries, "recorded_at", scratch, run_docket_flags)
    want = _rows(case_outcome_flags(entries), "case_number", "fta", "revoked")
    assert _rows(first, "case_number", "fta", "revoked") == want
    assert _rows(again, "case_number", "fta", "revoked") == want


def test_hearing_attribution_upsert_equals_batch(spark, data_dir, scratch):
    hearings = read_table(spark, f"{data_dir}/sf0.001", "hearing_calendar")
    first, again = _run_twice(spark, hearings, "hearing_start", scratch, run_hearing_attribution)
    want = _rows(attribute_cases(hearings), "case_number", "judge", "hearing_count")
    assert _rows(first, "case_number", "judge", "hearing_count") == want
    assert _rows(again, "case_number", "judge", "hearing_count") == want


def test_pretrial_stream_equals_batch(spark, data_dir, scratch):
    arr = read_table(spark, f"{data_dir}/sf0.01", "arraignments")
    first, _ = _run_twice(spark, arr, "internal_case_id", scratch, run_pretrial_scorecard)
    cols = ["name", "total_cases", "fta_count", "rearrest_count", "revocation_count"]
    assert _rows(first, *cols) == _rows(pretrial_scorecard(arr), *cols)


def test_refresh_stream_equals_fold(spark, data_dir, scratch):
    uploads = read_table(spark, f"{data_dir}/sf0.001", "snapshot_uploads")
    first, again = _run_twice(spark, uploads, "landed_at", scratch, run_refresh_stream)
    cols = ["slug", "accepted_upload_id", "total_cases", "judge_count", "last_fresh_data", "is_stale"]
    want = _rows(protective_merge(uploads), *cols)
    assert _rows(first, *cols) == want
    assert _rows(again, *cols) == want
    alerts = dict(_rows(drop_alerts(uploads).groupBy("slug").agg(F.count_if("alert").alias("n")), "slug", "n"))
    assert {r["slug"]: r["alert_count"] for r in first.collect()} == {s: alerts.get(s, 0) for s, *_ in want}


def test_a_repeated_batch_replaces_its_own_rows(spark, scratch):
    def batch(*rows):
        return spark.createDataFrame(rows, "k string, n long")

    def now():
        return _rows(latest_values(read_batches(spark, scratch, "k string, n long"), ["k"]), "k", "n")
    assert now() == []
    write_batch(batch(("a", 1), ("b", 1)), scratch, 0)
    write_batch(batch(("a", 2)), scratch, 1)                 # stopped before its last row
    write_batch(batch(("a", 2), ("c", 1)), scratch, 1)       # handed out again
    assert now() == [("a", 2), ("b", 1), ("c", 1)]


def test_uploads_in_any_order_give_one_state(spark, data_dir, scratch):
    uploads = read_table(spark, f"{data_dir}/sf0.001", "snapshot_uploads")
    landing, store, ckpt = (os.path.join(scratch, x) for x in ("landing", "store", "ckpt"))
    for i in (2, 0, 3, 1):
        uploads.where(F.pmod(F.xxhash64("upload_id"), F.lit(4)) == i).coalesce(1).write.mode("append").parquet(landing)
        got = run_refresh_stream(spark, landing, store, ckpt)
    cols = ["slug", "accepted_upload_id", "total_cases", "judge_count", "last_fresh_data", "is_stale"]
    assert _rows(got, *cols) == _rows(protective_merge(uploads), *cols)
    alerts = drop_alerts(uploads).groupBy("slug").agg(F.count_if("alert").alias("alert_count"))
    assert _rows(got, "slug", "alert_count") == _rows(alerts, "slug", "alert_count")


def test_late_uploads_correct_the_alerts_of_earlier_batches(spark, data_dir, scratch):
    """Days 0 and 2 land before day 1; whatever the split, the count is that of all uploads in order."""
    uploads = read_table(spark, f"{data_dir}/sf0.001", "snapshot_uploads")
    one = uploads.where("status = 'ok' and size(judges) > 0").limit(1)
    days = [one.withColumns({"upload_id": F.lit(day).cast("long"), "total_cases": F.lit(cases).cast("long"),
                             "landed_at": F.timestamp_add("DAY", F.lit(day), F.to_timestamp(F.lit("2024-01-01")))})
            for day, cases in enumerate((1000, 500, 400))]
    landing, store, ckpt = (os.path.join(scratch, x) for x in ("landing", "store", "ckpt"))
    days[0].unionByName(days[2]).write.parquet(landing)
    assert run_refresh_stream(spark, landing, store, ckpt).first()["alert_count"] == 1
    days[1].write.mode("append").parquet(landing)
    assert run_refresh_stream(spark, landing, store, ckpt).first()["alert_count"] == 1    # day 1 alerts, day 2 no longer
