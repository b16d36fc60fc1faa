"""Published scorecards, merged snapshots and the daily refresh, read back from their tables."""

import os

import pytest
from pyspark.sql import functions as F

from courtlens.operators.refresh import guarded_decisions
from courtlens.plans import publish, source_jobs
from courtlens.sources import versions
from courtlens.sources.tables import read_table


@pytest.mark.parametrize("job, judge", [(publish.docket_scorecard, "name"), (publish.cook_disposition_scorecard, "judge"), (publish.harris_verdict_scorecard, "judge")])
def test_a_scorecard_publishes_judges_and_totals(spark, data_dir, scratch, job, judge):
    got = job(spark, f"{data_dir}/sf0.01", scratch)
    judges, cities = versions.published(spark, scratch, "judges", "cities")
    rows = judges.orderBy("pos").collect()
    assert [r.pos for r in rows] == list(range(len(rows))) and len(rows) > 1
    assert {r.name: r.total_cases for r in rows} == {r[judge]: r.total_cases for r in got.collect()}
    (city,) = cities.collect()
    assert (city.judge_count, city.total_cases) == (len(rows), sum(r.total_cases for r in rows))
    assert (city.metric_labels is None) == (job is publish.harris_verdict_scorecard)


def test_nothing_is_published_without_judges(spark, scratch):
    empty = spark.createDataFrame([], "name string, court string, total_cases long, fta_count long, rearrest_count long, revocation_count long")
    assert publish.publish_city(empty, "chicago", "cc-", None, scratch) is False
    assert versions.newest_version(spark, scratch) is None


def test_readers_stay_on_the_old_pair_when_a_run_stops_between_two_tables(spark, scratch):
    def table(n):
        return spark.range(n)
    assert versions.publish({"cities": table(1), "judges": table(2)}, scratch) == 1
    table(5).write.parquet(f"{scratch}/cities/2")            # the run stopped before the judges
    assert [t.count() for t in versions.published(spark, scratch, "cities", "judges")] == [1, 2]
    assert versions.publish({"cities": table(3), "judges": table(4)}, scratch) == 2
    assert [t.count() for t in versions.published(spark, scratch, "cities", "judges")] == [3, 4]


def test_merged_snapshots_and_runs_are_stored(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    got = publish.protective_merge_refresh(spark, root, scratch).collect()
    judges, = versions.published(spark, scratch, "judges")
    totals = {r.slug: (r.n, r.total) for r in judges.groupBy("slug").agg(F.count("*").alias("n"), F.sum("total_cases").alias("total")).collect()}
    assert {r.slug: totals.get(r.slug, (0, 0)) for r in got} == {r.slug: (r.judge_count, r.total_cases) for r in got}
    runs = os.path.join(scratch, "runs")
    uploads = read_table(spark, root, "snapshot_uploads").count()
    assert [publish.drop_alerts(spark, root, runs, run).count() for run in (1, 1, 2)] == [uploads] * 3
    assert spark.read.parquet(runs).count() == 2 * uploads


def test_an_unreadable_source_leaves_other_cities_alone(spark, data_dir, scratch):
    """The folder of the second run is a copy of links in which the outcome feed is no Parquet file (made up here)."""
    root, broken = f"{data_dir}/sf0.01", os.path.join(scratch, "tables")
    os.mkdir(broken)
    for name in os.listdir(root):
        if name != "judge_outcome_feed.parquet":
            os.symlink(os.path.join(root, name), os.path.join(broken, name))
    with open(os.path.join(broken, "judge_outcome_feed.parquet"), "w") as file:
        file.write("not a table")
    good = {r.slug: r for r in source_jobs.daily_source_refresh(spark, root).collect()}
    store = os.path.join(scratch, "store")
    bad = {r.slug: r for r in source_jobs.daily_source_refresh(spark, broken, store).collect()}
    assert len(bad) == 8 and {s for s in good if good[s] != bad[s]} == {"miami"}
    assert good["miami"].outcome == "replaced" and bad["miami"].outcome == "kept"
    (cities,) = versions.published(spark, store, "cities")
    assert [r.slug for r in cities.where("failure is not null").collect()] == ["miami"]


def test_outcome_of_each_city(spark):
    rows = [("a", False, 100, 50, "replaced"), ("b", False, 100, 49, "kept"), ("c", True, 100, 500, "kept"), ("d", True, 0, 0, "replaced"),
            ("texas", False, 100, 0, "curated"), ("san-francisco", True, 100, 0, "kept"), ("e", False, 0, 0, "replaced")]
    cities = spark.createDataFrame(rows, "slug string, failed boolean, old_total long, new_total long, expected string")
    assert source_jobs.refreshed_cities(cities).where("outcome <> expected").count() == 0


def test_guard_decides_on_each_upload(spark):
    rows = [(1, "ok", 100), (2, "failed", 200), (3, "ok", 49), (4, "ok", 50), (5, "ok", 0), (6, "failed", 30)]
    uploads = spark.createDataFrame([(i, "x", s, n) for i, s, n in rows], "upload_id long, slug string, status string, n long").select(
        "*", F.array(F.struct(F.col("n").alias("total_cases"))).alias("judges"), F.timestamp_seconds(F.col("upload_id") * 86400 * 5).alias("landed_at"),
        F.lit(None).cast("int").alias("metric_labels"), F.lit(None).cast("int").alias("city_stats"))
    got = [(r.upload_id, r.accepted, r.old_cases, r.stored_cases, r.is_stale) for r in guarded_decisions(uploads).orderBy("upload_id").collect()]
    assert got == [(1, True, 0, 100, False), (2, False, 100, 100, False), (3, False, 100, 100, True), (4, True, 100, 50, False),
                   (5, False, 50, 50, False), (6, False, 50, 50, True)]
