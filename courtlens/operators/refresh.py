"""Refresh state: the protective merge, drop alerts, freshness and imports.

The merge is a fold per city over its uploads in landing order, because a
new snapshot is compared with the last *accepted* one, which no window
function can express.  Only a small summary struct per upload enters the
fold (``aggregate`` over a sorted array); the judge lists themselves are
joined back by the accepted upload id, so no city's judges pass through one
task or the driver.  A city receives one upload per refresh, so the summary
array grows with the refresh cadence, not with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtlens import rules
from courtlens.sources.snapshots import stored_snapshots


def judges_total(judges: Column) -> Column:
    """Sum of total_cases over a judge list (0 for NULL or empty lists)."""
    return F.aggregate(F.coalesce(judges, F.array()), F.lit(0).cast("long"),
                       lambda acc, j: acc + F.coalesce(j.getField("total_cases"), F.lit(0).cast("long")))


def stale(last_fresh: Column, now: Column, days: int = rules.STALE_DAYS) -> Column:
    """Missing, or strictly more than ``days`` days older than ``now``."""
    return F.coalesce(last_fresh.isNull() | (now - last_fresh > F.expr(f"INTERVAL {days} DAYS")), F.lit(True))


def upload_summaries(uploads: DataFrame) -> DataFrame:
    """The few fields of each upload that the merge decision needs."""
    return uploads.select(
        "slug",
        F.struct(F.col("landed_at"), F.col("upload_id"),
                 judges_total(F.col("judges")).alias("new_total"),
                 F.coalesce(F.size("judges"), F.lit(0)).cast("long").alias("n_judges"),
                 (F.col("status") == "failed").alias("failed"),
                 F.col("metric_labels").isNotNull().alias("has_labels"),
                 F.col("city_stats").isNotNull().alias("has_stats")).alias("u"))


_STATE_INIT = ("named_struct('acc_id', CAST(NULL AS BIGINT), 'total', CAST(0 AS BIGINT), "
               "'judge_count', CAST(0 AS BIGINT), 'lfd', CAST(NULL AS TIMESTAMP), 'now', CAST(NULL AS TIMESTAMP), "
               "'replaced', false, 'labels_id', CAST(NULL AS BIGINT), 'stats_id', CAST(NULL AS BIGINT), "
               "'steps', CAST(0 AS BIGINT))")


def _merge_step(floor: float):
    def step(acc, u):
        keep = (acc["total"] > 0) & (u["failed"] | (u["new_total"] < F.lit(floor) * acc["total"]))
        replace = ~keep & (u["new_total"] > 0)
        return F.struct(
            F.when(keep, acc["acc_id"]).otherwise(u["upload_id"]).alias("acc_id"),
            F.when(keep, acc["total"]).otherwise(u["new_total"]).alias("total"),
            F.when(keep, acc["judge_count"]).otherwise(u["n_judges"]).alias("judge_count"),
            F.when(keep, acc["lfd"]).when(replace, u["landed_at"]).otherwise(acc["lfd"]).alias("lfd"),
            u["landed_at"].alias("now"),
            replace.alias("replaced"),
            F.when(~keep & u["has_labels"], u["upload_id"]).otherwise(acc["labels_id"]).alias("labels_id"),
            F.when(~keep & u["has_stats"], u["upload_id"]).otherwise(acc["stats_id"]).alias("stats_id"),
            (acc["steps"] + 1).alias("steps"))
    return step


def fold_uploads(summaries: DataFrame, floor: float = rules.SHRINK_FLOOR,
                 stale_days: int = rules.STALE_DAYS) -> DataFrame:
    """Fold each slug's upload summaries in (landed_at, upload_id) order."""
    per_city = summaries.groupBy("slug").agg(F.array_sort(F.collect_list("u")).alias("us"))
    st = F.aggregate("us", F.expr(_STATE_INIT), _merge_step(floor))
    s = per_city.select("slug", st.alias("s"))
    is_stale = F.when(F.col("s.replaced"), F.lit(False)).otherwise(stale(F.col("s.lfd"), F.col("s.now"), stale_days))
    return s.select("slug", F.col("s.acc_id").alias("accepted_upload_id"), F.col("s.total").alias("total_cases"),
                    F.col("s.judge_count").alias("judge_count"), F.col("s.now").alias("last_updated"),
                    F.col("s.lfd").alias("last_fresh_data"), is_stale.alias("is_stale"),
                    F.col("s.labels_id").alias("labels_upload_id"), F.col("s.stats_id").alias("stats_upload_id"))


def protective_merge(uploads: DataFrame, floor: float = rules.SHRINK_FLOOR,
                     stale_days: int = rules.STALE_DAYS) -> DataFrame:
    """Per city, the state after all its uploads went through the guard that
    keeps a good snapshot when a new one failed or shrank below ``floor``."""
    return fold_uploads(upload_summaries(uploads), floor, stale_days)


#: What the merge needs to know of an upload, in the order that uploads are compared by.
SUMMARY_FIELDS = ["landed_at", "upload_id", "new_total", "n_judges", "failed", "has_labels", "has_stats"]


def merge_steps(uploads: DataFrame, start: DataFrame | None = None, floor: float = rules.SHRINK_FLOOR) -> DataFrame:
    """Every upload with the city's merged state ``before`` and after it (``state``).

    ``uploads`` has ``slug`` and the summary fields; other columns are dropped. Cities go on from their ``state`` in
    ``start``, where they have one.
    """
    rows = uploads.groupBy("slug").agg(F.array_sort(F.collect_list(F.struct(*SUMMARY_FIELDS))).alias("us"))
    first = F.expr(_STATE_INIT)
    if start is not None:
        rows = rows.join(start.select("slug", "state"), "slug", "left")
        first = F.coalesce("state", first)
    step = _merge_step(floor)
    states = F.aggregate("us", F.array(first), lambda acc, u: F.concat(acc, F.array(step(F.element_at(acc, -1), u))))
    rows = rows.select("slug", "us", states.alias("states"))
    steps = F.transform("us", lambda u, i: F.struct(u.alias("u"), F.get("states", i).alias("before"), F.get("states", i + 1).alias("state")))
    return rows.select("slug", F.explode(steps).alias("step")).select("slug", "step.u.*", "step.before", "step.state")


def guarded_decisions(uploads: DataFrame, floor: float = rules.SHRINK_FLOOR, stale_days: int = rules.STALE_DAYS) -> DataFrame:
    """What the guard of :func:`protective_merge` decided on each upload, and what its city then stored."""
    steps = merge_steps(upload_summaries(uploads).select("slug", "u.*"), floor=floor)
    fresh = F.col("state.lfd")
    return steps.select(
        "upload_id", "slug", "landed_at", F.col("before.total").alias("old_cases"), F.col("new_total").alias("new_cases"),
        (F.col("state.acc_id") == F.col("upload_id")).alias("accepted"), F.col("state.total").alias("stored_cases"),
        fresh.alias("last_fresh_data"), (~F.col("state.replaced") & stale(fresh, F.col("landed_at"), stale_days)).alias("is_stale"))


def accepted_snapshots(uploads: DataFrame, decisions: DataFrame) -> DataFrame:
    """Per city the judges and total of the last accepted upload."""
    last = (decisions.where("accepted").groupBy("slug")
            .agg(F.max_by(F.struct("upload_id", "stored_cases", "last_fresh_data"), F.struct("landed_at", "upload_id")).alias("a"))
            .select("a.*"))
    return last.join(uploads.select("upload_id", "slug", "city", "state", "judges"), "upload_id")


def city_versions(uploads: DataFrame, min_cases: int = 25) -> DataFrame:
    """One version of a city per upload with a judge of at least ``min_cases`` cases: totals and those judges.

    Totals and judges are one row, so a reader sees both or neither. Versions are numbered in landing order, from the
    upload ids alone; the judge lists do not pass through the window.
    """
    judges = F.filter("judges", lambda j: F.coalesce(j["total_cases"] >= min_cases, F.lit(False)))
    chosen = uploads.select("upload_id", "slug", "landed_at", judges.alias("judges")).where(F.size("judges") > 0)
    order = Window.partitionBy("slug").orderBy("landed_at", "upload_id")
    numbers = chosen.select("upload_id", F.row_number().over(order).cast("long").alias("version"))

    def total(field):
        zero = F.lit(0).cast("long")
        return F.aggregate("judges", zero, lambda acc, j: acc + F.coalesce(j[field], zero))
    return chosen.join(numbers, "upload_id").select(
        "slug", "version", "upload_id", F.size("judges").cast("long").alias("judge_count"),
        total("total_cases").alias("total_cases"), total("fta_count").alias("total_fta"),
        total("rearrest_count").alias("total_rearrests"), total("revocation_count").alias("total_revocations"), "judges")


def merged_snapshots(uploads: DataFrame, state: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(cities, judges) of the merged state: accepted judges and labels/stats
    from the uploads the fold points at.  Judges come back by equi-join on the
    accepted upload id."""
    u = uploads.select("upload_id", "city", "state", "source", "judges", "metric_labels", "city_stats")
    cities = (state
              .join(u.select(F.col("upload_id").alias("accepted_upload_id"), "city", "state", "source", "judges"),
                    "accepted_upload_id", "left")
              .join(u.select(F.col("upload_id").alias("labels_upload_id"), "metric_labels"), "labels_upload_id", "left")
              .join(u.select(F.col("upload_id").alias("stats_upload_id"), "city_stats"), "stats_upload_id", "left"))
    judges = cities.select("slug", F.posexplode("judges").alias("pos", "j")).select(
        "slug", F.col("pos").cast("int").alias("pos"), "j.*")
    return cities.drop("judges"), judges


def upload_runs(uploads: DataFrame) -> DataFrame:
    """One refresh run per upload: judges listed (0 when NULL) and stated cases (0 when NULL)."""
    return uploads.select("upload_id", "slug", "landed_at",
                          F.coalesce(F.size("judges"), F.lit(0)).cast("long").alias("judges"),
                          F.coalesce("total_cases", F.lit(0)).cast("long").alias("cases"))


def drop_alert_runs(runs: DataFrame, max_drop: int = rules.DROP_ALERT_PCT) -> DataFrame:
    """Alerts over refresh runs (upload_id, slug, landed_at, judges, cases).

    A run alerts on an empty judge list, or when the run before it (alerted
    or not) had cases and the drop, (prev - cur) * 100 integer-divided by
    prev, exceeds ``max_drop``.  The window holds one city's runs, which grow
    with the refresh cadence, not with the data.
    """
    w = Window.partitionBy("slug").orderBy("landed_at", "upload_id")
    r = runs.withColumn("prev", F.lag("cases").over(w))
    r = r.withColumn("drop_pct", F.when(F.col("prev") > 0, F.expr("(prev - cases) * 100 div prev")))
    dropped = F.coalesce(F.col("drop_pct") > max_drop, F.lit(False))
    alert = (F.col("judges") == 0) | dropped
    reason = F.when(F.col("judges") == 0, "no_judges").when(dropped, "drop")
    return r.select("upload_id", "slug", "judges", "cases", "drop_pct", alert.alias("alert"), reason.alias("reason"))


def drop_alerts(uploads: DataFrame, max_drop: int = rules.DROP_ALERT_PCT) -> DataFrame:
    """One run per upload, alerting on no judges or a case drop of more than ``max_drop`` percent."""
    return drop_alert_runs(upload_runs(uploads), max_drop)


def snapshot_import(uploads: DataFrame, stale_days: int = rules.STALE_DAYS) -> DataFrame:
    """Stamp each upload as stored: update time, freshness and staleness,
    with ``now`` the upload's landing time.  The shrink guard is not applied."""
    now = F.col("landed_at")
    cases = judges_total(F.col("judges"))
    lfd = F.when(cases > 0, F.coalesce(F.col("last_fresh_data"), now)).otherwise(F.col("last_fresh_data"))
    is_stale = F.when(cases > 0, F.lit(False)).otherwise(stale(F.col("last_fresh_data"), now, stale_days))
    return uploads.select("upload_id", "slug", cases.alias("cases"), now.alias("last_updated"),
                          lfd.alias("last_fresh_data"), is_stale.alias("is_stale"))


def city_catalog(uploads: DataFrame) -> DataFrame:
    """One row per stored city: judge count, stated totals, source, last update."""
    s = stored_snapshots(uploads)
    return s.select("slug", F.size("judges").cast("long").alias("judge_count"), "total_cases", "total_fta",
                    "total_rearrests", "total_revocations", "source", F.col("landed_at").alias("last_updated"))


def freshness_status(registry: DataFrame, uploads: DataFrame, now: str,
                     stale_days: int = rules.STALE_DAYS) -> DataFrame:
    """Per registered city: 'missing', or what is stored and how old it is at ``now``."""
    s = stored_snapshots(uploads).select("slug", "source", F.size("judges").cast("long").alias("judge_count"),
                                         judges_total(F.col("judges")).alias("total_cases"), "last_fresh_data",
                                         F.col("city_stats").isNotNull().alias("has_stats"),
                                         F.lit(True).alias("__stored"))
    nowc = F.to_timestamp(F.lit(now))
    j = registry.select("slug").join(s, "slug", "left")
    stored = F.coalesce(F.col("__stored"), F.lit(False))
    age = F.floor((F.unix_micros(nowc) - F.unix_micros(F.col("last_fresh_data"))) / F.lit(86_400_000_000.0)
                  + F.lit(0.5)).cast("long")
    return j.select("slug", F.when(stored, "ok").otherwise("missing").alias("status"), "source", "judge_count",
                    "total_cases", "last_fresh_data", F.when(stored, age).alias("age_days"),
                    F.when(stored, stale(F.col("last_fresh_data"), nowc, stale_days)).alias("is_stale"),
                    "has_stats")


def city_stats_refresh(uploads: DataFrame, new_stats: DataFrame, now: str,
                       stale_days: int = rules.STATS_STALE_DAYS) -> DataFrame:
    """Curated cities keep their judges; new city-wide stats replace the
    stored ones when present; staleness is recomputed at ``now``."""
    s = stored_snapshots(uploads)
    nowc = F.to_timestamp(F.lit(now))
    j = s.join(new_stats, "slug", "left")
    has_new = F.col("new_stats").isNotNull()
    stats = F.when(has_new, F.col("new_stats")).otherwise(F.col("city_stats"))
    src = F.when(has_new, "new").when(F.col("city_stats").isNotNull(), "old")
    return j.select("slug", F.size("judges").cast("long").alias("judge_count"),
                    stats.getField("annual_arrests").alias("annual_arrests"),
                    stats.getField("annual_felony_arrests").alias("annual_felony_arrests"),
                    stats.getField("annual_dispositions").alias("annual_dispositions"),
                    src.alias("stats_from"), stale(F.col("last_fresh_data"), nowc, stale_days).alias("is_stale"))
