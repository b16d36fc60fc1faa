"""Judges over time: what was stored of them when, which posting they held when a case came to them, and how soon new cases
followed theirs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtlens.functions.strings import attach_scalar, valid_iso_date
from courtlens.operators.comparisons import FLAGS, counts
from courtlens.operators.docket import valid_hearing
from courtlens.operators.refresh import merge_steps, upload_summaries

RECORD = ["name", "court", "total_cases", "fta_count", "rearrest_count", "revocation_count"]
CALENDAR_DUTY = ("master calendar", "arraignment")


def judge_record_history(uploads: DataFrame) -> DataFrame:
    """Every version of each stored judge's record, with the time from which and until which it was stored.

    The judges stored after an upload are those that the protective merge leaves. A judge is known by id and, where an id
    repeats in a city's list, by its occurrence. A record that an upload repeats goes on; one that was gone and comes back
    starts anew. ``valid_to`` is null while the record is stored.
    """
    steps = merge_steps(upload_summaries(uploads).select("slug", "u.*"))
    # Of several uploads at the same time only the last is ever seen.
    states = steps.groupBy("slug", F.col("landed_at").alias("since")).agg(F.max_by("state.acc_id", "upload_id").alias("accepted"))
    in_time = Window.partitionBy("slug").orderBy("since")  # one row for each upload of a city
    changes = states.withColumn("before", F.lag("accepted").over(in_time)).where(~F.col("accepted").eqNullSafe(F.col("before")))
    periods = changes.select("slug", "accepted", "since", F.lead("since").over(in_time).alias("until"), F.row_number().over(in_time).alias("period"))

    lists = uploads.select(F.col("upload_id").alias("accepted"), F.posexplode("judges").alias("pos", "judge")).where(F.col("judge").isNotNull())
    same_id = Window.partitionBy("slug", "period", "judge.id").orderBy("pos")
    stored = periods.join(lists, "accepted").select(
        "slug", "period", "since", "until", "judge.id", F.row_number().over(same_id).alias("occurrence"), F.struct(*(f"judge.{c}" for c in RECORD)).alias("record"))

    judge = Window.partitionBy("slug", "id", "occurrence").orderBy("period")
    goes_on = (F.lag("period").over(judge) == F.col("period") - 1) & F.lag("record").over(judge).eqNullSafe(F.col("record"))
    versions = stored.withColumn("new", (~F.coalesce(goes_on, F.lit(False))).cast("int")).withColumn("version", F.sum("new").over(judge))
    return versions.groupBy("slug", "id", "occurrence", "version").agg(
        F.min("since").alias("valid_from"), F.max_by("until", "period").alias("valid_to"), F.first("record").alias("record")
    ).select("slug", "id", "occurrence", "valid_from", "valid_to", "record.*")


def judge_postings(assignments: DataFrame) -> DataFrame:
    """The postings of each judge as a list in order of their start; each ends where the next one starts."""
    start = F.when(F.col("effective_start").rlike("^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"), F.col("effective_start").try_cast("date"))
    named = assignments.where(F.coalesce("is_placeholder_judge", F.lit(0)) == 0).select(
        F.col("judge_canonical_name").alias("judge"), start.alias("start"), "assignment_id", "designation").where("start is not null and judge is not null")
    last = named.groupBy("judge", "start").agg(F.max_by(F.struct("start", "assignment_id", "designation"), "assignment_id").alias("posting"))
    ordered = last.groupBy("judge").agg(F.array_sort(F.collect_list("posting")).alias("postings"))
    with_end = F.transform("postings", lambda p, i: F.struct(p["start"].alias("start"), F.get("postings", i + 1)["start"].alias("end"),
                                                             p["assignment_id"].alias("assignment_id"), p["designation"].alias("designation")))
    return ordered.select("judge", with_end.alias("postings"))


def judge_posting_outcomes(judged: DataFrame, hearings: DataFrame, assignments: DataFrame, min_cases: int = 25) -> DataFrame:
    """Cases and outcomes of each judge by the posting held on the day of the judge's first hearing on the case.

    ``judged`` are the rows of :func:`courtlens.operators.docket.judged_cases`. They are added up by judge and day before
    they meet the postings.
    """
    valid = valid_hearing(F.col("assigned_judge_canonical_name"), F.col("assigned_judge_is_placeholder"))
    first = hearings.where(valid).groupBy("case_number", F.col("assigned_judge_canonical_name").alias("judge")).agg(F.to_date(F.min("hearing_start")).alias("day"))
    by_day = judged.join(first, ["case_number", "judge"]).groupBy("judge", "day").agg(*counts())
    busy = by_day.groupBy("judge").agg(F.sum("cases").alias("all_cases")).where(F.col("all_cases") >= min_cases)
    held = F.filter("postings", lambda p: p["start"] <= F.col("day"))
    dated = by_day.join(busy, "judge", "left_semi").join(judge_postings(assignments), "judge", "left")
    dated = dated.withColumn("posting", F.get(held, F.size(held) - 1))
    duty = F.coalesce(F.lower("posting.designation").rlike("|".join(CALENDAR_DUTY)), F.lit(False))
    return dated.groupBy("judge", "posting").agg(F.sum("cases").alias("total_cases"), *(F.sum(f).alias(f"{f}_count") for f in FLAGS)).select(
        F.col("judge").alias("name"), "posting.assignment_id", "posting.designation", F.when(F.col("posting").isNotNull(), duty).alias("calendar_duty"),
        F.col("posting.start").alias("posting_start"), F.col("posting.end").alias("posting_end"), "total_cases", *(f"{f}_count" for f in FLAGS))


def next_filings(cases: DataFrame) -> DataFrame:
    """For each case with a valid filing date its first day, and the fewest days from one of its rows to a later filing of
    another case of the same defendant (``wait``, null without one).

    Filings are reduced to one row per defendant and day, so a name on a third of all rows has at most one row for each day.
    """
    dated = cases.select("case_number", F.col("defendant_name").alias("name"), F.unix_date(valid_iso_date(F.col("filed_date"))).alias("day")).where("day is not null")
    days = dated.where("name <> ''").groupBy("name", "day").agg(F.min("case_number").alias("low"), F.max("case_number").alias("high"))
    # The case that has the day for itself, if one has.
    days = days.select("name", "day", F.when(F.col("low") == F.col("high"), F.col("low")).alias("alone"))
    onwards, back = Window.partitionBy("name").orderBy("day"), Window.partitionBy("name").orderBy(F.desc("day"))
    starts = F.when(~F.coalesce(F.col("alone") == F.lag("alone").over(onwards), F.lit(False)), F.col("day"))
    days = days.withColumn("starts", starts)
    # The next day that does not belong to the same case alone.
    days = days.withColumn("change", F.last("starts", ignorenulls=True).over(back.rowsBetween(Window.unboundedPreceding, -1)))
    days = days.select("name", "day", *(F.lead(c).over(onwards).alias(f"next_{c}") for c in ("day", "alone", "change")))
    following = F.when(F.col("next_alone") == F.col("case_number"), F.col("next_change")).otherwise(F.col("next_day"))
    return dated.join(days, ["name", "day"], "left").groupBy("case_number").agg(F.min("day").alias("filed"), F.min(following - F.col("day")).alias("wait"))


def rearrest_follow_up(attributed: DataFrame, cases: DataFrame, horizons: tuple[int, ...] = (30, 90, 180, 365), min_cases: int = 25) -> DataFrame:
    """The share of each judge's cases that a new case of the defendant follows within each horizon.

    ``attributed`` has ``case_number`` and ``judge``. Recent cases count for as long as they could be followed only
    (Kaplan-Meier), so ``risk`` does not take them for successes; it is null if no case was followed for the whole horizon.
    """
    waits = next_filings(cases)
    latest = cases.agg(F.max(F.unix_date(valid_iso_date(F.col("filed_date")))).alias("latest"))
    followed = attach_scalar(attributed.join(waits, "case_number"), latest).withColumn("followed", F.col("latest") - F.col("filed"))
    by_time = followed.groupBy("judge", F.coalesce("wait", "followed").alias("time")).agg(
        F.count("*").alias("cases"), F.count("wait").alias("events"), F.max("followed").alias("followed"))
    later = Window.partitionBy("judge").orderBy(F.desc("time"))  # one row for each number of days
    by_time = by_time.withColumn("stays", 1 - F.col("events") / F.sum("cases").over(later))

    def within(h: int) -> Column:
        near = F.col("time") <= h
        risk = F.when(F.max("followed") >= h, 1 - F.product(F.when(near, F.col("stays")).otherwise(1.0)))
        return F.struct(F.lit(h).alias("horizon"), F.coalesce(F.sum(F.when(near, F.col("events"))), F.lit(0)).alias("events"), risk.alias("risk"))

    judges = by_time.groupBy(F.col("judge").alias("name")).agg(F.sum("cases").alias("total_cases"), *(within(h).alias(f"within_{h}") for h in horizons))
    rows = F.explode(F.array(*(f"within_{h}" for h in horizons))).alias("found")
    return judges.where(F.col("total_cases") >= min_cases).select("name", "total_cases", rows).select("name", "found.horizon", "total_cases", "found.events", "found.risk")
