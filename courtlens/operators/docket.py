"""San Francisco docket jobs: attribution, case flags, repeat filings, scorecard.

Partitioning plan.  Hearings are repartitioned once by ``case_number``;
de-duplication by hearing id, the per-(case, judge) count and the pick of
the winning judge then all run inside that one partitioning, because a hash
partitioning on ``case_number`` satisfies every later clustering that
contains it.  Case flags and repeat filings also end keyed by case, so the
scorecard joins are co-partitioned, and the last aggregate by judge uses
map-side partial aggregation, which keeps the busiest judge (about a tenth
of all hearings) from landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtlens import rules
from courtlens.functions.strings import attach_scalar, valid_iso_date


def valid_hearing(name: Column, placeholder: Column) -> Column:
    """A hearing names a real judge: non-empty name, placeholder flag NULL or 0."""
    return name.isNotNull() & (name != "") & (F.coalesce(placeholder, F.lit(0)) == 0)


def attribute_cases(hearings: DataFrame) -> DataFrame:
    """Each case to the valid judge with the most hearings on it.

    Hearings count once per hearing_id; ties go to the name sorting first in
    binary order.  Returns case_number, judge, hearing_count.
    """
    valid = (hearings
             .where(valid_hearing(F.col("assigned_judge_canonical_name"), F.col("assigned_judge_is_placeholder")))
             .select("case_number", F.col("assigned_judge_canonical_name").alias("judge"), "hearing_id")
             .repartition("case_number"))
    counts = (valid.dropDuplicates(["case_number", "judge", "hearing_id"])
              .groupBy("case_number", "judge").agg(F.count(F.lit(1)).alias("hearing_count")))
    best = (counts.groupBy("case_number")
            .agg(F.min_by(F.struct("judge", "hearing_count"),
                          F.struct((-F.col("hearing_count")).alias("neg"), F.col("judge"))).alias("w")))
    return best.select("case_number", "w.judge", "w.hearing_count")


def outcome_entries(missed: str = rules.MISSED_COURT_PROCEEDING, revoked_contains: str = rules.REVOKED_CONTAINS,
                    revoked_prefix: str = rules.REVOKED_PREFIX) -> tuple[Column, Column]:
    """Whether a docket entry records a missed court date, and whether a revoked release."""
    p = F.col("proceeding")
    return p == missed, p.contains(revoked_contains) | p.startswith(revoked_prefix)


def case_outcome_flags(docket: DataFrame, missed: str = rules.MISSED_COURT_PROCEEDING,
                       revoked_contains: str = rules.REVOKED_CONTAINS,
                       revoked_prefix: str = rules.REVOKED_PREFIX) -> DataFrame:
    """Per docketed case: fta (an entry equal to the missed-court proceeding)
    and revoked (an entry containing or starting with a revocation phrase).

    Case-sensitive; a case counts once however many entries match.  Flags
    are ORs, so re-delivered entries cannot change them and no
    de-duplication shuffle is needed.
    """
    fta, rev = (F.coalesce(c, F.lit(False)) for c in outcome_entries(missed, revoked_contains, revoked_prefix))
    return (docket.select("case_number", fta.alias("fta"), rev.alias("revoked"))
            .groupBy("case_number").agg(F.bool_or("fta").alias("fta"), F.bool_or("revoked").alias("revoked")))


def repeat_filings(cases: DataFrame, window_days: int = 365) -> DataFrame:
    """Per distinct case: whether the same non-empty defendant name had a
    different case filed 1..window_days days later (valid yyyy-mm-dd dates only).

    Linear form of the interval self-join.  Rows are first reduced to one
    per (name, filing day) carrying the smallest and largest case number
    filed that day, so even a name on a third of all rows has at most one
    row per calendar day.  A range window over the following days then
    gives the smallest and largest case filed in the interval; a case
    matches unless every such filing is the case itself.
    """
    dated = (cases.select("case_number", F.col("defendant_name").alias("name"),
                          valid_iso_date(F.col("filed_date")).alias("d"))
             .where(F.col("name").isNotNull() & (F.col("name") != "") & F.col("d").isNotNull())
             .select("case_number", "name", F.unix_date("d").alias("day")))
    per_day = dated.groupBy("name", "day").agg(F.min("case_number").alias("c_lo"),
                                               F.max("case_number").alias("c_hi"))
    ahead = Window.partitionBy("name").orderBy("day").rangeBetween(1, window_days)
    spans = per_day.select("name", "day", F.min("c_lo").over(ahead).alias("w_lo"),
                           F.max("c_hi").over(ahead).alias("w_hi"))
    hit = (dated.join(spans, ["name", "day"], "inner")
           .select("case_number",
                   (F.col("w_lo").isNotNull()
                    & ((F.col("w_lo") != F.col("case_number")) | (F.col("w_hi") != F.col("case_number"))))
                   .alias("hit"))
           .groupBy("case_number").agg(F.bool_or("hit").alias("hit")))
    every_case = cases.select("case_number").distinct()
    return (every_case.join(hit, "case_number", "left")
            .select("case_number", F.coalesce("hit", F.lit(False)).alias("rearrest")))


def is_calendar(designation: Column) -> Column:
    low = F.lower(designation)
    cond = F.lit(False)
    for term in rules.CALENDAR_TERMS:
        cond = cond | low.contains(term)
    return F.coalesce(cond, F.lit(False))


def latest_assignments(assignments: DataFrame) -> DataFrame:
    """Per non-placeholder judge: latest department and designation, latest
    calendar designation and whether ever on calendar duty.

    Rows are ordered by effective_start as text, NULL lowest; assignment_id
    makes the choice among equal starts deterministic.
    """
    a = assignments.where(F.col("judge_canonical_name").isNotNull()
                          & (F.coalesce("is_placeholder_judge", F.lit(0)) == 0))
    key = F.struct(F.col("effective_start"), F.col("assignment_id"))
    cal = is_calendar(F.col("designation"))
    return (a.groupBy(F.col("judge_canonical_name").alias("judge"))
            .agg(F.max_by(F.struct("department_label", "designation"), key).alias("last"),
                 F.max_by(F.col("designation"), F.when(cal, key)).alias("calendar_designation"),
                 F.bool_or(cal).alias("ever_calendar"))
            .select("judge", "last.department_label", "last.designation", "calendar_designation",
                    "ever_calendar"))


def calendar_roles(latest: DataFrame) -> DataFrame:
    """position_type and comparable per judge from :func:`latest_assignments`.

    Judges ever on calendar duty take their latest calendar designation
    (or the generic calendar label) and are not comparable with trial
    judges; others take their latest designation, empty text as NULL.
    """
    pt = F.when(F.col("ever_calendar"),
                F.coalesce(F.col("calendar_designation"), F.lit(rules.CALENDAR_FALLBACK))) \
        .otherwise(F.when(F.col("designation") != "", F.col("designation")))
    return latest.select("judge", pt.alias("position_type"), (~F.col("ever_calendar")).alias("comparable"))


def judged_cases(hearings: DataFrame, docket: DataFrame, cases: DataFrame, window_days: int = 365) -> DataFrame:
    """Every attributed case with its judge and three flags: case_number, judge, fta, rearrest, revoked.

    Only docket entries that set a flag are shuffled; the scan filters the others out.
    """
    missed, revoked = outcome_entries()
    flags = case_outcome_flags(docket.where(missed | revoked))
    per_case = (attribute_cases(hearings).join(flags, "case_number", "left")
                .join(repeat_filings(cases, window_days), "case_number", "left"))
    return per_case.select("case_number", "judge",
                           *[F.coalesce(c, F.lit(False)).alias(c) for c in ("fta", "rearrest", "revoked")])


def docket_scorecard(hearings: DataFrame, docket: DataFrame, cases: DataFrame, assignments: DataFrame,
                     min_cases: int = 25, window_days: int = 365,
                     default_court: str = "San Francisco Superior Court") -> DataFrame:
    """Per judge: distinct attributed cases and how many were flagged for a
    missed court date, a repeat filing and a revoked release.

    Judges with fewer than ``min_cases`` cases are left out; court is the
    judge's latest department label.  Returns name, court, total_cases,
    fta_count, rearrest_count, revocation_count.
    """
    per_judge = (judged_cases(hearings, docket, cases, window_days).groupBy(F.col("judge").alias("name"))
                 .agg(F.count(F.lit(1)).alias("total_cases"),
                      F.count_if("fta").alias("fta_count"),
                      F.count_if("rearrest").alias("rearrest_count"),
                      F.count_if("revoked").alias("revocation_count"))
                 .where(F.col("total_cases") >= min_cases))
    courts = latest_assignments(assignments).select(F.col("judge").alias("name"), "department_label")
    return (per_judge.join(courts, "name", "left")
            .select("name", F.coalesce("department_label", F.lit(default_court)).alias("court"),
                    "total_cases", "fta_count", "rearrest_count", "revocation_count"))


def city_totals(judges: DataFrame, slug: str | None = None) -> DataFrame:
    """Judge count and the four counter sums per city (of the judges given)."""
    src = judges if slug is None else judges.withColumn("slug", F.lit(slug))
    return (src.groupBy("slug")
            .agg(F.count(F.lit(1)).alias("judge_count"),
                 F.sum("total_cases").alias("total_cases"), F.sum("fta_count").alias("total_fta"),
                 F.sum("rearrest_count").alias("total_rearrests"),
                 F.sum("revocation_count").alias("total_revocations")))


def top_by_caseload(scorecard: DataFrame, k: int = 10) -> DataFrame:
    """The k busiest judges with their rates as one-decimal percentages."""
    def pct(c):
        return F.floor(F.lit(1000.0) * F.col(c) / F.col("total_cases") + F.lit(0.5)) / F.lit(10.0)
    top = scorecard.orderBy(F.col("total_cases").desc(), F.col("name").asc()).limit(k)
    w = Window.orderBy(F.col("total_cases").desc(), F.col("name").asc())
    return top.select(F.row_number().over(w).alias("rank"), "name", "total_cases",
                      pct("fta_count").alias("fta_pct"), pct("rearrest_count").alias("rearrest_pct"),
                      pct("revocation_count").alias("revocation_pct"))


def caseload_comparability(scorecard: DataFrame, roles: DataFrame) -> DataFrame:
    """Scorecard judges with comparable (NULL without assignments) and the
    share of all cases held by judges not comparable with trial judges."""
    joined = scorecard.join(roles.select(F.col("judge").alias("name"), "comparable"), "name", "left")
    share = joined.agg(F.try_divide(F.sum(F.when(F.col("comparable") == F.lit(False), F.col("total_cases"))
                                          .otherwise(F.lit(0))).cast("double"),
                                    F.sum("total_cases").cast("double")).alias("calendar_share"))
    return attach_scalar(joined, share).select("name", "total_cases", "comparable", "calendar_share")


# DuckDB statement of what the job returns, over the raw table.
CASE_OUTCOME_FLAGS_SQL = """
SELECT case_number,
       coalesce(bool_or(proceeding = 'Bench Warrant Issued'), false) AS fta,
       coalesce(bool_or(proceeding LIKE '%Administratively Revoked%'
                        OR starts_with(proceeding, 'Probation Revoked')), false) AS revoked
FROM docket_entries GROUP BY case_number
"""
