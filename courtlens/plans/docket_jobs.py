"""San Francisco docket jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtlens.functions.strings import attach_scalar, valid_iso_date
from courtlens.operators import comparisons as C
from courtlens.operators import docket as D
from courtlens.operators import histories
from courtlens.operators import scorecards as SC
from courtlens.session import fresh_dir
from courtlens.sources.tables import read_table

DOCKET_TABLES = ["hearing_calendar", "docket_entries", "court_cases", "judicial_assignments"]


def docket_inputs(spark: SparkSession, root: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in DOCKET_TABLES]


def docket_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Per-judge docket scorecard (judges with at least 25 attributed cases)."""
    return D.docket_scorecard(*docket_inputs(spark, root))


def case_mix_adjusted_rates(spark: SparkSession, root: str) -> DataFrame:
    """Outcomes of each judge against what the types of the judge's cases lead one to expect."""
    hearings, docket, cases, _ = docket_inputs(spark, root)
    return C.case_mix_adjusted_rates(D.judged_cases(hearings, docket, cases), cases)


def yearly_judge_trend(spark: SparkSession, root: str) -> DataFrame:
    """Whether outcomes of each judge's cases rise or fall over the filing years."""
    hearings, docket, cases, _ = docket_inputs(spark, root)
    return C.yearly_judge_trend(D.judged_cases(hearings, docket, cases), cases)


def judge_posting_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Cases and outcomes of each judge by the posting held at the time."""
    hearings, docket, cases, assignments = docket_inputs(spark, root)
    return histories.judge_posting_outcomes(D.judged_cases(hearings, docket, cases), hearings, assignments)


def rearrest_follow_up(spark: SparkSession, root: str) -> DataFrame:
    """How soon a new case follows each judge's cases."""
    return histories.rearrest_follow_up(hearing_attribution(spark, root), read_table(spark, root, "court_cases"))


def hearing_attribution(spark: SparkSession, root: str) -> DataFrame:
    return D.attribute_cases(read_table(spark, root, "hearing_calendar"))


def case_outcome_flags(spark: SparkSession, root: str) -> DataFrame:
    return D.case_outcome_flags(read_table(spark, root, "docket_entries"))


def repeat_filings(spark: SparkSession, root: str) -> DataFrame:
    return D.repeat_filings(read_table(spark, root, "court_cases"))


def latest_assignments(spark: SparkSession, root: str) -> DataFrame:
    return D.latest_assignments(read_table(spark, root, "judicial_assignments"))


def calendar_roles(spark: SparkSession, root: str) -> DataFrame:
    return D.calendar_roles(D.latest_assignments(read_table(spark, root, "judicial_assignments")))


def city_totals(spark: SparkSession, root: str) -> DataFrame:
    return D.city_totals(docket_scorecard(spark, root), slug="san-francisco")


def top_by_caseload(spark: SparkSession, root: str) -> DataFrame:
    return D.top_by_caseload(docket_scorecard(spark, root), k=10)


def caseload_comparability(spark: SparkSession, root: str) -> DataFrame:
    roles = calendar_roles(spark, root)
    return D.caseload_comparability(docket_scorecard(spark, root), roles)


def validate_docket_tables(spark: SparkSession, root: str, quarantine_dir: str | None = None) -> DataFrame:
    """Rows read, distinct rows kept and rows flagged per docket table.

    Flagged rows: hearings without a judge name, docket entries whose case
    is unknown, cases whose filing date is not a valid yyyy-mm-dd date
    (those keep the row with a NULL date).  Flagged rows are written to
    ``quarantine_dir`` (a new folder under the shared folder by default),
    one folder per table, together with the cleaned cases in ``clean_cases``.
    """
    quarantine_dir = quarantine_dir or fresh_dir(spark, "docket-quarantine")
    hearings, docket, cases = (read_table(spark, root, n)
                               for n in ("hearing_calendar", "docket_entries", "court_cases"))
    h_kept = hearings.dropDuplicates(["hearing_id"])
    d_kept = docket.dropDuplicates(["entry_id"])
    c_kept = cases.distinct()
    name = F.col("assigned_judge_canonical_name")
    h_bad = h_kept.where(name.isNull() | (name == ""))
    d_bad = d_kept.join(cases.select("case_number").distinct(), "case_number", "left_anti")
    c_bad = c_kept.where(valid_iso_date(F.col("filed_date")).isNull())
    for tname, bad in (("hearing_calendar", h_bad), ("docket_entries", d_bad), ("court_cases", c_bad)):
        bad.write.mode("overwrite").parquet(f"{quarantine_dir}/{tname}")
    clean_cases(cases).write.mode("overwrite").parquet(f"{quarantine_dir}/clean_cases")

    def report(tname, read, kept, bad):
        counts = attach_scalar(attach_scalar(read.agg(F.count(F.lit(1)).alias("rows_read")),
                                             kept.agg(F.count(F.lit(1)).alias("rows_kept"))),
                               bad.agg(F.count(F.lit(1)).alias("rows_flagged")))
        return (counts.select(F.lit(tname).alias("table_name"), "rows_read", "rows_kept", "rows_flagged"))
    return (report("hearing_calendar", hearings, h_kept, h_bad)
            .unionByName(report("docket_entries", docket, d_kept, d_bad))
            .unionByName(report("court_cases", cases, c_kept, c_bad)))


def clean_cases(cases: DataFrame) -> DataFrame:
    """Cases without exact copies, with unparseable filing dates set to NULL."""
    return cases.distinct().withColumn("filed_date", F.date_format(valid_iso_date(F.col("filed_date")),
                                                                   "yyyy-MM-dd"))


def valid_judge_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows in and rows kept by each source's judge rule."""
    h = read_table(spark, root, "hearing_calendar")
    a = read_table(spark, root, "arraignments")
    d = read_table(spark, root, "disposition_records").where(F.col("feed") == "fulton")
    hk = D.valid_hearing(F.col("assigned_judge_canonical_name"), F.col("assigned_judge_is_placeholder"))
    ak = SC.valid_pretrial_judge(F.col("judge_name"))
    dk = ~SC.generic_judge(F.col("judge"))

    def rep(name, df, keep):
        return df.agg(F.count(F.lit(1)).alias("rows_in"), F.count_if(keep).alias("rows_kept")) \
            .select(F.lit(name).alias("source"), "rows_in", "rows_kept")
    return rep("hearing_calendar", h, hk).unionByName(rep("arraignments", a, ak)) \
        .unionByName(rep("disposition_records", d, dk))


# DuckDB statement of what valid_judge_rows returns, over the raw tables.
VALID_JUDGE_ROWS_SQL = """
SELECT 'hearing_calendar' AS source, count(*) AS rows_in,
       count(*) FILTER (WHERE assigned_judge_canonical_name IS NOT NULL AND assigned_judge_canonical_name <> ''
                        AND coalesce(assigned_judge_is_placeholder, 0) = 0) AS rows_kept
FROM hearing_calendar
UNION ALL
SELECT 'arraignments', count(*),
       count(*) FILTER (WHERE lower(regexp_replace(judge_name, '^\\s+|\\s+$', '', 'g')) NOT IN ('', 'unknown'))
FROM arraignments
UNION ALL
SELECT 'disposition_records', count(*),
       count(*) FILTER (WHERE judge IS NOT NULL
                        AND NOT (starts_with(judge, 'Family') OR starts_with(judge, 'Non-Complex')
                                 OR starts_with(judge, 'Complex') OR starts_with(judge, 'Judge,')
                                 OR starts_with(judge, 'Unassigned')))
FROM disposition_records WHERE feed = 'fulton'
"""
