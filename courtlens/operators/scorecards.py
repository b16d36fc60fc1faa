"""Per-judge scorecards of the arraignment and disposition feeds.

Every scorecard is one ``groupBy`` on the judge key with conditional counts,
so Spark aggregates map-side before the shuffle: a judge holding a third of
the rows costs one partial-aggregate row per input partition, not a hot task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtlens import rules
from courtlens.functions.names import title_name
from courtlens.functions.strings import attach_scalar, is_blank, strip_ws
from courtlens.sources.tables import METRIC_LABELS


# --- New York arraignments -------------------------------------------------

def norm_flag_text(c: Column) -> Column:
    """Trimmed, lower-cased flag text; NULL reads as empty."""
    return F.lower(strip_ws(F.coalesce(c, F.lit(""))))


def valid_pretrial_judge(judge: Column) -> Column:
    """Drop blank, NULL and 'unknown' (any case, after trimming) judge names."""
    t = F.lower(strip_ws(judge))
    return F.coalesce((t != "") & (t != "unknown"), F.lit(False))


def county_kept(county: Column, allowed: list[str] = rules.NYC_COUNTIES, include_all: bool = False) -> Column:
    """Blank counties pass; others must be one of ``allowed`` (trimmed, any case)."""
    if include_all:
        return F.lit(True)
    return is_blank(county) | F.coalesce(F.lower(strip_ws(county)).isin(allowed), F.lit(False))


def pretrial_flags(warrant: Column, rearrest: Column, remand: Column, preset: str = "reference"):
    """(fta, rearrest, revocation) booleans of the three free-text fields.

    ``reference`` accepts y, yes, 1, true; ``script`` also t and issued.
    Rearrest is true unless empty, 'no arrest', 'null', '0' or 'n'.
    """
    truthy = rules.TRUTHY_VALUES if preset == "reference" else rules.TRUTHY_VALUES_EXTENDED
    fta = norm_flag_text(warrant).isin(truthy)
    rev = norm_flag_text(remand).isin(truthy)
    rea = ~norm_flag_text(rearrest).isin(rules.REARREST_NEGATIVE_VALUES)
    return fta, rea, rev


def pretrial_rows(arraignments: DataFrame, include_all_counties: bool = False,
                  preset: str = "reference", also: Sequence[str] = ()) -> DataFrame:
    """Valid-judge, kept-county arraignment rows with the normalised name, three flags and the columns ``also``."""
    fta, rea, rev = pretrial_flags(F.col("warrant_ordered_btw_arraign_and_dispo"), F.col("rearrest"),
                                   F.col("remanded_to_jail_at_arraign"), preset)
    return (arraignments
            .where(valid_pretrial_judge(F.col("judge_name"))
                   & county_kept(F.col("county_name"), include_all=include_all_counties))
            .select(title_name(F.col("judge_name")).alias("name"), "internal_case_id", "county_name",
                    "court_name", fta.alias("fta"), rea.alias("rearrest"), rev.alias("revocation"), *also))


def pretrial_scorecard(arraignments: DataFrame, min_cases: int = 10, preset: str = "reference") -> DataFrame:
    """Per normalised judge name with at least ``min_cases`` arraignments:
    rows, warrants, rearrests and remands.  Repeated rows count each time.

    court is the first row's court (by internal_case_id) in title case, else
    '<County> County Criminal Court', else 'NY State Criminal Court'.
    """
    rows = pretrial_rows(arraignments, preset=preset)
    agg = (rows.groupBy("name")
           .agg(F.count(F.lit(1)).alias("total_cases"), F.count_if("fta").alias("fta_count"),
                F.count_if("rearrest").alias("rearrest_count"),
                F.count_if("revocation").alias("revocation_count"),
                F.min_by(F.struct("court_name", "county_name"),
                         F.struct("internal_case_id", "court_name", "county_name")).alias("first"))
           .where(F.col("total_cases") >= min_cases))
    court = F.coalesce(
        F.when(~is_blank(F.col("first.court_name")), title_name(F.col("first.court_name"))),
        F.when(~is_blank(F.col("first.county_name")),
               F.concat(title_name(F.col("first.county_name")), F.lit(" County Criminal Court"))),
        F.lit("NY State Criminal Court"))
    return agg.select("name", court.alias("court"), "total_cases", "fta_count", "rearrest_count",
                      "revocation_count")


def county_filter_report(arraignments: DataFrame, include_all: bool = False) -> DataFrame:
    """Per distinct county text (NULL its own group): rows and whether kept."""
    return (arraignments.groupBy("county_name").agg(F.count(F.lit(1)).alias("rows"))
            .select("county_name", "rows", county_kept(F.col("county_name"), include_all=include_all)
                    .alias("kept")))


def pretrial_flag_table(arraignments: DataFrame) -> DataFrame:
    """Per distinct (warrant, rearrest, remand) raw triple and preset: the three flags."""
    triples = (arraignments.select(F.col("warrant_ordered_btw_arraign_and_dispo").alias("warrant_value"),
                                   F.col("rearrest").alias("rearrest_value"),
                                   F.col("remanded_to_jail_at_arraign").alias("remand_value"))
               .distinct())
    out = None
    for preset in ("reference", "script"):
        fta, rea, rev = pretrial_flags(F.col("warrant_value"), F.col("rearrest_value"),
                                       F.col("remand_value"), preset)
        part = triples.select(F.lit(preset).alias("preset"), "warrant_value", "rearrest_value",
                              "remand_value", fta.alias("fta"), rea.alias("rearrest"), rev.alias("revocation"))
        out = part if out is None else out.unionByName(part)
    return out


def ingest_report(arraignments: DataFrame, min_cases: int = 10) -> DataFrame:
    """What the New York load read, dropped and kept, as one row.

    One pass over the rows: a first aggregate by normalised name (partial,
    map-side) and a second, global one over the per-name rows.
    """
    valid = valid_pretrial_judge(F.col("judge_name"))
    kept = valid & county_kept(F.col("county_name"))
    fta, rea, rev = pretrial_flags(F.col("warrant_ordered_btw_arraign_and_dispo"), F.col("rearrest"),
                                   F.col("remanded_to_jail_at_arraign"))
    per = (arraignments
           .select(F.when(kept, title_name(F.col("judge_name"))).alias("name"),
                   valid.alias("valid"), kept.alias("kept"), fta.alias("fta"), rea.alias("rea"),
                   rev.alias("rev"))
           .groupBy("name")
           .agg(F.count(F.lit(1)).alias("n"), F.count_if(~F.col("valid")).alias("invalid"),
                F.count_if(F.col("valid") & ~F.col("kept")).alias("dropped"),
                F.count_if(F.col("kept")).alias("k"),
                F.count_if(F.col("kept") & F.col("fta")).alias("f"),
                F.count_if(F.col("kept") & F.col("rea")).alias("r"),
                F.count_if(F.col("kept") & F.col("rev")).alias("v")))
    is_kept = F.col("name").isNotNull() & (F.col("k") >= min_cases)
    zero = F.lit(0).cast("long")
    return per.agg(
        F.sum("n").cast("long").alias("rows_read"),
        F.sum("invalid").cast("long").alias("rows_invalid_judge"),
        F.sum("dropped").cast("long").alias("rows_dropped_county"),
        F.count_if(F.col("name").isNotNull()).alias("judges"),
        F.count_if(is_kept).alias("judges_kept"),
        F.coalesce(F.sum(F.when(is_kept, F.col("k"))), zero).alias("kept_cases"),
        F.coalesce(F.sum(F.when(is_kept, F.col("f"))), zero).alias("kept_fta"),
        F.coalesce(F.sum(F.when(is_kept, F.col("r"))), zero).alias("kept_rearrests"),
        F.coalesce(F.sum(F.when(is_kept, F.col("v"))), zero).alias("kept_revocations"))


# --- Disposition feeds ------------------------------------------------------

def generic_judge(judge: Column, prefixes: list[str] = rules.GENERIC_JUDGE_PREFIXES) -> Column:
    """NULL or a case-sensitive generic prefix such as 'Unassigned'."""
    cond = judge.isNull()
    for p in prefixes:
        cond = cond | judge.startswith(p)
    return F.coalesce(cond, F.lit(True))


def _contains_any(c: Column, terms: list[str]) -> Column:
    cond = F.lit(False)
    for t in terms:
        cond = cond | c.contains(t)
    return F.coalesce(cond, F.lit(False))


def classify_disposition(feed: str, disposition: Column) -> dict[str, Column]:
    """Outcome flags of a disposition text under one feed's rule set."""
    d = disposition
    low = F.lower(d)
    if feed == "cook":
        return {"convicted": F.coalesce(d.isin(rules.COOK_CONVICTED), F.lit(False)),
                "warrant": F.coalesce(d.isin(rules.COOK_WARRANT), F.lit(False)),
                "not_guilty": F.coalesce(d.isin(rules.COOK_NOT_GUILTY), F.lit(False))}
    if feed == "fulton":
        return {"transferred": F.coalesce(d.contains(rules.FULTON_TRANSFERRED), F.lit(False)),
                "unreported": F.coalesce(d.contains(rules.FULTON_UNREPORTED), F.lit(False))}
    if feed == "harris":
        low = F.coalesce(low, F.lit(""))
        guilty = _contains_any(low, rules.GUILTY_TERMS)
        dismissed = ~guilty & _contains_any(low, rules.HARRIS_DISMISSED_TERMS)
        return {"guilty": guilty, "dismissed": dismissed, "other": ~guilty & ~dismissed}
    if feed == "sf_da":
        return {"guilty": _contains_any(low, rules.GUILTY_TERMS),
                "dismissed": _contains_any(low, rules.PROSECUTOR_DISMISSED_TERMS)}
    return {}


def disposition_classification(records: DataFrame, feeds=("cook", "fulton", "harris", "sf_da")) -> DataFrame:
    """Per distinct (feed, disposition): rows and its categories, sorted and comma-joined."""
    counted = records.groupBy("feed", "disposition").agg(F.count(F.lit(1)).alias("rows"))
    cats = F.array().cast("array<string>")
    for feed in feeds:
        flags = classify_disposition(feed, F.col("disposition"))
        arr = F.array(*[F.when(v, F.lit(k)) for k, v in flags.items()])
        cats = F.when(F.col("feed") == feed, F.filter(arr, lambda x: x.isNotNull())).otherwise(cats)
    return counted.select("feed", "disposition", "rows",
                          F.array_join(F.array_sort(cats), ",").alias("categories"))


def cook_disposition_scorecard(records: DataFrame) -> DataFrame:
    """Chicago: per judge text, all rows, bench warrants, convictions and
    not-guilty findings (exact matches)."""
    f = classify_disposition("cook", F.col("disposition"))
    return (records.where((F.col("feed") == "cook") & F.col("judge").isNotNull())
           .groupBy("judge")
           .agg(F.count(F.lit(1)).alias("total_cases"), F.count_if(f["warrant"]).alias("fta_count"),
                F.count_if(f["convicted"]).alias("rearrest_count"),
                F.count_if(f["not_guilty"]).alias("revocation_count")))


def fulton_caseload_scorecard(records: DataFrame) -> DataFrame:
    """Atlanta: disposed rows per valid judge, transferred ('Export') and
    unreported ('Do Not Report') counts, and the pending backlog per exact
    judge text (0 when none).  Pending can exceed the total; it is not clamped."""
    fulton = records.where(F.col("feed") == "fulton")
    pairs = (fulton.where(F.col("case_status") == "Disposed")
             .groupBy("judge", "disposition").agg(F.count(F.lit(1)).alias("n")))
    f = classify_disposition("fulton", F.col("disposition"))
    disposed = (pairs.where(~generic_judge(F.col("judge")))
                .groupBy("judge")
                .agg(F.sum("n").alias("total_cases"),
                     F.sum(F.when(f["transferred"], F.col("n")).otherwise(0)).alias("rearrest_count"),
                     F.sum(F.when(f["unreported"], F.col("n")).otherwise(0)).alias("revocation_count")))
    pending = (fulton.where(F.col("case_status") == "Pending")
               .groupBy("judge").agg(F.count(F.lit(1)).alias("pending")))
    return (disposed.join(pending, "judge", "left")
            .select("judge", F.col("total_cases").cast("long").alias("total_cases"),
                    F.coalesce("pending", F.lit(0)).cast("long").alias("fta_count"),
                    F.col("rearrest_count").cast("long").alias("rearrest_count"),
                    F.col("revocation_count").cast("long").alias("revocation_count")))


def verdict_scorecard(rows: DataFrame, judge_col: str = "judge", disposition_col: str = "disposition") -> DataFrame:
    """Per trimmed non-blank judge: total rows and an exclusive guilty /
    dismissed / other split (first matching rule wins, so 'Not Guilty' is guilty)."""
    f = classify_disposition("harris", F.col(disposition_col))
    return (rows.select(strip_ws(F.col(judge_col)).alias("judge"), f["guilty"].alias("g"),
                        f["dismissed"].alias("d"), f["other"].alias("o"))
            .where(F.col("judge").isNotNull() & (F.col("judge") != ""))
            .groupBy("judge")
            .agg(F.count(F.lit(1)).alias("total_cases"), F.count_if("o").alias("fta_count"),
                 F.count_if("g").alias("rearrest_count"), F.count_if("d").alias("revocation_count")))


def harris_verdict_scorecard(records: DataFrame) -> DataFrame:
    """Houston: :func:`verdict_scorecard` over the harris feed, pending rows included."""
    return verdict_scorecard(records.where(F.col("feed") == "harris"))


def prosecutor_totals(records: DataFrame) -> DataFrame:
    """City-wide disposed totals of the prosecutor feed: total, guilty, dismissed (may overlap)."""
    f = classify_disposition("sf_da", F.col("disposition"))
    return (records.where((F.col("feed") == "sf_da") & (F.col("case_status") == "Disposed"))
            .agg(F.count(F.lit(1)).alias("total"), F.count_if(f["guilty"]).alias("guilty"),
                 F.count_if(f["dismissed"]).alias("dismissed")))


def outcome_feed_judges(feed: DataFrame, slug: str = "miami", city: str = "Miami", state: str = "Florida",
                        court: str = "Circuit Court, Orange County, FL") -> DataFrame:
    """Rows of a ready-made outcome feed as judges of a city, with its metric labels; all rows stay as they are."""
    labels = F.struct(*[F.lit(v).alias(f.name) for v, f in zip(rules.CITY_METRIC_LABELS[slug], METRIC_LABELS.fields)])
    return feed.select(F.concat(F.lit("cw-"), F.col("id").cast("string")).alias("id"), "name", F.lit(city).alias("city"),
                       F.lit(state).alias("state"), F.lit(court).alias("court"), "total_cases",
                       F.col("failure_to_appear_count").alias("fta_count"),
                       F.col("new_arrest_count").alias("rearrest_count"), "revocation_count",
                       labels.alias("metric_labels"))


def allocate_evenly(roster: DataFrame, totals: DataFrame) -> DataFrame:
    """Spread city totals over the n roster judges as estimates.

    Each judge gets floor(total/n) cases, floor(guilty/n) in the rearrest
    slot, floor(dismissed/n) in the revocation slot and the remainder,
    never negative, as fta.  With n or total 0 the roster is unchanged.
    These numbers are not the judges' own, so rows are marked is_estimate.
    """
    n = roster.groupBy().agg(F.count(F.lit(1)).alias("n"))
    r = attach_scalar(roster, attach_scalar(totals, n))
    spread = (F.col("n") > 0) & (F.col("total") > 0)
    tc = F.floor(F.col("total") / F.col("n")).cast("long")
    rc = F.floor(F.col("guilty") / F.col("n")).cast("long")
    vc = F.floor(F.col("dismissed") / F.col("n")).cast("long")
    return r.select(
        *[c for c in roster.columns if c not in ("total_cases", "fta_count", "rearrest_count",
                                                  "revocation_count", "is_estimate")],
        F.when(spread, tc).otherwise(F.col("total_cases")).alias("total_cases"),
        F.when(spread, F.greatest(tc - rc - vc, F.lit(0).cast("long"))).otherwise(F.col("fta_count"))
        .alias("fta_count"),
        F.when(spread, rc).otherwise(F.col("rearrest_count")).alias("rearrest_count"),
        F.when(spread, vc).otherwise(F.col("revocation_count")).alias("revocation_count"),
        spread.alias("is_estimate"))


# DuckDB statements of what the feed scorecards return, over the raw tables.
_TITLE_SQL = ("array_to_string(list_transform(string_split(lower(regexp_replace(regexp_replace({c}, "
              "'\\s+', ' ', 'g'), '^\\s+|\\s+$', '', 'g')), ' '), lambda w: upper(w[1:1]) || w[2:]), ' ')")
_FLAG_SQL = "lower(regexp_replace(coalesce({c}, ''), '^\\s+|\\s+$', '', 'g'))"
_PRETRIAL_ROWS_SQL = f"""
  SELECT {_TITLE_SQL.format(c='judge_name')} AS name, internal_case_id, court_name, county_name,
         {_FLAG_SQL.format(c='warrant_ordered_btw_arraign_and_dispo')} IN ('y','yes','1','true') AS fta,
         {_FLAG_SQL.format(c='rearrest')} NOT IN ('','no arrest','null','0','n') AS rearrest,
         {_FLAG_SQL.format(c='remanded_to_jail_at_arraign')} IN ('y','yes','1','true') AS revocation
  FROM arraignments
  WHERE {_FLAG_SQL.format(c='judge_name')} NOT IN ('', 'unknown')
    AND (coalesce(regexp_replace(county_name, '^\\s+|\\s+$', '', 'g'), '') = ''
         OR {_FLAG_SQL.format(c='county_name')} IN ('bronx','kings','new york','new york county','queens','richmond'))
"""

PRETRIAL_SCORECARD_SQL = f"""
WITH r AS ({_PRETRIAL_ROWS_SQL}),
g AS (
  SELECT name, count(*) AS total_cases, count(*) FILTER (WHERE fta) AS fta_count,
         count(*) FILTER (WHERE rearrest) AS rearrest_count, count(*) FILTER (WHERE revocation) AS revocation_count,
         arg_min(struct_pack(court_name := court_name, county_name := county_name),
                 (internal_case_id, court_name, county_name)) AS first
  FROM r GROUP BY name HAVING count(*) >= 10
)
SELECT name,
       CASE WHEN coalesce(regexp_replace(first.court_name, '^\\s+|\\s+$', '', 'g'), '') <> ''
              THEN {_TITLE_SQL.format(c='first.court_name')}
            WHEN coalesce(regexp_replace(first.county_name, '^\\s+|\\s+$', '', 'g'), '') <> ''
              THEN {_TITLE_SQL.format(c='first.county_name')} || ' County Criminal Court'
            ELSE 'NY State Criminal Court' END AS court,
       total_cases, fta_count, rearrest_count, revocation_count
FROM g
"""

INGEST_REPORT_SQL = f"""
WITH a AS (
  SELECT {_FLAG_SQL.format(c='judge_name')} NOT IN ('', 'unknown') AS valid,
         (coalesce(regexp_replace(county_name, '^\\s+|\\s+$', '', 'g'), '') = ''
          OR {_FLAG_SQL.format(c='county_name')} IN ('bronx','kings','new york','new york county','queens','richmond'))
           AS county_ok
  FROM arraignments
), r AS ({_PRETRIAL_ROWS_SQL}),
g AS (SELECT name, count(*) AS n, count(*) FILTER (WHERE fta) AS f, count(*) FILTER (WHERE rearrest) AS re,
             count(*) FILTER (WHERE revocation) AS v FROM r GROUP BY name)
SELECT (SELECT count(*) FROM a) AS rows_read,
       (SELECT count(*) FILTER (WHERE NOT valid) FROM a) AS rows_invalid_judge,
       (SELECT count(*) FILTER (WHERE valid AND NOT county_ok) FROM a) AS rows_dropped_county,
       (SELECT count(*) FROM g) AS judges,
       (SELECT count(*) FILTER (WHERE n >= 10) FROM g) AS judges_kept,
       (SELECT coalesce(sum(n) FILTER (WHERE n >= 10), 0) FROM g) AS kept_cases,
       (SELECT coalesce(sum(f) FILTER (WHERE n >= 10), 0) FROM g) AS kept_fta,
       (SELECT coalesce(sum(re) FILTER (WHERE n >= 10), 0) FROM g) AS kept_rearrests,
       (SELECT coalesce(sum(v) FILTER (WHERE n >= 10), 0) FROM g) AS kept_revocations
"""

NY_COUNTY_FILTER_SQL = """
SELECT county_name, count(*) AS rows,
       coalesce(regexp_replace(county_name, '^\\s+|\\s+$', '', 'g'), '') = ''
       OR lower(regexp_replace(county_name, '^\\s+|\\s+$', '', 'g'))
          IN ('bronx','kings','new york','new york county','queens','richmond') AS kept
FROM arraignments GROUP BY county_name
"""

COOK_DISPOSITION_SCORECARD_SQL = """
SELECT judge, count(*) AS total_cases,
       count(*) FILTER (WHERE disposition = 'BFW') AS fta_count,
       count(*) FILTER (WHERE disposition IN ('Plea Of Guilty', 'Finding Guilty', 'Verdict Guilty',
                                              'Finding Guilty - Lesser Included')) AS rearrest_count,
       count(*) FILTER (WHERE disposition IN ('FNG', 'Verdict-Not Guilty', 'Finding Not Not Guilty'))
         AS revocation_count
FROM disposition_records WHERE feed = 'cook' AND judge IS NOT NULL GROUP BY judge
"""

FULTON_CASELOAD_SCORECARD_SQL = """
WITH d AS (
  SELECT judge, count(*) AS total_cases,
         count(*) FILTER (WHERE contains(disposition, 'Export')) AS rearrest_count,
         count(*) FILTER (WHERE contains(disposition, 'Do Not Report')) AS revocation_count
  FROM disposition_records
  WHERE feed = 'fulton' AND case_status = 'Disposed' AND judge IS NOT NULL
    AND NOT (starts_with(judge, 'Family') OR starts_with(judge, 'Non-Complex') OR starts_with(judge, 'Complex')
             OR starts_with(judge, 'Judge,') OR starts_with(judge, 'Unassigned'))
  GROUP BY judge
), p AS (
  SELECT judge, count(*) AS pending FROM disposition_records
  WHERE feed = 'fulton' AND case_status = 'Pending' GROUP BY judge
)
SELECT d.judge, total_cases, coalesce(p.pending, 0) AS fta_count, rearrest_count, revocation_count
FROM d LEFT JOIN p ON p.judge = d.judge
"""

HARRIS_VERDICT_SCORECARD_SQL = """
WITH r AS (
  SELECT regexp_replace(judge, '^\\s+|\\s+$', '', 'g') AS judge, lower(coalesce(disposition, '')) AS d
  FROM disposition_records WHERE feed = 'harris'
), c AS (
  SELECT judge, CASE WHEN contains(d, 'guilty') OR contains(d, 'conviction') THEN 'g'
                     WHEN contains(d, 'dismiss') OR contains(d, 'nolle') THEN 'd' ELSE 'o' END AS k
  FROM r WHERE judge IS NOT NULL AND judge <> ''
)
SELECT judge, count(*) AS total_cases, count(*) FILTER (WHERE k = 'o') AS fta_count,
       count(*) FILTER (WHERE k = 'g') AS rearrest_count, count(*) FILTER (WHERE k = 'd') AS revocation_count
FROM c GROUP BY judge
"""

DISPOSITION_CLASSIFICATION_SQL = """
WITH c AS (SELECT feed, disposition, count(*) AS rows, lower(disposition) AS low FROM disposition_records GROUP BY ALL)
SELECT feed, disposition, rows,
       array_to_string(list_sort(list_filter(CASE feed
         WHEN 'cook' THEN [CASE WHEN disposition IN ('Plea Of Guilty', 'Finding Guilty', 'Verdict Guilty',
                                                     'Finding Guilty - Lesser Included') THEN 'convicted' END,
                           CASE WHEN disposition = 'BFW' THEN 'warrant' END,
                           CASE WHEN disposition IN ('FNG', 'Verdict-Not Guilty', 'Finding Not Not Guilty')
                                THEN 'not_guilty' END]
         WHEN 'fulton' THEN [CASE WHEN contains(disposition, 'Export') THEN 'transferred' END,
                             CASE WHEN contains(disposition, 'Do Not Report') THEN 'unreported' END]
         WHEN 'harris' THEN [CASE WHEN contains(coalesce(low, ''), 'guilty') OR contains(coalesce(low, ''), 'conviction')
                                  THEN 'guilty'
                                  WHEN contains(coalesce(low, ''), 'dismiss') OR contains(coalesce(low, ''), 'nolle')
                                  THEN 'dismissed' ELSE 'other' END]
         WHEN 'sf_da' THEN [CASE WHEN contains(low, 'guilty') OR contains(low, 'conviction') THEN 'guilty' END,
                            CASE WHEN contains(low, 'dismiss') OR contains(low, '1385') THEN 'dismissed' END]
         ELSE [] END, lambda x: x IS NOT NULL)), ',') AS categories
FROM c
"""

_F = "lower(regexp_replace(coalesce({c}, ''), '^\\s+|\\s+$', '', 'g'))"
PRETRIAL_OUTCOME_FLAGS_SQL = f"""
WITH t AS (
  SELECT DISTINCT warrant_ordered_btw_arraign_and_dispo AS warrant_value, rearrest AS rearrest_value,
         remanded_to_jail_at_arraign AS remand_value FROM arraignments
), p(preset, truthy) AS (VALUES ('reference', ['y', 'yes', '1', 'true']),
                                ('script', ['y', 'yes', '1', 'true', 't', 'issued']))
SELECT preset, warrant_value, rearrest_value, remand_value,
       list_contains(truthy, {_F.format(c='warrant_value')}) AS fta,
       {_F.format(c='rearrest_value')} NOT IN ('', 'no arrest', 'null', '0', 'n') AS rearrest,
       list_contains(truthy, {_F.format(c='remand_value')}) AS revocation
FROM t, p
"""
