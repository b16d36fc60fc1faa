from pyspark.sql import functions as F

from courtlens.functions import names as N
from courtlens.operators import scorecards as SC
from courtlens.sources.tables import SCHEMAS


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def arraignments(spark, rows):
    full = [(f"I{i}", "2022-01-01", county, "", judge, "X", w, r, m, "R") for i, (judge, county, w, r, m)
            in enumerate(rows)]
    return spark.createDataFrame(full, SCHEMAS["arraignments"])


def test_pretrial_flags_presets(spark):
    df = spark.createDataFrame([(" Y ", "no", "1"), ("issued", "No Arrest", "t"), (None, None, None),
                                ("TRUE", "false", "yes"), ("n", " 0 ", "NULL")],
                               "w string, r string, m string")
    for preset, want in (("reference", [(True, True, True), (False, False, False), (False, False, False),
                                        (True, True, True), (False, False, False)]),
                         ("script", [(True, True, True), (True, False, True), (False, False, False),
                                     (True, True, True), (False, False, False)])):
        fta, rea, rev = SC.pretrial_flags(F.col("w"), F.col("r"), F.col("m"), preset)
        got = [tuple(r) for r in df.select(fta, rea, rev).collect()]
        assert sorted(got) == sorted(want), preset


def test_pretrial_scorecard_filters_and_names(spark):
    rows = ([("SMITH,  JOHN ", "Kings", "Y", "0", "N")] * 6 + [("smith, john", " ", "y", "yes", "Y")] * 4
            + [("Smith, John", "Nassau", "Y", "Y", "Y")] * 3           # county outside the city
            + [("unknown", "Kings", "Y", "Y", "Y")] * 12 + [("  ", "Kings", "Y", "Y", "Y")] * 12
            + [("Quiet, Q", "Queens", "Y", "Y", "Y")] * 9)
    got = _rows(SC.pretrial_scorecard(arraignments(spark, rows)), "name", "total_cases", "fta_count",
                "rearrest_count", "revocation_count")
    assert got == [("Smith, John", 10, 10, 4, 4)]
    report = SC.ingest_report(arraignments(spark, rows)).collect()[0].asDict()
    assert report == {"rows_read": 46, "rows_invalid_judge": 24, "rows_dropped_county": 3, "judges": 2,
                      "judges_kept": 1, "kept_cases": 10, "kept_fta": 10, "kept_rearrests": 4,
                      "kept_revocations": 4}


def dispositions(spark, rows):
    return spark.createDataFrame([(i, feed, f"K{i}", judge, disp, status, None)
                                  for i, (feed, judge, disp, status) in enumerate(rows)],
                                 SCHEMAS["disposition_records"])


def test_disposition_rule_sets(spark):
    d = dispositions(spark, [
        ("harris", " Ray ", "Not Guilty", "Disposed"), ("harris", "Ray", "DISMISSED - nolle", "Disposed"),
        ("harris", "Ray", None, "Pending"), ("harris", "  ", "guilty", "Disposed"),
        ("fulton", "Ann", "Export / Do Not Report", "Disposed"), ("fulton", "Ann", "export", "Disposed"),
        ("fulton", "Ann", "x", "Pending"), ("fulton", "Ann", "x", "Pending"), ("fulton", "Ann", "x", "Pending"),
        ("fulton", "Unassigned", "Export", "Disposed"), ("fulton", "Judge, Visiting", "Export", "Disposed"),
        ("cook", "Cy", "Plea Of Guilty", "Disposed"), ("cook", "Cy", "BFW", "Disposed"),
        ("cook", "Cy", "plea of guilty", "Disposed"), ("cook", None, "BFW", "Disposed"),
    ])
    assert _rows(SC.harris_verdict_scorecard(d), "judge", "total_cases", "fta_count", "rearrest_count",
                 "revocation_count") == [("Ray", 3, 1, 1, 1)]
    assert _rows(SC.fulton_caseload_scorecard(d), "judge", "total_cases", "fta_count", "rearrest_count",
                 "revocation_count") == [("Ann", 2, 3, 1, 1)]
    assert _rows(SC.cook_disposition_scorecard(d), "judge", "total_cases", "fta_count", "rearrest_count",
                 "revocation_count") == [("Cy", 3, 1, 1, 0)]


def test_even_allocation(spark):
    roster = spark.createDataFrame([(0, "A", 5, 0, 0, 0), (1, "B", 0, 0, 0, 0), (2, "C", 1, 1, 1, 1)],
                                   "pos int, name string, total_cases long, fta_count long, "
                                   "rearrest_count long, revocation_count long")
    totals = spark.createDataFrame([(10, 4, 5)], "total long, guilty long, dismissed long")
    got = _rows(SC.allocate_evenly(roster, totals), "pos", "total_cases", "fta_count", "rearrest_count",
                "revocation_count", "is_estimate")
    assert got == [(0, 3, 1, 1, 1, True), (1, 3, 1, 1, 1, True), (2, 3, 1, 1, 1, True)]
    zero = spark.createDataFrame([(0, 4, 5)], "total long, guilty long, dismissed long")
    got = _rows(SC.allocate_evenly(roster, zero), "pos", "total_cases", "is_estimate")
    assert got == [(0, 5, False), (1, 0, False), (2, 1, False)]


def test_name_styles_and_ids(spark):
    df = spark.createDataFrame([("  o'BRIEN   smith-JONES ",), ("judge Ann  Lee",), ("Berland, Susan A.",)],
                               "raw string")
    got = df.select("raw", N.title_name(F.col("raw")).alias("t"), N.judge_prefix_name(F.col("raw")).alias("j"),
                    N.first_last("raw").alias("f")).collect()
    by = {r["raw"]: (r["t"], r["j"], r["f"]) for r in got}
    assert by["  o'BRIEN   smith-JONES "] == ("O'brien Smith-jones", "Judge O'brien Smith-jones",
                                               "o'BRIEN   smith-JONES")
    assert by["judge Ann  Lee"] == ("Judge Ann Lee", "Judge Ann Lee", "judge Ann  Lee")
    assert by["Berland, Susan A."][2] == "Susan A. Berland"
    ids = df.select(N.judge_id(F.col("raw"), "sf-").alias("sf"), N.judge_id(F.col("raw"), "fc-").alias("fc"),
                    N.judge_id(F.col("raw"), "cc-").alias("cc")).collect()
    assert ids[2]["sf"] == "sf-berland-susan-a" and ids[2]["fc"] == "fc-berland-susan-a-"
    assert ids[0]["cc"] == "cc--o'brien-smith-jones-"


def test_name_keys(spark):
    df = spark.createDataFrame([("Hon. Susan A. Berland",), ("Berland, Susan A.",), ("Judge Cher",),
                                ("John Smith Jr.",), ("The Honorable  Mary O'Neil",), ("Smith, Jr., John",)],
                               "name string")
    got = {r["name"]: (r["dir_key"], r["reg_last"], r["reg_first"], r["lookup_name"])
           for r in N.with_name_keys(df).collect()}
    assert got["Hon. Susan A. Berland"] == ("berland|s", "Berland", "Susan", "Susan A. Berland")
    assert got["Berland, Susan A."] == ("berland|s", "Berland", "Susan", "Susan Berland")
    assert got["Judge Cher"] == (None, None, None, "Cher")
    assert got["John Smith Jr."] == ("jr|j", "Jr.", "John", "John Smith Jr.")
    assert got["The Honorable  Mary O'Neil"] == ("oneil|m", "O'Neil", "Mary", "Mary O'Neil")
    assert got["Smith, Jr., John"] == ("smith|j", "Smith", "Jr", "Jr Smith")
