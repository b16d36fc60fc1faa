import datetime as dt

from pyspark.sql import functions as F

from courtlens.operators import docket as D
from courtlens.sources.tables import SCHEMAS


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def hearings(spark, rows):
    t = dt.datetime(2022, 1, 1)
    return spark.createDataFrame([(hid, case, name, ph, t, "D1", "T") for hid, case, name, ph in rows],
                                 SCHEMAS["hearing_calendar"])


def test_attribution_most_hearings_ties_and_copies(spark):
    h = hearings(spark, [
        (1, "C1", "Bravo", 0), (2, "C1", "Alpha", None), (3, "C1", "Bravo", None),
        (3, "C1", "Bravo", None),                       # re-delivered copy counts once
        (4, "C2", "Zed", 0), (5, "C2", "alpha", 0),     # tie: binary order puts 'Zed' before 'alpha'
        (6, "C3", "", 0), (7, "C3", None, 0), (8, "C3", "Real Judge", 1),  # no valid hearing
        (9, "C4", "Judge Kim", 1), (10, "C4", "Judge Lee", 0),
    ])
    got = _rows(D.attribute_cases(h), "case_number", "judge", "hearing_count")
    assert got == [("C1", "Bravo", 2), ("C2", "Zed", 1), ("C4", "Judge Lee", 1)]


def test_case_flags_are_exact_and_case_sensitive(spark):
    e = spark.createDataFrame([
        (1, "A", "Bench Warrant Issued", "2020-01-01", dt.datetime(2020, 1, 2)),
        (2, "B", "bench warrant issued", "2020-01-01", dt.datetime(2020, 1, 2)),
        (3, "C", "Bench Warrant Issued ", "2020-01-01", dt.datetime(2020, 1, 2)),
        (4, "D", "Probation Revoked and reinstated", "2020-01-01", dt.datetime(2020, 1, 2)),
        (5, "E", "Release Administratively Revoked", "2020-01-01", dt.datetime(2020, 1, 2)),
        (6, "F", "Notice: Probation Revoked", "2020-01-01", dt.datetime(2020, 1, 2)),
        (7, "G", None, None, dt.datetime(2020, 1, 2)),
    ], SCHEMAS["docket_entries"])
    got = _rows(D.case_outcome_flags(e), "case_number", "fta", "revoked")
    assert got == [("A", True, False), ("B", False, False), ("C", False, False), ("D", False, True),
                   ("E", False, True), ("F", False, False), ("G", False, False)]


def _cases(spark, rows):
    return spark.createDataFrame([(c, n, d, "X", "Y") for c, n, d in rows], SCHEMAS["court_cases"])


def test_repeat_filings_window_edges(spark):
    c = _cases(spark, [
        ("A1", "DOE, JOHN", "2020-01-01"), ("A2", "DOE, JOHN", "2020-12-31"),   # 365 days later: repeat
        ("B1", "ROE, JANE", "2020-01-01"), ("B2", "ROE, JANE", "2021-01-01"),   # 366 days: no
        ("C1", "SAME, DAY", "2020-05-05"), ("C2", "SAME, DAY", "2020-05-05"),   # same day: no
        ("D1", "", "2020-01-01"), ("D2", "", "2020-02-01"),                     # empty name never matches
        ("E1", "BAD, DATE", "2020-02-30"), ("E2", "BAD, DATE", "2020-03-01"),   # impossible date
        ("F1", "SLASH, DATE", "01/02/2020"), ("F2", "SLASH, DATE", "2020-01-05"),
        ("G1", "CO, DEF", "2020-01-01"), ("G1", "OTHER, DEF", "2020-01-01"),   # co-defendants
        ("G2", "OTHER, DEF", "2020-06-01"),
        ("H1", "SELF, ONLY", "2020-01-01"), ("H1", "SELF, ONLY", "2020-03-01"),  # same case twice
        ("I1", None, None),
    ])
    got = dict(_rows(D.repeat_filings(c), "case_number", "rearrest"))
    assert got == {"A1": True, "A2": False, "B1": False, "B2": False, "C1": False, "C2": False, "D1": False,
                   "D2": False, "E1": False, "E2": False, "F1": False, "F2": False, "G1": True, "G2": False,
                   "H1": False, "I1": False}


def test_repeat_filings_equals_brute_force(spark):
    import random
    rnd = random.Random(7)
    names = ["A", "B", "C", ""]
    rows = []
    for i in range(300):
        day = dt.date(2020, 1, 1) + dt.timedelta(days=rnd.randint(0, 800))
        rows.append((f"K{rnd.randint(0, 150)}", rnd.choice(names), day.isoformat() if rnd.random() > 0.1 else "x"))
    got = dict(_rows(D.repeat_filings(_cases(spark, rows)), "case_number", "rearrest"))
    want = {}
    for c1, n1, d1 in rows:
        hit = False
        if n1 and d1 != "x":
            a = dt.date.fromisoformat(d1)
            for c2, n2, d2 in rows:
                if n2 == n1 and c2 != c1 and d2 != "x" and 0 < (dt.date.fromisoformat(d2) - a).days <= 365:
                    hit = True
        want[c1] = want.get(c1, False) or hit
    assert got == want


def test_latest_assignments_and_roles(spark):
    a = spark.createDataFrame([
        (1, "Kim", "Dept 1", "Trial", "2019-01-01", 0),
        (2, "Kim", "Dept 9", "MASTER CALENDAR", "2018-06-01", None),
        (3, "Kim", "Dept 2", "Civil", "2020-01-01", 0),
        (4, "Lee", "Dept 3", "", "2021-01-01", 0),
        (5, "Lee", "Dept 4", "Felony", None, 0),
        (6, None, "Dept 5", "Trial", "2021-01-01", 0),
        (7, "Unassigned", "Dept 6", "Trial", "2021-01-01", 1),
    ], SCHEMAS["judicial_assignments"])
    latest = D.latest_assignments(a)
    got = _rows(latest, "judge", "department_label", "designation", "calendar_designation", "ever_calendar")
    assert got == [("Kim", "Dept 2", "Civil", "MASTER CALENDAR", True), ("Lee", "Dept 3", "", None, False)]
    roles = _rows(D.calendar_roles(latest), "judge", "position_type", "comparable")
    assert roles == [("Kim", "MASTER CALENDAR", False), ("Lee", None, True)]


def test_scorecard_min_cases_and_court(spark):
    t = dt.datetime(2022, 1, 1)
    h = spark.createDataFrame([(i, f"C{i}", "Busy" if i < 30 else "Quiet", 0, t, "D", "T") for i in range(40)],
                              SCHEMAS["hearing_calendar"])
    e = spark.createDataFrame([(1, "C1", "Bench Warrant Issued", "2022-01-02", t),
                               (2, "C1", "Bench Warrant Issued", "2022-01-03", t),
                               (3, "C2", "Probation Revoked", "2022-01-02", t)], SCHEMAS["docket_entries"])
    c = _cases(spark, [(f"C{i}", "SAME, NAME" if i in (3, 4) else f"N{i}", f"2022-01-{i % 28 + 1:02d}")
                       for i in range(40)])
    a = spark.createDataFrame([], SCHEMAS["judicial_assignments"])
    got = _rows(D.docket_scorecard(h, e, c, a), "name", "court", "total_cases", "fta_count", "rearrest_count",
                "revocation_count")
    assert got == [("Busy", "San Francisco Superior Court", 30, 1, 1, 1)]


def test_docket_scorecard_survives_repartitioning(spark, data_dir):
    from courtlens.sources.tables import read_table
    root = f"{data_dir}/sf0.001"
    names = ["hearing_calendar", "docket_entries", "court_cases", "judicial_assignments"]
    base = D.docket_scorecard(*[read_table(spark, root, n) for n in names])
    shuffled = D.docket_scorecard(*[read_table(spark, root, n).repartition(7, F.rand(3)) for n in names])
    cols = base.columns
    assert _rows(base, *cols) == _rows(shuffled, *cols)


def test_ingest_validation_quarantines(spark, data_dir, scratch):
    from courtlens.plans.docket_jobs import validate_docket_tables
    report = {r["table_name"]: r for r in validate_docket_tables(spark, f"{data_dir}/sf0.001", scratch).collect()}
    for t in ("hearing_calendar", "docket_entries", "court_cases"):
        side = spark.read.parquet(f"{scratch}/{t}")
        assert side.count() == report[t]["rows_flagged"]
        assert report[t]["rows_kept"] <= report[t]["rows_read"]
    clean = spark.read.parquet(f"{scratch}/clean_cases")
    assert clean.where(F.col("filed_date").isNotNull() & ~F.col("filed_date").rlike(r"^\d{4}-\d{2}-\d{2}$")).count() == 0
