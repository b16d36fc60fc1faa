"""Case mix, yearly trends, rate reports, guarded imports and published versions on small invented rows."""

from datetime import date, datetime, timedelta
from math import comb
from random import Random

import pytest

from courtlens.operators import comparisons as C
from courtlens.operators import histories as H
from courtlens.operators import linkage as LK
from courtlens.operators import ranking as R
from courtlens.operators import refresh as M
from courtlens.plans import city_jobs

JUDGED = "case_number string, judge string, fta boolean, rearrest boolean, revoked boolean"
CASES = "case_number string, case_type string, filed_date string"


def test_expected_outcomes_follow_the_types_of_the_cases(spark):
    judged = spark.createDataFrame([("1", "A", True, False, False), ("2", "A", False, False, False), ("3", "B", True, False, False),
                                    ("4", "B", True, False, False), ("5", "C", False, False, False)], JUDGED)
    cases = spark.createDataFrame([("1", "theft", None), ("1", "theft", None), ("1", "", None), ("2", "fraud", None), ("2", "zoning", None),
                                   ("3", "theft", None), ("4", None, None)], CASES)
    found = {r.name: r for r in C.case_mix_adjusted_rates(judged, cases, min_cases=2).collect()}
    assert set(found) == {"A", "B"}
    # Theft has a rate of 1, fraud of 0, and the two cases without a type of 1/2.
    assert (found["A"].fta_count, found["A"].expected_fta, found["A"].fta_ratio) == (1, 1.0, 1.0)
    assert (found["B"].fta_count, found["B"].expected_fta) == (2, 1.5)
    assert found["A"].rearrest_ratio is None and found["A"].expected_rearrests == 0


def test_yearly_rates_skip_years_without_cases(spark):
    judged = spark.createDataFrame([("1", "A", False, True, False), ("2", "A", False, False, False), ("3", "A", False, False, False),
                                    ("4", "A", False, True, False), ("5", "B", False, False, False)], JUDGED)
    cases = spark.createDataFrame([("1", None, "2020-03-01"), ("1", None, "2022-01-01"), ("2", None, "2022-05-05"), ("3", None, "05/05/2021"),
                                   ("4", None, "2020-02-30"), ("5", None, "2020-12-31")], CASES)
    rows = C.yearly_judge_trend(judged, cases, min_cases=4).orderBy("year").collect()
    assert [(r.name, r.year, r.total_cases, r.rearrest_rate, r.rearrest_change, r.city_rearrest_rate) for r in rows] == [
        ("A", 2020, 1, 1.0, None, 0.5), ("A", 2022, 1, 0.0, -1.0, 0.0)]


def test_rates_on_a_limit_are_worded_exactly(spark):
    labels = ("", "Rearrests", "", "", "", "", True, True, True)
    schema = ("slug string, pos int, name string, court string, total_cases long, rearrest_count long, metric_labels struct<fta string, "
              "rearrest string, revocation string, fta_bar string, rearrest_bar string, revocation_bar string, fta_bad boolean, "
              "rearrest_bad boolean, revocation_bad boolean>")
    judges = spark.createDataFrame([("x", 0, "L", "c", 10000, 499, labels), ("x", 1, "M", "c", 200, 25, labels), ("x", 2, "H", None, 200, 50, labels),
                                    ("y", 0, "L", "c", 1000, 0, labels), ("y", 1, "M", "c", 1000, 50, labels), ("y", 2, "H", "c", 1000, 125, labels)], schema)
    got = {(r.slug, r.role): (r.name, r.tier, r.percent, r.per_100) for r in R.rate_contrast_report(judges).collect()}
    assert got["x", "lowest"] == ("L", "green", "5.0%", "about 5 out of every 100")
    assert got["x", "highest"] == ("H", "orange", "25%", "about 25 out of every 100")
    assert got["y", "lowest"] == ("L", "green", "0.0%", "fewer than 1 out of every 100")
    assert got["y", "highest"] == ("H", "orange", "13%", "about 13 out of every 100")
    assert got["y", "average"] == (None, "green", "6%", "about 6 out of every 100")


def test_biography_page_fields(spark):
    rows = [("x", 0, "A", "1950-02-01", "Appointed in May 3, 1999", "b" * 401), ("x", 1, "B", "about 1950", "", ""), ("x", 2, None, None, "May 1", "short")]
    got = LK.biography_page(spark.createDataFrame(rows, "slug string, pos int, name string, born string, date_start string, bio string")).orderBy("pos").collect()
    assert [tuple(r)[3:] for r in got] == [("1950", "May 3, 1999", "b" * 400 + "…"), (None, None, None), (None, "May 1", "short")]


def test_import_decisions_agree_with_the_merge(spark, data_dir):
    uploads = city_jobs._uploads(spark, f"{data_dir}/sf0.001")
    decided = M.guarded_decisions(uploads).collect()
    assert len(decided) == uploads.count()
    last = {}
    for r in sorted(decided, key=lambda r: (r.landed_at, r.upload_id)):
        assert r.old_cases == (last[r.slug].stored_cases if r.slug in last else 0)
        assert r.stored_cases == (r.new_cases if r.accepted else r.old_cases) and 2 * r.stored_cases >= r.old_cases
        last[r.slug] = r
    for m in M.protective_merge(uploads).collect():
        r = last[m.slug]
        assert (r.stored_cases, r.last_fresh_data, r.is_stale) == (m.total_cases, m.last_fresh_data, m.is_stale)


def test_uploads_without_a_busy_judge_publish_nothing(spark):
    day = datetime(2024, 1, 1)
    judges = [[(30, 1, None, 2), (25, 2, 1, 0), (24, 9, 9, 9), (None, 1, 1, 1)], [(3, 0, 0, 0)], None, [], [(40, 0, 0, 0)]]
    rows = [(i, "x", day + timedelta(days=-i), j) for i, j in enumerate(judges)]
    uploads = spark.createDataFrame(rows, "upload_id long, slug string, landed_at timestamp, judges array<struct<total_cases long, "
                                          "fta_count long, rearrest_count long, revocation_count long>>")
    got = M.city_versions(uploads).orderBy("version").drop("judges").collect()
    assert [tuple(r) for r in got] == [("x", 1, 4, 1, 40, 0, 0, 0), ("x", 2, 0, 2, 55, 3, 1, 2)]


def test_peers_are_other_judges_in_like_cases(spark):
    rows = [("A", False, True, "theft", 2020)] * 3 + [("A", True, False, "theft", 2020), ("A", True, False, "fraud", 2020), ("A", False, False, None, None),
                                                      ("B", True, False, "theft", 2020), ("B", False, True, "theft", 2020), ("C", False, False, None, None), ("D", True, True, "arson", 2021)]
    judged = spark.createDataFrame(rows, "name string, revocation boolean, rearrest boolean, charge string, year int")
    got = {r.name: tuple(r)[1:] for r in C.release_leniency(judged, min_cases=1).collect()}
    assert got["A"] == pytest.approx((6, 5, 4 / 5, (4 * 1 / 2 + 1) / 5, 4 / 5 - 3 / 5, 3 / 5, 4 * 1 / 2 / 5))
    assert got["B"] == pytest.approx((2, 2, 1 / 2, 3 / 4, -1 / 4, 1 / 2, 3 / 4)) and got["D"] == (1, 0, *[None] * 5)
    assert {r.name for r in C.release_leniency(judged, min_cases=2).collect()} == {"A", "B"}


def test_outliers_differ_by_more_than_chance(spark):
    def p_value(n, k, rate):
        chance = [comb(n, i) * rate**i * (1 - rate) ** (n - i) for i in range(n + 1)]
        return min(1, 2 * min(sum(chance[: k + 1]), sum(chance[k:])))

    labels = ("", "Rearrests", "", "", "", "", True, True, True)
    counted = [("x", 200, 90), ("x", 200, 20), ("x", 300, 60), ("x", 5, 4), ("x", 300, 60), ("y", 50, 0), ("y", 9, 0)]
    left_out = [("x", 0, 0), ("x", 5, 6), ("x", None, 3), ("x", 5, None)]
    rows = [(slug, i, f"J{i}", n, k, labels) for i, (slug, n, k) in enumerate(counted + left_out)] + [("z", 0, "Z", 100, 99, None)]
    schema = ("slug string, pos int, name string, total_cases long, rearrest_count long, metric_labels struct<fta string, rearrest string, revocation string, "
              "fta_bar string, rearrest_bar string, revocation_bar string, fta_bad boolean, rearrest_bad boolean, revocation_bad boolean>")
    got = C.outlier_judges(spark.createDataFrame(rows, schema)).orderBy("pos").collect()
    rate = {"x": sum(k for s, _, k in counted if s == "x") / sum(n for s, n, _ in counted if s == "x"), "y": 0.0}
    p = [p_value(n, k, rate[s]) for s, n, k in counted]
    q = [min(b * len(p) / sum(c <= b for c in p) for b in p if b >= a) for a in p]
    assert [r.p_value for r in got] == pytest.approx(p) and [r.q_value for r in got] == pytest.approx(q)
    assert [r.verdict for r in got] == ["higher", "lower", "within chance", "higher" if q[3] <= 0.05 else "within chance", *["within chance"] * 3]


def test_records_keep_the_time_they_were_stored(spark):
    at = [datetime(2024, 1, day) for day in range(1, 9)]
    judge = "id string, name string, court string, total_cases long, fta_count long, rearrest_count long, revocation_count long"

    def j(i, cases, name="N"):
        return (i, name, None, cases, 0, 0, 0)

    lists = [[j("a", 60), j("a", 40), None], [j("a", 60), j("a", 45)], [j("a", 1)], [j("b", 200)], [j("a", 60), j(None, 90)], [j("a", 60), j(None, 90)]]
    landed = [at[0], at[1], at[2], at[3], at[3], at[5]]  # the third shrank too much; the fourth is replaced at once
    rows = [(i, "x", "ok", when, js, None, None) for i, (when, js) in enumerate(zip(landed, lists, strict=True), 1)]
    uploads = spark.createDataFrame(rows, f"upload_id long, slug string, status string, landed_at timestamp, judges array<struct<{judge}>>, metric_labels int, city_stats int")
    got = {(r.id, r.occurrence, r.valid_from): (r.valid_to, r.total_cases) for r in H.judge_record_history(uploads).collect()}
    assert got == {("a", 1, at[0]): (None, 60), ("a", 2, at[0]): (at[1], 40), ("a", 2, at[1]): (at[3], 45), (None, 1, at[3]): (None, 90)}


def test_cases_belong_to_the_posting_of_their_first_hearing(spark):
    judged = spark.createDataFrame([(str(i), "A", i == 1, False, i > 2) for i in range(5)] + [("9", "B", False, False, False)], JUDGED)
    days = {"0": 1, "1": 5, "2": 9, "3": 10, "4": 30, "9": 3}
    hearings = [(c, "B" if c == "9" else "A", None, datetime(2020, 1, d)) for c, d in days.items()]
    hearings += [("4", "A", None, datetime(2020, 2, 3)), ("4", "B", None, datetime(2020, 1, 2)), ("3", "A", 1, datetime(2020, 1, 1))]
    postings = [(1, "A", "Trial", "2020-1-5", None), (2, "A", "MASTER Calendar 2", "2020-01-10", 0), (3, "A", None, "2020-01-10", 0), (4, "A", "x", "2020-02-31", 0),
                (5, "A", "x", "2020-01-06", 1), (6, None, "x", "2020-01-06", 0), (7, "A", "Arraignment", "2020-01-30", 0)]
    got = H.judge_posting_outcomes(
        judged, spark.createDataFrame(hearings, "case_number string, assigned_judge_canonical_name string, assigned_judge_is_placeholder int, hearing_start timestamp"),
        spark.createDataFrame(postings, "assignment_id long, judge_canonical_name string, designation string, effective_start string, is_placeholder_judge int"), min_cases=2)
    third, tenth, last = date(2020, 1, 5), date(2020, 1, 10), date(2020, 1, 30)
    assert {r.assignment_id: tuple(r)[2:] for r in got.collect()} == {
        None: (None, None, None, None, 1, 0, 0, 0), 1: ("Trial", False, third, tenth, 2, 1, 0, 0),
        3: (None, False, tenth, last, 1, 0, 0, 1), 7: ("Arraignment", True, last, None, 1, 0, 0, 1)}


def test_follow_up_equals_a_comparison_of_all_filings(spark):
    rng = Random(8)
    rows = [(str(rng.randint(0, 90)), rng.choice(["P", "Q", "R", "", None]), rng.choice([None, "x", *[f"2020-{m:02d}-{d:02d}" for m in (1, 2, 5) for d in (1, 9, 20)]])) for _ in range(160)]
    judge = {str(c): "AB"[c % 2] for c in range(91)}
    filed = [(c, n, date.fromisoformat(d).toordinal()) for c, n, d in rows if d and d != "x"]
    latest = max(d for *_, d in filed)
    waits, followed = {}, {}
    for c, n, d in filed:
        followed[c] = max(followed.get(c, 0), latest - d)
        later = [e - d for other, m, e in filed if n and m == n and other != c and e > d]
        waits[c] = min([*later, *([waits[c]] if waits.get(c) else [])], default=None)
    want = {}
    for j in "AB":
        own = [c for c in followed if judge[c] == j]
        time = {c: waits[c] or followed[c] for c in own}
        for h in (30, 90, 180):
            stays = 1.0
            for t in {waits[c] for c in own if waits[c] and waits[c] <= h}:
                stays *= 1 - sum(waits[c] == t for c in own) / sum(time[c] >= t for c in own)
            want[j, h] = len(own), sum(bool(waits[c]) and waits[c] <= h for c in own), 1 - stays if max(followed[c] for c in own) >= h else None
    attributed = spark.createDataFrame(list(judge.items()), "case_number string, judge string")
    cases = spark.createDataFrame(rows, "case_number string, defendant_name string, filed_date string")
    got = {(r.name, r.horizon): (r.total_cases, r.events, r.risk) for r in H.rearrest_follow_up(attributed, cases, (30, 90, 180)).collect()}
    assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k]) for k in want)
