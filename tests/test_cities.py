import datetime as dt

from pyspark.sql import functions as F

from courtlens.operators import ranking as R
from courtlens.operators import refresh as M
from courtlens.sources.snapshots import registry, stored_judges
from courtlens.sources.tables import SCHEMAS

T0 = dt.datetime(2024, 12, 1)
LABELS_SF = ("Missed Court", "Rearrests", "Revocations", "a", "b", "c", True, True, True)
LABELS_ATL = ("Pending", "Transferred", "No Outcome", "a", "b", "c", True, False, False)


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def upload(uid, slug, landed_days, judges, status="ok", labels=LABELS_SF, lfd=None):
    js = None if judges is None else [(f"{slug}-{i}", f"Judge {i}", "Court", *c, None, None)
                                      for i, c in enumerate(judges)]
    total = None if judges is None else sum(c[0] for c in judges)
    return (uid, slug, slug, "CA", "src", T0, T0 + dt.timedelta(days=landed_days), lfd, status,
            total, 0, 0, 0, labels, None, js)


def uploads(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["snapshot_uploads"])


def test_risk_score_example_and_rounding(spark):
    u = uploads(spark, [upload(1, "san-francisco", 0, [(100, 10, 20, 5), (3, 0, 0, 0), (0, 0, 0, 0)])])
    got = {r["pos"]: r for r in R.risk_scores(stored_judges(u)).collect()}
    assert got[0]["score"] == 14.0 and got[0]["confidence"] == 1.0
    assert (got[0]["fta_rate"], got[0]["rearrest_rate"], got[0]["revocation_rate"]) == (0.1, 0.2, 0.05)
    assert got[2]["score"] == 0.0 and got[2]["rearrest_rate"] == 0.0


def test_exact_four_place_rates(spark):
    from courtlens.functions.strings import exact_rate_4
    df = spark.createDataFrame([(3, 20000), (1, 3), (2, 3)], "k long, n long")
    got = [r[0] for r in df.select(exact_rate_4(F.col("k"), F.col("n"))).collect()]
    assert got == [0.0002, 0.3333, 0.6667]


def test_rank_bands_quarters_of_six(spark):
    judges = [(200, 0, 60, 0), (150, 0, 30, 0), (120, 0, 12, 0), (110, 0, 50, 0), (90, 0, 80, 0),
              (100, 0, 10, 0), (0, 0, 0, 0)]
    u = uploads(spark, [upload(1, "san-francisco", 0, judges)])
    bands = _rows(R.rank_bands(stored_judges(u)), "pos", "rank", "band", "featured")
    counts = {}
    for _, _, band, _ in bands:
        counts[band] = counts.get(band, 0) + 1
    assert counts == {"top quarter": 2, "top half": 1, "bottom half": 3, None: 1}
    assert bands[6] == (6, None, None, True)
    order = dict(_rows(R.rank_by_rate(stored_judges(u)), "pos", "rank"))
    assert order == {3: 1, 0: 2, 1: 3, 2: 4, 5: 5, 4: 6, 6: 7}


def test_volume_lens_falls_back_for_ineligible_city(spark):
    u = uploads(spark, [upload(1, "san-francisco", 0, [(10, 0, 5, 0), (200, 0, 6, 0)]),
                        upload(2, "atlanta", 0, [(10, 0, 5, 0), (200, 0, 6, 0)], labels=LABELS_ATL)])
    got = _rows(R.rank_by_volume(stored_judges(u)), "slug", "pos", "rank")
    assert got == [("atlanta", 0, 2), ("atlanta", 1, 1), ("san-francisco", 0, 2), ("san-francisco", 1, 1)]
    got = _rows(R.rank_by_volume(stored_judges(uploads(spark, [upload(3, "san-francisco", 0,
                                                                      [(10, 0, 7, 0), (200, 0, 6, 0)])]))),
                "pos", "rank")
    assert got == [(0, 1), (1, 2)]


def test_national_ranking_skips_ineligible_and_estimates(spark):
    u = uploads(spark, [upload(1, "san-francisco", 0, [(100, 10, 20, 5), (9, 9, 9, 9), (50, 0, 0, 0)]),
                        upload(2, "atlanta", 0, [(100, 90, 90, 90)], labels=LABELS_ATL),
                        upload(3, "new-york", 0, [(100, 10, 20, 5)])])
    got = _rows(R.national_ranking(stored_judges(u), registry(spark)), "rank", "slug", "pos", "score")
    assert got == [(1, "san-francisco", 0, 14.0), (2, "new-york", 0, 14.0)]


def test_protective_merge_decisions(spark):
    rows = [
        upload(1, "san-francisco", 0, [(100, 1, 1, 1)]),
        upload(2, "san-francisco", 1, [(40, 1, 1, 1)]),                  # shrank below half: kept old
        upload(3, "san-francisco", 2, None, status="failed"),            # failed: kept old
        upload(4, "san-francisco", 3, [(60, 1, 1, 1)]),                  # at least half: replaced
        upload(10, "chicago", 0, [(0, 0, 0, 0)]),                        # nothing before, no cases
        upload(20, "atlanta", 0, [(10, 1, 1, 1)]),
        upload(21, "atlanta", 9, [(0, 0, 0, 0)]),                        # old 10 > 0 and new 0 < 5: keep
    ]
    got = _rows(M.protective_merge(uploads(spark, rows)), "slug", "accepted_upload_id", "total_cases",
                "last_fresh_data", "is_stale")
    assert got == [("atlanta", 20, 10, T0, True), ("chicago", 10, 0, None, True),
                   ("san-francisco", 4, 60, T0 + dt.timedelta(days=3), False)]


def test_drop_alerts(spark):
    rows = [upload(1, "miami", 0, [(100, 0, 0, 0)]), upload(2, "miami", 1, [(59, 0, 0, 0)]),
            upload(3, "miami", 2, [(30, 0, 0, 0)]), upload(4, "miami", 3, []), upload(5, "miami", 4, [(80, 0, 0, 0)])]
    got = _rows(M.drop_alerts(uploads(spark, rows)), "upload_id", "drop_pct", "alert", "reason")
    assert got == [(1, None, False, None), (2, 41, True, "drop"), (3, 49, True, "drop"),
                   (4, 100, True, "no_judges"), (5, None, False, None)]


def test_stored_snapshot_pick(spark):
    rows = [upload(1, "miami", 5, [(1, 0, 0, 0)]), upload(2, "miami", 5, [(2, 0, 0, 0)]),
            upload(3, "miami", 9, [(3, 0, 0, 0)], status="partial"), upload(4, "miami", 9, [])]
    got = _rows(stored_judges(uploads(spark, rows)), "upload_id", "total_cases")
    assert got == [(2, 2)]
