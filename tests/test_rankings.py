"""Rates, orders and tiers against plain arithmetic on made-up judges."""

from math import ceil, floor, log10

import pytest
from pyspark.sql import functions as F

from courtlens.operators import docket as D
from courtlens.operators import incidents as I
from courtlens.operators import ranking as R
from courtlens.operators import refresh as M
from courtlens.plans.city_jobs import new_city_stats
from courtlens.sources.snapshots import read_snapshot_documents, registry, stored_judges, write_snapshot_documents
from tests.test_cities import LABELS_ATL, LABELS_SF, T0, upload, uploads

#: total, missed court, rearrests, revocations; with ties, judges without cases and two equal judges
COUNTS = [(100, 10, 20, 5), (200, 20, 40, 10), (100, 10, 20, 5), (0, 0, 0, 0), (50, 0, 0, 0), (300, 90, 15, 60), (120, 6, 36, 0), (99, 50, 60, 1)]
LABELS = {"san-francisco": LABELS_SF, "atlanta": LABELS_ATL, "miami": None}


@pytest.fixture(scope="module")
def judges(spark):
    return stored_judges(uploads(spark, [upload(i, slug, 0, COUNTS, labels=labels) for i, (slug, labels) in enumerate(LABELS.items())])).cache()


def bad(slug):
    return LABELS[slug][6:] if LABELS[slug] else (True,) * 3


def found(df, *cols):
    return {(r.slug, r.pos): tuple(r[c] for c in cols) for r in df.collect()}


def rates(counts):
    return [c / counts[0] if counts[0] else 0.0 for c in counts[1:]]


POOL = [sum(c[i] for c in COUNTS) / sum(c[0] for c in COUNTS) for i in (1, 2, 3)]


def ranks(key):
    order = sorted(range(len(COUNTS)), key=key)
    return {pos: order.index(pos) for pos in order}


def by_rate(pos):
    n, _, rearrests, _ = COUNTS[pos]
    return n < 100, -(rearrests / n if n else 0), -n, pos


def by_volume(pos):
    return -COUNTS[pos][2], -COUNTS[pos][0], pos


def test_rates_and_city_averages(judges):
    want = {(s, p): (*rates(c), any(c[1:])) for s in LABELS for p, c in enumerate(COUNTS)}
    assert found(R.outcome_rates(judges), "fta_rate", "rearrest_rate", "revocation_rate", "has_outcomes") == want
    pooled = R.pooled_rates(judges).collect()
    assert len(pooled) == 3 and all([r.fta_rate, r.rearrest_rate, r.revocation_rate] == POOL and r.judges_with_cases == 7 for r in pooled)


def test_deviation_from_the_city_average(judges):
    got = {(r.slug, r.pos, r.metric): (round(r.dev_pct, 6), r.concerning, r["class"]) for r in R.versus_average(judges).collect()}
    want = {}
    for slug in LABELS:
        for pos, counts in enumerate(COUNTS):
            for i, metric in enumerate(("fta", "rearrest", "revocation")):
                dev = (rates(counts)[i] / POOL[i] - 1) * 100 if counts[0] else 0.0
                concerning = dev > 15 or i > 0 and not bad(slug)[i] and dev < -15
                want[slug, pos, metric] = round(dev, 6), concerning, "above" if concerning else "avg" if -5 < dev < 5 else "below"
    assert got == want


def test_danger_order_turns_with_the_labels(judges):
    want = {}
    for slug in LABELS:
        signs = [1 if b else -1 for b in bad(slug)]
        value = [sum(s * w * r for s, w, r in zip(signs, (2, 2, 1), rates(c), strict=True)) * log10(c[0] + 1) * 100 for c in COUNTS]
        place = ranks(lambda p, value=value: (-round(value[p], 9), -COUNTS[p][0], p))
        want |= {(slug, p): (round(value[p], 6), place[p]) for p in place}
    assert {k: (round(v, 6), p) for k, (v, p) in found(R.signed_danger_order(judges), "value", "new_pos").items()} == want


def test_lenses_and_judges_high_in_both(judges):
    cased = [p for p, c in enumerate(COUNTS) if c[0]]
    rate, volume = ranks(by_rate), ranks(by_volume)
    total = ranks(lambda p: (-sum(COUNTS[p][1:]), -COUNTS[p][0], p))
    assert found(R.rank_by_rate(judges), "rank") == {(s, p): (r + 1,) for s in LABELS for p, r in rate.items()}
    assert found(R.rank_by_volume(judges), "rank") == {(s, p): (r + 1,) for s in LABELS for p, r in (volume if s == "san-francisco" else rate).items()}
    assert found(R.rank_by_outcome_total(judges), "rank") == {(s, p): (r + 1,) for s in LABELS for p, r in total.items()}
    top = ceil(len(cased) / 4)
    want = {(s, p) for s in LABELS for p in cased if rate[p] < top and (volume if s == "san-francisco" else rate)[p] < top}
    assert set(found(R.dual_lens_flags(judges))) == want and want


def test_eligible_cities_and_ranking_summary(spark, judges):
    cities = judges.select("slug", "metric_labels").distinct()
    got = {r.slug: (r.eligible, r.reason) for r in R.metric_eligibility(cities).collect()}
    assert got == {"san-francisco": (True, None), "atlanta": (False, "rearrest label is not a rearrest metric"), "miami": (False, "no metric labels")}
    summary = R.ranking_summary(judges, cities, registry(spark), n=5).first()
    assert (summary.cities_checked, summary.cities_eligible, summary.judges_qualified, summary.judges_returned) == (3, 1, 6, 5)
    assert sorted(summary.excluded.split("; ")) == ["atlanta: rearrest label is not a rearrest metric", "miami: no metric labels"]


def test_severity_bands_at_their_limits(spark):
    rows = [(1, 60.0, 0.15), (10, 59.9, 0.151), (11, 40.0, 0.08), (25, 20.0, 0.0), (26, 19.9, 0.004)]
    got = [tuple(r)[1:] for r in R.severity_bands(spark.createDataFrame(rows, "rank int, score double, rearrest_rate_exact double")).orderBy("rank").collect()]
    assert got == [("Critical", "top10", "elevated", "15 out of every 100"), ("High", "top10", "high", "15 out of every 100"),
                   ("High", "top25", "normal", "8 out of every 100"), ("Notable", "top25", "normal", "fewer than 1"), ("Low", None, "normal", "0 out of every 100")]


def test_initials_and_tiers(spark, judges):
    names = F.element_at(F.array(*map(F.lit, ["ann  lee", " bo", "Cy d. Fox"])), F.col("pos") % 3 + 1)
    js = judges.withColumns({"name": F.when(F.col("pos") != 5, names), "source": F.when(F.col("slug") == "miami", "opinions").otherwise("cases")})
    got = found(R.profile_fields(js), "initials", "judge_tier", "city_tier")
    assert [got["atlanta", p][0] for p in range(6)] == ["AL", "B", "CD", "AL", "B", ""]
    assert [got["miami", p][1:] for p in (0, 3, 4)] == [("outcomes", "biography"), ("none", "biography"), ("opinions", "biography")]
    assert got["atlanta", 4][1:] == ("none", "per-judge")


def test_totals_and_busiest_judges(spark, judges):
    totals = {r.slug: tuple(r)[1:] for r in D.city_totals(judges).collect()}
    assert totals == {slug: (len(COUNTS), *(sum(c) for c in zip(*COUNTS, strict=True))) for slug in LABELS}
    rows = [(f"judge {p}", *c) for p, c in enumerate(COUNTS) if c[0]]
    scorecard = spark.createDataFrame(rows, "name string, total_cases long, fta_count long, rearrest_count long, revocation_count long")
    best = sorted(rows, key=lambda r: (-r[1], r[0]))[:4]
    want = [(i, r[0], r[1], *(floor(1000 * c / r[1] + 0.5) / 10 for c in r[2:])) for i, r in enumerate(best, 1)]
    assert [tuple(r) for r in D.top_by_caseload(scorecard, 4).orderBy("rank").collect()] == want


def test_incident_counts_and_breakdowns(spark):
    rows = [("nyc_arrests", "F", None, "x")] * 3 + [("nyc_arrests", " F", None, None), ("sea_bookings", "F", "a", "x"), ("sf_resolutions", None, "b", "y"),
                                                    ("sf_resolutions", None, None, "y"), ("sf_resolutions", None, "b", "y"), ("sf_resolutions", None, "a", None)]
    incidents = spark.createDataFrame([(*r, r[2]) for r in rows], "feed string, law_cat_cd string, respondent_type string, hearing_result string, disposition_description string")
    counts = {r.feed: (r.incidents, r.felony) for r in I.citywide_counts(incidents).collect()}
    assert counts == {"nyc_arrests": (4, 3), "sea_bookings": (1, None), "sf_resolutions": (4, None)}
    top = I.category_breakdown(incidents, "sf_resolutions", ["respondent_type", "hearing_result"], 2, "by result").orderBy("rank").collect()
    assert [(r["rank"], r.respondent_type, r.hearing_result, r.n) for r in top] == [(1, "b", "y", 2), (2, None, "y", 1)]
    stats = {r.slug: (r.new_stats.annual_arrests, r.new_stats.annual_felony_arrests, r.new_stats.annual_dispositions) for r in new_city_stats(incidents).collect()}
    assert stats == {"new-york": (4, 3, None), "seattle": (1, None, None), "san-francisco": (None, None, 4)}


def test_catalogue_freshness_and_statistics_of_stored_cities(spark):
    rows = [upload(1, "miami", 0, [(10, 1, 1, 1)], lfd=T0), upload(2, "miami", 1, [(30, 1, 1, 1)] * 2, lfd=T0), upload(3, "miami", 2, [], lfd=T0),
            upload(4, "seattle", 3, None, status="failed")]
    stored = uploads(spark, rows)
    assert [(r.slug, r.judge_count, r.total_cases) for r in M.city_catalog(stored).collect()] == [("miami", 2, 60)]
    got = {r.slug: (r.status, r.judge_count, r.age_days, r.is_stale) for r in M.freshness_status(registry(spark), stored, "2024-12-08T00:00:01Z").collect()}
    assert got.pop("miami") == ("ok", 2, 7, True) and set(got.values()) == {("missing", None, None, None)} and len(got) == 7
    fresh = {r.slug: r.is_stale for r in M.freshness_status(registry(spark), stored, "2024-12-08T00:00:00Z").collect()}
    assert fresh["miami"] is False
    stats = new_city_stats(spark.createDataFrame([("nyc_arrests", "F")], "feed string, law_cat_cd string"))
    (city,) = M.city_stats_refresh(stored, stats, "2025-01-01T00:00:00Z").collect()
    assert (city.slug, city.judge_count, city.annual_arrests, city.stats_from, city.is_stale) == ("miami", 2, None, None, True)


def test_snapshot_documents_replace_only_their_city(spark, scratch):
    folder = f"{scratch}/documents"
    write_snapshot_documents(uploads(spark, [upload(1, "miami", 0, COUNTS), upload(2, "seattle", 0, COUNTS[:2])]), folder)
    write_snapshot_documents(uploads(spark, [upload(3, "miami", 1, COUNTS[::-1])]), folder)
    with open(f"{folder}/slug=seattle/broken.json", "w") as file:
        file.write('{"upload_id": 9, "judges": [')  # made up: a document cut short
    got = {r.slug: (r.upload_id, [j.total_cases for j in r.judges]) for r in read_snapshot_documents(spark, folder).collect()}
    assert got == {"miami": (3, [c[0] for c in COUNTS[::-1]]), "seattle": (2, [c[0] for c in COUNTS[:2]])}
