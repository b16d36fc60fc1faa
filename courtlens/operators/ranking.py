"""Rates, baselines, scores and rankings over stored judges.

Inputs are per-judge rows (``slug``, ``pos`` and the four counters plus the
city's ``metric_labels``), a table of at most thousands of rows per city.
Per-city windows therefore hold one city's roster, and the national top-k
uses ``orderBy().limit()``, which Spark plans as a distributed
take-ordered (each partition keeps its own top k before the merge).

Scores are raw outcome rates with no adjustment for the mix of cases a
judge hears; they describe, they do not explain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtlens.functions.strings import attach_scalar, exact_rate_4, half_up, safe_rate

METRICS = ("fta", "rearrest", "revocation")
COUNTER = {"fta": "fta_count", "rearrest": "rearrest_count", "revocation": "revocation_count"}


def rearrest_eligible(labels: Column) -> Column:
    """The city's rearrest counter measures rearrests (label text, any case)."""
    return F.coalesce(F.lower(labels.getField("rearrest")).contains("rearrest"), F.lit(False)) | \
        F.coalesce(F.lower(labels.getField("rearrest_bar")).contains("rearrest"), F.lit(False))


def metric_eligibility(cities: DataFrame) -> DataFrame:
    """Per city: eligible, or the reason it is not."""
    ml = F.col("metric_labels")
    elig = ml.isNotNull() & rearrest_eligible(ml)
    reason = F.when(elig, F.lit(None).cast("string")) \
        .when(ml.isNull(), "no metric labels") \
        .otherwise("rearrest label is not a rearrest metric")
    return cities.select("slug", elig.alias("eligible"), reason.alias("reason"))


def outcome_rates(judges: DataFrame) -> DataFrame:
    """Three rates (count / total_cases, 0 without cases) and has_outcomes."""
    n = F.col("total_cases")
    any_out = (F.col("fta_count") > 0) | (F.col("rearrest_count") > 0) | (F.col("revocation_count") > 0)
    return judges.select("slug", "pos",
                         *[safe_rate(F.col(COUNTER[m]), n).alias(f"{m}_rate") for m in METRICS],
                         F.coalesce((n > 0) & any_out, F.lit(False)).alias("has_outcomes"))


def pooled_rates(judges: DataFrame) -> DataFrame:
    """City baselines: summed counts over summed cases of judges with cases (0 if none)."""
    cased = F.col("total_cases") > 0
    aggs = [F.count_if(cased).alias("judges_with_cases")]
    total = F.sum(F.when(cased, F.col("total_cases")))
    for m in METRICS:
        aggs.append(F.coalesce(F.try_divide(F.sum(F.when(cased, F.col(COUNTER[m]))).cast("double"),
                                            total.cast("double")), F.lit(0.0)).alias(f"{m}_rate"))
    return judges.groupBy("slug").agg(*aggs)


def _bad(labels: Column, metric: str) -> Column:
    """Higher is worse unless the label says otherwise; NULL labels count as worse."""
    return F.coalesce(labels.getField(f"{metric}_bad"), F.lit(True))


def risk_scores(judges: DataFrame) -> DataFrame:
    """Confidence-weighted risk score per judge.

    raw = rearrest*100*0.5 + fta*100*0.3 + revocation*100*0.2 on unrounded
    rates (revocation counts only when revocation_bad is true),
    confidence = min(1, log10(n+1)/log10(101)) and score = raw*confidence
    rounded half up to 0.1.  Reported rates are rounded to 4 places exactly.
    """
    n = F.col("total_cases")
    rev_on = F.coalesce(F.col("metric_labels").getField("revocation_bad"), F.lit(False))
    fr = safe_rate(F.col("fta_count"), n)
    rr = safe_rate(F.col("rearrest_count"), n)
    vr = F.when(rev_on, safe_rate(F.col("revocation_count"), n)).otherwise(F.lit(0.0))
    raw = rr * F.lit(100) * F.lit(0.5) + fr * F.lit(100) * F.lit(0.3) + vr * F.lit(100) * F.lit(0.2)
    conf = F.least(F.lit(1.0), F.log10(F.coalesce(n, F.lit(0)) + F.lit(1)) / F.log10(F.lit(101.0)))
    return judges.select(
        "*",
        half_up(raw * conf, 1).alias("score"), conf.alias("confidence"),
        exact_rate_4(F.col("fta_count"), n).alias("fta_rate"),
        exact_rate_4(F.col("rearrest_count"), n).alias("rearrest_rate"),
        F.when(rev_on, exact_rate_4(F.col("revocation_count"), n)).otherwise(F.lit(0.0)).alias("revocation_rate"),
        rr.alias("rearrest_rate_exact"))


def qualified_for_ranking(judges: DataFrame, min_cases: int = 10) -> DataFrame:
    """Judges of eligible cities with at least ``min_cases`` cases and an outcome.
    Estimated rows (even allocations) never rank."""
    j = judges.where(F.col("metric_labels").isNotNull() & rearrest_eligible(F.col("metric_labels")))
    if "is_estimate" in judges.columns:
        j = j.where(~F.coalesce("is_estimate", F.lit(False)))
    return j.where((F.col("total_cases") >= min_cases)
                   & ((F.col("fta_count") > 0) | (F.col("rearrest_count") > 0) | (F.col("revocation_count") > 0)))


def national_ranking(judges: DataFrame, registry: DataFrame, n: int = 50, min_cases: int = 10,
                     max_rows: int = 200) -> DataFrame:
    """The worst-scoring judges across eligible cities, numbered from 1.

    Sorted by the rounded score, then registry order, then stored position;
    the first min(n, 200) rows are kept.
    """
    limit = min(n, max_rows)
    scored = risk_scores(qualified_for_ranking(judges, min_cases)) \
        .join(F.broadcast(registry.select("slug", "city_order")), "slug", "inner")
    order = [F.col("score").desc(), F.col("city_order").asc(), F.col("pos").asc()]
    top = scored.orderBy(*order).limit(limit)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "slug", "pos", "name", "total_cases", "score", "rearrest_rate_exact")


def ranking_summary(judges: DataFrame, cities: DataFrame, registry: DataFrame, n: int = 50,
                    min_cases: int = 10, max_rows: int = 200) -> DataFrame:
    """Cities checked and eligible, excluded cities with reasons (registry
    order), judges qualified and judges returned."""
    checked = (cities.select("slug", "metric_labels")
               .join(F.broadcast(registry.select("slug", "city_order")), "slug", "inner"))
    elig = metric_eligibility(checked).join(checked.select("slug", "city_order"), "slug")
    city_part = elig.agg(
        F.count(F.lit(1)).alias("cities_checked"),
        F.count_if("eligible").alias("cities_eligible"),
        F.array_join(F.transform(
            F.sort_array(F.collect_list(F.when(~F.col("eligible"),
                                                 F.struct("city_order", F.concat("slug", F.lit(": "), "reason"))))),
            lambda s: s.getField("col2")), "; ").alias("excluded"))
    q = qualified_for_ranking(judges.join(checked.select("slug"), "slug", "left_semi"), min_cases) \
        .agg(F.count(F.lit(1)).alias("judges_qualified"))
    limit = min(n, max_rows)
    return (attach_scalar(city_part, q)
            .select("cities_checked", "cities_eligible", "excluded", "judges_qualified",
                    F.least(F.col("judges_qualified"), F.lit(limit).cast("long")).alias("judges_returned")))


def signed_danger_order(judges: DataFrame) -> DataFrame:
    """Stored order after a refresh: a signed danger value descending.

    value = (±fta*2 ± rearrest*2 ± revocation) * log10(n+1) * 100 with minus
    where the label says higher is better; 0 without cases; ties by caseload.
    """
    n = F.col("total_cases")
    ml = F.col("metric_labels")

    def sign(m):
        return F.when(_bad(ml, m), F.lit(1.0)).otherwise(F.lit(-1.0))
    value = F.when(n > 0, (sign("fta") * safe_rate(F.col("fta_count"), n) * 2
                           + sign("rearrest") * safe_rate(F.col("rearrest_count"), n) * 2
                           + sign("revocation") * safe_rate(F.col("revocation_count"), n))
                   * F.log10(n + F.lit(1)) * F.lit(100)).otherwise(F.lit(0.0))
    w = Window.partitionBy("slug").orderBy(F.col("value").desc(), n.desc(), F.col("pos").asc())
    return (judges.select("slug", "pos", "total_cases", value.alias("value"))
            .select("slug", "pos", "value", (F.row_number().over(w) - 1).cast("int").alias("new_pos")))


def _rate_order(min_cases: int = 100):
    n = F.col("total_cases")
    return [(n >= min_cases).desc(), safe_rate(F.col("rearrest_count"), n).desc(), n.desc(), F.col("pos").asc()]


def rank_by_rate(judges: DataFrame, min_cases: int = 100) -> DataFrame:
    """Judges with enough cases first, then rearrest rate, then caseload.
    Small samples are demoted, not dropped."""
    w = Window.partitionBy("slug").orderBy(*_rate_order(min_cases))
    return judges.withColumn("rank", F.row_number().over(w).cast("int"))


def rank_by_volume(judges: DataFrame, min_cases: int = 100) -> DataFrame:
    """Rearrest count, then caseload; cities whose rearrest counter is not a
    rearrest measure fall back to :func:`rank_by_rate`."""
    elig = F.col("metric_labels").isNotNull() & rearrest_eligible(F.col("metric_labels"))
    n = F.col("total_cases")
    # one window: eligible cities sort on volume keys, others on rate keys
    k1 = F.when(elig, F.col("rearrest_count").cast("double")).otherwise((n >= min_cases).cast("double"))
    k2 = F.when(elig, n.cast("double")).otherwise(safe_rate(F.col("rearrest_count"), n))
    k3 = F.when(elig, F.lit(0).cast("long")).otherwise(n)
    w = Window.partitionBy("slug").orderBy(k1.desc(), k2.desc(), k3.desc(), F.col("pos").asc())
    return judges.withColumn("rank", F.row_number().over(w).cast("int"))


def rank_by_outcome_total(judges: DataFrame) -> DataFrame:
    """Sum of the three counters, then caseload."""
    outcomes = F.col("fta_count") + F.col("rearrest_count") + F.col("revocation_count")
    w = Window.partitionBy("slug").orderBy(F.col("outcomes").desc(), F.col("total_cases").desc(),
                                           F.col("pos").asc())
    return judges.withColumn("outcomes", outcomes).withColumn("rank", F.row_number().over(w).cast("int"))


def rank_bands(judges: DataFrame, featured: int = 12) -> DataFrame:
    """Top quarter / top half / bottom half among judges with cases, in
    rate-ranking order; the first ``featured`` judges are featured."""
    ranked = rank_by_rate(judges)
    cased = F.col("total_cases") > 0
    per_city = Window.partitionBy("slug")
    w_cased = Window.partitionBy("slug", "__cased").orderBy("rank")
    r = ranked.withColumn("__cased", cased) \
        .withColumn("__n", F.count_if(cased).over(per_city)) \
        .withColumn("__r", F.row_number().over(w_cased))
    rank = F.when(F.col("__cased"), F.col("__r")).cast("int")
    band = F.when(~F.col("__cased"), F.lit(None).cast("string")) \
        .when(F.col("__r") <= F.ceil(F.col("__n") / 4), "top quarter") \
        .when(F.col("__r") <= F.ceil(F.col("__n") / 2), "top half").otherwise("bottom half")
    return r.select("slug", "pos", rank.alias("rank"), band.alias("band"),
                    (F.col("rank") <= featured).alias("featured"))


def dual_lens_flags(judges: DataFrame) -> DataFrame:
    """Judges in the top quarter of both the rate and the volume lens."""
    cased = judges.where(F.col("total_cases") > 0)
    by_rate = rank_by_rate(cased).select("slug", "pos", F.col("rank").alias("rate_rank"))
    by_vol = rank_by_volume(cased).select("slug", "pos", F.col("rank").alias("volume_rank"))
    n = cased.groupBy("slug").agg(F.count(F.lit(1)).alias("n"))
    j = by_rate.join(by_vol, ["slug", "pos"]).join(n, "slug")
    q = F.ceil(F.col("n") / 4)
    return j.where((F.col("rate_rank") <= q) & (F.col("volume_rank") <= q)).select("slug", "pos", "rate_rank",
                                                                                   "volume_rank")


def versus_average_wide(judges: DataFrame) -> DataFrame:
    """Per judge and metric m: m_dev_pct, m_concerning and m_class (see :func:`versus_average`).

    The city baselines are one row per city, joined back by slug.
    """
    base = pooled_rates(judges).select("slug", *[F.col(f"{m}_rate").alias(f"{m}_pool") for m in METRICS])
    j = judges.join(base, "slug", "left")
    n = F.col("total_cases")
    cols = []
    for m in METRICS:
        pool = F.col(f"{m}_pool")
        dev = F.when((pool > 0) & (n > 0),
                     (safe_rate(F.col(COUNTER[m]), n) / pool - F.lit(1.0)) * F.lit(100.0)).otherwise(F.lit(0.0))
        better = ~_bad(F.col("metric_labels"), m) if m != "fta" else F.lit(False)
        concerning = (dev > 15) | (better & (dev < -15))
        cls = F.when(concerning, "above").when((dev > -5) & (dev < 5), "avg").otherwise("below")
        cols += [dev.alias(f"{m}_dev_pct"), concerning.alias(f"{m}_concerning"), cls.alias(f"{m}_class")]
    return j.select("slug", "pos", *cols)


def versus_average(judges: DataFrame) -> DataFrame:
    """Percent deviation of each judge rate from the city's pooled rate, one row per metric.

    Concerning above +15 (or below -15 for a higher-is-better metric; fta
    always uses +15).  Class: 'above' if concerning, 'avg' within ±5, else 'below'.
    """
    wide = versus_average_wide(judges)
    parts = [F.struct(F.lit(m).alias("metric"), F.col(f"{m}_dev_pct").alias("dev_pct"),
                      F.col(f"{m}_concerning").alias("concerning"), F.col(f"{m}_class").alias("class"))
             for m in METRICS]
    return (wide.select("slug", "pos", F.explode(F.array(*parts)).alias("d"))
            .select("slug", "pos", "d.metric", "d.dev_pct", "d.concerning", "d.class"))


def contrasted_judges(judges: DataFrame, min_cases: int = 100, min_judges: int = 3) -> DataFrame:
    """Per eligible city the busy judges with the lowest and highest rearrest rate, and the sums of all busy ones."""
    g = judges.where(F.col("metric_labels").isNotNull() & rearrest_eligible(F.col("metric_labels"))
                     & (F.col("total_cases") >= min_cases)) \
        .withColumn("rate", F.col("rearrest_count") / F.col("total_cases"))
    judge = ["pos", "rate", "name", "court", "rearrest_count", "total_cases"]
    return (g.groupBy("slug")
            .agg(F.count(F.lit(1)).alias("group_size"),
                 F.min_by(F.struct(*judge), F.struct("rate", "pos")).alias("lo"),
                 F.max_by(F.struct(*judge), F.struct("rate", "pos")).alias("hi"),
                 F.sum("rearrest_count").alias("rearrest_count"), F.sum("total_cases").alias("total_cases"))
            .where(F.col("group_size") >= min_judges))


def rate_contrast(judges: DataFrame, min_cases: int = 100, min_judges: int = 3) -> DataFrame:
    """Lowest- and highest-rate busy judges and their pooled rate, per eligible city."""
    return (contrasted_judges(judges, min_cases, min_judges)
            .withColumn("pooled_rate", F.col("rearrest_count") / F.col("total_cases"))
            .select("slug", "group_size", F.col("lo.pos").alias("low_pos"), F.col("lo.rate").alias("low_rate"),
                    F.col("hi.pos").alias("high_pos"), F.col("hi.rate").alias("high_rate"), "pooled_rate"))


def rate_contrast_report(judges: DataFrame, min_cases: int = 100, min_judges: int = 3) -> DataFrame:
    """The contrast of each city in words: a row each for the lowest, average and highest rearrest rate.

    Tiers and roundings compare whole numbers, so that a rate on a limit or a half is placed exactly.
    """
    none = F.lit(None).cast("string")
    roles = F.array(*[
        F.struct(F.lit(role).alias("role"), name.alias("name"), court.alias("court"), hits.alias("hits"), n.alias("n"))
        for role, name, court, hits, n in (
            ("lowest", F.col("lo.name"), F.col("lo.court"), F.col("lo.rearrest_count"), F.col("lo.total_cases")),
            ("average", none, none, F.col("rearrest_count"), F.col("total_cases")),
            ("highest", F.col("hi.name"), F.col("hi.court"), F.col("hi.rearrest_count"), F.col("hi.total_cases")))])
    tier = F.when(F.expr("100 * hits > 25 * n"), "red").when(F.expr("100 * hits > 12 * n"), "orange").otherwise("green")
    tenths, whole = F.expr("(2000 * hits + n) div (2 * n)"), F.expr("(200 * hits + n) div (2 * n)")
    percent = F.when(F.expr("100 * hits < 5 * n"), F.format_string("%d.%d%%", F.floor(tenths / 10), tenths % 10)) \
        .otherwise(F.format_string("%d%%", whole))
    per_100 = F.when(whole == 0, "fewer than 1 out of every 100") \
        .otherwise(F.format_string("about %d out of every 100", whole))
    return (contrasted_judges(judges, min_cases, min_judges).select("slug", F.inline(roles))
            .select("slug", "role", "name", "court", tier.alias("tier"), percent.alias("percent"),
                    per_100.alias("per_100")))


def severity_bands(ranked: DataFrame) -> DataFrame:
    """Display tiers of national-ranking rows: score band, rank tier, rate
    tier and the rate as 'n out of every 100'."""
    s, r, rate = F.col("score"), F.col("rank"), F.col("rearrest_rate_exact")
    band = F.when(s >= 60, "Critical").when(s >= 40, "High").when(s >= 20, "Notable").otherwise("Low")
    tier = F.when(r <= 10, "top10").when(r <= 25, "top25")
    rate_tier = F.when(rate > 0.15, "high").when(rate > 0.08, "elevated").otherwise("normal")
    per100 = F.when(rate == 0, F.lit("fewer than 1")) \
        .otherwise(F.concat(half_up(rate * F.lit(100.0)).cast("long").cast("string"), F.lit(" out of every 100")))
    return ranked.select("rank", band.alias("score_band"), tier.alias("rank_tier"),
                         rate_tier.alias("rate_tier"), per100.alias("per_100"))


def profile_fields(judges: DataFrame) -> DataFrame:
    """Initials, judge tier and city tier per stored judge."""
    words = F.filter(F.split(F.coalesce("name", F.lit("")), " "), lambda w: w != "")
    initials = F.upper(F.concat(F.substring(F.coalesce(F.get(words, 0), F.lit("")), 1, 1),
                                F.substring(F.coalesce(F.get(words, 1), F.lit("")), 1, 1)))
    n = F.col("total_cases")
    any_out = (F.col("fta_count") > 0) | (F.col("rearrest_count") > 0) | (F.col("revocation_count") > 0)
    opinions = F.coalesce(F.col("source") == "opinions", F.lit(False))
    judge_tier = F.when(F.coalesce(any_out, F.lit(False)), "outcomes") \
        .when(F.coalesce(n > 0, F.lit(False)) & opinions, "opinions").otherwise("none")
    has_cases = F.max(F.coalesce(n > 0, F.lit(False)).cast("int")).over(Window.partitionBy("slug")) == 1
    city_tier = F.when(has_cases & ~opinions, "per-judge") \
        .when(F.col("city_stats").isNotNull(), "city-wide").otherwise("biography")
    return judges.select("slug", "pos", initials.alias("initials"), judge_tier.alias("judge_tier"),
                         city_tier.alias("city_tier"))
