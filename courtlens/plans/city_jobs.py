"""Jobs over stored city snapshots: rates, baselines, rankings and displays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtlens import rules
from courtlens.functions.strings import safe_rate
from courtlens.operators import comparisons, histories
from courtlens.operators import ranking as R
from courtlens.operators import refresh as M
from courtlens.operators.incidents import FEED_CITY, FELONY_FEED
from courtlens.sources.snapshots import registry, stored_judges, stored_snapshots
from courtlens.session import fresh_dir, shared_dir
from courtlens.sources.tables import read_table

FRESHNESS_NOW = "2025-01-01T00:00:00Z"


def _uploads(spark, root):
    return read_table(spark, root, "snapshot_uploads")


def judges_of(spark: SparkSession, root: str) -> DataFrame:
    return stored_judges(_uploads(spark, root))


def metric_eligibility(spark, root):
    return R.metric_eligibility(stored_snapshots(_uploads(spark, root)))


def outcome_rates(spark, root):
    return R.outcome_rates(judges_of(spark, root))


def pooled_rates(spark, root):
    return R.pooled_rates(judges_of(spark, root))


def risk_scores(spark, root):
    return R.risk_scores(judges_of(spark, root)).select("slug", "pos", "score", "confidence", "fta_rate",
                                                        "rearrest_rate", "revocation_rate")


def national_ranking_full(spark, root, n: int = 50, min_cases: int = 10):
    return R.national_ranking(judges_of(spark, root), registry(spark), n=n, min_cases=min_cases)


def national_ranking(spark, root):
    return national_ranking_full(spark, root).select("rank", "slug", "pos", "name", "total_cases", "score")


def ranking_summary(spark, root):
    return R.ranking_summary(judges_of(spark, root), stored_snapshots(_uploads(spark, root)), registry(spark))


def severity_bands(spark, root):
    return R.severity_bands(national_ranking_full(spark, root))


def signed_danger_order(spark, root):
    return R.signed_danger_order(judges_of(spark, root))


def rank_by_rate(spark, root):
    return R.rank_by_rate(judges_of(spark, root)).select("slug", "pos", "rank")


def rank_by_volume(spark, root):
    return R.rank_by_volume(judges_of(spark, root)).select("slug", "pos", "rank")


def rank_by_outcome_total(spark, root):
    return R.rank_by_outcome_total(judges_of(spark, root)).select("slug", "pos", "outcomes", "rank")


def rank_bands(spark, root):
    return R.rank_bands(judges_of(spark, root))


def dual_lens_flags(spark, root):
    return R.dual_lens_flags(judges_of(spark, root))


def versus_average(spark, root):
    return R.versus_average(judges_of(spark, root))


def rate_contrast(spark, root):
    return R.rate_contrast(judges_of(spark, root))


def rate_contrast_report(spark, root):
    """Each eligible city's lowest, average and highest rearrest rate in words."""
    return R.rate_contrast_report(judges_of(spark, root))


def profile_fields(spark, root):
    return R.profile_fields(judges_of(spark, root))


LABEL_TEXTS = ["fta", "rearrest", "revocation", "fta_bar", "rearrest_bar", "revocation_bar"]


def label_normalization(spark, root):
    """Each upload's six label strings through the synonym dictionary."""
    labels = normalize_labels(_uploads(spark, root).where(F.col("metric_labels").isNotNull()))
    return labels.select("upload_id", *(f"metric_labels.{c}" for c in LABEL_TEXTS))


def normalize_labels(cities: DataFrame) -> DataFrame:
    """Rewrite metric_labels of a cities table through the synonym dictionary."""
    syn = F.create_map(*[F.lit(x) for kv in rules.LABEL_SYNONYMS.items() for x in kv])
    ml = F.col("metric_labels")
    fixed = ml
    for c in LABEL_TEXTS:
        fixed = fixed.withField(c, F.coalesce(F.try_element_at(syn, ml.getField(c)), ml.getField(c)))
    return cities.withColumn("metric_labels", F.when(ml.isNotNull(), fixed))


def city_catalog(spark, root):
    return M.city_catalog(_uploads(spark, root))


def city_freshness_status(spark, root, now: str = FRESHNESS_NOW):
    """Per registered city, what is stored and how fresh it is at ``now``."""
    return M.freshness_status(registry(spark), _uploads(spark, root), now)


def snapshot_import(spark, root):
    return M.snapshot_import(_uploads(spark, root))


def guarded_snapshot_import(spark, root, store_dir: str | None = None):
    """Import every upload through the guard, store the cities' judges and totals, and return each decision."""
    store_dir = store_dir or fresh_dir(spark, "guarded-import")
    uploads = _uploads(spark, root)
    M.guarded_decisions(uploads).write.parquet(f"{store_dir}/decisions")
    decisions = spark.read.parquet(f"{store_dir}/decisions")
    M.accepted_snapshots(uploads, decisions).write.parquet(f"{store_dir}/cities")
    return decisions.drop("landed_at")


def judge_record_history(spark, root):
    """Every version of each stored judge's record with the time it was valid."""
    return histories.judge_record_history(_uploads(spark, root))


def outlier_judges(spark, root):
    """Stored judges whose rearrest rate differs from their city's by more than chance."""
    return comparisons.outlier_judges(judges_of(spark, root))


def publish_city(spark, root, store_dir: str | None = None, min_cases: int = 25):
    """Publish the judges of every upload with enough cases as versions of their city, and read the versions back."""
    folder = f"{store_dir or fresh_dir(spark, 'published')}/city_versions"
    M.city_versions(_uploads(spark, root), min_cases).write.parquet(folder)
    return spark.read.parquet(folder).drop("judges")


def new_city_stats(incidents: DataFrame) -> DataFrame:
    """City-wide stats per slug from the incident feeds; a zero count gives none."""
    counted = incidents.groupBy("feed").agg(F.count(F.lit(1)).alias("n"),
                                            F.count_if(F.col("law_cat_cd") == "F").alias("felony"))
    mapping = F.create_map(*[F.lit(x) for feed, (slug, _) in FEED_CITY.items() for x in (feed, slug)])
    field = F.create_map(*[F.lit(x) for feed, (_, fld) in FEED_CITY.items() for x in (feed, fld)])
    f = F.try_element_at(field, F.col("feed"))
    stats = F.struct(
        F.when(f == "annual_arrests", F.col("n")).alias("annual_arrests"),
        F.when(F.col("feed") == FELONY_FEED, F.col("felony")).alias("annual_felony_arrests"),
        F.when(f == "annual_dispositions", F.col("n")).alias("annual_dispositions"),
        F.lit(None).cast("string").alias("label"), F.lit(None).cast("string").alias("note"),
        F.col("feed").alias("source"))
    return (counted.where((F.col("n") > 0) & F.try_element_at(mapping, F.col("feed")).isNotNull())
            .select(F.try_element_at(mapping, F.col("feed")).alias("slug"), stats.alias("new_stats")))


def city_stats_refresh(spark, root, now: str = FRESHNESS_NOW):
    """New city-wide stats from the incident feeds for every stored city, staleness at ``now``."""
    return M.city_stats_refresh(_uploads(spark, root), new_city_stats(read_table(spark, root, "incidents")), now)


def city_view(spark, root):
    """Everything a city page shows, per stored judge: rates and deviations,
    both lenses, bands, featured flag, risk score with severity, profile tiers.

    The stored judges (one row per judge of a stored snapshot) feed eight
    derived tables; they are checkpointed to shared storage once so the
    snapshot pick is not recomputed for each of them.
    """
    shared_dir(spark)
    judges = judges_of(spark, root).checkpoint(eager=True)
    n = F.col("total_cases")
    base = judges.select("slug", "pos", "name", "total_cases", "fta_count", "rearrest_count", "revocation_count",
                         *[safe_rate(F.col(R.COUNTER[m]), n).alias(f"{m}_rate") for m in R.METRICS])
    dev = R.versus_average_wide(judges)
    pooled = R.pooled_rates(judges).select("slug", *[F.col(f"{m}_rate").alias(f"city_{m}_rate")
                                                     for m in R.METRICS])
    bands = R.rank_bands(judges).withColumnRenamed("rank", "rate_rank")
    vol = R.rank_by_volume(judges).select("slug", "pos", F.col("rank").alias("volume_rank"))
    dual = R.dual_lens_flags(judges).select("slug", "pos", F.lit(True).alias("dual_lens"))
    score = R.risk_scores(judges).select("slug", "pos", "score")
    band = F.when(F.col("score") >= 60, "Critical").when(F.col("score") >= 40, "High") \
        .when(F.col("score") >= 20, "Notable").otherwise("Low")
    tiers = R.profile_fields(judges)
    return (base.join(pooled, "slug", "left").join(dev, ["slug", "pos"], "left")
            .join(bands, ["slug", "pos"], "left").join(vol, ["slug", "pos"], "left")
            .join(dual, ["slug", "pos"], "left").join(score, ["slug", "pos"], "left")
            .join(tiers, ["slug", "pos"], "left")
            .withColumn("dual_lens", F.coalesce("dual_lens", F.lit(False)))
            .withColumn("score_band", band))


# DuckDB statements of what the stored-snapshot jobs return, over the raw tables.
STORED_JUDGES_SQL = """
stored AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY slug ORDER BY landed_at DESC, upload_id DESC) AS rn
    FROM snapshot_uploads WHERE status = 'ok' AND coalesce(len(judges), 0) > 0) WHERE rn = 1
), sj AS (
  SELECT slug, source, metric_labels, city_stats, CAST(generate_subscripts(judges, 1) - 1 AS INTEGER) AS pos,
         unnest(judges) AS j
  FROM stored
), judges AS (
  SELECT slug, source, metric_labels, city_stats, pos, j.id AS id, j.name AS name, j.total_cases AS total_cases,
         j.fta_count AS fta_count, j.rearrest_count AS rearrest_count, j.revocation_count AS revocation_count,
         coalesce(contains(lower(metric_labels.rearrest), 'rearrest'), false)
           OR coalesce(contains(lower(metric_labels.rearrest_bar), 'rearrest'), false) AS eligible,
         CASE WHEN total_cases > 0 THEN rearrest_count / total_cases ELSE 0.0 END AS rr
  FROM sj
)
"""

METRIC_ELIGIBILITY_SQL = "WITH " + STORED_JUDGES_SQL + """
SELECT slug,
       metric_labels IS NOT NULL AND (coalesce(contains(lower(metric_labels.rearrest), 'rearrest'), false)
         OR coalesce(contains(lower(metric_labels.rearrest_bar), 'rearrest'), false)) AS eligible,
       CASE WHEN metric_labels IS NOT NULL AND (coalesce(contains(lower(metric_labels.rearrest), 'rearrest'), false)
              OR coalesce(contains(lower(metric_labels.rearrest_bar), 'rearrest'), false)) THEN NULL
            WHEN metric_labels IS NULL THEN 'no metric labels'
            ELSE 'rearrest label is not a rearrest metric' END AS reason
FROM stored
"""

OUTCOME_RATES_SQL = "WITH " + STORED_JUDGES_SQL + """
SELECT slug, pos,
       CASE WHEN total_cases > 0 THEN fta_count / total_cases ELSE 0.0 END AS fta_rate,
       CASE WHEN total_cases > 0 THEN rearrest_count / total_cases ELSE 0.0 END AS rearrest_rate,
       CASE WHEN total_cases > 0 THEN revocation_count / total_cases ELSE 0.0 END AS revocation_rate,
       coalesce(total_cases > 0 AND (fta_count > 0 OR rearrest_count > 0 OR revocation_count > 0), false)
         AS has_outcomes
FROM judges
"""

POOLED_RATES_SQL = "WITH " + STORED_JUDGES_SQL + """
SELECT slug, count(*) FILTER (WHERE total_cases > 0) AS judges_with_cases,
       coalesce(sum(fta_count) FILTER (WHERE total_cases > 0)
                / sum(total_cases) FILTER (WHERE total_cases > 0), 0.0) AS fta_rate,
       coalesce(sum(rearrest_count) FILTER (WHERE total_cases > 0)
                / sum(total_cases) FILTER (WHERE total_cases > 0), 0.0) AS rearrest_rate,
       coalesce(sum(revocation_count) FILTER (WHERE total_cases > 0)
                / sum(total_cases) FILTER (WHERE total_cases > 0), 0.0) AS revocation_rate
FROM judges GROUP BY slug
"""

RANK_BY_RATE_SQL = "WITH " + STORED_JUDGES_SQL + """
SELECT slug, pos, CAST(row_number() OVER (PARTITION BY slug ORDER BY (total_cases >= 100) DESC NULLS LAST,
       rr DESC NULLS LAST, total_cases DESC NULLS LAST, pos) AS INTEGER) AS rank
FROM judges
"""

RANK_BY_VOLUME_SQL = "WITH " + STORED_JUDGES_SQL + """
SELECT slug, pos, CAST(CASE WHEN eligible AND metric_labels IS NOT NULL THEN
         row_number() OVER (PARTITION BY slug ORDER BY rearrest_count DESC NULLS LAST, total_cases DESC NULLS LAST,
                            pos)
       ELSE row_number() OVER (PARTITION BY slug ORDER BY (total_cases >= 100) DESC NULLS LAST, rr DESC NULLS LAST,
                               total_cases DESC NULLS LAST, pos) END AS INTEGER) AS rank
FROM judges
"""

RANK_BY_OUTCOME_TOTAL_SQL = "WITH " + STORED_JUDGES_SQL + """
SELECT slug, pos, fta_count + rearrest_count + revocation_count AS outcomes,
       CAST(row_number() OVER (PARTITION BY slug ORDER BY fta_count + rearrest_count + revocation_count DESC NULLS LAST,
                               total_cases DESC NULLS LAST, pos) AS INTEGER) AS rank
FROM judges
"""

_EXACT4 = "CASE WHEN total_cases > 0 THEN ((20000 * {k} + total_cases) // (2 * total_cases)) / 10000.0 ELSE 0.0 END"
_RATE = "CASE WHEN total_cases > 0 THEN {k} / total_cases ELSE 0.0 END"
_REV_ON = "coalesce(metric_labels.revocation_bad, false)"
_SCORE = ("floor((" + _RATE.format(k="rearrest_count") + " * 100 * 0.5 + " + _RATE.format(k="fta_count")
          + " * 100 * 0.3 + (CASE WHEN " + _REV_ON + " THEN " + _RATE.format(k="revocation_count")
          + " ELSE 0.0 END) * 100 * 0.2) * least(1.0, log10(coalesce(total_cases, 0) + 1) / log10(101.0))"
          " * 10 + 0.5) / 10")

RISK_SCORES_SQL = "WITH " + STORED_JUDGES_SQL + f"""
SELECT slug, pos, {_SCORE} AS score,
       least(1.0, log10(coalesce(total_cases, 0) + 1) / log10(101.0)) AS confidence,
       {_EXACT4.format(k='fta_count')} AS fta_rate, {_EXACT4.format(k='rearrest_count')} AS rearrest_rate,
       CASE WHEN {_REV_ON} THEN {_EXACT4.format(k='revocation_count')} ELSE 0.0 END AS revocation_rate
FROM judges
"""

NATIONAL_RANKING_SQL = "WITH " + STORED_JUDGES_SQL + f""",
reg(slug, city_order) AS (VALUES ('san-francisco', 0), ('new-york', 1), ('chicago', 2), ('atlanta', 3),
                                 ('miami', 4), ('seattle', 5), ('texas', 6), ('los-angeles', 7)),
q AS (
  SELECT j.*, r.city_order, {_SCORE} AS score FROM judges j JOIN reg r USING (slug)
  WHERE metric_labels IS NOT NULL AND eligible AND total_cases >= 10
    AND (fta_count > 0 OR rearrest_count > 0 OR revocation_count > 0)
)
SELECT CAST(row_number() OVER (ORDER BY score DESC, city_order, pos) AS INTEGER) AS rank, slug, pos, name,
       total_cases, score
FROM q ORDER BY score DESC, city_order, pos LIMIT 50
"""

SIGNED_DANGER_ORDER_SQL = "WITH " + STORED_JUDGES_SQL + """,
v AS (
  SELECT slug, pos, total_cases,
         CASE WHEN total_cases > 0 THEN
           ((CASE WHEN coalesce(metric_labels.fta_bad, true) THEN 1.0 ELSE -1.0 END) * (fta_count / total_cases) * 2
            + (CASE WHEN coalesce(metric_labels.rearrest_bad, true) THEN 1.0 ELSE -1.0 END)
              * (rearrest_count / total_cases) * 2
            + (CASE WHEN coalesce(metric_labels.revocation_bad, true) THEN 1.0 ELSE -1.0 END)
              * (revocation_count / total_cases)) * log10(total_cases + 1) * 100
         ELSE 0.0 END AS value
  FROM judges
)
SELECT slug, pos, value,
       CAST(row_number() OVER (PARTITION BY slug ORDER BY value DESC, total_cases DESC, pos) - 1 AS INTEGER) AS new_pos
FROM v
"""

CITY_CATALOG_SQL = "WITH " + STORED_JUDGES_SQL + """
SELECT slug, CAST(len(judges) AS BIGINT) AS judge_count, total_cases, total_fta, total_rearrests, total_revocations,
       source, landed_at AS last_updated
FROM stored
"""

DROP_ALERTS_SQL = """
WITH r AS (
  SELECT upload_id, slug, CAST(coalesce(len(judges), 0) AS BIGINT) AS judges, coalesce(total_cases, 0) AS cases,
         lag(coalesce(total_cases, 0)) OVER (PARTITION BY slug ORDER BY landed_at, upload_id) AS prev
  FROM snapshot_uploads
), d AS (
  SELECT *, CASE WHEN prev > 0 THEN (prev - cases) * 100 // prev END AS drop_pct FROM r
)
SELECT upload_id, slug, judges, cases, drop_pct,
       judges = 0 OR coalesce(drop_pct > 40, false) AS alert,
       CASE WHEN judges = 0 THEN 'no_judges' WHEN coalesce(drop_pct > 40, false) THEN 'drop' END AS reason
FROM d
"""

SNAPSHOT_IMPORT_SQL = """
WITH u AS (
  SELECT upload_id, slug, landed_at, last_fresh_data,
         coalesce(list_sum(list_transform(judges, lambda x: coalesce(x.total_cases, 0))), 0) AS cases
  FROM snapshot_uploads
)
SELECT upload_id, slug, CAST(cases AS BIGINT) AS cases, landed_at AS last_updated,
       CASE WHEN cases > 0 THEN coalesce(last_fresh_data, landed_at) ELSE last_fresh_data END AS last_fresh_data,
       CASE WHEN cases > 0 THEN false
            ELSE last_fresh_data IS NULL OR landed_at - last_fresh_data > INTERVAL 7 DAY END AS is_stale
FROM u
"""

_SYNONYM_CASE = ("CASE {c} " + " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in rules.LABEL_SYNONYMS.items())
                 + " ELSE {c} END")
LABEL_NORMALIZATION_SQL = "SELECT upload_id, " + ", ".join(
    _SYNONYM_CASE.format(c=f"metric_labels.{c}") + f" AS {c}"
    for c in ("fta", "rearrest", "revocation", "fta_bar", "rearrest_bar", "revocation_bar")) + \
    " FROM snapshot_uploads WHERE metric_labels IS NOT NULL"

CITY_FRESHNESS_STATUS_SQL = "WITH " + STORED_JUDGES_SQL + """,
reg(slug) AS (VALUES ('san-francisco'), ('new-york'), ('chicago'), ('atlanta'), ('miami'), ('seattle'),
                     ('texas'), ('los-angeles'))
SELECT r.slug, CASE WHEN s.slug IS NULL THEN 'missing' ELSE 'ok' END AS status, s.source,
       CAST(len(s.judges) AS BIGINT) AS judge_count,
       CAST(list_sum(list_transform(s.judges, lambda x: coalesce(x.total_cases, 0))) AS BIGINT) AS total_cases,
       s.last_fresh_data,
       CAST(floor((epoch_us(TIMESTAMP '2025-01-01 00:00:00') - epoch_us(s.last_fresh_data)) / 86400000000.0 + 0.5)
            AS BIGINT) AS age_days,
       CASE WHEN s.slug IS NOT NULL THEN s.last_fresh_data IS NULL
            OR TIMESTAMP '2025-01-01 00:00:00' - s.last_fresh_data > INTERVAL 7 DAY END AS is_stale,
       CASE WHEN s.slug IS NOT NULL THEN s.city_stats IS NOT NULL END AS has_stats
FROM reg r LEFT JOIN stored s USING (slug)
"""

RATE_CONTRAST_SQL = "WITH " + STORED_JUDGES_SQL + """,
g AS (SELECT *, rearrest_count / total_cases AS rate FROM judges
      WHERE metric_labels IS NOT NULL AND eligible AND total_cases >= 100)
SELECT slug, count(*) AS group_size, arg_min(pos, (rate, pos)) AS low_pos, min(rate) AS low_rate,
       arg_max(pos, (rate, pos)) AS high_pos, max(rate) AS high_rate,
       sum(rearrest_count) / sum(total_cases) AS pooled_rate
FROM g GROUP BY slug HAVING count(*) >= 3
"""

RANK_BANDS_SQL = "WITH " + STORED_JUDGES_SQL + """,
r AS (
  SELECT slug, pos, total_cases,
         row_number() OVER (PARTITION BY slug ORDER BY (total_cases >= 100) DESC NULLS LAST, rr DESC NULLS LAST,
                            total_cases DESC NULLS LAST, pos) AS rate_rank
  FROM judges
), c AS (
  SELECT *, count(*) FILTER (WHERE total_cases > 0) OVER (PARTITION BY slug) AS n,
         CASE WHEN total_cases > 0 THEN row_number() OVER (PARTITION BY slug, total_cases > 0 ORDER BY rate_rank)
         END AS cr
  FROM r
)
SELECT slug, pos, CAST(cr AS INTEGER) AS rank,
       CASE WHEN cr IS NULL THEN NULL WHEN cr <= ceil(n / 4) THEN 'top quarter'
            WHEN cr <= ceil(n / 2) THEN 'top half' ELSE 'bottom half' END AS band,
       rate_rank <= 12 AS featured
FROM c
"""
