"""Fairer comparisons of judges: by the types of their cases, by year, among like cases, and against chance.

Rows are aggregated by judge and type, year or charge before anything else, so what follows handles a few rows per judge.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtlens.functions.strings import valid_iso_date
from courtlens.operators.ranking import rearrest_eligible

FLAGS = {"fta": "fta", "rearrest": "rearrest", "revocation": "revoked"}


def counts() -> list[Column]:
    return [F.count(F.lit(1)).alias("cases"), *[F.count_if(flag).alias(name) for name, flag in FLAGS.items()]]


def case_mix_adjusted_rates(judged: DataFrame, cases: DataFrame, min_cases: int = 25) -> DataFrame:
    """Each judge's flagged cases beside the number expected from the types of the cases.

    A case has the first non-empty type, in binary order, of its rows; cases without one are a type of their own. The
    expected number sums the whole city's rate of each case's type; a ratio above 1 means more than expected.
    """
    types = (cases.where(F.col("case_type") != "").groupBy("case_number").agg(F.min("case_type").alias("type")))
    by_type = judged.join(types, "case_number", "left").groupBy("judge", "type").agg(*counts())
    city = by_type.groupBy("type").agg(*[(F.sum(f) / F.sum("cases")).alias(f"{f}_rate") for f in FLAGS])
    city = city.withColumnRenamed("type", "city_type")
    per_judge = (by_type.join(city, F.col("type").eqNullSafe(F.col("city_type")))
                 .groupBy(F.col("judge").alias("name"))
                 .agg(F.sum("cases").alias("total_cases"), *[F.sum(f).alias(f"{f}_count") for f in FLAGS],
                      *[F.sum(F.col("cases") * F.col(f"{f}_rate")).alias(f"{f}_expected") for f in FLAGS])
                 .where(F.col("total_cases") >= min_cases))
    return per_judge.select(
        "name", "total_cases", *[f"{f}_count" for f in FLAGS],
        F.col("fta_expected").alias("expected_fta"), F.col("rearrest_expected").alias("expected_rearrests"),
        F.col("revocation_expected").alias("expected_revocations"),
        *[F.try_divide(F.col(f"{f}_count").cast("double"), F.col(f"{f}_expected")).alias(f"{f}_ratio") for f in FLAGS])


def yearly_judge_trend(judged: DataFrame, cases: DataFrame, min_cases: int = 25) -> DataFrame:
    """Each judge's rates by filing year, the change since the judge's year before, and the whole city's rate.

    A case belongs to the year of its earliest valid filing date; cases without one count only towards ``min_cases``.
    """
    years = (cases.select("case_number", valid_iso_date(F.col("filed_date")).alias("filed"))
             .groupBy("case_number").agg(F.year(F.min("filed")).alias("year")))
    by_year = judged.join(years, "case_number", "left").groupBy("judge", "year").agg(*counts())
    busy = by_year.groupBy("judge").agg(F.sum("cases").alias("all_cases")).where(F.col("all_cases") >= min_cases)
    dated = by_year.where(F.col("year").isNotNull())
    city = dated.groupBy("year").agg((F.sum("rearrest") / F.sum("cases")).alias("city_rearrest_rate"))
    rates = (dated.join(busy, "judge", "left_semi").join(city, "year")
             .select(F.col("judge").alias("name"), "year", F.col("cases").alias("total_cases"), "city_rearrest_rate",
                     *[(F.col(f) / F.col("cases")).alias(f"{f}_rate") for f in FLAGS]))
    before = F.lag("rearrest_rate").over(Window.partitionBy("name").orderBy("year"))
    return rates.select("name", "year", "total_cases", "fta_rate", "rearrest_rate", "revocation_rate",
                        (F.col("rearrest_rate") - before).alias("rearrest_change"), "city_rearrest_rate")


def release_leniency(rows: DataFrame, min_cases: int = 10) -> DataFrame:
    """How often each judge releases and how often the released or held are rearrested, beside other judges in like cases.

    ``rows`` are arraignments with ``name``, ``revocation`` (held), ``rearrest``, ``charge`` and ``year``. A row's peers are
    the rows of all other judges with the same charge and year; rows without peers are not compared.
    """
    cells = rows.groupBy("name", "charge", "year").agg(
        F.count("*").alias("n"), F.count_if(~F.col("revocation")).alias("released"), F.count_if("rearrest").alias("rearrested"))
    like = Window.partitionBy("charge", "year")  # one row for each judge
    peers = {c: F.sum(c).over(like) - F.col(c) for c in ("n", "released", "rearrested")}
    cells = cells.select("*", *(value.alias(f"peer_{c}") for c, value in peers.items()))
    compared = F.col("peer_n") > 0

    def share(value: Column) -> Column:
        return F.sum(F.when(compared, value)) / F.sum(F.when(compared, F.col("n")))

    found = cells.groupBy("name").agg(
        F.sum("n").alias("total_cases"), F.coalesce(F.sum(F.when(compared, F.col("n"))), F.lit(0)).alias("compared_cases"),
        share(F.col("released")).alias("release_rate"), share(F.expr("n * try_divide(peer_released, peer_n)")).alias("peer_release_rate"),
        share(F.col("rearrested")).alias("rearrest_rate"), share(F.expr("n * try_divide(peer_rearrested, peer_n)")).alias("peer_rearrest_rate"))
    return found.where(F.col("total_cases") >= min_cases).select(
        "name", "total_cases", "compared_cases", "release_rate", "peer_release_rate",
        (F.col("release_rate") - F.col("peer_release_rate")).alias("leniency"), "rearrest_rate", "peer_rearrest_rate")


def binomial_p_value(n: int, k: int, rate: float) -> float:
    """Twice the smaller chance of at most and of at least ``k`` hits in ``n`` trials, 1 at most."""
    if rate in (0, 1):
        return 1.0
    factorial = np.concatenate([[0.0], np.cumsum(np.log(np.arange(1, n + 1)))])
    hits = np.arange(n + 1)
    chance = np.exp(factorial[n] - factorial - factorial[::-1] + hits * np.log(rate) + (n - hits) * np.log1p(-rate))
    return float(min(1.0, 2 * min(chance[: k + 1].sum(), chance[k:].sum())))


@F.pandas_udf(T.DoubleType())
def binomial_p_values(n: pd.Series, k: pd.Series, rate: pd.Series) -> pd.Series:
    return pd.Series([binomial_p_value(*row) for row in zip(n, k, rate, strict=True)], dtype=float)


def outlier_judges(judges: DataFrame, false_share: float = 0.05) -> DataFrame:
    """Judges of eligible cities whose rearrest rate differs from their city's by more than chance.

    Every judge gets an exact binomial test. Testing many judges finds some by chance alone, so verdicts keep the expected
    share of wrong ones among the outliers at ``false_share`` (Benjamini-Hochberg).
    """
    n, k = F.col("total_cases"), F.col("rearrest_count")
    tested = judges.where(F.col("metric_labels").isNotNull() & rearrest_eligible(F.col("metric_labels")) & (n > 0) & k.between(0, n))
    city = Window.partitionBy("slug")
    rated = tested.select("slug", "pos", "name", "total_cases", "rearrest_count", (F.sum(k).over(city) / F.sum(n).over(city)).alias("city_rate"))
    rated = rated.withColumn("p_value", binomial_p_values("total_cases", "rearrest_count", "city_rate"))
    # The correction looks at all judges in the order of their p-values: one row for each different value.
    values = rated.groupBy("p_value").agg(F.count("*").alias("judges"))
    up_to, from_here = (Window.orderBy("p_value").rowsBetween(*w) for w in (
        (Window.unboundedPreceding, Window.currentRow), (Window.currentRow, Window.unboundedFollowing)))
    values = values.withColumn("rank", F.sum("judges").over(up_to))
    values = values.withColumn("tested", F.max("rank").over(Window.orderBy("p_value").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    values = values.select("p_value", F.min(F.col("p_value") * F.col("tested") / F.col("rank")).over(from_here).alias("q_value"))
    side = F.when(k / n > F.col("city_rate"), "higher").otherwise("lower")
    verdict = F.when(F.col("q_value") <= false_share, side).otherwise("within chance")
    return rated.join(values, "p_value").select("slug", "pos", "name", "total_cases", "rearrest_count", "city_rate", "p_value", "q_value", verdict.alias("verdict"))
