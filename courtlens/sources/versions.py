"""Tables that belong together, published as one version.

Every version of every table has a folder of its own. The record that names a version is written after all its tables, so
a reader sees all of them or the version before, wherever a run stops.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def newest_version(spark: SparkSession, folder: str, before: int | None = None) -> int | None:
    """Number of the newest complete version, or of the newest ``before`` another; None when there is none."""
    try:
        versions = spark.read.parquet(f"{folder}/published")
        return versions.where(F.lit(True) if before is None else F.col("version") < before).agg(F.max("version")).first()[0]
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def publish(tables: dict[str, DataFrame], folder: str, version: int | None = None) -> int:
    """Write the tables as one version, by default the one after the newest, and return its number.

    A version written before is replaced, so a run that is repeated leaves what one run leaves.
    """
    spark = next(iter(tables.values())).sparkSession
    if version is None:
        newest = newest_version(spark, folder)
        version = 1 if newest is None else newest + 1
    for name, table in tables.items():
        table.write.mode("overwrite").parquet(f"{folder}/{name}/{version}")
    spark.range(1).select(F.lit(version).cast("long").alias("version")).write.mode("overwrite").parquet(f"{folder}/published/run={version}")
    return version


def published(spark: SparkSession, folder: str, *names: str, before: int | None = None) -> list[DataFrame] | None:
    """The named tables of the newest complete version (``before`` another, if given), or None."""
    version = newest_version(spark, folder, before)
    return None if version is None else [spark.read.parquet(f"{folder}/{name}/{version}") for name in names]
