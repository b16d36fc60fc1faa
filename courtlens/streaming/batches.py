"""What streaming jobs leave behind: one plain folder of Parquet files for each micro-batch.

A batch holds the whole new values of the keys it changed, and readers take the latest value of each key. A batch that is
handed out again after a stop replaces its own folder, so nothing is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_batch(rows: DataFrame, folder: str, batch: int) -> None:
    rows.write.mode("overwrite").parquet(f"{folder}/batch={batch}")


def read_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """All rows with their ``batch``; none before the first batch."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{folder}/batch=-1")
    return spark.read.schema(f"{schema}, batch bigint").parquet(folder)


def latest_values(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The latest row of every key, without ``batch``."""
    values = F.struct(*(c for c in rows.columns if c not in (*keys, "batch")))
    return rows.groupBy(*keys).agg(F.max_by(values, "batch").alias("latest")).select(*keys, "latest.*")
