"""New York pretrial scorecard maintained as arraignment extracts land.

The per-name counters live in Structured Streaming state.  Each batch emits
the names whose counts changed; names that have reached the minimum are
published, the rest stay in state until
they do.  Counts only grow, so a published judge is never withdrawn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtlens.operators.scorecards import pretrial_rows
from courtlens.streaming.docket_stream import _run, landed_stream
from courtlens.streaming.batches import latest_values, read_batches, write_batch


def scorecard_updates(arraignments: DataFrame, preset: str = "reference") -> DataFrame:
    """Streaming per-name counts under the batch scorecard's rules, filters and flags."""
    rows = pretrial_rows(arraignments, preset=preset)
    return (rows.groupBy("name")
            .agg(F.count(F.lit(1)).alias("total_cases"), F.count_if("fta").alias("fta_count"),
                 F.count_if("rearrest").alias("rearrest_count"),
                 F.count_if("revocation").alias("revocation_count")))


def run_pretrial_scorecard(spark: SparkSession, landing_dir: str, store_dir: str, checkpoint_dir: str,
                           min_cases: int = 10, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every arraignment file landed so far; return the published scorecard."""
    updates = scorecard_updates(landed_stream(spark, "arraignments", landing_dir, max_files_per_trigger))

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.where(F.col("total_cases") >= min_cases), store_dir, batch_id)

    _run(updates.writeStream.outputMode("update").foreachBatch(publish), checkpoint_dir)
    counts = "name string, total_cases bigint, fta_count bigint, rearrest_count bigint, revocation_count bigint"
    return latest_values(read_batches(spark, store_dir, counts), ["name"])
