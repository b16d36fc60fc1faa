"""Docket streams: per-case outcome flags and hearing attribution kept current.

Both read landed Parquet files of their table as a file stream and keep the
running per-key values in Structured Streaming state (checkpointed, so a
restart resumes where the last committed batch ended).  Each micro-batch
emits only the keys whose values changed (update mode), into a folder of its
own on shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtlens import rules
from courtlens.operators.docket import valid_hearing
from courtlens.sources.tables import SCHEMAS
from courtlens.streaming.batches import latest_values, read_batches, write_batch


def landed_stream(spark: SparkSession, table: str, landing_dir: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Files of ``table`` landed in ``landing_dir``, read as a stream with the declared schema.

    The file source records every file it has handed to a batch in the
    checkpoint, so a file is never read twice after a restart.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def _run(query_builder, checkpoint_dir: str) -> None:
    q = query_builder.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    q.awaitTermination()


# --- docket flags --------------------------------------------------------------

def flag_updates(entries: DataFrame) -> DataFrame:
    """Streaming per-case OR of the missed-court and revocation tests.

    The flags are ORs, so re-delivered entries and late entries leave the
    result exactly as if every entry had arrived once, in order.
    """
    p = F.col("proceeding")
    fta = F.coalesce(p == rules.MISSED_COURT_PROCEEDING, F.lit(False))
    rev = F.coalesce(p.contains(rules.REVOKED_CONTAINS) | p.startswith(rules.REVOKED_PREFIX), F.lit(False))
    return (entries.select("case_number", fta.alias("fta"), rev.alias("revoked"))
            .groupBy("case_number").agg(F.max("fta").alias("fta"), F.max("revoked").alias("revoked")))


def run_docket_flags(spark: SparkSession, landing_dir: str, store_dir: str, checkpoint_dir: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every docket file landed so far and return the stored flags table.

    The new flags of the cases that a batch changed are added to
    ``store_dir``; running again with the same checkpoint picks up only
    files landed since.
    """
    updates = flag_updates(landed_stream(spark, "docket_entries", landing_dir, max_files_per_trigger))

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, store_dir, batch_id)

    _run(updates.writeStream.outputMode("update").foreachBatch(publish), checkpoint_dir)
    return stored_flags(spark, store_dir)


def stored_flags(spark: SparkSession, store_dir: str) -> DataFrame:
    return latest_values(read_batches(spark, store_dir, "case_number string, fta boolean, revoked boolean"), ["case_number"])


# --- hearing attribution ---------------------------------------------------------

def pair_count_updates(hearings: DataFrame) -> DataFrame:
    """Streaming hearing counts per (case, valid judge), each hearing_id once."""
    valid = hearings.where(valid_hearing(F.col("assigned_judge_canonical_name"),
                                         F.col("assigned_judge_is_placeholder")))
    return (valid.select("hearing_id", "case_number", F.col("assigned_judge_canonical_name").alias("judge"))
            .dropDuplicates(["hearing_id"])
            .groupBy("case_number", "judge").agg(F.count(F.lit(1)).alias("hearing_count")))


def winners(pairs: DataFrame) -> DataFrame:
    """Per case, the judge with the most hearings; ties to the name sorting first."""
    return (pairs.groupBy("case_number")
            .agg(F.min_by(F.struct("judge", "hearing_count"),
                          F.struct((-F.col("hearing_count")).alias("neg"), F.col("judge"))).alias("w"))
            .select("case_number", "w.judge", "w.hearing_count"))


def run_hearing_attribution(spark: SparkSession, landing_dir: str, store_dir: str, checkpoint_dir: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep each case's attributed judge current as hearing files land.

    Each batch adds the new counts of its (case, judge) pairs to ``store_dir``.
    The judge of a case follows from its latest counts when the table is read,
    so a batch neither reads nor rewrites earlier cases.
    """
    updates = pair_count_updates(landed_stream(spark, "hearing_calendar", landing_dir, max_files_per_trigger))

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, store_dir, batch_id)

    _run(updates.writeStream.outputMode("update").foreachBatch(publish), checkpoint_dir)
    pairs = read_batches(spark, store_dir, "case_number string, judge string, hearing_count bigint")
    return winners(latest_values(pairs, ["case_number", "judge"]))
