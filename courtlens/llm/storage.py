"""Intermediate tables in the folder that driver and executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from courtlens.session import fresh_dir, shared_dir


def kept(df: DataFrame) -> DataFrame:
    """The table computed once and written to the shared folder.

    Several jobs can use it, and the loss of an executor costs no rerun of what came before.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint()


def stored(df: DataFrame, name: str) -> DataFrame:
    """The table written as Parquet to a new folder below the shared one, and read again.

    Spark then knows its size, so a join broadcasts it only if it is small, and deals out the rows of a frequent key
    otherwise.
    """
    folder = fresh_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
