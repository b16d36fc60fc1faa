"""From raw documents to packed training sequences.

Each stage takes all that the one before it kept and writes its result, so a run can be followed and resumed by stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtlens.llm import jobs, line_dedup, packing, quality, simhash, span_dedup
from courtlens.session import fresh_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def as_documents(docs: DataFrame) -> DataFrame:
    """The columns of documents, with the length of the text as it is now."""
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed limits or are outliers of their language and source."""
    measured = quality.with_statistics(docs)
    return quality.judge(measured, quality.fit_groups(measured)).filter("kept").select(COLUMNS)


def boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove the lines that many pages of a source carry."""
    return as_documents(line_dedup.drop_boilerplate(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_of_each(docs, jobs.SHINGLE_WORDS, jobs.MOST_BITS).select(COLUMNS)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that stood in earlier documents."""
    return as_documents(span_dedup.drop_repeated_passages(docs))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token ids of all documents into training sequences."""
    pieces = packing.cut_documents(docs.select("doc_id", "text"), jobs.vocabulary_file(), jobs.SEQUENCE_TOKENS, jobs.END_ID)
    return packing.pack(pieces, jobs.SEQUENCE_TOKENS)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", quality_rules),
    ("boilerplate_lines", boilerplate_lines),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("packed_sequences", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in a folder of tables, and return the pieces of the packed sequences."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = fresh_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
