"""The corpus operators as jobs over a folder of tables, with the settings of production runs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtlens.llm import bpe, licenses, line_dedup, manifest, neighbours, packing, quality, records, simhash, span_dedup, spelling, vector_dedup
from courtlens.llm.storage import kept
from courtlens.session import fresh_dir

#: Name of the byte-level vocabulary in the folder of tokenizer files, and the id that ends a document.
VOCABULARY = "byte_bpe_50k.json"
END_ID = 2
SEQUENCE_TOKENS = 1024
SHINGLE_WORDS, MOST_BITS = 3, 3
NEIGHBOURS = 10
#: Every vector whose id this number divides asks for its neighbours.
QUERY_STEP = 100
#: Embeddings of one label from this cosine on are near duplicates.
LEAST_COSINE = 0.98


def vocabulary_file(folder: str | None = None) -> str:
    """Path of the vocabulary; the folder defaults to the one named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document and decode it again: token count and digests of the decimal ids and the decoded text."""
    path = vocabulary_file()
    ids = bpe.encode(documents(spark, root).select("doc_id", "text"), path).drop("text")
    return bpe.decode(ids, path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into sequences of at most 1024 tokens: the place of every piece, and a checksum of its ids."""
    pieces = packing.cut_documents(documents(spark, root).select("doc_id", "text"), vocabulary_file(), SEQUENCE_TOKENS, END_ID)
    placed = packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), SEQUENCE_TOKENS)
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Statistics of every document, whether it fails the fixed limits, and whether it is kept."""
    measured = kept(quality.with_statistics(documents(spark, root)).drop("text", "n_chars"))
    return quality.judge(measured, quality.fit_groups(measured)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def passage_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that stood in earlier ones, and the sentences removed."""
    return span_dedup.drop_repeated_passages(documents(spark, root)).select("doc_id", "text", "removed")


def boilerplate_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that are boilerplate of its source, and the number of lines dropped."""
    return line_dedup.drop_boilerplate(documents(spark, root)).select("doc_id", "text", "n_dropped_lines")


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document and the smallest document id among its near duplicates."""
    return simhash.near_duplicates(documents(spark, root), SHINGLE_WORDS, MOST_BITS)


def vector_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    return neighbours.nearest(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % QUERY_STEP == 0, NEIGHBOURS)


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """The licence families that each document names, and the lines that name them."""
    return licenses.find_licenses(documents(spark, root))


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the token ids of all documents to binary files and an index, and describe what the files then hold."""
    folder, index = fresh_dir(spark, "token-files"), fresh_dir(spark, "token-index")
    records.write_records(documents(spark, root), vocabulary_file(), END_ID, folder)
    return records.write_index(spark, folder, index).select("doc_id", "start", "n_tokens", "ids_crc32")


def copy_audit(docs: DataFrame) -> DataFrame:
    """Hold a received copy of documents, whose texts are in ``received_text``, against the manifest of the originals.

    Returns the digests of each row, its group and the whole, a digest of its proof, the root that the received row leads
    to, and whether that is the dataset's.
    """
    values = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaf, received = (manifest.leaf_digest(*values, F.col(text)) for text in ("text", "received_text"))
    rows = docs.select("doc_id", "source", leaf.alias("leaf"), received.alias("received"))
    proven = manifest.with_proofs(rows, fresh_dir(docs.sparkSession, "manifest"))
    proof = F.sha2(F.array_join("proof.siblings", ""), 256).alias("proof_sha256")
    folded = proven.select("doc_id", "leaf", "subroot", "root", proof, manifest.fold(F.col("received"), F.col("proof")).alias("folded_root"))
    return folded.withColumn("verified", F.col("folded_root") == F.col("root"))


def vector_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate embeddings of each label: links of every vector, its group, and whether it stays."""
    return vector_dedup.near_duplicates(spark.read.parquet(f"{root}/embeddings.parquet"), LEAST_COSINE)


def word_variants(docs: DataFrame) -> DataFrame:
    """Words of six letters or more that occur five times or more, with the frequent words they are variants of."""
    return spelling.spelling_variants(docs, least_chars=6, least_count=5)
