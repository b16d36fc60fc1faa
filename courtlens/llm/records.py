"""Token ids of documents in binary files for training, with an index for reads in any order.

A file is a row of records. All numbers are little-endian::

    length of the data   8 bytes
    checksum of these    4 bytes
    data                 document id (8 bytes, the least number for none), bytes per token id (1), token ids
    checksum of the data 4 bytes
    newline              1 byte

Checksums are CRC-32, rotated and shifted by a constant, so that the checksum of data that holds checksums stays sound.
Spark writes the files through its own committer, to any file system it knows, and a lost task leaves nothing behind.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from math import ceil
from typing import BinaryIO
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from courtlens.llm.bpe import codec, encoded, read_vocabulary

#: Characters of text in a file, about.
FILE_CHARS = 16_000_000
#: Files whose tokens are added up together.
BLOCK_FILES = 10_000
NO_ID = -(2**63)
HEAD, DATA_HEAD = struct.Struct("<QI"), struct.Struct("<qB")


def masked(data: bytes) -> int:
    checksum = crc32(data)
    return ((checksum >> 15 | checksum << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(doc_id: int | None, ids: np.ndarray, width: int) -> bytes:
    """One record."""
    data = DATA_HEAD.pack(NO_ID if doc_id is None else doc_id, width) + ids.astype(f"<u{width}").tobytes()
    size = len(data).to_bytes(8, "little")
    return size + masked(size).to_bytes(4, "little") + data + masked(data).to_bytes(4, "little") + b"\n"


def unframe(content: bytes, offset: int) -> tuple[int | None, np.ndarray, int]:
    """Document id and token ids of the record at an offset, and the offset of the next one."""
    size, checksum = HEAD.unpack_from(content, offset)
    start = offset + HEAD.size
    data = content[start : start + size]
    if checksum != masked(content[offset : offset + 8]) or int.from_bytes(content[start + size : start + size + 4], "little") != masked(data):
        raise ValueError(f"damaged record at byte {offset}")
    doc_id, width = DATA_HEAD.unpack_from(data)
    return None if doc_id == NO_ID else doc_id, np.frombuffer(data, f"<u{width}", offset=DATA_HEAD.size).astype("<u4"), start + size + 5


def read_at(file: BinaryIO, offset: int) -> tuple[int | None, np.ndarray]:
    """Document id and token ids of the record at an offset from the index, without reading the rest of the file."""
    file.seek(offset)
    head = file.read(HEAD.size)
    return unframe(head + file.read(HEAD.unpack(head)[0] + 5), 0)[:2]


def write_records(docs: DataFrame, tokenizer: str, end_id: int, folder: str, doc_id: str = "doc_id", text: str = "text") -> None:
    """Write each text's token ids and ``end_id`` to new files in ``folder``, over all files in the order of ids.

    Null and empty texts have the end id alone. Documents without an id come first; rows that repeat an id are records of
    their own. Other columns are ignored. An empty table gives files without records.
    """
    vocabulary = read_vocabulary(tokenizer)
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    files = max(1, ceil((docs.agg(F.sum(F.length("text"))).first()[0] or 0) / FILE_CHARS))
    ordered = docs.repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width, end = 2 if max(codec(vocabulary).size - 1, end_id) < 2**16 else 4, end_id.to_bytes(4, "little")
        for batch, rows in encoded(vocabulary, batches, "text"):
            ids = (np.frombuffer(r + end, "<u4") for r in rows)
            yield pa.RecordBatch.from_arrays([pa.array([frame(i, x, width)[:-1] for i, x in zip(batch.column("doc_id").to_pylist(), ids, strict=True)], pa.binary())], ["record"])

    # The text writer passes bytes through as they are and adds the newline.
    ordered.mapInArrow(run, "record binary").select(F.col("record").cast("string")).write.option("lineSep", "\n").text(folder)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """All records of a folder: ``file``, ``offset``, ``doc_id``, ``n_tokens``, ``before`` (tokens that stand before it
    in the file) and ``ids`` (little-endian 32-bit). A damaged record raises an error."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content"), strict=True):
                data, offset, before, rows = content.as_py(), 0, 0, []
                while offset < len(data):
                    doc_id, ids, after = unframe(data, offset)
                    rows.append((path.as_py().rpartition("/")[2], offset, doc_id, len(ids), before, ids.tobytes()))
                    offset, before = after, before + len(ids)
                    if len(rows) == 1000 or offset == len(data):
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)
                        rows = []

    names = ["file", "offset", "doc_id", "n_tokens", "before", "ids"]
    types = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("path", "content")
    return files.mapInArrow(run, "file string, offset long, doc_id long, n_tokens long, before long, ids binary")


def tokens_before(files: DataFrame) -> DataFrame:
    """``file`` and ``earlier``, the tokens in all files before it, from ``file`` and its ``tokens``.

    Files follow each other by the number in their names, which has more digits from the hundred thousandth file on. They
    are added up in blocks, so that no task has more rows than a block or all blocks.
    """
    number = F.regexp_extract("file", r"part-(\d+)", 1).cast("long")
    files = files.select("file", "tokens", number.alias("number"), F.floor(number / BLOCK_FILES).alias("block"))
    blocks = files.groupBy("block").agg(F.sum("tokens").alias("in_block"))
    blocks = blocks.select("block", (F.sum("in_block").over(W.orderBy("block")) - F.col("in_block")).alias("blocks_before"))
    within = F.sum("tokens").over(W.partitionBy("block").orderBy("number")) - F.col("tokens")
    return files.withColumn("within", within).join(blocks, "block").select("file", (F.col("blocks_before") + F.col("within")).alias("earlier"))


def write_index(spark: SparkSession, folder: str, index: str) -> DataFrame:
    """Read all records back and write where each lies, as Parquet: ``file``, ``offset``, ``doc_id``, ``n_tokens``,
    ``start`` (the tokens that stand before it in all files) and ``ids_crc32`` (checksum of its ids as little-endian
    32-bit numbers). Returns the index."""
    read_records(spark, folder).withColumn("ids_crc32", F.crc32("ids")).drop("ids").write.parquet(f"{index}/by_file")
    rows = spark.read.parquet(f"{index}/by_file")
    earlier = tokens_before(rows.groupBy("file").agg(F.sum("n_tokens").alias("tokens")))
    placed = rows.join(earlier, "file").withColumn("start", F.col("earlier") + F.col("before"))
    placed.select("file", "offset", "doc_id", "n_tokens", "start", "ids_crc32").write.parquet(f"{index}/records")
    return spark.read.parquet(f"{index}/records")
