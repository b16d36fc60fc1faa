"""Near-duplicate documents by the Hamming distance of their SimHash fingerprints.

Two fingerprints that differ in at most ``k`` bits agree in at least three of ``k + 3`` blocks. Every fingerprint is
therefore dealt out once for each choice of three blocks; close pairs meet, and their distance is checked. Equal
fingerprints count as one, so a page copied a million times is compared once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtlens.llm.bpe import slices, without
from courtlens.llm.components import connected_components
from courtlens.llm.storage import kept, stored

WORDS = re.compile(r"[^ \t-\r]+")
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
SEED = 42
BITS = 64
#: Shingles hashed at once.
HASHED_AT_ONCE = 500_000
EACH_BYTE = np.uint64(0x0101010101010101)


def bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many of the hashes have each bit set, lowest bit first."""
    counts = np.zeros((8, 8), np.int64)  # byte, bit of the byte
    for start in range(0, len(hashes), 255):  # 255 ones fit in a byte
        part = hashes[start : start + 255]
        for bit in range(8):
            counts[:, bit] += np.atleast_1d(np.sum(part >> np.uint64(bit) & EACH_BYTE, dtype=np.uint64)).view(np.uint8)
    return counts.ravel()


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of the space-joined word shingles of a text, repeats included; 0 for a text without words.

    A text with fewer words is one shingle. A bit is set if over half of the hashes have it.
    """
    from xxhash import xxh64_intdigest

    words = WORDS.findall((text or "").translate(LOWER))
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    counts = np.zeros(BITS, np.int64)
    for start in range(0, n, HASHED_AT_ONCE):
        part = words[start : min(start + HASHED_AT_ONCE, n) + shingle_words - 1]
        shingles = zip(*(part[i:] for i in range(shingle_words)), strict=False) if len(words) >= shingle_words else [words]
        counts += bit_counts(np.array([xxh64_intdigest(" ".join(s), SEED) for s in shingles], np.uint64))
    return sum(1 << i for i in np.flatnonzero(2 * counts > n).tolist())


def with_fingerprints(docs: DataFrame, shingle_words: int, text: str = "text") -> DataFrame:
    """Replace the text by ``fingerprint``, a 64-bit number as a signed integer."""
    rest = without(docs, text, "fingerprint")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(text)], np.uint64)
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in rest), pa.array(found.view(np.int64))], [*rest.names, "fingerprint"])

    return docs.mapInArrow(run, T.StructType([*rest, T.StructField("fingerprint", T.LongType())]))


def block_masks(max_bits: int) -> list[int]:
    """Masks of every choice of three blocks out of ``max_bits + 3``, as signed integers."""
    edges = np.linspace(0, BITS, max_bits + 4).astype(int).tolist()
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
    return [int(np.uint64(sum(chosen)).view(np.int64)) for chosen in combinations(blocks, 3)]


def spanning_links(prints: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links, as positions, that connect what is connected by distances of at most ``max_bits``: one less than the
    members of each component, however many pairs are close."""
    rest = np.arange(len(prints))
    while len(rest) > 1:
        waiting, rest = [int(rest[0])], rest[1:]
        while waiting and len(rest):
            one = waiting.pop()
            close = np.bitwise_count(prints[rest] ^ prints[one]) <= max_bits
            found = rest[close].tolist()
            rest = rest[~close]
            waiting += found
            yield from ((one, other) for other in found)


def close_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` between fingerprints that differ in at most ``max_bits`` bits, enough of them to connect all that
    are connected. ``prints`` has a row for each different ``fingerprint``."""
    masks = F.array(*(F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("block")) for i, m in enumerate(block_masks(max_bits))))
    dealt = prints.select("fingerprint", F.explode(masks).alias("key")).select("key.choice", "key.block", "fingerprint")
    together = dealt.repartition("choice", "block").sortWithinPartitions("choice", "block", "fingerprint")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((3, 0), np.int64)  # the last group so far, which may go on in the next batch
        for batch in with_end(batches):
            if batch is not None:
                held = np.concatenate([held, np.stack([c.to_numpy().astype(np.int64) for c in batch.columns])], axis=1)
            starts = np.flatnonzero(np.any(np.diff(held[:2], axis=1) != 0, axis=0)) + 1
            ends = [*starts.tolist(), *([held.shape[1]] if batch is None else [])]
            links, start = [], 0
            prints = held[2].view(np.uint64)
            for end in ends:
                if end - start > 1:
                    links += [(held[2, start + a], held[2, start + b]) for a, b in spanning_links(prints[start:end], max_bits)]
                start = end
            held = held[:, start:]
            a, b = np.array(links, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return together.mapInArrow(run, "a long, b long").distinct()


def with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    """The batches, then None."""
    yield from batches
    yield None


def with_groups(prints: DataFrame, max_bits: int) -> DataFrame:
    """Add to rows with ``doc_id``, ``text_hash`` and ``fingerprint`` the ``first`` row of their group, as a struct of id
    and text hash; the group are all rows that links lead to. Rows without an id form no links and have none."""
    own = kept(prints.filter("doc_id is not null").groupBy("fingerprint").agg(F.min(F.struct("doc_id", "text_hash")).alias("own")))
    linked = connected_components(close_links(own, max_bits)).withColumnRenamed("node", "fingerprint")
    groups = kept(own.join(linked, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint")))
    first = stored(groups.groupBy("component").agg(F.min("own").alias("first")), "first-of-group")
    named = stored(groups.join(first, "component").select("fingerprint", "first"), "groups")
    return prints.join(named, "fingerprint", "left").withColumn("first", F.when(F.col("doc_id").isNotNull(), F.col("first")))


def fingerprints(docs: DataFrame, shingle_words: int, doc_id: str, text: str) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``fingerprint`` of each row."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    return kept(with_fingerprints(rows, shingle_words))


def near_duplicates(docs: DataFrame, shingle_words: int, max_bits: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint and component of every document: ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id``.

    Documents are linked if their fingerprints differ in at most ``max_bits`` bits; ``component_id`` is the smallest id
    that links lead to. Texts without words, null ones included, have fingerprint zero and are linked like any other.
    A document without an id keeps a null component and links nothing; repeated rows all stay, and rows that share
    only an id are not linked by it. Other columns are ignored.
    """
    grouped = with_groups(fingerprints(docs, shingle_words, doc_id, text), max_bits)
    return grouped.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), F.col("first.doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, shingle_words: int, max_bits: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The document with the smallest id of each group of near duplicates, and all those without an id.

    Rows that repeat an id with different texts are documents of their own; of rows that repeat both, one stays.
    """
    grouped = with_groups(fingerprints(docs, shingle_words, doc_id, text), max_bits)
    first = grouped.filter(F.struct("doc_id", "text_hash") == F.col("first")).select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct()
    with_id = docs.filter(F.col(doc_id).isNotNull()).withColumns({"_id": F.col(doc_id), "_hash": F.xxhash64(text)})
    once = with_id.join(first, ["_id", "_hash"], "left_semi").dropDuplicates(["_id", "_hash"])
    return once.select(*(f"`{c}`" for c in docs.columns)).union(docs.filter(F.col(doc_id).isNull()))
