"""Spelling variants: words of a corpus that differ by one letter from a far more frequent word.

Trying every edit of every word against the vocabulary would shuffle hundreds of strings for each word. Bloom filters of
the vocabulary, one range of cells for each word length, go to all tasks instead; the edits are probed there, and only
those that may be words meet the vocabulary in a join, which removes the false positives.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlens.llm.storage import kept

#: The letters that words consist of: those of Latin-1 without its capitals A to Z, which are lower-cased.
LETTERS = np.array([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)], np.uint8)
#: Latin-1 text to words between spaces.
TO_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if c in LETTERS else 32 for c in range(256))
#: Characters split into words at once, and different words counted before a task passes them on.
SEGMENT_CHARS, COUNTED_WORDS = 4_000_000, 500_000
#: Multiplier of the polynomial hash of words, and its inverse modulo 2 ** 64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
#: Cells of 64 bits in a filter for each word, bits set for a word, and most cells that are sent to the tasks at once.
CELLS_PER_WORD, WORD_BITS, ROUND_CELLS = 0.5, 5, 1 << 23
#: Edits probed at once.
PROBED = 2_000_000
#: A form is so many times as frequent as its variant.
FORM_RATIO = 5


def letters_only(text: str) -> bytes:
    """A text with one byte for each character: letters in Latin-1, spaces for all else."""
    return text.encode("latin-1", "replace").translate(TO_WORDS)


def count_words(docs: DataFrame, text: str, least_chars: int) -> DataFrame:
    """``word`` and ``n``, its occurrences in the texts, for words of ``least_chars`` letters or more."""

    def counted(counts: Counter[bytes]) -> pa.RecordBatch:
        words = [w for w in counts if len(w) >= least_chars]
        return pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in words], pa.string()), pa.array([counts[w] for w in words], pa.int64())], ["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for value in batch.column(0):
                letters, start = letters_only(value.as_py() or ""), 0
                while start < len(letters):
                    end = letters.find(b" ", start + SEGMENT_CHARS)
                    counts.update(letters[start : end if end >= 0 else None].split())
                    start = end if end >= 0 else len(letters)
                if len(counts) > COUNTED_WORDS:
                    yield counted(counts)
                    counts.clear()
        yield counted(counts)

    return docs.select(text).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def mixed(value: np.ndarray) -> np.ndarray:
    """Polynomial hashes with their bits spread out; different ones stay different."""
    value = (value ^ value >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return value ^ value >> np.uint64(32)


def powers(length: int) -> np.ndarray:
    return np.cumprod(np.array([1, *[BASE] * (length - 1)], np.uint64))


def by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of the words of each length, and their letters as a table."""
    lengths = np.array([len(w) for w in words])
    for length in np.unique(lengths).tolist():
        at = np.flatnonzero(lengths == length)
        yield at, np.frombuffer("".join(words[i] for i in at.tolist()).encode("latin-1"), np.uint8).reshape(-1, length)


def keys_of(words: list[str]) -> np.ndarray:
    keys = np.zeros(len(words), np.uint64)
    for at, letters in by_length(words):
        keys[at] = mixed(letters.astype(np.uint64) @ powers(letters.shape[1]))
    return keys


def edits(letters: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Words that one deletion, or one replacement by a later letter, makes of words of one length: their length, the
    places of the words they come from, and their keys. Insertions and other replacements are the same pairs seen from
    their other word."""
    values = letters.astype(np.uint64)
    length = letters.shape[1]
    power = powers(length)
    parts = values * power
    whole = parts.sum(1, dtype=np.uint64)
    before = np.zeros(len(letters), np.uint64)
    for i in range(length):
        after = before + parts[:, i]
        # Of equal letters side by side only the first is deleted: the others leave the same word.
        rows = np.flatnonzero(letters[:, i] != letters[:, i - 1]) if i else np.arange(len(letters))
        yield length - 1, rows, mixed(before[rows] + (whole[rows] - after[rows]) * np.uint64(INVERSE))
        rows, new = np.nonzero(LETTERS > letters[:, i, None])
        yield length, rows, mixed(whole[rows] + (LETTERS[new].astype(np.uint64) - values[rows, i]) * power[i])
        before = after


def places(keys: np.ndarray, first: int, cells: int) -> tuple[np.ndarray, np.ndarray]:
    """Cell of each key in the range of its word length, and the bits that it sets there."""
    cell = first + (keys >> np.uint64(32)).astype(np.int64) * cells // 2**32
    bits = reduce(np.bitwise_or, (np.uint64(1) << (keys >> np.uint64(6 * i) & np.uint64(63)) for i in range(WORD_BITS)))
    return cell, bits


def near_pairs(vocabulary: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of words that differ by exactly one inserted, deleted or replaced letter, each pair once.

    ``vocabulary`` has each ``word`` once, with its ``key``.
    """
    spark = vocabulary.sparkSession
    ranges, total = {}, 0
    for length, n in sorted(vocabulary.groupBy(F.length("word")).count().collect()):  # one row for each word length
        ranges[length] = total, int(n * CELLS_PER_WORD) + 1
        total += ranges[length][1]

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, lengths = batch.column("key").to_numpy().view(np.uint64), np.array([len(w) for w in batch.column("word").to_pylist()])
            for length in np.unique(lengths).tolist():
                cell, bits = places(keys[lengths == length], *ranges[length])
                yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(bits.view(np.int64))], ["cell", "bits"])

    cells = kept(vocabulary.select("word", "key").mapInArrow(fill, "cell long, bits long").groupBy("cell").agg(F.bit_or("bits").alias("bits")))

    def possible(low: int, high: int) -> DataFrame:
        """Edits of all words that the cells from ``low`` to before ``high`` hold, by all appearances."""
        own = cells.filter(F.col("cell").between(low, high - 1)).toArrow()
        bits = np.zeros(high - low, np.uint64)
        bits[own.column("cell").to_numpy() - low] = own.column("bits").to_numpy().view(np.uint64)
        sent = spark.sparkContext.broadcast(bits)

        def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            here = {length: r for length, r in ranges.items() if r[0] < high and sum(r) > low}
            for batch in batches:
                words = batch.column("word")
                for at, letters in by_length(words.to_pylist()):
                    length = letters.shape[1]
                    if length not in here and length - 1 not in here:
                        continue
                    step = max(1, PROBED // len(LETTERS))
                    for start in range(0, len(at), step):
                        for new_length, rows, keys in edits(letters[start : start + step]):
                            if new_length not in here:
                                continue
                            cell, mask = places(keys, *here[new_length])
                            inside = (cell >= low) & (cell < high)
                            found = np.flatnonzero(inside)[sent.value[cell[inside] - low] & mask[inside] == mask[inside]]
                            if len(found):
                                yield pa.RecordBatch.from_arrays([words.take(pa.array(at[start + rows[found]])), pa.array(keys[found].view(np.int64))], ["a", "key"])

        return vocabulary.select("word").mapInArrow(probe, "a string, key long")

    rounds = [possible(low, min(low + ROUND_CELLS, total)) for low in range(0, total, ROUND_CELLS)]
    if not rounds:
        return vocabulary.select(F.col("word").alias("a"), F.col("word").alias("b"))
    met = reduce(DataFrame.union, rounds).join(vocabulary.select(F.col("word").alias("b"), "key"), "key")
    return met.filter(F.levenshtein("a", "b", 1) == 1).select("a", "b")


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word that forms lead to, for the words that have a ``form``.

    Each round doubles the steps taken; a form is several times as frequent as its variant, so chains are short.
    """
    ahead = kept(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")))
    while not ahead.filter("moved").isEmpty():
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ahead = kept(ahead.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
    return ahead.select("word", "root")


def spelling_variants(docs: DataFrame, least_chars: int = 6, least_count: int = 5, text: str = "text") -> DataFrame:
    """The words of all texts with the more frequent words that they are variants of.

    A word is a run of Latin letters with capitals A to Z lower-cased; it counts from ``least_chars`` letters and
    ``least_count`` occurrences on. Returns ``word``, ``n`` (occurrences), ``n_near`` (words one letter away), ``form``
    and ``form_n`` (the most frequent of these, the first in code-point order among equals, if it is ``FORM_RATIO`` times
    as frequent as the word; else null) and ``root`` (the last word that forms lead to, or the word itself).

    Null and empty texts have no words; repeated rows count each time; other columns are ignored.
    """

    def with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("key", pa.array(keys_of(batch.column("word").to_pylist()).view(np.int64)))

    frequent = count_words(docs, text, least_chars).filter(F.col("n") >= least_count)
    vocabulary = kept(frequent.mapInArrow(with_keys, "word string, n long, key long"))
    pairs = kept(near_pairs(vocabulary))
    both = pairs.union(pairs.select("b", "a")).join(vocabulary.select(F.col("word").alias("b"), F.col("n").alias("near_n")), "b")
    # The smallest struct has the largest count and then the first word.
    near = both.groupBy(F.col("a").alias("word")).agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "b", "near_n")).alias("best"))
    best = vocabulary.select("word", "n").join(near, "word", "left").withColumn("is_variant", F.col("best.near_n") >= FORM_RATIO * F.col("n"))
    words = kept(best.select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(F.col("is_variant"), F.col("best.b")).alias("form"), F.when(F.col("is_variant"), F.col("best.near_n")).alias("form_n"),
    ))
    rooted = words.join(roots(words.filter("form is not null")), "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
