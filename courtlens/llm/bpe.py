"""Byte-level BPE encoding and decoding of whole text columns.

Text is cut at spaces, where no token can cross, and each distinct chunk is split into words once per task. The model of
the ``tokenizers`` library encodes each distinct word once: new chunks consist mostly of known words and punctuation.

The vocabulary is a ``tokenizers`` JSON file of a byte-level model without normaliser. The ids are those of
``Tokenizer.encode(text, add_special_tokens=False)``, added tokens inside a text included.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Words as byte-level BPE models split them before merging.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Chunks that one Python worker remembers with their ids; it encodes later ones anew in every batch.
REMEMBERED_CHUNKS = 500_000
#: Words that it remembers besides, for chunks that are new.
REMEMBERED_WORDS = 200_000
#: Characters that are split into chunks at once.
SEGMENT_CHARS = 1_000_000


def byte_letters() -> dict[str, int]:
    """Letters that stand for the 256 bytes in a byte-level vocabulary: printable bytes stand for themselves."""
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    other = sorted(set(range(256)) - set(own))
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(other)}


class Codec:
    """Encoder and decoder of one vocabulary; a Python worker builds it once."""

    def __init__(self, vocabulary: str):
        import regex
        from tokenizers import Tokenizer

        spec = json.loads(vocabulary)
        letters = byte_letters()
        known = spec["model"]["vocab"]
        added = {a["content"]: a["id"] for a in spec["added_tokens"]}
        self.size = max(*known.values(), *added.values(), 0) + 1
        self.bytes_of = [b""] * self.size
        for token, i in known.items():
            self.bytes_of[i] = bytes(letters[c] for c in token)
        for token, i in added.items():
            self.bytes_of[i] = token.encode()
        self.added = added
        self.at_added = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        self.words = regex.compile(WORDS)
        self.word_start = re.compile(r" (?=[^\s\x1c-\x1f])")
        self.bare_space = re.compile(r" (?:[\s\x1c-\x1f]|\Z)")
        self.model = Tokenizer.from_str(vocabulary).model
        self.letter_of = {b: c for c, b in letters.items()}
        self.packed = [i.to_bytes(4, "little") for i in range(self.size)]
        self.seen = {token: self.packed[i] for token, i in added.items()}
        self.known: dict[str, bytes] = {}

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word as little-endian unsigned 32-bit numbers."""
        # UTF-8 has no byte 0xFF, so its letter parts the words.
        spelled = b"\xff".join(w.encode() for w in words).decode("latin-1").translate(self.letter_of).split(self.letter_of[0xFF])
        return [b"".join([self.packed[t.id] for t in self.model.tokenize(w)]) for w in spelled]

    def learn(self, chunks: set[str]) -> None:
        """Encode chunks that were not seen before and remember their ids as little-endian 32-bit numbers."""
        plain = [c for c in chunks if c.isascii() and c.isalpha()]  # one word each
        first, after = [c for c in chunks if c[0] == " "], [c for c in chunks.difference(plain) if c[0] != " "]
        # Chunks that follow a space are split as one text: each begins with the word that takes its space.
        words = self.words.findall(" ".join(["", *after]))
        words += chain.from_iterable(self.words.findall(c[1:]) for c in first)
        chars = np.cumsum([len(c) + 1 for c in after] + [len(c) - 1 for c in first])
        ends = np.searchsorted(np.cumsum(list(map(len, words))), chars, "right").tolist()
        whole = [" " + c for c in plain]
        new = list(set(words).union(whole).difference(self.known))
        if new:
            self.known.update(zip(new, self.encode_words(new), strict=True))
        self.seen.update(zip(plain, map(self.known.__getitem__, whole), strict=True))
        ids = list(map(self.known.__getitem__, words))
        for c, start, end in zip(chain(after, first), [0, *ends[:-1]], ends, strict=False):
            self.seen[c] = b"".join(ids[start:end])
        if len(self.known) > REMEMBERED_WORDS:  # the frequent words came first and stay
            for word in new:
                del self.known[word]

    def chunks(self, text: str) -> list[str]:
        """Keys of the chunks of a text. A chunk begins with the space before a word, which its key leaves out; the key of
        the first chunk begins with a space that is not in the text."""
        keys = self.word_start.split(text) if self.bare_space.search(text) else text.split(" ")
        keys[0] = " " + keys[0]
        return keys

    def runs(self, text: str) -> Iterator[str]:
        """Parts of a text that are encoded by themselves: added tokens, what is between them, long stretches."""
        parts = self.at_added.split(text) if self.at_added and any(a in text for a in self.added) else [text]
        for part in parts:
            start = 0
            while len(part) - start > SEGMENT_CHARS and (cut := self.word_start.search(part, start + SEGMENT_CHARS)):
                yield part[start : cut.start()]
                start = cut.start()
            yield part[start:] if start else part

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit numbers."""
        parts = [[[r] if r in self.added else self.chunks(r) for r in self.runs(t)] for t in texts]
        new = set().union(*(set(keys).difference(self.seen) for keys in chain.from_iterable(parts)))
        if new:
            self.learn(new)
        out = [b"".join(map(self.seen.__getitem__, chain.from_iterable(part))) for part in parts]
        if len(self.seen) > REMEMBERED_CHUNKS:  # the frequent chunks came first and stay
            for chunk in new:
                del self.seen[chunk]
        return out

    def decode(self, ids: list[int]) -> str:
        """Text of a list of ids, special tokens included."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec(vocabulary: str) -> Codec:
    return Codec(vocabulary)


def read_vocabulary(tokenizer: str) -> str:
    """Text of a tokenizer file. Executors get it with the tasks, so that only the driver needs the file."""
    return Path(tokenizer).read_text(encoding="utf-8")


def slices(sizes: list[int], most: int) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of rows whose sizes add up to ``most`` or, for a single larger row, more."""
    start, total = 0, 0
    for i, size in enumerate(sizes):
        if i > start and total + size > most:
            yield start, i
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield start, len(sizes)


def encoded(vocabulary: str, batches: Iterator[pa.RecordBatch], text: str) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Small batches of rows with the ids of each row's text, as little-endian 32-bit numbers."""
    encoder = codec(vocabulary)
    for batch in batches:
        texts = [t or "" for t in batch.column(text).to_pylist()]
        for start, end in slices([len(t) for t in texts], SEGMENT_CHARS):
            yield batch.slice(start, end - start), encoder.encode(texts[start:end])


def without(df: DataFrame, *names: str) -> T.StructType:
    """Schema of a table less the columns that new ones of these names replace."""
    return T.StructType([f for f in df.schema if f.name not in names])


def encode(df: DataFrame, tokenizer: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the token ids of each text.

    A null or empty text has no ids. Repeated rows are encoded alike and all stay. An input column named like the
    output is replaced; an empty table gives an empty table.
    """
    vocabulary, rest = read_vocabulary(tokenizer), without(df, ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, rows in encoded(vocabulary, batches, text):
            offsets = pa.array([0, *accumulate(len(r) // 4 for r in rows)], pa.int32())
            values = pa.Array.from_buffers(pa.int32(), offsets[-1].as_py(), [None, pa.py_buffer(b"".join(rows))])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in rest), pa.ListArray.from_arrays(offsets, values)], [*rest.names, ids]
            )

    return df.mapInArrow(run, T.StructType([*rest, T.StructField(ids, T.ArrayType(T.IntegerType()))]))


def decode(df: DataFrame, tokenizer: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add the text of each row's token ids, special tokens included; null ids give an empty text.

    An input column named like the output is replaced.
    """
    vocabulary, rest = read_vocabulary(tokenizer), without(df, text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = codec(vocabulary)
        for batch in batches:
            sizes = batch.column(ids).value_lengths().fill_null(0).to_pylist()
            for start, end in slices(sizes, SEGMENT_CHARS):
                part = batch.slice(start, end - start)
                texts = [decoder.decode(x.values.to_pylist()) if x.is_valid else "" for x in part.column(ids)]
                yield pa.RecordBatch.from_arrays([*(part.column(f.name) for f in rest), pa.array(texts, pa.string())], [*rest.names, text])

    return df.mapInArrow(run, T.StructType([*rest, T.StructField(text, T.StringType())]))
