"""Removal of passages that repeat across documents, found as spans of consecutive sentences."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtlens.llm.storage import stored

#: A sentence with the white space after it; sentences in a row make up the whole text.
SENTENCE = r"(?s).+?(?:[.!?]\s+|\n\s*|\z)"
#: Sentences in a hashed span. Two, so that a passage of a few long sentences still holds whole spans.
SPAN_SENTENCES = 2
#: A sentence of so many words is also a span by itself.
LONG_SENTENCE = 40
#: Equal words in a row that make a repeat; fewer recur by chance or are set phrases.
LEAST_WORDS = 13
#: Columns of a span beside the document's id.
SPAN = [T.StructField("hash", T.LongType()), *(T.StructField(name, T.IntegerType()) for name in ("word", "at", "n"))]


def spans(sentences: list[str]) -> Iterator[tuple[int, int, int, int]]:
    """Spans of a text's sentences: hash, position of the first hashed word, position of the first sentence, number of sentences.

    Passages are often copied from mid-sentence on. A span with fewer than LEAST_WORDS words is therefore hashed with
    the words before it that make up the number, and with those after it.
    """
    from xxhash import xxh64_intdigest

    split = [s.split() for s in sentences]
    words = [w for s in split for w in s]
    edges = [0, *accumulate(map(len, split))]
    for at in range(len(split)):
        for n in (1, SPAN_SENTENCES):
            if at + n > len(split) or (n == 1 and len(split[at]) < LONG_SENTENCE):
                continue
            start, end = edges[at], edges[at + n]
            for first, last in {(min(start, end - LEAST_WORDS), end), (start, max(end, start + LEAST_WORDS))}:
                if first >= 0 and last <= len(words):
                    yield xxh64_intdigest(" ".join(words[first:last])), first, at, n


def with_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [(row, *span) for row, sentences in enumerate(batch.column(1).to_pylist()) for span in spans(sentences or [])]
        row, hashes, first, at, n = zip(*found, strict=True) if found else ((),) * 5
        numbers = [pa.array(np.array(hashes, np.uint64).view(np.int64)), *(pa.array(x, pa.int32()) for x in (first, at, n))]
        yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row, pa.int64())), *numbers], ["_id", "hash", "word", "at", "n"])


@F.pandas_udf(T.ArrayType(T.BooleanType()))
def covered(spans: pd.Series, sentences: pd.Series) -> pd.Series:
    """For each sentence of a text, by their number, whether it lies in a span."""

    def one(spans: list, sentences: int) -> list[bool]:
        inside = [False] * sentences
        for span in spans:
            inside[span["at"] : span["at"] + span["n"]] = [True] * span["n"]
        return inside

    return pd.Series([None if s is None else one(s, int(n)) for s, n in zip(spans, sentences, strict=True)])


def drop_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove from each text the sentences in spans that stood earlier: in a document with a smaller id, or before.

    A span is a run of SPAN_SENTENCES sentences, within LEAST_WORDS equal words at least, or one of LONG_SENTENCE words.
    Adds ``removed``, the removed sentences in order. Every document stays, if need be with an empty text. Null texts
    stay null; texts without an id neither lose sentences nor count as earlier ones. Rows that repeat an id are taken
    for one document each, and lose the sentences that any of them would. An input column ``removed`` is replaced.
    """
    docs = docs.drop("removed")
    split = F.regexp_extract_all(F.col(text), F.lit(SENTENCE), F.lit(0))
    named = docs.filter(F.col(doc_id).isNotNull()).select(F.col(doc_id).alias("_id"), split.alias("sentences"))
    found = stored(named.mapInArrow(with_spans, T.StructType([named.schema["_id"], *SPAN])), "spans")
    first = found.groupBy("hash").agg(F.min(F.struct("_id", "word")).alias("first"), F.count("*").alias("times")).filter("times > 1")
    again = found.join(stored(first.select("hash", "first"), "first-spans"), "hash").filter(F.struct("_id", "word") > F.col("first"))
    repeated = again.groupBy("_id").agg(F.collect_set(F.struct("at", "n")).alias("_spans"))

    joined = docs.join(repeated, F.col(doc_id) == F.col("_id"), "left").withColumn("_sentences", F.when(F.col("_spans").isNotNull(), split))
    marked = joined.withColumn("_gone", F.when(F.col("_spans").isNotNull(), covered("_spans", F.size("_sentences"))))
    left = F.array_join(F.filter("_sentences", lambda s, i: ~F.get("_gone", i)), "")
    removed = F.coalesce(F.filter("_sentences", lambda s, i: F.get("_gone", i)), F.array().cast("array<string>"))
    rest = [F.when(F.col("_gone").isNotNull(), left).otherwise(F.col(text)).alias(c) if c == text else F.col(f"`{c}`") for c in docs.columns]
    return marked.select(*rest, removed.alias("removed"))
