"""Packing of token sequences into as few training sequences of one length as possible.

Minimum bin slack: for each new sequence, subset sums in a bitset tell which combination of the lengths still
available fills it best. Only the number of pieces of each length matters for that, so the plan is made from a table of
at most ``capacity`` counts, whatever the size of the corpus; the pieces then find their places in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtlens.llm.bpe import encoded, read_vocabulary, without
from courtlens.llm.storage import kept

#: Pieces of one length that are numbered in one group, on average.
GROUP_ROWS = 50_000
LEAST_GROUPS = 64

PIECE = [
    T.StructField("piece", T.IntegerType()),
    T.StructField("start", T.LongType()),
    T.StructField("length", T.LongType()),
    T.StructField("ids", T.BinaryType()),
]


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, text: str = "text") -> DataFrame:
    """Token ids of each text and ``end_id``, in pieces of at most ``capacity`` tokens.

    Only longer documents are cut; all their pieces but the first are full. ``ids`` holds little-endian unsigned 32-bit
    numbers. Null and empty texts give a piece with the end id alone. The text is dropped, and input columns named like
    the new ones are replaced.
    """
    vocabulary, rest = read_vocabulary(tokenizer), without(docs, text, *(f.name for f in PIECE))
    end, full = end_id.to_bytes(4, "little"), 4 * capacity

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, rows in encoded(vocabulary, batches, text):
            row, piece, start, ids = [], [], [], []
            for i, data in enumerate(rows):
                data += end
                cuts = [0, *range(len(data) % full or full, len(data), full)]
                row += [i] * len(cuts)
                piece += range(len(cuts))
                start += [c // 4 for c in cuts]
                ids += [data[a:b] for a, b in zip(cuts, [*cuts[1:], len(data)], strict=True)]
            columns = batch.select(rest.names).take(pa.array(row, pa.int32())).columns
            lengths = [len(x) // 4 for x in ids]
            new = [pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(lengths, pa.int64()), pa.array(ids, pa.binary())]
            yield pa.RecordBatch.from_arrays([*columns, *new], [*rest.names, *(f.name for f in PIECE)])

    return docs.mapInArrow(run, T.StructType([*rest, *PIECE]))


def fullest(available: dict[int, int], capacity: int) -> dict[int, int]:
    """The largest available length with the combination of others that leaves the least slack."""
    first = max(available)
    room = capacity - first
    sums, steps = 1, []  # bit n: some combination has n tokens
    within = (1 << room + 1) - 1
    for length in sorted(available, reverse=True):
        for _ in range(min(available[length] - (length == first), room // length)):
            grown = (sums | sums << length) & within
            if grown == sums:
                break
            steps.append((length, sums))
            sums = grown
        if sums >> room & 1:
            break
    rest, chosen = sums.bit_length() - 1, {first: 1}
    for length, before in reversed(steps):
        if not before >> rest & 1:
            chosen[length] = chosen.get(length, 0) + 1
            rest -= length
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Combinations of lengths that use up all pieces, each with the number of sequences filled that way."""
    left, plan = {length: n for length, n in counts.items() if n}, []
    while left:
        chosen = fullest(left, capacity)
        times = min(left[length] // n for length, n in chosen.items())
        plan.append((times, chosen))
        left = {length: n for length, m in left.items() if (n := m - times * chosen.get(length, 0))}
    return plan


def places(plan: list[tuple[int, dict[int, int]]]) -> np.ndarray:
    """For each length and combination: length, first piece number, pieces in a sequence, first sequence, offset."""
    rows, used, sequence = [], {}, 0
    for times, chosen in plan:
        offset = 0
        for length, n in chosen.items():
            rows.append((length, used.get(length, 0), n, sequence, offset))
            used[length] = used.get(length, 0) + times * n
            offset += length * n
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int, length: str = "length") -> DataFrame:
    """Give each piece a ``sequence_id`` and its ``offset`` there; the pieces of a sequence lie side by side from 0.

    Lengths must lie between 1 and ``capacity``; rows with another or no length get null for both. Pieces of equal
    length are interchangeable, and repeated rows are pieces of their own. All other columns pass through, but those
    named like the two new ones are replaced. An empty table gives an empty one.
    """
    pieces = kept(pieces.drop("sequence_id", "offset"))
    size = F.when(F.col(length).between(1, capacity), F.col(length).cast("long"))
    counts = {r["size"]: r["count"] for r in pieces.groupBy(size.alias("size")).count().collect()}  # one row per length
    counts.pop(None, None)
    table = places(plan_sequences(counts, capacity))
    groups = max(LEAST_GROUPS, sum(counts.values()) // GROUP_ROWS)

    # Number the pieces of each length: within many small groups, then on from the groups before.
    names = [f"`{c}`" for c in pieces.columns]
    dealt = pieces.select(F.struct(*names).alias("row"), size.alias("size"), F.pmod(F.xxhash64(*names), F.lit(groups)).alias("part"))
    before = (
        pieces.select(size.alias("size"), F.pmod(F.xxhash64(*names), F.lit(groups)).alias("part"))
        .groupBy("size", "part").count()
        .select("size", "part", (F.sum("count").over(W.partitionBy("size").orderBy("part")) - F.col("count")).alias("before"))
    )
    within = F.row_number().over(W.partitionBy("size", "part").orderBy(F.xxhash64(F.col("row")))) - 1
    numbered = dealt.select("row", "size", "part", within.alias("within")).join(before, ["size", "part"], "left")
    numbered = numbered.select("row", "size", (F.col("within") + F.col("before")).alias("number"))

    rest = without(pieces)
    keys = table[:, 0] * (1 << 44) + table[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unknown = batch.column("size").is_null().to_numpy(zero_copy_only=False)
            size, number = (batch.column(c).fill_null(0).to_numpy(zero_copy_only=False) for c in ("size", "number"))
            sequence = offset = size
            if len(table):
                at = np.maximum(np.searchsorted(keys, size * (1 << 44) + number, side="right") - 1, 0)
                _, first, n, sequence, offset = table[at].T
                sequence, offset = sequence + (number - first) // n, offset + (number - first) % n * size
            found = [pa.array(sequence, pa.int64(), mask=unknown), pa.array(offset, pa.int64(), mask=unknown)]
            yield pa.RecordBatch.from_arrays([*batch.column("row").flatten(), *found], [*rest.names, "sequence_id", "offset"])

    return numbered.mapInArrow(place, T.StructType([*rest, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]))
