"""Near-duplicate embeddings by random-hyperplane signatures, exact cosines and connected components.

A hyperplane through the origin separates two close vectors rarely. The sides of several hyperplanes make a signature,
and vectors that share their signature in one of several tables are compared exactly. Signatures travel first and alone:
a vector is sent only to the buckets in which it meets another. Equal vectors count as one, so a vector stored a million
times is compared once, and large buckets are split so that every pair of parts is a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import acos, ceil, log, log2, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtlens.llm.components import connected_components
from courtlens.llm.simhash import with_end
from courtlens.llm.storage import kept

#: Largest chance to miss a pair whose cosine is just the least one asked for.
MISSED = 1e-5
#: Vectors of a bucket that are compared with each other at once, about.
PART_VECTORS = 4096
SEED = 7


def tables_for(vectors: int, least_cosine: float) -> tuple[int, int]:
    """Hyperplanes per table, and tables: a vector meets a quarter of an unrelated one in each table on average, however
    many there are, and close pairs are missed no more often than ``MISSED``."""
    planes = 2 + ceil(log2(max(vectors, 2)))
    together = (1 - acos(least_cosine) / pi) ** planes
    return planes, ceil(log(MISSED) / log(1 - together))


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: it is not null, has no null or non-finite component and is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def with_signatures(vectors: DataFrame, planes: int, tables: int) -> DataFrame:
    """Replace ``vector`` by ``unit``, its direction as 64-bit numbers, and ``signatures``, one number for each table."""
    rest = [f for f in vectors.schema if f.name != "vector"]
    powers = 1 << np.arange(planes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hyperplanes: dict[int, np.ndarray] = {}
        for batch in batches:
            units, signatures = [], []
            for vector in batch.column("vector"):
                x = vector.values.to_numpy(zero_copy_only=False).astype(np.float64)
                x = x / np.abs(x).max()  # squares of very large and very small numbers stay in range
                x /= np.linalg.norm(x)
                if len(x) not in hyperplanes:
                    hyperplanes[len(x)] = np.random.default_rng(SEED).standard_normal((tables * planes, len(x)))
                units.append(x.tobytes())
                signatures.append((hyperplanes[len(x)] @ x > 0).reshape(tables, planes) @ powers)
            found = [pa.array(units, pa.binary()), pa.array(signatures, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in rest), *found], [*(f.name for f in rest), "unit", "signatures"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rest)
    return vectors.mapInArrow(run, f"{fields}, unit binary, signatures array<long>")


def compare(units: np.ndarray, signatures: np.ndarray, table: int, part: np.ndarray, least_cosine: float) -> np.ndarray:
    """Which vectors of a group are links: close, in different parts if there are two, and not together in an earlier
    table, which counts them already."""
    close = units @ units.T >= least_cosine
    np.fill_diagonal(close, False)
    if part[0] != part[-1]:
        close &= part[:, None] != part
    a, b = np.nonzero(close)
    for start in range(0, len(a), 1_000_000):
        x, y = a[start : start + 1_000_000], b[start : start + 1_000_000]
        met = np.any(signatures[x, :table] == signatures[y, :table], axis=1)
        close[x[met], y[met]] = False
    return close


def spanning(close: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pairs that connect all that the links connect: one less than the members of each component."""
    rest = np.ones(len(close), bool)
    for first in range(len(close)):
        waiting = [first] if rest[first] else []
        rest[first] = False
        while waiting:
            one = waiting.pop()
            found = np.flatnonzero(close[one] & rest).tolist()
            rest[found] = False
            waiting += found
            yield from ((one, other) for other in found)


def links(nodes: DataFrame, tables: int, least_cosine: float) -> DataFrame:
    """For each node ``a`` of a link, rows with ``b`` equal to ``a`` whose ``linked`` add up to the vectors linked to it,
    and rows with other nodes ``b`` that connect what the links connect."""
    dealt = nodes.select("node", "space", F.posexplode("signatures").alias("table", "signature"))
    bucket = ["space", "table", "signature"]
    shared = dealt.groupBy(bucket).agg(F.count("*").alias("members")).filter("members > 1")
    meetings = dealt.join(shared, bucket).withColumn("parts", F.ceil(F.col("members") / PART_VECTORS))
    own = F.pmod(F.xxhash64("node"), F.col("parts"))
    # Each part meets itself and every other part.
    meetings = meetings.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    group = [*bucket, "low", "high"]
    meetings = meetings.select("node", *bucket, "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    together = meetings.join(nodes.select("node", "weight", "unit", "signatures"), "node").repartition(*group).sortWithinPartitions(*group, "own")
    together = together.select(*group, "own", "node", "weight", "unit", "signatures")

    def found(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        key, own, node, weight = (np.stack([c.to_numpy() for c in rows.columns[a:b]]).astype(np.int64) for a, b in ((0, 5), (5, 6), (6, 7), (7, 8)))
        own, node, weight = own[0], node[0], weight[0]
        starts = np.flatnonzero(np.any(np.diff(key, axis=1, prepend=key[:, :1] - 1) != 0, axis=0))
        for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(node)], strict=True):
            if end - start < 2:
                continue
            part = rows.slice(start, end - start)
            units = np.frombuffer(b"".join(part.column("unit").to_pylist()), np.float64).reshape(end - start, -1)
            signatures = part.column("signatures").combine_chunks().flatten().to_numpy().reshape(end - start, tables)
            close = compare(units, signatures, int(key[1, start]), own[start:end], least_cosine)
            linked = close @ weight[start:end]
            hit = np.flatnonzero(linked)
            if len(hit):
                ids = node[start:end]
                a, b = ids[np.array(list(spanning(close)))].T
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in ((ids[hit], a), (ids[hit], b), (linked[hit], 0 * a))], ["a", "b", "linked"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the last group so far, which may go on in the next batch
        for batch in with_end(batches):
            if batch is None:
                if held is not None:
                    yield from found(held)
                return
            table = pa.Table.from_batches([batch])
            held = pa.concat_tables([held, table]) if held is not None else table
            last = [held.column(c)[-1].as_py() for c in group]
            key = np.stack([held.column(c).to_numpy() for c in group])
            ended = int(np.argmax(np.all(key == np.array(last)[:, None], axis=0)))
            if ended:
                yield from found(held.slice(0, ended))
                held = held.slice(ended)

    return together.mapInArrow(run, "a long, b long, linked long")


def near_duplicates(vectors: DataFrame, least_cosine: float, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """Links of every vector to those with the same label and a cosine of ``least_cosine`` or more.

    Returns a row for each vector: ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id`` (the smallest
    id that links lead to, its own included) and ``kept``, true where both ids are equal. Vectors that are null, empty,
    zero or hold null or non-finite components, vectors without a label or an id and those of different lengths link with
    nothing. Rows that repeat an id are vectors of their own. Other columns are ignored.
    """
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).alias("vector"), F.col(label).alias("label"))
    # Two hashes name a vector among those of its label and length; vectors of different spaces are never compared.
    first = F.xxhash64("label", F.size("vector"), "vector")
    names = [F.xxhash64("label", F.size("vector")).alias("space"), first.alias("name"), F.xxhash64(first, "vector").alias("name2")]
    takes_part = usable(F.col("vector")) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    equal = rows.filter(takes_part).select("vec_id", "vector", *names).groupBy("space", "name", "name2")
    distinct = kept(equal.agg(F.min("vec_id").alias("node"), F.count("*").alias("weight"), F.first("vector").alias("vector")))
    largest = distinct.groupBy("space").agg(F.count("*").alias("n")).agg(F.max("n")).first()[0]
    planes, tables = tables_for(largest or 0, least_cosine)
    nodes = kept(with_signatures(distinct.select("node", "weight", "space", "vector"), planes, tables))
    found = kept(links(nodes, tables, least_cosine))

    counts = found.filter("a = b").groupBy(F.col("a").alias("node")).agg(F.sum("linked").alias("linked"))
    components = connected_components(found.filter("a <> b").select("a", "b"))
    linked = distinct.join(counts, "node", "left").join(components, "node", "left").select(
        "space", "name", "name2",
        (F.coalesce("linked", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"),
    ).filter("n_links > 0")
    named = rows.select("vec_id", *(F.when(takes_part, n).alias(c) for n, c in zip(names, ("space", "name", "name2"), strict=True)))
    return named.join(linked, ["space", "name", "name2"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    ).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
