"""Merkle manifest of a dataset: a digest that changes with any row, and for each row a short proof that it belongs.

Every row is a leaf. The leaves of a group form a tree in which each run of sixteen neighbours has one parent, and the
tops of the groups form one more tree, whose top is the root. The nodes of a tree are kept in a log in the order in which
they are completed: a parent follows its last child. A node's place in the log follows from its level and number alone,
so builders that take aligned ranges of leaves write their parts without knowing of each other, and the siblings of a
proof are found by address.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from hashlib import sha256
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtlens.llm.bpe import without
from courtlens.llm.storage import kept

CHILDREN = 16
#: Levels that a builder completes: it takes 16 ** 3 nodes.
LEVELS = 3
DIGEST_CHARS = 64
STEPS = "array<struct<place: int, siblings: string>>"
LOG = "_tree long, _chunk long, _leaves long, _level int, _index long, _position long, _digest string"


def leaf_digest(*columns: Column) -> Column:
    """SHA-256 of a row's values in hexadecimal digits: each value as its length in bytes, a colon and its text, or ``-``
    for null. Lengths keep values apart, so no two different rows have the same input."""
    values = [c.cast("string") for c in columns]
    framed = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*framed), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to; the leaf belongs to the dataset if this is the dataset's root."""

    def parent(digest: Column, step: Column) -> Column:
        before = step["place"] * DIGEST_CHARS
        return F.sha2(F.concat(F.substring(step["siblings"], F.lit(1), before), digest, F.substring(step["siblings"], before + 1, F.lit(CHILDREN * DIGEST_CHARS))), 256)

    return F.aggregate(proof, leaf, parent)


def width(level: int, leaves: int) -> int:
    """Number of nodes at a level of a tree."""
    return -(-leaves // CHILDREN**level)


def position(level: int, index: int, leaves: int) -> int:
    """Place of a node in the log of its tree.

    The node is written ``level`` places after its last leaf. Before that leaf stand the earlier leaves and, at each
    level, the parents of the runs that these fill.
    """
    last = min((index + 1) * CHILDREN**level, leaves) - 1
    place, full = last + level, last // CHILDREN
    while full:
        place, full = place + full, full // CHILDREN
    return place


def completed(digests: list[str], index: int, level: int, leaves: int) -> Iterator[tuple[int, int, str]]:
    """Level, number and digest of the given neighbours, the first of which has number ``index``, and of all nodes above
    them up to ``LEVELS`` levels, in the order in which they are completed."""
    runs: list[list[str]] = [[] for _ in range(LEVELS + 1)]
    for first, digest in enumerate(digests, index):
        node = first
        for up, run in enumerate(runs):
            yield level + up, node, digest
            run.append(digest)
            nodes = width(level + up, leaves)
            if up == LEVELS or nodes == 1 or len(run) < CHILDREN and node < nodes - 1:
                break
            digest, node = sha256("".join(run).encode()).hexdigest(), node // CHILDREN
            run.clear()


def build_from(level: int) -> Callable[[pa.Table], pa.Table]:
    """Function that writes the part of a log above one aligned range of nodes at a level."""

    def run(nodes: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("_index")
        first = {name: nodes.column(name)[0].as_py() for name in nodes.column_names}
        rows = list(completed(nodes.column("_digest").to_pylist(), first["_index"], level, first["_leaves"]))
        levels, numbers, digests = zip(*rows, strict=True)
        places = [position(up, i, first["_leaves"]) for up, i, _ in rows]
        same = {name: np.full(len(rows), first[name]) for name in ("_tree", "_chunk", "_leaves")}
        return pa.table(same | {"_level": pa.array(levels, pa.int32()), "_index": numbers, "_position": places, "_digest": digests})

    return run


def write_log(nodes: DataFrame, folder: str) -> list[DataFrame]:
    """Write the logs of all trees, and return them in parts of ``LEVELS`` levels, from the leaves up.

    ``nodes`` has the leaves: ``_tree``, ``_index`` (from 0 in each tree), ``_leaves`` (of the tree) and ``_digest``.
    """
    parts: list[DataFrame] = []
    largest = nodes.agg(F.max("_leaves")).first()[0] or 0
    while not parts or largest > CHILDREN ** (len(parts) * LEVELS):
        level = len(parts) * LEVELS
        if parts:
            nodes = parts[-1].filter((F.col("_level") == level) & (F.col("_leaves") > CHILDREN**level))
        ranges = nodes.select("_tree", F.expr(f"_index div {CHILDREN**LEVELS}").alias("_chunk"), "_leaves", "_index", "_digest")
        log = ranges.groupBy("_tree", "_chunk").applyInArrow(build_from(level), LOG)
        log.write.parquet(f"{folder}/levels-{level}")
        parts.append(nodes.sparkSession.read.parquet(f"{folder}/levels-{level}"))
    return parts


def tops(parts: list[DataFrame]) -> DataFrame:
    """``_tree``, ``_leaves`` and ``_digest`` of the top of each tree."""
    found = [p.filter(F.pow(F.lit(float(CHILDREN)), "_level") >= F.col("_leaves")).select("_tree", "_leaves", "_digest") for p in parts]
    return reduce(DataFrame.union, found)


def extract_proofs(nodes: DataFrame, parts: list[DataFrame], above: DataFrame) -> DataFrame:
    """Add ``_proof`` to the leaves: the steps to the top of their tree and then those that ``above`` has for the tree.

    ``above`` has ``_tree`` and ``_proof``. A leaf's siblings lie in the part of the log that holds its range, but for a
    few steps that the whole range shares; these come from the part above.
    """
    above = above.select("_tree", F.lit(0).cast("long").alias("_chunk"), "_proof")
    for part in range(len(parts) - 1, -1, -1):
        level = part * LEVELS
        log = parts[part]
        at = nodes if part == 0 else log.filter(F.col("_level") == level).select("_tree", "_index", "_leaves")
        at = at.withColumn("_chunk", F.expr(f"_index div {CHILDREN**LEVELS}"))
        # Trees that end in this part go on with the steps given for the tree, larger ones with those from the part above.
        shared = above if part == len(parts) - 1 else above.union(higher)
        known = log.select("_tree", "_chunk", "_position", "_digest", F.lit(None).cast(STEPS).alias("_proof")).union(
            shared.select("_tree", "_chunk", F.lit(None).cast("long"), F.lit(None).cast("string"), "_proof"))
        schema = T.StructType([*at.schema, T.StructField("_proof", T.DataType.fromDDL(STEPS))])
        found = at.groupBy("_tree", "_chunk").cogroup(known.groupBy("_tree", "_chunk")).applyInArrow(steps_of(level), schema)
        if part:
            higher = found.select("_tree", F.col("_index").alias("_chunk"), "_proof")
    return found


def steps_of(level: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Function that adds the proofs of the nodes at a level, for one range of them and its part of the log."""

    def run(nodes: pa.Table, known: pa.Table) -> pa.Table:
        if not nodes.num_rows:
            return nodes.append_column("_proof", pa.nulls(0, known.schema.field("_proof").type))
        leaves = nodes.column("_leaves")[0].as_py()
        digests = dict(zip(known.column("_position").to_pylist(), known.column("_digest").to_pylist(), strict=True))
        # Of several lists of steps the longest is from the part above; it already ends with the steps of the tree.
        shared = max((s for s in known.column("_proof").to_pylist() if s is not None), key=len, default=[])
        index = nodes.column("_index").to_numpy()
        places, siblings, at = [], [], index
        for up in range(level, level + LEVELS):
            if width(up, leaves) == 1:
                break
            others = {}
            for first in np.unique(at - at % CHILDREN).tolist():
                run = [digests[position(up, i, leaves)] for i in range(first, min(first + CHILDREN, width(up, leaves)))]
                others |= {first + i: "".join(run[:i] + run[i + 1 :]) for i in range(len(run))}
            places.append(at % CHILDREN)
            siblings.append([others[i] for i in at.tolist()])
            at = at // CHILDREN
        places += [np.full(len(index), s["place"]) for s in shared]
        siblings += [repeat(s["siblings"], len(index)) for s in shared]
        depth = len(places)
        flat = [pa.array(np.stack(places, 1).ravel() if depth else [], pa.int32()), pa.array(list(chain.from_iterable(zip(*siblings, strict=True))), pa.string())]
        steps = pa.StructArray.from_arrays(flat, ["place", "siblings"])
        return nodes.append_column("_proof", pa.ListArray.from_arrays(pa.array(np.arange(len(index) + 1) * depth, pa.int32()), steps))

    return run


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Add ``_number``, each row's place in the order, from 0."""
    placed = kept(rows.orderBy(*order).withColumn("_place", F.monotonically_increasing_id()))
    placed = placed.select("*", F.shiftright("_place", 33).alias("_task"), F.col("_place").bitwiseAND(F.lit(2**33 - 1)).alias("_in_task"))
    sizes = placed.groupBy("_task").agg(F.count("*").alias("_rows"))
    before = sizes.select("_task", (F.sum("_rows").over(W.orderBy("_task")) - F.col("_rows")).alias("_before"))
    # One row for each task of the sort.
    return placed.join(F.broadcast(before), "_task").withColumn("_number", F.col("_before") + F.col("_in_task")).drop("_task", "_in_task", "_before", "_place")


def with_proofs(rows: DataFrame, folder: str, leaf: str = "leaf", group: str = "source", order: str = "doc_id") -> DataFrame:
    """Write the manifest's logs to new folders in ``folder``, and add ``subroot``, ``root`` and ``proof`` to each row.

    ``leaf`` names the column with the row's digest. Rows of a group are leaves in ascending order; nulls come first, and
    rows that repeat an ``order`` value follow by digest. Rows without a group are a group of their own. ``proof`` has a
    step for each level: the digests of the other nodes in the run, joined, and the ``place`` among them. Other columns
    stay; those named like the new ones are replaced. An empty table gives an empty table.
    """
    rest = without(rows, "subroot", "root", "proof").names
    # Sorting reads its input twice.
    row_numbers = numbered(kept(rows.select(*(f"`{c}`" for c in rest))), f"`{group}`", f"`{order}`", f"`{leaf}`")
    groups = kept(row_numbers.groupBy(F.col(f"`{group}`").alias("_group")).agg(F.min("_number").alias("_tree"), F.count("*").alias("_leaves")))
    leaves = row_numbers.join(groups, F.col(f"`{group}`").eqNullSafe(F.col("_group"))).withColumn("_index", F.col("_number") - F.col("_tree")).drop("_number", "_group")
    parts = write_log(leaves.select("_tree", "_index", "_leaves", F.col(f"`{leaf}`").alias("_digest")), f"{folder}/rows")

    # Groups are numbered by their first rows, which follow the order of the groups.
    subroots = numbered(tops(parts).select(F.col("_tree").alias("_group"), "_digest"), "_group")
    subroots = subroots.select("_group", "_digest", F.lit(0).cast("long").alias("_tree"), F.col("_number").alias("_index"), F.lit(groups.count()).cast("long").alias("_leaves"))
    group_parts = write_log(subroots, f"{folder}/groups")
    root = tops(group_parts).first()
    no_steps = rows.sparkSession.range(1).select(F.lit(0).cast("long").alias("_tree"), F.array().cast(STEPS).alias("_proof"))
    in_groups = kept(extract_proofs(subroots, group_parts, no_steps).select(F.col("_group").alias("_tree"), F.col("_digest").alias("subroot"), "_proof"))

    leaves = leaves.join(in_groups.select("_tree", "subroot"), "_tree")
    proven = extract_proofs(leaves, parts, in_groups.select("_tree", "_proof"))
    root_digest = F.lit(root["_digest"] if root else None).cast("string")
    return proven.select(*(f"`{c}`" for c in rest), "subroot", root_digest.alias("root"), F.col("_proof").alias("proof"))
