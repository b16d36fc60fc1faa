"""Approximate nearest neighbours by an inverted index with adaptive dimension scans.

Vectors are sorted into lists by their nearest centroid. A query scans the lists with the nearest centroids, as many as
sampled queries need to meet their neighbours: few if the vectors form clusters, most if they do not. Vectors are
rotated at random, so that the first dimensions tell what the full distance is likely to be: after each block of columns
a hypothesis test drops the candidates that are almost surely farther than the best found so far.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

#: Rows that the centroids are fitted to, at most; all rows are indexed.
FITTED_ROWS = 20_000
MOST_LISTS = 2_000
#: Share of the true neighbours that the scanned lists must hold, and the queries that it is measured on, at most.
LISTED_NEIGHBOURS = 0.97
MEASURED_QUERIES = 500
#: Vectors that one task holds at once; larger lists are split. Queries pass by them in batches.
BLOCK_ROWS = 20_000
#: Columns added between two tests, and how many deviations from its expectation a candidate gets before it is dropped.
COLUMNS = 16
DEVIATIONS = 2.1


def usable(vector: Column) -> Column:
    """Not null, all components finite, and not all zero."""
    fine = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.coalesce(fine & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] - 2 * a @ b.T + (b * b).sum(1), 0)


def fit_centroids(sample: np.ndarray, lists: int, rounds: int = 8) -> np.ndarray:
    """Centroids by k-means, started from rows spread over the sample."""
    centroids = np.unique(sample, axis=0)
    centroids = centroids[np.random.default_rng(0).permutation(len(centroids))[:lists]]
    for _ in range(rounds):
        nearest = squared_distances(sample, centroids).argmin(1)
        order = np.argsort(nearest, kind="stable")
        used, starts = np.unique(nearest[order], return_index=True)
        centroids[used] = np.add.reduceat(sample[order], starts) / np.diff([*starts, len(sample)])[:, None]
    return centroids


def lists_needed(queries: np.ndarray, query_ids: np.ndarray, sample: np.ndarray, ids: np.ndarray, centroids: np.ndarray, k: int) -> int:
    """How many of its nearest lists a query must scan to meet LISTED_NEIGHBOURS of its ``k`` nearest vectors in the sample.

    In the whole table the neighbours are closer than in a sample, and so are their lists.
    """
    own = np.concatenate([squared_distances(sample[i : i + 1000], centroids).argmin(1) for i in range(0, len(sample), 1000)])
    places = []
    for query, one in zip(queries, query_ids, strict=True):
        others = np.flatnonzero(ids != one)
        near = others[np.argsort(((sample[others] - query) ** 2).sum(1), kind="stable")[:k]]
        order = np.argsort(squared_distances(query[None], centroids)[0])
        places.append(np.argsort(order)[own[near]])
    places = np.sort(np.concatenate(places)) if places else np.array([], int)
    return int(places[ceil(len(places) * LISTED_NEIGHBOURS) - 1]) + 1 if len(places) else 1


def rotation(size: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(1).standard_normal((size, size)))[0]


def scan(query: np.ndarray, turned_query: np.ndarray, alive: np.ndarray, vectors: np.ndarray, columns: np.ndarray, k: int) -> np.ndarray:
    """Which of the vectors at the positions ``alive`` may be among the ``k`` nearest; there are ``k`` at least, or all.

    ``columns`` are the rotated vectors, transposed.
    """
    size, partial, limit = len(query), np.zeros(len(alive)), np.inf
    for start in range(0, size, COLUMNS):
        end = min(start + COLUMNS, size)
        partial = partial + ((columns[start:end, alive] - turned_query[start:end, None]) ** 2).sum(0)
        if len(alive) <= k or end == size:
            break
        best = alive[np.argpartition(partial, k - 1)[:k]]
        limit = min(limit, ((vectors[best] - query) ** 2).sum(1).max())
        near = partial * size / end <= limit * (1 + DEVIATIONS / end**0.5) ** 2 + 1e-9
        near[np.searchsorted(alive, best)] = True
        alive, partial = alive[near], partial[near]
    return alive


def compare(k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The ``k`` nearest vectors of each query among those of its list and part, whose vectors come before their queries."""

    def search(own: np.ndarray, vectors: np.ndarray, columns: np.ndarray, ids: np.ndarray, queries: np.ndarray) -> pa.RecordBatch:
        found = []
        for one, query, turned in zip(ids, queries, queries @ rotation(queries.shape[1]), strict=True):
            near = scan(query, turned, np.flatnonzero(own != one), vectors, columns, k)
            score = np.sqrt(((vectors[near] - query) ** 2).sum(1))
            best = np.lexsort((own[near], score))[:k]
            found.append((np.full(len(best), one), own[near][best], score[best]))
        query_id, vec_id, score = (np.concatenate(x) for x in zip(*found, strict=True))
        return pa.RecordBatch.from_arrays([pa.array(query_id, pa.int64()), pa.array(vec_id, pa.int64()), pa.array(score, pa.float64())], ["query_id", "vec_id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, held, ready = None, [], None
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(int) for c in ("list", "part", "asks")])
            starts = np.flatnonzero(np.any(np.diff(keys) != 0, axis=0)) + 1
            for start, end in pairwise([0, *starts.tolist(), len(batch)] if len(batch) else []):
                rows = batch.slice(start, end - start)
                ids, vectors = rows.column("id").to_numpy(), matrix(rows.column("vector"))
                if place != (place := tuple(keys[:2, start])):
                    held, ready = [], None
                if not keys[2, start]:
                    held.append((ids, vectors))
                    continue
                if ready is None:
                    own, stored = (np.concatenate(x) for x in zip(*held, strict=True))
                    held, ready = [], (own, stored, np.ascontiguousarray((stored @ rotation(stored.shape[1])).T))
                yield search(*ready, ids, vectors)

    return run


def nearest(vectors: DataFrame, is_query: Column, k: int, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """The ``k`` nearest vectors of each query but itself: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    The score is the Euclidean distance of the original vectors in double precision; ties go to the smaller id. Vectors
    that are null, zero, or hold null or non-finite components take no part, nor do those without an id or of another
    length than most. Other columns are ignored. Repeated rows are candidates of their own, but an id asks once, with its
    smallest vector, and is no neighbour of itself.
    """
    spark = vectors.sparkSession
    rows = vectors.filter(usable(F.col(embedding)) & F.col(vec_id).isNotNull()).select(
        F.col(vec_id).cast("long").alias("id"), F.col(embedding).cast("array<double>").alias("vector"), is_query.alias("asks")
    )
    empty = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sizes = rows.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"), F.count_if("asks").alias("asking")).orderBy(F.desc("n"), "size").first()
    if sizes is None:
        return empty
    rows = rows.filter(F.size("vector") == sizes["size"])

    def sampled(rows: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
        table = rows.orderBy(F.xxhash64("id"), "id").limit(most).select("id", "vector").toArrow()
        return matrix(table.column("vector").combine_chunks()), table.column("id").to_numpy()

    sample, sample_ids = sampled(rows, FITTED_ROWS)
    centroids = fit_centroids(sample, min(MOST_LISTS, isqrt(sizes["n"]) + 1))
    needed = lists_needed(*sampled(rows.filter("asks"), MEASURED_QUERIES), sample, sample_ids, centroids, k) if sizes["asking"] else 1

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                own = squared_distances(matrix(part.column("vector")), centroids).argmin(1)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(own, pa.int32())], ["id", "vector", "asks", "list"])

    listed = rows.mapInArrow(assign, "id long, vector array<double>, asks boolean, list int")
    found = {r["list"]: r["count"] for r in listed.groupBy("list").count().collect()}  # one row per list
    members = np.array([found.get(i, 0) for i in range(len(centroids))])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The nearest lists of each query: as many as needed, and more if those hold too few vectors."""
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                order = np.argsort(squared_distances(matrix(part.column("vector")), centroids), axis=1)
                others = np.cumsum(members[order], axis=1) - part.column("copies").to_numpy()[:, None]
                enough = (others < k).sum(1) + 1
                lists = [o[: max(n, needed)].tolist() for o, n in zip(order, enough.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns[:2], pa.array(lists, pa.list_(pa.int32()))], ["id", "vector", "lists"])

    parts = F.array(*(F.lit(ceil(n / BLOCK_ROWS)) for n in members.tolist()))
    stored = listed.select("id", "vector", F.lit(False).alias("asks"), "list")
    stored = stored.withColumn("part", F.pmod(F.xxhash64("id"), F.get(parts, "list")).cast("int"))
    once = rows.filter("asks").groupBy("id").agg(F.min("vector").alias("vector"), F.count("*").alias("copies"))
    chosen = once.mapInArrow(choose, "id long, vector array<double>, lists array<int>")
    asking = chosen.select("id", "vector", F.lit(True).alias("asks"), F.explode("lists").alias("list")).filter(F.get(parts, "list") > 0)
    asking = asking.withColumn("part", F.explode(F.sequence(F.lit(0), F.get(parts, "list") - 1)))

    together = stored.union(asking.select(stored.columns)).repartition("list", "part").sortWithinPartitions("list", "part", "asks")
    found = together.mapInArrow(compare(k), "query_id long, vec_id long, score double")
    rank = F.row_number().over(W.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
