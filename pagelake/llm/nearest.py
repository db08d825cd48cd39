"""Exact top-k search by inner product with a pivot-distance index.

Vectors get one extra component that makes them all equally long; the vector
with the largest inner product is then the nearest one, and distances obey the
triangle inequality. Each vector is keyed by its nearest pivot and its distance
to it, which puts it into an annulus around that pivot. An annulus whose
distances to a pivot lie far from the query's own distance to that pivot cannot
hold a near vector.

A search runs in two rounds. Every query first visits its most promising annuli,
until these hold more vectors than it needs; the k-th score found there is a
floor. It then visits exactly the annuli whose bound reaches the floor. Pivots,
annulus bounds and counts are of fixed number and known to every task; vectors
and queries meet by shuffle, in blocks of bounded size, so one crowded annulus
spreads over many tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagelake.sources.lake import shared_root

PIVOTS = 48
#: Vectors, chosen by a hash of their id, that the pivots are fitted on.
PIVOT_SAMPLE = 4_000
ANNULI = 24
#: Vectors of one annulus, and queries, that meet in one task.
BLOCK = 8_192
_HITS = "query_id long, vec_id long, score long"


def matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; missing trailing components are zero."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def whole_vectors(table: DataFrame, vector: Column) -> DataFrame:
    """vec_id and v: components x as floor(256 * x), without vectors that are null or hold a null, NaN or infinite component.

    Rows that repeat a vec_id count once, with the smallest vector.
    """
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    steps = F.transform(vector, lambda x: F.floor(x.cast("double") * 256))
    return (
        table.where(F.col("vec_id").isNotNull() & vector.isNotNull() & finite)
        .select(F.col("vec_id").cast("long").alias("vec_id"), steps.alias("v"))
        .groupBy("vec_id")
        .agg(F.min("v").alias("v"))
    )


@dataclass(frozen=True)
class PivotIndex:
    """Pivots and, per annulus in use, its pivot, distance range and number of vectors."""

    width: int
    longest: float
    pivots: np.ndarray
    pivot: np.ndarray
    nearest: np.ndarray
    farthest: np.ndarray
    vectors: np.ndarray

    def lengthened(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.longest - (vectors**2).sum(1), 0))
        return np.hstack([vectors, rest[:, None]])

    def place(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest pivot of each vector, and the distance to it."""
        distances = _distances(self.lengthened(vectors), self.pivots)
        best = distances.argmin(1)
        return best, distances[np.arange(len(best)), best]

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Per query and annulus, a score that no vector in it exceeds."""
        own = _distances(np.hstack([queries, np.zeros((len(queries), 1))]), self.pivots)[:, self.pivot]
        gap = np.maximum(np.maximum(own - self.farthest, self.nearest - own), 0)
        total = (queries**2).sum(1)[:, None] + self.longest
        return (total - gap**2) / 2 + 1e-9 * total + 1e-3  # rounding never hides a vector


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T, 0))


def choose_pivots(sample: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Centres of the sample: far-apart vectors first, then a few rounds of k-means."""
    centres = [sample[0]]
    away = _distances(sample, sample[:1])[:, 0]
    while len(centres) < min(count, len(sample)) and away.max() > 0:
        centres.append(sample[away.argmax()])
        away = np.minimum(away, _distances(sample, centres[-1][None])[:, 0])
    pivots = np.array(centres)
    for _ in range(5):
        own = _distances(sample, pivots).argmin(1)
        pivots = np.array([sample[own == k].mean(0) if (own == k).any() else pivots[k] for k in range(len(pivots))])
    return pivots


def build(vectors: DataFrame) -> tuple[PivotIndex | None, DataFrame]:
    """The index, and the vectors with their annulus number in ``cell``; every vector is indexed."""
    length = F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    width, longest, rows = vectors.agg(F.max(F.size("v")), F.max(length), F.count(F.lit(1))).first()
    if not rows:
        return None, vectors.withColumn("cell", F.lit(0))
    near = F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) * F.lit(rows) <= 1_000_000 * PIVOT_SAMPLE
    sample = sorted((r["vec_id"], r["v"]) for r in vectors.where(near).collect()) or [tuple(vectors.first())]
    none = np.zeros(0)
    index = PivotIndex(width, longest, none, none, none, none, none)
    whole = matrix(pa.array([v for _, v in sample], pa.list_(pa.int64())), width)
    index = PivotIndex(width, longest, choose_pivots(index.lengthened(whole)), none, none, none, none)
    step = 2 * np.sqrt(longest) / ANNULI or 1.0  # no two vectors of equal length are farther apart than twice that length

    @F.arrow_udf("cell int, away double")
    def placed(v: pa.Array) -> pa.Array:
        pivot, away = index.place(matrix(v, width))
        cell = pivot * (ANNULI + 1) + np.minimum(away / step, ANNULI).astype(int)
        return pa.StructArray.from_arrays([pa.array(cell, pa.int32()), pa.array(away)], ["cell", "away"])

    keyed = vectors.withColumn("at", placed("v")).select("vec_id", "v", "at.cell", "at.away").checkpoint()
    cells = sorted(keyed.groupBy("cell").agg(F.min("away"), F.max("away"), F.count(F.lit(1))).collect())
    cell, nearest, farthest, count = (np.array(x) for x in zip(*cells))
    numbers = F.create_map(*[F.lit(x) for i, c in enumerate(cell.tolist()) for x in (c, i)])
    index = PivotIndex(width, longest, index.pivots, cell // (ANNULI + 1), nearest, farthest, count)
    return index, keyed.select("vec_id", "v", numbers[F.col("cell")].alias("cell"))


def best_hits(query_ids: np.ndarray, queries: np.ndarray, vec_ids: np.ndarray, vectors: np.ndarray, k: int) -> list[np.ndarray]:
    """Query id, vec id and score of each query's k best vectors of a block, ties to the smaller id."""
    exact = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * max(1, queries.shape[1]) < 2**53
    scores = queries @ vectors.T if exact else queries.astype(np.int64) @ vectors.astype(np.int64).T
    own = query_ids[:, None] == vec_ids
    scores = np.where(own, np.iinfo(np.int64).min if not exact else -np.inf, scores)
    if scores.shape[1] > k:
        floor = np.partition(scores, scores.shape[1] - k, axis=1)[:, scores.shape[1] - k]
        row, column = np.nonzero((scores >= floor[:, None]) & ~own)
    else:
        row, column = np.nonzero(~own)
    order = np.lexsort((vec_ids[column], -scores[row, column], row))
    row, column = row[order], column[order]
    first = np.searchsorted(row, row, side="left")
    keep = np.arange(len(row)) - first < k
    row, column = row[keep], column[keep]
    return [query_ids[row], vec_ids[column], scores[row, column].astype(np.int64)]


def visit(queries: DataFrame, vectors: DataFrame, index: PivotIndex, k: int, query_count: int) -> DataFrame:
    """Best hits of each query in each annulus of its ``cells``."""
    blocks = F.array(*[F.lit(int(-(-n // BLOCK))) for n in index.vectors])
    parts = -(-query_count // BLOCK)
    asked = queries.select(
        F.col("vec_id").alias("query_id"), F.col("v").alias("wanted"), F.explode("cells").alias("cell"),
        F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias("part"),
    ).withColumn("block", F.explode(F.sequence(F.lit(0), blocks[F.col("cell")] - 1)))
    stored = vectors.withColumn("block", F.pmod(F.xxhash64("vec_id"), blocks[F.col("cell")]).cast("int")).withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    )
    width = index.width

    def meet(asking: pa.Table, held: pa.Table) -> pa.Table:
        if not len(asking) or not len(held):
            found = [np.zeros(0, np.int64)] * 3
        else:
            ids = held["vec_id"].to_numpy()
            known = matrix(held["v"], width)
            query_ids, wanted = asking["query_id"].to_numpy(), matrix(asking["wanted"], width)
            pieces = [best_hits(query_ids[i : i + 256], wanted[i : i + 256], ids, known, k) for i in range(0, len(wanted), 256)]
            found = [np.concatenate(x) for x in zip(*pieces)]
        return pa.table(found, names=["query_id", "vec_id", "score"])

    keys = ["cell", "block", "part"]
    return asked.groupBy(*keys).cogroup(stored.groupBy(*keys)).applyInArrow(meet, _HITS)


def top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of each query's k best other vectors.

    ``vectors`` has vec_id and v (whole numbers); ``is_query`` picks the queries
    among them. Ties go to the smaller vec_id; a query with fewer than k other
    vectors gets them all.
    """
    shared_root(vectors.sparkSession)
    index, keyed = build(vectors.checkpoint())
    if index is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    queries = keyed.where(is_query).select("vec_id", "v")
    count = max(1, queries.count())

    @F.arrow_udf("array<int>")
    def first_cells(v: pa.Array) -> pa.Array:
        order = np.argsort(-index.bounds(matrix(v, index.width)), axis=1, kind="stable")
        enough = (np.cumsum(index.vectors[order], axis=1) - index.vectors[order]) <= k
        return pa.array([cells[take].tolist() for cells, take in zip(order, enough)], pa.list_(pa.int32()))

    @F.arrow_udf("array<int>")
    def other_cells(v: pa.Array, seen: pa.Array, floor: pa.Array) -> pa.Array:
        reach = index.bounds(matrix(v, index.width)) >= floor.to_numpy(zero_copy_only=False)[:, None]
        return pa.array([sorted({*np.flatnonzero(x).tolist()} - {*s}) for x, s in zip(reach, seen.to_pylist())], pa.list_(pa.int32()))

    begun = queries.withColumn("cells", first_cells("v"))
    first = ranked(visit(begun, keyed, index, k, count), k).checkpoint()
    floors = first.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("floor"))
    lowest = F.coalesce(F.col("floor").cast("double"), F.lit(float("-inf")))
    rest = begun.join(floors, "vec_id", "left").withColumn("cells", other_cells("v", "cells", lowest))
    return ranked(first.drop("rank").unionByName(visit(rest, keyed, index, k, count)), k)


def ranked(hits: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
