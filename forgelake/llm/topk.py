"""Exact top-k inner products over a pivot-distance index.

Integer vectors get one more coordinate that gives all the same length, so
that the largest inner products are the smallest distances.  Each vector is
keyed by its nearest pivot and the distance to it, and blocks of neighbours
in that order are stored together.  A block of queries first searches the
annulus nearest to it, which bounds how far its results can be; only blocks
that the triangle inequality leaves within that radius are sent to it, nearest
annuli first, and the search stops where the rest is ruled out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgelake.llm.common import written

BLOCK_ROWS = 2048
RESULT = "query_id long, rank int, vec_id long, score long"


def scaled(embedding: Column, factor: int = 64) -> Column:
    """Components as ``floor(factor * x)``, at most a long; null if the vector or a component is null or not finite."""
    value = embedding.cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite & (F.size(value) > 0), F.transform(value, lambda x: F.floor(F.lit(factor) * x)))


def _matrix(column) -> np.ndarray:
    rows = len(column)
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(rows, -1) if rows else np.zeros((0, 0), np.int64)


def _lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    rest = np.sqrt(np.maximum(longest - (vectors ** 2).sum(axis=1), 0))
    return np.column_stack([vectors, rest])


def _stored(longest: float) -> str:
    """Type of stored components, given the largest squared length."""
    return "<i4" if longest < 2.0 ** 60 else "<i8"


def _exact(longest: float) -> type:
    """A float type that holds every inner product exactly, as none exceeds the largest squared length."""
    return np.float64 if longest < 2.0 ** 52 else np.longdouble


def _distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    square = (points ** 2).sum(axis=1)[:, None] + (pivots ** 2).sum(axis=1) - 2 * points @ pivots.T
    return np.sqrt(np.maximum(square, 0))


def choose_pivots(sample: np.ndarray, count: int, rounds: int = 5) -> np.ndarray:
    """Cluster centres of a sample of points."""
    pivots = np.unique(sample, axis=0)
    pivots = pivots[np.linspace(0, len(pivots) - 1, min(count, len(pivots))).astype(int)]
    for _ in range(rounds):
        nearest = _distances(sample, pivots).argmin(axis=1)
        pivots = np.array([sample[nearest == i].mean(axis=0) if (nearest == i).any() else p for i, p in enumerate(pivots)])
    return pivots


def _blocks(rows: DataFrame, pivots: np.ndarray, longest: float) -> DataFrame:
    """Key ``rows`` (``vec_id``, ``v``) by pivot and distance and store neighbours in blocks.

    Columns: ``block``, ``pivot``, ``near`` and ``far`` (distances), ``ids``,
    ``vectors`` and ``distances``, the latter three as bytes.
    """

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                away = _distances(_lifted(_matrix(batch.column("v")), longest), pivots)
                nearest = away.argmin(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(nearest, pa.int32()), pa.array(away[np.arange(len(away)), nearest])],
                    ["vec_id", "v", "pivot", "distance"])

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pivot = batch.column("pivot").to_numpy()
            cuts = np.flatnonzero(np.diff(pivot)) + 1
            edges = sorted({0, len(pivot), *cuts.tolist(), *range(0, len(pivot), BLOCK_ROWS)})
            for a, b in zip(edges, edges[1:], strict=False):
                part = batch.slice(a, b - a)
                away = part.column("distance").to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([int(pivot[a])], pa.int32()), pa.array([away[0]]), pa.array([away[-1]]),
                     pa.array([part.column("vec_id").to_numpy().tobytes()], pa.binary()),
                     pa.array([_matrix(part.column("v")).astype(_stored(longest)).tobytes()], pa.binary()),
                     pa.array([away.tobytes()], pa.binary())],
                    ["pivot", "near", "far", "ids", "vectors", "distances"])

    keyed = rows.mapInArrow(key, "vec_id long, v array<long>, pivot int, distance double")
    parts = max(1, -(-rows.count() // BLOCK_ROWS))
    ordered = keyed.repartitionByRange(parts, "pivot", "distance", "vec_id").sortWithinPartitions("pivot", "distance", "vec_id")
    stored = ordered.mapInArrow(store, "pivot int, near double, far double, ids binary, vectors binary, distances binary")
    return written(stored.select(F.monotonically_increasing_id().alias("block"), "*"), "vector-blocks")


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, factor: int = 64, pivots: int = 16,
          sample_rows: int = 4096, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """For each row with ``is_query``, the ``k`` other rows with the largest integer inner product.

    Columns: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``; ties go to
    the smaller id.  Vectors that are null, empty or hold null or non-finite
    components take no part, nor do null ids.  Vectors of each length are
    searched among themselves.  Repeated rows count once; rows with the query's
    id are its own.  Scores beyond a long are given as the nearest long.  Pivots come from a hash sample of about ``sample_rows``
    rows of a length; every row is indexed.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), scaled(F.col(embedding), factor).alias("v"), is_query.alias("asks"))
    rows = written(rows.where("vec_id is not null and v is not null"), "scaled-vectors")
    # A length without a query, or with one row only, has no results.
    lengths = rows.groupBy(F.size("v").alias("width")).agg(F.count(F.lit(1)).alias("n"), F.max("asks").alias("asked")).where("n > 1 and asked")
    found = [_top_k_of_length(rows.where(F.size("v") == r["width"]), r["width"], k, pivots, sample_rows) for r in lengths.collect()]
    return reduce(DataFrame.union, found) if found else spark.createDataFrame([], RESULT)


def _top_k_of_length(rows: DataFrame, width: int, k: int, pivots: int, sample_rows: int) -> DataFrame:
    """``top_k`` of scaled vectors (``vec_id``, ``v``, ``asks``) that all have ``width`` components."""
    square = F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    total, longest = rows.agg(F.count(F.lit(1)), F.max(square)).first()
    share = min(1.0, sample_rows / total)
    sample = rows.select("v").where(F.pmod(F.xxhash64("v", "vec_id"), F.lit(1_000_000)) <= int(share * 1_000_000)).toArrow()
    points = _lifted(_matrix(sample.column("v").combine_chunks()), longest) if sample.num_rows else np.zeros((1, width + 1))
    centres = choose_pivots(points, pivots)

    # Of equal vectors only the k + 1 smallest ids can be in a result.
    equal = Window.partitionBy("v").orderBy("vec_id")
    indexed = (rows.withColumn("place", F.dense_rank().over(equal)).where(F.col("place") <= k + 1)
               .select("vec_id", "v").dropDuplicates(["v", "vec_id"]))
    index = _blocks(written(indexed, "indexed-vectors"), centres, longest)
    asked = _blocks(rows.where("asks").select("vec_id", "v").distinct(), centres, longest)

    reach = asked.select("block", "vectors").mapInArrow(_reach(centres, width, longest), "asking long, pivot int, low double, high double")
    turn = F.greatest(F.col("near") - F.col("high"), F.col("low") - F.col("far"), F.lit(0.0))
    apart = F.abs(F.col("near") + F.col("far") - F.col("low") - F.col("high"))
    plan = written(reach.join(index.select("block", "pivot", "near", "far"), "pivot")
                   .select("asking", "block", turn.alias("turn"), F.struct("low", apart, "block").alias("order")), "search-plan")
    parts = max(asked.count(), 1)

    def searched(chosen: DataFrame) -> DataFrame:
        """Each block of queries as a row of its own, followed by the chosen blocks, nearest annuli first."""
        columns = ["asking", "turn", "pivot", "ids", "vectors", "distances"]
        return (asked.withColumn("asking", F.col("block")).withColumn("turn", F.lit(-1.0)).select(columns)
                .union(chosen.join(index, "block").select(columns))
                .repartition(parts, "asking").sortWithinPartitions("asking", "turn"))

    nearest = plan.groupBy("asking").agg(F.min("order").alias("first")).select("asking", F.col("first.block").alias("block"), F.lit(0.0).alias("turn"))
    radius = written(searched(nearest).mapInArrow(_search(centres, width, longest, k, _Best.bound), "asked long, radius double"), "search-radius")
    within = plan.join(radius, F.col("asking") == F.col("asked")).where("turn <= radius").select("asking", "block", "turn")
    return searched(within).mapInArrow(_search(centres, width, longest, k, _Best.result), RESULT)


def _vectors(stored: bytes, width: int, longest: float) -> np.ndarray:
    return np.frombuffer(stored, _stored(longest)).reshape(-1, width).astype(_exact(longest))


def _from_queries(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return _distances(np.column_stack([points, np.zeros(len(points))]).astype(np.float64), pivots)


def _reach(pivots: np.ndarray, width: int, longest: float):
    """For each block of queries and each pivot, the smallest and largest distance between them."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, vectors in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                away = _from_queries(_vectors(vectors, width, longest), pivots)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block] * len(pivots), pa.int64()), pa.array(range(len(pivots)), pa.int32()),
                     pa.array(away.min(axis=0)), pa.array(away.max(axis=0))], ["asking", "pivot", "low", "high"])

    return measure


class _Best:
    """The best rows so far of one block of queries."""

    def __init__(self, block: int, ids: np.ndarray, points: np.ndarray, pivots: np.ndarray, longest: float, k: int):
        self.block, self.ids, self.points, self.k = block, ids, points, k
        self.away = _from_queries(points, pivots)
        self.square = (points ** 2).sum(axis=1) + longest
        # Squared distances are rounded by this share of the squared lengths, so distances by up to its root.
        self.slack = np.sqrt(8 * (points.shape[1] + 8) * 2.0 ** -52 * self.square)
        self.least = np.full(len(ids), -np.inf, points.dtype)  # score of the k-th row
        self.found = (np.zeros(0, np.int64), np.zeros(0, points.dtype), np.zeros(0, np.int64))  # query, score, vec_id
        self.rank = np.zeros(0, np.int64)

    def radius(self) -> np.ndarray:
        """No row further away than this can enter a query's result."""
        return (np.sqrt(np.maximum(self.square - 2 * self.least, 0)) + 3 * self.slack).astype(np.float64)

    def bound(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([self.block], pa.int64()), pa.array([self.radius().max()])], ["asked", "radius"])

    def visit(self, pivot: int, ids: np.ndarray, vectors: np.ndarray, distances: np.ndarray) -> None:
        radius, own = self.radius(), self.away[:, pivot]
        first = np.searchsorted(distances, own - radius)
        last = np.searchsorted(distances, own + radius, side="right")
        inside = np.flatnonzero(first < last)
        for at in range(0, len(inside), 512):
            q = inside[at:at + 512]
            a, b = int(first[q].min()), int(last[q].max())
            score = self.points[q] @ vectors[a:b].T
            score[self.ids[q][:, None] == ids[a:b]] = -np.inf
            limit = self.least[q]
            if b - a > self.k:
                limit = np.maximum(limit, np.partition(score, b - a - self.k, axis=1)[:, b - a - self.k])
            row, column = np.nonzero((score >= limit[:, None]) & (score > -np.inf))
            new = (q[row], score[row, column], ids[a:b][column])
            self._keep(*(np.concatenate(pair) for pair in zip(self.found, new, strict=True)))

    def _keep(self, query: np.ndarray, score: np.ndarray, vec_id: np.ndarray) -> None:
        order = np.lexsort((vec_id, -score, query))
        query, score, vec_id = query[order], score[order], vec_id[order]
        self.rank = np.arange(len(query)) - np.searchsorted(query, query) + 1
        kept = self.rank <= self.k
        self.found, self.rank = (query[kept], score[kept], vec_id[kept]), self.rank[kept]
        full = self.rank == self.k
        self.least[self.found[0][full]] = self.found[1][full]

    def result(self) -> pa.RecordBatch:
        query, score, vec_id = self.found
        # The largest float below 2^63 of either type converts without overflow.
        top = np.nextafter(score.dtype.type(2.0 ** 63), score.dtype.type(0))
        score = np.clip(score, score.dtype.type(-2.0 ** 63), top)
        return pa.RecordBatch.from_arrays(
            [pa.array(self.ids[query]), pa.array(self.rank, pa.int32()), pa.array(vec_id), pa.array(score.astype(np.int64))],
            ["query_id", "rank", "vec_id", "score"])


def _search(pivots: np.ndarray, width: int, longest: float, k: int, outcome: Callable[[_Best], pa.RecordBatch]):
    """Search the blocks that follow each block of queries, and give its ``outcome``."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = None
        for batch in batches:
            for r in range(batch.num_rows):
                turn = batch.column("turn")[r].as_py()
                if turn >= 0 and turn > best.radius().max():
                    continue
                ids = np.frombuffer(batch.column("ids")[r].as_py(), np.int64)
                vectors = _vectors(batch.column("vectors")[r].as_py(), width, longest)
                if turn < 0:
                    if best:
                        yield outcome(best)
                    best = _Best(batch.column("asking")[r].as_py(), ids, vectors, pivots, longest, k)
                else:
                    best.visit(batch.column("pivot")[r].as_py(), ids, vectors, np.frombuffer(batch.column("distances")[r].as_py()))
        if best:
            yield outcome(best)

    return search
