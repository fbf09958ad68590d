"""Nearest vectors by inner product, through an inverted multi-index.

Each half of a vector is quantised by a codebook of its own, so a few centroids span many cells. A
query takes the centroid pairs in the order of their summed distance, which for this measure is the
negative inner product with the centroids, less an allowance for how far entries spread around them.
It stops when enough entries are in reach and ranks those exactly.

How many are enough follows from the vectors: a sample is searched by brute force, and the index
reaches as deep as the neighbours found there lie. Clustered vectors need few cells, random ones many.
"""

from __future__ import annotations

import heapq
import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Executors may not have this package installed, so its functions travel with the tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CENTROIDS = 32
#: Vectors, chosen by a hash of their id, from which the codebooks are learned; all are indexed.
TRAINING_VECTORS = 20_000
#: Neighbours that the index has to reach, as a share, and the sample queries that tell how deep it must go.
RECALL, TRIAL_QUERIES = 0.95, 400
#: Standard deviations of an entry around its centroid that a cell is credited with.
SPREAD = 2
#: Vectors on one shelf, the part of the index that one task holds while queries pass by.
SHELF = 10_000


class Codebook(NamedTuple):
    """Centroids of one half of the vectors and how far entries spread around each in any direction."""

    centroids: np.ndarray
    spread: np.ndarray

    def cells(self, points: np.ndarray) -> np.ndarray:
        """The nearest centroid of each point."""
        return ((self.centroids**2).sum(axis=1) - 2 * points @ self.centroids.T).argmin(axis=1)

    def distances(self, queries: np.ndarray) -> np.ndarray:
        """For each query and centroid, minus the inner product that good entries there reach."""
        return -(queries @ self.centroids.T + SPREAD * np.linalg.norm(queries, axis=1)[:, None] * self.spread)


def _codebook(points: np.ndarray, size: int, rounds: int = 15) -> Codebook:
    centroids = np.unique(points, axis=0)
    centroids = centroids[np.random.default_rng(0).permutation(len(centroids))[:size]]
    for _ in range(rounds):
        nearest = Codebook(centroids, np.zeros(len(centroids))).cells(points)
        counts = np.maximum(np.bincount(nearest, minlength=len(centroids)), 1)[:, None]
        sums = np.stack([np.bincount(nearest, weights=column, minlength=len(centroids)) for column in points.T], axis=1)
        centroids = np.where(np.bincount(nearest, minlength=len(centroids))[:, None] > 0, sums / counts, centroids)
    nearest = Codebook(centroids, np.zeros(len(centroids))).cells(points)
    around = np.bincount(nearest, ((points - centroids[nearest]) ** 2).mean(axis=1), minlength=len(centroids))
    return Codebook(centroids, np.sqrt(around / np.maximum(np.bincount(nearest, minlength=len(centroids)), 1)))


class Index(NamedTuple):
    """The codebooks of both halves."""

    first: Codebook
    second: Codebook

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        middle = vectors.shape[1] // 2
        return self.first.cells(vectors[:, :middle]) * len(self.second.centroids) + self.second.cells(vectors[:, middle:])

    def distances(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        middle = queries.shape[1] // 2
        return self.first.distances(queries[:, :middle]), self.second.distances(queries[:, middle:])


def learn_index(sample: np.ndarray, k: int) -> tuple[Index, float]:
    """Codebooks from sampled vectors, and the share of all vectors that a query has to reach.

    The share is the one at which sampled queries reach ``RECALL`` of their ``k`` nearest in the sample.
    """
    middle = sample.shape[1] // 2
    index = Index(_codebook(sample[:, :middle], CENTROIDS), _codebook(sample[:, middle:], CENTROIDS))
    cells, depths = index.cells(sample), []
    for query in np.random.default_rng(1).permutation(len(sample))[:TRIAL_QUERIES]:
        scores = sample @ sample[query]
        scores[query] = -np.inf
        first, second = index.distances(sample[query : query + 1])
        distances = (first[0][:, None] + second[0][None, :]).ravel()[cells]
        nearest = np.argsort(-scores)[: min(k, len(sample) - 1)]
        depths.append(np.searchsorted(np.sort(distances), distances[nearest], side="right") / len(sample))
    depths = np.concatenate(depths) if depths else np.empty(0)
    return index, float(np.quantile(depths, RECALL)) if len(depths) else 1.0


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _cell(vector: Column, index: Index) -> Column:
    @F.arrow_udf("int")
    def cell(vectors: pa.Array) -> pa.Array:
        return pa.array(index.cells(_matrix(vectors)), pa.int32())

    return cell(vector)


def _reached(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, wanted: float) -> tuple[float, list[int]]:
    """The cells that hold the nearest ``wanted`` entries by summed distance, and that of the last one.

    The heap holds, for each first centroid entered so far, its next pair, as in a merge of sorted lists.
    """
    rows, columns = first.argsort(), second.argsort()
    heap = [(first[rows[0]] + second[columns[0]], 0, 0)]
    reached, distance, cells = 0, -np.inf, []
    while heap and reached < wanted:
        distance, i, j = heapq.heappop(heap)
        size = sizes[rows[i], columns[j]]
        if size:
            reached += size
            cells.append(int(rows[i] * len(columns) + columns[j]))
        if j + 1 < len(columns):
            heapq.heappush(heap, (first[rows[i]] + second[columns[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(rows):
            heapq.heappush(heap, (first[rows[i + 1]] + second[columns[0]], i + 1, 0))
    return float(distance), cells


def _shelves(sizes: np.ndarray) -> list[tuple[int, int, int]]:
    """Per cell in use: the cell, its first shelf and how many shelves it is spread over.

    Neighbouring cells share a shelf until it is full; a cell that holds more than a shelf gets several of its own.
    """
    placed, shelf, filled = [], 0, 0
    for cell in np.flatnonzero(sizes).tolist():
        parts = -(-int(sizes[cell]) // SHELF)
        if filled and filled + sizes[cell] > SHELF:
            shelf, filled = shelf + 1, 0
        placed.append((cell, shelf, parts))
        filled += int(sizes[cell])
        if parts > 1:
            shelf, filled = shelf + parts, 0
    return placed


def _asked(vector: Column, index: Index, sizes: np.ndarray, wanted: float) -> Column:
    """Struct of the summed distance up to which a query reads cells and the shelves that hold them."""
    shelves = {cell: range(first, first + parts) for cell, first, parts in _shelves(sizes)}
    table = sizes.reshape(len(index.first.centroids), -1)

    @F.arrow_udf("radius double, shelves array<int>")
    def asked(vectors: pa.Array) -> pa.Array:
        found = [_reached(first, second, table, wanted) for first, second in zip(*index.distances(_matrix(vectors)))]
        visited = [sorted({shelf for cell in cells for shelf in shelves[cell]}) for _, cells in found]
        return pa.StructArray.from_arrays([pa.array([radius for radius, _ in found], pa.float64()), pa.array(visited, pa.list_(pa.int32()))], ["radius", "shelves"])

    return asked(vector)


def _ranked(ids: np.ndarray, cells: np.ndarray, vectors: np.ndarray, queries: pa.RecordBatch, index: Index, k: int) -> Iterator[pa.RecordBatch]:
    """The ``k`` nearest entries of one shelf for each query, among the cells within its radius."""
    asked = _matrix(queries["vector"])
    found: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
    for query, vector, near, far, radius in zip(queries["vec_id"].to_numpy(), asked, *index.distances(asked), queries["radius"].to_numpy()):
        # Rounding may differ with the number of queries computed at once, so the last cell gets some slack.
        reach = radius + 1e-9 * (1 + abs(radius))
        entries = np.flatnonzero((near[:, None] + far[None, :] <= reach).ravel()[cells] & (ids != query))
        scores = vectors[entries] @ vector
        if len(entries) > k:
            close = scores >= np.partition(scores, -k)[-k]
            entries, scores = entries[close], scores[close]
        best = np.lexsort((ids[entries], -scores))[:k]
        found["query_id"] += [query] * len(best)
        found["vec_id"] += ids[entries[best]].tolist()
        found["score"] += scores[best].tolist()
    yield pa.RecordBatch.from_pydict(found, schema=pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]))


def _search(batches: Iterator[pa.RecordBatch], index: Index, k: int) -> Iterator[pa.RecordBatch]:
    """Rows come by shelf, entries before queries: entries are kept, queries answered as they pass."""
    shelf, entries, held = None, [], None
    for batch in batches:
        marks = batch["shelf"].to_numpy() * 2 + batch["radius"].is_valid().to_numpy(zero_copy_only=False)
        bounds = [0, *(np.flatnonzero(np.diff(marks)) + 1).tolist(), len(marks)]
        for start, end in zip(bounds, bounds[1:]):
            run = batch.slice(start, end - start)
            if not run.num_rows:
                continue
            if marks[start] // 2 != shelf:
                shelf, entries, held = marks[start] // 2, [], None
            if marks[start] % 2 == 0:
                entries.append((run["vec_id"].to_numpy(), run["cell"].to_numpy(), _matrix(run["vector"])))
            elif entries:
                held = held or tuple(map(np.concatenate, zip(*entries)))
                yield from _ranked(*held, run, index, k)


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components and some that is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_vectors(vectors: DataFrame, queries: Column, k: int = 20) -> DataFrame:
    """The ``k`` nearest other vectors found for each row of ``vectors`` that ``queries`` selects.

    ``queries`` is a condition on ``vec_id`` and ``vector``. One row per hit: query_id, rank (from 1), vec_id,
    score. The score is the inner product of the original vectors in double precision; equal scores go by the
    smaller vec_id. Vectors that are null, zero, not finite or not of the commonest length take no part. With
    fewer than ``k`` candidates all are returned. An id that is repeated among the queries asks once, with one of its vectors;
    repeated candidates are hits of their own.

    Every vector is indexed. The index lies on shelves of bounded size, and a query is sent only to those that
    hold cells in its reach. A cell that holds a large part of the vectors is spread over several shelves.
    """
    valid = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).where(usable(F.col("vector")))
    lengths = valid.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").limit(1).collect()
    length, total = lengths[0] if lengths else (2, 0)
    valid = valid.where(F.size("vector") == length)

    share = min(1.0, TRAINING_VECTORS / max(total, 1))
    sample = valid.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < max(1, int(share * 1_000_000))).select("vector").limit(2 * TRAINING_VECTORS)
    index, reach = learn_index(np.array([row.vector for row in sample.collect()] or [[0.0] * length]), k)

    indexed = valid.withColumn("cell", _cell(F.col("vector"), index))
    sizes = np.zeros(len(index.first.centroids) * len(index.second.centroids), np.int64)
    for cell, count in indexed.groupBy("cell").count().collect():
        sizes[cell] = count
    places = vectors.sparkSession.createDataFrame(_shelves(sizes), "cell int, first int, parts int")
    shelf = (F.col("first") + F.pmod(F.xxhash64("vec_id"), F.col("parts"))).cast("int")
    entries = indexed.join(F.broadcast(places), "cell").select(shelf.alias("shelf"), F.lit(None).cast("double").alias("radius"), "cell", "vec_id", "vector")

    asked = valid.where(queries).dropDuplicates(["vec_id"])
    asked = asked.select(_asked(F.col("vector"), index, sizes, max(reach * total, k + 1)).alias("of"), "vec_id", "vector")
    asked = asked.select(F.explode("of.shelves").alias("shelf"), "of.radius", F.lit(None).cast("int").alias("cell"), "vec_id", "vector")
    hits = (
        entries.unionByName(asked)
        .repartition(max(1, -(-total // SHELF)), "shelf")
        .sortWithinPartitions("shelf", F.col("radius").isNotNull())
        .mapInArrow(lambda batches: _search(batches, index, k), "query_id long, vec_id long, score double")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return hits.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
