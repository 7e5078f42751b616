"""Approximate nearest neighbours by an inverted multi-index.

Both halves of a vector are quantised on their own, each to the nearest of a few
centroids; a pair of centroids is a cell.  A few hundred centroids thus make tens of
thousands of cells.  A query visits cells in the order of their summed distance,
which a heap yields pair by pair, until they hold a given share of all
entries.  The entries of those cells are ranked by their exact inner product.

Centroids are learnt from at most ``SAMPLE`` vectors, picked by a hash of their id.  The
same vectors show which share has to be visited to find the nearest ones: little
where vectors form clusters, much where they lie evenly in all directions.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from fleetgauge.llm.vector_blocks import best_partners, finite_vector, join_blocks, packed
from fleetgauge.session import materialize

SAMPLE = 20_000
CENTROIDS = 128
STEPS = 10
# Of the sample, the vectors whose neighbours are looked up to set the share, and the part of them to find.
TRIALS = 500
RECALL = 0.97
# Entries of a block and queries that are compared with it at once.
BLOCK_BYTES = 4 << 20
QUERIES = 512


def _distances(vectors: np.ndarray, centroids: tuple) -> list[np.ndarray]:
    """Squared distance of each half to its centroids, less the half's own square."""
    half = vectors.shape[1] // 2
    return [(c ** 2).sum(1) - 2 * part @ c.T for part, c in zip((vectors[:, :half], vectors[:, half:]), centroids)]


def _cells(vectors: np.ndarray, centroids: tuple) -> np.ndarray:
    first, second = (d.argmin(1) for d in _distances(vectors, centroids))
    return first * CENTROIDS + second


def learn(sample: np.ndarray, k: int) -> tuple[tuple[np.ndarray, np.ndarray], float]:
    """Centroids of both halves, and the share of all entries that a query has to visit."""
    random = np.random.default_rng(7)
    half, centroids = sample.shape[1] // 2, []
    for part in (sample[:, :half], sample[:, half:]):
        centre = part[random.permutation(len(part))[:CENTROIDS]]
        for _ in range(STEPS):
            nearest = ((centre ** 2).sum(1) - 2 * part @ centre.T).argmin(1)
            sums = np.zeros_like(centre)
            np.add.at(sums, nearest, part)
            counts = np.bincount(nearest, minlength=len(centre))[:, None]
            centre = np.where(counts, sums / np.maximum(counts, 1), centre)
        centroids.append(centre)
    centroids = tuple(centroids)

    trials = random.permutation(len(sample))[:TRIALS]
    of_cell = divmod(_cells(sample, centroids), CENTROIDS)
    summed = sum(d[:, c] for d, c in zip(_distances(sample[trials], centroids), of_cell))
    scores = sample[trials] @ sample.T
    scores[np.arange(len(trials)), trials] = -np.inf
    nearest = np.argsort(-scores, 1, kind="stable")[:, :min(k, len(sample) - 1)]
    # Place of each neighbour when entries are visited cell by cell, those of its own cell included.
    places = [np.searchsorted(np.sort(row), row[near] + 1e-12, "right") for row, near in zip(summed, nearest)]
    return centroids, float(np.quantile(np.concatenate(places), RECALL) / len(sample)) if len(sample) > 1 else 1.0


def visited_cells(first: np.ndarray, second: np.ndarray, counts: np.ndarray, needed: int) -> list[int]:
    """Cells by summed distance until they hold ``needed`` entries.

    The heap holds the next pair of each row begun; a row is begun when the one before it is.
    """
    order, other = np.argsort(first), np.argsort(second)
    rows, columns = first[order].tolist(), second[other].tolist()
    order, other = (order * CENTROIDS).tolist(), other.tolist()
    heap, cells = [(rows[0] + columns[0], 0, 0)], []
    while heap and needed > 0:
        _, i, j = heap[0]
        if j + 1 < len(columns):
            heapq.heapreplace(heap, (rows[i] + columns[j + 1], i, j + 1))
        else:
            heapq.heappop(heap)
        if j == 0 and i + 1 < len(rows):
            heapq.heappush(heap, (rows[i + 1] + columns[0], i + 1, 0))
        cell = order[i] + other[j]
        if counts[cell]:
            cells.append(cell)
            needed -= counts[cell]
    return cells


def _search(queries: DataFrame, entries: DataFrame, size: int, k: int) -> DataFrame:
    """``query_id``, ``vec_id`` and ``score`` of the best entries of each block for vectors of one length."""
    sample = entries.orderBy(F.xxhash64("id"), "id").select("vector").limit(SAMPLE).toArrow()["vector"].combine_chunks()
    centroids, share = learn(sample.flatten().to_numpy().reshape(-1, size), k)

    def place(batches):
        for batch in batches:
            vectors = batch.column(1).flatten().to_numpy().reshape(-1, size)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(_cells(vectors, centroids)), batch.column(1)], ["id", "cell", "vector"])

    placed = materialize(entries.select("id", "vector").mapInArrow(place, "id long, cell long, vector array<double>"), "index-entries")
    counts = np.zeros(CENTROIDS ** 2, np.int64)
    for cell, count in placed.groupBy("cell").count().collect():  # one row per cell, however many entries
        counts[cell] = count
    ends = np.cumsum(counts)
    begins, total = ends - counts, int(ends[-1])
    room = max(1, BLOCK_BYTES // (8 * size))
    n_blocks = -(-total // room)

    # Blocks follow the order of cells; a large cell spreads over as many as it fills.
    starts = entries.sparkSession.createDataFrame(
        [(int(c), int(begins[c]), int(counts[c])) for c in np.flatnonzero(counts)], "cell long, begin long, held long")
    block = F.floor((F.col("begin") + F.pmod(F.xxhash64("id"), F.col("held"))) / room)
    blocks = packed(placed.join(F.broadcast(starts), "cell").select(block.alias("block"), "id", "cell", "vector"), "block")
    needed = max(k + 1, int(np.ceil(share * total)))

    def route(batches):
        for batch in batches:
            for row in range(0, batch.num_rows, QUERIES):
                ids = batch.column(0).slice(row, QUERIES).to_numpy()
                vectors = batch.column(1).slice(row, QUERIES).flatten().to_numpy().reshape(-1, size)
                visits = np.zeros((len(ids), len(counts)), bool)
                for visit, first, second in zip(visits, *_distances(vectors, centroids)):
                    visit[visited_cells(first, second, counts, needed)] = True
                for number in range(n_blocks):
                    low = np.searchsorted(ends, number * room, "right")
                    high = np.searchsorted(begins, (number + 1) * room, "left")
                    here = visits[:, low:high].any(1)
                    if here.any():
                        yield pa.RecordBatch.from_arrays([
                            pa.array([number]), pa.array([int(low)]), pa.array([ids[here].tobytes()], pa.binary()),
                            pa.array([vectors[here].tobytes()], pa.binary()), pa.array([np.packbits(visits[here, low:high], axis=1).tobytes()], pa.binary())],
                            ["block", "low", "queries", "asked", "visits"])

    def compare(batches):
        for batch in batches:
            for row in batch.to_pylist():
                queries, ids, cells = (np.frombuffer(row[c], np.int64) for c in ("queries", "id", "cell"))
                asked, vectors = (np.frombuffer(row[c]).reshape(-1, size) for c in ("asked", "vector"))
                visits = np.unpackbits(np.frombuffer(row["visits"], np.uint8).reshape(len(queries), -1), axis=1)
                scores = asked @ vectors.T
                scores[(visits[:, cells - row["low"]] == 0) | (queries[:, None] == ids)] = -np.inf
                found = [[], [], []]
                for query, vector, near in zip(queries, asked, scores):
                    last = np.partition(near, -k)[-k] if len(near) > k else -np.inf
                    some = np.flatnonzero((near > -np.inf) & (near >= last - 1e-9 * max(1.0, abs(last))))
                    # Summed one way for all entries, so that equal vectors get equal scores.
                    exact = (vectors[some] * vector).sum(1)
                    for at in np.lexsort((ids[some], -exact))[:k]:
                        for values, value in zip(found, (query, ids[some[at]], exact[at])):
                            values.append(value)
                yield pa.RecordBatch.from_arrays([pa.array(found[0], pa.int64()), pa.array(found[1], pa.int64()), pa.array(found[2], pa.float64())],
                                                 ["query_id", "vec_id", "score"])

    routed = queries.select("id", "vector").mapInArrow(route, "block long, low long, queries binary, asked binary, visits binary")
    return join_blocks(routed, blocks, "block", n_blocks).select(
        "low", "queries", "asked", "visits", "id", "cell", "vector").mapInArrow(compare, "query_id long, vec_id long, score double")


def nearest(queries: DataFrame, entries: DataFrame, k: int = 20, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` entries found with the largest inner product for each query.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; equal scores go by ascending
    id.  All entries are indexed, and about ``RECALL`` of the true neighbours are
    found.  An entry with the query's own id is never its neighbour.

    Vectors that are NULL, empty, zero or hold NULL or non-finite components take no part, nor
    do rows without id; only vectors of one length are compared.  Rows that repeat an id count as one with the best of their scores.
    """
    def usable(table, purpose):
        rows = table.select(F.col(id_column).cast("long").alias("id"), finite_vector(vector_column).alias("vector"))
        return materialize(rows.where(F.col("id").isNotNull() & F.exists("vector", lambda x: x != 0)), purpose)

    asked, stored = usable(queries, "index-queries"), usable(entries, "index-vectors")
    found = asked.sparkSession.createDataFrame([], "query_id long, vec_id long, score double")
    for (size,) in asked.select(F.size("vector")).distinct().collect():
        alike = stored.where(F.size("vector") == size)
        if not alike.isEmpty():
            found = found.union(_search(asked.where(F.size("vector") == size), alike, size, k))
    return best_partners(found, ["query_id"], "vec_id", k).select("query_id", "rank", "vec_id", "score")
