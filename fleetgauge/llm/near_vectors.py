"""Near-duplicate embeddings by an epsilon grid order join.

Unit vectors are turned to their principal axes and a grid of the join distance is
laid over the leading ones.  Sorted by their grid cells, vectors form one long
sequence; a block is an interval of it with a bounding box.  Starting from the
whole sequence joined with itself, intervals are split into smaller ones, and every pair
of intervals whose boxes lie further apart than the join distance is skipped.
Only the last pairs of intervals are compared vector by vector.

Turning axes and skipping blocks cannot lose a link: distances stay the same,
and a gap between boxes is a lower bound for the distance of what they hold.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from fleetgauge.llm.components import connected_components, spanning_links
from fleetgauge.session import materialize

SIMILAR = 0.95
AXES = 16
# Vectors of an interval that travels as one row; intervals are split further inside a task.
BLOCK = 4096
SMALLEST = 256
FAN_OUT = 16
# Of the axes, those that set the order of the grid cells.
GRID_AXES = 8
REACH = 2 - 2 * SIMILAR  # squared distance of two unit vectors at that cosine


def _units(vectors: np.ndarray) -> np.ndarray:
    # Divided by the largest component first, so that squares neither overflow nor vanish.
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def principal_axes(vectors: DataFrame, size: int) -> np.ndarray:
    """Leading principal axes of all unit vectors; only sums of products reach the driver."""
    def products(batches):
        total = np.zeros((size, size))
        for batch in batches:
            units = _units(np.array(batch.column(0).to_pylist(), float).reshape(-1, size))
            total += units.T @ units
        yield pa.RecordBatch.from_arrays([pa.array(range(size * size), pa.int32()), pa.array(total.ravel())], ["at", "total"])

    sums = vectors.select("vector").mapInArrow(products, "at int, total double").groupBy("at").agg(F.sum("total")).collect()
    total = np.zeros(size * size)
    for at, value in sums:
        total[at] = value
    return np.linalg.eigh(total.reshape(size, size))[1][:, ::-1][:, :AXES]


def _apart(a: np.ndarray, b: np.ndarray) -> float:
    """Squared gap between the bounding boxes of two sets of points."""
    gaps = np.maximum(0, np.maximum(a.min(0) - b.max(0), b.min(0) - a.max(0)))
    return float(gaps @ gaps)


def interval_pairs(a: np.ndarray, b: np.ndarray, axes: np.ndarray, itself: bool):
    """Row ranges of ``a`` and ``b`` with a matrix of their links; with ``itself`` each pair comes once."""
    near_a, near_b = a @ axes, b @ axes
    waiting = [(0, len(a), 0, len(b))]
    while waiting:
        i, j, k, m = waiting.pop()
        if itself and m <= i + 1 or _apart(near_a[i:j], near_b[k:m]) > REACH + 1e-9:
            continue
        if max(j - i, m - k) > SMALLEST:
            if j - i >= m - k:
                waiting += [(i, (i + j) // 2, k, m), ((i + j) // 2, j, k, m)]
            else:
                waiting += [(i, j, k, (k + m) // 2), (i, j, (k + m) // 2, m)]
            continue
        similar = a[i:j] @ b[k:m].T >= SIMILAR
        if itself:
            similar &= np.arange(i, j)[:, None] < np.arange(k, m)
        if similar.any():
            yield slice(i, j), slice(k, m), similar


def _compare(axes: np.ndarray, size: int):
    """For a pair of blocks: rows (a, NULL, links of a) and rows (a, b, 0) that connect what is linked."""
    def compare(table: pa.Table) -> pa.Table:
        row = table.to_pylist()[0]
        ids, ids_b, copies, copies_b = (np.frombuffer(row[c], np.int64) for c in ("ids", "ids_b", "copies", "copies_b"))
        a, b = (np.frombuffer(row[c]).reshape(-1, size) for c in ("units", "units_b"))
        links, links_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        ends: tuple[list, list] = ([], [])
        for left, right, similar in interval_pairs(a, b, axes, row["block"] == row["block_b"]):
            links[left] += similar @ copies_b[right]
            links_b[right] += copies[left] @ similar
            n, m = similar.shape
            both = np.zeros((n + m, n + m), bool)
            both[:n, n:], both[n:, :n] = similar, similar.T
            for end, found in zip(ends, spanning_links(np.concatenate((ids[left], ids_b[right])), both)):
                end.extend(found)
        counted = np.concatenate((ids[links > 0], ids_b[links_b > 0]))
        return pa.table({"a": pa.array([*counted, *ends[0]], pa.int64()),
                         "b": pa.array([*[None] * len(counted), *ends[1]], pa.int64()),
                         "n": pa.array([*links[links > 0], *links_b[links_b > 0], *[0] * len(ends[0])], pa.int64())})

    return compare


def _blocks(vectors: DataFrame, axes: np.ndarray, size: int) -> DataFrame:
    """Intervals of the grid order, one row each, with their vectors packed and their bounding box."""
    def grid(batches):
        for batch in batches:
            units = _units(np.array(batch.column(2).to_pylist(), float).reshape(-1, size))
            cells = np.floor(units @ axes[:, :GRID_AXES] / np.sqrt(REACH)).astype(int)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array([u.tobytes() for u in units], pa.binary()),
                                              pa.array(cells.tolist(), pa.list_(pa.int32()))], ["id", "copies", "unit", "cells"])

    def pack(batches):
        held: list[tuple] = []

        def block():
            ids, copies, packed, cells = zip(*held)
            near = np.frombuffer(b"".join(packed)).reshape(-1, size) @ axes
            return pa.RecordBatch.from_pylist([{
                "block": ids[0], "cells": cells[0], "low": near.min(0).tolist(), "high": near.max(0).tolist(),
                "ids": np.array(ids, np.int64).tobytes(), "copies": np.array(copies, np.int64).tobytes(), "units": b"".join(packed)}], fields)

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                held.append(row)
                if len(held) == BLOCK:
                    yield block()
                    held = []
        if held:
            yield block()

    doubles = pa.list_(pa.float64())
    fields = pa.schema([("block", pa.int64()), ("cells", pa.list_(pa.int32())), ("low", doubles), ("high", doubles),
                        ("ids", pa.binary()), ("copies", pa.binary()), ("units", pa.binary())])
    ordered = (vectors.mapInArrow(grid, "id long, copies long, unit binary, cells array<int>")
               .repartitionByRange("cells", "id").sortWithinPartitions("cells", "id"))
    return materialize(ordered.coalesce(max(1, vectors.count() // (2 * BLOCK))).mapInArrow(
        pack, "block long, cells array<int>, low array<double>, high array<double>, ids binary, copies binary, units binary"), "vector-blocks")


def close_intervals(boxes: DataFrame) -> DataFrame:
    """Pairs (``block``, ``block_b``) of intervals that may hold links, by splitting the sequence level by level."""
    n_axes = range(len(boxes.select("low").first()["low"]))
    level = materialize(boxes.select("block", "low", "high", (F.row_number().over(Window.orderBy("cells", "block")) - 1).alias("node")), "boxes")
    levels, names = [level], level.select("node", "block")
    while levels[-1].count() > 1:
        box = lambda f, c: F.array(*[f(F.get(c, F.lit(i))) for i in n_axes]).alias(c)
        levels.append(levels[-1].groupBy(F.floor(F.col("node") / FAN_OUT).alias("node")).agg(box(F.min, "low"), box(F.max, "high")))
    pairs = levels[-1].select(F.col("node").alias("p"), F.col("node").alias("q"))
    for level in reversed(levels[:-1]):
        part = level.withColumn("parent", F.floor(F.col("node") / FAN_OUT))
        a = part.select(F.col("parent").alias("p"), F.col("node").alias("a"), F.col("low").alias("low_a"), F.col("high").alias("high_a"))
        b = part.select(F.col("parent").alias("q"), F.col("node").alias("b"), F.col("low").alias("low_b"), F.col("high").alias("high_b"))
        gap = sum(F.pow(F.greatest(F.lit(0.0), F.get("low_a", F.lit(i)) - F.get("high_b", F.lit(i)),
                                   F.get("low_b", F.lit(i)) - F.get("high_a", F.lit(i))), F.lit(2)) for i in n_axes)
        pairs = (pairs.join(a, "p").join(b, "q").where((F.col("a") <= F.col("b")) & (gap <= REACH + 1e-9))
                 .select(F.col("a").alias("p"), F.col("b").alias("q")))
    return (pairs.join(names.toDF("p", "block"), "p").join(names.toDF("q", "block_b"), "q").select("block", "block_b"))


def near_vectors(embeddings: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``id``, ``n_links`` (other vectors at cosine 0.95 or more), ``component_id`` (smallest id reachable
    over links) and ``kept`` (whether that is the vector itself), a row for each row given.

    Vectors that are NULL, empty, zero or hold NULL or non-finite components link with
    nothing, and only vectors of one length are compared with each other.  Equal vectors
    are compared once and counted each.  Rows that repeat an id with another vector
    count as one node with the links of both.
    """
    vector = F.col(vector_column).cast("array<double>")
    sound = (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = materialize(embeddings.select(F.col(id_column).cast("long").alias("id"), F.when(sound, vector).alias("vector")), "vectors")
    ones = materialize(rows.where("vector IS NOT NULL AND id IS NOT NULL").groupBy("vector")
                       .agg(F.min("id").alias("first"), F.count("*").alias("copies")), "distinct-vectors")
    found = None
    for (size,) in ones.select(F.size("vector")).distinct().collect():
        alike = ones.where(F.size("vector") == size)
        axes = principal_axes(alike, size)
        blocks = _blocks(alike.select(F.col("first").alias("id"), "copies", "vector"), axes, size)
        packed = blocks.select("block", "ids", "copies", "units")
        links = (close_intervals(blocks.select("block", "cells", "low", "high")).join(packed, "block")
                 .join(packed.toDF("block_b", "ids_b", "copies_b", "units_b"), "block_b")
                 .groupBy("block", "block_b").applyInArrow(_compare(axes, size), "a long, b long, n long"))
        found = links if found is None else found.union(links)
    if found is None:
        return rows.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    found = materialize(found, "vector-links")
    same = rows.join(ones, "vector").select("id", "first", "copies")
    counts = (same.join(found.groupBy(F.col("a").alias("first")).agg(F.sum("n").alias("n")), "first", "left")
              .groupBy("id", "first").agg((F.first("copies") - 1 + F.coalesce(F.first("n"), F.lit(0))).alias("n"))
              .groupBy(F.col("id").alias("counted")).agg(F.sum("n").alias("n_links")))
    groups = connected_components(found.where("b IS NOT NULL").select("a", "b").union(same.where("id <> first").select("id", "first")))
    component = F.coalesce("component", "id")
    return (rows.join(counts, F.col("id") == F.col("counted"), "left").join(groups, F.col("id") == F.col("node"), "left")
            .select("id", F.when(F.col("vector").isNull(), 0).otherwise(F.coalesce("n_links", F.lit(0))).cast("long").alias("n_links"),
                    component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept")))
