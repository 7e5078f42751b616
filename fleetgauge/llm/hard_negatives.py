"""Hard negatives for contrastive training, from exact integer products of whole tiles.

Anchors and candidates are cut into tiles of integers, and every anchor tile meets
every candidate tile once per pass.  A tile of scores is their product by Strassen's
recursion, seven half-sized products instead of eight, exact in 64-bit integers.

The first pass keeps, for each anchor, a short heap of the best candidates with its own
label: the positives.  The second keeps a heap for each positive's window: the best
candidates of other labels whose score lies between two shares of the positive's.
Heaps of different tiles merge by taking the best of both, so no task sees more
than one pair of tiles.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from fleetgauge.llm.vector_blocks import best_partners, finite_vector, join_blocks, packed
from fleetgauge.session import materialize

SCALE = 256
# Below this many rows, columns or terms a product is formed directly.
SMALLEST = 32
TILE_BYTES = 2 << 20
ANCHORS = 1024


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two int64 matrices; odd sides are padded with zeros."""
    (m, k), n = a.shape, b.shape[1]
    if min(m, k, n) <= SMALLEST:
        return a @ np.ascontiguousarray(b.T).T
    if m % 2 or k % 2 or n % 2:
        return strassen(np.pad(a, ((0, m % 2), (0, k % 2))), np.pad(b, ((0, k % 2), (0, n % 2))))[:m, :n]
    (a11, a12), (a21, a22) = (np.hsplit(half, 2) for half in np.vsplit(a, 2))
    (b11, b12), (b21, b22) = (np.hsplit(half, 2) for half in np.vsplit(b, 2))
    product = np.empty((m, n), np.int64)
    c11, c12, c21, c22 = product[:m // 2, :n // 2], product[:m // 2, n // 2:], product[m // 2:, :n // 2], product[m // 2:, n // 2:]
    c11[:] = c22[:] = strassen(a11 + a22, b11 + b22)
    c21[:] = part = strassen(a21 + a22, b11)
    c22 -= part
    c12[:] = part = strassen(a11, b12 - b22)
    c22 += part
    part = strassen(a22, b21 - b11)
    c11 += part
    c21 += part
    part = strassen(a11 + a12, b22)
    c11 -= part
    c12 += part
    c22 += strassen(a21 - a11, b11 + b12)
    c11 += strassen(a12 - a22, b21 + b22)
    return product


def _highest(scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest allowed scores, ties by smaller id."""
    some = np.flatnonzero(allowed)
    if len(some) > k:
        some = some[scores[some] >= np.partition(scores[some], -k)[-k]]
    return some[np.lexsort((ids[some], -scores[some]))[:k]]


def _tile_pairs(batches, size: int):
    """Ids and labels of both tiles, the anchors' windows and all scores, for each pair of tiles."""
    for batch in batches:
        for row in batch.to_pylist():
            numbers = {c: np.frombuffer(row[c], np.int64) for c in row}
            anchors, values = numbers["anchor_values"].reshape(-1, size), numbers["values"].reshape(-1, size)
            yield numbers, strassen(anchors, values.T)


def _mine(anchors: DataFrame, rows: DataFrame, size: int, n_positives: int, n_negatives: int, low: int, high: int) -> DataFrame:
    """Negatives among vectors of one length."""
    def positives(batches):
        for numbers, scores in _tile_pairs(batches, size):
            found = [[], [], []]
            for anchor, label, near in zip(numbers["anchor_id"], numbers["anchor_label"], scores):
                best = _highest(near, numbers["id"], (numbers["label"] == label) & (numbers["id"] != anchor), n_positives)
                for values, new in zip(found, ([anchor] * len(best), numbers["id"][best], near[best])):
                    values.extend(new)
            yield pa.RecordBatch.from_arrays([pa.array(f, pa.int64()) for f in found], ["anchor_id", "positive_id", "score"])

    def negatives(batches):
        for numbers, scores in _tile_pairs(batches, size):
            found = [[], [], [], [], []]
            windows = (numbers[c].reshape(-1, n_positives) for c in ("positive_ids", "positive_scores"))
            for anchor, label, near, partners, limits in zip(numbers["anchor_id"], numbers["anchor_label"], scores, *windows):
                other = numbers["label"] != label
                for positive, limit in zip(partners.tolist(), limits.tolist()):
                    # In whole numbers: low * limit <= 100 * score <= high * limit.  Missing positives have limit -1, which no score meets.
                    best = _highest(near, numbers["id"], other & (near >= -(-low * limit // 100)) & (near <= high * limit // 100), n_negatives)
                    for values, new in zip(found, ([anchor] * len(best), [positive] * len(best), [limit] * len(best), numbers["id"][best], near[best])):
                        values.extend(new)
            yield pa.RecordBatch.from_arrays([pa.array(f, pa.int64()) for f in found],
                                             ["anchor_id", "positive_id", "positive_score", "negative_id", "score"])

    n_tiles = max(1, -(-rows.count() * size * 8 // TILE_BYTES))
    # Tables are read back from files, so a row keeps its number when a task is run again.
    dealt = lambda n: F.pmod(F.monotonically_increasing_id(), F.lit(n))
    tiles = materialize(packed(rows.select(dealt(n_tiles).alias("tile"), "id", "label", "values"), "tile"), "candidate-tiles")

    def meet_all(table):
        parts = max(1, -(-table.count() // ANCHORS))
        names = {"id": "anchor_id", "label": "anchor_label", "values": "anchor_values"}
        anchor_tiles = packed(table.select(dealt(parts).alias("part"), *[F.col(c).alias(names.get(c, c)) for c in table.columns]), "part")
        each = anchor_tiles.drop("part").withColumn("tile", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_tiles - 1).cast("long"))))
        return join_blocks(each, tiles, "tile", n_tiles).drop("tile")

    best = best_partners(meet_all(anchors).mapInArrow(positives, "anchor_id long, positive_id long, score long"),
                         ["anchor_id"], "positive_id", n_positives)
    listed = best.groupBy(F.col("anchor_id").alias("id")).agg(F.sort_array(F.collect_list(F.struct("rank", "positive_id", "score"))).alias("found"))
    filled = lambda c, missing: F.transform(F.sequence(F.lit(0), F.lit(n_positives - 1)), lambda i: F.coalesce(F.get(F.col("found")[c], i), F.lit(missing).cast("long")))
    windows = materialize(anchors.join(listed, "id").select("id", "label", "values", filled("positive_id", -1).alias("positive_ids"),
                                                             filled("score", -1).alias("positive_scores")), "anchor-windows")
    return meet_all(windows).mapInArrow(
        negatives, "anchor_id long, positive_id long, positive_score long, negative_id long, score long")


def hard_negatives(anchors: DataFrame, candidates: DataFrame, n_positives: int = 5, n_negatives: int = 3, low: int = 50, high: int = 95,
                   id_column: str = "vec_id", label_column: str = "label", vector_column: str = "embedding") -> DataFrame:
    """For each anchor and each of its ``n_positives`` nearest candidates of the same label, the
    ``n_negatives`` nearest of other labels that score from ``low`` to ``high`` per cent of the positive.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.  A score is the
    inner product of components multiplied by ``SCALE`` and rounded down; equal scores go by
    ascending id.  A positive with a score below 0 has an empty window.

    Rows take no part if their id, label or vector is NULL or the vector is empty or holds a NULL
    or non-finite component; only vectors of one length are compared.  Rows that repeat an
    id are never each other's partners, and an id found more than once counts once.
    """
    def usable(table, purpose):
        whole = F.transform(finite_vector(vector_column), lambda x: F.floor(x * F.lit(float(SCALE))))
        rows = table.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"), whole.alias("values"))
        return materialize(rows.dropna(), purpose)

    asked, rows = usable(anchors, "anchors"), usable(candidates, "candidates")
    found = asked.sparkSession.createDataFrame([], "anchor_id long, positive_id long, positive_score long, negative_id long, score long")
    for (size,) in asked.select(F.size("values")).distinct().collect():
        alike = F.size("values") == size
        found = found.union(_mine(asked.where(alike), rows.where(alike), size, n_positives, n_negatives, low, high))
    return best_partners(found, ["anchor_id", "positive_id", "positive_score"], "negative_id", n_negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", F.col("score").alias("negative_score"))
