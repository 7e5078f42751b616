"""Near-duplicate documents by SetSketch registers.

1. Each document's set of word shingles is summed up in ``REGISTERS`` registers.
   Register i holds ``floor(1 - log_b(x))``, cut to its range, for the smallest of the
   set's exponentially distributed hash values x.  Equal sets have equal
   registers, registers of a union are the maxima, and the more two sets share,
   the more registers agree.  Documents with equal sets go on as one.
2. Registers are banded.  Documents that agree in a band meet under the smallest
   id of that band's bucket, the pivot.  A pair at similarity 0.75 misses all
   bands with a chance below 1e-7.
3. Within a pivot's group the likelihood of the joint registers, given both set
   sizes, estimates each pair's similarity.  Pairs far below the threshold are
   put aside, the others are verified on their full shingle sets.
4. Connected components of the verified links are the groups of near copies.

Large groups are worked on in blocks.  First each block is compared within itself
and with the pivot.  Documents linked to the pivot belong together already; only the
others are then compared with the blocks they have not met.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from fleetgauge.llm.components import connected_components, spanning_links
from fleetgauge.llm.shingles import shingle_sets
from fleetgauge.session import materialize

REGISTERS = 96
BAND = 3
SCALE = 1.001
RATE = 20
SIMILAR_PERCENT = 75
# Five standard errors of an estimate from REGISTERS registers.
MARGIN = 0.23
BLOCK = 256
COLUMNS = 4096


def sketch(hashes: np.ndarray) -> np.ndarray:
    """The registers of a set of 64-bit hashes."""
    factors = np.random.default_rng(7).integers(0, 2**63, REGISTERS, np.uint64) * np.uint64(2) + np.uint64(1)
    least = np.full(REGISTERS, 2**32 - 1, np.uint64)
    for at in range(0, len(hashes), 4096):
        least = np.minimum(least, ((hashes[at:at + 4096, None] * factors) >> np.uint64(32)).min(0))
    smallest = -np.log1p(-(least + 0.5) / 2**32) / RATE
    return np.clip(np.floor(1 - np.log(smallest) / np.log(SCALE)), 0, 2**15 - 1).astype(np.int16)


def estimated_similarity(registers: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The most likely Jaccard similarity of every pair of sketched sets."""
    above = np.zeros((len(sizes), len(sizes)), np.int16)
    for column in registers.T:
        above += column[:, None] > column
    equal = REGISTERS - above - above.T
    share = sizes[:, None] / (sizes[:, None] + sizes)
    chance = lambda x: -np.log1p(-np.clip(x, 1e-9, 1) * (SCALE - 1) / SCALE) / np.log(SCALE)
    best, most = np.zeros(share.shape), np.full(share.shape, -np.inf)
    for similarity in np.linspace(0, 1, 41):
        first, second = chance(share - share.T * similarity), chance(share.T - share * similarity)
        likelihood = above * np.log(first) + above.T * np.log(second) + equal * np.log(np.clip(1 - first - second, 1e-9, 1))
        best, most = np.where(likelihood > most, similarity, best), np.maximum(likelihood, most)
    return best


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """The size of the intersection of every pair of sets."""
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, columns, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    number = np.cumsum(uses > 1) - 1  # of the values that more than one set holds
    rows, columns = rows[uses[columns] > 1], number[columns[uses[columns] > 1]]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    counts = np.zeros((len(sets), len(sets)), np.float32)
    for at in range(0, int(number[-1]) + 1 if len(number) else 0, COLUMNS):
        a, b = np.searchsorted(columns, (at, at + COLUMNS))
        held = np.zeros((len(sets), COLUMNS), np.float32)
        held[rows[a:b], columns[a:b] - at] = 1
        counts += held @ held.T
    return counts.astype(np.int64)


def similar_pairs(texts: list[str], registers: list[bytes], sizes: np.ndarray) -> np.ndarray:
    """A matrix that is true where two texts are verified near copies.

    Set sizes are counted anew: where rows repeat a doc_id, a text can stand beside another one's registers.
    """
    sketches = np.array([np.frombuffer(r, np.int16) for r in registers])
    plausible = estimated_similarity(sketches, sizes.astype(float)) >= SIMILAR_PERCENT / 100 - MARGIN
    np.fill_diagonal(plausible, False)
    looked_at = np.flatnonzero(plausible.any(0))
    similar = np.zeros(plausible.shape, bool)
    if len(looked_at):
        sets = list(shingle_sets([texts[i] for i in looked_at]))
        shared, n = shared_counts(sets), np.array([len(s) for s in sets])
        similar[np.ix_(looked_at, looked_at)] = 100 * shared >= SIMILAR_PERCENT * (n[:, None] + n - shared)
        np.fill_diagonal(similar, False)
    return similar & plausible


def _block_links(table: pa.Table) -> pa.Table:
    """Verified links within one block; the pivot, if present, comes first."""
    table = table.sort_by([("leads", "descending"), ("id", "ascending")])
    ids = table["id"].to_numpy()
    similar = similar_pairs(table["text"].to_pylist(), table["registers"].to_pylist(), table["n_shingles"].to_numpy())
    a, b = spanning_links(ids, similar)
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def signatures(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_key`` (equal for equal sets) and ``registers`` of whole texts."""
    def sign(batches):
        for batch in batches:
            n, keys, registers = [], [], []
            for hashes in shingle_sets(batch.column(1).to_pylist()):
                n.append(len(hashes))
                keys.append(hashlib.blake2b(hashes.tobytes(), digest_size=16).digest())
                registers.append(sketch(hashes).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64()), pa.array(keys, pa.binary()),
                                              pa.array(registers, pa.binary())], ["doc_id", "n_shingles", "set_key", "registers"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sign, "doc_id long, n_shingles long, set_key binary, registers binary")


def _verified(placed: DataFrame, documents: DataFrame) -> DataFrame:
    texts = documents.select(F.col("doc_id").cast("long").alias("id"), "text")
    return (placed.join(texts, "id").groupBy("pivot", "part", "other")
            .applyInArrow(_block_links, "a long, b long"))


def near_duplicate_links(documents: DataFrame, signed: DataFrame) -> DataFrame:
    """Verified links (``a``, ``b``) that connect all near copies with different shingle sets."""
    ones = (signed.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_key", "n_shingles")
            .agg(F.min("doc_id").alias("id"), F.any_value("registers").alias("registers")))
    width = 2 * BAND
    keys = F.transform(F.sequence(F.lit(0), F.lit(REGISTERS // BAND - 1)),
                       lambda i: F.xxhash64(i, F.substring("registers", i * width + 1, F.lit(width))))
    banded = ones.select("id", F.explode(keys).alias("band"))
    pivots = banded.groupBy("band").agg(F.min("id").alias("pivot"), F.count("*").alias("n")).where("n > 1").drop("n")
    members = banded.join(pivots, "band").select("pivot", "id").distinct()
    parts = members.groupBy("pivot").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"))
    grouped = materialize(members.join(parts, "pivot").join(ones.drop("set_key"), "id")
                          .withColumn("leads", F.col("id") == F.col("pivot"))
                          .withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")), "near-copy-groups")

    everywhere = F.when(F.col("leads"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array("part"))
    near = materialize(_verified(grouped.withColumn("part", F.explode(everywhere)).withColumn("other", F.lit(0)), documents), "near-copies")

    # In groups of several blocks: documents that are no near copies of the pivot, against all blocks.
    large = grouped.where("parts > 1 AND NOT leads")
    to_pivot = near.select(F.col("a").alias("pivot"), F.col("b").alias("id"))
    apart = large.join(to_pivot, ["pivot", "id"], "left_anti")
    bundles = apart.groupBy("pivot").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("bundles"))
    left = (apart.join(bundles, "pivot").withColumn("other", F.pmod(F.xxhash64("id", F.lit(1)), F.col("bundles")).cast("int"))
            .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    right = large.join(bundles, "pivot").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("bundles") - 1)))
    across = left.unionByName(right).dropDuplicates(["pivot", "part", "other", "id"])
    return near.union(_verified(across, documents))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` (the smallest doc_id reachable over links)
    and ``kept`` (whether that is the document itself), a row for each row of ``documents``.

    Empty, wordless and NULL texts have no shingles and no links.  Rows that
    repeat a doc_id count as one document with several texts.  A NULL doc_id
    links with nothing, has no component and is kept.
    """
    signed = materialize(signatures(documents), "signatures")
    same = signed.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("first"))
    copies = signed.where("n_shingles > 0").join(same, "set_key").where("doc_id <> first").select("doc_id", "first")
    groups = connected_components(near_duplicate_links(documents, signed).union(copies))
    component = F.coalesce("component", "doc_id")
    return (signed.join(groups, signed["doc_id"] == groups["node"], "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")))
