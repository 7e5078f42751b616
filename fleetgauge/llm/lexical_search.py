"""Ranked lexical search with upper bounds from hashed max-sketches.

A document's sketch is a short row of numbers.  Each of its terms has an impact
(how much the term counts there), is hashed to one place of the sketch, and the
place keeps the largest impact that falls on it.  Looking up a query's terms in the
sketch can therefore only overrate the document.  One product of matrices bounds the
scores of many documents for all queries; each query then scores documents exactly,
the highest bound first, and stops as soon as no bound reaches its k-th best score.

Texts are read where they lie, once for the statistics and once to rank them.  Only
each task's best documents of every query are shuffled.
"""

from __future__ import annotations

import functools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from fleetgauge.llm.shingles import chunks, word_hashes

# Terms are runs of ASCII letters and digits and of all other characters beyond ASCII.
IN_TERM = np.zeros(256, bool)
IN_TERM[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True
SKETCH_BITS = 12
# Queries that are searched for together, and documents that are sketched together.
QUERIES = 4096
TEXTS = 1000
AT_ONCE = 64
# Entries of the table of a few documents' impacts by query term.
LOOKUPS = 1 << 23


def _terms(texts: list[str | None]):
    """For each chunk of texts: how many it has, and the text and hash of every term."""
    for chunk in chunks(texts):
        begin, hashes = word_hashes(np.frombuffer(b"\n".join(chunk) + b"\n", np.uint8), IN_TERM)
        yield len(chunk), np.searchsorted(np.cumsum([len(t) + 1 for t in chunk]), begin, "right"), hashes


def _known(vocabulary: np.ndarray, text: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted pairs of text and query term, as one number each, and how often they occur."""
    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    hit = vocabulary[at] == hashes
    return np.unique(text[hit] * len(vocabulary) + at[hit], return_counts=True)


def _impacts(tf: np.ndarray, length: np.ndarray) -> np.ndarray:
    return 1_000_000_000 * tf // (1000 * tf + 8 * length)


def _statistics(documents: DataFrame, vocabulary: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all terms with repeats, and the documents that hold each query term."""
    size = len(vocabulary)

    def count(batches):
        total = np.zeros(size + 2, np.int64)
        for batch in batches:
            for row in range(0, batch.num_rows, TEXTS):
                for n, text, hashes in _terms(batch.column(0).slice(row, TEXTS).to_pylist()):
                    total[:size] += np.bincount(_known(vocabulary, text, hashes)[0] % size, minlength=size)
                    total[size:] += len(np.unique(text)), len(text)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["at", "total"])

    total = np.zeros(size + 2, np.int64)
    for at, value in documents.select("text").mapInArrow(count, "at long, total long").groupBy("at").agg(F.sum("total")).collect():
        total[at] = value
    return int(total[size]), int(total[size + 1]), total[:size]


class _Best:
    """The best documents that a task has found for one query."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def threshold(self) -> int:
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate((self.scores, scores[scores > 0])), np.concatenate((self.ids, ids[scores > 0]))
        order = np.lexsort((ids, -scores))[:self.k]
        self.scores, self.ids = scores[order], ids[order]


def _search_block(documents: DataFrame, texts: list[str | None], k: int) -> DataFrame:
    """``query`` (place in ``texts``), ``id`` and ``score`` of the best documents of each task."""
    found = [(text + first, hashes) for first, (_, text, hashes) in _numbered(texts)]
    query_of = np.concatenate([t for t, _ in found] or [np.zeros(0, np.int64)])
    vocabulary, term = np.unique(np.concatenate([h for _, h in found] or [np.zeros(0, np.uint64)]), return_inverse=True)
    if not len(vocabulary):
        return documents.sparkSession.createDataFrame([], "query long, id long, score long")
    n_documents, n_terms, holders = _statistics(documents, vocabulary)
    rarity = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * df + 1))) for df in holders.tolist()])

    # Each query's distinct terms with what one unit of impact adds to the score, repeats included.
    pairs, repeats = np.unique(query_of * len(vocabulary) + term, return_counts=True)
    owner, used = pairs // len(vocabulary), pairs % len(vocabulary)
    gain = rarity[used] * repeats
    bounds_of = np.zeros((1 << SKETCH_BITS, len(texts)), np.float32)
    np.add.at(bounds_of, (vocabulary[used] >> np.uint64(64 - SKETCH_BITS), owner), gain)
    begins = np.searchsorted(owner, np.arange(len(texts) + 1))

    together = max(1, min(TEXTS, LOOKUPS // len(vocabulary)))

    def rank(batches):
        best = [_Best(k) for _ in texts]
        thresholds = np.ones(len(texts))
        for batch in batches:
            for row in range(0, batch.num_rows, together):
                part, first = batch.slice(row, together), 0
                for n, text, hashes in _terms(part.column(1).to_pylist()):
                    ids, first = part.column(0).slice(first, n), first + n
                    lengths = np.bincount(text, minlength=n)
                    lengths = np.array([25 + 75 * length * n_documents // n_terms for length in lengths.tolist()])
                    bounds = _sketches(n, text, hashes, lengths) @ bounds_of
                    bounds *= 1.001  # more than what rounding can take away
                    bounds[ids.is_null().to_numpy(zero_copy_only=False)] = 0
                    ids = ids.fill_null(0).to_numpy()
                    here, tf = _known(vocabulary, text, hashes)
                    impacts = np.zeros((n, len(vocabulary)), np.int32)
                    impacts.flat[here] = _impacts(tf, lengths[here // len(vocabulary)])
                    for query in np.flatnonzero(bounds.max(0, initial=0) >= thresholds):
                        terms, gains = used[begins[query]:begins[query + 1]], gain[begins[query]:begins[query + 1]]
                        bound = bounds[:, query]
                        waiting = np.flatnonzero(bound >= thresholds[query])
                        waiting = waiting[np.argsort(-bound[waiting])]
                        while len(waiting) and bound[waiting[0]] >= thresholds[query]:
                            now, waiting = waiting[:AT_ONCE], waiting[AT_ONCE:]
                            best[query].add(impacts[now[:, None], terms] @ gains, ids[now])
                            thresholds[query] = best[query].threshold
        yield pa.RecordBatch.from_arrays([
            pa.array(np.repeat(np.arange(len(texts)), [len(b.ids) for b in best])),
            pa.array(np.concatenate([b.ids for b in best])), pa.array(np.concatenate([b.scores for b in best]))], ["query", "id", "score"])

    return documents.mapInArrow(rank, "query long, id long, score long")


def _numbered(texts):
    first = 0
    for found in _terms(texts):
        yield first, found
        first += found[0]


def _sketches(n: int, text: np.ndarray, hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The largest impact at each place, a row for each of ``n`` texts.

    44 bits tell a text's terms apart here: two terms taken for one only raise an impact.
    """
    terms, tf = np.unique((text.astype(np.uint64) << np.uint64(44)) | (hashes >> np.uint64(20)), return_counts=True)
    place = (terms >> np.uint64(44 - SKETCH_BITS)).astype(np.int64)  # text, then the first bits of the hash
    sketches = np.zeros(n << SKETCH_BITS, np.float32)
    if len(place):
        starts = np.flatnonzero(np.diff(place, prepend=-1))
        sketches[place[starts]] = np.maximum.reduceat(_impacts(tf, lengths[place >> SKETCH_BITS]), starts)
    return sketches.reshape(n, 1 << SKETCH_BITS)


def search(documents: DataFrame, queries: DataFrame, k: int = 10, id_column: str = "doc_id", text_column: str = "text",
           query_column: str = "item_id", query_text: str = "text") -> DataFrame:
    """The ``k`` documents with the highest score above 0 for each query.

    Returns ``query_column``, ``rank`` (from 1), ``id_column`` and ``score``; equal scores go by
    ascending id.  A rare term counts more than a frequent one, and a
    term counts more in a short document; repeats in the query add up, those in the document add less and less.

    NULL or empty texts have no terms: such a query has no rows, such a document is never
    found.  A document without id counts in the statistics and is never found either.
    Identical queries count once; queries that share an id but differ in text are ranked one by one.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    asked = queries.select(F.col(query_column).alias("name"), F.col(query_text).alias("text")).distinct()
    parts = max(1, -(-asked.count() // QUERIES))
    results = []
    for part in range(parts):
        block = asked.where(F.pmod(F.xxhash64("name", "text"), F.lit(parts)) == part).orderBy("name", "text").collect()
        names = spark.createDataFrame([(n, row.name) for n, row in enumerate(block)],
                                      f"query long, name {asked.schema['name'].dataType.simpleString()}")
        best = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
        results.append(_search_block(texts, [row.text for row in block], k).withColumn("rank", best).where(F.col("rank") <= k)
                       .join(names, "query").select(F.col("name").alias(query_column), "rank", F.col("id").alias(id_column), "score"))
    return functools.reduce(DataFrame.union, results)
