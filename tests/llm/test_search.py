"""Lexical search, nearest neighbours and hard negatives against brute force on small made-up rows."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from fleetgauge.llm import hard_negatives, lexical_search, multi_index

LOWER = str.maketrans({c: c + 32 for c in range(65, 91)})


def terms(text):
    return [t.translate(LOWER) for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


def ranked(documents, items, k):
    found = [(id_, Counter(terms(text))) for id_, text in documents]
    n, length = sum(1 for _, c in found if c), sum(sum(c.values()) for _, c in found)
    holders = Counter(t for _, c in found for t in c)
    rows = []
    for item, text in set(items):
        scores = []
        for id_, tf in found:
            if tf and id_ is not None:
                m = 25 + 75 * sum(tf.values()) * n // length
                scores.append((-sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) * (10**9 * tf[t] // (1000 * tf[t] + 8 * m))
                                    for t in terms(text) if tf[t]), id_))
        rows += [(item, rank, id_, -score) for rank, (score, id_) in enumerate(sorted(s for s in scores if s[0] < 0)[:k], 1)]
    return sorted(rows)


@pytest.mark.parametrize("k", [1, 10])
def test_lexical_search(spark, monkeypatch, k):
    # Few places in a sketch and few texts at once, so that bounds are loose and thresholds carry over.
    monkeypatch.setattr(lexical_search, "SKETCH_BITS", 4)
    monkeypatch.setattr(lexical_search, "TEXTS", 7)
    monkeypatch.setattr(lexical_search, "AT_ONCE", 2)
    random = np.random.default_rng(3)
    words = ["Été", "b2b", "naïve", *[f"w{i}" for i in range(40)]]
    text = lambda n: " - ".join(words[i] for i in np.minimum(random.geometric(0.08, n), len(words)) - 1)
    documents = [(i, text(int(random.integers(1, 60)))) for i in range(60)]
    documents += [(60, documents[3][1]), (61, None), (62, ""), (63, "?!"), (None, "w1 w2"), (64, "w5 " * 20000), (5, "w7 W7")]
    items = [(i, text(12)) for i in range(8)] + [(8, None), (9, "unheard"), (10, "w1 W1 été Été"), (3, "w9"), (10, "w1 W1 été Été")]
    docs = spark.createDataFrame([(i, t, "clash", 0) for i, t in documents], "doc_id long, text string, rank string, score int")
    got = lexical_search.search(docs, spark.createDataFrame(items, "item_id long, text string"), k)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(tuple(r) for r in got.collect()) == ranked(documents, items, k)
    assert lexical_search.search(docs.limit(0), spark.createDataFrame(items, "item_id long, text string")).isEmpty()
    assert lexical_search.search(docs, spark.createDataFrame([], "item_id long, text string")).isEmpty()


ODD_VECTORS = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0]]
SCHEMA = "vec_id long, embedding array<double>, label int, rank string"


def embeddings(n=900):
    random = np.random.default_rng(5)
    vectors = random.normal(size=(12, 16))[random.integers(0, 12, n)] + random.normal(size=(n, 16)) * 0.4
    vectors[100:130] = vectors[100]
    return vectors


def test_nearest_neighbours(spark, monkeypatch):
    monkeypatch.setattr(multi_index, "CENTROIDS", 8)
    monkeypatch.setattr(multi_index, "BLOCK_BYTES", 100 * 16 * 8)
    vectors = embeddings()
    rows = [(i, v.tolist(), 0, "") for i, v in enumerate(vectors)] + [(9000 + i, v, 0, "") for i, v in enumerate(ODD_VECTORS)]
    frame = spark.createDataFrame([*rows, (None, [1.0] * 16, 0, "")], SCHEMA)
    got = {}
    for r in multi_index.nearest(frame.where("vec_id % 10 = 0"), frame, 10).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert set(got) == set(range(0, 900, 10))
    found = 0
    for query, near in got.items():
        scores = (vectors * vectors[query]).sum(1)
        assert [r for r, _, _ in near] == list(range(1, 11)) and query not in {i for _, i, _ in near}
        assert all(abs(score - scores[i]) < 1e-12 for _, i, score in near)
        assert near == sorted(near, key=lambda r: (-r[2], r[1]))
        scores[query] = -np.inf
        found += len(set(np.lexsort((np.arange(900), -scores))[:10]) & {i for _, i, _ in near})
    assert found >= 0.9 * 900
    # Of equal vectors, those with the smallest ids are returned.
    for near in got.values():
        copies = [i for _, i, _ in near if 100 <= i < 130]
        assert len(set(range(100, max(copies, default=99) + 1)) - set(copies)) <= 1  # one may be the query


def test_neighbours_in_tiny_and_empty_tables(spark):
    rows = spark.createDataFrame([(1, [1.0, 0.0], 0, ""), (2, [0.5, 0.5], 0, ""), (3, [-1.0, 0.0], 0, "")], SCHEMA)
    assert [tuple(r) for r in multi_index.nearest(rows.where("vec_id = 1"), rows).orderBy("rank").collect()] == [(1, 1, 2, 0.5), (1, 2, 3, -1.0)]
    assert multi_index.nearest(rows.limit(0), rows).isEmpty() and multi_index.nearest(rows, rows.limit(0)).isEmpty()
    assert multi_index.nearest(rows.limit(1), rows.limit(1)).isEmpty()


def test_cells_come_by_summed_distance():
    random = np.random.default_rng(1)
    first, second = random.random((2, multi_index.CENTROIDS))
    counts = np.ones(multi_index.CENTROIDS ** 2, int)
    counts[::3] = 0
    sums = (first[:, None] + second).ravel()
    want = [c for c in np.argsort(sums) if counts[c]][:500]
    assert multi_index.visited_cells(first, second, counts, 500) == want


@pytest.mark.parametrize("shape", [(0, 3, 4), (1, 1, 1), (40, 33, 70), (129, 64, 257)])
def test_strassen_is_exact(shape):
    random = np.random.default_rng(2)
    a, b = random.integers(-10**6, 10**6, shape[:2]), random.integers(-10**6, 10**6, shape[1:])
    assert (hard_negatives.strassen(a, b) == a @ b).all()


def test_hard_negatives(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "TILE_BYTES", 16 * 8 * 150)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 20)
    vectors = embeddings()
    labels = np.random.default_rng(8).choice(4, len(vectors), p=[0.6, 0.3, 0.095, 0.005])
    rows = [(i, v.tolist(), int(label), "") for i, (v, label) in enumerate(zip(vectors, labels))]
    frame = spark.createDataFrame([*rows, (9999, [1.0] * 16, None, ""), *[(9000 + i, v, 1, "") for i, v in enumerate(ODD_VECTORS)]], SCHEMA)
    whole = np.floor(256 * np.vstack([vectors, np.zeros(16)])).astype(int)  # the zero vector takes part, as row 9002
    ids, labels = np.array([*range(900), 9002]), np.array([*labels, 1])
    want = set()
    for anchor in range(0, 900, 25):
        scores = whole @ whole[anchor]
        order = np.lexsort((ids, -scores))
        for p in [i for i in order if labels[i] == labels[anchor] and i != anchor][:5]:
            fits = [i for i in order if labels[i] != labels[anchor] and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]][:3]
            want |= {(anchor, int(ids[p]), rank, int(ids[i]), int(scores[p]), int(scores[i])) for rank, i in enumerate(fits, 1)}
    got = hard_negatives.hard_negatives(frame.where("vec_id % 25 = 0 AND vec_id < 900"), frame)
    assert {tuple(r) for r in got.collect()} == want and got.count() == len(want)
    assert hard_negatives.hard_negatives(frame, frame.limit(0)).isEmpty() and hard_negatives.hard_negatives(frame.limit(0), frame).isEmpty()
