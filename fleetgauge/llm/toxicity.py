"""Toxicity scores from a factorization machine over hashed terms.

Each distinct word of a text, and each distinct word beginning, switches on one of
``2**BITS`` features.  A feature has a weight and a short vector; besides the
weights, the products of all pairs of vectors add to the score.  So two terms
that are harmless alone, an insult and the mention of a group say, can be
learnt as toxic together.

The model is fitted by numpy on at most ``MOST_ROWS`` labelled rows, picked by a hash
of their id.  Scoring is spread over the cluster and reads whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from fleetgauge.llm.shingles import chunks, word_hashes

BITS = 18
RANK = 4
BEGINNING = 5
MOST_ROWS = 20_000
EPOCHS = 6
BATCH = 64
# Texts taken out of an Arrow batch at a time.
TEXTS = 500
RATE = 0.1
SHRINK = 1e-5
LETTERS = np.zeros(256, bool)
LETTERS[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True


@dataclass
class Model:
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """The probability that each text is toxic, computed over a few MB of text at a time."""
        found = [1 / (1 + np.exp(-np.clip(self._margins(*chunk)[0], -30, 30))) for chunk in text_features(texts)]
        return np.concatenate(found or [np.zeros(0)])

    def _margins(self, features, begins):
        add = lambda x: np.diff(np.concatenate((np.zeros((1, *x.shape[1:])), np.cumsum(x, 0, dtype=float)))[begins], axis=0)
        vectors = self.vectors[features]
        sums = add(vectors)
        return self.bias + add(self.weights[features]) + (sums ** 2 - add(vectors ** 2)).sum(1) / 2, vectors, sums


def text_features(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each chunk of texts, their sorted distinct features in a row, and where each
    text's begin (one entry more than texts)."""
    for chunk in chunks(texts):
        data = np.frombuffer(b"\n".join(chunk) + b"\n", np.uint8)
        begin, words = word_hashes(data, LETTERS)
        beginnings = word_hashes(data, LETTERS, BEGINNING)[1] + np.uint64(1)
        text = np.searchsorted(np.cumsum([len(t) + 1 for t in chunk]), begin, "right").astype(np.uint64)
        bucket = np.concatenate((words, beginnings)) >> np.uint64(64 - BITS)
        both = np.unique((np.concatenate((text, text)) << np.uint64(BITS)) | bucket)
        counts = np.bincount((both >> np.uint64(BITS)).astype(np.int64), minlength=len(chunk))
        yield (both & np.uint64(2**BITS - 1)).astype(np.int32), np.concatenate(([0], np.cumsum(counts)))


def _pace(rows: list[np.ndarray], labels: np.ndarray, rate: float) -> np.ndarray:
    """How fast each feature may learn: slowly unless toxic rows have it clearly more or
    less often than chance would explain.  Words seen once cannot then take the blame for a label."""
    seen = np.bincount(np.concatenate(rows), minlength=2**BITS)
    toxic = np.bincount(np.concatenate(rows), np.repeat(labels, [len(r) for r in rows]), 2**BITS)
    surprise = np.abs(toxic - seen * rate) / np.sqrt(seen * rate + 0.3)
    return np.clip((surprise - 1.5) / 2, 0.01, 2)[:, None]


def fit(rows: list[np.ndarray], labels: np.ndarray) -> Model:
    """Fit by stochastic gradient steps whose size shrinks for each parameter as it moves.

    Without rows nothing is known to be toxic, and every text scores 0.25.
    """
    if not len(rows):
        return Model(float(np.log(1 / 3)), np.zeros(2**BITS, np.float32), np.zeros((2**BITS, RANK), np.float32))
    random = np.random.default_rng(11)
    rate = (labels.sum() + 0.5) / (len(labels) + 1)
    model = Model(float(np.log(rate / (1 - rate))), np.zeros(2**BITS, np.float32),
                  random.normal(0, 0.01, (2**BITS, RANK)).astype(np.float32))
    pace = _pace(rows, labels, rate)
    moved = np.full((2**BITS, RANK + 1), 1e-2, np.float32)
    for _ in range(EPOCHS):
        for picked in np.array_split(random.permutation(len(rows)), -(-len(rows) // BATCH)):
            batch = [rows[i] for i in picked]
            counts = [len(r) for r in batch]
            features = np.concatenate(batch)
            begins = np.concatenate(([0], np.cumsum(counts)))
            margins, vectors, sums = model._margins(features, begins)
            error = 1 / (1 + np.exp(-np.clip(margins, -30, 30))) - labels[picked]
            model.bias -= 0.01 * float(error.mean())
            each = np.repeat(error, counts)[:, None]
            slope = np.hstack((each, each * (np.repeat(sums, counts, 0) - vectors)))
            used, place = np.unique(features, return_inverse=True)
            steps = np.stack([np.bincount(place, column, len(used)) for column in slope.T], 1)
            steps += SHRINK * np.column_stack((model.weights[used], model.vectors[used]))
            moved[used] += steps ** 2
            steps *= pace[used] * RATE / np.sqrt(moved[used])
            model.weights[used] -= steps[:, 0]
            model.vectors[used] -= steps[:, 1:]
    return model


def train(documents: DataFrame, marks: DataFrame, most_rows: int = MOST_ROWS) -> Model:
    """Fit on the texts of ``documents`` whose doc_id has a ``label`` (0 or 1) in ``marks``.

    At most ``most_rows`` marks are used, so the join sends only those to the
    documents and moves no text.  Without any, every text scores 0.25.
    """
    def features(batches):
        for batch in batches:
            first = 0
            for found, begins in text_features(batch.column(0).to_pylist()):
                labels, first = batch.column(1).slice(first, len(begins) - 1), first + len(begins) - 1
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(begins.astype(np.int32), found), labels], ["features", "label"])

    picked = marks.where("label IS NOT NULL").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
    rows = (documents.join(F.broadcast(picked), "doc_id").select("text", F.col("label").cast("int"))
            .mapInArrow(features, "features array<int>, label int").limit(most_rows).toArrow())
    held = rows["features"].combine_chunks()
    flat, begins = held.flatten().to_numpy(), np.concatenate(([0], np.cumsum(held.value_lengths().to_numpy()))).astype(int)
    return fit([flat[a:b] for a, b in zip(begins[:-1], begins[1:])], rows["label"].to_numpy())


def toxicity(text: str, model: Model) -> Column:
    """The score (0 to 1) of the column ``text``; NULL scores like empty text.

    Only the text travels to Python, and the rest of the row stays where it is.
    """
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *[model.scores(texts.slice(at, TEXTS).to_pylist()) for at in range(0, len(texts), TEXTS)]]))

    return F.arrow_udf(scored, "double")(F.col(text))


def score(documents: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``toxicity`` of every row."""
    return documents.select(F.col("doc_id").cast("long"), toxicity("text", model).alias("toxicity"))


def drop_toxic(documents: DataFrame, model: Model, threshold: float = 0.5) -> DataFrame:
    """The rows of ``documents``, with all their columns, whose text scores below ``threshold``."""
    return documents.where(toxicity("text", model) < threshold)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: one id in five, by checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train_on_labels(documents: DataFrame, labels: DataFrame) -> Model:
    """Fit on the labelled documents that are not held out; a document labelled twice counts as toxic if either says so."""
    marks = labels.where("toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("label")).where(~held_out(F.col("doc_id")))
    return train(documents.select("doc_id", "text"), marks)
