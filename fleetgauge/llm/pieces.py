"""SentencePiece encoding and decoding in numpy.

Texts are cut into words (spaces and what follows them), and each distinct word of a
batch is segmented once.  Words of equal length advance together: hashes of all
their substrings probe the sorted keys of the vocabulary's pieces, which gives a
table of piece ids by start and end.  What follows depends on the kind of model:

* unigram: Viterbi.  For each end position the best start is found for all words at
  once and stored as a backpointer.
* BPE: the piece that scores highest among neighbouring symbols is merged first, in all
  words at once, until nothing merges.  The scores of such a model are merge ranks,
  and the path with the best sum is not the segmentation it defines.

Characters without a piece become byte pieces, or the unknown piece if there are none.
"""

from __future__ import annotations

import heapq
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from fleetgauge.llm.shingles import BASE, INVERSE, mixed, powers

SPACE = "▁"
WORD = re.compile(" +[^ ]*")
# Longer words are merged one at a time, with a heap; their table would grow with the square.
LONGEST = 24
TOGETHER = 4096
CHUNK_CHARS = 4 << 20
# Words whose ids a task keeps at hand.
REMEMBERED = 200_000


@dataclass
class Vocabulary:
    """Pieces with their scores; ``special`` marks those never found in text (control, unknown, byte)."""

    pieces: list[str]
    scores: np.ndarray
    special: np.ndarray
    surfaces: list[bytes]
    unknown: int
    bytes_from: int | None
    merges: bool

    def __post_init__(self):
        self.ids = {p: i for i, p in enumerate(self.pieces) if not self.special[i]}
        keys = np.array([_text_hash(p) for p in self.ids], np.uint64)
        order = np.argsort(keys)
        self.keys, self.key_ids = keys[order], np.array(list(self.ids.values()), np.int32)[order]
        self.maybe = np.zeros(1 << 20, bool)  # by the first 20 bits: most substrings are no piece and need no search
        self.maybe[(keys >> np.uint64(44)).astype(int)] = True
        self.longest = max(map(len, self.ids))
        self.one_word = not any(SPACE in p.lstrip(SPACE) for p in self.ids)

    def character(self, c: str) -> list[int]:
        if c in self.ids:
            return [self.ids[c]]
        return [self.unknown] if self.bytes_from is None else [self.bytes_from + b for b in c.encode("utf-8", "surrogatepass")]


def load_vocabulary(path: str) -> Vocabulary:
    """Read a SentencePiece model file."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids = range(len(model))
    pieces, scores = [model.id_to_piece(i) for i in ids], np.array([model.get_score(i) for i in ids])
    is_byte = np.array([model.is_byte(i) for i in ids])
    control = np.array([model.is_control(i) or model.is_unknown(i) for i in ids])
    surfaces = [bytes([int(p[3:5], 16)]) if b else b"" if c else p.replace(SPACE, " ").encode()
                for p, b, c in zip(pieces, is_byte, control)]
    surfaces[model.unk_id()] = " ⁇ ".encode()
    # Merge ranks are whole numbers, log probabilities are not.
    merges = bool(np.all(scores[~is_byte & ~control] % 1 == 0))
    return Vocabulary(pieces, scores, is_byte | control, surfaces, model.unk_id(),
                      int(np.argmax(is_byte)) if is_byte.any() else None, merges)


def _substring_hashes(codes: np.ndarray, start: int, end: int, sums: np.ndarray) -> np.ndarray:
    back = np.uint64(pow(INVERSE, start, 1 << 64))
    return mixed((sums[:, end] - sums[:, start]) * back + np.uint64(end - start))


def _running_sums(codes: np.ndarray) -> np.ndarray:
    weighed = np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * powers(BASE, codes.shape[1]), axis=1, dtype=np.uint64)
    return np.concatenate((np.zeros((len(codes), 1), np.uint64), weighed), axis=1)


def _text_hash(text: str) -> int:
    codes = np.array([[ord(c) for c in text]], np.uint32)
    return int(_substring_hashes(codes, 0, len(text), _running_sums(codes))[0])


def piece_table(codes: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """``table[word, start, end]``: the piece that is this substring, or -1."""
    n, length = codes.shape
    table, sums = np.full((n, length + 1, length + 1), -1, np.int32), _running_sums(codes)
    for start in range(length):
        for end in range(start + 1, min(length, start + vocabulary.longest) + 1):
            hashes = _substring_hashes(codes, start, end, sums)
            words = np.flatnonzero(vocabulary.maybe[hashes >> np.uint64(44)])
            at = np.minimum(np.searchsorted(vocabulary.keys, hashes[words]), len(vocabulary.keys) - 1)
            table[words, start, end] = np.where(vocabulary.keys[at] == hashes[words], vocabulary.key_ids[at], -1)
    return table


def viterbi(table: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Which positions begin a piece on each word's best path, as ``cuts[word, position]``."""
    n, length = len(table), table.shape[1] - 1
    # A character without a piece costs more than any piece.
    missing = scores.min() - 10
    best, back = np.full((n, length + 1), -np.inf), np.zeros((n, length + 1), int)
    best[:, 0] = 0
    for end in range(1, length + 1):
        ids = table[:, :end, end]
        worth = np.where(ids >= 0, scores[ids], -np.inf)
        worth[:, end - 1] = np.where(ids[:, end - 1] >= 0, worth[:, end - 1], missing)
        worth += best[:, :end]
        back[:, end] = worth.argmax(1)
        best[:, end] = worth.max(1)
    cuts, at, words = np.zeros((n, length + 1), bool), np.full(n, length), np.arange(n)
    while at.any():
        cuts[words, at] = True
        at = back[words, at]
    cuts[:, 0] = True
    return cuts


def merge_ranked(table: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """As ``viterbi``, for the segmentation that merging by rank gives."""
    n, length = len(table), table.shape[1] - 1
    cuts = np.ones((n, length + 1), bool)
    starts = np.tile(np.minimum(np.arange(length + 2), length), (n, 1))
    active = np.arange(n)
    while len(active) and length > 1:
        now = starts[active]
        ids = table[active[:, None], now[:, :-2], now[:, 2:]]
        worth = np.where((ids >= 0) & (now[:, 1:-1] < length), scores[ids], -np.inf)
        best = worth.argmax(1)
        going = worth[np.arange(len(active)), best] > -np.inf
        active, best, now = active[going], best[going], now[going]
        cuts[active, now[np.arange(len(active)), best + 1]] = False
        shifted = np.minimum(np.arange(length + 2) + (np.arange(length + 2) > best[:, None]), length + 1)
        starts[active] = np.take_along_axis(now, shifted, 1)
    return cuts


def _merge_one(word: str, vocabulary: Vocabulary) -> list[int]:
    """Merging by rank for one long word, in time n log n."""
    end, before = list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))
    alive, waiting = [True] * len(word), []

    def offer(i: int) -> None:
        if i >= 0 and end[i] < len(word):
            piece = vocabulary.ids.get(word[i:end[end[i]]]) if end[end[i]] - i <= vocabulary.longest else None
            if piece is not None:
                heapq.heappush(waiting, (-vocabulary.scores[piece], i, end[i], end[end[i]]))

    for i in range(len(word)):
        offer(i)
    while waiting:
        _, i, middle, stop = heapq.heappop(waiting)
        if alive[i] and end[i] == middle and alive[middle] and end[middle] == stop:
            alive[middle], end[i] = False, stop
            if stop < len(word):
                before[stop] = i
            offer(before[i])
            offer(i)
    parts = [word[i:end[i]] for i in range(len(word)) if alive[i]]
    return [x for p in parts for x in ([vocabulary.ids[p]] if p in vocabulary.ids else vocabulary.character(p))]


def _best_path_one(word: str, vocabulary: Vocabulary) -> list[int]:
    """Viterbi for one long word."""
    missing = vocabulary.scores.min() - 10
    best, back = [0.0], [0]
    for end in range(1, len(word) + 1):
        options = []
        for start in range(max(0, end - vocabulary.longest), end):
            piece = vocabulary.ids.get(word[start:end])
            if piece is not None or start == end - 1:
                options.append((best[start] + (missing if piece is None else vocabulary.scores[piece]), -start))
        value, start = max(options)
        best.append(value)
        back.append(-start)
    parts, at = [], len(word)
    while at:
        parts.append(word[back[at]:at])
        at = back[at]
    return [x for p in reversed(parts) for x in ([vocabulary.ids[p]] if p in vocabulary.ids else vocabulary.character(p))]


def segment_words(words: list[str], vocabulary: Vocabulary) -> list:
    """Piece ids of every word."""
    found: list = [None] * len(words)
    lengths = np.array([len(w) for w in words])
    for length in np.unique(lengths):
        same = np.flatnonzero(lengths == length)
        if length > LONGEST:
            one = _merge_one if vocabulary.merges else _best_path_one
            for i in same:
                found[i] = one(words[i], vocabulary)
            continue
        for at in range(0, len(same), TOGETHER):
            group = same[at:at + TOGETHER]
            text = "".join([words[i] for i in group])
            table = piece_table(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).reshape(-1, length), vocabulary)
            cuts = (merge_ranked if vocabulary.merges else viterbi)(table, vocabulary.scores)
            rows, starts = np.nonzero(cuts[:, :-1])
            following = np.append(starts[1:], 0)
            ends = np.where(following > starts, following, length)
            ids = table[rows, starts, ends]
            bounds = np.searchsorted(rows, np.arange(len(group) + 1))
            incomplete = np.bincount(rows[ids < 0], minlength=len(group)) > 0
            for k, i in enumerate(group):
                a, b = bounds[k], bounds[k + 1]
                found[i] = ids[a:b] if not incomplete[k] else [
                    x for p, s in zip(ids[a:b], starts[a:b]) for x in ([p] if p >= 0 else vocabulary.character(words[i][s]))]
    return found


def encode_texts(texts: list[str | None], vocabulary: Vocabulary, known: dict | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in a row and the number of ids of each.

    ``known`` remembers the ids of up to ``REMEMBERED`` short words from one call to the next.
    """
    known = {} if known is None else known
    flat, totals, at = [np.zeros(0, np.int32)], [], 0
    while at < len(texts):
        words, counts, size = [], [], 0
        while at < len(texts) and (size < CHUNK_CHARS or not counts):
            text = " " + texts[at] if texts[at] else ""
            own = WORD.findall(text) if vocabulary.one_word else [text] * bool(text)
            words += own
            counts.append(len(own))
            size += len(text)
            at += 1
        coded = pa.array(words, pa.string()).dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        new = [w for w in distinct if w not in known]
        fresh = dict(zip(new, segment_words([w.replace(" ", SPACE) for w in new], vocabulary)))
        ids = [fresh[w] if w in fresh else known[w] for w in distinct]
        if len(known) < REMEMBERED:
            known.update((w, np.array(found, np.int32)) for w, found in fresh.items() if len(w) <= LONGEST)
        sizes = np.array([len(x) for x in ids], np.int64)
        begins, joined = np.cumsum(sizes) - sizes, np.concatenate([np.zeros(0, np.int32), *ids]).astype(np.int32)
        used = coded.indices.to_numpy()
        each = sizes[used]
        ends = np.cumsum(each)
        flat.append(joined[np.arange(each.sum()) + np.repeat(begins[used] - (ends - each), each)])
        reached = np.concatenate(([0], ends))[np.concatenate(([0], np.cumsum(counts)))]
        totals.append(np.diff(reached))
    return np.concatenate(flat), np.concatenate(totals or [np.zeros(0, np.int64)])


def decode_ids(ids: list[int], vocabulary: Vocabulary) -> str:
    """The text of a sequence of ids, without the space that encoding put before it."""
    return b"".join(map(vocabulary.surfaces.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")


def encode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``doc_id``, ``ids`` and ``restored`` (whether the ids decode to the text again) of every row.

    NULL and empty texts have no ids.  A text that itself holds the character
    U+2581, SentencePiece's sign for a space, decodes with spaces in its place.
    """
    def run(batches):
        known: dict[str, np.ndarray] = {}
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                texts = part.column(1).to_pylist()
                ids, counts = encode_texts(texts, vocabulary, known)
                begins = np.concatenate(([0], np.cumsum(counts)))
                restored = [decode_ids(ids[a:b].tolist(), vocabulary) == (t or "") for a, b, t in zip(begins, begins[1:], texts)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.ListArray.from_arrays(begins.astype(np.int32), ids), pa.array(restored)],
                                                 ["doc_id", "ids", "restored"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids array<int>, restored boolean")
