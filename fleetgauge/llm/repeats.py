"""Removal of long byte strings that an earlier document already has, by suffix arrays.

A suffix array of the whole corpus fits no task, so strings are first brought
together that can be equal:

1. Of each ``SPAN``-byte string, the ``GRAM``-byte piece with the smallest hash is
   its anchor.  Equal strings have equal anchors.  Neighbouring strings with one
   anchor form a fragment of a document.
2. Anchor hashes are counted, and those of a single place are dropped.
3. The fragments of each remaining anchor meet in one task.  Their suffix array puts
   equal strings side by side, and common prefixes of ``SPAN`` bytes or more
   show them; each such string gets the smallest doc_id that has it.  A phrase that
   stands in ever different surroundings gives its anchor more fragments than a task
   can hold.  Beyond ``CROWD`` fragments, they are cut into their strings, and equal
   strings meet by a hash of the whole string.
4. Back at the documents, every byte under a string with a smaller doc_id goes.

Documents are dealt into blocks by doc_id.  A block sends each distinct fragment
once, and its anchor hash twice at most, however often a passage is repeated.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from fleetgauge.llm.shingles import mixed
from fleetgauge.llm.suffixes import common_prefixes, suffix_array
from fleetgauge.session import materialize

SPAN = 50
GRAM = 24
# Bytes of text in a block, and how many of them are hashed at a time.
BLOCK_BYTES = 6 << 20
CHUNK_BYTES = 1 << 18
# Fragments of one anchor, each counted once for every block that has it, that still go to one task.
CROWD = 10_000
# Odd numbers that the three parts of a piece are multiplied by.
FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)
LOW_HALF = np.uint64((1 << 32) - 1)
NOWHERE = np.iinfo(np.int64).max
# The bits of a hash that name an anchor; the others tell its fragments apart when they are counted.
ANCHOR, TAG = np.uint64((1 << 48) - 1), np.uint64(16)
PART = "part int, block int, payload binary"


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    wide = data.astype(np.uint64)
    for step in (1, 2, 4):  # eight neighbouring bytes in one number
        wide = wide[:-step] | (wide[step:] << np.uint64(8 * step))
    n = len(data) - GRAM + 1
    return mixed(sum(wide[at:at + n] * np.uint64(factor) for at, factor in zip(range(0, GRAM, 8), FACTORS)))


def fragments(texts: list[bytes], crowded: np.ndarray = np.zeros(0, np.uint64)) -> tuple[np.ndarray, ...]:
    """For texts laid end to end: first string start, last string start, anchor hash, hash of all bytes and text number of each fragment.

    Anchor hashes have 48 bits.  Each string with one of the ``crowded`` anchors is a fragment of its own.
    """
    found, at, base = [], 0, 0
    while at < len(texts):
        held, size = [], 0
        while at + len(held) < len(texts) and (not held or size + len(texts[at + len(held)]) <= CHUNK_BYTES):
            held.append(texts[at + len(held)])
            size += len(held[-1])
        if size >= SPAN:
            hashes = _gram_hashes(np.frombuffer(b"".join(held), np.uint8))
            sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes)))
            # Half of a hash and, below it, how far its place is from the end: the least of both is the later one of equals.
            least = hashes & ~LOW_HALF | np.arange(len(hashes), dtype=np.uint64)[::-1]
            width, reach = SPAN - GRAM + 1, 1
            while reach < width:  # ever wider windows
                step = min(reach, width - reach)
                least, reach = np.minimum(least[:-step], least[step:]), reach + step
            place = len(hashes) - 1 - (least & LOW_HALF).astype(np.int64)
            text = np.repeat(np.arange(len(held), dtype=np.int32), [len(t) for t in held])
            whole = text[:len(place)] == text[SPAN - 1:SPAN - 1 + len(place)]
            place = np.where(whole, place, -1)
            begins = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
            ends = np.append(begins[1:], len(place)) - 1
            real = place[begins] >= 0
            begins, ends = begins[real], ends[real]
            anchors = hashes[place[begins]] & ANCHOR
            alone = np.isin(anchors, crowded)
            if alone.any():
                counts = np.where(alone, ends - begins + 1, 1)
                begins = np.repeat(begins - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
                ends = np.where(np.repeat(alone, counts), begins, np.repeat(ends, counts))
                anchors = np.repeat(anchors, counts)
            # A chunk's first and last strings of two texts can share no anchor position, so each run lies in one text.
            found.append((begins + base, ends + base, anchors, mixed(sums[ends + width] - sums[begins]), text[begins] + at))
        at += len(held)
        base += size
    if not found:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.uint64, np.uint64, np.int64))
    return tuple(np.concatenate(x) for x in zip(*found))


def _parts_of(hashes: np.ndarray, n_parts: int) -> np.ndarray:
    return (mixed(hashes) % np.uint64(n_parts)).astype(np.int32)


def _pack(*arrays: np.ndarray) -> bytes:
    """Arrays in one compressed string; fragments hold much text that repeats."""
    plain = b"".join(len(a.tobytes()).to_bytes(8, "little") + a.tobytes() for a in arrays)
    return len(plain).to_bytes(8, "little") + pa.compress(plain, "zstd", asbytes=True)


def _unpack(payload: bytes, *kinds) -> list[np.ndarray]:
    plain = pa.decompress(payload[8:], int.from_bytes(payload[:8], "little"), "zstd", asbytes=True)
    arrays, at = [], 0
    for kind in kinds:
        size = int.from_bytes(plain[at:at + 8], "little")
        arrays.append(np.frombuffer(plain, kind, size // np.dtype(kind).itemsize, at + 8))
        at += 8 + size
    return arrays


def _by_part(parts: np.ndarray) -> list[tuple[int, np.ndarray]]:
    order = np.argsort(parts, kind="stable")
    values, begins = np.unique(parts[order], return_index=True)
    return list(zip(values.tolist(), np.split(order, begins[1:]))) if len(order) else []


def _rows(rows: list[tuple[int, int, bytes]]) -> pa.Table:
    part, block, payload = zip(*rows) if rows else ((), (), ())
    return pa.table({"part": pa.array(part, pa.int32()), "block": pa.array(block, pa.int32()), "payload": pa.array(payload, pa.binary())})


def _anchors(n_parts: int):
    def run(batches):
        for batch in batches:
            blocks = batch.column(0).to_numpy()
            for block, members in _by_part(blocks):
                _, _, anchors, contents, _ = fragments(batch.column(1).take(pa.array(members)).to_pylist())
                hashes = np.sort(anchors << TAG | contents >> np.uint64(48))
                hashes = hashes[np.concatenate(([True, True], hashes[2:] != hashes[:-2]))[:len(hashes)]]
                rows = [(part, block, hashes[own].tobytes()) for part, own in _by_part(_parts_of(hashes >> TAG, n_parts))]
                yield from _rows(rows).to_batches()
    return run


def _shared_anchors(table: pa.Table) -> pa.Table:
    """For each block, those of its anchor hashes that occur in more than one place, doubled, plus one for a crowded anchor."""
    sent = [np.frombuffer(p, np.uint64) for p in table["payload"].to_pylist()]
    hashes, blocks = np.concatenate(sent), np.repeat(table["block"].to_numpy(), [len(h) for h in sent])
    order = np.argsort(hashes)
    hashes, blocks = hashes[order], blocks[order]
    anchors = hashes >> TAG
    begins = np.flatnonzero(np.concatenate(([True], anchors[1:] != anchors[:-1]))[:len(anchors)])
    counts = np.diff(np.append(begins, len(anchors)))
    crowded = np.zeros(len(counts), np.uint64)
    for i in np.flatnonzero(counts > CROWD):
        own = slice(begins[i], begins[i] + counts[i])
        crowded[i] = len(np.unique(hashes[own] << np.uint64(48) | blocks[own].astype(np.uint64))) > CROWD
    shared = np.repeat(counts > 1, counts)
    told, blocks = (anchors << np.uint64(1) | np.repeat(crowded, counts))[shared], blocks[shared]
    return _rows([(0, block, np.unique(told[own]).tobytes()) for block, own in _by_part(blocks)])


class _Block:
    """The documents of a block in order of doc_id, and their fragments with shared anchors."""

    def __init__(self, table: pa.Table, shared: list[bytes]):
        table = table.sort_by([("doc_id", "ascending"), ("data", "ascending")])
        self.ids, self.text_hashes, self.texts = table["doc_id"].to_numpy(), table["text_hash"], table["data"].to_pylist()
        self.data = b"".join(self.texts)
        told = np.frombuffer(b"".join(shared), np.uint64)
        anchors, crowded = told >> np.uint64(1), told[told & np.uint64(1) > 0] >> np.uint64(1)
        first, last, hashes, contents, text = fragments(self.texts, crowded)
        known = np.isin(hashes, anchors)
        hashes = np.where(np.isin(hashes, crowded), contents, hashes)  # by which equal strings meet
        self.first, self.last, self.hashes, self.owner = first[known], last[known], hashes[known], self.ids[text[known]]
        numbers: dict[bytes, int] = {}
        self.number = np.fromiter((numbers.setdefault(self.data[a:b + SPAN], len(numbers)) for a, b in zip(self.first, self.last)), np.int64, len(self.first))
        self.sample = np.unique(self.number, return_index=True)[1]  # a fragment with each number

    def strings(self, numbers: np.ndarray) -> list[bytes]:
        """The text of distinct fragments, cut out anew so that a block never keeps all of them."""
        at = self.sample[numbers]
        return [self.data[a:b + SPAN] for a, b in zip(self.first[at], self.last[at])]


def _send_fragments(n_parts: int):
    def run(documents: pa.Table, shared: pa.Table) -> pa.Table:
        if not len(documents) or not len(shared):
            return _rows([])
        own = _Block(documents, shared["payload"].to_pylist())
        smallest, largest = np.full(len(own.sample), NOWHERE), np.full(len(own.sample), -NOWHERE)
        np.minimum.at(smallest, own.number, own.owner)
        np.maximum.at(largest, own.number, own.owner)
        hashes = own.hashes[own.sample]
        rows = []
        for part, numbers in _by_part(_parts_of(hashes, n_parts)):
            strings = own.strings(numbers)
            rows.append((part, documents["block"][0].as_py(), _pack(
                numbers, hashes[numbers], smallest[numbers], largest[numbers], np.array([len(s) for s in strings]),
                np.frombuffer(b"".join(strings), np.uint8))))
        return _rows(rows)
    return run


def first_owners(strings: list[bytes], owners: np.ndarray) -> np.ndarray:
    """For every ``SPAN``-byte string within ``strings``, laid end to end: the smallest owner of a text that holds it."""
    sizes = np.array([len(s) + 1 for s in strings])
    symbols = np.frombuffer(b"\0".join(strings) + b"\0", np.uint8).astype(np.uint16) + 1
    ends = np.cumsum(sizes)
    symbols[ends - 1] = 0  # nothing in a text equals its end
    number = np.repeat(np.arange(len(strings)), sizes)
    complete = np.arange(len(symbols)) + SPAN < ends[number]
    order = suffix_array(symbols, SPAN)
    order = order[complete[order]]
    begins = np.flatnonzero(common_prefixes(symbols, order, SPAN) < SPAN)
    smallest = np.minimum.reduceat(owners[number[order]], begins)
    result = np.full(len(symbols), NOWHERE)
    result[order] = np.repeat(smallest, np.diff(np.append(begins, len(order))))
    return result[complete]


def _find_repeats(table: pa.Table) -> pa.Table:
    """For each block's fragments: runs of strings with the smallest doc_id that has them, where that can matter."""
    best: dict[bytes, int] = {}
    anchors: dict[int, set] = {}
    sent = []
    for block, payload in zip(table["block"].to_pylist(), table["payload"].to_pylist()):
        numbers, hashes, smallest, largest, sizes, data = _unpack(payload, np.int64, np.uint64, np.int64, np.int64, np.int64, np.uint8)
        data, ends = data.tobytes(), np.cumsum(sizes).tolist()
        strings = [data[b - n:b] for b, n in zip(ends, sizes.tolist())]
        for string, anchor, owner in zip(strings, hashes.tolist(), smallest.tolist()):
            best[string] = min(owner, best.get(string, owner))
            anchors.setdefault(anchor, set()).add(string)
        sent.append((block, numbers, largest, strings))
    # Equal fragments are one by now; the others can share strings only where an anchor has several.
    several = [s for group in anchors.values() if len(group) > 1 for s in group]
    runs = {s: ((0, len(s) - SPAN + 1, owner),) for s, owner in best.items()}
    if several:
        found = first_owners(several, np.array([best[s] for s in several]))
        begins = np.cumsum([0, *[len(s) - SPAN + 1 for s in several]])
        changes = np.concatenate(([True], found[1:] != found[:-1]))
        changes[begins[:-1]] = True
        first = np.flatnonzero(changes)
        shift = begins[np.searchsorted(begins, first, "right") - 1]
        each = list(zip((first - shift).tolist(), (np.append(first[1:], len(found)) - shift).tolist(), found[first].tolist()))
        bounds = np.searchsorted(first, begins).tolist()
        runs |= {s: each[i:j] for s, i, j in zip(several, bounds[:-1], bounds[1:])}
    rows = []
    for block, numbers, largest, strings in sent:
        told = [(n, a, b, owner) for n, most, s in zip(numbers.tolist(), largest.tolist(), strings) for a, b, owner in runs[s] if owner < most]
        if told:
            rows.append((0, block, np.array(told, np.int64).tobytes()))
    return _rows(rows)


def _only_whole_characters(removed: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Of one text: keep a UTF-8 character whole unless all its bytes go."""
    begins = (data & 0xC0) != 0x80
    begins[:1] = True
    starts = np.flatnonzero(begins)
    return np.repeat(np.logical_and.reduceat(removed, starts), np.diff(np.append(starts, len(data))))


def _remove(documents: pa.Table, shared: pa.Table, repeats: list[bytes], whole_characters: bool) -> pa.Table:
    own = _Block(documents, shared["payload"].to_pylist())
    edges = np.zeros(len(own.data) + 1, np.int32)
    told = np.frombuffer(b"".join(repeats), np.int64).reshape(-1, 4)
    told = told[np.argsort(told[:, 0], kind="stable")]
    low, high = np.searchsorted(told[:, 0], own.number), np.searchsorted(told[:, 0], own.number, "right")
    counts = high - low
    which = np.repeat(low - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
    _, begin, end, owner = told[which].T
    goes = owner < np.repeat(own.owner, counts)
    first = np.repeat(own.first, counts)[goes]
    np.add.at(edges, first + begin[goes], 1)
    np.add.at(edges, first + end[goes] + SPAN - 1, -1)
    removed = np.cumsum(edges, out=edges)[:-1] > 0
    data, kept, spans, at = np.frombuffer(own.data, np.uint8), [], [], 0
    for text in own.texts:
        gone = removed[at:at + len(text)]
        if whole_characters and gone.any():  # text by text: places in a whole block take many times its size
            gone = _only_whole_characters(gone, data[at:at + len(text)])
        turns = np.flatnonzero(np.diff(np.concatenate(([False], gone, [False])).astype(np.int8)))
        kept.append(data[at:at + len(text)][~gone].tobytes())
        spans.append([{"start": int(a), "length": int(b - a)} for a, b in zip(turns[::2], turns[1::2])])
        at += len(text)
    return pa.table({"doc_id": pa.array(own.ids), "text_hash": own.text_hashes, "n_bytes": pa.array([len(t) for t in own.texts], pa.int64()), "kept": pa.array(kept, pa.binary()),
                     "spans": pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())])))})


def _answer(whole_characters: bool):
    """Of what a block is told, rows with part 0 list shared anchors and those with part 1 repeats."""
    def run(documents: pa.Table, told: pa.Table) -> pa.Table:
        shared, repeats = (told.filter(pc.equal(told["part"], part)) for part in (0, 1))
        return _remove(documents, shared, repeats["payload"].to_pylist(), whole_characters)
    return run


def remove_repeats(documents: DataFrame, whole_characters: bool = False) -> DataFrame:
    """Each document without the bytes of ``SPAN``-byte strings that start in a document with a smaller doc_id.

    Returns ``doc_id``, ``text_hash`` (``xxhash64`` of the UTF-8 bytes, to tell apart rows that
    repeat a doc_id), ``n_bytes``, ``kept`` (the remaining bytes) and ``spans`` (what was
    removed, as start and length in bytes).  With ``whole_characters``, a UTF-8 character of
    which only some bytes would go stays whole.  NULL text counts as empty.  Rows
    that repeat a doc_id do not affect each other, and a row without doc_id is
    left as it is and affects no other.
    """
    rows = documents.select(F.col("doc_id").cast("long"), F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("data"))
    rows = rows.select("doc_id", F.xxhash64("data").alias("text_hash"), "data")
    total = rows.agg(F.sum(F.octet_length("data"))).first()[0] or 0
    n = total // BLOCK_BYTES + 1
    dealt = rows.where("doc_id IS NOT NULL").select(F.pmod(F.xxhash64("doc_id"), F.lit(n)).cast("int").alias("block"), "doc_id", "text_hash", "data")

    anchors = dealt.select("block", "data").mapInArrow(_anchors(n), PART)
    shared = materialize(anchors.groupBy("part").applyInArrow(_shared_anchors, PART), "shared-anchors")
    sent = (dealt.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(_send_fragments(n), PART))
    repeats = sent.groupBy("part").applyInArrow(_find_repeats, PART)
    told = shared.union(repeats.withColumn("part", F.lit(1)))
    done = dealt.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(
        _answer(whole_characters), "doc_id long, text_hash long, n_bytes long, kept binary, spans array<struct<start:long,length:long>>")
    nameless = rows.where("doc_id IS NULL").select(
        "doc_id", "text_hash", F.octet_length("data").cast("long"), F.col("data"), F.array().cast("array<struct<start:bigint,length:bigint>>"))
    return done.union(nameless)
