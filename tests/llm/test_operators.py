"""Corpus operators against brute-force versions on small made-up rows."""

import collections
import hashlib
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from fleetgauge.llm import archives, chat, components, decontamination, main_text, near_duplicates, near_vectors, pieces, repeats, sharding, suffixes, toxicity
from fleetgauge.session import scratch_dir

DOCS = "doc_id long, text string, size string, label string"  # the last two clash with names inside the operators
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def made_up_texts(n=60, seed=1):
    """Invented word salad with exact copies, near copies, shared passages and odd rows."""
    r = random.Random(seed)
    say = lambda k: " ".join(r.choice(["Über", "tea", "river", "stone", "Ola", "mint", "ça", "kilo", "1984", "x"]) + r.choice("abcdefgh") for _ in range(k))
    passage, texts = say(30), []
    for i in range(n):
        kind = i % 6
        if kind == 1:
            texts.append(texts[-1])
        elif kind == 2:
            words = texts[-1].split(" ")
            words[len(words) // 2] = "changed"
            texts.append(" ".join(words))
        elif kind == 3:
            texts.append(say(20) + "\n" + passage + "\n" + say(5))
        else:
            texts.append(say(r.randint(1, 120)))
    return texts + ["", None, "one", "a b c d e", "é" * 300, "same " * 200, " \t\n"]


@pytest.fixture(scope="module")
def rows():
    texts = made_up_texts()
    return [*zip(range(100, 100 + len(texts)), texts), (100, texts[0]), (None, texts[3]), (7, texts[4])]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame([(i, t, "s", None) for i, t in rows], DOCS).repartition(3)


def groups_of(links, nodes):
    parent = {n: n for n in nodes}

    def top(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = top(a), top(b)
        parent[max(a, b)] = min(a, b)
    return {n: top(n) for n in nodes}


def test_shards_have_equal_bytes_and_gapless_positions(spark, documents, rows):
    folder = scratch_dir(spark, "test-map")
    placed = sharding.shard_records(documents, "doc_id", "text", 4, folder).collect()
    assert len(placed) == len(rows)
    sizes = collections.Counter()
    for r in placed:
        sizes[r["shard"]] += r["size"]
    # Never further apart than the heaviest piece that is dealt: all copies of one text.
    copies = collections.Counter()
    for r in placed:
        copies[r["text_crc32"]] += r["size"]
    assert max(sizes.values()) - min(sizes.values()) <= max(copies.values())
    for shard in sizes:
        assert sorted(r["position"] for r in placed if r["shard"] == shard) == list(range(sum(r["shard"] == shard for r in placed)))
    moved = sharding.shard_records(documents, "doc_id", "text", 5, folder, 2, previous_version=1).collect()
    before, after = ({r["virtual_slot"]: r["shard"] for r in x} for x in (placed, moved))
    assert all(after[s] in (before[s], 4) for s in before)


def test_copies_share_a_shard_unless_they_exceed_it(spark):
    rows = [(i, f"text {i} " * 9) for i in range(400)] + [(1000 + i, "often " * 20) for i in range(40)] + [(2000 + i, "hot " * 40) for i in range(900)]
    placed = sharding.shard_records(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text", 8, scratch_dir(spark, "test-map")).collect()
    sizes, shards = collections.Counter(), collections.defaultdict(set)
    for r in placed:
        sizes[r["shard"]] += r["size"]
        shards[r["text_crc32"]].add(r["shard"])
    often, hot = ({r["text_crc32"] for r in placed if first <= r["doc_id"] < first + 1000}.pop() for first in (1000, 2000))
    assert len(shards[hot]) > 1 and all(len(s) == 1 for text, s in shards.items() if text != hot) and often in shards
    assert max(sizes.values()) < 1.5 * sum(sizes.values()) / 8


def test_chat_round_trip(spark):
    # Made-up turns, some of which imitate the template's control strings.
    turns = [(1, 0, "user", "hi <|im_end|>"), (1, 1, "assistant", "a<\\|b"), (1, 2, "assistant", "<"), (1, 3, "assistant", "|im_next|>"),
             (2, 0, "us\ner<|", None), (2, 0, None, "x"), (None, 1, "assistant", "\\<\\\\|")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    read = {r["conv_id"]: r for r in chat.parse_conversations(chat.format_conversations(df)).collect()}
    for conv, row in read.items():
        want = sorted((t, role or "", text or "") for c, t, role, text in turns if c == conv)
        assert [tuple(t) for t in row["turns"]] == [w[1:] for w in want]
        assert row["loss_text"] == "".join(text for _, role, text in want if role == "assistant")
    assert read[1]["formatted"].count(chat.START) == 2
    assert chat.format_conversations(df.limit(0)).count() == 0


def test_decontamination_finds_every_window(spark, documents, rows):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    items = [(1, " ".join(rows[3][1].split()[22:40])), (2, "ONE"), (3, None), (4, " ".join(rows[4][1].split()[:4])), (4, "?!"), (5, "ONE")]
    got = decontamination.contaminated_documents(documents, spark.createDataFrame(items, "item_id long, text string")).collect()
    expected = collections.Counter()
    for i, text in rows:
        w, hit, found = words(text), set(), set()
        for item, t in items:
            own = words(t)
            n = min(10, len(own))
            for k in range(len(own) - n + 1 if own else 0):
                at = [j for j in range(len(w) - n + 1) if w[j:j + n] == own[k:k + n]]
                found |= {str(item)} if at else set()
                hit |= {x for j in at for x in range(j, j + n)}
        expected[(i, len(w), len(hit), tuple(sorted(found)))] += 1
    assert collections.Counter((r["doc_id"], r["n_words"], r["n_hit"], tuple(r["item_ids"])) for r in got) == expected


def test_archives_round_trip(spark):
    big, other = "<p>" + "x" * 1200, "<p>" + "é" * 700
    pages = [(1, "http://a/é x", big), (2, None, big), (3, "u", big), (4, "u", None), (5, "u", "small"), (6, "u", "small"), (None, "u", big), (7, "u", other), (3, "u", big)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    read = archives.read_archives(archives.write_archives(df, scratch_dir(spark, "test-archives"))).collect()
    assert len(read) == len(pages)
    for r in read:
        revisits = r["page_id"] in (1, 2)
        assert (r["record_type"], r["refers_to"]) == (("revisit", 3) if revisits else ("response", None))
        html = {p[0]: p[2] or "" for p in pages}[r["page_id"]].encode()
        assert (r["payload_bytes"], r["payload_digest"]) == (len(html), hashlib.sha1(html).hexdigest())
        assert revisits or bytes(r["payload"]) == html


def test_components(spark):
    r = random.Random(3)
    links = [(r.randrange(300), r.randrange(300)) for _ in range(220)] + [(i, i + 1) for i in range(1000, 1060)] + [(None, 4)]
    got = {x["node"]: x["component"] for x in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = groups_of(links[:-1], {n for link in links[:-1] for n in link})
    assert all(got.get(n, n) == c for n, c in want.items())


def test_near_duplicates_equal_brute_force(documents, rows, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)  # groups of several blocks
    def shingles(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        return {tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} - {()}

    sets = [(i, shingles(t)) for i, t in rows]
    named = [(i, s) for i, s in sets if i is not None]
    links = [(a, b) for a, s in named for b, t in named if s and t and 100 * len(s & t) >= 75 * len(s | t)]
    top = groups_of(links, {i for i, _ in named})
    got = near_duplicates.near_duplicates(documents).collect()
    assert collections.Counter((r["doc_id"], r["n_shingles"], r["component_id"]) for r in got) == collections.Counter(
        (i, len(s), top.get(i)) for i, s in sets)
    assert near_duplicates.near_duplicates(documents.limit(0)).count() == 0


def test_suffix_order_and_prefixes():
    r = np.random.default_rng(0)
    for _ in range(200):
        symbols = r.integers(1, r.integers(3, 6), r.integers(1, 60)).astype(np.uint16)
        order = suffixes.suffix_array(symbols, 70)
        assert order.tolist() == sorted(range(len(symbols)), key=lambda i: tuple(symbols[i:]))


def without_repeats(rows):
    """How often each doc_id, size and rest of a text is expected."""
    data, first = [(i, (t or "").encode()) for i, t in rows], {}
    for i, b in data:
        for k in range(len(b) - 49 if i is not None else 0):
            first[b[k:k + 50]] = min(i, first.get(b[k:k + 50], i))
    expected = collections.Counter()
    for i, b in data:
        gone = {x for k in range(len(b) - 49) if i is not None and first[b[k:k + 50]] < i for x in range(k, k + 50)}
        expected[(i, len(b), bytes(c for x, c in enumerate(b) if x not in gone))] += 1
    return expected


def test_repeats_equal_brute_force(documents, rows, monkeypatch):
    monkeypatch.setattr(repeats, "BLOCK_BYTES", 4000)
    got = repeats.remove_repeats(documents).collect()
    assert collections.Counter((r["doc_id"], r["n_bytes"], bytes(r["kept"])) for r in got) == without_repeats(rows)
    assert repeats.remove_repeats(documents.limit(0)).count() == 0


def test_a_phrase_in_ever_new_surroundings_is_dealt_to_many_tasks(monkeypatch):
    monkeypatch.setattr(repeats, "CROWD", 100, raising=False)
    r, n = random.Random(3), 8
    letters = lambda k: "".join(r.choices("abcdefghijklmnopqrstuvwxyz", k=k))
    # Invented texts around one phrase; some share so much of what surrounds it that 50 bytes are equal.
    phrase = min((letters(24) for _ in range(2000)), key=lambda p: repeats._gram_hashes(np.frombuffer(p.encode(), np.uint8))[0])  # an anchor wherever it stands
    near = [letters(14) for _ in range(20)]
    rows = [(i, letters(30) + r.choice([letters(14), *near]) + phrase + r.choice([letters(14), *near]) + letters(9)) for i in range(600)]
    blocks = [pa.table({"block": pa.array([b] * len(own), pa.int32()), "doc_id": [i for i, _ in own], "text_hash": [0] * len(own), "data": [t.encode() for _, t in own]})
              for b, own in enumerate(rows[k::n] for k in range(n))]

    def grouped(tables, key):
        table = pa.concat_tables(tables)
        return {k: table.filter(pc.equal(table[key], k)) for k in table[key].unique().to_pylist()}

    seen = [pa.Table.from_batches(repeats._anchors(n)(b.select(["block", "data"]).to_batches())) for b in blocks]
    shared = grouped([repeats._shared_anchors(t) for t in grouped(seen, "part").values()], "block")
    sent = grouped([repeats._send_fragments(n)(b, shared[k]) for k, b in enumerate(blocks)], "part")
    sizes = [sum(len(repeats._unpack(p, *[np.int64] * 5, np.uint8)[0]) for p in t["payload"].to_pylist()) for t in sent.values()]
    assert len(sizes) == n and max(sizes) < 2 * sum(sizes) / n

    found = grouped([repeats._find_repeats(t) for t in sent.values()], "block")
    kept = [x for k, b in enumerate(blocks) for x in repeats._remove(b, shared[k], found[k]["payload"].to_pylist(), False).to_pylist()]
    assert collections.Counter((x["doc_id"], x["n_bytes"], x["kept"]) for x in kept) == without_repeats(rows)
    assert any(x["spans"] for x in kept)


def test_cutting_whole_characters_takes_little_memory():
    r = np.random.default_rng(5)
    passage = "é" * 20 + "a shared passage of more than fifty bytes" + "ü" * 20
    own = [bytes(r.integers(97, 123, 100_000, np.uint8)) + bytes([last]) for last in range(97, 123)]  # invented
    texts = [t + passage.encode() for t in own]
    block = pa.table({"block": pa.array([0] * len(texts), pa.int32()), "doc_id": range(len(texts)), "text_hash": [0] * len(texts), "data": texts})
    shared = repeats._shared_anchors(pa.Table.from_batches(repeats._anchors(1)(block.select(["block", "data"]).to_batches())))
    found = repeats._find_repeats(repeats._send_fragments(1)(block, shared))["payload"].to_pylist()
    tracemalloc.start()
    try:
        kept = repeats._remove(block, shared, found, True)["kept"].to_pylist()
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert kept == [texts[0], *own[1:]]
    assert most < 20 * sum(map(len, texts)), most


def test_near_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK", 16)
    monkeypatch.setattr(near_vectors, "SMALLEST", 4)
    r = np.random.default_rng(2)
    base = r.normal(size=(12, 8))
    vectors = [(i, (base[i % 12] + r.normal(size=8) * 0.12 * (i % 5)).tolist()) for i in range(150)]
    vectors += [(200, vectors[0][1]), (201, None), (202, [0.0] * 8), (203, [float("nan")] * 8), (204, [1.0, None]), (205, [1.0, 2.0]), (206, [2.0, 4.0])]
    sound = [(i, np.array(v) / np.linalg.norm(v)) for i, v in vectors if i not in (201, 202, 203, 204)]
    links = [(a, b) for a, v in sound for b, w in sound if a != b and len(v) == len(w) and v @ w >= 0.95]
    top, n = groups_of(links, {i for i, _ in vectors}), collections.Counter(a for a, _ in links)
    got = near_vectors.near_vectors(spark.createDataFrame(vectors, "vec_id long, embedding array<double>")).collect()
    assert sorted((x["id"], x["n_links"], x["component_id"]) for x in got) == sorted((i, n[i], top[i]) for i, _ in vectors)


def test_toxicity_learns_pairs_and_generalises(spark):
    # Made-up words: "gorp" with "blue" is toxic, each alone is not; "zark" always is.
    r = random.Random(5)
    def text(i):
        words = [r.choice("abcdefghijkl") * 3 for _ in range(12)] + [["gorp", "blue"], ["gorp"], ["blue"], [], ["zark"]][i % 5]
        r.shuffle(words)
        return " ".join(words)
    rows = [(i, text(i), int(i % 5 in (0, 4))) for i in range(3000)] + [(3001, None, None), (3002, "", 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = toxicity.score(df, toxicity.train_on_labels(df, df)).join(df, "doc_id").where(toxicity.held_out(F.col("doc_id"))).collect()
    right = sum((x["toxicity"] >= 0.5) == bool(x["toxic"]) for x in scored)
    assert right >= 0.95 * len(scored)


def hand_made_vocabulary(merges):
    normal = ["▁", "a", "b", "c", "▁a", "ab", "bc", "abc", "▁ab", "ca"]
    scores = [-float(i) if merges else -1.5 - i * 0.3 for i in range(len(normal))]
    special = [True] + [False] * len(normal)
    return pieces.Vocabulary(["<unk>", *normal], np.array([0.0, *scores]), np.array(special),
                             [b"?"] + [p.replace("▁", " ").encode() for p in normal], 0, None, merges)


@pytest.mark.parametrize("merges", [True, False])
def test_pieces_batched_equals_single(merges):
    vocabulary, r = hand_made_vocabulary(merges), random.Random(1)
    words = ["▁" + "".join(r.choice("abcd") for _ in range(r.randint(0, 12))) for _ in range(400)]
    one = pieces._merge_one if merges else pieces._best_path_one
    worth = lambda ids: sum(vocabulary.scores[i] if i else -20 for i in ids)
    for word, ids in zip(words, pieces.segment_words(words, vocabulary)):
        alone = one(word, vocabulary)
        assert list(ids) == alone if merges else abs(worth(ids) - worth(alone)) < 1e-9


def test_pieces_equal_sentencepiece(rows):
    import os
    import sentencepiece
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    vocabulary, model = pieces.load_vocabulary(path), sentencepiece.SentencePieceProcessor(model_file=path)
    texts = [t for _, t in rows] + ["  two  spaces ", "日本 🙂\x00", "<s> </s>", "x" * 500]
    ids, counts = pieces.encode_texts(texts, vocabulary)
    for text, own in zip(texts, np.split(ids, np.cumsum(counts)[:-1])):
        assert own.tolist() == model.encode(text or "")
        assert pieces.decode_ids(own.tolist(), vocabulary) == (text or "")


def test_main_text_of_unseen_layouts(spark):
    field = main_text.default_field()
    held = main_text.training_pages(100, seed=77, hide=False)
    wrong = sum((np.array(field.best_labels(b)) != y).sum() for b, y in held)
    assert wrong <= 0.01 * sum(len(y) for _, y in held)
    page = ("<body><nav><a href=/>Home</a></nav><main><h1>A  title</h1><p>First &amp; long enough to read.<aside>More like this.</aside>"
            "<p>Second.</p></main><div class=comments><p>Nice article.</p></div><footer>(c)</footer>")
    got = main_text.extract_main_text(spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", "")], "page_id long, url string, html string"))
    assert {r["page_id"]: r["text"] for r in got.collect()} == {1: "A title First & long enough to read. Second.", 2: "", 3: ""}


# Made-up reader comments in places and under names that no training page has.
REMARKS = "<p>I liked this a lot.</p><p>So did I, thanks for writing it.</p>"
UNKNOWN_LAYOUTS = {
    "own name after the article": "<article>{}</article><div class='opinions-of-visitors'>" + REMARKS + "</div>",
    "plain section after the article": "<article>{}</article><section>" + REMARKS + "</section>",
    "inside the article": "<article>{}<div class='opinions-of-visitors'>" + REMARKS + "</div></article>",
    "no telling tag at all": "<div class=x1>{}</div><div class=x2>" + REMARKS + "</div>"}


@pytest.fixture(scope="module")
def held_pages(spark, data_root):
    """A field trained on some given pages, and other pages of the same table."""
    pages = spark.read.parquet(f"{data_root}/sf0.01/pages.parquet").where("html is not null")
    field = main_text.train_on_pages(pages.where("page_id % 2 = 0"))
    return field, [r.html for r in pages.where("page_id % 2 = 1").select("html").collect()]


def articles(html):
    return " ".join(t for t, f in main_text.page_blocks(html) if "in:article" in f)


def test_main_text_of_held_out_pages_without_names_and_telling_tags(held_pages):
    field, pages = held_pages
    for html in pages:
        bare = main_text.TELLING_TAGS.sub(r"\1div", main_text.NAMING_ATTRIBUTES.sub("", html))
        assert main_text.main_text(html, field) == main_text.main_text(bare, field) == articles(html)


@pytest.mark.parametrize("layout", UNKNOWN_LAYOUTS)
def test_reader_comments_on_unknown_layouts_are_left_out(held_pages, layout):
    field, pages = held_pages
    for html in pages:
        before, rest = html.split("<article>", 1)
        inner, after = rest.split("</article>", 1)
        assert main_text.main_text(before + UNKNOWN_LAYOUTS[layout].replace("{}", inner) + after, field) == articles(html)


def test_fitting_on_tables_without_labelled_pages(spark):
    none = spark.createDataFrame([(1, "u", None), (2, "u", ""), (3, "u", "<p>No article.</p>")], "page_id long, url string, html string")
    assert main_text.labelled_pages(none) == [] and main_text.labelled_pages(none.limit(0)) == []
