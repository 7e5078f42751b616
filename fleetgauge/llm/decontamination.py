"""Benchmark decontamination by winnowing.

Documents and benchmark items are cut into words.  A benchmark window is
``SPAN`` consecutive item words, or the whole item when it is shorter.  The
hashes of all ``GRAM``-word runs are winnowed: of each ``SPAN - GRAM + 1``
neighbouring hashes the smallest is kept.  Two texts that share a window then
share a kept hash, so an equi-join of kept hashes finds every document worth a
closer look.  Those are compared with the windows word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from fleetgauge.session import materialize

SPAN = 10
GRAM = 5
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Words of text in the case they have; NULL has none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), BETWEEN_WORDS), lambda w: w != "")


def exact_words(text: Column) -> Column:
    return words_of(F.translate(text, UPPER, LOWER))


def runs(words: Column, length: int | Column, form) -> Column:
    """``form(words, start)`` for the start of every run of ``length`` words."""
    last = F.size(words) - length
    return F.when(last >= 0, F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), form)).otherwise(F.array())


def window_texts(words: Column, length: int | Column) -> Column:
    """Every run of ``length`` words as text, in order."""
    return runs(words, length, lambda i: F.array_join(F.slice(words, i + 1, length), " "))


def _smallest_nearby(hashes: Column) -> Column:
    near = SPAN - GRAM + 1
    return F.array_distinct(runs(hashes, near, lambda i: F.array_min(F.slice(hashes, i + 1, near))))


def _with_prints(texts: DataFrame, keys: list[str], short_lengths: list[int]) -> DataFrame:
    """One row per key and kept hash.  ``short_lengths`` are the sizes of items
    below ``SPAN`` words; runs of those sizes are all kept, as winnowing does
    not promise to keep one of them.

    Hashes ignore the case of all letters, not only A-Z.  That can add
    candidates but lose none, and is cheaper than exact folding.  Words are lower-cased
    one by one, as the lower case of a Greek sigma depends on what stands beside it.
    """
    folded = texts.select(*keys, F.transform(words_of(F.col("text")), lambda w: F.xxhash64(F.lower(w))).alias("w"))
    grams = folded.select(*keys, "w", runs(F.col("w"), GRAM, lambda i: F.xxhash64(
        *[F.get("w", i + j) for j in range(GRAM)])).alias("g"))
    whole = lambda n: lambda i: F.xxhash64(F.lit(n), *[F.get("w", i + j) for j in range(n)])
    kept = [_smallest_nearby(F.col("g")), *[runs(F.col("w"), n, whole(n)) for n in short_lengths]]
    return grams.select(*keys, F.explode(F.concat(*kept)).alias("print"))


def contaminated_documents(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_hit`` (words inside any
    occurrence of a benchmark window), ``item_ids`` (items with such a window,
    sorted as text), ``hits`` (the hit ranges as word start and length,
    possibly overlapping) and ``text_hash`` (``xxhash64`` of the text, to tell apart rows that repeat a doc_id).

    NULL or empty texts have no words and no hits.  Items without words match
    nothing.  Rows that repeat a doc_id are judged by their own text and all
    stay.  Empty tables give no rows, or documents without hits.
    """
    items = benchmark.select("item_id", exact_words(F.col("text")).alias("words")).where(F.size("words") > 0)
    span = F.least(F.size("words"), F.lit(SPAN))
    windows = materialize(
        items.select("item_id", span.alias("span"), F.explode(window_texts(F.col("words"), span)).alias("window"))
        .groupBy("span", "window").agg(F.collect_set("item_id").alias("items")), "benchmark-windows")
    short = sorted(r["span"] for r in windows.where(F.col("span") < SPAN).select("span").distinct().collect())  # under SPAN rows
    prints = _with_prints(windows.where(F.col("span") == SPAN).select(F.col("window").alias("text")), [], [])
    for n in short:
        prints = prints.unionByName(_with_prints(windows.where(F.col("span") == n).select(F.col("window").alias("text")), [], [n]))
    prints = materialize(prints.distinct(), "benchmark-prints")

    keyed = documents.select("doc_id", "text", F.xxhash64("text").alias("digest"))
    suspects = (_with_prints(keyed, ["doc_id", "digest"], short).join(prints, "print", "left_semi")
                .select("doc_id", "digest").distinct())
    same = lambda a, b: a["doc_id"].eqNullSafe(b["doc_id"]) & (a["digest"] == b["digest"])
    looked_at = (keyed.join(suspects, same(keyed, suspects), "left_semi").dropDuplicates(["doc_id", "digest"])
                 .select("doc_id", "digest", exact_words(F.col("text")).alias("words")))
    places = None
    for n in [*short, SPAN]:
        at = looked_at.select("doc_id", "digest", F.lit(n).alias("span"),
                              F.posexplode(window_texts(F.col("words"), n)).alias("start", "window"))
        places = at if places is None else places.unionByName(at)
    hits = (places.join(windows, ["span", "window"]).groupBy("doc_id", "digest")
            .agg(F.array_sort(F.collect_list(F.struct("start", F.col("span").alias("length")))).alias("hits"),
                 F.array_distinct(F.flatten(F.collect_set("items"))).alias("items")))

    begun = F.struct(F.lit(0).alias("n"), F.lit(0).alias("reach"))
    covered = F.aggregate("hits", begun, lambda s, h: F.struct(
        (s["n"] + F.greatest(h["start"] + h["length"] - F.greatest(h["start"], s["reach"]), F.lit(0))).alias("n"),
        F.greatest(s["reach"], h["start"] + h["length"]).alias("reach")))["n"]
    found = hits.select(F.col("doc_id").alias("hit_doc"), F.col("digest").alias("hit_digest"), covered.alias("n_hit"), "hits",
                        F.array_sort(F.transform("items", lambda i: i.cast("string"))).alias("item_ids"))
    counted = documents.select("doc_id", F.xxhash64("text").alias("digest"), F.size(words_of(F.col("text"))).alias("n_words"))
    return (counted.join(found, counted["doc_id"].eqNullSafe(found["hit_doc"]) & (counted["digest"] == found["hit_digest"]), "left")
            .select("doc_id", F.col("n_words").cast("long"), F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"), "hits",
                    F.col("digest").alias("text_hash")))


def contamination_report(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Counts and a digest of the matching items for each document."""
    return contaminated_documents(documents, benchmark).select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
