"""Chat formatting with Spark expressions.

A conversation becomes one string.  Its turns are sorted, adjacent turns of
one role share a message, and each message is marked like this::

    <|im_start|>role
    text<|im_end|>

Texts that shared a message are parted by ``<|im_next|>``, so every turn can be
read back.  Any ``<|`` inside a role or text gets a backslash in between, one more
than it may already have, which ``unescape`` takes out again; control strings
therefore never occur in escaped text.  ``loss_spans`` lists the code-point
ranges that hold assistant texts, the part a model is trained to write.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

START, NEXT, END, BREAK = "<|im_start|>", "<|im_next|>", "<|im_end|>", "<|im_break|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per ``conv_id``: ``formatted`` and ``loss_spans``, an array of
    (start, length) in code points.

    Turns are ordered by ``turn``, NULL first; equal turn numbers by role and
    text, and repeated rows all stay.  NULL text or role counts as empty.
    Rows with NULL conv_id form one conversation.
    """
    role = F.replace(escape(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit(BREAK))
    ordered = (turns.select("conv_id", F.struct(
        "turn", role.alias("role"), escape(F.coalesce("text", F.lit(""))).alias("text"),
        F.coalesce(F.col("role") == trained_role, F.lit(False)).alias("trained")).alias("t"))
        .groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("turns"), F.count("*").alias("n")))

    def piece(t: Column, i: Column) -> Column:
        before = F.when(i > 0, F.get("turns", i - 1)["role"])
        after = F.get("turns", i + 1)["role"]
        merged, goes_on = F.coalesce(before == t["role"], F.lit(False)), F.coalesce(after == t["role"], F.lit(False))
        return F.struct(F.when(merged, F.lit(NEXT)).otherwise(F.concat(F.lit(START), t["role"], F.lit("\n"))).alias("head"),
                        t["text"].alias("text"), F.when(goes_on, F.lit("")).otherwise(F.lit(END + "\n")).alias("tail"),
                        t["trained"].alias("trained"))

    pieces = ordered.select("conv_id", F.transform("turns", piece).alias("pieces"))
    begun = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start:bigint,length:bigint>>").alias("spans"))

    def advance(state: Column, p: Column) -> Column:
        start = state["at"] + F.char_length(p["head"])
        length = F.char_length(p["text"]).cast("long")
        span = F.array(F.struct(start.alias("start"), length.alias("length")))
        return F.struct((start + length + F.char_length(p["tail"])).alias("at"),
                        F.when(p["trained"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return pieces.select(
        "conv_id", F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["text"], p["tail"])), "").alias("formatted"),
        F.aggregate("pieces", begun, advance)["spans"].alias("loss_spans"))


def parse_conversations(formatted: DataFrame) -> DataFrame:
    """Read ``formatted`` back: ``turns``, an array of (role, text) in order, and
    ``loss_text``, everything under the loss spans."""
    parted = F.split("formatted", r"<\|im_start\|>")  # the first part, before any message, is empty
    messages = F.slice(parted, 2, F.size(parted))

    def texts(message: Column) -> Column:
        role = F.substring_index(message, "\n", 1)
        body = F.substring(message, F.char_length(role) + 2, F.char_length(message) - F.char_length(role) - 1 - len(END + "\n"))
        plain = unescape(F.replace(role, F.lit(BREAK), F.lit("\n")))
        return F.transform(F.split(body, r"<\|im_next\|>"),
                           lambda x: F.struct(plain.alias("role"), unescape(x).alias("text")))

    under_loss = F.transform("loss_spans", lambda s: unescape(
        F.substring("formatted", (s["start"] + 1).cast("int"), s["length"].cast("int"))))
    return formatted.select("conv_id", "formatted", F.flatten(F.transform(messages, texts)).alias("turns"),
                            F.array_join(under_loss, "").alias("loss_text"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations and digest what can be read back from the output."""
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return parse_conversations(format_conversations(turns)).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.char_length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
