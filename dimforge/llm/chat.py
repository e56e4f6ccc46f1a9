"""Chat formatting of messages made of typed parts.

A message's parts (text, image, audio, document) are flattened in order: text is
kept, every other part leaves a placeholder, and its reference and the number of
tokens it will expand to are recorded.  Control strings inside texts are escaped
reversibly, so a formatted conversation always reads back as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
PART = (
    "struct<type:string,text:string,reference:string,width:int,height:int,seconds:double,pages:int>"
)
# Starts and ends of control strings, ours and those of common chat models.
OPENS, CLOSES = r"(<|\[)", r"(\||/?s>|</?SYS>|/?INST\])"


def escape(text: Column) -> Column:
    """Put a backslash after the first character of every control string."""
    return F.regexp_replace(text, OPENS + r"(\\*)" + CLOSES, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, OPENS + r"\\(\\*)" + CLOSES, r"$1$2$3")


def _tokens(part: Column) -> Column:
    """Images take a token for each square of 28 pixels, audio 25 a second,
    documents 1,000 a page; what is unknown counts as one unit."""

    def units(x: Column, size: float = 1) -> Column:
        return F.ceil(F.greatest(F.coalesce(x, F.lit(size)), F.lit(0)) / size)

    return (
        F.when(part["type"] == "image", units(part["width"], 28) * units(part["height"], 28))
        .when(part["type"] == "audio", F.ceil(F.greatest(F.coalesce(part["seconds"], F.lit(1.0)), F.lit(0.0)) * 25))
        .when(part["type"] == "document", units(part["pages"]) * 1000)
        .otherwise(0)
        .cast("long")
    )


def _is_text(part: Column) -> Column:
    return F.coalesce(part["type"], F.lit("text")) == "text"


def flatten_parts(parts: Column) -> Column:
    """The text of a message, with placeholders such as ``<|image|>``.

    Neighbouring texts are joined before they are escaped, as a control string may
    lie across them.  Parts of an unknown type leave ``<|other|>``.
    """
    def advance(state: Column, p: Column) -> Column:
        kind = F.when(p["type"].isin("image", "audio", "document"), p["type"]).otherwise("other")
        closed = F.concat(state["done"], escape(state["open"]), F.lit("<|"), kind, F.lit("|>"))
        return F.struct(
            F.when(_is_text(p), state["done"]).otherwise(closed).alias("done"),
            F.when(_is_text(p), F.concat(state["open"], F.coalesce(p["text"], F.lit("")))).otherwise("").alias("open"),
        )

    start = F.struct(F.lit("").alias("done"), F.lit("").alias("open"))
    parts = F.coalesce(parts, F.array().cast(f"array<{PART}>"))
    return F.aggregate(parts, start, advance, lambda state: F.concat(state["done"], escape(state["open"])))


def text_parts(text: Column) -> Column:
    """Parts of a message that is text alone."""
    fields = [x.split(":") for x in PART[len("struct<") : -1].split(",")]
    values = {"type": F.lit("text"), "text": text}
    return F.array(F.struct(*[values.get(n, F.lit(None)).cast(t).alias(n) for n, t in fields]))


def format_conversations(messages: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, formatted, loss_spans, attachments.

    ``messages`` has conv_id, turn, role and parts; rows go by turn, ties by role
    and text.  ``loss_spans`` are start (from 0) and length, in code points of
    ``formatted``, of every assistant text.  ``attachments`` has the type,
    reference and token count of every other part, in the order of placeholders.
    A null role is empty, null parts are an empty message, repeated rows are
    repeated turns.
    """
    message = F.struct(
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        flatten_parts(F.col("parts")).alias("body"),
        F.transform(
            F.filter(F.coalesce("parts", F.array().cast(f"array<{PART}>")), lambda p: ~_is_text(p)),
            lambda p: F.struct(p["type"].alias("type"), p["reference"].alias("reference"), _tokens(p).alias("tokens")),
        ).alias("attachments"),
    )

    def head(m: Column) -> Column:
        return F.concat(F.lit(TURN), escape(m["role"]), F.lit(TEXT))

    spans = "array<struct<start:int,length:int>>"

    def advance(state: Column, m: Column) -> Column:
        start = state["at"] + F.char_length(head(m))
        length = F.char_length(m["body"])
        span = F.array(F.struct(start.alias("start"), length.alias("length")))
        return F.struct(
            (start + length + len(END)).alias("at"),
            F.when(m["role"] == "assistant", F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"),
        )

    start = F.struct(F.lit(0).alias("at"), F.array().cast(spans).alias("spans"))
    return (
        messages.groupBy("conv_id")
        .agg(F.array_sort(F.collect_list(message)).alias("m"))
        .select(
            "conv_id",
            F.array_join(F.transform("m", lambda m: F.concat(head(m), m["body"], F.lit(END))), "").alias("formatted"),
            F.aggregate("m", start, advance, lambda s: s["spans"]).alias("loss_spans"),
            F.flatten(F.transform("m", lambda m: m["attachments"])).alias("attachments"),
        )
    )


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation."""
    turns = F.split(formatted, r"<\|end\|>", -1)

    def turn(x: Column) -> Column:
        halves = F.split(x, r"<\|text\|>", 2)
        return F.struct(
            unescape(F.substring(halves[0], len(TURN) + 1, 1 << 30)).alias("role"), unescape(halves[1]).alias("text")
        )

    return F.transform(F.slice(turns, 1, F.size(turns) - 1), turn)


def loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, in order, with nothing between."""
    return F.array_join(
        F.transform(spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"]))), ""
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations (conv_id, turn, role, text) and read them back."""
    formatted = format_conversations(
        conversations.select("conv_id", "turn", "role", text_parts(F.col("text")).alias("parts"))
    )
    turns, loss = read_turns(F.col("formatted")), loss_text(F.col("formatted"), F.col("loss_spans"))
    joined = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return formatted.withColumns({"turns": turns, "loss": loss}).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(joined, 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
        F.size("attachments").alias("n_attachments"),
    )
