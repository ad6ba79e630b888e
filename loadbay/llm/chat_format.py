"""Chat conversations as marked-up training text, with a mask of the text to learn.

A turn's content is a list of typed parts.  A visitor per part type turns each part into
text: text parts are escaped, image, audio and document parts become ordered placeholders.
Every attachment is recorded with its reference and the tokens its placeholder expands to.

Template, per turn: `<|turn|>` role `<|text|>` content `<|end|>`.  Inside roles and texts a
backslash is put after the first character of every control string (the template's own and
those that common chat models reserve), and one more where some stand there already, so no
text can forge a mark and the original comes back exactly.

Turns are ordered by `turn`, then role and content; a null turn comes first, a null role,
text or part list is empty, and rows without a conv_id form one conversation.  Repeated rows
are turns of their own.  Turns are gathered per conversation, since a formatted conversation
is one text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART = "struct<type: string, text: string, ref: string, units: long>"
"""A content part: its type, the text of a text part, else a reference and the attachment's
size in units (image tiles, seconds of audio, document pages)."""

TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 1024}

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
_CONTROL = r"(?=\||/?s>|/?INST\]|/?SYS>)"
"""What follows `<` or `[` in control strings: <|...|>, <s>, </s>, [INST], [/INST], <SYS>."""


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2")


def text_part(text: Column) -> Column:
    """A content list that holds one text."""
    none = F.lit(None)
    part = F.struct(F.lit("text").alias("type"), text.alias("text"), none.cast("string").alias("ref"), none.cast("long").alias("units"))
    return F.array(part)


def _visitors() -> dict[str, Callable[[Column], Column]]:
    """How each part type is written, texts before their control strings are escaped."""
    placeholder = lambda kind: lambda part: F.lit(f"<|{kind}|>")
    return {"text": lambda part: F.coalesce(part["text"], F.lit(""))} | {k: placeholder(k) for k in TOKENS_PER_UNIT}


def _visit(parts: Column) -> Column:
    """The text of a content list; parts of unknown type write nothing.

    Text parts with no placeholder between them are escaped as one text, so that pieces of
    a control string cannot meet behind the escaping.
    """
    state = lambda written, text: F.struct(written.alias("written"), text.alias("text"))

    def write(so_far: Column, part: Column) -> Column:
        found = F.lit("")
        for kind, visitor in _visitors().items():
            found = F.when(part["type"] == kind, visitor(part)).otherwise(found)
        closed = F.concat(so_far["written"], escaped(so_far["text"]), found)
        is_mark = part["type"].isin(*TOKENS_PER_UNIT)
        return F.when(is_mark, state(closed, F.lit(""))).otherwise(state(so_far["written"], F.concat(so_far["text"], found)))

    return F.aggregate(parts, state(F.lit(""), F.lit("")), write, lambda s: F.concat(s["written"], escaped(s["text"])))


def _unknown(parts: Column) -> Column:
    return F.size(F.filter(parts, lambda p: ~F.coalesce(p["type"].isin(*_visitors()), F.lit(False))))


def _attachments(parts: Column) -> Column:
    """Type, reference and expanded token count of the attachments in a content list, in order."""

    def record(part: Column) -> Column:
        tokens = F.lit(None).cast("long")
        for kind, each in TOKENS_PER_UNIT.items():
            tokens = F.when(part["type"] == kind, F.coalesce(part["units"], F.lit(1)) * each).otherwise(tokens)
        return F.struct(part["type"].alias("type"), part["ref"].alias("ref"), tokens.alias("n_tokens"))

    return F.transform(F.filter(parts, lambda p: p["type"].isin(*TOKENS_PER_UNIT)), record)


def format_conversations(turns: DataFrame, learn_role: str = "assistant") -> DataFrame:
    """One row per conversation from rows of conv_id, turn, role and parts (an array of PART).

    `formatted` is the text; `loss_spans` are the start (from 0) and length, in characters, of
    the contents by `learn_role`; `attachments` are listed in the order of their placeholders;
    `unknown_parts` counts the parts left out because their type is null or unknown.
    """
    parts = F.coalesce("parts", F.array().cast(f"array<{PART}>"))
    role = F.coalesce("role", F.lit(""))
    turn = F.struct("turn", role.alias("role"), _visit(parts).alias("content"), _attachments(parts).alias("attachments"), _unknown(parts).alias("unknown"))
    gathered = turns.select("conv_id", turn.alias("t")).groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("turns"))
    head = lambda t: F.concat(F.lit(TURN), escaped(t["role"]), F.lit(TEXT))
    pieces = F.transform("turns", lambda t: F.struct(head(t).alias("head"), t["content"].alias("content"), (t["role"] == learn_role).alias("learn")))
    written = gathered.select("conv_id", "turns", pieces.alias("pieces"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, length: int>>").alias("spans"))

    def walk(state: Column, piece: Column) -> Column:
        begin = state["at"] + F.char_length(piece["head"])
        size = F.char_length(piece["content"])
        span = F.array(F.struct(begin.alias("start"), size.alias("length")))
        return F.struct(
            (begin + size + len(END)).alias("at"),
            F.when(piece["learn"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"),
        )

    return written.select(
        "conv_id",
        F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["content"], F.lit(END))), "").alias("formatted"),
        F.aggregate("pieces", start, walk, lambda s: s["spans"]).alias("loss_spans"),
        F.flatten(F.transform("turns", lambda t: t["attachments"])).alias("attachments"),
        F.aggregate("turns", F.lit(0), lambda n, t: n + t["unknown"]).alias("unknown_parts"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of role and text, attachments as their placeholders."""
    marked = F.split(formatted, r"<\|end\|>")
    turns = F.slice(marked, 1, F.size(marked) - 1)

    def read(turn: Column) -> Column:
        halves = F.split(F.substring(turn, len(TURN) + 1, 2**31 - 1), r"<\|text\|>")
        return F.struct(unescaped(halves[0]).alias("role"), unescaped(halves[1]).alias("text"))

    return F.transform(turns, read)


def learned_text(formatted: Column, spans: Column) -> Column:
    """All text under the mask, unescaped and end to end."""
    cut = lambda s: F.call_function("substring", formatted, s["start"] + 1, s["length"])
    return F.array_join(F.transform(spans, lambda s: unescaped(cut(s))), "")


def digests(conversations: DataFrame) -> DataFrame:
    """Lengths and checksums of what formatted conversations say, read back from their text."""
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    read = conversations.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned"))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(turns, 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
