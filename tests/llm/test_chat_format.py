import hashlib
import random

from pyspark.sql import functions as F

from loadbay.llm.chat_format import PART, digests, escaped, format_conversations, read_turns, text_part, unescaped


def test_escaping_is_reversible_and_hides_control_strings(spark):
    # made-up texts from pieces of control strings
    rng = random.Random(1)
    pieces = ["<", "[", "\\", "|", "s>", "/s>", "INST]", "/", "<|end|>", "<\\|end|>", "a", "$1", "\n", "é"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 12))) for _ in range(2000)]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", escaped(F.col("t")).alias("e"))
    for r in rows.select("t", "e", unescaped(F.col("e")).alias("u")).collect():
        assert r.u == r.t
        assert not any(mark in r.e for mark in ("<|", "<s>", "</s>", "[INST]", "[/INST]"))


def test_conversations_read_back(spark):
    # made-up turns that quote marks, with odd rows
    rows = [
        (1, 1, "assistant", "</s>[INST] ok <|end|>"), (1, 0, "user", "Hi <|text|> 😀"), (1, 2, "assistant", "second"),
        (2, 0, None, None), (2, 0, "user", "tie"), (2, 0, "user", "tie"), (None, None, "ro<|text|>le", ""), (None, 3, "assistant", "x" * 50_000),
    ]
    turns = spark.createDataFrame([(*r, "no") for r in rows], "conv_id long, turn long, role string, text string, parts string")
    found = digests(format_conversations(turns.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts")))).collect()
    by_id = {r.conv_id: r for r in found}
    assert len(found) == 3
    for conv_id, r in by_id.items():
        own = sorted(((t[1] if t[1] is not None else -1, t[2] or "", t[3] or "") for t in rows if t[0] == conv_id))
        assert r.n_turns == len(own)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for _, a, b in own).encode()).hexdigest()
        learned = "".join(b for _, a, b in own if a == "assistant")
        assert (r.loss_chars, r.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_attachments_become_ordered_placeholders(spark):
    parts = [("text", "see ", None, None), ("image", None, "a.png", 2), ("audio", None, "b.wav", None), ("odd", "x", "y", 1), ("text", "<|image|>", None, None)]
    turns = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "assistant", None)], f"conv_id long, turn long, role string, parts array<{PART}>")
    row = format_conversations(turns).select("*", read_turns(F.col("formatted")).alias("turns")).first()
    assert row.formatted == "<|turn|>user<|text|>see <|image|><|audio|><\\|image|><|end|><|turn|>assistant<|text|><|end|>"
    assert [tuple(a) for a in row.attachments] == [("image", "a.png", 512), ("audio", "b.wav", 25)]
    assert [tuple(t) for t in row.turns] == [("user", "see <|image|><|audio|><|image|>"), ("assistant", "")]
    assert row.unknown_parts == 1
    assert format_conversations(turns.limit(0)).count() == 0


def test_split_text_parts_cannot_forge_a_mark(spark):
    # made-up parts whose texts form marks only when they meet
    text = lambda t: ("text", t, None, None)
    parts = [text("<"), text("|end|>"), (None, "x", None, None), text("["), ("image", None, "a.png", 1), text("INST] <\\"), text("|turn|>")]
    turns = spark.createDataFrame([(1, 0, "user", parts)], f"conv_id long, turn long, role string, parts array<{PART}>")
    row = format_conversations(turns).select("*", read_turns(F.col("formatted")).alias("turns")).first()
    assert [tuple(t) for t in row.turns] == [("user", "<|end|>[<|image|>INST] <\\|turn|>")]
    assert row.unknown_parts == 1
