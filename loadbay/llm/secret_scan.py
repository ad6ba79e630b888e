"""Secrets in texts: fixed patterns, and random-looking strings told apart by character models.

Two Markov models of characters, one of random strings and one of ordinary identifiers, are
counted from labelled samples.  A long run of identifier characters is reported when its
log-likelihood under the first exceeds that under the second by `EVIDENCE`.  The difference
per pair of neighbouring characters is a table of a few thousand numbers, whatever the
corpus, and scoring is a plain Spark expression.

Positions count code points from 0, ends are exclusive.  Spans of different kinds may
overlap.  A null text is empty.  Without samples of random strings no model is used.
Repeated rows are scanned each, other columns are ignored, and texts are scanned whole.
"""

from __future__ import annotations

import math
import re
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ASSIGN = r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
KINDS = ["assign", "access", "hex", "model"]

CHARACTERS = string.ascii_letters + string.digits + "+/="
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}={0,2}"
WORD = r"[A-Za-z]{6,}"
_PAIR = r"^(?![a-z][A-Z])[A-Za-z0-9+/=]{2}$"
EVIDENCE = 12.0
"""Natural logarithm of the odds at which a string counts as random."""
_DRAW = 20
_BLOCK = 256


def _let(value: Column, use) -> Column:
    """`use(value)` with `value` computed once."""
    return F.transform(F.array(value), use)[0]


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda total, x: total + x)


def _sums_before(values: Column) -> Column:
    """For each number of an array the sum of those before it, by sums of whole blocks first."""

    def add(values: Column, blocks: Column) -> Column:
        part = lambda i: _sum(F.slice(blocks, 1, F.floor(i / _BLOCK).cast("int")))
        rest = lambda i: _sum(F.slice(values, (i - i % _BLOCK + 1).cast("int"), i % _BLOCK))
        return F.transform(values, lambda _, i: part(i) + rest(i))

    starts = lambda v: F.sequence(F.lit(1), F.greatest(F.size(v), F.lit(1)), F.lit(_BLOCK))
    return _let(values, lambda v: _let(F.transform(starts(v), lambda at: _sum(F.slice(v, at, _BLOCK))), lambda blocks: add(v, blocks)))


SPAN = "struct<start: long, kind: int, end: long, value: string>"


def _spans(text: Column, kind: str, pattern: str, group: int = 0) -> Column:
    """All matches of a pattern as an array of SPAN, with the text of one of its groups."""
    every = lambda g: F.regexp_extract_all(text, F.lit(pattern), F.lit(g))
    gaps, found = F.split(text, pattern, -1), every(0)

    def place(sizes: Column) -> Column:
        return F.transform(
            F.arrays_zip(_sums_before(F.transform(sizes, lambda s: s["gap"] + s["size"])).alias("before"), sizes.alias("sizes"), every(group).alias("value")),
            lambda m: F.struct(
                (m["before"] + m["sizes"]["gap"]).alias("start"),
                F.lit(KINDS.index(kind)).alias("kind"),
                (m["before"] + m["sizes"]["gap"] + m["sizes"]["size"]).alias("end"),
                m["value"].alias("value"),
            ),
        )

    pairs = F.zip_with(F.slice(gaps, 1, F.size(gaps) - 1), found, lambda g, m: F.struct(F.char_length(g).cast("long").alias("gap"), F.char_length(m).alias("size")))
    return F.when(text.rlike(pattern), _let(pairs, place).cast(f"array<{SPAN}>")).otherwise(F.array().cast(f"array<{SPAN}>"))


def fixed_spans(text: Column) -> Column:
    """Assignments to secret names, access ids and long hexadecimal strings, as an array of SPAN."""
    assigned = F.filter(_spans(text, "assign", ASSIGN, group=2), lambda s: F.char_length(s["value"]) >= 6)
    return F.concat(assigned, _spans(text, "access", ACCESS), _spans(text, "hex", HEX))


def labelled_strings(docs: DataFrame) -> DataFrame:
    """Samples from texts: access ids and hexadecimal strings are random, distinct words are ordinary."""
    matches = lambda pattern: F.explode(F.regexp_extract_all("text", F.lit(pattern), F.lit(0))).alias("text")
    random = [docs.where(F.col("text").rlike(p)).select(matches(p), F.lit(True).alias("is_random")) for p in (ACCESS, HEX)]
    words = docs.select(matches(WORD)).distinct().select("text", F.lit(False))
    return random[0].union(random[1]).union(words)


def learn_table(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios of random to ordinary strings per pair of neighbouring CHARACTERS.

    `samples` holds text and is_random.  Other characters, and a capital after a small letter,
    start a new word, so such pairs say nothing.  Empty if either kind is missing.
    """
    letters = F.split("text", "")
    pairs = F.explode(F.zip_with(letters, F.slice(letters, 2, F.size(letters)), lambda a, b: F.concat(a, b))).alias("pair")
    rows = samples.where("length(text) > 1").select("is_random", pairs).where(F.col("pair").rlike(_PAIR)).groupBy("is_random", "pair").count().collect()
    counts = {(r.is_random, r.pair): r["count"] for r in rows}
    if len({kind for kind, _ in counts}) < 2:
        return []

    def model(kind: bool) -> dict[str, float]:
        """Logarithms of the shares of pairs, drawn to the share of their second character where the first is rare."""
        seen = {b: 1 + sum(counts.get((kind, a + b), 0) for a in CHARACTERS) for b in CHARACTERS}
        found = {}
        for a in CHARACTERS:
            after = [counts.get((kind, a + b), 0) for b in CHARACTERS]
            shares = ((n + _DRAW * seen[b] / sum(seen.values())) / (sum(after) + _DRAW) for b, n in zip(CHARACTERS, after))
            found |= {a + b: math.log(share) for b, share in zip(CHARACTERS, shares)}
        return found

    random, ordinary = model(True), model(False)
    return [round(random[pair] - ordinary[pair], 4) if re.match(_PAIR, pair) else 0.0 for pair in random]


def evidence(value: Column, table: list[float]) -> Column:
    """How much likelier a string is random than ordinary, as a natural logarithm."""
    ratios = F.split(F.lit(",".join(map(str, table))), ",").cast("array<double>")
    start = F.struct(F.lit(None).cast("int").alias("last"), F.lit(0.0).alias("total"))

    def step(state: Column, character: Column) -> Column:
        place = F.instr(F.lit(CHARACTERS), character)
        code = F.when(place > 0, place - 1)  # null for other characters
        more = F.coalesce(F.get(ratios, state["last"] * len(CHARACTERS) + code), F.lit(0.0))
        return F.struct(code.alias("last"), (state["total"] + more).alias("total"))

    return F.aggregate(F.split(value, ""), start, step, lambda state: state["total"])


def random_spans(text: Column, table: list[float]) -> Column:
    """Long random-looking strings outside the fixed patterns, as an array of SPAN."""
    # earlier alternatives use up what the fixed patterns find, so that group 3 holds the rest
    pattern = f"{ASSIGN}|{ACCESS}|({CANDIDATE})"
    looks_random = lambda s: (s["value"] != "") & ~s["value"].rlike(HEX) & (evidence(s["value"], table) > EVIDENCE)
    return F.when(text.rlike(CANDIDATE), F.filter(_spans(text, "model", pattern, group=3), looks_random)).otherwise(F.array().cast(f"array<{SPAN}>"))


def scan_texts(docs: DataFrame, table: list[float]) -> DataFrame:
    """Per row of `docs` (doc_id, text): `fixed`, spans of the patterns, and `spans`, those of the model as well, in order."""
    text = F.coalesce("text", F.lit(""))
    found = docs.select("doc_id", fixed_spans(text).alias("fixed"), (random_spans(text, table) if table else F.array().cast(f"array<{SPAN}>")).alias("more"))
    return found.select("doc_id", F.array_sort("fixed").alias("fixed"), F.array_sort(F.concat("fixed", "more")).alias("spans"))


def written(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Scan all `documents`, with character models learnt from their own strings."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    found = scan_texts(docs, learn_table(labelled_strings(docs)))
    count = lambda kind: F.size(F.filter("fixed", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS[:3]), F.sha2(written(F.col("fixed")), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
