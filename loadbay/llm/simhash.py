"""Near-duplicate documents by SimHash and multi-index hashing.

A fingerprint has 64 bits; a bit is set if it is set in over half of the hashes of the
text's word shingles.  Documents whose fingerprints differ in few bits are linked, and
linked documents form groups.

The search splits a fingerprint into two halves.  Of two fingerprints that differ in at
most two bits, either the upper halves differ in at most one bit or the lower halves are
equal.  So each fingerprint looks up all values within one bit of its upper half in the
table of upper halves, and its lower half in the table of lower halves, and every match is
verified over all 64 bits.  A table entry that very many fingerprints share would pair them
all; those fingerprints are matched instead by the values within one bit of the whole
fingerprint, where two meet exactly if they differ in at most two bits and no entry can
have more than 65.

Equal fingerprints are searched once, however many documents have them.  Null and empty
texts have fingerprint zero.  Documents without a doc_id are grouped with the others; a
group without any doc_id has a null component_id.  Repeated rows stay; other columns are
ignored.

All joins are merge joins: a broadcast table would stand in the driver's memory, and the tables
joined here grow with the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadbay.llm.components import smallest_reachable
from loadbay.llm.staging import staged
from loadbay.llm.tokens import text_runs

SEED = 42


def fingerprint(text: str | None, shingle: int) -> int:
    """The signed 64-bit fingerprint of a text's lower-cased words (ASCII letters and white space)."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    parts = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) > shingle else [b" ".join(words)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(p, SEED) for p in parts], "<u8")
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        some = hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(some, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """`doc_id`, `text_hash` and `bits` (long) of every document."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in text_runs(batch.column("text")):
                rows = batch.slice(start, stop - start)
                bits = [fingerprint(t, shingle) for t in rows.column("text").to_pylist()]
                known = [rows.column("doc_id"), rows.column("text_hash")]
                yield pa.RecordBatch.from_arrays([*known, pa.array(bits, pa.int64())], names=["doc_id", "text_hash", "bits"])

    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")
    return texts.mapInArrow(compute, "doc_id long, text_hash long, bits long")


def _within_one_bit(value, width: int):
    """The values within one bit of the lowest `width` bits of `value`, as an array column."""
    flips = [0, *(1 << i for i in range(width))]
    return F.array(*(value.bitwiseXOR(F.lit(f if f < 1 << 63 else f - (1 << 64)).cast("long")) for f in flips))


def close_pairs(bits: DataFrame, most_entries: int = 200) -> DataFrame:
    """Links (a, b) that join every two distinct `bits` at most two bits apart, directly or through a third.

    Table entries of over `most_entries` fingerprints go the way of whole fingerprints.
    """
    upper, lower = F.shiftrightunsigned("bits", 32), F.col("bits").bitwiseAND(F.lit(0xFFFFFFFF)) + F.lit(1 << 32)
    table = bits.select(F.col("bits").alias("other"), F.explode(F.array(upper, lower)).alias("entry"))
    crowded = table.groupBy("entry").agg(F.count("other").alias("n")).where(F.col("n") > most_entries).select("entry")
    # a crowded entry stands in the table once, without fingerprints
    answers = table.join(crowded.hint("merge"), "entry", "left_anti").select("other", "entry").union(crowded.select(F.lit(None).cast("long"), "entry"))
    probes = bits.select("bits", F.explode(F.concat(_within_one_bit(upper, 32), F.array(lower))).alias("entry"))
    met = staged(probes.join(answers.hint("merge"), "entry").where("other is null or (bits > other and bit_count(bits ^ other) <= 2)").select("bits", "other"), "matches")
    # a probe into a crowded entry: both it and the entry's members meet by whole fingerprints
    members = table.join(crowded.hint("merge"), "entry", "left_semi").select(F.col("other").alias("bits"))
    whole = met.where("other is null").select("bits").union(members).distinct()
    balls = whole.select("bits", F.explode(_within_one_bit(F.col("bits"), 64)).alias("centre"))
    least = F.min("bits").over(Window.partitionBy("centre"))
    linked = balls.select("bits", least.alias("other")).where("bits != other").union(met.where("other is not null"))
    return linked.select(F.col("bits").alias("a"), F.col("other").alias("b")).distinct()


def group_documents(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """`doc_id`, `text_hash`, `bits` and `component_id`, the smallest doc_id reachable over links of at most two bits."""
    prints = staged(fingerprints(docs, shingle), "fingerprints")
    distinct = staged(prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = smallest_reachable(close_pairs(distinct.select("bits")))
    rooted = distinct.join(roots.hint("merge"), F.col("bits") == F.col("node"), "left").select("bits", "first_id", F.coalesce("root", "bits").alias("root"))
    components = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    known = staged(rooted.join(components.hint("merge"), "root").select("bits", "root", "component_id"), "components")
    return prints.join(known.hint("merge"), "bits")


def one_per_group(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """One document of each group, that with the smallest doc_id, with all its columns."""
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "text_hash")).alias("first")
    chosen = group_documents(docs, shingle).groupBy("root").agg(first).select(F.col("first.doc_id").alias("chosen_id"), F.col("first.text_hash").alias("chosen_hash"))
    # the documents' own columns stay within `row`, where their names clash with none
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("hash"))
    kept = rows.join(chosen.hint("merge"), F.col("id").eqNullSafe(F.col("chosen_id")) & (F.col("hash") == F.col("chosen_hash")), "left_semi")
    return kept.dropDuplicates(["id", "hash"]).select("row.*")


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every row of `documents`."""
    found = group_documents(spark.read.parquet(f"{tables}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
