"""How far the word use of each source departs from its language's and from other sources'.

Per language, CountVectorizer turns documents into sparse term counts, over a vocabulary with
a least document count and no upper limit; terms carry their language, so one vocabulary
serves all.  Tasks count their documents per term first, so the exchange that finds the
vocabulary carries each term once a task, not once a document.  Vectors are summed per (language, source), and smoothed shares of the
sums are compared as integers, so results are exact.  Pairs of sources are compared on the
terms that either uses; the others add the same amount each and are counted, not visited.
Vocabularies of many terms are taken in slices, whose sums add up, so what CountVectorizer
holds and broadcasts stays bounded.

A term is a run of characters other than ASCII marks, digits and white space, with A-Z in
lower case.  Null text, lang and source are ''.  A source without terms still counts as one;
a language without kept terms gives pairs of value 0 and no terms.  Repeated rows count each,
other columns are ignored, and an empty table gives no rows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadbay.llm.staging import staged
from loadbay.llm.tokens import text_runs

VOCABULARY = 2_000_000
"""Terms that CountVectorizer keeps at once."""
CELLS_AT_ONCE = 1_000_000
"""Counts that a task holds when it compares sources."""
ENTRIES_AT_ONCE = 250_000
"""Vector entries that a task adds up at once, however many Arrow sends."""
_TERM_BYTES = bytes(b if b >= 128 else b | 32 if chr(b).isalpha() else 32 for b in range(256))
"""A-Z in lower case, other ASCII than letters as blanks."""
TERMS = "source string, terms array<string>"


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per row its source and its terms, each after its language and a blank."""
    for batch in batches:
        for start, stop in text_runs(batch.column("text")):
            rows = batch.slice(start, stop - start)
            texts, langs = (rows.column(name).cast(pa.binary()).to_pylist() for name in ("text", "lang"))
            pieces, sizes, counts = [], [np.zeros(1, np.int32)], [0]
            for text, lang in zip(texts, langs):
                tag = lang + b" "
                found = text.translate(_TERM_BYTES).split()
                counts.append(len(found))
                if found:
                    pieces.append(tag + tag.join(found))
                    sizes.append(np.fromiter(map(len, found), np.int32, len(found)) + np.int32(len(tag)))
            ends = np.cumsum(np.concatenate(sizes), dtype=np.int32)
            flat = pa.StringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends), pa.py_buffer(b"".join(pieces)))
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum(counts, dtype=np.int32)), flat)
            yield pa.RecordBatch.from_arrays([rows.column("source"), lists], names=["source", "terms"])


def _document_counts(terms_at_once: int = 200_000, bytes_at_once: int = 256 << 20):
    """A function for mapInArrow: terms, each after its language and a blank, and in how many documents each is.

    A term may come several times, with counts that add up: what a task holds is given out
    once it has that many terms, or came from that many bytes of text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[bytes, Counter] = {}
        read = 0
        for batch in batches:
            for start, stop in text_runs(batch.column("text")):
                rows = batch.slice(start, stop - start)
                texts, langs = (rows.column(name).cast(pa.binary()).to_pylist() for name in ("text", "lang"))
                for text, lang in zip(texts, langs):
                    if lang not in held:
                        held[lang] = Counter()
                    held[lang].update(set(text.translate(_TERM_BYTES).split()))
                    read += len(text)
                    if read > bytes_at_once or sum(map(len, held.values())) > terms_at_once:
                        yield from _counted(held)
                        held, read = {}, 0
        yield from _counted(held)

    return run


def _counted(held: dict[bytes, Counter], rows: int = 100_000) -> Iterator[pa.RecordBatch]:
    for lang, counts in held.items():
        pairs = iter(counts.items())
        while some := list(islice(pairs, rows)):
            terms = pa.array([lang + b" " + term for term, _ in some], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([terms, pa.array([n for _, n in some], pa.int64())], names=["term", "n"])


def _vector_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of sparse vectors per source within each batch, as rows of source, place and n."""
    for batch in batches:
        sources, vectors = batch.column("source").dictionary_encode(), batch.column("counts")
        group = sources.indices.to_numpy().astype(np.int64)
        offsets = vectors.field("indices").offsets.to_numpy()
        places, values = (vectors.field(name).flatten().to_numpy() for name in ("indices", "values"))
        ends = offsets - offsets[0]
        keys, sums, start = np.empty(0, np.int64), np.empty(0, np.int64), 0
        while start < len(group):
            stop = max(start + 1, int(np.searchsorted(ends, ends[start] + ENTRIES_AT_ONCE, side="right")) - 1)
            own = slice(ends[start], ends[stop])
            found = np.repeat(group[start:stop], np.diff(ends[start : stop + 1])) << 32 | places[own]
            keys, which = np.unique(np.concatenate([keys, found]), return_inverse=True)
            sums = np.bincount(which, np.concatenate([sums, values[own]]), len(keys)).astype(np.int64)
            start = stop
        names = sources.dictionary.take(pa.array(keys >> 32))
        yield pa.RecordBatch.from_arrays([names, pa.array(keys & 0xFFFFFFFF), pa.array(sums)], names=["source", "place", "n"])


def _bin(term: Column) -> Column:
    return F.pmod(F.xxhash64(term), F.lit(1024))


def _slices(sizes: dict[int, int], limit: int) -> list[list[int]]:
    """Bins in groups of at most `limit` terms, or of one bin."""
    groups: list[list[int]] = []
    held = limit
    for number, size in sorted(sizes.items()):
        if not groups or held + size > limit:
            groups.append([])
            held = 0
        groups[-1].append(number)
        held += size
    return groups


def source_counts(docs: DataFrame, least_docs: int, vocabulary: int = VOCABULARY) -> DataFrame:
    """Occurrences n per lang, source and term of the terms in at least `least_docs` documents of the language."""
    spark = docs.sparkSession
    found = docs.mapInArrow(_document_counts(), "term string, n long").groupBy("term").agg(F.sum("n").alias("n"))
    kept = staged(found.where(F.col("n") >= least_docs).select("term", _bin(F.col("term")).alias("bin")), "kept-terms")
    sizes = {r.bin: r["count"] for r in kept.groupBy("bin").count().collect()}
    parts = []
    for bins in _slices(sizes, vocabulary):
        own = kept if len(bins) == len(sizes) else kept.where(F.col("bin").isin(bins))
        words = own.select("term").toArrow().column("term").to_pylist()
        model = CountVectorizerModel.from_vocabulary(words, inputCol="terms", outputCol="counts")
        tags, _, terms = zip(*(t.rpartition(" ") for t in words))
        names = pa.table({"place": range(len(terms)), "lang": tags, "term": terms})
        vectors = model.transform(docs.mapInArrow(_terms, TERMS)).select("source", "counts")
        sums = vectors.mapInArrow(_vector_sums, "source string, place long, n long").groupBy("source", "place").agg(F.sum("n").alias("n"))
        parts.append(sums.join(spark.createDataFrame(names), "place").select("lang", "source", "term", "n"))
    none = spark.createDataFrame([], "lang string, source string, term string, n long")
    return staged(reduce(DataFrame.union, parts, none), "source-counts")


def _share(n: str, total: str, size: str) -> Column:
    """A smoothed share in billionths, plus one, by long division in three steps, which no sum overflows."""
    whole, rest = f"({total} + 5L * {size})", f"({n} + 5L)"
    digits = []
    for _ in range(3):
        digits.append(f"({rest} * 1000L) div {whole}")
        rest = f"(({rest} * 1000L) % {whole})"
    return F.expr(f"1L + ({digits[0]}) * 1000000L + ({digits[1]}) * 1000L + {digits[2]}")


def _compare(rows):
    """Sums of differences between the shares of all sources of a language, over one block of terms.

    Rows with a null term hold each source's share of a term that it lacks.
    """
    import pandas as pd

    lacks = rows.term.isna().to_numpy()
    names, absent = rows.source[lacks].to_numpy(), rows.p[lacks].to_numpy()
    place = {name: i for i, name in enumerate(names)}
    source = rows.source[~lacks].map(place).to_numpy(dtype=np.int64)
    term, _ = pd.factorize(rows.term[~lacks])
    width = int(term.max()) + 1 if len(term) else 0
    shares = np.repeat(absent[:, None], width, axis=1)
    used = np.zeros(shares.shape, bool)
    shares[source, term], used[source, term] = rows.p[~lacks].to_numpy(), True
    gaps = np.abs(absent[:, None] - absent)
    values = width * gaps
    for i in range(len(names)):
        own = np.flatnonzero(used[i])
        more = np.abs(shares[:, own] - shares[i, own]) - gaps[:, i, None]
        more[:i][used[:i, own]] = 0  # terms that both use were added with the earlier source
        more = more.sum(axis=1)
        values[i] += more
        values[:, i] += more
    first, second = np.nonzero(~np.eye(len(names), dtype=bool))
    return pd.DataFrame({"lang": rows.lang.iloc[0], "source": names[first], "item": names[second], "value": values[first, second]})


def audit_sources(docs: DataFrame, least_docs: int = 30, top_terms: int = 50, vocabulary: int = VOCABULARY) -> DataFrame:
    """Rows of lang, source, part, item, value and rank for `docs` (text, lang, source).

    Part `pair` ranks a source's distance to every other of its language, part `term` the
    `top_terms` terms that it uses most beyond the language's share.
    """
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")))
    counts = source_counts(docs, least_docs, vocabulary)
    kept = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"))
    langs = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("size"), F.sum("lang_n").alias("lang_total"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(langs, "lang", "left").join(totals, ["lang", "source"], "left")
    groups = groups.fillna(0, ["size", "lang_total", "total"]).withColumn("sources", F.count(F.lit(1)).over(Window.partitionBy("lang")))
    blocks = F.ceil(F.col("size") * F.col("sources") / CELLS_AT_ONCE)
    groups = staged(groups.withColumn("blocks", F.greatest(blocks, F.lit(1))), "audit-groups")

    shares = counts.join(groups, ["lang", "source"]).withColumn("p", _share("n", "total", "size"))
    block = F.pmod(F.xxhash64("term"), F.col("blocks"))
    lacking = F.when(F.col("size") > 0, _share("0", "total", "greatest(size, 1)")).otherwise(0)
    heads = groups.select("lang", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"), "source", F.lit(None).cast("string").alias("term"), lacking.alias("p"))
    compared = heads.union(shares.select("lang", block, "source", "term", "p")).groupBy("lang", "block")
    pairs = compared.applyInPandas(_compare, "lang string, source string, item string, value long")
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    over = shares.join(kept, ["lang", "term"]).withColumn("value", F.col("p") - _share("lang_n", "lang_total", "size")).where("value > 0")
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    rank = F.row_number().over(best).alias("rank")
    columns = lambda part: ["lang", "source", F.lit(part).alias("part"), "item", "value", rank]
    found = over.withColumnRenamed("term", "item").select(*columns("term")).where(F.col("rank") <= top_terms)
    return pairs.select(*columns("pair")).union(found)


def document_sources(spark: SparkSession, tables: str) -> DataFrame:
    """Audit the sources of all `documents`: terms in at least 30 documents of a language, 50 terms a source."""
    return audit_sources(spark.read.parquet(f"{tables}/documents.parquet"))
