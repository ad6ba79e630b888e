"""Removal of long byte strings that occur more than once in a corpus.

Positions are put into buckets by the bytes that follow them, as when a suffix array is
built by refining buckets: the first buckets go by 8 bytes, and each refinement joins a
position's bucket identifier with that of the position where its bytes end, which doubles
their length, up to the full `SPAN`.  Identifiers are hashes, so every task names equal
strings alike and the refinement needs no exchange between tasks.

Only few positions are compared across the corpus.  Each string of SPAN bytes is
represented by the GRAM bytes inside it whose identifier is smallest; neighbouring strings
mostly share them and form a run.  Runs with equal content repeat wholly.  Where the GRAM
bytes of a run occur elsewhere but the run as a whole does not, as at the edge of a copied
passage, the run's bytes are brought together with those of the other runs that share them,
one of each content, and compared position by position.  Where over `CROWDED` different runs share the same GRAM
bytes, their positions are counted one by one across the cluster instead, so that no task
holds them all.

Null and empty texts, and texts shorter than SPAN, repeat nothing.  Equal rows repeat each
other wholly.  A null doc_id is kept; other columns are ignored; an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.llm.staging import staged
from loadbay.llm.tokens import text_runs

SPAN, GRAM = 200, 32
CROWDED = 20_000
BLOCK = 1 << 16
"""Bytes of text whose identifiers are computed at once; the working arrays then fit a core's cache."""
KEY = ["text_hash", "n_bytes"]
_PLACE = (1 << 28) - 1


def _joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """New identifiers for pairs of identifiers."""
    mixed = first * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(31)
    mixed += second * np.uint64(0xC2B2AE3D27D4EB4F)
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0x165667B19E3779F9)
    mixed ^= mixed >> np.uint64(32)
    return mixed


def bucket_ids(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Identifiers of the GRAM and of the SPAN bytes from each position of `data`."""
    ids, size = {8: np.ndarray((len(data) - 7,), "<u8", data, strides=(1,)).copy()}, 8
    while 2 * size <= SPAN:
        ids[2 * size] = _joined(ids[size][:-size], ids[size][size:])
        size *= 2
    return ids[GRAM], _joined(ids[size][: len(data) - SPAN + 1], ids[size][SPAN - size :])


def runs(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """First and last position of each run, and identifiers of its common bytes and of its content.

    `data` holds texts end to end, which stop at `ends`; strings that cross an end are left out.
    """
    grams, spans = bucket_ids(data)
    least = (grams & ~np.uint64(_PLACE)) | np.arange(len(grams), dtype=np.uint64)
    width, wanted = 1, SPAN - GRAM + 1
    while width < wanted:
        more = min(width, wanted - width)
        least = np.minimum(least[:-more], least[more:])
        width += more
    chosen = (least & np.uint64(_PLACE)).astype(np.int64)
    inside = np.ones(len(chosen) + SPAN, bool)
    for end in ends.tolist():
        inside[max(0, end - SPAN + 1) : end] = False
    inside = inside[: len(chosen)]
    change = chosen[1:] != chosen[:-1]
    lo = np.flatnonzero(np.concatenate([[True], change | ~inside[:-1]]) & inside)
    hi = np.flatnonzero(np.concatenate([change | ~inside[1:], [True]]) & inside)
    shape = ((chosen[lo] - lo) << 16 | (hi - lo)).astype(np.uint64)
    return lo, hi, grams[chosen[lo]], _joined(_joined(spans[lo], spans[hi]), shape)


RUNS = "text_hash long, n_bytes int, core long, content long, lo int, hi int"


def _find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in text_runs(batch.column("text"), BLOCK):
            texts = [t or b"" for t in batch.column("text").slice(start, stop - start).cast(pa.binary()).to_pylist()]
            data, ends = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([len(t) for t in texts])
            if len(data) < SPAN:
                continue
            lo, hi, core, content = runs(data, ends)
            text = np.searchsorted(ends, lo, side="right")
            begin = np.concatenate([[0], ends])[text]
            found = [core.view(np.int64), content.view(np.int64), (lo - begin).astype(np.int32), (hi - begin).astype(np.int32)]
            keys = batch.select(KEY).take(pa.array(text + start))
            yield pa.RecordBatch.from_arrays([*keys.columns, *map(pa.array, found)], names=[*KEY, "core", "content", "lo", "hi"])


def _compare(found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The runs that repeat wholly, and one run of each content of which only parts may repeat."""
    cores = found.groupBy("core").agg(F.count("lo").alias("total"), (F.min("content") != F.max("content")).alias("mixed"))
    shared = staged(found.join(cores.where("total > 1").select("core", "mixed"), "core"), "shared-runs")
    mixed = shared.where("mixed")
    contents = mixed.groupBy("core", "content").agg(F.count("lo").alias("n"), F.min(F.struct(*KEY, "lo", "hi")).alias("first"))
    contents = staged(contents, "contents")
    single = contents.groupBy("core").agg(F.min("n").alias("least"), (F.count("n") > CROWDED).alias("crowded")).where("least = 1")
    copies = mixed.join(contents.where("n > 1").select("core", "content"), ["core", "content"], "left_semi")
    whole = shared.where("not mixed").select(*KEY, "lo", "hi").union(copies.select(*KEY, "lo", "hi"))
    return whole, contents.join(single, "core").select("first.*", "core", "crowded")


def _cut_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each open run."""
    for batch in batches:
        for row in range(batch.num_rows):
            text, own = batch.column("text")[row].as_py().encode(), batch.column("open")[row].values
            lo, hi = own.field("lo"), own.field("hi")
            cut = [text[a : b + SPAN] for a, b in zip(lo.to_pylist(), hi.to_pylist())]
            keys = batch.select(KEY).take(pa.array(np.full(len(cut), row)))
            yield pa.RecordBatch.from_arrays([*keys.columns, own.field("core"), lo, pa.array(cut, pa.binary())], names=[*KEY, "core", "lo", "bytes"])


def _places(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Row and position in its text of every string of SPAN bytes in the rows' `bytes`."""
    counts = np.array([len(p) - SPAN + 1 for p in rows.column("bytes").to_pylist()])
    row = np.repeat(np.arange(len(counts)), counts)
    within = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    return row, rows.column("lo").to_numpy()[row] + within


def _string_ids(rows: pa.Table) -> np.ndarray:
    """Identifiers of the strings that `_places` lists, different for each core."""
    parts = rows.column("bytes").to_pylist()
    counts = np.array([len(p) - SPAN + 1 for p in parts])
    inside = np.arange(counts.sum()) + np.repeat(np.arange(len(parts)) * (SPAN - 1), counts)
    core = rows.column("core").to_numpy().view(np.uint64)
    return _joined(bucket_ids(np.frombuffer(b"".join(parts), np.uint8))[1][inside], np.repeat(core, counts))


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows that come sorted by `core`, in tables that hold all rows of each core."""
    rest = None
    for batch in batches:
        if batch.num_rows:
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([rest, rows]) if rest else rows
            cores = rows.column("core").to_numpy()
            cut = int(np.searchsorted(cores, cores[-1]))
            if cut:
                yield rows.slice(0, cut)
            rest = rows.slice(cut)
    if rest:
        yield rest


RANGES = "text_hash long, n_bytes int, lo int, hi int"


def _compare_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ranges of positions whose strings occur twice or more among the runs with the same core."""
    for rows in _whole_groups(batches):
        # only the identifiers of a whole group are held; all else is worked out for few rows at a time
        parts = [rows.slice(start, 256) for start in range(0, len(rows), 256)]
        ids = [_string_ids(part) for part in parts]
        ordered = np.concatenate(ids)
        ordered.sort()
        twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        del ordered
        if not len(twice):
            continue
        for part, own in zip(parts, ids):
            row, place = _places(part)
            hit = twice[np.minimum(np.searchsorted(twice, own), len(twice) - 1)] == own
            linked = hit[1:] & hit[:-1] & (row[1:] == row[:-1])
            first, last = hit & ~np.concatenate([[False], linked]), hit & ~np.concatenate([linked, [False]])
            keys = part.select(KEY).take(pa.array(row[first])).combine_chunks()
            arrays = [*(keys.column(k).combine_chunks() for k in KEY), pa.array(place[first], pa.int32()), pa.array(place[last], pa.int32())]
            yield pa.RecordBatch.from_arrays(arrays, names=[*KEY, "lo", "hi"])


def _list_positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every position of the open runs, with the identifier of its string."""
    for batch in _cut_runs(batches):
        if batch.num_rows:
            rows = pa.Table.from_batches([batch])
            row, place = _places(rows)
            keys = batch.select(["core", *KEY]).take(pa.array(row))
            yield pa.RecordBatch.from_arrays([*keys.columns, pa.array(place, pa.int32()), pa.array(_string_ids(rows).view(np.int64))], names=["core", *KEY, "lo", "id"])


def _repeated_parts(texts: DataFrame) -> DataFrame:
    """Ranges of positions in the texts' `open` runs whose strings repeat."""
    cut = "text_hash long, n_bytes int, core long, lo int, bytes binary"
    chosen = lambda crowded: texts.select(*KEY, "text", F.filter("open", lambda run: run["crowded"] == F.lit(crowded)).alias("open")).where(F.size("open") > 0)
    near = chosen(False).mapInArrow(_cut_runs, cut).repartition("core").sortWithinPartitions("core").mapInArrow(_compare_bytes, RANGES)
    listed = staged(chosen(True).mapInArrow(_list_positions, "core long, text_hash long, n_bytes int, lo int, id long"), "positions")
    twice = listed.groupBy("core", "id").agg(F.count("lo").alias("n")).where("n > 1")
    return near.union(listed.join(twice, ["core", "id"], "left_semi").select(*KEY, "lo", F.col("lo").alias("hi")))


def _covered(size: int, whole: pa.StructArray) -> list[tuple[int, int]]:
    """The maximal byte ranges that the runs' strings cover."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, whole.field("lo").to_numpy(), 1)
    np.add.at(change, whole.field("hi").to_numpy() + SPAN, -1)
    inside = np.concatenate([[False], change.cumsum() > 0])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return list(zip(edges[::2].tolist(), edges[1::2].tolist()))


def without(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """The bytes of a text outside the spans."""
    kept, at = [], 0
    for start, end in spans:
        kept.append(text[at:start])
        at = end
    return b"".join([*kept, text[at:]])


def keyed(docs: DataFrame, *columns: str | Column) -> DataFrame:
    """Documents' texts with the columns of KEY, which identify a text, and `columns`."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(F.xxhash64(text).alias("text_hash"), F.octet_length(text).alias("n_bytes"), text.alias("text"), *columns)


def repeated_texts(docs: DataFrame) -> DataFrame:
    """Each distinct text that holds repeated strings, with the runs that repeat in `whole`."""
    texts = keyed(docs)
    whole, parts = _compare(staged(texts.mapInArrow(_find_runs, RUNS), "runs"))
    run = F.struct("lo", "hi")
    marks = whole.groupBy(*KEY).agg(F.collect_set(run).alias("whole")).join(
        parts.groupBy(*KEY).agg(F.collect_list(F.struct("core", "lo", "hi", "crowded")).alias("open")), KEY, "full"
    )
    marked = staged(texts.dropDuplicates(KEY).join(marks, KEY), "repeated-texts")
    more = _repeated_parts(marked.where("open is not null")).groupBy(*KEY).agg(F.collect_set(run).alias("more"))
    none = F.array().cast("array<struct<lo:int,hi:int>>")
    found = marked.drop("open").join(staged(more, "repeated-parts"), KEY, "left")
    return found.select(*KEY, "text", F.concat(F.coalesce("whole", none), F.coalesce("more", none)).alias("whole")).where(F.size("whole") > 0)


def cleaned(docs: DataFrame, outputs: str, finish: Callable[[bytes, list[tuple[int, int]]], tuple]) -> DataFrame:
    """KEY and `finish(text, spans)`, as columns `outputs`, for each distinct text that has spans to remove."""
    names = [part.split()[0] for part in outputs.split(",")]

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in range(batch.num_rows):
                text = batch.column("text")[row].as_py().encode()
                rows.append(finish(text, _covered(len(text), batch.column("whole")[row].values)))
            yield pa.RecordBatch.from_arrays([*batch.select(KEY).columns, *map(pa.array, zip(*rows))], names=[*KEY, *names])

    return repeated_texts(docs).mapInArrow(clean, f"text_hash long, n_bytes int, {outputs}")


def removal_report(docs: DataFrame) -> DataFrame:
    """Per document, how much repeats and a checksum of what is left."""

    def summary(text: bytes, spans: list[tuple[int, int]]) -> tuple[int, int, str]:
        return sum(e - s for s, e in spans), len(spans), hashlib.sha256(without(text, spans)).hexdigest()

    changed = staged(cleaned(docs, "n_removed long, n_spans long, sha string", summary), "removals")
    rows = keyed(docs, "doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("own_sha")).drop("text").join(changed, KEY, "left")
    return rows.select(
        "doc_id",
        F.col("n_bytes").cast("long").alias("n_bytes"),
        F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).cast("long").alias("n_spans"),
        F.coalesce("sha", "own_sha").alias("kept_sha256"),
    )


def without_repeats(docs: DataFrame) -> DataFrame:
    """The documents with repeated strings cut from `text`, and `n_chars`, if there is one, set anew.

    A character of which only some bytes repeat is cut whole.
    """

    def rest(text: bytes, spans: list[tuple[int, int]]) -> tuple[str]:
        kept, at = [], 0
        for start, end in [*spans, (len(text), len(text))]:
            kept.append(text[at:start].decode("utf-8", "ignore"))
            at = end
        return ("".join(kept),)

    changed = staged(cleaned(docs, "rest string", rest), "cut-texts")
    text = F.coalesce("text", F.lit(""))
    # the documents' own columns stay within `row`, where their names clash with none
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(text).alias("text_hash"), F.octet_length(text).alias("n_bytes"))
    own = {c: F.col("row").getField(c) for c in docs.columns}
    new = {"text": F.coalesce("rest", own["text"])}
    if "n_chars" in own:
        length = F.char_length("rest").cast(docs.schema["n_chars"].dataType)
        new["n_chars"] = F.when(F.col("rest").isNotNull(), length).otherwise(own["n_chars"])
    return rows.join(changed, KEY, "left").select(*(new.get(c, value).alias(c) for c, value in own.items()))


def document_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """The removal of every string of 200 bytes that occurs twice or more in `documents`."""
    return removal_report(spark.read.parquet(f"{tables}/documents.parquet"))
