"""Token-id files in patched frame-of-reference blocks.

A corpus is tokenized in ascending document order and its ids are stored in blocks of
1024.  Each block subtracts its minimum, packs the rest at the bit width that a percentile
of its values needs, and keeps the few larger values in an exception list; an index of
block starts lets a reader fetch any range of ids.  A file row holds a run of whole
documents with its blocks, so Spark's Parquet writer commits the files and its reader
splits and prunes them.

Row columns: `part` (place of the file among all, ascending), `first` (ids of the part
before the row), `doc_ids`, `lengths` (ids per document) and `blocks`.

Null or empty texts hold the end id alone.  A null doc_id sorts first, documents with equal
doc_id stand in a fixed order, other columns are ignored, and an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadbay.llm.staging import new_folder
from loadbay.llm.tokens import default_tokenizer, encode_closed, text_runs, word_encoder

BLOCK = 1024
_HEAD = np.dtype([("base", "<u4"), ("width", "u1"), ("size", "<u2"), ("exceptions", "<u2")])
_EXCEPTION = np.dtype([("place", "<u2"), ("value", "<u4")])
_PERCENTILES = (0.75, 0.9, 0.97, 1.0)
_BITS = np.frexp(np.arange(1 << 16, dtype=np.float64))[1].astype(np.int32)

FILE_SCHEMA = "part int, first long, doc_ids array<long>, lengths array<long>, blocks binary"


def pack(ids: np.ndarray) -> bytes:
    """Ids (uint32) as blocks: their number, the start of each in bytes, then the blocks."""
    count = -(-len(ids) // BLOCK)
    if not count:
        return bytes(8)
    whole = np.full(count * BLOCK, ids[-1], np.uint32)
    whole[: len(ids)] = ids
    rows = whole.reshape(count, BLOCK)
    base = rows.min(axis=1)
    rest = rows - base[:, None]
    if rest.max() < 1 << 16:
        rest = rest.astype(np.uint16)
    widths, over = _widths(rest)
    heads = np.zeros(count, _HEAD)
    heads["base"], heads["width"], heads["exceptions"] = base, widths, over
    heads["size"] = BLOCK
    heads["size"][-1] = len(ids) - (count - 1) * BLOCK
    packed: list[bytes] = [b""] * count
    for width in np.unique(widths).tolist():
        same = np.flatnonzero(widths == width)
        low = rest[same]
        # a whole low byte per value, then the bits above it (or all bits, if fewer than 8) by plane
        parts = [low.astype(np.uint8)] if width >= 8 else []
        parts += [np.packbits((low & (1 << j)).astype(bool), axis=1) for j in range(8 * len(parts), width)]
        for block, data in zip(same.tolist(), np.concatenate(parts, axis=1) if parts else ()):
            packed[block] = data.tobytes()
    limits = (np.int64(1) << widths) - 1
    row, place = np.nonzero(rest > limits.astype(rest.dtype)[:, None])
    exceptions = np.zeros(len(row), _EXCEPTION)
    exceptions["place"], exceptions["value"] = place, rest[row, place]
    ends = np.cumsum(over)
    blocks = [
        heads[i].tobytes() + packed[i] + exceptions[end - n : end].tobytes()
        for i, (n, end) in enumerate(zip(over.tolist(), ends.tolist()))
    ]
    starts = np.cumsum([0, *map(len, blocks)], dtype="<u4")
    return np.uint32(count).astype("<u4").tobytes() + starts.tobytes() + b"".join(blocks)


def _widths(rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The cheapest width per row among those that the percentiles need, and how many values exceed it."""
    lengths = _BITS[rest] if rest.dtype == np.uint16 else np.frexp(rest.astype(np.float64))[1]
    cells = lengths + (np.arange(len(rest), dtype=np.int32) * 33)[:, None]
    within = np.bincount(cells.ravel(), minlength=33 * len(rest)).reshape(-1, 33).cumsum(axis=1)
    cost = np.arange(33) * (BLOCK // 8) + (BLOCK - within) * _EXCEPTION.itemsize
    choices = np.stack([(within < share * BLOCK).sum(axis=1) for share in _PERCENTILES])
    each = np.arange(len(rest))
    widths = choices[cost[each, choices].argmin(axis=0), each]
    return widths, BLOCK - within[each, widths]


def unpack(data: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Ids `start` to `stop` of packed blocks; only the blocks that hold them are read."""
    count = int(np.frombuffer(data, "<u4", 1)[0])
    first = start // BLOCK
    last = count if stop is None else min(count, -(-stop // BLOCK))
    if last <= first:
        return np.empty(0, np.uint32)
    starts = np.frombuffer(data, "<u4", count + 1, 4).astype(np.int64)[first:last] + 4 * (count + 2)
    raw = np.frombuffer(data, np.uint8)
    heads = raw[starts[:, None] + np.arange(_HEAD.itemsize)].view(_HEAD).ravel()
    rows = np.zeros((last - first, BLOCK), np.uint32)
    for width in np.unique(heads["width"]).tolist():
        same = np.flatnonzero(heads["width"] == width)
        at = starts[same] + _HEAD.itemsize
        value = np.zeros((len(same), BLOCK), np.uint16 if width <= 16 else np.uint32)
        if width >= 8:
            value |= raw[at[:, None] + np.arange(BLOCK)]
        for j in range(8 if width >= 8 else 0, width):
            plane = raw[(at + j * (BLOCK // 8))[:, None] + np.arange(BLOCK // 8)]
            value |= np.unpackbits(plane, axis=1).astype(value.dtype) << value.dtype.type(j)
        rows[same] = value
    for i in np.flatnonzero(heads["exceptions"]).tolist():
        at = int(starts[i]) + _HEAD.itemsize + int(heads["width"][i]) * (BLOCK // 8)
        over = np.frombuffer(data, _EXCEPTION, int(heads["exceptions"][i]), at)
        rows[i, over["place"]] = over["value"]
    rows += heads["base"][:, None]
    ids = rows.ravel()[: (last - first - 1) * BLOCK + int(heads["size"][-1])]
    return ids[start - first * BLOCK : None if stop is None else stop - first * BLOCK]


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Tokenize `text` of all documents and write the ids to `path` in ascending `doc_id` order."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, first = word_encoder(tokenizer), TaskContext.get().partitionId(), 0
        for batch in batches:
            texts = batch.column("text")
            for start, stop in text_runs(texts):
                ids, lengths = encode_closed(encoder, texts.slice(start, stop - start).to_pylist(), end_id)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([part], pa.int32()),
                        pa.array([first], pa.int64()),
                        pa.array([batch.column("doc_id").slice(start, stop - start).to_pylist()], pa.list_(pa.int64())),
                        pa.array([lengths.tolist()], pa.list_(pa.int64())),
                        pa.array([pack(ids)], pa.binary()),
                    ],
                    names=["part", "first", "doc_ids", "lengths", "blocks"],
                )
                first += len(ids)

    ordered = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("tie")).repartitionByRange("doc_id", "tie")
    ordered.sortWithinPartitions("doc_id", "tie").mapInArrow(encode, FILE_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document: doc_id, start (ids of all documents before it), ids (binary, little-endian 32 bits)."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, first, doc_ids, lengths, blocks = (c.slice(row, 1) for c in batch.columns)
                sizes = lengths.flatten().to_numpy()
                ends = np.cumsum(sizes)
                ids = unpack(blocks[0].as_py()).astype("<u4", copy=False)
                offsets = np.concatenate([[0], 4 * ends]).astype(np.int64)
                data = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(sizes), part[0].as_py(), np.int32)),
                        doc_ids.flatten(),
                        pa.array(first[0].as_py() + ends - sizes),
                        data.cast(pa.binary()),
                    ],
                    names=["part", "doc_id", "start", "ids"],
                )

    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    # one row per file: the ids before each part
    totals = files.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
    before = totals.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    docs = files.mapInArrow(decode, "part int, doc_id long, start long, ids binary")
    return docs.join(before, "part").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "ids")


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Write the token ids of `documents` with end id 2, read the files back, and locate each document."""
    path = new_folder(spark, "token-files")
    write_token_files(spark.read.parquet(f"{tables}/documents.parquet"), path, default_tokenizer(), end_id=2)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )

