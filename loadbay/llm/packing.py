"""Packing of token documents into fixed-length training sequences without padding.

Documents are tokenized and cut into full sequences; what remains of each is packed by
minimum bin slack.  For each sequence the longest remainder is taken and a bitset
subset-sum search over the counts of the other lengths finds the multiset that fills the
sequence closest to its capacity; backtracking yields how many of each length it takes.
A multiset that fills a sequence wholly is used.  Remainders that fit no full sequence are
laid end to end and cut, and the last of them into power-of-two sequences, which batches
take unpadded.  Each task packs runs of a few megabytes of text, so memory is bounded, no
row is shuffled, and a lost task is simply repeated.

Null or empty texts hold the end id alone; a null doc_id is kept; repeated rows are packed
each on its own; other columns are ignored; an empty table gives no pieces.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.llm.tokens import default_tokenizer, encode_closed, text_runs, word_encoder

PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many of each length together come closest to `room` without exceeding it."""
    mask = (2 << room) - 1
    reached, steps = 1, []
    for length in sorted(counts, reverse=True):
        left, times = min(counts[length], room // length), 1
        while left > 0:  # chunks of 1, 2, 4, ... copies reach every count
            times = min(times, left)
            steps.append((length, times, reached))
            reached |= (reached << (length * times)) & mask
            left -= times
            times *= 2
            if reached >> room & 1:
                break
        if reached >> room & 1:
            break
    target, used = reached.bit_length() - 1, defaultdict(int)
    for length, times, before in reversed(steps):
        if not before >> target & 1:
            used[length] += times
            target -= length * times
    return used


def minimum_slack(lengths: list[int], capacity: int) -> tuple[list[list[int]], list[int]]:
    """Groups of places in `lengths` that each fill `capacity`, and the places left over."""
    places = defaultdict(list)
    for place, length in enumerate(lengths):
        places[length].append(place)
    counts = {length: len(found) for length, found in places.items()}
    filled, rest = [], []
    for longest in sorted(places, reverse=True):
        while counts.get(longest):
            others = {k: n - (k == longest) for k, n in counts.items() if n > (k == longest)}
            used = fullest(others, capacity - longest)
            if longest + sum(k * n for k, n in used.items()) < capacity:
                rest += places[longest]  # no multiset fills a sequence that holds this length
                del counts[longest]
                break
            used[longest] += 1
            for _ in range(min(counts[k] // n for k, n in used.items())):
                filled.append([places[k].pop() for k, n in used.items() for _ in range(n)])
                for k, n in used.items():
                    counts[k] -= n
            counts = {k: n for k, n in counts.items() if n}
    return filled, rest


def place_pieces(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Pieces of documents of the given lengths: rows of document, start, length, sequence, offset.

    Rows stand in document order and cover each document without gaps.
    """
    whole, last = lengths // capacity, lengths % capacity
    docs = np.repeat(np.arange(len(lengths)), whole)
    nth = np.arange(len(docs)) - np.repeat(np.cumsum(whole) - whole, whole)
    full = np.stack([docs, nth * capacity, np.full_like(docs, capacity), np.arange(len(docs)), np.zeros_like(docs)], axis=1)
    ended = np.flatnonzero(last)
    sizes, sequence = last[ended].tolist(), len(docs)
    filled, rest = minimum_slack(sizes, capacity)
    pieces = []

    def add(place: int, skip: int, size: int, offset: int) -> None:
        doc = int(ended[place])
        pieces.append((doc, int(whole[doc]) * capacity + skip, size, sequence, offset))

    for group in filled:
        offset = 0
        for place in group:
            add(place, 0, sizes[place], offset)
            offset += sizes[place]
        sequence += 1
    left, room, offset = sum(sizes[place] for place in rest), 0, 0
    for place in rest:
        skip = 0
        while skip < sizes[place]:
            if not room:
                room, offset = min(capacity, 1 << (left.bit_length() - 1)) if left < capacity else capacity, 0
                left -= room
            size = min(room, sizes[place] - skip)
            add(place, skip, size, offset)
            skip, offset, room = skip + size, offset + size, room - size
            sequence += not room
    found = np.concatenate([full, np.array(pieces, np.int64).reshape(-1, 5)])
    return found[np.lexsort((found[:, 1], found[:, 0]))]


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 1024) -> DataFrame:
    """Pieces of all documents with their token ids (little-endian 32 bits) and place in a sequence."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, sequence = word_encoder(tokenizer), TaskContext.get().partitionId() << 40
        for batch in batches:
            for start, stop in text_runs(batch.column("text")):
                rows = batch.slice(start, stop - start)
                ids, lengths = encode_closed(encoder, rows.column("text").to_pylist(), end_id)
                found = place_pieces(lengths, capacity)
                doc, begin, length, local, offset = found.T
                ends = np.concatenate([[0], np.cumsum(4 * length)]).astype(np.int32)
                data = pa.BinaryArray.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(ends), pa.py_buffer(ids)])
                columns = [begin, length, lengths[doc], local + sequence, offset]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id").take(pa.array(doc)), *(pa.array(np.ascontiguousarray(c)) for c in columns), data],
                    names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
                )
                sequence += int(local.max()) + 1

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, PIECES)


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Pack all `documents` into sequences of at most 1024 tokens, each document closed by id 0."""
    return packing_report(spark.read.parquet(f"{tables}/documents.parquet"))


def packing_report(docs: DataFrame) -> DataFrame:
    """Where each piece lies, with a checksum of its ids instead of the ids."""
    pieces = pack_documents(docs, default_tokenizer(), end_id=0)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
