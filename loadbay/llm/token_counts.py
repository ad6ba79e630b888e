"""Token counts of texts by a finite-state transducer compiled from a byte-level BPE tokenizer.

The tokenizer first splits a text into words by character classes, which array operations
find for a whole batch.  Within a word a deterministic transducer reads bytes.  Its state
holds what later merges can depend on: every way in which the bytes just read may begin a
longer token, with the token before that beginning.  A transition carries the change in
the number of tokens, so a word's count is the sum over its bytes, and a text's count the sum
over its words.  States and transitions are compiled when first needed and kept.

A batch is one stream of bytes, cut into equal chunks that are read side by side.  A word
start resets the state, so a chunk's start state follows from the few bytes before it; the
end state of each chunk is then held against the start state of the next, and chunks that
began in another state are read again until all agree.  Counts are therefore exact for any
text, also where a word is longer than a chunk.

Null and empty texts have no tokens.  Special strings in a text count as one token each, as
the tokenizer has it by default.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.llm.tokens import default_tokenizer, text_runs

_LETTER, _NUMBER, _OTHER, _SPACE = 1, 2, 3, 4
_WARM_UP = 32


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary, mapped to the byte.

    Printable bytes stand for themselves, the others for the characters from 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Transducer:
    """Reads the bytes of words and emits token counts."""

    def __init__(self, path: str, most_states: int = 400_000):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        self.library = Tokenizer.from_file(path)
        self.special = [t["content"] for t in stored["added_tokens"]]
        bytes_of = byte_characters()
        spell = lambda token: bytes(bytes_of[c] for c in token)
        pairs = (m if isinstance(m, list) else m.split(" ") for m in stored["model"]["merges"])
        self.ranks = {(spell(a), spell(b)): i for i, (a, b) in enumerate(pairs)}
        # nodes are the beginnings of tokens; `next_node` leads from node and byte to the longer beginning
        self.texts, self.next_node = [b""], {}
        tokens = {spell(t) for t in stored["model"]["vocab"] if t not in self.special}
        known = {b"": 0}
        for token in tokens:
            for end in range(1, len(token) + 1):
                if token[:end] not in known:
                    known[token[:end]] = len(self.texts)
                    self.next_node[known[token[: end - 1]] << 8 | token[end - 1]] = len(self.texts)
                    self.texts.append(token[:end])
        self.is_token = bytearray(text in tokens for text in self.texts)
        self.is_beginning = bytearray(len(self.texts))
        for key in self.next_node:
            self.is_beginning[key >> 8] = 1
        self.fits: dict[int, bool] = {}
        self.classes = np.zeros(0x110000, np.uint8)
        self.most_states = most_states
        self._forget()

    def _forget(self) -> None:
        self.states: list[tuple[int, ...]] = []
        self.numbers: dict[tuple[int, ...], int] = {}
        self.columns = np.full(256, -1, np.int64)  # bytes get a column of `moves` when first seen
        self.moves = np.full((1 << 12, 64), -1, np.int32)
        self._number((self._entry(0, 0, 0),))

    @staticmethod
    def _entry(node: int, before: int, count: int) -> int:
        """A beginning, the token before it, and the tokens up to there against those up to now."""
        return (node << 24 | before) << 24 | (count + (1 << 20))

    def _number(self, state: tuple[int, ...]) -> int:
        number = self.numbers.setdefault(state, len(self.states))
        if number == len(self.states):
            self.states.append(state)
            if number == len(self.moves):
                more = np.full((number // 4, self.moves.shape[1]), -1, np.int32)
                self.moves = np.concatenate([self.moves, more])
        return number

    def _see(self, data: np.ndarray) -> np.ndarray:
        """The columns of bytes."""
        for byte in np.flatnonzero(np.bincount(data, minlength=256)):
            if self.columns[byte] < 0:
                self.columns[byte] = self.columns.max() + 1
                if self.columns[byte] == self.moves.shape[1]:
                    self.moves = np.concatenate([self.moves, np.full((len(self.moves), 32), -1, np.int32)], axis=1)
        return self.columns.astype(np.uint8)[data]

    def _merged(self, text: bytes) -> list[bytes]:
        """The tokens of a short word by the merge rules."""
        parts = [text[i : i + 1] for i in range(len(text))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(pair, 1 << 30), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 30:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _follows(self, before: int, token: int) -> bool:
        """Whether `token` can stand after `before` without the two merging otherwise."""
        key = before << 24 | token
        if key not in self.fits:
            first, second = self.texts[before], self.texts[token]
            self.fits[key] = self._merged(first + second) == ([first, second] if before else [second])
        return self.fits[key]

    def _compile(self, number: int, column: int) -> None:
        """Add the transition of a state for the byte of a column."""
        byte, low = int(np.flatnonzero(self.columns == column)[0]), (1 << 24) - 1
        change = token = None
        longer = []
        for entry in self.states[number]:
            node, before, count = self.next_node.get(entry >> 48 << 8 | byte), entry >> 24 & low, (entry & low) - (1 << 20)
            if node is None:
                continue
            if change is None and self.is_token[node] and self._follows(before, node):
                change, token = count + 1, node
            if self.is_beginning[node]:
                longer.append((node, before, count))
        state = (*(self._entry(node, before, count - change) for node, before, count in longer), self._entry(0, token, 0))
        self.moves[number, column] = self._number(state) << 8 | (change + 128)

    def _read(self, stream: np.ndarray, resets: np.ndarray, states: np.ndarray, changes: np.ndarray | None) -> np.ndarray:
        """End states after reading each column of `stream` from `states`."""
        for step in range(len(stream)):
            states = np.where(resets[step], 0, states)
            moves = self.moves[states, stream[step]]
            if moves.min(initial=0) < 0:
                for key in np.unique(states[moves < 0].astype(np.int64) << 8 | stream[step][moves < 0]).tolist():
                    self._compile(key >> 8, key & 255)
                moves = self.moves[states, stream[step]]
            if changes is not None:
                changes[step] = moves & 255
            states = moves >> 8
        return states

    def changes(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The change in the number of tokens at each byte; `starts` marks the first bytes of words."""
        if len(self.states) > self.most_states:
            self._forget()
        length = max(_WARM_UP, int(np.sqrt(len(data)) / 4))
        chunks = -(-len(data) // length)
        padded = np.zeros(chunks * length, np.uint8)
        padded[: len(data)] = self._see(data)
        marks = np.ones(chunks * length, bool)
        marks[: len(data)] = starts
        stream = np.ascontiguousarray(padded.reshape(chunks, length).T)
        resets = np.ascontiguousarray(marks.reshape(chunks, length).T)
        out = np.empty((length, chunks), np.uint8)
        begin = np.zeros(chunks, np.int32)
        begin[1:] = self._read(stream[-_WARM_UP:, :-1], resets[-_WARM_UP:, :-1], begin[1:], None)
        wrong = np.arange(chunks)
        end = np.zeros(chunks, np.int32)
        while len(wrong):
            part = np.empty((length, len(wrong)), np.uint8)
            end[wrong] = self._read(stream[:, wrong], resets[:, wrong], begin[wrong], part)
            out[:, wrong] = part
            wrong = np.flatnonzero((end[:-1] != begin[1:]) & ~resets[0, 1:]) + 1
            begin[wrong] = end[wrong - 1]
        return out.T.ravel()[: len(data)].astype(np.int16) - 128

    def _class_of(self, character: str) -> int:
        """The class in which the tokenizer's own splitting puts a character."""
        split = self.library.pre_tokenizer.pre_tokenize_str
        for example, found in (("a", _LETTER), ("1", _NUMBER), ("!", _OTHER)):
            if len(split(example + character)) == 1:
                return found
        return _SPACE

    def word_starts(self, codes: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """Which characters (code points) begin a word; `firsts` are the first ones of texts."""
        kinds = self.classes[codes]
        if len(kinds) and not kinds.min():
            for code in np.unique(codes[kinds == 0]).tolist():
                self.classes[code] = self._class_of(chr(code))
            kinds = self.classes[codes]
        before = np.concatenate([[0], kinds[:-1]]).astype(np.uint8)
        before[firsts] = 0
        after = np.concatenate([kinds[1:], [0]]).astype(np.uint8)
        after[firsts[firsts > 0] - 1] = 0
        blank_before = np.concatenate([[False], codes[:-1] == 32]) & (before != 0)
        spaces = kinds == _SPACE
        starts = np.where(spaces, (before != _SPACE) | ((after != _SPACE) & (after != 0)), (before != kinds) & ~blank_before)
        # 's, 't, 'm, 'd and 're, 've, 'll are words where the apostrophe begins one
        quotes = np.flatnonzero((codes == 39) & starts & (after == _LETTER))
        if len(quotes):
            padded = np.concatenate([codes, [0, 0]])
            one, two = padded[quotes + 1], padded[quotes + 2]
            last = np.append(firsts, len(codes))[np.searchsorted(firsts, quotes, side="right")]
            short = np.isin(one, [ord(c) for c in "stmd"])
            long = (((one == ord("r")) | (one == ord("v"))) & (two == ord("e"))) | ((one == ord("l")) & (two == ord("l")))
            long &= quotes + 2 < last
            starts[quotes[short | long] + 1] = False
            ends = np.concatenate([quotes[short] + 2, quotes[long] + 3])
            starts[ends[ends < len(codes)]] = True
        return starts

    def count(self, texts: list[str | None]) -> np.ndarray:
        """The number of tokens of each text."""
        counts = np.zeros(len(texts), np.int64)
        parts, owners = [], []
        special = re.compile("|".join(map(re.escape, self.special))) if self.special else None
        for i, text in enumerate(texts):
            pieces = special.split(text) if text and special and special.search(text) else [text]
            counts[i] += len(pieces) - 1
            for piece in pieces:
                if piece:
                    parts.append(piece)
                    owners.append(i)
        if not parts:
            return counts
        whole = "".join(parts)
        codes = np.frombuffer(whole.encode("utf-32-le"), "<u4")
        data = np.frombuffer(whole.encode(), np.uint8)
        lengths = np.fromiter(map(len, parts), np.int64, len(parts))
        firsts = np.cumsum(lengths) - lengths
        places = np.flatnonzero((data & 0xC0) != 0x80)  # first byte of each character
        starts = np.zeros(len(data), bool)
        starts[places[self.word_starts(codes, firsts)]] = True
        np.add.at(counts, owners, np.add.reduceat(self.changes(data, starts), places[firsts], dtype=np.int64))
        return counts


@lru_cache(maxsize=2)
def transducer(path: str) -> Transducer:
    """The transducer of this Python process for a tokenizer file."""
    return Transducer(path)


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """`doc_id`, `n_bytes` and `n_tokens` of every document's whole text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = transducer(tokenizer)
        for batch in batches:
            for start, stop in text_runs(batch.column("text")):
                rows = batch.slice(start, stop - start)
                counts = counter.count(rows.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays([*rows.drop_columns(["text"]).columns, pa.array(counts)], names=["doc_id", "n_bytes", "n_tokens"])

    sized = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    return sized.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Token counts of `documents`, and which exceed a context of 1024."""
    counts = count_tokens(spark.read.parquet(f"{tables}/documents.parquet"), default_tokenizer())
    return counts.withColumn("over_limit", F.col("n_tokens") > 1024)
