"""Token ids of text batches, by the tokenizers library, with repeated words encoded once.

A byte-level BPE tokenizer splits a text before every blank or line break that stands
between two visible characters, so the pieces between them are encoded alone and their
ids kept.  Ordinary text repeats most of its words; only new ones reach the library.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BYTES_AT_ONCE = 4 << 20
"""Text handled at once within a task; bounds the working arrays whatever Arrow sends."""


def default_tokenizer(name: str = "byte_bpe_50k.json") -> str:
    """The tokenizer file `name` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def text_runs(texts: pa.Array, limit: int = BYTES_AT_ONCE) -> Iterator[tuple[int, int]]:
    """Row ranges (start, stop) of about `limit` bytes of text each, at least one row long."""
    import pyarrow.compute as pc

    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield start, stop
        start = stop


_WIDE_SPACE = re.compile(r"[ \n]\s|[^\S \n][ \n]|^\s|\s\Z|^\Z").search
"""Finds blanks or line breaks that touch other white space or an end of the text."""


_TAILED = re.compile(r"(\n?[A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]{1,3})").fullmatch
"""A word of letters and the few symbols after it, which the tokenizer encodes apart."""


class _Words(dict):
    """Numbers words in order of first sight and remembers those not encoded yet."""

    new: list[str]

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        self.new.append(word)
        return number


class _Pool:
    """Ids of numbered words; `prefix` stands before each word that starts no line."""

    def __init__(self, prefix: str, words: list[str] | None = None, ids: np.ndarray | None = None, ends: np.ndarray | None = None):
        words = words or []
        ids = np.empty(0, np.uint32) if ids is None else ids
        ends = np.empty(0, np.int64) if ends is None else ends
        self.prefix = prefix
        self.words = _Words(zip(words, range(len(words))))
        self.words.new = []
        self.chars = sum(map(len, words))
        self.ids, self.used = ids, len(ids)
        self.spans = np.stack([np.concatenate([[0], ends[:-1]])[: len(ends)], ends], axis=1).astype(np.int64)
        self.seen = np.zeros(len(words), np.int64)
        self.tails: dict[str, tuple[int, int]] = {}

    @property
    def held(self) -> int:
        """About how many bytes the words and their ids take."""
        return 150 * len(self.words) + 2 * self.chars + 4 * self.used

    def repeated(self) -> _Pool:
        """The words that were seen more than once since this pool was made."""
        keep = np.flatnonzero(self.seen > 1)
        names, spans = list(self.words), self.spans[keep]
        return _Pool(self.prefix, [names[i] for i in keep.tolist()], _gathered(self.ids, spans), np.cumsum(spans[:, 1] - spans[:, 0]))

    def count(self, numbers: np.ndarray) -> None:
        self.seen += np.bincount(numbers, minlength=len(self.seen))

    def encode_new(self, tokenizer, token_bytes: np.ndarray) -> None:
        """Encode the words seen for the first time, as one long text where that is exact."""
        new = self.words.new
        if not new:
            return
        first = len(self.words) - len(new)
        tailed, stems, tails, plain, texts = [], [], [], [], []
        spans = {}
        for number, word in enumerate(new, first):  # stems that are new themselves join the end of the list
            parts = _TAILED(word)
            if parts:
                tailed.append(number)
                stems.append(self.words[parts[1]])
                tails.append(self.tails.get(parts[2]) or self._add_tail(tokenizer, parts[2]))
                continue
            text = word if word[:1] == "\n" else self.prefix + word
            # a word that ends in white space could merge with what follows it
            if not text or text[-1].isspace() or (not self.prefix and text[0].isspace()):
                spans[number] = self._add(tokenizer.encode(text, add_special_tokens=False).ids)
            else:
                plain.append(number)
                texts.append(text)
        self.words.new = []
        self.chars += sum(map(len, new))
        self.spans = np.concatenate([self.spans, np.zeros((len(new), 2), np.int64)])
        self.seen = np.concatenate([self.seen, np.zeros(len(new), np.int64)])
        if spans:
            self.spans[list(spans)] = list(spans.values())
        if plain:
            glue = "" if self.prefix else "\n"
            ids = np.array(tokenizer.encode_batch_fast([glue.join(texts)], add_special_tokens=False)[0].ids, np.uint32)
            sizes = np.fromiter((len(t.encode()) for t in texts), np.int64, len(texts))
            stops = np.searchsorted(np.cumsum(token_bytes[ids]), np.cumsum(sizes + len(glue)) - len(glue), side="left") + 1
            start, _ = self._add(ids)
            self.spans[plain, 0] = start + np.concatenate([[0], stops[:-1] + len(glue)])
            self.spans[plain, 1] = start + stops
        if tailed:
            pairs = np.stack([self.spans[stems], np.array(tails)], axis=1)
            ends = np.cumsum((pairs[:, :, 1] - pairs[:, :, 0]).sum(axis=1))
            start, _ = self._add(_gathered(self.ids, pairs.reshape(-1, 2)))
            self.spans[tailed, 0] = start + np.concatenate([[0], ends[:-1]])
            self.spans[tailed, 1] = start + ends

    def _add_tail(self, tokenizer, tail: str) -> tuple[int, int]:
        span = self.tails[tail] = self._add(tokenizer.encode(tail, add_special_tokens=False).ids)
        return span

    def _add(self, ids) -> tuple[int, int]:
        """Append ids and tell where they lie."""
        start, stop = self.used, self.used + len(ids)
        if stop > len(self.ids):
            self.ids = np.concatenate([self.ids[:start], np.empty(2 * stop - start, np.uint32)])
        self.ids[start:stop] = ids
        self.used = stop
        return start, stop


def _gathered(ids: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """The ids of all spans (start, stop), end to end."""
    sizes = spans[:, 1] - spans[:, 0]
    before = np.cumsum(sizes) - sizes
    return ids[np.repeat(spans[:, 0] - before, sizes) + np.arange(int(sizes.sum()))]


class WordEncoder:
    """Encodes texts exactly as the tokenizer does, without added special tokens.

    `max_bytes` bounds the memory of kept words.  Beyond it, words seen only once are
    forgotten; if the others still take more than half of it, all are.
    """

    def __init__(self, path: str, max_bytes: int = 64 << 20):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.max_bytes = max_bytes
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, number in vocabulary.items():  # one character stands for one byte
            self.token_bytes[number] = len(token)
        self.heads, self.rest = _Pool(""), _Pool(" ")

    @property
    def held(self) -> int:
        return self.heads.held + self.rest.held

    def _make_room(self) -> None:
        if self.held > self.max_bytes:
            self.heads, self.rest = self.heads.repeated(), self.rest.repeated()
            if self.held > self.max_bytes // 2:
                self.heads, self.rest = _Pool(""), _Pool(" ")

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids (uint32) end to end and the number of ids of each text; None counts as empty."""
        if not texts:
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        head, rest = self.heads.words.__getitem__, self.rest.words.__getitem__
        numbers, counts, heads = [], np.empty(len(texts), np.int64), np.empty(len(texts), np.int64)
        for i, text in enumerate(texts):
            text = text or ""
            if _WIDE_SPACE(text):
                words = _joined(text.split(" "))
            else:
                words = text.replace("\n", " \n").split(" ")
            heads[i] = head(words[0])
            counts[i] = len(words)
            words[0] = words[-1]  # looked up only to keep one number per word
            numbers.append(np.fromiter(map(rest, words), np.int64, len(words)))
        self.heads.encode_new(self.tokenizer, self.token_bytes)
        self.rest.encode_new(self.tokenizer, self.token_bytes)
        which = np.concatenate(numbers)
        self.heads.count(heads)
        self.rest.count(which)
        # one pool after the other, so that a single gather fetches the ids of both
        spans = self.rest.spans[which] + self.heads.used
        first = np.cumsum(counts) - counts
        spans[first] = self.heads.spans[heads]
        ids = _gathered(np.concatenate([self.heads.ids[: self.heads.used], self.rest.ids[: self.rest.used]]), spans)
        self._make_room()
        return ids, np.add.reduceat(spans[:, 1] - spans[:, 0], first)


def _joined(words: list[str]) -> list[str]:
    """Words with those joined again between which the tokenizer may not split."""
    out = [words[0]]
    for before, word in zip(words, words[1:]):
        if before and word and not before[-1].isspace() and not word[0].isspace():
            out.append(word)
        else:
            out[-1] += " " + word
    return out


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of this Python process for a tokenizer file."""
    return WordEncoder(path)


def encode_closed(encoder: WordEncoder, texts: list[str | None], end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """As `WordEncoder.encode`, with `end_id` after each text."""
    ids, counts = encoder.encode(texts)
    closed = np.full(len(ids) + len(counts), end_id, "<u4")
    closed[np.arange(len(ids)) + np.repeat(np.arange(len(counts)), counts)] = ids
    return closed, counts + 1
