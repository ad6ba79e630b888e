"""Statistics of whole texts that quality models and rules read.

Words are runs of characters other than ASCII white space.  A null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from loadbay.llm.tokens import text_runs

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
"""Words; code points in words; characters of #*$%&|<>; lines equal to an earlier one;
words inside three-word windows that occur at least twice."""

SHARES = ["mean_word_chars", "symbol_share", "dup_line_share", "repeat_share", "upper_share", "digit_share", "mark_share", "line_words", "log_words"]
"""Ratios of the counts, the shares of upper-case, digit and punctuation bytes, words per
line, and the logarithm of the number of words."""

_SYMBOLS, _UPPER, _DIGITS, _MARKS = b"#*$%&|<>", bytes(range(65, 91)), b"0123456789", b".,;:!?"
_CONTINUED = bytes(range(0x80, 0xC0))


def _repeated(words: list[bytes]) -> int:
    """Words covered by three-word windows that occur at least twice in the text."""
    n = len(words)
    if n < 4:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, n)
    size = len(numbers)
    if size > 1 << 20:  # three numbers no longer fit one key: number the pairs first
        pairs = np.unique(ids[:-1] * size + ids[1:], return_inverse=True)[1]
        keys = pairs[:-1] * size + ids[2:]
    else:
        keys = (ids[:-2] * size + ids[1:-1]) * size + ids[2:]
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    if not same.any():
        return 0
    twice = np.zeros(n - 2, bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    covered = np.zeros(n, bool)
    for shift in range(3):
        covered[shift : n - 2 + shift] |= twice
    return int(covered.sum())


def counts_of(text: str | None) -> list[int]:
    """The COUNTS of one text."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    joined = b"".join(words)
    lines, repeated = set(), 0
    if b"\n" in data:
        for line in data.split(b"\n"):
            if line in lines:
                repeated += bool(line.strip())
            lines.add(line)
    return [
        len(words),
        len(joined.translate(None, _CONTINUED)),
        len(joined) - len(joined.translate(None, _SYMBOLS)),
        repeated,
        _repeated(words),
    ]


def shares_of(text: str | None, counts: list[int]) -> list[float]:
    """The SHARES of one text, given its COUNTS."""
    n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words = counts
    data = (text or "").encode("utf-8", "surrogatepass")
    size, lines = max(1, len(data)), data.count(b"\n") + 1
    share = lambda which: (len(data) - len(data.translate(None, which))) / size
    return [
        word_chars / max(1, n_words),
        n_symbols / max(1, word_chars),
        n_dup_lines / lines,
        n_repeat_words / max(1, n_words),
        share(_UPPER),
        share(_DIGITS),
        share(_MARKS),
        np.log1p(n_words / lines),
        np.log1p(n_words),
    ]


COUNT_COLUMNS = ", ".join(f"{c} long" for c in COUNTS)
SHARE_COLUMNS = ", ".join(f"{c} double" for c in SHARES)


def with_stats(key: str):
    """A function for mapInArrow: column `key` of each row, then COUNTS and SHARES of its `text`."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            for start, stop in text_runs(texts):
                counts, shares = [], []
                for text in texts.slice(start, stop - start).to_pylist():
                    counts.append(counts_of(text))
                    shares.append(shares_of(text, counts[-1]))
                arrays = [pa.array(c, pa.int64()) for c in zip(*counts)] + [pa.array(c, pa.float64()) for c in zip(*shares)]
                yield pa.RecordBatch.from_arrays([batch.column(key).slice(start, stop - start), *arrays], names=[key, *COUNTS, *SHARES])

    return measure
