"""Documents that quote or paraphrase benchmark items, found by latent semantic retrieval.

Benchmark items are cut into passages of at most `PASSAGE` words and weighted by TF-IDF, with
document frequencies over the whole corpus.  A randomised singular value decomposition,
whose products Spark sums over the passages, gives latent spaces of a hundred or so
dimensions.  A space serves no more passages than it has dimensions, so each passage lies
wholly in its space, however large the benchmark is.  Every document is read in overlapping
windows; a window whose latent vector has a high cosine with a passage is a candidate.  A candidate is a leak if the longest common
subsequence of words covers `SIMILARITY` of the item, and at least half of the item's last
words, which hold its answer, are among them.

Items are handled in blocks of bounded size, each sent whole to the tasks, so any benchmark
works and no document is shuffled.  Words are compared in lower case without punctuation.
Null and empty texts, in either table, match nothing; a null item_id is kept; repeated rows
give repeated results; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.llm.staging import staged
from loadbay.llm.tokens import text_runs

PASSAGE = 32
SIMILARITY = 0.8
COSINE = 0.35
"""The least cosine of a candidate, as a share of that between the passage and a full window of
equally weighty words that holds it."""
HELD = 0.35
"""The least share of a passage's latent length that a window must hold to be a candidate."""
ANSWER_WORDS = 5
BLOCK = 1 << 19
"""Bytes of text searched at once; each of their words takes a latent vector of memory."""
WINDOWS = 1024
"""Windows compared with all passages at once."""
COMMON = 0.03
RAREST = 8
"""Words in more than the share COMMON of the documents have no weight, but for the RAREST of a passage."""

_BREAKS = bytes.maketrans(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~\x00", b" " * 33)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").lower().encode("utf-8", "surrogatepass").translate(_BREAKS).split()


class _Vocabulary(dict):
    """Numbers of benchmark words; other words are -1."""

    def __missing__(self, word: bytes) -> int:
        return -1


@dataclass
class Space:
    """Passages that are searched together, and the latent vectors of their words."""

    items: list[int]
    rows: np.ndarray
    """Per word of the block its row in `terms`, or -1."""
    terms: np.ndarray
    latent: np.ndarray
    norms: np.ndarray
    cosines: np.ndarray


@dataclass
class Block:
    """A part of the benchmark as the tasks need it."""

    items: list[tuple[int | None, list[int]]]
    vocabulary: _Vocabulary
    passages: list[tuple[int, np.ndarray]]
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0, np.float32))
    spaces: list[Space] = field(default_factory=list)


def blocks_of(benchmark: DataFrame, most_words: int = 100_000) -> Iterator[Block]:
    """Blocks of items with about `most_words` words each (one item more at most)."""
    items, vocabulary, passages, size = [], _Vocabulary(), [], 0
    for row in benchmark.select("item_id", "text").toLocalIterator():
        numbers = [vocabulary.setdefault(w, len(vocabulary)) for w in words_of(row.text)]
        if not numbers:
            continue
        parts = -(-len(numbers) // PASSAGE)
        passages += [(len(items), p) for p in np.array_split(np.array(numbers), parts)]
        items.append((row.item_id, numbers))
        size += len(numbers)
        if size >= most_words:
            yield Block(items, vocabulary, passages)
            items, vocabulary, passages, size = [], _Vocabulary(), [], 0
    if items:
        yield Block(items, vocabulary, passages)


def document_frequencies(docs: DataFrame, vocabulary: _Vocabulary) -> tuple[np.ndarray, int]:
    """In how many documents each benchmark word occurs, and the number of documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                numbers = {vocabulary[w] for w in set(words_of(text.as_py()))}
                found[[n for n in numbers if n >= 0]] += 1
                found[-1] += 1
        seen = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(found[seen])], names=["word", "n"])

    totals = np.zeros(len(vocabulary) + 1, np.int64)
    for word, n in docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").sum("n").collect():
        totals[word] = n
    return totals[:-1], int(totals[-1])


def _summed(rows: DataFrame, product, shape: tuple[int, int]) -> np.ndarray:
    """The sum over passages of `product(words, weights)`, which gives places in a flat matrix and values."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            for words, weights in zip(batch.column("words"), batch.column("weights")):
                product(total, np.array(words.as_py(), np.int64), np.array(weights.as_py()))
        used = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array([total[u].tobytes() for u in used], pa.binary())], names=["row", "value"])

    out = np.zeros(shape)
    for row, value in rows.mapInArrow(add, "row long, value binary").collect():
        out[row] += np.frombuffer(value)
    return out


def latent_terms(spark: SparkSession, passages: list[list[np.ndarray]], weights: np.ndarray, seed: int = 7) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per group of passages its words, and the right singular vectors of its TF-IDF passages, a row per word.

    All groups are decomposed at once: each has rows of its own in the matrices that Spark sums.
    """
    words = [np.unique(np.concatenate(group)) for group in passages]
    ends = np.cumsum([len(w) for w in words])
    begins = ends - [len(w) for w in words]
    vectors = [
        ((begin + np.searchsorted(own, p)).tolist(), (weights[p] / max(1e-9, np.linalg.norm(weights[p]))).tolist())
        for begin, own, group in zip(begins, words, passages)
        for p in group
    ]
    rows = spark.createDataFrame(vectors, "words array<long>, weights array<double>")
    n, rank = int(ends[-1]), max(map(len, passages))
    basis = np.random.default_rng(seed).standard_normal((n, rank))
    for _ in range(3):  # each power brings the basis closer to the leading directions

        def spread(total, words, weights, basis=basis):
            np.add.at(total, words, np.outer(weights, weights @ basis[words]))

        summed, basis = _summed(rows, spread, (n, rank)), np.zeros((n, rank))
        for begin, end in zip(begins, ends):
            basis[begin:end, : end - begin] = np.linalg.qr(summed[begin:end])[0]

    def gram(total, words, weights):
        y = weights @ basis[words]
        first = rank * int(np.searchsorted(ends, words[0], side="right"))
        total[first : first + rank] += np.outer(y, y)

    out = []
    for own, begin, end, square in zip(words, begins, ends, _summed(rows, gram, (rank * len(words), rank)).reshape(-1, rank, rank)):
        values, turned = np.linalg.eigh(square)
        out.append((own, (basis[begin:end] @ turned[:, values > 1e-9]).astype(np.float32)))
    return out


def prepared(docs: DataFrame, benchmark: DataFrame, rank: int = 128) -> Iterator[Block]:
    """Blocks with their word weights and latent spaces of at most `rank` passages and dimensions."""
    for block in blocks_of(benchmark):
        counts, n = document_frequencies(docs, block.vocabulary)
        weights = np.log((n + 1) / (counts + 1)) + 0.01
        rare = np.where(counts > COMMON * n, 0.0, weights)
        for _, passage in block.passages:
            rarest = passage[np.argsort(counts[passage], kind="stable")[:RAREST]]
            rare[rarest] = weights[rarest]
        block.weights = rare.astype(np.float32)
        groups = [block.passages[i : i + rank] for i in range(0, len(block.passages), rank)]
        found = latent_terms(docs.sparkSession, [[p for _, p in group] for group in groups], block.weights)
        for group, (words, terms) in zip(groups, found):
            rows = np.full(len(block.vocabulary), -1, np.int32)
            rows[words] = np.where(block.weights[words] > 0, np.arange(len(words)), -1)
            terms = terms * block.weights[words][:, None]
            latent = np.array([terms[np.searchsorted(words, p)].sum(axis=0) for _, p in group])
            norms = np.maximum(np.linalg.norm(latent, axis=1), 1e-9)
            weighty = np.array([(block.weights[p] > 0).sum() for _, p in group])
            cosines = (COSINE * np.sqrt(weighty / (2 * PASSAGE))).astype(np.float32)
            block.spaces.append(Space([item for item, _ in group], rows, terms, latent / norms[:, None], norms, cosines))
        yield block


def common_length(item: list[int], words: list[int]) -> tuple[int, int]:
    """The longest common subsequence of `item` with `words`, and of its last ANSWER_WORDS words.

    Bit i of `row` is 0 where the length grows at the item's word i.
    """
    places: dict[int, int] = {}
    for i, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(item)) - 1
    row = full
    for word in words:
        if match := places.get(word):
            hit = row & match
            row = ((row + hit) | (row - hit)) & full
    grown = ~row & full
    return grown.bit_count(), (grown >> max(0, len(item) - ANSWER_WORDS)).bit_count()


def leaks_in(block: Block, texts: list[str | None]) -> list[dict[int, float]]:
    """Per text the items it holds (by place in the block) and how much of each."""
    numbers = [np.fromiter(map(block.vocabulary.__getitem__, words_of(t)), np.int64) for t in texts]
    found: list[dict[int, float]] = [{} for _ in texts]
    lengths = np.array([-(-len(n) // PASSAGE) for n in numbers])
    firsts = np.cumsum(lengths) - lengths
    text, place = np.repeat(np.arange(len(texts)), [len(n) for n in numbers]), np.concatenate([np.arange(len(n)) for n in numbers])
    words = np.concatenate(numbers)
    heavy = np.flatnonzero((words >= 0) & (block.weights[words] > 0))
    words, text = words[heavy], text[heavy]
    # half windows of PASSAGE words; a window is two neighbours of one text
    half = firsts[text] + place[heavy] // PASSAGE
    for space in block.spaces:
        for first, owner, passage in _candidates(space, words, half, text):
            item, known = space.items[passage], found[owner]
            if known.get(item, 0) == 1:
                continue
            own = block.items[item][1]
            at = int(first - firsts[owner]) * PASSAGE
            around = numbers[owner][max(0, at - len(own)) : at + 2 * PASSAGE + len(own)]
            length, answer = common_length(own, around.tolist())
            if length >= SIMILARITY * len(own) and 2 * answer >= min(ANSWER_WORDS, len(own)):
                known[item] = max(known.get(item, 0), length / len(own))
    return found


def _candidates(space: Space, words: np.ndarray, half: np.ndarray, text: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """The first half and the text of each window close to a passage, and the passage."""
    rows = space.rows[words]
    here = np.flatnonzero(rows >= 0)
    if not len(here):
        return
    rows, half, text = rows[here], half[here], text[here]
    starts = np.flatnonzero(np.concatenate([[True], half[1:] != half[:-1]]))
    halves, owner = half[starts], text[starts]
    vectors = np.add.reduceat(space.terms[rows], starts, axis=0)
    joined = vectors.copy()
    next_to = np.flatnonzero((halves[1:] == halves[:-1] + 1) & (owner[1:] == owner[:-1]))
    joined[next_to] += vectors[next_to + 1]
    norms = np.linalg.norm(joined, axis=1, keepdims=True)
    for begin in range(0, len(joined), WINDOWS):
        some = joined[begin : begin + WINDOWS] @ space.latent.T
        close = (some >= space.cosines * norms[begin : begin + WINDOWS]) & (some >= HELD * space.norms)
        windows, passages = np.nonzero(close)
        yield from zip(halves[begin + windows].tolist(), owner[begin + windows].tolist(), passages.tolist())


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """`doc_id`, `item_id` and `similarity` of every document and benchmark item it holds."""
    columns = "doc_id long, item_id long, similarity double"
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    out = docs.sparkSession.createDataFrame([], columns)
    for block in prepared(docs, benchmark):

        def search(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start, stop in text_runs(batch.column("text"), BLOCK):
                    rows = batch.slice(start, stop - start)
                    leaks = leaks_in(block, rows.column("text").to_pylist())
                    flat = [(doc, block.items[i][0], s) for doc, own in zip(rows.column("doc_id").to_pylist(), leaks) for i, s in own.items()]
                    arrays = [pa.array([r[k] for r in flat], kind) for k, kind in enumerate((pa.int64(), pa.int64(), pa.float64()))]
                    yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "item_id", "similarity"])

        out = out.union(staged(texts.mapInArrow(search, columns), "leaks"))
    return out


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    kept = docs
    for block in prepared(docs, benchmark):

        def search(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start, stop in text_runs(batch.column("text"), BLOCK):
                    rows = batch.slice(start, stop - start)
                    yield rows.filter(pa.array([not own for own in leaks_in(block, rows.column("text").to_pylist())]))

        kept = kept.mapInArrow(search, docs.schema)
    return kept


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Every document of `documents` that holds an item of `benchmark`."""
    return find_leaks(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
