import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from loadbay.llm import source_audit
from loadbay.llm.source_audit import audit_sources

LOWER = {i: i + 32 for i in range(65, 91)}


def by_hand(rows, least_docs, top):
    """The audit with whole numbers and full vocabularies."""
    docs, counts = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        docs[lang or ""].update(set(words))
        counts[lang or "", source or ""].update(words)
    found = []
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= least_docs]
        groups = {s: c for (own, s), c in counts.items() if own == lang}
        groups[None] = sum(groups.values(), Counter())
        share = {}
        for s, c in groups.items():
            total = sum(c[t] for t in kept) + 5 * len(kept)
            share[s] = {t: 1 + 10**9 * (c[t] + 5) // total for t in kept}
        own = share.pop(None)
        for s in share:
            pairs = [(sum(abs(share[s][t] - share[o][t]) for t in kept), o) for o in share if o != s]
            over = [(share[s][t] - own[t], t) for t in kept if groups[s][t] and share[s][t] > own[t]]
            for part, items in (("pair", pairs), ("term", over)):
                items.sort(key=lambda x: (-x[0], x[1].encode()))
                found += [(lang, s, part, item, value, i + 1) for i, (value, item) in enumerate(items) if part == "pair" or i < top]
    return found


@pytest.fixture(scope="module")
def rows():
    # made-up documents with a source that holds most of them, a language without kept terms and odd rows
    rng = random.Random(1)
    words = ["The", "the", "été", "a b", "x1y", "日本", "Zoë", "word's", "\x85", "last", "of", "in"]
    made = [(" ".join(rng.choices(words, k=rng.randint(0, 30))), rng.choice(["en", "fr x"]), rng.choice(["a", "a", "a", "b", "ü", None])) for _ in range(300)]
    return made + [(None, None, "a"), ("once", None, None), ("", "en", "no terms"), ("the " * 50_000, "en", "b")]


@pytest.mark.parametrize("vocabulary, cells", [(source_audit.VOCABULARY, source_audit.CELLS_AT_ONCE), (5, 7)])
def test_audit_equals_plain_counting(spark, monkeypatch, rows, vocabulary, cells):
    monkeypatch.setattr(source_audit, "CELLS_AT_ONCE", cells)
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, source string, value int")
    found = audit_sources(docs, least_docs=20, top_terms=3, vocabulary=vocabulary).collect()
    assert sorted(map(tuple, found)) == sorted(by_hand(rows, 20, 3))


def test_no_documents(spark):
    assert audit_sources(spark.createDataFrame([], "text string, lang string, source string")).count() == 0


def test_vector_sums_hold_little_beside_their_batch():
    rows, each = 10_000, 200
    places = np.tile(np.arange(each, dtype=np.int32), rows)
    offsets = pa.array(np.arange(rows + 1, dtype=np.int32) * each)
    fields = [pa.ListArray.from_arrays(offsets, pa.array(v)) for v in (places, np.ones(rows * each))]
    counts = pa.StructArray.from_arrays(fields, names=["indices", "values"])
    batch = pa.RecordBatch.from_arrays([pa.array(["a", "b"] * (rows // 2)), counts], names=["source", "counts"])
    tracemalloc.start()
    found = [r for b in source_audit._vector_sums([batch]) for r in b.to_pylist()]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sorted(map(tuple, (r.values() for r in found))) == [(s, p, rows // 2) for s in "ab" for p in range(each)]
    assert peak < 30 << 20
