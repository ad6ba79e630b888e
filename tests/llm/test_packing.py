import random
from itertools import product

import numpy as np
import pytest
from tokenizers import Tokenizer

from loadbay.llm.packing import fullest, minimum_slack, pack_documents, place_pieces
from loadbay.llm.tokens import default_tokenizer


def test_fullest_equals_brute_force():
    rng = random.Random(1)
    for _ in range(200):
        counts = {rng.randint(1, 30): rng.randint(1, 3) for _ in range(rng.randint(0, 4))}
        room = rng.randint(0, 60)
        used = fullest(counts, room)
        assert all(used[k] <= counts[k] for k in used)
        sums = (sum(k * n for k, n in zip(counts, ns)) for ns in product(*(range(n + 1) for n in counts.values())))
        assert sum(k * n for k, n in used.items()) == max(s for s in sums if s <= room)


def test_minimum_slack_uses_each_place_once():
    rng = random.Random(2)
    lengths = [rng.choice([512, rng.randint(1, 900), rng.randint(1, 900)]) for _ in range(3000)]
    filled, rest = minimum_slack(lengths, 1024)
    assert all(sum(lengths[p] for p in group) == 1024 for group in filled)
    assert sorted([p for group in filled for p in group] + rest) == list(range(3000))
    assert sum(lengths[p] for p in rest) < 0.15 * sum(lengths)


@pytest.mark.parametrize("lengths", [[], [1], [600] * 50, [1024, 2048, 5000], [3, 1, 4, 1, 5, 9000]])
def test_pieces_cover_documents_and_need_no_padding(lengths):
    found = place_pieces(np.array(lengths, np.int64), 1024)
    at, sequences = {}, {}
    for doc, start, length, sequence, offset in found.tolist():
        assert start == at.get(doc, 0) and length > 0
        at[doc] = start + length
        sequences.setdefault(sequence, []).append((offset, length))
    assert [at[i] for i in range(len(lengths))] == lengths
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 1024 and end & (end - 1) == 0


def test_packed_ids_are_the_documents(spark):
    texts = ["one two", None, "", "long text " * 3000, "one two", "x"]
    docs = spark.createDataFrame([(i if i else None, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    tokenizer = Tokenizer.from_file(default_tokenizer())
    found = {}
    for r in sorted(pack_documents(docs, default_tokenizer(), end_id=0).collect(), key=lambda r: r.start):
        found.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
        assert r.length == len(r.ids) // 4
    assert found == {i if i else None: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}
    assert pack_documents(docs.limit(0), default_tokenizer(), end_id=0).count() == 0
