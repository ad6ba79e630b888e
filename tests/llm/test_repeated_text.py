import hashlib
import random
from collections import Counter

import pytest

from loadbay.llm import repeated_text
from loadbay.llm.repeated_text import removal_report


def expected(texts):
    """Per text: bytes, removed bytes, removed runs and checksum, from all strings of 200 bytes."""
    texts = [(t or "").encode() for t in texts]
    count = Counter(t[i : i + 200] for t in texts for i in range(len(t) - 199))
    for t in texts:
        gone = [False] * len(t)
        for i in range(len(t) - 199):
            if count[t[i : i + 200]] > 1:
                gone[i : i + 200] = [True] * 200
        spans = sum(g and not b for g, b in zip(gone, [False, *gone]))
        yield len(t), sum(gone), spans, hashlib.sha256(bytes(b for b, g in zip(t, gone) if not g)).hexdigest()


@pytest.mark.parametrize("crowded", [repeated_text.CROWDED, 1])
def test_removal_equals_brute_force(spark, monkeypatch, crowded):
    monkeypatch.setattr(repeated_text, "CROWDED", crowded)
    rng = random.Random(1)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randint(1, 8)))
    prose = lambda n: " ".join(word() for _ in range(n))
    passage, page = prose(60), prose(400)
    texts = [None, "", "short", "x" * 199, "y" * 200, "z" * 201, "ab" * 700, passage[:200], passage]
    texts += [prose(rng.randint(0, 200)) for _ in range(30)] + [page, page]
    for _ in range(25):  # parts of one passage, and copies of a page with a changed character
        start = rng.randint(0, 150)
        texts.append(prose(rng.randint(0, 40)) + passage[start : start + rng.randint(150, 300)] + prose(rng.randint(0, 40)))
        at = rng.randint(0, len(page) - 1)
        texts.append(page[:at] + rng.choice("#é") + page[at + 1 :])
    loop = prose(5)
    texts += [loop * 40, prose(10) + loop * 15]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, content string").repartition(4)
    found = {r.doc_id: tuple(r)[1:] for r in removal_report(docs).collect()}
    assert [found[i] for i in range(len(texts))] == list(expected(texts))


def test_no_documents(spark):
    assert removal_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0
