import random

import pytest

from loadbay.llm.decontamination import common_length, find_leaks, without_leaks


def test_common_length_equals_dynamic_program():
    rng = random.Random(1)
    for _ in range(300):
        a, b = ([rng.randint(0, 5) for _ in range(rng.randint(1, 12))] for _ in range(2))
        rows = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                rows[i + 1][j + 1] = rows[i][j] + 1 if x == y else max(rows[i][j + 1], rows[i + 1][j])
        assert common_length(a, b)[0] == rows[-1][-1]


@pytest.fixture(scope="module")
def tables(spark):
    """Made-up items, and documents that quote them, reword a tenth of their words, or hold only a third."""
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(3000)]
    prose = lambda n: [rng.choice(words[:50] if rng.random() < 0.4 else words) for _ in range(n)]
    items = [prose(rng.randint(12, 90)) for _ in range(60)]
    docs, leaks = [], set()
    for i in range(600):
        text, item = prose(rng.randint(0, 300)), items[i % 60]
        at = rng.randint(0, len(text))
        if i % 5 == 0:
            new = list(item)
            for k in rng.sample(range(len(new) - 3), len(new) // 10 if i % 2 else 0):
                new[k] = "other"
            text[at:at] = new
            leaks.add((i, i % 60))
        elif i % 5 == 1:
            text[at:at] = item[: len(item) // 3]
        docs.append((i, " ".join(text).capitalize() + ".", 1))
    docs += [(None, None, 1), (7000, "", 1), (7001, " ".join(items[3]).upper(), None)]
    leaks.add((7001, 3))
    bench = [(i, ", ".join(t), "x") for i, t in enumerate(items)] + [(900, None, None), (901, "", None)]
    return spark.createDataFrame(docs, "doc_id long, text string, item_id int"), spark.createDataFrame(bench, "item_id long, text string, doc_id string"), leaks


def test_leaks_equal_the_planted_ones(tables):
    docs, bench, leaks = tables
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, bench).collect()} == leaks


def test_no_item_of_a_large_benchmark_is_lost(spark):
    """Some thousand made-up items, most on shared topics and some with words of their own, each quoted in one document."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefgh", k=9))
    topics = [[word() for _ in range(30)] for _ in range(150)]
    items = [rng.sample(topics[i % 150], 20) if i % 13 else [word() for _ in range(20)] for i in range(2600)]
    around = lambda: rng.sample(rng.choice(topics), 22)
    docs = spark.createDataFrame([(i, " ".join(around() + item + around())) for i, item in enumerate(items)], "doc_id long, text string")
    bench = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    found = find_leaks(docs, bench.coalesce(1))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i, i) for i in range(2600)}


def test_clean_documents_stay(tables):
    docs, bench, leaks = tables
    kept = without_leaks(docs, bench)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in docs.collect()} - {d for d, _ in leaks}


def test_empty_tables(tables):
    docs, bench, _ = tables
    assert find_leaks(docs.limit(0), bench).count() == 0
    assert find_leaks(docs, bench.limit(0)).count() == 0
    assert without_leaks(docs, bench.limit(0)).count() == 603
