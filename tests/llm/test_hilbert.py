import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from loadbay.llm.hilbert import assign_shards, curve_index


@pytest.mark.parametrize("n,bits", [(2, 3), (3, 2), (4, 2)])
def test_curve_visits_each_cell_by_single_steps(spark, n, bits):
    cells = spark.range(1 << (n * bits)).select(*(F.shiftright("id", bits * k).bitwiseAND(F.lit((1 << bits) - 1)).cast("int").alias(f"x{k}") for k in range(n)))
    rows = cells.select(curve_index([F.col(f"x{k}") for k in range(n)], bits).alias("i"), "*").orderBy("i").collect()
    assert [r.i for r in rows] == list(range(1 << (n * bits)))
    assert all(sum(abs(a - b) for a, b in zip(r[1:], s[1:])) == 1 for r, s in zip(rows, rows[1:]))


def shards_of(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size long")
    return assign_shards(docs, ["source", "doc_id", "size"], shards=5).collect()


def check(rows, found):
    assert Counter(r.doc_id for r in found) == Counter(r[0] for r in rows)
    slots, homes = defaultdict(list), defaultdict(set)
    for r in found:
        slots[r.shard].append(r.slot)
        homes[r.text_crc32, r["size"]].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in homes.values())


def loads(found):
    total = Counter()
    for r in found:
        total[r.shard] += r["size"]
    return sorted(total.values())


def test_shards_are_near_equal_and_keep_equal_texts_together(spark):
    rng = random.Random(1)
    rows = [(i, "x" * rng.randint(0, 300) + str(i % 700), f"s{i % 7}", i) for i in range(2000)]
    rows += [(None, None, None, None), (5, "", None, None), (5, "", "s1", 3), (9000, "long" * 1000, "s1", 3)]
    found = shards_of(spark, rows)
    check(rows, found)
    sizes = loads(found)
    assert len(sizes) == 5 and sizes[-1] < 1.05 * sizes[0]


def test_a_group_of_a_third_of_all_rows(spark):
    rows = [(i, "same text" * 10 if i % 3 == 0 else f"text {i} " * 10, "s", i) for i in range(1500)]
    found = shards_of(spark, rows)
    check(rows, found)
    sizes = loads(found)
    assert sizes[-2] < 1.1 * sizes[0]


def test_few_and_no_documents(spark):
    assert len(shards_of(spark, [(1, "a", "s", 1)])) == 1
    assert shards_of(spark, []) == []
