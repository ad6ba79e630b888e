import random
import re

import pytest
import xxhash

from loadbay.llm.components import smallest_reachable
from loadbay.llm.simhash import close_pairs, fingerprint, group_documents, one_per_group


def roots_of(nodes, links):
    """The smallest node reachable from each, by plain union-find."""
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_fingerprint_by_definition():
    rng = random.Random(1)
    for text in [None, "", "A b", "É a É A é", *("".join(rng.choices("aBc \n\x85é", k=rng.randint(0, 80))) for _ in range(300))]:
        words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        parts = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
        expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert fingerprint(text, 3) % 2**64 == expected


@pytest.mark.parametrize("most_entries", [1, 200])
def test_close_pairs_connect_what_brute_force_connects(spark, most_entries):
    rng = random.Random(2)
    values = {0, -1, -(2**63)}
    for _ in range(60):  # clusters of fingerprints a few bits apart
        centre = rng.getrandbits(64)
        for _ in range(rng.randint(1, 8)):
            v = centre
            for _ in range(rng.randint(0, 3)):
                v ^= 1 << rng.randrange(64)
            values.add(v - 2**64 if v >> 63 else v)
    values = sorted(values)
    pairs = close_pairs(spark.createDataFrame([(v,) for v in values], "bits long"), most_entries).collect()
    linked = [(a, b) for a in values for b in values if a > b and bin((a ^ b) & (2**64 - 1)).count("1") <= 2]
    assert roots_of(values, [(r.a, r.b) for r in pairs]) == roots_of(values, linked)


def test_components_of_chains_and_stars(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(100, 160)] + [(500, 500 + i) for i in range(40)] + [(3, 3)]
    links += [(rng.randint(1000, 1200), rng.randint(1000, 1200)) for _ in range(120)]
    rng.shuffle(links)
    nodes = {n for link in links for n in link}
    found = dict(smallest_reachable(spark.createDataFrame(links, "a long, b long")).collect())
    assert {n: found.get(n, n) for n in nodes} == roots_of(nodes, links)
    assert smallest_reachable(spark.createDataFrame([], "a long, b long")).count() == 0


def test_groups_of_odd_rows(spark):
    text = "one made up sentence about near copies of a text that is long enough " * 4
    rows = [(5, text, 1), (3, text.upper(), 1), (3, text, 1), (9, None, None), (7, "", 1), (None, " \n", 1), (1, "something else entirely here", 1), (None, "alone without id", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bits int")
    found = sorted(((r.doc_id, r.component_id) for r in group_documents(docs).collect()), key=str)
    assert found == sorted([(5, 3), (3, 3), (3, 3), (9, 7), (7, 7), (None, 7), (1, 1), (None, None)], key=str)
    assert group_documents(docs.limit(0)).count() == 0


def test_no_table_is_broadcast(spark):
    docs = spark.createDataFrame([(i, f"some words and number {i // 2}") for i in range(20)], "doc_id long, text string")
    for found in (group_documents(docs), one_per_group(docs)):
        found.collect()
        assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
