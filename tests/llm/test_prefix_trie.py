import hashlib
import os
import random

from loadbay.llm.prefix_trie import ROOT, MessageQueue, prefix_trie

NO_ENDS = hashlib.sha256(b"").hexdigest()


def by_hand(conversations):
    """The trie of {conv_id: [(role, text), ...]} with totals by plain recursion."""
    members, rows = {}, []
    for conv_id in sorted(conversations):
        for depth in range(len(conversations[conv_id]) + 1):
            members.setdefault(tuple(conversations[conv_id][:depth]), []).append(conv_id)

    def total(node):
        children = [n for n in members if len(n) == len(node) + 1 and n[:-1] == node]
        below = [total(child) for child in children]
        leaves = sum(b[0] for b in below) or 1
        saved = sum(b[1] for b in below) + ((len(members[node]) - 1) * len(node[-1][1]) if node else 0)
        ends = ",".join(str(c) for c in members[node] if len(conversations[c]) == len(node))
        parent = members[node[:-1]][0] if node else None
        rows.append((members[node][0], len(node), parent, len(members[node]), len(children), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
        return leaves, saved

    if members:
        total(())
    return rows


def test_trie_equals_recursion(spark):
    # made-up turns from few texts, so that openings are shared
    rng = random.Random(3)
    made = {i: [(rng.choice("ua"), rng.choice(["hi", "é😀", "", "word " * 2000])) for _ in range(rng.randint(0, 6))] for i in range(300)}
    made |= {1000 + i: made[7] for i in range(200)}  # copies
    rows = [(c, d if d else None, role, text or None, "x", "y") for c, turns in made.items() for d, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, node string, depth string").repartition(7)
    found = prefix_trie(turns, spark.createDataFrame([(c,) for c in made], "conv_id long"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(by_hand(made), key=str)


def test_one_long_conversation_and_odd_rows(spark):
    rows = [(5, i, "user", "x") for i in range(12_000)] + [(None, 1, "user", "no id")]
    found = {r.depth: r for r in prefix_trie(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert len(found) == 12_001
    assert (found[0].parent_conv_id, found[0].n_leaves, found[0].saved_tokens, found[0].ends_sha256) == (None, 1, 0, NO_ENDS)
    assert found[12_000].ends_sha256 == hashlib.sha256(b"5").hexdigest()


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_queue_spills_and_merges(workdir):
    rng = random.Random(4)
    queue, sent = MessageQueue(workdir, limit=50), {}
    for _ in range(3000):
        place = (-rng.randint(1, 9), bytes([rng.randint(0, 40)]) + ROOT[1:])
        message = (rng.randint(0, 3), rng.randint(0, 9), rng.randint(0, 99))
        queue.push((*place, *message))
        sent[place] = tuple(a + b for a, b in zip(sent.get(place, (0, 0, 0)), message))
    assert os.listdir(workdir)
    assert queue.take(-10, ROOT) == (0, 0, 0)
    for place in sorted(sent):
        assert queue.take(*place) == sent[place]
    assert queue.take(0, ROOT) == (0, 0, 0) and not os.listdir(workdir)
