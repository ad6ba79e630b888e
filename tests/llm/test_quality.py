import random

import numpy as np
import pytest

from loadbay.llm import decision_lists, quality_model
from loadbay.llm.text_stats import counts_of

DOCS, LABELS = "doc_id long, text string, score string", "doc_id long, quality int"


def plain_counts(text):
    """The counts by their definitions, word by word."""
    import re

    words = re.findall("[^\x20\x09-\x0d]+", text or "")
    lines = (text or "").split("\n")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    again = sum(line in lines[:i] for i, line in enumerate(lines) if re.search("[^\x20\x09-\x0d]", line))
    return [len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for w in words for c in w), again, len(inside)]


def test_counts_equal_definitions():
    rng = random.Random(3)
    texts = [None, "", " \n\n ", "a b a b a b", "é x 　\x1cb\x85c", "a\na\n\n\n a"]
    texts += ["".join(rng.choices(["a", "b", "ü#", " ", "\n", "\t", "|"], k=rng.randint(0, 60))) for _ in range(500)]
    assert [counts_of(t) for t in texts] == [plain_counts(t) for t in texts]


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up documents: prose of class 1, symbol junk of class 0, and odd rows."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefghij", k=rng.randint(2, 9)))
    rows, labels = [], []
    for i in range(600):
        junk = i % 4 == 0
        rows.append((i, " ".join(word() + ("$$%" if junk else "") for _ in range(rng.randint(60, 200))), "x"))
        labels.append((i, int(not junk)))
    rows += [(None, None, "x"), (5000, "", "x"), (5001, None, None), (1, rows[1][1], "x")]
    return spark.createDataFrame(rows, DOCS), spark.createDataFrame([*labels, (None, 1), (7, None), (9999, 0), (8, 1)], LABELS)


def test_scores_tell_held_out_classes_apart(corpus):
    docs, labels = corpus
    found = quality_model.score_documents(docs, labels.where("doc_id % 5 != 0")).collect()
    assert len(found) == 604 and all(0 <= r.score <= 1 for r in found)
    held = [r for r in found if r.doc_id is not None and r.doc_id < 600 and r.doc_id % 5 == 0]
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 4 != 0) for r in held]) > 0.97


def test_scores_without_labels(corpus):
    docs, labels = corpus
    assert {r.score for r in quality_model.score_documents(docs, labels.limit(0)).collect()} == {0.5}
    assert quality_model.score_documents(docs.limit(0), labels).count() == 0


def test_rules_reject_junk_and_keep_prose(corpus):
    docs, labels = corpus
    found = decision_lists.judge(docs, labels.where("doc_id % 5 != 0")).collect()
    assert len(found) == 604
    held = [r for r in found if r.doc_id is not None and r.doc_id < 600 and r.doc_id % 5 == 0]
    assert np.mean([r.kept == (r.doc_id % 4 != 0) for r in held]) > 0.97
    assert all(r.base_failed and not r.kept for r in found if r.doc_id in (None, 5000, 5001))


def test_rules_without_labels_keep_all_that_pass_the_base(corpus):
    docs, labels = corpus
    assert all(r.kept != r.base_failed for r in decision_lists.judge(docs, labels.limit(0)).collect())
    assert decision_lists.judge(docs.limit(0), labels).count() == 0


def test_list_as_expression_equals_its_rules(spark):
    rng = np.random.default_rng(6)
    x = np.round(rng.random((400, len(decision_lists.STATISTICS))), 2)
    reject = (x[:, 2] > 0.7) | ((x[:, 5] < 0.3) & (x[:, 1] > 0.5))
    rules = decision_lists.learn_rules(x, reject)
    rows = spark.createDataFrame(x.tolist(), decision_lists.STATISTICS)
    kept = [r.k for r in rows.select(decision_lists.keep_expression(rules).alias("k")).collect()]
    expected = ~np.any([decision_lists.covered(rule, x) for rule in rules], axis=0)
    assert kept == expected.tolist() and np.mean(expected == ~reject) > 0.95


def test_only_labelled_texts_are_measured_for_learning(corpus, monkeypatch):
    docs, labels = corpus
    labels = labels.where("doc_id % 3 = 0 and doc_id < 600")
    measured = decision_lists._measured
    everything = measured(docs).where("not base_failed")
    sizes = []
    monkeypatch.setattr(decision_lists, "_measured", lambda texts: sizes.append(texts.count()) or measured(texts))
    for most_rows, expected in ((50, [100]), (190, [200]), (1000, [200])):
        sizes.clear()
        found = decision_lists.sampled(docs, labels, most_rows)
        assert sizes == expected
        for got, wanted in zip(found, decision_lists.labelled_sample(everything, labels, most_rows)):
            assert np.array_equal(got, wanted)
