import random
import re
import string

import pytest
from pyspark.sql import functions as F

from loadbay.llm.secret_scan import EVIDENCE, KINDS, evidence, labelled_strings, learn_table, scan_texts, written

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def by_hand(text):
    """The spans of the fixed patterns, by Python's own matching."""
    text = text or ""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24]
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(found))


@pytest.fixture(scope="module")
def table(spark):
    # made-up labelled strings: random ones, and names joined from ordinary words
    rng = random.Random(1)
    words = "load customer account history table column value report number message order default between service".split()
    rows = [("".join(rng.choices(string.ascii_letters + string.digits, k=30)), True) for _ in range(300)]
    rows += [("_".join(rng.sample(words, 3)), False) for _ in range(300)]
    return learn_table(spark.createDataFrame(rows, "text string, is_random boolean"))


def test_fixed_patterns_equal_python(spark, table):
    # made-up credentials from pieces of the patterns
    rng = random.Random(2)
    pieces = ["password", "Token", "api_key", "APIKEY", "ſecret", '"', "'", " ", ":", "=", "abc", "hunter22", "é😀", "\n", "AKIA", "AKIA" + "Q7" * 8, "0f" * 12, "\t", "."]
    texts = [None, "", "token: token: abcdefgh", *("".join(rng.choices(pieces, k=rng.randint(1, 30))) for _ in range(3000))]
    texts.append("é password=hunter22 " * 3000)  # thousands of matches
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, fixed string")
    found = scan_texts(docs, table).select("doc_id", written(F.col("fixed")).alias("fixed"), written(F.col("spans")).alias("spans")).collect()
    for row in found:
        assert row.fixed == by_hand(texts[row.doc_id])
        assert set(filter(None, row.fixed.split(","))) <= set(row.spans.split(","))


def test_model_tells_random_strings_from_names(spark, table):
    rng = random.Random(3)
    made_up = ["".join(rng.choices(string.ascii_letters + string.digits, k=n)) for n in (24, 32, 40) for _ in range(100)]
    names = ["report_customer_default_value", "AbstractServiceMessageReport", "between_order_and_account_number", "load-history-table-column"]
    rows = spark.createDataFrame([(t, True) for t in made_up] + [(t, False) for t in names], "text string, is_random boolean")
    right = rows.select(((evidence(F.col("text"), table) > EVIDENCE) == F.col("is_random")).cast("int").alias("right"), "is_random")
    shares = {r.is_random: r.share for r in right.groupBy("is_random").agg(F.avg("right").alias("share")).collect()}
    assert shares[False] == 1 and shares[True] > 0.97


def test_model_adds_spans_beside_fixed_ones(spark, table):
    text = "see Zq8LkX2vNw9RtY4uPm7B and token=abcdef123 or report_customer_default_value"  # made up
    row = scan_texts(spark.createDataFrame([(1, text)], "doc_id long, text string"), table).select(written(F.col("spans")).alias("s")).first()
    assert row.s == f"model:4:24,assign:29:44"


def test_without_samples_or_rows(spark):
    docs = spark.createDataFrame([(1, "plain words only")], "doc_id long, text string")
    assert learn_table(labelled_strings(docs)) == []
    assert scan_texts(docs, []).first().spans == []
    assert scan_texts(docs.limit(0), []).count() == 0
