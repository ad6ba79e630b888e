import os
import random

from pyspark.sql import functions as F

import corpus_pipeline
from loadbay.llm.staging import staged


def test_stages_on_planted_documents(spark, workdir):
    """Made-up corpus with junk, near copies, a shared passage, a benchmark item and odd rows."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(3000)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    item, passage = prose(40), prose(60)
    docs = [(i, prose(rng.randint(60, 200)), "en") for i in range(400)]
    labels = [(i, 1) for i in range(300)]
    docs += [(1000 + i, " ".join(w + "$%" for w in prose(80).split()), "en") for i in range(60)]
    labels += [(1000 + i, 0) for i in range(60)]
    docs += [(2000, docs[0][1], "en"), (2001, docs[1][1], None), (3, docs[3][1], "en"), (None, None, None), (2002, "", "en"), (None, prose(70), "en")]
    docs += [(3000 + i, prose(80) + " " + passage + " " + prose(80), "en") for i in range(3)]
    docs += [(4000, prose(50) + " " + item + " " + prose(50), "en")]
    tables = {"documents": ("doc_id long, text string, bits string", docs), "labels": ("doc_id long, quality int", labels), "benchmark": ("item_id long, text string", [(1, item)])}
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(workdir, f"{name}.parquet"))
    frame, seen = spark.read.parquet(os.path.join(workdir, "documents.parquet")), []
    extra = {c: F.lit("mine") for c in ("_id", "_rest", "rest", "row", "hash", "n_bytes", "text_hash")}
    frame = frame.withColumns(extra)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = frame.columns
        frame = staged(stage(spark, frame, workdir), "stage")
        assert frame.columns == columns
        seen.append(frame.collect())
        assert {r[c] for r in seen[-1] for c in extra} == {"mine"}
    ids = [[r.doc_id for r in rows] for rows in seen]
    clean = [*range(400), *range(3000, 3003), 4000, None]
    assert sorted(ids[0], key=str) == sorted([*clean, 2000, 2001, 3], key=str)
    assert sorted(ids[1], key=str) == sorted(clean, key=str) == sorted(ids[2], key=str)
    cut = [r.text for r in seen[2] if r.doc_id and 3000 <= r.doc_id < 4000]
    assert all(passage not in t and len(t.split()) > 150 for t in cut)
    assert sorted(ids[3], key=str) == sorted((i for i in clean if i != 4000), key=str)
    pieces = corpus_pipeline.run(spark, workdir).collect()
    assert {r.doc_id for r in pieces} == set(ids[3])
