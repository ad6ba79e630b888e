from pyspark.sql import functions as F

from loadbay.functions.columns import ARRIVAL
from loadbay.operators.drift import DriftBlockedError, added_columns, check_drift, schema_drift
from loadbay.operators.quality import (
    duplicate_counts, keep_last, keep_newest, payload, reject_null_keys, validate, validation_status,
)
from loadbay.sinks.tables import Warehouse
from loadbay.sources.csv import read_csv
from tests.conftest import write_file


def batch(spark, data, schema="k int, v string, pos int"):
    frame = spark.createDataFrame(data, schema)
    return frame.withColumn(ARRIVAL, F.struct(F.lit("f").alias("file"), F.col("pos").cast("long").alias("pos")))


def test_last_row_wins_with_counts(spark, workdir):
    frame = batch(spark, [(1, "a", 1), (1, "b", 2), (None, "c", 3)])
    checked = validate(frame, ["k"])
    wh = Warehouse(spark, "file://" + workdir)
    wh.write_full(payload(checked.rows), wh.path_for("c", "s", "t"))
    assert [tuple(r) for r in wh.read(wh.path_for("c", "s", "t")).select("k", "v").collect()] == [(1, "b")]
    counts = checked.counts()
    assert counts == {"source_count": 3, "rejected_records": 1, "duplicate_records": 1, "final_count": 1}
    assert checked.status() == "warning"


def test_sorted_rows_hold_their_arrival_once(spark):
    checked = validate(batch(spark, [(1, "a", 1), (1, "b", 2)]), ["k"])
    assert [(r.v, r[ARRIVAL].pos) for r in checked.rows.collect()] == [("b", 2)]
    plan = checked.rows._jdf.queryExecution().analyzed().toString()
    folding = next(step for step in plan.split("\n") if "__loadbay_best" in step and "Aggregate" in step)
    assert folding.count(f"{ARRIVAL}#") == 1


def test_duplicates_alone_do_not_warn():
    assert validation_status(5, 0, False) == "passed"
    assert validation_status(0, 0, False) == "failed"
    assert validation_status(3, 1, False) == "warning"
    assert validation_status(3, 0, True) == "warning"


def test_last_file_wins_whatever_the_size(spark, workdir):
    write_file(workdir, "f/d1.csv", "k,v\n1,old\n")
    write_file(workdir, "f/d2.csv", "k,v\n" + "".join(f"{i},new\n" for i in range(1, 2000)))
    frame = read_csv(spark, workdir + "/f").frame
    out = keep_last(frame, ["k"]).where("k = 1").select("v").collect()
    assert [r[0] for r in out] == ["new"]


def test_awkward_column_names_survive(spark, workdir):
    write_file(workdir, "f/a.csv", "k,_rn,a b,a.b\n1,x,y,z\n1,p,q,r\n")
    frame = read_csv(spark, workdir + "/f").frame
    out = payload(keep_last(frame, ["k"]))
    assert out.columns == ["k", "_rn", "a b", "a.b"]
    assert [tuple(r) for r in out.collect()] == [(1, "p", "q", "r")]


def test_composite_key_rejects_any_null_part(spark):
    frame = batch(spark, [(1, "a", 1), (1, None, 2), (None, "a", 3), (1, "a", 4)])
    kept = reject_null_keys(frame, ["k", "v"])
    assert kept.count() == 2
    assert keep_last(kept, ["k", "v"]).select("pos").collect()[0][0] == 4


def test_no_key_passes_everything(spark):
    frame = batch(spark, [(None, "a", 1), (None, "a", 2)])
    checked = validate(frame, [])
    assert checked.rows.count() == 2
    assert checked.counts()["duplicate_records"] == 0


def test_keep_newest_null_lowest_and_arrival_breaks_ties(spark):
    frame = spark.createDataFrame(
        [(1, None, 1), (1, 5, 2), (1, 5, 3), (2, None, 1), (2, None, 2), (3, 9, 1), (3, 2, 2)],
        "k int, t int, pos int",
    ).withColumn(ARRIVAL, F.struct(F.col("pos")))
    out = {r["k"]: r["pos"] for r in keep_newest(frame, ["k"], ["t"]).collect()}
    assert out == {1: 3, 2: 2, 3: 1}


def test_duplicate_counts_law(spark):
    frame = spark.createDataFrame([("a", "1"), ("a", "1"), ("a", None), ("a", "2"), ("b", None)], "g string, key string")
    out = {r["g"]: tuple(r)[1:] for r in duplicate_counts(frame, ["g"], F.col("key")).collect()}
    assert out == {"a": (4, 1, 1, 2), "b": (1, 1, 0, 0)}
    for lines, nulls, dups, distinct in out.values():
        assert lines == nulls + dups + distinct


def test_drift(spark):
    old = spark.createDataFrame([], "k int, v string, w date").schema
    new = spark.createDataFrame([], "K int, v int, x string").schema
    assert added_columns(new, old) == [("x", "STRING")]
    assert added_columns(new, None) == []
    changes = schema_drift(new, old)
    assert changes == [("v", "retyped", "STRING", "INT"), ("w", "removed", "DATE", None), ("x", "added", None, "STRING")]
    check_drift(changes, block=False)
    try:
        check_drift(changes, block=True)
        raise AssertionError("expected a block")
    except DriftBlockedError as exc:
        assert "w (removed)" in str(exc)
