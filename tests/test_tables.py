import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loadbay.operators.merge import SchemaConflictError
from loadbay.sinks import fs
from loadbay.sinks.tables import EmptyBatchError, KeyViolationError, TargetNameError, Warehouse


def table(spark, workdir):
    wh = Warehouse(spark, "file://" + workdir)
    return wh, wh.path_for("local", "bronze", "t")


def rows(frame):
    return sorted(tuple(r) for r in frame.collect())


def test_full_replaces_rows_and_schema(spark, workdir):
    wh, path = table(spark, workdir)
    wh.write_full(spark.createDataFrame([(1, "a", 1.0)], "k int, v string, x double"), path)
    wh.write_full(spark.createDataFrame([(2, "b")], "k int, v string"), path)
    out = wh.read(path)
    assert out.columns == ["k", "v"] and rows(out) == [(2, "b")]


def test_append_adds_and_widens(spark, workdir):
    wh, path = table(spark, workdir)
    wh.write_append(spark.createDataFrame([(1, "a")], "k int, v string"), path)
    wh.write_append(spark.createDataFrame([(1, "b", "w")], "k int, v string, w string"), path)
    out = wh.read(path)
    assert out.columns == ["k", "v", "w"]
    assert rows(out) == [(1, "a", None), (1, "b", "w")]


def test_append_widens_int_to_bigint_and_refuses_text_dates(spark, workdir):
    wh, path = table(spark, workdir)
    wh.write_full(spark.createDataFrame([(1, None)], "k int, d date"), path)
    wh.write_append(spark.createDataFrame([(2**40, None)], "k bigint, d date"), path)
    out = wh.read(path)
    assert dict(out.dtypes)["k"] == "bigint"
    assert rows(out.select("k")) == [(1,), (2**40,)]
    with pytest.raises(SchemaConflictError, match="column d"):
        wh.write_append(spark.createDataFrame([(3, "2025-01-01")], "k bigint, d string"), path)
    assert out.count() == 2


def test_upsert_null_overwrites_and_narrow_batch_keeps_columns(spark, workdir):
    wh, path = table(spark, workdir)
    wh.write_full(spark.createDataFrame([(1, "a", "w1"), (2, "b", "w2")], "k int, v string, w string"), path)
    r = wh.write_upsert(spark.createDataFrame([(1, None), (3, "c")], "k int, v string"), path, ["k"])
    assert rows(wh.read(path)) == [(1, None, "w1"), (2, "b", "w2"), (3, "c", None)]
    assert (r.rows_written, r.updated, r.inserted, r.target_before, r.target_after) == (2, 1, 1, 2, 3)


def test_upsert_adds_new_column(spark, workdir):
    wh, path = table(spark, workdir)
    wh.write_full(spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string"), path)
    wh.write_upsert(spark.createDataFrame([(2, "B", "e")], "k int, v string, email string"), path, ["k"])
    out = wh.read(path)
    assert out.columns == ["k", "v", "email"]
    assert rows(out) == [(1, "a", None), (2, "B", "e")]


def test_upsert_first_run_and_refusals(spark, workdir):
    wh, path = table(spark, workdir)
    wh.write_upsert(spark.createDataFrame([(1, "a")], "k int, v string"), path, ["k"])
    assert rows(wh.read(path)) == [(1, "a")]
    with pytest.raises(KeyViolationError):
        wh.write_upsert(spark.createDataFrame([(None, "a")], "k int, v string"), path, ["k"])
    with pytest.raises(KeyViolationError):
        wh.write_upsert(spark.createDataFrame([(1, "a"), (1, "b")], "k int, v string"), path, ["k"])
    assert rows(wh.read(path)) == [(1, "a")]


@settings(max_examples=8, deadline=None)
@given(
    st.dictionaries(st.integers(0, 20), st.text(max_size=3), max_size=8),
    st.dictionaries(st.integers(0, 20), st.one_of(st.none(), st.text(max_size=3)), max_size=8),
)
def test_upsert_matches_a_dictionary_and_is_idempotent(spark, old, new):
    import tempfile

    wh, path = table(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    wh.write_full(spark.createDataFrame(list(old.items()), "k int, v string"), path, allow_empty=True)
    batch = spark.createDataFrame(list(new.items()), "k int, v string")
    wh.write_upsert(batch, path, ["k"])
    expected = sorted({**old, **new}.items())
    assert rows(wh.read(path)) == expected
    wh.write_upsert(batch, path, ["k"])
    assert rows(wh.read(path)) == expected


def test_interrupted_swap_is_recovered_whole(spark, workdir):
    wh, path = table(spark, workdir)
    wh.write_full(spark.createDataFrame([(1, "old")], "k int, v string"), path)
    staging = wh._stage(spark.createDataFrame([(1, "new")], "k int, v string"), path)
    fs.rename(spark, path, path + ".__previous-stopped")
    assert not fs.exists(spark, path)
    assert rows(wh.read(path)) == [(1, "old")]
    assert fs.exists(spark, staging)


def test_failed_write_leaves_old_table(spark, workdir):
    wh, path = table(spark, workdir)
    wh.write_full(spark.createDataFrame([(1, "a")], "k int, v string"), path)
    bad = spark.createDataFrame([(1, "x")], "k int, v string").select("k", F.raise_error(F.lit("boom")).cast("string").alias("v"))
    with pytest.raises(Exception):
        wh.write_full(bad, path)
    assert rows(wh.read(path)) == [(1, "a")]


def test_partitioned_round_trip(spark, workdir):
    wh, path = table(spark, workdir)
    data = [(1, None, "007"), (2, "2025-01-02", "x"), (3, "2025-01-02", None)]
    frame = spark.createDataFrame(data, "k int, d string, s string").withColumn("d", F.col("d").cast("date"))
    wh.write_full(frame, path, partition_by=["d"])
    out = wh.read(path)
    assert out.columns == ["k", "d", "s"] and dict(out.dtypes)["d"] == "date"
    assert sorted(tuple(r) for r in out.collect()) == sorted(tuple(r) for r in frame.collect())
    parts = sorted(n for n in fs.list_names(spark, path) if n.startswith("d="))
    assert parts == ["d=2025-01-02", "d=__HIVE_DEFAULT_PARTITION__"]


def test_append_once_per_token(spark, workdir):
    wh, path = table(spark, workdir)
    frame = spark.createDataFrame([(1, "a"), (1, "a")], "k int, v string")
    assert wh.write_append_once(frame, path, "0001").rows_written == 2
    assert wh.write_append_once(frame, path, "0001") is None
    wh.write_append_once(frame, path, "0002")
    assert wh.read(path).count() == 4


def test_target_names(spark, workdir):
    wh = Warehouse(spark, "file://" + workdir)
    for name in ["local.bronze.", "local.bronze.../x", "local.bronze.a/b", "local.bronze", "a\\b.c.d"]:
        with pytest.raises(TargetNameError):
            wh.resolve(name)
    assert wh.resolve("local.bronze.t").endswith("/local.db/bronze/t")


def test_compact_keeps_rows_in_fewer_files(spark, workdir):
    wh, path = table(spark, workdir)
    for i in range(12):
        wh.write_append(spark.createDataFrame([(i, "e")], "k int, v string"), path)
    files_before, files_after = wh.compact(path)
    assert files_before >= 12 and files_after == 1
    assert rows(wh.read(path)) == [(i, "e") for i in range(12)]


def test_reader_between_the_renames_moves_nothing(spark, workdir):
    wh, path = table(spark, workdir)
    wh.write_full(spark.createDataFrame([(1, "old")], "k int, v string"), path)
    staging = wh._stage(spark.createDataFrame([(1, "new")], "k int, v string"), path)
    fs.rename(spark, path, path + ".__previous-00000000000000000001")
    assert wh.exists(path) and rows(wh.read(path)) == [(1, "old")]
    fs.rename(spark, staging, path)
    assert rows(wh.read(path)) == [(1, "new")]
    with pytest.raises(fs.FileSystemError):
        fs.rename(spark, path + ".__previous-00000000000000000001", path)


def test_recovery_restores_the_newest_copy(spark, workdir):
    wh, path = table(spark, workdir)
    for number, text in [(2, "v2"), (1, "v1")]:
        staging = wh._stage(spark.createDataFrame([(1, text)], "k int, v string"), path)
        fs.rename(spark, staging, f"{path}.__previous-{number:020d}")
    assert wh.recover(path) and rows(wh.read(path)) == [(1, "v2")]
    assert len(wh.leftovers(path)) == 1


def test_empty_full_batch_is_refused(spark, workdir):
    wh, path = table(spark, workdir)
    wh.write_full(spark.createDataFrame([(1, "a")], "k int, v string"), path)
    with pytest.raises(EmptyBatchError):
        wh.write_full(spark.createDataFrame([], "k int, v string"), path)
    assert rows(wh.read(path)) == [(1, "a")] and wh.leftovers(path) == []


def test_replays_add_nothing_after_compaction_and_streams_share_a_target(spark, workdir):
    wh, path = table(spark, workdir)
    for token in ["one-0", "one-1", "two-0"]:
        wh.write_append_once(spark.createDataFrame([(1, token)], "k int, v string"), path, token)
    wh.compact(path)
    assert wh.write_append_once(spark.createDataFrame([(1, "again")], "k int, v string"), path, "one-1") is None
    assert wh.write_append_once(spark.createDataFrame([(1, "next")], "k int, v string"), path, "two-1").rows_written == 1
    assert sorted(r.v for r in wh.read(path).collect()) == ["next", "one-0", "one-1", "two-0"]


def files_of(workdir):
    """Data files of the table by folder, with what tells one write from another."""
    import os

    found = {}
    for folder, _, names in os.walk(f"{workdir}/local.db/bronze/t"):
        found[os.path.basename(folder)] = {(n, os.stat(f"{folder}/{n}").st_mtime_ns) for n in names if n.endswith(".parquet")}
    return found


def test_partitioned_upsert_replaces_only_touched_partitions(spark, workdir):
    wh, path = table(spark, workdir)
    start = [(1, "a", "x y"), (2, "b", "x y"), (3, "c", "q=1/%"), (4, "d", None), (5, "e", "still")]
    wh.write_upsert(spark.createDataFrame(start, "k int, v string, p string"), path, ["k"], partition_by=["p"])
    old = files_of(workdir)
    # key 3 moves to another partition and leaves its own empty, key 6 opens one
    r = wh.write_upsert(spark.createDataFrame([(3, "C", None), (6, "f", "new"), (2, None, "x y")], "k int, v string, p string"), path, ["k"])
    assert rows(wh.read(path).where("p is not null")) == [(1, "a", "x y"), (2, None, "x y"), (5, "e", "still"), (6, "f", "new")]
    assert rows(wh.read(path).where("p is null").select("k", "v")) == [(3, "C"), (4, "d")]
    assert (r.updated, r.inserted, r.target_before, r.target_after) == (2, 1, 5, 6)
    new = files_of(workdir)
    assert new["p=still"] == old["p=still"] and new["p=x y"] != old["p=x y"]
    assert len([n for n in new if n.startswith("p=")]) == 4
    assert wh.leftovers(path) == []


def test_upsert_of_a_large_table_leaves_most_files(spark, workdir):
    wh = Warehouse(spark, "file://" + workdir, folder_bytes=2000)
    path = wh.path_for("local", "bronze", "t")
    made = spark.range(5000).selectExpr("cast(id as int) k", "uuid() v")
    wh.write_upsert(made, path, ["k"])
    old = files_of(workdir)
    r = wh.write_upsert(spark.createDataFrame([(7, "new"), (9000, "more")], "K int, v string"), path, ["K"])
    assert (r.updated, r.inserted, r.target_after) == (1, 1, 5001)
    assert wh.read(path).columns == ["k", "v"] and wh.read(path).count() == 5001
    assert wh.read(path).where("k = 7").first().v == "new"
    new = files_of(workdir)
    assert len(old) > 50 and sum(old[f] != new.get(f) for f in old) <= 2
    wh.write_append(spark.createDataFrame([(-1, "appended")], "k int, v string"), path)
    # a wider key type names other folders, so the table is laid out anew
    wh.write_upsert(spark.createDataFrame([(7, "wide"), (2**40, "big"), (-1, "found")], "k long, v string"), path, ["k"])
    assert rows(wh.read(path).where("k in (7, -1) or k > 9999")) == [(-1, "found"), (7, "wide"), (2**40, "big")]
    assert wh.read(path).count() == 5003


@pytest.mark.parametrize("steps", range(9))
def test_stopped_folder_swap_is_old_or_new(spark, workdir, monkeypatch, steps):
    wh, path = table(spark, workdir)
    old, new = [(1, "a", "p"), (2, "b", "q"), (3, "c", "r")], [(1, "A", "q"), (2, "b", "q"), (3, "C", "r")]
    wh.write_full(spark.createDataFrame(old, "k int, v string, p string"), path, ["p"])
    left, rename = [steps], fs.rename

    def stopping(spark, src, dst):
        if not left[0]:
            raise OSError("stopped")
        left[0] -= 1
        rename(spark, src, dst)

    monkeypatch.setattr(fs, "rename", stopping)
    try:
        wh.write_upsert(spark.createDataFrame([new[0], new[2]], "k int, v string, p string"), path, ["k"])
    except OSError:
        pass
    monkeypatch.setattr(fs, "rename", rename)
    expected = new if steps else old
    assert rows(wh.read(path)) == expected
    wh.recover(path)
    assert rows(wh.read(path)) == expected and wh.read(path).count() == 3


@pytest.mark.parametrize("first", [True, False])
@pytest.mark.parametrize("stop", ["rename", "write_text"])
def test_stopped_append_once_loses_nothing_on_replay(spark, workdir, monkeypatch, first, stop):
    wh, path = table(spark, workdir)
    if not first:
        wh.write_append_once(spark.createDataFrame([(1,)], "k int"), path, "s-0001")
    real = getattr(fs, stop)

    def stopped(*args):
        real(*args)
        raise OSError("stopped")

    monkeypatch.setattr(fs, stop, stopped)
    batch = spark.createDataFrame([(2, "new")], "k int, v string")
    with pytest.raises(OSError):
        wh.write_append_once(batch, path, "s-0002")
    monkeypatch.setattr(fs, stop, real)
    wh.write_append_once(batch, path, "s-0002")
    assert rows(wh.read(path)) == ([] if first else [(1, None)]) + [(2, "new")]
