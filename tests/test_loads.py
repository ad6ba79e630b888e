import datetime as dt

import pytest
from pyspark.sql import functions as F

from loadbay import control
from loadbay.audit import AUDIT_SCHEMA, AuditLog
from loadbay.plans.loads import BatchFailed, LoadSpec, Loader, backfill, run_batch
from loadbay.sinks.tables import Warehouse
from tests.conftest import write_file
from tests.test_control import config_rows


def setup(spark, workdir, configs):
    wh = Warehouse(spark, "file://" + workdir + "/wh")
    cfg_path = wh.path_for("local", "control", "load_configs")
    audit_path = wh.path_for("local", "control", "audit_log")
    wh.write_full(config_rows(spark, configs), cfg_path)
    wh.write_full(spark.createDataFrame([], AUDIT_SCHEMA), audit_path, allow_empty=True)
    loader = Loader(spark, wh, "file://" + workdir + "/landing", AuditLog(spark, wh, audit_path), cfg_path)
    return wh, loader, cfg_path


def spec_of(wh, cfg_path, cid):
    return LoadSpec.from_row(control.normalize(wh.read(cfg_path).where(F.col("config_id") == cid)).collect()[0])


def test_batch_carries_on_and_raises_with_results(spark, workdir):
    root = workdir + "/landing"
    write_file(root, "txn/2025-01-01/a.csv", "id,v,d\n1,a,2025-01-01\n1,b,2025-01-02\n,c,2025-01-03\n")
    configs = [
        {"config_id": 1, "source_type": "csv", "source_path": "txn", "primary_key": "id", "load_type": "incremental",
         "incremental_key_1": "d", "incremental_value_1": "2024-12-31", "target_table": "t1", "is_active": "Y"},
        {"config_id": 2, "source_type": "xml", "source_path": "txn", "target_table": "t2", "is_active": "Y"},
        {"config_id": 3, "source_type": "csv", "source_path": "txn", "load_type": "append", "target_table": "t3", "is_active": "Y"},
        {"config_id": 4, "source_type": "csv", "source_path": "txn", "target_table": "t4", "is_active": "N"},
    ]
    wh, loader, cfg_path = setup(spark, workdir, configs)
    with pytest.raises(BatchFailed) as info:
        run_batch(spark, loader, wh.read(cfg_path))
    assert info.value.failed_ids == [2]
    out = {r.config_id: tuple(r)[1:] for r in info.value.results.collect()}
    assert out == {1: ("success", 3, 1, 1, 1, "warning"), 2: ("failed", 0, 0, 0, 0, "failed"), 3: ("success", 3, 0, 0, 3, "passed")}
    events = sorted((r.config_id, r.status) for r in loader.audit.read().collect())
    assert events == [(1, "started"), (1, "success"), (2, "failed"), (2, "started"), (3, "started"), (3, "success")]
    assert spec_of(wh, cfg_path, 1).incremental_value_1 == "2025-01-02"
    assert [tuple(r) for r in wh.read_name("local.bronze.t1").collect()] == [(1, "b", dt.date(2025, 1, 2))]


def test_empty_batch_fails_and_keeps_target(spark, workdir):
    root = workdir + "/landing"
    write_file(root, "p/a.csv", "id,v\n1,a\n")
    configs = [{"config_id": 1, "source_type": "csv", "source_path": "p", "primary_key": "id", "target_table": "t"}]
    wh, loader, cfg_path = setup(spark, workdir, configs)
    assert loader.load(spec_of(wh, cfg_path, 1)).status == "success"
    write_file(root, "p/a.csv", "id,v\n,b\n")
    result = loader.load(spec_of(wh, cfg_path, 1))
    assert result.status == "failed" and "no row" in result.error_message
    assert [tuple(r) for r in wh.read_name("local.bronze.t").collect()] == [(1, "a")]
    failed = [r for r in loader.audit.read().collect() if r.status == "failed"][0]
    assert failed.validation_status == "failed" and failed.source_count == 0


def test_bad_configs_fail(spark, workdir):
    configs = [
        {"config_id": 1, "source_type": "csv", "source_path": "nothing", "target_table": "t"},
        {"config_id": 2, "source_type": "csv", "source_path": "p", "target_table": "../x"},
        {"config_id": 3, "source_type": "csv", "source_path": "p", "load_type": "incremental", "target_table": "y"},
    ]
    write_file(workdir + "/landing", "p/a.csv", "id\n1\n")
    wh, loader, cfg_path = setup(spark, workdir, configs)
    for cid in (1, 2, 3):
        assert loader.load(spec_of(wh, cfg_path, cid)).status == "failed"


def sequential_replay(spark, workdir, days):
    """Brute force: one load per date folder in turn."""
    configs = [{"config_id": 1, "source_type": "csv", "primary_key": "id", "load_type": "incremental",
                "incremental_key_1": "d", "incremental_value_1": "2025-01-05", "target_table": "t"}]
    wh, loader, cfg_path = setup(spark, workdir, configs)
    steps = []
    for day in days:
        spec = spec_of(wh, cfg_path, 1)
        spec.source_path = f"txn/{day}"
        r = loader.load(spec)
        steps.append((r.source_count, r.rejected_records, r.duplicate_records, r.inserted, r.updated, r.target_rows,
                      spec_of(wh, cfg_path, 1).incremental_value_1))
    return steps, sorted(tuple(r) for r in wh.read_name("local.bronze.t").collect())


DAYS = {
    "2025-01-01": "id,v,d\n1,a,2025-01-01\n2,b,2025-01-09\n2,c,2025-01-02\n,z,2025-01-03\n",
    "2025-01-02": "id,v,d\n3,d,2025-01-04\n1,e,\n",
    "2025-01-03": "id,v,d\n3,f,2025-01-06\n4,g,2025-01-05\n4,g,2025-01-05\n",
}


def test_backfill_equals_sequential_loads_and_resumes(spark, workdir):
    import os
    import tempfile

    seq_dir = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for root in (workdir, seq_dir):
        for day, text in DAYS.items():
            write_file(os.path.join(root, "landing"), f"txn/{day}/f.csv", text)
    expected_steps, expected_rows = sequential_replay(spark, seq_dir, sorted(DAYS))
    configs = [{"config_id": 1, "source_type": "csv", "source_path": "txn", "primary_key": "id", "load_type": "incremental",
                "incremental_key_1": "d", "incremental_value_1": "2025-01-05", "target_table": "t"}]
    wh, loader, cfg_path = setup(spark, workdir, configs)
    progress = wh.path_for("local", "control", "progress")
    first = backfill(loader, spec_of(wh, cfg_path, 1), progress, max_steps=1)
    assert first.count() == 1
    out = backfill(loader, spec_of(wh, cfg_path, 1), progress)
    got = [tuple(r)[3:] for r in out.orderBy("delivery_date").collect()]
    assert got == expected_steps
    assert sorted(tuple(r) for r in wh.read_name("local.bronze.t").collect()) == expected_rows
    assert spec_of(wh, cfg_path, 1).incremental_value_1 == expected_steps[-1][-1]


def test_two_column_cursor_is_stored(spark, workdir):
    write_file(workdir + "/landing", "txn/a.csv",
               "id,d,t\n1,2025-01-15,2025-01-15 10:00:00.000001\n2,2025-01-15,2025-01-15 23:00:00\n3,2025-01-14,2025-01-20 00:00:00\n")
    configs = [{"config_id": 1, "source_type": "csv", "source_path": "txn", "primary_key": "id", "load_type": "incremental",
                "incremental_key_1": "d", "incremental_value_1": "2025-01-01", "incremental_key_2": "t",
                "incremental_value_2": "2025-01-01 00:00:00", "target_table": "t"}]
    wh, loader, cfg_path = setup(spark, workdir, configs)
    assert loader.load(spec_of(wh, cfg_path, 1)).status == "success"
    spec = spec_of(wh, cfg_path, 1)
    assert (spec.incremental_value_1, spec.incremental_value_2) == ("2025-01-15", "2025-01-15 23:00:00.000000")


def test_drift_blocks_only_when_asked(spark, workdir):
    write_file(workdir + "/landing", "p/a.csv", "id,v,w\n1,a,x\n")
    configs = [{"config_id": 1, "source_type": "csv", "source_path": "p", "primary_key": "id", "load_type": "incremental",
                "target_table": "t"}]
    wh, loader, cfg_path = setup(spark, workdir, configs)
    assert loader.load(spec_of(wh, cfg_path, 1)).status == "success"
    write_file(workdir + "/landing", "p/a.csv", "id,v\n1,b\n")
    loader.block_drift = True
    blocked = loader.load(spec_of(wh, cfg_path, 1))
    assert blocked.status == "failed" and "w (removed)" in blocked.error_message
    loader.block_drift = False
    assert loader.load(spec_of(wh, cfg_path, 1)).status == "success"
    assert [tuple(r) for r in wh.read_name("local.bronze.t").collect()] == [(1, "b", "x")]


def test_explicit_schema_skips_inference(spark, workdir):
    from pyspark.sql import types as T

    write_file(workdir + "/landing", "p/a.csv", "v,id\n007,1\n")
    configs = [{"config_id": 1, "source_type": "csv", "source_path": "p", "primary_key": "id", "target_table": "t"}]
    wh, loader, cfg_path = setup(spark, workdir, configs)
    loader.schemas = {1: T.StructType([T.StructField("id", T.LongType()), T.StructField("v", T.StringType())])}
    assert loader.load(spec_of(wh, cfg_path, 1)).status == "success"
    out = wh.read_name("local.bronze.t")
    assert out.dtypes == [("id", "bigint"), ("v", "string")] and [tuple(r) for r in out.collect()] == [(1, "007")]


def test_loads_of_unchanged_files_infer_types_once(spark, workdir):
    write_file(workdir + "/landing", "p/a.csv", "id,v\n1,2\n")
    configs = [{"config_id": 1, "source_type": "csv", "source_path": "p", "primary_key": "id", "target_table": "t"}]
    wh, loader, cfg_path = setup(spark, workdir, configs)
    calls, plain = [], loader.known_types.get
    loader.known_types.get = lambda key, infer: plain(key, lambda: calls.append(key) or infer())
    for _ in range(2):
        assert loader.load(spec_of(wh, cfg_path, 1)).status == "success"
    assert len(calls) == 1
    write_file(workdir + "/landing", "p/a.csv", "id,v\n1,text\n")
    assert loader.load(spec_of(wh, cfg_path, 1)).status == "success"
    assert [tuple(r) for r in wh.read_name("local.bronze.t").collect()] == [(1, "text")]


def test_batch_loads_sharing_a_target_run_in_id_order(spark, workdir):
    write_file(workdir + "/landing", "a/x.csv", "id,v\n1,from-a\n")
    write_file(workdir + "/landing", "b/x.csv", "id,v\n1,from-b\n")
    configs = [
        {"config_id": 2, "source_type": "csv", "source_path": "b", "primary_key": "id", "target_table": "shared", "is_active": "Y"},
        {"config_id": 1, "source_type": "csv", "source_path": "a", "primary_key": "id", "target_table": "shared", "is_active": "Y"},
        {"config_id": 3, "source_type": "csv", "source_path": "a", "primary_key": "id", "target_table": "other", "is_active": "Y"},
    ]
    wh, loader, cfg_path = setup(spark, workdir, configs)
    out = run_batch(spark, loader, wh.read(cfg_path), parallel=3)
    assert [r.config_id for r in out.collect()] == [1, 2, 3]
    assert [tuple(r) for r in wh.read_name("local.bronze.shared").collect()] == [(1, "from-b")]
