"""What loads keep beside their target: dropped lines, schema drift, versions and replay counts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loadbay.operators.quality import dropped_lines
from loadbay.plans.loads import backfill
from tests.conftest import write_file
from tests.test_loads import DAYS, setup, spec_of


def test_dropped_lines_name_the_kept_one(spark):
    rare = [(10 + i % 1500, f"v{i}", i) for i in range(3000)]
    rows = [(1, "same", -i) for i in range(1, 2001)] + rare + [(None, "x", 9000), (None, "x", 9000)]
    frame = spark.createDataFrame(rows, "k int, v string, n int").repartition(6)
    found = dropped_lines(frame, ["k"], F.col("n"), ["v"]).collect()
    replaced = {(r.k, r.n): (r.kept_place, r.same_values) for r in found if r.reason == "replaced"}
    expected = {(1, -i): (-1, True) for i in range(2, 2001)} | {(k, n): (n + 1500, False) for k, _, n in rare if n < 1500}
    assert replaced == expected
    assert [(r.k, r.n, r.kept_place) for r in found if r.reason == "null_key"] == [(None, 9000, None)] * 2
    assert len(found) == len(expected) + 2


def test_load_stores_dropped_lines_and_drift(spark, workdir):
    configs = [{"config_id": 1, "source_type": "csv", "source_path": "p", "primary_key": "id", "load_type": "incremental",
                "incremental_key_1": "D", "incremental_value_1": "2024-12-31", "target_table": "t"}]
    wh, loader, cfg_path = setup(spark, workdir, configs)
    loader.keep_dropped = True
    write_file(workdir + "/landing", "p/a.csv", "id,d,v\n1,2025-01-01,a\n1,2025-01-02,b\n,2025-01-03,c\n")
    assert loader.load(spec_of(wh, cfg_path, 1)).status == "success"
    lines = wh.read_name("local.bronze.t_dropped").orderBy("reason").collect()
    assert [(r.reason, r.same_values, r.line["v"]) for r in lines] == [("null_key", None, "c"), ("replaced", False, "a")]
    assert spec_of(wh, cfg_path, 1).incremental_value_1 == "2025-01-02"  # the mark column is spelled in another case
    write_file(workdir + "/landing", "p/a.csv", "id,d,w\n1,2025-01-04,x\n")
    second = loader.load(spec_of(wh, cfg_path, 1))
    assert second.status == "success"
    drift = wh.read(loader.audit.drift_path).where(F.col("run_id") == second.run_id)
    assert sorted((r.target_table, r.column_name, r.change) for r in drift.collect()) == [("local.bronze.t", "v", "removed"), ("local.bronze.t", "w", "added")]


def test_replay_stopped_before_its_record_reports_the_same_counts(spark, workdir, monkeypatch):
    for day, text in DAYS.items():
        write_file(workdir + "/landing", f"txn/{day}/f.csv", text)
    base = {"source_type": "csv", "source_path": "txn", "primary_key": "id", "load_type": "incremental", "incremental_key_1": "d",
            "incremental_value_1": "2025-01-05"}
    wh, loader, cfg_path = setup(spark, workdir, [{"config_id": 1, "target_table": "a", **base}, {"config_id": 2, "target_table": "b", **base}])
    paths = {cid: wh.path_for("local", "control", f"progress_{cid}") for cid in (1, 2)}
    whole = backfill(loader, spec_of(wh, cfg_path, 1), paths[1]).drop("config_id", "target_table")
    append = wh.write_append

    def stopped(frame, path, *args, **named):
        if path == paths[2]:
            raise InterruptedError("stopped before the record")
        return append(frame, path, *args, **named)

    with monkeypatch.context() as patch:
        patch.setattr(wh, "write_append", stopped)
        with pytest.raises(InterruptedError):
            backfill(loader, spec_of(wh, cfg_path, 2), paths[2], max_steps=2)
    backfill(loader, spec_of(wh, cfg_path, 2), paths[2])
    resumed = backfill(loader, spec_of(wh, cfg_path, 2), paths[2]).drop("config_id", "target_table")
    assert sorted(map(tuple, resumed.collect())) == sorted(map(tuple, whole.collect()))
