import datetime as dt

import pytest

from loadbay import control
from loadbay.audit import AUDIT_SCHEMA
from loadbay.sinks.tables import Warehouse


def config_rows(spark, rows):
    names = [f.name for f in control.CONFIG_SCHEMA.fields]
    full = []
    for r in rows:
        d = {n: None for n in names}
        d.update(r)
        full.append(tuple(d[n] for n in names))
    return spark.createDataFrame(full, control.CONFIG_SCHEMA)


def test_normalize_defaults_and_case(spark):
    cfg = config_rows(spark, [
        {"config_id": 1, "source_type": "CSV", "load_type": "Incremental", "delimiter": "null", "header_flag": "NULL",
         "target_catalog": "null", "num_partitions": 0, "target_table": "t ", "primary_key": "null"},
        {"config_id": None, "ingestion_type": "BATCH"},
    ])
    out = {r["config_id"]: r for r in control.normalize(cfg).collect()}
    a = out[1]
    assert (a.source_type, a.load_type, a.delimiter, a.header_flag, a.target_catalog, a.num_partitions) == (
        "csv", "incremental", ",", "true", "local", 1)
    assert a.target_table == "t " and a.primary_key is None and a.is_active == "Y"
    b = out[0]
    assert (b.source_type, b.load_type, b.ingestion_type, b.target_schema, b.target_table) == ("", "full", "batch", "bronze", "")


def test_active_uses_raw_flag_in_id_order(spark):
    cfg = config_rows(spark, [
        {"config_id": 3, "is_active": "Y"}, {"config_id": 1, "is_active": "Y"}, {"config_id": 2, "is_active": "y"},
        {"config_id": 4, "is_active": None}, {"config_id": 5, "is_active": "Y "}, {"config_id": 6, "is_active": "N"},
    ])
    assert [r.config_id for r in control.active(cfg).collect()] == [1, 3]


def test_lookup(spark):
    cfg = config_rows(spark, [{"config_id": 1, "is_active": None}, {"config_id": 2}, {"config_id": 2}])
    assert control.lookup(cfg, 1).collect()[0].is_active == "Y"
    with pytest.raises(control.ConfigLookupError):
        control.lookup(cfg, 9)
    with pytest.raises(control.ConfigLookupError):
        control.lookup(cfg, 2)


def test_problems(spark):
    cfg = config_rows(spark, [
        {"config_id": 1, "source_type": "csv", "source_path": "p", "target_table": "ok", "load_type": "full"},
        {"config_id": 2, "source_type": "xml", "target_table": "", "load_type": "upsert"},
        {"config_id": 2, "source_type": "csv", "source_path": "none", "target_table": "../x", "load_type": "incremental"},
    ])
    folders = spark.createDataFrame([("p",)], "source_path string")
    out = sorted((r.config_id, r.target_table, r.problems) for r in control.problems(cfg, folders).collect())
    assert out == [
        (2, "", ["duplicate_id", "empty_target", "unknown_load_type", "unknown_source_type"]),
        (2, "../x", ["duplicate_id", "missing_folder", "missing_key", "unsafe_target"]),
    ]


def test_seed_twice_changes_nothing(spark, workdir):
    wh = Warehouse(spark, "file://" + workdir)
    cfg_path, audit_path = wh.path_for("l", "c", "configs"), wh.path_for("l", "c", "audit")
    seed = config_rows(spark, [{"config_id": 1, "load_type": "null", "created_at": dt.datetime(2025, 1, 1)}, {"config_id": 1}])
    control.seed(spark, cfg_path, audit_path, seed, wh)
    out = control.seed(spark, cfg_path, audit_path, seed, wh)
    assert sorted((r.config_id, r.load_type or "") for r in out.collect()) == [(1, ""), (1, "null")]
    audit = wh.read(audit_path)
    assert audit.count() == 0 and [f.name for f in audit.schema.fields] == [f.name for f in AUDIT_SCHEMA.fields]
