"""Marks of many configs at once, appended events, late events and rows with maps."""

import datetime as dt

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from loadbay import audit as A
from loadbay import control
from loadbay.functions.columns import ARRIVAL
from loadbay.operators.quality import reject_null_keys, validate
from loadbay.plans import config_reports, landing_reports
from loadbay.plans.loads import LoadSpec, Loader
from loadbay.sinks.tables import Warehouse

D = dt.date


@pytest.fixture
def tables(spark, workdir):
    """Two folders, of which one is loaded by two keys; made up for the test."""
    def save(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{workdir}/{name}.parquet")

    save("landing_files", [("a/1", "a", D(2025, 1, 1), "txn_id,txn_date", ","), ("a/2", "a", D(2025, 3, 1), "txn_id,txn_date,channel", ","),
                           ("b/1", "b", D(2025, 1, 1), "txn_id", ",")],
         "file_path string, source_path string, delivery_date date, header_line string, delimiter string")
    # key 1 is re-delivered with an older date; the newest date of all sits on a line without a key
    save("txn_feed", [("a/1", 1, 1, "x", D(2025, 9, 1)), ("a/1", 2, 2, None, D(2025, 5, 1)), ("a/2", 1, 1, "x", D(2025, 2, 1)),
                      ("a/2", 2, None, "x", D(2025, 12, 1)), ("b/1", 1, None, "x", D(2025, 4, 1))],
         "file_path string, line_no long, txn_id long, account_no string, txn_date date")
    save("customer_feed", [], "file_path string, line_no long, customer_id long, updated_at timestamp")
    save("product_feed", [], "file_path string, line_no long, product_id string")

    def config(number, folder, key, stored, target="t", mark="txn_date"):
        given = dict(config_id=number, source_path=folder, primary_key=key, incremental_value_1=stored, target_table=target,
                     load_type="Incremental", incremental_key_1=mark, updated_at=dt.datetime(2025, 1, 1))
        return tuple(given.get(f.name) for f in control.CONFIG_SCHEMA.fields)

    save("load_configs", [config(1, "a", "txn_id", "2024-12-31"), config(2, "a", "txn_id, account_no", "null"), config(3, "b", "txn_id", "2025-01-01"),
                          config(4, "a", "txn_id", "2026-01-01"), config(None, "a", "TXN_ID", None), config(6, "a", "txn_id", "9", mark="none"),
                          config(7, "gone", "txn_id", "2025-01-01")], control.CONFIG_SCHEMA)
    return workdir


def test_marks_come_from_the_rows_that_validation_keeps(spark, tables):
    got = {r.config_id: r.batch_max for r in config_reports.watermark_max(spark, tables).collect()}
    assert got == {0: "2025-05-01", 1: "2025-05-01", 2: "2025-02-01", 3: None, 4: "2025-05-01"}


def test_stored_marks_never_fall_and_date_their_change(spark, tables):
    wh = Warehouse(spark, "file://" + tables + "/wh")
    path = wh.path_for("local", "control", "load_configs")
    wh.write_full(config_reports.configs(spark, tables), path)
    config_reports.store_maxima(wh, path, config_reports.batch_maxima(spark, tables))
    rows = wh.read(path).collect()
    assert {r.config_id: r.incremental_value_1 for r in rows} == {
        1: "2025-05-01", 2: "2025-02-01", 3: "2025-01-01", 4: "2026-01-01", None: "2025-05-01", 6: "9", 7: "2025-01-01"}
    assert {r.config_id for r in rows if r.updated_at.year > 2025} == {1, 2, None}


def test_added_columns_are_reported_per_folder(spark, tables):
    found = landing_reports.drift_between(spark, tables, D(2025, 2, 28), new_after=D(2025, 2, 28)).collect()
    assert [(r.source_path, r.column_name, r.change) for r in found] == [("a", "channel", "added")]


def test_dropped_keys_are_counted(spark, tables):
    dropped = Observation("dropped")
    lines = spark.read.parquet(tables + "/txn_feed.parquet")
    assert reject_null_keys(lines, ["txn_id"], dropped).count() == 3
    assert dropped.get == {"null_keys": 2}


def event(run, status, end=None):
    start = dt.datetime(2025, 1, 1, 10)
    return A.event_row(run_id=run, batch_id="b", config_id=1, status=status, start_time=start, end_time=end and start + dt.timedelta(seconds=end))


def test_appended_events_leave_earlier_ones(spark, workdir):
    wh = Warehouse(spark, "file://" + workdir + "/wh")
    log = A.AuditLog(spark, wh, wh.path_for("l", "c", "audit"))
    log.append(event("r1", "started"))
    before = log.read().collect()
    log.append_events(A.events_frame(spark, [event("r1", "success", 5)]).drop("audit_id", "batch_date", "execution_seconds"))
    after = log.read().orderBy(F.desc("start_time"), "status").collect()
    assert after[0] == before[0] and after[1].execution_seconds == 5.0
    assert after[1].audit_id not in (None, after[0].audit_id)


def test_keyed_load_of_rows_with_maps(spark, workdir):
    rows = spark.sql("select * from values (1, map('a', 1), named_struct('m', map(1, 2))), (1, map('b', 2), null), (null, null, null), (2, null, null) as t(k, m, s)")
    checked = validate(rows.coalesce(1).withColumn(ARRIVAL, F.monotonically_increasing_id()), ["k"])
    assert sorted((r.k, r.m) for r in checked.rows.collect()) == [(1, {"b": 2}), (2, None)]
    assert checked.counts() == {"source_count": 4, "rejected_records": 1, "duplicate_records": 1, "final_count": 2}

    wh = Warehouse(spark, "file://" + workdir + "/wh")
    spec = LoadSpec(config_id=1, source_type="parquet", source_path="in", primary_key="k", load_type="incremental", target_table="t")
    loader = Loader(spark, wh, "file://" + workdir, keep_dropped=True, order_by={1: ["n"]})
    for n, value in enumerate(("old", "new")):
        batch = spark.createDataFrame([(1, n, {"v": value}), (10 + n, n, {})], "k long, n int, m map<string,string>")
        batch.write.mode("overwrite").parquet(workdir + "/in")
        result = loader.load(spec)
        assert result.status == "success", result.error_message
    got = {r.k: r.m for r in wh.read_name("local.bronze.t").collect()}
    assert got == {1: {"v": "new"}, 10: {}, 11: {}}
