import datetime as dt
import json
import os
import uuid

import pytest
from pyspark.sql import types as T

from loadbay.plans.loads import LoadSpec, Loader
from loadbay.sinks.tables import Warehouse
from loadbay.sources.api import read_api
from loadbay.sources.files import read_json
from loadbay.sources.jdbc import exact_text, read_jdbc
from tests.conftest import write_file


def derby_table(spark, rows):
    url = f"jdbc:derby:memory:t{uuid.uuid4().hex};create=true"
    conn = spark.sparkContext._jvm.java.sql.DriverManager.getConnection(url)
    try:
        st = conn.createStatement()
        st.execute('CREATE TABLE branches ("branch_id" BIGINT, "segment" VARCHAR(100))')
        for bid, seg in rows:
            st.execute(f"INSERT INTO branches VALUES ({'NULL' if bid is None else bid}, '{seg}')")
    finally:
        conn.close()
    return url


def test_jdbc_ranges_read_each_row_once_with_pushdown(spark):
    data = [(None, "corporate"), (1, "corporate"), (1, "corporate"), (5, "retail"), (40, "corporate"), (99, "corporate ")]
    url = derby_table(spark, data)
    for n in (1, 3, 8):
        frame = read_jdbc(spark, url, "branches", "branch_id", n, where=exact_text("segment", "corporate"))
        assert sorted((r[0] is None, r[0]) for r in frame.collect()) == [(False, 1), (False, 1), (False, 40), (True, None)]
    plan = frame._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "StringStartsWith(segment,corporate)" in plan


def test_loader_reads_jdbc_with_connection_details(spark, workdir):
    url = derby_table(spark, [(1, "a"), (2, "b"), (None, "c")])
    wh = Warehouse(spark, "file://" + workdir)
    spec = LoadSpec(config_id=25, source_type="jdbc", source_table="branches", datasource="erp", primary_key="branch_id",
                    partition_column="branch_id", num_partitions=8, target_table="branches")
    loader = Loader(spark, wh, "file:///nowhere", connections={"erp": {"url": url}}, order_by={25: ["segment"]})
    result = loader.load(spec)
    assert result.status == "success" and result.rejected_records == 1
    assert sorted(tuple(r) for r in wh.read_name("local.bronze.branches").collect()) == [(1, "a"), (2, "b")]
    missing = Loader(spark, wh, "file:///nowhere").load(spec)
    assert missing.status == "failed" and "connection" in missing.error_message


ITEM = T.StructType([T.StructField("id", T.LongType()), T.StructField("d", T.DateType()), T.StructField("t", T.StringType())])


def test_api_pages_fetched_once_each(spark, workdir):
    for page in range(1, 4):
        with open(os.path.join(workdir, f"p{page}.json"), "w") as fh:
            json.dump({"items": [{"id": page * 10 + i, "d": "2025-01-02", "t": "null"} for i in range(page)]}, fh)
    frame = read_api(spark, "file://" + workdir + "/p{page}.json", 3, ITEM, pages_per_partition=2)
    got = sorted((r.page, r.id, r.d, r.t) for r in frame.collect())
    assert got == [(1, 10, dt.date(2025, 1, 2), "null"), (2, 20, dt.date(2025, 1, 2), "null"), (2, 21, dt.date(2025, 1, 2), "null"),
                   (3, 30, dt.date(2025, 1, 2), "null"), (3, 31, dt.date(2025, 1, 2), "null"), (3, 32, dt.date(2025, 1, 2), "null")]
    with pytest.raises(Exception, match="page 4"):
        read_api(spark, "file://" + workdir + "/p{page}.json", 4, ITEM).collect()


def test_json_keeps_nesting_and_text(spark, workdir):
    write_file(workdir, "j/a.json", '{"id": 1, "p": {"n": "null"}}\n{"id": 2, "p": {}}\n{"id": 2, "p": {}}\n')
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("p", T.StructType([T.StructField("n", T.StringType())]))])
    frame = read_json(spark, workdir + "/j", schema)
    assert sorted((r.id, r.p.n) for r in frame.collect()) == [(1, "null"), (2, None), (2, None)]
