"""Plan shapes: where shuffles happen, that filters reach scans, and that no Python UDF runs per row."""

from pyspark.sql import functions as F

from loadbay.functions.columns import ARRIVAL
from loadbay.operators.merge import upsert_rows
from loadbay.operators.quality import keep_last, reject_null_keys
from loadbay.sources.csv import read_csv
from tests.conftest import write_file


def plan(frame):
    return frame._jdf.queryExecution().executedPlan().toString()


def test_dedupe_shuffles_once_with_a_group_limit(spark, workdir):
    frame = spark.range(1000).select((F.col("id") % 7).alias("k"), F.col("id").alias("v"))
    frame = frame.withColumn(ARRIVAL, F.struct(F.col("v")))
    p = plan(keep_last(reject_null_keys(frame, ["k"]), ["k"]))
    assert p.count("Exchange hashpartitioning") == 1
    assert "WindowGroupLimit" in p


def test_csv_load_plan_has_no_python_udf(spark, workdir):
    write_file(workdir, "f/a.csv", "k,v\n1,a\n")
    frame = keep_last(read_csv(spark, workdir + "/f").frame, ["k"])
    p = plan(frame)
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_small_batch_keys_are_broadcast_in_an_upsert(spark, workdir):
    target_path = workdir + "/t"
    spark.range(100000).select(F.col("id").alias("k"), F.lit("x").alias("v")).write.parquet(target_path)
    batch_path = workdir + "/b"
    spark.range(10).select(F.col("id").alias("k"), F.lit("y").alias("v")).write.parquet(batch_path)
    merge = upsert_rows(spark.read.parquet(target_path), spark.read.parquet(batch_path), ["k"])
    p = plan(merge.frame)
    assert "BroadcastHashJoin" in p and "LeftAnti" in p


def test_validation_shuffles_once_after_a_map_side_fold(spark):
    from loadbay.operators.quality import validate

    frame = spark.range(1000).select((F.col("id") % 7).alias("k"), F.col("id").alias("v"))
    frame = frame.withColumn(ARRIVAL, F.struct(F.col("v")))
    p = plan(validate(frame, ["k"]).rows)
    assert p.count("Exchange hashpartitioning") == 1
    assert "partial_count" in p and "partial_max" in p
