import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadbay.operators import watermark as wm


def later(spark, stored, new, dtype):
    frame = spark.createDataFrame([(stored, new)], "s string, n string")
    return frame.select(wm.later_mark(F.col("s"), F.col("n"), dtype)).collect()[0][0]


def test_mark_never_falls_and_compares_typed(spark):
    assert later(spark, "9", "10", T.LongType()) == "10"
    assert later(spark, "10", "9", T.LongType()) == "10"
    assert later(spark, None, "0", T.LongType()) == "0"
    assert later(spark, "null", "2025-01-02", T.DateType()) == "2025-01-02"
    assert later(spark, "9", "2025-01-02", T.DateType()) == "2025-01-02"
    assert later(spark, "2025-03-01", "2025-01-02", T.DateType()) == "2025-03-01"
    ts = T.TimestampType()
    assert later(spark, "2025-01-01 00:00:00.000001", "2025-01-01 00:00:00.000002", ts) == "2025-01-01 00:00:00.000002"


def test_batch_max_text(spark):
    frame = spark.createDataFrame([(dt.date(2025, 1, 2), dt.datetime(2025, 1, 1, 1, 2, 3, 5)), (None, None)], "d date, t timestamp")
    assert frame.select(wm.batch_max(frame, "d"), wm.batch_max(frame, "t")).collect()[0] == ("2025-01-02", "2025-01-01 01:02:03.000005")


def test_since_one_and_two_columns(spark):
    data = [(None, None), (dt.date(2025, 1, 14), None), (dt.date(2025, 1, 15), None),
            (dt.date(2025, 1, 15), dt.datetime(2025, 1, 15, 23, 59, 59, 999999)),
            (dt.date(2025, 1, 15), dt.datetime(2025, 1, 16)), (dt.date(2025, 1, 16), dt.datetime(2025, 1, 1))]
    frame = spark.createDataFrame(data, "d date, t timestamp")
    one = wm.since(frame, ["d"], ["2025-01-15"]).collect()
    assert sorted((r.d is None, r.d) for r in one) == [(False, dt.date(2025, 1, 16)), (True, None)]
    two = wm.since(frame, ["d", "t"], ["2025-01-15", "2025-01-15 23:59:59.999999"]).collect()
    assert len(two) == 4
    assert wm.since(frame, ["d"], ["not a date"]).count() == len(data)


def test_since_reaches_the_parquet_scan(spark, workdir):
    path = workdir + "/p"
    spark.createDataFrame([(dt.date(2025, 1, 1), 1)], "d date, v int").write.parquet(path)
    frame = spark.read.parquet(path)
    plan = wm.since(frame, ["d"], ["2024-12-31"])._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "GreaterThan(d" in plan


def test_rows_without_the_mark_column_pass(spark):
    frame = spark.createDataFrame([(1,), (2,)], "k int")
    assert wm.since(frame, ["d"], ["2025-01-01"]).count() == 2


def test_a_cursor_is_compared_as_a_pair(spark):
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    from loadbay.operators.watermark import later_cursor

    cases = [
        (("2025-01-15", "9"), ("2025-01-16", "1"), True),
        (("2025-01-15", "9"), ("2025-01-15", "10"), True),
        (("2025-01-15", "9"), ("2025-01-15", "9"), False),
        (("2025-01-15", "9"), ("2025-01-14", "10"), False),
        ((None, None), ("2025-01-14", None), True),
        (("2025-01-15", "null"), ("2025-01-15", "1"), True),
    ]
    for old, new, expected in cases:
        later = later_cursor([F.lit(x).cast("string") for x in old], [F.lit(x).cast("string") for x in new], [T.DateType(), T.LongType()])
        assert spark.range(1).select(later).first()[0] is expected
