import pytest
from pyspark.sql import types as T

from loadbay.functions.columns import ARRIVAL
from loadbay.sources import csv
from loadbay.sources.csv import (
    LINE, CsvDialect, KnownTypes, SourceMissingError, read_csv, spans_lines, with_line_numbers,
)
from tests.conftest import write_file


def rows(frame, *cols):
    return sorted(tuple(r) for r in frame.select(*cols).collect())


def test_null_token_and_quoted_empty(spark, workdir):
    write_file(workdir, "f/a.csv", 'k,v\n1,null\n2,NULL\n3,\n4,""\n5," x "\n')
    frame = read_csv(spark, workdir + "/f").frame
    assert rows(frame, "k", "v") == [(1, None), (2, "NULL"), (3, None), (4, ""), (5, " x ")]


def test_quoted_value_with_quotes_comma_newline(spark, workdir):
    write_file(workdir, "f/a.csv", 'k,v\n1,"say ""hi"", then\r\nbye \\ end"\n2,plain\n')
    frame = read_csv(spark, workdir + "/f").frame
    assert rows(frame, "k", "v") == [(1, 'say "hi", then\r\nbye \\ end'), (2, "plain")]


def test_files_read_by_their_own_headers(spark, workdir):
    write_file(workdir, "f/d1/a.csv", "k,v\n1,a\n")
    write_file(workdir, "f/d2/b.csv", "v,k,w\nb,2,x\n")
    frame = read_csv(spark, workdir + "/f").frame
    assert rows(frame, "k", "v", "w") == [(1, "a", None), (2, "b", "x")]


def test_headerless_positional_names_and_delimiter(spark, workdir):
    write_file(workdir, "f/a.csv", '1;"a;b";2025-01-02\n2;c;2025-01-03\n')
    frame = read_csv(spark, workdir + "/f", CsvDialect(delimiter=";", header=False)).frame
    assert [c for c in frame.columns if not c.startswith("__")] == ["_c0", "_c1", "_c2"]
    assert rows(frame, "_c0", "_c1") == [(1, "a;b"), (2, "c")]


def test_inference_off_keeps_text(spark, workdir):
    write_file(workdir, "f/a.csv", "k,x\n007,1.50\n")
    frame = read_csv(spark, workdir + "/f", CsvDialect(infer_schema=False)).frame
    assert rows(frame, "k", "x") == [("007", "1.50")]


def test_permissive_pads_and_cuts(spark, workdir):
    write_file(workdir, "f/a.csv", "k,v,w\n1,a\n2,b,c,d\n3,e,f\n")
    frame = read_csv(spark, workdir + "/f").frame
    assert rows(frame, "k", "v", "w") == [(1, "a", None), (2, "b", "c"), (3, "e", "f")]


SCHEMA = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType()), T.StructField("n", T.IntegerType())])


def test_strict_drop_counts_malformed(spark, workdir):
    write_file(workdir, "f/a.csv", "k,v,n\n1,a,1\n2,b\n3,c,x\n4,d,4,extra\n5,e,5\n")
    read = read_csv(spark, workdir + "/f", schema=SCHEMA, on_malformed="drop")
    assert rows(read.frame, "k", "v", "n") == [(1, "a", 1), (5, "e", 5)]
    assert read.malformed_count() == 3


def test_strict_drop_counts_even_when_few_columns_used(spark, workdir):
    write_file(workdir, "f/a.csv", "k,v,n\n1,a,1\n2,b\n3,c,x\n")
    read = read_csv(spark, workdir + "/f", schema=SCHEMA, on_malformed="drop")
    assert read.frame.select("k").count() == 1
    assert read.malformed_count() == 2


def test_strict_keep_and_fail(spark, workdir):
    write_file(workdir, "f/a.csv", "k,v,n\n1,a,1\n2,b\n")
    kept = read_csv(spark, workdir + "/f", schema=SCHEMA, on_malformed="keep").frame
    assert rows(kept, "k", "_malformed") == [(1, None), (2, "2,b")]
    failing = read_csv(spark, workdir + "/f", schema=SCHEMA, on_malformed="fail").frame
    with pytest.raises(Exception, match="malformed CSV line"):
        failing.collect()


def test_schema_matches_by_header_name(spark, workdir):
    write_file(workdir, "f/a.csv", "n,k,v\n7,1,a\n")
    frame = read_csv(spark, workdir + "/f", schema=SCHEMA).frame
    assert rows(frame, "k", "v", "n") == [(1, "a", 7)]


def test_missing_or_empty_source(spark, workdir):
    with pytest.raises(SourceMissingError):
        read_csv(spark, None)
    with pytest.raises(SourceMissingError):
        read_csv(spark, workdir + "/absent")
    write_file(workdir, "h/a.csv", "k,v\n")
    assert read_csv(spark, workdir + "/h").frame.count() == 0


def test_arrival_order_and_line_numbers(spark, workdir):
    write_file(workdir, "f/2025-01-01/a.csv", "k\n" + "".join(f"{i}\n" for i in range(5)))
    write_file(workdir, "f/2025-01-02/a.csv", "k\n" + "".join(f"{i}\n" for i in range(3)))
    frame = with_line_numbers(read_csv(spark, workdir + "/f").frame)
    got = sorted((r[0].split("/")[-2], r[1], r[2]) for r in frame.select(f"{ARRIVAL}.file", LINE, "k").collect())
    assert got == [("2025-01-01", i + 1, i) for i in range(5)] + [("2025-01-02", i + 1, i) for i in range(3)]


def test_disputed_type_keeps_the_text(spark, workdir):
    write_file(workdir, "f/a.csv", "k,v\n007,1\n")
    write_file(workdir, "f/b.csv", "v,k\n2.5,x1\n")
    frame = read_csv(spark, workdir + "/f").frame
    assert rows(frame, "k", "v") == [("007", 1.0), ("x1", 2.5)]


def test_file_names_with_blanks_and_signs(spark, workdir):
    write_file(workdir, "f/day 1/a b+c.csv", "k,v\n1,a\n")
    assert rows(read_csv(spark, workdir + "/f").frame, "k", "v") == [(1, "a")]


def test_line_breaks_inside_quotes_are_found(spark, workdir):
    write_file(workdir, "plain/a.csv", 'k,v\r\n1,"say ""hi"""\r\n2,""\r\n')
    write_file(workdir, "lf/a.csv", 'k,v\n1,"a\nb"\n')
    write_file(workdir, "cr/a.csv", 'k,v\n1,"a\rb"\n')
    write_file(workdir, "slash/a.csv", 'k,v\n1,"a\\"\nb"\n')
    found = {f: spans_lines(spark, f"{workdir}/{f}") for f in ("plain", "lf", "cr")}
    assert found == {"plain": False, "lf": True, "cr": True}
    assert spans_lines(spark, workdir + "/slash", CsvDialect(escape="\\"))
    for folder, values in (("plain", ['say "hi"', ""]), ("lf", ["a\nb"])):
        frame = read_csv(spark, f"{workdir}/{folder}", CsvDialect(multiline=None)).frame
        assert [r.v for r in frame.orderBy("k").collect()] == values


def test_large_file_without_line_breaks_is_split(spark, workdir):
    write_file(workdir, "f/a.csv", "k,v\n" + "".join(f'{i},"value {i}"\n' for i in range(50_000)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    try:
        frame = read_csv(spark, workdir + "/f", CsvDialect(multiline=None, infer_schema=False)).frame
        assert frame.count() == 50_000
        assert frame.rdd.getNumPartitions() > 3
        assert read_csv(spark, workdir + "/f", CsvDialect(infer_schema=False)).frame.rdd.getNumPartitions() == 1
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_named_files_are_listed_in_few_tasks(spark, workdir):
    bound = 4 * spark.sparkContext.defaultParallelism
    for i in range(bound + 5):
        write_file(workdir, f"s/{i:04d}.csv", f"id\n{i}\n")
    spark.sparkContext.setJobGroup(workdir, "listing")
    try:
        assert read_csv(spark, workdir + "/s").frame.count() == bound + 5
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [s for j in tracker.getJobIdsForGroup(workdir) for s in tracker.getJobInfo(j).stageIds]
    assert stages and max(info.numTasks for s in stages if (info := tracker.getStageInfo(s))) <= bound


def test_reads_share_types_of_unchanged_files_only(spark, workdir):
    known, calls = KnownTypes(), []
    plain = known.get
    known.get = lambda key, infer: plain(key, lambda: calls.append(key) or infer())
    write_file(workdir, "s/a.csv", "id,v\n1,2\n")
    for _ in range(2):
        frame = read_csv(spark, workdir + "/s", known_types=known).frame
        assert [t for _, t in frame.dtypes[:2]] == ["int", "int"] and frame.select("id", "v").collect() == [(1, 2)]
    assert len(calls) == 1
    write_file(workdir, "s/a.csv", "id,v\n1,2.5\n")
    assert read_csv(spark, workdir + "/s", known_types=known).frame.select("v").collect() == [(2.5,)]
    assert len(calls) == 2


@pytest.mark.parametrize("header", [True, False])
def test_types_of_many_files_come_from_an_ordinary_scan(spark, workdir, monkeypatch, header):
    lines = [
        '1;2.5;2025-01-02;2025-01-02 03:04:05.123456;"a;""b""\r\nc\\";true;007;null;null;""',
        '5000000000;3;null;2025-01-03 00:00:00;7;false;x;;1;2025-01-02',
        "-3;;2025-02-03;;;;;;1.5;2025-01-02 03:04:05",
        "4;1e3",
    ]
    for i, line in enumerate(lines):
        write_file(workdir, f"f/{i}.csv", ("k;a;d;t;m;b;z;n;w;u\n" if header else "") + line + "\n")
    dialect = CsvDialect(delimiter=";", header=header)
    own = read_csv(spark, workdir + "/f", dialect).frame
    calls, found = [], csv._types_of_many
    monkeypatch.setattr(csv, "MANY_FILES", 3)
    monkeypatch.setattr(csv, "_types_of_many", lambda *args: calls.append(args) or found(*args))
    many = read_csv(spark, workdir + "/f", dialect).frame
    assert len(calls) == 1 and many.schema == own.schema
    columns = [c for c in own.columns if c != ARRIVAL]
    assert many.count() == 4 and many.select(*columns).exceptAll(own.select(*columns)).isEmpty()
