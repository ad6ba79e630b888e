"""Report jobs over a landing zone: delivered files, their lines, keys and headers.

Each job takes the folder holding the landing tables (``landing_files`` and the
``txn_feed``, ``customer_feed`` and ``product_feed`` line tables) and returns a
DataFrame.  A line's folder is the source_path of its file in landing_files.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.columns import ARRIVAL, col, sql_type_name
from loadbay.operators.quality import duplicate_counts, keep_last, keep_newest, reject_null_keys
from loadbay.sources.csv import CsvDialect, read_csv, spans_lines

# Key column of each line table.
FEED_KEYS = {"txn_feed": "txn_id", "customer_feed": "customer_id", "product_feed": "product_id"}


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def keyed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(source_path, key) for every line of the three feeds; keys as exact text."""
    files = table(spark, tables_dir, "landing_files").select("file_path", "source_path")
    parts = []
    for name, key in FEED_KEYS.items():
        lines = table(spark, tables_dir, name).select("file_path", F.col(key).cast("string").alias("key"))
        parts.append(lines)
    lines = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return lines.join(files, "file_path").select("source_path", "key")


def line_break_report(spark: SparkSession, sources: dict[str, list[tuple[str | list[str], CsvDialect]]]) -> DataFrame:
    """Per source: whether it needs multi-line reading, its rows with line breaks in a value, and all its rows.

    A source is one or more sets of files, each with its dialect.  Only sources that need it are
    read with multi-line on, which keeps Spark from splitting their files.
    """
    parts = []
    for name, sets in sources.items():
        multiline = any(spans_lines(spark, paths, dialect) for paths, dialect in sets)
        for paths, dialect in sets:
            text = replace(dialect, multiline=multiline, infer_schema=False)
            rows = read_csv(spark, paths, text, arrival=False).frame
            broken = F.coalesce(F.concat_ws("", *[col(c) for c in rows.columns]).rlike("[\\n\\r]"), F.lit(False))
            parts.append(rows.select(F.lit(name).alias("source_path"), broken.alias("broken")))
    found = reduce(DataFrame.union, parts, spark.createDataFrame([], "source_path string, broken boolean"))
    breaks = F.count_if("broken")
    return found.groupBy("source_path").agg((breaks > 0).alias("multiline"), breaks.alias("lines_with_breaks"), F.count(F.lit(1)).alias("rows_read"))


def duplicate_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per folder: lines, NULL keys, removed duplicates and distinct keys."""
    return duplicate_counts(keyed_lines(spark, tables_dir), ["source_path"], F.col("key"))


def validation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per folder: source, rejected, duplicate and final counts and the validation status."""
    c = duplicate_count(spark, tables_dir)
    status = (
        F.when(F.col("distinct_keys") == 0, F.lit("failed"))
        .when(F.col("null_keys") > 0, F.lit("warning"))
        .otherwise(F.lit("passed"))
    )
    return c.select(
        "source_path",
        F.col("lines").alias("source_count"),
        F.col("null_keys").alias("rejected_count"),
        F.col("duplicates").alias("duplicate_count"),
        F.col("distinct_keys").alias("final_count"),
        status.alias("status"),
    )


def approx_distinct_keys(spark: SparkSession, tables_dir: str, rsd: float = 0.005) -> DataFrame:
    """Per folder: exact line count and a HyperLogLog++ estimate of distinct non-NULL keys.

    The default relative standard deviation of 0.5% keeps a 3% error bound at six
    deviations; the sketch is a fixed 2^16 registers per folder whatever the data size.
    """
    return keyed_lines(spark, tables_dir).groupBy("source_path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("key", rsd).cast("bigint").alias("approx_keys"),
    )


def hot_keys(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The customers with the most transaction lines, with their share of all lines.

    Counting is a partially aggregated group-by, so the hot customer is combined on
    the map side; the top rows are a distributed take-ordered.
    """
    feed = table(spark, tables_dir, "txn_feed")
    total = feed.select(F.count(F.lit(1))).scalar()
    per = feed.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.count(F.lit(1)).alias("lines"))
    best = per.orderBy(F.col("lines").desc(), F.col("customer_id").asc()).limit(top)
    from pyspark.sql import Window

    rank = F.row_number().over(Window.orderBy(F.col("lines").desc(), F.col("customer_id").asc()))
    return best.select(
        rank.cast("int").alias("rank"), "customer_id", "lines", (F.col("lines") / total).cast("double").alias("share")
    )


def file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per folder: files, headerless and late files, delivery span, last arrival and lines."""
    files = table(spark, tables_dir, "landing_files")
    counts = None
    for name in FEED_KEYS:
        per = table(spark, tables_dir, name).groupBy("file_path").agg(F.count(F.lit(1)).alias("n"))
        counts = per if counts is None else counts.unionByName(per)
    per_file = counts.groupBy("file_path").agg(F.sum("n").alias("n"))
    arrived_day = F.to_date(F.col("arrived_at"))
    return files.join(per_file, "file_path", "left").groupBy("source_path").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("header_line").isNull()).alias("headerless_files"),
        F.count_if(arrived_day > F.col("delivery_date")).alias("late_files"),
        F.min("delivery_date").alias("first_delivery"),
        F.max("delivery_date").alias("last_delivery"),
        F.max(F.col("arrived_at").cast("timestamp")).alias("last_arrival"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("lines"),
    )


def _names(header, delimiter):
    """Header names split at the delimiter, trimmed and lower-cased."""
    parts = F.split(header, F.concat(F.lit("\\Q"), delimiter, F.lit("\\E")))
    return F.transform(parts, lambda n: F.lower(F.trim(n)))


def header_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files whose header differs from the first file (smallest path) of their folder."""
    files = table(spark, tables_dir, "landing_files")
    first = files.groupBy("source_path").agg(
        F.min_by(F.struct("header_line", "delimiter"), "file_path").alias("first")
    )
    joined = files.join(first, "source_path").where(
        F.col("header_line").isNotNull() & F.col("first.header_line").isNotNull()
    )
    mine = _names(F.col("header_line"), F.col("delimiter"))
    theirs = _names(F.col("first.header_line"), F.col("first.delimiter"))
    joined = joined.select("file_path", "source_path", "header_line", F.col("first.header_line").alias("first_header"),
                           mine.alias("mine"), theirs.alias("theirs"))
    same_set = F.array_sort(F.array_distinct("mine")) == F.array_sort(F.array_distinct("theirs"))
    has_all = F.size(F.array_except("theirs", "mine")) == 0
    only_some = F.size(F.array_except("mine", "theirs")) == 0
    change = (
        F.when(same_set, F.lit("reordered"))
        .when(has_all, F.lit("added"))
        .when(only_some, F.lit("removed"))
        .otherwise(F.lit("changed"))
    )
    return joined.where(F.col("mine") != F.col("theirs")).select(
        "file_path", "source_path", "header_line", "first_header", change.alias("change")
    )


def reject_null_txn_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction lines whose txn_id is not NULL; every repeated key stays.

    Spark reports the number of dropped lines with the query's metrics, as ``null_keys`` of ``null_txn_lines``.
    """
    rows = reject_null_keys(table(spark, tables_dir, "txn_feed"), ["txn_id"], Observation("null_txn_lines"))
    return rows.select("file_path", "line_no", "txn_id", "status")


def _txn_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    feed = table(spark, tables_dir, "txn_feed")
    return feed.withColumn(ARRIVAL, F.struct("file_path", "line_no"))


def dedupe_txn_keep_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last line per txn_id in (file_path, line_no) order."""
    rows = keep_last(reject_null_keys(_txn_batch(spark, tables_dir), ["txn_id"]), ["txn_id"])
    return rows.select("txn_id", "file_path", "line_no", "status", F.col("updated_at").cast("timestamp").alias("updated_at"), "amount")


def dedupe_txn_newest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest line per txn_id by updated_at (NULL lowest), arrival breaking ties."""
    rows = keep_newest(reject_null_keys(_txn_batch(spark, tables_dir), ["txn_id"]), ["txn_id"], ["updated_at"])
    return rows.select("txn_id", F.col("updated_at").cast("timestamp").alias("updated_at"), "file_path", "line_no", "status")


def feed_column_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(feed, column_name, column_type) for the payload columns of each line table."""
    rows = []
    for name in FEED_KEYS:
        for f in table(spark, tables_dir, name).schema.fields:
            if f.name not in ("file_path", "line_no"):
                rows.append((name, f.name.lower(), sql_type_name(f.dataType)))
    return spark.createDataFrame(rows, "feed string, column_name string, column_type string")


def folder_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(source_path, feed) for each folder whose files have lines in a feed."""
    files = table(spark, tables_dir, "landing_files").select("file_path", "source_path")
    parts = [
        table(spark, tables_dir, name).select("file_path").distinct().withColumn("feed", F.lit(name))
        for name in FEED_KEYS
    ]
    lines = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return lines.join(files, "file_path").select("source_path", "feed").distinct()


def header_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(source_path, delivery_date, column_name) for every name in every file header."""
    files = table(spark, tables_dir, "landing_files").where(F.col("header_line").isNotNull())
    return files.select(
        "source_path", "delivery_date", F.explode(_names(F.col("header_line"), F.col("delimiter"))).alias("column_name")
    )


def drift_between(spark: SparkSession, tables_dir: str, old_until, new_after=None, incoming_all: bool = False) -> DataFrame:
    """Column changes per transaction or customer folder between two sets of deliveries.

    Old columns are the header names of files delivered up to ``old_until``; new
    columns those of files delivered after ``new_after`` (or of every file when
    ``incoming_all``).  Types come from the folder's line table.
    """
    names = header_names(spark, tables_dir)
    feeds = folder_feeds(spark, tables_dir).where(F.col("feed").isin("txn_feed", "customer_feed"))
    types = feed_column_types(spark, tables_dir)
    old = names.where(F.col("delivery_date") <= F.lit(old_until)).select("source_path", "column_name").distinct()
    new = names if incoming_all else names.where(F.col("delivery_date") > F.lit(new_after if new_after is not None else old_until))
    new = new.select("source_path", "column_name").distinct()
    have_old = old.select("source_path").distinct()
    have_new = new.select("source_path").distinct()
    both = have_old.join(have_new, "source_path").join(feeds, "source_path")
    o = old.withColumn("in_old", F.lit(True))
    n = new.withColumn("in_new", F.lit(True))
    changes = o.join(n, ["source_path", "column_name"], "full_outer").join(both, "source_path")
    changes = changes.join(types, ["feed", "column_name"], "left")
    change = (
        F.when(F.col("in_old").isNull(), F.lit("added"))
        .when(F.col("in_new").isNull(), F.lit("removed"))
    )
    return changes.select(
        "source_path", "column_name", change.alias("change"),
        F.when(F.col("in_old").isNotNull(), F.col("column_type")).alias("old_type"),
        F.when(F.col("in_new").isNotNull(), F.col("column_type")).alias("new_type"),
    ).where(F.col("change").isNotNull())


# ---- expected results as DuckDB SQL ---------------------------------------------------

_KEYED_LINES_SQL = """
WITH keyed AS (
  SELECT l.source_path, CAST(t.txn_id AS VARCHAR) AS key FROM txn_feed t JOIN landing_files l USING (file_path)
  UNION ALL SELECT l.source_path, CAST(c.customer_id AS VARCHAR) FROM customer_feed c JOIN landing_files l USING (file_path)
  UNION ALL SELECT l.source_path, p.product_id FROM product_feed p JOIN landing_files l USING (file_path))
"""

DUPLICATE_COUNT_SQL = _KEYED_LINES_SQL + """
SELECT source_path, count(*)::BIGINT AS lines, count_if(key IS NULL)::BIGINT AS null_keys,
       (count(key) - count(DISTINCT key))::BIGINT AS duplicates, count(DISTINCT key)::BIGINT AS distinct_keys
FROM keyed GROUP BY source_path
"""

VALIDATION_SUMMARY_SQL = _KEYED_LINES_SQL + """
SELECT source_path, count(*)::BIGINT AS source_count, count_if(key IS NULL)::BIGINT AS rejected_count,
       (count(key) - count(DISTINCT key))::BIGINT AS duplicate_count, count(DISTINCT key)::BIGINT AS final_count,
       CASE WHEN count(DISTINCT key) = 0 THEN 'failed' WHEN count_if(key IS NULL) > 0 THEN 'warning' ELSE 'passed' END AS status
FROM keyed GROUP BY source_path
"""

REJECT_NULL_KEYS_SQL = "SELECT file_path, line_no, txn_id, status FROM txn_feed WHERE txn_id IS NOT NULL"

DEDUPE_KEEP_LAST_SQL = """
SELECT txn_id, file_path, line_no, status, updated_at, amount FROM (
  SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY file_path DESC, line_no DESC) AS rn
  FROM txn_feed WHERE txn_id IS NOT NULL) WHERE rn = 1
"""

DEDUPE_BY_COLUMN_SQL = """
SELECT txn_id, updated_at, file_path, line_no, status FROM (
  SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY updated_at DESC NULLS LAST, file_path DESC, line_no DESC) AS rn
  FROM txn_feed WHERE txn_id IS NOT NULL) WHERE rn = 1
"""

HOT_KEY_SQL = """
SELECT row_number() OVER (ORDER BY lines DESC, customer_id)::INT AS rank, customer_id, lines,
       lines / (SELECT count(*) FROM txn_feed)::DOUBLE AS share
FROM (SELECT customer_id, count(*)::BIGINT AS lines FROM txn_feed WHERE customer_id IS NOT NULL GROUP BY 1)
ORDER BY lines DESC, customer_id LIMIT 10
"""

FILE_INVENTORY_SQL = """
WITH per_file AS (
  SELECT file_path, count(*) AS n FROM (SELECT file_path FROM txn_feed UNION ALL SELECT file_path FROM customer_feed
                                        UNION ALL SELECT file_path FROM product_feed) GROUP BY file_path)
SELECT source_path, count(*)::BIGINT AS files, count_if(header_line IS NULL)::BIGINT AS headerless_files,
       count_if(CAST(arrived_at AS DATE) > delivery_date)::BIGINT AS late_files, min(delivery_date) AS first_delivery,
       max(delivery_date) AS last_delivery, max(arrived_at) AS last_arrival, coalesce(sum(n), 0)::BIGINT AS lines
FROM landing_files LEFT JOIN per_file USING (file_path) GROUP BY source_path
"""

HEADER_CONFLICTS_SQL = """
WITH f AS (SELECT *, list_transform(string_split(header_line, delimiter), lambda x: lower(trim(x))) AS names FROM landing_files),
first AS (SELECT source_path, arg_min(header_line, file_path) AS first_header, arg_min(names, file_path) AS first_names
          FROM f GROUP BY source_path)
SELECT f.file_path, f.source_path, f.header_line, first.first_header,
       CASE WHEN list_sort(list_distinct(f.names)) = list_sort(list_distinct(first.first_names)) THEN 'reordered'
            WHEN len(list_filter(first.first_names, lambda x: NOT list_contains(f.names, x))) = 0 THEN 'added'
            WHEN len(list_filter(f.names, lambda x: NOT list_contains(first.first_names, x))) = 0 THEN 'removed'
            ELSE 'changed' END AS change
FROM f JOIN first USING (source_path)
WHERE f.header_line IS NOT NULL AND first.first_header IS NOT NULL AND f.names <> first.first_names
"""


def late_rows(spark: SparkSession, tables_dir: str, day_one_end) -> DataFrame:
    """Per transaction folder: day-two lines booked at or before the day-one mark.

    Day one is the files delivered up to ``day_one_end``; its mark M is the latest
    txn_date among its lines with a key.  A mark filter at M would skip these late
    lines; ``updates_of_loaded`` counts those whose key was loaded on day one.
    """
    files = table(spark, tables_dir, "landing_files").select(
        "file_path", "source_path", (F.col("delivery_date") <= F.lit(day_one_end)).alias("day_one")
    )
    lines = table(spark, tables_dir, "txn_feed").select("file_path", "txn_id", "txn_date").join(files, "file_path")
    first = lines.where(F.col("day_one") & F.col("txn_id").isNotNull())
    marks = first.groupBy("source_path").agg(F.max("txn_date").alias("mark")).where(F.col("mark").isNotNull())
    loaded = first.select("source_path", "txn_id").distinct().withColumn("loaded", F.lit(True))
    late = lines.where(~F.col("day_one") & F.col("txn_date").isNotNull()).join(marks, "source_path")
    late = late.where(F.col("txn_date") <= F.col("mark")).join(loaded, ["source_path", "txn_id"], "left")
    per = late.groupBy("source_path").agg(
        F.count(F.lit(1)).alias("late_lines"),
        F.count_distinct("txn_id").alias("late_keys"),
        F.count_if(F.col("loaded").isNotNull()).alias("updates_of_loaded"),
        F.min("txn_date").alias("oldest_txn_date"),
    )
    out = marks.join(per, "source_path", "left")
    return out.select(
        "source_path", "mark",
        F.coalesce("late_lines", F.lit(0)).cast("bigint").alias("late_lines"),
        F.coalesce("late_keys", F.lit(0)).cast("bigint").alias("late_keys"),
        F.coalesce("updates_of_loaded", F.lit(0)).cast("bigint").alias("updates_of_loaded"),
        "oldest_txn_date",
    )
