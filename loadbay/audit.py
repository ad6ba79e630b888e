"""The audit table: run events the loader appends, and reports folded from them.

Each run writes a ``started`` event before it reads and a ``success`` or ``failed``
event when it ends; both carry the run's ``run_id``.  Retried appends can write an
event twice and rows are stored in write order, so every report first drops exact
copies and then folds each run's events into one row.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("audit_id", T.LongType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("batch_id", T.StringType()),
        T.StructField("config_id", T.IntegerType()),
        T.StructField("source_system", T.StringType()),
        T.StructField("source_table", T.StringType()),
        T.StructField("target_table", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("load_type", T.StringType()),
        T.StructField("source_count", T.LongType()),
        T.StructField("records_inserted", T.LongType()),
        T.StructField("rejected_records", T.LongType()),
        T.StructField("validation_status", T.StringType()),
        T.StructField("error_message", T.StringType()),
        T.StructField("start_time", T.TimestampType()),
        T.StructField("end_time", T.TimestampType()),
        T.StructField("execution_seconds", T.DoubleType()),
        T.StructField("batch_date", T.DateType()),
    ]
)

END_STATUSES = ("success", "failed")
MAX_ERROR_CHARS = 500


def event_fields(events: DataFrame) -> DataFrame:
    """Derive an event's computed fields from run_id, status and its times.

    ``audit_id`` is xxhash64 of (run_id, status), so a run's two events get different
    ids and equal events equal ids; ``execution_seconds`` is end minus start with
    microsecond precision (NULL without an end); ``batch_date`` is the UTC date of
    the end time, or of the start time when there is no end.
    """
    start = F.col("start_time").cast("timestamp")
    end = F.col("end_time").cast("timestamp")
    return events.withColumns(
        {
            "start_time": start,
            "end_time": end,
            "execution_seconds": ((F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)).cast("double"),
            "batch_date": F.to_date(F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.coalesce(end, start).cast("timestamp_ntz"))),
            "audit_id": F.xxhash64(F.col("run_id"), F.col("status")),
        }
    )


def new_run_id() -> str:
    return str(uuid.uuid4())


def utc_now() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)


def event_row(
    run_id: str,
    batch_id: str,
    config_id: int,
    status: str,
    source_system: str = "",
    source_table: str | None = None,
    target_table: str | None = None,
    load_type: str | None = None,
    source_count: int = 0,
    records_inserted: int = 0,
    rejected_records: int = 0,
    validation_status: str = "pending",
    error_message: str | None = None,
    start_time: _dt.datetime | None = None,
    end_time: _dt.datetime | None = None,
) -> dict:
    """One audit event as a dict; times are naive UTC.  Errors are cut to 500 characters."""
    if error_message is not None:
        error_message = error_message[:MAX_ERROR_CHARS]
    return {
        "run_id": run_id,
        "batch_id": batch_id,
        "config_id": int(config_id),
        "source_system": source_system,
        "source_table": source_table,
        "target_table": target_table,
        "status": status,
        "load_type": load_type,
        "source_count": int(source_count),
        "records_inserted": int(records_inserted),
        "rejected_records": int(rejected_records),
        "validation_status": validation_status,
        "error_message": error_message,
        "start_time": start_time,
        "end_time": end_time,
    }


_RAW_EVENT_SCHEMA = T.StructType(
    [f for f in AUDIT_SCHEMA.fields if f.name not in ("audit_id", "execution_seconds", "batch_date")]
)

# The derived fields of an event, as one projection (see event_fields).
_EVENT_EXPRS = [
    "xxhash64(run_id, status) AS audit_id",
    *[f"{f.name}" for f in _RAW_EVENT_SCHEMA.fields],
    "CAST((unix_micros(end_time) - unix_micros(start_time)) / 1000000.0 AS DOUBLE) AS execution_seconds",
    "to_date(convert_timezone(current_timezone(), 'UTC', CAST(coalesce(end_time, start_time) AS TIMESTAMP_NTZ))) AS batch_date",
]


def events_frame(spark: SparkSession, events: list[dict]) -> DataFrame:
    """Audit rows for a list of event dicts, with computed fields, in the table's column order."""
    rows = []
    for e in events:
        r = dict(e)
        for k in ("start_time", "end_time"):
            if r.get(k) is not None:
                r[k] = r[k].replace(tzinfo=_dt.timezone.utc)
        rows.append(tuple(r.get(f.name) for f in _RAW_EVENT_SCHEMA.fields))
    return spark.createDataFrame(rows, _RAW_EVENT_SCHEMA).selectExpr(*_EVENT_EXPRS)


DRIFT_SCHEMA = "run_id string, config_id int, target_table string, column_name string, change string, old_type string, new_type string"


class AuditLog:
    """Appends run events to an audit table held by a warehouse."""

    def __init__(self, spark: SparkSession, warehouse, path: str):
        self.spark = spark
        self.warehouse = warehouse
        self.path = path

    def append(self, *events: dict) -> None:
        self.warehouse.write_append(events_frame(self.spark, list(events)), self.path)

    def append_events(self, events: DataFrame) -> None:
        """Append a table of events, such as another loader's, with their computed fields."""
        fields = event_fields(events)
        self.warehouse.write_append(fields.select(*[F.col(f.name).cast(f.dataType) for f in AUDIT_SCHEMA if f.name in fields.columns]), self.path)

    def read(self) -> DataFrame:
        return self.warehouse.read(self.path)

    @property
    def drift_path(self) -> str:
        """The table beside the audit table that holds each run's schema drift."""
        return f"{self.path}_drift"

    def record_drift(self, run_id: str, config_id: int, target: str, changes: list[tuple]) -> None:
        """Store the columns that a run found added, removed or retyped against its target."""
        rows = [(run_id, config_id, target, *change) for change in changes]
        self.warehouse.write_append(self.spark.createDataFrame(rows, DRIFT_SCHEMA), self.drift_path)


# ---------------------------------------------------------------------------------------
# Reports folded from events
# ---------------------------------------------------------------------------------------


def distinct_events(audit: DataFrame) -> DataFrame:
    """Audit rows with exact copies removed (NULLs count as equal); values unchanged."""
    return audit.select(*[F.col(f.name) for f in AUDIT_SCHEMA.fields if f.name in audit.columns]).distinct()


def runs(audit: DataFrame) -> DataFrame:
    """One row per run_id folded from its events.

    Start fields come from the ``started`` event; outcome, counts, end time, duration
    and error from the end event (``success`` or ``failed``), NULL when the run never
    ended.  The fold is a plain aggregation, so it is pre-aggregated per partition.
    """
    return fold_events(distinct_events(audit))


def fold_events(ev: DataFrame) -> DataFrame:
    """Fold events into one row per run; repeated events fold to the same row.

    Events may come in any order.  Folding ``events_of`` folded rows again with later events
    gives what folding all events at once would.
    """
    is_start = F.col("status") == "started"
    is_end = F.col("status").isin(*END_STATUSES)
    start = F.max(
        F.when(
            is_start,
            F.struct(
                F.col("start_time").alias("start_time"),
                F.col("batch_id").alias("batch_id"),
                F.col("config_id").alias("config_id"),
                F.col("target_table").alias("target_table"),
            ),
        )
    ).alias("s")
    end = F.max(
        F.when(
            is_end,
            F.struct(
                F.col("end_time").alias("end_time"),
                F.col("status").alias("outcome"),
                F.col("batch_id").alias("batch_id"),
                F.col("config_id").alias("config_id"),
                F.col("target_table").alias("target_table"),
                F.col("start_time").alias("start_time"),
                F.col("source_count").alias("source_count"),
                F.col("records_inserted").alias("records_inserted"),
                F.col("rejected_records").alias("rejected_records"),
                F.col("validation_status").alias("validation_status"),
                F.col("execution_seconds").alias("execution_seconds"),
                F.col("error_message").alias("error_message"),
            ),
        )
    ).alias("e")
    folded = ev.groupBy("run_id").agg(start, end)
    return folded.select(
        "run_id",
        F.coalesce(F.col("s.batch_id"), F.col("e.batch_id")).alias("batch_id"),
        F.coalesce(F.col("s.config_id"), F.col("e.config_id")).alias("config_id"),
        F.coalesce(F.col("s.target_table"), F.col("e.target_table")).alias("target_table"),
        F.coalesce(F.col("s.start_time"), F.col("e.start_time")).cast("timestamp").alias("start_time"),
        F.col("s").isNotNull().alias("has_start"),
        F.coalesce(F.col("e.outcome"), F.lit("unfinished")).alias("outcome"),
        F.col("e.source_count").alias("source_count"),
        F.col("e.records_inserted").alias("records_inserted"),
        F.col("e.rejected_records").alias("rejected_records"),
        F.col("e.validation_status").alias("validation_status"),
        F.col("e.end_time").cast("timestamp").alias("end_time"),
        F.col("e.execution_seconds").alias("execution_seconds"),
        F.col("e.error_message").alias("error_message"),
    )


def events_of(folded: DataFrame) -> DataFrame:
    """The start and end events that folded runs stand for."""
    start = F.when(F.col("has_start"), F.lit("started"))
    end = F.when(F.col("outcome").isin(*END_STATUSES), F.col("outcome"))
    return folded.withColumn("status", F.explode(F.array_compact(F.array(start, end)))).drop("has_start", "outcome")


def unfinished_runs(audit: DataFrame) -> DataFrame:
    """Runs with a start event and no end event, such as crashed or killed loads."""
    r = runs(audit)
    return r.where(F.col("has_start") & (F.col("outcome") == "unfinished")).select(
        "run_id", "batch_id", "config_id", "target_table", "start_time"
    )


def failed_runs(audit: DataFrame) -> DataFrame:
    """Failed runs with the fields and error message of their failed event."""
    ev = distinct_events(audit).where(F.col("status") == "failed")
    folded = ev.groupBy("run_id").agg(
        F.max(
            F.struct(
                F.col("end_time").alias("end_time"),
                F.col("batch_id").alias("batch_id"),
                F.col("config_id").alias("config_id"),
                F.col("target_table").alias("target_table"),
                F.col("start_time").alias("start_time"),
                F.col("error_message").alias("error_message"),
            )
        ).alias("f")
    )
    return folded.select(
        "run_id",
        F.col("f.batch_id").alias("batch_id"),
        F.col("f.config_id").alias("config_id"),
        F.col("f.target_table").alias("target_table"),
        F.col("f.start_time").cast("timestamp").alias("start_time"),
        F.col("f.end_time").cast("timestamp").alias("end_time"),
        F.col("f.error_message").alias("error_message"),
    )


def batch_report(audit: DataFrame, batch_id: str | None = None) -> DataFrame:
    """One row per run of every batch (or of one batch): outcome, counts and duration."""
    r = runs(audit)
    if batch_id is not None:
        r = r.where(F.col("batch_id") == F.lit(batch_id))
    return r.select(
        "batch_id", "run_id", "config_id", "start_time", "outcome", "source_count", "records_inserted",
        "rejected_records", "validation_status", "end_time", "execution_seconds",
    )


def batch_summary(audit: DataFrame) -> DataFrame:
    """Per batch: total, succeeded, failed and unfinished runs, and the failed config ids.

    The id list is bounded by the number of configs, not by the data.
    """
    r = runs(audit)
    return r.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("outcome") == "success").alias("succeeded"),
        F.count_if(F.col("outcome") == "failed").alias("failed"),
        F.count_if(F.col("outcome") == "unfinished").alias("unfinished"),
        F.array_sort(F.collect_set(F.when(F.col("outcome") == "failed", F.col("config_id")))).alias("failed_config_ids"),
    )


def latest_status(audit: DataFrame) -> DataFrame:
    """Per config, its most recent run (latest start, then greatest run_id) and last success."""
    r = runs(audit)
    folded = r.groupBy("config_id").agg(
        F.max(F.struct("start_time", "run_id", "batch_id", "outcome")).alias("last"),
        F.max(F.when(F.col("outcome") == "success", F.col("start_time"))).alias("last_success_time"),
    )
    return folded.select(
        "config_id",
        F.col("last.run_id").alias("run_id"),
        F.col("last.batch_id").alias("batch_id"),
        F.col("last.start_time").alias("start_time"),
        F.col("last.outcome").alias("outcome"),
        "last_success_time",
    )


def daily_health(audit: DataFrame) -> DataFrame:
    """Per UTC day of start_time: runs, how they ended, and rows loaded and rejected."""
    r = runs(audit)
    ok = F.col("outcome") == "success"
    utc_day = F.to_date(F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.col("start_time").cast("timestamp_ntz")))
    return r.groupBy(utc_day.alias("run_date")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(ok).alias("succeeded"),
        F.count_if(F.col("outcome") == "failed").alias("failed"),
        F.count_if(F.col("outcome") == "unfinished").alias("unfinished"),
        F.coalesce(F.sum(F.when(ok, F.col("records_inserted"))), F.lit(0)).cast("bigint").alias("rows_loaded"),
        F.coalesce(F.sum(F.when(ok, F.col("rejected_records"))), F.lit(0)).cast("bigint").alias("rows_rejected"),
    )


def duration_percentiles(audit: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per config: count, exact maximum and approximate p50 and p95 of successful durations.

    ``percentile_approx`` keeps a bounded sketch per group, so a config with a third
    of all runs costs no more memory than any other.
    """
    r = runs(audit).where(F.col("outcome") == "success").where(F.col("execution_seconds").isNotNull())
    folded = r.groupBy("config_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.max("execution_seconds").alias("max_seconds"),
        F.percentile_approx("execution_seconds", [0.5, 0.95], accuracy).alias("p"),
    )
    return folded.select("config_id", "runs", "max_seconds", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p95"))


def consecutive_failures(audit: DataFrame) -> DataFrame:
    """Per config: finished runs, longest and current streak of consecutive failed runs.

    Runs are ordered by (start_time, run_id); unfinished runs are skipped.  The
    streaks are found in two levels so that no task holds all runs of a config:
    first per (config, UTC day) with a window inside the day, then across the day
    summaries of each config, which are few.
    """
    r = runs(audit).where(F.col("outcome") != "unfinished").select(
        "config_id", "run_id", "start_time", (F.col("outcome") == "failed").alias("failed")
    )
    r = r.withColumn("day", F.to_date("start_time"))
    order = [F.col("start_time"), F.col("run_id")]
    in_day = Window.partitionBy("config_id", "day").orderBy(*order)
    # Islands of equal outcome within a day: each success starts a new island.
    r = r.withColumn("island", F.sum(F.when(~F.col("failed"), 1).otherwise(0)).over(in_day.rowsBetween(Window.unboundedPreceding, 0)))
    r = r.withColumn("n", F.row_number().over(in_day))
    islands = r.where(F.col("failed")).groupBy("config_id", "day", "island").agg(
        F.count(F.lit(1)).alias("len"), F.min("n").alias("first_n"), F.max("n").alias("last_n")
    )
    days = r.groupBy("config_id", "day").agg(
        F.count(F.lit(1)).alias("runs"), F.count_if(F.col("failed")).alias("fails")
    )
    summary = days.join(
        islands.groupBy("config_id", "day").agg(
            F.max("len").alias("inner"),
            F.max(F.when(F.col("first_n") == 1, F.col("len"))).alias("prefix0"),
            F.max(F.struct("last_n", "len")).alias("tail"),
        ),
        ["config_id", "day"],
        "left",
    )
    summary = summary.select(
        "config_id", "day", "runs", "fails",
        F.coalesce("inner", F.lit(0)).alias("inner"),
        F.coalesce("prefix0", F.lit(0)).alias("prefix"),
        F.when(F.col("tail.last_n") == F.col("runs"), F.col("tail.len")).otherwise(F.lit(0)).alias("suffix"),
    ).withColumn("all_failed", F.col("fails") == F.col("runs"))
    by_day = Window.partitionBy("config_id").orderBy("day")
    upto = by_day.rowsBetween(Window.unboundedPreceding, 0)
    # Group days between breaks: a day with any success closes the running streak.
    summary = summary.withColumn("grp", F.sum(F.when(~F.col("all_failed"), 1).otherwise(0)).over(upto))
    in_grp = Window.partitionBy("config_id", "grp").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    # The failure streak running at the end of each day: the suffix of the group's
    # break day plus every all-failed day after it.
    summary = summary.withColumn(
        "carry",
        F.coalesce(F.first(F.when(~F.col("all_failed"), F.col("suffix")), ignorenulls=True).over(in_grp), F.lit(0))
        + F.sum(F.when(F.col("all_failed"), F.col("runs")).otherwise(0)).over(in_grp),
    )
    summary = summary.withColumn("prev_carry", F.coalesce(F.lag("carry").over(by_day), F.lit(0)))
    summary = summary.withColumn(
        "best",
        F.greatest(
            F.col("inner"),
            F.col("carry"),
            F.when(~F.col("all_failed"), F.col("prev_carry") + F.col("prefix")).otherwise(F.lit(0)),
        ),
    )
    return summary.groupBy("config_id").agg(
        F.sum("runs").cast("bigint").alias("finished_runs"),
        F.max("best").cast("bigint").alias("longest_failure_streak"),
        F.max_by("carry", "day").cast("bigint").alias("current_failure_streak"),
    )


def dedupe_table(warehouse, path: str) -> int:
    """Replace an audit table by its distinct rows, through a staged swap.

    Returns the number of rows kept.  The old table stays readable if the write fails.
    """
    kept = distinct_events(warehouse.read(path))
    return warehouse.write_full(kept, path, allow_empty=True).rows_written
