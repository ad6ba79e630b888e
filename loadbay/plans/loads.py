"""Load jobs: one config end to end, and every active config under one batch id.

A load writes a ``started`` audit event, reads its source, validates the batch
(NULL keys rejected, last row per key kept, added columns noted), refuses an empty
batch before writing, writes the target by its load type, stores the new mark of
an incremental load after the data, and writes a ``success`` or ``failed`` event.
Counts are observed while the batch is written: one pass over the source, plus
schema inference when enabled.
"""

from __future__ import annotations

import threading
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadbay import control
from loadbay.audit import AuditLog, event_row, new_run_id, utc_now
from loadbay.functions.columns import ARRIVAL, col, observed, parse_key
from loadbay.operators import watermark as wm
from loadbay.operators.drift import check_drift, schema_drift
from loadbay.operators.quality import dropped_lines, payload, validate, validation_status
from loadbay.sinks import fs
from loadbay.sinks.tables import EmptyBatchError, Warehouse, check_name_part
from loadbay.sources.csv import CsvDialect, KnownTypes, SourceMissingError, read_csv
from loadbay.sources.files import read_json, read_parquet


class ConfigError(ValueError):
    """A config that cannot run: duplicate id, unsafe target, unknown type, missing key."""


class BatchFailed(RuntimeError):
    """Raised after a batch when some runs failed; carries every run's result."""

    def __init__(self, failed_ids: list[int], results: DataFrame):
        super().__init__(f"loads failed for config ids {sorted(failed_ids)}")
        self.failed_ids = sorted(failed_ids)
        self.results = results


@dataclass
class LoadSpec:
    """A normalised config row."""

    config_id: int
    source_system: str = ""
    source_type: str = ""
    domain: str = ""
    datasource: str = ""
    source_schema: str | None = None
    source_table: str | None = None
    source_path: str | None = None
    delimiter: str = ","
    header_flag: str = "true"
    infer_schema: str = "true"
    sheet_name: str | None = None
    primary_key: str | None = None
    load_type: str = "full"
    ingestion_type: str = "batch"
    partition_column: str | None = None
    num_partitions: int = 1
    incremental_key_1: str | None = None
    incremental_value_1: str | None = None
    incremental_key_2: str | None = None
    incremental_value_2: str | None = None
    target_catalog: str = "local"
    target_schema: str = "bronze"
    target_table: str = ""
    is_active: str = "Y"

    @classmethod
    def from_row(cls, row) -> "LoadSpec":
        d = row.asDict() if hasattr(row, "asDict") else dict(row)
        return cls(**{k: d[k] for k in cls.__dataclass_fields__ if k in d})

    @property
    def keys(self) -> list[str]:
        return parse_key(self.primary_key)

    @property
    def target_name(self) -> str:
        return f"{self.target_catalog}.{self.target_schema}.{self.target_table}"

    def mark_columns(self) -> list[str]:
        return [c for c in (self.incremental_key_1, self.incremental_key_2) if c]


@dataclass
class RunResult:
    config_id: int
    status: str
    source_count: int = 0
    rejected_records: int = 0
    duplicate_records: int = 0
    final_count: int = 0
    validation_status: str = "failed"
    run_id: str = ""
    error_message: str | None = None
    inserted: int | None = None
    updated: int | None = None
    target_rows: int | None = None
    added_columns: list = field(default_factory=list)
    new_mark: str | None = None
    new_mark_2: str | None = None


RESULT_SCHEMA = T.StructType(
    [
        T.StructField("config_id", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("source_count", T.LongType()),
        T.StructField("rejected_records", T.LongType()),
        T.StructField("duplicate_records", T.LongType()),
        T.StructField("final_count", T.LongType()),
        T.StructField("validation_status", T.StringType()),
    ]
)


class Loader:
    """Runs loads against one warehouse, landing root, audit table and config table.

    ``use_marks`` turns on the mark filter: an incremental load then reads only rows
    past its stored mark (rows with a NULL mark column included), which skips late
    changes to older rows.  ``sources`` maps a config id to a prepared DataFrame.
    ``connections`` maps a config's ``datasource`` (or its id) to the details the
    config table does not hold: for jdbc ``url`` and optional ``properties``; for api
    ``url_template``, ``pages`` and ``schema``.  With ``block_drift`` an append or
    upsert whose source lacks a target column or changes a column's type fails
    before writing; added columns never block.  ``schemas`` maps a config id to an
    explicit schema for its CSV source: columns are matched to each file's header
    by name and the inference pass over the source is skipped.  ``single_line`` holds
    ids of configs whose CSV values never span lines; Spark then splits large files.
    With ``find_line_breaks`` each other CSV folder is looked through first, and only one
    whose values hold line breaks is read without splits.
    With ``keep_dropped`` a keyed load appends the lines it drops to the table
    ``<target>_dropped``: every value as text, the reason and the line kept instead.
    """

    def __init__(
        self,
        spark: SparkSession,
        warehouse: Warehouse,
        landing_root: str,
        audit: AuditLog | None = None,
        config_path: str | None = None,
        use_marks: bool = False,
        duplicate_ids: set[int] | None = None,
        sources: dict | None = None,
        order_by: dict | None = None,
        connections: dict | None = None,
        block_drift: bool = False,
        schemas: dict | None = None,
        single_line: set[int] | None = None,
        keep_dropped: bool = False,
        find_line_breaks: bool = False,
    ):
        self.spark = spark
        self.warehouse = warehouse
        self.landing_root = landing_root.rstrip("/")
        self.audit = audit
        self.config_path = config_path
        self.use_marks = use_marks
        self.duplicate_ids = duplicate_ids or set()
        self.sources = sources or {}
        self.order_by = order_by or {}
        self.connections = connections or {}
        self.block_drift = block_drift
        self.schemas = schemas or {}
        self.single_line = single_line or set()
        self.keep_dropped = keep_dropped
        self.find_line_breaks = find_line_breaks
        # Loads that read the same unchanged files infer their column types once.
        self.known_types = KnownTypes()
        # Appends to the audit table and rewrites of the config table are serialised
        # when several loads of a batch run at once.
        self.control_lock = threading.RLock()

    def _audit(self, event: dict) -> None:
        if self.audit is not None:
            with self.control_lock:
                self.audit.append(event)

    # ---- helpers ------------------------------------------------------------------
    def target_path(self, spec: LoadSpec) -> str:
        return self.warehouse.path_for(spec.target_catalog, spec.target_schema, spec.target_table)

    def check(self, spec: LoadSpec) -> None:
        if spec.config_id in self.duplicate_ids:
            raise ConfigError(f"config id {spec.config_id} appears on more than one config row")
        check_name_part(spec.target_table, "target table")
        if spec.load_type not in control.KNOWN_LOAD_TYPES:
            raise ConfigError(f"unknown load type {spec.load_type!r}")
        if spec.load_type == "incremental" and not spec.keys:
            raise ConfigError("an incremental load needs a primary_key")

    def _mark_filter(self, spec: LoadSpec):
        if not (self.use_marks and spec.load_type == "incremental" and spec.incremental_key_1):
            return None
        columns = spec.mark_columns()
        values = [spec.incremental_value_1, spec.incremental_value_2][: len(columns)]

        def cond(frame: DataFrame):
            return wm.since_condition(frame, columns, values)

        return cond

    def read_source(self, spec: LoadSpec) -> DataFrame:
        if spec.config_id in self.sources:
            frame = self.sources[spec.config_id]
            where = self._mark_filter(spec)
            return frame.where(where(frame)) if where is not None else frame
        kind = spec.source_type
        if kind not in control.KNOWN_SOURCE_TYPES:
            raise SourceMissingError(f"unknown source type {kind!r}")
        if kind in ("jdbc", "api"):
            return self._read_remote(spec, kind)
        if not spec.source_path:
            raise SourceMissingError("no source folder is set")
        path = f"{self.landing_root}/{spec.source_path}"
        if not fs.has_data_files(self.spark, path):
            raise SourceMissingError(f"source folder {spec.source_path} holds no files")
        where = self._mark_filter(spec)
        if kind == "csv":
            dialect = CsvDialect(
                delimiter=spec.delimiter,
                header=spec.header_flag.strip().lower() == "true",
                infer_schema=spec.infer_schema.strip().lower() == "true",
                multiline=False if spec.config_id in self.single_line else None if self.find_line_breaks else True,
            )
            schema = self.schemas.get(spec.config_id)
            return read_csv(self.spark, path, dialect, schema=schema, where=where, known_types=self.known_types).frame
        frame = read_parquet(self.spark, path) if kind == "parquet" else read_json(self.spark, path)
        return frame.where(where(frame)) if where is not None else frame

    def _read_remote(self, spec: LoadSpec, kind: str) -> DataFrame:
        conn = self.connections.get(spec.config_id) or self.connections.get(spec.datasource)
        if not conn:
            raise SourceMissingError(f"{kind} source of config {spec.config_id} has no connection details")
        where = self._mark_filter(spec)
        if kind == "jdbc":
            from loadbay.sources.jdbc import read_jdbc

            table = ".".join(p for p in (spec.source_schema, spec.source_table) if p)
            if not table or not spec.partition_column:
                raise SourceMissingError(f"jdbc source of config {spec.config_id} needs a table and a partition column")
            frame = read_jdbc(self.spark, conn["url"], table, spec.partition_column, spec.num_partitions,
                              properties=conn.get("properties"))
        else:
            from loadbay.sources.api import read_api

            frame = read_api(self.spark, conn["url_template"], int(conn["pages"]), conn["schema"]).drop("item_no")
        return frame.where(where(frame)) if where is not None else frame

    # ---- one load ------------------------------------------------------------------
    def load(
        self, spec: LoadSpec, batch_id: str | None = None, write_token: str | None = None, skip_empty: bool = False
    ) -> RunResult:
        """Run one load.  With ``write_token`` an append is written at most once per token.

        A batch without keyed rows fails, unless ``skip_empty`` is set or the source is read
        past a stored mark; then the load succeeds and writes nothing.
        """
        batch_id = batch_id or str(uuid.uuid4())
        run_id = new_run_id()
        start = utc_now()
        labels = dict(
            run_id=run_id,
            batch_id=batch_id,
            config_id=spec.config_id,
            source_system=spec.source_system,
            source_table=spec.source_table,
            target_table=spec.target_name,
            load_type=spec.load_type,
            start_time=start,
        )
        self._audit(event_row(status="started", **labels))
        try:
            result = self._run(spec, run_id, write_token, skip_empty)
        except Exception as exc:
            message = f"{type(exc).__name__}: {exc}"
            self._audit(
                event_row(status="failed", validation_status="failed", error_message=message, end_time=utc_now(), **labels)
            )
            return RunResult(config_id=spec.config_id, status="failed", run_id=run_id, error_message=message[:500])
        self._audit(
            event_row(
                status="success",
                source_count=result.source_count,
                records_inserted=result.final_count,
                rejected_records=result.rejected_records,
                validation_status=result.validation_status,
                end_time=utc_now(),
                **labels,
            )
        )
        return result

    def _run(self, spec: LoadSpec, run_id: str, write_token: str | None = None, skip_empty: bool = False) -> RunResult:
        self.check(spec)
        path = self.target_path(spec)
        self.warehouse.recover(path)
        frame = self.read_source(spec)
        if not (self.keep_dropped and spec.keys):
            return self._run_batch(spec, frame, path, run_id, write_token, skip_empty)
        lines = f"{path}.__lines-{uuid.uuid4().hex}"  # the source is parsed once for both outputs
        frame.write.parquet(lines)
        try:
            staged = self.spark.read.schema(frame.schema).parquet(lines)
            self._keep_dropped(spec, staged, path, run_id)
            return self._run_batch(spec, staged, path, run_id, write_token, skip_empty)
        finally:
            fs.delete(self.spark, lines)

    def _keep_dropped(self, spec: LoadSpec, frame: DataFrame, path: str, run_id: str) -> None:
        order = self.order_by.get(spec.config_id) or [ARRIVAL]
        values = [c for c in frame.columns if not c.startswith("__loadbay")]
        dropped = dropped_lines(frame, spec.keys, F.struct(*[col(c) for c in order]), values)
        line = F.map_from_arrays(F.array(*map(F.lit, values)), F.array(*[col(c).cast("string") for c in values]))
        columns = [F.lit(run_id).alias("run_id"), F.lit(spec.config_id).alias("config_id"), "reason", "same_values"]
        places = [F.to_json(F.struct(*[col(c) for c in order])).alias("place"), F.to_json("kept_place").alias("kept_place")]
        self.warehouse.write_append(dropped.select(*columns, *places, line.alias("line")), f"{path}_dropped")

    def _run_batch(
        self, spec: LoadSpec, frame: DataFrame, path: str, run_id: str, write_token: str | None, skip_empty: bool
    ) -> RunResult:
        keys = spec.keys
        target_schema = None
        if self.warehouse.exists(path):
            target_schema, _ = self.warehouse.stored_schema(path)
        if target_schema is not None:
            incoming = T.StructType([f for f in frame.schema.fields if not f.name.startswith("__loadbay")])
            drift = schema_drift(incoming, target_schema)
            if drift and self.audit is not None:
                with self.control_lock:
                    self.audit.record_drift(run_id, spec.config_id, spec.target_name, drift)
            check_drift(drift, self.block_drift and spec.load_type != "full")
        order = self.order_by.get(spec.config_id)
        if order is None and ARRIVAL not in frame.columns and keys:
            raise ConfigError(f"source of config {spec.config_id} has no arrival order; give order_by for it")
        checked = validate(frame, keys, target_schema, order=[col(c) for c in order] if order else None)
        mark_cols = spec.mark_columns() if spec.load_type == "incremental" else []
        spelled = {c.lower(): c for c in frame.columns}
        mark_cols = [spelled[c.lower()] for c in mark_cols if c.lower() in spelled]
        mark_obs = None
        rows = checked.rows
        if mark_cols:
            from pyspark.sql import Observation

            mark_obs = Observation(f"mark-{uuid.uuid4().hex}")
            rows = rows.observe(mark_obs, wm.cursor_max(rows, mark_cols).alias("cursor"))
        # Refuse an empty batch before anything is written: a row survives validation
        # exactly when some row has a full key.
        if frame.where(~_null_key(keys)).isEmpty():
            if skip_empty or self._mark_filter(spec) is not None:
                n = frame.count()  # nothing new to load is no failure
                return RunResult(
                    config_id=spec.config_id, status="success", validation_status="passed", run_id=run_id, source_count=n, rejected_records=n
                )
            raise EmptyBatchError("no row of the batch has a key; the target is left as it was")
        out = payload(rows)
        # a database source uses the column to read in ranges, not to lay out the target
        partition_by = [spec.partition_column] if spec.partition_column and spec.source_type != "jdbc" else None
        if spec.load_type == "full":
            write = self.warehouse.write_full(out, path, partition_by)
        elif spec.load_type == "append" and write_token is not None:
            write = self.warehouse.write_append_once(out, path, write_token)
            if write is None:
                return RunResult(config_id=spec.config_id, status="success", validation_status="passed", run_id=run_id)
        elif spec.load_type == "append":
            write = self.warehouse.write_append(out, path, partition_by)
        else:
            write = self.warehouse.write_upsert(out, path, keys, check_keys=False, partition_by=partition_by)
        counts = checked.counts()
        status = validation_status(counts["final_count"], counts["rejected_records"], bool(checked.added))
        result = RunResult(
            config_id=spec.config_id,
            status="success",
            validation_status=status,
            run_id=run_id,
            inserted=write.inserted,
            updated=write.updated,
            target_rows=write.target_after,
            added_columns=checked.added,
            **counts,
        )
        if mark_obs is not None:
            cursor = observed(mark_obs).get("cursor")
            result.new_mark = cursor[mark_cols[0]] if cursor else None
            if len(mark_cols) > 1 and cursor:
                result.new_mark_2 = cursor[mark_cols[1]]
            self.store_mark(spec, frame.schema, result)
        return result

    def store_mark(self, spec: LoadSpec, schema: T.StructType, result: RunResult) -> None:
        """Store the new mark, or pair of marks, in the config table if it is later than the stored one."""
        if self.config_path is None or result.new_mark is None:
            return
        types = {f.name.lower(): f.dataType for f in schema.fields}
        dtype = types[spec.incremental_key_1.lower()]
        with self.control_lock:
            self._store_mark(spec, result, dtype, types.get((spec.incremental_key_2 or "").lower()))

    def _store_mark(self, spec: LoadSpec, result: RunResult, dtype: T.DataType, second: T.DataType | None) -> None:
        configs = self.warehouse.read(self.config_path)
        later = wm.later_cursor(
            [F.col("incremental_value_1"), F.col("incremental_value_2")],
            [F.lit(result.new_mark), F.lit(result.new_mark_2).cast("string")],
            [dtype, second],
        )
        own_id = F.coalesce("config_id", F.lit(0))  # as normalised configs have it
        hit = (own_id == F.lit(spec.config_id)) & (F.col("target_table") == F.lit(spec.target_table)) & later
        cols = {"incremental_value_1": F.when(hit, F.lit(result.new_mark)).otherwise(F.col("incremental_value_1"))}
        if second is not None:
            cols["incremental_value_2"] = F.when(hit, F.lit(result.new_mark_2)).otherwise(F.col("incremental_value_2"))
        cols["updated_at"] = F.when(hit, F.current_timestamp()).otherwise(F.col("updated_at"))
        updated = configs.withColumns(cols)
        # The new table is written to staging before the old one is set aside, so
        # computing it from the old table is safe.
        with self.control_lock:
            self.warehouse.write_full(updated, self.config_path)


def _null_key(keys: list[str]):
    from loadbay.functions.columns import any_null

    return any_null(keys)


def run_batch(
    spark: SparkSession,
    loader: Loader,
    configs: DataFrame,
    batch_id: str | None = None,
    parallel: int = 4,
) -> DataFrame:
    """Load every active config in config_id order under one batch id.

    Loads with different targets run ``parallel`` at a time as concurrent Spark
    jobs; loads that share a target run one after another in id order.  Carries on
    after a failed run and raises BatchFailed at the end naming the failed ids; the
    results (one row per run, in id order) are on the exception and are returned
    when nothing failed.  No active config is not an error.
    """
    batch_id = batch_id or str(uuid.uuid4())
    own_id = F.coalesce("config_id", F.lit(0)).alias("config_id")  # as normalised configs have it
    dup = configs.groupBy(own_id).count().where(F.col("count") > 1).select("config_id").collect()
    loader.duplicate_ids = {r["config_id"] for r in dup}
    specs = [LoadSpec.from_row(r) for r in control.active(configs).collect()]
    lanes: dict[str, list[int]] = {}
    for i, spec in enumerate(specs):
        lanes.setdefault(spec.target_name, []).append(i)
    results: list[RunResult | None] = [None] * len(specs)

    def run_lane(indexes: list[int]) -> None:
        for i in indexes:
            results[i] = loader.load(specs[i], batch_id)

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        for f in [pool.submit(run_lane, idx) for idx in lanes.values()]:
            f.result()
    frame = results_frame(spark, results)
    failed = [r.config_id for r in results if r.status == "failed"]
    if failed:
        raise BatchFailed(failed, frame)
    return frame


def results_frame(spark: SparkSession, results: list[RunResult]) -> DataFrame:
    rows = [tuple(asdict(r)[f.name] for f in RESULT_SCHEMA.fields) for r in results]
    return spark.createDataFrame(rows, RESULT_SCHEMA)


BACKFILL_SCHEMA = T.StructType(
    [
        T.StructField("config_id", T.IntegerType()),
        T.StructField("target_table", T.StringType()),
        T.StructField("delivery_date", T.DateType()),
        T.StructField("source_count", T.LongType()),
        T.StructField("rejected_records", T.LongType()),
        T.StructField("duplicate_records", T.LongType()),
        T.StructField("inserted", T.LongType()),
        T.StructField("updated", T.LongType()),
        T.StructField("target_rows", T.LongType()),
        T.StructField("mark", T.StringType()),
    ]
)


def delivery_dates(spark: SparkSession, folder: str) -> list[str]:
    """Date subfolders (yyyy-mm-dd) of a landing folder, oldest first."""
    import re

    return sorted(n for n in fs.list_names(spark, folder) if re.fullmatch(r"\d{4}-\d{2}-\d{2}", n))


def backfill(loader: Loader, spec: LoadSpec, progress_path: str, max_steps: int | None = None) -> DataFrame:
    """Replay a folder one delivery date at a time, oldest first, in one distributed pass.

    The result equals loading each date's files as one batch in turn: the first
    creates the target, later ones upsert it, and each step's mark is the later of
    the previous mark and the step's newest validated value.  Because an upsert
    replaces whole rows, the pending dates collapse into one upsert of the last line
    per key over all of them; the per-date counts come from grouped aggregates over
    the staged lines, so the cost does not grow with the number of dates.

    Finished dates are recorded in a progress table, so a run that stopped resumes
    at the first date not yet loaded; ``max_steps`` bounds the dates one call loads.
    What a call is about to record is saved before it writes the target, so a stop
    between the write and the record changes no count.  A date whose lines have no key
    writes nothing.  Returns the progress rows of this config.
    """
    from loadbay.functions.columns import any_null

    spark = loader.spark
    wh = loader.warehouse
    if not wh.exists(progress_path):
        wh.write_full(spark.createDataFrame([], BACKFILL_SCHEMA), progress_path, allow_empty=True)
    mine = (F.col("config_id") == spec.config_id) & (F.col("target_table") == spec.target_table)
    done = {r["delivery_date"].isoformat() for r in wh.read(progress_path).where(mine).select("delivery_date").collect()}
    folder = f"{loader.landing_root}/{spec.source_path}"
    pending = [d for d in delivery_dates(spark, folder) if d not in done]
    plan_path = f"{progress_path}_plan_{spec.config_id}"
    planned = []
    if wh.exists(plan_path):
        planned = [r for r in wh.read(plan_path).where(mine).orderBy("delivery_date").collect() if r["delivery_date"].isoformat() not in done]
    if planned:  # stopped before its dates were recorded
        pending = [r["delivery_date"].isoformat() for r in planned]
    elif max_steps is not None:
        pending = pending[:max_steps]
    if not pending:
        return wh.read(progress_path).where(mine)

    current = _current_spec(loader, spec)
    target = loader.target_path(current)
    dialect = CsvDialect(
        delimiter=current.delimiter,
        header=current.header_flag.strip().lower() == "true",
        infer_schema=current.infer_schema.strip().lower() == "true",
    )
    lines = read_csv(spark, [f"{folder}/{d}" for d in pending], dialect).frame
    day = F.to_date(F.regexp_extract(F.col(f"{ARRIVAL}.file"), r"/(\d{4}-\d{2}-\d{2})/[^/]*$", 1))
    # Stage the parsed lines once; every count below and the upsert read the staged copy.
    staged_path = f"{target}.__backfill-{uuid.uuid4().hex}"
    lines.withColumn("__day", day).write.parquet(staged_path)
    try:
        staged = spark.read.parquet(staged_path)
        steps = [tuple(r) for r in planned] or _replay_steps(wh, current, staged, target)
        wh.write_full(spark.createDataFrame(steps, BACKFILL_SCHEMA), plan_path)
        if not staged.where(~any_null(current.keys)).isEmpty():
            load_spec = LoadSpec(**{**asdict(current), "incremental_key_1": None, "incremental_key_2": None})
            loader.sources[spec.config_id] = staged.drop("__day")
            try:
                result = loader.load(load_spec)
            finally:
                loader.sources.pop(spec.config_id, None)
            if result.status != "success":
                raise RuntimeError(f"backfill of {pending[0]}..{pending[-1]} failed: {result.error_message}")
            mark = steps[-1][-1]
            if mark is not None and (current.incremental_key_1 or "").lower() in {c.lower() for c in staged.columns}:
                loader.store_mark(current, staged.schema, RunResult(config_id=spec.config_id, status="success", new_mark=mark))
        wh.write_append(spark.createDataFrame(steps, BACKFILL_SCHEMA), progress_path)
    finally:
        fs.delete(spark, staged_path)
    return wh.read(progress_path).where(mine)


def _replay_steps(wh: Warehouse, spec: LoadSpec, staged: DataFrame, target: str) -> list[tuple]:
    """The progress row of each staged date, had the dates been loaded one after the other."""
    from loadbay.functions.columns import any_null

    keys = [col(k) for k in spec.keys]
    types = {f.name.lower(): f.dataType for f in staged.schema.fields}
    mark_type = types.get((spec.incremental_key_1 or "").lower())
    per_day = staged.groupBy("__day").agg(
        F.count(F.lit(1)).alias("source_count"), F.count_if(any_null(spec.keys)).alias("rejected_records")
    )
    mark_of = F.max_by(col(spec.incremental_key_1), F.col(ARRIVAL)) if mark_type is not None else F.lit(None)
    per_key_day = staged.where(~any_null(spec.keys)).groupBy("__day", *keys).agg(mark_of.alias("__mark"))
    seen = per_key_day.groupBy(*keys).agg(F.min("__day").alias("__first"))
    target_rows = 0
    if wh.exists(target):
        target_rows = wh.count(target)
        existing = wh.read(target).select(*keys).distinct().withColumn("__old", F.lit(True))
        seen = seen.join(existing, spec.keys, "left")
    else:
        seen = seen.withColumn("__old", F.lit(None).cast("boolean"))
    per_day_keys = per_key_day.join(seen, spec.keys).groupBy("__day").agg(
        F.count(F.lit(1)).alias("final_count"),
        F.count_if((F.col("__first") == F.col("__day")) & F.col("__old").isNull()).alias("inserted"),
        F.max("__mark").alias("__day_max"),
    )
    rows = []
    mark = spec.incremental_value_1
    for r in per_day.join(per_day_keys, "__day", "left").orderBy("__day").collect():
        if mark_type is not None and r["__day_max"] is not None:
            new = wm.mark_literal(_mark_text(r["__day_max"]), mark_type)
            old = wm.mark_literal(mark, mark_type)
            if old is None or (new is not None and new > old):
                mark = _mark_text(r["__day_max"])
        final, inserted = r["final_count"] or 0, r["inserted"] or 0
        target_rows += inserted
        duplicates = r["source_count"] - r["rejected_records"] - final
        rows.append((spec.config_id, spec.target_table, r["__day"], r["source_count"], r["rejected_records"],
                     duplicates, inserted, final - inserted, target_rows, mark))
    return rows


def _mark_text(value) -> str:
    import datetime as _dt

    if isinstance(value, _dt.datetime):
        return value.strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(value, _dt.date):
        return value.isoformat()
    return str(value)


def _current_spec(loader: Loader, spec: LoadSpec) -> LoadSpec:
    """The spec with its marks as currently stored in the config table."""
    if loader.config_path is None:
        return spec
    rows = (
        control.normalize(loader.warehouse.read(loader.config_path))
        .where((F.col("config_id") == spec.config_id) & (F.col("target_table") == spec.target_table))
        .limit(1)
        .collect()
    )
    if not rows:
        return spec
    stored = LoadSpec.from_row(rows[0])
    return LoadSpec(**{**asdict(spec), "incremental_value_1": stored.incremental_value_1,
                       "incremental_value_2": stored.incremental_value_2})
