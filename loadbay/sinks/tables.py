"""Target tables stored as Parquet folders, addressed as ``catalog.schema.table``.

A table lives at ``<root>/<catalog>.db/<schema>/<table>``.  Full loads and upserts
write a sibling staging folder and swap it in with two renames, so a failed write
leaves the old table readable; an append adds files in place.  A side file
``_loadbay_schema.json`` keeps the table's column order and types, so tables whose
files differ (appended columns, widened types, partition columns) read back whole.

An upsert replaces only folders that hold or receive a batch row: partitions of a
partitioned table, and otherwise folders by a hash of the key, into which larger tables
are laid when they take their first upsert.  The other files stay the same files.

This gives one-writer-per-table semantics, not a transaction log.  Only writers put an
interrupted swap right; a reader that arrives between the two renames reads the copy that
was set aside and moves nothing.  On object stores a rename is a copy.
"""

from __future__ import annotations

import json
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadbay.functions.columns import col, observed
from loadbay.operators.merge import align_batch, upsert_rows
from loadbay.sinks import folders, fs
from loadbay.sinks.folders import Layout

SCHEMA_FILE = "_loadbay_schema.json"
APPLIED_FILE = "_loadbay_applied.json"
BATCH_DIR = "microbatch-"
STAGING_MARK = ".__staging-"
ASIDE_MARK = ".__previous-"


class TargetNameError(ValueError):
    """A target name that is empty or could escape the warehouse folder."""


class EmptyBatchError(RuntimeError):
    """A batch that keeps no row; writing it would empty the target."""


class KeyViolationError(ValueError):
    """An upsert batch with NULL or repeated keys."""


@dataclass
class WriteResult:
    """What a write did.  ``rows_written`` is the batch size, updates included."""

    rows_written: int
    inserted: int | None = None
    updated: int | None = None
    target_before: int | None = None
    target_after: int | None = None


def check_name_part(part: str | None, what: str) -> str:
    if part is None or part == "":
        raise TargetNameError(f"{what} name is empty")
    if "/" in part or "\\" in part or ".." in part:
        raise TargetNameError(f"{what} name {part!r} holds a path separator or '..'")
    return part


class Warehouse:
    """Resolves target names to folders under one root and reads and writes them."""

    def __init__(self, spark: SparkSession, root: str, folder_bytes: int = 256 * 1024 * 1024):
        """``folder_bytes`` is the size aimed at for a hash folder of a table that takes upserts."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.folder_bytes = folder_bytes

    # ---- naming -------------------------------------------------------------------
    def path_for(self, catalog: str, schema: str, table: str) -> str:
        check_name_part(catalog, "catalog")
        check_name_part(schema, "schema")
        check_name_part(table, "table")
        return f"{self.root}/{catalog}.db/{schema}/{table}"

    def resolve(self, name: str) -> str:
        """Folder of ``catalog.schema.table``; a name without three parts is an error."""
        if name is None:
            raise TargetNameError("table name is empty")
        parts = name.split(".")
        if len(parts) != 3:
            raise TargetNameError(f"table name {name!r} is not catalog.schema.table")
        return self.path_for(*parts)

    # ---- reading ------------------------------------------------------------------
    def exists(self, path: str) -> bool:
        return self._readable(path) is not None

    def _set_aside(self, path: str) -> list[str]:
        """Copies of the table that swaps set aside, oldest first."""
        parent, _, base = path.rpartition("/")
        names = sorted(n for n in fs.list_names(self.spark, parent) if n.startswith(base + ASIDE_MARK))
        return [f"{parent}/{name}" for name in names]

    def _readable(self, path: str) -> str | None:
        """The table's folder, or the newest copy set aside while a swap is under way."""
        if fs.exists(self.spark, path):
            return path
        asides = self._set_aside(path)
        if fs.exists(self.spark, path):  # the swap ended meanwhile
            return path
        return asides[-1] if asides else None

    def leftovers(self, path: str) -> list[str]:
        """Folders of stopped writes beside the table, for its owner to look at and delete."""
        parent, _, base = path.rpartition("/")
        return [f"{parent}/{n}" for n in sorted(fs.list_names(self.spark, parent)) if n.startswith(f"{base}.__")]

    def stored_schema(self, path: str) -> tuple[T.StructType | None, list[str]]:
        text = fs.read_text(self.spark, f"{path}/{SCHEMA_FILE}")
        if text is None:
            return None, []
        meta = json.loads(text)
        return T.StructType.fromJson(meta["schema"]), meta.get("partition_by", [])

    def layout(self, path: str) -> Layout:
        meta = json.loads(fs.read_text(self.spark, f"{path}/{SCHEMA_FILE}") or "{}")
        return Layout(tuple(meta.get("partition_by", [])), tuple(meta.get("hash_by", [])), meta.get("folders", 0))

    def read(self, path: str) -> DataFrame:
        """Read a table back with its stored column order and types."""
        found = self._readable(path)
        if found is None:
            raise FileNotFoundError(f"no table at {path}")
        path = found
        schema, _ = self.stored_schema(path)
        if schema is None:
            return self.spark.read.option("mergeSchema", "true").parquet(path)
        layout = self.layout(path)
        swap = folders.planned(self.spark, path) if layout.columns else None
        if swap is not None:  # a stopped writer left folders to move
            schema = T.StructType.fromJson(json.loads(swap.table)["schema"])
            waiting = [n for n in swap.moved if fs.exists(self.spark, f"{swap.staging}/{n}")]
            gone = {*waiting, *swap.dropped}
            kept = [n for n in folders.names_under(self.spark, path, len(layout.columns)) if n not in gone]
            frame = self._folders(path, kept, layout, schema).union(self._folders(swap.staging, waiting, layout, schema))
        else:
            reader = self.spark.read.schema(_with_folder(schema, layout))
            if not layout.columns and fs.any_match(self.spark, f"{path}/{BATCH_DIR}*"):
                reader = reader.option("recursiveFileLookup", "true")
            frame = reader.parquet(path)
        return frame.select(*[col(f.name) for f in schema.fields])

    def _folders(self, path: str, names: list[str], layout: Layout, schema: T.StructType) -> DataFrame:
        frame = folders.read_folders(self.spark, path, names, _with_folder(schema, layout))
        return frame.select(*[col(f.name) for f in schema.fields])

    def read_name(self, name: str) -> DataFrame:
        return self.read(self.resolve(name))

    def count(self, path: str) -> int | None:
        return self.read(path).count() if self.exists(path) else None

    # ---- recovery -----------------------------------------------------------------
    def recover(self, path: str) -> bool:
        """If a swap stopped after setting the old table aside, put it back.  For writers only.

        Returns True when a set-aside copy was restored or folders that a stopped write had
        planned to replace were moved.  Staging folders of stopped writes are siblings of
        the table and never read as table rows.
        """
        if fs.exists(self.spark, path):
            return folders.finish(self.spark, path, SCHEMA_FILE)
        asides = self._set_aside(path)
        if not asides:
            return False
        fs.rename(self.spark, asides[-1], path)
        return True

    # ---- writing ------------------------------------------------------------------
    def _write_schema(self, path: str, schema: T.StructType, layout: Layout = Layout()) -> None:
        fs.write_text(self.spark, f"{path}/{SCHEMA_FILE}", _schema_text(schema, layout))

    def _write_staging(self, frame: DataFrame, path: str, layout: Layout) -> str:
        token = f"{uuid.uuid1().int >> 64:016x}{uuid.uuid4().hex[:8]}"
        staging = f"{path}{STAGING_MARK}{token}"
        if layout.columns:
            # Rebalance lets adaptive execution split a hot partition value across tasks.
            layout.placed(frame).hint("rebalance", *layout.columns).write.partitionBy(*layout.columns).parquet(staging)
        else:
            frame.write.parquet(staging)
        return staging

    def _stage(self, frame: DataFrame, path: str, layout: Layout = Layout()) -> str:
        staging = self._write_staging(frame, path, layout)
        self._write_schema(staging, frame.schema, layout)
        applied = self._applied(path)
        if applied:
            fs.write_text(self.spark, f"{staging}/{APPLIED_FILE}", json.dumps(applied))
        return staging

    def _applied(self, path: str) -> dict[str, str]:
        """Per stream the last number that ``write_append_once`` added, also before a rewrite."""
        applied = json.loads(fs.read_text(self.spark, f"{path}/{APPLIED_FILE}") or "{}")
        for name in fs.list_names(self.spark, path):
            if name.startswith(BATCH_DIR):
                stream, _, number = name.removeprefix(BATCH_DIR).rpartition("-")
                applied[stream] = max(number, applied.get(stream, ""))
        return applied

    def _swap_in(self, staging: str, path: str) -> None:
        """Replace ``path`` by ``staging``: set the old table aside, rename, drop it."""
        parent = path.rpartition("/")[0]
        fs.mkdirs(self.spark, parent)
        aside = None
        if fs.exists(self.spark, path):
            aside = f"{path}{ASIDE_MARK}{time.time_ns():020d}"
            fs.rename(self.spark, path, aside)
        try:
            fs.rename(self.spark, staging, path)
        except Exception:
            if aside is not None:
                fs.rename(self.spark, aside, path)
            raise
        if aside is not None:
            fs.delete(self.spark, aside)

    def write_full(
        self,
        frame: DataFrame,
        path: str,
        partition_by: list[str] | None = None,
        allow_empty: bool = False,
        layout: Layout | None = None,
    ) -> WriteResult:
        """Replace the table's rows and schema with the batch (staging, then swap).

        A batch without rows is refused before the swap unless ``allow_empty`` is set.
        """
        layout = layout or Layout(partition_by=tuple(partition_by or ()))
        self.recover(path)
        obs = Observation(f"full-{uuid.uuid4().hex}")
        staging = self._stage(frame.observe(obs, F.count(F.lit(1)).alias("rows")), path, layout)
        rows = int(observed(obs).get("rows", 0))
        if not rows:  # a streaming micro-batch reports no observed counts; file footers have them
            rows = self.spark.read.schema(frame.schema).parquet(staging).count()
        if not rows and not allow_empty:
            fs.delete(self.spark, staging)
            raise EmptyBatchError("the batch has no row; the target is left as it was")
        self._swap_in(staging, path)
        return WriteResult(rows_written=rows, inserted=rows, updated=0, target_after=rows)

    def write_append(self, frame: DataFrame, path: str, partition_by: list[str] | None = None) -> WriteResult:
        """Add the batch's rows; new columns widen the table and old rows read NULL there.

        ``partition_by`` lays out a table that does not exist yet; later ones keep their layout.
        """
        self.recover(path)
        if not self.exists(path):
            return self.write_full(frame, path, partition_by, allow_empty=True)
        target_schema, _ = self.stored_schema(path)
        layout = self.layout(path)
        if target_schema is None:
            target_schema = self.read(path).schema
        batch, merged = align_batch(frame, target_schema)
        if merged != target_schema:  # first, so that a stop after the data hides no column
            if layout.hash_by and _key_types(merged, layout.hash_by) != _key_types(target_schema, layout.hash_by):
                self.write_full(self.read(path), path)  # hashes of the wider type name other folders
                layout = Layout()
            self._write_schema(path, merged, layout)
        obs = Observation(f"append-{uuid.uuid4().hex}")
        batch = batch.observe(obs, F.count(F.lit(1)).alias("rows"))
        if layout.columns:
            writer = layout.placed(batch).hint("rebalance", *layout.columns).write.mode("append").partitionBy(*layout.columns)
        else:
            writer = batch.write.mode("append")
        writer.parquet(path)
        rows = int(observed(obs).get("rows", 0))
        return WriteResult(rows_written=rows, inserted=rows, updated=0)

    def write_append_once(self, frame: DataFrame, path: str, token: str) -> WriteResult | None:
        """Append a batch at most once: its files land in one sub-folder named by ``token``.

        A token is ``<stream>-<number>`` with numbers that sort in the stream's order.
        The batch is staged and renamed in whole, so a replayed batch adds nothing, also
        after the table was rewritten; a stopped one left no rows behind.  Returns None
        for a replay.
        """
        self.recover(path)
        sub = f"{path}/{BATCH_DIR}{token}"
        stream, _, number = token.rpartition("-")
        if fs.exists(self.spark, path):
            if number <= self._applied(path).get(stream, ""):
                return None
            target_schema, _ = self.stored_schema(path)
            if self.layout(path).columns:
                raise ValueError("a table kept in folders takes no batches that are appended once")
            frame, merged = align_batch(frame, target_schema) if target_schema is not None else (frame, frame.schema)
        else:
            target_schema, merged = None, frame.schema
        obs = Observation(f"append-once-{uuid.uuid4().hex}")
        staging = f"{path}{STAGING_MARK}{uuid.uuid4().hex}"
        frame.observe(obs, F.count(F.lit(1)).alias("rows")).write.parquet(staging)
        rows = int(observed(obs).get("rows", 0))
        if merged != target_schema:  # first, so that a stop after the rename hides no column
            self._write_schema(path, merged)
        fs.rename(self.spark, staging, sub)
        return WriteResult(rows_written=rows, inserted=rows, updated=0)

    def compact(self, path: str, target_file_bytes: int = 128 * 1024 * 1024) -> tuple[int, int]:
        """Rewrite a table into about size / ``target_file_bytes`` files, through a swap.

        For tables that grow by many small appends, such as the audit table.  Rows,
        columns and partitioning are kept; returns (files before, files after).
        """
        before, size = fs.data_bytes(self.spark, path)
        layout = self.layout(path)
        wanted = max(1, -(-size // target_file_bytes))
        if before <= wanted:
            return before, before
        frame = self.read(path)
        self.write_full(frame if layout.columns else frame.coalesce(wanted), path, layout=layout, allow_empty=True)
        return before, fs.data_bytes(self.spark, path)[0]

    def write_upsert(
        self,
        batch: DataFrame,
        path: str,
        keys: list[str],
        check_keys: bool = True,
        partition_by: list[str] | None = None,
    ) -> WriteResult:
        """Keyed upsert: batch rows replace target rows with the same key, new keys are added.

        A missing target is created by a full load, partitioned by ``partition_by``.  Matched
        rows take every batch column, NULLs included; columns only the target has keep their
        values.  The batch is evaluated once, into a table beside the target.  Only folders
        that hold or receive one of its rows are written; a matched row may change folders.
        """
        if not keys:
            raise KeyViolationError("an upsert needs a key")
        self.recover(path)
        staged = f"{path}.__batch-{uuid.uuid4().hex}"
        batch.write.parquet(staged)
        try:
            rows = self.spark.read.schema(batch.schema).parquet(staged)
            if check_keys:
                check_unique_keys(rows, keys)
            if not self.exists(path):
                return self.write_full(rows, path, allow_empty=True, layout=self._new_layout(staged, keys, partition_by))
            schema, _ = self.stored_schema(path)
            layout = self.layout(path)
            if layout.partition_by or (layout.hash_by and self._fits(path, layout, schema, rows, keys)):
                return self._replace_folders(rows, path, keys, schema, layout)
            return self._rewrite(rows, path, keys)
        finally:
            fs.delete(self.spark, staged)

    def _new_layout(self, path: str, keys: list[str], partition_by: list[str] | None = None) -> Layout:
        """Partitions if asked for, else hash folders for what is larger than one of them."""
        wanted = -(-fs.data_bytes(self.spark, path)[1] // self.folder_bytes)
        if partition_by or wanted < 2:
            return Layout(partition_by=tuple(partition_by or ()))
        return Layout(hash_by=tuple(keys), folders=2 * wanted)

    def _fits(self, path: str, layout: Layout, schema: T.StructType, rows: DataFrame, keys: list[str]) -> bool:
        """Whether hash folders still serve: same key, same key types, and not grown far beyond their size."""
        if [k.lower() for k in layout.hash_by] != [k.lower() for k in keys]:
            return False
        _, merged = align_batch(rows, schema)
        if _key_types(merged, keys) != _key_types(schema, keys):
            return False
        return fs.data_bytes(self.spark, path)[1] <= 4 * self.folder_bytes * layout.folders

    def _replace_folders(self, rows: DataFrame, path: str, keys: list[str], schema: T.StructType, layout: Layout) -> WriteResult:
        aligned, merged = align_batch(rows, schema)
        before = self.read(path).count()  # from file footers
        touched = layout.placed(aligned).select(*[col(c) for c in layout.columns])
        if layout.partition_by:  # a matched row leaves the partition it was in
            key_cols = [f.name for f in schema.fields if f.name.lower() in {k.lower() for k in keys}]
            own = self.read(path).select(*{c: col(c) for c in [*key_cols, *layout.columns]}.values())
            left = own.join(aligned.select(*[col(k) for k in key_cols]), key_cols, "left_semi")
            touched = touched.union(left.select(*[col(c) for c in layout.columns]))
        # Spark names the folders of these values; only the names are needed
        marks = f"{path}.__folders-{uuid.uuid4().hex}"
        touched.distinct().withColumn("__loadbay_mark", F.lit(1)).write.partitionBy(*layout.columns).parquet(marks)
        names = folders.names_under(self.spark, marks, len(layout.columns))
        fs.delete(self.spark, marks)
        existing = [n for n in names if fs.exists(self.spark, f"{path}/{n}")]
        merge = upsert_rows(self._folders(path, existing, layout, schema), rows, keys)
        staging = self._write_staging(merge.frame, path, layout)
        metrics = merge.metrics()
        moved = folders.names_under(self.spark, staging, len(layout.columns))
        swap = folders.Swap(staging, moved, [n for n in existing if n not in moved], _schema_text(merged, layout))
        if moved or swap.dropped:
            folders.commit(self.spark, path, swap)
            folders.finish(self.spark, path, SCHEMA_FILE)
        else:
            fs.delete(self.spark, staging)
        return _upsert_result(metrics, before)

    def _rewrite(self, rows: DataFrame, path: str, keys: list[str]) -> WriteResult:
        """Upsert by writing the whole table anew, in hash folders if it has grown large."""
        merge = upsert_rows(self.read(path), rows, keys)
        staging = self._stage(merge.frame, path, self._new_layout(path, keys))
        metrics = merge.metrics()
        self._swap_in(staging, path)
        return _upsert_result(metrics, int(metrics.get("target_before", 0)))


def _schema_text(schema: T.StructType, layout: Layout) -> str:
    meta = {"schema": json.loads(schema.json()), "partition_by": list(layout.partition_by)}
    if layout.hash_by:
        meta |= {"hash_by": list(layout.hash_by), "folders": layout.folders}
    return json.dumps(meta)


def _with_folder(schema: T.StructType, layout: Layout) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField(folders.HASH_FOLDER, T.IntegerType())]) if layout.hash_by else schema


def _key_types(schema: T.StructType, keys) -> list[T.DataType]:
    types = {f.name.lower(): f.dataType for f in schema.fields}
    return [types[k.lower()] for k in keys]


def _upsert_result(metrics: dict, before: int) -> WriteResult:
    """Counts of an upsert from what its merge observed over the folders it read."""
    batch_rows = int(metrics.get("batch_rows", 0))
    updated = int(metrics.get("updated", metrics.get("target_before", 0) - metrics.get("target_kept", 0)))
    inserted = batch_rows - updated
    return WriteResult(batch_rows, inserted, updated, target_before=before, target_after=before + inserted)


def check_unique_keys(batch: DataFrame, keys: list[str]) -> None:
    """Refuse a batch with a NULL key part or a key on two rows."""
    null_cond = F.lit(False)
    for k in keys:
        null_cond = null_cond | col(k).isNull()
    nulls = batch.where(null_cond).limit(1).count()
    if nulls:
        raise KeyViolationError("batch holds a NULL key")
    repeated = batch.groupBy(*[col(k) for k in keys]).count().where(F.col("count") > 1).limit(1).count()
    if repeated:
        raise KeyViolationError("batch holds a repeated key")
