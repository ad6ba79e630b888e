"""CSV folders: every file of a folder as one table, each file named by its own header.

Spark's CSV reader applies one header to every file it reads.  Deliveries into one
folder change their headers over time (a new column, swapped columns), so the
reader first reads only the first line of each file, groups the files by header,
reads each group with Spark's CSV reader and unions the groups by column name.
Types are inferred per group by Spark and reconciled across groups; a column on whose
type the groups disagree is read as text from the start, so ``007`` stays ``007``.

Dialect decisions: the text ``null`` and unquoted empty fields read as NULL, a quoted
empty field is an empty string, the double quote escapes itself (RFC 4180), values
may span lines, and blanks are kept.
"""

from __future__ import annotations

import csv as _csv
import hashlib
import io
import re
import threading
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace
from urllib.parse import quote

import pandas as pd
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadbay.functions.columns import ARRIVAL, col, observed
from loadbay.operators.merge import wider_type

CORRUPT = "__loadbay_malformed"


class SourceMissingError(FileNotFoundError):
    """A source folder that is unset, absent or holds no files."""


class MalformedLineError(ValueError):
    """A line that does not match its header or schema, in fail mode."""


@dataclass
class CsvDialect:
    delimiter: str = ","
    header: bool = True
    infer_schema: bool = True
    null_value: str = "null"
    multiline: bool | None = True
    """Whether values may span lines; None looks through the files first (see `spans_lines`)."""
    quote: str = '"'
    escape: str = '"'
    encoding: str = "UTF-8"
    glob: str | None = None

    def reader_options(self) -> dict:
        return {
            "sep": self.delimiter,
            "quote": self.quote,
            "escape": self.escape,
            "nullValue": self.null_value,
            "multiLine": str(self.multiline).lower(),
            "encoding": self.encoding,
            "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false",
            "timestampFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
            "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
            "dateFormat": "yyyy-MM-dd",
        }


@dataclass
class CsvRead:
    """A CSV read: the rows, the files read, and malformed-line counters when asked for."""

    frame: DataFrame
    files: int
    malformed: Observation | None = None
    headers: list[list[str]] = field(default_factory=list)

    def malformed_count(self) -> int:
        if self.malformed is None:
            return 0
        return int(observed(self.malformed).get("malformed", 0))


class KnownTypes:
    """Column types found by inference, for reads of the same unchanged files to share.

    Types are kept by dialect and by each file's path, size and modification time, so a
    changed, new or missing file means a new inference.  Concurrent reads wait for each other.
    """

    def __init__(self):
        self._found: dict[bytes, T.StructType] = {}
        self._locks: dict[bytes, threading.Lock] = {}

    def get(self, key: tuple, infer: Callable[[], T.StructType]) -> T.StructType:
        key = hashlib.sha256(repr(key).encode("utf-8", "surrogatepass")).digest()  # a folder may hold very many files
        with self._locks.setdefault(key, threading.Lock()):
            if key not in self._found:
                self._found[key] = infer()
            return self._found[key]


MANY_FILES = 100
"""Files of one header beyond which types are inferred from an ordinary scan."""
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def list_in_few_tasks(spark: SparkSession) -> None:
    """Let the session list named files in a few tasks per core instead of one task per file.

    With thousands of small files, starting those tasks takes longer than reading the files.
    A number that the session was given is left alone.
    """
    if spark.conf.get(LISTING_TASKS) == "10000":  # Spark's default
        spark.conf.set(LISTING_TASKS, str(4 * spark.sparkContext.defaultParallelism))


def list_files(spark: SparkSession, paths: str | list[str], glob: str | None = None) -> DataFrame:
    """Path, size and modification time of every file under ``paths``, without reading contents."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(paths).select("path", "length", "modificationTime")


def _first_lines(delimiter: str, quote: str, encoding: str):
    """Per partition of file paths: the parsed first line of each file, read with Arrow."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import pyarrow.fs as pafs

        for batch in batches:
            headers = []
            for uri in batch["path"]:
                fs, inner = pafs.FileSystem.from_uri(_arrow_uri(uri))
                with fs.open_input_stream(inner) as stream:
                    head = b""
                    while b"\n" not in head:
                        chunk = stream.read(65536)
                        if not chunk:
                            break
                        head += chunk
                line = head.split(b"\n", 1)[0].rstrip(b"\r").decode(encoding)
                if line.startswith("﻿"):
                    line = line[1:]
                if line == "":
                    headers.append(None)
                else:
                    row = next(_csv.reader(io.StringIO(line), delimiter=delimiter, quotechar=quote))
                    headers.append(row)
            yield pd.DataFrame({"path": batch["path"], "header": headers})

    return read


def _arrow_uri(uri: str) -> str:
    if uri.startswith("file:/") and not uri.startswith("file:///"):
        uri = "file:///" + uri[len("file:/"):].lstrip("/")
    # Spark lists paths as they are named; an address has blanks and the like escaped
    scheme, colon, rest = uri.partition(":")
    return scheme + colon + quote(rest)


def spans_lines(spark: SparkSession, paths: str | list[str], dialect: CsvDialect | None = None) -> bool:
    """Whether a quoted value in the files under ``paths`` may hold a line break.

    A value that goes on in the next line leaves its first line with an odd number of quotes,
    so files are read as plain lines, in splits, up to the first such line.  A stray quote
    counts as well: the answer may be a needless yes, never a wrong no.  Encodings that the
    line reader does not know give yes.
    """
    dialect = dialect or CsvDialect()
    if dialect.encoding.upper() not in ("UTF-8", "UTF8", "US-ASCII", "ISO-8859-1"):
        return True
    reader = spark.read.option("recursiveFileLookup", "true")
    if dialect.glob:
        reader = reader.option("pathGlobFilter", dialect.glob)
    line = F.col("value")
    if dialect.escape != dialect.quote:  # an escaped character, quotes included, neither opens nor closes a value
        line = F.regexp_replace(line, F.lit(re.escape(dialect.escape) + "."), F.lit(""))
    quotes = F.length(line) - F.length(F.replace(line, F.lit(dialect.quote), F.lit("")))
    return not reader.text(paths).where(quotes % (2 * len(dialect.quote)) != 0).isEmpty()


def file_headers(spark: SparkSession, files: DataFrame, dialect: CsvDialect) -> DataFrame:
    """(path, header) for each file; header is NULL for an empty file."""
    schema = "path string, header array<string>"
    return files.select("path").mapInPandas(_first_lines(dialect.delimiter, dialect.quote, dialect.encoding), schema)


def _arrival(by_time: bool) -> Column:
    parts = []
    if by_time:
        parts.append(F.col("_metadata.file_modification_time").alias("time"))
    parts += [
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("pos"),
    ]
    return F.struct(*parts)


def _merge_types(types: list[T.DataType]) -> T.DataType:
    out = types[0]
    for t in types[1:]:
        w = wider_type(out, t)
        if w is None:
            if isinstance(out, (T.IntegerType, T.LongType)) and isinstance(t, (T.IntegerType, T.LongType, T.DoubleType)):
                w = T.DoubleType()
            elif isinstance(t, (T.IntegerType, T.LongType)) and isinstance(out, T.DoubleType):
                w = T.DoubleType()
            else:
                w = T.StringType()
        out = w
    return out


def read_csv(
    spark: SparkSession,
    paths: str | list[str] | None,
    dialect: CsvDialect | None = None,
    schema: T.StructType | None = None,
    on_malformed: str = "permissive",
    arrival: bool = True,
    arrival_by_time: bool = False,
    where=None,
    known_types: KnownTypes | None = None,
) -> CsvRead:
    """Read every CSV file under ``paths`` as one table.

    ``schema`` gives column types by name (matched to each file's header, ignoring
    case); columns it lacks are dropped and columns a file lacks read NULL.
    ``on_malformed`` is one of ``permissive`` (short lines padded, long lines cut),
    ``drop`` (malformed lines removed and counted), ``keep`` (kept and counted, raw
    text in column ``_malformed``) or ``fail`` (the read fails naming the line).
    ``where`` (a Column, or a function of the group's frame giving one) is applied right after parsing, before arrival positions are assigned,
    so it reaches the scan.  With ``arrival`` the result carries a hidden column
    giving each row's (file, block, position); ``arrival_by_time`` puts the file's
    modification time first.  ``known_types`` is shared by reads that may need the same inference.
    """
    if paths is None or paths == "" or paths == []:
        raise SourceMissingError("no source folder is set")
    dialect = dialect or CsvDialect()
    if on_malformed not in ("permissive", "drop", "keep", "fail"):
        raise ValueError(f"unknown malformed-line mode {on_malformed!r}")
    list_in_few_tasks(spark)
    stamps = {}
    try:
        files = list_files(spark, paths, dialect.glob)
        if known_types is not None:
            stamps = {r["path"]: (r["length"], r["modificationTime"]) for r in files.collect()}
        if dialect.header:
            listing = file_headers(spark, files, dialect).collect()
        else:
            listing = [(r["path"], None) for r in files.collect()]
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise SourceMissingError(f"source folder {paths} does not exist") from exc
        raise
    if not listing:
        raise SourceMissingError(f"source folder {paths} holds no files")
    if dialect.multiline is None:
        dialect = replace(dialect, multiline=spans_lines(spark, paths, dialect))

    groups: dict[tuple, list[str]] = {}
    for path, header in listing:
        if dialect.header and header is None:
            continue  # an empty file has no header and no rows
        groups.setdefault(tuple(header) if header else (), []).append(path)
    group_items = sorted(groups.items(), key=lambda kv: min(kv[1]))

    keep_corrupt = on_malformed != "permissive"
    malformed_obs = Observation(f"malformed-{uuid.uuid4().hex}") if keep_corrupt else None
    options = dialect.reader_options()

    def read_group(item, known: T.StructType | None = None) -> DataFrame:
        header, group_paths = item
        reader = spark.read.options(**options).option("header", str(dialect.header).lower())
        if schema is not None or keep_corrupt:
            reader = reader.schema(_group_schema(spark, header, schema, group_paths, dialect, keep_corrupt))
            reader = reader.option("columnNameOfCorruptRecord", CORRUPT).option("mode", "PERMISSIVE")
            if dialect.header:
                reader = reader.option("enforceSchema", "true")
        elif known is not None:
            reader = reader.schema(known).option("mode", "PERMISSIVE")
        else:
            reader = reader.option("inferSchema", str(dialect.infer_schema).lower()).option("mode", "PERMISSIVE")
            many = dialect.multiline and dialect.infer_schema and len(group_paths) > MANY_FILES
            infer = lambda: _types_of_many(spark, sorted(group_paths), dialect) if many else reader.csv(sorted(group_paths)).schema
            if known_types is not None:
                key = (repr(dialect), *[(p, stamps.get(p)) for p in sorted(group_paths)])
                reader = reader.schema(known_types.get(key, infer))
            elif many:
                reader = reader.schema(infer())
        frame = reader.csv(sorted(group_paths))
        frame = frame.select("*", F.col("_metadata").alias("_metadata"))
        if where is not None:
            frame = frame.where(where(frame) if callable(where) else where)
        if arrival:
            frame = frame.withColumn(ARRIVAL, _arrival(arrival_by_time))
        return frame.drop("_metadata")

    # Schema inference is a job per header group; the groups are inferred concurrently.
    if len(group_items) > 1:
        with ThreadPoolExecutor(max_workers=min(8, len(group_items))) as pool:
            frames = list(pool.map(read_group, group_items))
    else:
        frames = [read_group(item) for item in group_items]
    if schema is None and not keep_corrupt:
        wanted = [_disputed_as_text(frame, frames) for frame in frames]
        frames = [frame if known is None else read_group(item, known) for frame, item, known in zip(frames, group_items, wanted)]

    if not frames:
        raise SourceMissingError(f"source folder {paths} holds no rows")
    result = _union_by_name(frames, schema)
    if keep_corrupt:
        result = _handle_malformed(result, on_malformed, malformed_obs)
    return CsvRead(result, files=len(listing), malformed=malformed_obs, headers=[list(h) for h, _ in group_items])


def _types_of_many(spark: SparkSession, paths: list[str], dialect: CsvDialect) -> T.StructType:
    """The schema that Spark infers for multi-line files, found without opening them one by one.

    Spark's own inference of such files copies its settings and the list of a task's files anew for
    every file, which with thousands of small files takes far longer than reading them.  Here the
    files are read as text in an ordinary scan, and Spark infers the types from the lines.
    """
    options = dialect.reader_options() | {"header": str(dialect.header).lower()}
    named = spark.read.options(**options).csv(paths[:1] if dialect.header else paths).schema  # the files share a header
    text = spark.read.options(**options).schema(named).csv(paths).toDF(*[f"_c{i}" for i in range(len(named))])
    plain = options | {"header": "false", "sep": ",", "quote": '"', "escape": '"', "encoding": "UTF-8", "multiLine": "false"}
    lines = text.select(F.to_csv(F.struct("*"), plain | {"quoteAll": "true"})).rdd.map(lambda row: row[0])
    found = [f.dataType for f in spark.read.options(**plain).option("inferSchema", "true").csv(lines).schema]
    found += [T.StringType()] * (len(named) - len(found))  # files without a line
    return T.StructType([T.StructField(f.name, t) for f, t in zip(named, found)])


def _group_schema(spark, header, schema, paths, dialect, keep_corrupt) -> T.StructType:
    """Schema for one header group: the header's columns in file order, typed by name."""
    given = {f.name.lower(): f.dataType for f in schema.fields} if schema is not None else {}
    if header:
        names = list(header)
    else:
        width = len(
            spark.read.options(**dialect.reader_options()).option("header", "false").csv(sorted(paths)[:1]).columns
        )
        names = [f"_c{i}" for i in range(width)]
    fields = [T.StructField(n, given.get(n.lower(), T.StringType()), True) for n in names]
    if keep_corrupt:
        fields.append(T.StructField(CORRUPT, T.StringType(), True))
    return T.StructType(fields)


def _disputed_as_text(frame: DataFrame, frames: list[DataFrame]) -> T.StructType | None:
    """The frame's file schema with text for columns that only text can hold over all frames; None if nothing changes."""
    types: dict[str, list[T.DataType]] = {}
    for other in frames:
        for f in other.schema.fields:
            types.setdefault(f.name.lower(), []).append(f.dataType)
    own = [f for f in frame.schema.fields if f.name != ARRIVAL]
    merged = [_merge_types(types[f.name.lower()]) for f in own]
    if not any(isinstance(m, T.StringType) and not isinstance(f.dataType, T.StringType) for f, m in zip(own, merged)):
        return None
    return T.StructType([T.StructField(f.name, m if isinstance(m, T.StringType) else f.dataType) for f, m in zip(own, merged)])


def _union_by_name(frames: list[DataFrame], schema: T.StructType | None) -> DataFrame:
    """Union groups by column name (case ignored) with reconciled types."""
    order: list[str] = []
    types: dict[str, list[T.DataType]] = {}
    spelled: dict[str, str] = {}
    for frame in frames:
        for f in frame.schema.fields:
            key = f.name.lower()
            if key not in spelled:
                spelled[key] = f.name
                order.append(key)
            types.setdefault(key, []).append(f.dataType)
    if schema is not None:
        wanted = [f.name.lower() for f in schema.fields]
        extra = [k for k in order if k.startswith("__loadbay")]
        final_types = {f.name.lower(): f.dataType for f in schema.fields}
        for k in extra:
            final_types[k] = _merge_types(types[k])
        order = wanted + extra
        for f in schema.fields:
            spelled[f.name.lower()] = f.name
    else:
        final_types = {k: _merge_types(v) for k, v in types.items()}
        order = [k for k in order if not k.startswith("__loadbay")] + [k for k in order if k.startswith("__loadbay")]
    aligned = []
    for frame in frames:
        present = {f.name.lower(): f.name for f in frame.schema.fields}
        cols = []
        for k in order:
            if k in present:
                c = col(present[k])
                if frame.schema[present[k]].dataType != final_types[k]:
                    c = c.cast(final_types[k])
            else:
                c = F.lit(None).cast(final_types[k])
            cols.append(c.alias(spelled[k]))
        aligned.append(frame.select(*cols))
    out = aligned[0]
    for frame in aligned[1:]:
        out = out.unionByName(frame)
    return out


def _handle_malformed(frame: DataFrame, mode: str, obs: Observation) -> DataFrame:
    """Count, drop, keep or fail on malformed lines.

    The observation's checksum references every column, so every field of every
    line is parsed (and checked) even when later steps need only a few columns.
    """
    payload = [col(c) for c in frame.columns if c != CORRUPT]
    frame = frame.observe(
        obs,
        F.count_if(F.col(CORRUPT).isNotNull()).alias("malformed"),
        F.max(F.xxhash64(*payload)).alias("checksum"),
    )
    if mode == "drop":
        return frame.where(F.col(CORRUPT).isNull()).drop(CORRUPT)
    if mode == "keep":
        return frame.withColumnRenamed(CORRUPT, "_malformed")
    where = F.col(f"{ARRIVAL}.file") if ARRIVAL in frame.columns else F.lit("a file")
    message = F.concat(F.lit("malformed CSV line in "), where, F.lit(": "), F.col(CORRUPT))
    failing = F.when(F.col(CORRUPT).isNotNull(), F.raise_error(message)).isNull()
    return frame.where(failing).drop(CORRUPT)


LINE = "__loadbay_line"


def with_line_numbers(frame: DataFrame) -> DataFrame:
    """Add each row's 1-based line number within its file, from the arrival column.

    Valid for reads with ``multiline`` on, where a file is never split and its rows
    get consecutive positions.  The first position per file comes from a grouped
    minimum (one row per file), so no task gathers a whole file.
    """
    first = frame.groupBy(F.col(f"{ARRIVAL}.file").alias("__file")).agg(F.min(f"{ARRIVAL}.pos").alias("__first"))
    joined = frame.join(first, F.col(f"{ARRIVAL}.file") == F.col("__file"))
    return joined.withColumn(LINE, F.col(f"{ARRIVAL}.pos") - F.col("__first") + 1).drop("__file", "__first")
