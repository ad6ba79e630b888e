"""Parquet and JSON-lines folders as batches, with the same arrival order as CSV reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadbay.functions.columns import ARRIVAL
from loadbay.sources.csv import SourceMissingError


def _with_arrival(frame: DataFrame) -> DataFrame:
    arrival = F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("pos"),
    )
    return frame.select("*", "_metadata").withColumn(ARRIVAL, arrival).drop("_metadata")


def read_parquet(spark: SparkSession, path: str, arrival: bool = True) -> DataFrame:
    """A Parquet source with its own column names and types; no null-token handling."""
    if not path:
        raise SourceMissingError("no source folder is set")
    try:
        frame = spark.read.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            raise SourceMissingError(f"source folder {path} does not exist or holds no files") from exc
        raise
    return _with_arrival(frame) if arrival else frame


def read_json(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    arrival: bool = True,
    timestamp_format: str = "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
) -> DataFrame:
    """A folder of JSON-lines records; nested objects stay structs.

    With a schema, fields a record omits read NULL and text values stay as written.
    """
    if not path:
        raise SourceMissingError("no source folder is set")
    reader = (
        spark.read.option("recursiveFileLookup", "true")
        .option("timestampFormat", timestamp_format)
        .option("timestampNTZFormat", timestamp_format)
        .option("dateFormat", "yyyy-MM-dd")
        .option("mode", "PERMISSIVE")
    )
    if schema is not None:
        reader = reader.schema(schema)
    try:
        frame = reader.json(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            raise SourceMissingError(f"source folder {path} does not exist or holds no files") from exc
        raise
    return _with_arrival(frame) if arrival else frame
