"""Tables kept in folders, some of which can be replaced while the others stay as they are.

A table lies in folders by its partition columns or, if it has none and takes upserts, by a
hash of its key.  New contents of some folders are staged beside the table; then a plan file
in the table names them.  With that file the write counts: readers take the named folders
from the staging folder until they are moved, and a writer that finds the file finishes the
moves.  Before it, the old table is whole.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.columns import col
from loadbay.sinks import fs

PLAN_FILE = "_loadbay_swap.json"
HASH_FOLDER = "__loadbay_folder"


@dataclass(frozen=True)
class Layout:
    """Folders by ``partition_by``, or ``folders`` of them by a hash of the columns ``hash_by``."""

    partition_by: tuple[str, ...] = ()
    hash_by: tuple[str, ...] = ()
    folders: int = 0

    @property
    def columns(self) -> list[str]:
        """The columns whose values name the folders."""
        return list(self.partition_by) or ([HASH_FOLDER] if self.hash_by else [])

    def placed(self, frame: DataFrame) -> DataFrame:
        """The frame with every column that names folders."""
        if not self.hash_by:
            return frame
        return frame.withColumn(HASH_FOLDER, F.pmod(F.xxhash64(*[col(k) for k in self.hash_by]), F.lit(self.folders)).cast("int"))


@dataclass
class Swap:
    """A planned replacement: staged folders to move in, and folders to drop for good."""

    staging: str
    moved: list[str]
    dropped: list[str]
    table: str
    """The table's schema file after the swap."""


def names_under(spark: SparkSession, path: str, depth: int) -> list[str]:
    """Partition folders below ``path``, as relative names ``depth`` levels deep."""
    found = [""]
    for _ in range(depth):
        found = [f"{up}/{n}".lstrip("/") for up in found for n in fs.list_names(spark, f"{path}/{up}".rstrip("/")) if "=" in n]
    return sorted(found)


def planned(spark: SparkSession, path: str) -> Swap | None:
    text = fs.read_text(spark, f"{path}/{PLAN_FILE}")
    return Swap(**json.loads(text)) if text else None


def commit(spark: SparkSession, path: str, swap: Swap) -> None:
    """Make the staged folders part of the table; written whole, then named, so no half of it is ever read."""
    draft = f"{swap.staging}/{PLAN_FILE}"
    fs.write_text(spark, draft, json.dumps(swap.__dict__))
    fs.rename(spark, draft, f"{path}/{PLAN_FILE}")


def finish(spark: SparkSession, path: str, schema_file: str) -> bool:
    """Do what is left of a planned swap; every step may be repeated.  Returns whether there was one."""
    swap = planned(spark, path)
    if swap is None:
        return False
    old = f"{swap.staging}-replaced"

    def set_aside(name: str) -> None:
        if fs.exists(spark, f"{path}/{name}"):
            fs.mkdirs(spark, f"{old}/{name}".rpartition("/")[0])
            fs.rename(spark, f"{path}/{name}", f"{old}/{name}")

    for name in swap.moved:
        if fs.exists(spark, f"{swap.staging}/{name}"):  # else it was moved before the stop
            set_aside(name)
            fs.mkdirs(spark, f"{path}/{name}".rpartition("/")[0])
            fs.rename(spark, f"{swap.staging}/{name}", f"{path}/{name}")
    for name in swap.dropped:
        set_aside(name)
    fs.write_text(spark, f"{path}/{schema_file}", swap.table)
    fs.delete(spark, f"{path}/{PLAN_FILE}")
    fs.delete(spark, old)
    fs.delete(spark, swap.staging)
    return True


def read_folders(spark: SparkSession, path: str, names: list[str], schema) -> DataFrame:
    """Some folders of a table, with the columns that name them; none gives no rows."""
    if not names:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*[f"{path}/{n}" for n in names])
