"""The config table: its schema, seeding, normalisation into load specs, and checks.

A config row names one source-to-target load.  Raw rows are dirty (the text 'null'
for NULL, mixed case), so every job normalises them first: a missing field (NULL or
'null' in any case) takes its default, and the three type fields are lower-cased.
Nothing is trimmed.  The active filter looks at the raw ``is_active``: only the exact
text 'Y' runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadbay.functions.columns import is_missing

S = T.StringType()

CONFIG_SCHEMA = T.StructType(
    [
        T.StructField("config_id", T.IntegerType()),
        *[
            T.StructField(n, S)
            for n in [
                "source_system", "source_type", "domain", "datasource", "source_schema", "source_table",
                "source_path", "delimiter", "header_flag", "infer_schema", "sheet_name", "primary_key",
                "load_type", "ingestion_type", "partition_column",
            ]
        ],
        T.StructField("num_partitions", T.IntegerType()),
        *[
            T.StructField(n, S)
            for n in [
                "incremental_key_1", "incremental_value_1", "incremental_key_2", "incremental_value_2",
                "target_catalog", "target_schema", "target_table", "is_active",
            ]
        ],
        T.StructField("created_at", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

# Defaults of a normalised load spec; fields not listed default to NULL.
DEFAULTS = {
    "config_id": 0,
    "source_system": "",
    "source_type": "",
    "domain": "",
    "datasource": "",
    "delimiter": ",",
    "header_flag": "true",
    "infer_schema": "true",
    "load_type": "full",
    "ingestion_type": "batch",
    "num_partitions": 1,
    "target_catalog": "local",
    "target_schema": "bronze",
    "target_table": "",
    "is_active": "Y",
}

LOWERED = ("source_type", "load_type", "ingestion_type")

SPEC_FIELDS = [f.name for f in CONFIG_SCHEMA.fields if f.name not in ("created_at", "updated_at")]

KNOWN_SOURCE_TYPES = ("csv", "json", "parquet", "jdbc", "api")
KNOWN_LOAD_TYPES = ("full", "append", "incremental")
FILE_SOURCE_TYPES = ("csv", "json", "parquet")


def normalised_field(name: str, c: Column | None = None) -> Column:
    c = F.col(name) if c is None else c
    if name == "config_id":
        out = F.coalesce(c, F.lit(0))
    elif name == "num_partitions":
        out = F.when(c.isNull() | (c == 0), F.lit(1)).otherwise(c)
    else:
        default = DEFAULTS.get(name)
        out = F.when(is_missing(c), F.lit(default).cast("string")).otherwise(c)
        if name in LOWERED:
            out = F.lower(out)
    return out.alias(name)


def normalize(configs: DataFrame) -> DataFrame:
    """One load spec per config row, duplicates of config_id included (25 fields)."""
    return configs.select(*[normalised_field(n) for n in SPEC_FIELDS])


def active(configs: DataFrame) -> DataFrame:
    """Configs that run: raw is_active exactly 'Y', in config_id order, then normalised."""
    return normalize(configs.where(F.col("is_active") == F.lit("Y"))).orderBy("config_id")


class ConfigLookupError(LookupError):
    """An id with no config row, or with several."""


def lookup(configs: DataFrame, config_id: int) -> DataFrame:
    """The one config with this id, active or not, as a normalised load spec."""
    rows = configs.where(F.col("config_id") == F.lit(config_id))
    found = rows.limit(2).count()
    if found == 0:
        raise ConfigLookupError(f"no config with id {config_id}")
    if found > 1:
        raise ConfigLookupError(f"config id {config_id} appears on more than one row")
    return normalize(rows)


def problems(configs: DataFrame, landing_folders: DataFrame | None) -> DataFrame:
    """Per config row, the sorted problems that would make its run fail.

    ``landing_folders`` has a ``source_path`` column listing folders that hold
    delivered files.  Rows without problems are left out.
    """
    spec = normalize(configs)
    dup_ids = configs.groupBy(F.coalesce(F.col("config_id"), F.lit(0)).alias("config_id")).agg(
        (F.count(F.lit(1)) > 1).alias("__dup")
    )
    spec = spec.join(dup_ids, "config_id", "left")
    if landing_folders is not None:
        folders = landing_folders.select("source_path").distinct().withColumn("__has_files", F.lit(True))
        spec = spec.join(folders, "source_path", "left")
    else:
        spec = spec.withColumn("__has_files", F.lit(None).cast("boolean"))
    tt = F.col("target_table")
    checks = [
        F.when(F.col("__dup"), F.lit("duplicate_id")),
        F.when(tt == "", F.lit("empty_target")),
        F.when(tt.contains("/") | tt.contains("\\") | tt.contains(".."), F.lit("unsafe_target")),
        F.when(~F.col("source_type").isin(*KNOWN_SOURCE_TYPES), F.lit("unknown_source_type")),
        F.when(~F.col("load_type").isin(*KNOWN_LOAD_TYPES), F.lit("unknown_load_type")),
        F.when(
            (F.col("load_type") == "incremental")
            & (F.col("primary_key").isNull() | (F.trim(F.col("primary_key")) == "")),
            F.lit("missing_key"),
        ),
        F.when(
            F.col("source_type").isin(*FILE_SOURCE_TYPES)
            & (F.col("source_path").isNull() | F.col("__has_files").isNull()),
            F.lit("missing_folder"),
        ),
    ]
    found = F.array_sort(F.array_distinct(F.filter(F.array(*checks), lambda x: x.isNotNull())))
    out = spec.select("config_id", "target_table", found.alias("problems"))
    return out.where(F.size("problems") > 0)


def seed(spark: SparkSession, config_path: str, audit_path: str, seed_rows: DataFrame, warehouse) -> DataFrame:
    """Create the config and audit tables when absent; seed the config table only if empty.

    Running it again changes nothing.  Seed values are stored as given.
    """
    from loadbay.audit import AUDIT_SCHEMA

    if not warehouse.exists(config_path):
        warehouse.write_full(spark.createDataFrame([], CONFIG_SCHEMA), config_path, allow_empty=True)
    if not warehouse.exists(audit_path):
        warehouse.write_full(spark.createDataFrame([], AUDIT_SCHEMA), audit_path, allow_empty=True)
    current = warehouse.read(config_path)
    if current.isEmpty():
        rows = seed_rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in CONFIG_SCHEMA.fields])
        warehouse.write_append(rows, config_path)
    return warehouse.read(config_path)
