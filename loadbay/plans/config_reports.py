"""Report jobs over the config table: load specs, active loads, problems and marks.

Each job takes the folder holding ``load_configs`` (and, where marks are involved,
the landing tables) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as _T

from loadbay import control
from loadbay.functions.columns import col, parse_key, sql_type_name, text_of
from loadbay.operators import watermark as wm
from loadbay.plans.landing_reports import folder_feeds, table
from loadbay.sinks.tables import Warehouse


def configs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "load_configs")


def config_specs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every config row as a normalised load spec."""
    return control.normalize(configs(spark, tables_dir))


def active_configs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The configs a batch runs, in config_id order."""
    return control.active(configs(spark, tables_dir)).select("config_id", "target_table", "source_type", "load_type")


def config_problems(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per config row, the problems that would make its run fail."""
    return control.problems(configs(spark, tables_dir), table(spark, tables_dir, "landing_files"))


def batch_maxima(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per incremental config row: its mark column and the batch maximum as text.

    The batch is the config's folder after validation (no NULL key part, the last
    line per key in (file_path, line_no) order).  Each feed is read once, for all folders
    and keys that configs name.
    """
    specs = (
        control.normalize(configs(spark, tables_dir))
        .where((F.col("load_type") == "incremental") & F.col("incremental_key_1").isNotNull())
        .select("config_id", "target_table", "source_path", "primary_key", "incremental_key_1")
        .collect()
    )
    feed_of = {r["source_path"]: r["feed"] for r in folder_feeds(spark, tables_dir).collect()}
    files = table(spark, tables_dir, "landing_files").select("file_path", "source_path")
    out = spark.createDataFrame([], "config_id int, target_table string, mark_column string, mark_type string, batch_max string")
    for feed in sorted(set(feed_of.values())):
        lines = table(spark, tables_dir, feed)
        names = {c.lower(): c for c in lines.columns}
        wanted = []
        for s in specs:
            keys = [names.get(k.lower()) for k in parse_key(s["primary_key"])]
            mark = names.get(s["incremental_key_1"].lower())
            if feed_of.get(s["source_path"]) == feed and keys and None not in keys and mark:
                wanted.append((s["config_id"], s["target_table"], s["source_path"], s["incremental_key_1"], mark, ",".join(keys)))
        if wanted:
            members = spark.createDataFrame(wanted, "config_id int, target_table string, source_path string, mark_column string, mark string, keys string")
            out = out.unionByName(_feed_maxima(lines.join(files, "file_path"), members, sorted({w[4] for w in wanted}), sorted({w[5] for w in wanted})))
    return out


def _feed_maxima(lines: DataFrame, members: DataFrame, marks: list[str], key_lists: list[str]) -> DataFrame:
    """The maxima of all `members` in one grouped pass: lines meet once for each key that their folder is loaded by."""
    key = F.coalesce(*[F.when(F.col("keys") == k, F.array(*[col(c).cast("string") for c in k.split(",")])) for k in key_lists])
    keyed = lines.join(F.broadcast(members.select("source_path", "keys").distinct()), "source_path").withColumn("key", key)
    last = F.max_by(F.struct(*[col(m) for m in marks]), F.struct("file_path", "line_no")).alias("last")
    rows = keyed.where(~F.exists("key", F.isnull)).groupBy("source_path", "keys", "key").agg(last)
    types = {m: lines.schema[m].dataType for m in marks}
    greatest = [F.struct(F.lit(m).alias("mark"), F.lit(sql_type_name(types[m])).alias("mark_type"),
                         text_of(F.max(F.col("last")[m]), types[m]).alias("batch_max")) for m in marks]
    found = rows.groupBy("source_path", "keys").agg(F.array(*greatest).alias("found")).select("source_path", "keys", F.inline("found"))
    none = F.coalesce(*[F.when(F.col("mark") == m, F.lit(sql_type_name(types[m]))) for m in marks])
    joined = members.join(found, ["source_path", "keys", "mark"], "left")
    return joined.select("config_id", "target_table", "mark_column", F.coalesce("mark_type", none).alias("mark_type"), "batch_max")


def watermark_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    return batch_maxima(spark, tables_dir).select("config_id", "mark_column", "batch_max")


def store_maxima(warehouse: Warehouse, config_path: str, maxima: DataFrame) -> None:
    """Write the batch maxima (see `batch_maxima`) into the config table, after the data they belong to.

    A mark becomes the later of the stored and the new one and never falls; a changed row
    gets a new ``updated_at``.
    """
    cfg = warehouse.read(config_path)
    own = [control.normalised_field(c).alias(f"__{c}") for c in ("config_id", "target_table")]
    found = maxima.groupBy(F.col("config_id").alias("__config_id"), F.col("target_table").alias("__target_table")).agg(
        F.max("mark_type").alias("__type"), F.max("batch_max").alias("__new")
    )
    stored, new, kind = F.col("incremental_value_1"), F.col("__new"), F.col("__type")
    value = (
        F.when(new.isNull(), stored)
        .when(kind == "DATE", wm.later_mark(stored, new, _DATE))
        .when(kind == "TIMESTAMP", wm.later_mark(stored, new, _TS))
        .when(kind == "BIGINT", wm.later_mark(stored, new, _LONG))
        .otherwise(F.when(wm.typed_mark(stored, _STR).isNull(), new).otherwise(F.greatest(stored, new)))
    )
    rows = cfg.select("*", *own).join(found, ["__config_id", "__target_table"], "left").withColumn("__value", value)
    changed = ~F.col("__value").eqNullSafe(stored)
    rows = rows.withColumn("updated_at", F.when(changed, F.current_timestamp().cast(cfg.schema["updated_at"].dataType)).otherwise(F.col("updated_at")))
    warehouse.write_full(rows.withColumn("incremental_value_1", F.col("__value")).select(*cfg.columns), config_path)


def watermark_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For incremental configs on txn_date: stored mark, newest booking date, lag and lines past it."""
    cfg = configs(spark, tables_dir).where(
        (F.lower(F.col("load_type")) == "incremental") & (F.col("incremental_key_1") == "txn_date")
    ).select("config_id", "source_path", wm.typed_mark(F.col("incremental_value_1"), _DATE).alias("stored_mark"))
    cfg = cfg.where(F.col("stored_mark").isNotNull())
    files = table(spark, tables_dir, "landing_files").select("file_path", "source_path")
    per_day = (
        table(spark, tables_dir, "txn_feed").join(files, "file_path")
        .groupBy("source_path", "txn_date").agg(F.count(F.lit(1)).alias("n"))
    )
    joined = cfg.join(per_day, "source_path")
    return joined.groupBy("config_id", "stored_mark").agg(
        F.max("txn_date").alias("newest_txn_date"),
        F.coalesce(F.sum(F.when(F.col("txn_date") > F.col("stored_mark"), F.col("n"))), F.lit(0)).cast("bigint").alias("lines_past_mark"),
    ).select(
        "config_id", "stored_mark", "newest_txn_date",
        F.datediff("newest_txn_date", "stored_mark").cast("int").alias("lag_days"), "lines_past_mark",
    )


_DATE = _T.DateType()
_TS = _T.TimestampType()
_LONG = _T.LongType()
_STR = _T.StringType()


# ---- expected results as DuckDB SQL ---------------------------------------------------

_NORMALIZED_SQL = """
WITH n AS (
  SELECT coalesce(config_id, 0) AS config_id,
         CASE WHEN source_system IS NULL OR lower(source_system) = 'null' THEN '' ELSE source_system END AS source_system,
         lower(CASE WHEN source_type IS NULL OR lower(source_type) = 'null' THEN '' ELSE source_type END) AS source_type,
         CASE WHEN domain IS NULL OR lower(domain) = 'null' THEN '' ELSE domain END AS domain,
         CASE WHEN datasource IS NULL OR lower(datasource) = 'null' THEN '' ELSE datasource END AS datasource,
         CASE WHEN lower(source_schema) = 'null' THEN NULL ELSE source_schema END AS source_schema,
         CASE WHEN lower(source_table) = 'null' THEN NULL ELSE source_table END AS source_table,
         CASE WHEN lower(source_path) = 'null' THEN NULL ELSE source_path END AS source_path,
         CASE WHEN delimiter IS NULL OR lower(delimiter) = 'null' THEN ',' ELSE delimiter END AS delimiter,
         CASE WHEN header_flag IS NULL OR lower(header_flag) = 'null' THEN 'true' ELSE header_flag END AS header_flag,
         CASE WHEN infer_schema IS NULL OR lower(infer_schema) = 'null' THEN 'true' ELSE infer_schema END AS infer_schema,
         CASE WHEN lower(sheet_name) = 'null' THEN NULL ELSE sheet_name END AS sheet_name,
         CASE WHEN lower(primary_key) = 'null' THEN NULL ELSE primary_key END AS primary_key,
         lower(CASE WHEN load_type IS NULL OR lower(load_type) = 'null' THEN 'full' ELSE load_type END) AS load_type,
         lower(CASE WHEN ingestion_type IS NULL OR lower(ingestion_type) = 'null' THEN 'batch' ELSE ingestion_type END) AS ingestion_type,
         CASE WHEN lower(partition_column) = 'null' THEN NULL ELSE partition_column END AS partition_column,
         CASE WHEN num_partitions IS NULL OR num_partitions = 0 THEN 1 ELSE num_partitions END AS num_partitions,
         CASE WHEN lower(incremental_key_1) = 'null' THEN NULL ELSE incremental_key_1 END AS incremental_key_1,
         CASE WHEN lower(incremental_value_1) = 'null' THEN NULL ELSE incremental_value_1 END AS incremental_value_1,
         CASE WHEN lower(incremental_key_2) = 'null' THEN NULL ELSE incremental_key_2 END AS incremental_key_2,
         CASE WHEN lower(incremental_value_2) = 'null' THEN NULL ELSE incremental_value_2 END AS incremental_value_2,
         CASE WHEN target_catalog IS NULL OR lower(target_catalog) = 'null' THEN 'local' ELSE target_catalog END AS target_catalog,
         CASE WHEN target_schema IS NULL OR lower(target_schema) = 'null' THEN 'bronze' ELSE target_schema END AS target_schema,
         CASE WHEN target_table IS NULL OR lower(target_table) = 'null' THEN '' ELSE target_table END AS target_table,
         CASE WHEN is_active IS NULL OR lower(is_active) = 'null' THEN 'Y' ELSE is_active END AS is_active,
         is_active AS raw_active
  FROM load_configs)
"""

CONFIG_NORMALIZE_SQL = _NORMALIZED_SQL + """
SELECT * EXCLUDE (raw_active) FROM n
"""

CONFIG_ACTIVE_SQL = _NORMALIZED_SQL + """
SELECT config_id, target_table, source_type, load_type FROM n WHERE raw_active = 'Y' ORDER BY config_id
"""

CONFIG_VALIDATION_SQL = _NORMALIZED_SQL + """
, d AS (SELECT coalesce(config_id, 0) AS config_id, count(*) > 1 AS dup FROM load_configs GROUP BY 1),
f AS (SELECT DISTINCT source_path FROM landing_files),
p AS (
  SELECT n.config_id, n.target_table, list_sort(list_distinct(list_filter([
           CASE WHEN d.dup THEN 'duplicate_id' END,
           CASE WHEN n.target_table = '' THEN 'empty_target' END,
           CASE WHEN n.target_table LIKE '%/%' OR n.target_table LIKE '%\\%' OR n.target_table LIKE '%..%' THEN 'unsafe_target' END,
           CASE WHEN n.source_type NOT IN ('csv', 'json', 'parquet', 'jdbc', 'api') THEN 'unknown_source_type' END,
           CASE WHEN n.load_type NOT IN ('full', 'append', 'incremental') THEN 'unknown_load_type' END,
           CASE WHEN n.load_type = 'incremental' AND (n.primary_key IS NULL OR trim(n.primary_key) = '') THEN 'missing_key' END,
           CASE WHEN n.source_type IN ('csv', 'json', 'parquet') AND (n.source_path IS NULL OR f.source_path IS NULL)
                THEN 'missing_folder' END], lambda x: x IS NOT NULL))) AS problems
  FROM n JOIN d ON n.config_id = d.config_id LEFT JOIN f ON n.source_path = f.source_path)
SELECT * FROM p WHERE len(problems) > 0
"""

WATERMARK_LAG_SQL = """
WITH c AS (SELECT config_id, source_path, TRY_CAST(incremental_value_1 AS DATE) AS stored_mark FROM load_configs
           WHERE lower(load_type) = 'incremental' AND incremental_key_1 = 'txn_date'
             AND regexp_matches(incremental_value_1, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')),
l AS (SELECT f.source_path, t.txn_date FROM txn_feed t JOIN landing_files f USING (file_path))
SELECT c.config_id, c.stored_mark, max(l.txn_date) AS newest_txn_date,
       CAST(datediff('day', c.stored_mark, max(l.txn_date)) AS INT) AS lag_days,
       count_if(l.txn_date > c.stored_mark)::BIGINT AS lines_past_mark
FROM c JOIN l ON c.source_path = l.source_path WHERE c.stored_mark IS NOT NULL GROUP BY c.config_id, c.stored_mark
"""
