"""Validation gates run on every batch: reject NULL keys, keep the last row per key.

The gates always run in this order: NULL keys are rejected first, then duplicates
are removed, then drift against the target is reported.  Counts are collected with
observations while the batch is written, so validation adds no pass over the source.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadbay.functions.columns import ARRIVAL, any_null, col, observed
from loadbay.operators.drift import added_columns

RANK = "__loadbay_rank"


def reject_null_keys(frame: DataFrame, keys: list[str], dropped: Observation | None = None) -> DataFrame:
    """Rows whose key has no NULL part; without a key, every row.

    ``dropped`` takes the number of dropped rows, as ``null_keys``, once the result is evaluated.
    """
    if dropped is not None:
        frame = frame.observe(dropped, F.count_if(any_null(keys)).alias("null_keys"))
    if not keys:
        return frame
    return frame.where(~any_null(keys))


def arrival_order(frame: DataFrame) -> list[Column]:
    """Ascending arrival order of a batch: the hidden arrival column."""
    if ARRIVAL not in frame.columns:
        raise ValueError("the batch carries no arrival order; read it with arrival=True or pass order")
    return [F.col(ARRIVAL)]


def keep_last(frame: DataFrame, keys: list[str], order: list[Column] | None = None) -> DataFrame:
    """The last row per key in arrival order (or ``order``, ascending); the batch only.

    A row-number filter over a window on the key: Spark runs it as a group limit
    before and after the shuffle, so a key repeated on many rows is cut down on the
    map side first.
    """
    if not keys:
        return frame
    order = order if order is not None else arrival_order(frame)
    w = Window.partitionBy(*[col(k) for k in keys]).orderBy(*[o.desc_nulls_last() for o in order])
    return frame.withColumn(RANK, F.row_number().over(w)).where(F.col(RANK) == 1).drop(RANK)


def keep_newest(frame: DataFrame, keys: list[str], by: list[str], order: list[Column] | None = None) -> DataFrame:
    """The row per key with the greatest ``by`` values (NULL lowest); arrival breaks ties."""
    order = order if order is not None else arrival_order(frame)
    w = Window.partitionBy(*[col(k) for k in keys]).orderBy(
        *[col(b).desc_nulls_last() for b in by], *[o.desc_nulls_last() for o in order]
    )
    return frame.withColumn(RANK, F.row_number().over(w)).where(F.col(RANK) == 1).drop(RANK)


@dataclass
class Validation:
    """A validated batch and the counters filled in when it is written."""

    rows: DataFrame
    keys: list[str]
    counters: Observation
    added: list[tuple[str, str]] = field(default_factory=list)

    def counts(self) -> dict:
        got = observed(self.counters)
        source_count = int(got.get("source_count") or 0)
        rejected = int(got.get("rejected_records") or 0)
        final_count = int(got.get("final_count") or 0)
        return {
            "source_count": source_count,
            "rejected_records": rejected,
            "duplicate_records": source_count - rejected - final_count,
            "final_count": final_count,
        }

    def status(self) -> str:
        c = self.counts()
        return validation_status(c["final_count"], c["rejected_records"], bool(self.added))


def validation_status(final_count: int, rejected: int, drift: bool) -> str:
    """failed if no row is left, warning on rejects or added columns, else passed.

    Duplicates alone never warn.
    """
    if final_count == 0:
        return "failed"
    if rejected > 0 or drift:
        return "warning"
    return "passed"


def validate(
    frame: DataFrame,
    keys: list[str],
    target_schema: T.StructType | None = None,
    order: list[Column] | None = None,
    newest_by: list[str] | None = None,
) -> Validation:
    """Reject NULL keys, keep the last row per key and note columns the target lacks.

    With a key, the batch is folded by one grouped aggregation: per key, its line
    count and its last row (the greatest arrival, or ``newest_by`` first).  The
    aggregation combines each key's rows on the map side, so a key holding a third
    of the batch shuffles one row per task.  Rows with a NULL key part are each
    given their own group (salted by position), so they spread over tasks instead
    of gathering in one.  All counts are observed after the shuffle, in the stage
    that writes the batch, where Spark applies each task's update once even when a
    lost executor forces earlier stages to run again.
    """
    missing = [k for k in keys if k.lower() not in {c.lower() for c in frame.columns}]
    if missing:
        raise KeyError(f"key column(s) {', '.join(missing)} missing from the source columns")
    counters = Observation(f"validate-{uuid.uuid4().hex}")
    payload_schema = T.StructType([f for f in frame.schema.fields if not f.name.startswith("__loadbay")])
    added = added_columns(payload_schema, target_schema) if target_schema is not None else []
    if not keys:
        rows = frame.observe(
            counters,
            F.count(F.lit(1)).alias("source_count"),
            F.lit(0).cast("bigint").alias("rejected_records"),
            F.count(F.lit(1)).alias("final_count"),
        )
        return Validation(rows, keys, counters, added)
    names = carried = frame.columns
    has_map = _has_map(frame.schema)
    places = {c: F.col("__loadbay_best.row")[c] for c in names}
    if order is None:
        order = arrival_order(frame)
        if not has_map:  # the rank holds the arrival already, and its file name is long
            places[ARRIVAL] = F.col("__loadbay_best.rank.__o0")
            carried = [c for c in names if c != ARRIVAL]
    rank_parts = [col(b).alias(f"__by{i}") for i, b in enumerate(newest_by or [])]
    rank_parts += [o.alias(f"__o{i}") for i, o in enumerate(order)]
    rank, row = F.struct(*rank_parts), F.struct(*[col(c) for c in carried])
    if has_map:  # maps have no order, so such rows are chosen by rank alone
        best = F.struct(F.max_by(row, rank).alias("row"))
    else:
        best = F.max(F.struct(rank.alias("rank"), row.alias("row")))
    null_key = any_null(keys)
    salt = F.when(null_key, F.monotonically_increasing_id()).alias("__loadbay_salt")
    folded = frame.groupBy(*[col(k) for k in keys], salt).agg(
        F.count(F.lit(1)).alias("__loadbay_n"), best.alias("__loadbay_best")
    )
    folded = folded.observe(
        counters,
        F.sum("__loadbay_n").alias("source_count"),
        F.coalesce(F.sum(F.when(null_key, F.col("__loadbay_n"))), F.lit(0)).alias("rejected_records"),
        F.count_if(~null_key).alias("final_count"),
    )
    rows = folded.where(~null_key).select(*[places[c].alias(c) for c in names])
    return Validation(rows, keys, counters, added)


def _has_map(data_type: T.DataType) -> bool:
    if isinstance(data_type, T.StructType):
        return any(_has_map(f.dataType) for f in data_type.fields)
    if isinstance(data_type, T.ArrayType):
        return _has_map(data_type.elementType)
    return isinstance(data_type, T.MapType)


def dropped_lines(
    frame: DataFrame, keys: list[str], place: Column, values: list[str], within: list[str] | None = None
) -> DataFrame:
    """Every line that keep-last drops, with all its columns.

    Adds ``reason`` (``null_key`` or ``replaced``), ``kept_place`` (the place of the line kept
    for its key) and ``same_values`` (whether both agree in ``values``, compared as exact
    text).  ``within`` names columns that set batches apart.  Lines are compared by digest
    with one row per repeated key.  Keys that hold over a thousandth of all lines are fewer
    than a thousand, so they are broadcast and their lines stay where they are.
    """
    text = lambda c: F.coalesce(F.concat(F.length(c), F.lit(":"), c), F.lit("-"))
    digest = F.sha2(F.concat(F.lit(""), *[text(col(v).cast("string")) for v in values]), 256)
    on = [*(within or []), *keys]
    lines = frame.withColumns({"__loadbay_place": place, "__loadbay_digest": digest})
    keyed = lines.where(~any_null(keys))
    last = F.max(F.struct("__loadbay_place", "__loadbay_digest")).alias("__loadbay_last")
    per_key = keyed.groupBy(*[col(c) for c in on]).agg(F.count(F.lit(1)).alias("__loadbay_n"), last).where("__loadbay_n > 1")
    is_hot = F.col("__loadbay_n") > frame.count() / 1000
    hot = F.broadcast(per_key.where(is_hot))
    found = keyed.join(hot, on).unionByName(keyed.join(hot.select(*[col(c) for c in on]), on, "left_anti").join(per_key.where(~is_hot), on))
    kept = F.col("__loadbay_last.__loadbay_place")
    replaced = found.where(F.col("__loadbay_place") != kept).withColumns(
        {"reason": F.lit("replaced"), "kept_place": kept, "same_values": F.col("__loadbay_digest") == F.col("__loadbay_last.__loadbay_digest")}
    )
    nulls = lines.where(any_null(keys)).withColumn("reason", F.lit("null_key"))
    columns = [c for c in replaced.columns if not c.startswith("__loadbay") or c in frame.columns]
    return replaced.select(*[col(c) for c in columns]).unionByName(nulls.select(*[col(c) for c in [*frame.columns, "reason"]]), allowMissingColumns=True)


def payload(frame: DataFrame) -> DataFrame:
    """The batch without the loader's hidden helper columns."""
    return frame.select(*[col(c) for c in frame.columns if not c.startswith("__loadbay")])


def duplicate_counts(frame: DataFrame, group: list[str], key: Column) -> DataFrame:
    """Per group: lines, NULL keys, duplicates and distinct keys, in two aggregation steps.

    Lines are first counted per (group, key), which the map side combines, so a key
    repeated on a third of all lines costs no more than any other; the second step
    folds the per-key counts into the group totals.
    """
    per_key = frame.groupBy(*[col(g) for g in group], key.alias("__key")).agg(F.count(F.lit(1)).alias("__n"))
    return per_key.groupBy(*[col(g) for g in group]).agg(
        F.sum("__n").cast("bigint").alias("lines"),
        F.coalesce(F.sum(F.when(F.col("__key").isNull(), F.col("__n"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.coalesce(F.sum(F.when(F.col("__key").isNotNull(), F.col("__n") - 1)), F.lit(0)).cast("bigint").alias("duplicates"),
        F.count("__key").cast("bigint").alias("distinct_keys"),
    )
