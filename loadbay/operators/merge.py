"""The DataFrame side of appends and upserts: type alignment and the keyed merge."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadbay.functions.columns import col, observed


class SchemaConflictError(ValueError):
    """A batch column whose type cannot be stored in the target without changing values."""


# Widening steps that keep every value exactly.
_INTEGRAL_RANK = {T.ByteType: 1, T.ShortType: 2, T.IntegerType: 3, T.LongType: 4}


def _rank(t: T.DataType) -> int | None:
    for cls, rank in _INTEGRAL_RANK.items():
        if isinstance(t, cls):
            return rank
    return None


def wider_type(a: T.DataType, b: T.DataType) -> T.DataType | None:
    """The type that holds every value of both, or None if one would change values."""
    if a == b:
        return a
    if isinstance(a, T.NullType):
        return b
    if isinstance(b, T.NullType):
        return a
    ra, rb = _rank(a), _rank(b)
    if ra is not None and rb is not None:
        return a if ra >= rb else b
    if isinstance(a, T.DoubleType) and (isinstance(b, T.FloatType) or rb in (1, 2, 3)):
        return a
    if isinstance(b, T.DoubleType) and (isinstance(a, T.FloatType) or ra in (1, 2, 3)):
        return b
    if isinstance(a, (T.TimestampType, T.TimestampNTZType)) and isinstance(b, (T.TimestampType, T.TimestampNTZType)):
        return T.TimestampType()
    return None


def align_batch(batch: DataFrame, target_schema: T.StructType) -> tuple[DataFrame, T.StructType]:
    """Cast batch columns to the target's types where no value changes.

    Columns match by name, ignoring case, and take the target's spelling.  A target
    type narrower than the batch's widens instead.  Returns the aligned batch and the
    table schema after the write: target columns (possibly widened) followed by the
    batch's new columns.  Raises SchemaConflictError naming the first column that
    cannot be reconciled.
    """
    if [(f.name, f.dataType) for f in batch.schema.fields] == [(f.name, f.dataType) for f in target_schema.fields]:
        return batch, target_schema
    by_lower = {f.name.lower(): f for f in target_schema.fields}
    widened: dict[str, T.DataType] = {}
    selected = []
    extra = []
    for field in batch.schema.fields:
        target_field = by_lower.get(field.name.lower())
        if target_field is None:
            selected.append(col(field.name))
            extra.append(field)
            continue
        common = wider_type(target_field.dataType, field.dataType)
        if common is None:
            raise SchemaConflictError(
                f"column {target_field.name}: batch type {field.dataType.simpleString()} "
                f"does not fit target type {target_field.dataType.simpleString()}"
            )
        widened[target_field.name] = common
        expr = col(field.name)
        if common != field.dataType:
            expr = expr.cast(common)
        selected.append(expr.alias(target_field.name))
    merged = T.StructType(
        [T.StructField(f.name, widened.get(f.name, f.dataType), True) for f in target_schema.fields]
        + [T.StructField(f.name, f.dataType, True) for f in extra]
    )
    return batch.select(*selected), merged


@dataclass
class Merge:
    """Merged rows, the table schema after the write, and the counters filled by the write."""

    frame: DataFrame
    schema: T.StructType
    observations: list[Observation]

    def metrics(self) -> dict:
        out: dict = {}
        for obs in self.observations:
            out.update(observed(obs))
        return out


def upsert_rows(target: DataFrame, batch: DataFrame, keys: list[str]) -> Merge:
    """Rows of the table after upserting ``batch`` into ``target`` on ``keys``.

    When the batch carries every target column, the result is the target rows whose
    key is not in the batch plus all batch rows: an anti join on key columns only,
    which runs as a broadcast of the batch keys when they are measured small, leaving
    the large target unshuffled.  When the target has columns the batch lacks, a full
    outer join keeps those values on matched rows.  The returned observations give
    target_before, batch_rows and updated once the result has been written.
    """
    aligned, merged = align_batch(batch, target.schema)
    target_names = {f.name.lower() for f in target.schema.fields}
    batch_names = {f.name.lower() for f in aligned.schema.fields}
    key_names = []
    for k in keys:
        match = [f.name for f in merged.fields if f.name.lower() == k.lower()]
        if not match or k.lower() not in batch_names or k.lower() not in target_names:
            raise SchemaConflictError(f"key column {k} is missing from the batch or the target")
        key_names.append(match[0])

    def typed(present: set[str]) -> list:
        out = []
        for f in merged.fields:
            if f.name.lower() in present:
                out.append(col(f.name).cast(f.dataType).alias(f.name))
            else:
                out.append(F.lit(None).cast(f.dataType).alias(f.name))
        return out

    if target_names <= batch_names:
        t_obs = Observation(f"upsert-target-{uuid.uuid4().hex}")
        u_obs = Observation(f"upsert-rows-{uuid.uuid4().hex}")
        side = "__loadbay_side"
        t = target.select(*typed(target_names)).observe(t_obs, F.count(F.lit(1)).alias("target_before"))
        b = aligned.select(*typed(batch_names))
        kept = t.join(b.select(*[col(k) for k in key_names]), on=key_names, how="left_anti")
        frame = kept.withColumn(side, F.lit(0)).unionByName(b.withColumn(side, F.lit(1)))
        frame = frame.observe(
            u_obs,
            F.count_if(F.col(side) == 0).alias("target_kept"),
            F.count_if(F.col(side) == 1).alias("batch_rows"),
        ).drop(side)
        return Merge(frame, merged, [t_obs, u_obs])

    tcols = {f.name: f"__t{i}" for i, f in enumerate(merged.fields)}
    bcols = {f.name: f"__b{i}" for i, f in enumerate(merged.fields)}
    t = target.select(
        *[col(f.name).cast(f.dataType).alias(tcols[f.name]) for f in merged.fields if f.name.lower() in target_names],
        F.lit(True).alias("__t_present"),
    )
    b = aligned.select(
        *[col(f.name).cast(f.dataType).alias(bcols[f.name]) for f in merged.fields if f.name.lower() in batch_names],
        F.lit(True).alias("__b_present"),
    )
    cond = None
    for k in key_names:
        c = F.col(tcols[k]) == F.col(bcols[k])
        cond = c if cond is None else cond & c
    joined = t.join(b, on=cond, how="full_outer")
    bp = F.col("__b_present").isNotNull()
    tp = F.col("__t_present").isNotNull()
    out = []
    for f in merged.fields:
        in_t = f.name.lower() in target_names
        in_b = f.name.lower() in batch_names
        if f.name in key_names:
            expr = F.coalesce(F.col(bcols[f.name]), F.col(tcols[f.name]))
        elif in_b and in_t:
            expr = F.when(bp, F.col(bcols[f.name])).otherwise(F.col(tcols[f.name]))
        elif in_b:
            expr = F.col(bcols[f.name])
        else:
            expr = F.col(tcols[f.name])
        out.append(expr.cast(f.dataType).alias(f.name))
    obs = Observation(f"upsert-join-{uuid.uuid4().hex}")
    observed = joined.observe(
        obs,
        F.count_if(tp).alias("target_before"),
        F.count_if(bp).alias("batch_rows"),
        F.count_if(tp & bp).alias("updated"),
    )
    return Merge(observed.select(*out), merged, [obs])
