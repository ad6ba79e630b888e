"""Shards of near-equal size along a Hilbert curve over document metadata.

Each metadata dimension is quantised at its own quantiles, and the cells are numbered along
a Hilbert curve, on which neighbours are close in every dimension.  Runs of that order are
cut into shards, so a reader that filters on any of the dimensions can skip most of them.
Documents with equal texts share a shard.  Groups that are large against a shard are placed
one by one (at most a few thousand, whatever the corpus), the others fill what is left.

Only sizes, checksums and metadata are shuffled, never texts.  Sums along the curve are
taken per cell first, so that no task sees all rows.  A group that no shard can hold evenly
has a shard of its own, and the rest stay near equal.

A null text has no bytes and equals the empty text.  Null metadata sorts first.  Repeated
rows each get a slot; an empty table gives no rows; other columns are ignored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadbay.llm.staging import staged

GROUP = ["text_hash", "size", "text_crc32"]
_SPREAD = 256
"""Parts into which the rows of a cell or a group are dealt before they are numbered."""


def _let(value: Column, use) -> Column:
    """`use(value)` with `value` computed once."""
    return F.transform(F.array(value), use)[0]


def curve_index(coordinates: list[Column], bits: int) -> Column:
    """The place on the Hilbert curve of a cell given by integers of `bits` bits each."""
    n = len(coordinates)
    gray = [i ^ (i >> 1) for i in range(1 << n)]
    table = lambda values: F.array(*map(F.lit, values))
    place = table([gray.index(i) for i in range(1 << n)])
    entry = table([gray[2 * ((i - 1) // 2)] if i else 0 for i in range(1 << n)])
    ones = lambda i: (~i & (i + 1)).bit_length() - 1
    turn = table([ones(i if i % 2 else i - 1) % n if i else 0 for i in range(1 << n)])
    mask = F.lit((1 << n) - 1)
    left = lambda value, by: F.call_function("shiftleft", value, by)
    right = lambda value, by: F.call_function("shiftright", value, by)
    rotated = lambda value, by: (left(value, by).bitwiseOR(right(value, F.lit(n) - by))).bitwiseAND(mask)

    def step(state: Column, corner: Column) -> Column:
        shift = (state["turn"] + 1) % n
        turned = rotated(corner.bitwiseXOR(state["entry"]), (F.lit(n) - shift) % n)
        return _let(
            F.get(place, turned),
            lambda w: F.struct(
                (state["index"] * (1 << n) + w).alias("index"),
                state["entry"].bitwiseXOR(rotated(F.get(entry, w), shift)).alias("entry"),
                ((state["turn"] + F.get(turn, w) + 1) % n).alias("turn"),
            ),
        )

    corners = F.array(
        *(
            reduce(Column.bitwiseOR, (F.shiftleft(F.shiftright(c, level).bitwiseAND(F.lit(1)), k) for k, c in enumerate(coordinates)))
            for level in reversed(range(bits))
        )
    )
    start = F.struct(F.lit(0).cast("long").alias("index"), F.lit(0).alias("entry"), F.lit(0).alias("turn"))
    return F.aggregate(corners, start, step, lambda state: state["index"])


def _number(frame: DataFrame, name: str) -> Column:
    """A column as a number in the same order; texts by their first seven bytes."""
    if dict(frame.dtypes)[name] == "string":
        digits = F.rpad(F.substring(F.hex(F.encode(name, "utf-8")), 1, 14), 14, "0")
        return F.conv(digits, 16, 10).cast("double")
    return F.col(name).cast("double")


def quantised(frame: DataFrame, dimensions: list[str], bits: int) -> list[Column]:
    """Per dimension its quantile's number, from 0; nulls count as lowest."""
    shares = [i / (1 << bits) for i in range(1, 1 << bits)]
    cuts = frame.agg(*(F.percentile_approx(_number(frame, d), shares).alias(d) for d in dimensions)).first()
    return [
        F.coalesce(reduce(Column.__add__, ((_number(frame, d) > c).cast("int") for c in sorted(set(cuts[d] or [0.0])))), F.lit(0))
        for d in dimensions
    ]


def _before(frame: DataFrame, amount: str, within: list[str], levels: list[str], order: list[str]) -> DataFrame:
    """Add `before`: the sum of `amount` over the rows ahead of each in (levels, order), apart for each `within`.

    The sums are taken level by level, so a window holds the rows of one cell at most.
    """
    for depth in range(len(levels)):
        keys = [*within, *levels[: depth + 1]]
        window = Window.partitionBy(*keys[:-1]).orderBy(keys[-1])
        sums = frame.groupBy(*keys).agg(F.sum(amount).alias("_sum"))
        ahead = sums.select(*keys, (F.sum("_sum").over(window) - F.col("_sum")).alias(f"_ahead{depth}"))
        frame = frame.join(ahead, keys)
    window = Window.partitionBy(*within, *levels).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    parts = [F.col(f"_ahead{depth}") for depth in range(len(levels))]
    own = F.coalesce(F.sum(amount).over(window), F.lit(0))
    return frame.withColumn("before", reduce(Column.__add__, parts, own)).drop(*(f"_ahead{d}" for d in range(len(levels))))


def _place_large(groups: list, total: int, shards: int) -> tuple[list[int], list[float]]:
    """A shard for each large group, and the bytes each shard still takes of the small ones."""
    loads, chosen, fair = [0] * shards, [0] * len(groups), total / shards
    for i in sorted(range(len(groups)), key=lambda i: -groups[i]["bytes"]):
        natural = min(shards - 1, int(groups[i]["before"] / fair))
        least = min(range(shards), key=loads.__getitem__)
        chosen[i] = natural if loads[natural] + groups[i]["bytes"] <= fair else least
        loads[chosen[i]] += groups[i]["bytes"]
    left = total - sum(loads)
    ordered = sorted(loads)
    for count in range(shards, 0, -1):  # fill the emptiest shards up to one level
        level = (left + sum(ordered[:count])) / count
        if level >= ordered[count - 1]:
            break
    return chosen, [max(0.0, level - load) for load in loads]


def assign_shards(docs: DataFrame, dimensions: list[str], shards: int, bits: int = 3) -> DataFrame:
    """Per document: doc_id, size (UTF-8 bytes plus 8), text_crc32, curve, shard and slot (its place in the shard)."""
    text = F.coalesce("text", F.lit(""))
    digest = [(F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_hash")]
    rows = staged(docs.select("doc_id", *digest, *(F.col(d).alias(f"_{d}") for d in dimensions)), "document-digests")
    curve = curve_index(quantised(rows, [f"_{d}" for d in dimensions], bits), bits)
    rows = rows.select("doc_id", *GROUP, curve.alias("curve"))
    part = F.pmod("text_hash", F.lit(_SPREAD)).alias("part")
    groups = rows.groupBy(*GROUP).agg(F.sum("size").alias("bytes"), F.min("curve").alias("curve")).withColumn("part", part)
    groups = staged(_before(groups, "bytes", [], ["curve", "part"], GROUP), "text-groups")
    total = groups.agg(F.sum("bytes")).first()[0] or 0
    is_large = F.col("bytes") > total / shards / 100
    large = groups.where(is_large).select(*GROUP, "bytes", "before").collect()  # under 100 per shard
    chosen, room = _place_large(large, total, shards)
    placed = rows.sparkSession.createDataFrame([(*g[:3], s) for g, s in zip(large, chosen)], "text_hash long, size long, text_crc32 long, fixed int")
    small = _before(groups.where(~is_large).drop("before"), "bytes", [], ["curve", "part"], GROUP)
    ends = [sum(room[: i + 1]) for i in range(shards - 1)]
    run = reduce(Column.__add__, ((F.col("before") + F.col("bytes") / 2 >= e).cast("int") for e in ends), F.lit(0))
    keys = [*GROUP, "curve"]
    homes = small.select(*keys, run.alias("shard")).union(groups.join(placed, GROUP).select(*keys, "fixed"))
    found = rows.drop("curve").join(homes, GROUP).withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(_SPREAD))).withColumn("one", F.lit(1))
    found = _before(staged(found, "shard-rows"), "one", ["shard"], ["curve", "part"], ["text_hash", "doc_id"])
    return found.select("doc_id", "size", "text_crc32", "curve", "shard", F.col("before").cast("long").alias("slot"))


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """All `documents` in 24 shards of near-equal bytes, close in source, language, length and id."""
    found = assign_shards(spark.read.parquet(f"{tables}/documents.parquet"), ["source", "lang", "n_chars", "doc_id"], shards=24)
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
