"""Small column helpers: quoting, key parsing, missing-text tests, type names."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Helper column that carries a row's place in its source: (file, block, position).
# The name is chosen so that it cannot collide with a delivered column.
ARRIVAL = "__loadbay_arrival"

# Text forms the loader writes for dates and timestamps.
DATE_FORMAT = "yyyy-MM-dd"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def col(name: str) -> Column:
    """A column reference that survives dots, blanks and backticks in the name."""
    return F.col("`" + name.replace("`", "``") + "`")


def parse_key(text: str | None) -> list[str]:
    """Key columns from a config's primary_key text.

    NULL, the empty string and the text 'null' (any case) mean no key; a
    comma-separated list names a composite key.
    """
    if text is None:
        return []
    if text.strip().lower() in ("", "null"):
        return []
    return [part.strip() for part in text.split(",") if part.strip()]


def is_missing(c: Column) -> Column:
    """True where a config field is NULL or holds the text 'null' in any case."""
    return c.isNull() | (F.lower(c) == F.lit("null"))


def any_null(keys: list[str]) -> Column:
    """True where any part of the key is NULL; false when there is no key."""
    if not keys:
        return F.lit(False)
    return reduce(lambda a, b: a | b, [col(k).isNull() for k in keys])


_SQL_NAMES = {
    T.StringType: "STRING",
    T.LongType: "BIGINT",
    T.IntegerType: "INT",
    T.ShortType: "SMALLINT",
    T.ByteType: "TINYINT",
    T.DoubleType: "DOUBLE",
    T.FloatType: "FLOAT",
    T.BooleanType: "BOOLEAN",
    T.DateType: "DATE",
    T.TimestampType: "TIMESTAMP",
    T.TimestampNTZType: "TIMESTAMP",
    T.BinaryType: "BINARY",
}


def sql_type_name(data_type: T.DataType) -> str:
    """SQL name of a column type, such as STRING or BIGINT."""
    for cls, name in _SQL_NAMES.items():
        if isinstance(data_type, cls):
            return name
    return data_type.simpleString().upper()


def text_of(c: Column, data_type: T.DataType) -> Column:
    """A value as the loader writes it in text: ISO dates, microsecond timestamps."""
    if isinstance(data_type, T.DateType):
        return F.date_format(c, DATE_FORMAT)
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(c, TIMESTAMP_FORMAT)
    return c.cast("string")


def observed(obs) -> dict:
    """Metrics of an Observation after its action ran.

    Spark drops the observing node when it proves the input empty, and the
    observation then holds no row; that case reads as no metrics (zero counts).
    """
    try:
        return dict(obs.get)
    except Exception as exc:
        if "assertion failed" in str(exc) or "AssertionError" in str(exc):
            return {}
        raise
