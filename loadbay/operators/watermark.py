"""High-water marks: the batch maximum, the stored mark, and reading only rows past it.

Marks are stored as text in the config table and compared as typed values after a
cast, so '9' never sorts after '10' and microseconds are kept.  A stored text that
is NULL, 'null' or not a valid value of the column's type counts as unseeded.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadbay.functions.columns import col, text_of

_DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_TS_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"


def typed_mark(text: Column, data_type: T.DataType) -> Column:
    """The stored mark as a value of the column's type; NULL when unseeded or invalid."""
    if isinstance(data_type, T.DateType):
        return F.when(text.rlike(_DATE_RE), text.try_cast("date"))
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return F.when(text.rlike(_TS_RE), text.try_cast(data_type))
    return F.when(F.lower(text) != "null", text.try_cast(data_type))


def mark_literal(value: str | None, data_type: T.DataType):
    """A stored mark parsed on the driver, or None when unseeded or invalid."""
    if value is None or value.strip().lower() == "null":
        return None
    try:
        if isinstance(data_type, T.DateType):
            if not re.match(_DATE_RE, value):
                return None
            return _dt.date.fromisoformat(value)
        if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
            if not re.match(_TS_RE, value):
                return None
            return _dt.datetime.fromisoformat(value.replace("T", " "))
        if isinstance(data_type, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
            return int(value)
        if isinstance(data_type, (T.DoubleType, T.FloatType)):
            return float(value)
    except ValueError:
        return None
    return value


def batch_max(frame: DataFrame, column: str) -> Column:
    """Aggregate: the greatest non-NULL value of ``column``, in the mark's text form."""
    data_type = frame.schema[column].dataType
    return text_of(F.max(col(column)), data_type)


def later_mark(stored: Column, new: Column, data_type: T.DataType) -> Column:
    """The later of a stored mark and a new maximum (both text), compared typed.

    An unseeded stored mark takes the new maximum; the mark never falls.
    """
    old_v = typed_mark(stored, data_type)
    new_v = typed_mark(new, data_type)
    best = F.when(old_v.isNull(), new_v).when(new_v.isNull(), old_v).otherwise(F.greatest(old_v, new_v))
    return F.when(best.isNull(), stored).otherwise(text_of(best, data_type))


def later_cursor(stored: list[Column], new: list[Column], data_types: list[T.DataType | None]) -> Column:
    """Whether a new cursor (texts) is later than the stored one, as a pair compared in order.

    A second type of None means a cursor of one column.  An unseeded part is earliest.
    """
    old_1, new_1 = typed_mark(stored[0], data_types[0]), typed_mark(new[0], data_types[0])
    later = old_1.isNull() | (new_1 > old_1)
    if data_types[1] is not None:
        old_2, new_2 = typed_mark(stored[1], data_types[1]), typed_mark(new[1], data_types[1])
        later = later | ((new_1 == old_1) & new_2.isNotNull() & (old_2.isNull() | (new_2 > old_2)))
    return F.coalesce(new_1.isNotNull() & later, F.lit(False))


def since_condition(frame: DataFrame, columns: list[str], values: list, inclusive: bool = False) -> Column:
    """Condition for rows past a mark on one column, or past a two-column cursor.

    Rows whose first mark column is NULL pass.  With two columns a row passes if
    the first is after the first part, or equals it and the second is after the
    second part or NULL.  An unseeded or invalid mark passes every row.  Marks are
    cast from their text, so the comparison does not depend on the session's time
    zone and reaches a Parquet scan as a pushed filter.
    """
    if not columns:
        return F.lit(True)
    present = {c.lower() for c in frame.columns}
    if columns[0].lower() not in present:
        # Rows without the mark column have a NULL mark, which always passes.
        return F.lit(True)
    if len(columns) > 1 and columns[1].lower() not in present:
        columns, values = columns[:1], values[:1]
    by_name = {f.name.lower(): f.dataType for f in frame.schema.fields}
    types = [by_name[c.lower()] for c in columns]
    texts = [str(v) if v is not None else None for v in values]
    valid = [t is not None and mark_literal(t, dt) is not None for t, dt in zip(texts, types)]
    if not valid[0]:
        return F.lit(True)
    first = col(columns[0])
    lit0 = F.lit(texts[0]).cast(types[0])
    after = (first >= lit0) if inclusive and len(columns) == 1 else (first > lit0)
    cond = first.isNull() | after
    if len(columns) > 1 and valid[1]:
        second = col(columns[1])
        lit1 = F.lit(texts[1]).cast(types[1])
        tail = (second >= lit1) if inclusive else (second > lit1)
        cond = cond | ((first == lit0) & (second.isNull() | tail))
    return cond


def since(frame: DataFrame, columns: list[str], values: list, inclusive: bool = False) -> DataFrame:
    """Rows past a stored mark or cursor (see ``since_condition``).

    Placed right after a scan, the comparison reaches the Parquet reader as a
    pushed filter.
    """
    return frame.where(since_condition(frame, columns, values, inclusive))


def cursor_max(frame: DataFrame, columns: list[str]) -> Column:
    """Aggregate: the greatest (a, b) pair, compared in order, as a struct of texts."""
    types = [frame.schema[c].dataType for c in columns]
    best = F.max(F.struct(*[col(c).alias(f"p{i}") for i, c in enumerate(columns)]))
    return F.struct(*[text_of(best[f"p{i}"], t).alias(c) for i, (c, t) in enumerate(zip(columns, types))])
