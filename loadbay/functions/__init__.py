"""Column expressions shared by the loader's operators."""

from loadbay.functions.columns import (
    ARRIVAL,
    any_null,
    col,
    is_missing,
    parse_key,
    sql_type_name,
    text_of,
)

__all__ = ["ARRIVAL", "any_null", "col", "is_missing", "parse_key", "sql_type_name", "text_of"]
