"""Schema drift between an incoming batch and its target: added, removed and retyped columns."""

from __future__ import annotations

from pyspark.sql import types as T

from loadbay.functions.columns import sql_type_name


def added_columns(incoming: T.StructType, target: T.StructType | None) -> list[tuple[str, str]]:
    """Incoming columns the target lacks, names compared ignoring case, sorted.

    Never blocks a load; with no target there is no drift.
    """
    if target is None:
        return []
    have = {f.name.lower() for f in target.fields}
    out = [(f.name.lower(), sql_type_name(f.dataType)) for f in incoming.fields if f.name.lower() not in have]
    return sorted(out)


def schema_drift(incoming: T.StructType, target: T.StructType) -> list[tuple[str, str, str | None, str | None]]:
    """(column, change, old_type, new_type) for each added, removed or retyped column.

    Names compare ignoring case; reordered columns are no change.
    """
    old = {f.name.lower(): sql_type_name(f.dataType) for f in target.fields}
    new = {f.name.lower(): sql_type_name(f.dataType) for f in incoming.fields}
    out = []
    for name in sorted(set(old) | set(new)):
        if name not in old:
            out.append((name, "added", None, new[name]))
        elif name not in new:
            out.append((name, "removed", old[name], None))
        elif old[name] != new[name]:
            out.append((name, "retyped", old[name], new[name]))
    return out


class DriftBlockedError(RuntimeError):
    """A load stopped because a column was removed or retyped and blocking was asked for."""


def check_drift(changes: list[tuple[str, str, str | None, str | None]], block: bool) -> None:
    if not block:
        return
    breaking = [c for c in changes if c[1] in ("removed", "retyped")]
    if breaking:
        names = ", ".join(f"{c[0]} ({c[1]})" for c in breaking)
        raise DriftBlockedError(f"schema drift blocks the load: {names}")
