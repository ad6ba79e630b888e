"""Compare a DataFrame with DuckDB SQL over Parquet tables registered as views."""

import collections
import datetime as dt
import glob
import math
import os


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)) or hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def duck(tables_dir):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def same_rows(frame, con, sql):
    res = con.execute(sql)
    exp_cols = [d[0].lower() for d in res.description]
    assert [c.lower() for c in frame.columns] == exp_cols
    got = collections.Counter(norm(tuple(r)) for r in frame.collect())
    exp = collections.Counter(norm(tuple(r)) for r in res.fetchall())
    extra, missing = list((got - exp).elements())[:3], list((exp - got).elements())[:3]
    assert got == exp, f"extra={extra} missing={missing}"
