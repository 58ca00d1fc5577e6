"""Compare a Spark result with a DuckDB statement over the same Parquet tables, ignoring row order."""

import datetime as dt
import decimal
import glob
import os

import duckdb


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows(records) -> list:
    return sorted((tuple(norm(x) for x in r) for r in records), key=repr)


def compare(df, con, sql):
    cur = con.execute(sql)
    expected = rows(cur.fetchall())
    columns = [c[0] for c in cur.description]
    got = rows(df.collect())
    return columns, expected, got
