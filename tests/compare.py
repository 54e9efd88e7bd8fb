"""Compare a Spark result with the same question asked in SQL of DuckDB over the same Parquet tables."""

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", round(v, 6))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(v))
    if isinstance(v, (list, tuple)):
        return ("list", tuple(norm(x) for x in v))
    if isinstance(v, dict):
        return ("map", tuple(sorted((k, norm(x)) for k, x in v.items())))
    if v is None:
        return ("null",)
    return ("str", v)


def _row_key(row):
    return tuple((t[0], str(t[1:])) for t in row)


def rows_of_spark(df):
    out = []
    for r in df.collect():
        out.append(tuple(norm(x) for x in r))
    return out


def rows_of_duck(con, sql):
    return [tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()]


def assert_same(df, con, sql, ordered=False):
    got = rows_of_spark(df)
    want = rows_of_duck(con, sql)
    cols = df.columns
    ncols = len(con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description)
    assert len(cols) == ncols, (cols, ncols)
    if not ordered:
        got = sorted(got, key=_row_key)
        want = sorted(want, key=_row_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        assert g == w, f"row {i} differs:\n spark {g}\n sql   {w}\n columns {cols}"
