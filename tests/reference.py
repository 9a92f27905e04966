"""Compare a Spark result with DuckDB SQL run over the same input tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from pathlib import Path

import duckdb

import lakeward

SQL_ROOT = Path(lakeward.__file__).parent


def reference_sql(name: str) -> str:
    found = list(SQL_ROOT.rglob(f"{name}.sql"))
    assert len(found) == 1, f"expected one {name}.sql, found {found}"
    return found[0].read_text()


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(tables_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, f)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, bool):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((norm(k), norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def as_multiset(cols: list[str], rows, order: list[str]) -> list[tuple]:
    idx = [cols.index(c) for c in order]
    out = [tuple(norm(r[i]) for i in idx) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def assert_same(df, tables_dir: str, name: str, columns: list[str] | None = None) -> int:
    """Assert the Spark DataFrame ``df`` equals the reference SQL ``name`` as a multiset."""
    columns = columns or df.columns
    spark_rows = df.select(*columns).collect()
    cols, duck = duck_rows(tables_dir, reference_sql(name))
    missing = [c for c in columns if c not in cols]
    assert not missing, f"reference SQL lacks columns {missing}"
    a = as_multiset(columns, [tuple(r) for r in spark_rows], columns)
    b = as_multiset(cols, duck, columns)
    if a != b:
        sa, sb = set(a), set(b)
        only_spark = [r for r in a if r not in sb][:5]
        only_duck = [r for r in b if r not in sa][:5]
        raise AssertionError(f"{name}: {len(a)} spark rows vs {len(b)} reference rows\n"
                             f"only in spark: {only_spark}\nonly in reference: {only_duck}")
    return len(a)
