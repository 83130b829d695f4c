"""Run a SQL statement in DuckDB over raw Parquet tables and compare it with a DataFrame."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

from plantlens.schemas import RAW_TABLES

DUCK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "DATE": "date",
    "TIMESTAMP": "timestamp",
    "BOOLEAN": "boolean",
}


def run_sql(data_dir: str, sql: str) -> tuple[pd.DataFrame, list[str]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    types = [DUCK_TYPES.get(str(t), str(t)) for t in rel.types]
    return rel.df(), types


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return v.tz_convert(None).to_pydatetime() if v.tzinfo else v.to_pydatetime()
    if hasattr(v, "item"):
        return v.item()
    return v


def _rows(pdf: pd.DataFrame, types: list[str]) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        row = []
        for v, t in zip(rec, types):
            v = _norm(v)
            if t == "date" and hasattr(v, "date") and callable(v.date):
                v = v.date()
            row.append(v)
        out.append(tuple(row))
    return out


def _key(row: tuple) -> tuple:
    return tuple(
        (1, "") if v is None else (0, f"{v:.6f}" if isinstance(v, float) else str(v)) for v in row
    )


def _close(a, b, places: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(float(a) - float(b)) <= max(places, 1e-9 * max(1.0, abs(float(a)), abs(float(b))))
    return a == b


def assert_same(df, data_dir: str, sql: str, places: float = 1e-9) -> None:
    """The DataFrame has the SQL's columns, types and rows (as a multiset)."""
    expected, types = run_sql(data_dir, sql)
    got_types = [f.dataType.simpleString() for f in df.schema.fields]
    assert list(df.columns) == list(expected.columns), (list(df.columns), list(expected.columns))
    assert got_types == types, list(zip(df.columns, got_types, types))
    got = sorted(_rows(df.toPandas(), got_types), key=_key)
    exp = sorted(_rows(expected, types), key=_key)
    assert len(got) == len(exp), (len(got), len(exp))
    bad = [(g, e) for g, e in zip(got, exp) if not all(_close(x, y, places) for x, y in zip(g, e))]
    assert not bad, bad[:5]
