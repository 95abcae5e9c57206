"""Order-free comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("instruments", "candles", "loads", "job_runs")


def duck(source_dir: str, statement: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con.execute(statement).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, np.ndarray):
        return v.tolist()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        v = v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
        return v.to_pydatetime()
    if hasattr(v, "isoformat") and hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)
    if isinstance(v, pd.Timestamp) is False and type(v).__name__ == "date":
        return v
    return v


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else str(v)) for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)
    if hasattr(a, "date") and hasattr(b, "date") and type(a) is not type(b):
        return str(a)[:10] == str(b)[:10]
    return a == b


def _as_dates(rows, positions):
    out = []
    for r in rows:
        r = list(r)
        for i in positions:
            if r[i] is not None and hasattr(r[i], "date") and callable(r[i].date):
                r[i] = r[i].date()
        out.append(tuple(r))
    return out


def assert_same_rows(spark_df, expected: pd.DataFrame) -> None:
    from pyspark.sql.types import DateType
    columns = spark_df.columns
    assert list(expected.columns) == columns, (list(expected.columns), columns)
    dates = [i for i, f in enumerate(spark_df.schema.fields) if isinstance(f.dataType, DateType)]
    got = sorted(_as_dates(rows_of(spark_df.toPandas(), columns), dates), key=_key)
    want = sorted(_as_dates(rows_of(expected, columns), dates), key=_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert all(_close(a, b) for a, b in zip(g, w)), f"row differs:\n got {g}\nwant {w}"
