"""Helpers to compare a Spark result with a pandas / DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, int) and not isinstance(v, bool):
        return v
    return v


def rows_of(records, columns) -> list[tuple]:
    out = [tuple(_norm(r[c]) for c in columns) for r in records]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def spark_rows(df, columns=None) -> list[tuple]:
    columns = columns or df.columns
    return rows_of([r.asDict(recursive=True) for r in df.select(*columns).collect()], columns)


def pandas_rows(pdf: pd.DataFrame, columns) -> list[tuple]:
    recs = pdf[columns].astype(object).where(pdf[columns].notna(), None).to_dict("records")
    return rows_of(recs, columns)


def assert_same_rows(actual: list[tuple], expected: list[tuple], tol: float = 1e-6) -> None:
    assert len(actual) == len(expected), f"{len(actual)} rows != {len(expected)} rows"
    for a, e in zip(actual, expected):
        assert len(a) == len(e)
        for x, y in zip(a, e):
            if isinstance(x, float) and isinstance(y, (float, int)):
                assert abs(x - y) <= tol * max(1.0, abs(x), abs(y)), (a, e)
            else:
                assert x == y, (a, e)
