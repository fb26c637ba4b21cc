"""Comparing a Spark result with a DuckDB result as bags of rows."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _flatten_spark(df):
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StructType):
            cols += [F.col(f"`{f.name}`.`{s.name}`").alias(f"{f.name}.{s.name}") for s in f.dataType.fields]
        else:
            cols.append(F.col(f"`{f.name}`"))
    return df.select(*cols)


def spark_rows(df) -> list[tuple]:
    flat = _flatten_spark(df)
    return [tuple(r) for r in flat.collect()], flat.columns


def duck_rows(con, sql: str) -> tuple[list[tuple], list[str]]:
    pdf = con.execute(sql).df()
    out = []
    for c in list(pdf.columns):
        if len(pdf) and isinstance(pdf[c].dropna().iloc[0] if pdf[c].notna().any() else None, dict):
            for k in pdf[c].dropna().iloc[0].keys():
                pdf[f"{c}.{k}"] = pdf[c].map(lambda d, k=k: d.get(k) if isinstance(d, dict) else None)
            pdf = pdf.drop(columns=[c])
        out.append(c)
    rows = []
    for rec in pdf.itertuples(index=False):
        rows.append(tuple(rec))
    return rows, list(pdf.columns)


def _norm(v, digits: int):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.{digits}g}")
    if isinstance(v, pd.Timestamp):
        return None if pd.isna(v) else v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if v is pd.NaT:
        return None
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows, digits: int = 9):
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=_key)


def _exact(rows):
    # Full-precision values, ordered by their rounded form.
    pairs = [(tuple(_norm(v, 9) for v in r), tuple(_norm(v, 17) for v in r)) for r in rows]
    pairs.sort(key=lambda p: _key(p[0]))
    return [p[1] for p in pairs]


def _close(a, b) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9):
                return False
        elif x != y:
            return False
    return True


def assert_same_rows(spark_df, con, sql: str, digits: int = 9) -> int:
    """Assert the Spark DataFrame and the SQL return the same bag of rows."""
    s_rows, s_cols = spark_rows(spark_df)
    d_rows, d_cols = duck_rows(con, sql)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    a, b = normalized(s_rows, digits), normalized(d_rows, digits)
    if a != b and len(a) == len(b) and all(_close(x, y) for x, y in zip(_exact(s_rows), _exact(d_rows))):
        return len(a)
    if a != b:
        sa, sb = set(a), set(b)
        only_s = [r for r in a if r not in sb][:5]
        only_d = [r for r in b if r not in sa][:5]
        raise AssertionError(
            f"{len(a)} spark rows vs {len(b)} sql rows; only in spark: {only_s}; only in sql: {only_d}"
        )
    return len(a)
