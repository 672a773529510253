"""Compare a Spark result with DuckDB over the same tables, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
from collections import Counter

from decimal import Decimal

import duckdb
import pandas as pd

from jobtrail.schemas import TABLES

_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def duckdb_over(location: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(location, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None or value is pd.NaT or value is pd.NA:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, Decimal):
        return int(value) if value == value.to_integral_value() else round(float(value), 6)
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return ("ts", (value - _EPOCH) // dt.timedelta(microseconds=1))
    if isinstance(value, dt.date):
        return ("date", value.isoformat())
    if isinstance(value, bool):
        return bool(value)
    if isinstance(value, int):
        return int(value)
    if isinstance(value, float):
        return round(value, 6)
    if hasattr(value, "tolist"):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def rows_of(records, columns: list[str], json_columns=(), date_columns=()) -> Counter:
    out = Counter()
    for rec in records:
        vals = []
        for c, v in zip(columns, rec):
            if c in json_columns and v is not None:
                v = json.dumps(json.loads(v), sort_keys=True)
            if c in date_columns and isinstance(v, (pd.Timestamp, dt.datetime)):
                v = v.date()
            vals.append(_norm(v))
        out[tuple(vals)] += 1
    return out


def date_columns(df) -> set[str]:
    return {f.name for f in df.schema.fields if f.dataType.typeName() == "date"}


def spark_rows(df, json_columns=()) -> tuple[list[str], Counter]:
    cols = df.columns
    return cols, rows_of([tuple(r) for r in df.collect()], cols, json_columns)


def assert_same(spark_df, location: str, sql: str, json_columns=()):
    cols, got = spark_rows(spark_df, json_columns)
    con = duckdb_over(location)
    result = con.execute(sql)
    names = [d[0] for d in result.description]
    assert names == cols, (names, cols)
    want = rows_of(result.fetchall(), cols, json_columns, date_columns(spark_df))
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}")
    return sum(got.values())
