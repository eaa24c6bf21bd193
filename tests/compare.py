"""Order-insensitive comparison of Spark results with DuckDB or Python results."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["event_store", "finding_files", "trail_files", "remediation_responses", "config_docs",
          "resource_links"]


def duck(data_dir: str):
    con = duckdb.connect()
    # A non-UTC session zone: the reference SQL must not depend on it.
    con.execute("SET TimeZone = 'America/New_York'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 9)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, norm(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return norm(value.asDict())
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def canon(rows):
    out = [tuple(norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def spark_rows(df):
    return canon([tuple(r) for r in df.collect()])


def sql_rows(data_dir: str, sql: str, columns: list[str]):
    con = duck(data_dir)
    rel = con.sql(sql)
    got = rel.fetchall()
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return canon([tuple(r[i] for i in idx) for r in got])


def assert_same(left, right, label=""):
    if left == right:
        return
    ls, rs = set(left), set(right)
    only_l = [r for r in left if r not in rs][:5]
    only_r = [r for r in right if r not in ls][:5]
    raise AssertionError(f"{label}: {len(left)} vs {len(right)} rows\nonly left: {only_l}\nonly right: {only_r}")
