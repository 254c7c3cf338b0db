"""Order-insensitive comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

import duckdb

TABLES = (
    "covid_deaths covid_vaccinations housing_sales film inventory film_customer address actor staff rental "
    "payment flights ticket_flights boarding_passes seats"
).split()


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if glob.glob(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if v != v:
            return "nan"
        return f"{v:.9g}"
    if isinstance(v, decimal.Decimal):
        return f"D{v.normalize():f}" if v == v else "nan"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, int) and not isinstance(v, bool):
        return f"D{v}"
    return v


def norm_rows(rows) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def spark_rows(df) -> list:
    return norm_rows([tuple(r) for r in df.collect()])


def duck_rows(con, sql: str, columns: list[str]) -> list:
    rel = con.sql(sql)
    got = [c for c in rel.columns]
    assert [c.lower() for c in got] == [c.lower() for c in columns], (got, columns)
    return norm_rows(rel.fetchall())


def assert_same(df, con, sql: str) -> None:
    a = spark_rows(df)
    b = duck_rows(con, sql, df.columns)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    diff = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diff, f"{len(diff)} rows differ, first: {diff[:3]}"
