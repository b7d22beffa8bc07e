"""Comparison helpers: DuckDB views over a data folder and order-insensitive row equality."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

TABLES = ("trip_lines", "trip_files", "trip_records", "trip_updates", "events")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each trip table of ``folder`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normal(value):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, pd.Timestamp):
        if value is pd.NaT:
            return None
        return value.tz_convert("UTC").tz_localize(None) if value.tzinfo else value
    if hasattr(value, "asDict"):
        return tuple(_normal(v) for v in value.asDict().values())
    if isinstance(value, dict):
        return tuple(_normal(v) for v in value.values())
    if hasattr(value, "item"):
        value = value.item()
    if isinstance(value, float):
        return int(value) if value.is_integer() else round(value, 6)
    return value


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    pdf = pdf.astype(object).where(pdf.notna(), None)
    rows = [tuple(_normal(v) for v in row) for row in pdf.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))


def spark_rows(df: DataFrame) -> list[tuple]:
    return rows_of(df.toPandas())


def assert_same_as_sql(df: DataFrame, sql: str, folder: str) -> None:
    """Spark result and DuckDB reference agree on columns and rows, in any order."""
    expected = duck_for(folder).sql(sql).df()
    assert list(df.columns) == list(expected.columns)
    got = spark_rows(df)
    want = rows_of(expected)
    assert len(got) == len(want)
    assert got == want
