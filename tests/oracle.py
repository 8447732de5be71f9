"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = [
    "traffic_messages",
    "traffic_readings",
    "people",
    "people_changes",
    "column_additions",
    "consumer_offsets",
]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_frame(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    """Column names and rows as Python objects (dates stay dates, timestamps stay timestamps)."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cursor = con.execute(sql)
    columns = [d[0] for d in cursor.description]
    return columns, cursor.fetchall()


def _normal(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, pd.Timestamp):
        if value is pd.NaT:
            return None
        if value.tzinfo is None:
            value = value.tz_localize("UTC")
        return int(value.tz_convert("UTC").value // 1000)
    if hasattr(value, "isoformat") and hasattr(value, "year"):
        ts = pd.Timestamp(value)
        if ts.tzinfo is None:
            ts = ts.tz_localize("UTC")
        return int(ts.tz_convert("UTC").value // 1000) if hasattr(value, "hour") else str(value)
    if isinstance(value, float):
        return round(value, 9)
    if hasattr(value, "item"):
        return _normal(value.item())
    return value


def rows_of(frame: pd.DataFrame) -> list[tuple]:
    rows = []
    for record in frame.astype(object).itertuples(index=False, name=None):
        rows.append(tuple(_normal(v) for v in record))
    return rows


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def spark_rows(df) -> list[tuple]:
    return [tuple(_normal(v) for v in r) for r in df.collect()]


def assert_same_rows(spark_df, sql: str, folder: str, ordered: bool = False) -> int:
    """Equal as bags of rows (or as sequences when ``ordered``); returns the row count."""
    columns, raw = duckdb_rows(sql, folder)
    assert list(spark_df.columns) == columns, (spark_df.columns, columns)
    got = spark_rows(spark_df)
    expected = [tuple(_normal(v) for v in row) for row in raw]
    if not ordered:
        got = sorted(got, key=_key)
        expected = sorted(expected, key=_key)
    assert len(got) == len(expected), (len(got), len(expected))
    for g, e in zip(got, expected):
        assert g == e, (g, e)
    return len(got)
