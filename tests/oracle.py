"""Comparison of Spark results with DuckDB statements over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["visit_actions", "product_info", "city_info", "behavior_lines", "ad_click_log",
          "user_ad_daily_counts", "blocked_users", "access_log_lines", "text_lines", "user_json_lines", "ad_topic_records"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = list(rel.columns)
    return cols, [tuple(_norm(x) for x in r) for r in rel.fetchall()]


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, [tuple(_norm(x) for x in r) for r in df.collect()]


def multiset(rows: list[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def compare(df, con, sql: str) -> str | None:
    """None when equal as multisets with the same column names, else a description."""
    s_cols, s_rows = rows_of_spark(df)
    d_cols, d_rows = rows_of_duck(con, sql)
    if s_cols != d_cols:
        return f"columns differ: {s_cols} vs {d_cols}"
    a, b = multiset(s_rows), multiset(d_rows)
    if a != b:
        extra = [r for r in a if r not in b][:3]
        missing = [r for r in b if r not in a][:3]
        return f"rows differ ({len(a)} vs {len(b)}); spark-only {extra}; duckdb-only {missing}"
    return None
