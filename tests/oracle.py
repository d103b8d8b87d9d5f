"""Compare a Spark job's result with its DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
import os
from collections import Counter

import duckdb

# Columns that hold the processing clock, by themselves or inside a payload; they differ between any two runs.
OPEN_COLUMNS = {
    "_ingestion_timestamp", "gold_processing_timestamp", "mv_created_at", "processing_timestamp", "refresh_timestamp",
    "raw_record",
}
TABLES = ("txn_feed", "merchant_feed", "user_feed", "landed_lines", "run_events", "feed_manifests", "viewer_roles")
JSON_COLUMNS = {"expectations"}


def duckdb_connection(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, column: str):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v == v else str(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if column in JSON_COLUMNS and isinstance(v, str):
        try:
            return json.dumps(json.loads(v), sort_keys=True)
        except ValueError:
            return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, column) for x in v)
    return v


def normalized_rows(columns: list[str], rows) -> Counter:
    keep = [i for i, c in enumerate(columns) if c not in OPEN_COLUMNS]
    return Counter(tuple(_norm(r[i], columns[i]) for i in keep) for r in rows)


def spark_rows(df) -> tuple[list[str], list]:
    return df.columns, [tuple(r) for r in df.collect()]


def duckdb_rows(con, sql: str) -> tuple[list[str], list]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def compare(df, con, sql: str) -> tuple[bool, str]:
    """(equal, message) for a Spark DataFrame against DuckDB SQL."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(con, sql)
    if [c for c in s_cols if c not in OPEN_COLUMNS] != [c for c in d_cols if c not in OPEN_COLUMNS]:
        return False, f"columns differ: spark={s_cols} duckdb={d_cols}"
    a, b = normalized_rows(s_cols, s_rows), normalized_rows(d_cols, d_rows)
    if a == b:
        return True, f"{sum(a.values())} rows equal"
    only_s, only_d = a - b, b - a
    return False, (f"spark {sum(a.values())} rows, duckdb {sum(b.values())} rows; "
                   f"only in spark {sum(only_s.values())}: {list(only_s)[:3]}; "
                   f"only in duckdb {sum(only_d.values())}: {list(only_d)[:3]}")
