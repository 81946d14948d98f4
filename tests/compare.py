"""Compare a Spark result with a DuckDB statement over the same Parquet tables, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

TABLES = ("access_records", "text_files", "log_jobs", "dict_manifest", "dict_lines", "students", "baskets",
          "keypad_codes", "lineitem", "orders", "events")


def _norm(value):
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat(sep=" ")
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def diff(spark_result: list[tuple], reference: list[tuple], limit: int = 5) -> tuple[bool, str]:
    a = Counter(tuple(_norm(v) for v in r) for r in spark_result)
    b = Counter(tuple(_norm(v) for v in r) for r in reference)
    if a == b:
        return True, f"{sum(a.values())} rows equal"
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return False, (f"spark {sum(a.values())} rows, reference {sum(b.values())} rows; "
                   f"only in spark: {only_a}; only in reference: {only_b}")
