"""Multiset comparison of a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from pathlib import Path

import duckdb

TABLES = ["indicator_rows", "monthly_temperature", "disease_deaths", "heritage_sites", "population", "stability",
          "ranking_pages", "forecast_payloads"]
SQL_DIR = Path(__file__).resolve().parent.parent / "panelkit" / "plans" / "sql"


def data_root(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(root: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def sql_file(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "__int__") and not isinstance(v, (bool, str, dt.date)):
        return int(v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v)) for v in row)


def same_rows(spark_rows, duck_rows, digits: int = 9) -> tuple[bool, str]:
    a = sorted((tuple(_norm(v, digits) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v, digits) for v in r) for r in duck_rows), key=_key)
    if len(a) != len(b):
        return False, f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for x, y in zip(a, b):
        if x != y:
            for u, v in zip(x, y):
                if isinstance(u, float) and isinstance(v, float) and math.isclose(u, v, rel_tol=1e-7, abs_tol=1e-9):
                    continue
                if u != v:
                    return False, f"first difference: spark {x} vs sql {y}"
    return True, ""
