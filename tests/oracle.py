"""Compare a Spark result with DuckDB SQL over the same raw exports.

Both sides are normalised to plain Python values (decimals and doubles
rounded to 6 places) and compared as multisets of rows, with column names.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

RAW_TABLES = (
    "shop_orders",
    "order_items",
    "customers",
    "sellers",
    "products",
    "category_translation",
    "order_payments",
    "order_reviews",
    "geolocation",
)


def data_dir(sf: str) -> str:
    """The folder of one scale factor under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB with each raw export registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET threads TO 1")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        r = round(v, 6)
        return 0.0 if r == 0 else r
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0) for x in row)


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, repr(x)) for x in r))


def spark_rows(df):
    return df.columns, normalise(df.collect())


def duck_rows(con, sql: str):
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, normalise(cur.fetchall())


def diff(spark_result, duck_result, limit: int = 5) -> str:
    """An empty string when both results agree, else a short description."""
    (sc, sr), (dc, dr) = spark_result, duck_result
    if sc != dc:
        return f"columns differ: spark={sc} duckdb={dc}"
    if sr == dr:
        return ""
    s_only = [r for r in sr if r not in set(dr)][:limit]
    d_only = [r for r in dr if r not in set(sr)][:limit]
    return f"rows differ: spark={len(sr)} duckdb={len(dr)}; spark only {s_only}; duckdb only {d_only}"
