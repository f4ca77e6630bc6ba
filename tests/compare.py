"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math
from decimal import Decimal

import duckdb

TABLES = ["pos_lines", "products", "stores", "shelf_space", "store_stock", "promotions", "stock_snapshots",
          "stock_movements", "code_map", "exception_updates", "clearance_requests", "purchase_orders",
          "cluster_baselines"]


def duck(root: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    return v


def rows_of(df, cols):
    return [tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()]


def assert_same(spark_df, duck_cols, duck_rows, key):
    cols = duck_cols
    left = sorted(rows_of(spark_df, cols), key=lambda r: tuple(str(x) for x in r))
    idx = {c: i for i, c in enumerate(cols)}
    right = sorted([tuple(_norm(v) for v in r) for r in duck_rows], key=lambda r: tuple(str(x) for x in r))
    assert len(left) == len(right), f"row count {len(left)} != {len(right)}"
    lk = {tuple(r[idx[k]] for k in key): r for r in left}
    rk = {tuple(r[idx[k]] for k in key): r for r in right}
    assert lk.keys() == rk.keys()
    for k, a in lk.items():
        b = rk[k]
        for c, x, y in zip(cols, a, b):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None and math.isclose(x, y, rel_tol=1e-6, abs_tol=1e-6), (k, c, x, y)
            else:
                assert x == y, (k, c, x, y)
