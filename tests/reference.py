"""Run a job's reference SQL on DuckDB over the same feeds and compare result bags."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
import pandas as pd

FEEDS = ["loan_ledger", "clickstream", "customer_attributes", "customer_financials", "score_log", "orders", "customer", "lineitem"]


def duck(source_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in FEEDS:
        p = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).df()


def _value(v):
    import numpy as np

    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)):
        return None if (isinstance(v, float) and math.isnan(v)) else round(float(v), 6) + 0.0
    if hasattr(v, "isoformat"):
        text = str(v)[:19]
        return text[:10] if text.endswith(" 00:00:00") else text
    if isinstance(v, (list, tuple)):
        return tuple(_value(x) for x in v)
    return v


def bag(df: pd.DataFrame) -> Counter:
    return Counter(tuple(_value(v) for v in row) for row in df.astype(object).itertuples(index=False, name=None))


def assert_same(spark_df, source_dir: str, sql: str) -> int:
    got = spark_df.toPandas()
    exp = duck(source_dir, sql)
    assert list(exp.columns) == list(got.columns)
    a, b = bag(got), bag(exp[list(got.columns)])
    assert a == b, f"spark-only {list((a - b).elements())[:3]}; sql-only {list((b - a).elements())[:3]}"
    return sum(a.values())
