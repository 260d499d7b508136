"""Row-set comparison of a Spark result with a DuckDB result."""

import math
import numbers

import duckdb
import numpy as np
import pandas as pd

TABLES = ("trip_records", "trip_records_legacy", "taxi_zones", "zone_vertices", "star_sources", "news_embeddings",
          "image_embeddings", "experiment_plan", "run_reports", "trip_groups", "weighted_plan")


def duck(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"create view {t} as select * from '{folder}/{t}.parquet'")
    return con


def cell(v):
    if v is None or v is np.ma.masked:
        return None
    if isinstance(v, np.ndarray) and v.ndim == 0:
        v = v.item()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(cell(x) for x in v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, numbers.Number):
        return float(v)
    return str(v)


def close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-7)
    return a == b


def rows(df: pd.DataFrame) -> list:
    out = [tuple(cell(v) for v in r) for r in df.itertuples(index=False)]
    return sorted(out, key=lambda r: tuple((x is None, round(x, 5) if isinstance(x, float) else repr(x)) for x in r))


def same_rows(got: pd.DataFrame, exp: pd.DataFrame) -> tuple[bool, str]:
    exp = exp[list(got.columns)] if set(got.columns) <= set(exp.columns) else exp
    a, b = rows(got), rows(exp)
    if len(a) != len(b):
        return False, f"{len(a)} rows against {len(b)}"
    for x, y in zip(a, b):
        if not close(x, y):
            return False, f"first difference: {x} against {y}"
    return True, ""
