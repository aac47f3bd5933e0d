"""Order-insensitive comparison of result tables with a float tolerance."""

import math
import os

import duckdb
import pandas as pd

TABLES = ("retail_lines", "category_rules", "warehouses", "daily_demand", "forecasts",
          "feature_importance", "blend_weights")


def duckdb_result(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            # Loaded as tables: NaN tests on a direct Parquet scan are unreliable here.
            con.execute(f"create table {t} as select * from read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "tolist") and getattr(v, "ndim", 0) > 0:
        return tuple(_norm(x) for x in v.tolist())
    if hasattr(v, "item") and getattr(v, "ndim", None) == 0:
        return _norm(v.item())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return pd.Timestamp(v).isoformat()
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, round(v, 4)))
        elif isinstance(v, int):
            out.append((1, float(v)))
        else:
            out.append((2, str(v)))
    return out


def _close(a, b, rel=1e-7, abs_tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) or isinstance(b, tuple):
        return (isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b)
                and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b)))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) \
            and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def rows_of(pdf: pd.DataFrame, columns) -> list:
    pdf = pdf[list(columns)]
    rows = [tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False, name=None)]
    return sorted(rows, key=_key)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, max_report: int = 5,
                     abs_tol: float = 1e-6):
    """Same columns and the same multiset of rows, floats within tolerance."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns),
                                                            list(expected.columns))
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    a_rows, e_rows = rows_of(actual, actual.columns), rows_of(expected, actual.columns)
    bad = [(a, e) for a, e in zip(a_rows, e_rows)
           if not all(_close(x, y, abs_tol=abs_tol) for x, y in zip(a, e))]
    assert not bad, f"{len(bad)} differing rows, e.g. {bad[:max_report]}"
