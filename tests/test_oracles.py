"""Every job that has DuckDB SQL stating its result returns the rows that SQL returns."""

import glob
import os

import pytest

from stockcast.plans import batch, reports, streams
from tests.compare import assert_same_rows, duckdb_result

SQL_DIR = os.path.join(os.path.dirname(batch.__file__), "sql")
# Daily prices are means of line prices rounded to cents; where the exact mean
# ends in a half cent, the last bit of the floating sum (which depends on the
# order partial sums are added) decides the rounding.  These columns may
# differ by one cent.
CENT_TOLERANT = {"build_daily_panel", "sku_daily_panel"}

NAMES = sorted(os.path.splitext(os.path.basename(p))[0]
               for p in glob.glob(os.path.join(SQL_DIR, "*.sql")))


# sf0.01 is the regular data; "odd" is a small copy with nulls, repeated rows
# and repeated keys in every table.
FOLDERS = ("sf0.01", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, name, folder):
    from tests.conftest import data_root
    data_dir = os.path.join(data_root(), folder)
    job = next(getattr(m, name) for m in (batch, reports, streams) if hasattr(m, name))
    with open(os.path.join(SQL_DIR, f"{name}.sql")) as fh:
        sql = fh.read()
    got = job(spark, data_dir).toPandas()
    want = duckdb_result(sql, data_dir)
    assert_same_rows(got, want, abs_tol=0.0100001 if name in CENT_TOLERANT else 1e-6)
