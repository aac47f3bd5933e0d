"""Session helpers: a local session for tests and tools, and code shipping.

Jobs that run Python on executors (the per-series model fits) need this
package importable there.  ``ship_package`` zips the installed package once
per Spark application and hands it to ``SparkContext.addPyFile``, Spark's
own way of distributing Python code to every executor, so the jobs work
whether or not the package is installed on the cluster's nodes.
"""

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_SHIPPED = set()

# Spark runs one Python worker per task slot; a multi-threaded BLAS in
# every worker would put several threads on each core and slow the small
# matrix products of the fits by an order of magnitude.
SINGLE_THREAD_ENV = {"OPENBLAS_NUM_THREADS": "1", "OMP_NUM_THREADS": "1", "MKL_NUM_THREADS": "1"}


def ship_package(spark: SparkSession) -> None:
    """Make the package importable on executors, with single-threaded BLAS."""
    sc = spark.sparkContext
    for k, v in SINGLE_THREAD_ENV.items():
        sc.environment.setdefault(k, v)
    key = sc.applicationId
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    base = os.path.dirname(pkg_dir)
    fd, path = tempfile.mkstemp(prefix="stockcast-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, base))
    sc.addPyFile(path)
    _SHIPPED.add(key)


def local_session(cores: int = 8, app: str = "stockcast") -> SparkSession:
    """A local session with the settings the jobs are tuned for."""
    spark = (SparkSession.builder.master(f"local[{cores}]").appName(app)
             .config("spark.ui.enabled", "false")
             .config("spark.ui.showConsoleProgress", "false")
             .config("spark.sql.shuffle.partitions", str(cores))
             .config("spark.sql.adaptive.enabled", "true")
             .config("spark.sql.session.timeZone", "UTC")
             .getOrCreate())
    spark.sparkContext.setLogLevel("ERROR")
    return spark
