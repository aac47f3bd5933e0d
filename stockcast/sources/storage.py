"""Where jobs keep their outputs, checkpoints and stored tables.

Everything a job writes goes below one shared root: the folder the cluster
names in ``spark.checkpoint.dir``.  On a cluster that folder is shared
storage, so outputs survive the loss of any executor.  Only a local-mode
session without that setting gets a fresh folder of its own.
"""

import contextlib
import os
import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

_LOCAL_ROOTS = {}


def work_root(spark: SparkSession) -> str:
    """The shared folder jobs write below (``spark.checkpoint.dir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder; jobs write their "
            "tables and stream checkpoints below it")
    key = spark.sparkContext.applicationId
    if key not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="stockcast-")
    spark.sparkContext.setCheckpointDir(_LOCAL_ROOTS[key])
    return _LOCAL_ROOTS[key]


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    Used for small aggregates that a plan reads several times (bounds,
    grids, joins); the checkpoint files live in the shared work folder, so
    they survive the loss of an executor.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job: ``<root>/stockcast/<name>/<uuid>``."""
    return os.path.join(work_root(spark), "stockcast", name, uuid.uuid4().hex)


def store_columns(df: DataFrame, name: str) -> DataFrame:
    """Compute ``df`` once and read it back from Parquet below the shared work folder.

    Cuts the lineage like ``materialize``, in about a third of the space, and
    small parts are read together.  The way rows were dealt to partitions is
    forgotten, so ``materialize`` suits tables that are joined on the same key again.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextlib.contextmanager
def scratch_columns(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Like ``store_columns``, for a large table that is needed for a while only: its files go when the block ends.

    Finished shuffles are freed first (see ``free_shuffles``).
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    try:
        df.write.parquet(path, compression="zstd")
        free_shuffles(spark)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        fs, jpath = _fs(spark, path)
        fs.delete(jpath, True)


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the files of finished shuffles, which it does when the driver's JVM collects its garbage."""
    spark.sparkContext._jvm.System.gc()


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return fs.exists(jpath)


def list_dirs(spark: SparkSession, path: str) -> list:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory())


def list_files(spark: SparkSession, path: str) -> list:
    """Paths of the files right below ``path``, by name; those that Spark skips are left out."""
    fs, jpath = _fs(spark, path)
    names = [st.getPath().getName() for st in fs.listStatus(jpath) if st.isFile()]
    return [f"{path.rstrip('/')}/{name}" for name in sorted(names) if name[0] not in "._"]


def _committed(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, path + "/_SUCCESS")


class VersionedTable:
    """A table stored as numbered, immutable versions under one folder.

    Writing never touches the version being read, so a job can read the
    current version, merge new rows into it and write the result as the
    next version.  A version counts only once its ``_SUCCESS`` marker
    exists, so a job that dies mid-write leaves the current version intact.
    """

    def __init__(self, spark: SparkSession, path: str, schema=None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def versions(self) -> list:
        found = []
        for name in list_dirs(self.spark, self.path):
            if name.startswith("v=") and name[2:].isdigit():
                if _committed(self.spark, f"{self.path}/{name}"):
                    found.append(int(name[2:]))
        return sorted(found)

    def current_version(self):
        v = self.versions()
        return v[-1] if v else None

    def read(self) -> DataFrame:
        v = self.current_version()
        if v is None:
            if self.schema is None:
                raise FileNotFoundError(self.path)
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.parquet(f"{self.path}/v={v:08d}")

    def write(self, df: DataFrame, partition_by=None) -> int:
        """Write ``df`` as the next version and return its number."""
        v = (self.current_version() or 0) + 1
        target = f"{self.path}/v={v:08d}"
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        return v
