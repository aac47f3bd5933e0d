"""Ingest raw invoice-line exports into a typed transactions table.

Each source (a Parquet dataset or a CSV export with a header) is read with
the declared schema.  A source that cannot be opened or whose columns do not
fit the schema is skipped and listed in the load report, and so is a single
file of a source that cannot be read to its end; the job fails only when no
source loads.  Nothing is filtered or re-cased here.
"""

import functools
import os
import re
from collections import defaultdict
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockcast import schemas
from stockcast.functions.numeric import nan_to_null
from stockcast.sources.storage import list_files

#: Spellings of each column's header, as lower-case letters only.
HEADERS = {
    "invoice": ("invoice", "invoiceno", "invoicenumber"),
    "stock_code": ("stockcode", "sku"),
    "description": ("description", "productdescription"),
    "quantity": ("quantity", "qty"),
    "invoice_ts": ("invoicets", "invoicedate", "invoicetime"),
    "price": ("price", "unitprice"),
    "customer_id": ("customerid",),
    "country": ("country",),
    "sheet": ("sheet",),
}
_COLUMN_OF = {spelling: column for column, spellings in HEADERS.items() for spelling in spellings}


def canonical_name(header: str) -> str:
    """Canonical column name of a raw header (unknown headers pass through, trimmed)."""
    letters = "".join(c for c in header.lower() if c.isalpha())
    return _COLUMN_OF.get(letters, header.strip())


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename raw export headers to the canonical transaction columns.

    Raises ``ValueError`` when two headers map to the same name.
    """
    names = [canonical_name(c) for c in df.columns]
    dupes = sorted({n for n in names if names.count(n) > 1})
    if dupes:
        raise ValueError(f"several headers map to {dupes}: {df.columns}")
    return df.toDF(*names)


REPORT_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("error", T.StringType()),
])


def _read_csv(spark: SparkSession, path: str) -> DataFrame:
    # Headers are matched to the schema by name after normalization, and
    # every value is cast to its declared type (a bad value becomes null).
    raw = normalize_columns(spark.read.option("header", True).option("mode", "FAILFAST").csv(path))
    _require_columns(raw)
    return raw.select(*[F.expr(f"try_cast(`{f.name}` as {f.dataType.simpleString()})")
                        .alias(f.name) for f in schemas.RETAIL_LINES])


def _require_columns(found: DataFrame) -> None:
    missing = [f.name for f in schemas.RETAIL_LINES if f.name not in found.columns]
    if missing:
        raise ValueError(f"missing columns {missing}")


def _read_parquet(spark: SparkSession, path: str) -> tuple[DataFrame, list]:
    """Lines of the files that can be read to their end, and report rows of the others."""
    reader = spark.read.option("ignoreCorruptFiles", False)
    typed = spark.read.schema(schemas.RETAIL_LINES).option("ignoreCorruptFiles", False)
    files = [re.sub("^file:/+", "/", unquote(f)) for f in typed.parquet(path).inputFiles()]
    if len(files) > 1 and not re.search(r"[*?{\[]", path):
        reader, typed = reader.option("basePath", path), typed.option("basePath", path)
    good, broken = _readable(files, lambda part: typed.parquet(*map(_literal, part)))
    if broken and not good:
        raise ValueError(broken[0][1])
    paths = [_literal(f) for f in good] if broken else [path]
    _require_columns(reader.parquet(*paths))
    return typed.parquet(*paths), [(file, "skipped", error) for file, error in broken]


def _readable(files: list, read: Callable[[list], DataFrame]) -> tuple[list, list]:
    """The files that can be read to their end, and (file, reason) of the others.

    All are read at once.  Only where that fails, halves of the list are tried
    until each unreadable file is found.
    """
    good, broken, untried = [], [], [files]
    while untried:
        part = untried.pop()
        try:
            if part:
                read(part).write.format("noop").mode("overwrite").save()
            good += part
        except Exception as exc:  # reported by name; the other files still load
            if len(part) == 1:
                broken.append((part[0], str(exc)))
            else:
                untried += [part[:len(part) // 2], part[len(part) // 2:]]
    return good, broken


def _literal(path: str) -> str:
    """A path whose wildcard characters stand for themselves."""
    return re.sub(r"([\\*?{}\[\]])", r"\\\1", path)


def read_sources(spark: SparkSession, sources: list):
    """Union of the readable sources and a load report of every source."""
    frames, report = [], []
    for src in sources:
        try:
            lines, broken = (_read_csv(spark, src), []) if src.lower().endswith(".csv") else _read_parquet(spark, src)
            frames.append(lines)
            report += [(src, "loaded", None), *broken]
        except Exception as exc:  # a broken export must not stop the others
            report.append((src, "skipped", str(exc)))
    report_df = spark.createDataFrame(report, REPORT_SCHEMA)
    if not frames:
        raise RuntimeError(f"no source could be loaded: {[r[0] for r in report]}")
    lines = frames[0]
    for f in frames[1:]:
        lines = lines.unionByName(f)
    return lines, report_df


def normalize_lines(lines: DataFrame) -> DataFrame:
    """Typed transactions: every column kept, NaN prices become null."""
    cols = [nan_to_null("price").alias("price") if f.name == "price" else F.col(f.name)
            for f in schemas.RETAIL_LINES]
    return lines.select(*cols)


def ingest_retail_lines(spark: SparkSession, sources: list, output_path: str,
                        report_path: str = None) -> DataFrame:
    """Read, normalize and write the transactions table (replacing earlier output).

    Returns the written table read back.
    """
    lines, report = read_sources(spark, sources)
    normalize_lines(lines).write.mode("overwrite").parquet(output_path)
    if report_path:
        report.write.mode("overwrite").parquet(report_path)
    return spark.read.schema(schemas.RETAIL_LINES).parquet(output_path)


FOLDER_REPORT_SCHEMA = "source string, status string, n_lines bigint, units bigint, error string"


def _typed_lines(files: DataFrame) -> DataFrame:
    """Lines of files with one layout of headers, in the declared columns and types."""
    named = normalize_columns(files)
    _require_columns(named)
    return named.select(*[F.expr(f"try_cast(`{f.name}` as {f.dataType.simpleString()})").alias(f.name)
                          for f in schemas.RETAIL_LINES])


def load_export_folder(spark: SparkSession, folder: str, output_path: str, report_path: str) -> DataFrame:
    """Load all exports of a folder, whatever their headers, into one transactions table.

    Files are CSV with a header (``.csv``) or else Parquet.  Those with the same
    headers are read together, so the number of plans follows the layouts and not
    the files.  A file that cannot be read to its end, or that lacks a column, is
    skipped.  Writes the table and the report, replacing earlier ones, and returns
    the report: per file its name without extension as ``source``, ``status``
    (loaded or skipped), ``n_lines``, ``units`` and the ``error`` of a skipped one.
    Fails when no file loads.
    """
    reader = spark.read.option("ignoreCorruptFiles", False)
    layouts, skipped = defaultdict(list), []
    for file in list_files(spark, folder):
        kind = "csv" if file.lower().endswith(".csv") else "parquet"
        options = {"header": True, "mode": "FAILFAST", "multiLine": True, "escape": '"'} if kind == "csv" else {}
        try:
            fields = reader.options(**options).format(kind).load(_literal(file)).schema
            layouts[kind, tuple((f.name, f.dataType) for f in fields)].append(file)
        except Exception as exc:  # named in the report; the other files still load
            skipped.append((file, str(exc)))

    loaded, lines = [], []
    for (kind, fields), files in layouts.items():
        schema = T.StructType([T.StructField(*field) for field in fields])
        options = {"header": True, "mode": "FAILFAST", "multiLine": True, "escape": '"'} if kind == "csv" else {}
        typed = reader.options(**options).schema(schema).format(kind)
        good, broken = _readable(files, lambda part: _typed_lines(typed.load(list(map(_literal, part)))))
        skipped += broken
        if good:
            found = typed.load(list(map(_literal, good)))
            lines.append(normalize_lines(_typed_lines(found)))
            quantity = next(c for c in found.columns if canonical_name(c) == "quantity")
            loaded.append(found.groupBy(F.col("_metadata.file_name").alias("file")).agg(
                F.count(F.lit(1)).alias("n_lines"), F.coalesce(F.sum(F.col(f"`{quantity}`").cast("long")), F.lit(0)).alias("units")))
    if not lines:
        raise RuntimeError(f"no file of {folder} could be loaded: {skipped}")
    functools.reduce(DataFrame.union, lines).write.mode("overwrite").parquet(output_path)

    # A file without lines gives no counts.
    names = [(os.path.basename(f), None) for group in layouts.values() for f in group if f not in dict(skipped)]
    names += [(os.path.basename(file), error) for file, error in skipped]
    files = spark.createDataFrame(names, "file string, error string")
    report = files.join(functools.reduce(DataFrame.union, loaded), "file", "left").select(
        F.regexp_replace("file", r"\.[^.]*$", "").alias("source"),
        F.when(F.col("error").isNull(), "loaded").otherwise("skipped").alias("status"),
        F.coalesce("n_lines", F.lit(0)).alias("n_lines"), F.coalesce("units", F.lit(0)).alias("units"), "error")
    report.write.mode("overwrite").parquet(report_path)
    return spark.read.schema(FOLDER_REPORT_SCHEMA).parquet(report_path)
