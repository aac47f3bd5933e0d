"""Round trips of the stored tables and the ingest load report."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stockcast import schemas
from stockcast.operators import evaluation, feed
from stockcast.plans import batch
from stockcast.sources import daily_files, ingest, results
from stockcast.sources.storage import list_dirs
from stockcast.sources.tables import load_table, table_path
from tests.compare import assert_same_rows
from tests.test_plan_shape import plan_text


def test_daily_panel_csv_and_parquet_round_trip(spark, sf0001):
    panel = feed.merge_daily_feed(load_table(spark, sf0001, "daily_demand"))
    root = tempfile.mkdtemp(prefix="daily-")
    for fmt in ("csv", "parquet"):
        path = os.path.join(root, fmt)
        daily_files.write_daily(panel, path, fmt)
        back = daily_files.scan_daily(spark, path, fmt)
        assert back.schema == schemas.DAILY_FEED
        assert_same_rows(back.toPandas(), panel.toPandas())


def test_scan_results_filters_products_and_types_missing_kinds(spark, sf0001):
    clean = evaluation.clean_forecasts(load_table(spark, sf0001, "forecasts"))
    root = tempfile.mkdtemp(prefix="results-")
    results.write_result(clean, root, "predictions")
    some = [r.product for r in clean.select("product").distinct().limit(2).collect()]
    got = results.scan_results(spark, root, "predictions", some)
    want = clean.filter(clean.product.isin(some))
    assert_same_rows(got.toPandas(), want.toPandas())
    empty = results.scan_results(spark, root, "inventory")
    assert empty.count() == 0 and "eoq" in empty.columns


def test_many_products_share_a_fixed_number_of_result_folders(spark):
    ranks = spark.range(5000).selectExpr("concat('item ', id) AS product", "'m' AS model", "cast(id AS int) AS rank",
                                         *(f"cast(id AS double) AS {c}" for c in ("mae", "rmse", "mape", "r2")))
    odd = ranks.limit(1).withColumn("product", F.lit(None).cast("string")).union(ranks.limit(1).withColumn("product", F.lit("")))
    root = tempfile.mkdtemp(prefix="results-")
    path = results.write_result(ranks.union(odd), root, "comparison")
    assert len(list_dirs(spark, path)) == results.PRODUCT_BUCKETS
    assert_same_rows(results.scan_results(spark, root, "comparison").toPandas(), ranks.union(odd).toPandas())
    one = results.scan_results(spark, root, "comparison", ["item 77"])
    assert [r["rank"] for r in one.collect()] == [77]
    assert results.BUCKET in plan_text(one).split("PartitionFilters")[1].split("PushedFilters")[0]
    assert results.scan_results(spark, root, "comparison", []).count() == 0


def test_ingest_skips_broken_source_and_reports_it(spark, sf0001):
    root = tempfile.mkdtemp(prefix="ingest-")
    broken = os.path.join(root, "broken.parquet")
    with open(broken, "wb") as fh:
        fh.write(b"not a parquet file")  # made up for the test: an unreadable export
    out = os.path.join(root, "transactions")
    lines, report = ingest.read_sources(spark, [table_path(sf0001, "retail_lines"), broken])
    statuses = {r.source: r.status for r in report.collect()}
    assert statuses[broken] == "skipped"
    got = ingest.ingest_retail_lines(spark, [table_path(sf0001, "retail_lines"), broken], out)
    assert got.count() == load_table(spark, sf0001, "retail_lines").count()
    with pytest.raises(RuntimeError):
        ingest.read_sources(spark, [broken])


def test_csv_export_with_raw_headers_is_normalized(spark, sf0001):
    src = load_table(spark, sf0001, "retail_lines").limit(50)
    raw = src.select(
        src.invoice.alias(" Invoice "), src.stock_code.alias("StockCode"),
        src.description.alias("Description"), src.quantity.alias("Quantity"),
        src.invoice_ts.alias("InvoiceDate"), src.price.alias("Price"),
        src.customer_id.alias("customer_id"), src.country.alias("country"),
        src.sheet.alias("sheet"))
    path = os.path.join(tempfile.mkdtemp(prefix="export-"), "sheet.csv")
    raw.coalesce(1).write.option("header", True).csv(path)
    lines, report = ingest.read_sources(spark, [path])
    assert [r.status for r in report.collect()] == ["loaded"]
    assert lines.columns == schemas.RETAIL_LINES.fieldNames()
    assert lines.count() == 50


def test_two_headers_for_one_column_are_rejected(spark):
    df = spark.createDataFrame([(1, 2)], "`Unit Price` int, `Price` int")
    with pytest.raises(ValueError):
        ingest.normalize_columns(df)


def test_one_unreadable_file_is_skipped_and_named(spark, sf0001):
    folder = os.path.join(tempfile.mkdtemp(prefix="exports-"), "retail_lines.parquet")
    load_table(spark, sf0001, "retail_lines").limit(40).repartition(2).write.parquet(folder)
    # Made up for the test: a file that is no Parquet file.
    with open(os.path.join(folder, "part-broken.parquet"), "w") as fh:
        fh.write("not a table")
    lines, report = ingest.read_sources(spark, [folder])
    assert lines.count() == 40
    named = {os.path.basename(r.source): r.status for r in report.collect()}
    assert named == {"retail_lines.parquet": "loaded", "part-broken.parquet": "skipped"}


def test_a_partly_damaged_file_is_left_out_and_named(spark, sf0001):
    folder = os.path.join(tempfile.mkdtemp(prefix="more exports-"), "retail_lines.parquet")
    lines = load_table(spark, sf0001, "retail_lines").limit(3000).toArrow()
    os.mkdir(folder)
    for name in ("a [1]", "b", "c"):
        pq.write_table(lines, os.path.join(folder, f"{name}.parquet"), row_group_size=300)
    # Made up for the test: bytes overwritten in a late row group.
    damaged = os.path.join(folder, "b.parquet")
    start = pq.ParquetFile(damaged).metadata.row_group(8).column(0).dictionary_page_offset
    with open(damaged, "r+b") as fh:
        fh.seek(start)
        fh.write(b"\xff" * 200)
    got, report = ingest.read_sources(spark, [folder])
    assert got.count() == 2 * lines.num_rows
    assert {r.source: r.status for r in report.collect()} == {folder: "loaded", damaged: "skipped"}


def test_feed_without_a_required_column_fails_validation(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="feed-")
    load_table(spark, sf0001, "daily_demand").limit(5).drop("promotion").write.parquet(f"{folder}/daily_demand.parquet")
    with pytest.raises(ValueError):
        batch.validate_daily(spark, folder)


def test_a_folder_of_exports_with_differing_headers(spark, sf0001, tmp_path):
    lines = load_table(spark, sf0001, "retail_lines").limit(400).toPandas()
    names = ["Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price", "Customer ID", "Country", "Sheet"]
    parts = [lines.iloc[i:i + 100] for i in range(0, 400, 100)]
    folder = tmp_path / "exports"
    folder.mkdir()
    parts[0].set_axis(names, axis=1).to_csv(folder / "a.csv", index=False)
    parts[1].set_axis([f" {n.upper()} " for n in names], axis=1).to_parquet(folder / "b.parquet", coerce_timestamps="us")
    parts[2].set_axis(names, axis=1).to_parquet(folder / "c.parquet", coerce_timestamps="us")
    parts[3].drop(columns="price").to_parquet(folder / "no price.parquet", coerce_timestamps="us")
    (folder / "d.parquet").write_text("not an export")
    out = str(tmp_path / "out")
    got = {r.source: r for r in ingest.load_export_folder(spark, str(folder), out, str(tmp_path / "report")).collect()}
    assert {k: (r.status, r.n_lines, r.units) for k, r in got.items()} == {
        **{k: ("loaded", 100, int(p.quantity.sum())) for k, p in zip("abc", parts)}, "d": ("skipped", 0, 0), "no price": ("skipped", 0, 0)}
    assert "price" in got["no price"].error and got["d"].error and got["a"].error is None
    assert spark.read.parquet(out).count() == 300
    for name in ("a.csv", "b.parquet", "c.parquet"):
        (folder / name).unlink()
    with pytest.raises(RuntimeError, match="no price"):
        ingest.load_export_folder(spark, str(folder), out, str(tmp_path / "report"))
