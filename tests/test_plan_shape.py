"""Physical-plan properties the jobs are designed around."""

import contextlib
import inspect
import io

import pytest

from stockcast.plans import batch

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                "FlatMapCoGroupsInPandas", "MapInPandas", "PythonUDF")
WRITING_JOBS = {"build_daily_panel", "merge_daily_feed", "current_blend_weights",
                "ingest_retail_lines"}
HELPERS = {"lines", "rules", "feed_table", "current_panel", "split_panel", "importance_table",
           "warehouses", "demand_per_product", "latest_blend_weights", "load_table"}
JOBS = sorted(name for name, fn in inspect.getmembers(batch, inspect.isfunction)
              if fn.__module__ == batch.__name__ and name not in HELPERS)


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("name", [j for j in JOBS if j not in WRITING_JOBS])
def test_batch_jobs_stay_in_the_jvm(spark, sf0001, name):
    text = plan_text(getattr(batch, name)(spark, sf0001))
    assert not any(node in text for node in PYTHON_NODES), name
    assert "CartesianProduct" not in text


def test_line_aggregates_combine_before_the_shuffle(spark, sf0001):
    from stockcast.operators import retail
    lines = batch.lines(spark, sf0001)
    text = plan_text(retail.stage_counts_by_description(lines))
    # The partial aggregate runs before the exchange, so a hot description
    # reaches the shuffle as one row per task.
    assert text.index("Exchange") < text.rindex("partial_count")
    daily = plan_text(retail.categorized_daily(lines, batch.rules(spark, sf0001)))
    assert "partial_sum" in daily


def test_cleaning_filters_reach_the_scan(spark, sf0001):
    text = plan_text(batch.filter_positive(spark, sf0001))
    assert "GreaterThan(quantity,0)" in text and "GreaterThan(price,0.0)" in text


def test_merged_exports_are_shuffled_once(spark, sf0001):
    from stockcast.operators import retail
    text = plan_text(retail.merge_overlapping_exports(batch.lines(spark, sf0001)))
    assert text.count("Exchange hashpartitioning") == 1


def test_only_sales_of_returned_products_are_netted(spark, sf0001):
    text = plan_text(batch.net_sku_demand(spark, sf0001))
    # The windows stand above the join that picks these sales, and the join can be split by Spark where one
    # customer and stock code have many lines, since the daily sums are dealt anew.
    above, below = text.split("LeftSemi")
    assert "Window" in above and "Window" not in below
    assert "Exchange" in above[above.rindex("Window"):]


def test_result_sink_groups_forecasts_by_product_without_another_shuffle(spark, sf0001, monkeypatch, tmp_path):
    from stockcast.plans import reports
    plans, wide = [], reports.evaluation.predictions_wide

    def noted(clean):
        clean.count()
        plans.append(plan_text(wide(clean)))
        return wide(clean)

    monkeypatch.setattr(reports.evaluation, "predictions_wide", noted)
    reports.sink_results(spark, sf0001, str(tmp_path))
    assert len(plans) == 1 and "Exchange" not in plans[0].split("InMemoryTableScan")[0]


def test_repeats_are_stored_before_texts_are_shuffled(spark):
    from stockcast.llm import repeat_removal
    docs = spark.createDataFrame([(1, "ab" * 80), (2, "ab" * 80)], "doc_id long, text string")
    text = plan_text(repeat_removal.remove_repeats(docs))
    assert text.count("Exchange hashpartitioning") <= 2


def test_repeats_are_sought_in_stored_pieces_and_not_beside_shuffled_texts(spark, monkeypatch):
    from stockcast.llm import repeat_removal
    from stockcast.sources.storage import path_exists
    plans, files, runs = [], [], repeat_removal._runs

    def noted(pieces, *args):
        plans.append(plan_text(pieces))
        files.extend(pieces.inputFiles())
        return runs(pieces, *args)

    monkeypatch.setattr(repeat_removal, "_runs", noted)
    same = "".join(map(str, range(100)))
    docs = spark.createDataFrame([(1, "left" + same), (2, "other" + same)], "doc_id long, text string")
    assert [r.n_removed for r in repeat_removal.remove_repeats(docs).orderBy("doc_id").collect()] == [0, len(same)]
    assert len(plans) == 3 and not any("Exchange" in plan for plan in plans)
    assert files and not any(path_exists(spark, file) for file in files)
