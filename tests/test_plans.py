"""Physical plans: no Python on the data path, top-1 limited before its shuffle, narrow scans,
and no reshuffle of the wide master rows."""

import os

import pytest

from hearth.operators import quality
from hearth.plans import gold, marts, reports, runner, silver
from hearth.session import prepare_session


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [silver.title_case_categories, gold.current_listing_versions,
                                 marts.city_summary_job, marts.price_benchmark_job, reports.top_sellers_by_city,
                                 reports.listing_version_history])
def test_no_python_udfs(spark, small_tables, job):
    text = plan(job(spark, small_tables))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert node not in text


def test_top1_is_limited_before_the_shuffle(spark, small_tables):
    for current in (gold.current_versions(gold.valid_records(spark, small_tables)),
                    gold.current_valid_versions(gold.judged_records(spark, small_tables))):
        text = current._jdf.queryExecution().sparkPlan().toString()
        assert "WindowGroupLimit" in text and "Partial" in text


def test_rules_are_tested_in_compiled_code(spark):
    rows = spark.createDataFrame([(1, "x"), (None, "x"), (-1, None)], "n long, s string")
    rules = [quality.required("positive", rows.n > 0), quality.optional("odd", rows.n % 2 == 1), quality.required("named", rows.s == "x")]
    judged = quality.evaluate_rules(rows, rules)
    assert [tuple(r)[2:] for r in judged.collect()] == [([], 0, True), (["positive"], 1, False), (["positive", "odd", "named"], 3, False)]
    assert "lambda" not in judged._jdf.queryExecution().optimizedPlan().toString()


def test_refresh_filters_on_the_outcome_of_the_rules(spark, small_tables, monkeypatch):
    stored = []
    monkeypatch.setattr(runner, "append_layer", lambda rows, path: stored.append(rows))
    monkeypatch.setattr(runner, "refresh_gold", lambda *args: None)
    monkeypatch.setattr(runner, "table_counts", lambda *args: None)
    runner.refresh_gold_snapshot(spark, small_tables)
    lines = stored[0]._jdf.queryExecution().sparkPlan().toString().split("\n")
    assert not [line for line in lines if "Filter" in line.split("(")[0] and "regexp_replace" in line]
    assert [line for line in lines if "Filter is_valid" in line]


def test_scan_reads_only_needed_columns(spark, small_tables):
    text = plan(marts.city_median_price(spark, small_tables))
    read_schema = text.split("ReadSchema: ")[1].split("\n")[0]
    assert "detail_desc" not in read_schema and "all_image_paths" not in read_schema


def test_master_medians_are_broadcast(spark, small_tables):
    master = gold.listing_master_current(spark, small_tables)
    text = master._jdf.queryExecution().executedPlan().toString()
    assert text.count("BroadcastHashJoin") >= 2


def test_redelivery_dedup_shuffles_only_output_columns(spark, small_tables):
    df = silver.title_case_categories(spark, small_tables)
    text = df._jdf.queryExecution().sparkPlan().toString()
    partial = [line for line in text.split("\n") if "Aggregate(key" in line and "partial_first" in line]
    assert partial
    assert all("detail_desc" not in line and "property_title" not in line and "price" not in line
               for line in partial)


def test_only_redelivered_records_are_deduplicated_whole(spark, small_tables):
    text = silver.clean_listing_fields(spark, small_tables)._jdf.queryExecution().sparkPlan().toString()
    assert "LeftAnti" in text and "LeftSemi" in text
    # Java compiles no method of more than 8,000 bytes of code.
    assert int(spark.conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000


def test_many_files_are_listed_by_few_tasks(spark, workdir):
    prepare_session(spark)
    files = [os.path.join(workdir, f"{n}.json") for n in range(60)]
    for path in files:
        with open(path, "w") as file:
            file.write("{}")
    spark.sparkContext.setJobGroup(workdir, "listing")
    try:
        assert spark.read.format("binaryFile").load(files).count() == 60
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    tasks = [tracker.getStageInfo(stage).numTasks for job in tracker.getJobIdsForGroup(workdir) for stage in tracker.getJobInfo(job).stageIds]
    assert tasks and max(tasks) <= 4 * spark.sparkContext.defaultParallelism
