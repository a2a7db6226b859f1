"""Physical plans: cleaning stays in one codegen stage, filters reach the Parquet scan."""

from __future__ import annotations

from meterline.plans import load_queries as lq
from meterline.plans import trip_queries as tq


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_clean_trips_is_one_stage_with_pushed_filters(spark, small_dir):
    p = plan(tq.clean_trip_rows(spark, small_dir))
    assert "Exchange" not in p
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p
    assert "PushedFilters: [IsNotNull(tpep_pickup_datetime), IsNotNull(tpep_dropoff_datetime)" in p
    assert "WholeStageCodegen" in p or "*(" in p


def test_incremental_scan_pushes_the_mark(spark, small_dir):
    p = plan(lq.incremental_scan(spark, small_dir))
    assert "GreaterThan(tpep_pickup_datetime," in p


def test_reports_aggregate_before_the_shuffle(spark, small_dir):
    p = plan(tq.quality_report_by_file(spark, small_dir))
    assert "partial_count" in p and "Exchange hashpartitioning(source_file" in p


def test_reports_read_only_needed_columns(spark, small_dir):
    p = plan(tq.category_distribution(spark, small_dir))
    scan = [line for line in p.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema" in scan and "source_file" not in scan and "loaded_at" not in scan
