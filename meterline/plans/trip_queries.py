"""Ready-made trip queries over a folder of Parquet tables.

Each function takes ``(spark, base_dir)``, where ``base_dir`` holds
``taxi_trips.parquet`` and ``load_marks.parquet``,
and returns a lazy DataFrame (jobs with side effects run them first and return
what they wrote, read back).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from meterline.operators import arrivals, clean, demand, durations, reports
from meterline.sources.tables import read_table, replace_table, run_folder

RAW_TRIPS = "taxi_trips"
LOAD_MARKS = "load_marks"


def raw_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, RAW_TRIPS)


def clean_trip_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid raw trips with the seven derived columns."""
    return clean.clean_trips(raw_trips(spark, base_dir))


def rejected_trip_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw trips the cleaning rules drop, with the failed rule names."""
    return clean.rejected_trips(raw_trips(spark, base_dir))


def quarantine_rejected_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the rejected raw trips with their reasons to a quarantine table; the table read back."""
    path = os.path.join(run_folder(spark, "quarantine"), "rejected_trips")
    replace_table(rejected_trip_rows(spark, base_dir), path)
    return spark.read.parquet(path)


def hourly_trip_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.hourly_trip_profile(clean_trip_rows(spark, base_dir))


def rush_hour_share_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.rush_hour_share_by_category(clean_trip_rows(spark, base_dir))


def category_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.category_distribution(clean_trip_rows(spark, base_dir))


def clean_daily_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.clean_daily_counts(clean_trip_rows(spark, base_dir))


def duration_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.duration_quantiles(clean_trip_rows(spark, base_dir))


def distinct_trips_per_file(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.distinct_trips_per_file(raw_trips(spark, base_dir))


def quality_report_by_file(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.quality_report_by_file(raw_trips(spark, base_dir))


def rejection_counts_by_rule(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.rejection_counts_by_rule(raw_trips(spark, base_dir))


def duplicate_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.duplicate_records(raw_trips(spark, base_dir))


def dedup_raw_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.dedup_trips(raw_trips(spark, base_dir))


def raw_clean_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.raw_clean_reconciliation(raw_trips(spark, base_dir))


def zone_trip_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.zone_trip_report(raw_trips(spark, base_dir))


def peak_trips_in_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    return demand.peak_trips_in_progress(clean_trip_rows(spark, base_dir))


def zone_hourly_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    return demand.zone_hourly_demand(clean_trip_rows(spark, base_dir))


def unusual_trip_durations(spark: SparkSession, base_dir: str) -> DataFrame:
    return durations.unusual_trip_durations(clean_trip_rows(spark, base_dir))


def trip_duration_model(spark: SparkSession, base_dir: str) -> DataFrame:
    return durations.predicted_durations(clean_trip_rows(spark, base_dir))


def mark_lag_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return arrivals.mark_lag_by_day(raw_trips(spark, base_dir), read_table(spark, base_dir, LOAD_MARKS))
