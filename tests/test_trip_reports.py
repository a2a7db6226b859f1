"""Each trip query equals the DuckDB statement that states its result."""

import pytest

from meterline.operators import arrivals, clean, demand, durations, reports
from meterline.plans import trip_queries as tq
from tests.compare import assert_same_rows, duck

CASES = [
    (tq.clean_trip_rows, clean.CLEAN_TRIPS_SQL),
    (tq.rejected_trip_rows, clean.REJECTED_TRIPS_SQL),
    (tq.quarantine_rejected_trips, clean.REJECTED_TRIPS_SQL),
    (tq.hourly_trip_profile, reports.HOURLY_TRIP_PROFILE_SQL),
    (tq.rush_hour_share_by_category, reports.RUSH_HOUR_SHARE_BY_CATEGORY_SQL),
    (tq.category_distribution, reports.CATEGORY_DISTRIBUTION_SQL),
    (tq.clean_daily_counts, reports.CLEAN_DAILY_COUNTS_SQL),
    (tq.quality_report_by_file, reports.QUALITY_REPORT_BY_FILE_SQL),
    (tq.rejection_counts_by_rule, reports.REJECTION_COUNTS_BY_RULE_SQL),
    (tq.duplicate_records, reports.DUPLICATE_RECORDS_SQL),
    (tq.dedup_raw_trips, reports.DEDUP_TRIPS_SQL),
    (tq.raw_clean_reconciliation, reports.RAW_CLEAN_RECONCILIATION_SQL),
    (tq.zone_trip_report, reports.ZONE_TRIP_REPORT_SQL),
    (tq.peak_trips_in_progress, demand.PEAK_TRIPS_SQL),
    (tq.zone_hourly_demand, demand.ZONE_HOURLY_DEMAND_SQL),
    (tq.unusual_trip_durations, durations.UNUSUAL_DURATIONS_SQL),
    (tq.mark_lag_by_day, arrivals.MARK_LAG_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, mid_dir, query, sql):
    cols, rows = duck(mid_dir, sql)
    assert_same_rows(query(spark, mid_dir), cols, rows)
