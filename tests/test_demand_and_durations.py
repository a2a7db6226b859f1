"""Demand, duration and load-audit reports on small made-up trips, against plain Python."""

import datetime as dt
import random
import statistics

import pytest
from pyspark.sql import functions as F

from meterline.operators import arrivals, clean, demand, durations
from meterline.plans import trip_queries as tq

T = dt.datetime
TRIP = ("trip_id long, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, pu_location_id long, "
        "do_location_id long, trip_distance double, total_amount double, fare_amount double, RatecodeID long, VendorID long, "
        "passenger_count long")


def trip(i, pickup, dropoff, pu=1, do=2, distance=3.0):
    return i, pickup, dropoff, pu, do, distance, 10.0, 8.0, 1, 1, 1


def cleaned(spark, rows):
    return clean.clean_trips(spark.createDataFrame(rows, TRIP))


@pytest.fixture(scope="module")
def busy_days():
    """Trips of minutes and of days, many at the same moments, some delivered twice, one with a clock error."""
    rng = random.Random(7)
    rows = []
    for i in range(400):
        pickup = T(2016, 2, 27) + dt.timedelta(minutes=rng.randrange(5 * 1440))
        rows.append(trip(i, pickup, pickup + dt.timedelta(minutes=rng.choice([5, 10, 60, 2880]), microseconds=rng.choice([0, 0, 1]))))
    rows += [trip(900, T(2016, 3, 1), T(2016, 3, 2)), trip(901, T(2031, 5, 1, 23, 59, 59), T(2031, 5, 4)), trip(902, T(2031, 5, 4), T(2031, 5, 4, 1))]
    return rows + rows[:50]


def test_peak_equals_a_sweep_over_all_trips(spark, busy_days):
    trips = {r[0]: (r[1], r[2]) for r in busy_days}.values()
    expected = {}
    for day in {p.date() for p, _ in trips}:
        midnight = T.combine(day, dt.time())
        moments = sorted({midnight, *(p for p, _ in trips if p.date() == day)})
        levels = [sum(p <= m < d for p, d in trips) for m in moments]
        expected[day] = (sum(p.date() == day for p, _ in trips), max(levels), moments[levels.index(max(levels))])
    found = {r[0]: tuple(r[1:]) for r in demand.peak_trips_in_progress(cleaned(spark, busy_days)).collect()}
    assert found == expected
    assert found[dt.date(2031, 5, 4)] == (1, 1, T(2031, 5, 4))


def test_demand_counts_every_trip_on_both_sides(spark, busy_days):
    found = demand.zone_hourly_demand(cleaned(spark, [*busy_days, trip(903, T(2016, 3, 7, 5), T(2016, 3, 7, 6), pu=None)]))
    trips, before = found.agg(F.sum("trips"), F.sum("trips_week_before")).first()
    assert trips == before == len({r[0] for r in busy_days}) + 1
    rows = {r.hour_start: (r.trips, r.trips_week_before) for r in found.where("pu_location_id is null").collect()}
    assert rows == {T(2016, 3, 7, 5): (1, 0), T(2016, 3, 14, 5): (0, 1)}


def test_medians_are_exact_for_even_and_odd_counts(spark):
    rng = random.Random(1)
    rows = []
    for route in range(1, 30):
        for _ in range(route):
            pickup = T(2016, 1, 1, rng.randrange(24))
            rows.append(trip(len(rows), pickup, pickup + dt.timedelta(seconds=60 * rng.randrange(1, 9)), pu=route))
    found = durations.typical_durations(cleaned(spark, rows)).collect()
    minutes = {}
    for r in rows:
        minutes.setdefault(r[3], []).append((r[2] - r[1]).total_seconds() / 60)
    assert {r.pu_location_id: r.typical_duration for r in found} == {k: statistics.median(v) for k, v in minutes.items()}


def test_ratios_at_the_limit_are_usual(spark):
    start = T(2016, 1, 1)
    minutes = [10, 10, 10, 50, 51, 2, 1.9]
    rows = [trip(i, start, start + dt.timedelta(minutes=m)) for i, m in enumerate(minutes)]
    rows += [trip(20, start, start + dt.timedelta(days=2), pu=7), trip(21, start, start + dt.timedelta(days=2), do=None),
             *(trip(30 + i, start, start + dt.timedelta(microseconds=900 if i else 10**9), pu=8) for i in range(3))]
    assert sorted(r.trip_id for r in durations.unusual_trip_durations(cleaned(spark, rows)).collect()) == [4, 6]


def test_predictions_see_no_later_trip_and_nothing_known_only_afterwards(spark, mid_dir):
    trips = tq.clean_trip_rows(spark, mid_dir)
    split = durations.DEFAULT_SPLIT
    later = F.col("tpep_pickup_datetime") >= F.lit(split.isoformat(sep=" ")).cast("timestamp_ntz")
    before = {r.trip_id: r.predicted_duration for r in durations.predicted_durations(trips).collect()}
    changed = trips.withColumns({c: F.when(later, F.lit(1.0)).otherwise(F.col(c))
                                 for c in ("trip_duration", "avg_speed", "fare_amount", "total_amount", "tip_amount")})
    after = {r.trip_id: r.predicted_duration for r in durations.predicted_durations(changed).collect()}
    assert before.keys() == after.keys() and before == pytest.approx(after, rel=1e-9)

    actual = {r.trip_id: r.trip_duration for r in trips.where(later).select("trip_id", "trip_duration").collect()}
    mean = trips.where(~later).dropDuplicates(["trip_id"]).agg(F.avg("trip_duration")).first()[0]
    assert before.keys() == actual.keys() and all(0 <= p < float("inf") for p in before.values())
    assert sum(abs(before[i] - actual[i]) for i in actual) <= 0.95 * sum(abs(mean - d) for d in actual.values())


def test_no_task_learns_from_many_trips(spark, busy_days, monkeypatch):
    from pyspark.ml.regression import GBTRegressor
    fit, shares = GBTRegressor.fit, []

    def counted(self, trips):
        shares.extend(trips.select("target").rdd.glom().map(len).collect())
        return fit(self, trips)

    monkeypatch.setattr(GBTRegressor, "fit", counted)
    monkeypatch.setattr(durations, "TASK_TRIPS", 50, raising=False)
    durations.predicted_durations(cleaned(spark, busy_days), trees=1)
    assert sum(shares) == 401 and max(shares) < 100


def test_model_without_earlier_trips(spark):
    rows = [trip(1, T(2017, 1, 1), T(2017, 1, 1, 1), pu=None, distance=None)]
    assert [tuple(r) for r in durations.predicted_durations(cleaned(spark, rows)).collect()] == [(1, 60.0, 0.0)]


def test_mark_of_a_day_is_that_of_its_last_run(spark):
    raw = spark.createDataFrame(
        [(T(2016, 1, d, 9), p) for d, p in [(1, T(2016, 1, 1)), (2, None), (3, T(2016, 1, 3, 0, 0, 0, 900000)), (4, T(2016, 1, 2)), (5, T(2016, 1, 5))]],
        "loaded_at timestamp_ntz, tpep_pickup_datetime timestamp_ntz")
    marks = spark.createDataFrame([
        ("trip_pickup_mark", T(2016, 1, 1, 12), 2, True, T(2016, 1, 2)),           # at midnight: counts from the 2nd on
        ("trip_pickup_mark", T(2015, 1, 1), 1, True, T(2016, 1, 3, 5)),            # an older run recorded late
        ("trip_pickup_mark", T(2016, 1, 9), 3, False, T(2016, 1, 3, 6)),
        ("trip_pickup_mark ", T(2016, 1, 9), 9, True, T(2016, 1, 1)),
        ("trip_pickup_mark", None, 4, True, T(2016, 1, 4, 7))],
        "name string, value timestamp_ntz, load_id long, committed boolean, recorded_at timestamp_ntz")
    rows = {r.landing_date.day: (r.mark, r.lag_seconds) for r in arrivals.mark_lag_by_day(raw, marks).collect()}
    noon = T(2016, 1, 1, 12)
    assert rows == {1: (None, None), 2: (noon, None), 3: (noon, -36 * 3600), 4: (None, None), 5: (None, None)}
