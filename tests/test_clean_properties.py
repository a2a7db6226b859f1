"""Generated rows: the cleaning split and derived columns equal a plain-Python statement of the rules."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from meterline.functions.quality import RULE_ORDER
from meterline.operators.clean import clean_trips, rejected_trips
from tests.test_clean_edges import SCHEMA

BASE = dt.datetime(2016, 1, 1)
money = st.one_of(st.none(), st.sampled_from([-1.0, 0.0, 0.01, 1.005, 2.0, 9.99, 10.0, 20.0, 57.3]))
when = st.one_of(st.none(), st.integers(0, 86400 * 3).map(lambda s: BASE + dt.timedelta(seconds=s)))
rows = st.lists(st.tuples(when, when, st.one_of(st.none(), st.integers(-1, 9)), money, money, money, money,
                          money, money, money, money), min_size=1, max_size=40)


def reasons(r):
    p, d, pc, dist, fare, extra, tax, tip, tolls, sur, total = r
    bad = {
        "pickup_null": p is None, "dropoff_null": d is None,
        "pickup_not_before_dropoff": p is not None and d is not None and not p < d,
        "trip_distance": dist is not None and not dist > 0, "total_amount": total is not None and not total > 0,
        "fare_amount": fare is not None and fare < 0, "extra": extra is not None and extra < 0,
        "mta_tax": tax is not None and tax < 0, "improvement_surcharge": sur is not None and sur < 0,
        "tip_amount": tip is not None and tip < 0, "tolls_amount": tolls is not None and tolls < 0,
        "passenger_count": pc is not None and not 1 <= pc <= 6,
    }
    return [n for n in RULE_ORDER if bad[n]]


def r2(x):
    return float(Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def category(dist):
    if dist is None:
        return None
    return "Short" if dist < 2 else "Medium" if dist < 10 else "Long" if dist < 20 else "Very Long"


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch=rows)
def test_clean_and_rejected_match_the_rules(spark, batch):
    data = [(i, *r[:2], r[2], r[3], r[4], r[5], r[6], r[7], r[8], r[9], r[10]) for i, r in enumerate(batch)]
    df = spark.createDataFrame(data, SCHEMA)
    kept = {r.trip_id: r for r in clean_trips(df).collect()}
    dropped = {r.trip_id: list(r.reasons) for r in rejected_trips(df).collect()}
    for i, r in enumerate(batch):
        why = reasons(r)
        if why:
            assert dropped.get(i) == why and i not in kept
            continue
        assert i in kept and i not in dropped
        out, (p, d, _, dist, fare, _, _, tip, _, _, _) = kept[i], r
        dur = r2((d - p).total_seconds() / 60)
        assert out.trip_duration == dur
        assert out.avg_speed == (r2(dist / (dur / 60)) if dur > 0 and dist is not None else None)
        assert out.tip_percentage == (r2(tip / fare * 100) if fare is not None and fare > 0 and tip is not None
                                      else None)
        assert out.hour_of_day == p.hour and out.day_of_week == p.isoweekday() % 7 + 1
        assert out.is_rush_hour == (7 <= p.hour <= 10 or 17 <= p.hour <= 20)
        assert out.trip_category == category(dist)
