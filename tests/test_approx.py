"""Sketch quantiles against brute force: each returned value is present in the
data at a rank within 1% of the wanted one."""

from __future__ import annotations

import bisect
import math

from cabmeter.operators import clean, profile
from cabmeter.plans.profiling import SUMMARY_COLUMNS
from cabmeter.sources.tables import taxi_trips


def _rank_ok(sorted_values, value, p):
    n = len(sorted_values)
    lo = bisect.bisect_left(sorted_values, value)
    hi = bisect.bisect_right(sorted_values, value)
    if lo == hi:
        return False
    # Some 1-based rank r in [lo + 1, hi] must lie within 0.01 * n of p * n.
    target = p * n
    nearest = min(max(target, lo + 1), hi)
    return abs(nearest - target) <= 0.01 * n


def test_approx_fences(spark, sf001):
    trips = taxi_trips(spark, sf001)
    values = sorted(float(r[0]) for r in trips.select("trip_duration").collect() if r[0] is not None)
    f = clean.iqr_fences(trips, approx=True).first()
    assert _rank_ok(values, f.q1, 0.25) and _rank_ok(values, f.q3, 0.75)
    assert f.iqr == f.q3 - f.q1 and f.upper_fence == f.q3 + 1.5 * f.iqr


def test_approx_summary_quantiles(spark, odd):
    trips = taxi_trips(spark, odd)
    out = {r.column_name: r for r in profile.approx_quantiles(trips, SUMMARY_COLUMNS).collect()}
    numbers = trips.select(*[profile.as_number(trips, c).alias(c) for c in SUMMARY_COLUMNS]).collect()
    for c in SUMMARY_COLUMNS:
        values = sorted(r[c] for r in numbers if r[c] is not None and not math.isnan(r[c]))
        row = out[c]
        assert row["count"] == len(values)
        for p, got in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            assert _rank_ok(values, got, p), (c, p, got)
