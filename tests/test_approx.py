"""Approximate reports stay within their promised error of brute-force exact answers."""

import math

from pyspark.sql import functions as F

from audiencelens.operators import reports
from audiencelens.plans import common


def test_app_reach_estimate_within_bounds(spark, sf001):
    events = common.usage_events(spark, sf001, keep=())
    exact = {r.app_id: r.subscribers for r in reports.app_reach(events, common.weights(spark, sf001)).collect()}
    approx = {r.app_id: r for r in reports.app_reach_approx(events).collect()}
    assert set(exact) == set(approx)
    for app, n in exact.items():
        est = approx[app].subscribers_est
        if n < 20:
            assert abs(est - n) <= 1
        else:
            assert abs(est - n) <= 0.05 * n


def test_daily_estimates_within_bounds_and_order_free(spark, sf001):
    events = common.usage_events(spark, sf001, keep=())
    exact = {r.day: r for r in reports.daily_active(events).collect()}
    month = events.where(F.length("mdn") > 0).select("mdn").distinct().count()
    approx = reports.daily_active_approx(events).collect()
    again = reports.daily_active_approx(events.repartition(5, F.rand(7))).collect()
    assert sorted(map(tuple, approx)) == sorted(map(tuple, again))
    for r in approx:
        assert r.events == exact[r.day].events
        assert abs(r.subscribers_est - exact[r.day].subscribers) <= 0.05 * exact[r.day].subscribers
        assert abs(r.month_est - month) <= 0.05 * month


def test_duration_quantiles_rank_bounds(spark, sf001):
    events = common.usage_events(spark, sf001, keep=()).where(F.length("app_id") > 0)
    got = {r.app_id: r for r in reports.app_duration_quantiles(events).collect()}
    per_app = events.groupBy("app_id").agg(F.sort_array(F.collect_list("duration")).alias("d")).collect()
    for row in per_app:
        values = row.d
        n = len(values)
        out = got[row.app_id]
        assert out.lines == n
        for q, v in ((0.5, out.p50), (0.9, out.p90), (0.99, out.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (row.app_id, v)
            if n <= 100:
                assert values[target - 1] == v, (row.app_id, q, n)
            else:
                assert min(abs(r - target) for r in ranks) <= 0.01 * n
