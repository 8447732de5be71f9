"""Sketches within their stated bounds, and the forecast against its baseline on held-out data."""

import math

from laneway.plans import traffic
from tests.oracle import duckdb_frame

HOUR = (
    "measurement_time - (((measurement_time % 3600000) + 3600000) % 3600000)"
)


def test_distinct_sensors_within_bound(spark, sf001):
    exact = dict(
        duckdb_frame(
            traffic.READINGS_SQL
            + f" SELECT {HOUR} h, count(DISTINCT msg_key) FROM readings WHERE msg_key IS NOT NULL GROUP BY 1",
            sf001,
        ).itertuples(index=False)
    )
    got = {r.hour_start: r.approx_sensors for r in traffic.approx_distinct_sensors_per_hour(spark, sf001).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[h] - exact[h]) <= max(2, 0.05 * exact[h]) for h in exact)


def test_quantiles_within_rank_error(spark, odd):
    values = {}
    for h, v in duckdb_frame(traffic.READINGS_SQL + f" SELECT {HOUR}, number_of_vehicles FROM readings", odd).itertuples(index=False):
        values.setdefault(h, []).append(v)
    for row in traffic.approx_vehicle_quantiles(spark, odd).collect():
        xs = sorted(values[row.hour_start])
        assert row.readings == len(xs)
        for got, q in ((row.p50, 0.5), (row.p95, 0.95)):
            target, tol = math.ceil(q * len(xs)), max(1, 0.01 * len(xs))
            assert any(abs(i + 1 - target) <= tol for i, x in enumerate(xs) if x == got)


def test_heavy_hitters_bounds(spark, odd):
    counts = dict(
        duckdb_frame(
            "SELECT msg_key, count(*) FROM (SELECT DISTINCT * FROM traffic_messages) WHERE msg_key IS NOT NULL GROUP BY 1",
            odd,
        ).itertuples(index=False)
    )
    n = sum(counts.values())
    got = {r.msg_key: r.approx_records for r in traffic.approx_heavy_hitter_sensors(spark, odd).collect()}
    assert all(k in got for k, c in counts.items() if c >= 0.01 * n)
    assert all(counts[k] >= 0.005 * n and abs(v - counts[k]) <= 0.001 * n for k, v in got.items())


def test_forecast_beats_training_mean(spark, sf001):
    labels = duckdb_frame(
        traffic.READINGS_SQL
        + " SELECT measurement_time - measurement_time % 300000 b, avg(number_of_vehicles) l, max(measurement_time) m"
        " FROM readings WHERE measurement_time >= 1714953600000 AND measurement_time < 1718409600000 GROUP BY 1",
        sf001,
    )
    cut = 1714953600000 + 0.75 * (labels.m.max() - 1714953600000)
    train, test = labels[labels.b < cut], labels[labels.b >= cut]
    predicted = {r.bucket_start: r.predicted_avg for r in traffic.congestion_forecast(spark, sf001).collect()}
    assert set(predicted) == set(test.b)
    mine = sum(abs(predicted[b] - l) for b, l in zip(test.b, test.l)) / len(test)
    assert mine <= (test.l - train.l.mean()).abs().mean()
