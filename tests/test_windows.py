"""Window summaries on small hand-built readings."""

import random

from pyspark.sql import functions as F

from laneway.operators.windows import (
    drop_late_readings,
    fill_empty_windows,
    multi_resolution_measures,
    rolling_measures,
    summary_measures,
    top_windows,
)

T0 = 1_704_067_200_000
# The six readings of the window case, as (offset from T0 in ms, count).
WINDOW_CASE = [(0, 10), (1000, 20), (4999, 31), (5000, 99), (60000, 0), (200000, 50)]


def readings_df(spark, pairs):
    return spark.createDataFrame(
        [(T0 + t, c) for t, c in pairs], "measurement_time bigint, number_of_vehicles int"
    )


def expected_window_case():
    rows = {}
    for e in range(5000, 260001, 5000):
        inside = [(t, c) for t, c in WINDOW_CASE if e - 60000 <= t < e]
        if inside:
            s, n = sum(c for _, c in inside), len(inside)
            rows[T0 + e] = (
                int((200 * s + n) // (2 * n)) / 100,
                min(c for _, c in inside),
                max(c for _, c in inside),
                T0 + min(t for t, _ in inside),
                T0 + max(t for t, _ in inside),
            )
    return rows


def test_window_case(spark):
    got = rolling_measures(readings_df(spark, WINDOW_CASE)).collect()
    out = {r.as_of_time: (r.avg_num_veh, r.min_num_veh, r.max_num_veh, r.first_meas_time, r.last_meas_time) for r in got}
    assert out == expected_window_case()
    assert len(out) == 36
    assert out[T0 + 5000] == (20.33, 10, 31, T0, T0 + 4999)
    assert out[T0 + 65000] == (49.5, 0, 99, T0 + 5000, T0 + 60000)


def test_gap_fill_window_case(spark):
    windows = rolling_measures(readings_df(spark, WINDOW_CASE))
    filled = fill_empty_windows(windows, T0 + 5000, T0 + 260000).collect()
    assert len(filled) == 52
    assert sum(1 for r in filled if r.avg_num_veh is None) == 16


def test_half_rounds_away_from_zero(spark):
    # 1/8 = 0.125 and -1/8 = -0.125 sit exactly on a half.
    df = readings_df(spark, [(0, 1), (1, 0), (2, 0), (3, 0), (4, 0), (5, 0), (6, 0), (7, 0)])
    assert summary_measures(df).first().avg_num_veh == 0.13
    neg = readings_df(spark, [(0, -1)] + [(i, 0) for i in range(1, 8)])
    assert summary_measures(neg).first().avg_num_veh == -0.13


def test_empty_summary_is_one_null_row(spark):
    row = summary_measures(readings_df(spark, []).where(F.lit(False))).collect()
    assert len(row) == 1 and row[0].avg_num_veh is None and row[0].readings == 0


def test_multi_resolution_equals_single(spark):
    rnd = random.Random(3)
    pairs = [(rnd.randrange(0, 3_600_000), rnd.randrange(0, 100)) for _ in range(400)]
    df = readings_df(spark, pairs)
    res = [(60_000, 5_000), (300_000, 60_000), (900_000, 300_000)]
    multi = multi_resolution_measures(df, res)
    for window_ms, slide_ms in res:
        one = rolling_measures(df, window_ms, slide_ms).select("as_of_time", "readings", "avg_num_veh")
        part = multi.where(F.col("window_ms") == window_ms).select("as_of_time", "readings", "avg_num_veh")
        assert sorted(one.collect()) == sorted(part.collect())


def test_late_filter_matches_sequential(spark):
    rnd = random.Random(5)
    rows = []
    for i in range(300):
        arrival = i * 1000
        lag = rnd.choice([0, 500, 2000, 70_000, 200_000])
        rows.append(("t", i % 3, i, arrival, arrival - lag + rnd.randrange(0, 1000), rnd.randrange(0, 100)))
    df = spark.createDataFrame(
        rows, "topic string, topic_partition int, record_offset bigint, arrival bigint, measurement_time bigint, number_of_vehicles int"
    )
    kept = drop_late_readings(df, ["arrival", "topic", "topic_partition", "record_offset"], chunks=7)
    mark, expected = None, set()
    for r in sorted(rows, key=lambda r: (r[3], r[0], r[1], r[2])):
        if mark is None or r[4] >= mark - 60000:
            expected.add(r[2])
        mark = r[4] if mark is None else max(mark, r[4])
    assert {r.record_offset for r in kept.collect()} == expected


def test_top_windows_ties_to_earlier(spark):
    df = readings_df(spark, [(0, 50), (100_000, 50), (200_000, 10)])
    top = top_windows(rolling_measures(df), 3).orderBy("rank").collect()
    assert [r.rank for r in top] == [1, 2, 3]
    assert top[0].as_of_time == T0 + 5000 and top[0].avg_num_veh == 50.0
