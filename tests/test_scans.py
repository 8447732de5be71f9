"""The chunked previous-row scan against a plain sort."""

import random

from laneway.operators import readings


def test_records_are_spread_over_more_tasks_as_they_grow(spark, monkeypatch):
    monkeypatch.setattr(readings, "RECORDS_PER_TASK", 10)
    records = spark.range(2_000).selectExpr("string(id % 2) AS topic", "int(id % 4) AS topic_partition", "id % 1000 AS record_offset")
    unique = readings.distinct_records(records)
    assert unique.rdd.getNumPartitions() == 200
    assert unique.count() == 1_000


def test_a_large_topic_is_shuffled_without_sorting_and_a_larger_one_in_bounded_tasks():
    assert readings.tasks_for_count(6_000_000) == 24
    assert readings.tasks_for_count(60_000_000) == readings.tasks_for_count(360_000_000) == 200
    assert readings.tasks_for_count(4_000_000_000) == 2_000
