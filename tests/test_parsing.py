"""Payload parsing: which values parse, to what, and the first reason others fail."""

import pytest
from pyspark.sql import functions as F

from laneway.operators.readings import UnparseableRecords, classify, parse_readings

# Made-up payloads covering each rule; expected (time, count, reason).
CASES = [
    ("1000,7", 1000, 7, None),
    ("1000,7,extra", 1000, 7, None),
    ("1000,7,", 1000, 7, None),
    ("1000, 7", 1000, 7, None),
    ("\t1000 ,\n7\r", 1000, 7, None),
    ("+1000,-7", 1000, -7, None),
    ("1714953600,5", 1714953600, 5, None),
    ("0007,007", 7, 7, None),
    ("1000", None, None, "missing_field"),
    ("", None, None, "missing_field"),
    (None, None, None, "null_value"),
    ("1000,", 1000, None, "bad_count"),
    (",", None, None, "bad_time"),
    (",7", None, 7, "bad_time"),
    ("x,7", None, 7, "bad_time"),
    ("n/a,7", None, 7, "bad_time"),
    ("1000,7.5", 1000, None, "bad_count"),
    ("1000,NaN", 1000, None, "bad_count"),
    ("1000,2147483648", 1000, None, "bad_count"),
    ("1000,-2147483648", 1000, -2147483648, None),
    ("9223372036854775808,1", None, 1, "bad_time"),
    (" 1000,7", None, 7, "bad_time"),
    ("﻿1000,7", None, 7, "bad_time"),
    ("1000,７", 1000, None, "bad_count"),
    ("1000,7　", 1000, None, "bad_count"),
    ("1000,7 ", 1000, None, "bad_count"),
    ("1000,+", 1000, None, "bad_count"),
    ("1000,7.", 1000, None, "bad_count"),
    ("1000.0,7", None, 7, "bad_time"),
    ("\x7f1000,7", None, 7, "bad_time"),
    ("1000,7\x7f", 1000, None, "bad_count"),
]


@pytest.fixture(scope="module")
def classified(spark):
    rows = [("t", 0, i, None, None, value) for i, (value, *_rest) in enumerate(CASES)]
    schema = "topic string, topic_partition int, record_offset bigint, arrival_time timestamp, msg_key string, value string"
    df = spark.createDataFrame(rows, schema)
    out = classify(df).orderBy("record_offset").collect()
    return df, out


def test_each_case(classified):
    _, out = classified
    for row, (value, time, count, reason) in zip(out, CASES):
        assert (row.measurement_time, row.number_of_vehicles, row.reason) == (time, count, reason), value


def test_lenient_splits_and_strict_raises(spark, classified):
    df, _ = classified
    readings, quarantine = parse_readings(df)
    assert readings.count() + quarantine.count() == len(CASES)
    assert quarantine.where(F.col("reason").isNull()).count() == 0
    with pytest.raises(UnparseableRecords):
        parse_readings(df, mode="strict")
    clean = df.where(F.col("record_offset") < 8)
    assert parse_readings(clean, mode="strict")[0].count() == 8
