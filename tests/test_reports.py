"""Reports on small feeds with known answers."""

import json

from pyspark.sql import functions as F
from laneway.operators.readings import distinct_records
from laneway.plans import traffic
from laneway.sources.topic import RECORD_ID

HOUR = 3_600_000


def test_loading_live_readings_again_adds_nothing(spark, tmp_path):
    archive = str(tmp_path / "archive")
    known = "station string, measurement_time long, number_of_vehicles int, loaded_at timestamp"
    spark.createDataFrame([(None, 1714953600000, 4, None)] * 2, known).write.parquet(archive)
    values = [(None, "1714953600000,4"), (None, "1714953600000,5"), ("a", "1714953600000,4"), ("a", "1714953600000,4"), ("a", "9,4")]
    records = spark.createDataFrame(
        [("t", 0, k, *v) for k, v in enumerate(values)], ", ".join(
            f"{c} {t}" for c, t in zip([*RECORD_ID, "msg_key", "value"], ["string", "int", "long", "string", "string"])
        )
    )
    assert {tuple(r) for r in traffic.append_live_readings(records, archive).collect()} == {
        (None, 1714953600000, 5), ("a", 1714953600000, 4)
    }
    assert traffic.append_live_readings(records, archive).count() == 0
    stored = spark.read.parquet(archive)
    assert stored.count() == 4 and stored.where("loaded_at is not null").count() == 2


def test_further_copies_of_archive_rows_are_set_aside_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(traffic, "COPIES_PER_BLOCK", 3)
    rows = [("a", 1714953600000, 4, None)] * 8 + [(None, 1714953600000, 4, None)] * 2 + [("b", 1714953600000, 4, None)]
    archive = spark.createDataFrame(rows, "station string, measurement_time long, number_of_vehicles int, loaded_at timestamp")
    clean, quarantine = traffic.validate_archive(archive)
    assert sorted(str(r.station) for r in clean.collect()) == ["None", "a", "b"]
    assert sorted(str(r.station) for r in quarantine.collect()) == ["None"] + ["a"] * 7


def test_tasks_compare_equal_numbers_of_records_however_long_the_topic_is(spark):
    ids = ["CAST(id % 2 AS STRING) AS topic", "CAST(id % 3 AS INT) AS topic_partition", "id AS record_offset"]
    records = spark.range(3_200_000).selectExpr(*ids)
    shares = distinct_records(records).groupBy(F.spark_partition_id()).count().agg(F.sum("count"), F.max("count")).first()
    assert shares[0] == 3_200_000
    assert shares[1] < 300_000
