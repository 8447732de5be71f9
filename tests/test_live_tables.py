"""Tables kept current by streams, the replay of a quarantine, and erasure from the change log."""

import glob
from bisect import bisect_right

from pyspark.sql import functions as F

from laneway.plans import conditions, people
from laneway.session import new_run_dir, run_database
from laneway.sources.keyed_table import KeyedTable, Layout
from laneway.sources.topic import read_topic
from laneway.streaming.live_tables import CityCounts
from tests.oracle import spark_rows

T0 = 1_704_067_200_000
TOPIC = "topic string, topic_partition int, record_offset bigint, arrival_time timestamp, msg_key string, value string"


def stored_files(spark, table):
    return {r.file: r["count"] for r in spark.table(table.name).groupBy(F.input_file_name().alias("file")).count().collect()}


def test_one_changed_row_rewrites_one_of_many_ranges(spark):
    rows = spark.range(4000).select(F.format_string("k%05d", "id").alias("name"), F.lit(1).alias("age"), F.lit("c").alias("city"))
    layout = Layout.ranges_from_sample(rows, "name", rows_per_range=100)
    assert len(layout.splits) == 39
    table = people.new_people_table(spark, layout)
    table.insert(rows)
    places = spark.table(table.name).select("name", "_layout").collect()
    assert all(r._layout == bisect_right(layout.splits, r.name) + 1 for r in places)
    before = stored_files(spark, table)
    assert len(before) <= 2 * len(layout.splits)
    table.upsert(spark.createDataFrame([("k02000", 2, "moved")], "name string, age int, city string"))
    after = stored_files(spark, table)
    assert sum(before[f] for f in before.keys() - after.keys()) < 400


def test_city_counts_follow_people_and_bear_repeats(spark):
    schema = "name string, age int, city string"
    table = people.new_people_table(spark, Layout("range", ("name",), splits=("c",)))
    table.insert(spark.createDataFrame([("a", 10, "X"), ("b", 21, "X"), ("c", None, None), ("d", 40, "Y")], schema))
    counts = CityCounts(spark, table, f"{run_database(spark, 'test')}.cities")
    counts.refresh(table.scan().select("name"))
    assert set(spark_rows(counts.table.scan())) == {("X", 2, 15.5), (None, 1, None), ("Y", 1, 40.0)}
    moved = spark.createDataFrame([("d", 41, "X")], schema)
    table.upsert(moved)
    for _ in range(2):
        counts.refresh(moved.select("name"))
        assert set(spark_rows(counts.table.scan())) == {("X", 3, 24.0), (None, 1, None)}


def test_recovered_records_leave_the_quarantine(spark):
    folder = new_run_dir(spark, "test-quarantine")
    values = [f"{T0},10", f"\ufeff{T0 + 1000},2０", f"{T0 + 2000} ,３", "junk,1", None]  # made-up payloads
    rows = [("loop-counts", 0, n, None, "s", value) for n, value in enumerate(values)]
    spark.createDataFrame(rows, TOPIC).write.parquet(folder)
    records = read_topic(spark, folder)
    table = conditions.conditions_table(spark)
    quarantine = conditions.quarantine_table(spark, f"{run_database(spark, 'test')}.quarantine")
    quarantine.put(conditions.quarantined_records(records))
    assert conditions.replay_quarantine(records, quarantine, table) == 2
    windows = sorted(spark_rows(table.scan()))
    assert len(windows) == 12 and windows[0] == (T0 + 5000, 11.0, 3, 20, T0, T0 + 2000)
    left = sorted(spark_rows(quarantine.scan().select("record_offset", "value", "reason")))
    assert left == [(3, "junk,1", "bad_time"), (4, None, "null_value")]
    assert conditions.replay_quarantine(records, quarantine, table) == 0
    assert sorted(spark_rows(table.scan())) == windows


def test_erased_people_leave_only_their_deletion(spark):
    base = spark.createDataFrame([("gone", 30, "Oldtown"), ("back", 31, "Z")], "name string, age int, city string")
    # Made-up change log; rows 1 to 3 tell of a person who is deleted for good.
    log_rows = [
        (1, "upsert", "gone", 33, "Secretville"), (2, "delete", "gone", 34, "Secretville"), (3, "merge", "gone", 35, "Secretville"),
        (4, "delete", "back", None, None), (5, "insert", "back", 50, "Z"), (6, "delete", "never", None, None), (7, "upsert", None, 1, "Q"),
    ]
    rows = spark.createDataFrame(log_rows, "change_id long, op string, name string, age int, city string")
    layout = Layout("hash", ("change_id",), buckets=1, period_column="change_id", period_ms=100)
    location = new_run_dir(spark, "test-log")
    log = KeyedTable.create(spark, f"{run_database(spark, 'test')}.log", people.CHANGE_LOG_SCHEMA, ["change_id"], layout, location)
    log.put(rows.withColumn("changed_at", F.lit(None).cast("timestamp")))
    expected = sorted([(2, "delete", "gone", None, None), *log_rows[3:]], key=lambda r: r[0])
    for _ in range(2):
        people.forget_deleted(base, log)
        got = log.scan().select("change_id", "op", "name", "age", "city")
        assert sorted(spark_rows(got), key=lambda r: r[0]) == expected
    files = glob.glob(f"{location.removeprefix('file:')}/_period=*/**/*.parquet", recursive=True)
    assert files and not any("Secretville" in str(r) for f in files for r in spark.read.parquet(f).collect())
