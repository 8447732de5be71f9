"""The keyed ``traffic_conditions`` table: rolling window summaries stored by window end.

The table is laid out in 4 hash buckets on ``as_of_time``, inside daily periods of
``as_of_time`` so an upsert of recent windows rewrites only the days it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from laneway.functions.measures import utc_date
from laneway.functions.parsing import repaired
from laneway.operators.readings import classify, distinct_readings, quarantined_records
from laneway.operators.windows import (
    finish,
    merge_panes,
    pane_measures,
    panes_of,
    panes_to_windows,
    rolling_measures,
    windows_with,
)
from laneway.plans.traffic import SLIDING_WINDOW_STATS_SQL, WINDOW_COLUMNS, sliding_window_stats
from laneway.session import new_run_dir, run_database
from laneway.sources.keyed_table import KeyedTable, Layout
from laneway.sources.topic import RECORD_ID, read_table, read_topic, table_path

DAY_MS = 86_400_000

CONDITIONS_SCHEMA = T.StructType(
    [
        T.StructField("as_of_time", T.LongType(), nullable=False),
        T.StructField("avg_num_veh", T.DoubleType()),
        T.StructField("min_num_veh", T.IntegerType()),
        T.StructField("max_num_veh", T.IntegerType()),
        T.StructField("first_meas_time", T.LongType()),
        T.StructField("last_meas_time", T.LongType()),
    ]
)

# Per 5-second pane partial aggregates: what later loads need to combine windows exactly.
PANES_SCHEMA = T.StructType(
    [
        T.StructField("pane_start", T.LongType(), nullable=False),
        T.StructField("n", T.LongType()),
        T.StructField("total", T.LongType()),
        T.StructField("lo", T.IntegerType()),
        T.StructField("hi", T.IntegerType()),
        T.StructField("t_first", T.LongType()),
        T.StructField("t_last", T.LongType()),
    ]
)

CONDITIONS_LAYOUT = Layout("hash", ("as_of_time",), buckets=4, period_column="as_of_time", period_ms=DAY_MS)


def conditions_table(
    spark: SparkSession, name: str | None = None, location: str | None = None, group_cols: tuple[str, ...] = ()
) -> KeyedTable:
    """Create (if absent) and open a conditions table keyed by ``(group_cols, as_of_time)``."""
    name = name or f"{run_database(spark)}.traffic_conditions"
    schema = T.StructType(
        [T.StructField(c, T.StringType()) for c in group_cols] + CONDITIONS_SCHEMA.fields
    )
    key = [*group_cols, "as_of_time"]
    layout = Layout("hash", tuple(key), buckets=4, period_column="as_of_time", period_ms=DAY_MS)
    return KeyedTable.create(spark, name, schema, key, layout, location)


def ordered_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored conditions table read in ascending window-end order."""
    table = conditions_table(spark)
    table.upsert(sliding_window_stats(spark, data_dir))
    return table.scan().orderBy("as_of_time")


def conditions_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point lookups by window end (hourly keys over the feed's span, plus 0 and -5000)."""
    table = conditions_table(spark)
    table.upsert(sliding_window_stats(spark, data_dir))
    keys = list(range(1_714_953_600_000, 1_718_409_600_001, 3_600_000)) + [0, -5000]
    return table.lookup(keys)


def conditions_retention(spark: SparkSession, data_dir: str, keep_days: int = 2) -> DataFrame:
    """The conditions table without days that lie more than ``keep_days`` before the latest arrival's day."""
    table = conditions_table(spark)
    table.upsert(sliding_window_stats(spark, data_dir))
    latest = read_table(spark, data_dir, "traffic_messages").agg(F.max(F.unix_millis("arrival_time"))).first()[0]
    if latest is not None:
        table.drop_periods(latest - latest % DAY_MS - keep_days * DAY_MS)
    return table.scan()


CONDITIONS_RETENTION_SQL = f"""
SELECT * FROM ({SLIDING_WINDOW_STATS_SQL})
WHERE as_of_time >= (SELECT epoch_ms(date_trunc('day', max(arrival_time))) - 2 * 86400000 FROM traffic_messages)
"""


def archive_readings(archive: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(readings, lacking): archive rows with time and count, each distinct row once; and the
    rows lacking either, which are reported rather than counted."""
    complete = F.col("measurement_time").isNotNull() & F.col("number_of_vehicles").isNotNull()
    return archive.where(complete).distinct(), archive.where(~complete)


def traffic_conditions_backfill(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rolling summaries of the typed archive upserted into traffic_conditions."""
    readings, lacking = archive_readings(read_table(spark, data_dir, "traffic_readings"))
    lacking.write.mode("overwrite").parquet(out_dir or new_run_dir(spark, "backfill-lacking"))
    table = conditions_table(spark)
    table.upsert(rolling_measures(readings, 60_000, 5_000).select(*WINDOW_COLUMNS))
    return table.scan()


def chunked_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill one daily archive load at a time; windows spanning loads combine exactly.

    Rounded means cannot be combined, so a companion pane table keeps per-5-second partial
    aggregates (count, sum, min, max, first, last).  Each load merges its panes into it,
    recomputes only the windows its panes fall in from the stored panes, and upserts those
    windows into traffic_conditions: one merge per load, and the table is correct after each.
    """
    archive = read_table(spark, data_dir, "traffic_readings")
    readings, _ = archive_readings(archive)
    readings = readings.withColumn("_load_day", utc_date(F.col("loaded_at")))
    days = [r[0] for r in readings.select("_load_day").distinct().orderBy("_load_day").collect()]
    database = run_database(spark)
    table = conditions_table(spark, f"{database}.traffic_conditions")
    panes = KeyedTable.create(
        spark,
        f"{database}.traffic_panes",
        PANES_SCHEMA,
        ["pane_start"],
        Layout("hash", ("pane_start",), buckets=4, period_column="pane_start", period_ms=DAY_MS),
    )
    # The archive is read once for all loads: each load's panes lie in a folder of their own.
    folder = new_run_dir(spark, "backfill-panes")
    all_panes = pane_measures(readings, 5_000, ("_load_day",))
    all_panes.hint("rebalance", "_load_day").write.partitionBy("_load_day").parquet(folder)
    schema = all_panes.drop("_load_day").schema
    for day in days:
        load_panes = spark.read.schema(schema).parquet(f"{folder}/_load_day={day}")
        # Combine with stored panes of the same start (sums add, extremes widen).
        panes.put(merge_panes(panes.lookup_frame(load_panes).unionByName(load_panes), ["pane_start"]))
        touched = windows_with(load_panes, 60_000, 5_000)
        around = panes.lookup_frame(panes_of(touched, 60_000, 5_000))
        windows = panes_to_windows(around, 60_000, 5_000).join(touched, "as_of_time", "left_semi")
        table.put(finish(windows).select(*WINDOW_COLUMNS))
    return table.scan()


QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType(), nullable=False),
        T.StructField("topic_partition", T.IntegerType(), nullable=False),
        T.StructField("record_offset", T.LongType(), nullable=False),
        T.StructField("msg_key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


def quarantine_table(spark: SparkSession, name: str, records_per_part: int = 1 << 24) -> KeyedTable:
    """A table of records that did not parse, keyed by record, in parts by offset."""
    layout = Layout("hash", tuple(RECORD_ID), buckets=4, period_column="record_offset", period_ms=records_per_part)
    return KeyedTable.create(spark, name, QUARANTINE_SCHEMA, RECORD_ID, layout)


def replay_quarantine(records: DataFrame, quarantine: KeyedTable, table: KeyedTable) -> int:
    """Parses quarantined records again by the repaired rule, and merges what parses into ``table``.

    Windows that hold a recovered reading are computed anew from the topic, so a replay that is cut
    short and started again counts nothing twice.  Recovered records leave the quarantine last.
    Returns their number.
    """
    folder = new_run_dir(quarantine.spark, "recovered")
    again = classify(quarantine.scan().withColumn("value", repaired(F.col("value"))))
    again.where(F.col("reason").isNull()).write.parquet(folder)
    recovered = quarantine.spark.read.schema(again.schema).parquet(folder)
    number = recovered.count()
    if number:
        touched = windows_with(pane_measures(recovered, 5_000), 60_000, 5_000)
        readings = distinct_readings(records.withColumn("value", repaired(F.col("value"))))
        around = pane_measures(readings, 5_000).join(panes_of(touched, 60_000, 5_000), "pane_start", "left_semi")
        windows = panes_to_windows(around, 60_000, 5_000).join(touched, "as_of_time", "left_semi")
        table.put(finish(windows).select(*WINDOW_COLUMNS))
        quarantine.delete(recovered.select(*RECORD_ID))
    return number


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The conditions table after quarantined records were parsed again by a repaired rule."""
    records = read_topic(spark, table_path(data_dir, "traffic_messages"))
    table = conditions_table(spark)
    table.upsert(sliding_window_stats(spark, data_dir))
    quarantine = quarantine_table(spark, f"{run_database(spark)}.quarantine")
    quarantine.put(quarantined_records(records))
    replay_quarantine(records, quarantine, table)
    return table.scan()


QUARANTINE_REPLAY_SQL = SLIDING_WINDOW_STATS_SQL.replace(
    "SELECT DISTINCT * FROM traffic_messages",
    """SELECT DISTINCT * REPLACE (
         translate(replace(replace(value, chr(160), ''), chr(65279), ''), '０１２３４５６７８９', '0123456789') AS value)
       FROM traffic_messages""",
)
