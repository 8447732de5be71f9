"""Batch jobs over the traffic topic and the typed readings archive.

Each job takes ``(spark, data_dir)``, where ``data_dir`` holds the stored tables as
``<name>.parquet``, and returns a DataFrame.  Beside each job is a DuckDB statement of the
same result over views named after the tables; the tests compare the two.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laneway.functions.measures import epoch_ms
from laneway.functions.measures import floor_to, utc_date
from laneway.operators.approx import distinct_per_bucket, heavy_hitters, hourly_quantiles
from laneway.operators.forecast import bucket_labels_with_last, forecast
from laneway.operators import reports
from laneway.operators.readings import (
    distinct_readings,
    distinct_records,
    parse_readings,
    quarantined_records,
    tasks_for,
)
from laneway.operators.windows import (
    MEASURES,
    drop_late_readings,
    fill_empty_windows,
    multi_resolution_measures,
    rolling_measures,
    summary_measures,
    top_windows,
    tumbling_measures,
    revised_windows,
)
from laneway.session import new_run_dir
from laneway.sources.topic import RECORD_ID, read_table, read_topic, table_path

# Start of the live feed (2024-05-06 00:00:00 UTC) and the end of its longest span, in epoch ms.
LIVE_FEED_START_MS = 1_714_953_600_000
LIVE_FEED_END_MS = 1_718_409_600_000

WINDOW_COLUMNS = ["as_of_time", *MEASURES]


def topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_topic(spark, table_path(data_dir, "traffic_messages"))


# --- DuckDB statements of the expected results -------------------------------------------------

# Distinct records, the two trimmed fields, and readings that parse.
READINGS_SQL = r"""
WITH rec AS (SELECT DISTINCT * FROM traffic_messages),
fields AS (
  SELECT *, strpos(value, ',') > 0 AS two_fields,
    regexp_replace(split_part(value, ',', 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f1,
    regexp_replace(split_part(value, ',', 2), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f2
  FROM rec),
typed AS (
  SELECT *,
    CASE WHEN two_fields AND regexp_full_match(f1, '[+-]?[0-9]+') THEN TRY_CAST(f1 AS BIGINT) END AS measurement_time,
    CASE WHEN two_fields AND regexp_full_match(f2, '[+-]?[0-9]+') THEN TRY_CAST(f2 AS INTEGER) END AS number_of_vehicles
  FROM fields),
classified AS (
  SELECT *, CASE WHEN value IS NULL THEN 'null_value' WHEN NOT two_fields THEN 'missing_field'
                 WHEN measurement_time IS NULL THEN 'bad_time' WHEN number_of_vehicles IS NULL THEN 'bad_count' END AS reason
  FROM typed),
readings AS (SELECT * FROM classified WHERE reason IS NULL)
"""

# The five measures from sum s, count n, and the rest, with the exact half-away rounding.
_MEASURES_SQL = """
  CAST(sign(sum(v)) * ((200 * abs(sum(v)) + count(*)) // (2 * count(*))) AS DOUBLE) / 100 AS avg_num_veh,
  min(v) AS min_num_veh, max(v) AS max_num_veh,
  CAST(min(t) AS BIGINT) AS first_meas_time, CAST(max(t) AS BIGINT) AS last_meas_time
"""

SLIDING_WINDOW_STATS_SQL = READINGS_SQL + f"""
, pts AS (SELECT measurement_time AS t, number_of_vehicles AS v,
                 measurement_time - (((measurement_time % 5000) + 5000) % 5000) AS pane FROM readings)
SELECT CAST(pane + 5000 * k AS BIGINT) AS as_of_time, {_MEASURES_SQL}
FROM pts CROSS JOIN range(1, 13) AS ks(k) GROUP BY 1
"""

SUMMARY_STATS_SQL = READINGS_SQL + f"""
, pts AS (SELECT measurement_time AS t, number_of_vehicles AS v FROM readings)
SELECT CASE WHEN count(*) > 0 THEN CAST(sign(sum(v)) * ((200 * abs(sum(v)) + count(*)) // (2 * count(*))) AS DOUBLE) / 100 END AS avg_num_veh,
  min(v) AS min_num_veh, max(v) AS max_num_veh,
  CAST(min(t) AS BIGINT) AS first_meas_time, CAST(max(t) AS BIGINT) AS last_meas_time
FROM pts
"""

GROUPED_SUMMARY_STATS_SQL = READINGS_SQL + f"""
, pts AS (SELECT msg_key, measurement_time AS t, number_of_vehicles AS v FROM readings)
SELECT msg_key, count(*) AS readings, {_MEASURES_SQL} FROM pts GROUP BY msg_key
"""

HOURLY_CONDITIONS_SQL = READINGS_SQL + f"""
, pts AS (SELECT measurement_time AS t, number_of_vehicles AS v,
                 measurement_time - (((measurement_time % 3600000) + 3600000) % 3600000) AS h FROM readings)
SELECT CAST(h AS BIGINT) AS hour_start, count(*) AS readings, {_MEASURES_SQL} FROM pts GROUP BY h
"""

TOP_CONGESTED_WINDOWS_SQL = f"""
WITH w AS ({SLIDING_WINDOW_STATS_SQL})
SELECT CAST(row_number() OVER (ORDER BY avg_num_veh DESC, as_of_time) AS INTEGER) AS rank, *
FROM w ORDER BY avg_num_veh DESC, as_of_time LIMIT 10
"""

ORDERED_SCAN_SQL = f"SELECT * FROM ({SLIDING_WINDOW_STATS_SQL}) ORDER BY as_of_time"

CONDITIONS_KEY_LOOKUP_SQL = f"""
SELECT * FROM ({SLIDING_WINDOW_STATS_SQL})
WHERE as_of_time IN (SELECT * FROM range(1714953600000, 1718409600001, 3600000) UNION ALL SELECT 0 UNION ALL SELECT -5000)
"""

MULTI_RESOLUTION_CONDITIONS_SQL = READINGS_SQL + f"""
, res(window_ms, slide_ms) AS (VALUES (60000, 5000), (300000, 60000), (900000, 300000)),
pts AS (SELECT measurement_time AS t, number_of_vehicles AS v FROM readings),
placed AS (
  SELECT r.window_ms, t, v, t - (((t % r.slide_ms) + r.slide_ms) % r.slide_ms) + r.slide_ms * k AS e
  FROM pts CROSS JOIN res r CROSS JOIN range(1, 181) AS ks(k) WHERE k <= r.window_ms // r.slide_ms)
SELECT CAST(window_ms AS BIGINT) AS window_ms, count(*) AS readings, CAST(e AS BIGINT) AS as_of_time, {_MEASURES_SQL}
FROM placed GROUP BY window_ms, e
"""

CONDITIONS_BY_ARRIVAL_TIME_SQL = READINGS_SQL + f"""
, pts AS (SELECT measurement_time AS t, number_of_vehicles AS v, epoch_us(arrival_time) // 1000 AS a FROM readings)
SELECT CAST(a - (((a % 5000) + 5000) % 5000) + 5000 * k AS BIGINT) AS as_of_time, {_MEASURES_SQL}
FROM pts CROSS JOIN range(1, 13) AS ks(k) GROUP BY 1
"""

LATE_FILTERED_WINDOW_STATS_SQL = READINGS_SQL + f"""
, ordered AS (
  SELECT *, max(measurement_time) OVER (ORDER BY arrival_time, topic, topic_partition, record_offset
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
  FROM readings),
pts AS (SELECT measurement_time AS t, number_of_vehicles AS v,
               measurement_time - (((measurement_time % 5000) + 5000) % 5000) AS pane
        FROM ordered WHERE mark IS NULL OR measurement_time >= mark - 60000)
SELECT CAST(pane + 5000 * k AS BIGINT) AS as_of_time, {_MEASURES_SQL}
FROM pts CROSS JOIN range(1, 13) AS ks(k) GROUP BY 1
"""

EMPTY_WINDOW_ROWS_SQL = f"""
WITH w AS ({SLIDING_WINDOW_STATS_SQL}),
bounds AS (
  SELECT 1714953600000 AS lo,
         (SELECT max(measurement_time) FROM ({READINGS_SQL} SELECT * FROM readings) WHERE measurement_time < 1718409600000) AS top),
ticks AS (SELECT range AS as_of_time FROM bounds, range(lo, top - (((top % 5000) + 5000) % 5000) + 5000 + 1, 5000))
SELECT CAST(ticks.as_of_time AS BIGINT) AS as_of_time, avg_num_veh, min_num_veh, max_num_veh, first_meas_time, last_meas_time
FROM ticks LEFT JOIN w USING (as_of_time)
"""

PARSE_READINGS_SQL = r"""
WITH fields AS (
  SELECT *, strpos(value, ',') > 0 AS two_fields,
    regexp_replace(split_part(value, ',', 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f1,
    regexp_replace(split_part(value, ',', 2), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f2
  FROM traffic_messages),
typed AS (
  SELECT topic, topic_partition, record_offset, msg_key,
    CASE WHEN two_fields AND regexp_full_match(f1, '[+-]?[0-9]+') THEN TRY_CAST(f1 AS BIGINT) END AS measurement_time,
    CASE WHEN two_fields AND regexp_full_match(f2, '[+-]?[0-9]+') THEN TRY_CAST(f2 AS INTEGER) END AS number_of_vehicles
  FROM fields)
SELECT * FROM typed WHERE measurement_time IS NOT NULL AND number_of_vehicles IS NOT NULL
"""

PARSE_QUARANTINE_SQL = READINGS_SQL + """
SELECT topic, topic_partition, record_offset, msg_key, value, reason FROM classified WHERE reason IS NOT NULL
"""

PARSE_ERROR_SUMMARY_SQL = READINGS_SQL + """
, counts AS (SELECT msg_key, reason, count(*) AS records FROM classified GROUP BY ALL)
SELECT msg_key, reason, records, records / sum(records) OVER (PARTITION BY msg_key) AS share
FROM counts QUALIFY reason IS NOT NULL
"""

AS_OF_STAMP_SQL = """
SELECT DISTINCT topic, topic_partition, record_offset,
       CAST((epoch_us(arrival_time) // 1000000) * 1000 AS BIGINT) AS as_of_time
FROM traffic_messages
"""

LATE_ARRIVAL_REPORT_SQL = READINGS_SQL + """
, lagged AS (SELECT topic, topic_partition, record_offset, msg_key, measurement_time,
                    CAST(epoch_us(arrival_time) // 1000 AS BIGINT) AS arrival_ms FROM readings)
SELECT *, arrival_ms - measurement_time AS lag_ms FROM lagged WHERE arrival_ms - measurement_time > 60000
"""

STATION_ACTIVITY_SUMMARY_SQL = READINGS_SQL + """
SELECT msg_key, count(*) AS records, count(*) FILTER (WHERE reason IS NULL) AS parsed,
       count(*) FILTER (WHERE reason IS NOT NULL) AS failed,
       count(DISTINCT (topic, topic_partition)) AS partitions,
       min(arrival_time) AS first_arrival, max(arrival_time) AS last_arrival
FROM classified GROUP BY msg_key
"""

SENSOR_SILENCE_REPORT_SQL = READINGS_SQL + """
, times AS (SELECT DISTINCT msg_key, measurement_time FROM readings WHERE msg_key IS NOT NULL),
prev AS (SELECT msg_key, lag(measurement_time) OVER (PARTITION BY msg_key ORDER BY measurement_time) AS silent_from,
                measurement_time AS silent_to FROM times)
SELECT msg_key, silent_from, silent_to, silent_to - silent_from AS silence_ms FROM prev
WHERE silent_to - silent_from > 300000
"""

MESSAGE_OFFSET_GAPS_SQL = """
WITH o AS (SELECT DISTINCT topic, topic_partition, record_offset FROM traffic_messages),
p AS (SELECT *, lag(record_offset) OVER (PARTITION BY topic, topic_partition ORDER BY record_offset) AS prev FROM o)
SELECT topic, topic_partition, prev + 1 AS gap_start, record_offset - 1 AS gap_end, record_offset - prev - 1 AS missing
FROM p WHERE record_offset - prev > 1
"""

PARTITION_VOLUME_REPORT_SQL = """
WITH rec AS (SELECT DISTINCT * FROM traffic_messages)
SELECT topic, topic_partition, count(*) AS records, min(record_offset) AS first_offset, max(record_offset) AS last_offset,
       count(*) FILTER (WHERE msg_key IS NULL) AS keyless, count(*) FILTER (WHERE value IS NULL) AS null_values,
       min(arrival_time) AS first_arrival, max(arrival_time) AS last_arrival
FROM rec GROUP BY topic, topic_partition
"""

PRODUCER_RETRY_REPORT_SQL = """
WITH rec AS (SELECT DISTINCT * FROM traffic_messages WHERE value IS NOT NULL)
SELECT msg_key, value, count(*) AS copies, min(arrival_time) AS first_arrival, max(arrival_time) AS last_arrival
FROM rec GROUP BY msg_key, value HAVING count(*) >= 2
"""

DEDUP_REDELIVERED_MESSAGES_SQL = "SELECT DISTINCT * FROM traffic_messages"

CONSUMER_LAG_REPORT_SQL = """
WITH pos AS (
  SELECT group_id, topic, topic_partition, arg_max(committed_offset, (committed_at, committed_offset)) AS committed_offset
  FROM consumer_offsets GROUP BY ALL),
ends AS (SELECT topic, topic_partition, max(record_offset) + 1 AS end_offset FROM traffic_messages GROUP BY ALL),
pairs AS (SELECT g.group_id, e.topic, e.topic_partition, e.end_offset
          FROM (SELECT DISTINCT group_id FROM consumer_offsets) g CROSS JOIN ends e)
SELECT pairs.group_id, pairs.topic, pairs.topic_partition, pos.committed_offset, end_offset,
       end_offset - pos.committed_offset AS lag
FROM pairs LEFT JOIN pos USING (group_id, topic, topic_partition)
"""

CONSUMER_START_POSITIONS_SQL = """
WITH pos AS (
  SELECT group_id, topic, topic_partition, arg_max(committed_offset, (committed_at, committed_offset)) AS p
  FROM consumer_offsets GROUP BY ALL),
ends AS (SELECT topic, topic_partition, min(record_offset) AS lo, max(record_offset) AS hi FROM traffic_messages GROUP BY ALL),
parts AS (SELECT topic, topic_partition FROM ends UNION SELECT topic, topic_partition FROM pos),
pairs AS (SELECT * FROM (SELECT DISTINCT group_id, topic FROM pos) JOIN parts USING (topic))
SELECT group_id, topic, topic_partition,
  CAST(CASE WHEN p IS NULL OR p > hi + 1 THEN -1 WHEN p < lo THEN lo ELSE p END AS BIGINT) AS start_offset,
  CASE WHEN p IS NULL THEN 'no_commit' WHEN p < lo THEN 'expired' WHEN p > hi + 1 THEN 'beyond_end' ELSE 'committed' END AS reason
FROM pairs LEFT JOIN pos USING (group_id, topic, topic_partition) LEFT JOIN ends USING (topic, topic_partition)
"""

CONGESTION_EPISODES_SQL = READINGS_SQL + """
, r AS (SELECT msg_key, measurement_time AS t, number_of_vehicles AS v FROM readings WHERE msg_key IS NOT NULL),
usual AS (SELECT msg_key, sum(v) AS s, count(*) AS n FROM r GROUP BY msg_key),
marked AS (SELECT msg_key, t, max(v) AS v, max(v) * any_value(n) >= 2 * any_value(s) AS busy
           FROM r JOIN usual USING (msg_key) GROUP BY msg_key, t),
before AS (SELECT *, lag(t) OVER w AS t0, lag(busy) OVER w AS busy0 FROM marked WINDOW w AS (PARTITION BY msg_key ORDER BY t)),
runs AS (SELECT *, sum(CASE WHEN busy AND busy0 AND t - t0 <= 300000 THEN 0 ELSE 1 END)
                   OVER (PARTITION BY msg_key ORDER BY t) AS run FROM before)
SELECT msg_key, min(t) AS started, max(t) AS ended, count(*) AS readings, max(v) AS peak
FROM runs WHERE busy GROUP BY msg_key, run HAVING max(t) - min(t) >= 300000
"""

ARCHIVE_LIVE_READINGS_SQL = READINGS_SQL + """
SELECT msg_key AS station, measurement_time, number_of_vehicles FROM readings
WHERE number_of_vehicles BETWEEN 0 AND 99 AND measurement_time BETWEEN 1000000000000 AND 9999999999999
EXCEPT SELECT station, measurement_time, number_of_vehicles FROM traffic_readings
"""

OFFSET_REWINDS_SQL = """
WITH c AS (SELECT DISTINCT group_id, topic, topic_partition, committed_at, committed_offset FROM consumer_offsets),
p AS (SELECT *, lag(committed_offset) OVER (PARTITION BY group_id, topic, topic_partition
                                            ORDER BY committed_at, committed_offset) AS previous_offset FROM c)
SELECT group_id, topic, topic_partition, committed_at, committed_offset, previous_offset,
       previous_offset - committed_offset AS rewound_by
FROM p WHERE committed_offset < previous_offset
"""

READINGS_VALIDATION_SQL = """
WITH checked AS (
  SELECT *, CASE WHEN measurement_time IS NULL THEN 'null_time'
                 WHEN number_of_vehicles IS NULL THEN 'null_count'
                 WHEN number_of_vehicles NOT BETWEEN 0 AND 99 THEN 'bad_count'
                 WHEN measurement_time NOT BETWEEN 1000000000000 AND 9999999999999 THEN 'bad_time' END AS r
  FROM traffic_readings),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY station, measurement_time, number_of_vehicles, loaded_at) AS copy
  FROM checked WHERE r IS NULL)
SELECT station, measurement_time, number_of_vehicles, loaded_at, r AS reason FROM checked WHERE r IS NOT NULL
UNION ALL
SELECT station, measurement_time, number_of_vehicles, loaded_at, 'duplicate' FROM numbered WHERE copy > 1
"""

BACKFILL_AND_LIVE_WINDOWS_SQL = READINGS_SQL + f"""
, both_sources AS (
  SELECT DISTINCT station AS sensor, measurement_time AS t, number_of_vehicles AS v FROM traffic_readings
  WHERE measurement_time IS NOT NULL AND number_of_vehicles IS NOT NULL
  UNION
  SELECT msg_key, measurement_time, number_of_vehicles FROM readings),
pts AS (SELECT t, v, t - (((t % 5000) + 5000) % 5000) AS pane FROM both_sources)
SELECT CAST(pane + 5000 * k AS BIGINT) AS as_of_time, {_MEASURES_SQL}
FROM pts CROSS JOIN range(1, 13) AS ks(k) GROUP BY 1
"""

TRAFFIC_CONDITIONS_BACKFILL_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM traffic_readings WHERE measurement_time IS NOT NULL AND number_of_vehicles IS NOT NULL),
pts AS (SELECT measurement_time AS t, number_of_vehicles AS v,
               measurement_time - (((measurement_time % 5000) + 5000) % 5000) AS pane FROM r)
SELECT CAST(pane + 5000 * k AS BIGINT) AS as_of_time, {_MEASURES_SQL}
FROM pts CROSS JOIN range(1, 13) AS ks(k) GROUP BY 1
"""


# --- Jobs ---------------------------------------------------------------------------------------


def parse_readings_job(
    spark: SparkSession, data_dir: str, mode: str = "lenient", quarantine_dir: str | None = None
) -> DataFrame:
    """Every topic row whose payload parses, re-read copies included, as typed readings.

    In lenient mode the other rows are written to a quarantine folder; strict mode fails on them.
    """
    readings, refused = parse_readings(topic(spark, data_dir), mode=mode)
    if mode == "lenient":
        refused.write.parquet(quarantine_dir or new_run_dir(spark, "readings-quarantine"))
    return readings.select(*RECORD_ID, "msg_key", "measurement_time", "number_of_vehicles")


def parse_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each unparseable record once, with its first reason, written to its own folder."""
    target = out_dir or new_run_dir(spark, "quarantine")
    quarantined_records(topic(spark, data_dir)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def parse_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unparseable records per sensor key and reason, with their share of the key's records."""
    return reports.parse_error_summary(topic(spark, data_dir))


def dedup_redelivered_messages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """A clean copy of the topic, one row per record, written as a table folder."""
    target = out_dir or new_run_dir(spark, "topic-clean")
    distinct_records(topic(spark, data_dir)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def producer_retry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.producer_retries(topic(spark, data_dir))


def as_of_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.as_of_stamp(topic(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.late_arrivals(topic(spark, data_dir))


def station_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.station_activity(topic(spark, data_dir))


def sensor_silence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    records = topic(spark, data_dir)
    readings = distinct_readings(records, extra_cols=("msg_key",))
    return reports.sensor_silences(readings, tasks=tasks_for(records))


def message_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.offset_gaps(topic(spark, data_dir))


def partition_volume_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.partition_volume(topic(spark, data_dir))


def consumer_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.consumer_lag(read_table(spark, data_dir, "consumer_offsets"), topic(spark, data_dir))


def consumer_start_positions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Where each consumer group must start on every partition after a restart.

    The same positions are written as Kafka's ``startingOffsets``, one JSON text for each group.
    """
    target = out_dir or new_run_dir(spark, "start-positions")
    starts = reports.start_positions(read_table(spark, data_dir, "consumer_offsets"), topic(spark, data_dir))
    starts.write.parquet(f"{target}/positions")
    starts = spark.read.parquet(f"{target}/positions")
    reports.kafka_start_offsets(starts).write.parquet(f"{target}/kafka")
    return starts


def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spells of five minutes or more in which a sensor counted at least twice its mean without a break."""
    return reports.congestion_episodes(distinct_readings(topic(spark, data_dir), extra_cols=("msg_key",)))


def offset_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.offset_rewinds(read_table(spark, data_dir, "consumer_offsets"))


def sliding_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """60 s windows sliding by 5 s on measurement time, keyed by window end."""
    readings = distinct_readings(topic(spark, data_dir))
    return rolling_measures(readings, 60_000, 5_000).select(*WINDOW_COLUMNS)


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary_measures(distinct_readings(topic(spark, data_dir))).select(*MEASURES)


def grouped_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    readings = distinct_readings(topic(spark, data_dir), extra_cols=("msg_key",))
    return summary_measures(readings, ("msg_key",))


def hourly_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    hours = tumbling_measures(distinct_readings(topic(spark, data_dir)), 3_600_000)
    return hours.select(F.col("window_start").alias("hour_start"), "readings", *MEASURES)


def top_congested_windows(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    best = top_windows(sliding_window_stats(spark, data_dir), k)
    return best.select("rank", *WINDOW_COLUMNS)


def multi_resolution_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    readings = distinct_readings(topic(spark, data_dir))
    windows = multi_resolution_measures(readings, [(60_000, 5_000), (300_000, 60_000), (900_000, 300_000)])
    return windows.select("window_ms", "readings", *WINDOW_COLUMNS)


def conditions_by_arrival_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows placed by broker arrival time, as a live job on the ingestion clock sees them."""
    records = topic(spark, data_dir)
    readings, _ = parse_readings(records, extra_cols=("arrival_time",))
    arrived = distinct_records(readings, among=records).withColumn("arrival_ms", epoch_ms(F.col("arrival_time")))
    return rolling_measures(arrived, 60_000, 5_000, place_col="arrival_ms").select(*WINDOW_COLUMNS)


def conditions_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each window's mean, as known at the window's end, is from the final one."""
    readings = distinct_readings(topic(spark, data_dir), extra_cols=("arrival_time",))
    return revised_windows(readings.withColumn("arrival_ms", epoch_ms(F.col("arrival_time"))))


CONDITIONS_REVISIONS_SQL = READINGS_SQL + """
, pts AS (SELECT measurement_time - (((measurement_time % 5000) + 5000) % 5000) + 5000 * k AS as_of_time,
                 number_of_vehicles AS v, epoch_us(arrival_time) AS arrived FROM readings CROSS JOIN range(1, 13) AS ks(k)),
sums AS (SELECT as_of_time, count(*) AS n, sum(v) AS s, count(*) FILTER (arrived < as_of_time * 1000) AS early,
                sum(v) FILTER (arrived < as_of_time * 1000) AS early_s FROM pts GROUP BY 1)
SELECT CAST(as_of_time AS BIGINT) AS as_of_time, n AS readings, n - early AS late_readings,
       CASE WHEN early > 0 THEN CAST(sign(early_s) * ((200 * abs(early_s) + early) // (2 * early)) AS DOUBLE) / 100 END AS published_avg,
       CAST(sign(s) * ((200 * abs(s) + n) // (2 * n)) AS DOUBLE) / 100 AS final_avg
FROM sums
"""


def late_filtered_window_stats(spark: SparkSession, data_dir: str, lateness_ms: int = 60_000) -> DataFrame:
    """Windows over readings no more than ``lateness_ms`` behind the arrival-ordered high mark."""
    readings = distinct_readings(topic(spark, data_dir), extra_cols=("arrival_time",))
    kept = drop_late_readings(readings, ["arrival_time", *RECORD_ID], lateness_ms)
    return rolling_measures(kept, 60_000, 5_000).select(*WINDOW_COLUMNS)


def empty_window_rows(
    spark: SparkSession, data_dir: str, lo: int | None = None, hi: int | None = None
) -> DataFrame:
    """Every 5 s tick between ``lo`` and ``hi``, with NULL measures where no reading fell.

    By default ``lo`` is the start of the live feed and ``hi`` the first tick after the latest
    reading before the end of the feed's span (one aggregate value fetched to the driver).
    """
    readings = distinct_readings(topic(spark, data_dir))
    lo = LIVE_FEED_START_MS if lo is None else lo
    if hi is None:
        top = readings.where(F.col("measurement_time") < LIVE_FEED_END_MS).agg(
            F.max("measurement_time")
        ).first()[0]
        hi = lo if top is None else top - top % 5000 + 5000
    windows = rolling_measures(readings, 60_000, 5_000)
    return fill_empty_windows(windows, lo, hi).select(*WINDOW_COLUMNS)


def readings_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "traffic_readings")


def backfill_and_live_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows over archive and topic together; a (sensor, time, count) in both counts once."""
    archive = readings_archive(spark, data_dir).where(
        F.col("measurement_time").isNotNull() & F.col("number_of_vehicles").isNotNull()
    ).select(F.col("station").alias("sensor"), "measurement_time", "number_of_vehicles")
    live = distinct_readings(topic(spark, data_dir), extra_cols=("msg_key",)).select(
        F.col("msg_key").alias("sensor"), "measurement_time", "number_of_vehicles"
    )
    both = archive.unionByName(live).distinct()
    return rolling_measures(both, 60_000, 5_000).select(*WINDOW_COLUMNS)


# --- Sketches and forecasting -------------------------------------------------------------------


def approx_distinct_sensors_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    readings = distinct_readings(topic(spark, data_dir), extra_cols=("msg_key",))
    hour = floor_to(F.col("measurement_time"), 3_600_000)
    return distinct_per_bucket(readings, hour, "msg_key", "approx_sensors", "hour_start")


def approx_vehicle_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_quantiles(distinct_readings(topic(spark, data_dir)))


def approx_heavy_hitter_sensors(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    records = distinct_records(topic(spark, data_dir).select(*RECORD_ID, "msg_key"))
    return heavy_hitters(records, "msg_key", share)


def approx_distinct_changed_names(spark: SparkSession, data_dir: str) -> DataFrame:
    log = read_table(spark, data_dir, "people_changes")
    return distinct_per_bucket(log, utc_date(F.col("changed_at")), "name", "approx_names", "day")


def congestion_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """5-minute average vehicle counts forecast for the last quarter of the live span."""
    readings = distinct_readings(topic(spark, data_dir))
    labels = bucket_labels_with_last(readings, LIVE_FEED_START_MS, LIVE_FEED_END_MS).persist()
    return forecast(labels, LIVE_FEED_START_MS)


# --- Archive validation ---------------------------------------------------------------------

ARCHIVE_COLUMNS = ["station", "measurement_time", "number_of_vehicles", "loaded_at"]

#: Copies of one row that a task writes to the quarantine at a time.
COPIES_PER_BLOCK = 100_000


def validate_archive(archive: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine) for the typed readings archive.

    Checks in order, the first failing one giving the reason: ``null_time``, ``null_count``,
    ``bad_count`` (outside 0..99), ``bad_time`` (not 13-digit epoch ms) and ``duplicate``
    (a further copy of a row passing the earlier checks; one copy of each group stays clean).
    Equal rows are counted, and the quarantine gets one row less than the count.  Those of a large
    group are written out in blocks by many tasks.
    """
    t, n = F.col("measurement_time"), F.col("number_of_vehicles")
    reason = (
        F.when(t.isNull(), F.lit("null_time"))
        .when(n.isNull(), F.lit("null_count"))
        .when((n < 0) | (n > 99), F.lit("bad_count"))
        .when((t < 1_000_000_000_000) | (t > 9_999_999_999_999), F.lit("bad_time"))
    )
    checked = archive.select(*ARCHIVE_COLUMNS).withColumn("reason", reason)
    failed = checked.where(F.col("reason").isNotNull())
    groups = checked.where(F.col("reason").isNull()).groupBy(*ARCHIVE_COLUMNS).agg(F.count("*").alias("_copies"))
    last = F.col("_copies") - 2
    blocks = groups.where("_copies > 1").withColumn(
        "_block", F.explode(F.sequence(F.lit(0).cast("long"), last, F.lit(COPIES_PER_BLOCK).cast("long")))
    )
    block_end = F.least(last, F.col("_block") + COPIES_PER_BLOCK - 1)
    dups = blocks.repartition(*ARCHIVE_COLUMNS, "_block").select(
        *ARCHIVE_COLUMNS, F.lit("duplicate").alias("reason"), F.explode(F.sequence("_block", block_end)).alias("_copy")
    ).drop("_copy")
    clean = groups.drop("_copies")
    return clean, failed.unionByName(dups)


def append_live_readings(records: DataFrame, archive_path: str, loaded_at: datetime | None = None) -> DataFrame:
    """Appends the topic's clean readings to a stored archive and returns those that it did not hold.

    Equal readings count as one, and a reading without a sensor equals another one without.  Loading
    the same records again adds nothing.
    """
    spark = records.sparkSession
    columns = ARCHIVE_COLUMNS[:3]
    live = distinct_readings(records, extra_cols=("msg_key",)).withColumnRenamed("msg_key", "station").where(
        F.col("number_of_vehicles").between(0, 99)
        & F.col("measurement_time").between(1_000_000_000_000, 9_999_999_999_999)
    )
    stored = spark.read.parquet(archive_path).select(*columns).distinct()
    staged = f"{new_run_dir(spark, 'live-readings')}/new"
    live.select(*columns).subtract(stored).write.parquet(staged)
    new = spark.read.parquet(staged)
    stamped = new.withColumn("loaded_at", F.lit(loaded_at or datetime.now(timezone.utc)))
    stamped.write.mode("append").parquet(archive_path)
    return new


def archive_live_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the topic's clean readings into a copy of the archive; returns the readings it lacked."""
    archive = f"{new_run_dir(spark, 'archive')}/traffic_readings"
    readings_archive(spark, data_dir).select(*ARCHIVE_COLUMNS).write.parquet(archive)
    return append_live_readings(topic(spark, data_dir), archive)


def readings_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate the archive: clean rows to a validated folder, failing rows with reasons to a
    quarantine folder; returns the quarantine."""
    target = out_dir or new_run_dir(spark, "readings-validation")
    clean, quarantine = validate_archive(readings_archive(spark, data_dir))
    clean.write.mode("overwrite").parquet(f"{target}/validated")
    quarantine.write.mode("overwrite").parquet(f"{target}/quarantine")
    return spark.read.parquet(f"{target}/quarantine")


# --- Consumers and history ----------------------------------------------------------------------


def consumer_read_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long the topic's records waited for each consumer group, per hour of arrival."""
    return reports.read_delays(read_table(spark, data_dir, "consumer_offsets"), topic(spark, data_dir))


CONSUMER_READ_DELAY_SQL = """
WITH rec AS (SELECT DISTINCT topic, topic_partition, record_offset, arrival_time FROM traffic_messages),
waits AS (
  SELECT g.group_id, r.arrival_time,
         (SELECT min(epoch_us(c.committed_at)) FROM consumer_offsets c
          WHERE c.group_id = g.group_id AND c.topic = r.topic AND c.topic_partition = r.topic_partition
            AND c.committed_offset > r.record_offset) - epoch_us(r.arrival_time) AS wait
  FROM rec r JOIN (SELECT DISTINCT group_id, topic FROM consumer_offsets) g ON g.topic = r.topic)
SELECT group_id, epoch_us(arrival_time) // 3600000000 * 3600000 AS hour_start, count(*) AS records,
       count(*) - count(wait) AS unread, avg(wait) / 1e6 AS avg_wait_s, max(wait) / 1e6 AS max_wait_s
FROM waits GROUP BY 1, 2
"""

MIN_TIME_MS = 1_000_000_000_000
MAX_TIME_MS = 9_999_999_999_999


def traffic_against_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's hourly traffic beside its archive at the same hour of day.

    Only readings with a sensor, a count of 0 to 99 and a time in milliseconds take part.
    """
    plausible = (
        F.col("msg_key").isNotNull()
        & F.col("number_of_vehicles").between(0, 99)
        & F.col("measurement_time").between(MIN_TIME_MS, MAX_TIME_MS)
    )
    live = distinct_readings(topic(spark, data_dir), extra_cols=("msg_key",)).where(plausible)
    archive = readings_archive(spark, data_dir).select("station", "measurement_time", "number_of_vehicles", "loaded_at")
    archive = archive.withColumnRenamed("station", "msg_key").where(plausible).distinct()
    return reports.traffic_against_history(live, archive)


TRAFFIC_AGAINST_HISTORY_SQL = READINGS_SQL + """
, live AS (SELECT msg_key, measurement_time // 3600000 * 3600000 AS hour_start, count(*) AS n, sum(number_of_vehicles) AS s
           FROM readings WHERE msg_key IS NOT NULL AND number_of_vehicles BETWEEN 0 AND 99
             AND measurement_time BETWEEN 1000000000000 AND 9999999999999 GROUP BY ALL),
usual AS (SELECT station, measurement_time // 3600000 % 24 AS h, count(*) AS n, sum(number_of_vehicles) AS s
          FROM (SELECT DISTINCT station, measurement_time, number_of_vehicles, loaded_at FROM traffic_readings)
          WHERE station IS NOT NULL AND number_of_vehicles BETWEEN 0 AND 99
            AND measurement_time BETWEEN 1000000000000 AND 9999999999999 GROUP BY ALL)
SELECT msg_key, hour_start, live.n AS readings, CAST((200 * live.s + live.n) // (2 * live.n) AS DOUBLE) / 100 AS avg_num_veh,
       coalesce(usual.n, 0) AS usual_readings, CAST((200 * usual.s + usual.n) // (2 * usual.n) AS DOUBLE) / 100 AS usual_avg
FROM live LEFT JOIN usual ON station = msg_key AND h = hour_start // 3600000 % 24
"""
