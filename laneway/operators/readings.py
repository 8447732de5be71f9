"""From topic records to typed readings.

``classify`` is a narrow projection (no shuffle).  ``distinct_records`` is the one shuffle that
removes re-read copies; callers project to the columns they need *before* it, so the exchange
carries a few fixed-width columns instead of whole payloads.  It spreads the records over as many
tasks as their number asks for, so that a task's memory does not grow with the topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laneway.functions.parsing import parse_reason, parsed_count, parsed_time
from laneway.sources.topic import RECORD_ID


#: Records that one task compares with each other, in topics that need few tasks and in larger ones.
RECORDS_PER_TASK, MOST_RECORDS_PER_TASK = 250_000, 2_000_000

#: A shuffle to so many tasks writes records as they come (``spark.shuffle.sort.bypassMergeThreshold``);
#: for more tasks, each task that reads the topic holds its whole share in memory to sort it.
UNSORTED_TASKS = 200


class UnparseableRecords(ValueError):
    """Raised in strict mode when some payload does not parse; nothing has been written."""


def classify(records: DataFrame, value_col: str = "value") -> DataFrame:
    """Adds ``measurement_time``, ``number_of_vehicles`` and ``reason`` (NULL when parsed)."""
    value = F.col(value_col)
    with_fields = records.withColumns(
        {"measurement_time": parsed_time(value), "number_of_vehicles": parsed_count(value)}
    )
    return with_fields.withColumn(
        "reason",
        parse_reason(value, F.col("measurement_time"), F.col("number_of_vehicles")),
    )


def tasks_for(records: DataFrame) -> int:
    """Tasks that a shuffle of stored records needs; counting them reads no column."""
    return max(records.sparkSession.sparkContext.defaultParallelism, tasks_for_count(records.count()))


def tasks_for_count(records: int) -> int:
    """Tasks for so many records: a few records each, or more before their number makes the shuffle sort."""
    return max(min(-(-records // RECORDS_PER_TASK), UNSORTED_TASKS), -(-records // MOST_RECORDS_PER_TASK))


def distinct_records(records: DataFrame, among: DataFrame | None = None) -> DataFrame:
    """One row per (topic, topic_partition, record_offset); copies are identical, any serves.

    ``among`` is the stored topic, for records chosen from it by a filter that is dear to run twice.
    """
    tasks = tasks_for(records if among is None else among)
    return records.repartition(tasks, *RECORD_ID).dropDuplicates(RECORD_ID)


def parse_readings(
    records: DataFrame, mode: str = "lenient", extra_cols: tuple[str, ...] = ("msg_key",)
) -> tuple[DataFrame, DataFrame]:
    """Split records into (readings, quarantine).

    Readings keep the record id, ``extra_cols`` and the two parsed fields, one row per input row.
    The quarantine keeps the record id, ``msg_key``, the untouched ``value`` and the reason.
    In ``strict`` mode a single unparseable record raises :class:`UnparseableRecords` here, before
    the caller writes anything; that check is one pruned scan that stops at the first bad row.
    """
    if mode not in ("lenient", "strict"):
        raise ValueError(f"mode must be 'lenient' or 'strict', not {mode!r}")
    typed = classify(records)
    readings = typed.where(F.col("reason").isNull()).select(
        *RECORD_ID, *extra_cols, "measurement_time", "number_of_vehicles"
    )
    quarantine = typed.where(F.col("reason").isNotNull()).select(
        *RECORD_ID, "msg_key", "value", "reason"
    )
    if mode == "strict" and quarantine.limit(1).count() > 0:
        raise UnparseableRecords("some payloads do not parse; see the quarantine in lenient mode")
    return readings, quarantine


def distinct_readings(records: DataFrame, extra_cols: tuple[str, ...] = ()) -> DataFrame:
    """Parsed readings with each record counted once.

    Parsing runs map-side, once per row, in a single projection to the id, ``extra_cols`` and
    the two fields; that narrow row enters the de-duplicating shuffle.  Unparsed records (NULL
    fields) are dropped after it: a filter before the shuffle would evaluate the parse
    expressions a second time, for the 1% of rows it saves.
    """
    value = F.col("value")
    typed = records.select(
        *RECORD_ID,
        *extra_cols,
        parsed_time(value).alias("measurement_time"),
        parsed_count(value).alias("number_of_vehicles"),
    )
    unique = distinct_records(typed, among=records)
    return unique.where(F.col("measurement_time").isNotNull() & F.col("number_of_vehicles").isNotNull())


def quarantined_records(records: DataFrame) -> DataFrame:
    """Each distinct unparseable record once, with its first failing reason."""
    _, quarantine = parse_readings(records)
    return distinct_records(quarantine, among=records)
