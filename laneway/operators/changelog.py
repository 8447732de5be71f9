"""Sequential application of a keyed change log, computed in parallel.

Per key, changes apply in commit order and each sees the state the previous one left:
``insert``/``insert_ignore`` add the row only when the key is absent, ``upsert`` sets it,
``update`` replaces the values only when present and ``delete`` removes it when present.

A row-by-row replay per key would put every change of a hot key in one task.  Instead the
state is a pair of "last value before this row" scans, which are associative:

* presence: ``upsert``/``insert``/``insert_ignore`` leave the key present, ``delete`` absent,
  ``update`` leaves it as it was, so the presence before a change is the last non-NULL
  ``presence_after`` of an earlier change (or whether the base table holds the key);
* values: the values before a change are those of the last earlier change that set values
  effectively (upsert; insert into an absent key; update of a present key), or the base row.

Each scan runs within ``(key, chunk)`` partitions, ``chunk`` being a range of the ordering
column, and carries the last value of earlier chunks through a small per-chunk table, so the
work for a key spreads over as many tasks as it has chunks.  Final states and per-day
summaries are then plain aggregates with map-side combine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VALID_OPS = ("insert", "insert_ignore", "upsert", "update", "delete")
CHUNK_IDS = 1 << 20


def normalize(log: DataFrame, key: str = "name") -> tuple[DataFrame, DataFrame]:
    """(valid, refused): each change_id once, ``op_n`` trimmed and lower-cased.

    Refused rows carry ``reason`` ``null_name`` or ``unknown_op`` (NULL, empty or unknown op).
    """
    rows = log.dropDuplicates(["change_id"]).withColumn("op_n", F.lower(F.trim(F.col("op"))))
    reason = F.when(F.col(key).isNull(), F.lit("null_name")).when(
        F.col("op_n").isNull() | ~F.col("op_n").isin(*VALID_OPS), F.lit("unknown_op")
    )
    tagged = rows.withColumn("reason", reason)
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def last_before(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str],
    chunk_cols: list[str],
    value: Column,
    out: str,
    start: DataFrame | None = None,
) -> DataFrame:
    """Adds ``out``: the last non-NULL ``value`` on an earlier row of the group, in order.

    ``chunk_cols`` must not decrease along ``order_cols``; rows of one ``(group, chunk)`` are
    evaluated together and earlier chunks contribute through a per-chunk carry.  The columns of
    ``start``, one row per group, are added by way of the carry, so a group with very many rows
    never meets them in a single join task.
    """
    keys = [*group_cols, *chunk_cols]
    tagged = df.withColumn("_val", value)
    earlier = Window.partitionBy(*keys).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    within = tagged.withColumn("_within", F.last("_val", ignorenulls=True).over(earlier))
    chunk_last = tagged.groupBy(*keys).agg(
        F.max(F.when(F.col("_val").isNotNull(), F.struct(*[F.col(c) for c in order_cols], F.col("_val").alias("_v")))).alias("_m")
    )
    prior = Window.partitionBy(*group_cols).orderBy(*chunk_cols).rowsBetween(Window.unboundedPreceding, -1)
    carry = chunk_last.select(*keys, F.last(F.col("_m")["_v"], ignorenulls=True).over(prior).alias("_carry"))
    if start is not None:
        carry = carry.join(start, group_cols, "left")
    joined = within.join(carry, keys, "left")
    return joined.withColumn(out, F.coalesce(F.col("_within"), F.col("_carry"))).drop("_val", "_within", "_carry")


def replay(
    base: DataFrame,
    valid: DataFrame,
    key: str = "name",
    value_cols: tuple[str, ...] = ("age", "city"),
    order_cols: tuple[str, ...] = ("change_id",),
    chunk_ids: int = CHUNK_IDS,
) -> DataFrame:
    """Every valid change with the key's state before and after it.

    Adds ``present_before``/``present_after`` (booleans), ``values_before``/``values_after``
    (structs of ``value_cols``), ``effective`` (whether the change altered the table) and
    ``base_values`` (those of the key's base row, NULL without one).
    ``order_cols`` orders changes within a key; its last column must be ``change_id``.
    """
    order = list(order_cols)
    values = F.struct(*[F.col(c) for c in value_cols])
    chunk = [*order[:-1], "_chunk"]
    rows = valid.withColumn("_chunk", F.col("change_id") - F.pmod(F.col("change_id"), F.lit(chunk_ids)))
    base_state = base.select(
        F.col(key), F.lit(True).alias("_in_base"), F.struct(*[F.col(c) for c in value_cols]).alias("base_values")
    )
    op = F.col("op_n")
    sets_presence = F.when(op == "delete", F.lit(False)).when(op != "update", F.lit(True))
    rows = last_before(rows, [key], order, chunk, sets_presence, "_prev_presence", start=base_state)
    present_before = F.coalesce(F.col("_prev_presence"), F.col("_in_base"), F.lit(False))
    rows = rows.withColumn("present_before", present_before)
    pb = F.col("present_before")
    effective = (
        F.when(op.isin("insert", "insert_ignore"), ~pb)
        .when(op == "upsert", F.lit(True))
        .otherwise(pb)  # update and delete act only on a present key
    )
    rows = rows.withColumn("effective", effective)
    sets_values = F.when(F.col("effective") & (op != "delete"), values)
    rows = last_before(rows, [key], order, chunk, sets_values, "_prev_values")
    rows = rows.withColumn("values_before", F.coalesce(F.col("_prev_values"), F.col("base_values")))
    present_after = F.when(F.col("effective"), op != "delete").otherwise(pb)
    values_after = F.when(F.col("effective") & (op != "delete"), values).otherwise(F.col("values_before"))
    return rows.withColumns({"present_after": present_after, "values_after": values_after}).drop(
        "_chunk", "_prev_presence", "_prev_values", "_in_base"
    )


def final_table(
    base: DataFrame,
    replayed: DataFrame,
    key: str = "name",
    value_cols: tuple[str, ...] = ("age", "city"),
    order_cols: tuple[str, ...] = ("change_id",),
) -> DataFrame:
    """The table after every change: untouched base rows plus each changed key's last state.

    The last values are those of the last change that set some, or the base row's.  ``max`` over
    what each change did finds them, so Spark leaves out the scan for the values before each change.
    """
    sets_values = F.col("effective") & (F.col("op_n") != "delete")
    last = replayed.groupBy(key).agg(
        F.max(F.struct(*order_cols, "present_after", "base_values")).alias("_last"),
        F.max(F.when(sets_values, F.struct(*order_cols, F.struct(*value_cols).alias("values")))).alias("_set"),
    )
    values = F.coalesce(F.col("_set.values"), F.col("_last.base_values"))
    changed = last.where(F.col("_last.present_after")).select(key, *[values[c].alias(c) for c in value_cols])
    untouched = base.join(replayed.select(key).distinct(), key, "left_anti").select(key, *value_cols)
    return untouched.unionByName(changed)


def rejected_changes(replayed: DataFrame, refused: DataFrame) -> DataFrame:
    """Changes that were refused or had no effect, with the first reason that applies."""
    no_effect = replayed.where(~F.col("effective")).select(
        "change_id",
        "op",
        "name",
        F.when(F.col("op_n").isin("insert", "insert_ignore"), F.lit("key_exists"))
        .otherwise(F.lit("key_missing"))
        .alias("reason"),
    )
    return refused.select("change_id", "op", "name", "reason").unionByName(no_effect)


def daily_deltas(replayed: DataFrame, day_col: str = "day", key: str = "name") -> DataFrame:
    """Every key changed on a day with its state before and after that day.

    ``replayed`` must have been ordered by ``(day, change_id)``.
    """
    return replayed.groupBy(key, day_col).agg(
        F.min_by(F.struct("present_before", "values_before"), F.col("change_id")).alias("before"),
        F.max_by(F.struct("present_after", "values_after"), F.col("change_id")).alias("after"),
    )


def daily_counts(base: DataFrame, deltas: DataFrame, days: DataFrame, day_col: str = "day") -> DataFrame:
    """Per day of ``days``: rows present after it, and keys inserted, removed or modified during it.

    Only keys changed on a day can differ from the day before, so each day's counts come from
    its own deltas; the running number of present rows is the base count plus the running net
    insertions.  A day without any effective change counts no keys.
    """
    before = F.col("before.present_before")
    after = F.col("after.present_after")
    same = F.col("before.values_before").eqNullSafe(F.col("after.values_after"))
    per_day = deltas.groupBy(day_col).agg(
        F.count_if(~before & after).alias("inserted"),
        F.count_if(before & ~after).alias("removed"),
        F.count_if(before & after & ~same).alias("modified"),
    )
    per_day = days.join(per_day, day_col, "left").na.fill(0, ["inserted", "removed", "modified"])
    # One row per day reaches this window, so ordering all of them in one task is cheap.
    running = Window.orderBy(day_col).rowsBetween(Window.unboundedPreceding, 0)
    counted = per_day.withColumn("_net", F.sum(F.col("inserted") - F.col("removed")).over(running))
    base_rows = base.select(F.count("*")).scalar()
    return counted.select(
        F.col(day_col).alias("day"),
        (base_rows + F.col("_net")).alias("present"),
        "inserted",
        "removed",
        "modified",
    )


def versions(base: DataFrame, replayed: DataFrame, key: str = "name", value_cols: tuple[str, ...] = ("age", "city")) -> DataFrame:
    """Every state that a row had: key, values, from_change, from_time and to_change.

    A change that leaves presence and values as they were neither ends a version nor starts one.
    Base rows have no from_change, present versions no to_change.
    """
    same = F.col("values_before").eqNullSafe(F.col("values_after"))
    edges = replayed.where((F.col("present_before") != F.col("present_after")) | (F.col("present_after") & ~same))
    # The next edge is the last one before in descending order; chunks keep a hot key in many tasks.
    back = edges.withColumn("_back", -F.col("change_id"))
    back = back.withColumn("_chunk", F.col("_back") - F.pmod(F.col("_back"), F.lit(CHUNK_IDS)))
    ended = last_before(back, [key], ["_back"], ["_chunk"], F.col("change_id"), "to_change")
    values = [F.col("values_after")[c].alias(c) for c in value_cols]
    changed = ended.where("present_after").select(
        key, *values, F.col("change_id").alias("from_change"), F.col("changed_at").alias("from_time"), "to_change"
    )
    first = edges.groupBy(key).agg(F.min("change_id").alias("to_change"))
    nothing = [F.lit(None).cast(changed.schema[c].dataType).alias(c) for c in ("from_change", "from_time")]
    return base.join(first, key, "left").select(key, *value_cols, *nothing, "to_change").unionByName(changed)


def forgotten(replayed: DataFrame, key: str = "name") -> DataFrame:
    """Keys whose row a delete removed and that are absent in the end, with that last delete's ``change_id``."""
    removed = F.when(F.col("effective") & (F.col("op_n") == "delete"), F.col("change_id"))
    last = replayed.groupBy(key).agg(F.max(removed).alias("removed_by"), F.max_by("present_after", "change_id").alias("present"))
    return last.where(F.col("removed_by").isNotNull() & ~F.col("present")).select(key, "removed_by")
