"""Window summaries of readings: sliding, tumbling, multi-resolution, gap-filled, top-k.

Windows are half-open ``[e - window_ms, e)`` on an epoch-millisecond column and are keyed by
their end ``e``, a multiple of the slide.  Instead of copying every reading into each of its
``window_ms / slide_ms`` windows, readings are first reduced to *panes* (the greatest common
divisor of window and slide): one partial aggregate per pane, combined map-side before the
shuffle, so a hot sensor or a burst in one pane costs one row per task.  Panes are then copied
to the windows that contain them and merged.  Count, sum, min and max merge exactly, so the
result equals aggregating the raw readings window by window.
"""

from __future__ import annotations

from math import gcd

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laneway.functions.measures import floor_to, rounded_mean
from laneway.session import work_dir

MEASURES = ["avg_num_veh", "min_num_veh", "max_num_veh", "first_meas_time", "last_meas_time"]
PANE_COLS = ["n", "total", "lo", "hi", "t_first", "t_last"]
#: Window ends that are put together in one place, at least as many as a pane has windows.
ENDS_PER_BLOCK = 720


def pane_measures(
    readings: DataFrame,
    pane_ms: int,
    group_cols: tuple[str, ...] = (),
    time_col: str = "measurement_time",
    value_col: str = "number_of_vehicles",
    place_col: str | None = None,
) -> DataFrame:
    """Partial aggregates per ``(group_cols, pane_start)``.

    Panes are placed by ``place_col`` (default ``time_col``); ``t_first`` and ``t_last`` are
    always the least and greatest ``time_col``.
    """
    t = F.col(time_col)
    v = F.col(value_col)
    place = F.col(place_col or time_col)
    return readings.groupBy(*group_cols, floor_to(place, pane_ms).alias("pane_start")).agg(
        F.count(v).alias("n"),
        F.sum(v).alias("total"),
        F.min(v).alias("lo"),
        F.max(v).alias("hi"),
        F.min(t).alias("t_first"),
        F.max(t).alias("t_last"),
    )


def merge_panes(panes: DataFrame, keys: list[str], flag: str | None = None) -> DataFrame:
    """Combine partial aggregates that share ``keys``; ``flag`` is true where it is for any of them."""
    return panes.groupBy(*keys).agg(
        F.sum("n").alias("n"),
        F.sum("total").alias("total"),
        F.min("lo").alias("lo"),
        F.max("hi").alias("hi"),
        F.min("t_first").alias("t_first"),
        F.max("t_last").alias("t_last"),
        *([F.bool_or(flag).alias(flag)] if flag else []),
    )


def panes_to_windows(
    panes: DataFrame, window_ms: int, slide_ms: int, group_cols: tuple[str, ...] = (), flag: str | None = None
) -> DataFrame:
    """Windows ``(group_cols, as_of_time)`` with merged partial aggregates, from panes.

    A pane starting at ``p`` lies in every window whose end is a multiple of ``slide_ms`` in
    ``(p, p + window_ms]``.  Panes are shuffled to the stretch of time that their windows end in,
    and copied to those windows only there, so the copies never cross the network.
    """
    p = F.col("pane_start")
    if window_ms == slide_ms:
        return merge_panes(panes.withColumn("as_of_time", p + F.lit(window_ms)), [*group_cols, "as_of_time"], flag)
    span = slide_ms * max(ENDS_PER_BLOCK, -(-window_ms // slide_ms))
    first = floor_to(p, slide_ms) + F.lit(slide_ms)
    last = floor_to(p + F.lit(window_ms), slide_ms)
    block = F.col("_block")
    blocks = F.sequence(floor_to(first, span), floor_to(last, span), F.lit(span).cast("bigint"))
    placed = panes.withColumn("_block", F.explode(blocks)).repartition(*group_cols, "_block")
    ends = F.sequence(F.greatest(first, block), F.least(last, block + (span - slide_ms)), F.lit(slide_ms).cast("bigint"))
    copied = placed.withColumn("as_of_time", F.explode(ends))
    return merge_panes(copied, [*group_cols, "_block", "as_of_time"], flag).drop("_block")


def windows_with(panes: DataFrame, window_ms: int, slide_ms: int, group_cols: tuple[str, ...] = ()) -> DataFrame:
    """The distinct windows ``(group_cols, as_of_time)`` that hold any of the panes."""
    p = F.col("pane_start")
    ends = F.sequence(floor_to(p, slide_ms) + slide_ms, floor_to(p + window_ms, slide_ms), F.lit(slide_ms).cast("bigint"))
    return panes.select(*group_cols, F.explode(ends).alias("as_of_time")).distinct()


def panes_of(windows: DataFrame, window_ms: int, pane_ms: int, group_cols: tuple[str, ...] = ()) -> DataFrame:
    """The distinct panes ``(group_cols, pane_start)`` that windows consist of."""
    e = F.col("as_of_time")
    starts = F.sequence(e - window_ms, e - pane_ms, F.lit(pane_ms).cast("bigint"))
    return windows.select(*group_cols, F.explode(starts).alias("pane_start")).distinct()


def finish(windows: DataFrame, group_cols: tuple[str, ...] = (), key: str = "as_of_time") -> DataFrame:
    """Turn merged partial aggregates into the five reported measures (plus ``readings``)."""
    return windows.select(
        *group_cols,
        F.col(key),
        F.col("n").alias("readings"),
        rounded_mean("total", "n").alias("avg_num_veh"),
        F.col("lo").alias("min_num_veh"),
        F.col("hi").alias("max_num_veh"),
        F.col("t_first").alias("first_meas_time"),
        F.col("t_last").alias("last_meas_time"),
    )


def rolling_measures(
    readings: DataFrame,
    window_ms: int = 60_000,
    slide_ms: int = 5_000,
    group_cols: tuple[str, ...] = (),
    time_col: str = "measurement_time",
    value_col: str = "number_of_vehicles",
    place_col: str | None = None,
) -> DataFrame:
    """Per window end: ``readings`` and the five measures, for windows holding a reading.

    Windows are placed by ``place_col`` (default ``time_col``, i.e. event time).
    """
    if window_ms <= 0 or slide_ms <= 0:
        raise ValueError("window and slide must be positive")
    pane_ms = gcd(window_ms, slide_ms)
    panes = pane_measures(readings, pane_ms, group_cols, time_col, value_col, place_col)
    return finish(panes_to_windows(panes, window_ms, slide_ms, group_cols), group_cols)


def tumbling_measures(
    readings: DataFrame,
    size_ms: int,
    group_cols: tuple[str, ...] = (),
    time_col: str = "measurement_time",
    value_col: str = "number_of_vehicles",
) -> DataFrame:
    """Per tumbling interval: ``window_start`` plus ``readings`` and the five measures."""
    panes = pane_measures(readings, size_ms, group_cols, time_col, value_col)
    return finish(panes, group_cols, key="pane_start").withColumnRenamed("pane_start", "window_start")


def multi_resolution_measures(
    readings: DataFrame,
    resolutions: list[tuple[int, int]],
    group_cols: tuple[str, ...] = (),
    time_col: str = "measurement_time",
    value_col: str = "number_of_vehicles",
) -> DataFrame:
    """Rolling measures at several (window_ms, slide_ms) in one job, tagged with ``window_ms``.

    Readings are reduced once to the finest common pane; each resolution rolls those panes up.
    The base aggregation appears once in the plan, so its shuffle is computed once and reused.
    """
    base_ms = 0
    for window_ms, slide_ms in resolutions:
        base_ms = gcd(base_ms, gcd(window_ms, slide_ms))
    base = pane_measures(readings, base_ms, group_cols, time_col, value_col)
    parts = []
    for window_ms, slide_ms in resolutions:
        pane_ms = gcd(window_ms, slide_ms)
        panes = base
        if pane_ms != base_ms:
            panes = merge_panes(
                base.withColumn("pane_start", floor_to(F.col("pane_start"), pane_ms)),
                [*group_cols, "pane_start"],
            )
        windows = finish(panes_to_windows(panes, window_ms, slide_ms, group_cols), group_cols)
        parts.append(windows.withColumn("window_ms", F.lit(window_ms).cast("bigint")))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def fill_empty_windows(
    windows: DataFrame, lo: int, hi: int, slide_ms: int = 5_000, key: str = "as_of_time"
) -> DataFrame:
    """One row per tick ``lo, lo + slide, ..., hi``; ticks without a window get NULL measures.

    The tick series is generated by ``spark.range`` across the cluster, not on the driver.
    """
    spark = windows.sparkSession
    ticks = spark.range(lo, hi + 1, slide_ms).select(F.col("id").alias(key))
    measures = windows.select(key, *MEASURES).where(F.col(key).between(lo, hi))
    return ticks.join(measures, key, "left")


def top_windows(windows: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` windows with the highest mean, ties to the earlier end, ranked 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k merged once, so only ``k`` rows per
    partition ever reach the final step.
    """
    order = [F.col("avg_num_veh").desc_nulls_last(), F.col("as_of_time").asc()]
    best = windows.where(F.col("avg_num_veh").isNotNull()).orderBy(*order).limit(k)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def drop_late_readings(
    readings: DataFrame,
    order_cols: list[str],
    allowed_lateness_ms: int = 60_000,
    time_col: str = "measurement_time",
    chunks: int | None = None,
) -> DataFrame:
    """Drop readings more than ``allowed_lateness_ms`` behind the running event-time high mark.

    The high mark of a reading is the greatest ``time_col`` among readings strictly before it in
    ``order_cols`` (a total order).  A global running maximum over one ordered partition would
    put the whole input in one task, so this is a two-level prefix scan: a range shuffle splits
    the ordered input into balanced chunks; each chunk's maximum is computed; a prefix over the
    (few) chunk maxima gives each chunk's carried-in mark; and a running maximum within each
    chunk finishes the job.  The chunked input is checkpointed once (to the shared checkpoint
    folder), so every branch sees the same chunk numbers even if the range shuffle is re-read
    with different partition coalescing or recomputed after a lost executor.
    """
    spark = readings.sparkSession
    work_dir(spark)
    n_chunks = chunks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        readings.repartitionByRange(n_chunks, *order_cols)
        .withColumn("_chunk", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    t = F.col(time_col)
    chunk_max = ranged.groupBy("_chunk").agg(F.max(t).alias("_chunk_max"))
    carried = chunk_max.select(
        "_chunk",
        F.max("_chunk_max")
        .over(Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_carried"),
    )
    within = Window.partitionBy("_chunk").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    marked = ranged.withColumn("_local", F.max(t).over(within)).join(
        F.broadcast(carried), "_chunk", "left"
    )
    mark = F.greatest(F.col("_local"), F.col("_carried"))
    kept = marked.where(mark.isNull() | (t >= mark - F.lit(allowed_lateness_ms)))
    return kept.drop("_chunk", "_local", "_carried")


def summary_measures(
    readings: DataFrame,
    group_cols: tuple[str, ...] = (),
    time_col: str = "measurement_time",
    value_col: str = "number_of_vehicles",
) -> DataFrame:
    """``readings`` and the five measures per group, or over everything when ungrouped.

    Ungrouped, an empty input still gives one row, with NULL measures and ``readings`` 0.
    """
    t = F.col(time_col)
    v = F.col(value_col)
    totals = readings.groupBy(*group_cols).agg(
        F.count(v).alias("n"),
        F.sum(v).alias("total"),
        F.min(v).alias("lo"),
        F.max(v).alias("hi"),
        F.min(t).alias("t_first"),
        F.max(t).alias("t_last"),
    )
    return totals.select(
        *group_cols,
        F.col("n").alias("readings"),
        rounded_mean("total", "n").alias("avg_num_veh"),
        F.col("lo").alias("min_num_veh"),
        F.col("hi").alias("max_num_veh"),
        F.col("t_first").alias("first_meas_time"),
        F.col("t_last").alias("last_meas_time"),
    )


def revised_windows(readings: DataFrame, window_ms: int = 60_000, slide_ms: int = 5_000) -> DataFrame:
    """Each window's mean as known at its end, and with the readings that arrived later.

    One reading may be late for its first windows and in time for the rest.  Panes are therefore
    kept apart by the first window end that a reading had arrived before, at most one more than a
    pane has windows.  Needs measurement_time, arrival_ms and number_of_vehicles.
    """
    start = floor_to(F.col("measurement_time"), slide_ms)
    known = F.greatest(floor_to(F.col("arrival_ms"), slide_ms), start) + slide_ms
    panes = readings.groupBy(
        start.alias("pane_start"), F.least(known, start + window_ms + slide_ms).alias("known")
    ).agg(F.count("*").alias("n"), F.sum("number_of_vehicles").alias("total"))
    ends = F.sequence(F.col("pane_start") + slide_ms, F.col("pane_start") + window_ms, F.lit(slide_ms).cast("bigint"))
    in_time = F.col("as_of_time") >= F.col("known")
    windows = panes.withColumn("as_of_time", F.explode(ends)).groupBy("as_of_time").agg(
        F.sum("n").alias("readings"), F.sum("total").alias("total"),
        F.coalesce(F.sum(F.when(in_time, F.col("n"))), F.lit(0)).alias("early"), F.sum(F.when(in_time, F.col("total"))).alias("early_total"),
    )
    return windows.select(
        "as_of_time", "readings", (F.col("readings") - F.col("early")).alias("late_readings"),
        rounded_mean("early_total", "early").alias("published_avg"), rounded_mean("total", "readings").alias("final_avg"),
    )
