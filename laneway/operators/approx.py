"""Sketch-based summaries that stay cheap at high volume.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles the Greenwald-Khanna
style digest of ``percentile_approx``; both are mergeable aggregates with map-side combine.
Heavy hitters need no sketch here: per-key counts combine map-side into one row per key and
task, so an exact count costs one pass and a small shuffle, and its error (zero) is within any
stated bound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laneway.functions.measures import floor_to

# Relative standard deviation of the distinct-count sketch: 1%, so a 5% bound is 5 sigma.
DISTINCT_RSD = 0.01
# Quantile digest accuracy: rank error at most n / 10000.
QUANTILE_ACCURACY = 10_000


def distinct_per_bucket(df: DataFrame, bucket: Column, value: str, name: str, bucket_name: str) -> DataFrame:
    """Estimated distinct non-NULL ``value`` per bucket; buckets with only NULLs are left out."""
    present = df.where(F.col(value).isNotNull())
    return present.groupBy(bucket.alias(bucket_name)).agg(
        F.approx_count_distinct(value, DISTINCT_RSD).alias(name)
    )


def hourly_quantiles(readings: DataFrame) -> DataFrame:
    """Per hour of measurement time: exact count and approximate median and 95th percentile."""
    hour = floor_to(F.col("measurement_time"), 3_600_000).alias("hour_start")
    q = F.percentile_approx("number_of_vehicles", [0.5, 0.95], QUANTILE_ACCURACY)
    return readings.groupBy(hour).agg(F.count("*").alias("readings"), q.alias("_q")).select(
        "hour_start",
        "readings",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p95"),
    )


def heavy_hitters(df: DataFrame, key: str, share: float = 0.01) -> DataFrame:
    """Keys holding at least ``share`` of the non-NULL-key rows, with their counts."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("approx_records"))
    total = counts.agg(F.sum("approx_records")).scalar()
    return counts.where(F.col("approx_records") >= total * F.lit(share))
