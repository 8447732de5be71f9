"""Running the package's Python functions in executors that may not have it installed."""

from __future__ import annotations

import tempfile
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

import laneway

_shared: set[str] = set()


def share_package(spark: SparkSession) -> None:
    """Sends this package's source to the executors, once for each Spark application."""
    context = spark.sparkContext
    if context.applicationId in _shared:
        return
    root = Path(laneway.__file__).parent
    archive = Path(tempfile.mkdtemp(prefix="laneway-")) / "laneway.zip"
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as out:
        for source in sorted(root.rglob("*.py")):
            out.write(source, Path("laneway") / source.relative_to(root))
    context.addPyFile(str(archive))
    _shared.add(context.applicationId)


def map_batches(
    rows: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str | StructType
) -> DataFrame:
    """``mapInArrow`` for functions that use this package."""
    share_package(rows.sparkSession)
    return rows.mapInArrow(function, schema)


def spread_join(rows: DataFrame, few: DataFrame, key: str, by: str, ways: int = 16) -> DataFrame:
    """Inner join with a table of one or a few rows per key, where some keys may hold most of ``rows``.

    Rows of one key are dealt out over ``ways`` tasks by a hash of the column ``by``; each row of
    ``few`` goes to all of them.
    """
    dealt = rows.withColumn("_way", F.pmod(F.xxhash64(by), F.lit(ways)))
    copied = few.withColumn("_way", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(ways - 1).cast("long"))))
    return dealt.join(copied, [key, "_way"]).drop("_way")


def split_join(
    rows: DataFrame, few: DataFrame, key: str, by: str, size: int = 1 << 16, counts: DataFrame | None = None, how: str = "inner"
) -> DataFrame:
    """Join with a table of at most one row per key, where only keys with over ``size`` rows are dealt out.

    Like ``spread_join``, but rows of ``few`` are copied only for such keys, of which there is at
    most one for ``size`` rows.  ``rows`` should be stored, as it is read twice, unless ``counts``
    gives each key's number of rows, n.
    """
    if counts is None:
        counts = rows.groupBy(key).agg(F.count("*").alias("n"))
    large = F.broadcast(counts.select(key, F.ceil(F.col("n") / size).alias("_ways")).where("_ways > 1"))
    ways = F.coalesce("_ways", F.lit(1).cast("long"))
    dealt = rows.join(large, key, "left").withColumn("_way", F.pmod(F.xxhash64(by), ways)).drop("_ways")
    copied = few.join(large, key, "left").withColumn("_way", F.explode(F.sequence(F.lit(0).cast("long"), ways - 1)))
    return dealt.join(copied.drop("_ways"), [key, "_way"], how).drop("_way")
