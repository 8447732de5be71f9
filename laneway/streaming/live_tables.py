"""Small keyed tables that a stream keeps current: the latest reading per sensor, people per city.

Both write values that do not depend on what an interrupted batch had already written, so a
replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from laneway.functions.measures import rounded_mean
from laneway.operators.readings import classify
from laneway.sources.keyed_table import KeyedTable, Layout
from laneway.streaming.runner import with_trigger

LATEST_SCHEMA = T.StructType(
    [
        T.StructField("msg_key", T.StringType(), nullable=False),
        T.StructField("measurement_time", T.LongType()),
        T.StructField("number_of_vehicles", T.IntegerType()),
        T.StructField("arrival_time", T.TimestampType()),
        T.StructField("topic", T.StringType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("record_offset", T.LongType()),
    ]
)
# What makes a reading later than another one of its sensor, most important first.
RECENCY = ("measurement_time", "arrival_time", "topic", "topic_partition", "record_offset")


def latest_readings_table(spark: SparkSession, name: str, buckets: int = 16) -> KeyedTable:
    """The table of latest readings; about a million sensors a bucket keep its upserts small."""
    return KeyedTable.create(spark, name, LATEST_SCHEMA, ["msg_key"], Layout("hash", ("msg_key",), buckets))


def latest_per_sensor(readings: DataFrame) -> DataFrame:
    """The latest of each sensor's readings, in the columns of the table."""
    row = F.struct(*[F.col(c) for c in LATEST_SCHEMA.fieldNames()[1:]])
    latest = readings.groupBy("msg_key").agg(F.max_by(row, F.struct(*RECENCY)).alias("_row"))
    return latest.select("msg_key", "_row.*")


def start_latest_readings(records: DataFrame, table: KeyedTable, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Streams topic records into ``table``.  Records without a sensor or a valid payload take no part."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        readings = classify(batch).where(F.col("reason").isNull() & F.col("msg_key").isNotNull())
        offered = latest_per_sensor(readings)
        table.put(latest_per_sensor(offered.unionByName(table.lookup_frame(offered))))

    writer = records.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()


class CityCounts:
    """People and their mean age per city, from a people table that changes.

    A companion table holds the counts per partition of the people table and city.  A refresh
    counts the touched partitions anew and adds up the cities found in them, so it never reads
    the rest of the people.  Cities that left a partition stay there with zero people, which lets a
    refresh that was cut short find them again.
    """

    def __init__(self, spark: SparkSession, people: KeyedTable, name: str):
        self.people = people
        city = T.StructField("city", T.StringType())
        number = [T.StructField(c, T.LongType()) for c in ("people", "ages", "total_age")]
        self.parts = KeyedTable.create(
            spark,
            f"{name}_parts",
            T.StructType([T.StructField("part", T.IntegerType(), nullable=False), city, *number]),
            ["part", "city"],
            Layout("hash", ("part",), buckets=16),
        )
        self.table = KeyedTable.create(
            spark, name, T.StructType([city, number[0], T.StructField("avg_age", T.DoubleType())]), ["city"]
        )

    def refresh(self, names: DataFrame) -> None:
        """Brings the cities level with the people table after the rows of ``names`` changed."""
        place = self.people.layout.expressions(self.people.schema())["_layout"]
        touched = names.select(place.alias("part")).distinct().persist()
        stored = self.people.spark.table(self.people.name).withColumnRenamed("_layout", "part")
        counted = stored.join(touched, "part", "left_semi").groupBy("part", "city").agg(
            F.count("*").alias("people"), F.count("age").alias("ages"), F.sum("age").alias("total_age")
        )
        before = self.parts.lookup_frame(touched, by=["part"])
        gone = before.select("part", "city", *[F.lit(0).cast("long").alias(c) for c in ("people", "ages", "total_age")])
        both = counted.unionByName(gone).groupBy("part", "city").agg(
            *[F.sum(c).alias(c) for c in ("people", "ages", "total_age")]
        )
        self.parts.put(both)
        cities = self.parts.lookup_frame(touched, by=["part"]).select("city").distinct()
        wanted = cities.withColumnRenamed("city", "_city")
        parts = self.parts.scan().join(wanted, F.col("city").eqNullSafe(F.col("_city")), "left_semi")
        totals = parts.groupBy("city").agg(*[F.sum(c).alias(c) for c in ("people", "ages", "total_age")])
        current = totals.where("people > 0").select("city", "people", rounded_mean("total_age", "ages").alias("avg_age"))
        self.table.replace(cities, current)
        touched.unpersist()
