"""Connected components of large link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laneway.llm.cluster import split_join
from laneway.session import remove_own_path


def components(links: DataFrame, folder: str) -> DataFrame:
    """The smallest node of each node's component, for the nodes of links (a, b): columns node, label.

    Every step takes the smallest label among a node's neighbours and then that label's own label,
    so labels travel twice as far each time.  Steps are written below ``folder`` and removed.
    """
    spark = links.sparkSession
    links.select(F.col("a").alias("node"), F.col("b").alias("beside")).unionByName(
        links.select(F.col("b").alias("node"), F.col("a").alias("beside"))
    ).write.parquet(f"{folder}/both")
    both = spark.read.parquet(f"{folder}/both")
    labels = both.groupBy("node").agg(F.min("beside").alias("label"))
    labels = labels.withColumn("label", F.least("node", "label"))
    step = 0
    while True:
        labels.write.parquet(f"{folder}/{step}")
        if step:
            remove_own_path(spark, f"{folder}/{step - 1}")
        labels = spark.read.parquet(f"{folder}/{step}")
        if step and labels.where("label <> before").isEmpty():
            return labels.select("node", "label")
        known = labels.select("node", "label")
        offers = split_join(both, known.select(F.col("node").alias("beside"), "label"), "beside", by="node")
        least = offers.groupBy("node").agg(F.min("label").alias("offer"))
        moved = known.join(least, "node").select("node", F.col("label").alias("before"), F.least("label", "offer").alias("via"))
        ahead = known.select(F.col("node").alias("via"), F.col("label"))
        labels = moved.join(ahead, "via").select("node", "before", F.least("via", "label").alias("label"))
        step += 1
