"""Joins that deal the rows of large keys out over several tasks."""

import pytest
from pyspark.sql import functions as F

from laneway.llm.cluster import split_join


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("counted", [False, True])
def test_large_keys_keep_every_row_once(spark, how, counted):
    rows = [(1, i) for i in range(50)] + [(2, 50), (3, 51), (3, 51), (4, None), (None, 52)]
    few = {1: "a", 3: "c", 4: "d", 9: "z"}
    left = spark.createDataFrame(rows, "key long, id long")
    right = spark.createDataFrame(list(few.items()), "key long, name string")
    # Counts may be known for the keys of the small table only.
    counts = left.groupBy("key").agg(F.count("*").alias("n")).where("key <> 2") if counted else None
    found = split_join(left, right, "key", by="id", size=8, counts=counts, how=how).select("key", "id", "name").collect()
    expected = [(k, i, few.get(k)) for k, i in rows if how == "left" or k in few]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
