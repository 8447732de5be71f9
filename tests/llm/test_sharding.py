"""Hilbert order and shards.  All rows are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from laneway.llm import sharding
from laneway.session import new_run_dir


@pytest.mark.parametrize("dimensions, bits", [(1, 3), (2, 4), (3, 2), (4, 2)])
def test_curve_visits_each_cell_by_single_steps(spark, dimensions, bits):
    names = [f"d{k}" for k in range(dimensions)]
    cells = spark.range(2 ** (bits * dimensions)).select(
        *(F.shiftright("id", bits * k).bitwiseAND(2**bits - 1).cast("int").alias(name) for k, name in enumerate(names))
    )
    rows = cells.withColumn("place", sharding.hilbert_index(F.array(*names), dimensions, bits)).orderBy("place").collect()
    assert [row.place for row in rows] == list(range(len(rows)))
    assert all(sum(abs(x - y) for x, y in zip(a[:-1], b[:-1])) == 1 for a, b in zip(rows, rows[1:]))


def made_up(k):
    text = None if k % 50 == 0 else "" if k % 50 == 1 else "copied text" if k % 3 == 0 else f"text {k} é"
    pick = random.Random(k)
    return k, text, pick.choice([None, "de", "en", "fr"]), f"site{pick.randrange(20)}", pick.randrange(3000), "clash"


@pytest.mark.parametrize("rows", [0, 5, 1003])
def test_shards_hold_all_rows_in_equal_numbers(spark, rows):
    docs = spark.createDataFrame(map(made_up, range(rows)), "doc_id long, text string, lang string, source string, n_chars long, Slot string")
    shards = 8
    found = sharding.write_shards(docs, new_run_dir(spark, "shards"), shards, ["lang", "source", "n_chars"]).collect()
    assert sorted((r.doc_id, r.text, r.lang, r.source, r.n_chars) for r in found) == [made_up(k)[:5] for k in range(rows)]
    slots = [sorted(r.slot for r in found if r.shard == shard) for shard in range(shards)]
    assert all(listed == list(range(len(listed))) for listed in slots)
    assert max(map(len, slots)) - min(map(len, slots)) <= 1


def test_filters_on_any_dimension_skip_shards(spark):
    docs = spark.createDataFrame(map(made_up, range(4000)), "doc_id long, text string, lang string, source string, n_chars long, x string")
    written = sharding.write_shards(docs, new_run_dir(spark, "shards"), 64, ["lang", "source", "n_chars"])
    ranges = written.groupBy("shard").agg(*(f(name).alias(f"{f.__name__}_{name}") for name in ("lang", "source", "n_chars") for f in (F.min, F.max)))
    for name, value in (("lang", "de"), ("source", "site12"), ("n_chars", 700)):
        assert ranges.where(F.lit(value).between(F.col(f"min_{name}"), F.col(f"max_{name}"))).count() <= 32
