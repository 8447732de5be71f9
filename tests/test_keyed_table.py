"""Keyed-table rules on the customer walkthrough and its edge cases."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import types as T

from laneway.operators.compare import apply_differences, differences
from laneway.session import run_database
from laneway.sources import keyed_table
from laneway.sources.keyed_table import KeyedTable, KeyViolation, Layout

SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType(), nullable=False),
        T.StructField("age", T.IntegerType()),
        T.StructField("city", T.StringType()),
    ]
)
ROWS_SCHEMA = "name string, age int, city string"


def rows(table):
    return sorted(tuple(r) for r in table.scan().collect())


@pytest.fixture()
def walkthrough(spark):
    db = run_database(spark, "test")
    table = KeyedTable.create(spark, f"{db}.customers", SCHEMA, ["name"], Layout("range", ("name",)))
    table.insert(spark.createDataFrame([("name-1", 30, "city-1"), ("name-2", 18, "city-2")], ROWS_SCHEMA))
    assert rows(table) == [("name-1", 30, "city-1"), ("name-2", 18, "city-2")]
    spark.createDataFrame([("name-1", 30, "city-1"), ("name-2", 18, "city-2")], ROWS_SCHEMA).createOrReplaceTempView(
        "customers_input"
    )
    table.delete(spark.sql("select name from customers_input where age > 20"))
    assert rows(table) == [("name-2", 18, "city-2")]
    table.upsert(
        spark.createDataFrame(
            [("name-3", 25, "chicago"), ("name-4", 40, "winnipeg"), ("name-5", 19, "toronto")], ROWS_SCHEMA
        )
    )
    table.update(spark.createDataFrame([("name-5", 25, "chicago")], ROWS_SCHEMA))
    assert rows(table) == [
        ("name-2", 18, "city-2"),
        ("name-3", 25, "chicago"),
        ("name-4", 40, "winnipeg"),
        ("name-5", 25, "chicago"),
    ]
    return table


def test_alter_adds_default_and_nullable(spark, walkthrough):
    walkthrough.add_columns([("column-name", "BIGINT", False, "0"), ("addNullable", "INT", True, None)])
    got = rows(walkthrough)
    assert [r[3:] for r in got] == [(0, None)] * 4
    walkthrough.upsert(spark.createDataFrame([("name-9", 1, "x")], ROWS_SCHEMA))
    assert dict((r[0], r[3:]) for r in rows(walkthrough))["name-9"] == (0, None)


def test_insert_existing_key_fails_unchanged(spark, walkthrough):
    before = rows(walkthrough)
    with pytest.raises(KeyViolation):
        walkthrough.insert(spark.createDataFrame([("name-2", 99, "x")], ROWS_SCHEMA))
    assert rows(walkthrough) == before


def test_insert_ignore_keeps_stored(spark, walkthrough):
    walkthrough.insert_ignore(spark.createDataFrame([("name-2", 99, "x"), ("name-6", 50, "y")], ROWS_SCHEMA))
    got = dict((r[0], r[1:]) for r in rows(walkthrough))
    assert got["name-2"] == (18, "city-2") and got["name-6"] == (50, "y")


def test_upsert_null_overwrites_and_is_idempotent(spark, walkthrough):
    change = spark.createDataFrame([("name-2", 19, None)], ROWS_SCHEMA)
    walkthrough.upsert(change)
    once = rows(walkthrough)
    walkthrough.upsert(change)
    assert rows(walkthrough) == once and len(once) == 4
    assert dict((r[0], r[1:]) for r in once)["name-2"] == (19, None)


def test_null_key_and_repeat_without_order_fail(spark, walkthrough):
    before = rows(walkthrough)
    with pytest.raises(KeyViolation):
        walkthrough.upsert(spark.createDataFrame([(None, 1, "x")], ROWS_SCHEMA))
    with pytest.raises(KeyViolation):
        walkthrough.upsert(spark.createDataFrame([("name-7", 1, "x"), ("name-7", 2, "y")], ROWS_SCHEMA))
    assert rows(walkthrough) == before


def test_repeat_with_order_highest_wins(spark, walkthrough):
    change = spark.createDataFrame([("name-7", 1, "x", 5), ("name-7", 2, "y", 9)], ROWS_SCHEMA + ", seq int")
    walkthrough.upsert(change, order_by="seq")
    assert dict((r[0], r[1:]) for r in rows(walkthrough))["name-7"] == (2, "y")


def test_missing_key_update_and_delete(spark, walkthrough):
    before = rows(walkthrough)
    with pytest.raises(KeyViolation):
        walkthrough.update(spark.createDataFrame([("name-9", 1, "x")], ROWS_SCHEMA))
    with pytest.raises(KeyViolation):
        walkthrough.delete(spark.createDataFrame([("name-9",)], "name string"))
    report = walkthrough.update(spark.createDataFrame([("name-9", 1, "x")], ROWS_SCHEMA), on_missing="ignore")
    assert report.counts == {"key_missing": 1}
    walkthrough.delete(spark.createDataFrame([("name-9",)], "name string"), on_missing="ignore")
    assert rows(walkthrough) == before


def test_partial_update_keeps_other_columns(spark, walkthrough):
    walkthrough.update(spark.createDataFrame([("name-3", 26)], "name string, age int"))
    assert dict((r[0], r[1:]) for r in rows(walkthrough))["name-3"] == (26, "chicago")


def test_delete_every_key_keeps_schema(spark, walkthrough):
    walkthrough.delete(walkthrough.scan().select("name"))
    assert walkthrough.scan().count() == 0
    assert walkthrough.scan().columns == ["name", "age", "city"]


def test_only_touched_partitions_rewritten(spark):
    db = run_database(spark, "test")
    table = KeyedTable.create(spark, f"{db}.hashed", SCHEMA, ["name"], Layout("hash", ("name",), buckets=8))
    table.insert(spark.createDataFrame([(f"n{i}", i, "c") for i in range(200)], ROWS_SCHEMA))
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {table.ident}").where("col_name = 'Location'").first()[1]
    folder = location.removeprefix("file:")

    def files():
        out = {}
        for part in os.listdir(folder):
            if part.startswith("_layout="):
                out[part] = sorted(f for f in os.listdir(os.path.join(folder, part)) if f.endswith(".parquet"))
        return out

    before = files()
    table.upsert(spark.createDataFrame([("n1", 100, "moved")], ROWS_SCHEMA))
    after = files()
    changed = [p for p in before if before[p] != after.get(p)]
    assert len(changed) == 1
    assert table.lookup(["n1", "absent"]).collect()[0].city == "moved"


def test_drop_removes_files(spark, tmp_path):
    db = run_database(spark, "test")
    location = str(tmp_path / "ext")
    table = KeyedTable.create(spark, f"{db}.ext", SCHEMA, ["name"], location=location)
    table.insert(spark.createDataFrame([("a", 1, "x"), ("b", 2, "y")], ROWS_SCHEMA))
    KeyedTable.drop(spark, table.name)
    KeyedTable.drop(spark, table.name)
    leftover = [f for _, _, fs in os.walk(location) for f in fs if f.endswith(".parquet")]
    assert leftover == [] and not KeyedTable.exists(spark, table.name)


def test_sampled_ranges_split_the_keys(spark):
    df = spark.createDataFrame([(f"k{i:05d}", i, "c") for i in range(4000)], ROWS_SCHEMA)
    layout = Layout.ranges_from_sample(df, "name", ranges=4)
    assert len(layout.splits) == 3 and list(layout.splits) == sorted(layout.splits)
    db = run_database(spark, "test")
    table = KeyedTable.create(spark, f"{db}.ranged", SCHEMA, ["name"], layout)
    table.insert(df)
    sizes = [r["count"] for r in spark.table(table.name).groupBy("_layout").count().collect()]
    assert len(sizes) == len(layout.splits) + 1 and sum(sizes) == 4000 and min(sizes) > 500
    assert len(Layout.ranges_from_sample(df.limit(50), "name", ranges=4).splits) == 3


def test_overlapping_writers_lose_no_rows(spark):
    db = run_database(spark, "test")
    tables = [KeyedTable.create(spark, f"{db}.t{k}", SCHEMA, ["name"], Layout("hash", ("name",), buckets=4)) for k in (0, 1)]
    rows = [(f"k{i}", i, "c") for i in range(100)]

    def write(table):
        table.insert(spark.createDataFrame(rows, ROWS_SCHEMA))
        for k in range(3):
            table.upsert(spark.createDataFrame([(f"k{k}", -1, "d")], ROWS_SCHEMA))

    with ThreadPoolExecutor(2) as pool:
        list(pool.map(write, tables))
    assert [table.scan().count() for table in tables] == [100, 100]
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode").lower() == "static"


def test_failed_overwrite_names_the_staged_rows(spark, monkeypatch):
    db = run_database(spark, "test")
    table = KeyedTable.create(spark, f"{db}.kept", SCHEMA, ["name"], Layout("range", ("name",)))
    table.insert(spark.createDataFrame([("a", 1, "x")], ROWS_SCHEMA))

    def lost(*_):
        raise OSError("disk lost")

    monkeypatch.setattr(keyed_table, "_writing_session", lost)
    with pytest.raises(RuntimeError, match="are kept in") as failure:
        table.upsert(spark.createDataFrame([("b", 2, "y")], ROWS_SCHEMA))
    assert spark.read.parquet(str(failure.value).split("kept in ")[1]).count() == 2


def stored_files(table):
    """The files that hold the table's rows."""
    rows = table.spark.table(table.name).select("_metadata.file_path").distinct().collect()
    return {r.file_path for r in rows}


def test_equal_partitions_are_not_rewritten(spark):
    """A made-up copy in which one of 400 rows differs, one is missing and one is too many."""
    table = KeyedTable.create(spark, f"{run_database(spark, 'test')}.copy", SCHEMA, ["name"], Layout("hash", ("name",), 32))
    source = spark.range(400).selectExpr("concat('n', id) as name", "cast(id as int) as age", "if(id % 5 = 0, null, 'x') as city")
    table.insert(source)
    table.delete(source.where("name = 'n7'"))
    table.upsert(source.limit(1).selectExpr("'extra' as name", "1 as age", "null as city"))
    table.upsert(source.where("name = 'n20'").selectExpr("name", "age", "'other' as city"))
    before = stored_files(table)
    found = differences(table, source)
    rows = sorted(map(tuple, found.collect()))
    assert rows == [("delete", "extra", None, None), ("insert", "n7", 7, "x"), ("update", "n20", 20, None)]
    apply_differences(table, spark.createDataFrame(rows, found.schema))
    assert differences(table, source).count() == 0
    folders = {os.path.dirname(path) for path in before}
    assert len({os.path.dirname(path) for path in before - stored_files(table)}) <= 3 < len(folders)


def test_old_periods_go_with_their_files_and_the_rest_stays(spark, tmp_path):
    for location in (None, f"{tmp_path}/table"):
        schema = T.StructType([T.StructField("at", T.LongType(), nullable=False)])
        layout = Layout("hash", ("at",), 4, period_column="at", period_ms=100)
        table = KeyedTable.create(spark, f"{run_database(spark, 'test')}.periods", schema, ["at"], layout, location)
        table.insert(spark.range(-150, 500, 10).selectExpr("id as at"))
        before = stored_files(table)
        assert table.drop_periods(300) > 0
        assert sorted(r.at for r in table.scan().collect()) == list(range(300, 500, 10))
        after = stored_files(table)
        assert after < before
        assert not any(os.path.exists(path.removeprefix("file://").removeprefix("file:")) for path in before - after)
        assert table.drop_periods(300) == 0
