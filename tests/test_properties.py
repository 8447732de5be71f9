"""Random mutation sequences against a dictionary model of the keyed table."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from laneway.session import run_database
from laneway.sources.keyed_table import KeyedTable, Layout

SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType(), nullable=False),
        T.StructField("age", T.IntegerType()),
        T.StructField("city", T.StringType()),
    ]
)
ROWS = "name string, age int, city string"
# Made-up keys, differing by case and spaces, and values with NULLs.
NAMES = st.sampled_from(["a", "A", "a ", "b", "c", "ë", "d"])
ROW = st.tuples(NAMES, st.one_of(st.none(), st.integers(0, 99)), st.one_of(st.none(), st.sampled_from(["x", "y"])))
STEP = st.tuples(st.sampled_from(["insert_ignore", "upsert", "update", "delete"]), st.lists(ROW, max_size=4, unique_by=lambda r: r[0]))


def apply_model(state, op, rows):
    for name, age, city in rows:
        if op == "insert_ignore" and name not in state:
            state[name] = (age, city)
        elif op == "upsert":
            state[name] = (age, city)
        elif op == "update" and name in state:
            state[name] = (age, city)
        elif op == "delete":
            state.pop(name, None)


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(steps=st.lists(STEP, min_size=1, max_size=4), layout=st.sampled_from(["hash", "range"]))
def test_random_mutations_match_model(spark, steps, layout):
    db = run_database(spark, "prop")
    splits = ("b",) if layout == "range" else ()
    table = KeyedTable.create(spark, f"{db}.t", SCHEMA, ["name"], Layout(layout, ("name",), buckets=3, splits=splits))
    state = {}
    for op, rows in steps:
        df = spark.createDataFrame(rows, ROWS)
        if op == "insert_ignore":
            table.insert_ignore(df)
        elif op == "upsert":
            table.upsert(df)
        elif op == "update":
            table.update(df, on_missing="ignore")
        else:
            table.delete(df.select("name"), on_missing="ignore")
        apply_model(state, op, rows)
    assert {r.name: (r.age, r.city) for r in table.scan().collect()} == state


def test_upsert_paths_agree_and_are_idempotent(spark):
    db = run_database(spark, "prop")
    base = [("a", 1, "x"), ("b", 2, None), ("c", 3, "y")]
    change = [("b", 20, "y"), ("d", None, "x")]
    results = []
    for how in ("upsert", "append", "insert_select"):
        table = KeyedTable.create(spark, f"{db}.{how}", SCHEMA, ["name"], Layout("hash", ("name",)))
        table.insert(spark.createDataFrame(base, ROWS))
        df = spark.createDataFrame(change, ROWS)
        for _ in range(2):
            if how == "upsert":
                table.upsert(df)
            elif how == "append":
                table.write(df.select("city", "age", "name"), mode="append")
            else:
                df.createOrReplaceTempView("prop_changes")
                table.insert_select("SELECT name AS n, age AS a, city AS c FROM prop_changes")
        results.append(sorted(tuple(r) for r in table.scan().collect()))
    assert results[0] == results[1] == results[2]
    assert results[0] == [("a", 1, "x"), ("b", 20, "y"), ("c", 3, "y"), ("d", None, "x")]
