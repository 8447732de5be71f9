"""Batch jobs on the primary-keyed people table and its change log.

Each job builds ``people_table`` (key ``name``) in a database of its own below the shared
working folder, applies a step of the keyed-table walkthrough with change rows taken from
``people_changes``, and returns the table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from laneway.sources.keyed_table import KeyedTable, Layout
from laneway.functions.measures import utc_date
from laneway.operators import changelog
from laneway.operators.compare import apply_differences, differences
from laneway.session import new_run_dir, remove_own_path, run_database
from laneway.sources.topic import read_table

PEOPLE_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType(), nullable=False),
        T.StructField("age", T.IntegerType()),
        T.StructField("city", T.StringType()),
    ]
)
PEOPLE_COLUMNS = PEOPLE_SCHEMA.fieldNames()
MUTATION_OPS = ("insert", "insert_ignore", "upsert", "update", "delete")

COLUMN_ADDITIONS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("data_type", T.StringType()),
        T.StructField("nullable", T.BooleanType()),
        T.StructField("default_value", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

VISIT_COUNT = ("visit_count", "BIGINT", False, "0")
LOYALTY_TIER = ("loyalty_tier", "INT", True, None)


def people(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "people").select(*PEOPLE_COLUMNS)


def changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change log with each change_id once (rows repeated under one id are copies)."""
    return read_table(spark, data_dir, "people_changes").dropDuplicates(["change_id"])


def normalized_op() -> F.Column:
    return F.lower(F.trim(F.col("op")))


def offered(spark: SparkSession, data_dir: str, op: str) -> DataFrame:
    """Change rows requesting ``op`` (trimmed, case-insensitive), as name, age, city, change_id."""
    rows = changes(spark, data_dir).where(normalized_op() == op)
    return rows.select(*PEOPLE_COLUMNS, "change_id")


def new_people_table(spark: SparkSession, layout: Layout | None = None, name: str = "people_table") -> KeyedTable:
    database = run_database(spark)
    return KeyedTable.create(
        spark, f"{database}.{name}", PEOPLE_SCHEMA, ["name"], layout or Layout("range", ("name",))
    )


def loaded_people_table(spark: SparkSession, data_dir: str, layout: Layout | None = None) -> KeyedTable:
    """A new people table loaded with every stored row; by default laid out by name ranges
    whose split points are sampled from the rows."""
    rows = people(spark, data_dir)
    table = new_people_table(spark, layout or Layout.ranges_from_sample(rows, "name"))
    table.insert(rows)
    return table


# --- DuckDB statements of the expected results -------------------------------------------------

_OFFERED_SQL = """
WITH ch AS (SELECT DISTINCT ON (change_id) * FROM people_changes),
offered AS (SELECT name, age, city, change_id FROM ch WHERE lower(trim(op)) = '{op}')
"""

UPSERT_ROWS_SQL = _OFFERED_SQL.format(op="upsert") + """
, win AS (SELECT name, arg_max({'age': age, 'city': city}, change_id) AS w
          FROM (SELECT name, age, city, change_id FROM offered WHERE name IS NOT NULL) GROUP BY name)
SELECT name, w.age AS age, w.city AS city FROM win
UNION ALL
SELECT name, age, city FROM people WHERE name NOT IN (SELECT name FROM win)
"""

INSERT_ROWS_SQL = _OFFERED_SQL.format(op="insert") + """
, win AS (SELECT name, arg_min({'age': age, 'city': city}, change_id) AS w
          FROM offered WHERE name IS NOT NULL GROUP BY name)
SELECT name, age, city FROM people
UNION ALL
SELECT name, w.age, w.city FROM win WHERE name NOT IN (SELECT name FROM people)
"""

INSERT_IGNORE_ROWS_SQL = INSERT_ROWS_SQL.replace("'insert'", "'insert_ignore'")

UPDATE_ROWS_SQL = _OFFERED_SQL.format(op="update") + """
, win AS (SELECT name, arg_max({'age': age, 'city': city}, change_id) AS w
          FROM offered WHERE name IS NOT NULL GROUP BY name)
SELECT p.name, CASE WHEN v.name IS NULL THEN p.age ELSE v.w.age END AS age,
       CASE WHEN v.name IS NULL THEN p.city ELSE v.w.city END AS city
FROM people p LEFT JOIN win v ON p.name = v.name
"""

DELETE_ROWS_SQL = _OFFERED_SQL.format(op="delete") + """
SELECT name, age, city FROM people WHERE name NOT IN (SELECT name FROM offered WHERE name IS NOT NULL)
"""

FILTER_PROJECT_SQL = "SELECT name FROM people WHERE age > 20"

DELETE_KEYS_FROM_QUERY_SQL = """
SELECT name, age, city FROM people
WHERE name NOT IN (SELECT name FROM people_changes WHERE age > 20 AND name IS NOT NULL)
"""

SQL_OVER_VIEW_SQL = "SELECT name FROM people_changes WHERE age > 20"

TABLE_SCAN_SQL = "SELECT name, age, city FROM people"

ADD_COLUMN_DEFAULT_SQL = "SELECT name, age, city, CAST(0 AS BIGINT) AS visit_count FROM people"

ADD_COLUMN_NULLABLE_SQL = "SELECT name, age, city, CAST(NULL AS INTEGER) AS loyalty_tier FROM people"

EXTERNAL_TABLE_SQL = f"SELECT *, CAST(0 AS BIGINT) AS visit_count FROM ({UPSERT_ROWS_SQL})"

UPSERT_AFTER_ADD_COLUMNS_SQL = (
    f"SELECT *, CAST(0 AS BIGINT) AS visit_count, CAST(NULL AS INTEGER) AS loyalty_tier FROM ({UPSERT_ROWS_SQL})"
)

KEY_CONSTRAINTS_SQL = """
WITH ch AS (SELECT DISTINCT ON (change_id) * FROM people_changes),
names AS (
  SELECT name FROM people
  UNION ALL
  SELECT name FROM ch WHERE lower(trim(op)) IN ('insert', 'insert_ignore', 'upsert', 'update')),
counted AS (SELECT name, count(*) AS rows FROM names GROUP BY name)
SELECT name, CASE WHEN name IS NULL THEN 'null_key' ELSE 'repeated_key' END AS violation, rows
FROM counted WHERE name IS NULL OR rows > 1
"""

RANGE_PARTITION_SQL = """
WITH ranged AS (
  SELECT name, 1 + CAST(name >= 'h' AS INTEGER) + CAST(name >= 'p' AS INTEGER) + CAST(name >= 'x' AS INTEGER) AS range_id
  FROM people),
ids AS (SELECT range AS range_id FROM range(1, 5))
SELECT CAST(ids.range_id AS INTEGER) AS range_id, count(ranged.name) AS rows,
       min(ranged.name) AS lowest_name, max(ranged.name) AS highest_name
FROM ids LEFT JOIN ranged USING (range_id) GROUP BY ids.range_id
"""

ROWS_SOURCE_SQL = "SELECT * FROM column_additions"

KEYED_TABLE_WALKTHROUGH_SQL = """
WITH ch AS (SELECT DISTINCT ON (change_id) * FROM people_changes),
dels AS (SELECT name FROM ch WHERE lower(trim(op)) = 'delete' AND name IS NOT NULL),
after_delete AS (SELECT name, age, city FROM people WHERE name NOT IN (SELECT name FROM dels)),
ups AS (SELECT name, arg_max({'age': age, 'city': city}, change_id) AS w
        FROM ch WHERE lower(trim(op)) = 'upsert' AND name IS NOT NULL GROUP BY name),
after_upsert AS (SELECT name, w.age AS age, w.city AS city FROM ups
                 UNION ALL SELECT * FROM after_delete WHERE name NOT IN (SELECT name FROM ups)),
upd AS (SELECT name, arg_max({'age': age, 'city': city}, change_id) AS w
        FROM ch WHERE lower(trim(op)) = 'update' AND name IS NOT NULL GROUP BY name)
SELECT a.name, CASE WHEN u.name IS NULL THEN a.age ELSE u.w.age END AS age,
       CASE WHEN u.name IS NULL THEN a.city ELSE u.w.city END AS city,
       CAST(0 AS BIGINT) AS visit_count, CAST(NULL AS INTEGER) AS loyalty_tier
FROM after_upsert a LEFT JOIN upd u ON a.name = u.name
"""


# --- Jobs ---------------------------------------------------------------------------------------


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store people in a range-laid-out keyed table and read it back, declared columns only."""
    return loaded_people_table(spark, data_dir).scan()


def table_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, drop (rows and files), recreate with the same definition, load again."""
    table = loaded_people_table(spark, data_dir)
    KeyedTable.drop(spark, table.name)
    KeyedTable.drop(spark, table.name)  # dropping a missing table is not an error
    again = KeyedTable.create(spark, table.name, PEOPLE_SCHEMA, ["name"], table.layout)
    again.insert(people(spark, data_dir))
    return again.scan()


def rows_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local records (the column-addition requests, a small metadata table) as a typed relation."""
    records = [tuple(r) for r in read_table(spark, data_dir, "column_additions").select(
        *COLUMN_ADDITIONS_SCHEMA.fieldNames()).collect()]
    return spark.createDataFrame(records, COLUMN_ADDITIONS_SCHEMA)


def sql_over_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same SQL text over a view name bound first to people, then to the change rows."""
    query = "SELECT name FROM customers WHERE age > 20"
    people(spark, data_dir).createOrReplaceTempView("customers")
    spark.sql(query)
    read_table(spark, data_dir, "people_changes").select(*PEOPLE_COLUMNS).createOrReplaceTempView("customers")
    return spark.sql(query)


def external_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """A second SQL name over the stored table that follows later writes and added columns."""
    table = loaded_people_table(spark, data_dir)
    database = table.name.split(".")[0]
    view = f"`{database}`.people_view"
    spark.sql(
        f"CREATE VIEW {view} WITH SCHEMA EVOLUTION AS SELECT * EXCEPT (_layout) FROM {table.ident}"
    )
    table.upsert(offered(spark, data_dir, "upsert"), order_by="change_id", strict=False)
    table.add_columns([VISIT_COUNT])
    return spark.table(f"{database}.people_view")


def range_partition(spark: SparkSession, data_dir: str, splits: tuple[str, ...] = ("h", "p", "x")) -> DataFrame:
    """Store people by byte-ordered ranges of name and report each range's size and bounds."""
    table = loaded_people_table(spark, data_dir, Layout("range", ("name",), splits=splits))
    stored = spark.table(table.name)
    ranges = spark.range(1, len(splits) + 2).select(F.col("id").cast("int").alias("_layout"))
    sizes = stored.groupBy("_layout").agg(
        F.count("*").alias("rows"), F.min("name").alias("lowest_name"), F.max("name").alias("highest_name")
    )
    joined = ranges.join(sizes, "_layout", "left")
    return joined.select(
        F.col("_layout").alias("range_id"),
        F.coalesce(F.col("rows"), F.lit(0)).alias("rows"),
        "lowest_name",
        "highest_name",
    )


def key_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary-key and not-null violations among rows offered for loading, before any merge."""
    loading = changes(spark, data_dir).where(normalized_op().isin("insert", "insert_ignore", "upsert", "update"))
    names = people(spark, data_dir).select("name").unionAll(loading.select("name"))
    counted = names.groupBy("name").agg(F.count("*").alias("rows"))
    flagged = counted.where(F.col("name").isNull() | (F.col("rows") > 1))
    return flagged.select(
        "name",
        F.when(F.col("name").isNull(), "null_key").otherwise("repeated_key").alias("violation"),
        "rows",
    )


def insert_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    table = loaded_people_table(spark, data_dir)
    table.insert(offered(spark, data_dir, "insert"), order_by="change_id", strict=False)
    return table.scan()


def insert_ignore_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    table = loaded_people_table(spark, data_dir)
    table.insert_ignore(offered(spark, data_dir, "insert_ignore"), order_by="change_id", strict=False)
    return table.scan()


def upsert_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    table = loaded_people_table(spark, data_dir)
    table.upsert(offered(spark, data_dir, "upsert"), order_by="change_id", strict=False)
    return table.scan()


def update_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    table = loaded_people_table(spark, data_dir)
    table.update(offered(spark, data_dir, "update"), order_by="change_id", on_missing="ignore", strict=False)
    return table.scan()


def delete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    table = loaded_people_table(spark, data_dir)
    table.delete(offered(spark, data_dir, "delete"), on_missing="ignore", strict=False)
    return table.scan()


def append_as_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """An append-mode write that matches columns by name and upserts by key."""
    table = loaded_people_table(spark, data_dir)
    reordered = offered(spark, data_dir, "upsert").select("city", "name", "age", "change_id")
    table.write(reordered, mode="append", order_by="change_id", strict=False)
    return table.scan()


def insert_select_as_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a SQL query's result, matching its columns to the table's by position."""
    table = loaded_people_table(spark, data_dir)
    offered(spark, data_dir, "upsert").createOrReplaceTempView("upsert_changes")
    table.insert_select(
        "SELECT name AS n, age AS a, city AS c, change_id FROM upsert_changes",
        order_by="change_id",
        strict=False,
    )
    return table.scan()


def filter_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys of stored rows matching a predicate (the predicate reaches the Parquet scan)."""
    return people(spark, data_dir).where(F.col("age") > 20).select("name")


def delete_keys_from_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the keys a SQL predicate picks from the change rows, not from the stored table."""
    table = loaded_people_table(spark, data_dir)
    read_table(spark, data_dir, "people_changes").createOrReplaceTempView("change_rows")
    keys = spark.sql("SELECT name FROM change_rows WHERE age > 20")
    table.delete(keys, on_missing="ignore", strict=False)
    return table.scan()


def add_column_default(spark: SparkSession, data_dir: str) -> DataFrame:
    table = loaded_people_table(spark, data_dir)
    table.add_columns([VISIT_COUNT])
    return table.scan()


def add_column_nullable(spark: SparkSession, data_dir: str) -> DataFrame:
    table = loaded_people_table(spark, data_dir)
    table.add_columns([LOYALTY_TIER])
    return table.scan()


def upsert_after_add_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert rows lacking the added columns: matches keep them, new keys take the defaults."""
    table = loaded_people_table(spark, data_dir)
    table.add_columns([VISIT_COUNT, LOYALTY_TIER])
    table.upsert(offered(spark, data_dir, "upsert"), order_by="change_id", strict=False)
    return table.scan()


def keyed_table_walkthrough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create, bulk insert, delete, upsert, update, add columns and read back, each persisted."""
    table = loaded_people_table(spark, data_dir)
    table.delete(offered(spark, data_dir, "delete"), on_missing="ignore", strict=False)
    table.upsert(offered(spark, data_dir, "upsert"), order_by="change_id", strict=False)
    table.update(offered(spark, data_dir, "update"), order_by="change_id", on_missing="ignore", strict=False)
    table.add_columns([VISIT_COUNT, LOYALTY_TIER])
    return spark.sql(f"SELECT * EXCEPT (_layout) FROM {table.ident}")


REOPEN_KEYED_TABLE_SQL = f"""
SELECT *, CAST(0 AS BIGINT) AS visit_count, CASE WHEN name IN (SELECT name FROM people) THEN 1 END AS loyalty_tier
FROM ({UPSERT_ROWS_SQL})
"""


def widened_people_table(spark: SparkSession, data_dir: str, location: str) -> KeyedTable:
    """The people table stored at ``location`` with two added columns, every person in tier 1."""
    rows = people(spark, data_dir)
    layout = Layout.ranges_from_sample(rows, "name")
    table = KeyedTable.create(spark, f"{run_database(spark)}.people_table", PEOPLE_SCHEMA, ["name"], layout, location)
    table.insert(rows)
    table.add_columns([VISIT_COUNT, LOYALTY_TIER])
    table.update(table.scan().select("name", F.lit(1).alias("loyalty_tier")))
    return table


def upsert_reopened_people(spark: SparkSession, data_dir: str, location: str) -> DataFrame:
    """Opens the people table from its location alone, and upserts rows that lack its added columns."""
    table = KeyedTable.open(spark, f"{run_database(spark)}.people_table", location)
    table.upsert(offered(spark, data_dir, "upsert"), order_by="change_id", strict=False)
    return table.scan()


def reopen_keyed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores a widened people table, then changes it through a catalog entry made from its location."""
    location = new_run_dir(spark, "people-stored")
    widened_people_table(spark, data_dir, location)
    return upsert_reopened_people(spark, data_dir, location)


# --- Change-log application ---------------------------------------------------------------------


LATEST_CHANGE_PER_KEY_SQL = """
WITH ch AS (SELECT DISTINCT ON (change_id) * FROM people_changes WHERE name IS NOT NULL)
SELECT change_id, changed_at, op, name, age, city FROM ch
QUALIFY row_number() OVER (PARTITION BY name ORDER BY change_id DESC) = 1
"""


PEOPLE_KEY_VARIANTS_SQL = """
WITH names AS (
  SELECT name, bool_or(stored) AS stored, CAST(count(DISTINCT change_id) AS BIGINT) AS changes
  FROM (SELECT name, true AS stored, NULL AS change_id FROM people
        UNION ALL SELECT name, false, change_id FROM people_changes)
  WHERE name IS NOT NULL GROUP BY name)
SELECT lower(trim(name, ' ')) AS plain_form, name, stored, changes FROM names
QUALIFY count(*) OVER (PARTITION BY lower(trim(name, ' '))) > 1
"""


def people_key_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names, stored or changed, that differ from another one only by case or spaces around them."""
    stored = people(spark, data_dir).select("name", F.lit(True).alias("stored"), F.lit(0).cast("long").alias("changes"))
    changed = changes(spark, data_dir).groupBy("name").agg(F.lit(False).alias("stored"), F.count("*").alias("changes"))
    names = stored.unionByName(changed).where(F.col("name").isNotNull()).groupBy("name").agg(
        F.max("stored").alias("stored"), F.sum("changes").alias("changes")
    )
    names = names.select(F.lower(F.trim("name")).alias("plain_form"), "name", "stored", "changes")
    shared = names.groupBy("plain_form").agg(F.count("*").alias("names")).where("names > 1")
    return names.join(shared, "plain_form", "left_semi")


def _replayed(spark: SparkSession, data_dir: str, until=None, by_day: bool = False):

    log = read_table(spark, data_dir, "people_changes")
    if until is not None:
        log = log.where(F.col("changed_at") <= F.lit(until))
    valid, refused = changelog.normalize(log)
    order = ("change_id",)
    if by_day:
        valid = valid.withColumn("day", utc_date(F.col("changed_at")))
        order = ("day", "change_id")
    base = people(spark, data_dir)
    return base, changelog.replay(base, valid, order_cols=order), refused


def apply_change_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The people table after the whole change log, applied per name in commit order.

    Refused and ineffective changes are written to a quarantine folder beside the final table.
    """
    base, replayed, refused = _replayed(spark, data_dir)
    target = out_dir or new_run_dir(spark, "people-applied")
    changelog.rejected_changes(replayed, refused).write.mode("overwrite").parquet(f"{target}/rejects")
    changelog.final_table(base, replayed).write.mode("overwrite").parquet(f"{target}/table")
    return spark.read.parquet(f"{target}/table")


def people_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every state that each person's row had, with the changes that began and ended it, written as a table."""
    base, replayed, _ = _replayed(spark, data_dir)
    target = out_dir or new_run_dir(spark, "people-history")
    changelog.versions(base, replayed).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def sync_people_copy(spark: SparkSession, data_dir: str, buckets: int = 64) -> DataFrame:
    """Brings a stored copy of the people before the change log level with the people after it.

    Returns what differed.  The copy is laid out in hash buckets, and equal buckets stay as they are.
    """
    copy = loaded_people_table(spark, data_dir, Layout("hash", ("name",), buckets))
    folder = new_run_dir(spark, "people-differences")
    differences(copy, apply_change_log(spark, data_dir)).write.parquet(folder)
    found = spark.read.parquet(folder)
    apply_differences(copy, found)
    return found


def change_log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes refused (null name, unknown op) or without effect (key exists / key missing)."""
    _, replayed, refused = _replayed(spark, data_dir)
    return changelog.rejected_changes(replayed, refused)


def latest_change_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change log reduced to its most recently committed row per name."""
    log = changes(spark, data_dir).where(F.col("name").isNotNull())
    cols = ["change_id", "changed_at", "op", "age", "city"]
    best = log.groupBy("name").agg(F.max_by(F.struct(*cols), F.col("change_id")).alias("_c"))
    return best.select(
        F.col("_c.change_id"), F.col("_c.changed_at"), F.col("_c.op"), "name", F.col("_c.age"), F.col("_c.city")
    )


def people_as_of(spark: SparkSession, data_dir: str, at=None) -> DataFrame:
    """The people table as it stood at instant ``at`` (default: mid-way through the log)."""
    if at is None:
        bounds = read_table(spark, data_dir, "people_changes").agg(
            F.min(F.unix_micros("changed_at")), F.max(F.unix_micros("changed_at"))
        ).first()
        if bounds[0] is None:
            return people(spark, data_dir)
        at = (bounds[0] + bounds[1]) // 2
        at_col = F.timestamp_micros(F.lit(at))
    else:
        at_col = F.lit(at)
    log = read_table(spark, data_dir, "people_changes").where(F.col("changed_at") <= at_col)
    valid, _ = changelog.normalize(log)
    base = people(spark, data_dir)
    return changelog.final_table(base, changelog.replay(base, valid))


def daily_snapshot_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per UTC day of the log, rows present after it and keys inserted, removed or modified.

    Days apply in date order, changes within a day in commit order; a day whose changes were all
    refused has a row too.  Each day's changed names, with their state before and after the day,
    are written once to a folder partitioned by day.  Any day's snapshot is the base plus the
    deltas up to it, and the counts are read from the same folder.
    """
    base, replayed, _ = _replayed(spark, data_dir, by_day=True)
    target = f"{out_dir or new_run_dir(spark, 'people-daily')}/deltas"
    deltas = changelog.daily_deltas(replayed)
    deltas.write.mode("overwrite").partitionBy("day").parquet(target)
    log = read_table(spark, data_dir, "people_changes").where(F.col("changed_at").isNotNull())
    days = log.select(utc_date(F.col("changed_at")).alias("day")).distinct()
    return changelog.daily_counts(base, spark.read.schema(deltas.schema).parquet(target), days)


# --- Table definition ---------------------------------------------------------------------------

TABLE_CREATE_SQL = """
SELECT * FROM (VALUES ('name', 'string', false, true), ('age', 'int', true, false), ('city', 'string', true, false))
  AS t(column_name, data_type, nullable, is_key)
"""

TABLE_EXISTS_SQL = "SELECT * FROM (VALUES ('before', false), ('after', true)) AS t(stage, table_exists)"

HASH_PARTITION_SQL = """
SELECT name, age, city FROM people WHERE name IN (SELECT name FROM people_changes WHERE name IS NOT NULL)
"""

ADD_COLUMNS_SQL = """
WITH ch AS (SELECT DISTINCT ON (change_id) * FROM people_changes),
ups AS (SELECT name, arg_max({'age': age, 'city': city}, change_id) AS w, count(*) AS visits
        FROM ch WHERE lower(trim(op)) = 'upsert' AND name IS NOT NULL GROUP BY name)
SELECT name, w.age AS age, w.city AS city, visits AS visit_count, CAST(w.age // 20 AS INTEGER) AS loyalty_tier FROM ups
UNION ALL
SELECT name, age, city, CAST(0 AS BIGINT), CAST(NULL AS INTEGER) FROM people WHERE name NOT IN (SELECT name FROM ups)
"""


def table_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a keyed table with the people schema, load it, and describe its columns."""
    table = loaded_people_table(spark, data_dir)
    return table.describe()


def table_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the people table exists before and after it is created and loaded."""
    database = run_database(spark)
    name = f"{database}.people_table"
    before = KeyedTable.exists(spark, name)
    table = KeyedTable.create(spark, name, PEOPLE_SCHEMA, ["name"], Layout("range", ("name",)))
    table.insert(people(spark, data_dir))
    after = KeyedTable.exists(spark, name)
    return spark.createDataFrame([("before", before), ("after", after)], "stage string, table_exists boolean")


def hash_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """People stored in 4 hash buckets on name, probed by the names of the change log."""
    table = loaded_people_table(spark, data_dir, Layout("hash", ("name",), buckets=4))
    names = read_table(spark, data_dir, "people_changes").where(F.col("name").isNotNull()).select("name")
    return table.lookup_frame(names)


def add_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add two columns in one statement, then upsert changes that carry values for them.

    The upserted rows take ``visit_count`` = how many upserts the log holds for the name and
    ``loyalty_tier`` = the new age in whole multiples of 20.
    """
    table = loaded_people_table(spark, data_dir)
    table.add_columns([VISIT_COUNT, LOYALTY_TIER])
    upserts = offered(spark, data_dir, "upsert").where(F.col("name").isNotNull())
    visits = upserts.groupBy("name").agg(F.count("*").alias("visit_count"))
    winners = upserts.groupBy("name").agg(
        F.max_by(F.struct("age", "city"), F.col("change_id")).alias("_w")
    ).join(visits, "name")
    rows = winners.select(
        "name",
        F.col("_w.age").alias("age"),
        F.col("_w.city").alias("city"),
        "visit_count",
        (F.col("_w.age") / 20).cast("int").alias("loyalty_tier"),
    )
    table.upsert(rows)
    return table.scan()


# --- Requested schema changes ---------------------------------------------------------------------


def plan_column_additions(existing: list[str], requests: list[dict]) -> tuple[list[tuple], list[tuple]]:
    """Split schema-change requests, in request order, into (accepted specs, refusals).

    Column names resolve without regard to case, so a name equal to an existing or earlier
    accepted column but for case is refused as ``existing_column``; a NOT NULL column without
    a default is refused as ``missing_default``.
    """
    taken = {c.lower() for c in existing}
    accepted, refused = [], []
    for r in sorted(requests, key=lambda r: r["request_id"]):
        name = r["column_name"]
        if name.lower() in taken:
            refused.append((r["request_id"], name, "existing_column"))
        elif not r["nullable"] and r["default_value"] is None:
            refused.append((r["request_id"], name, "missing_default"))
        else:
            accepted.append((name, r["data_type"], bool(r["nullable"]), r["default_value"]))
            taken.add(name.lower())
    return accepted, refused


def apply_column_additions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the column-addition requests to the stored people table, in request order.

    The requests are a small metadata table read on the driver; every accepted column is added
    with one ``ALTER TABLE`` per request, and refused requests are written with their reason.
    Returns the widened table read back.
    """
    table = loaded_people_table(spark, data_dir)
    requests = [r.asDict() for r in read_table(spark, data_dir, "column_additions").collect()]
    accepted, refused = plan_column_additions(table.columns(), requests)
    for spec in accepted:
        table.add_columns([spec])
    target = out_dir or new_run_dir(spark, "column-additions")
    spark.createDataFrame(refused, "request_id bigint, column_name string, reason string").write.mode(
        "overwrite"
    ).parquet(f"{target}/refused")
    return table.scan()


# --- DuckDB statements of the change-log results ----------------------------------------------

# Per name in commit order: presence before each change is the last presence an earlier change
# set (upsert/insert/insert_ignore: present, delete: absent, update: unchanged), else whether
# the base holds the name; a change is effective by the rules; values come from the last
# effective change that set them, else from the base row.
_REPLAYED_SQL = """
WITH ch AS (SELECT DISTINCT ON (change_id) * FROM people_changes {where}),
v AS (SELECT *, lower(trim(op)) AS o FROM ch
      WHERE name IS NOT NULL AND lower(trim(op)) IN ('insert', 'insert_ignore', 'upsert', 'update', 'delete')),
p1 AS (
  SELECT v.*, b.name IS NOT NULL AS in_base, {{'age': b.age, 'city': b.city}} AS base_values,
    last_value(CASE WHEN o = 'delete' THEN false WHEN o <> 'update' THEN true END IGNORE NULLS)
      OVER (PARTITION BY v.name ORDER BY {order} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_presence
  FROM v LEFT JOIN people b ON v.name = b.name),
p2 AS (SELECT *, coalesce(prev_presence, in_base) AS pb FROM p1),
p3 AS (SELECT *, CASE WHEN o IN ('insert', 'insert_ignore') THEN NOT pb WHEN o = 'upsert' THEN true ELSE pb END AS eff FROM p2),
p4 AS (
  SELECT *, CASE WHEN eff THEN o <> 'delete' ELSE pb END AS pa,
    last_value(CASE WHEN eff AND o <> 'delete' THEN {{'age': age, 'city': city}} END IGNORE NULLS)
      OVER (PARTITION BY name ORDER BY {order} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_values
  FROM p3),
replayed AS (
  SELECT *, coalesce(prev_values, base_values) AS vb,
    CASE WHEN eff AND o <> 'delete' THEN {{'age': age, 'city': city}} ELSE coalesce(prev_values, base_values) END AS va
  FROM p4)
"""

_FINAL_SQL = """
, last AS (SELECT name, arg_max({'pa': pa, 'va': va}, change_id) AS s FROM replayed GROUP BY name)
SELECT name, s.va.age AS age, s.va.city AS city FROM last WHERE s.pa
UNION ALL
SELECT name, age, city FROM people WHERE name NOT IN (SELECT name FROM replayed)
"""

APPLY_CHANGE_LOG_SQL = _REPLAYED_SQL.format(where="", order="change_id") + _FINAL_SQL

STREAM_CHANGE_LOG_UPSERT_SQL = APPLY_CHANGE_LOG_SQL

CHANGE_LOG_REJECTS_SQL = _REPLAYED_SQL.format(where="", order="change_id") + """
SELECT change_id, op, name, CASE WHEN o IN ('insert', 'insert_ignore') THEN 'key_exists' ELSE 'key_missing' END AS reason
FROM replayed WHERE NOT eff
UNION ALL
SELECT change_id, op, name, CASE WHEN name IS NULL THEN 'null_name' ELSE 'unknown_op' END
FROM (SELECT DISTINCT ON (change_id) * FROM people_changes)
WHERE name IS NULL OR lower(trim(op)) IS NULL
   OR lower(trim(op)) NOT IN ('insert', 'insert_ignore', 'upsert', 'update', 'delete')
"""

PEOPLE_HISTORY_SQL = _REPLAYED_SQL.format(where="", order="change_id") + """
, edges AS (SELECT *, lead(change_id) OVER (PARTITION BY name ORDER BY change_id) AS to_change
            FROM replayed WHERE pb <> pa OR (pa AND vb IS DISTINCT FROM va)),
firsts AS (SELECT name, min(change_id) AS to_change FROM edges GROUP BY name)
SELECT name, va.age AS age, va.city AS city, change_id AS from_change, changed_at AS from_time, to_change FROM edges WHERE pa
UNION ALL
SELECT p.name, p.age, p.city, NULL, NULL, f.to_change FROM people p LEFT JOIN firsts f ON p.name = f.name
"""

SYNC_PEOPLE_COPY_SQL = f"""
WITH source AS ({APPLY_CHANGE_LOG_SQL})
SELECT CASE WHEN p.name IS NULL THEN 'insert' WHEN s.name IS NULL THEN 'delete' ELSE 'update' END AS op,
       coalesce(s.name, p.name) AS name, s.age, s.city
FROM source s FULL JOIN people p ON s.name = p.name
WHERE s.name IS NULL OR p.name IS NULL OR s.age IS DISTINCT FROM p.age OR s.city IS DISTINCT FROM p.city
"""

PEOPLE_AS_OF_SQL = _REPLAYED_SQL.format(
    where="""WHERE epoch_us(changed_at) <= (SELECT (epoch_us(min(changed_at)) + epoch_us(max(changed_at))) // 2
                                        FROM people_changes)""",
    order="change_id",
) + _FINAL_SQL

DAILY_SNAPSHOT_COUNTS_SQL = _REPLAYED_SQL.format(where="", order="CAST(changed_at AS DATE), change_id") + """
, per_day AS (
  SELECT name, CAST(changed_at AS DATE) AS day,
         arg_min({'p': pb, 'v': vb}, change_id) AS b, arg_max({'p': pa, 'v': va}, change_id) AS a
  FROM replayed GROUP BY ALL),
counts AS (
  SELECT day, count(*) FILTER (WHERE NOT b.p AND a.p) AS inserted, count(*) FILTER (WHERE b.p AND NOT a.p) AS removed,
         count(*) FILTER (WHERE b.p AND a.p AND b.v IS DISTINCT FROM a.v) AS modified
  FROM per_day GROUP BY day)
SELECT day, CAST((SELECT count(*) FROM people)
                 + sum(coalesce(inserted, 0) - coalesce(removed, 0)) OVER (ORDER BY day) AS BIGINT) AS present,
       coalesce(inserted, 0) AS inserted, coalesce(removed, 0) AS removed, coalesce(modified, 0) AS modified
FROM (SELECT DISTINCT CAST(changed_at AS DATE) AS day FROM people_changes WHERE changed_at IS NOT NULL)
LEFT JOIN counts USING (day)
"""


CHANGE_LOG_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType(), nullable=False),
        T.StructField("changed_at", T.TimestampType()),
        T.StructField("op", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("city", T.StringType()),
    ]
)


def stored_change_log(spark: SparkSession, data_dir: str, changes_per_part: int = 1 << 22) -> KeyedTable:
    """The change log as a table keyed by change, in parts by ``change_id``."""
    layout = Layout("hash", ("change_id",), buckets=1, period_column="change_id", period_ms=changes_per_part)
    log = KeyedTable.create(spark, f"{run_database(spark)}.people_log", CHANGE_LOG_SCHEMA, ["change_id"], layout)
    log.put(changes(spark, data_dir).select(*CHANGE_LOG_SCHEMA.fieldNames()))
    return log


def forget_deleted(base: DataFrame, log: KeyedTable) -> None:
    """Erases from ``log`` what it tells of people whose rows were deleted, but for the deletion.

    Replaying the log on ``base`` gives the same table afterwards.  Parts that hold erased rows are
    written anew and their old files removed.
    """
    valid, _ = changelog.normalize(log.scan())
    gone = changelog.forgotten(changelog.replay(base, valid))
    folder = new_run_dir(log.spark, "forgotten")
    log.scan().join(gone, "name").select("change_id", "changed_at", "op", "removed_by", "name").write.parquet(folder)
    rows = log.spark.read.parquet(folder)
    kept = rows.where("change_id = removed_by").select("change_id", "changed_at", "op", "name")
    log.replace(rows.select("change_id"), kept.withColumns({"age": F.lit(None), "city": F.lit(None)}))
    remove_own_path(log.spark, folder)


def forget_deleted_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change log without what it told about deleted people."""
    log = stored_change_log(spark, data_dir)
    forget_deleted(people(spark, data_dir), log)
    return log.scan()


FORGET_DELETED_PEOPLE_SQL = _REPLAYED_SQL.format(where="", order="change_id") + """
, gone AS (SELECT name, max(change_id) FILTER (WHERE eff AND o = 'delete') AS removed_by
           FROM replayed GROUP BY name HAVING removed_by IS NOT NULL AND NOT arg_max(pa, change_id))
SELECT ch.change_id, ch.changed_at, ch.op, ch.name, CASE WHEN gone.name IS NULL THEN ch.age END AS age,
       CASE WHEN gone.name IS NULL THEN ch.city END AS city
FROM ch LEFT JOIN gone ON ch.name = gone.name WHERE gone.name IS NULL OR ch.change_id = removed_by
"""
