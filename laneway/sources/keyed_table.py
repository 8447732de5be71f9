"""Primary-keyed tables stored as partitioned Parquet catalog tables.

A keyed table is an ordinary Spark SQL table (``USING parquet``) plus three facts kept in its
``TBLPROPERTIES``: the key columns, the NOT NULL columns and the layout.  Parquet tables do not
enforce keys and reject ``MERGE``/``UPDATE``/``DELETE``, so mutations are joins
(:mod:`laneway.operators.mutations`) followed by a rewrite of only the partitions the change set
touches:

1. the change set is aligned to the table schema and split into valid and refused rows;
2. refused rows are written to a reject folder (or, in strict mode, raise before any write);
3. the stored rows of the touched partitions are merged with the changes and staged as Parquet
   below the shared working folder, which cuts the lineage to the table being replaced;
4. the staged partitions replace the stored ones (dynamic partition overwrite) and touched
   partitions left with no rows are cleared with a static overwrite; the staging folder, made
   by this run, is then removed.

The layout is a partition column computed from the key alone: ``_layout`` is a hash bucket
``pmod(xxhash64(key), N)`` or a range number from explicit split points, so a change set's
partitions are known without reading the table.  ``Layout.ranges_from_sample`` picks as many
ranges as the table's size asks for, so a few changed rows rewrite a few ranges however large the
table is.  Rows are shuffled by partition before they are written, so each partition gets few
files.  An optional ``_period`` partition (key time
floored to a period) keeps time-keyed tables from rewriting their whole history.  Files are
sorted by key inside each partition, so point lookups skip files by their min/max statistics.

A table with a location of its own also keeps its definition there, below ``_definition``, one
version for each change of its columns.  A session with another catalog opens it from that alone.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from laneway.functions.measures import floor_to
from laneway.operators import mutations as M
from laneway.session import new_run_dir, path_exists, remove_own_path

HELPERS = ("_period", "_layout")
HOUR_MS = 3_600_000
PROP_KEY = "laneway.key"
PROP_NOT_NULL = "laneway.not_null"
PROP_LAYOUT = "laneway.layout"
PROP_DEFAULTS = "laneway.defaults"
PROP_LOCATION = "laneway.location"


class KeyViolation(ValueError):
    """A mutation was refused before anything was written; ``counts`` gives reasons and rows."""

    def __init__(self, message: str, counts: dict[str, int]):
        super().__init__(f"{message}: {counts}")
        self.counts = counts


@dataclass(frozen=True)
class Layout:
    """How rows are spread over partitions; always a function of the key columns."""

    kind: str = "hash"  # "hash", "range" or "single"
    columns: tuple[str, ...] = ()
    buckets: int = 4
    splits: tuple[str, ...] = ()
    period_column: str | None = None
    period_ms: int | None = None

    def to_json(self) -> str:
        return json.dumps(self.__dict__)

    @staticmethod
    def from_json(text: str) -> "Layout":
        raw = json.loads(text)
        raw["columns"] = tuple(raw["columns"])
        raw["splits"] = tuple(raw["splits"])
        return Layout(**raw)

    @staticmethod
    def ranges_from_sample(
        df: DataFrame, column: str, ranges: int | None = None, rows_per_range: int = 2_000_000, per_range: int = 250
    ) -> "Layout":
        """A layout of ``ranges`` ranges of ``column``; by default of about ``rows_per_range`` rows each.

        The default number lies between 8 and 4096.  Split points cut a sample of about
        ``per_range`` values a range evenly, so at most a million short values reach the driver;
        equal split points, which only very small or uniform tables give, become one.
        """
        rows = df.count()
        ranges = ranges or min(4096, max(8, -(-rows // rows_per_range)))
        share = min(1.0, ranges * per_range / max(1, rows))
        place = F.pmod(F.xxhash64(column), F.lit(1 << 30)) / (1 << 30)
        values = df.select(column).where(F.col(column).isNotNull() & (place < share)).distinct()
        sample = sorted(r[0] for r in values.collect())
        cuts = [sample[i * len(sample) // ranges] for i in range(1, ranges)] if sample else []
        return Layout("range", (column,), splits=tuple(sorted(set(cuts))))

    def partition_columns(self) -> list[str]:
        return (["_period"] if self.period_column else []) + ["_layout"]

    def expressions(self, schema: T.StructType) -> dict[str, Column]:
        """Partition values for rows of ``schema`` (key cast to its stored type first)."""
        cols = [F.col(c).cast(schema[c].dataType) for c in self.columns]
        if self.kind == "hash":
            layout = F.pmod(F.xxhash64(*cols), F.lit(self.buckets)).cast("int")
        elif self.kind == "range":
            layout = (_splits_up_to(cols[0], self.splits) + 1).cast("int")
        else:
            layout = F.lit(0)
        out = {}
        if self.period_column:
            col = F.col(self.period_column).cast("bigint")
            out["_period"] = floor_to(col, self.period_ms)
        out["_layout"] = layout
        return out


def _splits_up_to(value: Column, splits: tuple[str, ...]) -> Column:
    """How many of the sorted ``splits`` are not above ``value``, by binary search."""
    if not splits:
        return F.lit(0)
    points = F.array(*[F.lit(split) for split in splits])
    steps = F.array(*[F.lit(1 << bit) for bit in reversed(range(len(splits).bit_length()))])
    return F.aggregate(
        steps,
        F.lit(0),
        lambda found, step: found + F.when(F.get(points, found + step - 1) <= value, step).otherwise(0),
    )


@dataclass
class MergeReport:
    """What a mutation did: rows refused (with ``reason``) and their counts per reason."""

    rejected: DataFrame | None = None
    counts: dict[str, int] = field(default_factory=dict)


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _empty_select(fields) -> str:
    """A query with the given columns and no rows that reads no table."""
    cols = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS {_quote(f.name)}" for f in fields)
    return f"SELECT {cols} WHERE false"


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


class KeyedTable:
    """Handle on a stored keyed table; see the module docstring for how writes work."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.name = name
        props = {r[0]: r[1] for r in spark.sql(f"SHOW TBLPROPERTIES {self.ident}").collect()}
        self.key = json.loads(props[PROP_KEY])
        self.not_null = json.loads(props.get(PROP_NOT_NULL, "[]"))
        self.layout = Layout.from_json(props[PROP_LAYOUT])
        self.defaults = json.loads(props.get(PROP_DEFAULTS, "{}"))
        self.location = props.get(PROP_LOCATION)

    # --- catalog -------------------------------------------------------------------------------

    @property
    def ident(self) -> str:
        return ".".join(_quote(p) for p in self.name.split("."))

    @staticmethod
    def exists(spark: SparkSession, name: str) -> bool:
        return spark.catalog.tableExists(name)

    @staticmethod
    def create(
        spark: SparkSession,
        name: str,
        schema: T.StructType,
        key: list[str],
        layout: Layout | None = None,
        location: str | None = None,
    ) -> "KeyedTable":
        """Create the table if absent (an existing one is opened as it is).

        Columns declared ``nullable=False`` are recorded as NOT NULL (declare key columns so
        unless a NULL key is meant to be a key value of its own).  With a
        ``location`` the table is external; a table stored there by an earlier session is opened
        with its own definition and rows.
        """
        if location and not KeyedTable.exists(spark, name) and path_exists(spark, f"{location}/_definition"):
            return KeyedTable.open(spark, name, location)
        layout = layout or Layout("hash", tuple(key))
        if not layout.columns:
            layout = Layout(layout.kind, tuple(key), layout.buckets, layout.splits, layout.period_column, layout.period_ms)
        not_null = [f.name for f in schema.fields if not f.nullable]
        columns = [(f.name, f.dataType.simpleString()) for f in schema.fields]
        props = {PROP_KEY: json.dumps(key), PROP_NOT_NULL: json.dumps(not_null), PROP_LAYOUT: layout.to_json()}
        table = KeyedTable._register(spark, name, columns, props, location)
        if table.location and not path_exists(spark, f"{table.location}/_definition"):
            table._keep_definition()
        return table

    @staticmethod
    def open(spark: SparkSession, name: str, location: str) -> "KeyedTable":
        """Register the table stored at ``location`` as ``name``: its key, columns, defaults and layout
        come from the definition kept with its files."""
        versions = spark.read.schema("version int, columns string, props string").json(f"{location}/_definition")
        latest = versions.orderBy(F.desc("version")).first()
        return KeyedTable._register(spark, name, json.loads(latest.columns), json.loads(latest.props), location)

    @staticmethod
    def _register(
        spark: SparkSession, name: str, columns: list[tuple[str, str]], props: dict[str, str], location: str | None
    ) -> "KeyedTable":
        layout = Layout.from_json(props[PROP_LAYOUT])
        defaults = json.loads(props.get(PROP_DEFAULTS, "{}"))
        cols = ", ".join(
            f"{_quote(c)} {sql_type}" + (f" DEFAULT {defaults[c]}" if c in defaults else "") for c, sql_type in columns
        )
        helpers = (["_period BIGINT"] if layout.period_column else []) + ["_layout INT"]
        if location:
            props = props | {PROP_LOCATION: location}
        prop_sql = ", ".join(f"{_sql_text(k)}={_sql_text(v)}" for k, v in props.items())
        ident = ".".join(_quote(p) for p in name.split("."))
        where = f" LOCATION {_sql_text(location)}" if location else ""
        reopen = bool(location) and path_exists(spark, location)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {ident} ({cols}, {', '.join(helpers)}) USING parquet "
            f"PARTITIONED BY ({', '.join(layout.partition_columns())}){where} TBLPROPERTIES ({prop_sql})"
        )
        if reopen:
            spark.sql(f"MSCK REPAIR TABLE {ident}")
        return KeyedTable(spark, name)

    def _keep_definition(self) -> None:
        """Adds the table's present definition to its folder; earlier versions stay."""
        path = f"{self.location}/_definition"
        schema = "version int, columns string, props string"
        version = 0
        if path_exists(self.spark, path):
            version = self.spark.read.schema(schema).json(path).agg(F.max("version")).first()[0] + 1
        columns = [(f.name, f.dataType.simpleString()) for f in self.schema().fields]
        props = {
            PROP_KEY: json.dumps(self.key),
            PROP_NOT_NULL: json.dumps(self.not_null),
            PROP_LAYOUT: self.layout.to_json(),
            PROP_DEFAULTS: json.dumps(self.defaults),
        }
        fields = {"version": version, "columns": json.dumps(columns), "props": json.dumps(props)}
        row = self.spark.range(0, 1, 1, 1).select(*(F.lit(value).alias(name) for name, value in fields.items()))
        row.write.mode("append").json(path)

    @staticmethod
    def drop(spark: SparkSession, name: str) -> None:
        """Remove the table with its rows and files; a missing table is not an error."""
        if not spark.catalog.tableExists(name):
            return
        table = KeyedTable(spark, name)
        external = any(
            r[0] == "Type" and r[1].strip().upper() == "EXTERNAL"
            for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table.ident}").collect()
        )
        if external:
            # An external table's DROP keeps its files; a static overwrite with nothing removes them.
            nothing = _empty_select(spark.table(name).schema.fields)
            _writing_session(spark, "static").sql(f"INSERT OVERWRITE TABLE {table.ident} {nothing}")
        spark.sql(f"DROP TABLE IF EXISTS {table.ident}")

    def stored_columns(self) -> list[str]:
        """All stored columns in table order, helpers included (the order ``insertInto`` needs)."""
        return self.spark.table(self.name).columns

    def columns(self) -> list[str]:
        return [c for c in self.stored_columns() if c not in HELPERS]

    def schema(self) -> T.StructType:
        full = self.spark.table(self.name).schema
        return T.StructType([f for f in full.fields if f.name not in HELPERS])

    def scan(self) -> DataFrame:
        """The current rows, declared columns only."""
        return self.spark.table(self.name).select(*[_quote(c) for c in self.columns()])

    def lookup(self, keys: list) -> DataFrame:
        """Rows for a list of single-column key values, pruning partitions by their layout."""
        k = self.key[0]
        key_type = self.schema()[k].dataType
        probe = self.spark.createDataFrame([(v,) for v in keys], T.StructType([T.StructField(k, key_type)]))
        parts = probe.select(*[e.alias(n) for n, e in self.layout.expressions(probe.schema).items()]).distinct()
        touched = [r.asDict() for r in parts.collect()]
        stored = self.spark.table(self.name).where(self._in_partitions(touched))
        return stored.where(F.col(k).isin(keys)).select(*[_quote(c) for c in self.columns()])

    def scan_key_range(self, lo, hi) -> DataFrame:
        """Rows whose first key column lies in ``[lo, hi]``; periods outside are never read."""
        k = F.col(_quote(self.key[0]))
        stored = self.spark.table(self.name).where(k.between(lo, hi))
        if self.layout.period_column == self.key[0]:
            step = self.layout.period_ms
            stored = stored.where(F.col("_period").between(lo - lo % step, hi - hi % step))
        return stored.select(*[_quote(c) for c in self.columns()])

    def _in_partitions(self, touched: list[dict]):
        """A predicate on the partition columns only, matching exactly the listed partitions,
        so Spark lists and reads no other partition."""
        cols = self.layout.partition_columns()
        if not touched:
            return F.lit(False)
        values = [F.struct(*[F.lit(row[c]).alias(c) for c in cols]) for row in touched]
        return F.struct(*[F.col(c) for c in cols]).isin(*values)

    def lookup_frame(self, keys: DataFrame, by: list[str] | None = None) -> DataFrame:
        """Rows whose key appears in ``keys`` (any size), by a semi-join on the key and layout.

        ``by`` names the key columns to match, which must be those the layout is made from or
        more; by default all.

        The probe keys get the same layout values as the stored rows and the join includes the
        partition columns.  A small probe side is broadcast; when it is selective, dynamic
        partition pruning can also skip partitions no probe key can be in.
        """
        schema = self.schema()
        by = by or self.key
        probe = keys.select(*[F.col(_quote(k)).cast(schema[k].dataType).alias(k) for k in by]).distinct()
        probe = probe.withColumns(self.layout.expressions(schema))
        stored = self.spark.table(self.name)
        # Null keys match only where they are keys like others; plain equality keeps partition pruning.
        same = [stored[c] == probe[c] for c in self.layout.partition_columns()]
        same += [stored[k].eqNullSafe(probe[k]) if k not in self.not_null else stored[k] == probe[k] for k in by]
        return stored.join(probe, same, "left_semi").select(*[_quote(c) for c in self.columns()])

    def scan_around(self, points: DataFrame, reach: int) -> DataFrame:
        """Rows up to ``reach`` before or after one of the points on the period column, and some further ones.

        Points have the table's key.  They are reduced to the hours around them first, so many
        points of one hour cost one row, and other periods are not read.
        """
        place, rest = self.layout.period_column, [k for k in self.key if k != self.layout.period_column]
        at = F.col(_quote(place))
        hours = F.sequence(floor_to(at - reach, HOUR_MS), floor_to(at + reach, HOUR_MS), F.lit(HOUR_MS).cast("bigint"))
        near = points.select(*[F.col(_quote(k)).alias(f"_near_{k}") for k in rest], F.explode(hours).alias("_hour")).distinct()
        stored = self.spark.table(self.name)
        same = [floor_to(stored[place], HOUR_MS) == near["_hour"]]
        same += [stored[k].eqNullSafe(near[f"_near_{k}"]) for k in rest]
        if self.layout.period_ms % HOUR_MS == 0:
            same.append(stored["_period"] == floor_to(near["_hour"], self.layout.period_ms))
        return stored.join(near, same, "left_semi").select(*[_quote(c) for c in self.columns()])

    def describe(self) -> DataFrame:
        """Declared columns with type, nullability and key flag, as a relation."""
        rows = [
            (f.name, f.dataType.simpleString(), f.name not in self.not_null, f.name in self.key)
            for f in self.schema().fields
        ]
        return self.spark.createDataFrame(
            rows, "column_name string, data_type string, nullable boolean, is_key boolean"
        )

    # --- schema changes ------------------------------------------------------------------------

    def add_columns(self, specs: list[tuple[str, str, bool, str | None]]) -> None:
        """Add columns in one statement: (name, SQL type, nullable, default SQL literal).

        A NOT NULL column needs a default; existing rows then read the default, and rows
        written later without the column take it too.  Names may hold spaces.
        """
        parts = []
        defaults = dict(self.defaults)
        not_null = list(self.not_null)
        for name, sql_type, nullable, default in specs:
            if not nullable and default is None:
                raise ValueError(f"column {name!r} is NOT NULL and needs a default")
            clause = f"{_quote(name)} {sql_type}"
            if default is not None:
                clause += f" DEFAULT {default}"
                defaults[name] = default
            if not nullable:
                not_null.append(name)
            parts.append(clause)
        self.spark.sql(f"ALTER TABLE {self.ident} ADD COLUMNS ({', '.join(parts)})")
        props = {PROP_DEFAULTS: json.dumps(defaults), PROP_NOT_NULL: json.dumps(not_null)}
        prop_sql = ", ".join(f"{_sql_text(k)}={_sql_text(v)}" for k, v in props.items())
        self.spark.sql(f"ALTER TABLE {self.ident} SET TBLPROPERTIES ({prop_sql})")
        self.defaults, self.not_null = defaults, not_null
        if self.location:
            self._keep_definition()

    def drop_periods(self, before: int) -> int:
        """Removes whole periods that start before a value of the period column, with their files.

        Works on the table's partitions alone: no row is read and no kept file is touched.
        """
        names = self.layout.partition_columns()
        listed = [r.partition.split("/") for r in self.spark.sql(f"SHOW PARTITIONS {self.ident}").collect()]
        values = [dict(part.split("=") for part in parts) for parts in listed]
        old = [spec for spec in values if int(spec["_period"]) < before]
        if not old:
            return 0
        specs = [", ".join(f"{name}={spec[name]}" for name in names) for spec in old]
        if self.location:  # dropping a partition of an external table would leave its files
            nothing = _empty_select([f for f in self.spark.table(self.name).schema.fields if f.name not in HELPERS])
            for spec in specs:
                _writing_session(self.spark, "static").sql(f"INSERT OVERWRITE TABLE {self.ident} PARTITION ({spec}) {nothing}")
        self.spark.sql(f"ALTER TABLE {self.ident} DROP IF EXISTS {', '.join(f'PARTITION ({spec})' for spec in specs)}")
        return len(old)

    # --- mutations -----------------------------------------------------------------------------

    def insert(self, changes: DataFrame, order_by: str | None = None, strict: bool = True) -> MergeReport:
        """Add rows with new keys.  Stored keys, and keys repeated in the change set (all but the
        lowest ``order_by``), are refused as ``key_exists``."""
        valid, refused, losers = self._prepare(changes, order_by, keep="first")
        if losers is not None:
            refused = refused.unionByName(M.rejects(losers, "key_exists"))
        return self._merge(valid, refused, strict, "insert")

    def insert_ignore(self, changes: DataFrame, order_by: str | None = None, strict: bool = True) -> MergeReport:
        """Add rows with new keys; rows for stored keys change nothing and raise nothing."""
        valid, refused, _ = self._prepare(changes, order_by, keep="first")
        return self._merge(valid, refused, strict, "insert_ignore")

    def upsert(self, changes: DataFrame, order_by: str | None = None, strict: bool = True) -> MergeReport:
        """Replace rows with offered keys and add the rest; the highest ``order_by`` per key wins."""
        valid, refused, _ = self._prepare(changes, order_by, keep="last")
        return self._merge(valid, refused, strict, "upsert")

    def put(self, rows: DataFrame) -> None:
        """Upsert rows that a job derived itself: complete, valid and one per key, so nothing is checked."""
        fields = [F.col(_quote(f.name)).cast(f.dataType).alias(f.name) for f in self.schema().fields]
        self._merge(rows.select(*fields), None, True, "upsert")

    def update(
        self, changes: DataFrame, order_by: str | None = None, on_missing: str = "error", strict: bool = True
    ) -> MergeReport:
        """Overwrite offered columns of stored keys.  Keys not stored are an error, or are
        skipped and reported with ``on_missing='ignore'``."""
        valid, refused, _ = self._prepare(changes, order_by, keep="last")
        return self._merge(valid, refused, strict, "update", on_missing=on_missing)

    def delete(self, keys: DataFrame, on_missing: str = "error", strict: bool = True) -> MergeReport:
        """Remove rows named by a key set (extra columns ignored; NULL keys refused)."""
        named = keys.select(*[_quote(k) for k in self.key])
        valid, refused = M.split_invalid(named, self.key, [], self._nullable_key())
        return self._merge(valid.distinct(), refused, strict, "delete", on_missing=on_missing)

    def replace(self, keys: DataFrame, rows: DataFrame) -> MergeReport:
        """Make the rows of a key set exactly ``rows``: keys absent from ``rows`` are removed."""
        named = keys.select(*[_quote(k) for k in self.key]).distinct()
        valid, refused = M.split_invalid(named, self.key, [], self._nullable_key())
        return self._merge(valid, refused, True, "replace", replacement=rows)

    def write(
        self, df: DataFrame, mode: str = "append", order_by: str | None = None, strict: bool = True
    ) -> MergeReport:
        """DataFrame-style write by column name: ``append`` upserts, ``overwrite`` replaces all rows."""
        if mode == "append":
            return self.upsert(df, order_by=order_by, strict=strict)
        if mode == "overwrite":
            self.delete(self.scan().select(*self.key), on_missing="ignore")
            return self.insert(df, order_by=order_by, strict=strict)
        raise ValueError(f"unsupported mode {mode!r}")

    def insert_select(self, query: str, order_by: str | None = None, strict: bool = True) -> MergeReport:
        """Upsert the result of a SQL query, its columns matched to the table's by position.

        A result column named ``order_by`` is not matched by position; it orders repeated keys.
        """
        result = self.spark.sql(query)
        positional = [c for c in result.columns if c != order_by]
        names = dict(zip(positional, self.columns()))
        renamed = result.select(*[F.col(_quote(c)).alias(names.get(c, c)) for c in result.columns])
        return self.upsert(renamed, order_by=order_by, strict=strict)

    # --- internals -----------------------------------------------------------------------------

    def _nullable_key(self) -> bool:
        return not all(k in self.not_null for k in self.key)

    def _prepare(self, changes: DataFrame, order_by: str | None, keep: str):
        schema = self.schema()
        for k in self.key:
            if k not in changes.columns:
                raise ValueError(f"change set lacks key column {k!r}")
        unknown = [c for c in changes.columns if c not in schema.fieldNames() and c != order_by]
        if unknown:
            raise ValueError(f"change set has columns the table lacks: {unknown}")
        cols = [F.col(_quote(f.name)).cast(f.dataType).alias(f.name) for f in schema.fields if f.name in changes.columns]
        if order_by:
            cols.append(F.col(_quote(order_by)))
        aligned = changes.select(*cols)
        valid, refused = M.split_invalid(aligned, self.key, self.not_null, self._nullable_key())
        winners, losers = M.pick_per_key(valid, self.key, order_by, keep)
        if order_by is None:
            refused = refused.unionByName(M.rejects(losers, "repeated_key"))
            losers = None
        else:
            winners = winners.drop(order_by)
        return winners, refused, losers

    def _defaults(self) -> dict[str, Column]:
        return {c: F.expr(v) for c, v in self.defaults.items()}

    def _merge(
        self,
        valid: DataFrame,
        refused: DataFrame | None,
        strict: bool,
        op: str,
        on_missing: str = "error",
        replacement: DataFrame | None = None,
    ) -> MergeReport:
        spark = self.spark
        schema = self.schema()
        parts = self.layout.expressions(schema)
        staging = new_run_dir(spark, "staging/merge")
        # Stage the prepared change set once: every later step reads it instead of recomputing
        # the de-duplication and winner selection, and a lost executor cannot change it.
        placed = valid.withColumns(parts)
        placed.write.parquet(f"{staging}/changes")
        changes = spark.read.schema(placed.schema).parquet(f"{staging}/changes")
        touched = [r.asDict() for r in changes.select(*parts.keys()).distinct().collect()]
        stored = spark.table(self.name).where(self._in_partitions(touched))
        stored = stored.select(*[_quote(c) for c in self.columns()], *parts.keys())
        key = self.key
        whole = op == "upsert" and set(changes.columns) == set(stored.columns)
        if whole and touched and stored.isEmpty():
            # Nothing to merge with: the staged rows are the new partitions.
            report = self._refusals(refused, strict, op, on_missing, staging)
            self._overwrite(f"{staging}/changes", changes.schema, place=True)
            remove_own_path(spark, staging)
            return report
        if op == "insert":
            merged, clash = M.insert(stored, changes, key)
            refused = refused.unionByName(clash.drop(*parts.keys()), allowMissingColumns=True)
        elif op == "insert_ignore":
            merged = M.insert_ignore(stored, changes, key)
        elif op == "upsert":
            merged = M.upsert(stored, changes, key, self._defaults())
        elif op == "update":
            merged, missing = M.update(stored, changes, key)
            refused = refused.unionByName(missing.drop(*parts.keys()), allowMissingColumns=True)
        elif op == "delete":
            merged, missing = M.delete(stored, changes, key)
            refused = refused.unionByName(missing.drop(*parts.keys()), allowMissingColumns=True)
        elif op == "replace":
            fresh = replacement.select(
                *[F.col(_quote(f.name)).cast(f.dataType).alias(f.name) for f in schema.fields]
            ).withColumns(parts)
            kept = M.key_join(stored, changes.select(*key), key, "left_anti")
            merged = kept.unionByName(fresh)
        else:
            raise ValueError(op)
        report = self._refusals(refused, strict, op, on_missing, staging)
        try:
            self._rewrite(merged, touched, f"{staging}/merged", may_empty=op in ("delete", "replace"))
        except Exception as error:
            # The overwrite may have removed old partitions; their rows are in the staged result.
            raise RuntimeError(f"{op} on {self.name} failed; the merged rows are kept in {staging}/merged") from error
        remove_own_path(spark, staging)
        return report

    def _refusals(self, refused: DataFrame | None, strict: bool, op: str, on_missing: str, staging: str) -> MergeReport:
        try:
            return MergeReport() if refused is None else self._report(refused, strict, op, on_missing)
        except Exception:  # nothing is written yet
            remove_own_path(self.spark, staging)
            raise

    def _report(self, refused: DataFrame, strict: bool, op: str, on_missing: str) -> MergeReport:
        """Count refusals; raise before any write in strict mode; otherwise keep the refused
        rows (only when there are any) in a reject folder, since the table is about to change."""
        counts = {r["reason"]: r["count"] for r in refused.groupBy("reason").count().collect()}
        fatal = dict(counts)
        if on_missing == "ignore":
            fatal.pop("key_missing", None)
        if strict and fatal:
            raise KeyViolation(f"{op} on {self.name} refused", fatal)
        if not counts:
            return MergeReport(None, counts)
        reject_dir = new_run_dir(self.spark, f"rejects/{self.name.replace('.', '_')}-{op}")
        refused.write.mode("overwrite").parquet(reject_dir)
        return MergeReport(self.spark.read.parquet(reject_dir), counts)

    def _placed(self, rows: DataFrame) -> DataFrame:
        """Rows of a partition in one task, or in a few where it is large, sorted by key."""
        part_cols = self.layout.partition_columns()
        return rows.hint("rebalance", *[F.col(c) for c in part_cols]).sortWithinPartitions(*part_cols, *self.key)

    def _overwrite(self, staged: str, schema: T.StructType, place: bool = False) -> None:
        """Replaces the partitions that staged rows lie in with those rows."""
        rows = _writing_session(self.spark).read.schema(schema).parquet(staged)
        rows = self._placed(rows) if place else rows
        rows.select(*[_quote(c) for c in self.stored_columns()]).write.insertInto(self.name, overwrite=True)
        self.spark.catalog.refreshTable(self.name)

    def _rewrite(self, merged: DataFrame, touched: list[dict], staging: str, may_empty: bool) -> None:
        spark = self.spark
        if not touched:
            return
        part_cols = self.layout.partition_columns()
        self._placed(merged).write.parquet(staging)
        staged = spark.read.schema(merged.schema).parquet(staging)
        present = None
        if may_empty:
            present = {tuple(r) for r in staged.select(*part_cols).distinct().collect()}
        writer = _writing_session(spark)
        if present is None or present:
            self._overwrite(staging, merged.schema)
        for row in touched if present is not None else ():
            values = tuple(row[c] for c in part_cols)
            if values in present:
                continue
            # A dynamic overwrite leaves partitions with no new rows as they were; clear them.
            spec = ", ".join(f"{c}={v}" for c, v in zip(part_cols, values))
            nothing = _empty_select([f for f in spark.table(self.name).schema.fields if f.name not in HELPERS])
            writer.sql(f"INSERT OVERWRITE TABLE {self.ident} PARTITION ({spec}) {nothing}")
        spark.catalog.refreshTable(self.name)


def _writing_session(spark: SparkSession, mode: str = "dynamic") -> SparkSession:
    """A session of its own for one overwrite, so that concurrent writers cannot change its mode."""
    session = spark.newSession()
    session.catalog.setCurrentDatabase(spark.catalog.currentDatabase())
    session.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
    return session
