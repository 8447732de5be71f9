"""Bringing a keyed table level with a newer copy by writing only what differs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laneway.sources.keyed_table import KeyedTable


def differences(table: KeyedTable, source: DataFrame) -> DataFrame:
    """Rows that would make the table equal to ``source``: op, the key and the source's other values.

    ``op`` is insert, update or delete; a delete has NULL values.  Each partition of the table is
    first compared by its row count and two sums over row hashes, and only the rows of unequal
    partitions are joined.
    """
    schema, parts = table.schema(), table.layout.partition_columns()
    columns = schema.fieldNames()
    values = [c for c in columns if c not in table.key]

    def placed(rows: DataFrame) -> DataFrame:
        return rows.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in schema)).withColumns(table.layout.expressions(schema))

    def prints(rows: DataFrame, side: str) -> DataFrame:
        # Nulls add nothing to a hash, so each value is hashed beside whether it is null.
        whole = F.xxhash64(*columns, *(F.isnull(c) for c in columns))
        sums = F.struct(F.count("*"), F.bit_xor(whole), F.sum(F.pmod(whole, F.lit(1 << 31))))
        return rows.groupBy(*parts).agg(sums.alias(side))

    ours, theirs = placed(table.scan()), placed(source)
    unequal = prints(ours, "ours").join(prints(theirs, "theirs"), parts, "full").where("not ours <=> theirs").select(parts)
    # One row for each unequal partition: as many as the table's layout has.
    old = ours.join(F.broadcast(unequal), parts, "left_semi").select(*(F.col(c).alias(f"_{c}") for c in columns), F.lit(True).alias("_old"))
    new = theirs.join(F.broadcast(unequal), parts, "left_semi").select(*columns, F.lit(True).alias("_new"))
    both = new.join(old, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in table.key], "full")
    changed = F.lit(False)
    for c in values:
        changed = changed | ~F.col(c).eqNullSafe(F.col(f"_{c}"))
    op = F.when(F.isnull("_old"), "insert").when(F.isnull("_new"), "delete").when(changed, "update")
    key = [F.when(F.isnull("_new"), F.col(f"_{c}")).otherwise(F.col(c)).alias(c) for c in table.key]
    return both.select(op.alias("op"), *key, *values).where("op is not null")


def apply_differences(table: KeyedTable, found: DataFrame) -> None:
    """Writes the differences; partitions without any keep their files."""
    table.replace(found, found.where("op <> 'delete'").drop("op"))
