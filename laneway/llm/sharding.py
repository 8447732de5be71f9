"""Shards of equal row counts along a Hilbert curve, so that readers can skip files by several columns.

Each dimension is cut into bins of about equal counts, a row's bins are a cell of a grid, and rows
are sorted by the place of their cell on a Hilbert curve.  Neighbours on the curve are neighbours
in every dimension, so each file of a run covers a narrow range of all dimensions, and the ranges
that Parquet keeps for each file rule out most files for a filter on any of them.
"""

from __future__ import annotations

import os.path

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from laneway.session import remove_own_path

#: Bins of each dimension, as a power of two.
BITS = 5


def as_number(rows: DataFrame, names: list[str]) -> list[Column]:
    """Columns as numbers of the same order, nulls least; strings by the six bytes behind the prefix that all share."""
    texts = [name for name in names if isinstance(rows.schema[name].dataType, StringType)]
    ends = rows.agg(*(f(name).alias(f"{f.__name__}_{name}") for name in texts for f in (F.min, F.max))).first() if texts else {}
    numbers = []
    for name in names:
        if name in texts:
            shared = os.path.commonprefix([ends[f"min_{name}"] or "", ends[f"max_{name}"] or ""])
            rest = F.hex(F.substring(F.encode(name, "UTF-8"), len(shared.encode()) + 1, 6))
            numbers.append(F.conv(F.rpad(rest, 12, "0"), 16, 10).cast("double"))
        else:
            numbers.append(F.col(name).cast("double"))
    return [F.coalesce(number, F.lit(float("-inf"))) for number in numbers]


def bins(rows: DataFrame, names: list[str], bits: int = BITS) -> Column:
    """The bins of each row, an array with a number from 0 for each dimension."""
    numbers = as_number(rows, names)
    shares = [k / 2**bits for k in range(1, 2**bits)]
    cuts = rows.agg(*(F.percentile_approx(number, shares).alias(str(k)) for k, number in enumerate(numbers))).first()
    # A value that holds many rows equals several cuts, and leaves as many bins free behind it.
    cuts = F.lit([values or [] for values in cuts]).cast("array<array<double>>")
    return F.transform(F.array(*numbers), lambda number, k: F.size(F.filter(F.get(cuts, k), lambda cut: cut < number)))


def hilbert_index(cell: Column, n: int, bits: int = BITS) -> Column:
    """The place of a cell, an array of ``n`` bins, on the Hilbert curve through a grid of ``2**bits`` in each dimension.

    The curve is followed from the coarsest bit to the finest.  A quadrant's number along the curve
    is read from its Gray code, after turning the axes as the curve enters the quadrant.
    """
    codes = range(2**n)
    gray = [k ^ k >> 1 for k in codes]
    entry = [0 if k == 0 else gray[(k - 1) // 2 * 2] for k in codes]
    trailing = [(~k & k + 1).bit_length() - 1 for k in codes]  # ones at the end of k
    turn = [0 if k == 0 else trailing[k - 1 if k % 2 == 0 else k] % n for k in codes]

    def rotated(value: int, by: int) -> int:
        return (value << by | value >> n - by) & 2**n - 1

    # One entry for each state (entry corner, axis) and quadrant: its number, and the state inside it.
    steps = []
    for corner in codes:
        for axis in range(n):
            for quadrant in codes:
                number = gray.index(rotated(quadrant ^ corner, n - (axis + 1) % n))
                inside = corner ^ rotated(entry[number], (axis + 1) % n)
                steps.append(number << 16 | inside * n + (axis + turn[number] + 1) % n)
    table = F.array(*(F.lit(step) for step in steps))

    def follow(cell: Column, place: Column, bit: Column) -> Column:
        quadrant = sum((F.call_function("shiftright", F.get(cell, F.lit(k)), bit) % 2 * 2**k for k in range(n)), F.lit(0))
        step = F.get(table, ((place % 2**16) * 2**n + quadrant).cast("int"))
        return (F.shiftright(place, 16) * 2**n + F.shiftright(step, 16)) * 2**16 + step % 2**16

    def along(cell: Column) -> Column:
        steps = F.sequence(F.lit(bits - 1), F.lit(0))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda place, bit: follow(cell, place, bit))

    # As an array's only element the cell is computed once, not once for each bit.
    return F.shiftright(F.get(F.transform(F.array(cell), along), F.lit(0)), 16)


def write_shards(docs: DataFrame, folder: str, shards: int, dimensions: list[str]) -> DataFrame:
    """Writes the documents below ``folder`` as Parquet, one subfolder for each shard, and returns them.

    Adds shard, from 0, and slot, the place in the shard without gaps; columns of these names are
    replaced.  Row counts of any two shards differ by one at most.  Rows of one cell are sorted by a
    hash of their text, so copies lie side by side, then by doc_id; a cell, a text or a value with
    most of the rows is cut like any other run.  Nulls sort first; a null text is a text like others.
    """
    spark = docs.sparkSession
    curve = hilbert_index(bins(docs, dimensions), len(dimensions))
    keyed = docs.drop("shard", "slot").withColumns({"_curve": curve, "_copies": F.xxhash64("text")})
    order = ["_curve", "_copies", "doc_id"]
    in_order = keyed.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id())
    in_order.drop("_curve", "_copies").write.parquet(f"{folder}/sorted")
    rows = spark.read.parquet(f"{folder}/sorted")

    # The place within a task is the low 33 bits; one row for each task says how many rows precede it.
    task = F.shiftright("_at", 33).alias("_task")
    counts = rows.groupBy(task).agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.orderBy("_task")) - F.col("n")
    starts = counts.select("_task", before.alias("_before"), F.sum("n").over(Window.partitionBy()).alias("_all"))
    place = F.col("_before") + F.col("_at") % (1 << 33)
    placed = rows.withColumn("_task", task).join(F.broadcast(starts), "_task").withColumn("_place", place)
    placed = placed.withColumn("shard", F.expr(f"int(_place * {shards} div _all)"))
    slot = F.expr(f"_place - (shard * _all + {shards - 1}) div {shards}")
    placed = placed.withColumn("slot", slot).drop("_task", "_before", "_all", "_at", "_place")
    placed.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(f"{folder}/shards")
    remove_own_path(spark, f"{folder}/sorted")
    return spark.read.schema(placed.schema).parquet(f"{folder}/shards")
