"""Keyed mutations expressed as joins, independent of storage.

Every function takes the stored rows and a change set with the same key and returns the rows
that result, plus the change rows it refused, each with a reason.  Keys match null-safely, and
an explicit NULL in a change overwrites the stored value (no ``coalesce``).

Reasons: ``null_key`` (a key column is NULL), ``null_column`` (a NOT NULL column is NULL),
``repeated_key`` (a key offered twice with nothing to order the copies), ``key_exists``
(insert of a stored key, or of a key already offered with a lower order value) and
``key_missing`` (update or delete of a key that is not stored).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_condition(left: DataFrame, right: DataFrame, key: list[str]) -> Column:
    cond = None
    for k in key:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def key_join(left: DataFrame, right: DataFrame, key: list[str], how: str) -> DataFrame:
    """Null-safe join on ``key``; for semi and anti joins only the left columns remain."""
    renamed = right.select(*[F.col(k).alias(f"__r_{k}") for k in key], *[c for c in right.columns if c not in key])
    cond = None
    for k in key:
        c = left[k].eqNullSafe(renamed[f"__r_{k}"])
        cond = c if cond is None else cond & c
    joined = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti"):
        return joined
    return joined.drop(*[f"__r_{k}" for k in key])


def rejects(rows: DataFrame, reason: str) -> DataFrame:
    return rows.withColumn("reason", F.lit(reason))


def _any(conditions: list[Column]) -> Column:
    out = F.lit(False)
    for c in conditions:
        out = out | c
    return out


def split_invalid(
    changes: DataFrame, key: list[str], not_null: list[str], nullable_key: bool = False
) -> tuple[DataFrame, DataFrame]:
    """(valid, rejected): rows with a NULL key or a NULL in a NOT NULL column are rejected."""
    null_key = F.lit(False) if nullable_key else _any([F.col(k).isNull() for k in key])
    present = [c for c in not_null if c in changes.columns and c not in key]
    null_col = _any([F.col(c).isNull() for c in present])
    reason = F.when(null_key, F.lit("null_key")).when(null_col, F.lit("null_column"))
    tagged = changes.withColumn("reason", reason)
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    return valid, tagged.where(F.col("reason").isNotNull())


def pick_per_key(
    changes: DataFrame, key: list[str], order_by: str | None, keep: str
) -> tuple[DataFrame, DataFrame]:
    """(winners, losers): one row per key, the highest (``keep='last'``) or lowest order value.

    The choice is an aggregate (``max_by``/``min_by``) with map-side combine, so a key that is
    offered very often is reduced before the shuffle.  ``order_by`` must be unique per row;
    without it every key must be offered once and repeats come back as losers.
    """
    if order_by is None:
        counts = changes.groupBy(*key).agg(F.count("*").alias("_copies"))
        repeated = counts.where(F.col("_copies") > 1).drop("_copies")
        return key_join(changes, repeated, key, "left_anti"), key_join(changes, repeated, key, "left_semi")
    pick = F.max_by if keep == "last" else F.min_by
    others = [c for c in changes.columns if c not in key]
    best = changes.groupBy(*key).agg(pick(F.struct(*others), F.col(order_by)).alias("_w"))
    winners = best.select(*key, *[F.col("_w")[c].alias(c) for c in others]).select(*changes.columns)
    losers = changes.join(winners.select(*key, order_by), [*key, order_by], "left_anti")
    return winners, losers


def insert(stored: DataFrame, changes: DataFrame, key: list[str]) -> tuple[DataFrame, DataFrame]:
    """Add change rows whose key is not stored; stored keys are refused as ``key_exists``."""
    fresh = key_join(changes, stored.select(*key), key, "left_anti")
    clash = key_join(changes, stored.select(*key), key, "left_semi")
    return stored.unionByName(fresh, allowMissingColumns=True), rejects(clash, "key_exists")


def insert_ignore(stored: DataFrame, changes: DataFrame, key: list[str]) -> DataFrame:
    """Add change rows whose key is not stored; stored rows stay as they are."""
    fresh = key_join(changes, stored.select(*key), key, "left_anti")
    return stored.unionByName(fresh, allowMissingColumns=True)


def _overlay(
    stored: DataFrame, changes: DataFrame, key: list[str], defaults: dict[str, Column]
) -> DataFrame:
    """Change rows laid over their stored rows, in the stored column order.

    Columns present in the change set take the change's value (NULL included).  Columns the
    change set lacks keep the stored value on a matched key and take ``defaults`` (or NULL) on
    a new key.
    """
    missing = [c for c in stored.columns if c not in changes.columns]
    if not missing:
        return changes.select(*stored.columns)
    kept = stored.select(*key, *missing).withColumn("__hit", F.lit(True))
    joined = key_join(changes, kept, key, "left")
    fill = {
        c: F.when(F.col("__hit"), F.col(c)).otherwise(defaults.get(c, F.lit(None)).cast(stored.schema[c].dataType))
        for c in missing
    }
    return joined.withColumns(fill).select(*stored.columns)


def upsert(
    stored: DataFrame, changes: DataFrame, key: list[str], defaults: dict[str, Column] | None = None
) -> DataFrame:
    """Replace stored rows whose key is offered and add the rest."""
    untouched = key_join(stored, changes.select(*key), key, "left_anti")
    return untouched.unionByName(_overlay(stored, changes, key, defaults or {}))


def update(stored: DataFrame, changes: DataFrame, key: list[str]) -> tuple[DataFrame, DataFrame]:
    """Overwrite offered columns of stored keys; keys not stored are refused as ``key_missing``."""
    present = key_join(changes, stored.select(*key), key, "left_semi")
    absent = key_join(changes, stored.select(*key), key, "left_anti")
    untouched = key_join(stored, present.select(*key), key, "left_anti")
    return untouched.unionByName(_overlay(stored, present, key, {})), rejects(absent, "key_missing")


def delete(stored: DataFrame, keys: DataFrame, key: list[str]) -> tuple[DataFrame, DataFrame]:
    """Remove stored rows named by ``keys``; keys not stored are reported as ``key_missing``."""
    names = keys.select(*key).distinct()
    absent = key_join(names, stored.select(*key), key, "left_anti")
    return key_join(stored, names, key, "left_anti"), rejects(absent, "key_missing")
