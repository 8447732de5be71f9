"""Arithmetic on epoch milliseconds and exact rounded means.

All expressions are built-in Spark functions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_to(col: Column, step: int) -> Column:
    """The greatest multiple of ``step`` not above ``col`` (exact integer floor, negatives too)."""
    return col - F.pmod(col, F.lit(step).cast("bigint"))


def epoch_ms(ts: Column) -> Column:
    """Whole epoch milliseconds of a TIMESTAMP, fractions dropped toward the past."""
    return F.unix_millis(ts)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a TIMESTAMP, whatever the session time zone."""
    micros = F.unix_micros(ts)
    day_micros = F.lit(86_400_000_000).cast("bigint")
    return F.date_from_unix_date(((micros - F.pmod(micros, day_micros)) / day_micros).cast("int"))


def rounded_mean(total: str, count: str, digits: int = 2) -> Column:
    """Exact mean ``total / count`` rounded to ``digits`` decimals, halves away from zero.

    Floating-point ``round(avg(x), 2)`` can misround values that sit on a half once the mean
    has passed through a double.  The integer form used here is exact for any count:
    ``sign(s) * ((2 * 10^d * |s| + n) div (2 * n)) / 10^d``.  It is evaluated in BIGINT where the
    products fit one, as they nearly always do, and in the slower DECIMAL(38,0) elsewhere.  ``total`` and ``count`` name columns; the result is NULL when the
    count is 0 or NULL.
    """
    scale = 10**digits
    limit = 10 ** (17 - digits)

    def mean(sql_type: str) -> str:
        s, n = f"CAST(`{total}` AS {sql_type})", f"CAST(`{count}` AS {sql_type})"
        return f"CAST(signum({s}) * ((abs({s}) * {2 * scale} + {n}) div ({n} * 2)) AS DOUBLE) / {float(scale)}"

    small = f"`{total}` BETWEEN -{limit} AND {limit} AND `{count}` <= {limit}"
    return F.expr(f"CASE WHEN `{count}` > 0 THEN CASE WHEN {small} THEN {mean('BIGINT')} ELSE {mean('DECIMAL(38,0)')} END END")
