"""Means are exact on both sides of the size at which they leave BIGINT."""

from decimal import ROUND_HALF_UP, Decimal

from laneway.functions.measures import rounded_mean


def test_rounded_mean_is_exact_for_small_and_large_totals(spark):
    cases = [(1, 200), (-1, 200), (5, 8), (10**15, 3_000_000), (10**15 + 1, 3_000_000), (-(10**18), 10**9 + 7), (0, 4), (3, 0)]
    df = spark.createDataFrame(cases, "total long, n long").select("total", "n", rounded_mean("total", "n").alias("mean"))
    for total, n, mean in df.collect():
        exact = float((Decimal(total) / n).quantize(Decimal("0.01"), ROUND_HALF_UP)) if n else None
        assert mean == exact
