"""Requested schema changes applied in order, with refusals."""

from pyspark.sql import functions as F

from laneway.plans import people as P


def test_requests_applied_in_order(spark, sf001):
    df = P.apply_column_additions(spark, sf001)
    assert df.columns == [
        "name", "age", "city", "visit_count", "loyalty_tier", "home district", "last_seen_ms", "opt_in", "score",
    ]
    assert df.count() == spark.read.parquet(f"{sf001}/people.parquet").count()
    row = df.agg(F.max("visit_count"), F.max("opt_in"), F.max("score"), F.count("loyalty_tier")).first()
    assert tuple(row) == (0, False, None, 0)


def test_refusals():
    requests = [
        {"request_id": 2, "column_name": "Visit_Count", "nullable": False, "default_value": "0", "data_type": "BIGINT"},
        {"request_id": 1, "column_name": "visit_count", "nullable": False, "default_value": "0", "data_type": "BIGINT"},
        {"request_id": 3, "column_name": "AGE", "nullable": True, "default_value": None, "data_type": "INT"},
        {"request_id": 4, "column_name": "referrer", "nullable": False, "default_value": None, "data_type": "STRING"},
    ]
    accepted, refused = P.plan_column_additions(["name", "age", "city"], requests)
    assert accepted == [("visit_count", "BIGINT", False, "0")]
    assert refused == [(2, "Visit_Count", "existing_column"), (3, "AGE", "existing_column"), (4, "referrer", "missing_default")]
