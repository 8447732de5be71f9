"""The command-line runner writes a job's result."""

from laneway.__main__ import main


def test_runner_writes_parquet(spark, sf001, tmp_path):
    out = str(tmp_path / "hours")
    main(["plans.traffic.hourly_conditions", sf001, "--out", out])
    assert spark.read.parquet(out).columns[0] == "hour_start"
    assert spark.read.parquet(out).count() > 0
