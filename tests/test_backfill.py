"""Loads of the archive are merged one by one, but the archive is read once for all of them."""

from datetime import datetime, timedelta, timezone

from laneway.plans import conditions
from laneway.session import new_run_dir
from laneway.sources.topic import READINGS_SCHEMA

T0 = 1_704_067_200_000


def test_archive_is_summed_up_once_for_all_loads(spark, monkeypatch):
    first = datetime(2024, 1, 2, tzinfo=timezone.utc)
    rows = [("s", T0 + 1_000 * load, load, first + timedelta(days=load)) for load in range(4)]
    folder = new_run_dir(spark, "test-backfill")
    spark.createDataFrame(rows, READINGS_SCHEMA).write.parquet(f"{folder}/traffic_readings.parquet")
    calls = []
    summed = conditions.pane_measures
    monkeypatch.setattr(conditions, "pane_measures", lambda *args: calls.append(args) or summed(*args))
    got = conditions.chunked_backfill(spark, folder).collect()
    assert len(calls) == 1
    assert {(r.avg_num_veh, r.min_num_veh, r.max_num_veh) for r in got} == {(1.5, 0, 3)} and len(got) == 12
