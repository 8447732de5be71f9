"""The parallel change-log replay against a one-change-at-a-time replay."""

import random

import duckdb
import pytest
from pyspark.sql import functions as F

from laneway.operators import changelog
from laneway.plans import people as P

LOG_SCHEMA = "change_id bigint, op string, name string, age int, city string"


def brute(base, log):
    state, rejects = dict(base), []
    for cid, op, name, age, city in sorted(log, key=lambda r: r[0]):
        o = op.strip(" ").lower() if op is not None else None
        if name is None:
            rejects.append((cid, op, name, "null_name"))
        elif o not in changelog.VALID_OPS:
            rejects.append((cid, op, name, "unknown_op"))
        elif o in ("insert", "insert_ignore"):
            if name in state:
                rejects.append((cid, op, name, "key_exists"))
            else:
                state[name] = (age, city)
        elif o == "upsert":
            state[name] = (age, city)
        elif name in state:
            if o == "update":
                state[name] = (age, city)
            else:
                del state[name]
        else:
            rejects.append((cid, op, name, "key_missing"))
    return state, rejects


def run(spark, base_rows, log_rows, chunk_ids):
    base = spark.createDataFrame(base_rows, "name string, age int, city string")
    log = spark.createDataFrame(log_rows, LOG_SCHEMA)
    valid, refused = changelog.normalize(log)
    replayed = changelog.replay(base, valid, chunk_ids=chunk_ids)
    final = {r.name: (r.age, r.city) for r in changelog.final_table(base, replayed).collect()}
    rejects = sorted(tuple(r) for r in changelog.rejected_changes(replayed, refused).collect())
    return final, rejects


@pytest.mark.parametrize("seed", [1, 2])
def test_hot_key_across_chunks(spark, seed):
    rnd = random.Random(seed)
    ops = ["insert", "insert_ignore", "upsert", "update", "delete", " Upsert", "DELETE", "merge", None, ""]
    base = [("hot", 1, "a"), ("cold", 2, "b")]
    log = []
    for cid in range(1, 400):
        name = rnd.choice(["hot"] * 6 + ["cold", "new", None])
        log.append((cid, rnd.choice(ops), name, rnd.choice([None, 5, 6]), rnd.choice([None, "x", "y"])))
    expected_state, expected_rejects = brute({n: (a, c) for n, a, c in base}, log)
    final, rejects = run(spark, base, log, chunk_ids=16)
    assert final == expected_state
    assert rejects == sorted(expected_rejects)


def test_final_table_follows_the_changes_in_one_scan(spark):
    """Made-up changes: one key keeps its base row through changes without effect, one gets NULLs, one goes and returns."""
    base = {"kept": (1, "a"), "nulled": (2, "b"), "back": (3, "c"), "still": (4, None)}
    log = [
        (1, "insert", "kept", 9, "x"), (2, "delete", "absent", None, None), (3, "update", "nulled", None, None),
        (4, "delete", "back", None, None), (5, "update", "back", 8, "y"), (6, "insert", "back", 7, None), (7, "insert", "back", 6, "z"),
    ]
    rows = spark.createDataFrame([(name, *row) for name, row in base.items()], "name string, age int, city string")
    valid, _ = changelog.normalize(spark.createDataFrame(log, LOG_SCHEMA))
    final = changelog.final_table(rows, changelog.replay(rows, valid))
    assert {r.name: (r.age, r.city) for r in final.collect()} == brute(base, log)[0]
    # The base twice; the changes for their states, for what earlier chunks carry, and for the names that changed.
    assert final._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 5


def test_people_data_matches_brute_force(spark, odd):
    con = duckdb.connect()
    base = {r[0]: (r[1], r[2]) for r in con.execute(f"select name, age, city from '{odd}/people.parquet'").fetchall()}
    log = con.execute(
        f"select distinct on (change_id) change_id, op, name, age, city from '{odd}/people_changes.parquet'"
    ).fetchall()
    expected_state, expected_rejects = brute(base, log)
    got = {r.name: (r.age, r.city) for r in P.apply_change_log(spark, odd).collect()}
    assert got == expected_state
    rejects = sorted(tuple(r) for r in P.change_log_rejects(spark, odd).collect())
    assert rejects == sorted(expected_rejects)


def test_as_of_before_every_change_is_the_base(spark, odd):
    import datetime

    early = datetime.datetime(2000, 1, 1, tzinfo=datetime.timezone.utc)
    got = sorted(tuple(r) for r in P.people_as_of(spark, odd, at=early).collect())
    base = sorted(tuple(r) for r in P.people(spark, odd).collect())
    assert got == base


def _odd_log(odd):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    base = {r[0]: (r[1], r[2]) for r in con.execute(f"select name, age, city from '{odd}/people.parquet'").fetchall()}
    log = con.execute(
        f"select distinct on (change_id) change_id, epoch_us(changed_at), op, name, age, city "
        f"from '{odd}/people_changes.parquet'"
    ).fetchall()
    return base, log


def test_daily_counts_match_day_by_day_replay(spark, odd):
    import datetime

    base, log = _odd_log(odd)
    def day_of(us):
        return (datetime.datetime(1970, 1, 1) + datetime.timedelta(microseconds=us)).date()

    state, expected = dict(base), []
    for day in sorted({day_of(r[1]) for r in log}):
        rows = [(r[0], r[2], r[3], r[4], r[5]) for r in log if day_of(r[1]) == day]
        after, _ = brute(state, rows)
        inserted = len(set(after) - set(state))
        removed = len(set(state) - set(after))
        modified = sum(1 for k in set(state) & set(after) if state[k] != after[k])
        expected.append((day, len(after), inserted, removed, modified))
        state = after
    got = sorted(tuple(r) for r in P.daily_snapshot_counts(spark, odd).collect())
    assert got == expected


def test_as_of_midpoint_matches_replay(spark, odd):
    base, log = _odd_log(odd)
    stamps = [r[1] for r in log]
    at = (min(stamps) + max(stamps)) // 2
    expected, _ = brute(base, [(r[0], r[2], r[3], r[4], r[5]) for r in log if r[1] <= at])
    got = {r.name: (r.age, r.city) for r in P.people_as_of(spark, odd).collect()}
    assert got == expected


def test_versions_match_one_change_at_a_time(spark):
    """Made-up changes, most of them of one key, over many chunks."""
    pick = random.Random(7)
    base = {"hot": (1, "a"), "cold": (2, "b"), "still": (3, None)}
    log = [
        (k, pick.choice([*changelog.VALID_OPS, "delete"]), pick.choice(["hot"] * 6 + ["cold", "new"]), pick.choice([None, 5]), pick.choice([None, "x"]))
        for k in range(1, 300)
    ]
    open_versions, expected = {name: (*row, None) for name, row in base.items()}, []
    state = dict(base)
    for change in log:
        after, _ = brute(state, [change])
        for name in {n for n in {*state, *after} if state.get(n, "none") != after.get(n, "none")}:
            if name in open_versions:
                expected.append((name, *open_versions.pop(name), change[0]))
            if name in after:
                open_versions[name] = (*after[name], change[0])
        state = after
    expected += [(name, *row, None) for name, row in open_versions.items()]
    rows = spark.createDataFrame([(name, *row) for name, row in base.items()], "name string, age int, city string")
    valid, _ = changelog.normalize(spark.createDataFrame(log, LOG_SCHEMA).withColumn("changed_at", F.current_timestamp()))
    found = changelog.versions(rows, changelog.replay(rows, valid, chunk_ids=16)).drop("from_time").collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_no_changes(spark, odd, tmp_path):
    for name in ("people", "people_changes"):
        rows = spark.read.parquet(f"{odd}/{name}.parquet")
        (rows.limit(0) if name == "people_changes" else rows).write.parquet(f"{tmp_path}/{name}.parquet")
    assert P.daily_snapshot_counts(spark, str(tmp_path)).count() == 0
    assert P.sync_people_copy(spark, str(tmp_path)).count() == 0
    assert P.people_history(spark, str(tmp_path)).where("to_change is null").count() == P.people(spark, odd).count()
