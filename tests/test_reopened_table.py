"""A stored people table changed by a second process that knows only where it lies."""

import os
import subprocess
import sys

from laneway.plans import people
from tests.oracle import assert_same_rows

SECOND = """
import sys
from laneway.plans import people
from laneway.session import build_session
spark = build_session("local[2]", spark__sql__shuffle__partitions="4")
people.upsert_reopened_people(spark, sys.argv[1], sys.argv[2]).write.parquet(sys.argv[3])
"""


def test_second_process_keeps_key_columns_and_defaults(spark, sf001, tmp_path):
    people.widened_people_table(spark, sf001, str(tmp_path / "table"))
    result = str(tmp_path / "result")
    command = [sys.executable, "-c", SECOND, sf001, str(tmp_path / "table"), result]
    paths = os.pathsep.join(p for p in sys.path if p)
    subprocess.run(command, check=True, cwd=tmp_path, env=os.environ | {"PYTHONPATH": paths})
    assert_same_rows(spark.read.parquet(result), people.REOPEN_KEYED_TABLE_SQL, sf001)
