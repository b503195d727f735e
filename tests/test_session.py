"""A session that nobody gave a checkpoint folder runs the jobs that cut their lineage."""

from __future__ import annotations

import os
import subprocess
import sys

SCRIPT = """
import sys
from pyspark.sql import SparkSession
from stintwise.plans.prepare_jobs import clean_team_race_events
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2").getOrCreate()
assert clean_team_race_events(spark, sys.argv[1]).count() > 0
"""


def test_cleaning_runs_first_in_a_plain_session(sf0001):
    env = os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)}
    done = subprocess.run([sys.executable, "-c", SCRIPT, sf0001], env=env, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
