"""A session that names no checkpoint folder still runs jobs that write intermediate tables."""

import os
import subprocess
import sys

SCRIPT = """
from pyspark.sql import SparkSession
from gridline import jobs, session
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2").getOrCreate()
assert spark.conf.get("spark.checkpoint.dir", None) is None
print("rows", jobs.build_race_dataset(spark, {folder!r}).count())
print("same", session.default_location(spark, "a", "b") == session.default_location(spark, "a", "b"))
"""


def test_jobs_run_without_a_named_folder(data_root, tmp_path):
    script = SCRIPT.format(folder=os.path.join(data_root, "sf0.001"))
    # An empty settings folder, so that none is named elsewhere on this machine.
    env = dict(os.environ, SPARK_CONF_DIR=str(tmp_path), PYTHONPATH=os.pathsep.join(p for p in sys.path if p) + os.pathsep + os.getcwd())
    out = subprocess.run([sys.executable, "-c", script], env=env, capture_output=True, text=True, timeout=300)
    assert out.returncode == 0, out.stderr[-2000:]
    assert "same True" in out.stdout and int(out.stdout.split("rows ")[1].split()[0]) > 0
