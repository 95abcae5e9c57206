"""A session without a configured checkpoint folder, as a new user starts one."""

from __future__ import annotations

import os
import subprocess
import sys

from tests.conftest import ROOT, data_dir

PLAIN_RUN = """
import sys
from pyspark.sql import SparkSession
from quotepanel.plans import feed, reports
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
spark.conf.set("spark.sql.shuffle.partitions", "2")
assert spark.conf.get("spark.checkpoint.dir", None) is None
print("rows", reports.etf_weekly_report_job(spark, sys.argv[1]).count(), feed.candle_ingest_job(spark, sys.argv[1]).count())
"""


def test_jobs_run_on_a_session_without_a_checkpoint_folder(tmp_path):
    (tmp_path / "spark-defaults.conf").write_text("")
    env = os.environ | {"PYTHONPATH": ROOT, "SPARK_CONF_DIR": str(tmp_path)}
    done = subprocess.run([sys.executable, "-c", PLAIN_RUN, data_dir("sf0.001")], env=env,
                          capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    counts = done.stdout.split("rows ")[1].split()
    assert int(counts[0]) > 0 and int(counts[1]) > 0
