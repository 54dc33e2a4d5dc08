"""Jobs that keep intermediate tables run in a session without any setting."""

import os
import subprocess
import sys

PLAIN_SESSION = """
import sys
from pyspark.sql import SparkSession
from bramble.plans import genes
from bramble.session import work_dir

spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
assert spark.conf.get("spark.checkpoint.dir", None) is None
assert work_dir(spark, "a").rsplit("/", 2)[0] == work_dir(spark, "b").rsplit("/", 2)[0]
assert genes.gene_pagerank(spark, sys.argv[1]).count() > 0
"""


def test_job_runs_without_a_checkpoint_setting(sf0001, tmp_path):
    # An empty configuration folder keeps the machine's defaults out.
    plain = {**os.environ, "SPARK_CONF_DIR": str(tmp_path)}
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    job = [sys.executable, "-c", PLAIN_SESSION, sf0001]
    run = subprocess.run(job, cwd=root, env=plain, capture_output=True, text=True, timeout=600)
    assert run.returncode == 0, run.stderr[-2000:]
