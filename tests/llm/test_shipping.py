"""Workers need no installation of the package: it travels with the jobs."""

import os
import subprocess
import sys

import viewcast

SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from pyspark.sql import SparkSession
from viewcast.llm import packing
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
docs = spark.createDataFrame([(1, "one two"), (2, None)], "doc_id long, text string")
print("tokens", sum(r.length for r in packing.pack(docs, packing.word_vocabulary()).collect()))
"""


def test_packing_runs_where_workers_lack_the_package(tmp_path):
    """Only the script itself knows the package's folder; its workers start elsewhere."""
    root = os.path.dirname(os.path.dirname(viewcast.__file__))
    environment = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", SCRIPT, root], cwd=tmp_path, env=environment, capture_output=True, text=True, timeout=300)
    assert "tokens 4" in done.stdout, done.stderr[-2000:]
