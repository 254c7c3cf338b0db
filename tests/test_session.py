"""Jobs that write work in a local session whose checkpoint folder is unset."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile
import textwrap

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_writing_jobs_without_a_checkpoint_setting(data_dir):
    base = os.path.join(data_dir, "sf0.001")
    script = textwrap.dedent(f"""
        import sys
        sys.path.insert(0, {ROOT!r})
        from pyspark.sql import SparkSession
        from tablewright.plans import covid, housing
        spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
        assert not spark.conf.get("spark.checkpoint.dir", None)
        print("LAYOUT", covid.covid_layout(spark, {base!r}).count())
        print("DUPS", housing.housing_find_duplicates(spark, {base!r}).count())
        print("STAGE", covid.covid_stage_vaccinations(spark, {base!r}).count())
        spark.stop()
    """)
    env = dict(os.environ, SPARK_CONF_DIR=tempfile.mkdtemp(prefix="no-defaults-", dir="/tmp"))
    out = subprocess.run([sys.executable, "-c", script], capture_output=True, text=True, timeout=600, env=env)
    assert out.returncode == 0, out.stderr[-2000:]
    lines = dict(line.split() for line in out.stdout.splitlines() if line.split()[:1] in (["LAYOUT"], ["DUPS"], ["STAGE"]))
    assert int(lines["LAYOUT"]) > 0 and int(lines["STAGE"]) > 0 and "DUPS" in lines
