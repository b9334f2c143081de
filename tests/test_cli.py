"""The command-line runner finds every job and writes a result."""

import os
import tempfile

from folioflow import cli


def test_runs_a_job_to_parquet(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "aum")
    assert cli.main(["current_aum", "--tables", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == cli.jobs()["current_aum"](spark, sf0001).count()
