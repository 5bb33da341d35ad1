import os
import tempfile

from brickyard.__main__ import JOBS, main


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    assert "place_orders" in capsys.readouterr().out.split()


def test_runs_a_job_to_parquet(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "report")
    assert main(["customer_report", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(
        f"{sf0001}/customers.parquet").count()
    assert len(JOBS) >= 45
