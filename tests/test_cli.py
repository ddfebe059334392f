"""The command line runs a job into Parquet and builds a warehouse, in this process."""

from __future__ import annotations

from starforge.__main__ import main
from starforge.session import build_session


def test_running_session_keeps_its_settings(spark):
    before = spark.conf.getAll
    assert build_session().conf.getAll == before


def test_run_job_to_parquet(spark, sf0001, tmp_path):
    out = str(tmp_path / "trend")
    main(["run", "trends.trend_demographic", "--raw", sf0001, "--out", out])
    assert spark.read.parquet(out).count() > 0


def test_build_command(spark, sf0001, tmp_path):
    out = str(tmp_path / "warehouse")
    main(["build", "--raw", sf0001, "--out", out])
    assert spark.read.parquet(f"{out}/i94data").count() > 0


def test_run_streaming_job(spark, sf0001, tmp_path):
    out = str(tmp_path / "counts")
    main(["run", "streaming.arrivals.stream_daily_port_counts", "--raw", sf0001, "--out", out])
    assert spark.read.parquet(out).count() > 0
