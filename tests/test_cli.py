"""The command line runs a job by name."""

import os
import subprocess
import sys

from tests.conftest import data_dir

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_cli_runs_a_job_and_writes_its_result(tmp_path):
    out = tmp_path / "bias"
    env = {**os.environ, "PYTHONPATH": ROOT}
    done = subprocess.run(
        [sys.executable, "-m", "nimbuspark", "forecast_bias", data_dir("sf0.001"), "--output", str(out), "--show"],
        cwd=str(tmp_path), env=env, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    assert "pair_count" in done.stdout
    assert any(name.endswith(".parquet") for name in os.listdir(out))
