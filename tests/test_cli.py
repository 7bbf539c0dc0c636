"""The command line runs a job end to end in its own Spark process."""

import json
import os
import subprocess
import sys
from pathlib import Path

from tests.test_exports import LOG_CSV, POLLUTANTS_CSV, READINGS_CSV

ROOT = Path(__file__).resolve().parents[1]


def report(data: str, out: Path, *options: str) -> dict:
    """The answers that the command writes."""
    done = subprocess.run(
        [sys.executable, "-m", "sensorframe", "report", "--data", data, "--out", str(out), "--master", "local[2]", *options],
        env={**os.environ, "PYTHONPATH": str(ROOT)}, capture_output=True, text=True, timeout=600,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    parts = [p for p in out.iterdir() if p.name.startswith("part-")]
    lines = [line for p in parts for line in p.read_text().splitlines() if line.strip()]
    assert len(lines) == 1
    return json.loads(lines[0])["target"]


def test_report_from_the_command_line(sf0001, tmp_path):
    assert set(report(sf0001, tmp_path / "answers")) == {"Q1", "Q2", "Q3", "Q4", "Q5", "Q6"}


def test_report_on_csv_exports(tmp_path):
    """The exports are made up."""
    for name, text in [("readings", READINGS_CSV), ("instrument_log", LOG_CSV), ("pollutants", POLLUTANTS_CSV)]:
        (tmp_path / f"{name}.csv").write_text(text, encoding="utf-8")
    answers = report(str(tmp_path), tmp_path / "answers", "--csv")
    assert (answers["Q1"], answers["Q4"], answers["Q6"]["Very bad"]) == (0.005, 101, 1)
