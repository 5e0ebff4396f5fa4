"""The command-line runner lists the jobs and runs one."""

from __future__ import annotations

import tempfile

from wardflow import cli
from wardflow.plans import cohort
from wardflow.sources import tables
from wardflow.sources.sinks import read_latest


def test_runs_a_reporting_job(spark, sf0001, capsys):
    out = tempfile.mkdtemp(prefix="wardflow-cli-test-")
    assert cli.main(["lab_units", sf0001, "--out", out]) == 0
    assert read_latest(spark, f"{out}/lab_units").count() > 0


def test_runs_a_writing_job(spark, sf0001):
    out = tempfile.mkdtemp(prefix="wardflow-cli-test-")
    assert cli.main(["build_wide_table", sf0001, "--out", out]) == 0
    expected = cohort.wide_table_of(tables.observations(spark, sf0001)).count()
    assert read_latest(spark, f"{out}/build_wide_table").count() == expected
