"""The command-line entry point lists the jobs and writes results to new paths only."""

import os
import tempfile

import pytest

from procura import __main__ as cli


def test_every_data_job_is_offered():
    names = cli.job_names()
    assert {"purchase_fact", "anomaly_report", "stream_purchase_fact", "top_vendor_spend"} <= set(names)
    assert not any(n.startswith("_") for n in names) and "tables" not in names


def test_out_writes_a_new_path_and_refuses_an_existing_one(spark, data_root):
    src = os.path.join(data_root, "sf0.001")
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "vendors")
    cli.main(["top_vendor_spend", src, "--out", out])
    assert spark.read.parquet(out).count() == 10
    with pytest.raises(Exception):
        cli.main(["top_vendor_spend", src, "--out", out])
    assert spark.read.parquet(out).count() == 10


def test_a_report_is_dated_from_the_command_line(spark, data_root):
    src, folder = os.path.join(data_root, "sf0.001"), tempfile.mkdtemp(prefix="run-")
    for day in ("2026-01-01", "2026-01-11"):
        cli.main(["open_requisitions", src, "--as-of", day, "--out", os.path.join(folder, day)])
    ages = [spark.read.parquet(os.path.join(folder, d)).agg({"days_open": "max"}).first()[0] for d in ("2026-01-01", "2026-01-11")]
    assert ages[1] - ages[0] == 10
