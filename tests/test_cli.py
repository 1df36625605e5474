"""The command-line runner lists jobs and stores a job's result."""

import os
import tempfile

import pyarrow.parquet as pq

from catalog_spark.__main__ import main


def test_list_and_run(spark, data_dir, capsys):
    assert main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    assert "union_products" in names and "stage_counts" in names
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "counts")
    assert main(["stage_counts", os.path.join(data_dir, "sf0.001"), out]) == 0
    assert pq.read_table(out).num_rows > 0
