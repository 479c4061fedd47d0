"""The command-line runner finds every job and writes a result."""

from __future__ import annotations

import os
import tempfile

import pytest

from ledgerline.__main__ import main
from tests.conftest import data_dir


def test_runs_a_job_to_parquet(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "shape")
    main(["raw_table_shape", data_dir("sf0.001"), "--output", out])
    row = spark.read.parquet(out).first()
    assert row.column_count == 8 and row.row_count > 0


def test_help_lists_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "sales_by_country" in capsys.readouterr().out
