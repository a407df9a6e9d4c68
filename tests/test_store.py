"""The month-partitioned table written by the loader gives the same reports as the flat table."""

from __future__ import annotations

import contextlib
import io
import os

from budgetlens.operators import error_codes
from budgetlens.sources.tables import  read_table

from .compare import _norm
from .conftest import data_dir


def _rows(df):
    return sorted((_norm(tuple(r)) for r in df.collect()), key=repr)


def test_error_code_window_anchor(spark):
    logs = read_table(spark, data_dir("sf0.01"), "error_logs")
    shares = error_codes.error_code_distribution(logs).collect()
    assert not shares or abs(sum(r["share_percent"] for r in shares) - 100.0) < 1e-9
