"""Tests for interrupting, resuming, refreshing, publishing and deleting from the persisted marts."""

import shutil
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from martwright.plans.shipments import logistics_charge_dump
from martwright.sources.schemas import SchemaError
from tests.builders import line, listing, order, org, write_table

AS_OF = date(2021, 2, 1)


def simulate_crash(*_):
    raise InterruptedError


def test_single_job_rejects_source_with_missing_column(spark, extract_of, tmp_path):
    invoices_path = f"{extract_of()}/invoices.parquet"
    pq.write_table(
        pq.read_table(invoices_path).drop_columns("current_active"), invoices_path
    )
    with pytest.raises(SchemaError, match="current_active is missing"):
        logistics_charge_dump(spark, str(Path(invoices_path).parent), str(tmp_path))
    assert not list(tmp_path.iterdir())
