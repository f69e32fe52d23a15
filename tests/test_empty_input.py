"""Test that every job succeeds when the input tables are empty."""

import pytest

from tallyhouse.cli import discover_jobs
from tests.builders import (
    HEADER_CSV_COLUMNS,
    ITEM_CSV_COLUMNS,
    build_csv_bytes,
    write_tables,
)

EMPTY_INPUT_ROW_COUNTS = {
    "sales_total": 1,
    "explain_total": 5,
    "invoice_missing_information": 12,
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    (data_dir / "202501_NFs_Cabecalho.csv").write_bytes(
        build_csv_bytes([HEADER_CSV_COLUMNS])
    )
    (data_dir / "202501_NFs_Itens.csv").write_bytes(build_csv_bytes([ITEM_CSV_COLUMNS]))
    return write_tables(data_dir)


@pytest.fixture(scope="module")
def results(spark, empty_dir, for_each_job):
    return for_each_job(lambda name: discover_jobs()[name](spark, empty_dir).collect())


@pytest.mark.parametrize("name", discover_jobs())
def test_job_runs_on_empty_tables(results, name):
    assert len(results[name].result()) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
