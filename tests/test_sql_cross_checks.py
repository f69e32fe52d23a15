"""Check that each job with a DuckDB reference query matches its columns, types and rows."""

import importlib
import importlib.util

import pytest

from tallyhouse.cli import discover_jobs
from tests.comparing import assert_matches_sql


def get_reference_sql(job_name):
    module_name = f"{discover_jobs()[job_name].__module__}_sql"
    if importlib.util.find_spec(module_name):
        return getattr(importlib.import_module(module_name), job_name.upper(), None)
    return None


@pytest.fixture(scope="module")
def comparisons(spark, sample_dir, for_each_job):
    def compare(job_name):
        assert_matches_sql(
            discover_jobs()[job_name](spark, sample_dir),
            sample_dir,
            get_reference_sql(job_name),
        )

    return for_each_job(compare)


@pytest.mark.parametrize(
    "name", [name for name in discover_jobs() if get_reference_sql(name)]
)
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()
