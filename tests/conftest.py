import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhouse.execution import build_session
from tallyhouse.storage import SharedPath
from tests.builders import TABLE_COLUMNS, build_arrow_table
from tests.odd_rows import EDGE_CASE_ROWS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    # Two attempts per task, so that retries can be tested.
    session = build_session("tallyhouse-tests", "local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def settings(spark):
    """Override Spark session settings for one test: ``settings({name: value})``."""
    original_values = {}

    def apply_overrides(overrides):
        for name, value in overrides.items():
            original_values.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_overrides
    for name, value in original_values.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="session")
def sample_dir(data_root, tmp_path_factory) -> str:
    """Return a directory with the smallest sample tables plus the edge-case rows."""
    folder = tmp_path_factory.mktemp("sample")
    for name in TABLE_COLUMNS:
        edge_cases = build_arrow_table(name, EDGE_CASE_ROWS.get(name, []))
        sample = pq.read_table(data_root / "sf0.001" / f"{name}.parquet")
        combined = pa.concat_tables(
            [edge_cases, sample.select(edge_cases.column_names).cast(edge_cases.schema)]
        )
        pq.write_table(combined, folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture
def out(spark, tmp_path) -> SharedPath:
    """Return a test output directory, with a space in its name to exercise path handling."""
    return SharedPath(spark, str(tmp_path / "out put"))


@pytest.fixture
def many_blocks(settings):
    """Disable shuffle partition coalescing, so that groups span tasks as they do at scale."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture(scope="module")
def for_each_job(request):
    """Submit ``check(name)`` for the job ``name`` parameter of each selected test in the module.

    Query planning dominates on small tables, so jobs run concurrently. Returns a future per name,
    which re-raises any exception from the check.
    """
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    job_names = [item.callspec.params["name"] for item in selected_tests]
    pool = ThreadPoolExecutor(4)
    yield lambda check: {name: pool.submit(check, name) for name in job_names}
    pool.shutdown(cancel_futures=True)
