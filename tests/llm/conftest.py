from contextlib import contextmanager

import pytest
from pyspark import TaskContext

from tallyhouse.task_files import publish_file


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def lose_first_attempts(monkeypatch):
    """Patch a module so each task's first attempt fails between writing and committing its file."""

    @contextmanager
    def flaky_publish_file(location):
        with publish_file(location) as file:
            yield file
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("machine lost")

    return lambda module: monkeypatch.setattr(
        module, "publish_file", flaky_publish_file
    )
