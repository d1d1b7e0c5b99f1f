"""Shared pytest fixtures for the Spark session, test datasets and fault injection."""

import os
from contextlib import contextmanager

import pytest

from quaylog import filesystem
from quaylog.session import build_session


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.001,awkward,empty",
        help="tables for the whole-query tests: folders of TEST_DATA_DIR, awkward[SEED] or empty",
    )
    parser.addoption(
        "--setting", action="append", default=[], help="a Spark setting, NAME=VALUE"
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("tables").split(",")
        metafunc.parametrize("data_dir", dataset_names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory, pytestconfig):
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        # Use neither UTC nor the chat data's time zone, to expose time-zone-dependent results.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    settings.update(
        option.split("=", 1) for option in pytestconfig.getoption("setting")
    )
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    """Return the directory of the smallest sample dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(params=["sf0.01", "sf0.1"])
def large_dir(request):
    """Return the directory of a sample dataset large enough to measure model accuracy."""
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture
def stop_before(monkeypatch):
    """Return a function that makes the next write matching a path fragment fail before commit."""

    def inject_failure(path_fragment: str) -> None:
        def failing_touch(spark, path):
            if path_fragment not in path:
                return original_touch(spark, path)
            monkeypatch.setattr(filesystem, "touch", original_touch)
            raise OSError("stopped by the test")

        monkeypatch.setattr(filesystem, "touch", failing_touch)

    original_touch = filesystem.touch
    return inject_failure


@pytest.fixture
def crash_at_move(monkeypatch):
    """Return a context manager that fails a move to a matching path, and any rollback after it."""

    @contextmanager
    def simulate_crash(path_fragment: str):
        failed_targets = []

        def failing_move(spark, source, target):
            if failed_targets or path_fragment in target:
                failed_targets.append(target)
                raise OSError("stopped by the test")
            original_move(spark, source, target)

        with monkeypatch.context() as patch, pytest.raises(
            OSError, match="stopped by the test"
        ):
            patch.setattr(filesystem, "move", failing_move)
            yield

    original_move = filesystem.move
    return simulate_crash


@pytest.fixture
def root(tmp_path):
    """Return an output directory whose name contains glob metacharacters."""
    return str(tmp_path / "store [1]")
