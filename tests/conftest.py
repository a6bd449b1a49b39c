"""Shared pytest fixtures for the Spark session and input directories."""

import os
from contextlib import contextmanager

import pytest

from fitloom.session import build_session
from fitloom.sources.folders import OutputFolder
from fitloom.sources.tables import SCHEMAS
from tests import awkward
from tests.support import copy_tables, append_input_file

FIXED_TABLES = ("species", "saved_scalers", "saved_units", "saved_trees")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        # maxFailures=2 allows a failed task to be retried, as it would be on a cluster.
        "local[*, 2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "3g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def configured(spark):
    """Return a context manager that temporarily overrides the Spark session config."""

    @contextmanager
    def override_conf(settings: dict[str, str]):
        original_conf = {key: spark.conf.get(key, None) for key in settings}
        for key, value in settings.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)

    return override_conf


def _get_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_dir():
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, small_dir, tmp_path_factory):
    """Create an input directory of edge-case tables, each split across three files."""
    data_dir = tmp_path_factory.mktemp("awkward")
    copy_tables(data_dir, small_dir, *FIXED_TABLES)
    for table_name, rows in awkward.tables().items():
        for offset in range(3):
            append_input_file(data_dir, table_name, rows[offset::3])
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(spark, small_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    copy_tables(data_dir, small_dir, *FIXED_TABLES)
    for table_name in set(SCHEMAS) - set(FIXED_TABLES):
        append_input_file(data_dir, table_name, [])
    return str(data_dir)


@pytest.fixture
def own_dir(spark, small_dir, tmp_path):
    """Create a writable per-test input directory with only the species and saved model tables."""
    copy_tables(tmp_path / "input", small_dir, *FIXED_TABLES)
    return str(tmp_path / "input")


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def plan_of(capsys):
    """Return a function that captures a DataFrame's physical plan as a string."""

    def explain(df) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def stopping_at(monkeypatch):
    """Return a context manager that injects a failure just before the given entry is published."""
    original_publish = OutputFolder.publish

    @contextmanager
    def inject_failure(entry: str):
        def failing_publish(folder, name, write):
            if folder.location(name).endswith(entry):
                raise RuntimeError("stopped by the test")
            original_publish(folder, name, write)

        with (
            monkeypatch.context() as patch,
            pytest.raises(Exception, match="stopped by the test"),
        ):
            patch.setattr(OutputFolder, "publish", failing_publish)
            yield

    return inject_failure
