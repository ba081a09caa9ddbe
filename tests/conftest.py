import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from ledgerhound.operators import joins
from ledgerhound.session import build_session, temporary_settings
from ledgerhound.sources import scratch
from tests.builders import make_edge_case_tables, write_inputs

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("Set TEST_DATA_DIR to the folder that holds the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return a directory of input tables with 20,000 payments."""
    return _data_folder("sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return a directory of input tables with 2,000 payments."""
    return _data_folder("sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Return a directory of small input tables with nulls, ties, boundary values and edge-case strings."""
    return write_inputs(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def large_table_paths(spark):
    """Return a context manager that forces large-table code paths via lower broadcast and hot-key thresholds."""

    @contextmanager
    def force_large_table_paths():
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(scratch, "BROADCAST_MAX_ROWS", 0)
            patch.setattr(joins, "HEAVY_KEYS", 2)
            patch.setattr(joins, "HEAVY_FROM_ROWS", 5)
            with temporary_settings(
                spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
            ):
                yield

    return force_large_table_paths


@pytest.fixture
def as_if_large(large_table_paths):
    with large_table_paths():
        yield
