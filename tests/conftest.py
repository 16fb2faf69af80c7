from __future__ import annotations

import os
from pathlib import Path

import pytest

from innpick.session import get_local_session
from tests.awkward_data import write_edge_case_tables
from tests.helpers import large_table_plans


@pytest.fixture(scope="session")
def spark():
    session = get_local_session(8, memory="4g", **{"spark.sql.shuffle.partitions": "4"})
    yield session
    session.stop()


def get_sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder, seed=1)
    return str(folder)


@pytest.fixture
def as_if_large(spark):
    with large_table_plans(spark):
        yield
