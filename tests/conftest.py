from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

from tests import shops
from tests.helpers import get_data_dir
from tillwright.session import build_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        # Keep small tables spread across several tasks so that partition boundaries are tested.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_shop() -> str:
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_shop() -> str:
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def hostile_shop(tmp_path_factory) -> str:
    return shops.write_input_tables(
        tmp_path_factory.mktemp("hostile"), **shops.make_fuzzed_tables(seed=7)
    )


@pytest.fixture(scope="session")
def extreme_shop(tmp_path_factory) -> str:
    return shops.write_input_tables(
        tmp_path_factory.mktemp("extreme"), **shops.make_boundary_tables()
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory) -> str:
    return shops.write_input_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def shop(tmp_path_factory):
    """Return a factory that writes the given tables to a new input directory."""
    return lambda **tables: shops.write_input_tables(
        tmp_path_factory.mktemp("shop"), **tables
    )


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "warehouse")
