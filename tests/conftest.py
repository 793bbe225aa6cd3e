from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

from panelmill.session import build_session
from tests.awkward_rows import generate_edge_case_rows
from tests.support import LARGE_SCALE_CONF, data_folder, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    spark_conf = {
        "spark.sql.shuffle.partitions": "2",
        "spark.default.parallelism": "2",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-Xms3g -XX:+UseParallelGC -XX:+UseTransparentHugePages",
    }
    session = build_session("panelmill-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def large_scale(spark) -> SparkSession:
    """Return a new session configured with ``LARGE_SCALE_CONF``."""
    session = spark.newSession()
    for key, value in LARGE_SCALE_CONF.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="session")
def sample() -> str:
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_rows())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})
