"""Shared pytest fixtures."""

import os
from pathlib import Path

import pytest

from starmill.mart.store import Mart
from starmill.session import build_session
from tests.helpers import write_tables
from tests.odd_tables import generate_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    java_options = (
        # The test data is tiny, so minimize the time the JVM spends on JIT compilation.
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xms3g"
        f" -Duser.timezone=UTC -Dderby.system.home={spark_dir}"
    )
    session = build_session(
        {
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": java_options,
            "spark.checkpoint.dir": str(spark_dir / "shared"),
            "spark.sql.codegen.fallback": "false",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def folders(data_root, tmp_path_factory):
    """Map each test dataset name to the directory containing its input tables."""
    return {
        "sample": str(data_root / "sf0.01"),
        "large": str(data_root / "sf0.1"),
        "odd": write_tables(
            tmp_path_factory.mktemp("odd"), **generate_edge_case_tables()
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def mart(spark, tmp_path):
    return Mart(spark, str(tmp_path / "mart"))
