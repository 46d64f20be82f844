from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from paceline.operators.skew import SKEW_THRESHOLD_CONF
from paceline.session import build_session, temporary_settings
from paceline.sinks.store import Store
from paceline.sources.tables import Tables
from paceline.streaming.job import StreamJob
from tests.awkward_tables import write_edge_case_tables, write_tables
from tests.streams import StreamInputFolder


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session with a deliberately non-UTC time zone, since results must not depend on that setting."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("paceline-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def tables(spark, awkward_dir) -> Tables:
    return Tables(spark, awkward_dir)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def inbox(spark, tmp_path) -> StreamInputFolder:
    return StreamInputFolder(spark, tmp_path)


@pytest.fixture
def job(spark, tmp_path) -> StreamJob:
    return StreamJob.at(spark, str(tmp_path / "job"))


@pytest.fixture
def at_scale(spark) -> Iterator[None]:
    """Exercise large-scale code paths on small inputs by disabling auto-broadcast and lowering the skew threshold."""
    with temporary_settings(
        spark,
        {SKEW_THRESHOLD_CONF: "120", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        yield
