"""Shared Spark session and input data fixtures."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from jobmart.operators.skew import HOT_GROUP_ROWS
from jobmart.plans.history import History
from jobmart.session import build_session
from jobmart.sources.extracts import Extracts, read_sources
from jobmart.sources.mart import Mart, ensure_mart
from jobmart.sources.scratch import materialize
from tests import worked_case
from tests.builders import write_extracts
from tests.messy import generate_messy_extracts


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a session in a time zone with DST to expose any dependence on the time zone."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def skewed_spark(spark) -> SparkSession:
    """Create a session with a low hot-key threshold, so small groups trigger skew handling."""
    session = spark.newSession()
    session.conf.set(HOT_GROUP_ROWS, "12")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy_source(tmp_path_factory) -> str:
    return write_extracts(
        tmp_path_factory.mktemp("messy"), **generate_messy_extracts(seed=1)
    )


@pytest.fixture(scope="session")
def extracts_of(spark, tmp_path_factory) -> Callable[..., Extracts]:
    """Return a factory that builds extracts from lists of rows."""

    def make_extracts(**tables: list[dict]) -> Extracts:
        return read_sources(
            spark, write_extracts(tmp_path_factory.mktemp("extracts"), **tables)
        )

    return make_extracts


@pytest.fixture(scope="session")
def worked(extracts_of) -> History:
    return History(extracts_of(**worked_case.TABLES))


@pytest.fixture(scope="session")
def worked_profiles(worked) -> DataFrame:
    return materialize(worked.profiles)


@pytest.fixture(scope="session")
def worked_baselines(worked) -> tuple[DataFrame, DataFrame]:
    return worked.both_baselines()


@pytest.fixture
def mart(spark, tmp_path) -> Mart:
    return ensure_mart(spark, str(tmp_path / "mart"))
