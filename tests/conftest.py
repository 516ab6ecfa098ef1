from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from eventlens.folders import HadoopPath
from eventlens.session import build_session
from eventlens.sources.tables import SCHEMAS
from tests.odd_feeds import generate_edge_case_feeds
from tests.support import LandingZone


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone, so use one with an unusual UTC offset.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("eventlens tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_tables() -> Path:
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.fixture(scope="session")
def large_tables() -> Path:
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.1"


@pytest.fixture(scope="session")
def odd_tables(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Path:
    landing = LandingZone(spark, tmp_path_factory.mktemp("odd"))
    for feed, rows in generate_edge_case_feeds().items():
        # Interleave rows across two files and reverse the second, so ordering can only come from seq.
        landing.add(feed, rows[::2])
        landing.add(feed, rows[1::2][::-1])
    return landing.folder


@pytest.fixture(scope="session")
def empty_tables(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Path:
    landing = LandingZone(spark, tmp_path_factory.mktemp("empty"))
    for feed in SCHEMAS:
        landing.add(feed, [])
    return landing.folder


@pytest.fixture
def landing(spark: SparkSession, tmp_path: Path) -> LandingZone:
    return LandingZone(spark, tmp_path / "landing")


@pytest.fixture
def output(spark: SparkSession, tmp_path: Path) -> HadoopPath:
    return HadoopPath(spark, str(tmp_path / "output"))
