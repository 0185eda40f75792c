"""Shared fixtures for the Spark session and test data."""

import contextlib
import os

import pytest
from pyspark.sql import SparkSession

from tests import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a session with task retries enabled and a daylight saving time zone to expose UTC handling bugs.

    It starts outside the repository, so its Python workers cannot import the library, as on a cluster. Checksum
    files and per-stream class loaders are disabled, since they double the runtime of the many small jobs.
    """
    builder = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.hadoop.fs.file.impl", "org.apache.hadoop.fs.RawLocalFileSystem")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    with contextlib.chdir(tmp_path_factory.mktemp("spark")):
        session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sample captures sf0.001, sf0.01 and sf0.1."""
    return os.environ.get("TEST_DATA_DIR") or pytest.fail(
        "set TEST_DATA_DIR to the folder of the sample tables"
    )


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    capture_dir = str(tmp_path_factory.mktemp("awkward"))
    awkward.write_capture(capture_dir)
    return capture_dir


@pytest.fixture
def folder(tmp_path):
    """Return a temporary path for a job's output."""
    return str(tmp_path / "output")


@pytest.fixture
def configure(spark):
    """Provide a function that overrides the session configuration for the duration of one test."""
    overridden_keys = []

    def set_conf(settings):
        for key, value in settings.items():
            spark.conf.set(key, value)
            overridden_keys.append(key)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)
