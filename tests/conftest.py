from __future__ import annotations

import os
from contextlib import chdir

import pytest

from rowtide.session import build_session
from rowtide.sources.registry import SchemaRegistry
from rowtide.streaming.consumer import Consumer
from tests.support import odd_data
from tests.support.frames import ONE_FILE_PER_BATCH, TINY_SLICES, session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # The tests run thousands of tiny plans once each, so the optimising JIT compiler only adds overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        # Results must not depend on the time zone, so use one with an unusual UTC offset.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    # Start in a temp directory so Spark leaves no files in the repo and, as on a cluster, workers cannot import the library.
    with chdir(tmp_path_factory.mktemp("session")):
        session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, sample_dir):
    directory = tmp_path_factory.mktemp("odd")
    odd_data.write(directory, sample_dir)
    return str(directory)


@pytest.fixture
def tiny_slices(spark):
    """Treat every key with more than a few rows as hot."""
    with session_settings(spark, TINY_SLICES):
        yield


@pytest.fixture
def one_file_per_batch(spark):
    with session_settings(spark, ONE_FILE_PER_BATCH):
        yield


@pytest.fixture(params=["sample", "odd"])
def data_dir(request):
    """Provide the unmodified sample data, or edge-case data with hot-key splitting and multiple micro-batches."""
    if request.param == "odd":
        request.getfixturevalue("tiny_slices")
        request.getfixturevalue("one_file_per_batch")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="session")
def registry(spark, odd_dir):
    return SchemaRegistry.at(spark, f"{odd_dir}/schema_versions.parquet")


@pytest.fixture
def consumer(tmp_path):
    return Consumer("test", str(tmp_path / "consumers"))
