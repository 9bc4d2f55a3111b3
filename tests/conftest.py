"""Shared pytest fixtures."""

import os
from itertools import count
from pathlib import Path

import pytest

from rollbook.session import build_session
from rollbook.sources.parquet import read_extract
from rollbook.storage import scratch
from rollbook.storage.tables import open_store
from tests.support.rows import write_source
from tests.support.settings import CLUSTER_LIKE_CONFIG


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """Return the directory containing the sample extracts sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture
def source(tmp_path):
    """Provide a factory that writes rows as an extract and returns its directory."""
    counter = count()
    return lambda *rows: write_source(tmp_path / f"source{next(counter)}", rows)


@pytest.fixture
def extract(spark, source):
    """Provide a factory that writes rows as an extract and reads it back."""
    return lambda *rows: read_extract(spark, source(*rows))


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def store(spark, output_dir):
    return open_store(spark, output_dir)


@pytest.fixture
def scratch_dir(tmp_path, monkeypatch):
    """Use a per-test scratch directory, since other applications may share the session's."""
    monkeypatch.setattr(
        scratch, "_checkpoint_root", lambda _: str(tmp_path / "scratch")
    )
    return tmp_path / "scratch"


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of a test."""
    original_settings = {}

    def apply_overrides(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_on_a_cluster(configure):
    """Configure Spark to plan queries on small tables as it would at cluster scale."""
    configure(CLUSTER_LIKE_CONFIG)
