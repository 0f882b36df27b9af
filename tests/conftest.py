"""Shared pytest fixtures."""

import os
import shutil
from collections.abc import Callable, Iterator
from contextlib import chdir
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from postlens.corpus import Corpus
from postlens.plans.lookup import BROADCAST_LIMIT_SETTING
from postlens.session import build_session
from tests.awkward import write_corpus
from tests.support import write_table

settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    overrides = {
        # Allow one retry per task so that tests can simulate executor loss by failing an attempt.
        "spark.master": "local[*,2]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # The test feed spans this time zone's daylight saving transition, which must not affect any result.
        "spark.sql.session.timeZone": "America/New_York",
    }
    # Start in an empty directory so that, as on a cluster, Python workers cannot import the package.
    with chdir(tmp_path_factory.mktemp("spark")):
        session = build_session(overrides)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def set_conf(spark) -> Iterator[Callable[[str, object], None]]:
    """Override session settings for one test and restore them afterwards."""
    original_conf = {}

    def override_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def beyond_broadcast(set_conf) -> None:
    """Lower the broadcast threshold so that nearly every table exceeds it, as a vocabulary does on a large cluster."""
    set_conf(BROADCAST_LIMIT_SETTING, 600)


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request, set_conf) -> None:
    """Run a test twice: once with broadcast lookup joins enabled and once with them disabled."""
    if request.param == "shuffle":
        set_conf(BROADCAST_LIMIT_SETTING, 0)


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the directory of the mid-sized sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Write the edge-case corpus from ``tests.awkward`` and return its directory."""
    folder = tmp_path_factory.mktemp("awkward")
    write_corpus(folder)
    return str(folder)


@pytest.fixture(scope="session")
def corpus(spark, awkward) -> Corpus:
    return Corpus(spark, awkward)


@pytest.fixture
def altered(awkward, tmp_path_factory) -> Callable[..., str]:
    """Return a factory that copies the edge-case corpus and overwrites the given tables in the copy."""

    def copy_with_overrides(**tables: list[dict]) -> str:
        folder = shutil.copytree(
            awkward, tmp_path_factory.mktemp("altered"), dirs_exist_ok=True
        )
        for name, records in tables.items():
            write_table(Path(folder), name, records)
        return str(folder)

    return copy_with_overrides
