"""Shared test fixtures."""

import pytest

from tests.odd_feed import make_edge_case_tables
from tests.support import data_dir, start_session, write_dataset
from tradewind.deployment import Deployment, Route
from tradewind.model import TOPICS
from tradewind.sources.topics import FileTopics
from tradewind.workspace import Workspace


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(str(tmp_path_factory.mktemp("warehouse")))
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def datasets(spark, tmp_path_factory):
    """Return the directories of the realistic sample, edge-case and empty datasets."""
    return {
        "sample": data_dir("sf0.01"),
        "odd": write_dataset(tmp_path_factory.mktemp("odd"), make_edge_case_tables()),
        "empty": write_dataset(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture
def setting(spark):
    """Yield a function that overrides a Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def workspace(spark):
    return Workspace.scratch(spark)


@pytest.fixture
def deployment(spark, workspace):
    """Return a deployment with empty file-based topics and routes to file-based tables that do not exist yet."""
    routes = [Route.of(workspace, topic) for topic in TOPICS]
    return Deployment(workspace, FileTopics(spark, workspace.path("topics")), routes)
