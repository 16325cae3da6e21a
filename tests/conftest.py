import os

import pytest

from gridshade import scratch
from gridshade.session import build_session
from tests.fleet import Fleet
from tests.messy_fleet import generate_messy_fleet
from tests.plans import execute_and_get_plan


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("OFF")
    yield session
    scratch.clear(session)
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(settings):
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the executed plan of each DataFrame materialized by `scratch.write_through`."""
    plans, write_through = [], scratch.write_through

    def write_and_capture_plan(df, path):
        materialized_df = write_through(df, path)
        plans.append(execute_and_get_plan(df))
        return materialized_df

    monkeypatch.setattr(scratch, "write_through", write_and_capture_plan)
    return plans


@pytest.fixture(scope="session")
def sample_dir():
    """Directory of realistic source tables covering about a hundred stations."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    """Directory of source tables for a small fleet with many edge-case rows of every kind."""
    return generate_messy_fleet(seed=1).write(tmp_path_factory.mktemp("messy"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Directory of empty source tables."""
    return Fleet().write(tmp_path_factory.mktemp("empty"))
