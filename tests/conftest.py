import os
from pathlib import Path

import pytest

from tests.odd_tables import write_edge_case_tables
from topicmill.session import get_session


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        # Thousands of tiny jobs run faster without the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m -XX:+UseSerialGC",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    session = get_session(local_cores=3, settings=settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def set_conf(spark):
    """Override Spark session config for the duration of one test."""
    originals = {}

    def override(name, value):
        originals.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield override
    for name, value in originals.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    """Return a directory of small edge-case tables."""
    directory = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(directory)
    return str(directory)


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session", params=["odd_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)
