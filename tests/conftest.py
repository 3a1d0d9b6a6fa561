import os
from contextlib import chdir

import pytest

from reelrank.session import build_session, overridden
from reelrank.sources.folders import Folder
from tests.messy_tables import messy_tables
from tests.support import LARGE_SCALE_CONF, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Kiritimati",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    # Start Spark outside the repository so workers cannot import the package, as on a cluster without it installed.
    with chdir(tmp_path_factory.mktemp("spark")):
        session = build_session("local[*]", conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("messy"), **messy_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_huge(spark):
    with overridden(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(params=["sample", "messy", "messy_as_if_huge"])
def data_dir(request):
    """Parametrize a test over realistic data, edge-case data, and edge-case data on the large-scale code paths."""
    if request.param.endswith("_as_if_huge"):
        request.getfixturevalue("as_if_huge")
    return request.getfixturevalue(f"{request.param.removesuffix('_as_if_huge')}_dir")


@pytest.fixture
def output(spark, tmp_path):
    return Folder(spark, str(tmp_path / "output"))
