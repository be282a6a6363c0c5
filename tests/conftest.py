import os
from functools import partial

import pytest

from millpond.session import build_session
from millpond.sources.landing import SCHEMAS
from millpond.storage.lake import Lake
from tests.support.hostile import generate_adversarial_tables
from tests.support.tables import Landing

DEFAULT_LANDINGS = ["hostile", "sf0.01"]


def pytest_addoption(parser):
    parser.addoption(
        "--landing",
        action="append",
        help="landing zone to compare results on: empty, hostile, hostile-SEED, or a folder in TEST_DATA_DIR",
    )


def pytest_generate_tests(metafunc):
    if "landing" in metafunc.fixturenames:
        landing_names = metafunc.config.getoption("landing", None) or DEFAULT_LANDINGS
        metafunc.parametrize("landing", landing_names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone far from UTC to expose any dependence on the session time zone."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def landing(request, tmp_path_factory):
    name, _, seed = request.param.partition("-")
    if name == "empty":
        return Landing(tmp_path_factory.mktemp(name)).land(**dict.fromkeys(SCHEMAS, []))
    if name == "hostile":
        return Landing(tmp_path_factory.mktemp(name)).land(
            **generate_adversarial_tables(int(seed or 0))
        )
    return Landing(os.path.join(os.environ["TEST_DATA_DIR"], request.param))


@pytest.fixture(scope="session")
def sample():
    """Return a sample landing zone with enough data for model training."""
    return Landing(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture
def set_conf(spark, request):
    """Return a function that overrides a Spark config value for the duration of one test."""

    def override_conf(key, value):
        request.addfinalizer(partial(spark.conf.set, key, spark.conf.get(key)))
        spark.conf.set(key, value)

    return override_conf


@pytest.fixture
def new_landing(tmp_path):
    return Landing(tmp_path / "landing")


@pytest.fixture
def messages():
    return []


@pytest.fixture
def lake(spark, tmp_path, messages):
    return Lake(spark, str(tmp_path / "lake"), notify=messages.append)
