import os
from pathlib import Path

import pytest

from seqsieve import build_session
from tests.support import LARGE_SCALE_CONF


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[4]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            "spark.log.level": "ERROR",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for the duration of the test."""
    original_conf = {}

    def apply_overrides(settings):
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_overrides
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(params=["small", "as_if_huge"])
def any_size(request, configure):
    """Run the test with the default config, then again forcing the large-input code paths."""
    if request.param == "as_if_huge":
        configure(LARGE_SCALE_CONF)
