import logging
import os
from pathlib import Path

import hypothesis
import pytest

from tests.awkward_tables import write_edge_case_tables
from twoarm.operators.prefilter import PREFILTER_SETTING
from twoarm.operators.skew import HOT_ROWS_SETTING
from twoarm.session import build_session

# Disable Hypothesis deadlines because Spark's background load makes example timings unreliable.
hypothesis.settings.register_profile("beside_spark", deadline=None)
hypothesis.settings.load_profile("beside_spark")


@pytest.fixture(autouse=True)
def default_log_level():
    """Reset the log level so INFO logging enabled by the CLI does not leak into later tests."""
    yield
    logging.getLogger("twoarm").setLevel(logging.NOTSET)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def strained_spark(spark):
    """Return a session with large-data plans, a low hot-key threshold and a large UTC offset."""
    session = spark.newSession()
    session.conf.set(HOT_ROWS_SETTING, "3")
    session.conf.set(PREFILTER_SETTING, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "4")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return a function that maps a scale factor such as ``sf0.01`` to its sample directory."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    root = Path(os.environ["TEST_DATA_DIR"])
    return lambda scale: str(root / scale)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))
