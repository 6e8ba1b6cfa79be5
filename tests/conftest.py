import os
from pathlib import Path

import pytest

from tests.odd_tables import generate_edge_case_rows
from tests.support import LARGE_SCALE_CONF, settings, write_tables
from waxledger.runtime.session import build_session
from waxledger.sources.landing import LandingZone


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.driver.memory": "4g",
            # Use a zone far from UTC, with daylight saving, to expose time-zone-dependent results.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_rows())


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture
def landing(tmp_path) -> LandingZone:
    (tmp_path / "landing").mkdir()
    return LandingZone(str(tmp_path / "landing"))


@pytest.fixture
def warehouse(tmp_path) -> str:
    return str(tmp_path / "warehouse")
